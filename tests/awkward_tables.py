"""Small tables with every kind of odd row. All content is made up for the tests."""

import shutil
from datetime import datetime, timedelta
from decimal import Decimal

import numpy as np
import pyarrow.parquet as pq

from evenmeans.sources.small import small_frame
from evenmeans.sources.tables import SCHEMAS

NAN, INF = float("nan"), float("inf")
LABELS = (
    ["A"] * 9 + ["B"] * 4 + ["C", "a", " A", "", "A,B", "B\n", '"A"', "Α", "*", None]
)
INVALID_VECTORS = [
    None,
    [],
    [1.0] * 6,
    [1.0] * 8,
    [None] * 7,
    [NAN] + [1.0] * 6,
    [1.0] * 6 + [-INF],
]
SETTINGS_TABLES = ("start_centers", "datasets", "mixture_specs")


def _read_center_set(data_dir, name):
    table = pq.read_table(
        f"{data_dir}/start_centers.parquet", filters=[("center_set", "=", name)]
    )
    return np.array(table["center"].to_pylist())


def _rows(data_dir):
    rng = np.random.default_rng(5)
    main_centers = _read_center_set(data_dir, "k100")
    depots = _read_center_set(data_dir, "depots")

    def pick(options):
        return options[rng.integers(len(options))]

    def sample_near(centers, stddev):
        return (
            (pick(centers) + rng.normal(0, stddev, centers.shape[1])).round(4).tolist()
        )

    # Skew: a third of the points share one position, and a third share one district.
    # Some IDs are negative.
    hot_vector = sample_near(main_centers, 3)
    vectors = [
        hot_vector if i % 3 == 0 else sample_near(main_centers[:12], 3)
        for i in range(240)
    ]
    points = [
        (7 * i - 100, pick([1, 1, 2, 3, None, 100 + i]), vector, pick(LABELS))
        for i, vector in enumerate(vectors + INVALID_VECTORS)
    ]

    start = datetime(2024, 2, 27)
    changes = []
    for change_id in rng.permutation(90).tolist():
        event_time = start + timedelta(seconds=int(rng.integers(3)))
        vector = (
            pick(INVALID_VECTORS)
            if change_id % 7 == 0
            else sample_near(main_centers, 3)
        )
        is_delete = change_id % 4 == 0
        values = (
            (True, None, None, None) if is_delete else (False, 2, vector, pick(LABELS))
        )
        changes.append(
            (change_id, 7 * int(rng.integers(200, 260)) - 100, event_time, *values)
        )

    pickups = []
    for pickup_id in range(200):
        event_time = start + pick(
            [timedelta(days=pickup_id % 4), timedelta(hours=pickup_id, microseconds=-1)]
        )
        position = pick([sample_near(depots[:6], 0.02)] * 8 + [[27.5, -41.8]] * 4)
        riders = pick([1, 1, 2, 5, 0, -1, None, 2**31 - 1 if pickup_id == 3 else 3])
        received_at = start + timedelta(hours=int(rng.integers(300)))
        picked_up_at = pick([event_time] * 9 + [None])
        pickups.append(
            (pickup_id, picked_up_at, received_at, *position, riders, pick(LABELS))
        )
    edge_case_positions = [
        (0.0, -0.0),
        (-0.0, 0.0),
        (None, 1.0),
        (NAN, 1.0),
        (27.5, INF),
    ]
    pickups += [
        (300 + i, start, start, *coords, 1, "A")
        for i, coords in enumerate(edge_case_positions)
    ]

    texts = [
        ("bench7", ",".join(map(str, vector)) + "," + pick("AAAB"))
        for vector in vectors
    ]
    edge_case_fields = [
        "",
        "nan",
        "1e999",
        "1.5f",
        "0x1p3",
        "1 2",
        "1..2",
        ".",
        "+",
        "1e",
        " 3. ",
        "+.5",
    ]
    texts += [
        ("city2", f"{field},{pick([1, 2, 3])}e-1,{pick('AB')}")
        for field in edge_case_fields
    ]
    texts += [("city2", f"{i % 7},-{i % 3}.25,{pick('AAB ')}") for i in range(30)]
    edge_case_lines = ["", " \t", "x,y,label", "1,2", "1,2,3,A", "0,1,", "-0,1,B"]
    texts += [("flat2", line) for line in edge_case_lines]
    texts += [
        ("field3", "1;2;3;A"),
        ("stray", "1,2,A"),
        ("only blank", ""),
        ("a/b=c", "1,A"),
    ]
    lines = [
        (9 * i, name, f"{i % 2}.txt", line) for i, (name, line) in enumerate(texts)
    ]

    residents = [
        (
            resident_id,
            pick([None] + list(range(20, 60))),
            12,
            pick([NAN] + rng.uniform(0, 60, 20).tolist()),
            Decimal(int(rng.integers(-1000, 9_000_000))) / 100,
            pick([INF] + rng.uniform(0, 30, 20).tolist()),
            pick(["F", "F", "M", "M", "M", "X", "f", "A", None]),
            pick(["north", "north", "south", "east", "", None]),
        )
        for resident_id in range(150)
    ]
    embeddings = [
        (50 - i, rng.normal(size=64).tolist(), pick([None, *range(10)]))
        for i in range(80)
    ]
    embeddings += [(-99, None, 1), (-98, [0.5] * 63, 1), (-97, [NAN] * 64, 9)]
    return {
        "points": points,
        "point_changes": changes + changes[:20],
        "pickups": pickups + pickups[:30],
        "point_lines": lines,
        "residents": residents,
        "embeddings": embeddings,
    }


def write_tables(spark, output_dir, data_dir, empty=False):
    """Write the edge-case tables, or empty ones, and copy settings and centers from `data_dir`."""
    for name, rows in _rows(data_dir).items():
        table = small_frame(spark, [] if empty else rows, SCHEMAS[name]).toArrow()
        pq.write_table(table, f"{output_dir}/{name}.parquet")
    for name in SETTINGS_TABLES:
        shutil.copyfile(f"{data_dir}/{name}.parquet", f"{output_dir}/{name}.parquet")
    return str(output_dir)
