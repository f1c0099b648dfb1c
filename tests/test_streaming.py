"""Tests for restarts, batch replay and late data. Final results are also checked against SQL."""

from datetime import date, datetime

import numpy as np
import pytest
from pyspark.errors import StreamingQueryException

from evenmeans import fair_centers
from evenmeans.sources import text
from evenmeans.sources.models import ModelHistory
from evenmeans.sources.small import small_frame
from evenmeans.streaming.assign import AssignmentJob
from evenmeans.streaming.ingest import LineIngestionJob
from evenmeans.streaming.learning import FairUpdateJob, OnlineFairKMeans
from evenmeans.streaming.monitors import DailyCostMonitor, DriftMonitor
from evenmeans.streaming.runner import clone_session_with_state_partitions
from evenmeans.streaming.sinks import OutputTable
from tests import brute_force
from tests.helpers import assert_same_rows, make_blobs, make_points_frame, physical_plan

SCHEMA = "id bigint, seen_at timestamp_ntz, features array<double>, grp string"
CENTERS = [[0.0], [10.0]]


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a helper that appends rows to the source and runs a job on all available input."""

    def run(job, rows=()):
        input_dir = str(tmp_path / "inbox")
        if rows:
            small_frame(spark, rows, SCHEMA).coalesce(1).write.mode("append").parquet(
                input_dir
            )
        query = job.start(spark.readStream.schema(SCHEMA).parquet(input_dir))
        query.awaitTermination()
        return query

    return run


def crash_after(patch, target, method_name):
    """Patch a method to raise after it runs, simulating a crash before the batch is committed."""
    original = getattr(target, method_name)

    def call_then_fail(*args):
        original(*args)
        raise OSError("made-up failure")

    patch.setattr(target, method_name, call_then_fail)


def as_rows(points, labels):
    return [
        (0, None, point, label)
        for point, label in zip(points.tolist(), labels.tolist())
    ]


def test_assigns_points_once_despite_duplicates_and_crash(
    spark, tmp_path, deliver, monkeypatch
):
    job = AssignmentJob(str(tmp_path / "job"), CENTERS, "id", "seen_at")
    first = (1, datetime(2020, 1, 1), [1.0], "A")
    undated = (2, None, [8.0], "b ")
    newer = (3, datetime(2030, 1, 1), [5.0], "B")
    late = (4, datetime(2020, 1, 1), [0.0], "B")
    deliver(job, [first, first])
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        crash_after(patch, OutputTable, "replace_partitions")
        deliver(job, [newer, undated, first])
    deliver(job, [undated, first, late])
    deliver(job, [newer])
    expected = [(1, "A", 0, 1.0), (2, "b ", 1, 2.0), (3, "B", 0, 5.0), (4, "B", 0, 0.0)]
    assert_same_rows(job.read(spark).collect(), expected)


def test_late_rows_update_only_their_date_partition(
    spark, tmp_path, deliver, monkeypatch
):
    job = DailyCostMonitor(str(tmp_path / "job"), CENTERS, "seen_at")
    assert job.read(spark).isEmpty()
    older_ts = datetime(2024, 1, 1, 23, 59, 59)
    newer_ts = datetime(2025, 6, 1)
    deliver(
        job,
        [(1, older_ts, [1.0], "A"), (2, newer_ts, [2.0], "A"), (3, None, [3.0], "A")],
    )
    files_before = set((tmp_path / "job/costs/date=2025-06-01").iterdir())

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        crash_after(patch, OutputTable, "revise")
        deliver(job, [(4, older_ts, [3.0], "A"), (5, older_ts, [6.0], "B")])
    deliver(job)

    assert_same_rows(
        job.read(spark).collect(),
        [
            (older_ts.date(), "A", 2, 5.0, 16.0),
            (older_ts.date(), "B", 1, 16.0, 16.0),
            (newer_ts.date(), "A", 1, 4.0, 4.0),
        ],
    )
    assert set((tmp_path / "job/costs/date=2025-06-01").iterdir()) == files_before


def test_windows_start_at_midnight_in_any_session_time_zone(spark, tmp_path, deliver):
    job = DriftMonitor(str(tmp_path / "job"), CENTERS, "seen_at", window_days=2)
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        deliver(job, [(1, datetime(2024, 3, 11), [1.0], "A")])
        deliver(job, [(2, datetime(2024, 3, 10, 23, 59, 59), [-4.0], "C")])
    finally:
        spark.conf.unset("spark.sql.session.timeZone")
    assert_same_rows(
        job.read(spark).collect(),
        [
            (date(2024, 3, 9), 0, 1, 0, 0, 4.0),
            (date(2024, 3, 10), 0, 2, 1, 0, 1.5),
            (date(2024, 3, 11), 0, 1, 1, 0, 1.0),
        ],
    )


def test_publishes_model_after_each_batch_with_bounded_state(spark, tmp_path, deliver):
    points, labels = make_blobs(31)
    job = FairUpdateJob(str(tmp_path / "job"), points[:4])
    original_conf = dict(spark.conf.getAll)
    for start, end in ((0, 200), (200, 600)):
        deliver(job, as_rows(points[start:end], labels[start:end]))
        expected = brute_force.fair_fit(points[:end], labels[:end], points[:4], 1)
        np.testing.assert_allclose(job.model(spark).centers, expected, atol=1e-10)
        assert np.count_nonzero(job.model(spark).details["moments"]["weight"]) <= 8
    assert dict(spark.conf.getAll) == original_conf


@pytest.mark.parametrize("cuts", [[], [7, 1500]], ids=["one batch", "three batches"])
@pytest.mark.parametrize("gap", [0.0, 0.602], ids=["one position", "mirrored"])
def test_streaming_gamma_matches_batch_gamma_for_tied_costs(
    spark, tmp_path, deliver, gap, cuts
):
    labels = np.array(list("AAB" * 1000))
    points = (2_500_000.123 + gap * (labels == "B"))[:, None]
    centers = [[2_500_003.0]]
    job = FairUpdateJob(str(tmp_path / "job"), centers)
    for indices in np.split(np.arange(len(points)), cuts):
        deliver(job, as_rows(points[indices], labels[indices]))
    batch_gamma = (
        fair_centers(make_points_frame(spark, points, labels), centers).first().gamma
    )
    assert job.model(spark).details["gamma"] == batch_gamma == 0.5


def test_batch_reads_and_restores_only_affected_partitions(
    spark, tmp_path, deliver, monkeypatch
):
    job = DailyCostMonitor(str(tmp_path / "job"), CENTERS, "seen_at")
    table_dir = tmp_path / "job/costs"
    days = [datetime(2024, 1, day) for day in (1, 2, 3)]
    deliver(job, [(0, day, [1.0], label) for day in days for label in "AB"])
    original_read = OutputTable.read
    requested_partitions = []

    def spy_on_read(self, session, partitions=None):
        requested_partitions.append(partitions)
        return original_read(self, session, partitions)

    def fail_mid_overwrite(*_):
        (table_dir / "date=2024-01-02").rename(tmp_path / "lost")
        raise OSError("made-up failure")

    monkeypatch.setattr(OutputTable, "read", spy_on_read)
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(OutputTable, "replace_partitions", fail_mid_overwrite)
        deliver(job, [(1, days[1], [3.0], "B")])
    query = deliver(job)

    assert requested_partitions == [["date=2024-01-02"]]
    assert query.lastProgress.stateOperators[0].numRowsUpdated == 1
    expected = [(days[1].date(), "A", 1, 1.0, 5.0), (days[1].date(), "B", 2, 5.0, 5.0)]
    assert_same_rows(job.read(spark).where("day(date) = 2").collect(), expected)


def test_state_partitions_are_set_only_in_cloned_session(spark):
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        original_conf = dict(spark.conf.getAll)
        cloned_conf = dict(clone_session_with_state_partitions(spark, 3).conf.getAll)
        assert dict(spark.conf.getAll) == original_conf
    finally:
        spark.conf.unset("spark.sql.session.timeZone")
    assert cloned_conf == original_conf | {"spark.sql.shuffle.partitions": "3"}


def test_duplicate_lookup_pushes_down_time_filter_and_avoids_shuffle(
    spark, tmp_path, deliver
):
    job = AssignmentJob(str(tmp_path / "job"), CENTERS, "id", "seen_at")
    deliver(job, [(hour, datetime(2024, 1, 1, hour), [1.0], "A") for hour in range(9)])
    rows = [(hour, datetime(2024, 1, 1, hour), "2024-01-01") for hour in (8, 9)]
    batch_df = small_frame(spark, rows, "id bigint, time timestamp_ntz, day string")
    duplicate_ids_df = job._repeated_ids(batch_df, 1)
    assert duplicate_ids_df.collect() == [(8,)]
    plan = physical_plan(duplicate_ids_df)
    assert "GreaterThanOrEqual(time," in plan and "hashpartitioning" not in plan


def test_online_kmeans_decays_old_points_and_counts_replayed_batch_once(
    spark, tmp_path, deliver, monkeypatch
):
    points, labels = make_blobs(32)
    batches = [
        as_rows(points[indices], labels[indices])
        for indices in np.split(np.arange(600), 3)
    ]

    def make_job():
        return OnlineFairKMeans(str(tmp_path / "job"), points[:4], decay=0.25)

    deliver(make_job(), batches[0])
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        crash_after(patch, ModelHistory, "save")
        deliver(make_job(), batches[1])
    deliver(make_job(), [(0, None, [1.0, 2.0, 3.0], "neither group")])
    deliver(make_job(), batches[2])

    centers = points[:4]
    clusters = np.empty(0, int)
    weights = np.empty(0)
    for end in (200, 400, 600):
        clusters = np.append(
            clusters, brute_force.nearest(points[end - 200 : end], centers)
        )
        weights = np.append(0.25 * weights, np.ones(200))
        processed = points[:end], labels[:end]
        centers, _ = brute_force.fair_placement(*processed, clusters, centers, weights)
    np.testing.assert_allclose(make_job().model(spark).centers, centers, atol=1e-10)


def test_ingestion_is_exactly_once_after_crash_between_writes(
    spark, tmp_path, monkeypatch
):
    input_dir = tmp_path / "inbox"
    job = LineIngestionJob(str(tmp_path / "job"), {"plane": 2})
    input_dir.mkdir()

    def add_input_file(dataset, file_name, content):
        (input_dir / f"dataset={dataset}").mkdir(exist_ok=True)
        (tmp_path / file_name).write_text(content)
        (tmp_path / file_name).rename(input_dir / f"dataset={dataset}" / file_name)

    def start_query(trigger=None):
        return job.start(
            text.read_dataset_partitions(spark, str(input_dir), stream=True), trigger
        )

    query = start_query({"processingTime": "100 milliseconds"})
    try:
        add_input_file("plane", "a.txt", "1,2,A\n\n1,x,B\n")
        query.processAllAvailable()
    finally:
        query.stop()

    add_input_file("plane", "b.txt", "1,2,A\n3,4,B\n")
    add_input_file("other", "c.txt", " \n1,A\n")
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        crash_after(patch, OutputTable, "append")
        start_query().awaitTermination()
    start_query().awaitTermination()

    assert_same_rows(
        job.counts(spark).collect(), [("plane", 3, 2, 1, 1), ("other", 0, 0, 0, 1)]
    )
    assert sorted(row.grp for row in job.points.read(spark).collect()) == [
        "A",
        "A",
        "B",
    ]
    assert_same_rows(
        job.quarantine.read(spark).collect(),
        [("plane", "a.txt", "1,x,B", "number"), ("other", "c.txt", "1,A", "unlisted")],
    )
