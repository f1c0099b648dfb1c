import itertools
import math
import re
import struct

import numpy as np
import pytest
from pyspark.errors import PySparkException

from evenmeans.plans.ingest import ingest_lines
from evenmeans.plans.ingest import write_lines_by_status
from evenmeans.sources import text
from evenmeans.sources.small import small_frame
from tests.helpers import assert_same_rows, make_points_frame, physical_plan

DECIMAL_PATTERN = re.compile(
    r"[ \t]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[ \t]*"
)


def collect_parsed_lines(spark, lines, dims):
    lines_df = small_frame(spark, zip(lines), "line_text string")
    return {row.line_text: row for row in text.parse_lines(lines_df, dims).collect()}


def test_accepts_exactly_the_finite_decimal_numbers(spark):
    # Synthetic fields: all short strings over the characters used in numbers, plus edge cases.
    fields = [
        "".join(chars)
        for n in range(6)
        for chars in itertools.product("1.e-+ \t", repeat=n)
    ]
    fields += [
        "nan",
        "inf",
        "-Infinity",
        "1e999",
        "1e-999",
        "1.5f",
        "2d",
        "0x1p3",
        "1_0",
        '"1"',
    ]
    fields += ["−1", "１", "1 ", "\x001", "1\x0b", "1E+2", "1e99999999999999999999"]
    rows = collect_parsed_lines(spark, [f"{field},A" for field in fields], dims=1)
    for field in fields:
        row = rows[f"{field},A"]
        if DECIMAL_PATTERN.fullmatch(field) and math.isfinite(float(field)):
            assert (row.status, row.features) == ("good", [float(field)]), field
        else:
            assert row.status == "number", field


def test_assigns_line_statuses_and_preserves_labels_verbatim(spark):
    expected_statuses = {
        "": "blank",
        " \t ": "blank",
        "1,2": "width",
        "1;2;A": "width",
        "1," * 50_000 + "A": "width",
        "x,y,label": "number",
        "1,,A": "number",
        "1,2,": "good",
        "1,2, A": "good",
        '1,2,"A" ': "good",
    }
    rows = collect_parsed_lines(spark, expected_statuses, dims=2)
    assert {line: row.status for line, row in rows.items()} == expected_statuses
    assert {row.grp for row in rows.values() if row.status == "good"} == {
        "",
        " A",
        '"A" ',
    }


def test_parses_each_line_once_per_scan(spark, tmp_path):
    (tmp_path / "points.txt").write_text("1,2,A\n")
    assert physical_plan(text.read_points(spark, str(tmp_path), 2)).count("split(") == 1


def test_infers_dimensions_and_skips_blank_lines(spark, tmp_path):
    (tmp_path / "points.txt").write_bytes(b"1,2,3,A\r\n\r\n4,5,6,B\n  \n" + b"7,8,9,A")
    expected = [([1.0, 2.0, 3.0], "A"), ([4.0, 5.0, 6.0], "B"), ([7.0, 8.0, 9.0], "A")]
    assert_same_rows(text.read_points(spark, str(tmp_path)).collect(), expected)


def test_reads_high_dimensional_points(spark, tmp_path):
    (tmp_path / "points.txt").write_text("0.5," * 20_000 + "A\n")
    assert text.read_points(spark, str(tmp_path)).first().features == [0.5] * 20_000


@pytest.mark.parametrize("line", ["x,y,label", "1,2,3,A", "nan,2,A"])
def test_malformed_line_raises_unless_skip_mode_is_set(spark, tmp_path, line):
    (tmp_path / "points.txt").write_text(f"1,2,A\n{line}\n3,4,B\n")
    with pytest.raises(PySparkException, match=f"in points.txt: {line}"):
        text.read_points(spark, str(tmp_path)).count()
    assert text.read_points(spark, str(tmp_path), on_malformed="skip").count() == 2


def test_text_round_trip_preserves_doubles_bit_for_bit(spark, tmp_path):
    values = (
        np.random.default_rng(0).integers(0, 2**64, 3000, np.uint64).view(np.float64)
    )
    edge_cases = [0.0, -0.0, 5e-324, 1e-5, -74.0, 2e23, 1.7976931348623157e308]
    values = edge_cases + values[np.isfinite(values)].tolist()
    path = str(tmp_path / "new" / "folder")
    counts = text.write_points(
        make_points_frame(spark, [[v] for v in values], ["A"] * len(values)), path
    )
    actual = [row.features[0] for row in text.read_points(spark, path).collect()]
    assert counts == (len(values), 0)
    assert sorted(struct.pack("d", v) for v in actual) == sorted(
        struct.pack("d", v) for v in values
    )


def test_write_overwrites_previous_output_and_counts_skipped_rows(spark, tmp_path):
    path = str(tmp_path / "points")
    text.write_points(make_points_frame(spark, [[9.0]], ["old"]), path)
    labels = ["", ' "A" ', "A,B", "B\n", "B\r", None, "A", "A"]
    points_df = make_points_frame(spark, [[1.0]] * 6 + [[float("nan")], [None]], labels)
    assert text.write_points(points_df, path) == (2, 6)
    assert sorted(row.grp for row in text.read_points(spark, path).collect()) == [
        "",
        ' "A" ',
    ]
    assert text.write_points(make_points_frame(spark, [], []), path) == (0, 0)
    assert text.read_points(spark, path).count() == 0


@pytest.mark.parametrize("target", ["", "notes.txt"])
def test_write_does_not_overwrite_unrelated_files(spark, tmp_path, target):
    (tmp_path / "notes.txt").write_text("keep")
    with pytest.raises(FileExistsError):
        text.write_points(
            make_points_frame(spark, [[1.0]], "A"), str(tmp_path / target)
        )
    assert (tmp_path / "notes.txt").read_text() == "keep"


def test_dataset_names_round_trip_without_path_traversal(spark, tmp_path):
    names = ["007", "..", "../up", "a/b=c", "50%", "*", "", "_x", "two words"]
    rows = [(name, f"{index},A") for index, name in enumerate(names)]
    root = str(tmp_path / "root")
    text.write_dataset_partitions(
        small_frame(spark, rows, "dataset string, line_text string"), root
    )
    assert_same_rows(
        text.read_dataset_partitions(spark, root).drop("file_name").collect(), rows
    )
    assert [path.name for path in tmp_path.iterdir()] == ["root"]


def test_ingestion_is_idempotent(spark, tmp_path):
    rows = [
        ("plane", "a.txt", "1,2,A"),
        ("plane", "a.txt", "1,2,A"),
        ("plane", "a.txt", ""),
        ("plane", "b.txt", "1,A"),
        ("plane", "b.txt", "1,x,A"),
        ("", "a.txt", "5,B"),
        ("unknown", "a.txt", ""),
    ]
    lines_df = small_frame(
        spark, rows, "dataset string, file_name string, line_text string"
    )
    for _ in range(2):
        tables = ingest_lines(lines_df, {"plane": 2, "": 1}, str(tmp_path))
    assert_same_rows(
        tables.points.collect(), [("plane", [1.0, 2.0], "A")] * 2 + [("", [5.0], "B")]
    )
    rejected = [(*rows[3], "width"), (*rows[4], "number"), (*rows[6], "unlisted")]
    assert_same_rows(tables.quarantine.collect(), rejected)
    valid_files = {
        (row.dataset, row.file_name) for row in tables.files.where("file_ok").collect()
    }
    assert valid_files == {("plane", "a.txt"), ("", "a.txt")}


def test_single_pass_writes_points_and_quarantine_with_source_file_name(
    spark, tmp_path
):
    # The second line is intentionally malformed.
    rows = [("plane", "a/b 1.csv", line) for line in ("1,2,A", "1,x,B", "")]
    lines_df = small_frame(
        spark, rows, "dataset string, file_name string, line_text string"
    )
    text.write_dataset_partitions(lines_df, f"{tmp_path}/files")
    parsed_df = text.parse_lines(
        text.read_dataset_partitions(spark, f"{tmp_path}/files"), 2
    )
    assert write_lines_by_status(parsed_df, f"{tmp_path}/lines").collect() == [
        ([1.0, 2.0], "A")
    ]
    quarantine_df = spark.read.parquet(f"{tmp_path}/lines").where("status != 'good'")
    actual = quarantine_df.select("file_name", "line_text", "status").collect()
    assert actual == [("a/b 1.csv", "1,x,B", "number")]
