"""Test persistence and crash recovery of models, resumable fits and incremental tables."""

from datetime import date, datetime, timedelta
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from evenmeans.plans import deploy, maintenance, resumable
from evenmeans.plans.maintenance import AssignmentTable, StatisticsTable
from evenmeans.sources import folders
from evenmeans.sources.models import Model, ModelHistory
from evenmeans.sources.small import collect_small, small_frame
from evenmeans.sources.tables import SCHEMAS
from tests import brute_force
from tests.helpers import assert_same_rows, make_blobs, make_points_frame, physical_plan

POINTS, LABELS = make_blobs(21)
INITIAL_CENTERS = POINTS[:7]


def test_scratch_folder_uses_shared_root_and_removes_only_itself(spark):
    persistent_dir = folders.make_unique_folder(spark, "kept")
    with pytest.raises(KeyError), folders.scratch_folder(
        spark, "passing"
    ) as scratch_dir:
        folders.write_small_file(spark, f"{scratch_dir}/note.txt", "text")
        raise KeyError
    assert scratch_dir.startswith(folders.get_shared_root(spark) + "/")
    assert not folders.exists(spark, scratch_dir)
    assert folders.exists(spark, persistent_dir)


def test_non_local_master_requires_shared_folder(spark, monkeypatch):
    monkeypatch.setattr(spark.conf, "get", lambda name, default: default)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        folders.make_unique_folder(spark, "anything")


def test_overwrites_file_when_plain_rename_fails(spark, tmp_path, monkeypatch):
    path = str(tmp_path / "note.txt")
    folders.write_small_file(spark, path, "old")
    file_system, hadoop_path = folders._locate(spark, path)

    class FakeHdfs:
        def __getattr__(self, name):
            return (
                (lambda *_: False) if name == "rename" else getattr(file_system, name)
            )

    monkeypatch.setattr(folders, "_locate", lambda *_: (FakeHdfs(), hadoop_path))
    folders.write_small_file(spark, path, "new text")
    assert folders.read_small_file(spark, path) == "new text"


def test_collect_small_raises_instead_of_truncating(spark):
    assert len(collect_small(spark.range(3), "rows", limit=3)) == 3
    with pytest.raises(ValueError, match="more than 3 rows"):
        collect_small(spark.range(4), "rows", limit=3)


def test_retraining_and_rescoring_overwrite_previous_output(spark, tmp_path):
    points = make_points_frame(spark, POINTS, LABELS)
    model_path = f"{tmp_path}/m.json"
    output_path = f"{tmp_path}/t"
    for initial_centers in (INITIAL_CENTERS, INITIAL_CENTERS[:2]):
        model = deploy.train_model(points, initial_centers, 2, model_path)
        scored_df = deploy.score_points(
            points, model_path, output_path, keep=["point_id"]
        )
    assert (Model.load(spark, model_path).centers == model.centers).all()
    actual = [row.cluster_no for row in scored_df.sort("point_id").collect()]
    assert actual == brute_force.nearest(POINTS, model.centers).tolist()


def test_interrupted_fit_resumes_without_repeating_completed_iterations(
    spark, tmp_path
):
    points = make_points_frame(spark, POINTS, LABELS)
    resumable.initialize_fit(
        ModelHistory(spark, str(tmp_path)), INITIAL_CENTERS, iterations=5
    )
    resumable.resume_fit(ModelHistory(spark, str(tmp_path)), points, stop_after=2)
    checkpoint_mtimes = {
        path: path.stat().st_mtime_ns for path in tmp_path.glob("*.json")
    }
    # Simulate partial files left by a crash while writing version 3.
    for name in ("0000000003.json", "_draft-1"):
        (tmp_path / name).write_text(
            '{"version": 3, "centers": [[1.0, 2.0, 3.0]], "det'
        )

    history = ModelHistory(spark, str(tmp_path))
    assert history.table().agg(F.max("version")).first()[0] == 2
    resumable.initialize_fit(history, INITIAL_CENTERS + 1, iterations=9)
    assert resumable.resume_fit(history, points).version == 5

    assert len(checkpoint_mtimes) == 3
    assert all(
        path.stat().st_mtime_ns == mtime for path, mtime in checkpoint_mtimes.items()
    )
    saved_rows = history.table().sort("version", "cluster_no").collect()
    expected = [
        brute_force.fair_fit(POINTS, LABELS, INITIAL_CENTERS, iterations)
        for iterations in range(6)
    ]
    np.testing.assert_allclose(
        [row.center for row in saved_rows], np.vstack(expected), atol=1e-10
    )


def test_daily_refit_resumes_from_last_saved_date(spark, tmp_path):
    days = [date(2023, 12, 31), date(2024, 1, 1), date(2024, 2, 29)]
    timestamps = F.array(*(F.lit(f"{day} 23:59:59") for day in days), F.lit(None))
    event_time = F.get(timestamps, (F.col("point_id") % 4).cast("int")).cast(
        "timestamp_ntz"
    )
    points = make_points_frame(spark, POINTS, LABELS).withColumn("seen_at", event_time)
    history = ModelHistory(spark, str(tmp_path))

    resumable.refit_daily(history, points, "seen_at", INITIAL_CENTERS, through=days[1])
    assert history.latest().version == 20240101
    for _ in range(2):
        resumable.refit_daily(history, points, "seen_at", INITIAL_CENTERS + 1)

    centers = INITIAL_CENTERS
    saved_rows = resumable.read_daily_centers(history).sort("cluster_no").collect()
    assert len(saved_rows) == 3 * len(INITIAL_CENTERS)
    for day_idx, day in enumerate(days):
        centers = brute_force.fair_fit(
            POINTS[day_idx::4], LABELS[day_idx::4], centers, 1
        )
        actual = [row.center for row in saved_rows if row.date == day]
        np.testing.assert_allclose(actual, centers, atol=1e-10)


@pytest.mark.parametrize("arrival", ["added_at", None])
def test_refit_after_late_data_and_crash_matches_uninterrupted_run(
    spark, tmp_path, monkeypatch, arrival
):
    def offset_to_timestamp(day_offset):
        return F.date_add(F.lit(date(2024, 1, 30)), day_offset.cast("int")).cast(
            "timestamp_ntz"
        )

    day = F.col("point_id") % 4
    delay = F.when((day > 0) & (F.col("point_id") % 7 == 0), 3).otherwise(0)
    time_cols = {
        "seen_at": offset_to_timestamp(day),
        "added_at": offset_to_timestamp(day + delay),
    }
    make_points_frame(spark, POINTS, LABELS).withColumns(time_cols).write.parquet(
        f"{tmp_path}/points"
    )
    points = spark.read.parquet(f"{tmp_path}/points")
    history = ModelHistory(spark, f"{tmp_path}/models")
    original_save = ModelHistory.save
    plans = []

    def refit(df):
        resumable.refit_daily(
            history, df, "seen_at", INITIAL_CENTERS, arrival_column=arrival
        )

    def save_and_crash(*args):
        original_save(*args)
        raise OSError("made-up failure")

    def record_plan_and_collect(df, description):
        plans.append(physical_plan(df))
        return collect_small(df, description)

    refit(points.where(F.col("added_at") <= offset_to_timestamp(F.lit(2))))
    first_model_mtime = (tmp_path / "models/0020240130.json").stat().st_mtime_ns
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(ModelHistory, "save", save_and_crash)
        refit(points)
    monkeypatch.setattr(resumable, "collect_small", record_plan_and_collect)
    refit(points)

    centers = INITIAL_CENTERS
    for day_idx, version in zip(range(4), history.numbers(), strict=True):
        centers = brute_force.fair_fit(
            POINTS[day_idx::4], LABELS[day_idx::4], centers, 1
        )
        np.testing.assert_allclose(history.load(version).centers, centers, atol=1e-10)
    assert (tmp_path / "models/0020240130.json").stat().st_mtime_ns == first_model_mtime
    assert ("GreaterThanOrEqual(seen_at,2024-01-31" in plans[0]) == bool(arrival)


def test_model_history_enforces_retention_limit(spark, tmp_path):
    history = ModelHistory(spark, str(tmp_path), keep=3)
    for version in range(8):
        history.save(Model(INITIAL_CENTERS + version, version))
    assert (
        len(history.numbers()),
        history.latest().version,
        history.load(5).version,
    ) == (3, 7, 5)
    with pytest.raises(FileNotFoundError):
        history.load(4)


def points_table(spark, points_by_id):
    rows = [
        (point_id, None, vector, label)
        for point_id, (vector, label) in points_by_id.items()
    ]
    return small_frame(spark, rows, SCHEMAS["points"]).coalesce(1)


def changes_table(spark, *changes):
    """Build a CDC DataFrame from (change_id, point_id, second, *values); deletes omit values."""
    rows = [
        (
            change_id,
            point_id,
            datetime(2024, 1, 1) + timedelta(seconds=second),
            not values,
            None,
        )
        + tuple(values or (None, None))
        for change_id, point_id, second, *values in changes
    ]
    return small_frame(spark, rows, SCHEMAS["point_changes"]).coalesce(1)


@pytest.mark.parametrize("compacting", [False, True])
@pytest.mark.parametrize("kind", [StatisticsTable, AssignmentTable])
def test_out_of_order_and_duplicate_changes_match_full_rebuild(
    spark, tmp_path, kind, compacting
):
    centers = [[0.0], [10.0], [20.0]]
    before = {
        1: ([1.0], "A"),
        2: ([2.0], "A"),
        3: ([19.0], "B"),
        4: (None, "A"),
        5: ([3.0], "A"),
    }
    points = points_table(spark, before | {6: ([4.0], "A")})
    table = kind(spark, f"{tmp_path}/kept")
    table.build(points, centers)

    def apply_changes(*changes):
        changes_df = changes_table(spark, *changes)
        return (
            table.apply(points, changes_df)
            if kind is StatisticsTable
            else table.apply(changes_df)
        )

    first_batch = [
        (11, 1, 5, [8.0], "B"),
        (12, 1, 5, [9.0], "B"),
        (13, 3, 5),
        (14, 4, 5, [11.0], "B"),
        (15, 5, 5, [3.0], None),
        (16, 77, 5),
        (17, 8, 5, [0.5], "A"),
    ]
    assert apply_changes(*first_batch, *first_batch) == 6
    if compacting:
        table.compact()
    assert apply_changes(*first_batch) == 0
    stale_changes = [(91, 3, 4, [20.0], "B"), (92, 77, 1, [1.0], "A")]
    newer_changes = [(2, 4, 6, [13.0], "B")]
    assert apply_changes(*stale_changes, *newer_changes) == 1

    after = {
        1: ([9.0], "B"),
        2: ([2.0], "A"),
        4: ([13.0], "B"),
        6: ([4.0], "A"),
        8: ([0.5], "A"),
    }
    rebuilt_table = kind(spark, f"{tmp_path}/fresh")
    rebuilt_table.build(points_table(spark, after), centers)
    assert_same_rows(table.read().collect(), rebuilt_table.read().collect())


@pytest.mark.parametrize("count", [2, 400])
def test_small_and_large_change_batches_are_appended_as_assignments(
    spark, tmp_path, count
):
    table = AssignmentTable(spark, str(tmp_path))
    table.build(
        points_table(spark, {point_id: ([1.0], "A") for point_id in range(500)}),
        [[0.0]],
    )
    table.apply(changes_table(spark, *((i, i, 0, [3.0], "B") for i in range(count))))
    table.apply(changes_table(spark, (999, 0, 1)))

    assert len(list(tmp_path.glob("*/rows"))) == 1
    upserts, tombstones = (
        spark.read.parquet(f"{tmp_path}/00000{version}/updates").collect()
        for version in "12"
    )
    assert [row.dist for row in upserts] == [3.0] * count
    assert [(row.point_id, row.cluster_no) for row in tombstones] == [(0, None)]
    current_rows = table.read().collect()
    assert sorted(row.dist for row in current_rows) == [1.0] * (500 - count) + [3.0] * (
        count - 1
    )
    table.compact()
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/000003/rows").collect(), current_rows
    )


def test_deleting_extreme_outlier_recomputes_only_affected_cell(
    spark, tmp_path, monkeypatch
):
    group_a_points = {1: ([0.1], "A"), 2: ([0.3], "A"), 3: ([1e15], "A")}
    points = points_table(
        spark, group_a_points | {point_id: ([2.0], "B") for point_id in range(4, 54)}
    )
    table = StatisticsTable(spark, str(tmp_path))
    assigned_counts = []
    original_assign = maintenance.assign_nearest
    table.build(points, [[0.0]])
    monkeypatch.setattr(
        maintenance,
        "assign_nearest",
        lambda p, c: assigned_counts.append(p.count()) or original_assign(p, c),
    )
    table.apply(points, changes_table(spark, (1, 3, 0)))
    assert_same_rows(
        table.read().collect(), [(0, "A", 0, 2, 0.2, 0.02), (0, "B", 0, 50, 2.0, 0.0)]
    )
    assert sum(assigned_counts) == 3


def test_failure_before_commit_leaves_table_unchanged(spark, tmp_path, monkeypatch):
    table = AssignmentTable(spark, str(tmp_path))
    table.build(points_table(spark, {1: ([1.0], "A"), 2: ([2.0], "A")}), [[0.0]])
    delete_df = changes_table(spark, (1, 1, 0))

    def crash(*_):
        raise OSError("made-up failure")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(ModelHistory, "save", crash)
        table.apply(delete_df)
    assert Path(tmp_path, "000001").exists()
    assert table.read().count() == 2
    assert table.apply(delete_df) == 1
    assert [row.point_id for row in table.read().collect()] == [2]
