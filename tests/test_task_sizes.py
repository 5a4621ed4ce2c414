"""Tests that task count, not task size, scales with login volume, regardless of the shuffle partition setting."""

import uuid

import pytest
from pyspark.sql import functions as F

from gatetally import storage
from tests.builders import add_file, login
from tests.comparison import assert_matches_sql
from tests.statements import PLANS, SQL_BY_PLAN

SECONDS_PER_DAY = 86_400
ROWS_PER_TASK = 100


@pytest.fixture(autouse=True)
def small_tasks(monkeypatch):
    monkeypatch.setattr(
        "gatetally.operators.skew.ROWS_PER_TASK", ROWS_PER_TASK, raising=False
    )


@pytest.fixture
def written(monkeypatch):
    """Record the table name and per-task row counts of every subsequent write."""
    original_write = storage.write_atomically
    writes = []

    def write_and_record(df, path, partition_by):
        original_write(df, path, partition_by)
        rows_per_file_df = (
            df.sparkSession.read.parquet(path)
            .groupBy(F.col("_metadata.file_name"))
            .count()
        )
        writes.append(
            (path.split("/")[-2], [count for _, count in rows_per_file_df.collect()])
        )

    monkeypatch.setattr(storage, "write_atomically", write_and_record)
    return writes


def make_skewed_logins(count):
    """Generate logins over 100 days, with a third of them belonging to one hot user ID."""
    return [
        login(
            i % 3 and i // 6,
            i * 7919 * 61 % (100 * SECONDS_PER_DAY),
            [None, "edge", ""][i % 7 % 3],
        )
        for i in range(count)
    ]


def count_tasks_per_stage(spark, plan_name, data_dir):
    """Check a plan against its reference SQL and return the task count of each executed stage."""
    sc = spark.sparkContext
    job_group_id = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        assert_matches_sql(
            PLANS[plan_name](spark, str(data_dir)),
            str(data_dir),
            SQL_BY_PLAN[plan_name],
        )
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    tracker = sc.statusTracker()
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group_id)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    return [
        stage.numTasks
        for stage in map(tracker.getStageInfo, stage_ids)
        if stage and stage.numCompletedTasks
    ]


@pytest.mark.parametrize("tasks", [13, 26])
def test_peak_concurrency_task_count_scales_with_input(spark, tmp_path, tasks):
    add_file(tmp_path, "login_events", make_skewed_logins(tasks * ROWS_PER_TASK))
    assert (
        count_tasks_per_stage(spark, "peak_concurrent_users", tmp_path).count(tasks)
        == 4
    )


def test_burst_detection_bounds_task_size_for_backlog(spark, tmp_path, written):
    def process_batch(user_ids, offsets):
        batch = [
            login(user_id, user_id * 900 + offset, country=None)
            for user_id in user_ids
            for offset in offsets
        ]
        add_file(tmp_path, "login_events", batch)
        alerts_df = PLANS["stream_login_bursts"](
            spark, str(tmp_path), str(tmp_path / "work")
        )
        assert_matches_sql(alerts_df, str(tmp_path), SQL_BY_PLAN["stream_login_bursts"])
        return dict(written)["alerts"]

    first_task_sizes = process_batch(range(200), range(-9, 10))
    assert sum(first_task_sizes) == 200 and len(first_task_sizes) > 25
    # One late login brings each earlier window to the threshold; duplicates are ignored and the later window is unchanged.
    second_task_sizes = process_batch(range(200), range(-10, 0))
    assert sum(second_task_sizes) == 200 and len(second_task_sizes) > 25
    assert max(max(counts) for _, counts in written) < 2 * ROWS_PER_TASK


def test_session_merge_bounds_task_size_when_few_logins_load_many_sessions(
    spark, tmp_path, written
):
    backlog = [
        login(user_id, day * SECONDS_PER_DAY)
        for user_id in range(600)
        for day in range(4)
    ]
    late_logins = [
        login(user_id, epoch_seconds)
        for user_id in range(600)
        for epoch_seconds in (-1800, 3 * SECONDS_PER_DAY + 1800)
    ]
    for batch in (backlog, late_logins):
        add_file(tmp_path, "login_events", batch)
        sessions_df = PLANS["stream_login_sessions"](
            spark, str(tmp_path), str(tmp_path / "work")
        )
    assert_matches_sql(sessions_df, str(tmp_path), SQL_BY_PLAN["stream_login_sessions"])
    # The late logins trigger a reload of the stored sessions for three of the four days.
    assert [len(counts) * ROWS_PER_TASK for _, counts in written] == [
        len(backlog),
        len(late_logins) + 3 * 600,
    ]


@pytest.mark.parametrize("tasks", [13, 26])
def test_login_profiles_task_count_scales_with_input(spark, tmp_path, tasks):
    # A login streak spanning a year boundary, whose most frequent browser ranks first in neither month.
    browsers = ["a"] * 3 + ["c"] * 4 + ["b"] * 3
    streak = [
        login(-1, day * SECONDS_PER_DAY, browser, None)
        for day, browser in enumerate(browsers, -5)
    ]
    add_file(
        tmp_path,
        "login_events",
        streak + make_skewed_logins(tasks * ROWS_PER_TASK - len(streak)),
    )
    assert (
        count_tasks_per_stage(spark, "user_login_profiles", tmp_path).count(tasks) == 2
    )
