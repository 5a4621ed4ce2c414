"""Tests for streaming jobs across micro-batch boundaries, late data, restarts and crashes."""

import os
import random
import threading
import time
from datetime import date

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from gatetally import storage
from gatetally.operators.offsets import filter_from_offsets
from gatetally.plans import accounts, audits, counting, traffic
from gatetally.sinks.tables import KeyedTable, Table
from gatetally.sources.registry import Registry
from gatetally.sources.tables import stream_table, table_path
from gatetally.sources.topics import ParquetTopic, stream_topic
from gatetally.streaming import dashboards, monthly, stored_state
from gatetally.streaming.runs import StreamRun
from tests import awkward
from tests.builders import (
    LATEST_ID,
    OLDEST_ID,
    REGISTRY,
    SCHEMA_VERSIONS,
    add_file,
    make_df,
    framed,
    login,
    make_message,
    seconds,
)
from tests.comparison import assert_matches_sql, collect_sorted
from tests.statements import PLANS, SQL_BY_PLAN

JANUARY = seconds("2023-01-15")
FEBRUARY = seconds("2023-02-15")
SECONDS_PER_DAY = 86_400
REGISTRY_WITHOUT_LATEST = Registry(
    tuple(schema for schema in REGISTRY.schemas if schema.schema_id != LATEST_ID)
)

ORDER_INDEPENDENT_PLANS = [
    "avro_monthly_logins",
    "json_monthly_logins",
    "unified_monthly_logins",
    "logins_end_to_end",
    "resume_from_commits",
    "busiest_months",
    "bridge_avro_to_json",
    "migrate_json_to_avro",
    "repair_avro_topic",
    "consume_keyed_logins",
    "consume_from_broker_group",
    "archive_avro_topic",
    "avro_dead_letters",
    "user_monthly_upsert",
    "stream_distinct_logins",
    "stream_delivery_latency",
    "stream_sliding_country_counts",
    "stream_last_login",
    "stream_login_sessions",
    "stream_login_bursts",
    "stream_country_hops",
]


@pytest.fixture
def index(spark, tmp_path):
    return KeyedTable(spark, str(tmp_path / "index"), None, ["month"])


@pytest.fixture
def quarantine(spark, tmp_path):
    return Table(spark, str(tmp_path / "quarantine"), monthly.QUARANTINE_SCHEMA)


@pytest.fixture
def crash_before_write(monkeypatch):
    """Return a function that makes the n-th subsequent table write fail."""
    original_write = storage.write_atomically

    def inject_failure(write_number):
        remaining = iter(range(write_number - 1, -1, -1))

        def write_or_crash(*args):
            if next(remaining, None) == 0:
                raise OSError("simulated crash")
            original_write(*args)

        monkeypatch.setattr(storage, "write_atomically", write_or_crash)

    return inject_failure


def make_avro_login_message(offset, epoch_seconds, partition=0):
    return make_message(
        offset,
        framed(LATEST_ID, 1, epoch_seconds, "edge", "Spain"),
        partition=partition,
    )


def delete_last_commit(checkpoint_dir):
    """Delete the latest checkpoint commit to simulate a crash between writing a batch and committing it."""
    commits_dir = checkpoint_dir / "progress" / "commits"
    last_batch_id = max(
        int(path.name) for path in commits_dir.glob("[0-9]*") if path.name.isdigit()
    )
    (commits_dir / str(last_batch_id)).unlink()
    (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


@pytest.mark.parametrize("name", ORDER_INDEPENDENT_PLANS)
def test_batches_restarts_retries_and_compaction_do_not_change_the_result(
    spark, tmp_path, monkeypatch, name
):
    monkeypatch.setattr("gatetally.sinks.tables.WRITES_PER_COMPACTION_CHECK", 2)
    data_dir = tmp_path / "data"
    work_dir = tmp_path / "work"
    tables = awkward.tables()
    for static_table in ("schema_versions", "offset_commits", "index_docs"):
        add_file(data_dir, static_table, tables.pop(static_table))

    for batch_index in range(3):
        for table, rows in tables.items():
            add_file(data_dir, table, rows[batch_index::3])
        result_df = PLANS[name](spark, str(data_dir), str(work_dir))
        if batch_index == 1:
            delete_last_commit(work_dir / "checkpoint")
    assert_matches_sql(result_df, str(data_dir), SQL_BY_PLAN[name])


@pytest.mark.parametrize(
    "name",
    [
        "avro_monthly_logins",
        "stream_monthly_updates",
        "stream_daily_close",
        "backfill_months",
    ],
)
def test_rerun_without_new_input_is_idempotent(spark, awkward_dir, tmp_path, name):
    PLANS[name](spark, awkward_dir, str(tmp_path))
    assert_matches_sql(
        PLANS[name](spark, awkward_dir, str(tmp_path)), awkward_dir, SQL_BY_PLAN[name]
    )


def test_each_batch_writes_cumulative_totals_for_affected_months_only(
    spark, tmp_path, index, quarantine, run
):
    for batch in (
        [make_avro_login_message(0, JANUARY), make_avro_login_message(1, FEBRUARY)],
        [make_avro_login_message(2, JANUARY), make_message(3, None)],
    ):
        add_file(tmp_path, "avro_topic", batch)
        monthly.count_avro(
            stream_topic(spark, str(tmp_path), "avro_topic"),
            REGISTRY,
            index,
            quarantine,
            run,
        )
    updates_df = index.log.read().select("_version", "month", "total_logins")
    assert collect_sorted(updates_df) == [
        (0, "2023-01", 1),
        (0, "2023-02", 1),
        (1, "2023-01", 2),
    ]
    assert collect_sorted(quarantine.read()) == [("logins", 0, 3, "missing", None)]


@pytest.mark.parametrize("failing", [1, 2, 3])
def test_crash_between_writes_causes_no_data_loss_or_duplicates(
    spark, tmp_path, quarantine, crash_before_write, failing
):
    add_file(tmp_path, "schema_versions", SCHEMA_VERSIONS)
    add_file(tmp_path, "avro_topic", [make_avro_login_message(0, JANUARY)])
    counting.avro_monthly_logins(spark, str(tmp_path), str(tmp_path))

    add_file(
        tmp_path,
        "avro_topic",
        [make_avro_login_message(1, JANUARY), make_message(2, b"")],
    )
    crash_before_write(failing)
    with pytest.raises(StreamingQueryException, match="simulated crash"):
        counting.avro_monthly_logins(spark, str(tmp_path), str(tmp_path))
    assert collect_sorted(
        counting.avro_monthly_logins(spark, str(tmp_path), str(tmp_path))
    ) == [("2023-01", 2)]
    assert quarantine.read().count() == 1


def test_file_with_old_modification_time_is_processed(spark, tmp_path):
    add_file(tmp_path, "login_events", [login(1, JANUARY)])
    counting.busiest_months(spark, str(tmp_path), str(tmp_path))
    os.utime(
        add_file(tmp_path, "login_events", [login(1, JANUARY)]), (JANUARY, JANUARY)
    )
    assert collect_sorted(
        counting.busiest_months(spark, str(tmp_path), str(tmp_path))
    ) == [("2023-01", 2, 1, 1.0)]


def test_json_total_with_null_month_is_written_to_rejects(spark, tmp_path, index, run):
    rejects = Table(spark, str(tmp_path / "rejects"), monthly.MONTHLY_TOTALS_SCHEMA)
    for batch in (
        [make_message(0, b'{"timestamp": "2023-01"}'), make_message(1, b"{}")],
        [make_message(2, None)],
    ):
        add_file(tmp_path, "json_topic", batch)
        monthly.count_json(
            stream_topic(spark, str(tmp_path), "json_topic"), index, rejects, run
        )
    assert collect_sorted(index.read()) == [("2023-01", 1)]
    assert collect_sorted(rejects.read()) == [(None, 2)]


def test_batch_failing_strict_decoding_writes_nothing(spark, tmp_path, index):
    def process_batch(batch):
        add_file(tmp_path, "avro_topic", batch)
        audits.strict_decode_gate(spark, str(tmp_path), str(tmp_path), enforce=True)

    add_file(tmp_path, "schema_versions", SCHEMA_VERSIONS)
    process_batch(
        [make_avro_login_message(0, JANUARY), make_avro_login_message(1, 2**62)]
    )
    with pytest.raises(
        StreamingQueryException, match='undecodable Avro at .*"msg_offset":3'
    ):
        process_batch(
            [
                make_avro_login_message(2, JANUARY),
                make_message(3, framed(OLDEST_ID, 1, JANUARY, "edge")),
            ]
        )
    assert collect_sorted(index.read()) == [("2023-01", 1)]


@pytest.mark.parametrize("interrupted", [False, True])
def test_quarantined_messages_are_counted_once_after_schema_is_registered(
    spark, tmp_path, index, quarantine, run, crash_before_write, interrupted
):
    def run_job(registry):
        monthly.count_with_replay(
            stream_topic(spark, str(tmp_path), "avro_topic"),
            registry,
            index,
            quarantine,
            run,
        )

    old_schema_value = framed(OLDEST_ID, 1, JANUARY, "edge")
    corrupt_value = framed(LATEST_ID, 1)
    unknown_schema_value = framed(12345)
    batch = [
        make_message(0, old_schema_value),
        make_avro_login_message(1, JANUARY),
        make_message(2, corrupt_value),
        make_message(3, unknown_schema_value),
    ]
    add_file(tmp_path, "avro_topic", batch)
    if interrupted:
        crash_before_write(2)
        with pytest.raises(StreamingQueryException, match="simulated crash"):
            run_job(REGISTRY_WITHOUT_LATEST)
    else:
        run_job(REGISTRY_WITHOUT_LATEST)
        assert collect_sorted(index.read()) == [("2023-01", 1, 0, 1)]

    run_job(REGISTRY)
    run_job(REGISTRY)
    assert collect_sorted(index.read()) == [("2023-01", 1, 1, 2)]
    expected_reasons = [
        (1, "unknown_schema"),
        (2, "bad_body"),
        (2, "unknown_schema"),
        (3, "unknown_schema"),
    ]
    assert (
        collect_sorted(quarantine.read().select("msg_offset", "reason"))
        == expected_reasons
    )


@pytest.mark.parametrize("partitions", [0, 3, 100])
def test_filter_from_offsets_with_varying_partition_counts(spark, partitions):
    start_offsets = {partition: partition % 3 for partition in range(partitions)} | {
        -1: None
    }
    messages = [
        (partition, offset) for partition in range(-2, 101) for offset in range(3)
    ]
    unread_df = filter_from_offsets(
        make_df(spark, messages, "partition_id bigint, msg_offset bigint"),
        make_df(spark, start_offsets.items(), monthly.OFFSETS_SCHEMA),
    )
    assert collect_sorted(unread_df) == [
        (partition, offset)
        for partition, offset in messages
        if offset >= (start_offsets.get(partition) or 0)
    ]


def test_resumes_from_saved_offsets_with_new_checkpoint(spark, tmp_path):
    totals_table = KeyedTable(
        spark, str(tmp_path / "totals"), monthly.BACKLOG_TOTALS_SCHEMA, ["month"]
    )
    offsets_table = KeyedTable(
        spark, str(tmp_path / "positions"), monthly.OFFSETS_SCHEMA, ["partition_id"]
    )
    committed_offsets_df = make_df(spark, [(0, 1), (1, None)], monthly.OFFSETS_SCHEMA)

    def process_batch(batch, checkpoint_name):
        add_file(tmp_path, "avro_topic", batch)
        run = StreamRun(str(tmp_path / checkpoint_name), until_caught_up=True)
        topic = ParquetTopic(spark, table_path(str(tmp_path), "avro_topic"))
        monthly.count_backlog(
            topic, REGISTRY, committed_offsets_df, totals_table, offsets_table, run
        )

    process_batch(
        [
            make_avro_login_message(0, JANUARY),
            make_avro_login_message(1, JANUARY),
            make_avro_login_message(5, JANUARY, 1),
            make_message(9, None),
        ],
        "first",
    )
    process_batch([make_avro_login_message(6, JANUARY, 1)], "second")
    assert collect_sorted(totals_table.read()) == [("2023-01", 3)]
    assert collect_sorted(offsets_table.read()) == [(0, 10), (1, 7)]


@pytest.mark.parametrize(
    "name", ["stream_login_sessions", "stream_login_bursts", "stream_country_hops"]
)
def test_small_batches_load_history_across_cell_boundaries(spark, tmp_path, name):
    # Cluster logins around midnight, where the history's cell boundaries fall.
    rng = random.Random(3)
    day_boundaries = [day * SECONDS_PER_DAY for day in range(-100, 100, 5)]
    for offsets in (range(-1900, 0), range(0, 20), range(1700, 3700), range(-20, 0)):
        batch = [
            login(
                rng.choice([1, 1, 1, 2]),
                boundary + rng.choice(offsets),
                country=rng.choice("AAAAAB"),
            )
            for boundary in day_boundaries
            for _ in range(rng.choice([0, 1, 9]))
        ]
        add_file(tmp_path, "login_events", batch)
        result_df = PLANS[name](spark, str(tmp_path), str(tmp_path / "work"))
    assert not result_df.isEmpty()
    assert_matches_sql(result_df, str(tmp_path), SQL_BY_PLAN[name])


def test_late_login_merges_two_sessions(spark, tmp_path):
    def sessionize(*offsets):
        add_file(
            tmp_path, "login_events", [login(1, JANUARY + offset) for offset in offsets]
        )
        sessions_df = accounts.stream_login_sessions(
            spark, str(tmp_path), str(tmp_path / "work")
        )
        return [
            ((end - start).total_seconds(), logins)
            for _, start, end, logins in collect_sorted(sessions_df)
        ]

    assert sessionize(0, 3600, 5401) == [(0, 1), (0, 1), (0, 1)]
    assert sessionize(1800) == [(3600, 3), (0, 1)]
    assert sessionize(-1800, 5400) == [(7201, 6)]


def test_logins_merge_into_middle_and_end_of_multi_day_session(spark, tmp_path):
    for offsets in (
        range(0, SECONDS_PER_DAY // 2, 1800),
        range(SECONDS_PER_DAY // 2, 9 * SECONDS_PER_DAY, 1800),
        [5 * SECONDS_PER_DAY + 1],
        [9 * SECONDS_PER_DAY],
    ):
        add_file(
            tmp_path, "login_events", [login(1, JANUARY + offset) for offset in offsets]
        )
        sessions_df = accounts.stream_login_sessions(
            spark, str(tmp_path), str(tmp_path / "work")
        )
    assert [
        ((end - start).days, logins)
        for _, start, end, logins in collect_sorted(sessions_df)
    ] == [(9, 9 * 48 + 2)]


def test_cell_filter_prunes_history_to_cells_with_late_rows(spark):
    history_df = spark.range(100_000).select(
        (F.col("id") % 200).alias("user_id"), F.floor(F.col("id") / 200).alias("day")
    )
    late_df = history_df.filter(F.col("user_id") == F.col("day") % 200)
    filtered_df = history_df.withColumn("cell", stored_state.cell(F.col("day")))
    filtered_df = filtered_df.filter(
        stored_state.build_cell_filter(late_df, F.array("day"))
    ).drop("cell")
    assert late_df.exceptAll(filtered_df).isEmpty()
    assert filtered_df.count() < 2 * late_df.count()


def test_daily_close_is_consistent_across_shuffled_files_and_restart(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        "gatetally.sources.tables.DEFAULT_PACE", {"maxFilesPerTrigger": "1"}
    )
    events = sorted(awkward.tables()["login_events"], key=lambda row: row[-1])
    for chunk, input_ended in ((events[:450], False), (events[450:], True)):
        random.Random(0).shuffle(chunk)
        for file_index in range(3):
            add_file(tmp_path, "login_events", chunk[file_index::3])
        daily_df = traffic.stream_daily_close(
            spark, str(tmp_path), str(tmp_path), input_ended=input_ended
        )
        delete_last_commit(tmp_path / "checkpoint")
    assert len(Table(spark, str(tmp_path / "late")).commits()) > 2
    assert_matches_sql(daily_df, str(tmp_path), SQL_BY_PLAN["stream_daily_close"])


def test_stopping_stream_does_not_close_days_early(spark, tmp_path):
    add_file(tmp_path, "login_events", [login(1, JANUARY + 10)])
    assert traffic.stream_daily_close(
        spark, str(tmp_path), str(tmp_path), input_ended=False
    ).isEmpty()
    add_file(tmp_path, "login_events", [login(1, JANUARY + 20)])
    assert collect_sorted(
        traffic.stream_daily_close(spark, str(tmp_path), str(tmp_path))
    ) == [(date(2023, 1, 15), 2, 0)]


def test_monthly_update_feed_resumes_with_new_input(spark, tmp_path):
    for received_date in ("2023-01-15", "2023-02-01", "2023-05-01"):
        add_file(
            tmp_path,
            "login_events",
            [login(1, JANUARY, received=seconds(received_date))],
        )
        updates_df = counting.stream_monthly_updates(
            spark, str(tmp_path), str(tmp_path)
        )
    assert collect_sorted(updates_df) == [
        (date(2023, 1, 1), "2023-01", 2),
        (date(2023, 4, 1), "2023-01", 3),
    ]


def test_count_avro_lists_each_table_once_and_skips_empty_quarantine_writes(
    spark, tmp_path, monkeypatch, index, quarantine, run
):
    for offset in range(3):
        add_file(tmp_path, "avro_topic", [make_avro_login_message(offset, JANUARY)])
    messages_df = stream_table(
        spark, str(tmp_path), "avro_topic", maxFilesPerTrigger="1"
    )
    listed_paths = []
    original_child_names = storage.child_names
    monkeypatch.setattr(
        storage,
        "child_names",
        lambda *args: listed_paths.append(args[1]) or original_child_names(*args),
    )
    monthly.count_avro(messages_df, REGISTRY, index, quarantine, run)
    assert len(listed_paths) == len(set(listed_paths)) == 3
    assert collect_sorted(index.read()) == [("2023-01", 3)] and not quarantine.exists()


def test_closed_day_is_immutable(spark, tmp_path, run):
    closed_table = Table(spark, str(tmp_path / "closed"), dashboards.CLOSED_DAYS_SCHEMA)
    late_table = Table(spark, str(tmp_path / "late"), dashboards.LATE_LOGINS_SCHEMA)

    def run_daily_close(*events):
        add_file(tmp_path, "login_events", events)
        dashboards.close_days(
            stream_table(spark, str(tmp_path), "login_events"),
            closed_table,
            late_table,
            run,
        )
        return collect_sorted(closed_table.read())

    future_dated_login = login(1, FEBRUARY, received=JANUARY)
    assert (
        run_daily_close(
            login(1, JANUARY),
            future_dated_login,
            login(1, JANUARY, received=JANUARY + 2 * SECONDS_PER_DAY - 1),
        )
        == []
    )
    assert run_daily_close(
        login(1, JANUARY, received=JANUARY + 2 * SECONDS_PER_DAY)
    ) == [(date(2023, 1, 15), 2)]
    assert run_daily_close(login(2, JANUARY)) == [(date(2023, 1, 15), 2)]
    assert late_table.read().count() == 2

    dashboards.close_remaining_days(closed_table, run)
    assert collect_sorted(closed_table.read()) == [
        (date(2023, 1, 15), 2),
        (date(2023, 2, 15), 1),
    ]


def test_job_runs_until_stopped(spark, tmp_path, quarantine):
    index = KeyedTable(
        spark, str(tmp_path / "index"), monthly.MONTHLY_TOTALS_SCHEMA, ["month"]
    )
    add_file(tmp_path, "avro_topic", [])
    job_args = (
        stream_topic(spark, str(tmp_path), "avro_topic"),
        REGISTRY,
        index,
        quarantine,
    )
    job_thread = threading.Thread(
        target=monthly.count_avro,
        args=(*job_args, StreamRun(str(tmp_path / "checkpoint"))),
    )
    job_thread.start()
    try:
        for total in (1, 2):
            add_file(tmp_path, "avro_topic", [make_avro_login_message(total, JANUARY)])
            deadline = time.monotonic() + 120
            while collect_sorted(index.read()) != [("2023-01", total)]:
                assert job_thread.is_alive() and time.monotonic() < deadline
                time.sleep(0.2)
    finally:
        for query in spark.streams.active:
            query.stop()
        job_thread.join()


def test_jobs_preserve_session_config(spark, awkward_dir):
    original_conf = spark.conf.getAll
    counting.busiest_months(spark, awkward_dir)
    accounts.stream_last_login(spark, awkward_dir)
    assert spark.conf.getAll == original_conf
