"""Tests for plans on small inputs with hand-computed expected results. The corrupt messages are synthetic."""

from datetime import date

from pyspark.sql import functions as F

from gatetally.plans import accounts, audits, messages, traffic
from gatetally.retention import PERSONAL_TABLES
from gatetally.sources.tables import SCHEMAS, read_table
from tests.builders import (
    FOREIGN_ID,
    KEY_ID,
    LATEST_ID,
    OLDEST_ID,
    SCHEMA_VERSIONS,
    add_file,
    framed,
    epoch_to_datetime,
    login,
    make_message,
    make_record_schema,
    seconds,
)
from tests.comparison import collect_sorted

HOUR, DAY = 3600, 86_400
KEY = framed(KEY_ID, "Spain")
VALUE = framed(LATEST_ID, 1, 5, "edge", "Spain")


def write_data_dir(data_dir, **tables):
    for name in SCHEMAS:
        add_file(
            data_dir, name, {"schema_versions": SCHEMA_VERSIONS, **tables}.get(name, [])
        )
    return str(data_dir)


def commits(*entries):
    return [
        (commit_id, group, 0, offset, epoch_to_datetime(epoch_seconds))
        for commit_id, (group, offset, epoch_seconds) in enumerate(entries)
    ]


def make_json_login_message(offset, user_id, timestamp):
    return make_message(
        offset, f'{{"user_id": "{user_id}", "timestamp": "{timestamp}"}}'.encode()
    )


def test_decode_audit(spark, tmp_path):
    value_key_pairs = [
        (VALUE, KEY),
        (VALUE, KEY),
        (VALUE, None),
        (VALUE + b"x", KEY),
        (framed(FOREIGN_ID), b"Spain"),
    ]
    avro_messages = [
        make_message(offset, *pair)
        for offset, pair in enumerate([*value_key_pairs, (framed(404), b"\0")])
    ]
    audit_df = audits.topic_decode_audit(
        spark, write_data_dir(tmp_path, avro_topic=avro_messages)
    )
    assert collect_sorted(
        audit_df.select("key_status", "value_status", "messages")
    ) == [
        ("bad_magic", "foreign_schema", 1),
        ("missing", "ok", 1),
        ("ok", "bad_body", 1),
        ("ok", "ok", 2),
        ("short", "unknown_schema", 1),
    ]


def test_handles_many_foreign_schemas_including_unsupported_types(spark, tmp_path):
    nullable_schema = make_record_schema(("note", ["null", "string"]))
    foreign_schemas = [
        (100_000 + i, f"other-{i}", 1, nullable_schema) for i in range(2000)
    ]
    avro_messages = [
        make_message(0, VALUE),
        make_message(1, framed(100_007, 0)),
        make_message(2, framed(FOREIGN_ID, "gate", 1)),
    ]
    data_dir = write_data_dir(
        tmp_path,
        avro_topic=avro_messages,
        schema_versions=SCHEMA_VERSIONS + foreign_schemas,
    )
    usage_df = audits.schema_version_usage(spark, data_dir).select(
        "subject", "messages", "readable_as_written"
    )
    assert collect_sorted(usage_df) == [
        ("heartbeats-value", 1, 1),
        ("logins-value", 1, 1),
        ("other-7", 1, None),
    ]
    assert (
        collect_sorted(messages.avro_dead_letters(spark, data_dir).select("reason"))
        == [("foreign_schema",)] * 2
    )


def test_consumer_incidents(spark, tmp_path):
    commit_entries = [
        ("a", 5, 0),
        ("a", 9, 7),
        ("a", 2, 15),
        ("a", 3, 20),
        ("b", 4, 1),
        ("c", 1, 13),
    ]
    offset_commits = commits(
        *((group, offset, day * DAY) for group, offset, day in commit_entries)
    )
    incidents_df = audits.consumer_incidents(
        spark, write_data_dir(tmp_path, offset_commits=offset_commits)
    )
    assert collect_sorted(
        incidents_df.select(
            "commit_id", "incident", "previous_offset", "next_offset", "idle_seconds"
        )
    ) == [
        (2, "rewind", 9, 2, 8 * DAY),
        (2, "stall", 9, 2, 8 * DAY),
        (4, "open_stall", 4, 4, 19 * DAY),
    ]


def test_consumer_wait_times(spark, tmp_path):
    avro_messages = [
        make_message(offset << 17, VALUE, sent=offset) for offset in range(22)
    ]
    offset_commits = commits(
        ("a", 20 << 17, 100), ("a", 2 << 17, 300), ("a", 1, 50), ("b", None, 0)
    )
    wait_times_df = audits.consumer_wait_times(
        spark,
        write_data_dir(
            tmp_path, avro_topic=avro_messages, offset_commits=offset_commits
        ),
    )
    assert collect_sorted(wait_times_df.drop("msg_date")) == [
        ("a", 22, 2, 88.0, 98.0, 99.0),
        ("b", 22, 22, None, None, None),
    ]


def test_resends_undelivered_logins(spark, tmp_path):
    old_schema_value = framed(OLDEST_ID, 2, 5, "edge")
    send_attempts = [
        (0, None, VALUE),
        (None, "TIMEOUT", VALUE),
        (1, None, old_schema_value),
        (0, None, old_schema_value),
        (None, "TIMEOUT", b"junk"),
    ]
    reports = [
        (i, 0, *attempt, epoch_to_datetime(0))
        for i, attempt in enumerate(send_attempts)
    ] * 2
    data_dir = write_data_dir(
        tmp_path, avro_topic=[make_message(0, VALUE)], delivery_reports=reports
    )
    resent_messages = [
        tuple(map(bytes.fromhex, row))
        for row in collect_sorted(messages.resend_undelivered_logins(spark, data_dir))
    ]
    assert resent_messages == [(framed(KEY_ID, "null"), old_schema_value)] * 2 + [
        (KEY, VALUE)
    ]


def test_grace_period_losses(spark, tmp_path):
    logins = [login(1, 10, received=DAY + delay) for delay in (-1, 0, HOUR, 2 * DAY)]
    actual = collect_sorted(
        traffic.grace_period_losses(
            spark, write_data_dir(tmp_path, login_events=logins)
        )
    )
    assert [row[:2] for row in actual] == [
        (0, 3),
        (HOUR, 2),
        (6 * HOUR, 1),
        (DAY, 1),
        (7 * DAY, 0),
        (30 * DAY, 0),
    ]


def test_peak_concurrency(spark, tmp_path):
    logins = [
        login(1, 0),
        login(1, 60),
        login(2, 1859),
        login(3, 1860),
        login(4, DAY - 10),
    ]
    peaks_df = traffic.peak_concurrent_users(
        spark, write_data_dir(tmp_path, login_events=logins)
    )
    actual = collect_sorted(
        peaks_df.select("login_date", "peak_users", F.unix_seconds("peak_time"))
    )
    assert actual == [(date(1970, 1, 1), 2, 1859), (date(1970, 1, 2), 1, DAY)]


def test_repairs_timestamps_and_keys(spark, tmp_path):
    now = seconds("2023-05-01")
    timestamps = [now, now * 1000 + 999, (now + 366 * DAY + 1) * 1000, -(2**63)]
    avro_messages = [
        make_message(offset, framed(OLDEST_ID, 1, timestamp, "edge"), b"x", sent=now)
        for offset, timestamp in enumerate(timestamps)
    ]
    actual = collect_sorted(
        messages.repair_avro_topic(
            spark, write_data_dir(tmp_path, avro_topic=avro_messages)
        )
    )
    expected_key_value = (
        framed(KEY_ID, "null").hex().upper(),
        framed(LATEST_ID, 1, now, "edge", "null").hex().upper(),
    )
    assert actual == [
        (0, 0, *expected_key_value, False),
        (0, 1, *expected_key_value, True),
    ]


def test_repair_skips_empty_writes_for_valid_messages(spark, tmp_path):
    work_dir = tmp_path / "work"
    repaired_df = messages.repair_avro_topic(
        spark,
        write_data_dir(tmp_path, avro_topic=[make_message(0, VALUE)]),
        str(work_dir),
    )
    assert collect_sorted(repaired_df.select("msg_offset", "time_repaired")) == [
        (0, False)
    ]
    assert not [*work_dir.glob("quarantine/*"), *work_dir.glob("retimed/*")]


def test_infers_countries_for_json_logins(spark, tmp_path):
    observations = [(60, "Spain"), (60, "India"), (120, "null"), (3 * DAY, "US")]
    avro_messages = [
        make_message(offset, framed(LATEST_ID, 1, epoch_seconds, "edge", country))
        for offset, (epoch_seconds, country) in enumerate(observations)
    ]
    timestamp_suffixes = [
        "01T00:00:59",
        "01T00:01:00",
        "03T12:00:00",
        "04 01:00:00+01:00",
        "04",
    ]
    json_messages = [
        make_json_login_message(offset, "user1", f"1970-01-{suffix}")
        for offset, suffix in enumerate(timestamp_suffixes)
    ]
    inferred_df = messages.infer_json_countries(
        spark,
        write_data_dir(tmp_path, avro_topic=avro_messages, json_topic=json_messages),
    )
    expected = [(0, None, None), (1, "India", 60), (2, "India", 60), (3, "US", 3 * DAY)]
    assert (
        collect_sorted(inferred_df.select("msg_offset", "country", "seen_seconds"))
        == expected
    )


def test_dormant_account_erasure_is_complete_and_idempotent(spark, tmp_path):
    cutoff = seconds("2023-07-01")
    output_dir = str(tmp_path / "copy")
    data_dir = write_data_dir(
        tmp_path,
        login_events=[
            login(1, cutoff - 1),
            login(2, 0, received=cutoff),
            login(None, 0),
        ],
        avro_topic=[make_message(0, VALUE), make_message(1, b"junk")],
        json_topic=[
            make_json_login_message(0, "user01", ""),
            make_json_login_message(1, "user2", ""),
            make_json_login_message(2, "guest", ""),
        ],
        delivery_reports=[(0, 0, 0, None, VALUE, epoch_to_datetime(cutoff))],
        index_docs=[
            (0, "user_monthly", "1:2023-01", None, epoch_to_datetime(cutoff)),
            (1, "monthly", "1:", None, epoch_to_datetime(0)),
        ],
    )
    report = collect_sorted(
        accounts.erase_dormant_accounts(spark, data_dir, output_dir)
    )
    assert {row[1:] for row in report} == {(1, 1, 0), (2, 1, 1), (None, 1, 1)}
    assert {table_name for table_name, user_id, _, _ in report if user_id == 1} == set(
        PERSONAL_TABLES
    )
    assert (
        collect_sorted(read_table(spark, output_dir, "json_topic"))
        == collect_sorted(read_table(spark, data_dir, "json_topic"))[1:]
    )
    assert collect_sorted(accounts.erase_dormant_accounts(spark, output_dir)) == [
        row for row in report if row[1] != 1
    ]
