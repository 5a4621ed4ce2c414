"""Test publishing logins to topics and migrating them between topics."""

import json
from collections import defaultdict

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from gatetally import publishing
from gatetally.operators import avro_logins, json_logins
from gatetally.plans import messages, messages_sql
from gatetally.sinks.tables import Table
from gatetally.sources.tables import read_table, stream_table
from gatetally.sources.topics import ParquetTopic
from tests.builders import (
    KEY_ID,
    REGISTRY,
    SCHEMA_VERSIONS,
    add_file,
    make_df,
    login,
    make_record_schema,
)
from tests.comparison import assert_matches_sql, assert_same_table, collect_sorted


@pytest.fixture
def topic(spark, tmp_path):
    return ParquetTopic(spark, str(tmp_path / "topic"), partitions=3)


@pytest.fixture
def quarantine(spark, tmp_path):
    return Table(spark, str(tmp_path / "quarantine"))


def assert_contiguous_offsets_and_one_partition_per_key(offsets_df):
    offsets_by_partition = defaultdict(list)
    partitions_by_key = defaultdict(set)
    for partition, offset, key in offsets_df.collect():
        offsets_by_partition[partition].append(offset)
        partitions_by_key[key].add(partition)
    assert all(
        sorted(offsets) == list(range(len(offsets)))
        for offsets in offsets_by_partition.values()
    )
    assert all(len(partitions) == 1 for partitions in partitions_by_key.values())


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_every_record_is_published_or_quarantined(
    spark, request, tmp_path, quarantine, tables
):
    data_dir = request.getfixturevalue(tables)
    published_df = messages.publish_avro_logins(spark, data_dir, str(tmp_path))
    assert_matches_sql(
        published_df.select("key_hex", "value_hex"),
        data_dir,
        messages_sql.PUBLISHED_AVRO_BYTES,
    )
    assert_contiguous_offsets_and_one_partition_per_key(
        published_df.select("partition_id", "msg_offset", "key_hex")
    )
    assert (
        published_df.count() + quarantine.read().count()
        == read_table(spark, data_dir, "login_events").count()
    )


def test_publish_continues_offsets_and_is_idempotent_per_batch(
    spark, topic, quarantine
):
    rows = [login(1, 5)] * 300 + [
        login(user, 5, country=f"country {user % 7}") for user in range(100)
    ]
    logins = make_df(spark, rows, "login_events").repartition(5)
    spain_logins = logins.filter(F.col("country") == "Spain")
    for batch_id, batch_df in (
        ("mon", logins),
        ("tue", spain_logins),
        ("tue", logins),
        ("wed", logins),
        ("thu", logins),
    ):
        publishing.publish_avro(batch_df, REGISTRY, topic, quarantine, batch_id)
    assert topic.read().count() == 1500
    assert_contiguous_offsets_and_one_partition_per_key(
        topic.read().select("partition_id", "msg_offset", "msg_key")
    )


@pytest.mark.parametrize(
    "plan", [messages.publish_avro_logins, messages.publish_json_logins]
)
def test_publish_recovers_from_crash_and_next_run_appends(
    spark, tmp_path, monkeypatch, quarantine, plan
):
    def crash(*_):
        raise OSError("simulated crash")

    add_file(tmp_path, "schema_versions", SCHEMA_VERSIONS)
    add_file(tmp_path, "login_events", [login(1, 5), login(None, 5)])
    with monkeypatch.context() as patched, pytest.raises(
        OSError, match="simulated crash"
    ):
        patched.setattr(ParquetTopic, "mirror", crash)
        plan(spark, str(tmp_path), str(tmp_path))
    for expected_count in (1, 2):
        assert (
            plan(spark, str(tmp_path), str(tmp_path)).count()
            == quarantine.read().count()
            == expected_count
        )


def test_publish_json_continues_offsets_without_materializing(
    spark, topic, quarantine, monkeypatch
):
    monkeypatch.delattr("gatetally.storage.materialize")
    logins = make_df(spark, [login(1, 5)] * 50, "login_events")
    for num_partitions in (2, 5, 3):
        publishing.publish_json(logins.repartition(num_partitions), topic, quarantine)
    assert topic.read().count() == 150
    assert_contiguous_offsets_and_one_partition_per_key(
        topic.read().select("partition_id", "msg_offset", "partition_id")
    )


def test_schemas_from_files_reuses_ids_and_registers_new_schemas_once(
    spark, tmp_path, topic, quarantine
):
    files = (tmp_path / "key.avsc", tmp_path / "value.avsc")
    schema_table = Table(spark, str(tmp_path / "schemas"))
    files[0].write_text(
        json.dumps(
            json.loads(REGISTRY.latest("logins-key").text), indent=4, sort_keys=True
        )
    )
    files[1].write_text(make_record_schema(("timestamp", "long"), ("device", "string")))
    with pytest.raises(LookupError, match="not registered"):
        publishing.schemas_from_files(*files, REGISTRY)
    for _ in range(2):
        registry = publishing.schemas_from_files(*files, REGISTRY, schema_table)
        assert [(schema.schema_id, schema.version) for schema in registry.schemas] == [
            (KEY_ID, 1),
            (3_000_000_001, 4),
        ]
        assert schema_table.read().count() == len(SCHEMA_VERSIONS) + 1
    publishing.publish_avro(
        make_df(spark, [login(1, 5)], "login_events"), registry, topic, quarantine
    )
    assert collect_sorted(quarantine.read().select("reason")) == [("missing_device",)]


def test_stream_is_published_in_micro_batches(
    spark, awkward_dir, topic, quarantine, run
):
    logins = stream_table(spark, awkward_dir, "login_events", maxFilesPerTrigger="1")
    run.each_batch(
        logins,
        lambda df, batch_id: publishing.publish_avro(
            df, REGISTRY, topic, quarantine, batch_id
        ),
    )
    published_df = topic.read().select(
        F.hex("msg_key").alias("key_hex"), F.hex("msg_value").alias("value_hex")
    )
    assert len(quarantine.commits()) == 2
    assert_matches_sql(published_df, awkward_dir, messages_sql.PUBLISHED_AVRO_BYTES)
    assert_contiguous_offsets_and_one_partition_per_key(
        topic.read().select("partition_id", "msg_offset", "msg_key")
    )


def test_task_retries_leave_no_offset_gaps_or_duplicates(spark, topic, quarantine):
    def fail_on_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("simulated loss of an executor")

    logins = make_df(
        spark,
        [login(user, 5, country=f"country {user % 7}") for user in range(200)],
        "login_events",
    )
    flaky_df = logins.repartition(2).mapInArrow(fail_on_first_attempt, logins.schema)
    publishing.publish_avro(flaky_df, REGISTRY, topic, quarantine)
    assert_contiguous_offsets_and_one_partition_per_key(
        topic.read().select("partition_id", "msg_offset", "msg_key")
    )
    users = avro_logins.decode_values(topic.read(), REGISTRY).select("user_id")
    assert collect_sorted(users) == [(user,) for user in range(200)]


def test_corrupted_values_raise_delivery_error(spark, topic, quarantine, monkeypatch):
    original_encode = avro_logins.encode_messages

    def encode_and_truncate(logins, registry):
        return original_encode(logins, registry).withColumn(
            "msg_value", F.substring("msg_value", 1, 7)
        )

    monkeypatch.setattr(avro_logins, "encode_messages", encode_and_truncate)
    with pytest.raises(publishing.DeliveryError, match="1 values"):
        publishing.publish_avro(
            make_df(spark, [login(1, 5)], "login_events"), REGISTRY, topic, quarantine
        )


def test_json_messages_have_no_key_and_preserve_null_browser(spark, topic, quarantine):
    rows = [
        login(7, 1_646_475_300, browser=None),
        login(None, 5),
        login(1, 2**62, received=0),
    ]
    publishing.publish_json(make_df(spark, rows, "login_events"), topic, quarantine)
    payload = (
        b'{"user_id":"user7","timestamp":"2022-03-05T10:15:00Z","browser_info":null}'
    )
    assert collect_sorted(topic.read().select("msg_key", "msg_value")) == [
        (None, payload)
    ]
    assert collect_sorted(quarantine.read().select("reason")) == [
        ("bad_timestamp",),
        ("missing_user_id",),
    ]


def test_json_decoder_rejects_avro_messages(spark, topic, quarantine):
    publishing.publish_avro(
        make_df(spark, [login(1, 5)], "login_events"), REGISTRY, topic, quarantine
    )
    assert collect_sorted(
        json_logins.decode_values(topic.read()).select("login_date", "reason")
    ) == [(None, "not_object")]


def test_json_to_avro_migration_is_idempotent(spark, awkward_dir, tmp_path, quarantine):
    messages.migrate_json_to_avro(spark, awkward_dir, str(tmp_path))
    migrated_df = messages.migrate_json_to_avro(spark, awkward_dir, str(tmp_path))
    assert_matches_sql(migrated_df, awkward_dir, messages_sql.MIGRATE_JSON_TO_AVRO)
    assert (
        migrated_df.count() + quarantine.read().count()
        == read_table(spark, awkward_dir, "json_topic").count()
    )


def test_archive_can_be_read_and_replayed_as_topic(spark, awkward_dir, tmp_path, run):
    messages.archive_avro_topic(spark, awkward_dir, str(tmp_path / "job"))
    archive = ParquetTopic(spark, str(tmp_path / "job/archive"))
    source_df = read_table(spark, awkward_dir, "avro_topic")
    assert (tmp_path / "job/archive/msg_month=2023-02").is_dir()
    assert_same_table(archive.read().toArrow(), source_df.toArrow())

    run.append_files(archive.stream(), str(tmp_path / "replayed"))
    assert_same_table(
        ParquetTopic(spark, str(tmp_path / "replayed")).read().toArrow(),
        source_df.toArrow(),
    )


def test_decoded_logins_are_partitioned_by_outcome_and_month(
    spark, awkward_dir, tmp_path
):
    decoded_df = messages.decode_avro_events(spark, awkward_dir, str(tmp_path))
    (snapshot,) = tmp_path.glob("logins/*-snapshot-*")
    quarantined_df = spark.read.parquet(str(snapshot / "outcome=quarantined"))
    assert (snapshot / "outcome=decoded/month=2023-02").is_dir()
    assert (
        decoded_df.count() + quarantined_df.count()
        == read_table(spark, awkward_dir, "avro_topic").count()
    )
