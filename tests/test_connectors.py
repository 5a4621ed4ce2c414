"""Tests for the requests that jobs make to Kafka, the schema registry and the search index.

No external service is contacted. Connector calls are recorded and served from Parquet, and all
hosts and credentials are fake.
"""

import io
import json
import urllib.request

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import DataFrameReader, DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from gatetally import endpoints, publishing
from gatetally.operators import avro_logins
from gatetally.plans import counting, indexes, messages
from gatetally.sinks import search
from gatetally.sinks.tables import Table
from gatetally.sources.topics import KafkaTopic
from tests.builders import (
    KEY_ID,
    LATEST_ID,
    REGISTRY,
    SCHEMA_VERSIONS,
    add_file,
    make_df,
    framed,
    epoch_to_datetime,
    login,
    seconds,
)
from tests.comparison import collect_sorted

KAFKA_TOPIC_URI = "kafka://broker.example:9092/logins"
KAFKA_RECORD_SCHEMA = "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp, timestampType int"


@pytest.fixture
def calls(monkeypatch, tmp_path):
    """Record each connector's read and write options, redirecting its I/O to a Parquet directory of the same name."""
    recorded_options = {}

    def patch_connectors(io_class, action):
        original_format = io_class.format
        original_options = io_class.options
        original_action = getattr(io_class, action)

        def record_format(self, name):
            self.connector = name if name in ("kafka", search.FORMAT) else None
            return original_format(self, "parquet" if self.connector else name)

        def record_options(self, **options):
            if not getattr(self, "connector", None):
                return original_options(self, **options)
            recorded_options.setdefault((self.connector, action), {}).update(options)
            return self

        def redirect_to_parquet(self):
            if self.connector == "kafka" and action == "load":
                self.schema(KAFKA_RECORD_SCHEMA)
            return original_action(
                self, self.connector and str(tmp_path / self.connector)
            )

        monkeypatch.setattr(io_class, "format", record_format)
        monkeypatch.setattr(io_class, "options", record_options)
        monkeypatch.setattr(io_class, action, redirect_to_parquet)

    patch_connectors(DataStreamReader, "load")
    patch_connectors(DataFrameReader, "load")
    patch_connectors(DataFrameWriter, "save")
    return recorded_options


@pytest.fixture
def registry_requests(monkeypatch):
    """Record requests to a mock schema registry that serves the subjects of the ``signins`` topic."""
    requests = []
    schemas = [
        {
            "id": schema_id,
            "subject": subject.replace("logins", "signins"),
            "version": version,
            "schema": text,
        }
        for schema_id, subject, version, text in SCHEMA_VERSIONS
    ]
    schemas.append(
        {
            "id": 77,
            "subject": "signins-value",
            "version": 9,
            "schema": "",
            "schemaType": "PROTOBUF",
        }
    )

    def fake_urlopen(request, **_):
        requests.append(request)
        offset = int(request.full_url.rpartition("=")[2])
        return io.StringIO(json.dumps(schemas[offset : offset + 3]))

    monkeypatch.setattr(urllib.request, "urlopen", fake_urlopen)
    return requests


def test_count_job_forwards_endpoints_tls_credentials_and_document_id(
    spark, tmp_path, monkeypatch, calls, registry_requests
):
    monkeypatch.setenv("BROKER_JAAS_CONFIG", "made-up-login")
    monkeypatch.setenv("SCHEMA_REGISTRY_USER_INFO", "made:up")
    monkeypatch.setenv("SEARCH_INDEX_USER", "analyst")
    monkeypatch.setenv("SEARCH_INDEX_PASSWORD", "made-up-password")
    value = framed(LATEST_ID, 1, seconds("2023-01-15"), "edge", "Spain")
    records = [
        (None, value, "signins", 0, offset, epoch_to_datetime(0), 0)
        for offset in range(2)
    ]
    make_df(spark, records, KAFKA_RECORD_SCHEMA).write.parquet(str(tmp_path / "kafka"))

    totals_df = counting.live_broker_to_search_index(
        spark,
        "unused",
        topic="kafka://a.example:9093,b.example:9093/signins?kafka.security.protocol=SASL_SSL&minPartitions=64",
        registry="https://registry.example/",
        index="https://search.example/monthly?es.net.ssl.cert.allow.self.signed=true",
    )

    assert collect_sorted(totals_df) == [("2023-01", 2)]
    assert calls["kafka", "load"] == {
        "kafka.bootstrap.servers": "a.example:9093,b.example:9093",
        "subscribe": "signins",
        "startingOffsets": "earliest",
        "maxRecordsPerPartition": "5000000",
        "minPartitions": "64",
        "kafka.security.protocol": "SASL_SSL",
        "kafka.sasl.jaas.config": "made-up-login",
    }
    assert [(request.full_url, request.headers) for request in registry_requests] == [
        (
            f"https://registry.example/schemas?offset={offset}",
            {"Authorization": "Basic bWFkZTp1cA=="},
        )
        for offset in (0, 3, 6)
    ]
    assert calls[search.FORMAT, "save"] == {
        "es.nodes": "search.example",
        "es.port": "9200",
        "es.nodes.wan.only": "true",
        "es.net.ssl": "true",
        "es.net.ssl.cert.allow.self.signed": "true",
        "es.net.http.auth.user": "analyst",
        "es.net.http.auth.pass": "made-up-password",
        "es.resource": "monthly",
        "es.mapping.id": "month",
        "es.index.auto.create": "true",
    }


def test_publish_to_kafka_sends_key_and_value(spark, tmp_path, calls):
    topic = endpoints.open_topic(
        spark, "kafka://broker.example:9092/logins", environment={}
    )
    quarantine = Table(spark, str(tmp_path / "quarantine"))
    publishing.publish_avro(
        make_df(spark, [login(1, 5)], "login_events"), REGISTRY, topic, quarantine
    )
    assert calls["kafka", "save"] == {
        "kafka.bootstrap.servers": "broker.example:9092",
        "topic": "logins",
    }
    expected_message = (
        framed(KEY_ID, "Spain"),
        framed(LATEST_ID, 1, 5, "edge", "Spain"),
    )
    assert collect_sorted(topic.read().select("msg_key", "msg_value")) == [
        expected_message
    ]


def test_publish_to_kafka_detects_corrupt_values(spark, tmp_path, monkeypatch, calls):
    original_encode = avro_logins.encode_messages
    logins_df = make_df(spark, [login(1, 5)], "login_events")
    monkeypatch.setattr(
        avro_logins,
        "encode_messages",
        lambda *args: original_encode(*args).withColumn(
            "msg_value", F.lit(framed(LATEST_ID))
        ),
    )
    topic = endpoints.open_topic(spark, KAFKA_TOPIC_URI)
    with pytest.raises(publishing.DeliveryError, match="1 values"):
        publishing.publish_avro(
            logins_df, REGISTRY, topic, Table(spark, str(tmp_path / "quarantine"))
        )
    assert calls["kafka", "load"].keys() >= {
        "startingTimestamp",
        "startingOffsetsByTimestampStrategy",
    }
    report_df = publishing.publish_and_report(logins_df, REGISTRY, topic)
    assert collect_sorted(report_df) == [
        ("undecodable", "bad_body", 1, 5, "edge", "Spain", 1)
    ]


def test_undelivered_messages_are_reported_with_cause(
    spark, tmp_path, monkeypatch, calls
):
    original_mirror = KafkaTopic.mirror

    def fail_after_partial_write(topic, messages_df, batch):
        original_mirror(topic, messages_df.filter("user_id = 1").limit(2), batch)
        raise PySparkException(
            "SparkException: job aborted. Caused by: NotEnoughReplicasException: made up"
        )

    monkeypatch.setattr(KafkaTopic, "mirror", fail_after_partial_write)
    add_file(tmp_path, "schema_versions", SCHEMA_VERSIONS)
    add_file(
        tmp_path, "login_events", [login(1, 5)] * 3 + [login(2, 5), login(None, 5)]
    )
    report_df = messages.confirm_broker_deliveries(
        spark, str(tmp_path), topic=KAFKA_TOPIC_URI
    )
    assert collect_sorted(report_df.select("outcome", "cause", "user_id", "sends")) == [
        ("confirmed", None, None, 2),
        ("failed", "NotEnoughReplicasException", 1, 1),
        ("failed", "NotEnoughReplicasException", 2, 1),
        ("rejected", "missing_user_id", None, 1),
    ]


@pytest.mark.parametrize(
    "plan", [messages.consume_from_broker_group, counting.resume_from_commits]
)
def test_kafka_read_starts_at_committed_group_offsets(spark, tmp_path, calls, plan):
    key = framed(KEY_ID, "Spain")
    value = framed(LATEST_ID, 1, 5, "edge", "Spain")
    make_df(
        spark,
        [(key, value, "logins", 0, 7, epoch_to_datetime(0), 0)],
        KAFKA_RECORD_SCHEMA,
    ).write.parquet(str(tmp_path / "kafka"))
    commits = [
        ("monthly_counter", 0, 9),
        ("monthly_counter", 0, 7),
        ("monthly_counter", 2, None),
        ("other", 1, 4),
    ]
    add_file(
        tmp_path,
        "offset_commits",
        [
            (commit_id, *commit, epoch_to_datetime(0))
            for commit_id, commit in enumerate(commits)
        ],
    )
    add_file(tmp_path, "schema_versions", SCHEMA_VERSIONS)

    assert (
        plan(
            spark, str(tmp_path), str(tmp_path), topic=f"{KAFKA_TOPIC_URI}?partitions=4"
        ).count()
        == 1
    )
    assert json.loads(calls["kafka", "load"]["startingOffsets"]) == {
        "logins": {"0": 7, "1": -2, "2": -2, "3": -2}
    }
    assert collect_sorted(
        Table(spark, str(tmp_path / "positions"))
        .read()
        .select("partition_id", "next_offset")
    ) == [(0, 8)]


@pytest.mark.parametrize(
    "plan", [messages.bridge_avro_to_json, messages.migrate_json_to_avro]
)
def test_conversions_write_same_messages_to_kafka_and_storage(
    spark, awkward_dir, calls, plan
):
    kafka_df, stored_df = (
        plan(spark, awkward_dir, topic=topic) for topic in (KAFKA_TOPIC_URI, None)
    )
    assert calls["kafka", "save"]["topic"] == "logins"
    assert collect_sorted(
        kafka_df.drop("partition_id", "msg_offset")
    ) == collect_sorted(stored_df.drop("partition_id", "msg_offset"))


def test_bulk_overwrite_index_sets_no_document_id(spark, awkward_dir, calls, capsys):
    stored_df = indexes.bulk_overwrite_index(
        spark, awkward_dir, "http://search.example:9201/logins"
    )
    options = calls[search.FORMAT, "save"]
    assert (
        options["es.port"],
        options["es.net.ssl"],
        options.get("es.mapping.id"),
    ) == ("9201", "false", None)
    assert "age" not in stored_df.columns
    assert "age: long" in capsys.readouterr().out


def test_rejects_credentials_in_url(spark):
    with pytest.raises(ValueError, match="SEARCH_INDEX_PASSWORD"):
        endpoints.open_store(spark, "https://analyst:made-up@search.example/monthly")
