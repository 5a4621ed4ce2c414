"""Batch jobs that write logins to topics. Rows that cannot be sent are quarantined, never dropped."""

from __future__ import annotations

import re
import time
from pathlib import Path

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatetally.operators import avro, avro_logins, deliveries, json_logins
from gatetally.operators.logins import LOGIN_FIELDS, filter_valid, rejected
from gatetally.sinks.tables import Table
from gatetally.sources.registry import Registry
from gatetally.sources.topics import Topic


class DeliveryError(RuntimeError):
    """Raised when values published to a topic cannot be decoded."""


def publish_avro(
    logins: DataFrame,
    registry: Registry,
    topic: Topic,
    quarantine: Table,
    batch_id: str | None = None,
    confirm: bool = True,
) -> None:
    """Publish logins as framed Avro keyed by country, using the latest schemas.

    If ``confirm`` is true, the delivered messages are read back to verify that they decode. Passing a
    ``batch_id`` makes the call safe to retry after a failure.
    """
    validated = avro_logins.validate(logins, registry)
    quarantine.append(rejected(validated), batch_id)
    delivered = topic.publish(
        avro_logins.encode_messages(filter_valid(validated), registry), batch_id
    )
    if confirm and (
        corrupt_count := rejected(
            avro_logins.decode_values(delivered, registry)
        ).count()
    ):
        raise DeliveryError(
            f"{corrupt_count} values published to {topic.name} do not decode"
        )


def schemas_from_files(
    key_file: str | Path,
    value_file: str | Path,
    registry: Registry,
    schema_table: Table | None = None,
) -> Registry:
    """Load key and value ``.avsc`` files into a registry for publishing, with schema IDs that consumers can resolve.

    Schemas missing from ``registry`` are added to ``schema_table`` for the topic's consumers, preserving
    those added by earlier calls. Without a ``schema_table``, both schemas must already be registered.
    """
    merged = registry
    if schema_table and schema_table.exists():
        merged = Registry(
            tuple(
                {*registry.schemas, *Registry.from_table(schema_table.read()).schemas}
            ),
            registry.topic,
        )
        if len({(schema.schema_id, schema.text) for schema in merged.schemas}) > len(
            set(merged.schema_ids)
        ):
            raise ValueError(
                f"the registry has since given an id in {schema_table.path} to another schema"
            )
    merged, key_schema = merged.register(
        merged.key_subject, Path(key_file).read_text(encoding="utf-8")
    )
    merged, value_schema = merged.register(
        merged.value_subject, Path(value_file).read_text(encoding="utf-8")
    )
    if schema_table:
        merged = Registry.from_table(
            schema_table.replace(merged.to_table(schema_table.spark))
        )
    elif merged != registry:
        raise LookupError(
            "a schema file is not registered; register it, or name a table for the new schemas"
        )
    return Registry(
        tuple(
            schema for schema in merged.schemas if schema in (key_schema, value_schema)
        ),
        registry.topic,
    )


def publish_and_report(
    logins: DataFrame, registry: Registry, topic: Topic
) -> DataFrame:
    """Publish logins as Avro, then reconcile them against the topic to report delivery outcomes.

    A partial write failure is not raised: its error becomes the ``cause`` of every message missing from
    the topic. Returns a ``sends`` count for each ``rejected``, ``failed`` or ``undecodable`` login, plus a
    single row counting all ``confirmed`` sends.
    """
    validated = avro_logins.validate(logins, registry)
    messages = avro_logins.encode_messages(filter_valid(validated), registry)
    start_time = time.time()
    cause = "lost"
    try:
        topic.publish(messages)
    except AnalysisException:
        raise
    except (Py4JJavaError, PySparkException) as error:
        cause = [
            type(error).__name__,
            *re.findall(r"(\w+(?:Exception|Error)): ", str(error)),
        ][-1]
    rejections = rejected(validated).select(
        *LOGIN_FIELDS,
        F.lit("rejected").alias("outcome"),
        F.col("reason").alias("cause"),
        F.lit(1).alias("sends"),
    )
    outcomes = deliveries.reconcile_sends(
        messages, topic.read_since(start_time), registry, cause
    ).unionByName(rejections)
    login_columns = [
        F.when(F.col("outcome") != "confirmed", F.col(name)).alias(name)
        for name in LOGIN_FIELDS
    ]
    return outcomes.groupBy("outcome", "cause", *login_columns).agg(
        F.sum("sends").alias("sends")
    )


def publish_json(
    logins: DataFrame, topic: Topic, quarantine: Table, batch_id: str | None = None
) -> None:
    """Publish logins as unkeyed JSON. Blocks until every message is stored."""
    validated = json_logins.validate(logins)
    quarantine.append(rejected(validated), batch_id)
    topic.publish(
        json_logins.encode_messages(filter_valid(validated)), batch_id, keyed=False
    )


def resend(
    sends: DataFrame,
    registry: Registry,
    topic: Topic,
    quarantine: Table,
    batch_id: str | None = None,
) -> None:
    """Republish the ``msg_value`` of failed or lost sends, byte for byte.

    Delivery reports do not include the key, so it is rebuilt from the value's country. Undecodable values
    are quarantined here, since they would only be dead-lettered downstream.
    """
    decoded = avro_logins.decode_values(sends, registry)
    quarantine.append(rejected(decoded).select(*sends.columns, "reason"), batch_id)
    topic.publish(
        avro.encode(
            filter_valid(decoded), registry.latest(registry.key_subject), "msg_key"
        ),
        batch_id,
    )
