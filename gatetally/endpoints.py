"""Open topics, registries and indexes by URL or path, so the same job works with files and live services."""

from __future__ import annotations

import base64
import os
from collections.abc import Mapping, Sequence
from urllib.parse import parse_qsl, urlsplit

from pyspark.sql import SparkSession

from gatetally.sinks.search import SearchIndex
from gatetally.sinks.tables import KeyedTable, Table
from gatetally.sources.registry import DEFAULT_TOPIC, Registry, builtin_registry
from gatetally.sources.tables import SCHEMAS
from gatetally.sources.topics import KafkaTopic, ParquetTopic, Topic

Index = KeyedTable | SearchIndex
Store = Table | KeyedTable | SearchIndex

# Environment variables for broker and schema registry credentials.
BROKER_AUTH_ENV_VAR = "BROKER_JAAS_CONFIG"
REGISTRY_AUTH_ENV_VAR = "SCHEMA_REGISTRY_USER_INFO"
REGISTRY_CA_ENV_VAR = "SCHEMA_REGISTRY_CA_FILE"

_WEB_SCHEMES = ("http", "https")


def open_topic(
    spark: SparkSession, location: str, environment: Mapping[str, str] = os.environ
) -> Topic:
    """Open the topic at ``kafka://host:port[,host:port]/name?option=value`` or at a Parquet path.

    The ``partitions`` option is the topic's partition count; all other options are passed to the connector.
    """
    url = urlsplit(location)
    if url.scheme != "kafka":
        return ParquetTopic(spark, location)
    options = dict(parse_qsl(url.query))
    num_partitions = int(options.pop("partitions", 0))
    if BROKER_AUTH_ENV_VAR in environment:
        options["kafka.sasl.jaas.config"] = environment[BROKER_AUTH_ENV_VAR]
    return KafkaTopic(spark, url.netloc, url.path.strip("/"), options, num_partitions)


def open_registry(
    spark: SparkSession,
    location: str,
    topic: str = DEFAULT_TOPIC,
    environment: Mapping[str, str] = os.environ,
) -> Registry:
    """Load a topic's schemas from an HTTP(S) schema registry, a Parquet table, or ``builtin``."""
    if location == "builtin":
        return builtin_registry(topic)
    if urlsplit(location).scheme in _WEB_SCHEMES:
        credentials = environment.get(REGISTRY_AUTH_ENV_VAR)
        headers = (
            {
                "Authorization": f"Basic {base64.b64encode(credentials.encode()).decode()}"
            }
            if credentials
            else {}
        )
        registry = Registry.from_url(
            location, headers, environment.get(REGISTRY_CA_ENV_VAR)
        )
    else:
        table = Table(spark, location, SCHEMAS["schema_versions"])
        schema_versions = (
            table.read()
            if table.exists()
            else spark.read.schema(table.schema).parquet(location)
        )
        registry = Registry.from_table(schema_versions)
    return Registry(registry.schemas, topic)


def open_store(
    spark: SparkSession,
    location: str,
    schema: str | None = None,
    key: Sequence[str] = (),
) -> Store:
    """Open the search index at an HTTP(S) URL or the Parquet table at a path."""
    if urlsplit(location).scheme in _WEB_SCHEMES:
        return SearchIndex(spark, location, key)
    return (
        KeyedTable(spark, location, schema, key)
        if key
        else Table(spark, location, schema)
    )
