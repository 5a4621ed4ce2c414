"""Elasticsearch sink built on the ``elasticsearch-spark`` connector."""

from __future__ import annotations

import os
from collections.abc import Mapping, Sequence
from urllib.parse import parse_qsl, urlsplit

from pyspark.sql import DataFrame, SparkSession

FORMAT = "org.elasticsearch.spark.sql"

# Credentials are read from these environment variables, never from code or a URL.
CREDENTIAL_ENV_VARS = {
    "es.net.http.auth.user": "SEARCH_INDEX_USER",
    "es.net.http.auth.pass": "SEARCH_INDEX_PASSWORD",
}


class SearchIndex:
    """An Elasticsearch index that jobs can use in place of a Parquet table.

    ``url`` is ``https://host:port/index``. Its query string may contain additional connector options,
    such as ``es.net.ssl.cert.allow.self.signed=true``, and the connector also honours ``spark.es.*``
    session settings. ``key`` optionally names the column to use as the document id.
    """

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        key: Sequence[str] = (),
        environment: Mapping[str, str] = os.environ,
    ):
        parsed_url = urlsplit(url)
        if parsed_url.username or parsed_url.password:
            raise ValueError(
                f"give credentials in {' and '.join(CREDENTIAL_ENV_VARS.values())}"
            )
        if len(key) > 1:
            raise ValueError("a document id is the value of a single column")
        self.spark = spark
        self.key = list(key)
        self.options = {
            "es.nodes": parsed_url.hostname,
            "es.port": str(parsed_url.port or 9200),
            "es.nodes.wan.only": "true",
            "es.net.ssl": str(parsed_url.scheme == "https").lower(),
            "es.resource": parsed_url.path.strip("/"),
            "es.index.auto.create": "true",
            **{"es.mapping.id": column for column in key},
            **dict(parse_qsl(parsed_url.query)),
            **{
                option: environment[name]
                for option, name in CREDENTIAL_ENV_VARS.items()
                if name in environment
            },
        }

    def upsert(self, rows: DataFrame, batch: str | None = None) -> None:
        """Insert or replace documents by key. This is idempotent, so ``batch`` is unused."""
        rows.write.format(FORMAT).options(**self.options).mode("append").save()

    def replace(self, rows: DataFrame, batch: str | None = None) -> None:
        """Overwrite the index with ``rows``."""
        rows.write.format(FORMAT).options(**self.options).mode("overwrite").save()

    def read(self) -> DataFrame:
        """Read the documents currently in the index."""
        return self.spark.read.format(FORMAT).options(**self.options).load()
