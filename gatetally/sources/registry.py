"""Versioned Avro schemas, loaded once at job startup. They are configuration and do not grow with data volume."""

from __future__ import annotations

import json
import ssl
import urllib.request
from collections.abc import Mapping
from dataclasses import astuple, dataclass
from functools import cached_property
from pathlib import Path

import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from gatetally.sources.tables import SCHEMAS, read_table

DEFAULT_TOPIC = "logins"

# Maps the Avro types used in login records to Spark SQL types.
SPARK_TYPES = {"int": "int", "long": "bigint", "string": "string"}

_TIMEOUT_SECONDS = 30


@dataclass(frozen=True)
class Field:
    """A field of a flat Avro record. ``default`` is None if the schema declares no default."""

    name: str
    kind: str
    default: int | str | None = None

    @property
    def spark_type(self) -> str:
        """The Spark SQL type for this field."""
        return SPARK_TYPES[self.kind]


@dataclass(frozen=True)
class RecordSchema:
    """A schema version registered under a subject."""

    schema_id: int
    subject: str
    version: int
    text: str

    @classmethod
    def from_file(
        cls, path: str | Path, schema_id: int, subject: str, version: int = 1
    ) -> RecordSchema:
        """Load a schema from an ``.avsc`` file."""
        return cls(schema_id, subject, version, Path(path).read_text(encoding="utf-8"))

    @cached_property
    def fields(self) -> tuple[Field, ...]:
        """The fields in wire order.

        Logical types are ignored: login timestamps are annotated as milliseconds but contain seconds,
        so the caller must always choose the unit.
        """
        parsed_schema = json.loads(self.text)
        if not isinstance(parsed_schema, dict) or parsed_schema.get("type") != "record":
            raise ValueError(f"schema {self.schema_id} is not a record")
        return tuple(self._field(field_def) for field_def in parsed_schema["fields"])

    @property
    def is_flat(self) -> bool:
        """Whether this is a record using only types in ``SPARK_TYPES``, as ``fields`` requires."""
        try:
            return self.fields is not None
        except ValueError:
            return False

    def _field(self, field_def: dict) -> Field:
        avro_type = field_def["type"]
        if isinstance(avro_type, dict):
            avro_type = avro_type["type"]
        if not isinstance(avro_type, str) or avro_type not in SPARK_TYPES:
            raise ValueError(
                f"field {field_def['name']!r} of schema {self.schema_id} is no int, long or string; "
                "use the spark-avro package for other types"
            )
        return Field(field_def["name"], avro_type, field_def.get("default"))


@dataclass(frozen=True)
class Registry:
    """The schemas available to a job run, and the topic whose subjects the job uses."""

    schemas: tuple[RecordSchema, ...]
    topic: str = DEFAULT_TOPIC

    @classmethod
    def from_table(cls, schema_versions: DataFrame) -> Registry:
        """Load a registry from a DataFrame with the ``schema_versions`` columns."""
        schemas_df = schema_versions.select(
            "schema_id", "subject", "schema_version", "schema_text"
        )
        return cls(tuple(RecordSchema(*row) for row in sorted(schemas_df.collect())))

    @classmethod
    def from_url(
        cls,
        url: str,
        headers: Mapping[str, str] | None = None,
        ca_file: str | None = None,
    ) -> Registry:
        """Fetch all Avro schemas from a schema registry service."""
        ssl_context = ssl.create_default_context(cafile=ca_file)

        def fetch_page(offset: int) -> list[dict]:
            request = urllib.request.Request(
                f"{url.rstrip('/')}/schemas?offset={offset}",
                headers=dict(headers or {}),
            )
            with urllib.request.urlopen(
                request, timeout=_TIMEOUT_SECONDS, context=ssl_context
            ) as response:
                return json.load(response)

        entries: list[dict] = []
        while page := fetch_page(len(entries)):
            entries += page
        return cls(
            tuple(
                RecordSchema(
                    entry["id"], entry["subject"], entry["version"], entry["schema"]
                )
                for entry in entries
                if entry.get("schemaType", "AVRO") == "AVRO"
            )
        )

    @property
    def key_subject(self) -> str:
        """The subject name for the topic's key schemas."""
        return f"{self.topic}-key"

    @property
    def value_subject(self) -> str:
        """The subject name for the topic's value schemas."""
        return f"{self.topic}-value"

    @property
    def schema_ids(self) -> list[int]:
        """The schema ids across all subjects."""
        return [schema.schema_id for schema in self.schemas]

    def versions(self, subject: str) -> list[RecordSchema]:
        """Return a subject's schema versions, newest first."""
        subject_schemas = (
            schema for schema in self.schemas if schema.subject == subject
        )
        return sorted(subject_schemas, key=lambda schema: schema.version, reverse=True)

    def latest(self, subject: str) -> RecordSchema:
        """Return a subject's latest schema version."""
        versions = self.versions(subject)
        if not versions:
            raise LookupError(f"no schema is registered under {subject!r}")
        return versions[0]

    def register(self, subject: str, schema_text: str) -> tuple[Registry, RecordSchema]:
        """Register a schema and return the resulting registry and the registered schema.

        A schema already registered under the subject keeps its id, regardless of JSON formatting.
        A new schema becomes the subject's next version, with an id that is unique across subjects.
        """
        versions = self.versions(subject)
        for existing_schema in versions:
            if json.loads(existing_schema.text) == json.loads(schema_text):
                return self, existing_schema
        used_ids = {0, *self.schema_ids}
        schema_id = max({(used_id + 1) % 2**32 for used_id in used_ids} - used_ids)
        new_schema = RecordSchema(
            schema_id, subject, versions[0].version + 1 if versions else 1, schema_text
        )
        return Registry((*self.schemas, new_schema), self.topic), new_schema

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Return the schemas as a DataFrame with the ``schema_versions`` columns."""
        return spark.createDataFrame(
            pd.DataFrame(map(astuple, self.schemas)), SCHEMAS["schema_versions"]
        ).coalesce(1)


def builtin_registry(topic: str = DEFAULT_TOPIC) -> Registry:
    """Load the bundled login key and value schemas (ids 1 and 2) for a topic that has no registry yet."""
    schema_dir = Path(__file__).parent / "schemas"
    key_schema = RecordSchema.from_file(schema_dir / "key.avsc", 1, f"{topic}-key")
    value_schema = RecordSchema.from_file(
        schema_dir / "value.avsc", 2, f"{topic}-value"
    )
    return Registry((key_schema, value_schema), topic)


def read_registry(spark: SparkSession, data_dir: str) -> Registry:
    """Load the registry from the ``schema_versions`` table in ``data_dir``."""
    return Registry.from_table(read_table(spark, data_dir, "schema_versions"))
