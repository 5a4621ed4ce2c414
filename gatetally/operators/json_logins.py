"""Encode and decode logins as unkeyed JSON messages with a user label, ISO timestamp and browser, but no country."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatetally.functions import times
from gatetally.functions.columns import with_column_evaluated_once
from gatetally.functions.json_objects import json_members, json_string, json_values
from gatetally.functions.text import UNKNOWN_COUNTRY, user_label, user_number

# Maps each JSON login field to its column name, in serialization order.
FIELD_TO_COLUMN = {
    "user_id": "user_label",
    "timestamp": "time_text",
    "browser_info": "browser_info",
}

_MAYBE_NON_STRING_PATTERN = r"^(?:[-\d\[{]|true\z|false\z)"


def decode_values(messages: DataFrame) -> DataFrame:
    """Parse each message value into its JSON fields and ``login_date``, setting ``reason`` if there is no date.

    The date is taken as written in the timestamp. No rows are dropped: unparseable fields become NULL.
    The possible reasons are ``empty``, ``not_object``, ``no_timestamp`` and ``bad_date``.
    """
    parsed = with_column_evaluated_once(
        messages, "_login", json_members("msg_value", list(FIELD_TO_COLUMN))
    )
    flattened = parsed.withColumns(
        {column: F.col("_login")[field] for field, column in FIELD_TO_COLUMN.items()}
    )
    reason = (
        F.when(F.col("login_date").isNotNull(), None)
        .when(F.coalesce(F.length("msg_value"), F.lit(0)) == 0, "empty")
        .when(F.col("_login").isNull(), "not_object")
        .when(F.col("time_text").isNull(), "no_timestamp")
        .otherwise("bad_date")
    )
    with_date = flattened.withColumn("login_date", times.text_to_date("time_text"))
    return with_date.withColumn("reason", reason).drop("_login")


def to_records(messages: DataFrame) -> DataFrame:
    """Convert each message value to typed login columns, setting ``reason`` if conversion fails.

    Unlike counting, conversion requires every field to be valid: a user label with a numeric id, a
    full date and time, and a browser given as a JSON string.
    """
    browser = F.when(
        ~F.col("browser_info").rlike(_MAYBE_NON_STRING_PATTERN), F.col("browser_info")
    ).when(
        F.col("browser_info").isNotNull(),
        json_string(json_values("msg_value", ["browser_info"])["browser_info"]),
    )
    fields = F.struct(
        user_number("user_label").alias("user_id"),
        times.text_to_epoch_seconds("time_text").alias("epoch_seconds"),
        browser.alias("browser_info"),
        F.lit(UNKNOWN_COUNTRY).alias("country"),
    )
    records = with_column_evaluated_once(
        decode_values(messages), "_record", fields
    ).select(*messages.columns, "_record.*")
    reason = (
        F.when(F.col("epoch_seconds").isNull(), "bad_timestamp")
        .when(F.col("user_id").isNull(), "bad_user_id")
        .when(F.col("browser_info").isNull(), "bad_browser_info")
    )
    return records.withColumn("reason", reason)


def validate(logins: DataFrame) -> DataFrame:
    """Set ``reason`` on login records that cannot be serialized as JSON logins."""
    reason = (
        F.when(F.col("user_id").isNull(), "missing_user_id")
        .when(F.col("epoch_seconds").isNull(), "missing_timestamp")
        .when(~times.is_valid_epoch("epoch_seconds"), "bad_timestamp")
    )
    return logins.withColumn("reason", reason)


def with_json_fields(logins: DataFrame) -> DataFrame:
    """Add ``user_label`` and ``time_text``: the user id and timestamp in the JSON login format."""
    return logins.withColumns(
        {
            "user_label": user_label("user_id"),
            "time_text": times.format_iso_timestamp(
                times.epoch_to_timestamp("epoch_seconds")
            ),
        }
    )


def encode_messages(logins: DataFrame) -> DataFrame:
    """Serialize valid logins as JSON into ``msg_value`` and set ``msg_key`` to NULL."""
    payload = F.struct(
        *[F.col(column).alias(field) for field, column in FIELD_TO_COLUMN.items()]
    )
    return with_json_fields(logins).withColumns(
        {
            "msg_key": F.lit(None).cast("binary"),
            "msg_value": F.to_json(payload, {"ignoreNullFields": "false"}).cast(
                "binary"
            ),
        }
    )
