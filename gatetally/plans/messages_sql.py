"""DuckDB reference queries for the plans in ``messages``."""

from gatetally.plans.audits_sql import DELIVERY_RECONCILIATION
from gatetally.plans.shared_sql import (
    AVRO_KEYS,
    AVRO_LOGINS,
    CONVERTED_JSON_LOGINS,
    CURRENT_COMMITS,
    JSON_LOGINS,
    KEY_HEX,
    TIMED_JSON_LOGINS,
    USER_LOGINS,
    VALUE_HEX,
    frame_error_reason,
    framed_records,
)

_JSON_MEMBERS = """
'user' || user_id AS user_label, strftime(login_time, '%Y-%m-%dT%H:%M:%SZ') AS time_text, browser_info
"""
_JSON_PAYLOAD = """
json_object('user_id', user_label, 'timestamp', time_text, 'browser_info', browser_info)::VARCHAR AS payload,
user_label, time_text, browser_info
"""

# The bytes that ``publish_avro_logins`` sends. Partitions and offsets are omitted because the publisher assigns them.
PUBLISHED_AVRO_BYTES = f"""
SELECT {KEY_HEX} AS key_hex, {VALUE_HEX} AS value_hex
FROM (SELECT * REPLACE (coalesce(country, 'null') AS country) FROM login_events)
WHERE user_id BETWEEN -2147483648 AND 2147483647 AND epoch_seconds IS NOT NULL AND browser_info IS NOT NULL
"""

PUBLISH_JSON_LOGINS = (
    f"SELECT {_JSON_PAYLOAD} FROM (SELECT {_JSON_MEMBERS} FROM {USER_LOGINS})"
)

RESEND_UNDELIVERED_LOGINS = f"""
SELECT {KEY_HEX} AS key_hex, value_hex
FROM ({DELIVERY_RECONCILIATION})
JOIN (
    SELECT hex(payload) AS value_hex, coalesce(fields['country'], 'null') AS country
    FROM {framed_records("delivery_reports", "msg_value", "logins-value")}
) USING (value_hex)
"""

MIGRATE_JSON_TO_AVRO = f"""
SELECT partition_id, msg_offset, {KEY_HEX} AS key_hex, {VALUE_HEX} AS value_hex FROM {CONVERTED_JSON_LOGINS}
"""

BRIDGE_AVRO_TO_JSON = f"""
SELECT partition_id, msg_offset, {_JSON_PAYLOAD}
FROM (SELECT partition_id, msg_offset, {_JSON_MEMBERS} FROM {AVRO_LOGINS} WHERE month IS NOT NULL)
"""

CONSUME_KEYED_LOGINS = rf"""
SELECT partition_id, msg_offset, key_country AS country, user_id, epoch_seconds, browser_info,
       'login_event_value record ' || key_country || ': user_id: ' || user_id
       || e'\n\ttimestamp: ' || epoch_seconds || e'\n\tbrowser_info: ' || browser_info || e'\n' AS event_text
FROM {AVRO_LOGINS} JOIN {AVRO_KEYS} USING (msg_key)
"""

CONSUME_FROM_BROKER_GROUP = f"""
SELECT rendered.* FROM ({CONSUME_KEYED_LOGINS}) rendered
LEFT JOIN (SELECT * FROM {CURRENT_COMMITS} WHERE consumer_group = 'monthly_counter') USING (partition_id)
WHERE coalesce(msg_offset >= next_offset, true)
"""

CONFIRM_BROKER_DELIVERIES = """
WITH checked AS (
    SELECT CASE WHEN user_id IS NULL THEN 'missing_user_id'
                WHEN user_id NOT BETWEEN -2147483648 AND 2147483647 THEN 'bad_user_id'
                WHEN epoch_seconds IS NULL THEN 'missing_timestamp'
                WHEN browser_info IS NULL THEN 'missing_browser_info' END AS cause,
           user_id, epoch_seconds, browser_info, country
    FROM login_events
)
SELECT 'rejected' AS outcome, *, count(*) AS sends FROM checked WHERE cause IS NOT NULL GROUP BY ALL
UNION ALL BY NAME
SELECT 'confirmed' AS outcome, count(*) AS sends FROM checked WHERE cause IS NULL HAVING count(*) > 0
"""

REPAIR_AVRO_TOPIC = f"""
SELECT partition_id, msg_offset, {KEY_HEX} AS key_hex, {VALUE_HEX} AS value_hex, month IS NULL AS time_repaired
FROM (
    SELECT * REPLACE (
        IF(month IS NULL, epoch_seconds // 1000 - (epoch_seconds % 1000 < 0)::INTEGER, epoch_seconds) AS epoch_seconds
    ) FROM {AVRO_LOGINS}
)
WHERE month IS NOT NULL OR abs(epoch_seconds::HUGEINT * 1000000 - epoch_us(msg_time)) <= 366 * 86400000000
"""

INFER_JSON_COUNTRIES = f"""
SELECT partition_id, msg_offset, asked.user_id, epoch_seconds, seen.country, seen_seconds
FROM {TIMED_JSON_LOGINS} asked
ASOF LEFT JOIN (
    SELECT user_id, epoch_seconds AS seen_seconds, min(country) AS country
    FROM {AVRO_LOGINS} WHERE month IS NOT NULL AND country NOT IN ('', 'null') GROUP BY ALL
) seen ON asked.user_id = seen.user_id AND epoch_seconds >= seen_seconds
"""

STREAM_DISTINCT_LOGINS = (
    f"SELECT DISTINCT user_id, epoch_seconds, browser_info, country FROM {AVRO_LOGINS}"
)

ARCHIVE_AVRO_TOPIC = """
SELECT strftime(msg_time AT TIME ZONE 'UTC', '%Y-%m') AS msg_month, partition_id, count(*) AS messages,
       min(msg_offset) AS first_offset, max(msg_offset) AS last_offset,
       coalesce(sum(octet_length(msg_key)), 0)::BIGINT AS key_bytes,
       coalesce(sum(octet_length(msg_value)), 0)::BIGINT AS value_bytes
FROM avro_topic GROUP BY ALL
"""

UNFRAME_MESSAGES = """
SELECT partition_id, msg_offset,
       CASE WHEN digits IS NULL THEN 'missing' WHEN length(digits) < 10 THEN 'short'
            WHEN left(digits, 2) <> '00' THEN 'bad_magic' ELSE 'framed' END AS frame_status,
       CASE WHEN digits <> '' THEN ('0x' || left(digits, 2))::INTEGER END AS magic,
       CASE WHEN frame_status = 'framed' THEN ('0x' || substr(digits, 3, 8))::BIGINT END AS schema_id,
       CASE WHEN frame_status = 'framed' THEN substr(digits, 11) END AS body_hex
FROM (SELECT *, hex(msg_value) AS digits FROM avro_topic)
"""

DECODE_AVRO_EVENTS = f"""
SELECT partition_id, msg_offset, schema_version, user_id, epoch_seconds, browser_info, country, month
FROM {AVRO_LOGINS} JOIN schema_versions USING (schema_id)
"""

DECODE_JSON_EVENTS = f"""
SELECT partition_id, msg_offset, user_label, time_text, browser_info, login_date, month FROM {JSON_LOGINS}
"""

AVRO_DEAD_LETTERS = f"""
SELECT partition_id, msg_offset,
       IF(epoch_seconds IS NULL, {frame_error_reason("msg_value", "logins-value")}, 'bad_time') AS reason,
       hex(msg_value) AS value_hex
FROM avro_topic
LEFT JOIN (SELECT partition_id, msg_offset, epoch_seconds, month FROM {AVRO_LOGINS})
    USING (partition_id, msg_offset)
WHERE month IS NULL
"""

JSON_DEAD_LETTERS = f"""
SELECT partition_id, msg_offset,
       CASE WHEN coalesce(octet_length(msg_value), 0) = 0 THEN 'empty' WHEN object IS NULL THEN 'not_object'
            WHEN time_text IS NULL THEN 'no_timestamp' ELSE 'bad_date' END AS reason,
       hex(msg_value) AS value_hex
FROM {JSON_LOGINS} WHERE month IS NULL
"""
