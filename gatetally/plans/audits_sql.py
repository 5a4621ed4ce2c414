"""DuckDB reference queries for the plans in ``audits``."""

from gatetally.plans.shared_sql import (
    AVRO_KEYS,
    AVRO_LOGINS,
    AVRO_LOGINS_AS_LATEST,
    CONVERTED_JSON_LOGINS,
    CURRENT_COMMITS,
    IN_TIMESTAMP_RANGE,
    LOGIN_TIME,
    avro_records,
    frame_error_reason,
    framed_records,
    with_json_members,
)

_BOTH_TOPICS = """(
    SELECT 'avro_topic' AS source_table, * FROM avro_topic
    UNION ALL SELECT 'json_topic', * FROM json_topic
)"""
_FRAMES = """(
    SELECT *, msg_value AS payload, try_cast('0x' || substr(hex(msg_value), 3, 8) AS BIGINT) AS schema_id
    FROM avro_topic WHERE octet_length(msg_value) >= 5 AND left(hex(msg_value), 2) = '00'
)"""
_READABLE_AS_LATEST = (
    f"(SELECT partition_id, msg_offset, true AS readable FROM {AVRO_LOGINS_AS_LATEST})"
)
_REPORTS = "(SELECT DISTINCT * FROM delivery_reports)"

STRICT_DECODE_GATE = f"""
SELECT partition_id, first_bad_offset,
       count(*) FILTER (first_bad_offset IS NULL OR msg_offset < first_bad_offset) AS passed,
       count(*) - passed AS blocked, count(*) - count(readable) AS unreadable
FROM (
    SELECT *, min(msg_offset) FILTER (readable IS NULL) OVER (PARTITION BY partition_id) AS first_bad_offset
    FROM avro_topic LEFT JOIN {_READABLE_AS_LATEST} USING (partition_id, msg_offset)
) GROUP BY partition_id, first_bad_offset
"""

PAYLOAD_FORMAT_AUDIT = f"""
SELECT source_table,
       CASE WHEN coalesce(octet_length(msg_value), 0) = 0 THEN 'empty'
            WHEN octet_length(msg_value) >= 5 AND left(hex(msg_value), 2) = '00' THEN 'framed'
            WHEN object IS NOT NULL THEN 'json_object' ELSE 'other' END AS payload_format,
       count(*) AS messages, count(*) / sum(count(*)) OVER (PARTITION BY source_table) AS message_share
FROM {with_json_members(_BOTH_TOPICS, "try(decode(msg_value))")}
GROUP BY source_table, payload_format
"""

TOPIC_DECODE_AUDIT = f"""
SELECT key_status, value_status, count(*) AS messages, min(msg_time) AS first_sent, max(msg_time) AS last_sent
FROM (
    SELECT IF(key_country IS NULL, {frame_error_reason("msg_key", "logins-key")}, 'ok') AS key_status,
           IF(user_id IS NULL, {frame_error_reason("msg_value", "logins-value")}, 'ok') AS value_status, msg_time
    FROM avro_topic
    LEFT JOIN {AVRO_KEYS} USING (msg_key)
    LEFT JOIN (SELECT partition_id, msg_offset, user_id FROM {AVRO_LOGINS}) USING (partition_id, msg_offset)
) GROUP BY ALL
"""

SCHEMA_VERSION_USAGE = f"""
SELECT strftime(msg_time AT TIME ZONE 'UTC', '%Y-%m') AS msg_month, schema_id, subject, schema_version,
       count(*) AS messages, count(fields) AS readable_as_written, count(readable) AS readable_as_latest
FROM {_FRAMES}
LEFT JOIN schema_versions USING (schema_id)
LEFT JOIN {avro_records(_FRAMES)} USING (schema_id, payload)
LEFT JOIN {_READABLE_AS_LATEST} USING (partition_id, msg_offset)
GROUP BY ALL
"""

KEY_VALUE_MISMATCHES = f"""
SELECT partition_id, msg_offset,
       CASE WHEN msg_key IS NULL THEN 'missing_key' WHEN key_country IS NULL THEN 'bad_key'
            ELSE 'different_country' END AS problem,
       key_country, country AS value_country
FROM {AVRO_LOGINS} LEFT JOIN {AVRO_KEYS} USING (msg_key)
WHERE key_country IS DISTINCT FROM country
"""

DUAL_WRITE_RECONCILIATION = f"""
SELECT strftime({LOGIN_TIME}, '%Y-%m') AS month, count(*) FILTER (in_avro AND in_json) AS in_both,
       count(*) FILTER (in_json IS NULL) AS avro_only, count(*) FILTER (in_avro IS NULL) AS json_only
FROM (SELECT DISTINCT user_id, epoch_seconds, browser_info, true AS in_avro FROM {AVRO_LOGINS})
FULL JOIN (SELECT DISTINCT user_id, epoch_seconds, browser_info, true AS in_json FROM {CONVERTED_JSON_LOGINS})
    USING (user_id, epoch_seconds, browser_info)
WHERE {IN_TIMESTAMP_RANGE} GROUP BY ALL
"""

PREVIEW_JSON_TOPIC = """
SELECT partition_id, msg_offset, msg_time, try(decode(msg_value)) AS value_text,
       octet_length(msg_value)::INTEGER AS value_bytes
FROM json_topic QUALIFY row_number() OVER (PARTITION BY partition_id ORDER BY msg_offset DESC) <= 20
"""

OFFSET_GAPS = f"""
SELECT source_table, partition_id, lag(msg_offset) OVER in_order + 1 AS first_missing,
       msg_offset - 1 AS last_missing, msg_offset - first_missing AS missing_offsets,
       lag(msg_time) OVER in_order AS time_before, msg_time AS time_after
FROM {_BOTH_TOPICS}
WINDOW in_order AS (PARTITION BY source_table, partition_id ORDER BY msg_offset)
QUALIFY missing_offsets > 0
"""

PARTITION_KEY_SKEW = """
SELECT partition_id, sum(n)::BIGINT AS messages,
       coalesce(sum(n) FILTER (key_hex IS NULL), 0)::BIGINT AS keyless, count(key_hex) AS distinct_keys,
       first(key_hex ORDER BY n DESC, key_hex) FILTER (key_hex IS NOT NULL) AS top_key_hex,
       coalesce(max(n) FILTER (key_hex IS NOT NULL), 0) AS top_key_messages,
       sum(n) / avg(sum(n)) OVER () AS load_ratio
FROM (SELECT partition_id, hex(msg_key) AS key_hex, count(*) AS n FROM avro_topic GROUP BY ALL)
GROUP BY partition_id
"""

CONSUMER_LAG = f"""
SELECT consumer_group, partition_id, next_offset, max(msg_offset) AS last_offset,
       count(*) FILTER (coalesce(msg_offset >= next_offset, true)) AS unread_messages,
       min(msg_time) FILTER (coalesce(msg_offset >= next_offset, true)) AS oldest_unread
FROM (SELECT *, unnest((SELECT list(DISTINCT consumer_group) FROM offset_commits)) AS consumer_group
      FROM avro_topic)
LEFT JOIN {CURRENT_COMMITS} USING (consumer_group, partition_id)
GROUP BY ALL
"""

CONSUMER_INCIDENTS = """
WITH commits AS (
    SELECT *, floor(epoch(committed_at))::BIGINT AS second, lag(next_offset) OVER in_order AS previous_offset,
           second - lag(second) OVER in_order AS idle_seconds, lead(commit_id) OVER in_order IS NULL AS is_last,
           (SELECT floor(epoch(max(committed_at)))::BIGINT FROM offset_commits) - second AS silent_seconds
    FROM offset_commits WHERE next_offset IS NOT NULL
    WINDOW in_order AS (PARTITION BY consumer_group, partition_id ORDER BY commit_id)
)
SELECT commit_id, consumer_group, partition_id, incident, previous_offset, next_offset, idle_seconds, committed_at
FROM (
    SELECT *, 'rewind' AS incident FROM commits WHERE next_offset < previous_offset
    UNION ALL
    SELECT *, 'stall' FROM commits WHERE idle_seconds > 7 * 86400
    UNION ALL
    SELECT * REPLACE (next_offset AS previous_offset, silent_seconds AS idle_seconds), 'open_stall'
    FROM commits WHERE is_last AND silent_seconds > 7 * 86400
)
"""

CONSUMER_WAIT_TIMES = """
WITH reads AS (
    SELECT DISTINCT consumer_group, partition_id, next_offset,
           min(committed_at) OVER (PARTITION BY consumer_group, partition_id ORDER BY next_offset DESC) AS read_at
    FROM offset_commits WHERE next_offset IS NOT NULL
), waits AS (
    SELECT m.consumer_group, (msg_time AT TIME ZONE 'UTC')::DATE AS msg_date,
           (epoch_us(read_at) - epoch_us(msg_time)) / 1e6 AS wait
    FROM (SELECT *, unnest((SELECT list(DISTINCT consumer_group) FROM offset_commits)) AS consumer_group
          FROM avro_topic) m
    ASOF LEFT JOIN reads r
        ON m.consumer_group = r.consumer_group AND m.partition_id = r.partition_id AND msg_offset < next_offset
)
SELECT consumer_group, msg_date, count(*) AS messages, count(*) - count(wait) AS never_read, avg(wait) AS mean_wait,
       list(wait ORDER BY wait NULLS LAST)[(95 * count(wait) + 99) // 100] AS p95_wait, max(wait) AS max_wait
FROM waits GROUP BY ALL
"""

DELIVERY_AUDIT = f"""
SELECT CASE WHEN error_code IS NOT NULL THEN 'failed' WHEN fields IS NOT NULL THEN 'delivered'
            ELSE 'undecodable' END AS outcome,
       error_code, count(*) AS reports, min(reported_at) AS first_reported, max(reported_at) AS last_reported
FROM {_REPORTS}
LEFT JOIN {framed_records("delivery_reports", "msg_value", "logins-value")} ON msg_value = payload
GROUP BY ALL
"""

DELIVERY_RECONCILIATION = f"""
SELECT report_id,
       CASE WHEN error_code IS NOT NULL THEN 'failed' WHEN topic IS NULL THEN 'lost'
            WHEN report.msg_value IS DISTINCT FROM avro_topic.msg_value THEN 'overwritten' END AS problem,
       partition_id, msg_offset, hex(report.msg_value) AS value_hex
FROM {_REPORTS} AS report LEFT JOIN avro_topic USING (partition_id, msg_offset)
WHERE problem IS NOT NULL
"""

STREAM_DELIVERY_LATENCY = f"""
SELECT (msg_time AT TIME ZONE 'UTC')::DATE AS msg_date, count(*) AS matched,
       count(*) FILTER (millis > 1000) AS slow, avg(millis) AS mean_latency_ms, max(millis) AS max_latency_ms
FROM (
    SELECT msg_time, (epoch_us(reported_at) - epoch_us(msg_time)) / 1000 AS millis
    FROM {_REPORTS} JOIN avro_topic USING (partition_id, msg_offset) WHERE error_code IS NULL
) WHERE millis BETWEEN 0 AND 120000 GROUP BY ALL
"""
