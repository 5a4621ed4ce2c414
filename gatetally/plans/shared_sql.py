"""DuckDB SQL fragments shared by the reference queries of several plans.

They decode Avro and JSON directly from the raw bytes and the ``schema_versions`` table, so that the
tests compare two independent decoder implementations.
"""

IN_TIMESTAMP_RANGE = "epoch_seconds BETWEEN -62135596800 AND 253402300799"
LOGIN_TIME = (
    f"CASE WHEN {IN_TIMESTAMP_RANGE} THEN make_timestamp(epoch_seconds * 1000000) END"
)

DATED_LOGINS = f"""(
    SELECT *, {LOGIN_TIME} AS login_time, login_time::DATE AS login_date,
           strftime(login_time, '%Y-%m') AS month, year(login_time) * 12 + month(login_time) AS month_no,
           received_at AT TIME ZONE 'UTC' AS received
    FROM login_events WHERE {IN_TIMESTAMP_RANGE}
)"""

USER_LOGINS = f"(SELECT * FROM {DATED_LOGINS} WHERE user_id IS NOT NULL)"


def avro_records(candidates: str) -> str:
    """Build a subquery that decodes each valid ``(schema_id, payload)`` in ``candidates`` into a ``fields`` map."""
    return f"""(
    WITH RECURSIVE layout AS (
        SELECT schema_id, key::INTEGER AS field_no, value ->> 'name' AS name, value ->> 'type' AS kind
        FROM schema_versions, json_each(schema_text, '$.fields')
    ), walk AS (
        SELECT DISTINCT schema_id, payload, 0 AS field_no, substr(hex(payload), 11) AS rest,
               MAP {{}}::MAP(VARCHAR, VARCHAR) AS fields
        FROM {candidates} WHERE octet_length(payload) >= 5
        UNION ALL
        SELECT schema_id, payload, field_no + 1, substr(rest, length(varint) + text_digits + 1),
               map_concat(fields, MAP {{name: CASE kind WHEN 'string' THEN text ELSE number::VARCHAR END}})
        FROM (
            SELECT *,
                   CASE WHEN zigzag % 2 = 0 THEN zigzag // 2 ELSE -((zigzag + 1) // 2) END AS number,
                   CASE WHEN kind <> 'string' THEN 0
                        WHEN 2 * number BETWEEN 0 AND length(rest) - length(varint) THEN (2 * number)::BIGINT
                   END AS text_digits,
                   try(decode(unhex(substr(rest, length(varint) + 1, text_digits)))) AS text
            FROM (
                SELECT *, list_sum([
                    (('0x' || substr(varint, 2 * i + 1, 2))::INTEGER % 128)::HUGEINT << (7 * i)
                    FOR i IN range(length(varint) // 2)
                ]) AS zigzag
                FROM (
                    SELECT *, regexp_extract(rest, '^(?:[89A-F].){{0,9}}[0-7].') AS varint
                    FROM walk JOIN layout USING (schema_id, field_no)
                )
            )
        )
        WHERE text IS NOT NULL AND CASE kind
            WHEN 'int' THEN length(varint) <= 10 AND zigzag < 4294967296
            ELSE zigzag < 18446744073709551616 END
    )
    SELECT schema_id, payload, fields FROM walk ANTI JOIN layout USING (schema_id, field_no) WHERE rest = ''
)"""


def framed_records(table: str, column: str, subject: str) -> str:
    """Build a subquery that decodes the valid payloads in ``column`` whose schema ID belongs to ``subject``."""
    return avro_records(f"""(
        SELECT schema_id, {column} AS payload
        FROM {table} JOIN schema_versions ON left(hex({column}), 10) = printf('00%08X', schema_id)
        WHERE subject = '{subject}'
    )""")


def avro_logins(records: str) -> str:
    """Build a subquery that joins ``avro_topic`` to the decoded ``records`` and extracts the login fields."""
    return f"""(
    SELECT avro_topic.*, schema_id, fields['user_id']::INTEGER AS user_id,
           fields['timestamp']::BIGINT AS epoch_seconds, fields['browser_info'] AS browser_info,
           coalesce(fields['country'], 'null') AS country,
           {LOGIN_TIME} AS login_time, strftime(login_time, '%Y-%m') AS month
    FROM avro_topic JOIN {records} ON msg_value = payload
)"""


def latest_schema_id(subject: str) -> str:
    """Build a scalar subquery for the schema ID of a subject's latest version."""
    return f"(SELECT arg_max(schema_id, schema_version) FROM schema_versions WHERE subject = '{subject}')"


AVRO_LOGINS = avro_logins(framed_records("avro_topic", "msg_value", "logins-value"))
AVRO_KEYS = f"""(
    SELECT payload AS msg_key, fields['country'] AS key_country
    FROM {framed_records("avro_topic", "msg_key", "logins-key")}
)"""
AVRO_LOGINS_AS_LATEST = avro_logins(
    avro_records(
        f"(SELECT {latest_schema_id('logins-value')} AS schema_id, msg_value AS payload FROM avro_topic)"
    )
)


def frame_error_reason(column: str, subject: str) -> str:
    """Build an expression for the error reason of a payload that failed to decode under ``subject``."""
    subject_query = f"SELECT subject FROM schema_versions WHERE printf('00%08X', schema_id) = left(hex({column}), 10)"
    return f"""CASE
        WHEN {column} IS NULL THEN 'missing'
        WHEN octet_length({column}) < 5 THEN 'short'
        WHEN left(hex({column}), 2) <> '00' THEN 'bad_magic'
        WHEN ({subject_query}) IS NULL THEN 'unknown_schema'
        WHEN ({subject_query}) <> '{subject}' THEN 'foreign_schema'
        ELSE 'bad_body' END"""


def avro_number(number: str) -> str:
    """Build an expression that encodes an integer as a minimal-length Avro zigzag varint, in hex."""
    zigzag = f"(CASE WHEN {number} >= 0 THEN 2 * {number}::HUGEINT ELSE -2 * {number}::HUGEINT - 1 END)"
    return f"""array_to_string([
        printf('%02X', (({zigzag} >> (7 * i)) % 128 + IF({zigzag} >> (7 * i + 7) > 0, 128, 0))::INTEGER)
        FOR i IN range(10) IF i = 0 OR {zigzag} >> (7 * i) > 0
    ], '')"""


def avro_string(text: str) -> str:
    """Build an expression that encodes ``text`` as an Avro string, in hex."""
    return f"{avro_number(f'strlen({text})')} || hex({text})"


KEY_HEX = (
    f"printf('00%08X', {latest_schema_id('logins-key')}) || {avro_string('country')}"
)
VALUE_HEX = f"""printf('00%08X', {latest_schema_id("logins-value")}) || {avro_number("user_id")}
    || {avro_number("epoch_seconds")} || {avro_string("browser_info")} || {avro_string("country")}"""


def with_json_members(table: str, json_expr: str) -> str:
    """Build a subquery that adds ``members``, a map of JSON fields that is NULL unless ``json_expr`` is an object."""
    # DuckDB accepts trailing commas, NaN and Infinity, which are invalid JSON, so reject them explicitly.
    return rf"""(
    SELECT *, CASE WHEN object IS NOT NULL THEN coalesce((
        SELECT map(list(key), list(value))
        FROM (SELECT key, arg_max(value, id) AS value FROM json_each(object) GROUP BY key)
    ), MAP {{}}) END AS members
    FROM (
        SELECT *, CASE WHEN try(json_type({json_expr})) = 'OBJECT' AND NOT regexp_matches(
            regexp_replace({json_expr}, '"(?:[^"\\]|\\.)*"', '""', 'g'), '(?i),\s*[\]}}]|nan|inf'
        ) THEN {json_expr} END AS object
        FROM {table}
    )
)"""


JSON_LOGINS = rf"""(
    SELECT *, members['user_id'] ->> '$' AS user_label, members['timestamp'] ->> '$' AS time_text,
           members['browser_info'] ->> '$' AS browser_info,
           regexp_replace(time_text, '^[\t-\r ]+|[\t-\r ]+$', '', 'g') AS trimmed,
           regexp_extract(
               trimmed, '(?s)^(\d{{4}})(?:-(\d\d?)(?:-(\d\d?)(?:[T ].*)?)?)?$', ['y', 'm', 'd']
           ) AS written,
           try(make_date(
               nullif(try_cast(written['y'] AS INTEGER), 0),
               coalesce(try_cast(written['m'] AS INTEGER), 1),
               coalesce(try_cast(written['d'] AS INTEGER), 1)
           )) AS login_date,
           strftime(login_date, '%Y-%m') AS month
    FROM {with_json_members("json_topic", "try(decode(msg_value))")}
)"""

TIMED_JSON_LOGINS = rf"""(
    SELECT * FROM (
        SELECT partition_id, msg_offset, browser_info, 'null' AS country,
               json_type(members['browser_info']) = 'VARCHAR' AS has_browser,
               try_cast(regexp_extract(user_label, '^user(\d+)$', 1) AS INTEGER) AS user_id,
               regexp_extract(
                   trimmed,
                   '^\d{{4}}-\d\d-\d\d[T ]((?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d)(?:\.\d+)?'
                   || '(?:Z|([+-])((?:[01]\d|2[0-3]):[0-5]\d))?$',
                   ['clock', 'sign', 'shift']
               ) AS parts,
               (epoch(login_date + try_cast(parts['clock'] AS TIME)) + coalesce(
                   IF(parts['sign'] = '-', 1, -1) * epoch(try_cast(parts['shift'] || ':00' AS TIME)), 0
               ))::BIGINT AS epoch_seconds
        FROM {JSON_LOGINS}
    ) WHERE user_id IS NOT NULL AND epoch_seconds IS NOT NULL
)"""

CONVERTED_JSON_LOGINS = f"(SELECT * FROM {TIMED_JSON_LOGINS} WHERE has_browser)"

INDEX_WRITES = rf"""(
    SELECT *,
           CASE WHEN json_type(members['month']) = 'VARCHAR' THEN members['month'] ->> '$' END AS month,
           CASE WHEN regexp_full_match(members['total_logins']::VARCHAR, '-?\d+')
                THEN try_cast(members['total_logins']::VARCHAR AS BIGINT) END AS total_logins
    FROM {with_json_members("index_docs", "doc_source")}
)"""

CURRENT_DOCUMENTS = f"""(
    SELECT *, count(*) OVER (PARTITION BY index_name, doc_id) AS writes
    FROM {INDEX_WRITES}
    QUALIFY seq_no = max(seq_no) OVER (PARTITION BY index_name, doc_id) AND doc_source IS NOT NULL
)"""

CURRENT_COMMITS = """(
    SELECT consumer_group, partition_id, next_offset FROM offset_commits
    QUALIFY commit_id = max(commit_id) OVER (PARTITION BY consumer_group, partition_id)
)"""
