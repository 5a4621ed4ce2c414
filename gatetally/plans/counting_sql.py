"""DuckDB reference queries for the plans in ``counting``."""

from gatetally.plans.shared_sql import (
    AVRO_LOGINS,
    AVRO_LOGINS_AS_LATEST,
    CURRENT_COMMITS,
    DATED_LOGINS,
    JSON_LOGINS,
)

AVRO_MONTHLY_LOGINS = f"""
SELECT month, count(*) AS total_logins FROM {AVRO_LOGINS_AS_LATEST} WHERE month IS NOT NULL GROUP BY month
"""

AVRO_MONTHLY_LOGINS_OF_ALL_VERSIONS = f"""
SELECT month, count(*) AS total_logins FROM {AVRO_LOGINS} WHERE month IS NOT NULL GROUP BY month
"""

JSON_MONTHLY_LOGINS = f"""
SELECT month, count(*) AS total_logins FROM {JSON_LOGINS} WHERE month IS NOT NULL GROUP BY month
"""

UNIFIED_MONTHLY_LOGINS = f"""
SELECT month, coalesce(keyed.total_logins, 0) AS avro_logins, coalesce(unkeyed.total_logins, 0) AS json_logins,
       avro_logins + json_logins AS total_logins
FROM ({AVRO_MONTHLY_LOGINS_OF_ALL_VERSIONS}) AS keyed
FULL JOIN ({JSON_MONTHLY_LOGINS}) AS unkeyed USING (month)
"""

LOGINS_END_TO_END = f"""
SELECT month, count(*) AS total_logins, row_number() OVER (ORDER BY month)::INTEGER AS bar_no
FROM {DATED_LOGINS}
WHERE user_id BETWEEN -2147483648 AND 2147483647 AND browser_info IS NOT NULL
GROUP BY month
"""

RESUME_FROM_COMMITS = f"""
SELECT month, count(*) AS new_logins
FROM {AVRO_LOGINS}
LEFT JOIN (SELECT * FROM {CURRENT_COMMITS} WHERE consumer_group = 'monthly_counter') USING (partition_id)
WHERE month IS NOT NULL AND (next_offset IS NULL OR msg_offset >= next_offset)
GROUP BY month
"""

BUSIEST_MONTHS = f"""
SELECT month, count(*) AS total_logins,
       row_number() OVER (ORDER BY count(*) DESC, month)::INTEGER AS busiest_rank,
       count(*) / sum(count(*)) OVER () AS login_share
FROM {DATED_LOGINS} GROUP BY month
"""

STREAM_MONTHLY_UPDATES = f"""
SELECT date_trunc('quarter', received)::DATE AS batch_start, month,
       sum(count(*)) OVER (PARTITION BY month ORDER BY batch_start)::BIGINT AS total_logins
FROM {DATED_LOGINS} GROUP BY batch_start, month
"""
