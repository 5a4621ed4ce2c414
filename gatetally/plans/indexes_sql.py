"""DuckDB reference queries for the plans in ``indexes``."""

from gatetally.plans.shared_sql import (
    AVRO_LOGINS,
    CURRENT_DOCUMENTS,
    DATED_LOGINS,
    INDEX_WRITES,
    JSON_LOGINS,
    USER_LOGINS,
)

_MONTHLY_INDEX = f"(SELECT * FROM {CURRENT_DOCUMENTS} WHERE index_name = 'monthly')"

MONTHLY_CHART_SERIES = f"""
SELECT row_number() OVER (ORDER BY month, doc_id)::INTEGER AS bar_no, month, total_logins
FROM {_MONTHLY_INDEX} WHERE month IS NOT NULL AND total_logins IS NOT NULL QUALIFY bar_no <= 12
"""

CURRENT_INDEX_DOCUMENTS = f"""
SELECT index_name, doc_id, seq_no, written_at, writes, month, total_logins FROM {CURRENT_DOCUMENTS}
"""

INDEX_AGAINST_RECORDS = f"""
SELECT month, total_logins AS indexed_logins, recorded_logins, users
FROM {_MONTHLY_INDEX}
LEFT JOIN (
    SELECT month, count(*) AS recorded_logins, count(DISTINCT user_id) AS users
    FROM {DATED_LOGINS} GROUP BY month
) USING (month)
WHERE month IS NOT NULL
"""

INDEX_DRIFT_AUDIT = f"""
SELECT coalesce(doc_id, counted.month) AS month, doc_id IS NOT NULL AS in_index, total_logins AS indexed_logins,
       coalesce(n, 0) AS topic_logins, try(total_logins - coalesce(n, 0)) AS drift
FROM {_MONTHLY_INDEX}
FULL JOIN (SELECT month, count(*) AS n FROM {AVRO_LOGINS} WHERE month IS NOT NULL GROUP BY month) AS counted
    ON doc_id = counted.month
"""

INDEX_TOTAL_REGRESSIONS = f"""
SELECT seq_no, index_name, doc_id, written_at, total_logins,
       lag(seq_no) OVER in_order AS previous_seq_no, lag(total_logins) OVER in_order AS previous_total
FROM {INDEX_WRITES}
WINDOW in_order AS (PARTITION BY index_name, doc_id ORDER BY seq_no)
QUALIFY total_logins < previous_total
"""

REBUILD_MONTHLY_INDEX = f"""
SELECT month, count(*) AS total_logins, row_number() OVER (ORDER BY month NULLS FIRST)::INTEGER AS month_rank,
       row_number() OVER (ORDER BY count(*) DESC, month NULLS FIRST)::INTEGER AS busiest_rank
FROM {JSON_LOGINS} GROUP BY month
"""

BULK_OVERWRITE_INDEX = "SELECT user_id, epoch_seconds, browser_info, country, received_at FROM login_events"

BACKFILL_MONTHS = f"""
SELECT doc_id, total_logins, false AS recounted
FROM {_MONTHLY_INDEX} WHERE doc_id NOT BETWEEN '2022-12' AND '2023-06'
UNION ALL
SELECT month, count(*), true FROM {DATED_LOGINS} WHERE month BETWEEN '2022-12' AND '2023-06' GROUP BY month
"""

USER_MONTHLY_UPSERT = f"""
SELECT doc_id, coalesce(n, total_logins) AS total_logins,
       CASE WHEN n IS NULL THEN 'kept' WHEN seq_no IS NULL THEN 'inserted' ELSE 'replaced' END AS doc_state
FROM (SELECT * FROM {CURRENT_DOCUMENTS} WHERE index_name = 'user_monthly')
FULL JOIN (SELECT user_id || ':' || month AS doc_id, count(*) AS n FROM {USER_LOGINS} GROUP BY ALL) USING (doc_id)
"""
