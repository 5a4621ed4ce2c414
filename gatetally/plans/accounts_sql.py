"""DuckDB reference queries for the plans in ``accounts``."""

from gatetally.plans.shared_sql import JSON_LOGINS, USER_LOGINS, framed_records

_ACTIVE_DAYS = f"(SELECT DISTINCT user_id, login_date FROM {USER_LOGINS})"
_ACTIVE_MONTHS = f"(SELECT DISTINCT user_id, month, month_no FROM {USER_LOGINS})"

ROLLING_ACTIVE_USERS = f"""
SELECT login_date + age AS login_date, count(DISTINCT user_id) FILTER (age = 0) AS daily_users,
       count(DISTINCT user_id) FILTER (age < 7) AS weekly_users, count(DISTINCT user_id) AS monthly_users,
       daily_users / monthly_users AS stickiness
FROM (SELECT *, unnest(range(30))::INTEGER AS age FROM {_ACTIVE_DAYS})
GROUP BY 1 HAVING daily_users > 0
"""

TOP_USERS_PER_MONTH = f"""
SELECT month, row_number() OVER (PARTITION BY month ORDER BY count(*) DESC, user_id)::INTEGER AS user_rank,
       user_id, count(*) AS total_logins, count(*) / sum(count(*)) OVER (PARTITION BY month) AS login_share
FROM {USER_LOGINS} GROUP BY month, user_id QUALIFY user_rank <= 10
"""

USER_LOGIN_PROFILES = f"""
WITH streaks AS (
    SELECT user_id, max(login_date - streak_start + 1) AS longest_streak
    FROM (
        SELECT *, max(login_date) FILTER (starts) OVER (PARTITION BY user_id ORDER BY login_date) AS streak_start
        FROM (
            SELECT *, login_date - 1 IS DISTINCT FROM
                      lag(login_date) OVER (PARTITION BY user_id ORDER BY login_date) AS starts
            FROM {_ACTIVE_DAYS}
        )
    ) GROUP BY user_id
)
SELECT user_id, count(*) AS total_logins, min(login_time) AS first_login, max(login_time) AS last_login,
       count(DISTINCT login_date) AS active_days, longest_streak,
       first(browser_info ORDER BY browser_uses DESC, browser_info) AS main_browser,
       first(country ORDER BY country_uses DESC, country) AS main_country
FROM (
    SELECT *, count(browser_info) OVER (PARTITION BY user_id, browser_info) AS browser_uses,
           count(country) OVER (PARTITION BY user_id, country) AS country_uses
    FROM {USER_LOGINS}
) JOIN streaks USING (user_id)
GROUP BY user_id, longest_streak
"""

RETENTION_COHORTS = f"""
WITH cohorts AS (
    SELECT user_id, min(month) AS cohort_month, min(month_no) AS first_no,
           count(*) OVER (PARTITION BY cohort_month) AS cohort_users
    FROM {USER_LOGINS} GROUP BY user_id
)
SELECT cohort_month, (month_no - first_no)::INTEGER AS months_since, cohort_users, count(*) AS active_users,
       count(*) / cohort_users AS retention
FROM {_ACTIVE_MONTHS} JOIN cohorts USING (user_id)
GROUP BY cohort_month, months_since, cohort_users
"""

MONTHLY_USER_LIFECYCLE = f"""
WITH visits AS (
    SELECT *, lag(month_no) OVER in_order AS earlier, lead(month_no) OVER in_order AS later
    FROM {_ACTIVE_MONTHS} WINDOW in_order AS (PARTITION BY user_id ORDER BY month_no)
), lapses AS (
    SELECT month_no + 1 AS month_no, count(*) AS n FROM visits WHERE later IS DISTINCT FROM month_no + 1 GROUP BY 1
)
SELECT month, count(*) AS active_users, count(*) FILTER (earlier IS NULL) AS new_users,
       count(*) FILTER (earlier = month_no - 1) AS retained_users,
       count(*) FILTER (earlier < month_no - 1) AS returning_users, coalesce(max(n), 0) AS lapsed_users
FROM visits LEFT JOIN lapses USING (month_no) GROUP BY month
"""

BROWSER_SWITCHES = f"""
SELECT from_family, family AS to_family, count(*) AS moves, count(DISTINCT user_id) AS users,
       count(*) / sum(count(*)) OVER (PARTITION BY from_family) AS move_share
FROM (
    SELECT *, lag(family) OVER (PARTITION BY user_id ORDER BY epoch_seconds, family) AS from_family
    FROM (
        SELECT DISTINCT user_id, epoch_seconds, translate(
            trim(split_part(browser_info, '/', 1), ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
        ) AS family
        FROM {USER_LOGINS}
    ) WHERE family <> ''
) WHERE from_family IS NOT NULL GROUP BY from_family, family
"""

HEAVY_USERS = """
SELECT user_id, count(*) AS approx_logins, sum(count(*)) OVER ()::BIGINT AS all_logins
FROM login_events WHERE user_id IS NOT NULL GROUP BY user_id QUALIFY approx_logins * 1000 >= all_logins
"""

LINKED_ACCOUNT_GROUPS = """
WITH RECURSIVE visits AS (SELECT DISTINCT user_id, epoch_seconds, browser_info, country FROM login_events),
links AS (
    SELECT one.user_id, other.user_id AS partner
    FROM visits AS one JOIN visits AS other USING (epoch_seconds, browser_info, country)
    WHERE one.user_id <> other.user_id
    GROUP BY ALL HAVING count(DISTINCT epoch_seconds) >= 3
), reachable AS (
    SELECT user_id, user_id AS member FROM links
    UNION
    SELECT reachable.user_id, partner FROM reachable JOIN links ON member = links.user_id
)
SELECT user_id, min(member) AS group_id, count(*) AS group_size, direct_links
FROM reachable JOIN (SELECT user_id, count(*) AS direct_links FROM links GROUP BY ALL) USING (user_id)
GROUP BY ALL
"""

STREAM_LAST_LOGIN = f"""
SELECT user_id, login_time AS last_login, country, browser_info,
       count(*) OVER (PARTITION BY user_id) AS total_logins
FROM {USER_LOGINS}
QUALIFY row_number() OVER (
    PARTITION BY user_id
    ORDER BY epoch_seconds DESC, received_at DESC, country DESC NULLS LAST, browser_info DESC NULLS LAST
) = 1
"""

STREAM_LOGIN_SESSIONS = f"""
SELECT user_id, min(login_time) AS session_start, max(login_time) AS session_end, count(*) AS total_logins
FROM (
    SELECT *, count(*) FILTER (pause > 1800) OVER (PARTITION BY user_id ORDER BY epoch_seconds) AS visit
    FROM (
        SELECT *, epoch_seconds - lag(epoch_seconds) OVER (PARTITION BY user_id ORDER BY epoch_seconds) AS pause
        FROM {USER_LOGINS}
    )
) GROUP BY user_id, visit
"""

STREAM_LOGIN_BURSTS = f"""
SELECT user_id, time_bucket(INTERVAL 5 MINUTES, login_time) AS window_start, count(*) AS distinct_logins,
       min(login_time) AS first_login, max(login_time) AS last_login
FROM (SELECT DISTINCT user_id, login_time, browser_info, country FROM {USER_LOGINS})
GROUP BY ALL HAVING count(*) >= 10
"""

STREAM_COUNTRY_HOPS = f"""
WITH placed AS (
    SELECT DISTINCT user_id, login_time, epoch_seconds, lower(nfc_normalize(trim(country, ' '))) AS place,
           floor(epoch_seconds / 3600) AS hour_no
    FROM {USER_LOGINS} WHERE place NOT IN ('', 'null')
)
SELECT user_id, later.login_time, later.place, min(later.epoch_seconds - earlier.epoch_seconds) AS gap_seconds
FROM placed AS later
JOIN (SELECT * REPLACE (hour_no + unnest([0, 1]) AS hour_no) FROM placed) AS earlier USING (user_id, hour_no)
WHERE later.place <> earlier.place AND later.epoch_seconds - earlier.epoch_seconds BETWEEN 0 AND 3600
GROUP BY ALL
"""

ERASE_DORMANT_ACCOUNTS = rf"""
WITH owned (source_table, user_id, heard) AS (
    SELECT 'login_events', user_id, received_at FROM login_events
    UNION ALL
    SELECT 'avro_topic', fields['user_id']::BIGINT, msg_time
    FROM avro_topic LEFT JOIN {framed_records("avro_topic", "msg_value", "logins-value")} ON msg_value = payload
    UNION ALL
    SELECT 'delivery_reports', fields['user_id']::BIGINT, NULL
    FROM delivery_reports
    LEFT JOIN {framed_records("delivery_reports", "msg_value", "logins-value")} ON msg_value = payload
    UNION ALL
    SELECT 'json_topic', try_cast(regexp_extract(user_label, '^user(\d+)$', 1) AS BIGINT), msg_time FROM {JSON_LOGINS}
    UNION ALL
    SELECT 'index_docs',
           IF(index_name = 'user_monthly', try_cast(regexp_extract(doc_id, '^(-?\d+):', 1) AS BIGINT), NULL), NULL
    FROM index_docs
)
SELECT source_table, user_id, count(*) AS rows_before,
       IF(user_id IS NULL OR max(max(heard)) OVER (PARTITION BY user_id) >= TIMESTAMPTZ '2023-07-01 00:00:00+00',
          count(*), 0) AS rows_after
FROM owned GROUP BY source_table, user_id
"""
