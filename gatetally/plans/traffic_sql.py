"""DuckDB reference queries for the plans in ``traffic``."""

from gatetally.plans.shared_sql import DATED_LOGINS, LOGIN_TIME, USER_LOGINS

MONTHLY_LOGINS = f"""
SELECT strftime({LOGIN_TIME}, '%Y-%m') AS month, count(*) AS total_logins FROM login_events GROUP BY ALL
"""

MONTHLY_LOGINS_BY_ZONE = f"""
SELECT time_zone, local_month AS month, count(*) AS total_logins,
       count(*) FILTER (local_month <> utc_month) AS moved_logins
FROM (
    SELECT time_zone, month AS utc_month,
           strftime(timezone(time_zone, to_timestamp(epoch_seconds)), '%Y-%m') AS local_month
    FROM (SELECT *, unnest(['UTC', 'America/New_York', 'Asia/Kolkata']) AS time_zone FROM {DATED_LOGINS})
    WHERE year(login_time) BETWEEN 1900 AND 2999
) GROUP BY ALL
"""

LOGIN_TIME_COLUMNS = f"""
SELECT user_id, 'user' || user_id AS user_label, epoch_seconds, {LOGIN_TIME} AS login_time,
       login_time::DATE AS login_date, strftime(login_time, '%Y-%m') AS month,
       strftime(login_time, '%Y-%m-%dT%H:%M:%SZ') AS time_text,
       floor(epoch(received_at))::BIGINT AS received_seconds
FROM login_events
"""

LOGINS_BY_COUNTRY_AND_BROWSER = f"""
SELECT month, ['both', 'country', 'browser', 'total'][grouping(country, browser_info) + 1] AS breakdown,
       country, browser_info, count(*) AS total_logins, count(DISTINCT user_id) AS users
FROM {DATED_LOGINS} GROUP BY month, CUBE (country, browser_info)
"""

MONTHLY_GROWTH = f"""
WITH totals AS (SELECT country, month, month_no, count(*) AS n FROM {DATED_LOGINS} GROUP BY ALL)
SELECT own.country, own.month, own.n AS total_logins,
       coalesce(max(other.n) FILTER (other.month_no = own.month_no - 1), 0) AS previous_month_logins,
       coalesce(max(other.n) FILTER (other.month_no = own.month_no - 12), 0) AS previous_year_logins,
       (own.n - previous_month_logins) / nullif(previous_month_logins, 0) AS growth,
       (sum(other.n) FILTER (other.month BETWEEN left(own.month, 4) AND own.month))::BIGINT AS year_to_date
FROM totals AS own JOIN totals AS other ON own.country IS NOT DISTINCT FROM other.country
GROUP BY own.country, own.month, own.n
"""

WEEKDAY_HOUR_HEATMAP = f"""
SELECT weekday_no::INTEGER AS weekday_no, hour_no::INTEGER AS hour_no, count(in_minute) AS total_logins,
       count(DISTINCT user_id) AS users, coalesce(max(in_minute), 0) AS peak_minute_logins
FROM (SELECT range // 24 + 1 AS weekday_no, range % 24 AS hour_no FROM range(168))
LEFT JOIN (
    SELECT isodow(login_time) AS weekday_no, hour(login_time) AS hour_no, user_id,
           count(*) OVER (PARTITION BY date_trunc('minute', login_time)) AS in_minute
    FROM {DATED_LOGINS}
) USING (weekday_no, hour_no)
GROUP BY ALL
"""

PEAK_CONCURRENT_USERS = f"""
WITH spells AS (
    SELECT login_time AS since,
           least(login_time + INTERVAL 30 MINUTES,
                 lead(login_time) OVER (PARTITION BY user_id ORDER BY login_time)) AS until
    FROM (SELECT DISTINCT user_id, login_time FROM {USER_LOGINS})
), levels AS (
    SELECT moment, sum(sum(change)) OVER (ORDER BY moment)::BIGINT AS users
    FROM (SELECT unnest([since, until, until::DATE]) AS moment, unnest([1, -1, 0]) AS change FROM spells)
    GROUP BY moment
)
SELECT moment::DATE AS login_date, max(users) AS peak_users, first(moment ORDER BY users DESC, moment) AS peak_time
FROM levels WHERE users > 0 AND year(moment) <= 9999 GROUP BY ALL
"""

DAILY_VOLUME_ANOMALIES = f"""
WITH days AS (
    SELECT unnest(generate_series(min(day) + 28, max(day), INTERVAL 1 DAY))::DATE AS login_date
    FROM (SELECT (received_at AT TIME ZONE 'UTC')::DATE AS day FROM login_events)
), totals AS (SELECT login_date AS day, count(*) AS n FROM {DATED_LOGINS} GROUP BY ALL)
SELECT login_date, coalesce(max(n) FILTER (day = login_date), 0) AS total_logins,
       coalesce(sum(n) FILTER (day < login_date), 0) / 4 AS baseline,
       CASE WHEN baseline = 0 THEN 'no_baseline' WHEN total_logins >= 2 * baseline THEN 'surge'
            WHEN total_logins <= baseline / 2 THEN 'drop' ELSE 'normal' END AS verdict
FROM days LEFT JOIN totals ON login_date - day IN (0, 7, 14, 21, 28)
GROUP BY login_date
"""

EPOCH_UNIT_AUDIT = """
SELECT time_unit, strftime(make_timestamp(seconds::BIGINT * 1000000), '%Y-%m') AS month,
       count(*) AS total_logins, count(DISTINCT user_id) AS users
FROM (
    SELECT user_id, floor(epoch(received_at)) AS received,
           CASE WHEN epoch_seconds IS NULL THEN 'missing'
                WHEN abs(epoch_seconds - received) <= 366 * 86400 THEN 'seconds'
                WHEN abs(floor(epoch_seconds / 1000) - received) <= 366 * 86400 THEN 'millis'
                ELSE 'implausible' END AS time_unit,
           CASE time_unit WHEN 'seconds' THEN epoch_seconds WHEN 'millis' THEN floor(epoch_seconds / 1000)
           END AS seconds
    FROM login_events
) GROUP BY ALL
"""

RESEND_INFLATION = f"""
SELECT month, sum(n)::BIGINT AS total_logins, count(*) AS distinct_logins,
       count(*) FILTER (n > 1) AS resent_events, max(n) AS max_copies, avg(n) AS inflation
FROM (SELECT month, user_id, epoch_seconds, browser_info, country, count(*) AS n FROM {DATED_LOGINS} GROUP BY ALL)
GROUP BY month
"""

LATE_ARRIVAL_REPORT = f"""
SELECT month, count(*) AS total_logins,
       count(*) FILTER (received < last_day(login_date) + 1) AS known_at_end,
       count(*) FILTER (received < last_day(login_date) + 2) AS known_after_day,
       count(*) FILTER (received < last_day(login_date) + 8) AS known_after_week,
       count(*) FILTER (received < last_day(login_date) + 31) AS known_after_30_days,
       count(*) FILTER (received < login_time) AS ahead_of_clock, max(received_at) AS last_received
FROM {DATED_LOGINS} GROUP BY month
"""

GRACE_PERIOD_LOSSES = f"""
SELECT grace_seconds, sum(late)::BIGINT AS late_logins, sum(late) / sum(n) AS late_share,
       count(*) FILTER (late > 0) AS incomplete_days, max(late) AS worst_day_logins
FROM (
    SELECT grace_seconds, login_date, count(*) AS n,
           count(*) FILTER (received >= login_date + 1 + to_seconds(grace_seconds)) AS late
    FROM (SELECT *, 3600 * unnest([0, 1, 6, 24, 168, 720])::BIGINT AS grace_seconds FROM {DATED_LOGINS})
    GROUP BY ALL
) GROUP BY grace_seconds
"""

STREAM_SLIDING_COUNTRY_COUNTS = f"""
SELECT window_start, window_start + INTERVAL 1 HOUR AS window_end, country, count(*) AS total_logins
FROM (
    SELECT country,
           time_bucket(INTERVAL 15 MINUTES, login_time) - to_minutes(unnest([0, 15, 30, 45])) AS window_start
    FROM {DATED_LOGINS}
) GROUP BY ALL
"""

STREAM_DAILY_CLOSE = f"""
SELECT login_date, count(*) FILTER (received < login_date + 2) AS closed_logins,
       count(*) FILTER (received >= login_date + 2) AS late_logins
FROM {DATED_LOGINS} GROUP BY login_date
"""
