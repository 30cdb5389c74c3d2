"""DuckDB reference SQL for the queries in :mod:`tickermood.plans.monitoring`."""

from __future__ import annotations

from tickermood.plans import common_sql as sql
from tickermood.plans.posts_sql import MESSAGE_DECODE

FEED_HEALTH = f"""
    WITH kinds AS (
        SELECT date_trunc('hour', received_at) AS hour_start,
               CASE WHEN regexp_full_match(coalesce(value, ''), '[{sql.SPACE}]*') THEN 'blank'
                    WHEN doc IS NULL THEN 'broken'
                    WHEN text IS NOT NULL THEN 'post'
                    WHEN (doc ->> 'limit') IS NOT NULL THEN 'limit'
                    WHEN (doc ->> 'delete') IS NOT NULL THEN 'delete'
                    ELSE 'other' END AS kind
        FROM ({sql.FEED_EVENTS})
    )
    SELECT hour_start, count(*) AS line_count,
           count(*) FILTER (kind = 'blank') AS blank_count, count(*) FILTER (kind = 'broken') AS broken_count,
           count(*) FILTER (kind = 'post') AS post_count, count(*) FILTER (kind = 'limit') AS limit_count,
           count(*) FILTER (kind = 'delete') AS delete_count, count(*) FILTER (kind = 'other') AS other_count
    FROM kinds GROUP BY hour_start"""

TOPIC_LAG = f"""
    WITH arrivals AS (SELECT DISTINCT seq, {sql.to_utc('broker_ts')} AS arrived FROM topic_messages),
    lags AS (
        SELECT date_trunc('hour', arrived) AS hour_start,
               date_diff('second', {sql.CREATED_INSTANT}, date_trunc('second', arrived)) AS lag
        FROM arrivals JOIN ({MESSAGE_DECODE}) USING (seq)
    )
    SELECT hour_start, count(*) AS message_count, count(lag) AS timed_count,
           count(*) FILTER (lag < 0) AS early_count, count(*) FILTER (lag > 60) AS late_count,
           list(lag ORDER BY lag)[(count(lag) + 1) // 2] AS median_lag,
           list(lag ORDER BY lag)[(95 * count(lag) + 99) // 100] AS p95_lag, max(lag) AS max_lag
    FROM lags GROUP BY hour_start"""

TOPIC_OFFSET_GAPS = f"""
    SELECT partition_id, lag(msg_offset) OVER w + 1 AS first_missing, msg_offset - 1 AS last_missing,
           msg_offset - first_missing AS missing_count, lag(seen) OVER w AS before_ts, seen AS after_ts
    FROM (SELECT partition_id, msg_offset, min({sql.to_utc('broker_ts')}) AS seen FROM topic_messages GROUP BY ALL)
    WINDOW w AS (PARTITION BY partition_id ORDER BY msg_offset) QUALIFY missing_count > 0"""
