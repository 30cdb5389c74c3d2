"""DuckDB reference SQL for the queries in :mod:`tickermood.plans.store`."""

from __future__ import annotations

from tickermood.plans import common_sql as sql
from tickermood.plans.posts_sql import scored_mentions, with_score

_LOSSLESS_KEY = f"{sql.STORE_KEY}, event_date, ticker"
_MISSING_FIELDS = ", ".join(
    f"if({name} IS NULL, '{name}', NULL)" for name in sql.STORE_KEY.split(", ")
)

STORE_PARTITIONED_WRITE = """
    SELECT year, month, day, count(*) AS row_count, count(DISTINCT ticker) AS ticker_count,
           count(DISTINCT event_date) AS date_count, min(event_date) AS first_date,
           max(event_date) AS last_date, max(seq) AS max_seq
    FROM mentions GROUP BY ALL"""

PARTITION_NEWEST_FIRST = """
    SELECT row_number() OVER (ORDER BY hour DESC, minute DESC, second DESC, cleaned_tweet, seq) AS position, *
    FROM mentions WHERE year = 2024 AND month = 1 AND day = 1"""

STORE_UPSERT = f"""
    SELECT * EXCLUDE (is_write)
    FROM (SELECT *, false AS is_write FROM mentions UNION ALL SELECT *, true FROM mention_writes)
    WHERE {sql.not_null(sql.STORE_KEY)}
    QUALIFY row_number() OVER (
        PARTITION BY {sql.STORE_KEY} ORDER BY seq DESC, ticker DESC NULLS LAST, is_write DESC) = 1"""

BACKFILL_POSTS_TO_STORE = f"""
    SELECT {sql.STORE_COLUMNS}, event_date FROM ({scored_mentions('FROM posts')})
    WHERE {sql.not_null(_LOSSLESS_KEY)}
    QUALIFY row_number() OVER (PARTITION BY {_LOSSLESS_KEY} ORDER BY seq DESC) = 1"""

COMPACT_WRITE_LOG = f"""
    SELECT *, count(*) OVER (PARTITION BY {_LOSSLESS_KEY}) AS write_count
    FROM mention_writes WHERE {sql.not_null(_LOSSLESS_KEY)}
    QUALIFY row_number() OVER (PARTITION BY {_LOSSLESS_KEY} ORDER BY seq DESC) = 1"""

WRITE_REJECTS = f"""
    SELECT seq, ticker, [name FOR name IN [{_MISSING_FIELDS}] IF name IS NOT NULL] AS missing_fields,
           count(*) AS copies, text
    FROM mention_writes WHERE NOT ({sql.not_null(sql.STORE_KEY)}) GROUP BY ALL"""

STORE_RESCORE = f"""
    SELECT seq, ticker, old_score, sentiment_score AS new_score,
           {sql.sentiment_class('old_score')} <> {sql.sentiment_class('sentiment_score')} AS class_changed
    FROM ({with_score('SELECT seq, ticker, cleaned_tweet, sentiment_score AS old_score FROM mentions')})"""

KEY_COLLISION_AUDIT = f"""
    WITH fates AS (
        SELECT ticker, CASE WHEN row_number() OVER w = 1 THEN 'kept'
                            WHEN seq = first_value(seq) OVER w THEN 'post'
                            WHEN event_date <> first_value(event_date) OVER w THEN 'date'
                            ELSE 'second' END AS fate
        FROM (SELECT DISTINCT * FROM mention_writes WHERE {sql.not_null(sql.STORE_KEY)})
        WINDOW w AS (PARTITION BY {sql.STORE_KEY} ORDER BY seq DESC, ticker DESC)
    )
    SELECT ticker, count(*) AS mention_count, count(*) FILTER (fate = 'kept') AS kept,
           count(*) FILTER (fate = 'post') AS lost_same_post, count(*) FILTER (fate = 'date') AS lost_other_date,
           count(*) FILTER (fate = 'second') AS lost_same_second
    FROM fates GROUP BY ticker"""

STORE_RETENTION = f"""
    SELECT year, month, day, ticker, count(*) FILTER (kept) AS kept_count, count(*) FILTER (NOT kept) AS expired_count,
           min(event_date) FILTER (kept) AS first_kept_date, {sql.mean()} AS mean_score
    FROM (SELECT *, coalesce(event_date >= '2024-01-15', (year, month) >= (2024, 1)) AS kept FROM mentions)
    WHERE ticker IS NOT NULL GROUP BY year, month, day, ticker"""
