"""DuckDB reference SQL for the results of :mod:`tickermood.plans.streams` after all input is processed."""

from __future__ import annotations

from tickermood.plans import common_sql as sql
from tickermood.plans.leaderboards_sql import CHART_LISTS, period_boards
from tickermood.plans.listings_sql import WATCHLISTS_BY_FILE
from tickermood.plans.posts_sql import MESSAGE_DECODE, scored_mentions
from tickermood.plans.store_sql import STORE_UPSERT


def _stored_mentions(posts_query: str) -> str:
    return f"""
        SELECT {sql.STORE_COLUMNS} FROM ({scored_mentions(posts_query)}) WHERE {sql.not_null(sql.STORE_KEY)}
        QUALIFY row_number() OVER (PARTITION BY {sql.STORE_KEY} ORDER BY seq DESC, ticker DESC) = 1"""


INGEST_FEED_TO_TOPIC = f"""
    SELECT DISTINCT seq, created_at, text
    FROM (SELECT *, unnest({sql.LOOSE_TAGS}) AS tag FROM ({sql.FEED_EVENTS}))
    WHERE tag IN (SELECT upper(symbol) FROM ({WATCHLISTS_BY_FILE})
                  WHERE file_date = (SELECT max(file_date) FROM listing_lines))"""

STREAM_TOPIC_TO_STORE = _stored_mentions(MESSAGE_DECODE)

STREAM_LIVE_LEADERBOARD = period_boards(STORE_UPSERT)

STREAM_DASHBOARD_PAYLOAD = f"""
    SELECT year, month, day, {CHART_LISTS}
    FROM (SELECT DISTINCT year, month, day FROM ({STORE_UPSERT}))
    LEFT JOIN ({STREAM_LIVE_LEADERBOARD}) USING (year, month, day) GROUP BY year, month, day"""

FEED_TO_DASHBOARD = period_boards(_stored_mentions(INGEST_FEED_TO_TOPIC))

STREAM_SLIDING_SENTIMENT = f"""
    SELECT window_start, window_start + INTERVAL 1 HOUR AS window_end, ticker,
           count(*) AS mention_count, {sql.mean()} AS mean_score
    FROM (SELECT *, time_bucket(INTERVAL 15 MINUTE, posted) - to_minutes(unnest([0, 15, 30, 45])) AS window_start
          FROM ({sql.TIMED_MENTIONS}))
    GROUP BY window_start, ticker"""

STREAM_TICKER_BURSTS = f"""
    WITH marked AS (
        SELECT *, posted > lag(posted) OVER (PARTITION BY ticker ORDER BY posted) + INTERVAL 30 MINUTE AS opens
        FROM ({sql.TIMED_MENTIONS})
    )
    SELECT ticker, min(posted) AS first_time, max(posted) AS last_time,
           count(*) AS mention_count, {sql.mean()} AS mean_score
    FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY ticker ORDER BY posted) AS burst FROM marked)
    GROUP BY ticker, burst"""

STREAM_SENTIMENT_ALERTS = f"""
    WITH running AS (
        SELECT *, count(*) OVER w AS scored_count, {sql.mean(over='OVER w')} AS mean_score,
               {sql.sentiment_class('mean_score')} AS new_class
        FROM mentions WHERE {sql.not_null('ticker, sentiment_score')}
        WINDOW w AS (PARTITION BY year, month, day, ticker ORDER BY seq)
    )
    SELECT seq, year, month, day, ticker,
           lag(new_class, 1, 'neutral') OVER (PARTITION BY year, month, day, ticker ORDER BY seq) AS old_class,
           new_class, scored_count, mean_score
    FROM running QUALIFY old_class <> new_class"""

STREAM_FEED_ARCHIVE = f"""
    SELECT post_id, seq, created_at, text, deliveries FROM ({sql.FEED_POSTS})
    WHERE post_id NOT IN (SELECT deleted_id FROM ({sql.FEED_EVENTS}) WHERE deleted_id IS NOT NULL)"""

STREAM_REPOST_JOIN = f"""
    WITH seen AS (
        SELECT post_id, original_id, epoch_us(received_at) // 1000 AS ms, {sql.TICKERS} AS tickers
        FROM ({sql.FEED_POSTS})
    )
    SELECT repost.post_id AS repost_id, repost.original_id, repost.ms - original.ms AS delay_ms,
           [t FOR t IN original.tickers IF NOT list_contains(repost.tickers, t)] AS lost_tickers
    FROM seen repost JOIN seen original ON repost.original_id = original.post_id
    WHERE repost.post_id <> original.post_id AND abs(delay_ms) <= 86400000"""
