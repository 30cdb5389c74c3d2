"""DuckDB reference SQL for the queries in :mod:`tickermood.plans.leaderboards`."""

from __future__ import annotations

from tickermood.plans import common_sql as sql


def _ranking_query(source: str, keys: str) -> str:
    return f"""
        SELECT {keys}, row_number() OVER (PARTITION BY {keys} ORDER BY count(*) DESC, ticker)::INT AS rank,
               ticker, count(*) AS mention_count, {sql.mean()} AS mean_score,
               {sql.sentiment_class('mean_score')} AS sentiment_class
        FROM ({source}) WHERE {sql.not_null(f'{keys}, ticker')} GROUP BY {keys}, ticker"""


def period_boards(source: str) -> str:
    """Return SQL for each period's top ten tickers. ``source`` is a query with the store's schema."""
    return (
        f"SELECT * FROM ({_ranking_query(source, 'year, month, day')}) WHERE rank <= 10"
    )


LEADERBOARD_TODAY = f"""
    SELECT * EXCLUDE (year, month, day) FROM ({period_boards('FROM mentions')})
    WHERE year = 2024 AND month = 1 AND day = 1"""

_RGB = "CASE sentiment_class WHEN 'positive' THEN '0, 255, 0' WHEN 'negative' THEN '255, 0, 0' ELSE '202, 179, 136' END"
_CHART_FIELDS = {
    "ticker": "ticker",
    "sentiment_score": "mean_score",
    "count": "mention_count",
    "border_colour": f"'rgba(' || {_RGB} || ', 1)'",
    "background_colour": f"'rgba(' || {_RGB} || ', 0.2)'",
}
CHART_LISTS = ", ".join(
    f"coalesce(list({value} ORDER BY rank) FILTER (rank IS NOT NULL), []) AS {name}"
    for name, value in _CHART_FIELDS.items()
)

DASHBOARD_PAYLOAD = f"SELECT {CHART_LISTS} FROM ({LEADERBOARD_TODAY})"

TICKER_SENTIMENT = f"""
    SELECT year, month, day, ticker, count(*) AS mention_count, {sql.mean()} AS mean_score,
           {sql.sentiment_class('mean_score')} AS sentiment_class,
           count(*) FILTER (sentiment_score >= 0.3) AS positive_count,
           count(*) FILTER (sentiment_score <= -0.3) AS negative_count,
           count(*) FILTER (abs(sentiment_score) < 0.3) AS neutral_count
    FROM mentions WHERE ticker IS NOT NULL GROUP BY year, month, day, ticker"""

LEADERBOARD_CONFIDENCE = f"""
    WITH margins AS (
        SELECT year, month, day, ticker,
               least(sqrt(2 * ln(80) / n), sqrt(2 * ln(160) * variance / n) + 14 * ln(160) / (3 * (n - 1))) AS margin
        FROM (SELECT year, month, day, ticker, nullif(count(sentiment_score), 0) AS n,
                     var_samp(sentiment_score) AS variance
              FROM mentions GROUP BY ALL)
    )
    SELECT *, margin IS NOT NULL
              AND {sql.sentiment_class('mean_score - margin')} = {sql.sentiment_class('mean_score + margin')} AS settled
    FROM ({period_boards('FROM mentions')}) JOIN margins USING (year, month, day, ticker)"""

LEADERBOARD_BY_DATE = f"""
    WITH ranked AS ({_ranking_query('FROM mentions', 'event_date')})
    SELECT today.*, before.rank AS previous_rank
    FROM ranked today
    LEFT JOIN ranked before ON before.ticker = today.ticker AND before.event_date = today.event_date - 1
    WHERE today.rank <= 10"""

_CUMULATIVE_HOURLY_MENTIONS = "SELECT * REPLACE (unnest(range(hour, 24))::INT AS hour) FROM mentions WHERE hour >= 0"

LEADERBOARD_HISTORY = f"""
    SELECT * EXCLUDE (sentiment_class) FROM ({_ranking_query(_CUMULATIVE_HOURLY_MENTIONS, 'event_date, hour')})
    WHERE rank <= 10"""

LEADERBOARD_LOCAL_DAY = f"""
    SELECT local_date, row_number() OVER (PARTITION BY local_date ORDER BY count(*) DESC, ticker)::INT AS rank,
           ticker, count(*) AS post_count
    FROM (SELECT timezone('America/New_York', timezone('UTC', {sql.CREATED_INSTANT}))::DATE AS local_date,
                 unnest({sql.TICKERS}) AS ticker
          FROM posts)
    WHERE local_date IS NOT NULL GROUP BY local_date, ticker QUALIFY rank <= 10"""

_POOLED_MENTIONS = """
    SELECT m.* REPLACE (shown AS event_date)
    FROM (SELECT DISTINCT event_date AS shown FROM mentions WHERE ticker IS NOT NULL) JOIN mentions m
      ON event_date <= shown AND m.year = year(shown) AND m.month = month(shown) AND m.day = isodow(shown)"""

WEEKDAY_POOLING_AUDIT = f"""
    SELECT event_date, pool.rank AS shown_rank, ticker, pool.mention_count AS shown_count,
           coalesce(own.mention_count, 0) AS own_count, own.rank AS own_rank
    FROM ({_ranking_query(_POOLED_MENTIONS, 'event_date')}) pool
    LEFT JOIN ({_ranking_query('FROM mentions', 'event_date')}) own USING (event_date, ticker)
    WHERE pool.rank <= 10"""
