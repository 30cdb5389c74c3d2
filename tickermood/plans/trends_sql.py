"""DuckDB reference SQL for the exact queries in :mod:`tickermood.plans.trends`."""

from __future__ import annotations

from tickermood.plans import common_sql as sql
from tickermood.plans.listings_sql import CSV_RECORDS, TRACKED_SYMBOLS

_DAILY_MEANS = f"""
    SELECT ticker, event_date, count(*) AS mention_count, {sql.mean()} AS mean_score
    FROM mentions WHERE {sql.not_null('ticker, event_date, sentiment_score')} GROUP BY ALL"""

_HOURLY_CTES = f"""
    timed AS ({sql.TIMED_MENTIONS}),
    hours AS (
        SELECT ticker, hour_start, count(*) AS mention_count, {sql.mean()} AS mean_score FROM timed GROUP BY ALL
    )"""

ROLLING_SENTIMENT = f"""
    WITH {_HOURLY_CTES}
    SELECT h.*, count(*) AS count_24h, {sql.mean()} AS mean_24h
    FROM hours h JOIN timed t
      ON t.ticker = h.ticker AND t.hour_start BETWEEN h.hour_start - INTERVAL 23 HOUR AND h.hour_start
    GROUP BY ALL"""

MENTION_SPIKES = f"""
    WITH {_HOURLY_CTES},
    baselines AS (
        SELECT h.*, coalesce(sum(b.mention_count), 0) / 168 AS baseline_mean,
               coalesce(sum(b.mention_count * b.mention_count), 0) / 168 AS mean_square
        FROM hours h LEFT JOIN hours b
          ON b.ticker = h.ticker AND date_diff('hour', b.hour_start, h.hour_start) BETWEEN 1 AND 168
        GROUP BY ALL
    )
    SELECT ticker, hour_start, mention_count, baseline_mean,
           (mention_count - baseline_mean) / sqrt(mean_square - baseline_mean ** 2 + 1) AS spike_score, mean_score
    FROM baselines
    WHERE spike_score >= 3 AND hour_start >= (SELECT min(hour_start) + INTERVAL 168 HOUR FROM hours)"""

SENTIMENT_STREAKS = f"""
    WITH days AS (
        SELECT *, event_date - row_number() OVER (PARTITION BY ticker, sentiment_class ORDER BY event_date)::INT
                  AS run
        FROM (SELECT *, {sql.sentiment_class('mean_score')} AS sentiment_class FROM ({_DAILY_MEANS}))
    ),
    runs AS (
        SELECT ticker, min(event_date) AS start_date, max(event_date) AS end_date, sentiment_class,
               count(*)::INT AS day_count, sum(mention_count)::BIGINT AS mention_count
        FROM days GROUP BY ticker, sentiment_class, run
    )
    SELECT runs.*, days.sentiment_class AS next_class
    FROM runs LEFT JOIN days ON days.ticker = runs.ticker AND days.event_date = runs.end_date + 1"""

SENTIMENT_TURNING_POINTS = f"""
    WITH sides AS (
        SELECT ticker, days.event_date AS turning_date,
               if(mentions.event_date < turning_date, sentiment_score, NULL) AS earlier,
               if(mentions.event_date >= turning_date, sentiment_score, NULL) AS later
        FROM ({_DAILY_MEANS}) days JOIN mentions USING (ticker)
    )
    SELECT ticker, turning_date, count(earlier) AS count_before, {sql.mean('earlier')} AS mean_before,
           count(later) AS count_after, {sql.mean('later')} AS mean_after,
           round(abs(avg(later) - avg(earlier)) * sqrt(count_before * count_after / (count_before + count_after)), 6)
               AS strength
    FROM sides GROUP BY ticker, turning_date HAVING least(count_before, count_after) >= 20
    QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY strength DESC, turning_date) = 1"""

WEEKDAY_HOUR_PROFILE = f"""
    SELECT ticker, hour,
           count(*) FILTER (day = 1) AS mon, count(*) FILTER (day = 2) AS tue, count(*) FILTER (day = 3) AS wed,
           count(*) FILTER (day = 4) AS thu, count(*) FILTER (day = 5) AS fri, count(*) FILTER (day = 6) AS sat,
           count(*) FILTER (day = 7) AS sun, count(*) AS mention_count, {sql.mean()} AS mean_score
    FROM mentions WHERE ticker IS NOT NULL AND hour BETWEEN 0 AND 23 AND day BETWEEN 1 AND 7 GROUP BY ALL"""

SENTIMENT_CORRELATION = f"""
    WITH days AS (FROM ({_DAILY_MEANS}) WHERE ticker IN ({TRACKED_SYMBOLS}))
    SELECT a.ticker AS ticker_a, b.ticker AS ticker_b, count(*)::INT AS shared_days,
           if(count(DISTINCT a.mean_score) > 1 AND count(DISTINCT b.mean_score) > 1,
              round(corr(a.mean_score, b.mean_score), 6) + 0.0, NULL) AS correlation
    FROM days a JOIN days b ON a.event_date = b.event_date AND a.ticker < b.ticker
    GROUP BY 1, 2 HAVING count(*) >= 7"""

EXTREME_POSTS = f"""
    WITH texts AS (
        SELECT *, {sql.sentiment_class('sentiment_score')} AS side
        FROM mentions WHERE ticker IS NOT NULL AND abs(sentiment_score) >= 0.3
        QUALIFY row_number() OVER (
            PARTITION BY ticker, side, cleaned_tweet ORDER BY abs(sentiment_score) DESC, seq DESC) = 1
    )
    SELECT ticker, side,
           row_number() OVER (PARTITION BY ticker, side ORDER BY abs(sentiment_score) DESC, seq DESC)::INT AS rank,
           seq, sentiment_score, text
    FROM texts QUALIFY rank <= 3"""

TICKER_COPY_INFLATION = f"""
    SELECT ticker, count(*) AS mention_count, count(*) FILTER (is_original) AS original_count,
           max(copies) AS largest_group, {sql.mean()} AS mean_score,
           {sql.mean('if(is_original, sentiment_score, NULL)')} AS original_mean
    FROM (SELECT *, seq = min(seq) OVER w AS is_original, count(*) OVER w AS copies
          FROM mentions WHERE ticker IS NOT NULL WINDOW w AS (PARTITION BY ticker, cleaned_tweet))
    GROUP BY ticker"""

SENTIMENT_VS_RETURNS = rf"""
    WITH periods AS (
        SELECT file_date AS period_start, lead(file_date) OVER by_date AS period_end, row_number() OVER by_date AS n
        FROM (SELECT DISTINCT file_date FROM listing_lines) WINDOW by_date AS (ORDER BY file_date)
    ), prices AS (
        SELECT file_date, upper(cells[1]) AS ticker, arg_min(amount, line_no) AS price
        FROM (SELECT *, round(try_cast(cells[3][2:] AS DOUBLE) * 10000) AS amount FROM ({CSV_RECORDS}))
        WHERE regexp_full_match(cells[3], '\$[0-9]+(\.[0-9]+)?') AND amount > 0 GROUP BY ALL
    ), gains AS (
        SELECT n AS later, opening.ticker, round_even(1e6 * (closing.price - opening.price) / opening.price, 0) AS gain
        FROM periods JOIN prices opening ON opening.file_date = period_start
        JOIN prices closing ON closing.file_date = period_end AND closing.ticker = opening.ticker
    ), talk AS (
        SELECT n, period_start, ticker, count(*) AS size, {sql.mean()} AS mean_score
        FROM mentions JOIN periods ON event_date >= period_start AND event_date < period_end GROUP BY ALL
    ), signals AS (
        SELECT n, period_start, ticker, 'sentiment' AS signal, mean_score AS value FROM talk WHERE value IS NOT NULL
        UNION ALL
        SELECT talk.n, talk.period_start, talk.ticker, 'attention', talk.size / earlier.size
        FROM talk JOIN talk earlier ON earlier.ticker = talk.ticker AND earlier.n = talk.n - 1
    ), ranked AS (
        SELECT period_start, signal, (later - n)::INT AS periods_ahead,
               rank() OVER (series ORDER BY value) - rank() OVER (series ORDER BY value DESC) AS x,
               rank() OVER (series ORDER BY gain) - rank() OVER (series ORDER BY gain DESC) AS y
        FROM signals JOIN gains USING (ticker) WHERE later - n IN (0, 1)
        WINDOW series AS (PARTITION BY n, signal, later)
    )
    SELECT period_start, signal, periods_ahead, count(*) AS symbol_count,
           round(nullif(corr(x, y), 'NaN'), 6) AS correlation
    FROM ranked GROUP BY ALL HAVING count(*) >= 3"""
