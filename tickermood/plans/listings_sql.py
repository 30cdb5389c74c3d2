"""DuckDB reference SQL for the queries in :mod:`tickermood.plans.listings`."""

from __future__ import annotations

from tickermood.plans import common_sql as sql

_CSV_FIELD_PATTERN = ',("(?:[^"]|"")*"|[^,"][^,]*|)'

CSV_RECORDS = rf"""
    SELECT line_id, file_date, line_no, [
               nullif(if(c LIKE '"%', replace(c[2:-2], '""', '"'), c), '')
               FOR c IN regexp_extract_all(',' || line_text, '{_CSV_FIELD_PATTERN}', 1)] AS cells
    FROM listing_lines WHERE line_no > 1 AND regexp_full_match(',' || line_text, '({_CSV_FIELD_PATTERN}){{8}}')"""

LISTING_CSV_LOAD = f"""
    SELECT line_id, file_date, cells[1] AS symbol, cells[2] AS company,
           if(regexp_full_match(cells[4], ' *[-+.0-9eE]+ *') AND isfinite(try_cast(cells[4] AS DOUBLE)),
              try_cast(cells[4] AS DOUBLE), NULL) AS market_cap,
           cells[7] AS sector, cells[8] AS industry
    FROM ({CSV_RECORDS}) WHERE cells[1] IS NOT NULL"""

WATCHLIST_TOP_CAPS = """
    SELECT row_number() OVER (ORDER BY market_cap DESC, symbol)::INT AS rank,
           symbol, '$' || symbol AS cashtag, market_cap
    FROM listing WHERE symbol IS NOT NULL AND NOT isnan(market_cap) QUALIFY rank <= 250"""

TRACKED_SYMBOLS = f"SELECT upper(symbol) FROM ({WATCHLIST_TOP_CAPS})"

WATCHLISTS_BY_FILE = f"""
    SELECT file_date, symbol FROM ({LISTING_CSV_LOAD}) WHERE market_cap IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY file_date ORDER BY market_cap DESC, symbol) <= 250"""

WATCHLIST_HISTORY = f"""
    WITH files AS (
        SELECT file_date, row_number() OVER w AS number, lead(file_date) OVER w AS next_date
        FROM (SELECT DISTINCT file_date FROM listing_lines) WINDOW w AS (ORDER BY file_date)
    ),
    runs AS (
        SELECT *, number - row_number() OVER (PARTITION BY symbol ORDER BY file_date) AS run
        FROM (SELECT DISTINCT * FROM ({WATCHLISTS_BY_FILE})) JOIN files USING (file_date)
    )
    SELECT symbol, min(file_date) AS valid_from, last(next_date ORDER BY file_date) AS valid_to,
           count(*)::INT AS file_count
    FROM runs GROUP BY symbol, run"""

TRACKED_POSTS = f"""
    SELECT DISTINCT seq, created_at, text FROM (SELECT *, unnest({sql.LOOSE_TAGS}) AS tag FROM posts)
    WHERE tag IN ({TRACKED_SYMBOLS})"""

TRACKED_POSTS_AS_OF = f"""
    WITH tags AS (
        SELECT seq, unnest({sql.LOOSE_TAGS}) AS tag, file_date
        FROM ({sql.FEED_EVENTS})
        ASOF JOIN (SELECT DISTINCT file_date FROM listing_lines) ON received_at::DATE >= file_date
    )
    SELECT seq, file_date, list(DISTINCT tag ORDER BY tag) AS symbols
    FROM tags JOIN (SELECT file_date, upper(symbol) AS tag FROM ({WATCHLISTS_BY_FILE})) USING (file_date, tag)
    GROUP BY ALL"""

WATCHLIST_COVERAGE = f"""
    WITH watched AS (
        SELECT upper(symbol) AS symbol, min(rank) AS cap_rank, arg_min(market_cap, rank) AS market_cap
        FROM ({WATCHLIST_TOP_CAPS}) GROUP BY 1
    ),
    talk AS (
        SELECT watched.*, count(seq) AS mention_count, {sql.mean()} AS mean_score, max(event_date) AS last_date
        FROM watched LEFT JOIN mentions ON ticker = symbol GROUP BY ALL
    )
    SELECT *, mention_count / nullif(sum(mention_count) OVER (), 0) AS mention_share,
           market_cap / nullif(sum(market_cap) OVER (), 0) AS cap_share
    FROM talk"""

OFF_WATCHLIST_TICKERS = f"""
    SELECT ticker, EXISTS (FROM listing WHERE upper(symbol) = ticker) AS listed,
           count(*) AS mention_count, {sql.mean()} AS mean_score, min(event_date) AS first_date
    FROM mentions WHERE ticker IS NOT NULL AND ticker NOT IN ({TRACKED_SYMBOLS}) GROUP BY ticker"""

MISTYPED_TICKERS = f"""
    WITH unlisted AS (
        SELECT ticker, count(*) AS mention_count FROM mentions
        WHERE NOT EXISTS (FROM listing WHERE upper(symbol) = ticker) GROUP BY ticker
    ),
    edits AS (
        SELECT *, unnest(range(0, length(ticker) + 1)) AS same FROM unlisted, ({TRACKED_SYMBOLS}) watched(symbol)
    )
    SELECT ticker, mention_count, list(DISTINCT symbol ORDER BY symbol) AS symbols
    FROM edits
    WHERE left(ticker, same) = left(symbol, same)
      AND (ticker[same + 2:] IN (symbol[same + 2:], symbol[same + 1:]) OR ticker[same + 1:] = symbol[same + 2:])
    GROUP BY ALL"""

SECTOR_SENTIMENT_ROLLUP = f"""
    WITH companies AS (
        SELECT upper(symbol) AS ticker, sector, industry FROM listing
        QUALIFY row_number() OVER (PARTITION BY upper(symbol) ORDER BY market_cap DESC, sector, industry) = 1
    ),
    placed AS (
        SELECT event_date, ticker, sentiment_score, unnest(['industry', 'sector', 'market']) AS level,
               coalesce(sector, 'unknown') AS own_sector, coalesce(industry, 'unknown') AS own_industry
        FROM mentions LEFT JOIN companies USING (ticker) WHERE {sql.not_null('ticker, event_date')}
    )
    SELECT event_date, level, if(level = 'market', 'all', own_sector) AS sector,
           if(level = 'industry', own_industry, 'all') AS industry,
           count(*) AS mention_count, count(DISTINCT ticker) AS ticker_count, {sql.mean()} AS mean_score
    FROM placed GROUP BY ALL"""
