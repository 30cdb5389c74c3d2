"""DuckDB reference SQL for the exact queries in :mod:`tickermood.plans.network`."""

from __future__ import annotations

from tickermood.plans import common_sql as sql

_PAIR_CTES = f"""
    named AS (SELECT seq, unnest({sql.TICKERS}) AS ticker FROM posts),
    total AS (SELECT count(DISTINCT seq) AS n FROM named),
    singles AS (SELECT ticker, count(*) AS posts FROM named GROUP BY ticker),
    pairs AS (
        SELECT a.ticker AS ticker_a, b.ticker AS ticker_b, count(*) AS pair_count
        FROM named a JOIN named b ON a.seq = b.seq AND a.ticker < b.ticker GROUP BY ALL
    )"""

CO_MENTION_PAIRS = f"""
    WITH {_PAIR_CTES}
    SELECT pairs.*, pair_count / (a.posts + b.posts - pair_count) AS jaccard,
           pair_count * (FROM total) / (a.posts * b.posts) AS lift
    FROM pairs JOIN singles a ON a.ticker = ticker_a JOIN singles b ON b.ticker = ticker_b"""

TICKER_BASKET_RULES = f"""
    WITH {_PAIR_CTES},
    rules AS (
        SELECT a.ticker AS ticker_a, b.ticker AS ticker_b, c.ticker AS consequent, count(*) AS support
        FROM named a JOIN named b USING (seq) JOIN named c USING (seq)
        WHERE a.ticker < b.ticker AND c.ticker NOT IN (a.ticker, b.ticker)
        GROUP BY ALL HAVING support >= 2 AND support >= (FROM total) / 10000
    )
    SELECT rules.*, support / pair_count AS confidence, confidence * (FROM total) / posts AS lift
    FROM rules JOIN pairs USING (ticker_a, ticker_b) JOIN singles ON ticker = consequent"""

TICKER_GROUPS = f"""
    WITH RECURSIVE strong AS (FROM ({CO_MENTION_PAIRS}) WHERE pair_count >= 2 AND jaccard >= 0.02),
    links AS (SELECT ticker_a AS ticker, ticker_b AS partner FROM strong UNION SELECT ticker_b, ticker_a FROM strong),
    reached AS (
        SELECT ticker, ticker AS origin FROM links GROUP BY ticker HAVING ticker < min(partner)
        UNION
        SELECT partner, origin FROM reached JOIN links USING (ticker)
    )
    SELECT *, count(*) OVER (PARTITION BY group_name) AS group_size
    FROM (SELECT ticker, min(origin) AS group_name FROM reached GROUP BY ticker)"""
