"""DuckDB reference SQL for the exact queries in :mod:`tickermood.plans.audience`."""

from __future__ import annotations

from tickermood.plans import common_sql as sql
from tickermood.plans.posts_sql import scored

TICKER_TOP_AUTHORS = f"""
    SELECT ticker, row_number() OVER (PARTITION BY ticker ORDER BY count(*) DESC, author_id)::INT AS rank,
           author_id, last(screen_name ORDER BY seq) AS screen_name, count(*) AS post_count,
           count(*) / sum(count(*)) OVER (PARTITION BY ticker) AS post_share
    FROM (SELECT *, unnest({sql.TICKERS}) AS ticker FROM ({sql.FEED_POSTS}) WHERE author_id IS NOT NULL)
    GROUP BY ticker, author_id QUALIFY rank <= 3"""

_WEIGHTED_POSTS = f"SELECT seq, text, if(followers > 0, followers, 0) AS reach FROM ({sql.FEED_POSTS})"

FOLLOWER_WEIGHTED_SENTIMENT = f"""
    SELECT ticker, count(*) AS post_count, sum(reach)::BIGINT AS total_weight, {sql.mean()} AS mean_score,
           round_even(sum(round(sentiment_score * 10000)::HUGEINT * reach) / nullif(10 * sum(reach), 0), 0)
               / 1000 + 0.0 AS weighted_score
    FROM (SELECT *, unnest({sql.TICKERS}) AS ticker FROM ({scored(_WEIGHTED_POSTS)})) GROUP BY ticker"""

_POSTS_WITH_AUTHOR = (
    f"SELECT seq, text, author_id FROM ({sql.FEED_POSTS}) WHERE author_id IS NOT NULL"
)

AUTHOR_BALANCED_SENTIMENT = f"""
    WITH voted AS (
        SELECT ticker, sentiment_score, if(seq = min(seq) OVER w, {sql.mean(over='OVER w')}, NULL) AS vote
        FROM (SELECT *, unnest({sql.TICKERS}) AS ticker FROM ({scored(_POSTS_WITH_AUTHOR)}))
        WINDOW w AS (PARTITION BY ticker, author_id)
    )
    SELECT ticker, count(*) AS post_count, count(vote) AS author_count,
           {sql.mean()} AS mean_score, {sql.mean('vote')} AS balanced_score,
           count(*) FILTER (vote >= 0.3) AS positive_authors, count(*) FILTER (vote <= -0.3) AS negative_authors
    FROM voted GROUP BY ticker"""

REPOST_CASCADES = f"""
    SELECT original_id, first({sql.TICKERS} ORDER BY received_at, seq) AS tickers,
           count(*) AS repost_count, count(DISTINCT author_id) AS author_count,
           sum(if(is_peak AND author_id IS NOT NULL AND followers > 0, followers, 0))::BIGINT AS followers_reached,
           min(received_at) AS first_repost, max(received_at) AS last_repost
    FROM (SELECT * REPLACE (coalesce(doc ->> '$.retweeted_status.text', text) AS text),
                 row_number() OVER (PARTITION BY original_id, author_id ORDER BY followers DESC) = 1 AS is_peak
          FROM ({sql.FEED_POSTS}) WHERE original_id IS NOT NULL)
    GROUP BY original_id"""

REPLY_THREADS = f"""
    WITH RECURSIVE seen AS (SELECT post_id, parent_id, {sql.CASHTAGS}[1] AS ticker FROM ({sql.FEED_POSTS})),
    replies AS (FROM seen WHERE parent_id < post_id AND parent_id IN (SELECT post_id FROM seen)),
    threads AS (
        SELECT post_id, post_id AS root_id, 0 AS depth, ticker FROM seen ANTI JOIN replies USING (post_id)
        UNION ALL
        SELECT reply.post_id, root_id, depth + 1, coalesce(reply.ticker, parent.ticker)
        FROM replies reply JOIN threads parent ON reply.parent_id = parent.post_id
    )
    SELECT * FROM threads"""
