"""DuckDB SQL equivalents of the exact (non-approximate) queries in :mod:`tickermood.plans.wording`."""

from __future__ import annotations

from tickermood.plans import common_sql as sql
from tickermood.plans.posts_sql import scored, with_score

_DISTINCT_WORDS = f"SELECT *, unnest(list_distinct({sql.words('cleaned_tweet')})) AS word FROM mentions"

SENTIMENT_DRIVERS = f"""
    WITH weighed AS (
        SELECT ticker, word, count(*) AS occurrences, round(count(*) * valence, 4) AS contribution
        FROM (SELECT ticker, unnest({sql.words('cleaned_tweet')}) AS word FROM mentions)
        JOIN lexicon ON word = token WHERE ticker IS NOT NULL GROUP BY ticker, word, valence
    )
    SELECT ticker, row_number() OVER (PARTITION BY ticker ORDER BY abs(contribution) DESC, word)::INT AS rank,
           word, occurrences, contribution
    FROM weighed QUALIFY rank <= 5"""

DISTINCTIVE_WORDS = f"""
    WITH weighed AS (
        SELECT ticker, word, count(*) AS row_count,
               round(count(*) * ln((SELECT count(DISTINCT ticker) FROM mentions)
                                   / count(*) OVER (PARTITION BY word)), 6) AS weight
        FROM ({_DISTINCT_WORDS}) WHERE word <> lower(ticker) GROUP BY ticker, word
    )
    SELECT ticker, row_number() OVER (PARTITION BY ticker ORDER BY weight DESC, word)::INT AS rank,
           word, row_count, weight
    FROM weighed QUALIFY rank <= 10"""

LEXICON_GAPS = f"""
    SELECT word, count(*) AS row_count, count(DISTINCT ticker) AS ticker_count, {sql.mean()} AS mean_score
    FROM ({_DISTINCT_WORDS})
    WHERE sentiment_score IS NOT NULL AND word NOT IN (
        SELECT token FROM lexicon UNION SELECT term FROM modifier_words
        UNION SELECT lower(ticker) FROM mentions WHERE ticker IS NOT NULL)
    GROUP BY word HAVING row_count >= 5 AND abs(mean_score) >= 0.3"""

TICKER_HASHTAGS = rf"""
    WITH tagged AS (
        SELECT text, unnest(list_distinct(
                   [lower(regexp_extract(t, '^#([\pL\pN_]+)', 1)) FOR t IN {sql.tokens('text')}])) AS hashtag
        FROM posts
    )
    SELECT ticker, row_number() OVER (PARTITION BY ticker ORDER BY count(*) DESC, hashtag)::INT AS rank,
           hashtag, count(*) AS post_count
    FROM (SELECT hashtag, unnest({sql.TICKERS}) AS ticker FROM tagged WHERE hashtag <> '')
    GROUP BY ticker, hashtag QUALIFY rank <= 5"""

MISSED_CASHTAGS = f"""
    SELECT tag, count(*) AS loose_posts, count(*) FILTER (NOT list_contains(strict, tag)) AS missed_posts,
           count(*) FILTER (strict = []) AS dropped_posts, missed_posts / loose_posts AS missed_share
    FROM (SELECT unnest({sql.LOOSE_TAGS}) AS tag, {sql.CASHTAGS} AS strict FROM posts) GROUP BY tag"""

_WITHOUT_EMOJI = f"SELECT seq, {sql.strip_punctuation(sql.strip_noise('text'))} AS cleaned_tweet FROM posts"

EMOJI_SCORE_EFFECT = f"""
    SELECT name, count(*) AS post_count, {sql.mean('named')} AS mean_with, {sql.mean('plain')} AS mean_without,
           count(*) FILTER ({sql.sentiment_class('named')} <> {sql.sentiment_class('plain')}) AS class_changes
    FROM (SELECT seq, unnest(list_distinct(names)) AS name, sentiment_score AS named
          FROM ({scored('FROM posts')}))
    JOIN (SELECT seq, sentiment_score AS plain FROM ({with_score(_WITHOUT_EMOJI)})) USING (seq)
    GROUP BY name"""
