"""DuckDB reference SQL for the exact query in :mod:`tickermood.plans.models`."""

from __future__ import annotations

from tickermood.plans import common_sql as sql
from tickermood.plans.posts_sql import scored

_LABELLED_POSTS = """
    FROM posts JOIN post_labels USING (seq)
    WHERE text IS NOT NULL AND label IN ('negative', 'neutral', 'positive')"""

CLASS_THRESHOLD_SWEEP = f"""
    WITH trials AS (
        SELECT threshold_pct, label, {sql.sentiment_class('sentiment_score', 'threshold_pct / 100')} AS predicted,
               unnest(['negative', 'neutral', 'positive']) AS class
        FROM (SELECT *, unnest(range(5, 100, 5))::INT AS threshold_pct FROM ({scored(_LABELLED_POSTS)}))
    ),
    classes AS (
        SELECT threshold_pct, class, count(*) AS post_count,
               count(*) FILTER (label = class AND predicted = class) AS correct,
               count(*) FILTER (label = class) + count(*) FILTER (predicted = class) AS claimed
        FROM trials GROUP BY ALL
    )
    SELECT threshold_pct, post_count, sum(correct) / post_count AS accuracy,
           avg(if(claimed = 0, 0, 2 * correct / claimed)) AS macro_f1
    FROM classes GROUP BY threshold_pct, post_count"""
