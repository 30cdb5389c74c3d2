"""Sentiment scoring with a lexicon that is too large to broadcast, such as one learned from the posts."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    explode,
    map_from_entries,
    sha2,
    struct,
)

from tickermood.functions.expressions import json_literal
from tickermood.functions.sentiment import ENTRY_TYPE, SentimentRules
from tickermood.operators.joins import lookup_join


class JoinedSentimentRules(SentimentRules):
    """Sentiment rules backed by a ``lexicon`` DataFrame of ``(token, valence)``.

    Each distinct text is joined to the few lexicon entries it uses. The joins require shuffles, so a stream
    must be scored per micro-batch.
    """

    def __init__(
        self,
        lexicon: DataFrame,
        boosters: Mapping[str, float],
        negators: Mapping[str, float],
        idioms: Mapping[str, float],
    ):
        super().__init__({}, boosters, negators, idioms)
        self._lexicon = (
            lexicon.select("token", "valence").where(col("token") != "").dropna()
        )

    def _dictionary(
        self, df: DataFrame
    ) -> tuple[DataFrame, Callable[[Column], Column]]:
        keyed = df.withColumn("_text", sha2(array_join("_words", " "), 256))
        text_tokens = keyed.select("_text", explode("_words").alias("token")).distinct()
        valence_map = map_from_entries(collect_list(struct("token", "valence"))).alias(
            "_lexicon"
        )
        text_lexicons = (
            lookup_join(text_tokens, self._lexicon, ["token"])
            .groupBy("_text")
            .agg(valence_map)
        )

        def lookup_entry(word: Column) -> Column:
            entry = coalesce(self._entry_of(word), json_literal({}, ENTRY_TYPE))
            return entry.withField("valence", col("_lexicon")[word])

        return (
            lookup_join(keyed, text_lexicons, ["_text"], "left", small=False),
            lookup_entry,
        )
