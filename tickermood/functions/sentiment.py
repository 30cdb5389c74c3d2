"""Lexicon- and rule-based sentiment scoring with array expressions: no shuffle, Python worker or streaming state.

The rules follow Hutto and Gilbert, "A Parsimonious Rule-based Model for Sentiment Analysis of Social
Media Text" (ICWSM 2014). Each occurrence of a repeated word is scored in its own context.

The rules read three parallel arrays: ``_tokens`` (original case), ``_words`` (lowercase) and ``_entries``
(the dictionary entry for each word), so each token is looked up only once.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Callable, Mapping
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_contains,
    array_join,
    array_position,
    coalesce,
    col,
    exists,
    get,
    inline,
    lit,
    lower,
    regexp_replace,
    size,
    split,
    sqrt,
    struct,
    transform,
    upper,
    when,
)

from tickermood.functions.expressions import (
    bind,
    json_literal,
    build_lookup,
    evaluate_once,
)
from tickermood.functions.text import tokens

# Scoring constants. Tuples hold the values for one, two and three tokens back.
ALL_CAPS_INCREMENT = 0.733
BOOSTER_DECAY = (1.0, 0.95, 0.9)
NEVER_SO_FACTOR = (None, 1.5, 1.25)
DAMPENER_INCREMENT = -0.293
LEAST_FACTOR = -0.74
BEFORE_BUT_FACTOR = 0.5
AFTER_BUT_FACTOR = 1.5
NORMALISATION_ALPHA = 15

# Context window: the number of tokens before and after a scored word that can affect its valence.
REACH_BACK, REACH_AHEAD = 3, 2
# Candidate idiom spans, as inclusive (start, end) offsets from the scored word, in order of precedence.
IDIOM_SPANS = ((0, 2), (0, 1), (-1, 0), (-2, 0), (-2, -1), (-3, -1), (-3, -2))
# Candidate spans for a dampener, a two-word booster such as "kind of".
DAMPENER_SPANS = ((-3, -2), (-2, -1))

ENTRY_TYPE = (
    "struct<valence double, booster double, negator double, hints_phrase boolean>"
)


def _get_word(position: Column) -> Column:
    """Return the lowercase token at a zero-based position, or null if out of bounds."""
    return get("_words", position)


def _get_entry(position: Column) -> Column:
    return get("_entries", position)


def _slice_context_window(array_column: str, position: Column) -> Column:
    """Slice the context window around ``position``, which must have at least ``REACH_BACK`` preceding tokens."""
    return F.slice(
        array_column, position + (1 - REACH_BACK), REACH_BACK + 1 + REACH_AHEAD
    )


def _is_unrated(position: Column) -> Column:
    """Check whether the token at ``position`` is absent from the lexicon. Only such tokens modify a valence."""
    return (position >= 0) & _get_entry(position)["valence"].isNull()


def _is_all_caps(token: Column) -> Column:
    return (token == upper(token)) & (token != lower(token))


def _get_caps_increment(position: Column) -> Column:
    """Return the emphasis increment for an all-caps token, unless the entire text is in caps."""
    is_emphasised = col("_mixed_case") & _is_all_caps(get("_tokens", position))
    return when(is_emphasised, ALL_CAPS_INCREMENT).otherwise(0.0)


def _boost_valence(valence: Column, increment: Column) -> Column:
    """Move a valence away from zero by ``increment``."""
    return valence + increment * when(valence < 0, -1.0).otherwise(1.0)


def _get_by_distance(values: tuple[float | None, ...], distance: Column) -> Column:
    return json_literal(values, "array<double>")[distance - 1]


def _apply_context_modifiers(position: Column, valence: Column) -> Column:
    """Apply the word's all-caps emphasis, then the boosters and negators up to three tokens back."""

    def apply_modifier(acc: Column, distance: Column) -> Column:
        modifier_position = position - distance
        entry = _get_entry(modifier_position)
        increment = (
            entry["booster"] + _get_caps_increment(modifier_position)
        ) * _get_by_distance(BOOSTER_DECAY, distance)
        is_never_so = (_get_word(modifier_position) == "never") & _get_word(
            modifier_position + 1
        ).isin("so", "this")
        factor = coalesce(
            when(is_never_so, _get_by_distance(NEVER_SO_FACTOR, distance)),
            entry["negator"],
            lit(1.0),
        )
        return (
            when(entry.isNull() | entry["valence"].isNotNull(), acc)
            .when(entry["booster"].isNotNull(), _boost_valence(acc, increment))
            .otherwise(acc * factor)
        )

    return aggregate(
        json_literal([1, 2, 3], "array<int>"),
        _boost_valence(valence, _get_caps_increment(position)),
        apply_modifier,
    )


def _get_least_factor(position: Column) -> Column:
    """Return the factor that negates "least good" but not "at least good"."""
    factor = when(_get_word(position - 2).isin("at", "very"), 1.0).otherwise(
        LEAST_FACTOR
    )
    return when(_get_word(position - 1) == "least", factor).otherwise(1.0)


def _get_but_factor(position: Column) -> Column:
    """Return the factor that downweights words before the first "but" and upweights those after it."""
    but_position = col("_first_but")
    factor = when(position < but_position, BEFORE_BUT_FACTOR).otherwise(
        AFTER_BUT_FACTOR
    )
    return when((but_position < 0) | (position == but_position), 1.0).otherwise(factor)


def _get_phrase_weight(
    weights: Mapping[str, float], spans: tuple[tuple[int, int], ...], position: Column
) -> Column:
    """Return the weight of the first known phrase found in ``spans`` around ``position``, or null.

    The words in the context window are joined and matched against a single regex with one branch per span.
    """

    def build_span_pattern(start: int, end: int) -> str:
        candidates = [
            re.escape(phrase) for phrase in weights if phrase.count(" ") == end - start
        ]
        return (
            "[^ ]++ " * (start + REACH_BACK)
            + f"({'|'.join(candidates) or '(?!)'})(?![^ ])"
        )

    pattern = rf"\A(?:{'|'.join(build_span_pattern(*span) for span in spans)})?.*"
    matched_group = "".join(f"${index + 1}" for index in range(len(spans)))
    phrase = regexp_replace(
        array_join(_slice_context_window("_words", position), " "),
        pattern,
        matched_group,
    )
    return bind(phrase, build_lookup(weights, "double"))


def _map_rated_words(fn: Callable[[Column, Column], Column]) -> Column:
    """Map each non-booster lexicon word to ``fn(position, valence)`` and all other tokens to null."""

    def map_entry(entry: Column, position: Column) -> Column:
        starts_dampener = (_get_word(position) == "kind") & _get_word(
            position + 1
        ).eqNullSafe("of")
        is_rated = (
            entry["valence"].isNotNull() & entry["booster"].isNull() & ~starts_dampener
        )
        return when(is_rated, fn(position, entry["valence"]))

    return transform("_entries", map_entry)


class SentimentRules:
    """Rule-based sentiment scorer for cleaned text. All four dictionaries have lowercase keys.

    ``valences`` maps words to values from -4 to 4. ``boosters`` maps terms to the increment applied to the
    next valence, ``negators`` maps terms to the factor that negates it, and ``idioms`` maps phrases to valences.
    """

    def __init__(
        self,
        valences: Mapping[str, float],
        boosters: Mapping[str, float],
        negators: Mapping[str, float],
        idioms: Mapping[str, float],
    ):
        self._idioms = {
            phrase: weight for phrase, weight in idioms.items() if " " in phrase
        }
        self._hedges = {
            phrase: DAMPENER_INCREMENT for phrase in boosters if " " in phrase
        }
        fields = {
            "valence": valences,
            "booster": boosters,
            # "never so" adds emphasis even when "never" is not configured as a negator.
            "negator": {"never": 1.0, **negators},
            # Phrases are only searched for near their longest word, which tends to be their rarest.
            "hints_phrase": {
                max(phrase.split(" "), key=len): True
                for phrase in self._idioms | self._hedges
            },
        }
        entries: dict[str, dict[str, float]] = defaultdict(dict)
        for field, values in fields.items():
            for word in filter(None, values):
                entries[word][field] = values[word]
        self._entry_of = build_lookup(entries, ENTRY_TYPE)

    def with_score(
        self, df: DataFrame, text: Column, name: str = "sentiment_score"
    ) -> DataFrame:
        """Add a sentiment score for ``text``, from -1 to 1 with four decimal places, or 0 if no word is scored."""
        passthrough_columns = [column for column in df.columns if column != name]
        return self._tokenized(df, text).select(
            *passthrough_columns, evaluate_once(self._score).alias(name)
        )

    def word_valences(self, df: DataFrame, text: Column) -> DataFrame:
        """Return one row per scored word in ``text``, with its one-based ``position``, ``word`` and ``valence``.

        The valence includes all-caps emphasis, boosters and negation, but not the phrase, "least" and "but" rules.
        """

        def build_word_struct(position: Column, valence: Column) -> Column:
            return struct(
                position + 1,
                _get_word(position),
                _apply_context_modifiers(position, valence),
            )

        rated_words = inline(array_compact(_map_rated_words(build_word_struct)))
        return self._tokenized(df, text).select(
            *df.columns, rated_words.alias("position", "word", "valence")
        )

    def plain_valences(self, df: DataFrame, text: Column) -> DataFrame:
        """Return the ``words`` of each ``text`` and their unadjusted lexicon ``valences``, skipping rows with no words."""
        tokenized_df = self._tokenized(df, text).where(size("_tokens") > 0)
        return tokenized_df.select(
            col("_words").alias("words"), col("_entries.valence").alias("valences")
        )

    @cached_property
    def _score(self) -> Column:
        """The score expression over the intermediate columns, cached for reuse across micro-batches."""

        def score_word(position: Column, valence: Column) -> Column:
            has_phrase_hint = array_contains(
                _slice_context_window("_entries", position)["hints_phrase"], True
            )
            is_phrase_candidate = _is_unrated(position - REACH_BACK) & has_phrase_hint
            idiom = when(
                is_phrase_candidate,
                _get_phrase_weight(self._idioms, IDIOM_SPANS, position),
            )
            dampener = when(
                is_phrase_candidate,
                _get_phrase_weight(self._hedges, DAMPENER_SPANS, position),
            )
            word_score = coalesce(
                idiom, _apply_context_modifiers(position, valence)
            ) + coalesce(dampener, lit(0.0))
            return word_score * _get_least_factor(position) * _get_but_factor(position)

        return aggregate(
            _map_rated_words(score_word),
            lit(0.0),
            lambda total, word_score: coalesce(word_score + total, total),
            lambda total: F.round(total / sqrt(total * total + NORMALISATION_ALPHA), 4),
        )

    def _dictionary(
        self, df: DataFrame
    ) -> tuple[DataFrame, Callable[[Column], Column]]:
        """Return ``df`` with any columns needed to look up its ``_words``, along with the lookup function."""
        return df, self._entry_of

    def _tokenized(self, df: DataFrame, text: Column) -> DataFrame:
        """Tokenize ``text`` and add the intermediate columns used by the scoring rules."""
        # Lowercase the tokens as one string to stay in codegen; a lambda would fall back to interpreted evaluation.
        lowercase_tokens = split(lower(array_join("_tokens", " ")), " ")
        tokenized_df = df.select(
            "*", tokens(text, min_length=2).alias("_tokens")
        ).select("*", lowercase_tokens.alias("_words"))
        tokenized_df, lookup_entry = self._dictionary(tokenized_df)
        return tokenized_df.select(
            "*",
            transform("_words", lookup_entry).alias("_entries"),
            exists("_tokens", lambda token: ~_is_all_caps(token)).alias("_mixed_case"),
            (array_position("_words", "but") - 1).alias("_first_but"),
        )
