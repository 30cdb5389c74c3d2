"""Extract cashtags and hashtags from raw post text. All functions return null for null input."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    concat,
    lit,
    lower,
    regexp_extract_all,
    sort_array,
    transform,
    upper,
)

from tickermood.functions.text import TOKEN_CHARACTER, WORD_CHARACTER

# Each pattern matches its literal prefix before any lookbehind, so the regex engine can skip unrelated text.
_CASHTAG_PATTERN = rf"\$(?<!{TOKEN_CHARACTER}.)(\p{{L}}++)(?!{TOKEN_CHARACTER})"
_LOOSE_CASHTAG_PATTERN = rf"\$([A-Za-z]++)(?!{WORD_CHARACTER})"
_HASHTAG_PATTERN = f"#(?<!{TOKEN_CHARACTER}.)({WORD_CHARACTER}+)"


def cashtags(text: Column) -> Column:
    """Extract uppercased symbols from tokens of ``$`` followed only by letters, preserving order and duplicates."""
    return transform(
        regexp_extract_all(text, lit(_CASHTAG_PATTERN)), lambda tag: upper(tag)
    )


def tickers(text: Column) -> Column:
    """Return the distinct :func:`cashtags` in ``text``, sorted in ascending order."""
    return sort_array(array_distinct(cashtags(text)))


def loose_tags(text: Column) -> Column:
    """Extract the distinct uppercased symbols that a feed subscription matches, e.g. ``ABC`` from ``($abc),``."""
    matches = regexp_extract_all(text, lit(_LOOSE_CASHTAG_PATTERN))
    return array_distinct(transform(matches, lambda tag: upper(tag)))


def hashtags(text: Column) -> Column:
    """Extract the distinct lowercased hashtags at the start of a token, without the ``#`` prefix."""
    matches = regexp_extract_all(text, lit(_HASHTAG_PATTERN))
    return array_distinct(transform(matches, lambda tag: lower(tag)))


def as_cashtag(symbol: Column) -> Column:
    """Format a ticker symbol as a cashtag by prefixing it with ``$``."""
    return concat(lit("$"), symbol)
