"""Tokenize and clean post text. All functions return null for null input."""

from __future__ import annotations

import re
import string
from collections.abc import Collection

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    trim,
    when,
)

# Character class bodies. Whitespace is Unicode whitespace plus U+001C-U+001F; punctuation and digits are ASCII only.
# Characters are listed individually because the regex engine tests them in one step, but each range separately.
ASCII_WHITE_SPACE = r"\t\n\x0b\f\r\x1c\x1d\x1e\x1f "
WHITE_SPACE = ASCII_WHITE_SPACE + r"\x85\p{Z}"
PUNCTUATION_AND_DIGITS = re.escape(string.punctuation + string.digits)

TOKEN_CHARACTER = f"[^{WHITE_SPACE}]"
WORD_CHARACTER = r"[\p{L}\p{N}_]"

# Social media noise patterns, in removal order.
SOCIAL_NOISE_PATTERNS = {
    "links": rf"(?i:https?://|www\.){TOKEN_CHARACTER}+",
    "handles": f"@{WORD_CHARACTER}*",
    "hashtags": f"#{WORD_CHARACTER}*",
    "non_ascii": r"[^\x00-\x7f]+",
    "smileys": rf"(?<!{TOKEN_CHARACTER})[:;=]-?[()dopsDOPS\\/]++(?!{TOKEN_CHARACTER})",
    "numbers": rf"(?<!{TOKEN_CHARACTER})-?[0-9]++(?:[.,][0-9]++)*+",
    "repost_markers": f"(?<!{WORD_CHARACTER})(?:RT|FAV)(?!{WORD_CHARACTER})",
}

# The same rules in two regex passes instead of seven. Each pass begins with a lookahead for a possible first
# character. A link terminates an adjoining handle or hashtag, and a repost marker right after a number is removed too.
_COMBINED_NOISE_PATTERNS = [
    template.format(**SOCIAL_NOISE_PATTERNS, word=WORD_CHARACTER)
    for template in (
        r"(?=[hHwW@#\x80-\x{{10ffff}}])(?:{links}|[@#](?:(?!{links}){word})*+|{non_ascii})",
        r"(?=[:;=0123456789RF-])(?:{smileys}|{numbers}(?:(?:RT|FAV)(?!{word}))?|{repost_markers})",
    )
]


def tokens(text: Column, min_length: int = 1) -> Column:
    """Return the whitespace-delimited tokens of at least ``min_length`` characters, in order."""
    return regexp_extract_all(text, lit(TOKEN_CHARACTER * min_length + "+"), 0)


def words(text: Column) -> Column:
    """Return the lowercased tokens of two or more characters, in order."""
    # This is the only character that expands when lowercased, so on its own it would pass the length filter.
    has_expanding_char = text.contains("\N{LATIN CAPITAL LETTER I WITH DOT ABOVE}")
    filtered_text = when(
        has_expanding_char, array_join(tokens(text, min_length=2), " ")
    ).otherwise(text)
    return tokens(lower(filtered_text), min_length=2)


def _collapse_characters(text: Column, characters: str) -> Column:
    """Replace each run of ``characters`` with a single space and trim the result."""
    return trim(regexp_replace(text, f"[{characters}]+", " "))


def _remove_noise(text: Column, rules: Collection[str]) -> Column:
    if unknown_rules := set(rules) - SOCIAL_NOISE_PATTERNS.keys():
        raise ValueError(
            f"unknown cleaning rules {sorted(unknown_rules)}; choose from {list(SOCIAL_NOISE_PATTERNS)}"
        )
    selected_patterns = [
        pattern for rule, pattern in SOCIAL_NOISE_PATTERNS.items() if rule in rules
    ]
    for pattern in (
        _COMBINED_NOISE_PATTERNS
        if len(selected_patterns) == len(SOCIAL_NOISE_PATTERNS)
        else selected_patterns
    ):
        text = regexp_replace(text, pattern, "")
    return text


def collapse_white_space(text: Column) -> Column:
    """Replace each run of whitespace with a single space and trim the result."""
    return _collapse_characters(text, WHITE_SPACE)


def strip_social_noise(
    text: Column, rules: Collection[str] = tuple(SOCIAL_NOISE_PATTERNS)
) -> Column:
    """Remove matches of the selected :data:`SOCIAL_NOISE_PATTERNS` (all by default) and collapse whitespace."""
    return collapse_white_space(_remove_noise(text, rules))


def strip_punctuation_and_digits(text: Column) -> Column:
    """Replace ASCII punctuation, underscores and digits with spaces, and collapse whitespace."""
    return _collapse_characters(text, PUNCTUATION_AND_DIGITS + WHITE_SPACE)


def plain_words(text: Column) -> Column:
    """Strip social media noise, then punctuation and digits, leaving ASCII words for scoring."""
    return _collapse_characters(
        _remove_noise(text, SOCIAL_NOISE_PATTERNS),
        PUNCTUATION_AND_DIGITS + ASCII_WHITE_SPACE,
    )
