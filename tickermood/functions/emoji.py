"""Replace emoji with their names so that they contribute to sentiment scores."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Collection, Iterable, Mapping
from itertools import count, groupby

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    length,
    lit,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    split,
    transform,
    when,
)

from tickermood.functions.expressions import build_lookup

_VARIATION_SELECTOR = "\N{VARIATION SELECTOR-16}"
_FIRST_PRIVATE_USE_POINT = 0xE000
_NEVER_MATCH_PATTERN = "(?!)"


def _build_character_class(characters: Iterable[str]) -> str:
    """Build a regex character class, merging consecutive code points into ranges."""
    indexed_points = enumerate(sorted(set(map(ord, characters))))
    runs = (
        [point for _, point in run]
        for _, run in groupby(indexed_points, lambda pair: pair[1] - pair[0])
    )
    return "[" + "".join(rf"\x{{{run[0]:x}}}-\x{{{run[-1]:x}}}" for run in runs) + "]"


def _build_longest_match_pattern(sequences: Collection[str]) -> str:
    """Build a longest-match regex for ``sequences``. Leading characters with the same suffixes share a branch."""
    suffixes_by_prefix = defaultdict(set)
    for sequence in filter(None, sequences):
        suffixes_by_prefix[sequence[0]].add(sequence[1:])
    if not suffixes_by_prefix:
        return ""
    prefixes_by_suffixes = defaultdict(list)
    for prefix, suffixes in sorted(suffixes_by_prefix.items()):
        prefixes_by_suffixes[frozenset(suffixes)].append(prefix)
    branches = "|".join(
        _build_character_class(prefixes) + _build_longest_match_pattern(suffixes)
        for suffixes, prefixes in prefixes_by_suffixes.items()
    )
    return f"(?:{branches})?" if "" in sequences else f"(?:{branches})"


class EmojiNames:
    """Column expressions that extract or replace emoji using a sequence-to-name mapping.

    Text is scanned left to right, taking the longest match at each position.
    """

    def __init__(self, names: Mapping[str, str]):
        sequences = [sequence for sequence in names if sequence]
        self._names = names
        self._has_ascii_entry = any(sequence.isascii() for sequence in sequences)
        used_chars = set("".join(sequences))
        self._fence = next(
            chr(point)
            for point in count(_FIRST_PRIVATE_USE_POINT)
            if chr(point) not in used_chars
        )
        # Most characters are ASCII and cannot start an emoji; a cheap lookahead avoids trying every branch on them.
        ascii_prefixes = "".join(
            sorted({rf"\x{ord(s[0]):02x}" for s in sequences if s[0].isascii()})
        )
        self._could_start = rf"(?=[\x80-\x{{10ffff}}{ascii_prefixes}])"
        self._emoji = _build_longest_match_pattern(sequences) or _NEVER_MATCH_PATTERN

    def _may_hold_emoji(self, text: Column) -> Column:
        return lit(self._has_ascii_entry) | (octet_length(text) > length(text))

    def names_in(self, text: Column) -> Column:
        """Return the names of the emoji in ``text``, preserving order and duplicates."""
        matches = regexp_extract_all(text, lit(self._could_start + self._emoji), 0)
        names = transform(matches, build_lookup(self._names, "string"))
        return when(~self._may_hold_emoji(text), array()).otherwise(names)

    def replace(self, text: Column) -> Column:
        """Replace each emoji in ``text`` with ``:its_name:`` and drop leftover variation selectors.

        A single regex pass wraps each emoji in delimiters, so splitting on the delimiter puts emoji at odd
        indexes. A delimiter already in the text yields an empty odd-indexed segment and is restored.
        """
        delimiter = self._fence
        lookup_replacement = build_lookup(
            {emoji: f":{name}:" for emoji, name in self._names.items()}
            | {"": delimiter},
            "string",
        )
        delimited = regexp_replace(
            text,
            f"{self._could_start}(?:({self._emoji})|{delimiter})",
            f"{delimiter}$1{delimiter}",
        )
        segments = transform(
            split(delimited, delimiter),
            lambda segment, index: when(index % 2 == 0, segment).otherwise(
                lookup_replacement(segment)
            ),
        )
        replaced = F.replace(array_join(segments, ""), lit(_VARIATION_SELECTOR))
        return when(self._may_hold_emoji(text), replaced).otherwise(text)
