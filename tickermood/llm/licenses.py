"""Sentence-based licence detection, using only built-in expressions and no shuffle.

A text is normalised, each of its sentences is mapped to the identifier of a known licence sentence or to
"unknown", and the sequence of identifiers is matched against ordered rules. This avoids reporting licences that are
only mentioned, and distinguishes licences that share most of their sentences.

A line break may end a sentence or just wrap it. The normalised text therefore has a break at every *possible*
sentence boundary. A known sentence must start and end at such a boundary, but may span several lines.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from functools import reduce
from itertools import groupby
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_join,
    array_remove,
    coalesce,
    col,
    concat,
    lit,
    lower,
    regexp_extract_all,
    regexp_like,
    regexp_replace,
    sort_array,
    transform,
    translate,
    try_element_at,
    when,
)

from tickermood.functions.expressions import json_literal
from tickermood.llm.frames import select_texts
from tickermood.llm.license_rules import (
    CATEGORIES,
    LICENSE_KEYWORDS,
    LICENSES,
    RULES,
    SENTENCES,
    LicenseRule,
)

UNKNOWN = "?"
# Maximum number of unknown sentences or lines between two steps of a rule.
MAX_GAP = 4
# Maximum number of consecutive matches of an optional rule step.
MAX_REPEATS = 12

# Regex replacements for lower-cased text. Also applied to known sentences, so they must work alike in Java and Python.
_NORMALISATION = (
    ("©", " copyright "),
    (r"\bv(?:er(?:sion)?)?\.?\s*(?=[0-9])|(?<=gpl)v(?=[0-9])", " "),
    (r"(?<=[0-9])\.0(?![0-9])", ""),
    (r"[.!?;:](?![a-z0-9])", "\n"),
    (r"[^a-z0-9\n\u00c0-\u1fff\u3040-\ud7ff]+", " "),
    (r" ?\n[ \n]*", "\n"),
    (r"(?m)^ | $|(?<=[0-9])\s(?:international|unported)\b", ""),
    ("licence", "license"),
    (
        r"(?m)^(?:(?:\S+ ){1,4}(?:is|are)\s)?(?:licensed|released|distributed|published|(?:made\s)?available)\sunder"
        r"(?:\sthe\sterms\sof)?(?:\s(?:the|an?))?\s",
        "licensed under ",
    ),
)
# Splits an SPDX expression such as "MIT OR Apache-2.0" into one tag per licence.
_TAG_EXPRESSION = (
    r"(?:(spdx license identifier\s)|\G(?!\A))(.+?) (?:or(?! later)|and|with) ",
    "$1$2\nspdx license identifier ",
)
_NAME_PLACEHOLDER = "someone"


def _normalise_words(sentence: str) -> tuple[str, ...]:
    return tuple(
        reduce(
            lambda text, step: re.sub(*step, text), _NORMALISATION, sentence.lower()
        ).split()
    )


def _build_trie_pattern(sentences: Iterable[tuple[str, ...]]) -> str:
    """Build a trie regex for the sentences that prefers the longest match. Common prefixes are matched only once."""
    branches = []
    for first_word, group in groupby(
        sorted(set(sentences), reverse=True), lambda words: words[0]
    ):
        suffixes = [words[1:] for words in group]
        branch = (
            r"\S+(?: \S+){0,11}?(?:\n\S+(?: \S+){0,5}?)??"
            if first_word == _NAME_PLACEHOLDER
            else first_word
        )
        if any(suffixes):
            suffix_pattern = rf"\s{_build_trie_pattern(filter(None, suffixes))}"
            branch += suffix_pattern if all(suffixes) else f"(?:{suffix_pattern})?"
        branches.append((first_word == _NAME_PLACEHOLDER, branch))
    alternatives = [pattern for _, pattern in sorted(branches)]
    return (
        alternatives[0] if len(alternatives) == 1 else f"(?:{'|'.join(alternatives)})"
    )


def normalise(text: Column) -> Column:
    """Normalise text to lower-case words, breaking lines at possible sentence ends and unifying notice prefixes."""
    return reduce(
        lambda column, step: regexp_replace(column, *step),
        (*_NORMALISATION, _TAG_EXPRESSION),
        lower(text),
    )


def identify_sentences(text: Column) -> Column:
    """Return the identifier of each sentence in the text, in order."""
    known_sentences = {
        _normalise_words(variant): sentence_id
        for sentence_id, variants in SENTENCES.items()
        for variant in variants
    }
    exact_lookup = json_literal(
        {
            " ".join(words): sentence_id
            for words, sentence_id in known_sentences.items()
        },
        "map<string, string>",
    )

    def lookup_sentence_id(sentence: Column) -> Column:
        placeholder_matches = [
            when(sentence.rlike(f"^{_build_trie_pattern([words])}$"), sentence_id)
            for words, sentence_id in known_sentences.items()
            if _NAME_PLACEHOLDER in words
        ]
        matched_id = coalesce(
            try_element_at(exact_lookup, translate(sentence, "\n", " ")),
            *placeholder_matches,
        )
        return when(sentence == "", UNKNOWN).otherwise(matched_id)

    return transform(
        regexp_extract_all(
            normalise(text),
            lit(f"(?m)^(?:({_build_trie_pattern(known_sentences)})|.+)$"),
            1,
        ),
        lookup_sentence_id,
    )


def _build_rule_pattern(rule: LicenseRule) -> str:
    """Build a regex that matches the rule against a sequence of ``<identifier>`` tokens."""
    gap = f"(?:<{re.escape(UNKNOWN)}>){{0,{MAX_GAP}}}"
    pattern = ""
    seen_required = False
    for step in rule.steps.split():
        token = re.escape(f"<{step.removesuffix('?')}>")
        is_optional = step.endswith("?")
        if seen_required:
            pattern += (
                f"(?:{gap}{token}){{0,{MAX_REPEATS}}}" if is_optional else gap + token
            )
        else:
            pattern += f"(?:{token}{gap}){{0,{MAX_REPEATS}}}" if is_optional else token
        seen_required = seen_required or not is_optional
    return pattern


def match_rules(sentence_ids: Column) -> Column:
    """Return ``(rule, license, category, sentences)`` for each non-overlapping rule match, from left to right."""
    sequence = concat(lit("<"), array_join(sentence_ids, "><"), lit(">"))
    patterns = list(map(_build_rule_pattern, RULES))
    rules = json_literal(
        [
            {
                "rule": rule.name,
                "license": rule.license,
                "category": LICENSES[rule.license][0],
                "whole": f"^{pattern}$",
            }
            for rule, pattern in zip(RULES, patterns)
        ],
        "array<struct<rule: string, license: string, category: string, whole: string>>",
    )

    def build_match_struct(matched_span: Column) -> Column:
        first_rule = F.filter(
            rules, lambda rule: regexp_like(matched_span, rule["whole"])
        )[0].dropFields("whole")
        return first_rule.withField(
            "sentences",
            array_remove(regexp_extract_all(matched_span, lit("<(.*?)>"), 1), UNKNOWN),
        )

    return transform(
        regexp_extract_all(sequence, lit("|".join(patterns)), 0), build_match_struct
    )


def scan_licenses(documents: DataFrame) -> DataFrame:
    """Return ``(doc_id, licenses, category, matches)`` for every row of a batch or streaming DataFrame.

    ``licenses`` are the distinct SPDX identifiers in alphabetical order, and ``category`` is the most restrictive
    among them. A text without a match, such as a null or empty one, has empty arrays and a null category.
    """
    texts_df = select_texts(documents).withColumn("lowered", lower("text"))
    has_keyword = reduce(
        or_, (col("lowered").contains(keyword) for keyword in LICENSE_KEYWORDS)
    )
    matches_df = texts_df.select(
        "doc_id",
        when(has_keyword, match_rules(identify_sentences(col("text")))).otherwise(
            array()
        ),
    )
    categories = array_intersect(
        json_literal(list(CATEGORIES), "array<string>"), col("matches.category")
    )
    return matches_df.toDF("doc_id", "matches").select(
        "doc_id",
        sort_array(array_distinct("matches.license")).alias("licenses"),
        try_element_at(categories, lit(-1)).alias("category"),
        "matches",
    )
