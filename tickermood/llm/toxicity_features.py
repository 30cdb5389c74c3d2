"""Dense document-level features for toxicity classification."""

from __future__ import annotations

from collections.abc import Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tickermood.llm.arrays import flatten_bytes
from tickermood.llm.words import Words, count_pairs, split_words

FEATURES = (
    "strongest_term",
    "leading_density",
    "insult_density",
    "lexicon_density",
    "lesser_density",
    "distinct_terms",
    "densest_passage",
    "second_person_proximity",
    "second_person_rate",
    "shouted_rate",
    "capital_rate",
    "exclamation_rate",
    "punctuation_rate",
    "obfuscated_rate",
    "obfuscated_term_rate",
)

# A term is a whole word or a prefix of one of these lengths. Prefixes also match inflected forms.
STEM_LENGTHS = (4, 5, 6, 7)
PASSAGE_WORDS = 50

# Common English insults, matched even without labelled data.
INSULTS = (
    "asshole",
    "bastard",
    "bitch",
    "clown",
    "cretin",
    "disgusting",
    "dumb",
    "dumbass",
    "fuck",
    "fucking",
    "idiot",
    "idiots",
    "imbecile",
    "jerk",
    "loser",
    "losers",
    "moron",
    "morons",
    "pathetic",
    "scum",
    "shit",
    "stupid",
    "trash",
    "worthless",
)
# Second-person pronouns in English, German, French and Spanish.
SECOND_PERSON = (
    "you",
    "your",
    "yours",
    "yourself",
    "you're",
    "u",
    "ur",
    "du",
    "dich",
    "dir",
    "dein",
    "deine",
    "euch",
    "tu",
    "toi",
    "ton",
    "vous",
    "votre",
    "tú",
    "usted",
    "ustedes",
    "vosotros",
)
# Leetspeak substitutions used to evade filters.
LOOKALIKES = {
    "0": "o",
    "1": "i",
    "3": "e",
    "4": "a",
    "5": "s",
    "7": "t",
    "@": "a",
    "$": "s",
    "!": "i",
}

_OBFUSCATION_PATTERN = r"\pL[0-9@$!*_.]+\pL|^[0-9@$]\pL\pL"
_DEOBFUSCATION_TABLE = str.maketrans({**LOOKALIKES, "*": None, "_": None, ".": None})
_CAPITALS, _EXCLAMATIONS, _MARKS = (
    np.isin(np.arange(256), list(characters))
    for characters in (
        b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
        b"!?",
        b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~",
    )
)


class Lexicon(NamedTuple):
    """Learned term weights: ``leading`` holds the top term of each toxic text, ``lesser`` the other predictive terms."""

    leading: dict[str, float]
    lesser: dict[str, float]


def _to_numpy_mask(values: pa.Array) -> np.ndarray:
    return values.to_numpy(zero_copy_only=False)


def deobfuscate(words: Words) -> tuple[pa.Array, np.ndarray]:
    """Return the normalized vocabulary with obfuscation like ``1d10t`` reversed, and a mask of the obfuscated words."""
    normalized = words.plain_spellings
    is_obfuscated = pc.match_substring_regex(normalized, _OBFUSCATION_PATTERN)
    restored = pa.array(
        [
            word.translate(_DEOBFUSCATION_TABLE)
            for word in normalized.filter(is_obfuscated).to_pylist()
        ],
        normalized.type,
    )
    return pc.replace_with_mask(normalized, is_obfuscated, restored), _to_numpy_mask(
        is_obfuscated
    )


def extract_terms(vocabulary: pa.Array) -> list[pa.Array]:
    """Return one prefix array per stem length, then the whole words. Space padding prevents collisions across arrays."""
    padded = pc.utf8_rpad(vocabulary, max(STEM_LENGTHS) + 1)
    return [
        *(pc.utf8_slice_codeunits(padded, 0, length) for length in STEM_LENGTHS),
        padded,
    ]


def _max_term_weights(
    terms: list[pa.Array], weights: Mapping[str, float]
) -> np.ndarray:
    indices = (
        pc.index_in(pa.concat_arrays(terms), pa.array(list(weights), pa.string()))
        .fill_null(-1)
        .to_numpy()
    )
    return (
        np.array([*weights.values(), 0.0])[indices].reshape(len(terms), -1).max(axis=0)
    )


def extract_text_features(texts: pa.Array, lexicon: Lexicon) -> np.ndarray:
    """Return a matrix with one row of :data:`FEATURES` per text. Empty texts produce all zeros."""
    words, num_texts = split_words(texts), len(texts)
    vocabulary, is_obfuscated = deobfuscate(words)
    terms = extract_terms(vocabulary)
    leading_weights, lesser_weights = (
        _max_term_weights(terms, weights) for weights in lexicon
    )
    is_insult = _to_numpy_mask(pc.is_in(vocabulary, pa.array(INSULTS)))
    is_second_person = _to_numpy_mask(pc.is_in(vocabulary, pa.array(SECOND_PERSON)))
    is_all_caps = _to_numpy_mask(pc.utf8_is_upper(words.spellings)) & (
        pc.utf8_length(vocabulary).to_numpy() > 2
    )
    primary_weights = np.maximum(is_insult, leading_weights)
    combined_weights = np.maximum(primary_weights, lesser_weights)
    word_counts = np.maximum(np.bincount(words.rows, minlength=num_texts), 1)
    data, offsets = flatten_bytes(texts)

    def mean_per_word(values: np.ndarray) -> np.ndarray:
        positions = np.flatnonzero((values > 0)[words.codes])
        return (
            np.bincount(
                words.rows[positions], values[words.codes[positions]], num_texts
            )
            / word_counts
        )

    def rate_per_byte(byte_mask: np.ndarray) -> np.ndarray:
        return np.diff(
            np.searchsorted(np.flatnonzero(byte_mask[data]), offsets)
        ) / np.maximum(np.diff(offsets), 1)

    hits = np.flatnonzero((combined_weights > 0)[words.codes])
    hit_rows = words.rows[hits]

    def max_per_text(values: np.ndarray) -> np.ndarray:
        maxima = np.zeros(num_texts)
        np.maximum.at(maxima, hit_rows, values)
        return maxima

    text_starts, text_ends = (
        np.searchsorted(words.rows, hit_rows, side) for side in ("left", "right")
    )
    passage_hit_counts = np.searchsorted(
        hits, np.minimum(hits + PASSAGE_WORDS, text_ends)
    ) - np.arange(len(hits))
    pronouns = np.concatenate(
        [[-1], np.flatnonzero(is_second_person[words.codes]), [len(words.codes)]]
    )
    before = pronouns[np.searchsorted(pronouns, hits) - 1]
    after = pronouns[np.searchsorted(pronouns, hits, "right")]
    proximity = np.maximum(
        (before >= text_starts) / (hits - before), (after < text_ends) / (after - hits)
    )

    columns = {
        "strongest_term": max_per_text(primary_weights[words.codes[hits]]),
        "leading_density": mean_per_word(primary_weights),
        "insult_density": mean_per_word(is_insult),
        "lexicon_density": mean_per_word(combined_weights),
        "lesser_density": mean_per_word(lesser_weights),
        "distinct_terms": np.bincount(
            count_pairs(hit_rows, words.codes[hits])[0], minlength=num_texts
        ),
        "densest_passage": max_per_text(passage_hit_counts),
        "second_person_proximity": max_per_text(proximity),
        "second_person_rate": mean_per_word(is_second_person),
        "shouted_rate": mean_per_word(is_all_caps),
        "capital_rate": rate_per_byte(_CAPITALS),
        "exclamation_rate": rate_per_byte(_EXCLAMATIONS),
        "punctuation_rate": rate_per_byte(_MARKS),
        "obfuscated_rate": mean_per_word(is_obfuscated),
        "obfuscated_term_rate": mean_per_word(is_obfuscated * combined_weights),
    }
    return np.column_stack([columns[name] for name in FEATURES])
