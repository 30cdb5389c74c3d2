"""Batch tokenization with dictionary encoding, so each distinct word is processed only once."""

from __future__ import annotations

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tickermood.llm.arrays import offsets_to_row_indices

_TRAILING_PUNCTUATION = string.punctuation + "«»“”„‘’¡¿…—–"
# Keep a leading "@" or "$", since it usually substitutes for a letter.
_LEADING_PUNCTUATION = _TRAILING_PUNCTUATION.replace("@", "").replace("$", "")


class Words(NamedTuple):
    """Tokens in document order, each stored as a row index and an index into the ``spellings`` vocabulary."""

    rows: np.ndarray
    codes: np.ndarray
    spellings: pa.Array

    @property
    def plain_spellings(self) -> pa.Array:
        """The vocabulary, lowercased and stripped of surrounding punctuation."""
        return pc.utf8_lower(
            pc.utf8_ltrim(
                pc.utf8_rtrim(self.spellings, _TRAILING_PUNCTUATION),
                _LEADING_PUNCTUATION,
            )
        )


def split_words(texts: pa.Array) -> Words:
    """Tokenize texts on ASCII whitespace. The input must not contain nulls."""
    tokens = pc.ascii_split_whitespace(texts)
    encoded = tokens.values.dictionary_encode()
    codes = encoded.indices.to_numpy()
    is_nonempty = (pc.binary_length(encoded.dictionary).to_numpy() > 0)[codes]
    return Words(
        offsets_to_row_indices(tokens.offsets.to_numpy())[is_nonempty],
        codes[is_nonempty],
        encoded.dictionary,
    )


def count_pairs(
    rows: np.ndarray, codes: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct ``(row, code)`` pairs in ascending order, with their counts."""
    pairs, counts = np.unique(rows.astype(np.int64) << 32 | codes, return_counts=True)
    return pairs >> 32, pairs & 0xFFFFFFFF, counts
