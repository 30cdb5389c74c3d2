"""Encode whole texts as token ids using a Hugging Face ``tokenizers`` file."""

from __future__ import annotations

import os
import string
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from tickermood.llm.arrays import (
    to_binary_array,
    flatten_bytes,
    lengths_to_offsets,
    ranges,
)
from tickermood.llm.tasks import release_memory
from tickermood.sources import files

MAX_VOCABULARY_BYTES = 256 << 20

# Lookup table of UTF-8 lead bytes that are guaranteed not to start a whitespace character.
_IS_VISIBLE = np.arange(256) > 0x20
_IS_VISIBLE[[0xC2, 0xE1, 0xE2, 0xE3]] = False
_IS_LETTER = np.isin(np.arange(256), list(string.ascii_letters.encode()))
_TEXTS_PER_CALL = 256
# Each worker caches token ids for up to this many words (about 120 MB). Other words are re-encoded each time.
_MAX_CACHED_WORDS = 1_000_000


def vocabulary_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return f"{folder or os.environ['TOKENIZER_DIR']}/{name}"


def broadcast_vocabulary(spark: SparkSession, path: str) -> Broadcast[bytes]:
    """Broadcast a vocabulary file to the executors. A path without a scheme is local to the driver."""
    file_system, location = files.locate(
        spark, path if ":/" in path else f"file://{os.path.abspath(path)}"
    )
    if file_system.getFileStatus(location).getLen() > MAX_VOCABULARY_BYTES:
        raise ValueError(f"{path} is too large for a vocabulary")
    stream = file_system.open(location)
    try:
        return spark.sparkContext.broadcast(bytes(stream.readAllBytes()))
    finally:
        stream.close()


@lru_cache(maxsize=1)
def _load_tokenizer(
    definition: bytes, id_type: np.dtype
) -> tuple[Tokenizer, dict[bytes, bytes]]:
    """Return this worker's tokenizer and its cache mapping words to token ids packed as ``id_type``."""
    # Spark already runs a task on every core.
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_buffer(definition)
    tokenizer.encode_special_tokens = True
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer, {}


def release_tokenizer() -> None:
    """Free this worker's tokenizer and word cache. The tokenizer is reloaded on next use."""
    _load_tokenizer.cache_clear()
    release_memory()


def _find_word_boundaries(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return the byte offsets at which to split texts into words.

    Split before a word's leading space, on both sides of its leading newline, and between a letter and a following
    period or comma.
    """
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[text_offsets] = True
    separators = np.flatnonzero((data[:-1] == ord(" ")) | (data[:-1] == ord("\n")))
    separators = separators[
        _IS_VISIBLE[data[separators + 1]] & ~is_boundary[separators + 1]
    ]
    before_punct = np.flatnonzero((data[1:] == ord(".")) | (data[1:] == ord(",")))
    for boundaries in (
        separators,
        separators[data[separators] == ord("\n")] + 1,
        before_punct[_IS_LETTER[data[before_punct]]] + 1,
    ):
        is_boundary[boundaries] = True
    return np.flatnonzero(is_boundary)


class TextEncoder:
    """Encodes texts inside tasks and appends ``end_id`` to each. Special tokens in the input are treated as plain text.

    ``by_word`` encodes each distinct word only once, which is several times faster. It gives the same ids
    for tokenizers that split words, whitespace and punctuation the way the GPT-2 and CLIP families do.
    """

    def __init__(
        self, spark: SparkSession, path: str, end_id: int, by_word: bool = False
    ) -> None:
        self._definition = broadcast_vocabulary(spark, path)
        self.end_id, self.by_word = end_id, by_word
        self.id_count = 1 + max(
            end_id, *Tokenizer.from_buffer(self._definition.value).get_vocab().values()
        )
        self.id_type = np.dtype("<u2" if self.id_count <= 1 << 16 else "<u4")

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all ``texts`` and each text's offset into them."""
        tokenizer, word_cache = _load_tokenizer(self._definition.value, self.id_type)
        if self.by_word:
            ids, offsets = self._encode_by_word(texts, tokenizer, word_cache)
        else:
            ids, offsets = self._joined(
                list(self._packed(texts.to_pylist(), tokenizer))
            )
        return np.insert(ids, offsets[1:], self.end_id), offsets + np.arange(
            len(offsets)
        )

    def _packed(self, texts: Iterable[str], tokenizer: Tokenizer) -> Iterator[bytes]:
        type_code = self.id_type.char
        for batch in batched(texts, _TEXTS_PER_CALL):
            for encoding in tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            ):
                yield array(type_code, encoding.ids).tobytes()

    def _joined(self, packed: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        sizes = np.fromiter(map(len, packed), np.int64, len(packed))
        return np.frombuffer(b"".join(packed), self.id_type), lengths_to_offsets(
            sizes // self.id_type.itemsize
        )

    def _encode_by_word(
        self, texts: pa.Array, tokenizer: Tokenizer, word_cache: dict[bytes, bytes]
    ) -> tuple[np.ndarray, np.ndarray]:
        data, text_offsets = flatten_bytes(texts)
        boundaries = _find_word_boundaries(data, text_offsets)
        dict_encoded = to_binary_array(data, boundaries).dictionary_encode()
        words = dict_encoded.dictionary.to_numpy(zero_copy_only=False)
        codes = dict_encoded.indices.to_numpy()

        packed = list(map(word_cache.get, words))
        cache_misses = [i for i, ids in enumerate(packed) if ids is None]
        for i, ids in zip(
            cache_misses,
            self._packed(map(bytes.decode, words[cache_misses]), tokenizer),
        ):
            packed[i] = ids
        word_cache.update(
            (words[i], packed[i])
            for i in cache_misses[: _MAX_CACHED_WORDS - len(word_cache)]
        )

        ids, offsets = self._joined(packed)
        lengths = np.diff(offsets)[codes]
        return (
            ids[ranges(offsets[codes], lengths)],
            lengths_to_offsets(lengths)[np.searchsorted(boundaries, text_offsets)],
        )
