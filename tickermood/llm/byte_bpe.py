"""Byte-level byte pair encoding (BPE) for texts of any length, using overlapping chunks.

A long text is split into overlapping chunks that are pre-tokenised in parallel. A chunk may start in the middle of
a pre-token, but its boundaries soon realign with the previous chunk's. The first boundary they share in their
overlap is the *seam*. The pieces between seams are encoded in parallel, giving the same ids as the unsplit text.
"""

from __future__ import annotations

import base64
import heapq
from array import array
from collections.abc import Iterable
from functools import lru_cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_min,
    arrow_udf,
    coalesce,
    col,
    count,
    explode,
    expr,
    inline,
    lag,
    left,
    length,
    lit,
    octet_length,
    sequence,
    struct,
    substring,
)

from tickermood.llm.arrays import to_binary_array, flatten_bytes
from tickermood.llm.frames import row_key, select_texts
from tickermood.llm.tasks import Columns, map_slices, ship_library, slice_batches
from tickermood.llm.tokenizing import broadcast_vocabulary
from tickermood.operators.joins import get_shuffle_parallelism

# Pre-tokenisation pattern for the GPT-2 family of vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
CHUNK_CHARS = 32_768
OVERLAP_CHARS = 256

_SPLIT_REGEX = regex.compile(SPLIT_PATTERN)
# Splitting inside a contraction such as 're creates false boundaries, but only within this distance of the split.
_BOUNDARY_MARGIN_CHARS = 3
_PRE_TOKEN_CACHE_SIZE = 600_000


def _split_pre_tokens(text: str) -> list[str]:
    return _SPLIT_REGEX.findall(text, concurrent=False)


def _parse_ranks(definition: bytes) -> dict[bytes, int]:
    fields = definition.split()
    return dict(
        zip(map(base64.b64decode, fields[::2]), map(int, fields[1::2]), strict=True)
    )


class _PreTokenEncoder(dict):
    """Bounded cache that maps a pre-token to its ids as packed 32-bit integers, encoding on a miss."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self.ranks = ranks

    def __missing__(self, pre_token: str) -> bytes:
        data = pre_token.encode()
        packed_ids = array(
            "I", [self.ranks[data]] if data in self.ranks else self._merge(data)
        ).tobytes()
        if len(self) < _PRE_TOKEN_CACHE_SIZE and len(data) <= 32:
            self[pre_token] = packed_ids
        return packed_ids

    def _merge(self, data: bytes) -> list[int]:
        """Apply BPE merges in rank order, leftmost first on ties, until none remain. A heap keeps this near linear."""
        get_rank, size = self.ranks.get, len(data)
        ends = list(range(1, size + 2))
        previous = list(range(-1, size))
        heap = [
            (rank, pos, pos + 2)
            for pos in range(size - 1)
            if (rank := get_rank(data[pos : pos + 2])) is not None
        ]
        heapq.heapify(heap)
        while heap:
            _, start, end = heapq.heappop(heap)
            middle = ends[start]
            if not middle or ends[middle] != end:
                continue
            ends[start], ends[middle], previous[end] = end, 0, start
            if start and (rank := get_rank(data[previous[start] : end])) is not None:
                heapq.heappush(heap, (rank, previous[start], end))
            if end < size and (rank := get_rank(data[start : ends[end]])) is not None:
                heapq.heappush(heap, (rank, start, ends[end]))
        return [
            self.ranks[data[start : ends[start]]]
            for start in range(size)
            if ends[start]
        ]


@lru_cache(maxsize=1)
def _get_pre_token_encoder(definition: bytes) -> _PreTokenEncoder:
    return _PreTokenEncoder(_parse_ranks(definition))


@lru_cache(maxsize=1)
def _build_decode_table(definition: bytes) -> pa.Array:
    tokens = {rank: token for token, rank in _parse_ranks(definition).items()}
    return pa.array(map(tokens.get, range(max(tokens) + 1)), pa.large_binary())


class ByteBpe:
    """BPE encoder and decoder loaded from a rank file with one base64-encoded token and its id per line.

    Token ids are stored in a binary column as little-endian unsigned 32-bit integers.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._definition = broadcast_vocabulary(spark, path)
        ship_library(spark)

    def encode(
        self,
        documents: DataFrame,
        chunk_chars: int = CHUNK_CHARS,
        overlap_chars: int = OVERLAP_CHARS,
    ) -> DataFrame:
        """Return ``(doc_id, ids)`` per row. Null and empty texts have no ids; special tokens are treated as plain text.

        Texts that fit in one chunk are encoded without splitting or shuffling.
        """
        if not 0 < overlap_chars <= chunk_chars:
            raise ValueError("the overlap must be positive and no longer than a chunk")
        texts = select_texts(documents)
        fits_in_chunk = (octet_length("text") <= chunk_chars) | (
            length("text") <= chunk_chars
        )
        long_texts = (
            texts.where(~fits_in_chunk)
            .groupBy("doc_id", "text")
            .agg(count("*").cast("int").alias("rows"))
        )
        document = struct(row_key().alias("key"), "doc_id", "rows").alias("document")
        pieces = _stitch_chunks(
            _pre_tokenise(
                long_texts.select(document, "text"), chunk_chars, overlap_chars
            ),
            chunk_chars,
        )

        encoded = self._encode_texts(
            pieces.repartition(
                get_shuffle_parallelism(texts.sparkSession), "document", "piece"
            )
        )
        merged_df = encoded.groupBy("document").agg(
            expr("listagg(ids) WITHIN GROUP (ORDER BY piece)").alias("ids")
        )
        exploded_df = merged_df.select(
            "document.doc_id", "ids", explode(sequence(lit(1), "document.rows"))
        )
        return self._encode_texts(texts.where(fits_in_chunk)).union(
            exploded_df.select("doc_id", "ids")
        )

    def decode(self, ids: Column | str) -> Column:
        """Decode ids to concatenated token bytes. Null input gives empty bytes, and an unknown id raises an error.

        The result is valid UTF-8 if the ids represent a complete text.
        """
        definition = self._definition

        def decode_slice(packed_ids: pa.Array) -> pa.Array:
            data, offsets = flatten_bytes(packed_ids)
            tokens = _build_decode_table(definition.value).take(data.view("<u4"))
            if tokens.null_count:
                raise ValueError("an id is not in the vocabulary")
            decoded, token_offsets = flatten_bytes(tokens)
            return to_binary_array(decoded, token_offsets[offsets // 4])

        @arrow_udf("binary")
        def decode_ids(packed_ids: pa.Array) -> pa.Array:
            batches = slice_batches(
                [pa.record_batch({"ids": packed_ids.fill_null(b"")})]
            )
            return pa.concat_arrays([decode_slice(batch["ids"]) for batch in batches])

        return decode_ids(ids)

    def _encode_texts(self, df: DataFrame) -> DataFrame:
        """Replace ``text``, which must be the last column, with its token ``ids``."""
        definition = self._definition

        def encode_slice(batch: pa.RecordBatch) -> Columns:
            get_ids = _get_pre_token_encoder(definition.value).__getitem__
            return [
                *batch.columns[:-1],
                [
                    b"".join(map(get_ids, _split_pre_tokens(t)))
                    for t in batch["text"].to_pylist()
                ],
            ]

        return map_slices(
            df, encode_slice, f"{df.drop('text').schema.toDDL()}, ids binary"
        )


def _pre_tokenise(texts: DataFrame, chunk_chars: int, overlap_chars: int) -> DataFrame:
    """Chunk and repartition the texts, then find pre-token boundaries in each chunk's ``head`` and ``tail`` overlaps.

    Boundaries are relative to the start of their overlap. The output ``text`` excludes the tail overlap.
    """
    document_ddl = texts.select("document").schema.toDDL()

    def split_into_chunks(batch: pa.RecordBatch) -> Columns:
        chunks = [
            (
                row,
                start // chunk_chars,
                text[start : start + chunk_chars + overlap_chars],
            )
            for row, text in enumerate(batch["text"].to_pylist())
            for start in range(0, len(text), chunk_chars)
        ]
        rows, chunk_indices, chunk_texts = zip(*chunks)
        return [batch["document"].take(list(rows)), chunk_indices, chunk_texts]

    def filter_to_overlap(
        boundaries: Iterable[int], start: int, text: str
    ) -> list[int]:
        safe_range = range(
            start + _BOUNDARY_MARGIN_CHARS,
            min(start + overlap_chars, len(text)) - _BOUNDARY_MARGIN_CHARS + 1,
        )
        # Whitespace splits differently depending on what follows it, so a piece must not end in whitespace.
        return [
            boundary - start
            for boundary in boundaries
            if boundary in safe_range and not text[boundary - 1].isspace()
        ]

    def find_boundaries(batch: pa.RecordBatch) -> Columns:
        results = []
        for text in batch["text"].to_pylist():
            boundaries = list(accumulate(map(len, _split_pre_tokens(text))))
            results.append(
                (
                    text[:chunk_chars],
                    *(
                        filter_to_overlap(boundaries, start, text)
                        for start in (0, chunk_chars)
                    ),
                )
            )
        return [batch["document"], batch["chunk"], *zip(*results)]

    chunks = map_slices(
        texts, split_into_chunks, f"{document_ddl}, chunk int, text string"
    )
    partitioned_df = chunks.repartition(
        get_shuffle_parallelism(texts.sparkSession), "document", "chunk"
    )
    return map_slices(
        partitioned_df,
        find_boundaries,
        f"{document_ddl}, chunk int, text string, head array<int>, tail array<int>",
    )


def _stitch_chunks(chunks: DataFrame, chunk_chars: int) -> DataFrame:
    """Return ``(document, piece, text)`` for each piece of text between seams.

    An overlap that falls within a single pre-token has no seam, so its piece extends through the next chunk.
    """
    window = Window.partitionBy("document").orderBy("chunk")
    seams = chunks.withColumn(
        "seam", array_min(array_intersect("head", lag("tail").over(window)))
    )
    numbered = seams.withColumn("piece", count("seam").over(window))
    seam = coalesce("seam", lit(0))
    prefix = struct((col("piece") - 1).alias("piece"), left("text", seam).alias("text"))
    suffix = struct("piece", substring("text", seam + 1, chunk_chars).alias("text"))
    fragments = numbered.select(
        "document", "chunk", inline(F.array(prefix, suffix))
    ).where(col("text") != "")
    return fragments.groupBy("document", "piece").agg(
        expr("listagg(text) WITHIN GROUP (ORDER BY chunk)").alias("text")
    )
