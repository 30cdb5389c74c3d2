"""Write and read a tokenized corpus in parallel as entropy-coded files.

The folder holds three Parquet tables, so it uses Spark's commit protocol and works on any file system Spark supports:

* ``frequencies``: the token frequency table shared by all blocks.
* ``blocks``: independent :mod:`~tickermood.llm.rans` blocks of whole documents, with their ids and lengths.
  A *shard* is a range of documents, and a block's ``start`` is its token offset within the shard.
* ``shards``: the global token offset of each shard. It is written last, so a folder without it is incomplete.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import xxhash64

from tickermood.llm.arrays import to_binary_array, flatten_bytes, lengths_to_offsets
from tickermood.llm.frames import select_texts
from tickermood.llm.rans import FrequencyTable, decode_block, encode_block
from tickermood.llm.tasks import Columns, map_partitions, map_slices
from tickermood.llm.tokenizing import TextEncoder
from tickermood.workspace import staged

BLOCK_IDS = 2_000_000

_BLOCK_SCHEMA = "shard int, start long, n_tokens long, doc_ids array<long>, doc_tokens array<long>, payload binary"
_FREQUENCY_SCHEMA = "token_id long, frequency long"
_SHARD_SCHEMA = "shard int, start long"


def write_token_files(
    documents: DataFrame, folder: str, encoder: TextEncoder, block_ids: int = BLOCK_IDS
) -> None:
    """Write the token ids of all documents to a new ``folder``, in ascending order of ``doc_id``.

    Null document ids sort first, and ties are broken by a hash of the token ids. An empty text is encoded as
    just the end id. A block ends with the document that brings it to at least ``block_ids`` tokens.
    """
    spark = documents.sparkSession
    id_type = encoder.id_type

    def tokenize_batch(batch: pa.RecordBatch) -> Columns:
        return [batch["doc_id"], to_binary_array(*encoder.encode(batch["text"]))]

    def compress_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        shard, start = TaskContext.get().partitionId(), 0
        for doc_ids, packed in _group_into_blocks(
            batches, block_ids * id_type.itemsize
        ):
            ids = np.frombuffer(b"".join(packed), id_type)
            lengths = [len(doc) // id_type.itemsize for doc in packed]
            yield [
                [shard],
                [start],
                [len(ids)],
                [doc_ids],
                [lengths],
                [encode_block(ids, frequency_table)],
            ]
            start += len(ids)

    tokenized = map_slices(
        select_texts(documents), tokenize_batch, "doc_id long, ids binary"
    )
    with staged(tokenized.withColumn("tie", xxhash64("ids"))) as tokens:
        frequency_table = FrequencyTable.of_counts(
            _count_token_frequencies(tokens, id_type, encoder.id_count)
        )
        ordered = tokens.repartitionByRange("doc_id", "tie").sortWithinPartitions(
            "doc_id", "tie"
        )
        blocks = map_partitions(ordered, compress_partition, _BLOCK_SCHEMA)
        blocks.write.option("compression", "none").parquet(f"{folder}/blocks")

    used_ids = np.flatnonzero(frequency_table.frequencies)
    frequencies = pa.table(
        {
            "token_id": used_ids,
            "frequency": frequency_table.frequencies[used_ids].astype(np.int64),
        }
    )
    spark.createDataFrame(frequencies, _FREQUENCY_SCHEMA).coalesce(1).write.parquet(
        f"{folder}/frequencies"
    )
    shard_sizes = dict(
        sorted(_read_blocks(spark, folder).groupBy("shard").sum("n_tokens").collect())
    )
    shard_starts = list(zip(shard_sizes, accumulate(shard_sizes.values(), initial=0)))
    spark.createDataFrame(shard_starts, _SHARD_SCHEMA).coalesce(1).write.parquet(
        f"{folder}/shards"
    )


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read ``(doc_id, start, n_tokens, ids)`` for each document, with ``ids`` packed as little-endian uint32.

    ``start`` is the document's global token offset. A corrupt block fails the read.
    """
    frequencies = (
        spark.read.schema(_FREQUENCY_SCHEMA).parquet(f"{folder}/frequencies").toArrow()
    )
    frequency_table = FrequencyTable(
        np.bincount(
            frequencies["token_id"].to_numpy(), frequencies["frequency"].to_numpy()
        )
    )
    shard_starts = dict(
        spark.read.schema(_SHARD_SCHEMA).parquet(f"{folder}/shards").collect()
    )

    def decompress_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            for block in batch.to_pylist():
                offsets = lengths_to_offsets(np.array(block["doc_tokens"]))
                starts = shard_starts[block["shard"]] + block["start"] + offsets[:-1]
                ids = to_binary_array(
                    decode_block(block["payload"], frequency_table), offsets
                )
                yield [block["doc_ids"], starts, block["doc_tokens"], ids]

    return map_partitions(
        _read_blocks(spark, folder),
        decompress_partition,
        "doc_id long, start long, n_tokens long, ids binary",
    )


def _read_blocks(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(_BLOCK_SCHEMA).parquet(f"{folder}/blocks")


def _count_token_frequencies(
    tokens: DataFrame, id_type: np.dtype, vocab_size: int
) -> np.ndarray:
    """Count the occurrences of each token id across the corpus."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        counts = np.zeros(vocab_size, np.int64)
        for batch in batches:
            counts += np.bincount(
                flatten_bytes(batch["ids"])[0].view(id_type), minlength=vocab_size
            )
        yield [np.flatnonzero(counts), counts[counts > 0]]

    partial_counts = map_partitions(
        tokens.select("ids"), count_partition, "token_id long, uses long"
    )
    totals = (
        partial_counts.groupBy("token_id").agg(F.sum("uses").alias("uses")).toArrow()
    )
    counts = np.zeros(vocab_size, np.int64)
    counts[totals["token_id"].to_numpy()] = totals["uses"].to_numpy()
    return counts


def _group_into_blocks(
    batches: Iterable[pa.RecordBatch], block_bytes: int
) -> Iterator[tuple[list[int | None], list[bytes]]]:
    """Group consecutive documents into blocks with about ``block_bytes`` of packed token ids each."""
    doc_ids, packed, size = [], [], 0
    for batch in batches:
        for doc_id, ids in zip(batch["doc_id"].to_pylist(), batch["ids"].to_pylist()):
            doc_ids.append(doc_id)
            packed.append(ids)
            size += len(ids)
            if size >= block_bytes:
                yield doc_ids, packed
                doc_ids, packed, size = [], [], 0
    if packed:
        yield doc_ids, packed
