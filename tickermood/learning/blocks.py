"""Block partitioning of posts, so a word's model entry is shuffled once per block using it, not per occurrence."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import pmod, xxhash64

# Target number of words per block, including duplicates. This bounds per-task memory.
WORDS_PER_BLOCK = 1 << 20


@dataclass(frozen=True)
class BlockPartitioner:
    """Hash partitioner that splits posts into ``count`` blocks of roughly equal size."""

    count: int

    @classmethod
    def holding(
        cls,
        spark: SparkSession,
        word_count: int,
        words_per_block: int = WORDS_PER_BLOCK,
    ) -> BlockPartitioner:
        """Create a partitioner sized for ``word_count`` words, with at least one block per core."""
        return cls(
            max(
                word_count // words_per_block + 1, spark.sparkContext.defaultParallelism
            )
        )

    def of(self, key_col: str) -> Column:
        """Compute each row's ``block`` by hashing ``key_col``, which should uniquely identify the row."""
        return pmod(xxhash64(key_col), self.count).alias("block")

    def deal(self, df: DataFrame) -> DataFrame:
        """Repartition by ``block``. Co-partitioned DataFrames can be joined or cogrouped without another shuffle."""
        return df.repartition(self.count, "block")
