"""Join helpers that handle data skew and reduce the cost of wide join keys."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, pmod, xxhash64

from tickermood.sources.datasets import estimate_size_bytes


def get_shuffle_parallelism(spark: SparkSession) -> int:
    """Return the number of tasks to distribute a hot key across."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )


def fits_broadcast(df: DataFrame) -> bool:
    """Whether a stored or cached table is within ``spark.sql.autoBroadcastJoinThreshold``."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimate_size_bytes(df) <= threshold


def lookup_join(
    facts: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    small: bool | None = None,
) -> DataFrame:
    """Join ``facts`` to a ``lookup`` that has one row per key. ``how`` must be inner or any left join type.

    The lookup is broadcast if it passes :func:`fits_broadcast`; use ``small`` to reuse the result of that check
    from a table of the same size. Otherwise the facts are salted, and each lookup row is replicated only to the
    salts that occur for its key, so a rare key needs one copy and a hot key is spread across partitions.
    The salt hashes the whole row to stay deterministic on task retries, so the facts should include an id column.
    """
    if fits_broadcast(lookup) if small is None else small:
        return facts.join(broadcast(lookup), list(on), how)
    salted_facts = facts.withColumn(
        "_salt",
        pmod(xxhash64(*facts.columns), get_shuffle_parallelism(facts.sparkSession)),
    )
    salted_lookup = salted_facts.select(*on, "_salt").distinct().join(lookup, list(on))
    return salted_facts.join(salted_lookup, [*on, "_salt"], how).drop("_salt")


@dataclass(frozen=True)
class HashedKey:
    """Matches rows by a hash of their key ``columns``, which is cheap to broadcast regardless of key width.

    Hash collisions cause rare false positives, so matches are only candidates. The key columns in ``prune_by``
    are also compared directly, which allows predicate pushdown to the file scans on both sides.
    """

    columns: Sequence[str]
    prune_by: Sequence[str] = ()

    def of(self, df: DataFrame) -> DataFrame:
        """Return the ``prune_by`` columns and key hash of each row."""
        return df.select(*self.prune_by, xxhash64(*self.columns).alias("_hash"))

    def split(self, df: DataFrame, other_df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split ``df`` into rows that may share a key with ``other_df`` and rows that do not."""
        hashed_df = df.withColumn("_hash", xxhash64(*self.columns))
        join_keys = [*self.prune_by, "_hash"]
        candidates_df, unmatched_df = (
            hashed_df.join(self.of(other_df), join_keys, how).select(df.columns)
            for how in ("semi", "anti")
        )
        return candidates_df, unmatched_df
