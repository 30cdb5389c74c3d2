"""DataFrame helpers that avoid shuffling the text column, by far the largest, or writing it to disk."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    concat,
    lit,
    pmod,
    sha2,
    shiftright,
    substring,
    unhex,
    xxhash64,
)

# Maximum number of 64-bit words in a Bloom filter, which caps its broadcast at 16 MB of values.
BLOOM_FILTER_WORDS = 1 << 20

# Delete the shuffle files of each materialized step immediately instead of waiting for garbage collection.
SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by an empty string."""
    return coalesce(col("text").cast("string"), lit(""))


def select_texts(df: DataFrame) -> DataFrame:
    """Select ``doc_id`` and a non-null ``text``."""
    return df.select(
        col("doc_id").cast("long").alias("doc_id"), text_or_empty().alias("text")
    )


def row_key() -> Column:
    """Return a 128-bit document key that works even with null or duplicate ids. Duplicate rows get the same key."""
    hash_input = concat(
        coalesce(col("doc_id").cast("string"), lit("")), lit(":"), text_or_empty()
    )
    return substring(unhex(sha2(hash_input, 256)), 1, 16)


def apply_bloom_filter(
    df: DataFrame, keys_df: DataFrame, on: Sequence[str], how: str = "semi"
) -> DataFrame:
    """Return rows of ``df`` whose ``on`` columns may match ``keys_df``, or with ``anti`` those that definitely do not.

    The Bloom filter has a fixed size and is applied without a shuffle. Its false positive rate grows with the
    number of keys, so it is only a prefilter and must be followed by an exact join.
    """
    key_hash = xxhash64(*on)
    word_index = pmod(shiftright(key_hash, 6), BLOOM_FILTER_WORDS)
    bit_mask = call_function(
        "shiftleft", lit(1).cast("long"), key_hash.bitwiseAND(63).cast("int")
    )
    bloom_df = keys_df.groupBy(word_index.alias("sieve_word")).agg(
        bit_or(bit_mask).alias("sieve_bits")
    )
    might_contain = (word_index == col("sieve_word")) & (
        bit_mask.bitwiseAND(col("sieve_bits")) != 0
    )
    return df.join(broadcast(bloom_df), might_contain, how)


def without(df: DataFrame, exclude_df: DataFrame, on: Sequence[str]) -> DataFrame:
    """Run an exact anti join against a materialized table, shuffling only rows that pass :func:`apply_bloom_filter`."""
    false_positives_df = apply_bloom_filter(df, exclude_df, on).join(
        exclude_df, list(on), "anti"
    )
    return apply_bloom_filter(df, exclude_df, on, "anti").unionByName(
        false_positives_df
    )


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override the session config, restoring the previous values on exit."""
    previous_values = {name: spark.conf.get(name, None) for name in values}
    try:
        for name, value in values.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in previous_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
