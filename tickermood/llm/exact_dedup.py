"""Exact deduplication of an append-only folder of Parquet documents, using stateful streaming.

The state is keyed by text digest, is stored in RocksDB and never expires. It holds no text: only the id of the
first document with that digest, and a locator (file and row index) from which its text can be re-read. Every
later document with that digest is a *duplicate candidate*, and is compared byte by byte with the original text,
so a hash collision never merges different texts. Source files must not change, or the locators become invalid.

Spark disables adaptive query execution for stateful micro-batches, so skew from a heavily duplicated text is not
handled automatically. Every join on a digest or an origin is therefore salted.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    current_timestamp,
    lit,
    sha2,
    struct,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from tickermood.llm.frames import settings, apply_bloom_filter, text_or_empty, without
from tickermood.operators.joins import lookup_join
from tickermood.sources import files
from tickermood.sources.datasets import empty_dataframe, read_stream
from tickermood.workspace import materialize, create_scratch_folder, staged

_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # Upload only each batch's changes, and share one bounded cache across all state stores on an executor.
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    # Otherwise each partition's state store preallocates 4 MB of disk for a manifest of a few hundred bytes.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}
# State stores normally stay loaded for the next batch. After a single batch, unload them to free memory for later jobs.
_SINGLE_BATCH_SETTINGS = {
    **_STATE_SETTINGS,
    "spark.sql.streaming.stateStore.unloadOnCommit": "true",
}

_SOURCE_SCHEMA = "doc_id long, text string"
_LOCATOR_TYPE = "struct<doc_id: long, file: string, row: long>"
_LEDGER_SCHEMA = f"place {_LOCATOR_TYPE}, digest string, origin {_LOCATOR_TYPE}, colliding_text string"


def sha256(text: Column) -> Column:
    """Return the SHA-256 digest of a text's UTF-8 bytes as lowercase hex."""
    return sha2(text, 256)


def _place() -> Column:
    """Return a row's locator: a struct of its document id, file path and row index."""
    locator = col("_metadata.file_path").alias("file"), col(
        "_metadata.row_index"
    ).alias("row")
    return struct(col("doc_id").cast("long").alias("doc_id"), *locator)


@dataclass(frozen=True)
class ExactDeduplicator:
    """Deduplicates the Parquet files at ``source``, storing its state and a ledger of all documents under ``home``.

    Texts are compared byte by byte, with null treated as an empty string. Rows are identified by their
    locators, so null ids and duplicate rows are handled like any other document.
    """

    spark: SparkSession
    source: str
    home: str
    digest: Callable[[Column], Column] = sha256

    def start(
        self, files_per_batch: int | None = None, interval: str | None = None
    ) -> StreamingQuery:
        """Start a query that processes new files and stops, or keeps polling if a trigger ``interval`` is given."""
        stream_df = read_stream(
            self.spark, self.source, _SOURCE_SCHEMA, files_per_batch
        ).select(
            self.digest(text_or_empty()).alias("digest"),
            col("_metadata.file_path").alias("file"),
            # In a streaming query this is the batch timestamp, which stays the same on replay.
            struct(current_timestamp().alias("arrived"), _place().alias("place")).alias(
                "sighting"
            ),
        )
        # The second grouping set identifies the new files in each batch.
        grouped = stream_df.groupingSets([["digest"], ["file"]], "digest", "file")
        writer = (
            grouped.agg(F.min("sighting").alias("first"))
            .writeStream.outputMode("update")
            .foreachBatch(self._record)
        )
        writer = (
            writer.trigger(processingTime=interval)
            if interval
            else writer.trigger(availableNow=True)
        )
        with settings(
            self.spark,
            _STATE_SETTINGS if interval or files_per_batch else _SINGLE_BATCH_SETTINGS,
        ):
            return writer.option("checkpointLocation", f"{self.home}/state").start()

    def catch_up(self, files_per_batch: int | None = None) -> ExactDeduplicator:
        """Process all currently available files and block until done."""
        self.start(files_per_batch).awaitTermination()
        return self

    def decisions(self) -> DataFrame:
        """Return ``(doc_id, keep_id, group_size, kept, digest, place)`` for every document processed so far.

        Among equal texts the largest ``doc_id`` is kept, with nulls lowest. Only one copy of a duplicate row is kept.
        """
        ledger_df = self.spark.read.schema(_LEDGER_SCHEMA).parquet(
            files.ensure_folder(self.spark, f"{self.home}/ledger")
        )
        entries_df = ledger_df.select(
            "place", "digest", struct("origin", "colliding_text").alias("content")
        )
        groups_df = entries_df.groupBy("content").agg(
            F.max("place").alias("keeper"), count("*").alias("group_size")
        )
        duplicate_groups_df = materialize(groups_df.where(col("group_size") > 1))
        kept_locator = coalesce("keeper", "place")
        return lookup_join(entries_df, duplicate_groups_df, ["content"], "left").select(
            "place.doc_id",
            kept_locator["doc_id"].alias("keep_id"),
            coalesce("group_size", lit(1)).alias("group_size"),
            (kept_locator == col("place")).alias("kept"),
            "digest",
            "place",
        )

    def survivors(self) -> DataFrame:
        """Return the source rows with all their columns, excluding the duplicates flagged by :meth:`decisions`."""
        source_df = self.spark.read.parquet(self.source).select(
            struct("*").alias("document"), _place().alias("place")
        )
        duplicates_df = materialize(
            self.decisions().where(~col("kept")).select("place")
        )
        return without(source_df, duplicates_df, ["place"]).select("document.*")

    def _record(self, batch_df: DataFrame, batch_id: int) -> None:
        """Verify a batch's candidates and write its documents to the ledger, unless already written before a crash."""
        output_path = f"{self.home}/ledger/batch={batch_id}"
        with staged(
            batch_df.select("digest", "file", col("first.place").alias("origin"))
        ) as updates_df:
            if files.exists(self.spark, f"{output_path}/_SUCCESS"):
                return
            new_texts_df = _read_source_texts(updates_df.where(col("digest").isNull()))
            with (
                staged(
                    new_texts_df.select(
                        "place", self.digest(col("text")).alias("digest")
                    )
                ) as digests_df,
                staged(
                    lookup_join(digests_df, updates_df.drop("file"), ["digest"])
                ) as entries_df,
            ):
                is_candidate = col("place") != col("origin")
                verified_df = _detect_hash_collisions(
                    entries_df.where(is_candidate), new_texts_df
                )
                ledger_df = verified_df.unionByName(
                    entries_df.where(~is_candidate), allowMissingColumns=True
                )
                ledger_df.write.mode("overwrite").parquet(output_path)


def _read_source_texts(files_df: DataFrame) -> DataFrame:
    """Read ``(place, text)`` for every row of the files listed in the ``file`` column."""
    spark = files_df.sparkSession
    paths = [
        files.uri_to_path(row.file)
        for row in files_df.select("file").distinct().collect()
    ]
    if not paths:
        return empty_dataframe(spark, f"place {_LOCATOR_TYPE}, text string")
    return (
        spark.read.schema(_SOURCE_SCHEMA)
        .parquet(*paths)
        .select(_place().alias("place"), text_or_empty().alias("text"))
    )


def _detect_hash_collisions(
    candidates_df: DataFrame, new_texts_df: DataFrame
) -> DataFrame:
    """Set ``colliding_text`` for each duplicate candidate whose text differs from the text at its origin."""
    originals_df = _read_source_texts(candidates_df.select("origin.file")).toDF(
        "origin", "original"
    )
    joined_df = lookup_join(
        candidates_df,
        apply_bloom_filter(originals_df, candidates_df, ["origin"]),
        ["origin"],
        "left",
        small=False,
    )
    text_pairs_df = joined_df.join(
        apply_bloom_filter(new_texts_df, candidates_df, ["place"]), "place"
    )
    colliding_text = when(~col("text").eqNullSafe(col("original")), col("text"))
    return text_pairs_df.select(
        "place", "digest", "origin", colliding_text.alias("colliding_text")
    )


def drop_exact_duplicates(df: DataFrame) -> DataFrame:
    """Deduplicate a DataFrame by text, keeping all columns. It is written to Parquet first so that rows have locators."""
    spark = df.sparkSession
    scratch_dir = create_scratch_folder(df.sparkSession, "exact-dedup")
    other_cols = [
        col(f"`{name}`") for name in df.columns if name not in ("doc_id", "text")
    ]
    staging_df = df.select(
        "doc_id",
        "text",
        *(column.alias(f"other_{n}") for n, column in enumerate(other_cols)),
    )
    staging_df.write.option("compression", "zstd").parquet(f"{scratch_dir}/source")
    deduplicated_df = (
        ExactDeduplicator(spark, f"{scratch_dir}/source", scratch_dir)
        .catch_up()
        .survivors()
    )
    return deduplicated_df.toDF(
        *df.select("doc_id", "text", *other_cols).columns
    ).select([f"`{c}`" for c in df.columns])
