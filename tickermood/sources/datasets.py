"""Input table schemas and I/O helpers. A data directory stores each table as a ``<name>.parquet`` file or folder."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, spark_partition_id

from tickermood.sources import files

MENTION_SCHEMA = (
    "seq bigint, year int, month int, day int, hour int, minute int, second int, ticker string, "
    "sentiment_score double, cleaned_tweet string, text string, event_date date"
)

SCHEMAS = {
    "raw_feed": "seq bigint, received_at timestamp, value string",
    "topic_messages": "seq bigint, partition_id bigint, msg_offset bigint, broker_ts timestamp, value binary",
    "posts": "seq bigint, created_at string, text string",
    "post_labels": "seq bigint, label string",
    "mentions": MENTION_SCHEMA,
    "mention_writes": MENTION_SCHEMA,
    "listing": "symbol string, company string, market_cap double, sector string, industry string",
    "listing_lines": "line_id bigint, file_date date, line_no bigint, line_text string",
    "lexicon": "token string, valence double",
    "modifier_words": "term string, kind string, weight double",
    "emoji_names": "emoji string, name string",
}

# Spark's default minimum input split size.
_MIN_SPLIT_BYTES = 4 << 20
# Parsing or scoring this much compressed text outweighs the overhead of launching a task.
_MIN_TASK_BYTES = 128 << 10
_WRITERS_PER_PARTITION = 4


def table_path(data_dir: str, table_name: str) -> str:
    """Return the path of a table in the data directory."""
    return f"{data_dir}/{table_name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table from the data directory using its declared schema."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        table_path(data_dir, table_name)
    )


def read_stream(
    spark: SparkSession, path: str, schema: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream Parquet files, oldest first. Each micro-batch reads all new files unless ``files_per_batch`` is set."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if files.is_file(spark, path):
        # The file stream source rejects a single file path, but accepts a glob matching only that file.
        folder, separator, file_name = path.rpartition("/")
        path = f"{folder}{separator}{{{file_name}}}"
    return reader.parquet(path)


def stream_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table from the data directory as a stream."""
    return read_stream(spark, table_path(data_dir, table_name), SCHEMAS[table_name])


def empty_dataframe(spark: SparkSession, schema: str) -> DataFrame:
    """Return a DataFrame with the given schema that the optimizer recognizes as empty."""
    return (
        spark.range(1)
        .select(lit(None).cast(f"struct<{schema}>").alias("row"))
        .select("row.*")
        .limit(0)
    )


def write_partitioned(
    df: DataFrame,
    folder: str,
    partition_by: Sequence[str],
    order_by: Sequence[Column | str] = (),
    file_format: str = "parquet",
) -> None:
    """Write to a new folder, rebalancing to a few files per partition and splitting large partitions across tasks."""
    salted = df.withColumn("_salt", spark_partition_id() % _WRITERS_PER_PARTITION)
    rebalanced = salted.hint("rebalance", *partition_by, "_salt").drop("_salt")
    rebalanced.sortWithinPartitions(*partition_by, *order_by).write.save(
        folder, file_format, partitionBy=partition_by
    )


def write_result(
    df: DataFrame, folder: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Atomically write plain Parquet to a new ``folder`` and read it back.

    An interrupted write does not create ``folder``, so the job is safe to rerun.
    """
    spark, (parent, separator, _) = df.sparkSession, folder.rstrip("/").rpartition("/")
    if files.exists(spark, folder):
        raise FileExistsError(folder)
    staging_path = files.allocate_folder_path(f"{parent}{separator}_staged")
    if partition_by:
        write_partitioned(df, staging_path, list(partition_by))
    else:
        df.write.parquet(staging_path)
    files.place(spark, staging_path, folder)
    return spark.read.schema(df.schema).parquet(folder).select(df.columns)


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size statistic, which is measured for stored and cached tables and estimated otherwise."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition an input that is too small to use every core, to parallelize expensive per-row work.

    Larger inputs already have enough splits and are returned unchanged.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    size_bytes = estimate_size_bytes(df)
    num_partitions = min(parallelism, size_bytes // _MIN_TASK_BYTES)
    return (
        df.repartition(num_partitions)
        if num_partitions > 1 and size_bytes < parallelism * _MIN_SPLIT_BYTES
        else df
    )
