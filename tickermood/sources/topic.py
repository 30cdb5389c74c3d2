"""The message topic between ingest and enrichment. The record schema is ``(seq bigint, value binary)``."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, get, lit, struct, unix_millis
from pyspark.sql.streaming import DataStreamWriter

from tickermood.functions.expressions import evaluate_once
from tickermood.functions.messages import (
    MESSAGE_SCHEMA,
    encode_message,
    parse_json_object,
    decode_message_text,
)
from tickermood.sources import files
from tickermood.sources.datasets import read_stream

RECORD_SCHEMA = "seq bigint, value binary"


def encode_posts(posts: DataFrame) -> DataFrame:
    """Encode each post as a topic record."""
    return posts.select(
        "seq", encode_message(col("created_at"), col("text")).alias("value")
    )


def decode_records(records: DataFrame) -> DataFrame:
    """Decode ``value`` into ``text``, ``created_at`` and a ``readable`` flag indicating whether parsing succeeded."""
    passthrough_columns = [column for column in records.columns if column != "value"]
    lines = records.withColumn("value", decode_message_text(col("value")))
    decoded = lines.select(
        *passthrough_columns,
        evaluate_once(parse_json_object(col("value"), MESSAGE_SCHEMA)).alias("post"),
    )
    return decoded.select(
        *passthrough_columns,
        "post.text",
        "post.created_at",
        col("post").isNotNull().alias("readable"),
    )


@dataclass(frozen=True)
class FolderTopic:
    """A topic backed by a folder of Parquet files, written by either one stream or any number of batch jobs."""

    path: str
    files_per_batch: int | None = None

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all records published so far."""
        return spark.read.schema(RECORD_SCHEMA).parquet(self.path)

    def subscribe(self, spark: SparkSession) -> DataFrame:
        """Read the topic as a stream, starting from the oldest record."""
        return read_stream(spark, self.path, RECORD_SCHEMA, self.files_per_batch)

    def publish(self, records: DataFrame) -> None:
        """Publish a batch of records."""
        if files.exists(records.sparkSession, f"{self.path}/_spark_metadata"):
            raise ValueError(
                f"{self.path} is filled by a stream, and its readers would miss added files"
            )
        records.select("seq", "value").write.mode("append").parquet(self.path)

    def publisher(self, records: DataFrame) -> DataStreamWriter:
        """Return a stream writer that publishes each record exactly once."""
        return (
            records.select("seq", "value")
            .writeStream.format("parquet")
            .option("path", self.path)
        )


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic of unkeyed messages, with ``seq`` in a header. Requires the Spark Kafka connector.

    Kafka may redeliver records after a failure; the store deduplicates them by key.
    """

    servers: str
    name: str
    records_per_batch: int | None = None

    def subscribe(self, spark: SparkSession) -> DataFrame:
        """Read the topic as a stream, starting from the earliest available offsets."""
        reader = spark.readStream.format("kafka").option(
            "kafka.bootstrap.servers", self.servers
        )
        reader = reader.options(
            subscribe=self.name, startingOffsets="earliest", includeHeaders=True
        )
        if self.records_per_batch:
            reader = reader.option("maxOffsetsPerTrigger", self.records_per_batch)
        return self.from_kafka_rows(reader.load())

    def publish(self, records: DataFrame) -> None:
        """Publish a batch of records."""
        self.to_kafka_rows(records).write.format("kafka").options(
            **self._sink_options()
        ).save()

    def publisher(self, records: DataFrame) -> DataStreamWriter:
        """Return a stream writer that publishes each record at least once."""
        return (
            self.to_kafka_rows(records)
            .writeStream.format("kafka")
            .options(**self._sink_options())
        )

    def _sink_options(self) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.servers, "topic": self.name}

    @staticmethod
    def to_kafka_rows(records: DataFrame) -> DataFrame:
        """Convert topic records to the schema expected by Spark's Kafka sink."""
        seq = col("seq").cast("string").cast("binary")
        header = struct(lit("seq").alias("key"), seq.alias("value"))
        return records.select("value", array(header).alias("headers"))

    @staticmethod
    def from_kafka_rows(kafka_df: DataFrame) -> DataFrame:
        """Convert Kafka source rows to topic records.

        Records from other producers have no ``seq`` header, so ``seq`` is derived from the broker timestamp, offset
        and partition. This fallback is unique for up to 256 partitions and 4,096 records per partition per millisecond.
        """
        seq_header = get(F.filter("headers", lambda header: header["key"] == "seq"), 0)
        producer_seq = seq_header["value"].cast("string").try_cast("bigint")
        partition_seq = unix_millis("timestamp") * 4096 + col("offset") % 4096
        seq = coalesce(producer_seq, partition_seq * 256 + col("partition") % 256)
        return kafka_df.select(seq.alias("seq"), "value")


Topic = FolderTopic | KafkaTopic


def create_topic(address: str, batch_limit: int | None = None) -> Topic:
    """Return the topic for a ``kafka://host:port/name`` URL or a folder path.

    ``batch_limit`` is the maximum number of records (Kafka) or files (folder) per micro-batch.
    """
    if address.startswith("kafka://"):
        servers, _, name = address.removeprefix("kafka://").partition("/")
        return KafkaTopic(servers, name, batch_limit)
    return FolderTopic(address, batch_limit)
