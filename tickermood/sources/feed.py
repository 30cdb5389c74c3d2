"""Read and parse the raw feed: ``(seq, received_at, value)`` lines containing posts, notices and malformed records."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import pairwise

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, pmod, shiftright, sign, unix_micros, xxhash64

from tickermood.functions.expressions import evaluate_once
from tickermood.functions.messages import parse_json_object
from tickermood.operators.ranking import get_first_per_key

# Maps each column that can be parsed from a line to its JSON path and data type.
FIELDS = {
    "post_id": ("id", "bigint"),
    "created_at": ("created_at", "string"),
    "text": ("text", "string"),
    "parent_id": ("in_reply_to_status_id", "bigint"),
    "author_id": ("user.id", "bigint"),
    "screen_name": ("user.screen_name", "string"),
    "followers": ("user.followers_count", "bigint"),
    "original_id": ("retweeted_status.id", "bigint"),
    "original_text": ("retweeted_status.text", "string"),
    "deleted_id": ("delete.status.id", "bigint"),
}
# Tables keyed by post id are range-partitioned, with 2**ID_BLOCK_BITS ids per partition.
ID_BLOCK_BITS = 48


def stream_text_feed(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream feed lines from plain JSON Lines files, using each file's modification time as ``received_at``.

    ``seq`` is a synthetic nanosecond timestamp: the modification time minus one nanosecond per byte left in the
    file. It increases within a file and from older to newer files, and is deterministic on replay. Each input
    split is numbered in its own task. A hash of the path breaks ties between files modified in the same millisecond.
    """

    def assign_sequence_numbers(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        current_split, next_seq = None, 0
        for batch in batches:
            split_runs = pc.run_end_encode(batch["seq"])
            for start, end in pairwise([0, *split_runs.run_ends.to_pylist()]):
                chunk = batch.slice(start, end - start)
                if current_split != chunk["seq"][0].as_py():
                    current_split = next_seq = chunk["seq"][0].as_py()
                # A line has at least as many bytes as characters, so seq ranges of adjacent splits never overlap.
                line_lengths = (
                    pc.utf8_length(chunk["value"]).to_numpy().astype("int64") + 1
                )
                yield chunk.set_column(
                    0,
                    chunk.schema.field(0),
                    pa.array(next_seq + line_lengths.cumsum() - line_lengths),
                )
                next_seq += int(line_lengths.sum())

    reader = spark.readStream
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    metadata = col("_metadata")
    file_end_seq = unix_micros(metadata.file_modification_time) * 1000 - pmod(
        xxhash64(metadata.file_path), 500_000
    )
    # A line starting exactly on a split boundary belongs to the previous split, so add 1 for all but the first split.
    split_start_seq = (
        file_end_seq
        - metadata.file_size
        + metadata.file_block_start
        + sign(metadata.file_block_start).cast("long")
    )
    received_at = metadata.file_modification_time.alias("received_at")
    lines = reader.text(folder).select(
        split_start_seq.alias("seq"), received_at, "value"
    )
    return lines.mapInArrow(assign_sequence_numbers, lines.schema)


def id_block() -> Column:
    """Return the range partition for ``post_id``. Ids increase over time, so a batch touches few partitions."""
    return shiftright("post_id", ID_BLOCK_BITS).cast("int")


def _build_nested_schema(fields: Iterable[tuple[str, str]]) -> str:
    """Build a nested DDL schema containing only the given ``(path, type)`` fields."""
    children_by_name = defaultdict(list)
    for path, data_type in fields:
        name, _, subpath = path.partition(".")
        children_by_name[name].append((subpath, data_type))
    field_types = {
        name: (
            f"struct<{_build_nested_schema(children)}>"
            if children[0][0]
            else children[0][1]
        )
        for name, children in children_by_name.items()
    }
    return ", ".join(f"{name} {data_type}" for name, data_type in field_types.items())


def parse_events(lines: DataFrame, *fields: str) -> DataFrame:
    """Parse the requested :data:`FIELDS` from each line that is one complete JSON object. Missing fields are null."""
    json_object = parse_json_object(
        col("value"), _build_nested_schema(FIELDS[name] for name in fields)
    )
    parsed = lines.select(
        "seq", "received_at", evaluate_once(json_object).alias("object")
    ).dropna(subset="object")
    return parsed.select(
        "seq",
        "received_at",
        *(col(f"object.{FIELDS[name][0]}").alias(name) for name in fields),
    )


def deliveries(lines: DataFrame, *fields: str) -> DataFrame:
    """Return the posts from :func:`parse_events` with ``post_id``, ``text`` and ``fields``, keeping duplicates."""
    return parse_events(lines, "post_id", "text", *fields).dropna(
        subset=["post_id", "text"]
    )


def deduplicate_posts(posts: DataFrame) -> DataFrame:
    """Keep the first delivery of each post. This triggers a shuffle, so drop unneeded columns first."""
    return get_first_per_key(posts, ["post_id"], ["seq"])
