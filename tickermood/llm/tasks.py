"""Run NumPy and Arrow code inside Spark tasks, one bounded slice of rows at a time."""

from __future__ import annotations

import ctypes
import io
import sys
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import cache
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tickermood.llm.arrays import find_run_starts
from tickermood.sources import files
from tickermood.workspace import allocate_shared_path

# Keep slices small: intermediate arrays are tens of times larger than the input text.
SLICE_BYTES = 2 << 20

Columns = Sequence[Sequence | np.ndarray | pa.Array]


@cache
def ship_library(spark: SparkSession) -> None:
    """Make the library importable on executors that do not have it installed."""
    package = Path(__file__).resolve().parents[1]
    archive = io.BytesIO()
    with zipfile.ZipFile(archive, "w") as zip_file:
        for module in package.rglob("*.py"):
            zip_file.writestr(
                module.relative_to(package.parent).as_posix(), module.read_bytes()
            )
    file_system, archive_path = files.locate(
        spark, f"{allocate_shared_path(spark, package.name)}.zip"
    )
    stream = file_system.create(archive_path)
    try:
        stream.write(archive.getvalue())
    finally:
        stream.close()
    file_system.deleteOnExit(archive_path)
    spark.sparkContext.addPyFile(file_system.makeQualified(archive_path).toString())


def release_memory() -> None:
    """Release this process's freed memory to the OS. Its allocators would otherwise retain their peak allocation."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        trim(0)


def table_maker(spark: SparkSession, schema: str) -> Callable[[Columns], pa.Table]:
    """Return a function that tasks can use to convert columns to an Arrow table with ``schema``."""
    ship_library(spark)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return lambda columns: (
        pa.Table.from_arrays(list(columns), schema=arrow_schema)
        if columns
        else arrow_schema.empty_table()
    )


def slice_batches(
    batches: Iterable[pa.RecordBatch], size: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield non-empty slices with about ``size`` bytes of string and binary data each. Rows are never split."""
    for batch in batches:
        row_sizes = np.full(batch.num_rows, 16, np.int64)
        for column in batch.columns:
            if column.type in (
                pa.string(),
                pa.binary(),
                pa.large_string(),
                pa.large_binary(),
            ):
                row_sizes += pc.binary_length(column).fill_null(0).to_numpy()
        for start, end in pairwise(
            [*find_run_starts(np.cumsum(row_sizes) // size), batch.num_rows]
        ):
            yield batch.slice(start, end - start)


def map_partitions(
    frame: DataFrame,
    function: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Apply ``function`` to each partition's slices, as produced by :func:`slice_batches`.

    ``function`` must yield lists of columns that match ``schema``.
    """
    make_table = table_maker(frame.sparkSession, schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in function(slice_batches(batches)):
            yield from make_table(columns).to_batches()

    return frame.mapInArrow(process_partition, schema)


def map_slices(
    frame: DataFrame, function: Callable[[pa.RecordBatch], Columns], schema: str
) -> DataFrame:
    """Like :func:`map_partitions`, but call ``function`` once per slice."""
    return map_partitions(frame, lambda batches: map(function, batches), schema)


def map_groups(
    frame: DataFrame,
    key: Sequence[str],
    function: Callable[[pa.Table], Columns],
    schema: str,
) -> DataFrame:
    """Group rows by ``key`` and apply ``function`` to each group. The caller must ensure group sizes are bounded."""
    make_table = table_maker(frame.sparkSession, schema)
    # Repartition explicitly: AQE would coalesce these partitions by byte size, which understates their compute cost.
    num_partitions = int(frame.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        frame.repartition(num_partitions, *key)
        .groupBy(*key)
        .applyInArrow(lambda group: make_table(function(group)), schema)
    )
