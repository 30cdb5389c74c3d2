"""Helpers for building small test tables and comparing results."""

from __future__ import annotations

import importlib
import math
import os
from collections.abc import Callable, Iterable, Sequence
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tickermood.plans.catalog import QUERIES
from tickermood.sources.datasets import SCHEMAS


def create_arrow_table(rows: Iterable[Sequence], schema: str) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(SCHEMAS.get(schema, schema)))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def create_df(spark: SparkSession, rows: Iterable[Sequence], schema: str) -> DataFrame:
    """Create a DataFrame from ``rows``. ``schema`` is a DDL string or the name of an input table."""
    return spark.createDataFrame(create_arrow_table(rows, schema))


def evaluate_column_function(
    spark: SparkSession,
    function: Callable[[Column], Column],
    values: Iterable,
    data_type: str = "string",
) -> list:
    """Apply a column function to ``values`` and return the results in input order."""
    df = create_df(spark, enumerate(values), f"index int, value {data_type}").select(
        "index", function(col("value"))
    )
    return [result for _, result in sorted(df.collect())]


def append_stream_file(source_dir: Path, rows: Iterable[Sequence], schema: str) -> str:
    """Add a Parquet file to ``source_dir``, timestamped so that a stream reads it after the existing files."""
    source_dir.mkdir(exist_ok=True)
    file_index = len(list(source_dir.iterdir()))
    staging_path = source_dir / f".{file_index}"
    pq.write_table(create_arrow_table(rows, schema), staging_path)
    os.utime(staging_path, (0, staging_path.stat().st_mtime + file_index))
    staging_path.rename(source_dir / f"{file_index}.parquet")
    return str(source_dir)


def named_tickers(text: str | None) -> list[str]:
    """Extract the sorted, distinct tickers from ``text`` as a pure-Python reference."""
    return sorted(
        {
            token[1:].upper()
            for token in (text or "").split()
            if token[0] == "$" and token[1:].isalpha()
        }
    )


def write_tables(data_dir: Path, tables: dict[str, Iterable[Sequence]]) -> str:
    """Write every input table to ``data_dir`` as Parquet. Tables missing from ``tables`` are written empty."""
    for name in SCHEMAS:
        pq.write_table(
            create_arrow_table(tables.get(name, []), name), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def read_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def get_reference_sql(query_name: str) -> str | None:
    """Return the reference SQL for a query, or None if it has no exact SQL equivalent."""
    return getattr(
        importlib.import_module(f"{QUERIES[query_name].__module__}_sql"),
        query_name.upper(),
        None,
    )


def run_sql(statement: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(statement).to_arrow_table()


def _strip_timezone(value: object) -> object:
    return value.replace(tzinfo=None) if isinstance(value, datetime) else value


def _sort_key(row: tuple) -> str:
    return repr(
        [round(value, 6) + 0.0 if isinstance(value, float) else value for value in row]
    )


def collect_sorted_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as tuples in a deterministic order, with timestamps as naive UTC."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    columns = [map(_strip_timezone, column.to_pylist()) for column in table.columns]
    return sorted(zip(*columns), key=_sort_key)


def _values_equal(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right


def assert_results_equal(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that both results have the same column names and rows, ignoring row order."""
    assert actual.schema.names == expected.schema.names
    actual_rows = collect_sorted_rows(actual)
    expected_rows = collect_sorted_rows(expected)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert all(
            map(_values_equal, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual_rows) == len(expected_rows)


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
