"""Table-backed running totals.

Late rows are never dropped, so per-key state can never be evicted. This unbounded state is stored in a table because
it would outgrow the executors' state stores. Each batch appends its partial totals, which are summed on read.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tickermood.functions.scores import TOTALS_COLUMNS, TOTALS_SCHEMA, merge_totals
from tickermood.operators.keys import PERIOD_COLUMNS
from tickermood.sources.tables import WRITE_COLUMN, Table

# Number of batches between compactions of a state table.
COMPACT_AFTER = 12


def _sum_totals(rows: DataFrame) -> DataFrame:
    key_columns = [
        column
        for column in rows.columns
        if column not in (*TOTALS_COLUMNS, WRITE_COLUMN)
    ]
    return rows.groupBy(*key_columns).agg(*merge_totals())


def totals_table(
    spark: SparkSession, path: str, key_schema: str, partition_by: Sequence[str]
) -> Table:
    """Return a table of per-key totals in which appended rows are summed with the existing ones."""
    schema = f"{key_schema}, {TOTALS_SCHEMA}"
    return Table(
        spark,
        path,
        schema,
        partition_by,
        merge=_sum_totals,
        compact_after=COMPACT_AFTER,
    )


def period_totals_table(spark: SparkSession, path: str) -> Table:
    """Return a :func:`totals_table` keyed by period and ticker."""
    return totals_table(
        spark, path, "year int, month int, day int, ticker string", PERIOD_COLUMNS
    )
