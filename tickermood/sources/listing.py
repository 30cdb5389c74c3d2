"""Read and parse CSV market listings from files or from a table of downloaded lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    array_size,
    coalesce,
    col,
    concat,
    from_csv,
    get,
    lit,
    min_by,
    nullif,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    split,
    transform,
    upper,
    when,
)

from tickermood.functions.expressions import evaluate_once
from tickermood.sources.datasets import write_result

# Standard header of a downloaded listing, used as the fallback when a file's first line is missing.
HEADER = (
    "Symbol",
    "Name",
    "Last Sale",
    "Market Cap",
    "IPO Year",
    "Volume",
    "Sector",
    "Industry",
)

_CSV_DIALECT = {"quote": '"', "escape": '"'}
_CSV_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|(?!")[^,]*+)'
_CSV_LINE_PATTERN = rf"\A{_CSV_FIELD_PATTERN}(?:,{_CSV_FIELD_PATTERN})*+\z"
_DECIMAL_PATTERN = r"\A *[+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)? *\z"


def _text(field: Column) -> Column:
    return nullif(field, lit(""))


def _parse_finite_number(field: Column) -> Column:
    number = when(field.rlike(_DECIMAL_PATTERN), field).cast("double")
    return when(F.abs(number) < float("inf"), number)


def read_listing_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV files as raw lines for :func:`parse_lines`, using the file path as ``file_date``."""
    exploded_lines = posexplode(
        split(regexp_replace("value", "^\ufeff", ""), r"\r\n?|\n")
    ).alias("line_id", "line_text")
    lines = spark.read.text(path, wholetext=True).select(
        col("_metadata.file_path").alias("file_date"), exploded_lines
    )
    return lines.withColumn("line_no", col("line_id") + 1)


def read_listing_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read ``(symbol, market_cap)`` from CSV files with ``Symbol`` and ``Market Cap`` header columns."""
    return parse_lines(read_listing_lines(spark, path)).select("symbol", "market_cap")


def _split_csv_line(line: Column) -> Column:
    """Split a CSV line into unquoted fields, or return null if it is malformed."""
    raw_fields = regexp_extract_all(
        concat(line, lit(",")), lit(f"{_CSV_FIELD_PATTERN},"), 0
    )
    fields = transform(
        raw_fields,
        lambda field: from_csv(field, "text string, rest string", _CSV_DIALECT)["text"],
    )
    return when(line.rlike(_CSV_LINE_PATTERN), fields)


def _get_field(name: str) -> Column:
    """Look up a field by header name, returning null if it is empty or not in the header."""
    return _text(get("cells", array_position("header", name).cast("int") - 1))


def _with_parsed_fields(lines: DataFrame) -> DataFrame:
    """Return the data lines with their file's ``header``, parsed ``cells`` and any validation error in ``problem``."""
    headers = lines.where(col("line_no") == 1).select(
        "file_date", _split_csv_line(col("line_text")).alias("header")
    )
    data_lines = lines.where(col("line_no") > 1).select(
        "*", evaluate_once(_split_csv_line(col("line_text"))).alias("cells")
    )
    with_header = data_lines.join(headers, "file_date", "left").withColumn(
        "header", coalesce("header", lit(list(HEADER)))
    )
    field_count_matches = array_size("cells").eqNullSafe(array_size("header"))
    validation_error = when(
        ~field_count_matches, "not one well-formed cell per column"
    ).when(_get_field("Symbol").isNull(), "no symbol")
    return with_header.withColumn("problem", validation_error)


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse ``(line_id, file_date, line_no, line_text)`` into typed rows. Each ``file_date`` identifies one file.

    Text fields are kept verbatim, preserving symbols such as ``NA`` and ``TRUE``. An unparseable market cap is null.
    """
    valid_lines = _with_parsed_fields(lines).where(col("problem").isNull())
    return valid_lines.select(
        "line_id",
        "file_date",
        _get_field("Symbol").alias("symbol"),
        _get_field("Name").alias("company"),
        _parse_finite_number(_get_field("Market Cap")).alias("market_cap"),
        _get_field("Sector").alias("sector"),
        _get_field("Industry").alias("industry"),
    )


def extract_share_prices(lines: DataFrame) -> DataFrame:
    """Return ``(file_date, symbol, price)`` with the first positive ``Last Sale`` per file and upper-cased symbol."""
    price = regexp_extract(
        _get_field("Last Sale"), r"\A\$([0-9]+(\.[0-9]+)?)\z", 1
    ).try_cast("decimal(18, 8)")
    with_price = (
        _with_parsed_fields(lines)
        .where(col("problem").isNull())
        .withColumn("price", price)
        .where("price > 0")
    )
    return with_price.groupBy(
        "file_date", upper(_get_field("Symbol")).alias("symbol")
    ).agg(min_by("price", "line_no").alias("price"))


def get_malformed_lines(lines: DataFrame) -> DataFrame:
    """Return the lines rejected by :func:`parse_lines`, with the reason in ``problem``."""
    return (
        _with_parsed_fields(lines)
        .where(col("problem").isNotNull())
        .select(*lines.columns, "problem")
    )


def get_latest_listing(lines: DataFrame) -> DataFrame:
    """Return the parsed listing for the latest ``file_date``."""
    return parse_lines(
        lines.where(col("file_date") == lines.agg(F.max("file_date")).scalar())
    )


def load_listing(lines: DataFrame, destination: str) -> DataFrame:
    """Write ``<destination>/listing`` and ``<destination>/quarantine``, and return the written listing."""
    write_result(get_malformed_lines(lines), f"{destination}/quarantine")
    return write_result(parse_lines(lines), f"{destination}/listing")
