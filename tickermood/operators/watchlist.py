"""Build the watchlist of the largest listed companies, match posts against it and report on its coverage."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    date_sub,
    desc,
    desc_nulls_last,
    exists,
    explode,
    get,
    inline,
    least,
    length,
    levenshtein,
    lit,
    max_by,
    overlay,
    posexplode,
    row_number,
    sequence,
    sort_array,
    struct,
    transform,
    try_divide,
    upper,
    when,
)

from tickermood.functions.expressions import build_lookup, evaluate_once
from tickermood.functions.scores import mean_score, aggregate_totals, merge_totals
from tickermood.functions.tags import as_cashtag, loose_tags
from tickermood.functions.times import to_utc_date
from tickermood.operators.joins import lookup_join
from tickermood.operators.ranking import (
    get_first_per_key,
    get_global_top_k,
    get_top_k_per_group,
)
from tickermood.sources.listing import parse_lines

WATCHLIST_SIZE = 250


def _drop_incomplete_listings(listing: DataFrame) -> DataFrame:
    return listing.dropna(subset=["symbol", "market_cap"])


def get_largest_companies(listing: DataFrame, size: int = WATCHLIST_SIZE) -> DataFrame:
    """Return the top ``size`` listing rows by market cap with their cashtags, breaking ties by symbol."""
    candidates = _drop_incomplete_listings(listing).select("symbol", "market_cap")
    ranked = get_global_top_k(candidates, [-col("market_cap"), col("symbol")], size)
    return ranked.select(
        "rank", "symbol", as_cashtag(col("symbol")).alias("cashtag"), "market_cap"
    )


def get_tracked_symbols(listing: DataFrame, size: int = WATCHLIST_SIZE) -> list[str]:
    """Return the sorted, distinct, upper-cased symbols from :func:`get_largest_companies` (at most ``size``)."""
    return sorted(
        {
            row[0]
            for row in get_largest_companies(listing, size)
            .select(upper("symbol"))
            .collect()
        }
    )


def filter_tracked_posts(posts: DataFrame, symbols: Collection[str]) -> DataFrame:
    """Return the posts whose ``text`` tags any of the symbols, using a filter to avoid a shuffle."""
    return posts.where(
        exists(
            loose_tags(col("text")),
            build_lookup(dict.fromkeys(symbols, True), "boolean"),
        )
    )


def _get_download_dates(lines: DataFrame) -> DataFrame:
    """Return each ``file_date`` with its chronological ``file_number`` and ``next_date`` (null for the latest)."""
    dates = lines.agg(sort_array(collect_set("file_date")).alias("dates"))
    numbered_dates = dates.select(
        "dates", posexplode("dates").alias("file_number", "file_date")
    )
    return numbered_dates.select(
        "file_date",
        "file_number",
        get("dates", col("file_number") + 1).alias("next_date"),
    )


def _build_watchlists(lines: DataFrame, size: int) -> DataFrame:
    order = [desc("market_cap"), "symbol"]
    return get_top_k_per_group(
        _drop_incomplete_listings(parse_lines(lines)), ["file_date"], order, size
    ).select("file_date", "symbol")


def compute_membership_periods(
    lines: DataFrame, size: int = WATCHLIST_SIZE
) -> DataFrame:
    """Return each symbol's watchlist membership periods, one row per run of consecutive listing downloads."""
    members = (
        _build_watchlists(lines, size)
        .distinct()
        .join(_get_download_dates(lines), "file_date")
    )
    run_id = col("file_number") - row_number().over(
        Window.partitionBy("symbol").orderBy("file_number")
    )
    return (
        members.withColumn("run", run_id)
        .groupBy("symbol", "run")
        .agg(
            F.min("file_date").alias("valid_from"),
            max_by("next_date", "file_date").alias("valid_to"),
            count("*").cast("int").alias("file_count"),
        )
        .drop("run")
    )


def match_watchlist_as_of(
    posts: DataFrame, lines: DataFrame, size: int = WATCHLIST_SIZE
) -> DataFrame:
    """Match posts ``(seq, received_at, text)`` against the watchlist in effect on their UTC date.

    Each download is exploded into one row per day until the next, which turns the as-of join into an equi-join.
    """
    last_day = coalesce(date_sub("next_date", 1), col("file_date"))
    calendar = _get_download_dates(lines).select(
        "file_date", explode(sequence("file_date", last_day)).alias("day")
    )
    watchlists = (
        _build_watchlists(lines, size)
        .groupBy("file_date")
        .agg(collect_set(upper("symbol")).alias("watched"))
    )

    day = least(to_utc_date(col("received_at")), lines.agg(F.max("file_date")).scalar())
    with_tags = posts.select(
        "seq", day.alias("day"), evaluate_once(loose_tags(col("text"))).alias("tags")
    )
    with_file_date = lookup_join(with_tags.where(F.size("tags") > 0), calendar, ["day"])
    matches = sort_array(F.filter("tags", lambda tag: array_contains("watched", tag)))
    with_watchlist = lookup_join(with_file_date, watchlists, ["file_date"])
    return with_watchlist.select(
        "seq", "file_date", evaluate_once(matches).alias("symbols")
    ).where(F.size("symbols") > 0)


def compute_coverage(
    mentions: DataFrame, listing: DataFrame, size: int = WATCHLIST_SIZE
) -> DataFrame:
    """Compute each watchlist symbol's share of the watchlist's total mentions and total market cap."""
    watchlist = (
        get_largest_companies(listing, size)
        .groupBy(upper("symbol").alias("symbol"))
        .agg(F.min("rank").alias("cap_rank"), F.max("market_cap").alias("market_cap"))
    )
    tracked_mentions = mentions.where(
        col("ticker").isin(get_tracked_symbols(listing, size))
    )
    by_symbol = tracked_mentions.groupBy(col("ticker").alias("symbol"))
    mention_stats = by_symbol.agg(
        *aggregate_totals(), F.max("event_date").alias("last_date")
    )
    mention_count = coalesce("mention_count", lit(0)).alias("mention_count")
    row = struct(
        "symbol", "cap_rank", "market_cap", mention_count, mean_score(), "last_date"
    )
    aggregated = watchlist.join(mention_stats, "symbol", "left").agg(
        collect_list(row).alias("rows"),
        F.sum("mention_count").alias("all_mentions"),
        F.sum("market_cap").alias("all_caps"),
    )
    shares = {
        "mention_share": try_divide("mention_count", "all_mentions"),
        "cap_share": try_divide("market_cap", "all_caps"),
    }
    total_cols = ("all_mentions", "all_caps")
    return (
        aggregated.select(inline("rows"), *total_cols)
        .withColumns(shares)
        .drop(*total_cols)
    )


def find_untracked_tickers(
    mentions: DataFrame, listing: DataFrame, size: int = WATCHLIST_SIZE
) -> DataFrame:
    """Return the stored tickers that are not on the watchlist, with ``listed`` flagging those in the listing."""
    is_untracked = col("ticker").isNotNull() & ~col("ticker").isin(
        get_tracked_symbols(listing, size)
    )
    by_ticker = mentions.where(is_untracked).groupBy("ticker")
    mention_stats = by_ticker.agg(
        *aggregate_totals(), F.min("event_date").alias("first_date")
    )
    listed_symbols = listing.select(upper("symbol").alias("symbol")).distinct()
    return mention_stats.join(
        listed_symbols, col("ticker") == col("symbol"), "left"
    ).select(
        "ticker",
        col("symbol").isNotNull().alias("listed"),
        "mention_count",
        mean_score(),
        "first_date",
    )


def _deletion_variants(symbol: Column) -> Column:
    """Return a symbol and its single-character deletions. Symbols at edit distance 1 share a variant."""

    def delete_char_at(position: Column) -> Column:
        return overlay(symbol, lit(""), position, 1)

    return array_distinct(
        transform(sequence(lit(1), length(symbol) + 1), delete_char_at)
    )


def find_mistyped_tickers(
    mentions: DataFrame, listing: DataFrame, size: int = WATCHLIST_SIZE
) -> DataFrame:
    """Match unlisted stored tickers to the watchlist ``symbols`` at Levenshtein distance 1."""
    watchlist = get_largest_companies(listing, size).select(
        upper("symbol").alias("symbol")
    )
    counts = (
        mentions.dropna(subset="ticker")
        .groupBy("ticker")
        .agg(count("*").alias("mention_count"))
    )
    candidates = counts.where(
        length("ticker") <= watchlist.agg(F.max(length("symbol")) + 1).scalar()
    )
    unlisted = candidates.join(
        listing.select(upper("symbol").alias("ticker")), "ticker", "left_anti"
    )
    return (
        unlisted.withColumn("variant", explode(_deletion_variants(col("ticker"))))
        .join(
            watchlist.withColumn("variant", explode(_deletion_variants(col("symbol")))),
            "variant",
        )
        .where(levenshtein("ticker", "symbol") == 1)
        .groupBy("ticker", "mention_count")
        .agg(sort_array(collect_set("symbol")).alias("symbols"))
    )


def roll_up_by_sector(mentions: DataFrame, listing: DataFrame) -> DataFrame:
    """Aggregate daily mentions and sentiment at the industry, sector and market levels."""
    companies = get_first_per_key(
        listing.select(
            upper("symbol").alias("ticker"), "market_cap", "sector", "industry"
        ),
        ["ticker"],
        [
            desc_nulls_last("market_cap"),
            asc_nulls_last("sector"),
            asc_nulls_last("industry"),
        ],
    )
    daily = (
        mentions.dropna(subset=["ticker", "event_date"])
        .groupBy("event_date", "ticker")
        .agg(*aggregate_totals())
    )
    with_sector = daily.join(companies, "ticker", "left").fillna(
        "unknown", ["sector", "industry"]
    )
    group_cols = ["event_date", "sector", "industry"]
    grouped = with_sector.groupingSets(
        [group_cols, group_cols[:2], group_cols[:1]], *group_cols
    )
    level = when(col("sector").isNull(), "market").when(
        col("industry").isNull(), "sector"
    )
    return grouped.agg(*merge_totals(), count("*").alias("ticker_count")).select(
        "event_date",
        level.otherwise("industry").alias("level"),
        coalesce("sector", lit("all")).alias("sector"),
        coalesce("industry", lit("all")).alias("industry"),
        "mention_count",
        "ticker_count",
        mean_score(),
    )
