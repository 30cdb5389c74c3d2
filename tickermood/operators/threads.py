"""Resolve replies to the root post of their thread."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count_if, get, lit, struct, when

from tickermood.functions.tags import cashtags
from tickermood.operators.joins import lookup_join
from tickermood.sources import feed
from tickermood.workspace import materialize, materialize_measured


def _extend_paths(paths: DataFrame) -> DataFrame:
    """Run one pointer-doubling step, extending each open path with the path of the ancestor it ends at."""
    path_struct = struct("root_id", "depth", "ticker", "open").alias("rest")
    ancestor_paths = paths.select(col("post_id").alias("root_id"), path_struct)
    extended = lookup_join(
        paths.where("open"), ancestor_paths, ["root_id"], "left"
    ).select(
        "post_id",
        coalesce("rest.root_id", "root_id").alias("root_id"),
        (col("depth") + coalesce("rest.depth", lit(0))).alias("depth"),
        coalesce("ticker", "rest.ticker").alias("ticker"),
        coalesce("rest.open", lit(False)).alias("open"),
    )
    return paths.where("not open").unionByName(extended)


def trace_threads(lines: DataFrame) -> DataFrame:
    """Return each post's ``root_id``, ``depth`` and ``ticker``, inherited from the nearest ancestor if missing.

    A reply's parent must be in the feed and have a smaller ID, which rules out cycles. Only replies are
    traversed. A thread of depth d takes about log2(d) iterations and is never shuffled to a single task.
    """
    parent_id = when(col("parent_id") < col("post_id"), col("parent_id")).alias(
        "parent_id"
    )
    ticker = get(cashtags(col("text")), 0).alias("ticker")
    deliveries = feed.deliveries(lines, "parent_id").select(
        "post_id", "seq", parent_id, ticker
    )
    posts = materialize(feed.deduplicate_posts(deliveries).drop("seq"))

    # A path links a reply to an ancestor. It stays open while that ancestor may have a parent of its own.
    parents = posts.select(
        col("post_id").alias("parent_id"), struct("parent_id", "ticker").alias("parent")
    )
    paths = lookup_join(
        posts.dropna(subset="parent_id"), parents, ["parent_id"]
    ).select(
        "post_id",
        col("parent_id").alias("root_id"),
        lit(1).alias("depth"),
        coalesce("ticker", "parent.ticker").alias("ticker"),
        col("parent.parent_id").isNotNull().alias("open"),
    )
    while True:
        paths, metrics = materialize_measured(paths, open_paths=count_if("open"))
        if not metrics["open_paths"]:
            break
        paths = _extend_paths(paths)

    roots = posts.join(paths, "post_id", "left_anti").withColumns(
        {"root_id": col("post_id"), "depth": lit(0)}
    )
    return paths.drop("open").unionByName(roots.drop("parent_id"))
