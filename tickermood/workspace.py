"""Scratch storage in the cluster's shared folder, so that intermediate results survive executor loss."""

from __future__ import annotations

import re
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from tickermood.sources import files

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave that unset."""
    context = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or context.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not re.fullmatch(r"local(\[.*\])?", context.master):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that every executor can reach"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="tickermood-"))
    return context.getCheckpointDir()


def allocate_shared_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid4().hex}"


def create_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Create a scratch folder under the shared folder and mark it for deletion on application exit."""
    folder = files.ensure_folder(spark, allocate_shared_path(spark, prefix))
    file_system, hadoop_path = files.locate(spark, folder)
    file_system.deleteOnExit(hadoop_path)
    return folder


def _write_and_reload(frame: DataFrame) -> tuple[DataFrame, str]:
    """Write ``frame`` to a new Parquet folder and return the reloaded DataFrame and its path."""
    folder = allocate_shared_path(frame.sparkSession, "intermediate")
    frame.write.mode("errorifexists").parquet(folder)
    return frame.sparkSession.read.schema(frame.schema).parquet(folder), folder


def materialize(frame: DataFrame) -> DataFrame:
    """Write ``frame`` to a temporary Parquet table and read it back.

    This truncates lineage like a checkpoint, and also lets Spark prune columns and plan joins from the
    table's actual size. The table is deleted on application exit.
    """
    materialized, folder = _write_and_reload(frame)
    file_system, hadoop_path = files.locate(frame.sparkSession, folder)
    file_system.deleteOnExit(hadoop_path)
    return materialized


@contextmanager
def staged(frame: DataFrame) -> Iterator[DataFrame]:
    """Like :func:`materialize`, but clean up on context exit so that long-running streams do not leak files."""
    materialized, folder = _write_and_reload(frame)
    try:
        yield materialized
    finally:
        file_system, hadoop_path = files.locate(frame.sparkSession, folder)
        file_system.delete(hadoop_path, True)


def materialize_measured(
    frame: DataFrame, **measures: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Like :func:`materialize`, but also collect the named aggregate metrics in the same pass."""
    observation = Observation()
    materialized = materialize(
        frame.observe(
            observation, *(expr.alias(name) for name, expr in measures.items())
        )
    )
    return materialized, observation.get


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Cache ``frame`` until the context exits. Lineage is preserved, so lost partitions can be recomputed."""
    try:
        yield frame.persist()
    finally:
        frame.unpersist()
