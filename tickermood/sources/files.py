"""File utilities built on the Hadoop FileSystem API, so they work on any file system Spark can read."""

from __future__ import annotations

import re
import time
from collections.abc import Iterable
from functools import cache
from itertools import accumulate
from urllib.parse import unquote
from uuid import uuid4

from py4j.java_gateway import JavaClass, JavaObject, JVMView
from pyspark.sql import SparkSession

# Folders this process created and may therefore delete, mapped to when each was first marked for deletion.
_own_folders: dict[str, float | None] = {}


@cache
def _java_class(jvm: JVMView, name: str) -> JavaClass:
    return getattr(jvm, name)


def locate(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for ``path``."""
    hadoop_path = _java_class(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    file_system, hadoop_path = locate(spark, path)
    return file_system.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a file."""
    file_system, hadoop_path = locate(spark, path)
    return file_system.isFile(hadoop_path)


def ensure_folder(spark: SparkSession, path: str) -> str:
    """Create the folder if it does not exist and return its path."""
    file_system, hadoop_path = locate(spark, path)
    file_system.mkdirs(hadoop_path)
    return path


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that ``path`` is matched literally."""
    return re.sub(r"[][*?{}\\]", r"\\\g<0>", path)


def uri_to_path(uri: str) -> str:
    """Convert a URL-encoded ``_metadata.file_path`` value to a glob-escaped path that Spark can read."""
    return escape_glob(unquote(uri))


def find(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the sorted relative paths under ``folder`` that match the glob ``pattern``."""
    file_system, glob_path = locate(spark, f"{escape_glob(folder)}/{pattern}")
    matches = file_system.globStatus(glob_path)
    if not matches:
        return []
    # Fetch all paths from the JVM as one string, since each Py4J call costs as much as listing many files.
    paths = _java_class(spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(matches)
    joined_paths = (
        _java_class(spark._jvm, "scala.runtime.ScalaRunTime")
        .genericWrapArray(paths)
        .mkString("\n")
    )
    depth = pattern.count("/") + 1
    return sorted(
        "/".join(path.split("/")[-depth:]) for path in joined_paths.split("\n")
    )


def size(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of all files under ``path``."""
    file_system, hadoop_path = locate(spark, path)
    return file_system.getContentSummary(hadoop_path).getLength()


def allocate_folder_path(parent: str) -> str:
    """Return a unique path under ``parent``, owned by this process and eligible for :func:`cleanup_expired_folders`."""
    folder = f"{parent}/{uuid4().hex}"
    _own_folders[folder] = None
    return folder


def place(spark: SparkSession, source: str, target: str) -> None:
    """Move a folder to an unused path. This process owns ``target`` only if it owned ``source`` or an ancestor."""
    (file_system, source_path), (_, target_path) = locate(spark, source), locate(
        spark, target
    )
    file_system.mkdirs(target_path.getParent())
    if file_system.exists(target_path) or not file_system.rename(
        source_path, target_path
    ):
        raise OSError(f"cannot move {source} to {target}")
    if any(
        folder in _own_folders
        for folder in accumulate(source.split("/"), "{}/{}".format)
    ):
        _own_folders[target] = _own_folders.pop(source, None)


def cleanup_expired_folders(
    spark: SparkSession, folders: Iterable[str], grace_seconds: float
) -> list[str]:
    """Mark the ``folders`` this process owns for deletion, delete those past the grace period, and return the rest."""
    remaining, now = [], time.monotonic()
    for folder in folders:
        if folder in _own_folders:
            marked_at = _own_folders[folder] = _own_folders[folder] or now
            if now - marked_at >= grace_seconds:
                file_system, hadoop_path = locate(spark, folder)
                file_system.delete(hadoop_path, True)
                del _own_folders[folder]
                continue
        remaining.append(folder)
    return remaining
