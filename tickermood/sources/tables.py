"""Incrementally updated tables for streaming jobs, backed by plain partitioned Parquet.

Each partition consists of a few *segments*, named after the last and first commit they cover::

    <path>/year=2024/month=1/day=1/write=000000060-000000000/part-....parquet
    <path>/year=2024/month=1/day=1/write=000000061-000000061/part-....parquet

Data is written to a hidden staging folder with a regular Spark write, and its segments are then moved into place.
An interrupted write therefore leaves the table unchanged, and the cost of an update depends only on its own size.
Each table supports one writer at a time, though compaction may run concurrently. Each job cleans up the segments
it wrote once they have been superseded.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat, format_string, lit
from pyspark.sql.types import StructType

from tickermood.operators.joins import HashedKey, fits_broadcast
from tickermood.sources import files
from tickermood.sources.datasets import empty_dataframe, write_partitioned

WRITE_COLUMN = "write"


class Commit(NamedTuple):
    """A completed write. ``kind`` is ``append``, ``renew`` (partition overwrite) or ``replace`` (table overwrite)."""

    number: int
    kind: str
    label: str

    @classmethod
    def parse(cls, name: str) -> Commit:
        number, kind, label = name.split("-", 2)
        return cls(int(number), kind, label)

    def __str__(self) -> str:
        return f"{self.number:09d}-{self.kind}-{self.label}"


class _PartitionSegment(NamedTuple):
    partition: str
    last: int
    first: int

    @classmethod
    def parse(cls, folder: str) -> _PartitionSegment:
        partition, _, commit_range = folder.rpartition(f"{WRITE_COLUMN}=")
        return cls(partition, *map(int, commit_range.split("-")))

    def __str__(self) -> str:
        return f"{self.partition}{WRITE_COLUMN}={self.last:09d}-{self.first:09d}"


@dataclass(frozen=True)
class Table:
    """A file-based table stored at ``path``.

    ``partition_by`` lists non-null integer or date columns, and ``order_by`` sets the sort order within each file.

    Setting ``merge`` makes this a keyed table. The function receives rows from multiple segments, with a
    :data:`WRITE_COLUMN` that sorts in commit order, and combines them by key. Keys must then be unique within each
    write. Setting ``key`` lets rows skip the merge when no append contains their key.

    If ``compact_after`` is set, :meth:`compact` runs every time that many writes have been committed. Superseded
    segments are retained for ``grace_seconds`` so that readers that have already listed them can finish.
    """

    spark: SparkSession
    path: str
    schema: str
    partition_by: Sequence[str] = ()
    order_by: Sequence[Column | str] = ()
    merge: Callable[[DataFrame], DataFrame] | None = None
    key: HashedKey | None = None
    compact_after: int | None = None
    rewrite_share: float = 0.25
    grace_seconds: float = 300
    file_format: str = "parquet"

    def writes(self) -> list[Commit]:
        """Return the retained commits, oldest first: the latest of each kind plus any other recent ones."""
        return list(
            map(Commit.parse, files.find(self.spark, f"{self.path}/_done", "*"))
        )

    def latest(self) -> Commit | None:
        """Return the latest commit, or None if there are no commits."""
        return max(self.writes(), default=None)

    def read(self) -> DataFrame:
        """Read the whole table. Filters on partition columns benefit from partition pruning."""
        return self._rows(self._partitions().values())

    def read_partitions_of(self, df: DataFrame) -> DataFrame:
        """Read the current contents of the partitions that the rows of ``df`` belong to."""
        partitions = self._partitions()
        return self._rows(map(partitions.get, self._names_of(df, list(partitions))))

    def read_changed(self, after: int, until: int) -> tuple[DataFrame, bool]:
        """Return the partitions changed by commits in ``(after, until]`` and a full-refresh flag.

        If any of those commits is not an append, all partitions are returned and the flag is True.
        """
        full_refresh = any(
            commit.kind != "append" and after < commit.number <= until
            for commit in self.writes()
        )
        return (
            self._rows(
                segments
                for segments in self._partitions(until).values()
                if full_refresh or segments[-1].last > after
            ),
            full_refresh,
        )

    def read_appends(
        self, after: int, until: int
    ) -> tuple[DataFrame, DataFrame] | None:
        """Return the rows appended by commits in ``(after, until]`` and the existing rows they may replace.

        Return None if a compaction or overwrite has made the two indistinguishable.
        """
        changed_partitions = [
            segments
            for segments in self._partitions(until).values()
            if segments[-1].last > after
        ]
        spans_boundary = any(
            segment.first <= after < segment.last
            for segments in changed_partitions
            for segment in segments
        )
        if spans_boundary or any(
            commit.kind != "append" and after < commit.number <= until
            for commit in self.writes()
        ):
            return None
        appended_df = self._rows(
            [segment for segment in segments if segment.last > after]
            for segments in changed_partitions
        )
        return appended_df, self._rows(
            (
                [segment for segment in segments if segment.last <= after]
                for segments in changed_partitions
            ),
            among=appended_df,
        )

    def append(self, df: DataFrame, label: str | None = None) -> None:
        """Append ``df``, skipping the write if a recent commit has the same ``label`` (e.g. a replayed batch)."""
        self._write(df, "append", label)

    def renew(
        self, df: DataFrame, label: str | None = None, also: DataFrame | None = None
    ) -> None:
        """Overwrite the partitions present in ``df``, and clear any other partitions present in ``also``."""
        self._write(
            df,
            "renew",
            label,
            [] if also is None else self._names_of(also, list(self._partitions())),
        )

    def replace(self, df: DataFrame, label: str | None = None) -> None:
        """Overwrite the whole table with ``df``, which may be derived from the table itself."""
        self._write(df, "replace", label)

    def recover(self) -> None:
        """Complete any commit that was interrupted while its segments were being moved into place."""
        for commit in map(
            Commit.parse, files.find(self.spark, f"{self.path}/_ready", "*")
        ):
            first_commit_number = commit.number if commit.kind == "append" else 0
            self._publish(
                f"{self.path}/_ready/{commit}",
                defaultdict(lambda: (commit.number, first_commit_number)),
            )
            files.place(
                self.spark,
                f"{self.path}/_ready/{commit}",
                f"{self.path}/_done/{commit}",
            )

    def compact(self, fully: bool = False) -> None:
        """Merge a segment with the newer segments in its partition once they total ``rewrite_share`` of its size.

        This limits each row to a logarithmic number of rewrites. With ``fully``, each partition is compacted into
        a single segment, so reads become plain scans.
        """
        compaction_groups, min_size_ratio = [], 0 if fully else self.rewrite_share
        for segments in (
            segments for segments in self._partitions().values() if len(segments) > 1
        ):
            sizes = [
                files.size(self.spark, f"{self.path}/{segment}") for segment in segments
            ]
            eligible_indices = (
                i
                for i in range(len(segments) - 1)
                if sum(sizes[i + 1 :]) >= min_size_ratio * sizes[i]
            )
            compaction_groups += filter(
                None, [segments[next(eligible_indices, len(segments)) :]]
            )
        if compaction_groups:
            staging_path = self._stage(self._rows(compaction_groups))
            self._publish(
                staging_path,
                {
                    segments[0].partition: (segments[-1].last, segments[0].first)
                    for segments in compaction_groups
                },
            )
            files.cleanup_expired_folders(self.spark, [staging_path], 0)
        self.tidy()

    def tidy(self, grace_seconds: float | None = None) -> list[str]:
        """Delete superseded folders created by this job once their grace period expires. Return those that remain."""
        commits = self.writes()
        retained = set({commit.kind: commit for commit in commits}.values())
        latest_commit_number = commits[-1].number if commits else -1
        committed_segments = [
            segment
            for segment in self._pieces(self.path)
            if segment.last <= latest_commit_number
        ]
        retained.update(
            segment
            for segments in self._partitions(latest_commit_number).values()
            for segment in segments
        )
        stale_folders = [
            f"{self.path}/_done/{commit}"
            for commit in commits
            if commit not in retained
        ]
        stale_folders += [
            f"{self.path}/{segment}"
            for segment in committed_segments
            if segment not in retained
        ]
        return files.cleanup_expired_folders(
            self.spark,
            stale_folders,
            self.grace_seconds if grace_seconds is None else grace_seconds,
        )

    def _pieces(self, folder: str) -> list[_PartitionSegment]:
        pattern = "/".join(f"{name}=*" for name in (*self.partition_by, WRITE_COLUMN))
        return list(
            map(_PartitionSegment.parse, files.find(self.spark, folder, pattern))
        )

    def _partitions(
        self, until: int | None = None
    ) -> dict[str, list[_PartitionSegment]]:
        """Map each partition to its active segments as of commit ``until``, oldest first."""
        commits = [
            commit
            for commit in self.writes()
            if until is None or commit.number <= until
        ]
        last_replace_number = max(
            (commit.number for commit in commits if commit.kind == "replace"), default=0
        )
        until = (
            max((commit.number for commit in commits), default=-1)
            if until is None
            else until
        )
        partitions = defaultdict(list)
        for segment in sorted(
            self._pieces(self.path), key=lambda segment: (segment.first, -segment.last)
        ):
            if last_replace_number <= segment.last <= until:
                segments = partitions[segment.partition]
                if not segments or segment.last > segments[-1].last:
                    segments.append(segment)
        return partitions

    def _names_of(self, df: DataFrame, known_partitions: list[str]) -> list[str]:
        """Return the names in ``known_partitions`` that at least one row of ``df`` belongs to."""
        partition_name = concat(
            *(
                format_string(f"{column}=%s/", col(column).cast("string"))
                for column in self.partition_by
            )
        )
        return (
            [
                row[0]
                for row in df.where(partition_name.isin(known_partitions))
                .select(partition_name)
                .distinct()
                .collect()
            ]
            if known_partitions
            else []
        )

    def _rows(
        self,
        partitions: Iterable[list[_PartitionSegment]],
        among: DataFrame | None = None,
    ) -> DataFrame:
        """Read and merge the given partitions. Rows whose key is not in ``among`` may be omitted."""
        scan_only_segments = []
        base_segments = []
        delta_segments = []
        for segments in partitions:
            if self.merge and len(segments) > 1:
                base_segments += segments[:1]
                delta_segments += segments[1:]
            else:
                scan_only_segments += segments

        def read_segments(selected_segments: list[_PartitionSegment]) -> DataFrame:
            reader = self.spark.read.schema(
                f"{self.schema}, {WRITE_COLUMN} string"
            ).option("basePath", self.path)
            df = reader.load(
                [f"{self.path}/{segment}" for segment in selected_segments],
                self.file_format,
            )
            return (
                self.key.split(df, among)[0] if self.key and among is not None else df
            )

        dfs = [read_segments(scan_only_segments)] if scan_only_segments else []
        if delta_segments:
            base_df = read_segments(base_segments)
            delta_df = read_segments(delta_segments)
            if self.key and among is None and fits_broadcast(self.key.of(delta_df)):
                # After small appends, most base rows have no matching key in the delta and can skip the shuffle.
                base_df, unchanged_df = self.key.split(base_df, delta_df)
                dfs.append(unchanged_df)
            dfs.append(self.merge(base_df.unionByName(delta_df)))
        columns = StructType.fromDDL(self.schema).names
        dfs = [df.select(columns) for df in dfs] or [
            empty_dataframe(self.spark, self.schema)
        ]
        return reduce(DataFrame.union, dfs)

    def _write(
        self,
        df: DataFrame,
        kind: str,
        label: str | None,
        partitions_to_clear: Sequence[str] = (),
    ) -> None:
        self.recover()
        commits = self.writes()
        if any(commit.label == label for commit in commits):
            return
        commit = Commit(
            commits[-1].number + 1 if commits else 0, kind, label or uuid4().hex
        )
        staging_path = self._stage(df)
        for partition in partitions_to_clear:
            files.ensure_folder(
                self.spark, f"{staging_path}/{_PartitionSegment(partition, 0, 0)}"
            )
        files.place(self.spark, staging_path, f"{self.path}/_ready/{commit}")
        self.recover()
        if self.compact_after and (commit.number + 1) % self.compact_after == 0:
            self.compact()

    def _stage(self, df: DataFrame) -> str:
        """Write ``df`` to a new hidden staging folder, one segment per non-empty partition, and return its path."""
        staging_path = files.allocate_folder_path(f"{self.path}/_staged")
        placeholder_range = lit(str(_PartitionSegment("", 0, 0)).partition("=")[2])
        df = df.to(StructType.fromDDL(self.schema)).withColumn(
            WRITE_COLUMN, placeholder_range
        )
        write_partitioned(
            df,
            staging_path,
            [*self.partition_by, WRITE_COLUMN],
            self.order_by,
            self.file_format,
        )
        return staging_path

    def _publish(
        self, staging_path: str, commit_ranges: dict[str, tuple[int, int]]
    ) -> None:
        for segment in self._pieces(staging_path):
            target = _PartitionSegment(
                segment.partition, *commit_ranges[segment.partition]
            )
            files.place(
                self.spark, f"{staging_path}/{segment}", f"{self.path}/{target}"
            )
