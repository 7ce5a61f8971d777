"""Versioned Parquet tables built from immutable commit directories.

Plain Parquet has no transactions, and Spark's overwrite mode deletes the old data before writing
the new. Here each write goes to its own directory and becomes visible only once an empty commit
marker is created. Failed writes therefore have no effect, concurrent readers are isolated, and a
replayed micro-batch can be detected by its version. Concurrent writers are not supported.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    coalesce,
    desc,
    expr,
    first,
    lit,
    max_by,
    row_number,
    when,
)
from pyspark.sql.types import StructType

from newsdesk import filesystem
from newsdesk.operators.filters import quoted
from newsdesk.sources.tables import COMPRESSION, empty_table

_VERSION = "_version"


class _Commit(NamedTuple):
    """A committed directory covering the `span` writes up to and including `version`."""

    version: int
    span: int
    folder: str


@dataclass(frozen=True)
class VersionedTable:
    """A merge-on-read table backed by a sequence of commits.

    With `keys`, writes are upserts; keys must be non-null and unique within a write. Without
    `keys`, writes are appended. If `schema` is set, the table reads as empty before its first
    write. Compaction is tiered: every `fold_every` commits in a tier are merged into one, so each
    row is rewritten only a logarithmic number of times.
    """

    spark: SparkSession
    root: str
    keys: Sequence[str] = ()
    schema: StructType | None = None
    fold_every: int = 16

    def version(self) -> int:
        """Return the latest committed version, or 0 if there are no commits."""
        return max((commit.version for commit in self._commits()), default=0)

    def replace(self, df: DataFrame, check: Callable | None = None) -> str:
        """Overwrite the table with `df` and return the new commit directory.

        `check` runs after the data is written. If it raises, the write is not committed.
        """
        version = self.version() + 1
        return self._commit(df, version, version, check)

    def upsert(self, df: DataFrame) -> None:
        """Commit new and changed rows. Existing rows are read and rewritten only on compaction."""
        version, span = self.version() + 1, 1
        version_col = lit(version).cast("bigint")
        self._commit(df.withColumn(_VERSION, version_col), version, span)
        while version % (span * self.fold_every) == 0:
            span *= self.fold_every
        to_compact = [
            commit for commit in self._live_commits() if commit.version > version - span
        ]
        if len(to_compact) > 1:
            compacted = self._combine(to_compact).withColumn(_VERSION, version_col)
            self._commit(compacted, version, sum(commit.span for commit in to_compact))

    def read(self) -> DataFrame:
        """Return a snapshot of the table that is unaffected by later writes."""
        if live := self._live_commits():
            return self._combine(live)
        if self.schema is None:
            raise FileNotFoundError(f"no table was written at {self.root}")
        return empty_table(self.spark, self.schema)

    def current_folders(self) -> list[str]:
        """List the directories in the current snapshot. Directory names are never reused."""
        return [commit.folder for commit in self._live_commits()]

    def superseded_folders(self) -> list[str]:
        """List commit directories that still exist but are not part of the current snapshot."""
        existing = {
            f"{self.root}/{name}"
            for name in filesystem.list_names(self.spark, self.root)
        }
        superseded = set(self._commits()) - set(self._live_commits())
        return sorted(existing & {commit.folder for commit in superseded})

    def _combine(self, commits: list[_Commit]) -> DataFrame:
        base_dir, *delta_dirs = (commit.folder for commit in commits)
        reader = self.spark.read.schema(self.schema) if self.schema else self.spark.read
        base = reader.parquet(base_dir).drop(_VERSION)
        keys = list(self.keys)
        if not delta_dirs:
            return base
        versioned_schema = StructType(list(base.schema)).add(_VERSION, "long")
        # The anti join below can avoid shuffling the base, but it scans the changes twice.
        if (
            keys
            and len(delta_dirs) > 1
            and self._bytes(*delta_dirs) >= self._bytes(base_dir)
        ):
            df = self.spark.read.schema(versioned_schema).parquet(base_dir, *delta_dirs)
            return self._current_rows(df, base_version=commits[0].version)
        changes = self.spark.read.schema(versioned_schema).parquet(*delta_dirs)
        if keys:
            base = base.join(changes, keys, "left_anti").select(base.columns)
        if keys and len(delta_dirs) > 1:
            # Aggregate each column separately to allow column pruning.
            value_cols = [name for name in changes.columns if name not in keys]
            changes = changes.groupBy(keys).agg(
                *[max_by(c, _VERSION).alias(c) for c in value_cols]
            )
        return base.unionByName(changes.drop(_VERSION))

    def _current_rows(self, df: DataFrame, base_version: int) -> DataFrame:
        """Return the latest change for each key, plus the base rows that are not superseded.

        A key has at most one row per commit, so window partitions do not grow with table size.
        """
        latest_first = Window.partitionBy(*self.keys).orderBy(desc(_VERSION))
        # Rows written by `replace` have a null version.
        is_change = coalesce(_VERSION, lit(0)) > base_version
        has_key = expr(" AND ".join(f"{quoted(key)} IS NOT NULL" for key in self.keys))
        is_stale = has_key & first(is_change).over(latest_first)
        is_current = when(is_change, row_number().over(latest_first) == 1).otherwise(
            ~is_stale
        )
        return (
            df.withColumn("_current", is_current)
            .filter("_current")
            .drop("_current", _VERSION)
        )

    def _bytes(self, *folders: str) -> int:
        return sum(
            filesystem.folder_size_bytes(self.spark, folder) for folder in folders
        )

    def _commit(
        self, df: DataFrame, version: int, span: int, check: Callable | None = None
    ) -> str:
        folder = filesystem.register_unique_folder(
            f"{self.root}/{version:010d}-{span:010d}"
        )
        df.write.parquet(folder, compression=COMPRESSION)
        if check:
            check()
        filesystem.create_marker(
            self.spark, f"{self.root}/_commits/{folder.rpartition('/')[2]}"
        )
        return folder

    def _commits(self) -> list[_Commit]:
        names = filesystem.list_names(self.spark, f"{self.root}/_commits")
        return [
            _Commit(*map(int, name.split("-")[:2]), f"{self.root}/{name}")
            for name in names
        ]

    def _live_commits(self) -> list[_Commit]:
        live: list[_Commit] = []
        for commit in reversed(self._commits()):
            if not live or commit.version <= live[-1].version - live[-1].span:
                live.append(commit)
        return live[::-1]
