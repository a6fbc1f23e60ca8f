"""Parquet tables with atomic, idempotent writes.

Plain Parquet offers neither: a retried append duplicates rows, and an overwrite deletes the old
data before the new data is complete. Each write therefore goes to a new subfolder and becomes
visible once an empty marker file of the same name exists in ``_committed``. This needs no table
format and also works on object stores. A table supports one writer and any number of readers.
"""

import time
import uuid
from collections.abc import Mapping, Sequence
from functools import reduce
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from paysieve.operators.joins import semi_join
from paysieve.operators.keys import last_per_key
from paysieve.schemas import LONG, conform_to_schema, empty_dataframe, schema
from paysieve.session import new_scratch_path
from paysieve.sources.folders import HadoopFolder

_COMMITTED = "_committed"
_ADOPTED = "adopted"
_CLEARED = "cleared"
_MERGED = "merged"
# Keyed tables store the commit number in each row to identify the latest version of a key.
_VERSION_COLUMN = "_write"
_MAX_PUSHDOWN_VALUES = 1000


class CompactionPolicy(NamedTuple):
    """Thresholds for compacting before an append, and the retention of superseded commits."""

    merge_from_writes: int = 16
    most_merged_bytes: int = 32 * 2**30
    grace_seconds: float = 3600


class _Commit(NamedTuple):
    """Metadata encoded in a subfolder name: commit number, superseded range and batch label."""

    number: int
    supersedes_from: int
    token: str
    label: str

    @classmethod
    def parse(cls, name: str) -> Self:
        number, supersedes_from, token, label = name.split("-", 3)
        return cls(int(number), int(supersedes_from), token, label)

    @property
    def name(self) -> str:
        return f"{self.number:010}-{self.supersedes_from:010}-{self.token}-{self.label}"


class Table:
    """A Parquet table at ``path`` that reads as empty until its first write.

    On write, columns are selected by name and cast to ``table_schema``. With a ``key``, appends
    are upserts. Files are sorted by ``cluster_by``, and compacted files are range-partitioned on
    it, so a filter or ``lookup`` on that column can skip most files.

    Writes accept a ``label``, such as a micro-batch identifier. Repeating a write with the same
    label is a no-op, and reading ``before`` a label returns the snapshot preceding that write.
    Together these make it safe to retry a batch that failed between writes to two tables.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        table_schema: StructType,
        *,
        key: Sequence[str] = (),
        cluster_by: str | None = None,
        partition_by: Sequence[str] = (),
        options: Mapping[str, str] | None = None,
        upkeep: CompactionPolicy | None = None,
    ) -> None:
        self.spark = spark
        self.schema = table_schema
        self._file_shape = (
            schema(table_schema, **{_VERSION_COLUMN: LONG}) if key else table_schema
        )
        self._folder = HadoopFolder(spark, path)
        self._key = list(key)
        self._cluster_by = cluster_by
        self._partition_by = list(partition_by)
        self._options = dict(options or {})
        self._upkeep = upkeep or CompactionPolicy()
        self._sizes: dict[_Commit, int] = {}
        # Commits made by this instance, mapped to the time each was first seen to be superseded.
        self._own_writes: dict[_Commit, float | None] = {}

    def exists(self) -> bool:
        return bool(self._writes())

    def create(self) -> None:
        """Create an empty table with the declared schema if it does not exist."""
        if not self.exists():
            self.clear()

    def adopt(self, parquet_path: str) -> Self:
        """Create the table from existing Parquet data without copying or modifying it."""
        if self.exists():
            raise FileExistsError(f"{self._folder.path} holds a table already")
        commit = _Commit(0, 0, uuid.uuid4().hex, _ADOPTED)
        self._folder.create_file(f"{commit.name}/location", parquet_path)
        self._folder.create_file(f"{_COMMITTED}/{commit.name}")
        return self

    def stored_schema(self) -> StructType:
        """Return the schema of the latest commit's files."""
        return (
            self.spark.read.parquet(self._location(self._writes()[-1]))
            .drop(_VERSION_COLUMN)
            .schema
        )

    def read(self, before: str | None = None, unfiltered: bool = False) -> DataFrame:
        """Return the current rows. Set ``unfiltered`` when the whole table will be consumed.

        A keyed table is then scanned once instead of twice, but only filters on the key can
        still be pushed down.
        """
        return self._combine(self._current(before), unfiltered)

    def written(self, label: str) -> DataFrame:
        """Return the rows committed with this label."""
        commits = [commit for commit in self._writes() if commit.label == label]
        return self._scan(commits).drop(_VERSION_COLUMN)

    def has(self, label: str | None) -> bool:
        """Return whether a commit with this label exists."""
        return label is not None and any(
            commit.label == label for commit in self._writes()
        )

    def last_write(self) -> int:
        """Return the latest commit number, or -1 if there are no commits."""
        return max((commit.number for commit in self._writes()), default=-1)

    def added_after(
        self, number: int, before: str | None = None, without: str | None = None
    ) -> DataFrame | None:
        """Return the rows of the commits after ``number``, or None if there are no such commits.

        The result includes any older rows compacted into those commits. The commit labelled
        ``without`` is excluded, unless it has been compacted.
        """
        later_commits = [
            commit
            for commit in self._current(before)
            if commit.number > number
            and (commit.number, commit.label) != (number + 1, _MERGED)
            if commit.label not in (without, _CLEARED)
        ]
        return (
            self._scan(later_commits).drop(_VERSION_COLUMN) if later_commits else None
        )

    def search(self, condition: Column) -> DataFrame:
        """Return the rows matching a selective ``condition`` without shuffling the rest.

        Only commits after the oldest match can supersede a match, and only their keys are read.
        """
        commits = self._current()
        matches_df = self._scan(commits).filter(condition)
        if not self._key:
            return matches_df
        min_version = matches_df.agg(F.min(F.zeroifnull(_VERSION_COLUMN))).first()[0]
        later_commits = [
            commit
            for commit in commits
            if min_version is not None and commit.number > min_version
        ]
        return self._unless_replaced(
            matches_df, semi_join(self._scan(later_commits), matches_df[self._key])
        )

    def lookup(self, keys_df: DataFrame, before: str | None = None) -> DataFrame:
        """Semi-join the table with ``keys_df``, whose columns must be part of the key."""
        commits = self._current(before)
        df = self._scan(commits)
        if commits and self._cluster_by in keys_df.columns:
            values = (
                keys_df.select(self._cluster_by)
                .distinct()
                .take(_MAX_PUSHDOWN_VALUES + 1)
            )
            if len(values) <= _MAX_PUSHDOWN_VALUES:
                df = df.filter(F.col(self._cluster_by).isin([row[0] for row in values]))
        if commits:
            df = semi_join(df, keys_df, skewed=not self._key)
        if self._key and len(commits) > 1:
            df = last_per_key(df, self._key, F.zeroifnull(_VERSION_COLUMN))
        return df.select(*self.schema.names)

    def append(self, df: DataFrame, label: str | None = None) -> None:
        """Append ``df``, or upsert it if the table is keyed. It must have no duplicate keys."""
        if not self.has(label):
            self._merge_small_writes()
            self._commit(df, label or "append")

    def replace(self, df: DataFrame, label: str | None = None) -> None:
        """Overwrite the table with ``df``, which may be derived from the table itself."""
        if not self.has(label):
            self._commit(df, label or "replace", supersedes_from=0)

    def clear(self) -> None:
        self._commit(self._scan([]), _CLEARED, supersedes_from=0)

    def compact(self) -> None:
        """Rewrite the table as one commit, dropping superseded rows and merging small files."""
        if len(commits := self._current()) > 1:
            self._merge(commits)

    def superseded(self) -> list[str]:
        """List subfolders that are no longer read. Those of earlier runs need manual cleanup."""
        active_names = {_COMMITTED, *(commit.name for commit in self._current())}
        return [
            self._folder.path_of(name)
            for name in self._folder.names()
            if name not in active_names
        ]

    def _writes(self) -> list[_Commit]:
        return [_Commit.parse(name) for name in self._folder.names(_COMMITTED)]

    def _current(self, before: str | None = None) -> list[_Commit]:
        """Return the active commits, oldest first."""
        active_commits: list[_Commit] = []
        for commit in self._writes():
            if commit.label == before:
                break
            while (
                active_commits and active_commits[-1].number >= commit.supersedes_from
            ):
                active_commits.pop()
            active_commits.append(commit)
        return active_commits

    def _location(self, commit: _Commit) -> str:
        if commit.label == _ADOPTED:
            return self._folder.read_text(f"{commit.name}/location")
        return self._folder.path_of(commit.name)

    def _scan(self, commits: Sequence[_Commit]) -> DataFrame:
        """Read all row versions in ``commits``. Adopted rows have a null ``_VERSION_COLUMN``."""
        if not commits:
            return empty_dataframe(self.spark, self._file_shape)
        # Spark can read many folders in one scan, unless they are themselves partitioned.
        separate = [
            commit
            for commit in commits
            if self._partition_by or commit.label == _ADOPTED
        ]
        combined = [commit for commit in commits if commit not in separate]
        reader = self.spark.read.schema(self._file_shape)
        dfs = [
            reader.parquet(*map(self._location, group)).select(*self._file_shape.names)
            for group in [*([commit] for commit in separate), combined]
            if group
        ]
        return reduce(DataFrame.union, dfs)

    def _combine(
        self, commits: Sequence[_Commit], unfiltered: bool = False
    ) -> DataFrame:
        df = self._scan(commits)
        if self._key and len(commits) > 1:
            return self._unless_replaced(
                df, None if unfiltered else self._scan(commits[1:])
            )
        return df.drop(_VERSION_COLUMN)

    def _unless_replaced(
        self, df: DataFrame, updates_df: DataFrame | None
    ) -> DataFrame:
        """Drop rows superseded by a newer version in ``updates_df``, or in ``df`` if it is None.

        The first case uses an anti join, so filters on the result are still pushed down to ``df``.
        The second uses a window, which holds at most one row per commit, even for a hot key.
        """
        version = F.zeroifnull(_VERSION_COLUMN)
        if updates_df is None:
            is_latest = version == F.max(version).over(Window.partitionBy(*self._key))
            return (
                df.withColumn("_newest", is_latest)
                .filter("_newest")
                .drop("_newest", _VERSION_COLUMN)
            )
        versions_df = updates_df.select(
            *[F.col(name).alias(f"_{name}") for name in [*self._key, _VERSION_COLUMN]]
        )
        key_conditions = [
            F.col(name).eqNullSafe(F.col(f"_{name}")) for name in self._key
        ]
        is_older = version < F.col(f"_{_VERSION_COLUMN}")
        return df.join(versions_df, [*key_conditions, is_older], "left_anti").drop(
            _VERSION_COLUMN
        )

    def _commit(
        self, df: DataFrame, label: str, supersedes_from: int | None = None
    ) -> None:
        latest = self._writes()[-1:]
        number = latest[0].number + 1 if latest else 0
        range_start = number if supersedes_from is None else supersedes_from
        commit = _Commit(number, range_start, uuid.uuid4().hex, label)
        df = conform_to_schema(df, self.schema)
        if self._key:
            df = df.withColumn(_VERSION_COLUMN, F.lit(number).cast(LONG))
        if self._cluster_by:
            df = df.sortWithinPartitions(self._cluster_by)
        writer = df.write.options(**self._options).partitionBy(self._partition_by)
        try:
            writer.parquet(self._folder.path_of(commit.name))
            if self._writes()[-1:] != latest:
                raise RuntimeError(
                    f"another job wrote to {self._folder.path} in the meantime"
                )
        except Exception:
            self._folder.remove(commit.name)
            raise
        self._folder.create_file(f"{_COMMITTED}/{commit.name}")
        self._own_writes[commit] = None
        if range_start < number:
            self._remove_own_superseded()

    def _merge_small_writes(self) -> None:
        """Compact the longest suffix of commits whose first is no larger than the rest combined.

        Commit size therefore doubles with each compaction, which bounds write amplification.
        """
        commits = [commit for commit in self._current() if commit.label != _ADOPTED]
        if len(commits) < self._upkeep.merge_from_writes:
            return
        self._sizes = {
            commit: self._sizes.get(commit) or self._folder.size_of(commit.name)
            for commit in commits
        }
        start, suffix_bytes = len(commits), 0
        for index in reversed(range(len(commits))):
            suffix_bytes += self._sizes[commits[index]]
            if suffix_bytes > self._upkeep.most_merged_bytes:
                break
            if 2 * self._sizes[commits[index]] <= suffix_bytes:
                start = index
        if len(commits[start:]) > 1:
            self._merge(commits[start:])

    def _merge(self, commits: Sequence[_Commit]) -> None:
        df = self._combine(commits)
        if self._cluster_by:
            # Salt with a row hash to spread a skewed value over several tasks.
            df = df.repartitionByRange(self._cluster_by, F.xxhash64(*df.columns))
        else:
            df = df.hint("rebalance", *self._partition_by)
        self._commit(df, _MERGED, supersedes_from=commits[0].supersedes_from)

    def _remove_own_superseded(self) -> None:
        now = time.monotonic()
        active_commits = set(self._current())
        for commit in [
            commit for commit in self._own_writes if commit not in active_commits
        ]:
            superseded_at = self._own_writes[commit] = self._own_writes[commit] or now
            if now - superseded_at > self._upkeep.grace_seconds:
                self._folder.remove(f"{_COMMITTED}/{commit.name}")
                self._folder.remove(commit.name)
                del self._own_writes[commit]


def save(df: DataFrame, name: str, folder: str | None = None) -> DataFrame:
    """Write ``df`` as table ``name`` in ``folder`` (default: a scratch path) and read it back."""
    spark = df.sparkSession
    table = Table(
        spark,
        f"{folder}/{name}" if folder else new_scratch_path(spark, name),
        df.schema,
    )
    table.replace(df)
    return table.read()
