"""Versioned Parquet tables with atomic commits.

Each commit is a regular Spark write to a new subdirectory and becomes visible once its ``_SUCCESS``
marker exists, so an interrupted job leaves the table unchanged. Commits are idempotent: repeating
a commit number, as a restarted stream does, is a no-op. Files are never modified in place or
deleted. Concurrent writers are not supported.
"""

import datetime
import math
import re
import uuid
from collections.abc import Collection, Iterator, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from replenish.sources.folders import Folder, get_writer_with_success_marker

COMPACTION_INTERVAL = 32

_COMMIT_NAME_PATTERN = re.compile(r"(\d{10})-(rows|snapshot|changes)-[0-9a-f]+")
_MONTH_PARTITION_COL = "filed_under"


class Commit(NamedTuple):
    number: int
    kind: str
    path: str


class DateFilter(NamedTuple):
    """A read filter with an optional inclusive start date (``since``) and date list (``only``)."""

    since: datetime.date | None = None
    only: Collection[datetime.date] | None = None

    def touch(self, month: str) -> bool:
        is_listed = self.only is None or any(
            day.isoformat()[:7] == month for day in self.only
        )
        return is_listed and (self.since is None or month >= self.since.isoformat()[:7])

    def include(self, date_col: str) -> Column:
        day = F.col(date_col).cast("date")
        is_listed = F.lit(True) if self.only is None else day.isin(list(self.only))
        return is_listed if self.since is None else is_listed & (day >= self.since)


class _Table:
    """Base class for tables stored as the latest snapshot, if any, plus subsequent commits.

    After ``compact_every`` commits, the next one writes a snapshot to bound read amplification.
    If ``dated_by`` names a non-null date or timestamp column, the table is partitioned by month
    and date-filtered reads use partition pruning.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        compact_every: float = math.inf,
        dated_by: str | None = None,
    ):
        self.spark = spark
        self.folder = Folder(spark, path)
        self.compact_every = compact_every
        self.dated_by = dated_by
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema

    def commits(self) -> Iterator[Commit]:
        """Yield completed commits, newest first."""
        for name in reversed(self.folder.names()):
            match = _COMMIT_NAME_PATTERN.fullmatch(name)
            if match and self.folder.is_finished(name):
                yield Commit(int(match[1]), match[2], f"{self.folder.path}/{name}")

    def version(self) -> int:
        """Return the latest commit number, or -1 if there are no commits."""
        return next((commit.number for commit in self.commits()), -1)

    def exists(self) -> bool:
        return self.version() >= 0

    def superseded(self) -> list[str]:
        """Return the paths of superseded commits, which a retention job can expire."""
        live_commits = self._live_commits()
        return [
            commit.path
            for commit in self.commits()
            if commit.number < live_commits[-1].number
        ]

    def _live_commits(self) -> list[Commit]:
        live_commits = []
        for commit in self.commits():
            live_commits.append(commit)
            if commit.kind == "snapshot":
                break
        return live_commits

    def _next(self, number: int | None) -> int | None:
        """Return the number for a new commit, or None if ``number`` has already been reached."""
        version = self.version()
        if number is None:
            return version + 1
        return number if number > version else None

    def _snapshot_is_due(self) -> bool:
        return (
            self.compact_every < math.inf
            and len(self._live_commits()) >= self.compact_every
        )

    def _write(self, df: DataFrame, kind: str, number: int) -> None:
        path = f"{self.folder.path}/{number:010d}-{kind}-{uuid.uuid4().hex[:12]}"
        if self.dated_by is None:
            get_writer_with_success_marker(df).parquet(path)
            return
        with_month = df.withColumn(
            _MONTH_PARTITION_COL, F.col(self.dated_by).cast("string").substr(1, 7)
        )
        sorted_df = with_month.hint(
            "rebalance", _MONTH_PARTITION_COL
        ).sortWithinPartitions(_MONTH_PARTITION_COL, self.dated_by)
        get_writer_with_success_marker(sorted_df).parquet(
            path, partitionBy=_MONTH_PARTITION_COL
        )

    def _scan(
        self,
        commits: Sequence[Commit],
        schema: StructType,
        date_filter: DateFilter | None,
    ) -> DataFrame:
        if date_filter is not None and self.dated_by is None:
            raise ValueError(f"{self.folder.path} is not a dated table")
        paths = [
            path for commit in commits for path in self._paths(commit, date_filter)
        ]
        if not paths:
            null_cols = [
                F.lit(None).cast(field.dataType).alias(field.name) for field in schema
            ]
            return self.spark.range(0).select(null_cols).limit(0)
        df = self.spark.read.schema(schema).parquet(*paths, recursiveFileLookup=True)
        return (
            df if date_filter is None else df.filter(date_filter.include(self.dated_by))
        )

    def _paths(self, commit: Commit, date_filter: DateFilter | None) -> list[str]:
        names = [] if date_filter is None else Folder(self.spark, commit.path).names()
        months = [
            name.removeprefix(f"{_MONTH_PARTITION_COL}=")
            for name in names
            if name.startswith(_MONTH_PARTITION_COL)
        ]
        if not months:
            return [commit.path]
        return [
            f"{commit.path}/{_MONTH_PARTITION_COL}={month}"
            for month in months
            if date_filter.touch(month)
        ]


class AppendTable(_Table):
    """An append-only table."""

    def append(self, df: DataFrame, number: int | None = None) -> None:
        """Append ``df`` as commit ``number``, which defaults to the next version."""
        number = self._next(number)
        if number is None:
            return
        df = df.select(self.schema.names)
        if self._snapshot_is_due():
            self._write(self.read().unionByName(df), "snapshot", number)
        else:
            self._write(df, "rows", number)

    def read(self, date_filter: DateFilter | None = None) -> DataFrame:
        """Read the current version, optionally filtered by date. Later commits are not visible."""
        return self._scan(self._live_commits(), self.schema, date_filter)


class KeyedTable(_Table):
    """A merge-on-read table with a unique, non-null key. Upserts write only the changed rows."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        key: Sequence[str],
        compact_every: float = COMPACTION_INTERVAL,
        dated_by: str | None = None,
    ):
        if dated_by not in (None, *key):
            raise ValueError(
                "a row must stay in its month, so dated_by must be part of the key"
            )
        super().__init__(spark, path, schema, compact_every, dated_by)
        self.key = list(key)

    def replace(self, df: DataFrame) -> None:
        """Replace the table contents with ``df``."""
        self._write(df.select(self.schema.names), "snapshot", self.version() + 1)

    def merge(self, df: DataFrame, number: int | None = None) -> None:
        """Upsert ``df`` (one row per key) as commit ``number``, defaulting to the next version."""
        self.apply(df.withColumn("change_type", F.lit("upsert")), number)

    def apply(self, changes: DataFrame, number: int | None = None) -> None:
        """Upsert like ``merge``, but delete keys whose ``change_type`` is 'delete'."""
        number = self._next(number)
        if number is None:
            return
        changes = changes.select(
            *self.schema.names,
            (F.col("change_type") == "delete").alias("_deleted"),
            F.lit(number).cast("long").alias("_commit"),
        )
        if not self.exists():
            self._write(self._surviving(changes), "snapshot", number)
        elif self._snapshot_is_due():
            existing = self.read().withColumns(
                {"_deleted": F.lit(False), "_commit": F.lit(-1)}
            )
            latest = self._newest(existing.unionByName(changes))
            self._write(self._surviving(latest), "snapshot", number)
        else:
            self._write(changes, "changes", number)

    def read(
        self, date_filter: DateFilter | None = None, keys: DataFrame | None = None
    ) -> DataFrame:
        """Read the current version, optionally filtered by date. Later commits are not visible.

        ``keys`` contains a subset of the key columns and restricts the result to matching rows.
        Both filters are applied to each scan before the snapshot and changes are merged.
        """

        def scan_commits(commits: Sequence[Commit], schema: StructType) -> DataFrame:
            df = self._scan(commits, schema, date_filter)
            filtered = df if keys is None else df.join(keys, keys.columns, "left_semi")
            return filtered.select(schema.names)

        live_commits = self._live_commits()
        snapshot = scan_commits(live_commits[-1:], self.schema)
        if len(live_commits) <= 1:
            return snapshot
        change_schema = (
            StructType(list(self.schema))
            .add("_deleted", "boolean")
            .add("_commit", "long")
        )
        changes = scan_commits(live_commits[:-1], change_schema)
        unchanged = snapshot.join(changes, self.key, "left_anti").select(
            self.schema.names
        )
        latest = changes if len(live_commits) == 2 else self._newest(changes)
        return unchanged.unionByName(self._surviving(latest))

    def _newest(self, changes: DataFrame) -> DataFrame:
        # Each key has at most one row per live commit, so the window partitions stay small.
        row_num = F.row_number().over(
            Window.partitionBy(self.key).orderBy(F.desc("_commit"))
        )
        return changes.withColumn("_age", row_num).filter("_age = 1")

    def _surviving(self, changes: DataFrame) -> DataFrame:
        return changes.filter("NOT _deleted").select(self.schema.names)


def row_changes(before: DataFrame, after: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return changed rows with their new values and ``change_type`` (insert, update or delete)."""
    row = F.struct(*after.columns)
    old, new = F.col("_before"), F.col("_after")
    joined = after.select(*key, row.alias("_after")).join(
        before.select(*key, row.alias("_before")), list(key), "full"
    )
    change_type = (
        F.when(old.isNull(), "insert").when(new.isNull(), "delete").otherwise("update")
    )
    value_cols = [new[name].alias(name) for name in after.columns if name not in key]
    return joined.filter(~old.eqNullSafe(new)).select(
        *key, change_type.alias("change_type"), *value_cols
    )
