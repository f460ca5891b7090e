"""Parquet tables with atomic, idempotent writes that need no lakehouse format on the classpath.

Overwriting Parquet partitions is not atomic: a job that fails mid-merge loses rows, and a rerun
duplicates them. Instead, each change is written to a new directory and then committed with a small
JSON version file listing the table's active directories and committed transactions.

A job deletes only files that it wrote itself, once they are obsolete. `StoredTable.superseded` lists
obsolete files left by earlier runs so that they can be cleaned up separately.
"""

import json
import time
from collections import Counter, defaultdict, deque
from collections.abc import Callable, Collection, Mapping, Sequence
from contextlib import suppress
from dataclasses import asdict, dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from logweir.functions.times import Duration, to_seconds, utc_date
from logweir.sources import storage

_VERSIONS_KEPT = 100
# Compaction starts once a date partition has this many directories in the same tier.
_FAN_IN = 16
_MERGED_PREFIX = "merged-"


class ConcurrentModificationError(RuntimeError):
    """Raised when a commit conflicts with a concurrent write. Nothing is committed."""


@dataclass(frozen=True)
class WriteTransaction:
    """Identifies a write by its `writer` and sequence `number`. A table commits each transaction only once."""

    writer: str
    number: int = 0


@dataclass(frozen=True)
class TableSnapshot:
    """A table version: its data directories and high-water marks, such as each writer's last transaction."""

    number: int = 0
    folders: list[str] = field(default_factory=list)
    marks: dict[str, int] = field(default_factory=dict)

    def holds(self, load: WriteTransaction | None) -> bool:
        """Return whether the transaction `load` has already been committed."""
        return load is not None and self.marks.get(load.writer, -1) >= load.number

    def days(self) -> Counter[str]:
        """Return the number of data directories per partition, keyed by ISO date."""
        return Counter(map(_parse_partition_date, self.folders))

    def folders_of(self, days: Collection[str] | None) -> list[str]:
        """Return the data directories for the given ISO dates, or all of them if `days` is None."""
        return [
            folder
            for folder in self.folders
            if days is None or _parse_partition_date(folder) in days
        ]


def _parse_partition_date(folder: str) -> str:
    return folder.rpartition("day=")[2]


class StoredTable:
    """A versioned table at `path`, optionally partitioned by the UTC date of the `divided_by` column.

    Rows without a date go to the partition named by `undated`. Rewrites rebalance each date into a few files;
    if the dates are skewed, set `spread_by` to a column on which to range-partition them evenly.
    On file systems with atomic rename, such as HDFS, one job can append while another rewrites the table.
    If `grace` is set, every commit also calls `free_space`. The grace period must exceed the longest read.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        divided_by: str | None = None,
        undated: str = "undated",
        spread_by: str | None = None,
        grace: Duration | None = None,
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.divided_by = divided_by
        self.undated = undated
        self.spread_by = spread_by
        self.grace = grace
        self._known = TableSnapshot()
        self._files = storage.OwnedPaths(spark)
        self._own_versions: deque[int] = deque()
        # Maps each directory this instance wrote to the time it was first seen unreferenced.
        self._own_folders: dict[str, float | None] = {}

    def version(self) -> TableSnapshot:
        """Return the latest snapshot, which is empty if the table has never been written."""
        name = storage.get_last_matching_name(
            self.spark, f"{self.path}/_versions/*.json"
        )
        if name and int(name.removesuffix(".json")) != self._known.number:
            self._known = TableSnapshot(
                **json.loads(
                    storage.read_text(self.spark, f"{self.path}/_versions/{name}")
                )
            )
        return self._known

    def read(self, days: Collection[str] | None = None) -> DataFrame:
        """Read the latest snapshot, optionally only the given ISO dates. Later commits do not affect the result."""
        return self._scan(self.version().folders_of(days))

    def days_in(self, df: DataFrame) -> set[str]:
        """Return the ISO dates of the partitions that `df` would be written to."""
        return {row[0] for row in df.select(self._day()).distinct().collect()}

    def append(
        self,
        df: DataFrame,
        load: WriteTransaction | None = None,
        marks: Mapping[str, int] | None = None,
        base: TableSnapshot | None = None,
        gather: bool = False,
    ) -> None:
        """Append `df` with its current partitioning or, if `gather` is set, rebalanced into a few files per date.

        Raises `ConcurrentModificationError` if any of the `marks` has changed since the `base` snapshot.
        """
        base = base or self.version()
        if not base.holds(load):
            self._commit(
                base,
                self._write(self._gathered(df) if gather else self._dated(df)),
                [],
                load,
                marks,
            )

    def rewrite(
        self,
        transform: Callable[[DataFrame], DataFrame],
        days: Collection[str] | None = None,
        load: WriteTransaction | None = None,
        marks: Mapping[str, int] | None = None,
    ) -> None:
        """Overwrite the given ISO dates, or the whole table, with the result of applying `transform` to their rows."""
        snapshot = self.version()
        if not snapshot.holds(load):
            replaced = snapshot.folders_of(days)
            self._commit(
                snapshot,
                self._write(self._gathered(transform(self._scan(replaced)))),
                replaced,
                load,
                marks,
            )

    def compact(
        self, transform: Callable[[DataFrame], DataFrame] = lambda df: df
    ) -> None:
        """Compact the small directories left by appends, applying `transform` to their rows.

        Compaction is tiered: only directories compacted the same number of times are merged. Each row is thus
        rewritten a logarithmic number of times, and a few late rows never trigger a full partition rewrite.
        """
        snapshot = self.version()
        compaction_groups = defaultdict(list)
        for folder in snapshot.folders:
            compaction_groups[
                _parse_partition_date(folder), folder.count(_MERGED_PREFIX)
            ].append(folder)
        for (_, tier), folders in compaction_groups.items():
            if len(folders) >= _FAN_IN:
                with suppress(ConcurrentModificationError):
                    self._commit(
                        snapshot,
                        self._write(
                            self._gathered(transform(self._scan(folders))), tier + 1
                        ),
                        folders,
                    )

    def merge(
        self,
        updates: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
        load: WriteTransaction | None = None,
    ) -> None:
        """Overwrite the affected partitions with `merge_fn(existing, updates)`. `updates` is evaluated twice."""
        if not self.version().holds(load):
            self.rewrite(
                lambda existing: merge_fn(existing, updates),
                self.days_in(updates),
                load,
            )

    def upsert(
        self,
        updates: DataFrame,
        keys: Sequence[str],
        load: WriteTransaction | None = None,
    ) -> None:
        """Insert rows, replacing existing rows with the same keys. The keys must determine a row's partition date."""
        self.merge(
            updates,
            lambda existing, incoming: upsert_by_key(existing, incoming, keys),
            load,
        )

    def free_space(self, grace: Duration) -> None:
        """Delete directories written by this instance that have been unreferenced for the `grace` period."""
        now = time.monotonic()
        for folder in self._own_folders.keys() - self.version().folders:
            unreferenced_since = self._own_folders[folder] = (
                self._own_folders[folder] or now
            )
            if now - unreferenced_since >= to_seconds(grace):
                self._files.remove(f"{self.path}/{folder}")
                del self._own_folders[folder]
                self._remove_if_empty(folder.partition("/")[0])

    def superseded(self, age: Duration = "1 day") -> list[str]:
        """List obsolete directories and version files at least `age` old. The minimum age protects in-flight writes."""
        snapshot = self.version()
        cutoff = time.time() - to_seconds(age)
        write_dirs = storage.list_matching_names(self.spark, f"{self.path}/write-*")
        obsolete = {
            folder for write_dir in write_dirs for folder in self._folders(write_dir)
        }.difference(snapshot.folders)
        version_files = storage.list_matching_names(
            self.spark, f"{self.path}/_versions/*.json"
        )
        obsolete |= {
            f"_versions/{name}"
            for name in version_files
            if int(name.removesuffix(".json")) < snapshot.number
        }
        paths = (f"{self.path}/{name}" for name in sorted(obsolete))
        return [
            path
            for path in paths
            if storage.get_modification_time(self.spark, path) <= cutoff
        ]

    def _version_file(self, version: int) -> str:
        return f"{self.path}/_versions/{version:012d}.json"

    def _day(self) -> Column:
        if self.divided_by is None:
            return F.lit(self.undated)
        return F.coalesce(utc_date(self.divided_by).cast("string"), F.lit(self.undated))

    def _dated(self, df: DataFrame) -> DataFrame:
        columns = [
            F.col(column.name).cast(column.dataType)
            for column in StructType.fromDDL(self.schema)
        ]
        return df.select(*columns, self._day().alias("day"))

    def _gathered(self, df: DataFrame) -> DataFrame:
        df = self._dated(df)
        return (
            df.repartitionByRange("day", self.spread_by)
            if self.spread_by
            else df.hint("rebalance", "day")
        )

    def _scan(self, folders: Sequence[str]) -> DataFrame:
        if not folders:
            columns = [
                F.lit(None).cast(c.dataType).alias(c.name)
                for c in StructType.fromDDL(self.schema)
            ]
            return self.spark.range(1).select(columns).limit(0)
        return self.spark.read.schema(self.schema).parquet(
            *(f"{self.path}/{folder}" for folder in folders)
        )

    def _folders(self, write_dir: str) -> list[str]:
        return [
            f"{write_dir}/{name}"
            for name in storage.list_matching_names(
                self.spark, f"{self.path}/{write_dir}/day=*"
            )
        ]

    def _write(self, df: DataFrame, tier: int = 0) -> list[str]:
        path = self._files.new_folder(
            self.path, f"write-{_MERGED_PREFIX * tier}".rstrip("-")
        )
        df.write.mode("append").partitionBy("day").parquet(path)
        write_dir = path.rpartition("/")[2]
        self._remove_if_empty(write_dir)
        return self._folders(write_dir)

    def _remove_if_empty(self, write_dir: str) -> None:
        if not self._folders(write_dir):
            self._files.remove(f"{self.path}/{write_dir}")

    def _commit(
        self,
        base: TableSnapshot,
        added: list[str],
        replaced: list[str],
        load: WriteTransaction | None = None,
        marks: Mapping[str, int] | None = None,
    ) -> None:
        marks, txn_marks = marks or {}, {load.writer: load.number} if load else {}
        self._own_folders.update(dict.fromkeys(added))
        while not (latest := self.version()).holds(load):
            marks_changed = any(
                latest.marks.get(name) != base.marks.get(name) for name in marks
            )
            if marks_changed or not set(replaced) <= set(latest.folders):
                raise ConcurrentModificationError(
                    f"another job changed {self.path} in the meantime; nothing was changed"
                )
            folders = sorted(set(latest.folders).difference(replaced).union(added))
            snapshot = TableSnapshot(
                latest.number + 1, folders, {**latest.marks, **marks, **txn_marks}
            )
            # If a concurrent writer commits this version number first, retry on top of its snapshot.
            with suppress(FileExistsError):
                self._files.create_text(
                    self._version_file(snapshot.number), json.dumps(asdict(snapshot))
                )
                self._known = snapshot
                self._own_versions.append(snapshot.number)
                break
        if len(self._own_versions) > _VERSIONS_KEPT:
            self._files.remove(self._version_file(self._own_versions.popleft()))
        if self.grace is not None:
            self.free_space(self.grace)


def upsert_by_key(
    existing: DataFrame, updates: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return all rows of `updates` plus the `existing` rows with no matching key in `updates`."""
    return existing.join(updates, list(keys), "left_anti").unionByName(
        updates.select(existing.columns)
    )
