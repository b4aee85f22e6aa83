"""A versioned Parquet store with atomic multi-table commits.

Every write goes to a new directory, called a segment. A commit is a small JSON manifest that lists the segments of
all tables, and readers see only the segments in the latest commit. A failed run therefore never affects any table,
and every earlier snapshot stays readable, because nothing is overwritten or deleted.

Reading a table is a plain Parquet scan. Upserts are merge-on-read: rows are appended like any other write, and reads
of a keyed table take each key's row from the latest segment that contains it.

::

    root/_commits/00000007.json
    root/ledger/store_segment=00000007-0002-<id>/system_id=3/part-....parquet
"""

from __future__ import annotations

import itertools
import json
import re
import uuid
from collections.abc import Callable, Collection, Mapping
from dataclasses import asdict, dataclass, field, replace
from datetime import datetime, timedelta, timezone
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from feedsift.concurrency import run_concurrently
from feedsift.layout import SYSTEM
from feedsift.operators.dedup import keep_last
from feedsift.schemas import empty_table, quoted, union_evolving
from feedsift.storage.filesystem import SharedPath, literal_path
from feedsift.storage.partitions import cluster_by, restore_empty_strings

_SEGMENT = "store_segment"

# A ``merged`` table with more segments than this is compacted into a single segment.
MAX_SEGMENTS = 32


class ConcurrentCommitError(RuntimeError):
    """Another writer committed first; the run must be retried from the latest version."""


@dataclass(frozen=True)
class Table:
    """The definition of a table in the store.

    Attributes:
        name: the table's directory name.
        empty_schema: the base schema, available even when the table is empty; writes may add columns.
        partition_by: the partition columns, which must not contain nulls.
        key: the upsert key. If empty, the table is append-only.
        merged: whether to auto-compact the table when it has many segments. Disabled for archives and other large logs.
        compression: the Parquet compression codec.
    """

    name: str
    empty_schema: str
    partition_by: tuple[str, ...] = (SYSTEM,)
    key: tuple[str, ...] = ()
    merged: bool = True
    compression: str = "snappy"


@dataclass(frozen=True)
class Segment:
    """The output of one write. ``partitions`` lists its active subdirectories; None means the whole directory."""

    path: str
    schema: str
    partitions: list[str] | None = None
    adopted: bool = False

    def folders(self, root: str) -> list[str]:
        if self.adopted:
            return [self.path]
        return [
            f"{root}/{self.path}/{partition}".rstrip("/")
            for partition in self.partitions or [""]
        ]


@dataclass(frozen=True)
class Commit:
    """A snapshot of all tables. ``progress`` holds the jobs' progress markers; ``restores`` counts restores."""

    version: int = 0
    committed_at: str = ""
    note: str = ""
    tables: dict[str, list[Segment]] = field(default_factory=dict)
    progress: dict[str, int] = field(default_factory=dict)
    restores: int = 0


class Store:
    """A set of tables under one root directory. Supports one writer at a time and any number of readers."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = str(SharedPath(spark, root))

    def versions(self) -> list[int]:
        names = SharedPath(self.spark, f"{self.root}/_commits").names()
        return [
            int(name.removesuffix(".json"))
            for name in names
            if re.fullmatch(r"\d+\.json", name)
        ]

    def commit_at(self, version: int | None = None) -> Commit:
        """Load the commit for ``version``, defaulting to the latest. Version 0 is the empty store."""
        version = max(self.versions(), default=0) if version is None else version
        if version == 0:
            return Commit()
        manifest = json.loads(self._commit_file(version).read_text())
        tables = {
            name: [Segment(**s) for s in segments]
            for name, segments in manifest.pop("tables").items()
        }
        return Commit(tables=tables, **manifest)

    def read(self, table: Table, version: int | None = None) -> DataFrame:
        """Read a committed table snapshot. Returns no rows if it was never written; raises if files are missing."""
        return Transaction(self, self.commit_at(version)).read(table)

    def begin(self) -> Transaction:
        return Transaction(self, self.commit_at())

    def restore(self, version: int, systems: Collection[int] | None = None) -> int:
        """Roll back to an earlier version, for all systems or only the given ones.

        No data is copied, and the rolled-back commits stay readable.
        """
        current = self.commit_at()
        target = self.commit_at(version)
        restored = replace(
            target,
            version=current.version,
            note=f"restore {version}",
            restores=current.restores + 1,
        )
        if systems is not None:
            is_selected = _make_system_filter(systems, True)
            is_unselected = _make_system_filter(systems, False)
            tables = {
                name: _filter_segments(current.tables.get(name, []), is_unselected)
                + _filter_segments(target.tables.get(name, []), is_selected)
                for name in current.tables | target.tables
            }
            progress = {
                marker: value
                for marker, value in current.progress.items()
                if is_unselected(marker)
            }
            progress |= {
                marker: value
                for marker, value in target.progress.items()
                if is_selected(marker)
            }
            note = f"restore {version} for systems {sorted(systems)}"
            restored = replace(restored, note=note, tables=tables, progress=progress)
        unchanged = (
            self._folders(restored) == self._folders(current)
            and restored.progress == current.progress
        )
        return current.version if unchanged else self.publish(restored)

    def expired_folders(
        self, retention_days: int, now: datetime | None = None
    ) -> list[str]:
        """List directories unused by any snapshot active in the last ``retention_days`` days, for a cleanup job."""
        cutoff = (now or datetime.now(timezone.utc)) - timedelta(days=retention_days)
        retained: set[str] = set()
        expired: set[str] = set()
        target_set = retained
        for version in reversed(self.versions()):
            commit = self.commit_at(version)
            for segments in commit.tables.values():
                target_set.update(
                    folder
                    for s in segments
                    if not s.adopted
                    for folder in s.folders(self.root)
                )
            if datetime.fromisoformat(commit.committed_at) < cutoff:
                target_set = expired
        return sorted(expired - retained)

    def publish(self, pending: Commit) -> int:
        """Commit ``pending`` with its version incremented, raising on a write conflict. Jobs should use ``begin``."""
        commit = replace(
            pending,
            version=pending.version + 1,
            committed_at=datetime.now(timezone.utc).isoformat(),
        )
        try:
            self._commit_file(commit.version).publish_text(json.dumps(asdict(commit)))
        except FileExistsError as error:
            raise ConcurrentCommitError(
                f"version {commit.version} of {self.root} is taken"
            ) from error
        return commit.version

    def _folders(self, commit: Commit) -> set[str]:
        return {
            folder
            for segments in commit.tables.values()
            for s in segments
            for folder in s.folders(self.root)
        }

    def _commit_file(self, version: int) -> SharedPath:
        return SharedPath(self.spark, f"{self.root}/_commits/{version:08d}.json")


class Transaction:
    """A set of writes that become visible atomically on ``commit``."""

    def __init__(self, store: Store, base: Commit):
        self.store = store
        self.base = base
        self._tables = dict(base.tables)
        self._progress = dict(base.progress)
        self._writes = itertools.count()

    def has(self, table: Table) -> bool:
        """Return whether the table contains any data."""
        return bool(self._tables.get(table.name))

    def read(
        self, table: Table, prefilter: Callable[[DataFrame], DataFrame] = lambda df: df
    ) -> DataFrame:
        """Read the table, including this transaction's writes so far. Later writes don't affect the result.

        ``prefilter`` restricts the stored rows to the relevant keys before they are deduplicated.
        """
        scans: dict[tuple[str, str | None], list[str]] = {}
        for segment in (segments := self._tables.get(table.name, [])):
            scan_key = (segment.schema, segment.path if segment.adopted else None)
            scans.setdefault(scan_key, []).extend(segment.folders(self.store.root))
        dfs = [
            self._scan(table, schema, folders, bool(adopted))
            for (schema, adopted), folders in scans.items()
        ]
        df = prefilter(
            union_evolving(*dfs, empty_table(self.store.spark, table.empty_schema))
        )
        return (
            keep_last(df, table.key, [_SEGMENT])
            if table.key and len(segments) > 1
            else df
        ).drop(_SEGMENT)

    def write(self, table: Table, df: DataFrame, clustered: bool = False) -> list[int]:
        """Append the rows, or upsert them if the table has a key. Returns the IDs of the systems written to.

        Set ``clustered`` to skip a shuffle when the rows are already clustered by the partition columns.
        """
        new_segments = self._new_segment(table, df, clustered)
        self._tables[table.name] = self._tables.get(table.name, []) + new_segments
        if table.merged and len(self._tables[table.name]) > MAX_SEGMENTS:
            self.compact(table)
        partition_names = " ".join(
            partition
            for segment in new_segments
            for partition in segment.partitions or ()
        )
        return list(map(int, re.findall(r"=(-?\d+)", partition_names)))

    def write_all(
        self, writes: Mapping[Table, DataFrame], clustered: Collection[Table] = ()
    ) -> None:
        """Write to several tables concurrently."""
        actions = (
            partial(self.write, table, df, table in clustered)
            for table, df in writes.items()
        )
        run_concurrently(self.store.spark, *actions)

    def replace(
        self, table: Table, df: DataFrame, systems: Collection[int] | None = None
    ) -> None:
        """Overwrite the whole table, or only the partitions of the given systems."""
        retained = (
            []
            if systems is None
            else _filter_segments(
                self._tables.get(table.name, []), _make_system_filter(systems, False)
            )
        )
        self._tables[table.name] = retained + self._new_segment(table, df)

    def compact(self, table: Table) -> None:
        """Rewrite the table as a single segment, dropping superseded rows."""
        self.replace(table, self.read(table))

    def adopt(self, table: Table, path: str) -> None:
        """Register existing Parquet data as an external segment of an append-only table, without copying it."""
        if table.key or table.merged:
            raise ValueError(
                f"{table.name} is rewritten from time to time, so its rows must be written"
            )
        location = str(SharedPath(self.store.spark, path))
        schema = _schema_ddl(
            self.store.spark.read.parquet(literal_path(location), mergeSchema=True)
        )
        self._tables[table.name] = [
            *self._tables.get(table.name, []),
            Segment(location, schema, adopted=True),
        ]

    def marks(self, name: str) -> dict[int, int]:
        """Return the values of the named progress marker, keyed by system ID."""
        matches = (
            (re.fullmatch(rf"{SYSTEM}=(-?\d+)/{re.escape(name)}", marker), marker)
            for marker in list(self._progress)
        )
        return {
            int(match[1]): self._progress[marker] for match, marker in matches if match
        }

    def mark(self, name: str, values: Mapping[int, int]) -> None:
        """Set a progress marker for the given systems. It is committed and restored together with their rows."""
        self._progress.update(
            {f"{SYSTEM}={system}/{name}": value for system, value in values.items()}
        )

    def commit(self, note: str, progress: Mapping[str, int] | None = None) -> int:
        """Commit the writes and return the store's version, which stays the same if nothing changed."""
        tables = {name: segments for name, segments in self._tables.items() if segments}
        markers = {**self._progress, **(progress or {})}
        if markers == self.base.progress and tables == {
            name: s for name, s in self.base.tables.items() if s
        }:
            return self.base.version
        return self.store.publish(
            replace(self.base, note=note, tables=tables, progress=markers)
        )

    def _scan(
        self, table: Table, schema: str, folders: list[str], adopted: bool
    ) -> DataFrame:
        reader = self.store.spark.read.schema(schema)
        if not adopted:
            reader = reader.option("basePath", f"{self.store.root}/{table.name}")
        # Select columns explicitly because Spark moves partition columns to the end and adds the segment column.
        columns = [
            *re.findall(r"`(?:[^`]|``)+`", schema),
            *[_SEGMENT] * bool(table.key),
        ]
        df = reader.parquet(*map(literal_path, folders)).select(*columns)
        return df if adopted else restore_empty_strings(df, table.partition_by)

    def _new_segment(
        self, table: Table, df: DataFrame, clustered: bool = False
    ) -> list[Segment]:
        """Write ``df`` as a new segment. Segment names sort in write order."""
        spark, schema = self.store.spark, _schema_ddl(df)
        name = f"{self.base.version + 1:08d}-{next(self._writes):04d}-{uuid.uuid4().hex[:12]}"
        path = f"{table.name}/{_SEGMENT}={name}"
        segment_dir = f"{self.store.root}/{path}"
        # There are few systems, so writing one file per task and system is cheaper than a shuffle.
        if not clustered and set(table.partition_by) - {SYSTEM}:
            df = cluster_by(df, table.partition_by)
        df.write.parquet(
            segment_dir,
            partitionBy=list(table.partition_by),
            compression=table.compression,
        )
        if table.partition_by[:1] != (SYSTEM,):
            return (
                []
                if spark.read.schema(schema)
                .parquet(literal_path(segment_dir))
                .isEmpty()
                else [Segment(path, schema)]
            )
        partitions = [
            name
            for name in SharedPath(spark, segment_dir).names()
            if name.startswith(f"{SYSTEM}=")
        ]
        return [Segment(path, schema, partitions)] if partitions else []


def _make_system_filter(
    systems: Collection[int], include: bool
) -> Callable[[str], bool]:
    """Build a predicate matching the partitions and progress markers of ``systems``, negated unless ``include``."""
    partitions = {f"{SYSTEM}={system}" for system in systems}
    return lambda name: (name.split("/")[0] in partitions) == include


def _filter_segments(
    segments: list[Segment], predicate: Callable[[str], bool]
) -> list[Segment]:
    """Prune segments to the partitions matching ``predicate``. An unpartitioned segment is tested as ''."""
    filtered = (
        (segment, list(filter(predicate, segment.partitions or [""])))
        for segment in segments
    )
    return [
        replace(segment, partitions=segment.partitions and partitions)
        for segment, partitions in filtered
        if partitions
    ]


def _schema_ddl(df: DataFrame) -> str:
    return ", ".join(
        f"{quoted(column.name)} {column.dataType.simpleString()}"
        for column in df.schema
    )
