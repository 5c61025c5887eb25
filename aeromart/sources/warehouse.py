"""Append-only Parquet tables made up of numbered, atomically committed loads.

Every write goes to its own folder, and only folders with a `_SUCCESS` marker are read. Nothing is renamed, overwritten
or deleted, so commits are also atomic on object stores and never affect concurrent readers. The marker name records
the `source` of the rows: rerunning a committed load is a no-op, and reusing its number for other input is an error.
Each table supports only one writer at a time.
"""

import logging
from collections.abc import Sequence
from concurrent.futures import Future
from dataclasses import dataclass, field
from datetime import datetime
from threading import Lock
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aeromart.functions.times import utc_now
from aeromart.operators.dedupe import keep_last, filter_by_key_hash
from aeromart.operators.key_filter import KeyFilter
from aeromart.operators.layout import Load, conform_to_schema, create_empty_df
from aeromart.schemas import Table
from aeromart.sources.folders import find, make_folder, write_file
from aeromart.sources.scratch import NO_SUCCESS_MARKER_OPTIONS, new_scratch_path

log = logging.getLogger(__name__)

# Identifies a load's input. A new load only needs it at commit time, so it can be computed while the rows are written.
Source = str | Future[str]

# `merge_recent` compacts this many folders of one generation into a single folder of the next.
FOLDERS_PER_MERGE = 8

_CHANGES = "changes"
_AMENDMENT = "amendment"
_SNAPSHOT = "snapshot"
_MERGED = "merged"
_MAX_CLUSTERS_IN_FILTER = 1024
_PATH_TIMESTAMP_FORMAT = "%Y%m%dT%H%M%S.%f"
_cache_lock = Lock()


class _VersionFolder(NamedTuple):
    """One committed version of a table. It supersedes all earlier versions from `first` onward."""

    version: int
    first: int
    load: int
    kind: str
    source: str
    path: str


@dataclass(frozen=True)
class Warehouse:
    """Reads and writes the versioned tables under one root folder."""

    spark: SparkSession
    root: str
    _finished: dict[str, _VersionFolder] = field(
        default_factory=dict, init=False, repr=False, compare=False
    )

    @classmethod
    def at(cls, spark: SparkSession, root: str | None = None) -> "Warehouse":
        """Open the warehouse at `root`, or an empty one in scratch space for a trial run."""
        return cls(
            spark, root.rstrip("/") if root else new_scratch_path(spark, "warehouse")
        )

    def remember(self, name: str, value: str) -> str:
        """Persist `value` under `name` unless this or an earlier run already set it, and return the stored value."""
        with _cache_lock:
            if self._recall(name) is None:
                make_folder(self.spark, f"{self.root}/_remembered/{name}/{value}")
            return self._recall(name)

    def begin(self, load_nbr: int = 1) -> Load:
        """Return the load with its original start time, so a restart gives the remaining tables the same timestamp."""
        started_at = self.remember(
            f"load_{load_nbr}_started", utc_now().strftime(_PATH_TIMESTAMP_FORMAT)
        )
        return Load(load_nbr, datetime.strptime(started_at, _PATH_TIMESTAMP_FORMAT))

    def sources(self, table: Table) -> dict[int, str]:
        """Map each of the table's committed load numbers to its source, in ascending order."""
        return {
            folder.load: folder.source
            for folder in self._folders(table)
            if folder.kind == _CHANGES
        }

    def loads(self, table: Table) -> list[int]:
        """Return the table's committed load numbers in ascending order."""
        return list(self.sources(table))

    def next_load(self, *tables: Table) -> int:
        """Return the highest load number across the tables plus one."""
        return (
            max(
                (load_nbr for table in tables for load_nbr in self.loads(table)),
                default=0,
            )
            + 1
        )

    def load_for(self, table: Table, source: Source, min_load_nbr: int = 1) -> int:
        """Return the load number already used for `source`, or else the table's next one (at least `min_load_nbr`)."""
        existing_loads = [
            nbr
            for nbr, load_source in self.sources(table).items()
            if load_source == _resolve_source(source)
        ]
        return (
            existing_loads[-1]
            if existing_loads
            else max(self.next_load(table), min_load_nbr)
        )

    def latest_source(self, table: Table, before: int | None = None) -> str | None:
        """Return the source of the latest load or amendment, or None if there is none."""
        return next(
            (
                f.source
                for f in self._folders(table, before)[::-1]
                if f.kind in (_CHANGES, _AMENDMENT)
            ),
            None,
        )

    def append(
        self,
        table: Table,
        rows: DataFrame,
        load_nbr: int = 1,
        withdrawn: Column | None = None,
        source: Source = "",
    ) -> DataFrame:
        """Write a load idempotently, matching columns by name, and return its stored rows.

        In a keyed table, the rows are upserted, or act as deletes where `withdrawn` is true.
        """
        committed = self.sources(table)
        if load_nbr in committed and committed[load_nbr] != _resolve_source(source):
            raise ValueError(
                f"Load {load_nbr} of {table.name} is already stored from other input"
            )
        if load_nbr in committed:
            log.info("Load %s of %s is already stored", load_nbr, table.name)
        elif committed and load_nbr < max(committed):
            raise ValueError(
                f"Load {load_nbr} cannot be added to {table.name}, which already has load {max(committed)}"
            )
        else:
            self._write(
                table,
                rows,
                load_nbr,
                _CHANGES,
                source,
                withdrawn,
                first=0 if table.rewritten else None,
            )
        return self.read_load(table, load_nbr)

    def amend(
        self,
        table: Table,
        rows: DataFrame,
        source: str,
        withdrawn: Column | None = None,
    ) -> None:
        """Apply a correction once per source, without consuming a load number.

        In a keyed table, the rows are upserts and deletes, as in `append`. Otherwise they replace the whole table.
        """
        folders = self._folders(table)
        if not any(
            (folder.kind, folder.source) == (_AMENDMENT, source) for folder in folders
        ):
            self._write(
                table,
                rows,
                folders[-1].load,
                _AMENDMENT,
                source,
                withdrawn,
                first=None if table.key else 0,
            )

    def publish(self, name: str, rows: DataFrame) -> DataFrame:
        """Replace the contents of a table, such as a dashboard summary, and return the stored rows."""
        table = Table(name, dict(rows.dtypes), rewritten=True)
        return self.append(table, rows, self.next_load(table))

    def compact(self, table: Table) -> None:
        """Write a snapshot of the table to one folder, so readers can skip all loads so far."""
        live_folders = self._live(table)
        if len(live_folders) > 1:
            self._write(
                table,
                self.read(table, lineage=True),
                live_folders[-1].load,
                _SNAPSHOT,
                first=0,
            )

    def merge_recent(self, table: Table) -> None:
        """Run tiered compaction, keeping both live folders and rewrites per row logarithmic in the number of loads."""
        while (
            len(recent := self._live(table)[-FOLDERS_PER_MERGE:]) == FOLDERS_PER_MERGE
        ):
            generations = {
                int(f.source) if f.kind == _MERGED else 0 if f.kind == _CHANGES else -1
                for f in recent
            }
            if len(generations) > 1:
                return
            merged_df = _keep_latest_versions(table, self._scan(table, recent))
            generation = str(generations.pop() + 1)
            self._write(
                table,
                merged_df,
                recent[-1].load,
                _MERGED,
                generation,
                F.col("_withdrawn"),
                recent[0].first,
            )

    def read(
        self,
        table: Table,
        before: int | None = None,
        matching: DataFrame | None = None,
        on: Sequence[str] = (),
        lineage: bool = False,
        exact: bool = True,
        key_filter: KeyFilter | None = None,
    ) -> DataFrame:
        """Read a table's current rows, or its state `before` a load. A table with no loads is empty.

        With `matching`, `filter_by_key_hash` keeps only rows that match it on the `on` columns (default: the key).
        The scan prunes all other clusters, and no other rows are shuffled. Unless `exact`, false positives may remain.
        `key_filter` also restricts the rows, and must use columns that are the same in every version of a row.
        """
        live_folders = self._live(table, before)
        df = self._scan(table, live_folders)
        if matching is not None and live_folders:
            row_count, clusters = matching.agg(
                F.count("*"), F.collect_set(F.expr(table.cluster or "0"))
            ).first()
            if table.cluster and 0 < len(clusters) <= _MAX_CLUSTERS_IN_FILTER:
                df = df.filter(f"_cluster IN ({', '.join(map(str, clusters))})")
            df = filter_by_key_hash(df, matching, on or table.key, row_count, exact)
        if key_filter is not None:
            df = key_filter.passing(df)
        return _select_visible_rows(
            table,
            _keep_latest_versions(table, df) if len(live_folders) > 1 else df,
            lineage,
        )

    def read_load(
        self, table: Table, *load_nbrs: int, lineage: bool = False
    ) -> DataFrame:
        """Read the rows inserted or updated by the given loads."""
        return _select_visible_rows(table, self._scan_loads(table, load_nbrs), lineage)

    def read_withdrawn(self, table: Table, load_nbr: int) -> DataFrame:
        """Read the rows that a load deleted from a keyed table, including their lineage columns."""
        return (
            self._scan_loads(table, [load_nbr])
            .filter("_withdrawn")
            .select(*table.columns, *table.lineage)
        )

    def highest(self, table: Table, column: str, before: int | None = None) -> int:
        """Return the highest id ever stored (optionally `before` a load), or 0. It is persisted to avoid rescans."""
        unscanned, max_id = [], 0
        for folder in self._folders(table, before)[::-1]:
            if folder.kind in (_CHANGES, _AMENDMENT):
                if cached_max := self._recall(
                    f"highest_{column}_of_{table.name}/{folder.version}"
                ):
                    max_id = int(cached_max)
                    break
                unscanned.append(folder)
        if unscanned:
            max_id = max(
                max_id, self._scan(table, unscanned).agg(F.max(column)).first()[0] or 0
            )
            self.remember(
                f"highest_{column}_of_{table.name}/{unscanned[0].version}", str(max_id)
            )
        return max_id

    def _recall(self, name: str) -> str | None:
        paths = find(self.spark, f"{self.root}/_remembered/{name}", "*")
        return paths[0].rpartition("/")[2] if paths else None

    def _folders(self, table: Table, before: int | None = None) -> list[_VersionFolder]:
        """List a table's committed versions. They are immutable, so only uncached folders are checked for a marker."""
        root = f"{self.root}/{table.name}"
        paths = find(self.spark, root, "*")
        uncached = [path for path in paths if path not in self._finished]
        if uncached and uncached == paths:
            self._note_finished(find(self.spark, root, "*/_SUCCESS_*"))
        else:
            for path in uncached:
                self._note_finished(find(self.spark, path, "_SUCCESS_*"))
        by_version = {
            folder.version: folder
            for path in reversed(paths)
            if (folder := self._finished.get(path))
        }
        return sorted(
            folder
            for folder in by_version.values()
            if before is None or folder.load < before
        )

    def _note_finished(self, markers: list[str]) -> None:
        for marker in markers:
            path, _, source = marker.rpartition("/_SUCCESS_")
            load_nbr, kind, suffix = path.rpartition("/")[2].rsplit("-", 2)
            version, first, _ = suffix.split("_")
            self._finished[path] = _VersionFolder(
                int(version), int(first), int(load_nbr), kind, source, path
            )

    def _live(self, table: Table, before: int | None = None) -> list[_VersionFolder]:
        live_folders = []
        for folder in self._folders(table, before)[::-1]:
            if not live_folders or folder.version < live_folders[-1].first:
                live_folders.append(folder)
        return live_folders[::-1]

    def _write(
        self,
        table: Table,
        rows: DataFrame,
        load_nbr: int,
        kind: str,
        source: Source = "",
        withdrawn: Column | None = None,
        first: int | None = None,
    ) -> None:
        version = (
            max((folder.version for folder in self._folders(table)), default=0) + 1
        )
        if table.key:
            withdrawn = F.lit(False) if withdrawn is None else withdrawn
            rows = rows.withColumns(
                {"_version": F.lit(version), "_withdrawn": withdrawn}
            )
        rows = conform_to_schema(
            (
                rows.withColumn("_cluster", F.expr(table.cluster))
                if table.cluster
                else rows
            ),
            _to_storage_table(table),
        )
        if table.order:
            rows = rows.orderBy(*table.order)
        elif table.cluster:
            rows = (
                rows.orderBy("_cluster")
                if kind in (_MERGED, _SNAPSHOT)
                else rows.sortWithinPartitions("_cluster")
            )
        name = f"{load_nbr:08d}-{kind}-{version}_{version if first is None else first}_{uuid4().hex[:8]}"
        path = f"{self.root}/{table.name}/{name}"
        rows.write.options(**NO_SUCCESS_MARKER_OPTIONS).parquet(path)
        write_file(self.spark, f"{path}/_SUCCESS_{_resolve_source(source)}", b"")

    def _scan(self, table: Table, folders: list[_VersionFolder]) -> DataFrame:
        storage_table = _to_storage_table(table)
        if folders:
            return self.spark.read.schema(storage_table.ddl).parquet(
                *(folder.path for folder in folders)
            )
        return create_empty_df(self.spark, storage_table)

    def _scan_loads(self, table: Table, load_nbrs: Sequence[int]) -> DataFrame:
        return self._scan(
            table,
            [
                f
                for f in self._folders(table)
                if f.kind == _CHANGES and f.load in load_nbrs
            ],
        )


def _resolve_source(source: Source) -> str:
    return source if isinstance(source, str) else source.result()


def _keep_latest_versions(table: Table, rows: DataFrame) -> DataFrame:
    return keep_last(rows, table.key, ["_version"]) if table.key else rows


def _select_visible_rows(table: Table, rows: DataFrame, lineage: bool) -> DataFrame:
    visible_df = rows.filter(~F.col("_withdrawn")) if table.key else rows
    return visible_df.select(*table.columns, *(table.lineage if lineage else ()))


def _to_storage_table(table: Table) -> Table:
    version_columns = (
        {"_version": "bigint", "_withdrawn": "boolean"} if table.key else {}
    )
    cluster_columns = {"_cluster": "int"} if table.cluster else {}
    return Table(
        table.name,
        {**table.columns, **table.lineage, **version_columns, **cluster_columns},
    )
