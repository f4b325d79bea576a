"""Write-audit-publish storage, used as the sink for every job.

Overwriting Parquet in place loses the old table if the job fails, and can't update two tables
atomically. Instead, each change is written to a new folder, ``<root>/<table>/<write id>``, and a
small manifest in ``<root>/_manifests`` lists the current folders. Publishing commits the next
manifest. Nothing is overwritten or deleted; ``unused_folders`` lists what retention may remove.
"""

import json
from collections import Counter
from collections.abc import Collection, Iterator
from contextlib import contextmanager
from datetime import date
from threading import RLock
from urllib.parse import quote
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr, to_date

from flightmart.errors import PublishConflictError, SourceError
from flightmart.functions.rules import holds
from flightmart.schemas import Table
from flightmart.sources import catalog
from flightmart.sources.files import Folder, escape_glob
from flightmart.sources.scratch import create_literal_df, new_scratch_path

_publish_lock = RLock()


class Warehouse:
    """A set of versioned tables stored under ``root``.

    If ``namespace`` is set, tables are also registered in the Spark catalog. A ``draft`` is a
    staging branch under the same root, invisible to readers until it is promoted with ``adopt``.
    Publishing is thread-safe, but only one process may publish at a time.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        namespace: str | None = None,
        draft: str | None = None,
    ):
        self.spark, self.namespace = spark, namespace
        self._home = Folder(spark, root)
        self.root = self._home.location
        branch = "published" if draft is None else f"draft-{quote(draft, safe='')}"
        self._manifests = Folder(spark, f"{self.root}/_manifests/{branch}")
        self._known = {"version": 0, "tables": {}}

    def has(self, table: Table) -> bool:
        """Return whether the table has been published, even if it is empty."""
        return table.name in self._manifest()["tables"]

    def read(self, table: Table, dates: Collection[date] | None = None) -> DataFrame:
        """Read the published table, optionally filtered to ``dates`` with partition pruning."""
        entry = self._manifest()["tables"].get(table.name)
        if entry is None:
            raise SourceError(f"{self.root} has no table {table.name}")
        return self._scan(table, entry["folders"], dates)

    def properties(self, table: Table) -> dict:
        """Return the table properties (progress metadata) published with the table's data."""
        return self._manifest()["tables"].get(table.name, _new_entry())["properties"]

    def create_tables(self, *tables: Table) -> None:
        """Create the namespace and the given tables, typed and empty, if they do not exist."""
        with self.release() as release:
            for table in tables:
                release.note(table)

    def replace(self, table: Table, df: DataFrame, by_date: bool = False) -> DataFrame:
        """Overwrite one table in its own release and return the written rows."""
        with self.release() as release:
            return release.replace(table, df, by_date)

    def compact(self, table: Table) -> None:
        """Compact date partitions that appends have fragmented, without changing any rows."""
        with self.release() as release:
            release.compact(table)

    @contextmanager
    def release(self) -> Iterator["Release"]:
        """Stage changes and publish them atomically on exit, unless the block raises."""
        release = Release(self, self._manifest()["tables"])
        yield release
        self._publish(release.entries, release.base)

    def draft(self, name: str) -> "Warehouse":
        """Open the draft ``name``, including anything committed to it by previous attempts."""
        return Warehouse(self.spark, self.root, draft=name)

    def adopt(self, draft: "Warehouse", tables: Collection[Table]) -> None:
        """Atomically publish ``tables`` from a draft without copying their data."""
        draft_entries = draft._manifest()["tables"]
        self._publish(
            {table: draft_entries[table.name] for table in tables},
            self._manifest()["tables"],
        )

    def unused_folders(self) -> list[str]:
        """List folders no published table references: old versions, rejected and partial writes."""
        tables = self._manifest()["tables"]
        referenced = {
            (name, path.split("/")[0])
            for name in tables
            for path in tables[name]["folders"]
        }
        return [
            f"{self.root}/{name}/{write_id}"
            for name in sorted(filter(self._home.exists, tables))
            for write_id in self._home.entries(name)
            if (name, write_id) not in referenced
        ]

    def _scan(
        self,
        table: Table,
        folders: Collection[str],
        dates: Collection[date] | None = None,
    ) -> DataFrame:
        if dates is not None:
            return self._scan(table, _prune_folders(folders, dates)).filter(
                _build_date_filter(table, dates)
            )
        if not folders:
            return create_literal_df(self.spark, [], table.ddl)
        paths = [
            escape_glob(f"{self.root}/{table.name}/{folder}") for folder in folders
        ]
        return self.spark.read.schema(table.schema).parquet(
            *paths, recursiveFileLookup=True
        )

    def _manifest(self) -> dict:
        # Versions are contiguous, so exponential search finds the latest without a full listing.
        manifest = self._known
        version, step = manifest["version"], 1
        while step:
            found = self._manifests.exists(f"{version + step}.json")
            version, step = (
                (version + step, step * 2) if found else (version, step // 2)
            )
        if version > manifest["version"]:
            manifest = self._known = json.loads(
                self._manifests.first_line(f"{version}.json")
            )
        return manifest

    def _publish(self, entries: dict[Table, dict], base: dict[str, dict]) -> None:
        """Publish ``entries``. Writing the manifest is the commit point, so it happens last."""
        with _publish_lock:
            current = self._manifest()
            if any(
                current["tables"].get(table.name) != base.get(table.name)
                for table in entries
            ):
                raise PublishConflictError(
                    f"another job changed the same tables in {self.root}"
                )
            tables = current["tables"] | {
                table.name: entry for table, entry in entries.items()
            }
            if self.namespace:
                catalog.create_namespace(self.spark, self.namespace, self.root)
            try:
                self._update_catalog(entries, tables)
                if tables != current["tables"]:
                    self._add_manifest(
                        {"version": current["version"] + 1, "tables": tables}
                    )
            except BaseException:
                self._update_catalog(entries, self._manifest()["tables"])
                raise

    def _update_catalog(
        self, changed_tables: Collection[Table], entries: dict[str, dict]
    ) -> None:
        for table in changed_tables if self.namespace else ():
            if entry := entries.get(table.name):
                table_root = f"{self.root}/{table.name}"
                catalog.register_table(
                    self.spark, self.namespace, table, table_root, entry["folders"]
                )
            else:
                catalog.unregister_table(self.spark, self.namespace, table)

    def _add_manifest(self, manifest: dict) -> None:
        if not self._manifests.create(
            f"{manifest['version']}.json", json.dumps(manifest)
        ):
            raise PublishConflictError(f"another process is publishing to {self.root}")
        self._known = manifest


class Release:
    """A set of staged changes that have been written but not yet published."""

    def __init__(self, warehouse: Warehouse, base: dict[str, dict]):
        self._warehouse = warehouse
        self.base = base
        self.entries: dict[Table, dict] = {}

    def read(self, table: Table, dates: Collection[date] | None = None) -> DataFrame:
        """Read the table including staged changes, optionally filtered to ``dates``."""
        return self._warehouse._scan(table, self._entry(table)["folders"], dates)

    def properties(self, table: Table) -> dict:
        """Return the table properties, including staged changes."""
        return self._entry(table)["properties"]

    def replace(self, table: Table, df: DataFrame, by_date: bool = False) -> DataFrame:
        """Overwrite the table and return it. ``by_date`` partitions it for per-date updates."""
        self.entries[table] = {
            **_new_entry(),
            "folders": self._write(table, df, by_date),
        }
        return self.read(table)

    def clear(self, table: Table) -> None:
        """Truncate the table and reset its properties."""
        self.entries[table] = _new_entry()

    def append(self, table: Table, df: DataFrame) -> DataFrame:
        """Append ``df`` to the table and return the written rows."""
        folders = self._write(table, df, by_date=table.date_column is not None)
        self._update(table, folders=self._entry(table)["folders"] + folders)
        return self._warehouse._scan(
            table, {folder.partition("/")[0] for folder in folders}
        )

    def replace_days(
        self, table: Table, df: DataFrame, dates: Collection[date]
    ) -> None:
        """Overwrite the rows for ``dates`` with ``df``. Other date partitions are not rewritten."""
        folders = self._entry(table)["folders"]
        affected = set(_prune_folders(folders, dates))
        unpartitioned = [
            folder for folder in affected if not _get_date_partition(folder)
        ]
        retained_df = self._warehouse._scan(table, unpartitioned).filter(
            ~holds(_build_date_filter(table, dates))
        )
        self._update(
            table, folders=[folder for folder in folders if folder not in affected]
        )
        self.append(table, retained_df.union(_conform_to_schema(df, table)))

    def compact(self, table: Table) -> None:
        """Merge folders of the same date partition. Single-folder partitions are not rewritten."""
        partitions = {
            folder: _get_date_partition(folder)
            for folder in self._entry(table)["folders"]
        }
        folder_counts = Counter(partitions.values())
        fragmented = {
            folder
            for folder, partition in partitions.items()
            if folder_counts[partition] > 1
        }
        if fragmented:
            self._update(
                table,
                folders=[folder for folder in partitions if folder not in fragmented],
            )
            self.append(table, self._warehouse._scan(table, fragmented))

    def note(self, table: Table, **properties) -> None:
        """Set table properties, so that progress metadata is published atomically with the data."""
        self._update(table, properties={**self.properties(table), **properties})

    def _entry(self, table: Table) -> dict:
        return self.entries.get(table) or self.base.get(table.name) or _new_entry()

    def _update(self, table: Table, **fields) -> None:
        self.entries[table] = {**self._entry(table), **fields}

    def _write(self, table: Table, df: DataFrame, by_date: bool) -> list[str]:
        write_id = uuid4().hex
        path = f"{self._warehouse.root}/{table.name}/{write_id}"
        df = _conform_to_schema(df, table)
        if not by_date:
            df.write.parquet(path)
            return [write_id]
        df = df.withColumn("day", to_date(table.date_column))
        # Rebalancing writes one file per small partition and splits skewed ones across tasks.
        df.hint("rebalance", "day").write.partitionBy("day").parquet(path)
        return [
            f"{write_id}/{name}"
            for name in Folder(self._warehouse.spark, path).entries()
        ]


def collect_distinct_dates(df: DataFrame, column: str) -> list[date]:
    """Collect a date or timestamp column's distinct dates. Size is bounded by the date range."""
    dates_df = df.select(to_date(column).alias("day")).distinct().dropna()
    return sorted(row.day for row in dates_df.collect())


def create_scratch_warehouse(
    spark: SparkSession, in_catalog: bool = False
) -> Warehouse:
    """Create a new warehouse under the checkpoint directory."""
    namespace = f"flightmart_{uuid4().hex}" if in_catalog else None
    return Warehouse(spark, new_scratch_path(spark), namespace)


def _new_entry() -> dict:
    return {"folders": [], "properties": {}}


def _conform_to_schema(df: DataFrame, table: Table) -> DataFrame:
    return df.select(*table.schema.names).to(table.schema)


def _build_date_filter(table: Table, dates: Collection[date]) -> Column:
    # A single SQL expression takes one JVM call, rather than about a thousand for a year of dates.
    date_literals = ", ".join(f"DATE '{day}'" for day in dates)
    return expr(
        f"to_date({table.date_column}) IN ({date_literals})" if dates else "false"
    )


def _prune_folders(folders: Collection[str], dates: Collection[date]) -> list[str]:
    """Return the partition folders matching ``dates``, plus any unpartitioned folders."""
    target_partitions = {name for day in dates for name in ("", f"day={day}")}
    return [
        folder for folder in folders if _get_date_partition(folder) in target_partitions
    ]


def _get_date_partition(folder: str) -> str:
    """Return the folder's partition, e.g. ``day=2024-03-07``, or "" if it is unpartitioned."""
    return folder.partition("/")[2]
