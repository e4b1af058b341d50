"""Versioned Parquet store for job output, with atomic multi-table commits.

Every write goes to a new subfolder, ``<root>/<table>/<version>-<token>``. ``commit`` then adds a
small manifest, ``<root>/_commits/<version>.json``, that lists the subfolders of each table. Readers
use the latest manifest, so a job that fails midway leaves the previous snapshot intact.
A store supports only one writer at a time.

``publish`` also leaves only the current version in each table's folder, for consumers that read it
directly. Superseded versions from the same run are deleted. Versions from earlier runs are never
deleted: they are archived under ``<root>/_history``.
"""

from __future__ import annotations

import json
import time
from bisect import bisect_left
from collections.abc import Sequence
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfrank.session import run_in_parallel
from shelfrank.sources.files import HadoopFolder, ManagedFolder

COMMITS_DIR = "_commits"
HISTORY_DIR = "_history"
_VERSION_GLOB = "[0-9]" * 6 + "*-" + "[0-9a-f]" * 12 + "*"
# Upserts are merged on read, and compacted once this many are pending.
MAX_PENDING_UPSERTS = 16


class Store:
    """The tables under ``root`` as of the latest commit, plus this instance's own writes.

    ``notes`` is JSON metadata committed with the tables. Jobs use it to track their progress.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self._folder = HadoopFolder(spark, root)
        self.root = self._folder.path
        self.version = self._latest_version()
        manifest = (
            json.loads(self._folder.read_text(_commit_path(self.version)))
            if self.version
            else {}
        )
        self._tables: dict[str, dict[str, Any]] = manifest.get("tables", {})
        self.notes: dict[str, Any] = manifest.get("notes", {})
        self._committed = self._state()
        self._written: dict[str, ManagedFolder] = {}
        self._superseded_at: dict[str, float] = {}

    def __contains__(self, name: str) -> bool:
        return name in self._tables

    def names(self) -> list[str]:
        return sorted(self._tables)

    def folders(self, name: str) -> list[str]:
        """Return the subfolders of a table's current version, excluding superseded ones."""
        table = self._table(name)
        return [
            f"{self.root}/{folder}" for folder in table["folders"] + table["upserts"]
        ]

    def read(self, name: str) -> DataFrame:
        table = self._table(name)
        base_df = self._scan(
            table["folders"], StructType.fromJson(table["schema"]), table["format"]
        )
        if not table["upserts"]:
            return base_df
        upserts_df = self._upserts(table)
        key = table["key"]
        unchanged_df = base_df.join(upserts_df.select(*key), key, "left_anti")
        return (
            _newest(upserts_df, key)
            .filter("NOT _gone")
            .drop("_gone")
            .unionByName(unchanged_df)
        )

    def replace(
        self,
        name: str,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        form: str = "parquet",
    ) -> DataFrame:
        """Overwrite a table with ``df`` and return a DataFrame that reads the new version."""
        self._tables[name] = {
            "schema": df.schema.jsonValue(),
            "format": form,
            "partition_by": list(partition_by),
            "folders": [self._write(name, df, partition_by, form)],
            "upserts": [],
        }
        return self.read(name)

    def replace_all(self, **tables: DataFrame) -> None:
        """Overwrite several tables in parallel."""
        run_in_parallel(
            self.spark, *(partial(self.replace, *table) for table in tables.items())
        )

    def append(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> None:
        """Append ``df`` to a table, creating the table if it does not exist."""
        if name not in self:
            self.replace(name, df, partition_by)
            return
        if self._tables[name]["upserts"]:
            self.compact(name)
        table = self._tables[name]
        table["folders"].append(self._write(name, df, table["partition_by"]))

    def upsert(
        self,
        name: str,
        df: DataFrame,
        key: Sequence[str],
        delete: DataFrame | None = None,
    ) -> None:
        """Upsert ``df``, replacing all rows with a matching key, and delete the keys in ``delete``."""
        if name not in self:
            self.replace(name, df)
            return
        table = self._tables[name]
        changes_df = df.selectExpr("*", "false AS _gone")
        if delete is not None:
            changes_df = changes_df.unionByName(
                delete.selectExpr(*key, "true AS _gone"), allowMissingColumns=True
            )
        table["key"] = list(key)
        table["upserts"].append(
            self._write(
                name, changes_df.withColumn("_turn", F.lit(len(table["upserts"])))
            )
        )
        if len(table["upserts"]) >= MAX_PENDING_UPSERTS:
            self._merge_upserts(name)

    def compact(self, name: str) -> None:
        """Rewrite a table as one subfolder, without changing its rows."""
        table = self._table(name)
        self.replace(name, self.read(name), table["partition_by"], table["format"])

    def commit(self, **notes: Any) -> None:
        """Atomically commit all pending writes with ``notes``. Do nothing if there are no changes."""
        self.notes.update(notes)
        manifest_json = self._state()
        if manifest_json != self._committed:
            self._folder.create_text(_commit_path(self.version + 1), manifest_json)
            self.version, self._committed = self.version + 1, manifest_json

    def publish(self, **notes: Any) -> None:
        """Commit, then delete or archive superseded versions. In-flight reads of those versions fail."""
        self.commit(**notes)
        for name, table in self._tables.items():
            versions = {
                f"{name}/{version}"
                for version in self._folder.matches(f"{name}/{_VERSION_GLOB}")
            }
            for folder in versions.difference(table["folders"], table["upserts"]):
                if folder in self._written:
                    self._written.pop(folder).remove()
                else:
                    self._folder.move(folder, f"{HISTORY_DIR}/{folder}")

    def free_superseded(self, grace_seconds: float) -> None:
        """Delete superseded folders written by this instance once their grace period expires.

        Call after a commit. The grace period starts when this method first sees a folder as superseded.
        """
        now = time.monotonic()
        active_folders = {
            name
            for table in self._tables.values()
            for name in table["folders"] + table["upserts"]
        }
        for folder in self._written.keys() - active_folders:
            if now - self._superseded_at.setdefault(folder, now) >= grace_seconds:
                self._written.pop(folder).remove()
                del self._superseded_at[folder]

    def _upserts(self, table: dict[str, Any]) -> DataFrame:
        schema = (
            StructType.fromJson(table["schema"])
            .add("_turn", "integer")
            .add("_gone", "boolean")
        )
        return self._scan(table["upserts"], schema)

    def _merge_upserts(self, name: str) -> None:
        """Merge pending upserts, or compact the table once cumulative merged bytes reach its base size."""
        table = self._tables[name]
        table["merged_bytes"] = table.get("merged_bytes", 0) + self._size(
            table["upserts"]
        )
        if table["merged_bytes"] >= self._size(table["folders"]):
            self.compact(name)
        else:
            merged_df = _newest(self._upserts(table), table["key"])
            table["upserts"] = [
                self._write(name, merged_df.withColumn("_turn", F.lit(0)))
            ]

    def _state(self) -> str:
        return json.dumps({"tables": self._tables, "notes": self.notes})

    def _table(self, name: str) -> dict[str, Any]:
        if name not in self:
            raise FileNotFoundError(
                f"No table '{name}' has been committed under {self.root}"
            )
        return self._tables[name]

    def _latest_version(self) -> int:
        def is_commit_missing(version: int) -> bool:
            return not self._folder.exists(_commit_path(version))

        upper_bound = 1
        while not is_commit_missing(upper_bound):
            upper_bound *= 2
        return bisect_left(range(1, upper_bound), True, key=is_commit_missing)

    def _write(
        self,
        name: str,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        form: str = "parquet",
    ) -> str:
        folder = ManagedFolder(
            self.spark, f"{self.root}/{name}", f"{self.version + 1:06d}"
        )
        self._written[f"{name}/{folder.name}"] = folder
        df.write.save(
            folder.path, form, "append", partitionBy=list(partition_by) or None
        )
        return f"{name}/{folder.name}"

    def _places(self, folders: list[str]) -> list[str]:
        return [
            folder if self._folder.exists(folder) else f"{HISTORY_DIR}/{folder}"
            for folder in folders
        ]

    def _size(self, folders: list[str]) -> int:
        return sum(map(self._folder.size, self._places(folders)))

    def _scan(
        self, folders: list[str], schema: StructType, form: str = "parquet"
    ) -> DataFrame:
        # Each subfolder is a separate partition root, which Spark rejects unless this option is set.
        reader = self.spark.read.schema(schema).option(
            "ignoreInvalidPartitionPaths", True
        )
        return reader.load(
            [f"{self.root}/{relative_path}" for relative_path in self._places(folders)],
            form,
        )


def _newest(upserts: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the rows from the latest upsert for each key."""
    is_latest = F.col("_turn") == F.max("_turn").over(Window.partitionBy(*key))
    return (
        upserts.withColumn("_newest", is_latest)
        .filter("_newest")
        .drop("_turn", "_newest")
    )


def _commit_path(version: int) -> str:
    return f"{COMMITS_DIR}/{version:06d}.json"
