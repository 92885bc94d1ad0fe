"""Versioned Parquet tables with atomic commits.

Spark cannot overwrite a Parquet table that it is reading, and an interrupted overwrite loses data. Every write
therefore goes to a new folder and is committed by a numbered manifest file that records the table's folders and its
job's progress. Readers never see a partial write, and a restarted job can tell what has already been applied. Each
table has one writer at a time.

A writer deletes its own files once they are two versions old. Folders left by earlier runs are only listed, not
deleted: see ``unused_folders``.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping, Sequence
from copy import copy
from dataclasses import asdict, dataclass, field
from datetime import date
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import when

from tillworks.catalog import Catalog, limit_listing_parallelism
from tillworks.folders import Folder, OwnedPaths, generate_unique_name
from tillworks.scratch import create_scratch_folder
from tillworks.tables import Table, to_ddl

NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# An incremental table spans at most this many writes. Beyond that, the smaller half is compacted into a single write.
MAX_WRITES = 16

COMPRESSION = "zstd"


class MissingTableError(LookupError):
    """Raised when a required table has not been created."""


@dataclass(frozen=True)
class Version:
    """The manifest of a published table version. Folder paths are relative to the table directory.

    ``batch`` is the job's high-water mark, an increasing ID of the last input applied: a load timestamp or a streaming
    batch ID. ``notes`` holds any other job metadata that must be committed along with the data.
    """

    number: int
    folders: list[str]
    batch: int | None = None
    notes: dict = field(default_factory=dict)


class Warehouse:
    """Manages the tables under one root folder. ``schema_prefix`` namespaces warehouses that share a catalog."""

    def __init__(self, spark: SparkSession, root: str, schema_prefix: str = ""):
        self.spark = spark
        self.root = Folder(spark, root).uri()
        self.schema_prefix = schema_prefix
        self._catalog = Catalog(spark, self.root, schema_prefix)
        self._own = OwnedPaths(spark)
        self._superseded: dict[Table, list[str]] = {}

    @classmethod
    def scratch(cls, spark: SparkSession, *tables: Table) -> Warehouse:
        """Create a temporary warehouse with the given empty tables. It lasts until the application exits."""
        warehouse = cls(
            spark, create_scratch_folder(spark), f"scratch_{generate_unique_name()}_"
        )
        warehouse.create(*tables)
        return warehouse

    def in_session(self, spark: SparkSession) -> Warehouse:
        """Return a copy that shares this writer's state but uses another session of the same application."""
        warehouse = copy(self)
        warehouse.spark = spark
        return warehouse

    def catalog_name(self, table: Table) -> str:
        """Return the table's catalog name for use in SQL."""
        return self._catalog.name(table)

    def stream_checkpoint(self, table: Table) -> str:
        """Return the streaming checkpoint path. It is stored with the table because it defines its batch IDs."""
        return self._path(table, "_stream")

    def create(self, *tables: Table) -> None:
        """Create any missing schemas and tables. Existing tables are preserved and registered in the catalog."""
        for table in tables:
            if not self.exists(table):
                empty_folder = self._new_folder(table)
                self._folder(table, empty_folder).create()
                self._record(table, Version(0, [empty_folder]))
            self.attach(table)

    def attach(self, *tables: Table) -> None:
        """Register existing tables in the catalog, which without a metastore starts empty in every application."""
        for table in tables:
            self._catalog.point(table, self._path(table), self.version(table).folders)

    def exists(self, table: Table) -> bool:
        return bool(self._folder(table, "_versions").names())

    def require(self, *tables: Table) -> None:
        """Raise ``MissingTableError`` for the first table that does not exist."""
        for table in tables:
            self.version(table)

    def version(self, table: Table) -> Version:
        """Return the manifest of the table's latest published version."""
        versions_folder = self._folder(table, "_versions")
        if not (manifest_names := versions_folder.names()):
            raise MissingTableError(f"table {table} does not exist in {self.root}")
        return Version(**json.loads(versions_folder.read_text(manifest_names[-1])))

    def has_batch(self, table: Table, batch: int) -> bool:
        last_batch = self.version(table).batch
        return last_batch is not None and batch <= last_batch

    def read(self, table: Table) -> DataFrame:
        """Read a snapshot of the latest published version. The next write does not affect it."""
        version = self.version(table)
        return self._through(
            table.shown_as, self._scan(table, version.folders if version.number else [])
        )

    def read_staged(self, table: Table, staged_folder: str) -> DataFrame:
        """Read the rows in a staged folder."""
        return self._scan(table, [staged_folder])

    def replace(
        self,
        table: Table,
        rows: DataFrame,
        batch: int | None = None,
        *,
        clustered: bool = False,
        **notes: object,
    ) -> None:
        """Overwrite the table with ``rows``, which may be derived from the table itself."""
        self.publish(
            table, [self.stage(table, rows, clustered=clustered)], batch, notes
        )

    def append(
        self,
        table: Table,
        rows: DataFrame,
        batch: int | None = None,
        *,
        clustered: bool = False,
    ) -> None:
        """Append rows to an incremental table as new files."""
        self.append_staged(table, self.stage(table, rows, clustered=clustered), batch)

    def append_staged(
        self,
        table: Table,
        staged_folder: str,
        batch: int | None = None,
        **notes: object,
    ) -> None:
        """Append a staged folder to an incremental table."""
        current = self.version(table)
        self.publish(
            table,
            [
                *self._folded(table, current.folders if current.number else []),
                staged_folder,
            ],
            batch,
            notes,
        )

    def replace_partitions(
        self,
        table: Table,
        partitions: Iterable[int | str | date | None],
        rows: DataFrame,
        batch: int | None = None,
        *,
        staged: Sequence[str] = (),
        **notes: object,
    ) -> None:
        """Drop the given partitions from an incremental table, and append ``rows`` and the ``staged`` folders."""
        dropped = {
            f"{table.partition_by}={NULL_PARTITION if value is None else value}"
            for value in partitions
        }
        retained_folders = []
        for folder in self.version(table).folders:
            paths = (
                [folder]
                if "/" in folder
                else [
                    f"{folder}/{name}" for name in self._folder(table, folder).names()
                ]
            )
            retained_paths = [
                path for path in paths if unquote(path.partition("/")[2]) not in dropped
            ]
            retained_folders += (
                [folder] if paths and retained_paths == paths else retained_paths
            )
        new_folders = [*staged, self.stage(table, rows)]
        self.publish(
            table,
            [*self._folded(table, retained_folders, len(new_folders)), *new_folders],
            batch,
            notes,
        )

    def compact(self, table: Table) -> None:
        """Compact all writes of an incremental table into one without changing query results."""
        self.publish(table, [self._as_one(table, self.version(table).folders)])

    def stage(self, table: Table, rows: DataFrame, *, clustered: bool = False) -> str:
        """Write rows to a new folder, which is not visible to readers until it is published.

        Set ``clustered`` to skip the shuffle when each table partition's rows are already colocated in a few tasks.
        """
        self.require(table)
        rows = rows.selectExpr(
            [
                f"CAST({column} AS {dtype}) AS {column}"
                for column, dtype in table.fields.items()
            ]
        )
        if table.many_partitions and not clustered:
            # Unlike a plain repartition, a rebalance splits a skewed partition across several tasks.
            rows = rows.hint("rebalance", table.partition_by)
        folder = self._new_folder(table)
        rows.write.parquet(
            self._path(table, folder),
            partitionBy=table.partition_by,
            compression=COMPRESSION,
        )
        return folder

    def stage_split(
        self,
        rows: DataFrame,
        condition: Column,
        passed_table: Table,
        failed_table: Table,
    ) -> dict[Table, str]:
        """Split rows by ``condition`` and stage two unpartitioned tables in one pass, without caching or recomputation.

        ``failed_table`` comes first in the result, so that it is complete by the time ``passed_table`` is published.
        """
        self.require(passed_table, failed_table)
        staging_folder = self._new_folder(passed_table)
        outcome = when(condition, "passed").otherwise("failed")
        rows.withColumn("outcome", outcome).write.parquet(
            self._path(passed_table, staging_folder), partitionBy="outcome"
        )
        folders = {
            failed_table: self._new_folder(failed_table),
            passed_table: f"{staging_folder}/outcome=passed",
        }
        if "outcome=failed" in self._folder(passed_table, staging_folder).names():
            self._folder(passed_table, f"{staging_folder}/outcome=failed").move_to(
                self._path(failed_table, folders[failed_table])
            )
        for table, folder in folders.items():
            self._folder(table, folder).create()
        return folders

    def publish(
        self,
        table: Table,
        folders: Sequence[str],
        batch: int | None = None,
        notes: Mapping[str, object] | None = None,
    ) -> None:
        """Atomically commit ``folders`` as a new table version, updating the batch ID and merging in any given notes."""
        if len(folders) != 1 and not table.incremental:
            raise ValueError(
                f"{table} is not incremental and can only be replaced as a whole"
            )
        # Fail on a conflict with another table in the catalog before changing anything.
        self._catalog.has(table)
        previous = self.version(table)
        batch = previous.batch if batch is None else batch
        self._record(
            table,
            Version(
                previous.number + 1,
                list(folders),
                batch,
                previous.notes | dict(notes or {}),
            ),
        )
        self._catalog.point(table, self._path(table), folders)

        self.drop_previous(table)
        superseded_ids = _get_write_ids(previous.folders) - _get_write_ids(folders)
        self._superseded[table] = [
            self._path(table, name)
            for name in (*superseded_ids, _version_file(previous.number))
        ]

    def drop_previous(self, table: Table) -> None:
        """Delete this writer's own files that its last publish superseded, without waiting for active readers."""
        self._own.remove(self._superseded.pop(table, []))

    def unused_folders(self, table: Table) -> list[str]:
        """List superseded and orphaned write folders, which a retention job may delete once all jobs have completed."""
        active_ids = _get_write_ids(self.version(table).folders)
        return [
            self._path(table, name)
            for name in self._folder(table).names()
            if name not in active_ids
        ]

    def _folded(
        self, table: Table, folders: list[str], num_new_writes: int = 1
    ) -> list[str]:
        """Return ``folders``, compacted if needed to fit ``num_new_writes`` more. Large writes are rarely rewritten."""
        if not table.incremental:
            raise ValueError(
                f"{table} is not incremental and can only be replaced as a whole"
            )
        if len(write_ids := _get_write_ids(folders)) + num_new_writes <= MAX_WRITES:
            return folders
        smallest_ids = sorted(
            write_ids, key=lambda name: self._folder(table, name).size_bytes()
        )[: MAX_WRITES // 2 + 1]
        to_compact = [
            folder for folder in folders if folder.partition("/")[0] in smallest_ids
        ]
        return [
            *(folder for folder in folders if folder not in to_compact),
            self._as_one(table, to_compact),
        ]

    def _as_one(self, table: Table, folders: Sequence[str]) -> str:
        return self.stage(
            table, self._through(table.folded_as, self._scan(table, folders))
        )

    def _through(self, query: str | None, rows: DataFrame) -> DataFrame:
        return self.spark.sql(query, rows=rows) if query else rows

    def _scan(self, table: Table, folders: Sequence[str]) -> DataFrame:
        if not folders:
            # A provably empty relation lets the optimizer eliminate the joins in the first merge.
            null_exprs = [
                f"CAST(NULL AS {dtype}) AS {column}"
                for column, dtype in table.fields.items()
            ]
            return self.spark.range(1).selectExpr(null_exprs).filter("false")
        reader = self.spark.read.schema(to_ddl(table.fields))
        if table.partition_by:
            reader = reader.option("basePath", self._path(table))
        with limit_listing_parallelism(self.spark):
            return reader.parquet(
                *(self._path(table, folder) for folder in folders)
            ).selectExpr(table.columns)

    def _record(self, table: Table, version: Version) -> None:
        self._folder(table).write_new_text(
            _version_file(version.number), json.dumps(asdict(version))
        )
        self._own.note(self._path(table, _version_file(version.number)))

    def _new_folder(self, table: Table) -> str:
        folder = f"write={generate_unique_name()}"
        self._own.note(self._path(table, folder))
        return folder

    def _path(self, table: Table, *parts: str) -> str:
        return "/".join([self.root, table.layer, table.name, *parts])

    def _folder(self, table: Table, *parts: str) -> Folder:
        return Folder(self.spark, self._path(table, *parts))


def _get_write_ids(folders: Iterable[str]) -> set[str]:
    return {folder.partition("/")[0] for folder in folders}


def _version_file(version_number: int) -> str:
    return f"_versions/{version_number:010d}.json"
