"""Register warehouse tables in the Spark catalog so that they can be queried with SQL."""

from __future__ import annotations

import re
from collections.abc import Sequence
from contextlib import AbstractContextManager

from pyspark.sql import SparkSession

from tillworks.session import defaulting, overriding
from tillworks.tables import Table, to_ddl

MIN_LISTING_TASKS = 16
ROOT_PROPERTY = "tillworks.root"


class Catalog:
    """Manages the catalog entries for the tables under one warehouse root.

    Each entry is an external table over the current folders. A partitioned table that spans multiple writes exposes
    the write id as a column, so it is registered as ``<name>_writes`` with a view under its own name.
    """

    def __init__(self, spark: SparkSession, root: str, schema_prefix: str):
        self._spark = spark
        self._root = root
        self._schema_prefix = schema_prefix
        self._known: set[Table] = set()

    def name(self, table: Table) -> str:
        return f"{self._schema_prefix}{table}"

    def has(self, table: Table) -> bool:
        """Return whether the table is registered. Raise ``ValueError`` if this warehouse does not own the entry."""
        name = self.name(table)
        if table not in self._known and self._spark.catalog.tableExists(name):
            if (
                self._spark.sql(f"SHOW TBLPROPERTIES {name} ('{ROOT_PROPERTY}')")
                .first()
                .value
                != self._root
            ):
                raise ValueError(
                    f"the catalog's {name} does not belong to {self._root}; choose a schema prefix"
                )
            self._known.add(table)
        return table in self._known

    def point(self, table: Table, base_path: str, folders: Sequence[str]) -> None:
        """Register the table if needed and atomically set its location to ``folders`` under ``base_path``."""
        name = self.name(table)
        needs_view = table.incremental and bool(table.partition_by)
        backing_table = f"{name}_writes" if needs_view else name
        folder_pattern = ",".join(
            re.sub(r"[,{}]", r"\\\g<0>", folder) for folder in folders
        )
        location = _quote_literal(
            f"{base_path}/{folder_pattern}"
            if len(folders) == 1
            else f"{base_path}/{{{folder_pattern}}}"
        )
        if self.has(table):
            with limit_listing_parallelism(self._spark):
                self._spark.sql(f"ALTER TABLE {backing_table} SET LOCATION {location}")
            return

        schema_location = _quote_literal(f"{self._root}/{table.layer}")
        self._spark.sql(
            f"CREATE SCHEMA IF NOT EXISTS {self._schema_prefix}{table.layer} LOCATION {schema_location}"
        )
        properties = f"TBLPROPERTIES ('{ROOT_PROPERTY}' = {_quote_literal(self._root)})"
        columns = to_ddl(table.fields)
        partition_clause = (
            f"PARTITIONED BY ({table.partition_by})" if table.partition_by else ""
        )
        if needs_view:
            columns += ", write string"
            partition_clause = f"OPTIONS (basePath {_quote_literal(base_path)}) PARTITIONED BY (write, {table.partition_by})"
        # Discover partitions from the file system instead of the catalog, so one location change switches them all.
        discovery_conf = {"spark.sql.hive.manageFilesourcePartitions": "false"}
        with overriding(self._spark, discovery_conf), limit_listing_parallelism(
            self._spark
        ):
            definition = f"({columns}) USING parquet {partition_clause} LOCATION {location} {properties}"
            self._spark.sql(f"CREATE TABLE IF NOT EXISTS {backing_table} {definition}")
            if needs_view:
                view_query = (
                    table.shown_as or f"SELECT {', '.join(table.columns)} FROM {{rows}}"
                )
                self._spark.sql(
                    f"CREATE VIEW IF NOT EXISTS {name} {properties} AS {view_query.format(rows=backing_table)}"
                )
        self._known.add(table)


def limit_listing_parallelism(spark: SparkSession) -> AbstractContextManager[None]:
    """Limit partition discovery to one task per core; by default Spark starts one per folder."""
    num_tasks = max(MIN_LISTING_TASKS, spark.sparkContext.defaultParallelism)
    return defaulting(
        spark,
        {"spark.sql.sources.parallelPartitionDiscovery.parallelism": str(num_tasks)},
    )


def _quote_literal(text: str) -> str:
    escaped = text.replace("\\", "\\\\").replace("'", "\\'")
    return f"'{escaped}'"
