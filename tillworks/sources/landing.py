"""Read and restore the landing files of a delivery, given as a file, folder or glob pattern per bronze table."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial
from posixpath import splitext

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tillworks.scratch import create_scratch_folder
from tillworks.session import run_concurrently
from tillworks.sources.csv_files import read_csv_files
from tillworks.sources.deliveries import CUSTOMER_FILES, ORDER_FILES, PRODUCT_FILES
from tillworks.sources.json_files import read_json_documents, read_json_lines
from tillworks.sources.workbooks import read_workbooks
from tillworks.tables import (
    BRONZE_CUSTOMERS,
    BRONZE_ORDERS,
    BRONZE_PRODUCTS,
    BRONZE_TABLES,
    Table,
)

Landing = dict[Table, str]

ARCHIVED_FILES = {
    BRONZE_PRODUCTS: PRODUCT_FILES,
    BRONZE_CUSTOMERS: CUSTOMER_FILES,
    BRONZE_ORDERS: ORDER_FILES,
}
DEFAULT_FORMATS = {
    BRONZE_PRODUCTS: ".csv",
    BRONZE_CUSTOMERS: ".csv",
    BRONZE_ORDERS: ".json",
}


def default_landing_paths(
    folder: str, tables: Sequence[Table] = BRONZE_TABLES
) -> Landing:
    """Map each table to its default landing subfolder: ``products``, ``customers`` or ``orders``."""
    return {table: f"{folder}/{table.name}" for table in tables}


def read_landing(spark: SparkSession, table: Table, path: str) -> DataFrame:
    """Read a bronze table's landing files, choosing the format by extension and falling back to the table's default.

    The JSON and workbook readers add ``file_path`` and ``readable`` columns, and one row per unreadable document.
    """
    readers = {
        ".csv": read_csv_files,
        ".xlsx": read_workbooks,
        ".json": read_json_documents,
        ".jsonl": read_json_lines,
        ".parquet": read_parquet_files,
    }
    reader = readers.get(splitext(path)[1].lower(), readers[DEFAULT_FORMATS[table]])
    return reader(spark, path, table.fields)


def read_parquet_files(
    spark: SparkSession, path: str, fields: dict[str, str]
) -> DataFrame:
    """Read Parquet files by normalized column name. Missing columns and values that fail to cast become null."""
    df = normalize_column_names(spark.read.parquet(path))
    columns = {name: col(name) if name in df.columns else lit(None) for name in fields}
    return df.select(
        [columns[name].try_cast(dtype).alias(name) for name, dtype in fields.items()]
    )


def normalize_column_names(df: DataFrame) -> DataFrame:
    """Rename columns such as ``Order ID`` to ``order_id``. Raise ``ValueError`` if normalized names collide."""
    normalized = [column.lower().replace(" ", "_") for column in df.columns]
    collisions = [
        column
        for column, name in zip(df.columns, normalized)
        if normalized.count(name) > 1
    ]
    if collisions:
        raise ValueError(
            f"columns differ only in case or spaces: {', '.join(collisions)}"
        )
    return df.toDF(*normalized)


def restore_landing(
    spark: SparkSession, data_dir: str, tables: Sequence[Table] = BRONZE_TABLES
) -> Landing:
    """Restore the archived delivery as files in a scratch folder so that it can be re-ingested."""
    landing = default_landing_paths(create_scratch_folder(spark), tables)
    archived_files = {
        table: ARCHIVED_FILES[table].read(spark, data_dir) for table in tables
    }
    run_concurrently(
        spark,
        *(partial(land, archived_files[table], landing[table]) for table in tables),
    )
    return landing


def land(files: DataFrame, folder: str) -> None:
    """Write each row's ``content`` (string or binary) to its own file, adding a trailing newline."""
    parallelism = files.sparkSession.sparkContext.defaultParallelism
    # Cost scales with the number of output files, so an archive of a few large files would leave most cores idle.
    if len(files.inputFiles()) < parallelism:
        files = files.repartition(parallelism, "file_id")
    files.select(col("content").cast("string")).write.option(
        "maxRecordsPerFile", 1
    ).text(folder)
