"""Materialize intermediate results in the cluster's shared checkpoint directory so they survive executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from tillworks.folders import Folder, OwnedPaths, generate_unique_name

CHECKPOINT_SETTING = "spark.checkpoint.dir"
BYTES_PER_VALUE = 24


@dataclass(frozen=True)
class SizedDataFrame:
    """A DataFrame with measured upper bounds on its row count and in-memory size."""

    rows: DataFrame
    row_count: int
    size_bytes: int


def create_scratch_folder(spark: SparkSession) -> str:
    """Create a scratch folder accessible to all executors. It is deleted when the application exits."""
    return _shared_folder(spark).child_until_exit()


@contextmanager
def batch_scratch(spark: SparkSession) -> Iterator[str]:
    """Yield a scratch folder and delete it after the block, so long-running applications do not accumulate them."""
    with _shared_folder(spark).temporary_child() as folder:
        yield folder


def materialize(rows: DataFrame, folder: str | None = None) -> DataFrame:
    """Compute a DataFrame once and truncate its lineage by writing it to a scratch folder (a new one by default)."""
    spark = rows.sparkSession
    path = f"{folder or create_scratch_folder(spark)}/{generate_unique_name()}"
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def measure(rows: DataFrame, folder: str | None = None) -> SizedDataFrame:
    """Materialize a DataFrame, collecting its row count and byte size in the same pass."""
    observation = Observation()
    return SizedDataFrame(
        materialize(rows.observe(observation, *_size_aggregates(rows)), folder),
        **observation.get,
    )


def measure_stored(rows: DataFrame) -> SizedDataFrame:
    """Compute row count and byte size without materializing. Use for DataFrames read directly from immutable files."""
    return SizedDataFrame(rows, *rows.agg(*_size_aggregates(rows)).first())


class IterationCheckpointer:
    """Checkpoint each iteration of an algorithm, deleting the previous checkpoint once the new one is written."""

    def __init__(self, spark: SparkSession):
        self._folder = create_scratch_folder(spark)
        self._own = OwnedPaths(spark)
        self._last = []

    def measure(self, rows: DataFrame) -> SizedDataFrame:
        folder = self._own.note(f"{self._folder}/{generate_unique_name()}")
        checkpoint = measure(rows, folder)
        self._own.remove(self._last)
        self._last = [folder]
        return checkpoint


def _shared_folder(spark: SparkSession) -> Folder:
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return Folder(spark, checkpoint_dir)
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors can reach"
        )
    return Folder(spark, f"file:{tempfile.gettempdir()}")


def _size_aggregates(rows: DataFrame) -> list[Column]:
    row_size_sql = " + ".join(
        _byte_size_sql(f"`{field.name}`", field.dataType) for field in rows.schema
    )
    return [
        F.expr("count(*) AS row_count"),
        F.expr(f"coalesce(sum({row_size_sql}), 0) AS size_bytes"),
    ]


def _byte_size_sql(expr: str, data_type: DataType) -> str:
    """Build a SQL expression for an upper bound on a value's size in bytes within a row."""
    if isinstance(data_type, ArrayType):
        sum_sql = f"aggregate({expr}, 0L, (bytes, element) -> bytes + {_byte_size_sql('element', data_type.elementType)})"
        return f"{BYTES_PER_VALUE} + coalesce({sum_sql}, 0)"
    if isinstance(data_type, (StringType, BinaryType)):
        return f"{BYTES_PER_VALUE}L + coalesce(octet_length({expr}), 0)"
    if isinstance(data_type, (MapType, StructType)):
        raise TypeError(f"cannot measure {expr} of type {data_type.simpleString()}")
    return f"{BYTES_PER_VALUE}L"
