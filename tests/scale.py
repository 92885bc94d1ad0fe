"""Helpers for exercising large-input code paths on small data and inspecting query plans."""

from __future__ import annotations

import re
import threading
from collections.abc import Iterator
from contextlib import contextmanager, redirect_stdout
from io import StringIO

import pytest
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

# Jobs write from multiple threads that share stdout, so redirecting it needs a lock.
_stdout_lock = threading.Lock()


@contextmanager
def with_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    original_settings = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)


@contextmanager
def large_input_paths(spark: SparkSession) -> Iterator[None]:
    """Force large-input code paths: disable automatic broadcast joins, salt keys and split groups."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.shuffle.partitions": "3",
    }
    with with_settings(spark, settings), pytest.MonkeyPatch.context() as patch:
        patch.setattr("tillworks.operators.lookup.HOT_KEY_SAMPLE", 1.0)
        patch.setattr("tillworks.operators.lookup.PAIRING_LANE_ROWS", 3)
        patch.setattr("tillworks.operators.baskets.SMALL_BASKET_ROWS", 5)
        patch.setattr("tillworks.operators.similarity.CROWDED_BLOCK", 4)
        patch.setattr("tillworks.operators.similarity.CANDIDATES_PER_ROW", 3)
        patch.setattr("tillworks.operators.repeats.REPEATS_PER_RUN", 7)
        yield


def get_executed_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan, including row counts."""
    df.toArrow()
    with _stdout_lock, redirect_stdout(StringIO()) as output:
        df.explain("formatted")
    return output.getvalue().partition("== Initial Plan ==")[0]


@contextmanager
def written_plans() -> Iterator[list[str]]:
    """Capture the executed plan of every DataFrame written to Parquet within the block."""
    plans = []
    original_write = DataFrameWriter.parquet

    def write_and_capture_plan(
        writer: DataFrameWriter, *args: object, **kwargs: object
    ) -> None:
        original_write(writer, *args, **kwargs)
        plans.append(get_executed_plan(writer._df))

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", write_and_capture_plan)
        yield plans


def get_exchange_row_counts(plans: list[str], by: str = "Shuffle") -> list[float]:
    """Return the row count of each ``Shuffle`` or ``Broadcast`` stage in the plans, as selected by ``by``."""
    return [
        float(count)
        for count in re.findall(
            rf"{by}QueryStage .*rowCount=([\d.E+]+)", "".join(plans)
        )
    ]
