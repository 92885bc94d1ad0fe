"""Scratch storage for intermediate results, so corpus jobs tolerate executor loss and free disk space as they run."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from tillworks.scratch import batch_scratch
from tillworks.session import defaulting, expose_package

STEP_SETTINGS = {
    # Each step materializes its output, after which its corpus-sized shuffle files are no longer needed.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}


@contextmanager
def workspace(spark: SparkSession) -> Iterator[str]:
    """Yield a scratch folder shared by the steps of a job. It is deleted on exit, so store final results elsewhere."""
    expose_package(spark)
    with defaulting(spark, STEP_SETTINGS), batch_scratch(spark) as folder:
        yield folder
