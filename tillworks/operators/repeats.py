"""Row replication that handles heavily skewed repeat counts."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tillworks.session import get_shuffle_partitions

REPEATS_PER_RUN = 10_000


def repeat_rows(df: DataFrame, times: str, numbered_as: str) -> DataFrame:
    """Repeat each row by the count (at least 1) in column ``times``, adding a 1-based index named ``numbered_as``.

    Rows with very high counts are split into chunks that are exploded in separate tasks. Only those are shuffled.
    """
    low_count_df = df.filter(f"{times} <= {REPEATS_PER_RUN}").selectExpr(
        "*", "1L AS run_start"
    )
    high_count_df = df.filter(f"{times} > {REPEATS_PER_RUN}")
    chunks = high_count_df.selectExpr(
        "*", f"explode(sequence(1L, {times}, {REPEATS_PER_RUN})) AS run_start"
    )
    indices_sql = (
        f"sequence(run_start, least({times}, run_start + {REPEATS_PER_RUN - 1}))"
    )
    shuffled_chunks = chunks.repartition(
        get_shuffle_partitions(df.sparkSession), *chunks.columns
    )
    return low_count_df.union(shuffled_chunks).selectExpr(
        *df.columns, f"explode({indices_sql}) AS {numbered_as}"
    )
