"""Row indexing, so that operators that join on an id also support tables with duplicate or null ids."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    expr,
    monotonically_increasing_id,
    shiftright,
    spark_partition_id,
    struct,
    to_json,
    xxhash64,
)
from pyspark.sql.types import IntegralType

from tillworks.folders import generate_unique_name
from tillworks.llm.stages import workspace
from tillworks.scratch import materialize

# Number of low bits that monotonically_increasing_id uses for the row offset within a partition.
ROW_OFFSET_BITS = 33


def add_row_index(
    df: DataFrame, order_by: Sequence[Column], index_col: str
) -> DataFrame:
    """Add a zero-based row index in the given sort order, using one shuffle. Tied rows get distinct indices.

    The sorted rows are materialized so that retries see the same range partitions. Only one count per partition is
    collected to the driver.
    """
    row_id_col = generate_unique_name()
    with workspace(df.sparkSession):
        # Break ties by input partition, so that even identical rows spread across range partitions.
        sorted_df = df.orderBy(*order_by, spark_partition_id())
        materialized = materialize(
            sorted_df.withColumn(row_id_col, monotonically_increasing_id())
        )
    partition_id = shiftright(row_id_col, ROW_OFFSET_BITS).cast("int")
    partition_sizes = dict(materialized.groupBy(partition_id).count().collect())
    offsets = [0]
    for partition in range(max(partition_sizes, default=0)):
        offsets.append(offsets[-1] + partition_sizes.get(partition, 0))
    offset = expr(f"array({', '.join(map(str, offsets))})")[partition_id]
    return materialized.withColumn(
        index_col, offset + col(row_id_col) % (1 << ROW_OFFSET_BITS)
    ).drop(row_id_col)


def apply_with_unique_ids(
    docs: DataFrame, operator: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply an operator that requires a unique integer ``doc_id``. The operator must preserve all columns.

    If any ids are duplicated, null or non-integer, row indices serve as surrogate keys and the original ids are
    restored afterwards. The indices follow id order, nulls last, and otherwise depend only on row values. This
    requires a sorted copy of the table, whereas valid ids only require a check of the id column.
    """
    if isinstance(docs.schema["doc_id"].dataType, IntegralType):
        if (
            docs.groupBy("doc_id").count().filter("count > 1 OR doc_id IS NULL").count()
            == 0
        ):
            return operator(docs)
    original_id_col = generate_unique_name()
    row_hash_col = generate_unique_name()
    keyed = docs.withColumns(
        {original_id_col: col("doc_id"), row_hash_col: xxhash64(to_json(struct("*")))}
    )
    indexed = add_row_index(
        keyed, [asc_nulls_last(original_id_col), col(row_hash_col)], "doc_id"
    ).drop(row_hash_col)
    return (
        operator(indexed)
        .withColumn("doc_id", col(original_id_col))
        .drop(original_id_col)
    )
