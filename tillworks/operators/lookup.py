"""Skew-resistant joins that stay balanced when one key accounts for a large share of the rows."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from math import ceil
from weakref import WeakKeyDictionary

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    expr,
    get,
    lit,
    map_from_arrays,
    pmod,
    sequence,
    spark_partition_id,
    split,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from tillworks.functions.evaluation import force_sort_within_partitions
from tillworks.scratch import SizedDataFrame
from tillworks.session import get_shuffle_partitions

BROADCAST_LIMIT_BYTES = 64 << 20

# Hot key detection: the sample fraction, the maximum number of keys, and the minimum occurrences in the sample.
HOT_KEY_SAMPLE = 0.01
HOT_KEY_COUNT = 1000
HOT_KEY_MIN_SAMPLED = 10

# Salts are hash-partitioned, so several per task are needed for an even distribution.
SALTS_PER_TASK = 8

# Target number of fact rows per ``clustered_lookup`` task, small enough to sort and write without spilling.
CLUSTER_ROWS = 500_000

# Number of bits in a long.
TASKS_PER_MASK = 64

# Hash buckets per task. Hashing directly to tasks would let frequent values collide and cause spills.
SLOTS_PER_TASK = 16

# Number of rows in a group that one task pairs with the rest of the group.
PAIRING_LANE_ROWS = 500

# Iterative algorithms join the same facts repeatedly, so cache their hot keys to sample only once.
_hot_key_cache: WeakKeyDictionary[DataFrame, dict[str, dict[object, int]]] = (
    WeakKeyDictionary()
)


def lookup(
    facts: DataFrame, condition: str = "true", /, **dimensions: SizedDataFrame
) -> DataFrame:
    """Left-join each dimension, using its keyword as the join key: ``lookup(lines, product_id=products)``.

    A dimension whose measured size is under the limit is broadcast. A larger one uses a shuffle join, with hot keys
    and null keys salted across all tasks. Both strategies return the same rows.
    ``condition`` is an additional SQL join predicate.
    """
    joined = facts
    for key, dimension in dimensions.items():
        dim_df = dimension.rows.withColumnRenamed(key, "matched_key")
        join_condition = f"{key} = matched_key AND ({condition})"
        if fits_broadcast(dimension):
            dim_df = broadcast(dim_df)
        else:
            joined, dim_df = _salt_join_sides(
                joined, dim_df, key, find_hot_keys(facts, key)
            )
            join_condition += " AND salt = matched_salt"
        joined = joined.join(dim_df, expr(join_condition), "left").drop(
            "matched_key", "salt", "matched_salt"
        )
    return joined


def shuffled_lookup(facts: DataFrame, key: str, dimension: SizedDataFrame) -> DataFrame:
    """Run ``lookup`` without broadcasting, for a dimension that is rebuilt each iteration and must bypass the driver."""
    facts, dim_df = _salt_join_sides(
        facts,
        dimension.rows.withColumnRenamed(key, "matched_key"),
        key,
        find_hot_keys(facts, key),
    )
    joined = facts.join(
        _hint_hash_join(dim_df, dimension),
        expr(f"{key} = matched_key AND salt = matched_salt"),
        "left",
    )
    return joined.drop("matched_key", "salt", "matched_salt")


def clustered_lookup(
    facts: DataFrame,
    by: str,
    /,
    *salt_cols: str,
    in_order: bool = False,
    **dimensions: SizedDataFrame,
) -> DataFrame:
    """Return the same rows as ``lookup``, clustered on ``by``, shuffling the facts only once for all dimensions.

    Facts are shuffled directly to their final task. A dimension too large to broadcast is joined to each task's
    distinct keys, and the matching rows are sent to that task. A dimension keyed on ``by`` skips that join. Skewed
    values of ``by`` are spread over several tasks by hashing the join keys and ``salt_cols``.

    ``in_order`` sorts each partition on ``by`` while its size is bounded, before the joins add columns and rows.
    """
    partitioner = _ClusterPartitioner.of(facts, by)
    salt = pmod(xxhash64(*dimensions, *salt_cols), partitioner.lanes(col(by)))
    assigned_facts = facts.withColumn("task", partitioner.task(col(by), salt))
    joined = assigned_facts.repartitionById(partitioner.tasks, "task")
    if in_order:
        joined = force_sort_within_partitions(joined, by)
    for key, dimension in dimensions.items():
        dim_df = dimension.rows.withColumnRenamed(key, "matched_key")
        join_condition = f"{key} = matched_key"
        if fits_broadcast(dimension):
            dim_df = broadcast(dim_df)
        else:
            if (
                key == by
                and facts.schema[key].dataType == dimension.rows.schema[key].dataType
            ):
                replicated = _replicate_to_cluster_tasks(dim_df, partitioner)
            else:
                replicated = _replicate_to_matching_tasks(
                    _hint_hash_join(dim_df, dimension), assigned_facts, key
                )
            dim_df = replicated.repartitionById(partitioner.tasks, "matched_task").hint(
                "shuffle_hash"
            )
            join_condition += " AND task = matched_task"
        joined = joined.join(dim_df, expr(join_condition), "left").drop(
            "matched_key", "matched_task"
        )
    return joined.drop("task")


def fits_broadcast(sized_df: SizedDataFrame) -> bool:
    """Return whether the DataFrame is within the broadcast size limit and the session allows broadcast joins."""
    broadcast_disabled = sized_df.rows.sparkSession.conf.get(
        "spark.sql.autoBroadcastJoinThreshold"
    ).startswith("-")
    return sized_df.size_bytes <= BROADCAST_LIMIT_BYTES and not broadcast_disabled


def pairing_salt_count(group_size: str) -> Column:
    """Return the number of salts for a group of the given size in a many-to-many join."""
    return expr(f"int(ceil({group_size} / {PAIRING_LANE_ROWS}))")


def lane_join(
    salted_df: DataFrame, replicated_df: DataFrame, keys: Sequence[str], split_by: str
) -> DataFrame:
    """Run a salted inner join on groups of known size, taking each group's salt count from the ``lanes`` column.

    Each row of ``salted_df`` gets one salt by hashing ``split_by``; each row of ``replicated_df`` is replicated to
    all of its group's salts. Both sides must have ``lanes``, with the same value for all rows of a group.
    """
    salted_df, replicated_df = (
        side.dropna(subset=keys)
        .withColumn("lane", expr(salt_sql))
        .withColumn("lane", struct("lane", *keys))
        for side, salt_sql in (
            (salted_df, f"pmod(xxhash64({split_by}), lanes)"),
            (replicated_df, "explode(sequence(0L, lanes - 1))"),
        )
    )
    return (
        # Spark sizes tasks by their input, which is small here, so it would otherwise coalesce the salted partitions.
        salted_df.repartition(get_shuffle_partitions(salted_df.sparkSession), "lane")
        # It also estimates the replicated side's size before the explode, and might broadcast it however large it is.
        .join(replicated_df.drop("lanes", *keys).hint("merge"), "lane").drop(
            "lane", "lanes"
        )
    )


def _hint_hash_join(dim_df: DataFrame, dimension: SizedDataFrame) -> DataFrame:
    """Hint a shuffle hash join if each dimension partition fits in memory, to avoid sorting and spilling the facts."""
    fits_in_memory = (
        dimension.size_bytes
        <= BROADCAST_LIMIT_BYTES * get_shuffle_partitions(dim_df.sparkSession)
    )
    return dim_df.hint("shuffle_hash" if fits_in_memory else "merge")


@dataclass(frozen=True)
class _ClusterPartitioner:
    """Maps clustering values to tasks. The mapping depends only on the value, so it is stable across reads."""

    tasks: int
    first_tasks: list[int]
    lane_counts: list[int]

    @classmethod
    def of(cls, facts: DataFrame, by: str) -> _ClusterPartitioner:
        """Hash values into buckets and assign each to the least loaded task, in descending order of sampled size."""
        sampled_per_task = CLUSTER_ROWS * HOT_KEY_SAMPLE
        sample = facts.select(by).sample(HOT_KEY_SAMPLE, seed=0)
        num_tasks = max(
            facts.sparkSession.sparkContext.defaultParallelism,
            ceil(sample.count() / sampled_per_task),
        )
        num_buckets = SLOTS_PER_TASK * num_tasks
        bucket_sizes = (
            sample.groupBy(pmod(xxhash64(by), lit(num_buckets))).count().collect()
        )
        first_tasks = np.arange(num_buckets) % num_tasks
        salt_counts = [1] * num_buckets
        task_loads = np.zeros(num_tasks)
        for bucket, row_count in sorted(
            bucket_sizes, key=lambda row: (-row[1], row[0])
        ):
            first_task = task_loads.argmin()
            num_salts = min(num_tasks, ceil(row_count / sampled_per_task))
            task_loads[(first_task + np.arange(num_salts)) % num_tasks] += (
                row_count / num_salts
            )
            first_tasks[bucket], salt_counts[bucket] = first_task, num_salts
        return cls(num_tasks, first_tasks.tolist(), salt_counts)

    def lanes(self, value: Column) -> Column:
        """Return the value's salt count, which is the number of tasks it is spread over."""
        return _lookup_by_slot(value, self.lane_counts)

    def task(self, value: Column, salt: Column) -> Column:
        """Return the task ID for a value and salt."""
        task_id = (_lookup_by_slot(value, self.first_tasks) + salt) % self.tasks
        # A non-nullable column stops joins from duplicating its expression in an inferred not-null filter.
        return coalesce(task_id.cast("int"), lit(0))


def _lookup_by_slot(value: Column, bucket_entries: list[int]) -> Column:
    """Return the entry for the value's hash bucket. A string literal takes one JVM call; a list takes one per element."""
    entries_array = split(lit(",".join(map(str, bucket_entries))), ",").cast(
        "array<int>"
    )
    return get(
        entries_array, pmod(xxhash64(value), lit(len(bucket_entries))).cast("int")
    )


def _replicate_to_cluster_tasks(
    dim_df: DataFrame, partitioner: _ClusterPartitioner
) -> DataFrame:
    """Replicate each dimension row to every task that the partitioner can assign its key to."""
    key = col("matched_key")
    replicated = dim_df.filter(key.isNotNull()).withColumn(
        "matched_task", explode(sequence(lit(0), partitioner.lanes(key) - 1))
    )
    return replicated.withColumn(
        "matched_task", partitioner.task(key, col("matched_task"))
    )


def _replicate_to_matching_tasks(
    dim_df: DataFrame, assigned_facts: DataFrame, key: str
) -> DataFrame:
    """Replicate each dimension row to every task that has a fact with its key. Task sets are packed into bitmasks."""
    task_masks = (
        assigned_facts.selectExpr(
            f"{key} AS matched_key", "task", f"task % {TASKS_PER_MASK} AS task_bit"
        )
        .groupBy("matched_key", expr("task - task_bit AS first_task"))
        .agg(expr("bit_or(shiftleft(1L, task_bit)) AS task_mask"))
    )
    attributes = [column for column in dim_df.columns if column != "matched_key"]
    return (
        task_masks.join(dim_df, "matched_key")
        # Replicas reach each task in this order, which keeps similar rows adjacent and improves compression.
        .sortWithinPartitions(*attributes, "matched_key")
        .withColumn("task_bit", expr(f"explode(sequence(0, {TASKS_PER_MASK - 1}))"))
        .filter("getbit(task_mask, task_bit) = 1")
        .select(*dim_df.columns, expr("first_task + task_bit AS matched_task"))
    )


def find_hot_keys(facts: DataFrame, key: str) -> dict[object, int]:
    """Return the most frequent keys in a sample, with their counts. A missed key causes skew, not incorrect results."""
    cached = _hot_key_cache.setdefault(facts, {})
    if key not in cached:
        sample_counts = (
            facts.select(key)
            .sample(HOT_KEY_SAMPLE, seed=0)
            .dropna()
            .groupBy(key)
            .count()
        )
        frequent = sample_counts.filter(col("count") >= HOT_KEY_MIN_SAMPLED).orderBy(
            desc("count")
        )
        cached[key] = dict(frequent.take(HOT_KEY_COUNT))
    return cached[key]


def _salt_join_sides(
    facts: DataFrame, dim_df: DataFrame, key: str, hot_keys: dict[object, int]
) -> tuple[DataFrame, DataFrame]:
    """Assign each fact one of its key's salts, and replicate the key's dimension rows to all of them.

    Hot keys share a fixed salt budget in proportion to their frequency, which bounds the replication. Every other
    key has one salt, except null, which has no dimension rows to replicate and so can use the full budget.
    """
    salt_budget = SALTS_PER_TASK * get_shuffle_partitions(facts.sparkSession)
    hot_row_count = sum(hot_keys.values())
    keys = lit(list(hot_keys)).cast(ArrayType(facts.schema[key].dataType))
    salt_counts = map_from_arrays(
        keys,
        lit([ceil(salt_budget * count / hot_row_count) for count in hot_keys.values()]),
    )

    def get_salt_count(value: Column) -> Column:
        num_salts = when(value.isNull(), salt_budget)
        return (
            num_salts.when(value.isin(*hot_keys), salt_counts[value])
            if hot_keys
            else num_salts
        ).otherwise(1)

    # Salt by input partition ID: unlike a row hash it spreads exact duplicates, and it is stable across retries.
    fact_salt = spark_partition_id() % get_salt_count(col(key))
    dim_salts = explode(sequence(lit(0), get_salt_count(col("matched_key")) - 1))
    dim_df = dim_df.filter("matched_key IS NOT NULL")
    return facts.withColumn("salt", fact_salt), dim_df.withColumn(
        "matched_salt", dim_salts
    )
