"""Maintain the null-safe SCD Type 2 customer history for both in-order loads and late-arriving rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod

from tillworks.jobs.changes import (
    apply_changes,
    in_partitions,
    partitions_of,
    signed_changes,
)
from tillworks.jobs.merging import LoadMerge
from tillworks.operators.history import history_from_sightings
from tillworks.operators.survivors import min_row_per_key
from tillworks.plans.customers import (
    deduplicate_customers_per_load,
    merge_null_safe_history,
    null_safe_history_from_loads,
)
from tillworks.scratch import batch_scratch, materialize
from tillworks.sources.deliveries import RAW_CUSTOMERS, in_load, load_times
from tillworks.tables import (
    ARRIVAL_FIELDS,
    CUSTOMER_ATTRIBUTES,
    CUSTOMER_FIELDS,
    SILVER_CUSTOMERS,
    Table,
)
from tillworks.warehouse import Warehouse

CUSTOMER_HISTORY = Table(
    "silver", "customer_history", SILVER_CUSTOMERS.fields, partition_by="region"
)
HISTORY_MERGE = LoadMerge(
    CUSTOMER_HISTORY, merge_null_safe_history, null_safe_history_from_loads
)

# The revisable history and its per-load snapshots are hash-partitioned by ID, so a batch reads only the affected shards.
NUM_SHARDS = 32
REVISABLE_HISTORY, SIGHTINGS = (
    Table(
        "silver",
        name,
        fields | {"shard": "int"},
        partition_by="shard",
        many_partitions=True,
        incremental=True,
    )
    for name, fields in (
        ("revisable_customer_history", SILVER_CUSTOMERS.fields),
        ("customer_sightings", CUSTOMER_FIELDS | ARRIVAL_FIELDS),
    )
)


def refresh_customer_history(warehouse: Warehouse, delivered: DataFrame) -> None:
    """Refresh the null-safe history from an archive. A backdated load, or one with added rows, triggers a full rebuild."""
    warehouse.create(CUSTOMER_HISTORY)
    HISTORY_MERGE.apply(warehouse, delivered)


def revise_history(warehouse: Warehouse, delivered: DataFrame, batch: int) -> None:
    """Merge customer rows, including late-arriving ones, into the revisable history. Idempotent per batch.

    The history does not record loads that left a customer unchanged, but a late row dated before such a load
    can turn it into a change. All per-load snapshots are therefore kept in ``SIGHTINGS`` and used to recompute the
    versions of the customers in the batch. A shard is rewritten only if one of its existing versions changes.
    """
    if warehouse.has_batch(REVISABLE_HISTORY, batch):
        return
    shard = pmod(F.hash("customer_id"), lit(NUM_SHARDS))
    if not warehouse.has_batch(SIGHTINGS, batch):
        warehouse.append(
            SIGHTINGS,
            deduplicate_customers_per_load(delivered).withColumn("shard", shard),
            batch,
        )
    with batch_scratch(warehouse.spark) as scratch_dir:
        batch_keys_df = materialize(
            delivered.select("customer_id", shard.alias("shard")).distinct(),
            scratch_dir,
        )
        shard_filter = in_partitions(SIGHTINGS, partitions_of(batch_keys_df, SIGHTINGS))
        snapshots_df, existing_df = (
            warehouse.read(table)
            .filter(shard_filter)
            .join(batch_keys_df, "customer_id", "left_semi")
            for table in (SIGHTINGS, REVISABLE_HISTORY)
        )
        # Deduplicate, since a load split across batches can write a snapshot of the same customer in each batch.
        deduped_df = min_row_per_key(
            snapshots_df, ["customer_id", "landed_at"], CUSTOMER_ATTRIBUTES
        )
        revised_df = history_from_sightings(
            deduped_df, "customer_id", CUSTOMER_ATTRIBUTES
        ).withColumn("shard", shard)
        changes = signed_changes(existing_df, revised_df, scratch_dir)
        apply_changes(
            warehouse, REVISABLE_HISTORY, changes, ["customer_id", "valid_from"], batch
        )


def diff_history(before_df: DataFrame, after_df: DataFrame) -> DataFrame:
    """Compare two states of a history and return the differing versions as ``added``, ``removed`` or ``end_moved``."""
    join_keys = ["customer_id", "valid_from"]
    change_type = "CASE WHEN old_valid_to IS NULL THEN 'added' WHEN new_valid_to IS NULL THEN 'removed' ELSE 'end_moved' END"
    return (
        before_df.selectExpr(*join_keys, "valid_to AS old_valid_to")
        .join(
            after_df.selectExpr(*join_keys, "valid_to AS new_valid_to"),
            join_keys,
            "full",
        )
        .filter("old_valid_to IS DISTINCT FROM new_valid_to")
        .selectExpr(
            *join_keys, f"{change_type} AS repair", "old_valid_to", "new_valid_to"
        )
    )


def customer_history_null_safe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the archived loads sequentially and return the history, including changes to and from null."""
    warehouse = Warehouse.scratch(spark)
    refresh_customer_history(warehouse, RAW_CUSTOMERS.read(spark, data_dir))
    return warehouse.read(CUSTOMER_HISTORY)


def customer_history_backdated_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the history changes caused by the archive's second-latest load arriving after all the others."""
    warehouse = Warehouse.scratch(spark, REVISABLE_HISTORY, SIGHTINGS)
    raw_df = RAW_CUSTOMERS.read(spark, data_dir)
    timestamps = load_times(raw_df)
    is_late = in_load(timestamps[-2]) if len(timestamps) > 1 else lit(False)
    revise_history(warehouse, raw_df.filter(~is_late), batch=0)
    before_df = warehouse.read(REVISABLE_HISTORY)
    revise_history(warehouse, raw_df.filter(is_late), batch=1)
    return diff_history(before_df, warehouse.read(REVISABLE_HISTORY))
