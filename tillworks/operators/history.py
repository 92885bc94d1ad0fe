"""SCD Type 2 histories: one row per version of a key, valid from ``valid_from`` up to but excluding ``valid_to``.

These operators take per-load snapshots (``sightings``): the attributes of a non-null key as delivered in one load,
with the load timestamp in ``landed_at``. There is at most one row per key and load, so the rows per key in a task
are bounded by the number of loads, regardless of duplicates in the source.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import array, col, explode, expr, lag, lead, lit, when

# Sentinel ``valid_to`` for current versions.
OPEN_VALID_TO = "TIMESTAMP '2099-12-31 23:59:59Z'"
VALIDITY_COLUMNS = ["valid_from", "valid_to", "is_current"]


def build_change_condition(
    old: str, new: str, attributes: Sequence[str], *, null_safe: bool
) -> str:
    """Build a SQL predicate for whether two structs differ. Unless ``null_safe``, skip attributes null in either."""
    comparison = "IS DISTINCT FROM" if null_safe else "!="
    return (
        "("
        + " OR ".join(f"{old}.{name} {comparison} {new}.{name}" for name in attributes)
        + ") IS TRUE"
    )


def open_versions(
    sightings: DataFrame, key: str, attributes: Sequence[str]
) -> DataFrame:
    """Convert each row to a current version, valid from its ``landed_at``."""
    validity_exprs = (
        "landed_at AS valid_from",
        f"{OPEN_VALID_TO} AS valid_to",
        "1 AS is_current",
    )
    return sightings.selectExpr(key, *attributes, *validity_exprs)


def merge_history(
    history: DataFrame,
    updates: DataFrame,
    key: str,
    attributes: Sequence[str],
    *,
    null_safe: bool = True,
    restamp_closed: bool = False,
) -> DataFrame:
    """Merge one load into an SCD Type 2 history with a single join.

    An update that differs from the current version closes it and opens a new one. With ``restamp_closed``, every
    closed version that differs also has its ``valid_to`` set to the load timestamp; otherwise closed versions bypass
    the join. Existing versions with a null key always bypass it.
    """
    merge_filter = (
        f"{key} IS NOT NULL"
        if restamp_closed
        else f"{key} IS NOT NULL AND is_current = 1"
    )
    version_sql = f"struct({', '.join([*attributes, *VALIDITY_COLUMNS])})"
    old = history.filter(merge_filter).selectExpr(key, f"{version_sql} AS old")
    new = open_versions(updates, key, attributes).selectExpr(
        key, f"{version_sql} AS new"
    )
    changed = expr(
        f"new IS NOT NULL AND {build_change_condition('old', 'new', attributes, null_safe=null_safe)}"
    )
    closed_version = (
        col("old")
        .withField("valid_to", col("new.valid_from"))
        .withField("is_current", lit(0))
    )
    existing_version = when(col("changed"), closed_version).otherwise(col("old"))
    inserted_version = expr(
        "CASE WHEN old IS NULL OR (changed AND old.is_current = 1) THEN new END"
    )
    merged = (
        old.join(new, key, "full")
        .withColumn("changed", changed)
        .select(
            key, explode(array(existing_version, inserted_version)).alias("version")
        )
        .filter("version IS NOT NULL")
        .select(key, "version.*")
    )
    return merged.unionByName(history.filter(f"NOT ({merge_filter})"))


def history_from_sightings(
    sightings: DataFrame, key: str, attributes: Sequence[str]
) -> DataFrame:
    """Build the full history in one pass, equivalent to applying ``merge_history`` to each load in order."""
    key_window = Window.partitionBy(key).orderBy("landed_at")
    attribute_struct = expr(f"struct({', '.join(attributes)})")
    return (
        sightings.withColumn(
            "repeated",
            attribute_struct.eqNullSafe(lag(attribute_struct).over(key_window)),
        )
        .filter("NOT repeated")
        .withColumn("superseded_at", lead("landed_at").over(key_window))
        .selectExpr(
            key,
            *attributes,
            "landed_at AS valid_from",
            f"nvl(superseded_at, {OPEN_VALID_TO}) AS valid_to",
            "int(superseded_at IS NULL) AS is_current",
        )
    )


def restamped_history_from_sightings(
    sightings: DataFrame, key: str, attributes: Sequence[str]
) -> DataFrame:
    """Build in one pass the result of applying ``merge_history(null_safe=False, restamp_closed=True)`` to each load.

    Equality that ignores nulls is not transitive, so each snapshot must be compared with the version current at the
    time, not with the previous snapshot. A version ends at the latest subsequent snapshot that differs from it.
    """
    open_condition = build_change_condition(
        "element_at(versions, -1)", "seen", attributes, null_safe=False
    )
    close_condition = build_change_condition(
        "version", "seen", attributes, null_safe=False
    )
    versions_sql = f"""aggregate(
        timeline, slice(timeline, 1, 1), (versions, seen) -> if({open_condition}, concat(versions, array(seen)), versions))"""
    ended_at_sql = f"array_max(filter(timeline, seen -> seen.landed_at > version.landed_at AND {close_condition}).landed_at)"
    return (
        sightings.groupBy(key)
        .agg(
            expr(
                f"sort_array(collect_list(struct(landed_at, {', '.join(attributes)}))) AS timeline"
            )
        )
        .selectExpr(key, "timeline", f"explode_outer({versions_sql}) AS version")
        .selectExpr(key, "version.*", f"{ended_at_sql} AS ended_at")
        .selectExpr(
            key,
            *attributes,
            "landed_at AS valid_from",
            f"coalesce(ended_at, {OPEN_VALID_TO}) AS valid_to",
            "int(ended_at IS NULL) AS is_current",
        )
    )
