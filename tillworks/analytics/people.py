"""Entity resolution: match accounts that belong to the same person and merge them into a golden record.

A *blocking key* is an email address, a phone number, a postal address, or a pair of these. A shared key alone is not
a match, since families share addresses and colleagues share phone numbers, so each key is weighted by the number of
dissimilar names that use it. Two accounts match, directly or transitively, if

* their ids differ only in case or surrounding spaces, or
* they share a key whose dissimilar names are within the household limit, and their names are equal, or
* they share a key with no dissimilar names, and their names differ only by a typo, or
* they share an email address and a second attribute, and that pair's names are within the household limit.

Accounts that share only a high-frequency value therefore need a second attribute that makes the composite key rare.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    expr,
    lower,
    regexp_replace,
    when,
)

from tillworks.analytics.customers import aggregate_profit_by_customer
from tillworks.functions.numbers import sum_amounts
from tillworks.functions.text import INVALID_PHONE, UNKNOWN
from tillworks.operators.components import connected_components, links_by_shared_value
from tillworks.operators.lookup import lookup
from tillworks.operators.similarity import similar_texts
from tillworks.plans.customers import clean_customer_records
from tillworks.plans.orders import type_order_lines
from tillworks.scratch import SizedDataFrame, materialize, measure

# Columns that a golden record takes from the same source row, keyed by the attribute that drives the selection.
ATTRIBUTE_GROUPS = {
    "customer_name": ["customer_name"],
    "email": ["email"],
    "phone": ["phone"],
    "address": ["address", "city", "state", "postal_code", "region", "country"],
    "segment": ["segment"],
}

# SQL predicates that are true when a cleaned value is informative rather than a placeholder for missing data.
INFORMATIVE_VALUE_CONDITIONS = {
    "customer_name": f"customer_name NOT IN ('', '{UNKNOWN}')",
    "email": "contains(email, '@')",
    "phone": f"phone != '{INVALID_PHONE}'",
    "address": "contains(trim(address), ' ')",
    "segment": "segment != ''",
}

MAX_NAMES_PER_HOUSEHOLD = 4

# Fuzzy name matching allows one edit per this many letters, up to two edits.
LETTERS_PER_EDIT = 5


def assign_golden_ids(records: DataFrame) -> DataFrame:
    """Add ``golden_id``, the person's minimum account id, to cleaned customer rows. Rows with a null id are dropped."""
    records = materialize(records.filter("customer_id IS NOT NULL"))
    components = connected_components(
        _links(materialize(_build_blocking_keys(records)))
    )
    accounts = lookup(records.withColumn("node", col("customer_id")), node=components)
    return accounts.selectExpr(
        *records.columns, "coalesce(component, node) AS golden_id"
    )


def build_golden_records(resolved_records: DataFrame) -> DataFrame:
    """Build one record per ``golden_id``, ranking each attribute group by informativeness, completeness and recency.

    For names the oldest value is preferred instead, because duplicate accounts tend to introduce misspellings.
    """

    def select_best_values(attribute: str, columns: Sequence[str]) -> Column:
        completeness = " + ".join(f"int({column} IS NOT NULL)" for column in columns)
        time_order = (
            "-unix_micros(landed_at)" if attribute == "customer_name" else "landed_at"
        )
        return expr(
            f"max(struct(({INFORMATIVE_VALUE_CONDITIONS[attribute]}) IS TRUE, {completeness}, {time_order}, {', '.join(columns)}))"
        )

    return (
        resolved_records.groupBy("golden_id")
        .agg(
            count_distinct("customer_id").alias("accounts"),
            F.min("landed_at").alias("first_seen"),
            F.max("landed_at").alias("last_seen"),
            *(
                select_best_values(attribute, columns).alias(f"best_{attribute}")
                for attribute, columns in ATTRIBUTE_GROUPS.items()
            ),
        )
        .selectExpr(
            "golden_id",
            *(
                f"best_{attribute}.{column}"
                for attribute, columns in ATTRIBUTE_GROUPS.items()
                for column in columns
            ),
            "accounts",
            "first_seen",
            "last_seen",
        )
    )


def get_golden_id_mapping(resolved_records: DataFrame) -> DataFrame:
    """Return one ``(customer_id, golden_id)`` row per account from the output of ``assign_golden_ids``."""
    return resolved_records.select("customer_id", "golden_id").distinct()


def aggregate_profit_by_person(
    lines: DataFrame, resolved_records: DataFrame
) -> DataFrame:
    """Return each golden record's name, account count, count of accounts with typed order lines, and total profit."""
    totals = (
        get_golden_id_mapping(resolved_records)
        .join(aggregate_profit_by_customer(lines), "customer_id", "left")
        .groupBy("golden_id")
        .agg(
            count("total_profit").alias("ordering_accounts"),
            sum_amounts("total_profit").alias("total_profit"),
        )
    )
    return (
        build_golden_records(resolved_records)
        .select("golden_id", "customer_name", "accounts")
        .join(totals, "golden_id")
    )


def customer_golden_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one golden record per person, with the number of accounts merged into it."""
    return build_golden_records(
        assign_golden_ids(clean_customer_records(spark, data_dir))
    )


def customer_golden_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each account to its golden record so that orders can be joined to people."""
    return get_golden_id_mapping(
        assign_golden_ids(clean_customer_records(spark, data_dir))
    )


def profit_by_person(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return profit per person. Unlike the report by name, this separates namesakes and merges misspelt duplicates."""
    resolved_records = assign_golden_ids(clean_customer_records(spark, data_dir))
    return aggregate_profit_by_person(
        type_order_lines(spark, data_dir), resolved_records
    )


def _links(blocking_keys: DataFrame) -> DataFrame:
    """Return enough edges between matching accounts to connect all accounts of each person."""
    names = materialize(
        blocking_keys.groupBy("block", "text").agg(F.min("customer_id").alias("holder"))
    )
    block_sizes = measure(
        names.groupBy("block").agg(count("text").alias("names")).filter("names > 1")
    )
    is_typo = (
        f"distance <= greatest(length(text_a), length(text_b)) div {LETTERS_PER_EDIT}"
    )
    typo_pairs = materialize(similar_texts(names).filter(is_typo))
    scored_names = materialize(
        _add_dissimilar_name_counts(names, block_sizes, typo_pairs)
    )

    match_key_expr = (
        "if(coalesce(names, 1) <= names_allowed, block, block || text) AS proof"
    )
    match_keys = (
        lookup(blocking_keys, block=block_sizes)
        .selectExpr("customer_id", match_key_expr)
        .dropna()
    )
    common_keys = scored_names.filter(
        col("unlike") >= MAX_NAMES_PER_HOUSEHOLD
    ).selectExpr("block || text AS proof", "true AS common")
    rare_keys = materialize(
        lookup(match_keys, proof=measure(common_keys))
        .filter("common IS NULL")
        .drop("common")
    )

    # Link similar spellings through one representative account each; the other accounts are already linked to it.
    unambiguous_names = scored_names.filter("unlike = 0").drop("unlike")
    fuzzy_edges = (
        typo_pairs.join(
            unambiguous_names.toDF("block", "text_a", "id_a"), ["block", "text_a"]
        )
        .join(unambiguous_names.toDF("block", "text_b", "id_b"), ["block", "text_b"])
        .select("id_a", "id_b")
    )
    return links_by_shared_value(rare_keys).union(fuzzy_edges)


def _add_dissimilar_name_counts(
    names: DataFrame, block_sizes: SizedDataFrame, typo_pairs: DataFrame
) -> DataFrame:
    """For each name in a block, add the number of other names in that block that differ by more than a typo."""
    similar_names = typo_pairs.selectExpr(
        "block", "explode(array(text_a, text_b)) AS text"
    ).union(names.select("block", "text"))
    name_counts = lookup(
        names.join(similar_names.groupBy("block", "text").count(), ["block", "text"]),
        block=block_sizes,
    )
    return name_counts.selectExpr(
        *names.columns, "coalesce(names, 1) - count AS unlike"
    )


def _build_blocking_keys(records: DataFrame) -> DataFrame:
    """Return the blocking keys per ``customer_id``, with the key hash as ``block`` and the normalized name as ``text``.

    ``names_allowed`` is the maximum number of distinct names for which the key alone counts as a match.
    """

    def normalize(attribute: str) -> Column:
        return when(
            expr(INFORMATIVE_VALUE_CONDITIONS[attribute]),
            lower(regexp_replace(attribute, r"[\s']", "")),
        ).alias(attribute)

    keys_expr = f"""stack(7,
        'id ' || lower(trim(customer_id)), NULL, 1,
        'email and phone ' || email || ' ' || phone, customer_name, {MAX_NAMES_PER_HOUSEHOLD},
        'email and address ' || email || ' ' || address, customer_name, {MAX_NAMES_PER_HOUSEHOLD},
        'phone and address ' || phone || ' ' || address, customer_name, 0,
        'email ' || email, customer_name, 0,
        'phone ' || phone, customer_name, 0,
        'address ' || address, customer_name, 0)"""
    return (
        records.select(
            "customer_id",
            *map(normalize, ["customer_name", "email", "phone", "address"]),
        )
        .distinct()
        .selectExpr("customer_id", f"{keys_expr} AS (clue, text, names_allowed)")
        .filter("clue IS NOT NULL")
        .selectExpr("customer_id", "md5(clue) AS block", "text", "names_allowed")
    )
