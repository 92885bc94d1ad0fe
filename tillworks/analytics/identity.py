"""Detect potential duplicate accounts by shared contact details or fuzzy name matching."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, explode, expr, lit, nullif, when

from tillworks.functions.text import INVALID_PHONE, ascii_lower
from tillworks.operators.components import connected_components, links_by_shared_value
from tillworks.operators.lookup import lane_join, lookup, pairing_salt_count
from tillworks.operators.similarity import similar_texts
from tillworks.plans.customers import read_archived_customers, clean_customer_records
from tillworks.scratch import materialize, measure


def cluster_accounts(records: DataFrame) -> DataFrame:
    """Return each account's ``cluster_id`` (the cluster's minimum id) and ``cluster_size`` from cleaned customer rows.

    A cluster is a connected component of accounts linked by phone number or case-insensitive email address.
    """
    email = when(col("email").contains("@"), ascii_lower("email"))
    phone = nullif("phone", lit(INVALID_PHONE))
    contacts = explode(array(email, phone))
    account_contacts = materialize(
        records.filter("customer_id IS NOT NULL").select(
            "customer_id", contacts.alias("contact")
        )
    )
    components = connected_components(links_by_shared_value(account_contacts))
    accounts = lookup(
        account_contacts.selectExpr("customer_id AS node").distinct(), node=components
    )
    cluster_sizes = components.rows.groupBy(col("component").alias("cluster_id")).agg(
        expr("count(*) + 1 AS cluster_size")
    )
    clustered = accounts.selectExpr(
        "node AS customer_id", "coalesce(component, node) AS cluster_id"
    )
    return lookup(clustered, cluster_id=measure(cluster_sizes)).fillna(
        {"cluster_size": 1}
    )


def find_similar_accounts(customers: DataFrame) -> DataFrame:
    """Return customer pairs with the same postal code and cleaned names within edit distance 2, ignoring case.

    Fuzzy matching runs on distinct spellings rather than customers. Accounts are joined back only to confirmed
    matches, and spellings shared by many accounts are salted to avoid skew.
    """
    accounts = materialize(
        customers.filter("postal_code IS NOT NULL AND customer_name != ''")
        .selectExpr(
            "customer_id", "postal_code AS block", "lower(customer_name) AS text"
        )
        .selectExpr("*", "block || text AS spelling")
    )
    duplicates = measure(
        accounts.groupBy("spelling", "block").count().filter("count > 1")
    )
    salt_counts = replace(
        duplicates,
        rows=duplicates.rows.select(
            "spelling", pairing_salt_count("count").alias("lanes")
        ),
    )
    similar_spellings = (
        similar_texts(accounts)
        .selectExpr(
            "block",
            "block || text_a AS spelling",
            "block || text_b AS other_spelling",
            "distance",
        )
        .union(duplicates.rows.selectExpr("block", "spelling", "spelling", "0"))
    )
    left_accounts = lookup(
        accounts.selectExpr("spelling", "customer_id AS id_a"), spelling=salt_counts
    ).fillna({"lanes": 1})
    right_accounts = (
        similar_spellings.join(salt_counts.rows, "spelling", "left")
        .fillna({"lanes": 1})
        .join(
            accounts.selectExpr("spelling AS other_spelling", "customer_id AS id_b"),
            "other_spelling",
        )
    )
    return (
        lane_join(left_accounts, right_accounts, ["spelling"], split_by="id_a")
        .filter("distance > 0 OR id_a < id_b")
        .selectExpr(
            "least(id_a, id_b) AS customer_id_a",
            "greatest(id_a, id_b) AS customer_id_b",
            "block AS postal_code",
            "distance",
        )
    )


def customer_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster accounts that are transitively linked by shared email addresses or phone numbers."""
    return cluster_accounts(clean_customer_records(spark, data_dir))


def customer_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of potential duplicate accounts with the same postal code and similar names."""
    return find_similar_accounts(
        read_archived_customers(spark, data_dir, ["customer_name", "postal_code"])
    )
