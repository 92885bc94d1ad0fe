"""Diagnostics for report anomalies: ``unknown`` profit, null years, inflated totals and late-arriving data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    datediff,
    expr,
    lit,
    regexp_replace,
    trim,
    trunc,
    year,
)

from tillworks.functions.dates import day_first_date, utc_date
from tillworks.functions.evaluation import evaluate_once
from tillworks.functions.numbers import TOTAL_TYPE, sum_amounts, to_cents
from tillworks.functions.text import ascii_lower
from tillworks.operators.percentiles import summarize_days
from tillworks.plans.customers import clean_customers
from tillworks.plans.orders import filter_dated_lines, type_order_lines
from tillworks.plans.profit import totals_per_customer_version
from tillworks.sources.deliveries import RAW_CUSTOMERS, RAW_ORDERS, RAW_PRODUCTS

# Source date formats that silver rejects, each with a regex and replacement that convert it to day/month/year.
DATE_REPAIRS = {
    "stray_white_space": (r"\A\s*(\d+)/(\d+)/(\d+)\s*\z", "$1/$2/$3"),
    "year_first": (r"\A(\d{4})-(\d+)-(\d+)\z", "$3/$2/$1"),
    "two_digit_year": (r"\A(\d+)/(\d+)/(\d\d)\z", "$1/$2/20$3"),
    "month_first": (r"\A(\d+)/(\d+)/(\d{4})\z", "$2/$1/$3"),
}


def find_orphan_keys(
    lines: DataFrame, raw_products: DataFrame, raw_customers: DataFrame
) -> DataFrame:
    """Find product and customer ids on typed lines that silver lacks, with their ``cause``, line count and profit."""
    join_keys = ["dimension", "id"]
    source_ids = (
        raw_products.selectExpr(
            "'product' AS dimension", "product_id AS id", "true AS known"
        )
        .union(
            clean_customers(raw_customers).selectExpr(
                "'customer'", "customer_id", "true"
            )
        )
        .union(raw_customers.selectExpr("'customer'", "customer_id", "false"))
        .groupBy(join_keys)
        .agg(bool_or("known").alias("known"))
    )
    normalized_id = ascii_lower(trim("id")).alias("folded")
    normalized_known_ids = (
        source_ids.filter("known")
        .select("dimension", normalized_id, lit(True).alias("has_lookalike"))
        .distinct()
    )
    cause_sql = """CASE
        WHEN id IS NULL THEN 'null_id'
        WHEN NOT known THEN 'dropped_by_cleaning'
        WHEN has_lookalike THEN 'case_or_blanks'
        ELSE 'never_delivered' END"""
    return (
        lines.selectExpr(
            "stack(2, 'product', product_id, 'customer', customer_id) AS (dimension, id)",
            "profit",
        )
        .groupBy(join_keys)
        .agg(
            count("*").alias("line_count"), sum_amounts("profit").alias("total_profit")
        )
        .join(source_ids, join_keys, "left")
        .filter("known IS NOT TRUE")
        .select("*", normalized_id)
        .join(normalized_known_ids, ["dimension", "folded"], "left")
        .selectExpr(*join_keys, f"{cause_sql} AS cause", "line_count", "total_profit")
    )


def diagnose_undated_lines(raw_lines: DataFrame) -> DataFrame:
    """Summarize raw lines without a valid order date by ``cause`` and by the year of the repaired date.

    The cause is ``missing``, the first ``DATE_REPAIRS`` entry that yields a date, or ``not_a_date`` otherwise. Lines
    are pre-aggregated by date string, so each distinct value is checked only once.
    """
    repaired_dates = {
        cause: day_first_date(regexp_replace("order_date", *repair))
        for cause, repair in DATE_REPAIRS.items()
    }
    when_clauses = " ".join(
        f"WHEN {cause} IS NOT NULL THEN '{cause}'" for cause in DATE_REPAIRS
    )
    cause_sql = f"CASE WHEN coalesce(trim(order_date), '') = '' THEN 'missing' {when_clauses} ELSE 'not_a_date' END"
    return (
        raw_lines.groupBy("order_date")
        .agg(count("*").alias("lines"), F.sum(to_cents(col("profit"))).alias("profit"))
        .withColumn("accepted", evaluate_once(day_first_date("order_date")))
        .filter("accepted IS NULL")
        .withColumns(repaired_dates)
        .groupBy(
            expr(cause_sql).alias("cause"),
            year(coalesce(*DATE_REPAIRS)).alias("probable_year"),
        )
        .agg(
            F.sum("lines").alias("line_count"),
            sum_amounts("profit").alias("total_profit"),
            F.min("order_date").alias("example"),
        )
    )


def arrival_delays(lines: DataFrame) -> DataFrame:
    """Summarize days from order date to UTC landing date of typed lines by order month, excluding negative delays."""
    delays = filter_dated_lines(lines).select(
        trunc("order_date", "month").alias("order_month"),
        datediff(utc_date("landed_at"), "order_date").alias("days"),
    )
    return summarize_days(delays.filter("days >= 0"), ["order_month"])


def reconcile_profit(lines: DataFrame, gold_totals: DataFrame) -> DataFrame:
    """Reconcile the yearly count and profit of typed lines against the ``profit_totals`` derived from them."""
    bronze = lines.groupBy(year("order_date").alias("year")).agg(
        count("*").alias("bronze_lines"),
        expr("count_if(profit IS NULL) AS lines_without_profit"),
        sum_amounts("profit").alias("bronze_profit"),
    )
    gold = gold_totals.groupBy(col("year").alias("gold_year")).agg(
        F.sum("line_count").alias("silver_rows"),
        sum_amounts("total_profit").alias("gold_profit"),
    )
    return bronze.join(gold, expr("year <=> gold_year")).selectExpr(
        "year",
        "bronze_lines",
        "lines_without_profit",
        "silver_rows",
        "bronze_profit",
        "gold_profit",
        f"CAST(gold_profit - bronze_profit AS {TOTAL_TYPE}) AS overcount",
    )


def orphan_order_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report product and customer ids on order lines that are missing from silver, with cause and affected profit."""
    products = RAW_PRODUCTS.read(spark, data_dir)
    customers = RAW_CUSTOMERS.read(spark, data_dir)
    return find_orphan_keys(type_order_lines(spark, data_dir), products, customers)


def unusable_order_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diagnose why lines have a null year in reports and which year their profit probably belongs to."""
    return diagnose_undated_lines(RAW_ORDERS.read(spark, data_dir))


def order_arrival_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report arrival delays in days per order month, showing how long late data keeps changing monthly totals."""
    return arrival_delays(type_order_lines(spark, data_dir))


def profit_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile yearly bronze line counts and profit against silver and gold, which fan out by customer version."""
    return reconcile_profit(
        type_order_lines(spark, data_dir), totals_per_customer_version(spark, data_dir)
    )
