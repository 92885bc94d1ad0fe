"""Registry of named queries over a delivery archive. Each takes ``(spark, data_dir)`` and returns a DataFrame."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tillworks.analytics import baskets, estimates, fulfilment, identity, people, sales
from tillworks.analytics import customers as customer_value
from tillworks.jobs import (
    bronze,
    catalog,
    customer_history,
    erasure,
    full_run,
    order_ledger,
    silver_replay,
)
from tillworks.models import (
    anomalies,
    categories,
    churn,
    losses,
    recommendations,
    segments,
    trends,
)
from tillworks.plans import customers, orders, products
from tillworks.quality import merges, order_files, order_lines, profiles, quarantine
from tillworks.streaming import dimensions as dimension_streams
from tillworks.streaming import orders as order_streams

Query = Callable[[SparkSession, str], DataFrame]

TOPICS: dict[str, list[Query]] = {
    "History": [
        customer_history.customer_history_null_safe,
        customer_history.customer_history_backdated_load,
        customers.current_customers,
        customers.customers_as_of_date,
        customers.customer_change_log,
        products.dedupe_products,
        products.product_price_history,
        orders.orders_with_current_attributes,
        orders.orders_with_customer_as_of,
    ],
    "Data quality": [
        order_files.order_file_audit,
        order_files.infer_order_file_schema,
        profiles.bronze_column_profile,
        profiles.customer_cleaning_audit,
        quarantine.quarantine_order_lines,
        order_lines.orphan_order_keys,
        order_lines.unusable_order_dates,
        order_lines.order_arrival_delays,
        order_lines.profit_reconciliation,
        merges.product_upsert_audit,
        merges.customer_merge_preview,
        merges.customer_history_overlaps,
    ],
    "Sales": [
        sales.profit_year_over_year,
        sales.daily_profit_running,
        sales.loss_making_products,
        sales.profit_by_discount,
        sales.revenue_against_list_price,
        fulfilment.shipping_delay_by_mode,
        fulfilment.order_totals,
        baskets.products_bought_together,
        baskets.product_copurchase_rank,
        baskets.frequent_sub_category_sets,
    ],
    "Customers": [
        customer_value.top_customers_per_year,
        customer_value.customer_profit_concentration,
        customer_value.customer_rfm_scores,
        customer_value.customer_cohort_profit,
        customer_value.profit_by_segment_then_and_now,
        customer_value.customer_name_collisions,
        identity.customer_near_duplicates,
        identity.customer_identity_clusters,
        people.customer_golden_records,
        people.customer_golden_ids,
        people.profit_by_person,
    ],
    "Estimates and samples": [
        estimates.approx_distinct_customers,
        estimates.approx_profit_quantiles,
        estimates.approx_heavy_order_keys,
        estimates.audit_sample_of_orders,
    ],
    "Models": [
        trends.discount_margin_regression,
        trends.monthly_profit_forecast,
        losses.loss_line_classifier,
        churn.customer_churn_scores,
        categories.product_category_from_name,
        segments.customer_value_segments,
        recommendations.product_recommendations,
        anomalies.order_line_anomaly_scores,
    ],
}

QUERIES: dict[str, Query] = {
    query.__name__: query for queries in TOPICS.values() for query in queries
}
