"""Tests for the models: holdout accuracy, data leakage and edge cases."""

from __future__ import annotations

from collections import Counter, defaultdict
from datetime import date
from random import Random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, when

from tests.comparing import assert_same_rows, get_column_values, run_sql_spec
from tillworks.models.anomalies import order_line_anomaly_scores, score_lines
from tillworks.models.categories import product_category_from_name, suggest_categories
from tillworks.models.churn import CHURN_CUTOFF, customer_churn_scores, predict_churn
from tillworks.models.losses import LOSS_CUTOFF, loss_line_classifier, predict_losses
from tillworks.models.recommendations import (
    RECOMMENDATION_CUTOFF,
    product_recommendations,
    recommend,
)
from tillworks.models.segments import assign_segments, customer_value_segments
from tillworks.models.trends import forecast_next_year
from tillworks.plans.orders import type_order_lines
from tillworks.plans.products import archived_products
from tillworks.scratch import measure
from tillworks.sources.deliveries import RAW_ORDERS

parametrize_archives = pytest.mark.parametrize("archive_name", ["sample", "awkward"])


@pytest.fixture
def data_dir(request, archive_name) -> str:
    return request.getfixturevalue(archive_name)


@pytest.fixture
def dated_lines(data_dir) -> list[dict]:
    return [
        line
        for line in run_sql_spec("type_order_lines", data_dir).to_pylist()
        if line["order_date"]
    ]


def area_under_roc(labels: pd.Series, scores: pd.Series) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


@parametrize_archives
def test_loss_classifier_scores_every_holdout_line(
    spark, data_dir, archive_name, dated_lines
):
    scored = loss_line_classifier(spark, data_dir).toArrow()
    expected = [
        (
            line["row_id"],
            line["order_id"],
            line["product_id"],
            line["order_date"],
            line["profit"] < 0,
        )
        for line in dated_lines
        if line["order_date"] >= LOSS_CUTOFF and line["profit"] is not None
    ]
    assert_same_rows(scored.drop_columns("loss_probability"), expected)
    pdf = scored.to_pandas()
    assert pdf.loss_probability.between(0, 1).all()
    if archive_name == "sample":
        assert area_under_roc(pdf.is_loss, pdf.loss_probability) >= 0.85


def test_holdout_profits_do_not_leak_into_loss_probabilities(spark, sample):
    lines_df = type_order_lines(spark, sample)
    products_df = archived_products(spark, sample)
    profit = col("profit")
    flipped_df = lines_df.withColumn(
        "profit", when(col("order_date") >= LOSS_CUTOFF, -profit).otherwise(profit)
    )
    original_scores, flipped_scores = (
        get_column_values(
            predict_losses(df, products_df, LOSS_CUTOFF), "loss_probability"
        )
        for df in (lines_df, flipped_df)
    )
    assert sorted(original_scores) == pytest.approx(sorted(flipped_scores), abs=1e-6)


@parametrize_archives
def test_churn_model_scores_every_customer_with_orders_before_cutoff(
    spark, data_dir, archive_name, dated_lines
):
    dates_by_customer = defaultdict(set)
    for line in dated_lines:
        dates_by_customer[line["customer_id"]].add(line["order_date"])
    expected = [
        (
            customer,
            max(prior_dates),
            not any(0 <= (day - CHURN_CUTOFF).days < 180 for day in order_dates),
        )
        for customer, order_dates in dates_by_customer.items()
        if customer is not None
        and (prior_dates := [day for day in order_dates if day < CHURN_CUTOFF])
    ]
    scored = customer_churn_scores(spark, data_dir).toArrow()
    assert_same_rows(scored.drop_columns("churn_probability"), expected)
    pdf = scored.to_pandas()
    assert pdf.churn_probability.between(0, 1).all()
    if archive_name == "sample":
        assert area_under_roc(pdf.churned, pdf.churn_probability) >= 0.75


def test_lines_on_or_after_cutoff_do_not_leak_into_churn_probabilities(spark, sample):
    lines_df = type_order_lines(spark, sample)
    full_data_scores, pre_cutoff_scores = (
        get_column_values(
            predict_churn(df, CHURN_CUTOFF, 180).orderBy("customer_id"),
            "churn_probability",
        )
        for df in (lines_df, lines_df.where(col("order_date") < CHURN_CUTOFF))
    )
    assert full_data_scores == pytest.approx(pre_cutoff_scores, abs=1e-6)


def test_category_classifier_meets_holdout_accuracy_threshold(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    pdf = product_category_from_name(spark, data_dir).toPandas()
    products_pdf = (
        run_sql_spec("silver_products_upsert", data_dir)
        .to_pandas()
        .dropna(subset=["product_id", "product_name"])
    )
    assert sorted(pdf.product_id) == sorted(products_pdf.product_id)
    assert set(pdf.predicted_category) <= set(pdf[pdf.role == "train"].category)
    holdout_pdf = pdf[pdf.role == "test"]
    assert (
        len(holdout_pdf) >= 1000
        and (holdout_pdf.predicted_category == holdout_pdf.category).mean() >= 0.7
    )


def test_category_classifier_ignores_case_and_excludes_holdout_from_training(frame):
    products_df = frame(
        "product_id string, category string, product_name string",
        [
            ("1", "Garden", "Steel Rake"),
            ("2", "Audio", "Steel Cable"),
            ("5", "Secret", "steel RAKE"),
            ("10", None, "CABLE, 2 m"),
            ("3", "Garden", None),
            (None, "Garden", "Rake"),
        ],
    )
    expected = [
        ("1", "train", "Garden"),
        ("2", "train", "Audio"),
        ("5", "test", "Garden"),
        ("10", "missing", "Audio"),
    ]
    assert_same_rows(suggest_categories(products_df).drop("category"), expected)
    assert get_column_values(
        suggest_categories(products_df.where("product_id = '5'")), "predicted_category"
    ) == [None]


@parametrize_archives
def test_five_segments_explain_most_of_the_variance(spark, data_dir, archive_name):
    segmented = customer_value_segments(spark, data_dir).toArrow()
    assert_same_rows(
        segmented.drop_columns("segment"),
        run_sql_spec("customer_rfm_scores", data_dir).select(range(4)),
    )
    pdf = segmented.to_pandas()
    feature_cols = ["recency_days", "order_count", "total_profit"]
    assert (
        pdf.segment.between(0, 4).all()
        and (pdf.groupby(feature_cols).segment.nunique() == 1).all()
    )
    if archive_name == "sample":
        features = pdf[feature_cols].astype(float)
        log_features = np.sign(features) * np.log1p(features.abs())
        standardized = (log_features - log_features.mean()) / log_features.std(ddof=0)
        residuals = standardized - standardized.groupby(pdf.segment).transform("mean")
        assert (residuals**2).sum().sum() <= 0.35 * (standardized**2).sum().sum()


def test_segmentation_handles_fewer_distinct_customers_than_segments(frame):
    rfm_rows = [(1, 1, 5), (1, 1, 5), (9, 1, 5)]
    rfm_df = frame(
        "recency_days int, order_count bigint, total_profit decimal(30,2)", rfm_rows
    )
    segment, duplicate_segment, other_segment = get_column_values(
        assign_segments(rfm_df, 5).orderBy("recency_days"), "segment"
    )
    assert segment == duplicate_segment != other_segment


@parametrize_archives
def test_recommendations_are_complete_exclude_purchases_and_beat_popularity_baseline(
    spark, request, data_dir, archive_name, dated_lines
):
    if archive_name == "awkward":
        request.getfixturevalue("as_if_huge")
    train_purchases = defaultdict(set)
    holdout_purchases = set()
    for line in dated_lines:
        customer, product = line["customer_id"], line["product_id"]
        if line["order_date"] >= RECOMMENDATION_CUTOFF:
            holdout_purchases.add((customer, product))
        elif None not in (customer, product):
            train_purchases[customer].add(product)
    buyer_counts = Counter(
        product for products in train_purchases.values() for product in products
    )

    recommended = defaultdict(list)
    for customer, rank, product in sorted(
        product_recommendations(spark, data_dir).collect()
    ):
        assert rank == len(recommended[customer]) + 1
        recommended[customer].append(product)
    assert set(recommended) <= set(train_purchases)
    for customer, products in train_purchases.items():
        candidates = set(buyer_counts) - products
        assert (
            len(candidates.intersection(recommended[customer]))
            == len(recommended[customer])
            == min(10, len(candidates))
        )

    if archive_name == "sample":
        popular = sorted(
            buyer_counts, key=lambda product: (-buyer_counts[product], product)
        )
        baseline = {
            customer: [p for p in popular if p not in products][:10]
            for customer, products in train_purchases.items()
        }
        hits, baseline_hits = (
            sum(
                (customer, product) in holdout_purchases
                for customer in train_purchases
                for product in rankings[customer]
            )
            for rankings in (recommended, baseline)
        )
        assert hits > baseline_hits


@pytest.mark.usefixtures("as_if_huge")
def test_recommendations_match_brute_force_scoring_for_fixed_communities(
    frame, monkeypatch
):
    rng = Random(9)
    communities = {f"P{i}": i % 5 for i in range(40)}
    sizes = [40, 38, *rng.choices(range(1, 12), k=60)]
    products_by_customer = {
        f"C{i}": set(rng.sample(list(communities), size))
        for i, size in enumerate(sizes)
    }
    purchases = [
        (customer, product)
        for customer, products in products_by_customer.items()
        for product in products
    ]
    buyer_counts = Counter(product for _, product in purchases)
    community_purchases = Counter(communities[product] for _, product in purchases)

    def score_product(purchased: set[str], product: str) -> float:
        affinity = (
            sum(communities[other] == communities[product] for other in purchased) - 1
        )
        community_score = affinity * (
            buyer_counts[product] / community_purchases[communities[product]]
        )
        return max(
            community_score, len(purchased) * (buyer_counts[product] / len(purchases))
        )

    expected = [
        (customer, rank, product)
        for customer, products in products_by_customer.items()
        for rank, product in enumerate(
            sorted(
                set(communities) - products,
                key=lambda p: (-score_product(products, p), p),
            ),
            1,
        )
        if rank <= 3
    ]
    communities_df = frame(
        "item string, degree bigint, community bigint",
        [(p, buyer_counts[p], communities[p]) for p in communities],
    )
    monkeypatch.setattr(
        "tillworks.models.recommendations.item_communities",
        lambda *_: measure(communities_df),
    )
    lines_df = frame(
        "customer_id string, product_id string",
        [*purchases, *purchases[:9], (None, "P1"), ("C1", None)],
    )
    assert_same_rows(recommend(lines_df, count=3), expected)


@pytest.mark.parametrize("first_year", [2022, 2023])
def test_forecast_matches_numpy_least_squares_fit(frame, first_year):
    rng = Random(6)
    num_months = 12 * (2025 - first_year)
    profits = [rng.choice([0, rng.randrange(-500, 5000)]) for _ in range(num_months)]
    rows = [
        ("P", date(first_year + t // 12, t % 12 + 1, 9), profit)
        for t, profit in enumerate(profits)
        if profit
    ]
    lines_df = frame(
        "product_id string, order_date date, profit decimal(20,2)",
        [*rows, ("P", date(2025, 1, 1), 99)],
    )
    products_df = frame(
        "product_id string, category string, sub_category string",
        [("P", "Garden", None)],
    )

    design_matrix = np.array([[t, *np.eye(12)[t % 12]] for t in range(num_months + 12)])
    coefficients = np.linalg.lstsq(design_matrix[:num_months], profits, rcond=None)[0]
    forecast_pdf = (
        forecast_next_year(lines_df, products_df, first_year, 2024)
        .orderBy("month")
        .toPandas()
    )
    assert list(forecast_pdf.forecast_profit) == pytest.approx(
        design_matrix[num_months:] @ coefficients
    )
    assert list(forecast_pdf.monthly_trend) == pytest.approx([coefficients[0]] * 12)


def test_flags_exactly_the_injected_anomalies_with_correct_signal(frame):
    rng = Random(7)

    def make_line(**overrides: object) -> dict:
        quantity = rng.randint(1, 5)
        discount = rng.choice([0.0, 0.1, 0.2])
        price = 20 * quantity * (1 - discount)
        defaults = {
            "quantity": quantity,
            "discount": discount,
            "price": price,
            "profit": price - 12 * quantity,
        }
        return {"product_id": "P", **defaults, **overrides}

    anomalies = [
        make_line(order_id="price", price=40_000.0, profit=16_000.0),
        make_line(order_id="cost", profit=1e20),
        make_line(
            order_id="quantity",
            quantity=9000,
            discount=0.0,
            price=180_000.0,
            profit=72_000.0,
        ),
        make_line(order_id="cost", price=10.0, profit=1e15, discount=None),
        make_line(order_id="profit", price=None, profit=1e15),
        make_line(order_id="profit", price=0.0, profit=-1e15, product_id=None),
        make_line(order_id="not_finite", price=float("nan")),
        *(
            make_line(order_id="not_finite", profit=float(value))
            for value in ("nan", "inf", "-inf")
        ),
    ]
    unmatched_lines = [make_line(product_id="unlisted") for _ in range(30)]
    benign_lines = [
        {},
        *unmatched_lines,
        make_line(profit=None),
        make_line(product_id="unknown"),
    ]
    lines_df = frame(
        RAW_ORDERS.fields,
        [*anomalies, *benign_lines, *(make_line() for _ in range(300))],
    )
    products_df = frame(
        "product_id string, sub_category string, price_per_product decimal(10,2)",
        [("P", "Tools", 20)],
    )
    flagged_df = (
        score_lines(lines_df, products_df)
        .where("is_anomaly")
        .select("order_id", "main_signal")
    )
    assert_same_rows(
        flagged_df, [(line["order_id"], line["order_id"]) for line in anomalies]
    )


@parametrize_archives
def test_every_line_gets_a_finite_anomaly_score(spark, data_dir, archive_name):
    scored = order_line_anomaly_scores(spark, data_dir).toArrow()
    assert_same_rows(
        scored.select(list(RAW_ORDERS.fields)), RAW_ORDERS.read(spark, data_dir)
    )
    pdf = scored.to_pandas()
    assert np.isfinite(pdf.anomaly_score).all()
    if archive_name == "sample":
        outliers_pdf = pdf[(pdf.discount > 2) | (pdf.profit.abs() >= 1e15)]
        assert (
            len(outliers_pdf)
            and outliers_pdf.is_anomaly.all()
            and pdf.is_anomaly.mean() < 0.05
        )
