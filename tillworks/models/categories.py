"""Predict a product's category from its name."""

from __future__ import annotations

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, StringIndexer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, lower, regexp_extract_all

from tillworks.plans.products import archived_products
from tillworks.scratch import materialize

NUM_HASH_FEATURES = 1 << 15
SMOOTHING = 0.1
SPLIT_ROLE_SQL = "CASE WHEN category IS NULL THEN 'missing' WHEN right(product_id, 1) IN ('0', '5') THEN 'test' ELSE 'train' END"


def suggest_categories(products: DataFrame) -> DataFrame:
    """Return a ``predicted_category`` for every named product, using naive Bayes on the name's tokens only.

    ``role`` is ``missing`` for products without a category and ``test`` for ids ending in 0 or 5. Both are excluded
    from training, so the test rows serve as a holdout set for estimating accuracy on the missing ones.
    """
    tokens = regexp_extract_all(lower("product_name"), lit(r"(\p{L}+)"))
    dataset = materialize(
        products.dropna(subset=["product_id", "product_name"]).select(
            "product_id",
            expr(SPLIT_ROLE_SQL).alias("role"),
            "category",
            tokens.alias("words"),
        )
    )
    dataset = HashingTF(
        inputCol="words",
        outputCol="features",
        numFeatures=NUM_HASH_FEATURES,
        binary=True,
    ).transform(dataset)
    train_df = dataset.filter("role = 'train'")

    indexer = StringIndexer(inputCol="category", outputCol="label").fit(train_df)
    predicted_category = lit(None).cast("string")
    if indexer.labels:
        dataset = (
            NaiveBayes(smoothing=SMOOTHING)
            .fit(indexer.transform(train_df))
            .transform(dataset)
        )
        predicted_category = lit(indexer.labels)[col("prediction").cast("int")]
    return dataset.select(
        "product_id", "role", "category", predicted_category.alias("predicted_category")
    )


def product_category_from_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each product's category from its name, so uncategorised products need not be reported as unknown."""
    return suggest_categories(
        archived_products(spark, data_dir, ["category", "product_name"])
    )
