"""Weighted logistic regression for binary classification."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_insert,
    array_repeat,
    col,
    concat,
    exp,
    expr,
    lit,
    pmod,
    zeroifnull,
)

from tillworks.scratch import materialize

NUM_HASH_FEATURES = 1024
MAX_ITERATIONS = 25


def fit_logistic_regression(
    train_df: DataFrame,
    numeric_cols: Sequence[str],
    categorical_cols: Sequence[str] = (),
) -> Column:
    """Fit a model on rows with a boolean ``label`` and a ``weight``, and return the positive-class probability.

    The result is a plain expression over the feature columns, so scoring builds no vectors. Duplicate examples are
    aggregated first, so each optimizer iteration reads only distinct rows. Categorical features are hashed into a
    fixed number of buckets, and null numeric features are treated as 0. If either class is absent, no model is
    fitted and the result is the Laplace-smoothed positive rate.
    """
    observation = Observation()
    aggregated = train_df.groupBy(
        *numeric_cols, *categorical_cols, col("label").cast("int")
    ).agg(F.sum("weight").alias("weight"))
    metrics = expr("sum(weight * label) AS positive"), expr("sum(weight) AS total")
    aggregated = materialize(aggregated.observe(observation, *metrics))
    positive_weight, total_weight = (
        observation.get[name] or 0 for name in ("positive", "total")
    )
    if positive_weight in (0, total_weight):
        return lit((positive_weight + 1) / (total_weight + 2))

    numeric_values = [zeroifnull(col(name).cast("double")) for name in numeric_cols]
    buckets = [pmod(F.hash(name), NUM_HASH_FEATURES) for name in categorical_cols]
    one_hot = [
        array_insert(array_repeat(lit(0.0), NUM_HASH_FEATURES - 1), bucket + 1, 1.0)
        for bucket in buckets
    ]
    features = array_to_vector(concat(array(numeric_values), *one_hot))
    estimator = LogisticRegression(
        weightCol="weight", regParam=1e-4, maxIter=MAX_ITERATIONS, tol=1e-4
    )
    model = estimator.fit(aggregated.withColumn("features", features))

    coefs = model.coefficients.toArray()
    categorical_coefs = coefs[len(numeric_values) :].reshape(
        len(buckets), NUM_HASH_FEATURES
    )
    terms = [
        *(float(coef) * value for coef, value in zip(coefs, numeric_values)),
        *(
            lit(bucket_coefs)[bucket]
            for bucket_coefs, bucket in zip(categorical_coefs, buckets)
        ),
    ]
    return 1 / (1 + exp(-sum(terms, lit(model.intercept))))
