"""Deterministic, exact-size stratified sampling that is independent of row order and partitioning."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr, lit

from tillworks.operators.lookup import lookup
from tillworks.operators.repeats import repeat_rows
from tillworks.operators.running import running_sums
from tillworks.scratch import materialize, measure


def stratified_sample(
    df: DataFrame, stratum: str, one_in: int, seed: int = 0
) -> DataFrame:
    """Sample ``k = ceil(n / one_in)`` of each stratum's ``n`` rows without replacement, and add ``weight = n / k``.

    Each row is hashed on its values and its index among its duplicates, and the ``k`` lowest hashes are selected.
    Only hashes below a threshold are ranked. The threshold admits ten standard deviations more than ``k``, so the
    probability of too few candidates is below 1e-20 (Meng, "Scalable simple random sampling and stratified sampling").
    """
    columns = df.columns
    # Null is a valid stratum but would not match in a join, so build a non-null join key.
    stratum_key = expr(f"concat_ws(' ', 'stratum', string({stratum})) AS stratum_key")
    sizes = measure(
        df.groupBy(stratum_key).agg(
            expr("count(*) AS n"), expr(f"ceil(count(*) / {one_in}) AS k")
        )
    )
    distinct_df = (
        df.groupBy(columns).agg(count("*").alias("copies")).select("*", stratum_key)
    )
    candidates = (
        repeat_rows(
            lookup(distinct_df, stratum_key=sizes), times="copies", numbered_as="copy"
        )
        .selectExpr(
            *columns,
            "n",
            "k",
            f"xxhash64({seed}, copy, {', '.join(columns)}) AS ticket",
        )
        .filter("ticket / pow(2, 64) + 0.5 <= (k + 10 * sqrt(k) + 100) / n")
    )
    sort_cols = [col(name) for name in ["ticket", *columns]]
    ranked = running_sums(
        materialize(candidates), sort_cols, per=[stratum], position=lit(1)
    )
    return ranked.filter("position <= k").selectExpr(*columns, "n / k AS weight")
