"""Item co-occurrence operators for market basket analysis.

Nearly all baskets are small, so their item pairs are bounded and can be enumerated directly. A large basket may
contain the whole catalogue, so it is stored as one row per item, and each operator computes exact results for it
without enumerating its pairs.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    col,
    collect_list,
    collect_set,
    desc,
    expr,
    lit,
    monotonically_increasing_id,
    row_number,
    sort_array,
)

from tillworks.operators.lookup import (
    lane_join,
    lookup,
    pairing_salt_count,
    shuffled_lookup,
)
from tillworks.operators.sieve import BloomFilter
from tillworks.scratch import (
    IterationCheckpointer,
    SizedDataFrame,
    materialize,
    measure,
    measure_stored,
)
from tillworks.session import run_concurrently

SMALL_BASKET_ROWS = 32

# Approximate number of partners (co-occurring items) per adjacency list row.
PARTNERS_PER_ROW = 20_000


@dataclass(frozen=True)
class Baskets:
    """Item sets, with separate representations for small and large baskets.

    * ``small``: one array of ``items`` per basket.
    * ``large``: one ``(basket, item)`` row per member; ``large_sizes`` holds each basket's ``basket_size``.
    * ``items``: per ``item``, its basket counts (``baskets`` and ``large_baskets``), its ``weight`` (the total
      number of other members across its baskets), and a unique ID (``number``).
    """

    small: SizedDataFrame
    large: DataFrame
    large_sizes: SizedDataFrame
    items: SizedDataFrame

    @classmethod
    def of(cls, df: DataFrame) -> Baskets:
        """Build from a two-column ``(basket, item)`` DataFrame, ignoring duplicates and nulls."""
        spark = df.sparkSession
        members = df.toDF("basket", "item").dropna()
        large_basket_counts = measure(
            members.groupBy("basket").count().filter(col("count") > SMALL_BASKET_ROWS)
        )
        flagged = lookup(members, basket=large_basket_counts)
        item_sets = (
            flagged.filter("count IS NULL")
            .groupBy("basket")
            .agg(collect_set("item").alias("items"))
        )
        small, large = run_concurrently(
            spark,
            lambda: measure(item_sets.select("items")),
            lambda: materialize(
                flagged.filter("count IS NOT NULL").select("basket", "item").distinct()
            ),
        )
        large_sizes = measure(
            large.groupBy("basket").agg(F.count("*").alias("basket_size"))
        )
        items = (
            small.rows.selectExpr(
                "explode(items) AS item",
                "size(items) AS basket_size",
                "false AS is_large",
            )
            .union(
                lookup(large, basket=large_sizes).selectExpr(
                    "item", "basket_size", "true"
                )
            )
            .groupBy("item")
            .agg(
                expr("count(*) AS baskets"),
                expr("count_if(is_large) AS large_baskets"),
                expr("sum(basket_size - 1) AS weight"),
            )
        )
        return cls(
            small,
            large,
            large_sizes,
            measure(items.withColumn("number", monotonically_increasing_id())),
        )

    @property
    def count(self) -> int:
        return self.small.row_count + self.large_sizes.row_count

    def small_partners(self) -> DataFrame:
        """Return each ``item`` of each multi-item small basket, with the remaining members in the array ``others``."""
        members = self.small.rows.filter("size(items) > 1").selectExpr(
            "explode(items) AS item", "items"
        )
        return members.selectExpr("item", "array_remove(items, item) AS others")

    def largest_of_each_item(self, top_n: int) -> DataFrame:
        """Return ``(item, basket, basket_size)`` for each item's ``top_n`` large baskets by size."""
        size_window = Window.partitionBy("item").orderBy(desc("basket_size"), "basket")
        ranked = lookup(self.large, basket=self.large_sizes).withColumn(
            "rank", row_number().over(size_window)
        )
        return ranked.filter(col("rank") <= top_n).select(
            "item", "basket", "basket_size"
        )


def frequent_pairs(baskets: Baskets, min_baskets: int) -> DataFrame:
    """Return ``(item_a, item_b, shared, baskets_a, baskets_b)`` for pairs sharing at least ``min_baskets`` baskets.

    Each item's ``min_baskets - 1`` largest large baskets are excluded from candidate generation, since a frequent
    pair must share a basket that neither item excludes (the prefix filter of Chaudhuri et al., "A primitive operator
    for similarity joins"). The excluded baskets are then probed to complete the counts. A very large basket
    therefore generates pairs only for items that appear in ``min_baskets - 1`` even larger ones.
    """
    excluded = (
        baskets.largest_of_each_item(min_baskets - 1)
        .groupBy("item")
        .agg(collect_list("basket").alias("held"))
    )
    frequent = baskets.items.rows.filter(col("baskets") >= min_baskets).select(
        "item", "baskets", "large_baskets"
    )
    items = measure(frequent.join(excluded, "item", "left"))

    prefix_members = (
        lookup(baskets.large, basket=baskets.large_sizes, item=items)
        .filter("baskets IS NOT NULL AND array_contains(held, basket) IS NOT TRUE")
        .select("basket", pairing_salt_count("basket_size").alias("lanes"), "item")
    )
    side_a, side_b = (
        prefix_members.withColumnRenamed("item", f"item_{side}") for side in "ab"
    )
    pair_counts = materialize(
        baskets.small_partners()
        .selectExpr("item AS item_a", "explode(others) AS item_b")
        .union(
            lane_join(side_a, side_b, ["basket"], split_by="item_a").select(
                "item_a", "item_b"
            )
        )
        .filter("item_a < item_b")
        .groupBy("item_a", "item_b")
        .agg(F.count("*").alias("seen"))
    )

    items_a, items_b = (
        replace(
            items,
            rows=items.rows.toDF(*(f"{name}_{side}" for name in items.rows.columns)),
        )
        for side in "ab"
    )
    # An item is always a member of its own excluded baskets, so only the other item needs to be probed.
    probes_sql = """concat(transform(held_a, basket -> struct(basket, item_b AS item)),
                       transform(array_except(held_b, held_a), basket -> struct(basket, item_a AS item)))"""
    candidates = (
        lookup(pair_counts, item_a=items_a, item_b=items_b)
        .filter(
            f"seen + large_baskets_a >= {min_baskets} AND seen + large_baskets_b >= {min_baskets}"
        )
        .selectExpr(
            *pair_counts.columns,
            "baskets_a",
            "baskets_b",
            f"inline_outer({probes_sql})",
        )
        .withColumn("place", _basket_lookup_key("basket", "item"))
    )
    memberships = baskets.large.select(
        _basket_lookup_key("basket", "item").alias("place"), lit(True).alias("found")
    )
    return (
        lookup(candidates, place=measure_stored(memberships))
        .groupBy(*pair_counts.columns, "baskets_a", "baskets_b")
        .agg(F.count("found").alias("found"))
        .selectExpr(
            "item_a", "item_b", "seen + found AS shared", "baskets_a", "baskets_b"
        )
        .filter(col("shared") >= min_baskets)
    )


def partner_counts(baskets: Baskets) -> DataFrame:
    """Return ``(item, partners)``, the count of distinct co-occurring items, omitting items that have none.

    Items in the same set of large baskets have the same large-basket partners, so these are counted once for a
    representative (``model``), the minimum such item. Its largest basket contributes its size without being
    enumerated. Its other baskets are unioned as bitsets, 64 items per word. Each item then adds the small-basket
    partners that are not in any of its large baskets.
    """
    bitset_exprs = "number div 64 AS word", "shiftleft(1L, number % 64) AS bits"
    member_bits = lookup(baskets.large, item=baskets.items).selectExpr(
        "basket", *bitset_exprs
    )
    basket_bitsets = materialize(
        member_bits.groupBy("basket", "word").agg(bit_or("bits").alias("bits"))
    )
    basket_lookup = measure_stored(
        basket_bitsets.select(
            _basket_lookup_key("basket", "word").alias("place"),
            col("bits").alias("counted"),
        )
    )
    representatives = _find_item_representatives(baskets)

    other_large = materialize(
        lookup(baskets.large, item=representatives).filter(
            "item = model AND basket != largest"
        )
    )
    salt_counts = measure(
        other_large.groupBy("basket").agg(pairing_salt_count("count(*)").alias("lanes"))
    )
    sides = (
        lookup(side, basket=salt_counts).filter("lanes IS NOT NULL")
        for side in (other_large, basket_bitsets)
    )
    other_bitsets = lane_join(*sides, ["basket"], split_by="model")
    merged_bitsets = materialize(
        other_bitsets.groupBy("model", "largest", "word").agg(
            bit_or("bits").alias("bits")
        )
    )
    extra_counts = (
        lookup(
            merged_bitsets.withColumn("place", _basket_lookup_key("largest", "word")),
            place=basket_lookup,
        )
        .groupBy("model")
        .agg(expr("sum(bit_count(bits & ~coalesce(counted, 0))) AS beyond"))
    )

    small_bitsets = materialize(
        lookup(baskets.small_partners(), item=baskets.items)
        .selectExpr("explode(others) AS item", *bitset_exprs)
        .groupBy("item", "word")
        .agg(bit_or("bits").alias("bits"))
    )
    join_keys = {
        "place": _basket_lookup_key("largest", "word"),
        "model_place": _basket_lookup_key("model", "word"),
    }
    merged_lookup = measure_stored(
        merged_bitsets.select(join_keys["model_place"], "bits").toDF(
            "model_place", "reached"
        )
    )
    # Subtract the overlap to avoid double counting. Only partners that may also share a large basket are looked up.
    candidates, _ = _build_bloom_filter(representatives, "item").split(small_bitsets)
    largest_candidates, remaining = _build_bloom_filter(basket_lookup, "place").split(
        lookup(candidates, item=representatives).withColumns(join_keys)
    )
    other_candidates, _ = _build_bloom_filter(merged_lookup, "model_place").split(
        remaining
    )
    return (
        lookup(
            materialize(largest_candidates.union(other_candidates)),
            place=basket_lookup,
            model_place=merged_lookup,
        )
        .selectExpr(
            "item",
            "-bit_count(bits & (coalesce(counted, 0) | coalesce(reached, 0))) AS partners",
        )
        .union(small_bitsets.selectExpr("item", "bit_count(bits)"))
        .union(
            lookup(representatives.rows, model=measure(extra_counts)).selectExpr(
                "item", "size - 1 + coalesce(beyond, 0)"
            )
        )
        .groupBy("item")
        .agg(F.sum("partners").alias("partners"))
        .filter("partners > 0")
    )


def _build_bloom_filter(sized_df: SizedDataFrame, key: str) -> BloomFilter:
    return BloomFilter.of(replace(sized_df, rows=sized_df.rows.select(key)))


def _find_item_representatives(baskets: Baskets) -> SizedDataFrame:
    """Return each large-basket ``item``'s ``largest`` basket, its ``size``, and the minimum item in the same baskets."""
    # Identify each set of baskets by two independent, order-insensitive 64-bit hashes.
    digest = expr(
        "concat_ws(' ', bit_xor(xxhash64(1, basket)), bit_xor(xxhash64(2, basket))) AS baskets"
    )
    basket_sets = materialize(
        lookup(baskets.large, basket=baskets.large_sizes)
        .groupBy("item")
        .agg(digest, expr("max(struct(basket_size AS size, basket AS largest)) AS top"))
        .select("item", "baskets", "top.*")
    )
    representatives = measure(
        basket_sets.groupBy("baskets").agg(F.min("item").alias("model"))
    )
    return measure(lookup(basket_sets, baskets=representatives).drop("baskets"))


def page_rank(baskets: Baskets, iterations: int, damping: float) -> DataFrame:
    """Return PageRank as ``(item, score)``, weighting each edge by the number of baskets its two items share.

    An item's contribution (``share``) is its score per unit of weight. In a small basket it is sent to every other
    member. In a large basket the contributions are summed and each member receives the total minus its own, so no
    edges are generated. Iterations use numeric item IDs, and the contributions never leave the executors.
    """
    nodes = baskets.items.rows.filter("weight > 0")
    salt_count_sql = f"ceil(weight / {PARTNERS_PER_ROW})"
    adjacency = _partner_lists(
        baskets,
        measure(
            nodes.selectExpr("item", f"{salt_count_sql} AS lanes").filter("lanes > 1")
        ),
    )
    large = materialize(
        lookup(baskets.large, item=baskets.items).select("basket", "number")
    )
    contribs = replace(
        baskets.items, rows=nodes.selectExpr("number", "weight", "1 / weight AS share")
    )
    checkpointer = IterationCheckpointer(nodes.sparkSession)
    for _ in range(iterations):
        replicated = contribs.rows.selectExpr(
            "number", "share", f"explode(sequence(0L, {salt_count_sql} - 1)) AS lane"
        )
        small_contribs = adjacency.join(replicated.hint("merge"), ["number", "lane"])
        members = shuffled_lookup(large, "number", contribs)
        totals = members.groupBy("basket").agg(F.sum("share").alias("total"))
        large_contribs = lookup(
            members, basket=replace(baskets.large_sizes, rows=totals)
        )
        contribs = checkpointer.measure(
            nodes.selectExpr("number", "weight", "0D AS received")
            .union(small_contribs.selectExpr("explode(others)", "0", "share"))
            .union(large_contribs.selectExpr("number", "0", "total - share"))
            .groupBy("number")
            .agg(
                F.max("weight").alias("weight"),
                (1 - damping + damping * F.sum("received")).alias("score"),
            )
            .filter("weight > 0")
            .selectExpr("number", "weight", "score / weight AS share")
        )
    return contribs.rows.join(nodes.select("number", "item"), "number").selectExpr(
        "item", "share * weight AS score"
    )


def _partner_lists(baskets: Baskets, salt_counts: SizedDataFrame) -> DataFrame:
    """Build adjacency lists ``(number, lane, others)``, listing a partner's ID once per shared small basket.

    ``salt_counts`` holds the salt count (``lanes``) of each item whose list needs more than one row.
    """
    indexed = lookup(baskets.small_partners(), item=baskets.items)
    return materialize(
        lookup(
            indexed.selectExpr("explode(others) AS item", "number AS other"),
            item=salt_counts,
        )
        .withColumn(
            "lane",
            expr("pmod(xxhash64(other, spark_partition_id()), coalesce(lanes, 1))"),
        )
        .groupBy("item", "lane")
        .agg(sort_array(collect_list("other")).alias("others"))
        .join(baskets.items.rows.select("item", "number"), "item")
        .drop("item")
    )


def _basket_lookup_key(basket_col: str, subkey_col: str) -> Column:
    """Build a composite join key from a basket and a subkey. The key is null if the basket is null."""
    return expr(f"concat(length({basket_col}), ':', {basket_col}, {subkey_col})")
