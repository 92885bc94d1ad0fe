"""Similarity self-join that finds all string pairs within Levenshtein distance 2 without a cross join.

Each string is split into segments. Two edits affect at most two segments, so the substrings before, between and
after those two appear unchanged in the other string (the pigeonhole filter of Li et al., "Pass-Join"). These
substrings form the blocking keys. The number of keys is independent of string length, and no match is missed.

Strings that share a long substring produce hot keys. For a matching pair, the two excluded segments (the ``rest``
column) are also within two edits, so the same filter is applied to them iteratively. If a key is still hot when it
cannot be split further, all of its pairs match, and it is salted to spread the work across tasks.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from tillworks.operators.lookup import lane_join, lookup, pairing_salt_count
from tillworks.scratch import materialize, measure

MAX_EDITS = 2

# More segments produce more keys per string, but each is longer and more selective. This only pays off in large blocks.
CROWDED_BLOCK = 2000
SPARSE_SEGMENT_COUNT = 3
DENSE_SEGMENT_COUNT = 6

# A key is hot if joining on it would produce more than this many candidates per row.
CANDIDATES_PER_ROW = 50

# Maps the length difference of two strings to the possible offsets of the substring between the two edits.
SHIFTS_BY_LENGTH_DIFF = {0: (-1, 0, 1), 1: (0, 1), 2: (1,)}


def similar_texts(texts: DataFrame) -> DataFrame:
    """Return ``(block, text_a, text_b, distance)`` for same-block ``(block, text)`` pairs one or two edits apart."""
    return (
        candidate_pairs(texts)
        .filter("length(shorter) < length(longer) OR shorter < longer")
        .selectExpr(
            "block",
            "least(shorter, longer) AS text_a",
            "greatest(shorter, longer) AS text_b",
            f"levenshtein(shorter, longer, {MAX_EDITS}) AS distance",
        )
        .filter("distance > 0")
        .distinct()
    )


def candidate_pairs(texts: DataFrame) -> DataFrame:
    """Return ``(block, shorter, longer)`` for all pairs that pass the pigeonhole filter. May contain duplicates."""
    distinct_texts = materialize(texts.select("block", "text").dropna().distinct())
    block_sizes = measure(distinct_texts.groupBy("block").count().filter("count > 1"))
    join_sides_sql = ", ".join(
        [
            "(true, 0)",
            *(f"(false, {length_diff})" for length_diff in SHIFTS_BY_LENGTH_DIFF),
        ]
    )
    pending = lookup(distinct_texts, block=block_sizes).filter("count IS NOT NULL")
    pending = pending.selectExpr(
        "*",
        f"inline(array({join_sides_sql})) AS (is_shorter, growth)",
        "xxhash64(block) AS key",
        "text AS rest",
        f"if(count > {CROWDED_BLOCK}, {DENSE_SEGMENT_COUNT}, {SPARSE_SEGMENT_COUNT}) AS segments",
    )

    finalized_dfs = []
    smaller_side_count = expr("least(count_if(is_shorter), count_if(NOT is_shorter))")
    while True:
        keyed = _refine_blocking_keys(pending)
        key_sizes = (
            keyed.filter(col("count") > CANDIDATES_PER_ROW)
            .groupBy("key")
            .agg(smaller_side_count.alias("crowd"))
        )
        hot_keys = measure(key_sizes.filter(col("crowd") > CANDIDATES_PER_ROW))
        if not hot_keys.row_count:
            finalized_dfs.append(keyed.withColumn("crowd", lit(1)))
            break
        flagged = lookup(keyed, key=hot_keys)
        needs_refinement = expr(
            f"crowd IS NOT NULL AND length(rest) - growth > {MAX_EDITS}"
        )
        finalized_dfs.append(flagged.filter(~needs_refinement).fillna({"crowd": 1}))
        pending = materialize(
            flagged.filter(needs_refinement)
            .drop("crowd")
            .withColumn("segments", lit(DENSE_SEGMENT_COUNT))
        )

    with_salt_counts = reduce(DataFrame.unionByName, finalized_dfs).withColumn(
        "lanes", pairing_salt_count("crowd")
    )
    shorter = with_salt_counts.filter("is_shorter").selectExpr(
        "block", "key", "lanes", "text AS shorter"
    )
    longer = with_salt_counts.filter("NOT is_shorter").selectExpr(
        "block", "key", "lanes", "text AS longer"
    )
    return lane_join(longer, shorter, ["block", "key"], split_by="longer").select(
        "block", "shorter", "longer"
    )


def _refine_blocking_keys(df: DataFrame) -> DataFrame:
    """Emit a refined ``key`` and ``rest`` per excluded segment pair, segmenting on ``length(rest) - growth``."""
    combinations_sql = f"if(segments = {SPARSE_SEGMENT_COUNT}, {_segment_combinations_sql(SPARSE_SEGMENT_COUNT)}, {_segment_combinations_sql(DENSE_SEGMENT_COUNT)})"
    return (
        df.selectExpr(
            "*",
            f"inline({combinations_sql}) AS (i, j, shift)",
            "length(rest) - growth AS size",
        )
        .selectExpr(
            "*",
            "int(size * i div segments) AS head",
            "int(size * (i + 1) div segments) + shift AS middle_start",
            "int(size * j div segments) + shift AS middle_end",
            "int(size * (j + 1) div segments) + growth AS tail_start",
        )
        .filter("size >= 0 AND head <= middle_start AND middle_end <= tail_start")
        .selectExpr(
            *("block", "count", "text", "is_shorter", "growth"),
            """xxhash64(key, size, i, j, left(rest, head), substr(rest, tail_start + 1),
                        substr(rest, middle_start + 1, middle_end - middle_start)) AS key""",
            """substr(rest, head + 1, middle_start - head)
               || substr(rest, middle_end + 1, tail_start - middle_end) AS rest""",
        )
    )


def _segment_combinations_sql(num_segments: int) -> str:
    """Build SQL that lists every excluded segment pair and shift valid for a row's join side and length difference."""

    def build_array_sql(shifts: tuple[int, ...]) -> str:
        entries = [
            (i, j, shift)
            for i, j in combinations(range(num_segments), 2)
            for shift in (shifts if j > i + 1 else (0,))
        ]
        return f"array({', '.join(map(str, entries))})"

    when_clauses = " ".join(
        f"WHEN growth = {length_diff} THEN {build_array_sql(shifts)}"
        for length_diff, shifts in SHIFTS_BY_LENGTH_DIFF.items()
    )
    return f"CASE WHEN is_shorter THEN {build_array_sql((0,))} {when_clauses} END"
