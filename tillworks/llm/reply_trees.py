"""Select the best conversation branches from reply trees.

Paths are enumerated from the leaves by pointer doubling. After r self-joins, each message points to its ancestor 2^r
levels up and each path contains its last 2^r messages, so a thread of depth d takes log2(d) joins. The joins carry only
ids and scores, with one row per message and path; no tree or path is ever collected into a single task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    bool_or,
    broadcast,
    col,
    count,
    desc,
    desc_nulls_last,
    expr,
    lit,
    row_number,
    struct,
    when,
)
from pyspark.sql.types import IntegralType

from tillworks.llm.numbering import add_row_index
from tillworks.llm.stages import workspace
from tillworks.operators.lookup import fits_broadcast
from tillworks.operators.running import running_sums
from tillworks.scratch import SizedDataFrame, materialize, measure

MESSAGE_KEY = ["conv_id", "message_id"]
# Sort order used to pick one row when deduplicating by key.
CONTENT = ["parent_id", "score", "role", "text"]


def split_by_conversations(
    df: DataFrame, conversations: SizedDataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into (unmatched, matched) rows by membership in ``conversations``, without a shuffle.

    If ``conversations`` is too large to broadcast, every row is conservatively treated as matched.
    """
    if not fits_broadcast(conversations):
        return df.filter("false"), df
    conv_ids = broadcast(conversations.rows.select("conv_id"))
    return df.join(conv_ids, "conv_id", "left_anti"), df.join(
        conv_ids, "conv_id", "left_semi"
    )


def thread_by_turn(turns: DataFrame) -> DataFrame:
    """Convert linear conversations (conv_id, turn, role, text) to messages whose parent is the previous turn.

    Ties on turn are ordered by role and text, nulls last. Duplicate rows are kept; rows with a null ``conv_id`` are
    dropped. The first message references a parent that does not exist in its conversation, which makes it a root.

    Consecutive turn numbers are reused as message ids, so only the remaining conversations need a sort.
    """
    df = turns.select("conv_id", "turn", "role", "text").filter("conv_id IS NOT NULL")

    def to_messages(indexed: DataFrame) -> DataFrame:
        parent_sql = "try_subtract(message_id, 1) AS parent_id"
        return indexed.selectExpr(
            "conv_id", "message_id", parent_sql, "role", "text", "double(NULL) AS score"
        )

    def thread_by_sorting(unordered: DataFrame) -> DataFrame:
        return to_messages(
            add_row_index(
                unordered, [asc_nulls_last(name) for name in df.columns], "message_id"
            )
        )

    if not isinstance(df.schema["turn"].dataType, IntegralType):
        return thread_by_sorting(df)
    is_consecutive = "count(DISTINCT turn) = count(*) AND try_subtract(max(turn), min(turn)) <=> count(*) - 1 AS counts_up"
    irregular_convs = measure(
        df.groupBy("conv_id").agg(expr(is_consecutive)).filter("NOT counts_up")
    )
    regular, to_sort = split_by_conversations(df, irregular_convs)
    return to_messages(
        regular.withColumn("message_id", col("turn").cast("long"))
    ).union(thread_by_sorting(to_sort))


def select_best_branches(
    messages: DataFrame, max_branches: int | None = 1
) -> DataFrame:
    """Return the top-ranked root-to-leaf paths per conversation, or all paths if ``max_branches`` is ``None``.

    ``messages`` has ``conv_id``, ``message_id``, ``parent_id``, ``role``, ``text`` and ``score``; other columns are
    ignored. The result has one row per message of each selected path: ``conv_id``, ``branch`` (1-based rank),
    ``branch_score``, ``turn`` (0 at the root), ``message_id``, ``role`` and ``text``.

    Paths are ranked by mean message score, ignoring null and NaN; paths with no scores rank last. Ties are broken by
    longer path, then by smaller leaf id. A message whose parent is null, missing or itself is a root. Messages in or
    below a cycle have no root and are dropped, as are those with a null ``message_id`` or ``conv_id``.
    Duplicate keys are resolved by keeping the first row ordered by parent, score, role and text.
    """
    return with_texts(
        select_best_paths(messages, max_branches).drop("branch_turns"), messages
    )


def select_best_paths(messages: DataFrame, max_branches: int | None = 1) -> DataFrame:
    """Like ``select_best_branches``, but omit ``role`` and ``text`` and add the path length as ``branch_turns``."""
    with workspace(messages.sparkSession) as folder:
        nodes = _build_leaf_paths(
            materialize(
                _deduplicate_messages(messages, ["parent_id", "score"]), folder
            ),
            folder,
        )

        # Decimal addition is order-independent, so paths with equal means tie deterministically.
        decimal_score = col("score").try_cast("decimal(28,9)")
        mean = when(
            count(decimal_score) == count("score"), avg(decimal_score).cast("double")
        ).otherwise(avg("score"))
        paths = nodes.groupBy("conv_id", "leaf").agg(
            mean.alias("branch_score"),
            F.max("height").alias("depth"),
            bool_or("is_root").alias("rooted"),
        )
        top_paths = materialize(
            _rank_paths(paths.filter("rooted"), max_branches), folder
        )
        columns = [
            "conv_id",
            "branch",
            "branch_score",
            "depth - height AS turn",
            "message_id",
        ]
        return materialize(
            nodes.join(top_paths, ["conv_id", "leaf"]).selectExpr(
                *columns, "depth + 1 AS branch_turns"
            )
        )


def with_texts(turns: DataFrame, messages: DataFrame) -> DataFrame:
    """Add each turn's ``role`` and ``text``. Joins on the message key, so it scales to conversations of any size."""
    return turns.join(_deduplicate_messages(messages, CONTENT), MESSAGE_KEY).select(
        *turns.columns, "role", "text"
    )


def with_texts_by_conversation(turns: DataFrame, messages: DataFrame) -> DataFrame:
    """Like ``with_texts``, for bounded-size conversations. Partitions by ``conv_id`` to avoid a downstream shuffle."""
    versions = _clean_messages(messages).select(
        *MESSAGE_KEY, struct(*CONTENT).alias("content")
    )
    combined = turns.unionByName(versions, allowMissingColumns=True).repartition(
        "conv_id"
    )
    enriched = combined.withColumn(
        "content", F.min("content").over(Window.partitionBy(*MESSAGE_KEY))
    )
    return enriched.filter("turn IS NOT NULL").select(
        *turns.columns, "content.role", "content.text"
    )


def _rank_paths(paths: DataFrame, max_branches: int | None) -> DataFrame:
    """Return the top paths with their rank as ``branch``, without sending all leaves of a large tree to one task."""
    order = [desc_nulls_last("branch_score"), desc("depth"), col("leaf")]
    # Up to this threshold, Spark applies the top-k limit in each task before the shuffle.
    group_limit_threshold = int(
        paths.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    )
    if max_branches is not None and max_branches <= group_limit_threshold:
        ranked = paths.withColumn(
            "branch", row_number().over(Window.partitionBy("conv_id").orderBy(*order))
        )
    else:
        numbered = running_sums(paths, order, per=["conv_id"], branch=lit(1))
        ranked = numbered.select(*paths.columns, col("branch").cast("int"))
    return (
        ranked if max_branches is None else ranked.filter(col("branch") <= max_branches)
    )


def _clean_messages(messages: DataFrame) -> DataFrame:
    return messages.dropna(subset=MESSAGE_KEY).withColumn(
        "score", expr("nanvl(double(score), NULL)")
    )


def _deduplicate_messages(messages: DataFrame, columns: list[str]) -> DataFrame:
    deduplicated = (
        _clean_messages(messages)
        .groupBy(*MESSAGE_KEY)
        .agg(F.min(struct(*columns)).alias("content"))
    )
    return deduplicated.select(*MESSAGE_KEY, "content.*")


def _build_leaf_paths(messages: DataFrame, folder: str) -> DataFrame:
    """Return each ``leaf`` and its ancestors, with their ``height`` above the leaf, ``score`` and ``is_root``."""
    key = MESSAGE_KEY
    replies = (
        messages.filter("parent_id != message_id")
        .select(*key, "parent_id")
        .toDF("conv_id", "start", "message_id")
    )
    parents = measure(
        replies.join(messages, key, "left_semi").select(replies.columns), folder
    )
    leaves = messages.join(parents.rows, key, "left_anti")
    path_dfs = [
        materialize(
            leaves.selectExpr(
                "conv_id", "message_id AS start", "message_id", "0L AS height"
            ),
            folder,
        )
    ]

    pointers = parents.rows
    pointer_count = parents.row_count
    stride = 1
    while pointer_count:
        # A single join extends both the paths and the ancestor pointers (the rows with a null height).
        ancestors = pointers.toDF("conv_id", "message_id", "ancestor")
        df = reduce(
            DataFrame.union, [*path_dfs, pointers.withColumn("height", lit(None))]
        ).join(ancestors, key)
        df = df.selectExpr(
            "conv_id", "start", "ancestor AS message_id", f"height + {stride} AS height"
        )
        extended = materialize(df, folder)
        path_dfs.append(extended.filter("height IS NOT NULL"))
        pointers = extended.filter("height IS NULL").drop("height")
        stride = 2 * stride
        # In a tree, every join reduces the pointer count. If it stops shrinking, the rest are in or below cycles.
        pointer_count = (
            remaining if (remaining := pointers.count()) < pointer_count else 0
        )

    non_roots = parents.rows.selectExpr(
        "conv_id", "start AS message_id", "true AS answers"
    )
    flagged = messages.join(non_roots, key, "left").selectExpr(
        *key, "score", "answers IS NULL AS is_root"
    )
    return materialize(
        reduce(DataFrame.union, path_dfs)
        .withColumnRenamed("start", "leaf")
        .join(flagged, key),
        folder,
    )
