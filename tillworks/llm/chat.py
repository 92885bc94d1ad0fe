"""Format conversations as training text with a loss mask, and parse them back for auditing."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import sha256
from itertools import groupby, islice, starmap
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    expr,
    length,
    lit,
    regexp_replace,
    sort_array,
    struct,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillworks.llm.reply_trees import (
    select_best_paths,
    split_by_conversations,
    with_texts,
    with_texts_by_conversation,
)
from tillworks.scratch import measure
from tillworks.session import expose_package

AUDIT_BATCH_SIZE = 1000


@dataclass(frozen=True)
class ChatTemplate:
    """A template that renders each turn as ``opening``, the role, ``separator``, the text and ``closing``.

    If a role or text contains one of these delimiters or a ``reserved`` control string, it is escaped with a backslash
    after its first character. Sequences that already have backslashes in that position get one more, which makes
    escaping reversible and leaves all other text unchanged.
    """

    opening: str = "<s>"
    separator: str = "<|says|>"
    closing: str = "</s>"
    reserved: tuple[str, ...] = ("[INST]", "[/INST]")
    trained_role: str = "assistant"

    def __post_init__(self) -> None:
        first_chars = {control[:1] for control in self.controls}
        for control in self.controls:
            if len(control) < 2 or "\\" in control or first_chars & set(control[1:]):
                raise ValueError(
                    f"{control!r} is too short, or holds a backslash or the start of a control string"
                )
            if sum(other.startswith(control) for other in self.controls) > 1:
                raise ValueError(f"{control!r} begins another control string")

    @property
    def controls(self) -> tuple[str, ...]:
        return (self.opening, self.separator, self.closing, *self.reserved)

    def escape(self, text: Column) -> Column:
        return regexp_replace(coalesce(text, lit("")), self._look_alikes(""), r"$0\\")

    def unescape(self, text: str) -> str:
        return (
            re.sub(self._look_alikes(r"\\"), lambda match: match[0][0], text)
            if "\\" in text
            else text
        )

    def parse(self, formatted: str) -> list[tuple[str, str]]:
        """Parse formatted text into one (role, text) pair per turn."""
        turns = (
            turn.removeprefix(self.opening).split(self.separator)
            for turn in formatted.split(self.closing)[:-1]
        )
        return [(self.unescape(role), self.unescape(text)) for role, text in turns]

    def _look_alikes(self, escape: str) -> str:
        """Build a regex matching the first character of a possibly escaped control string, followed by ``escape``.

        The pattern is valid in both Java and Python.
        """
        return "|".join(
            rf"{re.escape(control[0])}{escape}(?=\\*{re.escape(control[1:])})"
            for control in self.controls
        )


def format_reply_trees(
    messages: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    branches: int | None = 1,
    part_turns: int = 2048,
) -> DataFrame:
    """Format the best branches of each reply tree (see ``select_best_branches``) as one conversation per branch.

    The output columns are ``conv_id``, ``branch``, ``branch_score``, ``part``, ``n_parts``, ``n_turns``, the
    ``formatted`` text and ``loss_spans``: the zero-based, end-exclusive (start, end) code point offsets of the text of
    each turn by the trained role. A null role or text is treated as empty. A conversation is one row with ``part`` 0,
    unless it has more than ``part_turns`` turns, in which case it is split into multiple parts to bound the row size.

    A tree with at most ``part_turns`` rows is formatted in one task, and its texts are shuffled once. Larger trees are
    partitioned by message and then by part, which gives the same result.
    """
    if part_turns < 1:
        raise ValueError("a part must hold at least one turn")
    turns = select_best_paths(messages, branches).withColumn(
        "part", expr(f"turn div {part_turns}")
    )
    large_convs = measure(
        messages.groupBy("conv_id").count().where(col("count") > part_turns)
    )
    (small_turns, large_turns), (small_messages, large_messages) = (
        split_by_conversations(turns, large_convs),
        split_by_conversations(messages, large_convs),
    )
    single_part = with_texts_by_conversation(small_turns, small_messages).withColumn(
        "n_parts", lit(1).cast("long")
    )
    n_parts = expr(f"(branch_turns - 1) div {part_turns} + 1")
    chunked = with_texts(large_turns, large_messages).withColumn("n_parts", n_parts)
    return _format_parts(single_part, template).union(_format_parts(chunked, template))


def _format_parts(turns: DataFrame, template: ChatTemplate) -> DataFrame:
    group_cols = ["conv_id", "branch", "branch_score", "part", "n_parts"]
    heading = concat(
        lit(template.opening), template.escape(col("role")), lit(template.separator)
    )
    rendered = turns.withColumns(
        {"heading": heading, "body": template.escape(col("text"))}
    )
    turn_text = concat("heading", "body", lit(template.closing))
    turn_window = Window.partitionBy("conv_id", "branch", "part", "n_parts").orderBy(
        "turn"
    )
    with_offsets = rendered.withColumn(
        "end", F.sum(length(turn_text)).over(turn_window) - len(template.closing)
    )
    turn_texts = sort_array(collect_list(struct("turn", turn_text.alias("piece"))))[
        "piece"
    ]
    span = struct((col("end") - length("body")).alias("start"), "end")
    return with_offsets.groupBy(*group_cols).agg(
        count("*").alias("n_turns"),
        array_join(turn_texts, "").alias("formatted"),
        sort_array(
            collect_list(when(col("role") == template.trained_role, span))
        ).alias("loss_spans"),
    )


def audit_formatted_chats(
    chats: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Parse formatted conversations and compute counts and checksums for verifying the round trip and the loss mask.

    Returns one row per ``conv_id`` and ``branch`` with ``n_turns``; ``turns_sha256``, over each turn's role and text,
    each followed by a newline; ``loss_chars`` and ``loss_sha256``, over the unescaped text in the loss spans; and
    ``formatted_chars``.
    """

    def audit_conversation(key: tuple, parts: Iterator[dict]) -> dict:
        turns_hash = sha256()
        loss_hash = sha256()
        counts = Counter(n_turns=0, loss_chars=0, formatted_chars=0)
        for part in parts:
            formatted = part["formatted"]
            parsed = template.parse(formatted)
            loss_text = "".join(
                template.unescape(formatted[span["start"] : span["end"]])
                for span in part["loss_spans"]
            )
            turns_hash.update(
                "".join(f"{role}\n{text}\n" for role, text in parsed).encode()
            )
            loss_hash.update(loss_text.encode())
            counts.update(
                n_turns=len(parsed),
                loss_chars=len(loss_text),
                formatted_chars=len(formatted),
            )
        digests = {
            "turns_sha256": turns_hash.hexdigest(),
            "loss_sha256": loss_hash.hexdigest(),
        }
        return {"conv_id": key[0], "branch": key[1], **counts, **digests}

    metrics_ddl = "n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    schema = StructType(
        [
            chats.schema["conv_id"],
            *StructType.fromDDL(metrics_ddl),
            chats.schema["branch"],
        ]
    )
    arrow_schema = to_arrow_schema(schema)

    def audit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = (part.as_py() for batch in batches for part in batch.to_struct_array())
        audited = starmap(
            audit_conversation, groupby(parts, itemgetter("conv_id", "branch"))
        )
        while rows := list(islice(audited, AUDIT_BATCH_SIZE)):
            yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    expose_package(chats.sparkSession)
    # Hashing is order-dependent, so stream the parts of a long conversation sequentially through a single task.
    multi_part = chats.where("n_parts > 1").repartition("conv_id", "branch")
    single_part_audit, multi_part_audit = (
        parts.select("conv_id", "branch", "formatted", "loss_spans").mapInArrow(
            audit_partition, schema
        )
        for parts in (
            chats.where("n_parts = 1"),
            multi_part.sortWithinPartitions("conv_id", "branch", "part"),
        )
    )
    return single_part_audit.union(multi_part_audit)
