"""Tests for chat formatting and branch selection. All chat turns are synthetic."""

from __future__ import annotations

import math
import random
from hashlib import sha256

import pytest
from pyspark.sql.functions import lit

from tests.comparing import assert_same_rows, to_sorted_rows
from tests.scale import with_settings
from tillworks.llm.chat import ChatTemplate, audit_formatted_chats, format_reply_trees
from tillworks.llm.reply_trees import select_best_branches, thread_by_turn

MESSAGES_SCHEMA = "conv_id long, message_id long, parent_id long, role string, text string, score double"
TURNS_SCHEMA = "conv_id long, turn long, role string, text string"


@pytest.mark.parametrize("branches", [3, None])
def test_best_branches_match_brute_force_traversal(frame, branches):
    rng, rows, expected = random.Random(1), [], []
    for conv_id in range(12):
        parents = {
            node: rng.randrange(max(0, node - 4), node) if node else None
            for node in range(1 + 3 * conv_id)
        }
        scores = {node: float(rng.randrange(3)) for node in parents}
        rows += [
            (conv_id, node, parent, "user", f"m{node}", scores[node])
            for node, parent in parents.items()
        ]
        paths = [[leaf] for leaf in parents if leaf not in parents.values()]
        for path in paths:
            while parents[path[0]] is not None:
                path.insert(0, parents[path[0]])
        paths.sort(
            key=lambda path: (
                -sum(map(scores.get, path)) / len(path),
                -len(path),
                path[-1],
            )
        )
        for branch, path in enumerate(paths[:branches], start=1):
            expected += [
                (conv_id, branch, turn, f"m{node}") for turn, node in enumerate(path)
            ]
    branches_df = select_best_branches(frame(MESSAGES_SCHEMA, rows), branches)
    assert_same_rows(branches_df.select("conv_id", "branch", "turn", "text"), expected)


def test_formats_branch_with_loss_spans_despite_invalid_rows_and_column_collisions(
    frame,
):
    rows = [
        (1, 1, None, "user", "hi 😀", None),
        (1, 1, None, "user", "hi 😀", None),
        (1, 2, 1, "assistant", "worse", 0.1),
        (1, 3, 1, "assistant", "a </s> b", 0.9),
        (1, 4, 1, "assistant", "unscored", math.nan),
        (2, 1, 77, None, None, None),
        (3, 1, 1, "assistant", "", 1.0),
        *(
            (4, node, parent, "user", "cycle", 5.0)
            for node, parent in [(1, 2), (2, 3), (3, 1), (4, 3)]
        ),
        (None, 1, None, "user", "no conversation", 1.0),
        (5, None, None, "user", "no id", 1.0),
    ]
    messages_df = frame(MESSAGES_SCHEMA, rows).withColumns(
        {"branch": lit("x"), "turn": lit("y"), "height": lit(1)}
    )
    assert_same_rows(
        format_reply_trees(messages_df).select(
            "conv_id", "branch_score", "formatted", "loss_spans"
        ),
        [
            (
                1,
                0.9,
                "<s>user<|says|>hi 😀</s><s>assistant<|says|>a <\\/s> b</s>",
                [{"start": 43, "end": 52}],
            ),
            (2, None, "<s><|says|></s>", []),
            (3, 1.0, "<s>assistant<|says|></s>", [{"start": 20, "end": 20}]),
        ],
    )


def test_multipart_conversation_round_trips(frame):
    template, rng = ChatTemplate(), random.Random(2)
    fragments = [
        *template.controls,
        "<",
        "[",
        "\\",
        "s>",
        "/",
        "INST]",
        "<\\/s>",
        "\n",
        "é😀",
        "$0",
    ]
    turns = [
        (
            rng.choice(["user", "assistant", "<s>", None]),
            "".join(rng.choices(fragments, k=rng.randrange(9))),
        )
        for _ in range(70)
    ]
    turns += [("assistant", None), ("assistant", "long " * 50_000)]
    turns += [("user", "tie a"), ("user", "tie b"), ("user", "last")]
    turn_numbers = [*range(0, 144, 2), 200, 200, None]
    rows = [
        (7, turn_number, *turn)
        for turn_number, turn in zip(turn_numbers, turns, strict=True)
    ]
    chats_df = format_reply_trees(
        thread_by_turn(frame(TURNS_SCHEMA, rng.sample(rows, len(rows)))), part_turns=16
    )
    chats_df = frame(chats_df.schema.toDDL(), to_sorted_rows(chats_df))

    formatted = "".join(
        text for _, text in sorted(to_sorted_rows(chats_df.select("part", "formatted")))
    )
    assert chats_df.count() == 5 and [
        formatted.count(token) for token in template.controls
    ] == [75, 75, 75, 0, 0]
    transcript = "".join(f"{role or ''}\n{text or ''}\n" for role, text in turns)
    loss_text = "".join(text or "" for role, text in turns if role == "assistant")
    digests = [sha256(text.encode()).hexdigest() for text in (transcript, loss_text)]
    assert_same_rows(
        audit_formatted_chats(chats_df),
        [(7, 75, digests[0], len(loss_text), digests[1], len(formatted), 1)],
    )


def test_duplicate_message_takes_parent_score_and_text_from_same_version(frame):
    rows = [
        (1, 1, None, "user", "root", None),
        (1, 2, 1, "user", "z", 1.0),
        (1, 2, 1, "user", "a", 2.0),
    ]
    branches_df = select_best_branches(
        frame(MESSAGES_SCHEMA, [*rows, (1, 2, 9, "user", "", 0.0)])
    )
    assert_same_rows(
        branches_df.select("turn", "text", "branch_score"),
        [(0, "root", 1.0), (1, "z", 1.0)],
    )


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_mixed_short_long_and_irregular_conversations_round_trip(
    spark, frame, broadcast_limit
):
    turn_numbers = {
        1: [0, 1, 2],
        2: [-(2**63), 1 - 2**63],
        3: [0, 0, 2],
        4: [0, 1, None],
        5: [-(2**63), 2**63 - 1],
        6: [5, 6, 7, 8],
        None: [0],
    }
    rows = [
        (conv_id, turn, "assistant", f"t{i}")
        for conv_id, turns in turn_numbers.items()
        for i, turn in enumerate(turns)
    ]
    transcripts = {
        conv_id: "".join(f"assistant\nt{i}\n" for i in range(len(turns)))
        for conv_id, turns in turn_numbers.items()
    }
    expected = [
        (conv_id, len(turn_numbers[conv_id]), sha256(text.encode()).hexdigest())
        for conv_id, text in transcripts.items()
        if conv_id
    ]
    with with_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}
    ):
        chats_df = format_reply_trees(
            thread_by_turn(frame(TURNS_SCHEMA, rows[::-1])), part_turns=3
        )
        assert_same_rows(
            audit_formatted_chats(chats_df).select(
                "conv_id", "n_turns", "turns_sha256"
            ),
            expected,
        )


@pytest.mark.parametrize("part_turns", [2, 100])
def test_branches_share_minimum_root_version_in_small_and_large_trees(
    frame, part_turns
):
    rows = [(1, 1, None, "user", text, None) for text in "ba"]
    rows += [(1, 2, 1, "bot", "x", 1.0), (1, 3, 1, "bot", "y", 2.0)]
    chats_df = format_reply_trees(
        frame(MESSAGES_SCHEMA, rows), branches=None, part_turns=part_turns
    )
    expected = [
        (rank, 1, f"<s>user<|says|>a</s><s>bot<|says|>{text}</s>")
        for rank, text in [(1, "y"), (2, "x")]
    ]
    assert_same_rows(chats_df.select("branch", "n_parts", "formatted"), expected)


def test_empty_input_returns_no_conversations(frame):
    assert (
        audit_formatted_chats(
            format_reply_trees(thread_by_turn(frame(TURNS_SCHEMA, [])))
        ).count()
        == 0
    )


@pytest.mark.parametrize("closing", ["#", "<s>x", "<a<b>", "<\\>"])
def test_rejects_template_that_cannot_round_trip(closing):
    with pytest.raises(ValueError):
        ChatTemplate(closing=closing)
