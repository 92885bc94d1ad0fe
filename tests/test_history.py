"""Tests for slowly changing dimension (SCD) Type 2 merges."""

from __future__ import annotations

from itertools import product

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tests.comparing import assert_same_rows
from tillworks.functions.dates import utc
from tillworks.operators.history import (
    history_from_sightings,
    merge_history,
    restamped_history_from_sightings,
)
from tillworks.scratch import materialize

HISTORY_SCHEMA = (
    "id int, city string, valid_from timestamp, valid_to timestamp, is_current int"
)
LOAD_SCHEMA = "id int, city string, landed_at timestamp"
FIRST, SECOND, THIRD, FOURTH = (utc(year, 1, 1) for year in range(2021, 2025))
OPEN_VALID_TO = utc(2099, 12, 31, 23, 59, 59)

EXISTING_ROWS = [
    (1, "A", FIRST, SECOND, 0),
    (1, "B", SECOND, OPEN_VALID_TO, 1),
    (2, "A", FIRST, OPEN_VALID_TO, 1),
    (3, None, FIRST, OPEN_VALID_TO, 1),
    (4, "A", FIRST, SECOND, 0),
    (6, "A", FIRST, OPEN_VALID_TO, 1),
    (None, "A", FIRST, OPEN_VALID_TO, 1),
]
INCOMING_ROWS = [
    (1, "C", THIRD),
    (2, "A", THIRD),
    (3, "X", THIRD),
    (4, "A", THIRD),
    (5, "N", THIRD),
]
COMMON_EXPECTED_ROWS = [
    (1, "B", SECOND, THIRD, 0),
    (1, "C", THIRD, OPEN_VALID_TO, 1),
    (2, "A", FIRST, OPEN_VALID_TO, 1),
    (4, "A", FIRST, SECOND, 0),
    (5, "N", THIRD, OPEN_VALID_TO, 1),
    (6, "A", FIRST, OPEN_VALID_TO, 1),
    (None, "A", FIRST, OPEN_VALID_TO, 1),
]


def test_null_safe_merge_detects_changes_from_null_and_preserves_closed_versions(frame):
    merged_df = merge_history(
        frame(HISTORY_SCHEMA, EXISTING_ROWS),
        frame(LOAD_SCHEMA, INCOMING_ROWS),
        "id",
        ["city"],
    )
    null_safe_rows = [
        (1, "A", FIRST, SECOND, 0),
        (3, None, FIRST, THIRD, 0),
        (3, "X", THIRD, OPEN_VALID_TO, 1),
        (4, "A", THIRD, OPEN_VALID_TO, 1),
    ]
    assert_same_rows(merged_df, COMMON_EXPECTED_ROWS + null_safe_rows)


def test_silver_merge_ignores_changes_from_null_and_updates_valid_to_of_closed_versions(
    frame,
):
    existing_df = frame(HISTORY_SCHEMA, EXISTING_ROWS)
    incoming_df = frame(LOAD_SCHEMA, INCOMING_ROWS)
    merged_df = merge_history(
        existing_df, incoming_df, "id", ["city"], null_safe=False, restamp_closed=True
    )
    assert_same_rows(
        merged_df,
        [
            *COMMON_EXPECTED_ROWS,
            (1, "A", FIRST, THIRD, 0),
            (3, None, FIRST, OPEN_VALID_TO, 1),
        ],
    )


def test_merging_unchanged_records_with_later_timestamp_is_noop(frame):
    incoming_df = frame(LOAD_SCHEMA, INCOMING_ROWS)
    merged_df = materialize(
        merge_history(frame(HISTORY_SCHEMA, EXISTING_ROWS), incoming_df, "id", ["city"])
    )
    assert_same_rows(
        merge_history(
            merged_df, incoming_df.withColumn("landed_at", lit(FOURTH)), "id", ["city"]
        ),
        merged_df,
    )


@pytest.mark.parametrize(
    ("in_one_pass", "rules"),
    [
        (history_from_sightings, {"null_safe": True, "restamp_closed": False}),
        (
            restamped_history_from_sightings,
            {"null_safe": False, "restamp_closed": True},
        ),
    ],
)
def test_single_pass_matches_incremental_merge_for_all_four_load_sequences(
    frame, in_one_pass, rules
):
    load_times = [FIRST, SECOND, THIRD, FOURTH]
    states = [
        "absent",
        ("A", 1),
        ("B", 1),
        ("A", 2),
        (None, 1),
        ("B", None),
        (None, None),
    ]
    snapshots_df = frame(
        "id int, city string, zone int, landed_at timestamp",
        [
            (record_id, *state, load_time)
            for record_id, sequence in enumerate(
                product(states, repeat=len(load_times))
            )
            for state, load_time in zip(sequence, load_times)
            if state != "absent"
        ],
    )
    expected_df = in_one_pass(snapshots_df, "id", ["city", "zone"])
    history_df = expected_df.limit(0)
    for load_time in load_times:
        incoming_df = snapshots_df.filter(col("landed_at") == load_time)
        history_df = materialize(
            merge_history(history_df, incoming_df, "id", ["city", "zone"], **rules)
        )
    assert_same_rows(history_df, expected_df)
    assert (
        history_df.groupBy("id")
        .agg(F.sum("is_current").alias("open"))
        .filter("open != 1")
        .isEmpty()
    )
