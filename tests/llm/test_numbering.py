from __future__ import annotations

from pyspark.sql.functions import col, desc, input_file_name

from tests.comparing import assert_same_rows
from tillworks.llm.numbering import add_row_index, apply_with_unique_ids


def test_row_index_is_contiguous_and_ties_span_range_partitions(spark, as_if_huge):
    df = spark.range(600, numPartitions=6).selectExpr(
        "if(id % 10 = 0, id, 300) AS value"
    )
    result_df = add_row_index(df, [desc("value")], "position")
    expected_values = sorted(
        (i if i % 10 == 0 else 300 for i in range(600)), reverse=True
    )
    assert_same_rows(
        result_df.select("position", "value"), list(enumerate(expected_values))
    )
    assert (
        result_df.filter("value = 300").select(input_file_name()).distinct().count() > 1
    )


def test_row_index_handles_empty_input(frame):
    assert (
        add_row_index(frame("value int", []), [col("value")], "position").collect()
        == []
    )


def test_valid_unique_ids_are_used_unchanged(frame):
    docs = frame("doc_id long", [(7,), (3,)])
    assert apply_with_unique_ids(docs, lambda df: df) is docs


def test_invalid_ids_are_replaced_with_ordered_surrogate_keys_and_restored(frame):
    docs = frame(
        "doc_id string, tags map<string,int>",
        [(doc_id, None) for doc_id in ("b", None, "a", "a")],
    )
    result_df = apply_with_unique_ids(
        docs, lambda df: df.withColumn("seen", col("doc_id"))
    )
    assert_same_rows(
        result_df, [("a", None, 0), ("a", None, 1), ("b", None, 2), (None, None, 3)]
    )
