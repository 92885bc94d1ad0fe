"""Test the corpus pipeline on synthetic documents with injected low-quality text, duplicates and repeated passages."""

from __future__ import annotations

from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.comparing import assert_same_rows
from tests.llm.plainly import apply_random_edits, generate_text
from tillworks.llm.queries import read_vocabulary
from tillworks.scratch import materialize

PASSAGE = generate_text(900, 51)
CLEAN_DOCS = {doc_id: generate_text(doc_id, 40 + 3 * doc_id) for doc_id in range(60)}
LOW_QUALITY_DOCS = {
    100 + i: "$$$ ".join(generate_text(200 + i, 80).split()) for i in range(15)
}
INJECTED_DOCS = {
    200: CLEAN_DOCS[50],
    201: apply_random_edits(CLEAN_DOCS[59], 1, 1),
    202: f"{generate_text(901, 80)}. {PASSAGE} a{generate_text(902, 60)}",
    203: f"{generate_text(903, 90)}, {PASSAGE} b{generate_text(904, 50)}",
    204: PASSAGE,
    205: None,
    206: "",
    207: generate_text(905, 20_000),
}
# The last four column names deliberately collide with columns that the operators use.
SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
    | dict.fromkeys(["score", "kept", "row", "count"], pa.string())
)


def write_corpus(data_dir, texts: dict[int, str | None]) -> str:
    sources = ["hot"] * 7 + ["small", None]
    rows = [
        {
            "doc_id": doc_id,
            "text": text,
            "source": sources[doc_id % 9],
            "n_chars": len(text or ""),
            "score": "own",
        }
        for doc_id, text in texts.items()
    ]
    labels = {
        "doc_id": list(texts),
        "quality": [int(doc_id not in LOW_QUALITY_DOCS) for doc_id in texts],
    }
    pq.write_table(pa.Table.from_pylist(rows, SCHEMA), data_dir / "documents.parquet")
    pq.write_table(
        pa.table(labels, pa.schema(dict.fromkeys(labels, pa.int64()))),
        data_dir / "labels.parquet",
    )
    return str(data_dir)


@pytest.fixture(scope="module")
def stages(spark, tmp_path_factory) -> list[list[dict]]:
    """Run the pipeline and return each stage's input rows, followed by the final output rows."""
    stage_inputs = []

    def capture_input(stage):
        def wrapper(spark, docs, data_dir):
            assert docs.columns == SCHEMA.names
            stage_inputs.append(docs.toArrow().to_pylist())
            return stage(spark, docs, data_dir)

        return wrapper

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            corpus_pipeline,
            "STAGES",
            [(name, capture_input(stage)) for name, stage in corpus_pipeline.STAGES],
        )
        result_df = corpus_pipeline.run(
            spark,
            write_corpus(
                tmp_path_factory.mktemp("corpus"),
                CLEAN_DOCS | LOW_QUALITY_DOCS | INJECTED_DOCS,
            ),
        )
    return [*stage_inputs, result_df.toArrow().to_pylist()]


def get_texts_by_id(rows: list[dict]) -> dict[int, str | None]:
    return {row["doc_id"]: row["text"] for row in rows}


def test_removes_low_quality_documents_then_near_duplicates(stages):
    assert get_texts_by_id(stages[1]) == CLEAN_DOCS | INJECTED_DOCS
    assert get_texts_by_id(stages[2]) == CLEAN_DOCS | {
        doc_id: text for doc_id, text in INJECTED_DOCS.items() if doc_id > 201
    }


def test_removes_repeated_passages_and_preserves_clean_documents(stages):
    deduped_texts = {
        doc_id: INJECTED_DOCS[doc_id].replace(f" {PASSAGE} ", "")
        for doc_id in (202, 203)
    }
    assert get_texts_by_id(stages[3]) == CLEAN_DOCS | deduped_texts | {
        doc_id: INJECTED_DOCS[doc_id] for doc_id in (205, 206, 207)
    }
    assert all(
        row["n_chars"] == len(row["text"] or "") and row["score"] == "own"
        for row in stages[3]
    )


def test_upsamples_small_sources_and_encodes_every_row(spark, stages):
    before, after = (Counter(row["source"] for row in rows) for rows in stages[3:5])
    assert (
        after["hot"] <= before["hot"]
        and after["small"] > before["small"]
        and after[None] > before[None]
    )
    decoded_texts = (
        read_vocabulary(spark)
        .decode(pa.array([row["token_ids"] for row in stages[5]]))
        .to_pylist()
    )
    decoded_counts = Counter(
        (row["doc_id"], text.decode()) for row, text in zip(stages[5], decoded_texts)
    )
    assert decoded_counts == Counter(
        (row["doc_id"], row["text"] or "") for row in stages[4]
    )
    assert all(row["n_tokens"] == len(row["token_ids"]) for row in stages[5])


def test_duplicate_rows_keep_one_copy_with_text_intact(spark, frame):
    rows = [
        (1, CLEAN_DOCS[30]),
        (1, CLEAN_DOCS[30]),
        (1, CLEAN_DOCS[31]),
        (None, CLEAN_DOCS[31]),
        (None, CLEAN_DOCS[32]),
    ]
    deduped_df = corpus_pipeline.keep_one_per_group(
        spark, frame("doc_id long, text string", rows), ""
    )
    result_df = corpus_pipeline.cut_repeated_passages(
        spark, materialize(deduped_df), ""
    )
    assert_same_rows(
        result_df, [(1, CLEAN_DOCS[30]), (1, CLEAN_DOCS[31]), (None, CLEAN_DOCS[32])]
    )


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path, {})).count() == 0
