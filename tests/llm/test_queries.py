"""Validate the production queries on the sample corpus against SQL specs, brute-force references or labels."""

from __future__ import annotations

import zlib
from hashlib import sha256

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest
import tiktoken

from tests.comparing import assert_same_rows, to_sorted_rows
from tests.llm.plainly import ReferenceNgramModel, remove_duplicate_spans, tokenize
from tillworks.llm import queries
from tillworks.llm.__main__ import main
from tillworks.llm.automaton import Smoothing
from tillworks.specifications import load_specification


@pytest.fixture(scope="module")
def corpus(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="module")
def texts(corpus) -> dict[int, str]:
    return dict(
        to_sorted_rows(
            pq.read_table(f"{corpus}/documents.parquet", columns=["doc_id", "text"])
        )
    )


def hash_bucket(doc_id: int, num_buckets: int) -> int:
    return zlib.crc32(str(doc_id).encode()) % num_buckets


@pytest.mark.parametrize(
    "query", [queries.document_near_duplicates, queries.embedding_inner_products]
)
def test_query_matches_sql_spec(spark, sample, query):
    with duckdb.connect() as connection:
        for table in ("documents", "embeddings"):
            connection.read_parquet(f"{sample}/{table}.parquet").create_view(table)
        expected = connection.sql(load_specification(query.__name__)).to_arrow_table()
    result = query(spark, sample).toArrow()
    assert (result.schema.names, result.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    assert_same_rows(result, expected)


def test_embedding_neighbours_meet_recall_target(spark, data_root):
    table = pq.read_table(data_root / "sf0.1" / "embeddings.parquet")
    ids = table["vec_id"].to_numpy()
    vectors = np.array(table["embedding"].to_pylist())
    normalised = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    query_indices = np.flatnonzero(ids % 50 == 0)
    expected = {
        (ids[i], vec_id)
        for i in query_indices
        for vec_id in ids[np.argsort(-normalised @ normalised[i])[1:6]]
    }
    actual = to_sorted_rows(
        queries.embedding_neighbours(spark, str(data_root / "sf0.1")).select(
            "query_id", "vec_id"
        )
    )
    assert len(actual) == len(expected) and len(
        expected.intersection(actual)
    ) >= 0.9 * len(expected)


def test_document_quality_is_accurate_on_holdout_set(spark, sample):
    labels = dict(
        to_sorted_rows(
            pq.read_table(f"{sample}/labels.parquet", columns=["doc_id", "quality"])
        )
    )
    scored = to_sorted_rows(queries.document_quality(spark, sample))
    assert len(scored) == pq.read_metadata(f"{sample}/documents.parquet").num_rows
    for doc_id, held_out, score, predicted in scored:
        assert (held_out, predicted) == (hash_bucket(doc_id, 5) == 0, score >= 0.3)
    correct = [
        predicted == labels[doc_id]
        for doc_id, held_out, _, predicted in scored
        if held_out and doc_id in labels
    ]
    assert len(correct) > 50 and np.mean(correct) >= 0.95


def test_document_repeats_match_brute_force(spark, corpus, texts):
    expected = [
        (
            doc_id,
            len(text.encode()),
            len(text.encode()) - len(deduped),
            len(spans),
            sha256(deduped).hexdigest(),
        )
        for (doc_id, text), (spans, deduped) in zip(
            texts.items(), remove_duplicate_spans(list(texts.values()), 400)
        )
    ]
    assert any(row[2] for row in expected)
    assert_same_rows(queries.document_repeats(spark, corpus), expected)


def test_document_tokens_match_tiktoken(spark, corpus, texts):
    vocabulary = queries.read_vocabulary(spark)
    ranks = {token: rank for rank, token in enumerate(vocabulary.tokens)}
    encoding = tiktoken.Encoding(
        "same", pat_str=vocabulary.pattern, mergeable_ranks=ranks, special_tokens={}
    )
    expected = [
        (
            doc_id,
            len(token_ids),
            sha256(np.array(token_ids, "<u4")).hexdigest(),
            sha256(text.encode()).hexdigest(),
        )
        for (doc_id, text), token_ids in zip(
            texts.items(), map(encoding.encode_ordinary, texts.values())
        )
    ]
    assert_same_rows(queries.document_tokens(spark, corpus), expected)


def test_document_likelihoods_match_reference_model(spark, corpus, texts):
    model = ReferenceNgramModel(
        [text for doc_id, text in texts.items() if hash_bucket(doc_id, 10)], Smoothing()
    )
    expected = [
        (doc_id, hash_bucket(doc_id, 10) == 0, *model.scores(text))
        for doc_id, text in texts.items()
    ]
    assert_same_rows(queries.document_likelihoods(spark, corpus), expected)


def test_detects_all_documents_with_licence_notices(spark, corpus, texts):
    actual = queries.document_licences(spark, corpus).selectExpr(
        "doc_id", "size(notices) > 0"
    )
    expected = [
        (doc_id, " under " in text or "rights reserved" in text)
        for doc_id, text in texts.items()
    ]
    assert any(has_notice for _, has_notice in expected)
    assert_same_rows(actual, expected)


def test_mixture_token_count_is_close_to_corpus_total(spark, corpus, texts):
    mixture = to_sorted_rows(
        queries.document_mixture(spark, corpus).select("doc_id", "n_tokens")
    )
    assert all(n_tokens == len(tokenize(texts[doc_id])) for doc_id, n_tokens in mixture)
    total_tokens = sum(len(tokenize(text)) for text in texts.values())
    assert sum(n_tokens for _, n_tokens in mixture) == pytest.approx(
        total_tokens, rel=0.2
    )


def test_cli_writes_full_result(spark, corpus, tmp_path):
    main(
        ["formatted_conversations", "--corpus", corpus, "--output", f"{tmp_path}/chats"]
    )
    turn_counts = (
        pq.read_table(f"{corpus}/conversations.parquet")
        .group_by("conv_id")
        .aggregate([([], "count_all")])
    )
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/chats").select("conv_id", "n_turns"),
        turn_counts,
    )
