"""Queries that run the operators with production settings on the full tables of a corpus directory.

The directory contains the Parquet tables ``documents`` (doc_id, text, source), ``labels`` (doc_id, quality),
``embeddings`` (vec_id, embedding) and ``conversations`` (conv_id, turn, role, text).
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, crc32

from tillworks.llm.arrays import iter_utf8_bytes
from tillworks.llm.bpe import Vocabulary, encode_texts
from tillworks.llm.chat import format_reply_trees
from tillworks.llm.exact_search import quantize_vectors, find_top_inner_products
from tillworks.llm.language_model import score_documents
from tillworks.llm.licences import scan_licences
from tillworks.llm.minhash import MinHash
from tillworks.llm.mixing import sample_mixture
from tillworks.llm.multi_index import find_nearest_neighbours
from tillworks.llm.near_duplicates import near_duplicate_groups
from tillworks.llm.quality import fit_quality_model
from tillworks.llm.repeated_passages import remove_repeated_passages
from tillworks.llm.reply_trees import thread_by_turn

QUALITY_THRESHOLD = 0.3
RANK_FILE = "byte_bpe_multi_50k.tiktoken"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def read_vocabulary(spark: SparkSession, vocab_dir: str | None = None) -> Vocabulary:
    """Read the multilingual vocabulary from ``vocab_dir``, or from the directory set in ``TOKENIZER_DIR``."""
    vocab_dir = vocab_dir or os.environ.get("TOKENIZER_DIR")
    if not vocab_dir:
        raise RuntimeError(f"set TOKENIZER_DIR to the folder that holds {RANK_FILE}")
    return Vocabulary.read(
        spark,
        f"{vocab_dir if ':' in vocab_dir else 'file:' + os.path.abspath(vocab_dir)}/{RANK_FILE}",
    )


def is_holdout(n_buckets: int) -> Column:
    """Return a predicate that selects about one in ``n_buckets`` documents for the holdout set, by id hash."""
    return crc32(col("doc_id").cast("string")) % n_buckets == 0


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 5 nearest other embeddings by cosine similarity for each id divisible by 50."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return find_nearest_neighbours(
        embeddings.filter("vec_id % 50 = 0"), embeddings, k=5
    )


def embedding_inner_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 10 other embeddings by quantized inner product for each id divisible by 100."""
    embeddings = quantize_vectors(read_table(spark, data_dir, "embeddings"), scale=1024)
    return find_top_inner_products(
        embeddings.filter("vec_id % 100 = 0"), embeddings, k=10
    )


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using four-word shingles and an 80% similarity threshold."""
    return near_duplicate_groups(
        read_table(spark, data_dir, "documents"), MinHash(shingle_words=4)
    )


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect full licence texts and embedded licence notices in the documents."""
    return scan_licences(read_table(spark, data_dir, "documents"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being good, training on the labels of 80% of the ids."""
    docs = read_table(spark, data_dir, "documents")
    model = fit_quality_model(
        docs, read_table(spark, data_dir, "labels").filter(~is_holdout(5))
    )
    predicted = (col("score") >= QUALITY_THRESHOLD).cast("int")
    return model.score(docs).select(
        "doc_id", is_holdout(5).alias("held_out"), "score", predicted.alias("predicted")
    )


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document is covered by repeated 400-byte substrings, with a digest of the rest."""
    return remove_repeated_passages(
        read_table(spark, data_dir, "documents"), min_length=400
    ).selectExpr(
        "doc_id",
        "bigint(coalesce(octet_length(text), 0)) AS n_bytes",
        "bigint(coalesce(octet_length(text), 0) - length(kept)) AS n_removed",
        "bigint(size(removed)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, with digests of its token ids and their decoded bytes."""
    vocabulary = read_vocabulary(spark)

    @arrow_udf("n_tokens long, ids_sha256 string, decoded_sha256 string")
    def summarize_tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for token_ids in batches:
            id_digests = pa.array(
                [
                    sha256(row.values.to_numpy().astype("<u4")).hexdigest()
                    for row in token_ids
                ]
            )
            decoded_digests = pa.array(
                [
                    sha256(text).hexdigest()
                    for text in iter_utf8_bytes(vocabulary.decode(token_ids))
                ]
            )
            columns = [
                token_ids.value_lengths().cast(pa.int64()),
                id_digests,
                decoded_digests,
            ]
            yield pa.StructArray.from_arrays(
                columns, ["n_tokens", "ids_sha256", "decoded_sha256"]
            )

    encoded = encode_texts(read_table(spark, data_dir, "documents"), vocabulary)
    return encoded.select(
        "doc_id", summarize_tokens("token_ids").alias("digests")
    ).select("doc_id", "digests.*")


def document_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample documents with repeat counts to rebalance sources while preserving the corpus size."""
    return sample_mixture(read_table(spark, data_dir, "documents"))


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log10 probability under a trigram model trained on 90% of the ids."""
    return score_documents(
        read_table(spark, data_dir, "documents"), train=~is_holdout(10)
    )


def formatted_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each conversation as training text, with the spans that contribute to the loss."""
    return format_reply_trees(
        thread_by_turn(read_table(spark, data_dir, "conversations"))
    )
