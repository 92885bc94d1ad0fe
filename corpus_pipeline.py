"""Convert raw documents to training tokens: quality filtering, deduplication, source mixing and BPE encoding."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, inline, length, size, struct, when

from tillworks.folders import generate_unique_name
from tillworks.llm.bpe import encode_texts
from tillworks.llm.mixing import mix_sources
from tillworks.llm.near_duplicates import drop_near_duplicates
from tillworks.llm.quality import fit_quality_model
from tillworks.llm.queries import QUALITY_THRESHOLD, read_table, read_vocabulary
from tillworks.llm.repeated_passages import remove_repeated_passages
from tillworks.llm.stages import workspace
from tillworks.scratch import materialize

# Low enough to catch any duplicated 50-word passage, high enough to preserve common phrases and single lines.
MIN_DUPLICATE_BYTES = 200


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on all labels. Null text is scored as empty text."""
    model = fit_quality_model(docs, read_table(spark, sf_dir, "labels"))
    score_col = generate_unique_name()
    return (
        model.score(docs, score_col)
        .filter(col(score_col) >= QUALITY_THRESHOLD)
        .drop(score_col)
    )


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the lowest ID in each near-duplicate group (80% Jaccard similarity on five-word shingles).

    Duplicate rows and rows with a null ID are deduplicated too. Documents with no words are always kept.
    """
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove every occurrence of a duplicated passage and drop documents that become blank as a result.

    ``n_chars`` is recomputed for modified texts. All other rows, including those with null or empty text, are unchanged.
    """
    deduped_df = remove_repeated_passages(
        docs.select("doc_id", "text", struct("*").alias("row")), MIN_DUPLICATE_BYTES
    )
    updated_row = col("row").withField("text", col("kept_text"))
    if "n_chars" in docs.columns:
        updated_row = updated_row.withField(
            "n_chars", length("kept_text").cast(docs.schema["n_chars"].dataType)
        )
    is_unchanged = size("removed") == 0
    output_rows = when(is_unchanged, array("row")).when(
        col("kept_text").rlike(r"\S"), array(updated_row)
    )
    return deduped_df.select(inline(output_rows))


def balance_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample large sources and upsample small ones, keeping the total word count. Copies retain their ``doc_id``."""
    return mix_sources(docs)


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with ``token_ids`` and add ``n_tokens``. Null or empty text produces no tokens."""
    encoded_df = encode_texts(docs, read_vocabulary(spark)).drop("text")
    return encoded_df.withColumn("n_tokens", size("token_ids").cast("long"))


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("minhash_near_dedup", keep_one_per_group),
    ("suffix_array_dedup", cut_repeated_passages),
    ("source_mixing", balance_sources),
    ("bpe_encoding", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    with workspace(spark) as work_dir:
        for stage_number, (_, stage) in enumerate(STAGES, start=1):
            docs = materialize(
                stage(spark, docs, sf_dir),
                work_dir if stage_number < len(STAGES) else None,
            )
    return docs
