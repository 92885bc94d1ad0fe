"""Pre-ingestion checks for order files. ``files`` has one row per file, with ``file_id`` and ``content``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, expr, regexp_replace

from tillworks.functions.text import column_name
from tillworks.operators.lookup import lookup
from tillworks.scratch import materialize, measure
from tillworks.sources.deliveries import ORDER_FILES
from tillworks.sources.json_files import parse_documents
from tillworks.tables import ORDER_FIELDS

JSON_STRING_PATTERN = r'(?s)"((?:[^"\\]++|\\.)*+)("|\\?\z)'


def audit_files(files: DataFrame) -> DataFrame:
    """Report each file's status (``ok``, ``empty`` or ``unreadable``), record count, size and any file it duplicates.

    Only file hashes are shuffled, never file contents.
    """
    file_stats = materialize(
        parse_documents(files).selectExpr(
            "file_id",
            "status",
            "bigint(coalesce(array_size(objects), 0)) AS records",
            "bigint(octet_length(content)) AS size_bytes",
            "sha2(content, 256) AS digest",
        )
    )
    digest_counts = file_stats.groupBy("digest").agg(
        F.min("file_id").alias("original"), count("*").alias("copies")
    )
    return lookup(
        file_stats, digest=measure(digest_counts.filter("copies > 1"))
    ).selectExpr(
        "file_id",
        "status",
        "records",
        "size_bytes",
        "nullif(original, file_id) AS copy_of",
    )


def infer_fields(files: DataFrame) -> DataFrame:
    """Infer the narrowest type for each normalised field name and count its spellings, files and non-null values."""
    # "7" and 7 are indistinguishable when parsed as strings, so prefix every quoted string with a marker first.
    marked_files = files.withColumn(
        "content", regexp_replace("content", JSON_STRING_PATTERN, '"q$1$2')
    )
    value_type_sql = """CASE
        WHEN value IS NULL THEN 'null'
        WHEN value IN ('true', 'false') THEN 'boolean'
        WHEN left(value, 1) IN ('q', '{', '[') THEN 'string'
        WHEN value RLIKE '^-?[0-9]+$' AND try_cast(value AS bigint) IS NOT NULL THEN 'bigint'
        ELSE 'double' END"""
    type_counts = (
        parse_documents(marked_files)
        .selectExpr("file_id", "explode_outer(objects) AS object")
        .selectExpr("file_id", "explode(object) AS (label, value)")
        .groupBy(
            "file_id",
            expr("substr(label, 2) AS label"),
            expr(value_type_sql).alias("kind"),
        )
        .count()
    )
    inferred_type_sql = """CASE
        WHEN every(kind = 'null') THEN 'string'
        WHEN every(kind IN ('null', 'bigint')) THEN 'bigint'
        WHEN every(kind IN ('null', 'bigint', 'double')) THEN 'double'
        WHEN every(kind IN ('null', 'boolean')) THEN 'boolean'
        ELSE 'string' END"""
    return type_counts.groupBy(column_name("label").alias("field_name")).agg(
        count_distinct("label").alias("spellings"),
        count_distinct("file_id").alias("files"),
        expr("sum(if(kind = 'null', 0, count)) AS filled"),
        expr(inferred_type_sql).alias("inferred_type"),
    )


def order_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit landed order files before ingestion, flagging unreadable, empty and duplicate files."""
    return audit_files(ORDER_FILES.read(spark, data_dir))


def infer_order_file_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the fields, spellings and types in the order files to detect schema drift from bronze."""
    fields = infer_fields(ORDER_FILES.read(spark, data_dir))
    return fields.withColumn("in_bronze", col("field_name").isin(*ORDER_FIELDS))
