"""Readers for JSON documents containing an array of records or a single record.

Objects are parsed as maps rather than with a fixed schema, because field naming and number quoting vary between
files. No schema inference pass is needed to discover the field names.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    expr,
    from_json,
    left,
    lit,
    ltrim,
    map_keys,
    map_values,
    substring,
    transform,
    when,
)

from tillworks.functions.numbers import strict_cast
from tillworks.functions.text import column_name
from tillworks.session import overriding

STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
JSON_WHITE_SPACE = " \t\r\n"
BYTE_ORDER_MARK = "\ufeff"
END_SENTINEL = "end of document"

# Hex patterns for the leading bytes of each encoding: a byte order mark (BOM) or a zero-padded ASCII character.
WIDE_ENCODINGS = {
    "UTF-32": "FFFE0000|0000FEFF|000000",
    "UTF-16LE": "FFFE|..00",
    "UTF-16BE": "FEFF|00",
}


def read_json_documents(
    spark: SparkSession, path: str, fields: dict[str, str]
) -> DataFrame:
    """Read each file as one JSON document and parse it with ``parse_records_with_status``. Parallelism is per file.

    Files are decoded as UTF-8, with or without a BOM, unless their leading bytes match one of ``WIDE_ENCODINGS``.
    """
    cases = (
        f"WHEN start RLIKE '^({prefix})' THEN decode(bytes, '{name}')"
        for name, prefix in WIDE_ENCODINGS.items()
    )
    files_df = spark.read.text(path, wholetext=True).selectExpr(
        "_metadata.file_path", "binary(value) AS bytes"
    )
    files_df = files_df.withColumn("start", F.hex(substring("bytes", 1, 4)))
    # A file truncated mid-character must be flagged as unreadable instead of failing the load.
    with overriding(spark, {"spark.sql.legacy.codingErrorAction": "true"}):
        documents_df = files_df.selectExpr(
            "file_path", f"CASE {' '.join(cases)} ELSE string(bytes) END AS content"
        )
    return parse_records_with_status(
        _strip_bom(documents_df), fields, keep=["file_path"]
    )


def read_json_lines(
    spark: SparkSession, path: str, fields: dict[str, str]
) -> DataFrame:
    """Read JSON Lines files with ``parse_records_with_status``. The files are splittable, so they can be any size."""
    documents_df = spark.read.text(path).selectExpr(
        "_metadata.file_path", "value AS content"
    )
    return parse_records_with_status(
        _strip_bom(documents_df), fields, keep=["file_path"]
    )


def parse_records_with_status(
    documents_df: DataFrame, fields: dict[str, str], keep: Sequence[str]
) -> DataFrame:
    """Return one row per JSON object and one per unreadable document (``readable`` false), with the ``keep`` columns.

    Keys are normalized, so ``Order ID`` maps to ``order_id``. Missing and malformed values become null.
    """
    return (
        parse_documents(documents_df)
        .selectExpr(
            *keep,
            "status != 'unreadable' AS readable",
            "explode_outer(objects) AS object",
        )
        .filter("object IS NOT NULL OR NOT readable")
        .withColumns(
            {
                "names": transform(map_keys("object"), column_name),
                "texts": map_values("object"),
            }
        )
        .selectExpr(
            *(
                f"get(texts, array_position(names, '{name}') - 1) {name}"
                for name in fields
            ),
            *keep,
            "readable",
        )
        .withColumns(
            {name: strict_cast(col(name), dtype) for name, dtype in fields.items()}
        )
    )


def parse_documents(documents_df: DataFrame) -> DataFrame:
    """Parse ``content`` as JSON, adding ``status`` (ok, empty or unreadable) and ``objects`` (null unless ok)."""
    content = col("content")
    first_char = left(ltrim(content, lit(JSON_WHITE_SPACE)), lit(1))
    is_single_object = col("opening") == "{"
    json_array = when(is_single_object, concat(lit("["), content, lit("]"))).otherwise(
        content
    )
    # from_json ignores anything after the first value, so append a sentinel to detect trailing content.
    with_sentinel = concat(lit("["), json_array, lit(f',[{{"{END_SENTINEL}":0}}]]'))
    parsed = from_json(
        with_sentinel, "array<array<map<string,string>>>", STRICT_JSON_OPTIONS
    )
    status_sql = f"""CASE
        WHEN opening = '' THEN 'empty'
        WHEN size(parsed) = 2
            AND map_contains_key(get(get(parsed, 1), 0), '{END_SENTINEL}')
            AND forall(get(parsed, 0), object -> object IS NOT NULL)
            AND (opening = '[' OR size(get(parsed, 0)) = 1) THEN 'ok'
        ELSE 'unreadable' END"""
    return (
        documents_df.withColumn("opening", first_char)
        .withColumn("parsed", parsed)
        .withColumn("status", expr(status_sql))
        .withColumn("objects", expr("if(status = 'ok', get(parsed, 0), NULL)"))
        .drop("opening", "parsed")
    )


def _strip_bom(documents_df: DataFrame) -> DataFrame:
    without_bom = expr(
        f"if(startswith(content, '{BYTE_ORDER_MARK}'), substr(content, 2), content)"
    )
    return documents_df.withColumn("content", without_bom)
