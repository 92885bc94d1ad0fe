"""Reader for CSV files with a header row, quotes escaped by doubling, and multiline quoted fields."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, from_csv, lit, posexplode, regexp_extract_all

from tillworks.functions.numbers import strict_cast
from tillworks.tables import to_ddl

# Spark's CSV reader supports one line separator per file and cannot distinguish the CR of a CRLF from a trailing CR
# in a quoted field. These patterns therefore split records on LF or CRLF outside quotes before parsing.
FIELD_PATTERN = r'(?:"[^"]*+")*+(?:[^,\r\n]++|\r(?!\n))*+'
RECORD_PATTERN = rf"(?:\A﻿)?+(?:\r?\n)*+({FIELD_PATTERN}(?:,{FIELD_PATTERN})*+)"


def read_csv_files(spark: SparkSession, path: str, fields: dict[str, str]) -> DataFrame:
    """Read CSV columns by position. Missing, empty and malformed fields become null; only blank lines are dropped.

    Multiline quoted fields make the files non-splittable, so each is read whole and parallelism is per file.
    """
    files_df = spark.read.text(path, wholetext=True)
    records_df = files_df.select(
        posexplode(regexp_extract_all("value", lit(RECORD_PATTERN)))
    ).filter("pos > 0 AND col != ''")
    parsed_df = records_df.select(
        from_csv("col", to_ddl(dict.fromkeys(fields, "string")), {"escape": '"'}).alias(
            "texts"
        )
    )
    return parsed_df.select(
        [
            strict_cast(col("texts")[name], dtype).alias(name)
            for name, dtype in fields.items()
        ]
    )
