"""Reader for Excel workbooks (``.xlsx``), which are ZIP archives of XML parts with at most 2^20 rows per sheet.

Python only extracts the XML parts. Rows and cells are parsed with Spark's XML functions.
"""

from __future__ import annotations

import io
import posixpath
import zlib
from string import ascii_uppercase
from xml.etree import ElementTree
from zipfile import BadZipFile, ZipFile

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    char,
    coalesce,
    col,
    concat_ws,
    explode_outer,
    expr,
    from_xml,
    get,
    lit,
    regexp_substr,
    replace,
    struct,
    transform,
    when,
)

from tillworks.functions.numbers import strict_cast
from tillworks.session import expose_package

SHEET_NAME = "Worksheet"

# A string is a single text element, or several runs if partly formatted. A cell has a reference, a type and a value.
RICH_TEXT_SCHEMA = "struct<t: string, r: array<struct<t: string>>>"
CELL_SCHEMA = f"struct<_r: string, _t: string, v: string, `is`: {RICH_TEXT_SCHEMA}>"
SHEET_SCHEMA = f"sheetData struct<row: array<struct<_r: int, c: array<{CELL_SCHEMA}>>>>, broken string"
SHARED_STRINGS_SCHEMA = f"si array<{RICH_TEXT_SCHEMA}>, broken string"
XML_OPTIONS = {
    "ignoreSurroundingSpaces": "false",
    "ignoreNamespace": "true",
    "columnNameOfCorruptRecord": "broken",
}


def read_workbooks(
    spark: SparkSession, path: str, fields: dict[str, str], sheet: str = SHEET_NAME
) -> DataFrame:
    """Read one sheet per workbook by column position, skipping the header and empty rows and adding ``file_path``.

    Empty, error and malformed cells become null, formulas return their cached result, and integers are read as plain
    digits. A file that is unreadable or lacks the sheet produces one row with ``readable`` set to false.
    """
    expose_package(spark)

    @arrow_udf("array<string>")
    def unzip(contents: pa.Array) -> pa.Array:
        return pa.array(
            [_extract_xml_parts(content.as_py(), sheet) for content in contents],
            pa.list_(pa.string()),
        )

    workbooks_df = (
        spark.read.format("binaryFile")
        .load(path)
        .withColumn("xml", unzip.asNondeterministic()("content"))
    )
    rows_df = (
        workbooks_df.withColumn(
            "sheet", from_xml(col("xml")[0], SHEET_SCHEMA, XML_OPTIONS)
        )
        .withColumn(
            "shared", from_xml(col("xml")[1], SHARED_STRINGS_SCHEMA, XML_OPTIONS)
        )
        .withColumn(
            "readable",
            expr("xml IS NOT NULL AND sheet.broken IS NULL AND shared.broken IS NULL"),
        )
        .withColumn(
            "rows",
            expr(
                "filter(sheet.sheetData.row, (row, at) -> readable AND nvl(row._r, at + 1) > 1)"
            ),
        )
        .select(
            "path",
            "readable",
            explode_outer(transform("rows", _parse_cells)).alias("cells"),
        )
    )
    cell_values = {
        name: expr(
            f"nullif(get(cells.text, array_position(cells.letters, '{letter}') - 1), '')"
        )
        for name, letter in zip(fields, ascii_uppercase[: len(fields)], strict=True)
    }
    return rows_df.filter(
        coalesce(*cell_values.values()).isNotNull() | ~col("readable")
    ).select(
        *(
            strict_cast(cell_values[name], dtype).alias(name)
            for name, dtype in fields.items()
        ),
        col("path").alias("file_path"),
        "readable",
    )


def _extract_xml_parts(content: bytes, sheet: str) -> list[str] | None:
    """Return the XML of the sheet and the shared strings table, or ``None`` if extraction fails."""
    try:
        with ZipFile(io.BytesIO(content)) as workbook:
            rels = list(
                ElementTree.fromstring(workbook.read("xl/_rels/workbook.xml.rels"))
            )
            sheet_entries = ElementTree.fromstring(
                workbook.read("xl/workbook.xml")
            ).iterfind("{*}sheets/{*}sheet")
            sheet_entry = {entry.get("name"): entry for entry in sheet_entries}[sheet]
            (rel_id,) = (
                value for name, value in sheet_entry.items() if name.endswith("}id")
            )
            (sheet_rel,) = (rel for rel in rels if rel.get("Id") == rel_id)
            sst_rels = [
                rel for rel in rels if rel.get("Type", "").endswith("/sharedStrings")
            ]
            paths = [
                posixpath.normpath(posixpath.join("/xl", rel.attrib["Target"]))
                for rel in (sheet_rel, *sst_rels)
            ]
            return [
                *(workbook.read(path[1:]).decode("utf-8-sig") for path in paths),
                "<sst/>",
            ]
    except (
        BadZipFile,
        EOFError,
        KeyError,
        RuntimeError,
        ValueError,
        ElementTree.ParseError,
        zlib.error,
    ):
        return None


def _parse_cells(row: Column) -> Column:
    """Parse each cell of a row into a struct of its column ``letters`` and ``text`` value."""

    def to_plain_text(rich_text: Column) -> Column:
        return concat_ws("", rich_text["t"], rich_text["r"]["t"])

    def parse_cell(cell: Column, index: Column) -> Column:
        cell_type = coalesce(cell["_t"], lit("n"))
        value = cell["v"]
        int_value = value.try_cast("decimal(38,0)")
        text = (
            when(
                cell_type == "s", to_plain_text(get("shared.si", value.try_cast("int")))
            )
            .when(cell_type == "inlineStr", to_plain_text(cell["is"]))
            .when(
                (cell_type == "n")
                & (int_value.cast("double") == value.try_cast("double")),
                int_value.cast("string"),
            )
            .when(cell_type != "e", value)
        )
        column_letters = coalesce(
            regexp_substr(cell["_r"], lit("[A-Z]+")), char(index + ord("A"))
        )
        return struct(
            column_letters.alias("letters"),
            replace(text, lit("_x000D_"), lit("\r")).alias("text"),
        )

    return transform(row["c"], parse_cell)
