"""Tests for the landing file readers. The data is synthetic and deliberately malformed where a test requires it."""

from __future__ import annotations

import csv
import io
import json
import re
from random import Random

import pyarrow.parquet as pq
import pytest

from tests.archives import make_file_rows
from tests.comparing import assert_same_rows, get_column_values
from tests.workbooks import read_sheet_rows, build_workbook
from tillworks.jobs.bronze import ingest_customers_workbook
from tillworks.quality.order_files import audit_files, infer_fields
from tillworks.sources.csv_files import read_csv_files
from tillworks.sources.deliveries import FILE_FIELDS
from tillworks.sources.json_files import read_json_documents
from tillworks.sources.landing import normalize_column_names, read_landing
from tillworks.sources.workbooks import read_workbooks
from tillworks.tables import BRONZE_PRODUCTS

FIELDS = {"item_id": "string", "note": "string", "amount": "int"}


def test_csv_fields_map_to_columns_by_position(spark, tmp_path):
    contents = [
        '﻿"any\nheader",x\n\na,"two\nlines, ""quoted""",1\nb,back\\slash\n#c, padded ,4.0,surplus\n,"",\n',
        'h\r\n\r\nd,"x",2\r\ne,short\r\n\r\nf,,\r\ng,mixed,3\nh,last,"4"',
        "\n\nheader after blank lines\ni",
        "header only",
        "",
    ]
    for index, content in enumerate(contents):
        (tmp_path / f"{index}.csv").write_bytes(content.encode())
    expected = [
        ("a", 'two\nlines, "quoted"', 1),
        ("b", "back\\slash", None),
        ("#c", " padded ", None),
        (None, None, None),
        ("d", "x", 2),
        ("e", "short", None),
        ("f", None, None),
        ("g", "mixed", 3),
        ("h", "last", 4),
        ("i", None, None),
    ]
    assert_same_rows(read_csv_files(spark, str(tmp_path), FIELDS), expected)


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
@pytest.mark.parametrize("quoting", [csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
def test_csv_round_trips_random_strings(spark, tmp_path, line_end, quoting):
    rng = Random(3)
    alphabet = 'a,"\\\n\r \té#'
    records = [
        ["".join(rng.choices(alphabet, k=rng.randrange(5))) for _ in range(3)]
        for _ in range(3000)
    ]
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator=line_end, quoting=quoting).writerows(
        [["header"], *records]
    )
    (tmp_path / "records.csv").write_bytes(buffer.getvalue().encode())
    df = read_csv_files(spark, str(tmp_path), dict.fromkeys("abc", "string"))
    assert_same_rows(
        df, [tuple(field or None for field in record) for record in records]
    )


def test_json_reader_normalizes_field_names_and_casts_quoted_values(spark, tmp_path):
    documents = {
        "array": '[\n{"Item ID": "a", "NOTE": " x\\n", "Amount": "7", "extra": [1]},\n{"amount": 1.5}, {}\n]',
        "single": ' {"item_id": "b", "note": null, "amount": "n/a"}\n',
        "no objects": "[]",
        "blank": " \n",
        "cut off": '[{"Item ID": "c"}, {"Item',
    }
    for name, content in documents.items():
        (tmp_path / name.replace(" ", "_")).write_text(content)
    df = read_json_documents(spark, str(tmp_path), FIELDS)
    expected = [
        ("a", " x\n", 7),
        (None, None, None),
        (None, None, None),
        ("b", None, None),
    ]
    assert_same_rows(df.filter("readable").select(*FIELDS), expected)
    assert [
        path.rpartition("/")[2]
        for path in get_column_values(df.filter("NOT readable"), "file_path")
    ] == ["cut_off"]


def test_json_reader_returns_same_rows_across_encodings(spark, tmp_path):
    text = '[{"Item ID": "Zoë 😀", "Amount": 1}]'
    with_bom = [
        f"\ufeff{text}".encode(codec)
        for codec in ("utf-8", "utf-16-le", "utf-16-be", "utf-32-le", "utf-32-be")
    ]
    without_bom = [text.encode(codec) for codec in ("utf-8", "utf-16-le", "utf-16-be")]
    empty = [b"\xef\xbb\xbf", b"\xff\xfe", b""]
    truncated = [with_bom[1][:-1], with_bom[2][:40]]
    for index, content in enumerate([*with_bom, *without_bom, *empty, *truncated]):
        (tmp_path / f"{index}.json").write_bytes(content)
    df = read_json_documents(spark, str(tmp_path), FIELDS).drop("file_path")
    assert_same_rows(
        df, [("Zoë 😀", None, 1, True)] * 8 + [(None, None, None, False)] * 2
    )


def test_audit_requires_single_complete_object_or_array_of_objects(frame):
    record_counts = {"[]": 0, "{}": 1, ' [{"a": {"b": [1]}}, {}]\r\n': 2}
    unreadable = [
        "{}{}",
        "{},{}",
        "[{}] x",
        "[{}]]",
        "[{}],[{}]",
        "[{},]",
        "[1]",
        "[null]",
        '[""]',
        "[[{}]]",
        "null",
    ]
    unreadable += ['""', "7", "{'a': 1}", '{"a": NaN}', '[{"a": 1}', " "]
    expected = {
        **{content: ("ok", count) for content, count in record_counts.items()},
        **dict.fromkeys(["", " \t\r\n"], ("empty", 0)),
        **dict.fromkeys(unreadable, ("unreadable", 0)),
    }
    audit_rows = (
        audit_files(frame(FILE_FIELDS, make_file_rows(*expected)))
        .orderBy("file_id")
        .collect()
    )
    assert (
        dict(zip(expected, ((row.status, row.records) for row in audit_rows)))
        == expected
    )


def test_infers_field_types_from_json_literals(frame):
    first = '[{"Whole": 1, "Point": 1, "Power": 1e2, "Huge": 9223372036854775808, "Quoted": 1, "Flag": true}]'
    second = '{"WHOLE": -5, "Point": 2.0, "Quoted": "2", "Flag": null, "Nothing": null, "Nested": {"a": 1, "a": 2}}'
    expected = [
        ("whole", 2, 2, 2, "bigint"),
        ("point", 1, 2, 2, "double"),
        ("power", 1, 1, 1, "double"),
        ("huge", 1, 1, 1, "double"),
        ("quoted", 1, 2, 2, "string"),
        ("flag", 1, 2, 1, "boolean"),
        ("nothing", 1, 1, 0, "string"),
        ("nested", 1, 1, 1, "string"),
    ]
    third = r'{"Say \"so\"": "true", "Vast": -1e999}'
    truncated = r'[{"Lost": "a \" b'
    expected += [('say_"so"', 1, 1, 1, "string"), ("vast", 1, 1, 1, "double")]
    assert_same_rows(
        infer_fields(
            frame(FILE_FIELDS, make_file_rows(first, second, third, truncated))
        ),
        expected,
    )


def test_workbook_reader_reads_named_sheet_and_flags_unreadable_files(spark, tmp_path):
    inline = '<c t="inlineStr"><is><r><t>in</t></r><r><t> </t></r><r><t>line</t></r></is></c>'
    formulas = '<c t="e"><f>1/0</f><v>#DIV/0!</v></c><c><f>6*2</f><v>1.2E1</v></c>'
    records = [
        ["Id", "Note", "Amount"],
        ["a", " x < y\r\n", 7, "surplus"],
        [],
        [None, "a", "NaN"],
        [5e9, "", 2.5],
    ]
    blank_rows = [["", None, None, "surplus"], '<c r="A9" s="1"/>']
    contents = [
        build_workbook(
            {
                "Notes": [["h"], ["ignored"]],
                "Worksheet": [*records, inline + formulas, *blank_rows],
            }
        ),
        build_workbook({"Worksheet": [[], [" ", "007", "-3"]]}),
        build_workbook({"Worksheet": []}),
        build_workbook({"Export": [["h"], ["c"]]}),
        build_workbook({"Worksheet": [["h"], ["before the damage"], "<c>"]}),
        build_workbook({"Worksheet": records})[:300],
        b"plain text",
    ]
    for index, content in enumerate(contents):
        (tmp_path / f"{index}.xlsx").write_bytes(content)
    df = read_workbooks(spark, str(tmp_path), FIELDS)
    text_rows = [
        ("a", " x < y\r\n", 7),
        (None, "a", None),
        ("in line", None, 12),
        (" ", "007", -3),
    ]
    assert_same_rows(
        df.filter("readable").select(*FIELDS), [*text_rows, ("5000000000", None, None)]
    )
    assert sorted(
        path[-6] for path in get_column_values(df.filter("NOT readable"), "file_path")
    ) == list("3456")


def test_sample_workbook_ingestion_matches_reference_reader(spark, sample):
    expected = []
    for content in pq.read_table(f"{sample}/customer_workbooks.parquet")[
        "content"
    ].to_pylist():
        for *text_fields, code, region in read_sheet_rows(
            content, "Worksheet", "ABCDEFGHIJK"
        ):
            is_int32 = (
                re.fullmatch(r"[+-]?[0-9]+", code or "")
                and -(2**31) <= int(code) < 2**31
            )
            expected.append((*text_fields, int(code) if is_int32 else None, region))
    assert len(expected) > 100
    assert_same_rows(ingest_customers_workbook(spark, sample), expected)


@pytest.mark.parametrize("ending", ["csv", "XLSX", "json", "jsonl", "parquet"])
def test_all_formats_produce_same_bronze_rows(spark, frame, tmp_path, ending):
    headers = [
        "Product ID",
        "Category",
        "Sub Category",
        "Product Name",
        "State",
        "Price per Product",
    ]
    records = [
        ("P-1", "Garden", "Tools", 'Rake, 5"', None, 2.5),
        ("P-2", None, None, "Hose\nReel", None, None),
    ]
    json_records = [dict(zip(headers, record)) for record in records]
    with open(tmp_path / "products.csv", "w", newline="") as file:
        csv.writer(file).writerows([headers, *records])
    (tmp_path / "products.XLSX").write_bytes(
        build_workbook({"Worksheet": [headers, *records]})
    )
    (tmp_path / "products.json").write_text(json.dumps(json_records, indent=2))
    (tmp_path / "products.jsonl").write_text("\n\n".join(map(json.dumps, json_records)))
    frame(BRONZE_PRODUCTS.fields, records).toDF(*headers).drop("State").write.parquet(
        f"{tmp_path}/products.parquet"
    )

    df = read_landing(spark, BRONZE_PRODUCTS, f"{tmp_path}/*.{ending}").select(
        BRONZE_PRODUCTS.columns
    )
    assert dict(df.dtypes) == BRONZE_PRODUCTS.fields
    assert_same_rows(df, records)


def test_rejects_column_names_that_collide_after_normalization(frame):
    with pytest.raises(ValueError, match="Order ID, order_id"):
        normalize_column_names(
            frame("`Order ID` string, order_id string, `Ship Mode` string", [])
        )
