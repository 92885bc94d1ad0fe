"""Test helpers for building and reading small XLSX workbooks."""

from __future__ import annotations

import io
from collections.abc import Iterable, Sequence
from decimal import Decimal
from xml.etree.ElementTree import Element, fromstring
from xml.sax.saxutils import escape
from zipfile import ZIP_DEFLATED, BadZipFile, ZipFile

SHEET_XMLNS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
RELATIONSHIPS_XMLNS = (
    'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"'
)
PACKAGE_XMLNS = 'xmlns="http://schemas.openxmlformats.org/package/2006/relationships"'


def build_workbook(sheets: dict[str, Iterable[Sequence | str]]) -> bytes:
    """Build an XLSX workbook with shared strings, omitting null cells. A row given as a string is used as raw XML."""
    shared_strings: dict[str, int] = {}

    def render_cell(address: str, value: object) -> str:
        if isinstance(value, str):
            return f'<c r="{address}" t="s"><v>{shared_strings.setdefault(value, len(shared_strings))}</v></c>'
        return "" if value is None else f'<c r="{address}"><v>{value}</v></c>'

    def render_row(row_number: int, values: Sequence | str) -> str:
        if isinstance(values, str):
            return f"<row>{values}</row>"
        return (
            "<row>"
            + "".join(
                render_cell(f"{chr(65 + i)}{row_number}", value)
                for i, value in enumerate(values)
            )
            + "</row>"
        )

    buffer = io.BytesIO()
    with ZipFile(buffer, "w", ZIP_DEFLATED) as workbook:
        sheets_xml, rels_xml = (
            "",
            '<Relationship Id="texts" Type="relationships/sharedStrings" Target="sharedStrings.xml"/>',
        )
        for sheet_id, (name, rows) in enumerate(sheets.items(), start=1):
            rows_xml = "".join(
                render_row(row_number, values)
                for row_number, values in enumerate(rows, start=1)
            )
            sheet_path = f"worksheets/sheet{sheet_id}.xml"
            workbook.writestr(
                f"xl/{sheet_path}",
                f"<worksheet {SHEET_XMLNS}><sheetData>{rows_xml}</sheetData></worksheet>",
            )
            sheets_xml += (
                f'<sheet name="{name}" sheetId="{sheet_id}" r:id="rId{sheet_id}"/>'
            )
            rels_xml += f'<Relationship Id="rId{sheet_id}" Target="{sheet_path}"/>'
        strings_xml = "".join(
            f"<si><t>{escape(text, {chr(13): '_x000D_'})}</t></si>"
            for text in shared_strings
        )
        workbook.writestr(
            "xl/sharedStrings.xml", f"<sst {SHEET_XMLNS}>{strings_xml}</sst>"
        )
        workbook.writestr(
            "xl/workbook.xml",
            f"<workbook {SHEET_XMLNS} {RELATIONSHIPS_XMLNS}><sheets>{sheets_xml}</sheets></workbook>",
        )
        workbook.writestr(
            "xl/_rels/workbook.xml.rels",
            f"<Relationships {PACKAGE_XMLNS}>{rels_xml}</Relationships>",
        )
    return buffer.getvalue()


def read_sheet_rows(
    content: bytes, sheet_name: str, columns: str
) -> list[list[str | None]]:
    """Read the given columns of each non-empty row below row 1 as strings.

    This is a simple reference reader. It returns no rows for an unreadable file.
    """

    def extract_text(element: Element) -> str:
        return "".join(
            node.text or ""
            for path in ("{*}t", "{*}r/{*}t")
            for node in element.iterfind(path)
        )

    def parse_cell(cell: Element) -> str | None:
        cell_type = cell.get("t", "n")
        raw_value = cell.findtext("{*}v")
        if cell_type == "inlineStr":
            return extract_text(cell.find("{*}is"))
        if not raw_value or cell_type == "e":
            return None
        if cell_type == "n" and float(raw_value).is_integer():
            return str(int(Decimal(raw_value)))
        return shared_strings[int(raw_value)] if cell_type == "s" else raw_value

    try:
        workbook = ZipFile(io.BytesIO(content))
    except BadZipFile:
        return []
    parts = {
        name: fromstring(workbook.read(name))
        for name in workbook.namelist()
        if name.endswith((".xml", ".rels"))
    }
    if (
        sheet := parts["xl/workbook.xml"].find(f".//{{*}}sheet[@name='{sheet_name}']")
    ) is None:
        return []
    (sheet_rel,) = (
        rel
        for rel in parts["xl/_rels/workbook.xml.rels"]
        if rel.get("Id") in sheet.attrib.values()
    )
    shared_strings = [
        extract_text(element) for element in parts.get("xl/sharedStrings.xml", [])
    ]
    rows = parts["xl/" + sheet_rel.get("Target").removeprefix("/xl/")].iterfind(
        ".//{*}row[@r!='1']"
    )
    records = (
        {cell.get("r").rstrip("0123456789"): parse_cell(cell) or None for cell in row}
        for row in rows
    )
    return list(
        filter(any, ([record.get(column) for column in columns] for record in records))
    )
