"""Minimal xlsx writer and reader, independent of the library's implementation."""

import re
from datetime import datetime, timedelta
from decimal import Decimal
from io import BytesIO
from xml.dom import minidom
from xml.sax.saxutils import escape
from zipfile import BadZipFile, ZipFile

SPREADSHEET_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
RELATIONSHIPS_NS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
DAY_ZERO = datetime(1899, 12, 30)

# Style 1 is a built-in date, 2 a custom date, and 3 a number whose unit contains date format codes.
_STYLES_XML = (
    '<numFmts><numFmt numFmtId="164" formatCode="d.m.yyyy"/>'
    '<numFmt numFmtId="165" formatCode="[Red]0 &quot;days&quot;"/></numFmts>'
    '<cellXfs><xf/><xf numFmtId="14"/><xf numFmtId="164"/><xf numFmtId="165"/></cellXfs>'
)


def build_workbook_from_xml(
    rows_xml: str, shared_strings: str = "", sheet: str = "Detail", options: str = ""
) -> bytes:
    """Build a workbook from raw XML, with the data sheet second and a non-standard part name."""

    def build_relationships(**targets: str) -> str:
        entries = (
            f'<Relationship Id="{rel_type}" Type="{RELATIONSHIPS_NS}/{rel_type}" Target="{target}"/>'
            for rel_type, target in targets.items()
        )
        return f"<Relationships>{''.join(entries)}</Relationships>"

    parts = {
        "_rels/.rels": build_relationships(officeDocument="xl/workbook.xml"),
        "xl/_rels/workbook.xml.rels": build_relationships(
            worksheet="/xl/data.xml",
            styles="styles.xml",
            sharedStrings="sharedStrings.xml",
        ),
        "xl/workbook.xml": (
            f'<workbook xmlns="{SPREADSHEET_NS}" xmlns:r="{RELATIONSHIPS_NS}">{options}<sheets>'
            f'<sheet name="Notes" r:id="none"/><sheet name="{sheet}" r:id="worksheet"/>'
            "</sheets></workbook>"
        ),
        "xl/data.xml": f'<worksheet xmlns="{SPREADSHEET_NS}"><sheetData>{rows_xml}</sheetData></worksheet>',
        "xl/styles.xml": f'<styleSheet xmlns="{SPREADSHEET_NS}">{_STYLES_XML}</styleSheet>',
        "xl/sharedStrings.xml": f'<sst xmlns="{SPREADSHEET_NS}">{shared_strings}</sst>',
    }
    buffer = BytesIO()
    with ZipFile(buffer, "w") as package:
        for name, xml in parts.items():
            package.writestr(name, xml)
    return buffer.getvalue()


def build_workbook(*rows: list, sheet: str = "Detail") -> bytes:
    """Build a workbook from rows of Python values; the first row is the header."""
    return build_workbook_from_xml(
        "".join(f"<row>{''.join(map(_build_cell_xml, r))}</row>" for r in rows),
        sheet=sheet,
    )


def _build_cell_xml(value) -> str:
    if value is None:
        return "<c/>"
    if isinstance(value, str):
        return f'<c t="inlineStr"><is><t>{escape(value)}</t></is></c>'
    if isinstance(value, bool):
        return f'<c t="b"><v>{int(value)}</v></c>'
    if isinstance(value, datetime):
        return f'<c s="1"><v>{(value - DAY_ZERO) / timedelta(days=1)}</v></c>'
    return f"<c><v>{value}</v></c>"


def read_workbook(content: bytes) -> dict[str, list[list]]:
    """Return each sheet's rows as lists of Python values, or an empty dict for non-zip content."""
    try:
        package = ZipFile(BytesIO(content))
    except BadZipFile:
        return {}
    documents = {
        name: minidom.parseString(package.read(name)) for name in package.namelist()
    }

    def find_elements(part: str, tag: str) -> list:
        return documents[part].getElementsByTagName(tag) if part in documents else []

    def get_text(node, tag: str = "t") -> str:
        return "".join(
            child.data for t in node.getElementsByTagName(tag) for child in t.childNodes
        )

    shared_strings = [
        get_text(item) for item in find_elements("xl/sharedStrings.xml", "si")
    ]
    styles = find_elements("xl/styles.xml", "cellXfs")[0].childNodes

    def parse_cell(cell):
        cell_type = cell.getAttribute("t")
        raw_value = get_text(cell, "v")
        if cell_type in ("s", "inlineStr"):
            return shared_strings[int(raw_value)] if raw_value else get_text(cell)
        if cell_type == "b":
            return raw_value == "1"
        if styles[int(cell.getAttribute("s") or 0)].getAttribute("numFmtId") in (
            "14",
            "164",
        ):
            return DAY_ZERO + timedelta(seconds=round(Decimal(raw_value) * 86_400))
        return Decimal(raw_value)

    sheets = {}
    for sheet_no, sheet in enumerate(find_elements("xl/workbook.xml", "sheet"), 1):
        rows = [
            {
                re.sub(r"\d", "", cell.getAttribute("r")): parse_cell(cell)
                for cell in row.childNodes
            }
            for row in find_elements(f"xl/worksheets/sheet{sheet_no}.xml", "row")
        ]
        sheets[sheet.getAttribute("name")] = [
            [row.get(col) for col in rows[0]] for row in rows
        ]
    return sheets


def format_report_value(value) -> str | None:
    """Format a cell value as it appears in comparison reports."""
    if isinstance(value, Decimal):
        return format(value.normalize(), "f")
    return str(value).lower() if isinstance(value, bool) else value and str(value)


def is_ignored_column(header: str) -> bool:
    """Return whether the column is excluded from workbook comparisons."""
    name = header.upper()
    return name in ("REPORT_ID", "REPORT_DATE", "ZÁVAŽNOST") or "DALSICH" in name
