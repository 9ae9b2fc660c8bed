"""Builders for synthetic feed files: transaction text files and XLSX workbooks."""

from collections.abc import Mapping, Sequence
from io import BytesIO
from pathlib import Path
from xml.sax.saxutils import escape
from zipfile import ZIP_DEFLATED, ZipFile

_SPREADSHEET_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_DOCUMENT_RELS_NS = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)
_PACKAGE_RELS_NS = "http://schemas.openxmlformats.org/package/2006/relationships"


def transaction_line(row: Sequence) -> str:
    return ";".join("" if value is None else str(value) for value in row).replace(
        ".", ","
    )


def make_transaction_file(*lines: str, ending: str = "\n") -> bytes:
    return ending.join(["id;time;sum;card;type;result;place", *lines, ""]).encode()


def make_workbook(*rows: Sequence, shared: bool = True) -> bytes:
    """Build a workbook with a header and `rows`. Numbers become numeric cells; None is omitted."""
    shared_strings, sheet_rows = [], []

    def render_cell(address: str, value) -> str:
        if value is None:
            return ""
        if not isinstance(value, str):
            return f'<c r="{address}"><v>{value}</v></c>'
        text = f'<t xml:space="preserve">{escape(value)}</t>'
        if not shared:
            return f'<c r="{address}" t="inlineStr"><is>{text}</is></c>'
        shared_strings.append(f"<si>{text}</si>")
        return f'<c r="{address}" t="s"><v>{len(shared_strings) - 1}</v></c>'

    for row_number, row in enumerate([("first", "second"), *rows], 1):
        cells = "".join(
            render_cell(f"{column}{row_number}", value)
            for column, value in zip("ABCDEF", row)
        )
        sheet_rows.append(f'<row r="{row_number}">{cells}</row>')
    return make_workbook_from_xml(
        "".join(sheet_rows), "".join(shared_strings) if shared else None
    )


def make_workbook_from_xml(rows_xml: str, strings_xml: str | None = None) -> bytes:
    """Build a workbook with its first tab in sheet2.xml and a dummy second tab in sheet1.xml."""

    def render_sheet(rows: str) -> str:
        return f'<worksheet xmlns="{_SPREADSHEET_NS}"><sheetData>{rows}</sheetData></worksheet>'

    def render_relationships(*targets: tuple[str, str]) -> str:
        items = "".join(
            f'<Relationship Id="rId{rel_id}" Type="{_DOCUMENT_RELS_NS}/{rel_type}" Target="{target}"/>'
            for rel_id, (rel_type, target) in enumerate(targets, 1)
        )
        return f'<Relationships xmlns="{_PACKAGE_RELS_NS}">{items}</Relationships>'

    targets = [
        ("worksheet", "worksheets/sheet1.xml"),
        ("worksheet", "/xl/worksheets/sheet2.xml"),
    ]
    parts = {
        "_rels/.rels": render_relationships(("officeDocument", "xl/workbook.xml")),
        "xl/workbook.xml": f'<workbook xmlns="{_SPREADSHEET_NS}" xmlns:r="{_DOCUMENT_RELS_NS}"><sheets>'
        '<sheet name="Data" sheetId="2" r:id="rId2"/><sheet name="Notes" sheetId="1" r:id="rId1"/>'
        "</sheets></workbook>",
        "xl/worksheets/sheet1.xml": render_sheet(
            '<row r="2"><c r="A2"><v>1</v></c></row>'
        ),
        "xl/worksheets/sheet2.xml": render_sheet(rows_xml),
    }
    if strings_xml is not None:
        targets.append(("sharedStrings", "sharedStrings.xml"))
        parts["xl/sharedStrings.xml"] = (
            f'<sst xmlns="{_SPREADSHEET_NS}">{strings_xml}</sst>'
        )
    parts["xl/_rels/workbook.xml.rels"] = render_relationships(*targets)
    buffer = BytesIO()
    with ZipFile(buffer, "w", ZIP_DEFLATED) as archive:
        for name, text in parts.items():
            archive.writestr(name, text)
    return buffer.getvalue()


def write_landing_files(folder: Path, files: Mapping[str, bytes]) -> str:
    """Write files under a landing directory, creating subdirectories as needed."""
    folder.mkdir(parents=True, exist_ok=True)
    for path, content in files.items():
        (folder / path).parent.mkdir(parents=True, exist_ok=True)
        (folder / path).write_bytes(content)
    return str(folder)
