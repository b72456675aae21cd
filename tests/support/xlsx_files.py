"""Build minimal .xlsx files in memory."""

import io
import zipfile
from xml.sax.saxutils import escape

_MAIN_XMLNS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
_RELATIONSHIPS_NS = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)

# Cell style indices.
GENERAL, DATE, TIME, CUSTOM_DATE, NUMBER_WITH_UNIT = range(5)
_STYLES_XML = f"""<styleSheet {_MAIN_XMLNS}>
<numFmts><numFmt numFmtId="164" formatCode="dd/mm/yyyy\\ hh:mm"/>
<numFmt numFmtId="165" formatCode="[Red]0.00&quot; MW days&quot;"/></numFmts>
<cellStyleXfs><xf numFmtId="14"/></cellStyleXfs>
<cellXfs><xf numFmtId="0"/><xf numFmtId="14"/><xf numFmtId="21"/><xf numFmtId="164"/>
<xf numFmtId="165"/></cellXfs></styleSheet>"""


def build_workbook(*rows):
    """Build a workbook with the given rows of strings in its first sheet, skipping null cells."""
    return build_workbook_from_xml(
        "".join(
            f'<row r="{row_number}">{"".join(_iter_cell_xml(row_number, row))}</row>'
            for row_number, row in enumerate(rows, start=1)
        )
    )


def build_workbook_from_xml(rows_xml, shared_strings_xml="", properties=""):
    """Build a workbook from row XML. ``sheet1.xml`` deliberately holds the second sheet, not the first."""
    second_sheet_rows_xml = (
        '<row r="1"><c r="A1" t="inlineStr"><is><t>second tab</t></is></c></row>'
    )
    parts = {
        "_rels/.rels": _build_relationships_xml(officeDocument=["xl/workbook.xml"]),
        "xl/workbook.xml": f"""<workbook {_MAIN_XMLNS} xmlns:r="{_RELATIONSHIPS_NS}">{properties}<sheets>
            <sheet name="Report" sheetId="2" r:id="worksheet0"/>
            <sheet name="Notes" sheetId="1" r:id="worksheet1"/></sheets></workbook>""",
        "xl/_rels/workbook.xml.rels": _build_relationships_xml(
            worksheet=["/xl/worksheets/sheet2.xml", "worksheets/sheet1.xml"],
            styles=["styles.xml"],
            sharedStrings=["sharedStrings.xml"],
        ),
        "xl/worksheets/sheet1.xml": _build_sheet_xml(second_sheet_rows_xml),
        "xl/worksheets/sheet2.xml": _build_sheet_xml(rows_xml),
        "xl/styles.xml": _STYLES_XML,
        "xl/sharedStrings.xml": f"<sst {_MAIN_XMLNS}>{shared_strings_xml}</sst>",
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for part_name, part_xml in parts.items():
            archive.writestr(part_name, part_xml)
    return buffer.getvalue()


def _iter_cell_xml(row_number, cells):
    for index, text in enumerate(cells):
        if text is not None:
            column = ("", "A", "B")[index // 26] + chr(ord("A") + index % 26)
            yield f'<c r="{column}{row_number}" t="inlineStr"><is><t>{escape(text)}</t></is></c>'


def _build_sheet_xml(rows_xml):
    return f"<worksheet {_MAIN_XMLNS}><sheetData>{rows_xml}</sheetData></worksheet>"


def _build_relationships_xml(**targets):
    relationships_xml = "".join(
        f'<Relationship Id="{rel_type}{index}" Type="{_RELATIONSHIPS_NS}/{rel_type}" Target="{path}"/>'
        for rel_type, paths in targets.items()
        for index, path in enumerate(paths)
    )
    namespace = "http://schemas.openxmlformats.org/package/2006/relationships"
    return f'<Relationships xmlns="{namespace}">{relationships_xml}</Relationships>'
