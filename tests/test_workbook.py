"""Workbook cells of every kind become the text that the reports read."""

from __future__ import annotations

import zipfile

import pytest

from simtally.sources.workbook import number_text, workbook_sheet_scan

MAIN = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
REL = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"

# A sheet made up for this test: text, number, date and ISO date cells. Style 1 is a built-in date format,
# style 2 one of the workbook's own and style 3 a plain number whose unit has the letter d.
ROWS = """
<row r="1"><c r="A1" t="inlineStr"><is><t>Sim No</t></is></c><c r="B1" t="inlineStr"><is><t>GA_Date</t></is></c></row>
<row r="2"><c r="A2" t="inlineStr"><is><t>0089F</t></is></c><c r="B2" s="1"><v>45980</v></c></row>
<row r="3"><c r="A3"><v>8.9014103211E+14</v></c><c r="B3" s="2"><v>45980.75</v></c></row>
<row r="4"><c r="A4" s="3"><v>12</v></c><c r="B4" t="d"><v>2025-11-19T08:30:00</v></c></row>
<row r="5"><c r="A5"><v>1.5</v></c></row>
"""
STYLES = f"""<styleSheet {MAIN}><numFmts><numFmt numFmtId="164" formatCode="dd/mm/yyyy"/>
<numFmt numFmtId="165" formatCode="0&quot; d&quot;"/></numFmts>
<cellXfs><xf numFmtId="0"/><xf numFmtId="14"/><xf numFmtId="164"/><xf numFmtId="165"/></cellXfs></styleSheet>"""


def test_cells_of_every_kind(spark, tmp_path):
    with zipfile.ZipFile(tmp_path / "feed.xlsx", "w") as zf:
        zf.writestr("xl/workbook.xml", f'<workbook {MAIN} xmlns:r="{REL}"><sheets><sheet name="EU" r:id="a"/></sheets></workbook>')
        zf.writestr("xl/_rels/workbook.xml.rels", (
            '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
            '<Relationship Id="a" Target="worksheets/sheet1.xml"/></Relationships>'))
        zf.writestr("xl/styles.xml", STYLES)
        zf.writestr("xl/worksheets/sheet1.xml", f"<worksheet {MAIN}><sheetData>{ROWS}</sheetData></worksheet>")
    rows = workbook_sheet_scan(spark, str(tmp_path), {"EU": True}).orderBy("row_number").collect()
    assert [(r.id_text, r.date_text) for r in rows] == [
        ("0089F", "2025-11-19 00:00:00"),
        ("890141032110000", "2025-11-19 18:00:00"),
        ("12", "2025-11-19 08:30:00"),
        ("1.5", None),
    ]


@pytest.mark.parametrize(("value", "text"), [
    ("1", "1900-01-01 00:00:00"), ("59", "1900-02-28 00:00:00"), ("61", "1900-03-01 00:00:00"), ("2958466", "2958466"),
])
def test_edges_of_the_calendar(value, text):
    assert number_text(value, is_date=True) == text
