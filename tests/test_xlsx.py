"""Reading .xlsx workbooks into the cell table, then loading accounts and ledgers from it."""

import zipfile

from ledgerlens.sources import workbook as wb
from ledgerlens.sources.xlsx import decode_workbook, read_workbooks

# A minimal workbook made up for the test: an Accounts sheet and one account sheet,
# with shared strings, an inline string, numbers and a date-styled number.
CONTENT_TYPES = """<?xml version="1.0" encoding="UTF-8"?>
<Types xmlns="http://schemas.openxmlformats.org/package/2006/content-types"/>"""
WORKBOOK = """<?xml version="1.0" encoding="UTF-8"?>
<workbook xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"
 xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships">
<sheets><sheet name="Accounts" sheetId="1" r:id="rId1"/><sheet name="CUR-1" sheetId="2" r:id="rId2"/></sheets>
</workbook>"""
RELS = """<?xml version="1.0" encoding="UTF-8"?>
<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">
<Relationship Id="rId1" Type="worksheet" Target="worksheets/sheet1.xml"/>
<Relationship Id="rId2" Type="worksheet" Target="worksheets/sheet2.xml"/>
</Relationships>"""
STRINGS = """<?xml version="1.0" encoding="UTF-8"?>
<sst xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main">
<si><t>Account ID</t></si><si><t>Bank </t></si><si><t>CUR-1</t></si><si><t>Date</t></si><si><t>Balance (£)</t></si>
</sst>"""
STYLES = """<?xml version="1.0" encoding="UTF-8"?>
<styleSheet xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main">
<numFmts count="1"><numFmt numFmtId="164" formatCode="dd/mm/yyyy"/></numFmts>
<cellXfs count="3"><xf numFmtId="0"/><xf numFmtId="14"/><xf numFmtId="164"/></cellXfs>
</styleSheet>"""
SHEET1 = """<?xml version="1.0" encoding="UTF-8"?>
<worksheet xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"><sheetData>
<row r="1"><c r="A1" t="s"><v>0</v></c><c r="B1" t="s"><v>1</v></c></row>
<row r="2"><c r="A2" t="s"><v>2</v></c><c r="B2" t="inlineStr"><is><t>North Bank</t></is></c></row>
</sheetData></worksheet>"""
SHEET2 = """<?xml version="1.0" encoding="UTF-8"?>
<worksheet xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"><sheetData>
<row r="1"><c r="A1" t="s"><v>3</v></c><c r="B1" t="s"><v>4</v></c></row>
<row r="2"><c r="A2" s="1"><v>45292</v></c><c r="B2"><v>1808.84</v></c></row>
<row r="3"><c r="A3" s="2"><v>45293.5</v></c><c r="B3" t="str"><v>abc</v></c></row>
</sheetData></worksheet>"""


def _write_book(path):
    with zipfile.ZipFile(path, "w") as z:
        z.writestr("[Content_Types].xml", CONTENT_TYPES)
        z.writestr("xl/workbook.xml", WORKBOOK)
        z.writestr("xl/_rels/workbook.xml.rels", RELS)
        z.writestr("xl/sharedStrings.xml", STRINGS)
        z.writestr("xl/styles.xml", STYLES)
        z.writestr("xl/worksheets/sheet1.xml", SHEET1)
        z.writestr("xl/worksheets/sheet2.xml", SHEET2)


def test_decode_cells(tmp_path):
    path = tmp_path / "book.xlsx"
    _write_book(path)
    cells = decode_workbook(path.read_bytes())
    assert ("Accounts", 1, 1, "text", "North Bank") in cells
    assert ("CUR-1", 1, 0, "date", "2024-01-01 00:00:00") in cells
    assert ("CUR-1", 2, 0, "date", "2024-01-02 12:00:00") in cells
    assert ("CUR-1", 1, 1, "number", "1808.84") in cells
    assert ("CUR-1", 2, 1, "text", "abc") in cells


def test_read_and_load(spark, tmp_path):
    folder = tmp_path / "uploads"
    folder.mkdir()
    _write_book(folder / "book.xlsx")
    cells = read_workbooks(spark, str(folder))
    accounts = wb.load_accounts(cells).collect()
    assert [(r["account_id"], r["bank"]) for r in accounts] == [("CUR-1", "North Bank")]
    ledger = sorted(wb.load_ledger(cells, wb.load_accounts(cells)).collect(), key=lambda r: r["row_num"])
    assert [(str(r["date"]), r["balance"], r["valid"]) for r in ledger] == [("2024-01-01", 1808.84, True), ("2024-01-02", None, False)]
