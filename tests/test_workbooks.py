"""The workbook decoder on small workbooks built here (made-up statement text)."""

from __future__ import annotations

import os
import sys
import tempfile
import zipfile
from ledgerlens.sources.workbooks import decode_workbook, decode_workbooks

MAIN = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
REL = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"


def build(path: str, sheet_rows: str, shared: list[str], properties: str = "") -> None:
    with zipfile.ZipFile(path, "w") as zf:
        zf.writestr("xl/workbook.xml",
                    f'<workbook xmlns="{MAIN}" xmlns:r="{REL}">{properties}<sheets>'
                    f'<sheet name="S" sheetId="1" r:id="rId7"/></sheets></workbook>')
        zf.writestr("xl/_rels/workbook.xml.rels",
                    '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
                    '<Relationship Id="rId7" Type="x" Target="worksheets/first.xml"/></Relationships>')
        zf.writestr("xl/sharedStrings.xml",
                    f'<sst xmlns="{MAIN}">' + "".join(f"<si><t>{s}</t></si>" for s in shared) + "</sst>")
        zf.writestr("xl/worksheets/first.xml", f'<worksheet xmlns="{MAIN}"><sheetData>{sheet_rows}</sheetData></worksheet>')


ROWS = (
    '<row r="1"><c r="A1" t="s"><v>0</v></c></row>'
    '<row r="3"><c r="A3" t="s"><v>1</v></c><c r="C3" t="inlineStr"><is><t xml:space="preserve"> UPI/DR/1/ACME /BK </t></is></c>'
    '<c r="E3"><v>1200.5</v></c><c r="H3" t="s"><v>0</v></c></row>'
    '<row r="4"><c r="A4"><v>45662</v></c><c r="B4" t="inlineStr"><is><t>tab_x0009_here</t></is></c></row>'
)


def test_decode_first_sheet_with_shared_and_inline_strings():
    path = os.path.join(tempfile.mkdtemp(), "s.xlsx")
    build(path, ROWS, ["Statement", "Txn Date"])
    rows = list(decode_workbook(open(path, "rb").read()))
    assert [row_no for row_no, _, _ in rows] == [0, 2, 3]
    assert rows[1][1][:5] == ["Txn Date", None, " UPI/DR/1/ACME /BK ", None, "1200.5"]
    assert rows[2][1][:2] == ["45662", "tab\there"]


def test_a_cell_text_is_read_in_few_steps():
    path = os.path.join(tempfile.mkdtemp(), "s.xlsx")
    cells = "".join(f'<c r="{column}1" t="inlineStr"><is><t>x</t></is></c>' for column in "ABCDEFG")
    build(path, f"<row>{cells}</row>" * 100, [])
    content, calls = open(path, "rb").read(), 0

    def count(frame, event, arg) -> None:
        nonlocal calls
        calls += event == "call"

    earlier = sys.getprofile()
    sys.setprofile(count)
    try:
        rows = list(decode_workbook(content))
    finally:
        sys.setprofile(earlier)
    assert [texts for _, texts, _ in rows] == [["x"] * 7] * 100
    assert calls / 700 < 14


def test_folder_layout_and_corrupt_files(spark):
    root = tempfile.mkdtemp()
    os.makedirs(os.path.join(root, "asha%20k", "17"))
    build(os.path.join(root, "asha%20k", "17", "june.xlsx"), ROWS, ["Statement", "Txn Date"])
    os.makedirs(os.path.join(root, "ravi", "18"))
    with open(os.path.join(root, "ravi", "18", "broken.xls"), "wb") as f:
        f.write(b"not a zip")
    got = decode_workbooks(spark, root).collect()
    good = [r for r in got if r.error is None]
    bad = [r for r in got if r.error is not None]
    assert {(r.upload_id, r.username, r.file_name) for r in good} == {(17, "asha k", "june.xlsx")}
    assert len(good) == 3 and len(bad) == 1 and bad[0].upload_id == 18
