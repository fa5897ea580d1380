"""Workbooks written by a minimal .xlsx writer in this test decode back to their rows.

The customer rows are made up for the test.
"""

import os
import tempfile
import zipfile
from xml.sax.saxutils import escape

from kedai.plans.customers import replay_customer_history
from kedai.plans.jobs import load_customer_workbooks
from kedai.sources.warehouse import Warehouse
from kedai.sources.workbooks import UNREADABLE, customer_sheet_rows, date_text, decode_workbook, workbook_rows

MAIN_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
REL_NS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"


def col_name(i):
    name = ""
    i += 1
    while i:
        i, r = divmod(i - 1, 26)
        name = chr(65 + r) + name
    return name


def write_xlsx(path, rows, inline_column=None):
    strings, index = [], {}
    sheet_rows = []
    for r, row in enumerate(rows, start=1):
        cells = []
        for c, value in enumerate(row):
            ref = f"{col_name(c)}{r}"
            if value is None:
                continue
            if c == inline_column and r > 1:
                cells.append(f'<c r="{ref}" t="inlineStr"><is><t>{escape(value)}</t></is></c>')
            else:
                if value not in index:
                    index[value] = len(strings)
                    strings.append(value)
                cells.append(f'<c r="{ref}" t="s"><v>{index[value]}</v></c>')
        sheet_rows.append(f'<row r="{r}">{"".join(cells)}</row>')
    with zipfile.ZipFile(path, "w") as z:
        z.writestr("[Content_Types].xml", "<Types/>")
        z.writestr("xl/workbook.xml", f'<workbook xmlns="{MAIN_NS}" xmlns:r="{REL_NS}"><sheets>'
                                      f'<sheet name="S" sheetId="1" r:id="rId1"/></sheets></workbook>')
        z.writestr("xl/_rels/workbook.xml.rels",
                   '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
                   '<Relationship Id="rId1" Target="worksheets/sheet1.xml" Type="worksheet"/></Relationships>')
        z.writestr("xl/sharedStrings.xml", f'<sst xmlns="{MAIN_NS}">'
                   + "".join(f"<si><t>{escape(s)}</t></si>" for s in strings) + "</sst>")
        z.writestr("xl/worksheets/sheet1.xml", f'<worksheet xmlns="{MAIN_NS}"><sheetData>{"".join(sheet_rows)}'
                                               f"</sheetData></worksheet>")


HEADER = ["customer_id", "name", "email", "registration_date"]


def test_decode_round_trip(tmp_path):
    rows = [HEADER, ["c1", "Ayu", "ayu@x.test", "2024-01-01"], ["c2", "Budi", None, "2024-01-02 10:00:00"]]
    path = tmp_path / "w.xlsx"
    write_xlsx(path, rows, inline_column=1)
    assert decode_workbook(path.read_bytes()) == [HEADER, rows[1], ["c2", "Budi", None, "2024-01-02 10:00:00"]]


def test_workbooks_feed_the_history(spark):
    root = tempfile.mkdtemp(prefix="kedai-xlsx-")
    write_xlsx(os.path.join(root, "a.xlsx"), [HEADER, ["c1", "Ayu", "ayu@x.test", "2024-01-01"],
                                              ["c2", "Budi", "budi@x.test", None]])
    write_xlsx(os.path.join(root, "b.xlsx"), [HEADER, ["c1", "Ayu", "ayu2@x.test", "2024-01-01"]])
    os.utime(os.path.join(root, "a.xlsx"), (1_700_000_000, 1_700_000_000))
    os.utime(os.path.join(root, "b.xlsx"), (1_700_100_000, 1_700_100_000))
    sheets = customer_sheet_rows(workbook_rows(spark, root))
    assert sheets.count() == 3
    history = replay_customer_history(sheets).history.collect()
    assert sorted((r.customer_id, r.email, r.valid_to is None) for r in history) == [
        ("c1", "ayu2@x.test", True), ("c1", "ayu@x.test", False), ("c2", "budi@x.test", True)]


def test_date_cells_read_as_times(tmp_path):
    path = tmp_path / "dates.xlsx"
    write_xlsx(path, [["a"]])
    cells = "".join(f'<c s="{style}"><v>45292.5</v></c>' for style in range(4))
    with zipfile.ZipFile(path) as old, zipfile.ZipFile(tmp_path / "new.xlsx", "w") as new:
        for name in ("xl/workbook.xml", "xl/_rels/workbook.xml.rels"):
            new.writestr(name, old.read(name))
        new.writestr("xl/styles.xml", f'<styleSheet xmlns="{MAIN_NS}"><numFmts>'
                     '<numFmt numFmtId="164" formatCode="yyyy\\-mm\\-dd"/>'
                     '<numFmt numFmtId="165" formatCode="[Red]0.0&quot; days&quot;"/></numFmts><cellXfs>'
                     '<xf numFmtId="0"/><xf numFmtId="22"/><xf numFmtId="164"/><xf numFmtId="165"/></cellXfs></styleSheet>')
        new.writestr("xl/worksheets/sheet1.xml", f'<worksheet xmlns="{MAIN_NS}"><sheetData><row>{cells}</row></sheetData>'
                                                 "</worksheet>")
    noon = "2024-01-01 12:00:00"
    assert decode_workbook((tmp_path / "new.xlsx").read_bytes()) == [["45292.5", noon, noon, "45292.5"]]


def test_damaged_workbooks_stop_no_other(spark, tmp_path):
    books = tmp_path / "books"
    books.mkdir()
    write_xlsx(books / "good.xlsx", [HEADER, ["c1", "Ayu_x000D_", "ayu@x.test", None]])
    write_xlsx(books / "bad.xlsx", [HEADER, ["c2", None, "budi@x.test", None]])
    (books / "cut.xlsx").write_bytes((books / "good.xlsx").read_bytes()[:200])
    with zipfile.ZipFile(books / "other.xlsx", "w") as z:
        z.writestr("notes.txt", "no workbook")
    warehouse = str(tmp_path / "warehouse")
    for _ in range(2):  # a second run finds nothing new
        assert [(r.customer_id, r.name) for r in load_customer_workbooks(spark, str(books), warehouse).collect()] == [("c1", "Ayu\r")]
    wh = Warehouse(spark, warehouse)
    rejected = {os.path.basename(r.file_name): (r.row, r.field, r.error) for r in wh.read("customer_history_rejected_files").collect()}
    assert rejected == {"bad.xlsx": (1, "name", "required value is missing"), "cut.xlsx": (None, None, UNREADABLE),
                        "other.xlsx": (None, None, UNREADABLE)}
    assert wh.latest("customer_history").version == 1


def test_day_numbers():
    assert [date_text(n) for n in ("1", "59", "61", "45292.999988426", "-1")] == [
        "1900-01-01 00:00:00", "1900-02-28 00:00:00", "1900-03-01 00:00:00", "2024-01-01 23:59:59", "-1"]
    assert date_text("0", from_1904=True) == "1904-01-01 00:00:00"
