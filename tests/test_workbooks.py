"""Workbooks: cell values there and back, dates by style, folders, manifests and reports."""

import io
import tracemalloc
import zipfile
from datetime import date, datetime
from decimal import Decimal

from pyspark.sql import functions as F

from ledgerloom.functions.text import parse_sheet_date
from ledgerloom.sources import workbooks as wb


def test_values_come_back_as_text():
    rows = [["Tanggal", "a_x0041_\r\n<b>&\x01"], [], [date(2026, 5, 4), Decimal("10.50"), None, True],
            [datetime(2026, 5, 4, 13, 30, 5), 7]]
    got = [cells for _, cells in wb.read_sheet(wb.write_workbook(rows, 'A "quoted" & name'))]
    assert got == [["Tanggal", "a_x0041_\r\n<b>&\x01", None, None], [None] * 4,
                   ["2026-05-04", "10.50", None, "TRUE"], ["2026-05-04 13:30:05", "7", None, None]]


def test_serial_numbers():
    assert [wb.date_text(n) for n in ("1", "59", "61", "46146", "46146.5", "0.25", "-3")] == [
        "1900-01-01", "1900-02-28", "1900-03-01", "2026-05-04", "2026-05-04 12:00:00", "06:00:00", "-3"]
    assert wb.date_text("44684", from_1904=True) == "2026-05-04"


def test_styles_that_show_dates():
    formats = ["dd/mm/yyyy", "[$-421]d mmmm", '0.00" days"', "#,##0;[Red]-#,##0", "[h]:mm", r"0\d"]
    own = "".join(f'<numFmt numFmtId="{200 + i}" formatCode="{f.replace(chr(34), "&quot;")}"/>' for i, f in enumerate(formats))
    used = "".join(f'<xf numFmtId="{n}"/>' for n in [0, 14, *range(200, 206)])
    content = io.BytesIO()
    with zipfile.ZipFile(content, "w") as archive:
        archive.writestr("xl/styles.xml", f'<styleSheet xmlns="{wb.NS["m"]}"><numFmts>{own}</numFmts><cellXfs>{used}</cellXfs></styleSheet>')
        assert wb.date_styles(archive) == [False, True, True, True, False, False, True, False]


def test_folder_reports_what_it_cannot_read(spark, tmp_path):
    (tmp_path / "May.XLSX").write_bytes(wb.write_workbook([[date(2026, 5, 4), "ANA"]]))
    (tmp_path / "old.xls").write_bytes(b"\xd0\xcf\x11\xe0 and so on")
    (tmp_path / "notes.txt").write_text("not a workbook")
    rows = wb.read_workbook_folder(spark, str(tmp_path)).withColumn("day", parse_sheet_date(F.col("cells")[0])).collect()
    assert {(r.path.rsplit("/", 1)[1], r.day, r.error is None) for r in rows} == {
        ("May.XLSX", date(2026, 5, 4), True), ("old.xls", None, False)}


def test_manifest_names_missing_files_and_sheets(spark):
    files = spark.createDataFrame([("a", wb.write_workbook([["x"]], "One"))], "path string, content binary")
    manifest = spark.createDataFrame([("b1", "a", "One"), ("b2", "a", "Two"), ("b3", "gone", "One")], "batch_id string, path string, sheet string")
    got = {r.batch_id: (r.cells, r.error) for r in wb.ingest_workbooks(files, manifest).collect()}
    assert got == {"b1": (["x"], None), "b2": (None, "KeyError: \"no sheet named 'Two'\""), "b3": (None, "no such file")}


def test_one_report_per_batch(spark):
    audit = spark.createDataFrame(
        [("b1", date(2026, 5, d), f"N{d}", Decimal(d)) for d in (3, 1, 2)] + [(None, None, None, None)],
        "batch_id string, txn_date date, name string, amount decimal(18,2)")
    reports = {r.batch_id: r for r in wb.workbook_reports(audit, rows_per_sheet=3).collect()}
    assert {b: (r.sheets, r.rows) for b, r in reports.items()} == {"b1": (2, 3), None: (1, 1)}
    content = bytes(reports["b1"].content)
    sheets = [[cells for _, cells in wb.read_sheet(content, name)] for name, _ in wb.sheet_names(content)]
    header = ["batch_id", "txn_date", "name", "amount"]
    assert sheets == [[header, ["b1", "2026-05-01", "N1", "1.00"], ["b1", "2026-05-02", "N2", "2.00"]],
                      [header, ["b1", "2026-05-03", "N3", "3.00"]]]


def made_up_sheet(sheet_xml, strings=""):
    """A small workbook put together by hand, as other programs write them."""
    content = io.BytesIO(wb.write_workbook([[1]]))
    with zipfile.ZipFile(content) as old:
        parts = {name: old.read(name) for name in old.namelist()}
    parts["xl/worksheets/sheet1.xml"] = f'<x:worksheet xmlns:x="{wb.NS["m"]}"><x:sheetData>{sheet_xml}</x:sheetData></x:worksheet>'
    parts["xl/sharedStrings.xml"] = f'<sst xmlns="{wb.NS["m"]}">{strings}</sst>'
    with zipfile.ZipFile(content, "w") as new:
        for name, part in parts.items():
            new.writestr(name, part)
    return content.getvalue()


def test_rows_and_cells_without_a_number_follow_the_one_before():
    sheet = ('<x:row><x:c><x:v>1E-3</x:v></x:c><x:c t="s"><x:v>0</x:v></x:c></x:row><x:row r="4"><x:c r="C4"><x:v>1.5E2</x:v></x:c>'
             '<x:c t="e"><x:v>#N/A</x:v></x:c></x:row><x:row><x:c t="b"><x:v>0</x:v></x:c></x:row><x:row r="9"><x:c r="Z9" s="1"/></x:row>')
    strings = "<si><r><t>A</t></r><r><t>na</t></r><rPh><t>hint</t></rPh></si>"
    assert list(wb.read_sheet(made_up_sheet(sheet, strings))) == [
        (1, ["0.001", "Ana", None]), (2, [None] * 3), (3, [None] * 3), (4, [None, None, "150"]), (5, ["FALSE", None, None])]


def test_long_sheets_are_read_in_little_memory(monkeypatch):
    monkeypatch.setattr(wb, "HELD_ROWS", 100)
    content = wb.write_workbook([i, f"name {i}"] + [None] * 5 + [i % 7 or None] for i in range(30_000))
    tracemalloc.start()
    for row, cells in wb.read_sheet(content):
        assert len(cells) == 8 and cells[0] == str(row - 1)
    assert row == 30_000 and tracemalloc.get_traced_memory()[1] < 8 << 20
    tracemalloc.stop()


def test_ledgers_parse_each_workbook_once(spark, monkeypatch):
    from ledgerloom.plans import sheet_jobs
    files = spark.createDataFrame([("a.xlsx", bytearray(wb.write_workbook([["x"] * 10] * 7, "TO")))], "path string, content binary")
    manifest = spark.sql("select 'b' batch_id, 'TO' source, 1L upload_id, timestamp'2026-05-04' landed_at, 'a.xlsx' path, 'TO' sheet")
    kept = []
    monkeypatch.setattr(sheet_jobs, "materialise", lambda df: kept.append(df) or df.checkpoint())
    sheet_jobs.workbook_ledgers(files, manifest)
    assert [df._jdf.queryExecution().optimizedPlan().toString().count("MapInPandas") for df in kept] == [1]
