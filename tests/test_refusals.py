"""Sheets that can't be cleaned are listed, and their batches set aside."""

import datetime

from ledgerloom.operators.cleaning import CLEANING_COLUMNS, clean_cashbook, clean_transfers, fractional_cashbook_uploads
from ledgerloom.operators.refusals import REQUIRED_HEADERS, current_sheets, refused_sheets, upload_facts, usable_batches, usable_rows

ROW = "batch_id string, upload_id long, clinic_id long, source string, path string, sheet string, row_no long, cells array<string>, landed_at timestamp"


def sheet(batch, source, upload, header=None, width=None, amount="100", day=1):
    width = width or {"CL": 7, "AK": 16, "TF": 11, "TO": 10}[source]
    header = list(header if header is not None else REQUIRED_HEADERS.get(source, ()))
    rows = [header + [None] * (width - len(header))] + [["2026-05-04", "x", "Rajal IGD A", None, "Rajal IGD SITI", amount] + [None] * (width - 6)] * 2
    return [(batch, upload, 1, source, "p", "s", n + 1, cells, datetime.datetime(2026, 6, day)) for n, cells in enumerate(rows)]


def test_every_reason_and_the_current_upload_alone(spark):
    rows = [r for n, s in enumerate(("CL", "AK", "TF", "TO")) for r in sheet("sound", s, n)]
    rows += sheet("poor", "CL", 10, header=["No.", "Tanggal"]) + sheet("poor", "AK", 11, amount="100.001") + sheet("poor", "TF", 12, width=12)
    rows += [r for n, s in enumerate(("CL", "TF", "TO")) for r in sheet("mended", s, 20 + n)]
    rows += sheet("mended", "AK", 30, amount="7.5", day=1) + sheet("mended", "AK", 31, amount="7.0", day=9)
    rows = spark.createDataFrame(rows + rows[:3], ROW)
    assert sorted(tuple(r) for r in refused_sheets(rows).collect() if r.upload_id is not None) == [
        ("poor", "AK", "fraction", 11), ("poor", "CL", "header", 10), ("poor", "TF", "width", 12)]
    assert [tuple(r) for r in refused_sheets(rows).where("upload_id is null").collect()] == [("poor", "TO", "missing", None)]
    assert {r.batch_id for r in usable_batches(rows).collect()} == {"sound", "mended"}
    current = usable_rows(rows, CLEANING_COLUMNS)
    assert {(r.batch_id, r.source, r.upload_id, r.last_row, r.width) for r in current.where("source = 'AK'").collect()} == {
        ("sound", "AK", 1, 3, 16), ("mended", "AK", 31, 3, 16)}
    assert current.count() == 24


def test_the_smallest_fraction_refuses_a_cash_book(spark):
    rows = [r for n, text in enumerate(["100.00000000001", "100.00000000000", "-.5", "7."]) for r in sheet(text, "AK", n, header=["Tanggal Transaksi", "a", "b", "c", "KETERANGAN"], amount=text)]
    rows = spark.createDataFrame(rows, ROW)
    refused = {"100.00000000001", "-.5"}
    assert {r.batch_id for r in fractional_cashbook_uploads(rows).collect()} == refused
    assert {r.batch_id for r in current_sheets(rows).where("fractional_rows > 0").collect()} == refused
    assert {r.batch_id: int(r.amount) for r in clean_cashbook(rows).collect()} == {"100.00000000000": 100, "7.": 7}


def test_amounts_are_cut_not_rounded(spark):
    title = [("b", 1, 1, "TF", "p", "s", n, ["h"] * 11, datetime.datetime(2026, 6, 1)) for n in (1, 2, 3, 4)]
    line = [("b", 1, 1, "TF", "p", "s", n, ["1", "2026-05-04", "SITI", text] + [None] * 7, datetime.datetime(2026, 6, 1)) for n, text in ((5, "99.999"), (6, "-99.999"), (7, None), (8, None))]
    got = clean_transfers(spark.createDataFrame(title + line, ROW)).orderBy("row_no").collect()
    assert [int(r.amount) for r in got] == [99, -99]
    assert clean_cashbook(spark.createDataFrame(sheet("b", "AK", 1, header=["Tanggal Transaksi", "a", "b", "c", "KETERANGAN"], amount="100.001"), ROW)).count() == 0


def test_rows_of_a_long_sheet_are_counted_in_place(spark):
    """Copies count once, wherever they are, and no row leaves its task to be counted."""
    rows = spark.range(1, 70_001).selectExpr(
        "'b' as batch_id", "'AK' as source", "1L as upload_id", "timestamp'2026-05-04' as landed_at", "id as row_no",
        "array('a', 'b', 'c', 'd', 'e', if(id % 1000 = 0, '1.5', '2')) as cells")
    facts = upload_facts(rows.unionByName(rows))
    found = facts.first()
    assert (found.last_row, found.width, found.data_rows, found.fractional_rows) == (70_000, 6, 69_999, 70)
    assert "Expand" not in facts._jdf.queryExecution().optimizedPlan().toString()
