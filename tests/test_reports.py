"""Reports for staff: corrections, unreadable cells, closing the month and open balances."""

import datetime
from collections import Counter, defaultdict

from ledgerloom.operators.corrections import unreadable_cells, upload_corrections
from ledgerloom.operators.refusals import first_closes
from ledgerloom.plans import matching_jobs, report_jobs
from ledgerloom.sources import sheets as sh
from ledgerloom.streaming.landing import read_audit

ROW = "batch_id string, upload_id long, clinic_id long, source string, path string, sheet string, row_no long, cells array<string>, landed_at timestamp"
CASHIER, TRANSFER, CLOSING = 10, 11, 7


def sheet(batch, source, upload, lines, width, day=1, first=None):
    """Made-up sheet rows: a title row, blank rows up to the data, the lines, and a footer."""
    begin, footer = {"TO": (6, 0), "TF": (5, 2), "CL": (2, 10), "AK": (2, 0)}[source]
    rows = [first or ["title"]] + [[]] * (begin - 2) + lines + [[]] * footer
    return [(batch, upload, 1, source, "p", "s", n, cells + [None] * (width - len(cells)), datetime.datetime(2026, 6, day))
            for n, cells in enumerate(rows, 1)]


def cashier(date, name, total):
    return [date, None, name] + [None] * 6 + [total]


def test_corrections_compare_each_upload_with_the_one_before(spark):
    ana, bo, dear = cashier("2026-05-04", "ANA", "10"), cashier("2026-05-04", "BO", "20"), cashier("2026-05-04", "BO", "25")
    rows = sheet("b", "TO", 7, [ana, ana, bo], CASHIER, 1) + sheet("b", "TO", 3, [dear, ana, ana], CASHIER, 2)
    rows += sheet("b", "TO", 9, [dear], CASHIER + 1, 3) + sheet("c", "TO", 4, [ana], CASHIER)
    got = {(r.batch_id, r.upload_id, r.name, int(r.amount), r.change) for r in upload_corrections(spark.createDataFrame(rows + rows[:8], ROW)).collect()}
    assert got == {("b", 3, "BO", 20, -1), ("b", 3, "BO", 25, 1), ("b", 9, "BO", 25, -1), ("b", 9, "ANA", 10, -2)}


def test_unreadable_cells_are_listed_as_they_stand(spark):
    rows = sheet("b", "TO", 1, [cashier("25/03/2026", "ANA", "1.250.000"), cashier("05/03/2026", "BO", " "), cashier(None, None, None)], CASHIER)
    rows += sheet("b", "TF", 2, [["x", "2026-02-31", "ANA", "5", "-", None, "7.5"]], TRANSFER) + sheet("c", "TF", 3, [["x", "?"]], TRANSFER + 1)
    rows += sheet("b", "CL", 4, [["ANA", "soon", None, None, None, None, "Rp 5"]], CLOSING, first=["Nama Pasien", "Tanggal"])
    got = {(r.source, r.row_no, r.position, r.kind, r.value) for r in unreadable_cells(spark.createDataFrame(rows, ROW)).collect()}
    assert got == {("TO", 6, 0, "date", "25/03/2026"), ("TO", 6, 9, "amount", "1.250.000"), ("TF", 5, 1, "date", "2026-02-31"),
                   ("TF", 5, 4, "amount", "-"), ("CL", 2, 1, "date", "soon"), ("CL", 2, 6, "amount", "Rp 5")}


def closed_batch(batch, first_upload, payment="10", day=1):
    """Made-up sheets of a batch with one bill of 10 and one cashier payment."""
    titles = ["No.", "No.Rawat/No.Nota", "Tanggal", "Nama Pasien", "Jenis/Cara Bayar", "Akun Closing", "Total"]
    sheets = [("CL", [["1", "r", "2026-05-04", "ANA", "TO", "Kas", "10"]], CLOSING, titles), ("TO", [cashier("2026-05-04", "ANA", payment)], CASHIER, None),
              ("TF", [], TRANSFER, None), ("AK", [], 6, ["Tanggal Transaksi", "KETERANGAN"])]
    return [row for n, (source, lines, width, first) in enumerate(sheets) for row in sheet(batch, source, first_upload + n, lines, width, day, first)]


def test_verdicts_overturned_after_the_first_close(spark):
    paid_late, same, withdrawn = closed_batch("late", 1, "4"), closed_batch("same", 10), closed_batch("gone", 20)
    rows = paid_late + same + withdrawn + closed_batch("once", 30) + closed_batch("never", 40)[:12]
    rows += sheet("late", "TO", 5, [cashier("2026-05-04", "ANA", "10")], CASHIER, day=3)
    rows += sheet("same", "TO", 15, [cashier("2026-05-04", "ANA", "10")], CASHIER, day=3)
    rows += sheet("gone", "TF", 25, [], TRANSFER + 1, day=3)
    # This batch is first refused for its width; its first close is the day on which that was mended.
    rows += [r for r in closed_batch("mended", 50) if r[3] != "TF"] + sheet("mended", "TF", 55, [], TRANSFER + 1)
    rows += sheet("mended", "TF", 56, [], TRANSFER, day=2) + sheet("mended", "TO", 57, [cashier("2026-05-04", "ANA", "3")], CASHIER, day=4)
    rows = spark.createDataFrame(rows + rows[:9], ROW)
    assert {(r.batch_id, r.closed_at.day, r.changed_at.day) for r in first_closes(rows).collect()} == {
        ("late", 1, 3), ("same", 1, 3), ("gone", 1, 3), ("once", 1, 1), ("mended", 2, 4)}
    got = {(r.batch_id, r.name, r.first_rows, r.current_rows): r.rule_id for r in report_jobs.compare_closes(rows).collect()}
    assert got.keys() == {("late", "ANA", 1, 0), ("late", "ANA", 0, 1), ("gone", "ANA", 1, 0), ("mended", "ANA", 1, 0), ("mended", "ANA", 0, 1)}
    settled = got["gone", "ANA", 1, 0]
    assert got["late", "ANA", 0, 1] == settled == got["mended", "ANA", 1, 0] != got["late", "ANA", 1, 0]


def test_closing_again_withdraws_a_batch_that_is_refused(spark, tmp_path):
    closing_titles = ["No.", "No.Rawat/No.Nota", "Tanggal", "Nama Pasien", "Jenis/Cara Bayar", "Akun Closing", "Total"]
    bill = ["1", "r", "2026-05-04", "ANA", "TO", "Kas", "10"]
    rows = sheet("b", "CL", 1, [bill], CLOSING, first=closing_titles) + sheet("b", "TO", 2, [cashier("2026-05-04", "ANA", "10")], CASHIER)
    rows += sheet("b", "TF", 3, [], TRANSFER) + sheet("b", "AK", 4, [], 6, first=["Tanggal Transaksi", "KETERANGAN"])
    first = report_jobs.close_month(spark.createDataFrame(rows, ROW), str(tmp_path)).collect()
    assert [(r.batch_id, r.refused, r.audit_rows, int(r.billed), int(r.received)) for r in first] == [("b", False, 1, 10, 10)]
    assert read_audit(spark, f"{tmp_path}/audit").count() == 1
    rows += sheet("b", "TF", 5, [], TRANSFER + 1, day=2)
    assert [tuple(r) for r in report_jobs.close_month(spark.createDataFrame(rows, ROW), str(tmp_path)).collect()] == [("b", True, None, None, None, None)]
    assert read_audit(spark, f"{tmp_path}/audit").count() == 0


def test_balances_add_up(spark, data_root):
    folder = f"{data_root}/sf0.001"
    lines = spark.read.parquet(f"{folder}/ledger_lines.parquet").distinct().collect()
    resolved = {(r.batch_id, r.source, r.row_no): r.resolved_name for r in matching_jobs.resolve_movement_names(spark, folder).collect()}
    want: dict = defaultdict(int)
    for r in lines:
        name = resolved.get((r.batch_id, r.source, r.row_no)) or (r.name or "nan").upper().strip()
        want[r.clinic_id, name] += (r.amount or 0) * (1 if r.source == "CL" else -1)
    got = Counter({(r.clinic_id, r.name): r.balance for r in report_jobs.patient_open_balances(spark, folder).collect()})
    assert got == {key: balance for key, balance in want.items() if balance}


def test_sheets_that_were_never_corrected_are_not_shuffled(spark, monkeypatch):
    once = sheet("A", "TO", 1, [cashier("2026-05-04", "SARI", "100")], 10)
    twice = [row for upload in (2, 3) for row in sheet("B", "TO", upload, [cashier("2026-05-04", "BUDI", "100")], 10, day=upload)]
    seen = []
    cells = sh.rows_of_uploads
    monkeypatch.setattr(sh, "rows_of_uploads", lambda rows, *args: seen.append(rows) or cells(rows, *args))
    upload_corrections(spark.createDataFrame(once + twice, ROW))
    assert {row.upload_id for row in seen[0].select("upload_id").collect()} == {2, 3}
    assert "Exchange hashpartitioning" not in seen[0]._jdf.queryExecution().executedPlan().toString()
