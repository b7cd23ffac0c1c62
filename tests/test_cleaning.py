"""Cleaning raw sheets built here, with the odd rows a real upload carries."""

import datetime

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from ledgerloom.operators import cleaning as cln
from ledgerloom.sources import sheets as sh

T0 = datetime.datetime(2026, 6, 1, 8, 0)
T1 = datetime.datetime(2026, 6, 3, 8, 0)
SCHEMA = ("batch_id string, upload_id long, clinic_id long, source string, path string, sheet string, "
          "row_no long, cells array<string>, landed_at timestamp")


def sheet(batch, upload, source, grid, landed=T0, sheet_name="S"):
    return [(batch, upload, 1, source, f"/{batch}.xlsx", sheet_name, i + 1, cells, landed)
            for i, cells in enumerate(grid)]


def to_grid(data_rows, width=10):
    title = [["LAPORAN KASIR"] + [None] * (width - 1)] + [[None] * width] * 2
    header = [["Tanggal", "No", "Nama Pasien"] + [f"c{i}" for i in range(3, width - 1)] + ["Total"]]
    units = [[""] * width]
    return title + header + units + data_rows


def test_cashier_fill_then_drop_and_width(spark):
    data = [["2026-05-04", None, "SARI", *[None] * 6, "100"],
            [None, None, "BUDI", *[None] * 6, "200"],
            [None, None, None, *[None] * 6, "300"],          # no name: dropped after the fill
            ["05/06/2026", None, "DEWI", *[None] * 6, "1.000.000"]]  # dotted thousands: not a number
    rows = sheet("B1", 1, "TO", to_grid(data)) + sheet("B1", 1, "TO", to_grid(data))[6:7]  # one copy
    bad = sheet("B2", 2, "TO", to_grid([[c for c in r[:9]] for r in data], width=9))
    df = spark.createDataFrame(rows + bad, SCHEMA)
    got = sorted((r.batch_id, r.row_no, r.txn_date, r.name, r.amount) for r in cln.clean_cashier(df).collect())
    d = datetime.date
    assert [(g[1], g[2], g[3], None if g[4] is None else int(g[4])) for g in got] == [
        (6, d(2026, 5, 4), "SARI", 100), (7, d(2026, 5, 4), "BUDI", 200), (9, d(2026, 5, 6), "DEWI", None)]
    problems = cln.width_problems(df).collect()
    assert [(p.batch_id, p.width, p.expected) for p in problems] == [("B2", 9, 10)]
    with pytest.raises(SparkRuntimeException, match="TO sheet B2/S has 9 columns, not 10"):
        cln.clean_cashier(df, on_bad_width="raise").collect()
    assert cln.clean_cashier(df.where("batch_id = 'B1'"), on_bad_width="raise").count() == 3


def test_later_upload_replaces_earlier(spark):
    old = sheet("B1", 1, "TO", to_grid([["2026-05-04", None, "SARI", *[None] * 6, "100"]]), landed=T0)
    new = sheet("B1", 7, "TO", to_grid([["2026-05-04", None, "SARI", *[None] * 6, "150"]]), landed=T1)
    df = spark.createDataFrame(old + new, SCHEMA)
    assert [int(r.amount) for r in cln.clean_cashier(df).collect()] == [150]
    assert [r.upload_id for r in sh.current_uploads(df).collect()] == [7]


def test_transfers_sum_truncate_and_keep_blank_rows(spark):
    width = 11
    grid = [["No", "Tanggal Transaksi", "Nama Pasien"] + [f"d{i}" for i in range(7)] + ["KET"],
            ["LAPORAN"] + [None] * 10, [None] * 11, ["No", "Tgl"] + [None] * 9,
            ["1", "2026-05-04", "SARI", "100.7", None, "abc", None, None, None, "50", ""],
            [None] * width,
            ["3", None, "BUDI", "-20.5", None, None, None, None, None, None, "refund"],
            [None, None, "TOTAL", None, None, None, None, None, None, None, "999"],
            [None] * width]
    df = spark.createDataFrame(sheet("B", 3, "TF", grid), SCHEMA)
    got = sorted((r.row_no, r.txn_date, r.name, int(r.amount)) for r in cln.clean_transfers(df).collect())
    d = datetime.date(2026, 5, 4)
    assert got == [(5, d, "SARI", 150), (6, d, None, 0), (7, d, "BUDI", -20)]


def test_closings_fill_before_filter(spark):
    grid = [["No.", "No.Rawat/No.Nota", "Tanggal", "Nama Pasien", "Jenis/Cara Bayar", "Akun Closing", None],
            ["1", "RJ/1", "2026-05-04", "Ny. Sari", "TUNAI", "2. Piutang BPJS", "70"],
            ["2", "RJ/2", None, "Tn. Budi", "TUNAI", "4.1 Rawat Jalan", None],
            ["3", "RJ/3", "??", "x", None, None, "10"],
            ["4", "RJ/4", None, "By. Ny. Ani", "Penjualan Apotek - TUNAI", None, "5"]]
    grid += [[None] * 7] * 10
    df = spark.createDataFrame(sheet("B", 4, "CL", grid), SCHEMA)
    got = [(r.row_no, r.name, r.pay_method, r.account, int(r.amount)) for r in
           cln.clean_closings(df).orderBy("row_no").collect()]
    assert got == [(3, "Budi", "TUNAI", "4.1 Rawat Jalan", 70)]


def test_closings_without_an_account_column(spark):
    grid = [["No.", "No.Rawat/No.Nota", "Tanggal", "Nama Pasien", "Jenis/Cara Bayar", "Poli", None],
            ["1", "RJ/1", "2026-05-04", "Ny. Sari", "TUNAI", "4.1", "70"]] + [[None] * 7] * 10
    df = spark.createDataFrame(sheet("B", 4, "CL", grid), SCHEMA)
    assert [(r.name, r.account) for r in cln.clean_closings(df).collect()] == [("Sari", "UNKNOWN")]


def test_cashbook_keywords_and_fractions(spark):
    header = ["No.", "Tanggal Buku", "Tanggal Transaksi", "Kode Akun", "KETERANGAN", None, "CASH", None,
              "Saldo", "GIRO", None, "Saldo", "Tanggal Transaksi", "BISNIS UMUM", None, "SALDO"]
    pad = [None] * 10

    def line(n, date, text, amount):
        return [str(n), date, date, "1101", text, amount] + pad

    grid = [header, line(1, "2026-05-04", "Rajal IGD a/n Ny. Sari", "100"),
            line(2, "2026-05-04", "Biaya listrik", "500"),
            line(3, None, "a/n Nyoman", "50"), [None] * 16, line(4, "2026-05-04", "Vaksin", "5")]
    frac = [header, line(1, "2026-05-04", "a/n Budi", "10.5")]
    df = spark.createDataFrame(sheet("B", 5, "AK", grid) + sheet("C", 6, "AK", frac), SCHEMA)
    got = sorted((r.batch_id, r.row_no, r.name, int(r.amount)) for r in cln.clean_cashbook(df).collect())
    assert got == [("B", 2, "Sari", 100), ("B", 4, "oman", 50)]
    assert [r.batch_id for r in cln.fractional_cashbook_uploads(df).collect()] == ["C"]


def test_header_promotion(spark):
    cells = F.array(*[F.lit(x) for x in ["Saldo", None, "Saldo", "A", "Saldo"]], F.lit(None).cast("string"))
    row = spark.range(1).select(sh.promoted_names(cells, F.lit(7)).alias("n")).first().n
    assert row == ["Saldo", "Unnamed: 1", "Saldo.1", "A", "Saldo.2", "Unnamed: 5", "Unnamed: 6"]
