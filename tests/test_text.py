"""Names, match keys, title and keyword cutting, dates and amounts."""

import datetime

import pytest
from pyspark.sql import functions as F

from ledgerloom.functions import text
from ledgerloom.operators import cleaning


def one(spark, col_fn, values, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(col_fn(F.col("v"))).collect()]


def test_normalise_name(spark):
    got = one(spark, text.normalise_name, ["  siti aminah ", None, "Budi ", "\tNy. Sari　"])
    assert got == ["SITI AMINAH", "NAN", "BUDI", "NY. SARI"]


def test_match_key(spark):
    got = one(spark, text.match_key, ["M. ARVAN", "123", "siti  aminah!", " --Ny. Dewi-- "])
    assert got == ["M ARVAN", "", "SITI  AMINAH", "NY DEWI"]


@pytest.mark.parametrize("raw,expected", [
    ("Ny. Sari", "Sari"), ("TN.Budi", "Budi"), ("Ny Sari", "Ny Sari"),
    ("By. Ny. Sari", "By. Ny. Sari"), ("Ny. An. Sari", "An. Sari"), ("nn. Dewi", "Dewi"),
])
def test_closing_title(spark, raw, expected):
    assert one(spark, cleaning.strip_closing_title, [raw]) == [expected]


@pytest.mark.parametrize("raw,expected", [
    ("Rajal Kebidanan a/n Ny. Sari", "Sari"),
    ("Ranap Umum a/n. Tn. Budi", "Budi"),
    ("Poli Anak An. Rafa", "Rafa"),
    ("Poli Anak An.Rafa", "An.Rafa"),
    ("a/n Nyoman", "oman"),
    ("a/n Nn. Dewi", "Nn. Dewi"),
    ("Vaksinasi Rafa", "asi Rafa"),
    ("Biaya a/n Sari", "Biaya Sari"),
    ("a/n Ny.", ""),
])
def test_cashbook_name(spark, raw, expected):
    cut = F.regexp_replace(F.col("v"), cleaning._KEYWORD_CUT_RE, "")
    df = spark.createDataFrame([(raw,)], "v string")
    got = df.select(cleaning.cashbook_name(text.strip_ws(cut))).first()[0]
    assert got == expected


def test_sheet_dates(spark):
    got = one(spark, text.parse_sheet_date,
              ["2026-03-05", "2026-03-05 00:00:00", "03/05/2026", "3/5/2026", "30/08/2025",
               "31-02-2026", "-", "??", None, "2026-02-31"])
    d = datetime.date
    assert got == [d(2026, 3, 5), d(2026, 3, 5), d(2026, 3, 5), d(2026, 3, 5), None, None, None,
                   None, None, None]


def test_amounts(spark):
    got = one(spark, text.parse_amount, ["449500", "114000.0", "-20", "1.234.567", "Rp 5", "", None, " 7 "])
    assert [None if g is None else float(g) for g in got] == [449500.0, 114000.0, -20.0, None, None,
                                                              None, None, 7.0]


def test_sums_are_cut_toward_zero_without_rounding(spark):
    sums = {("99.99999999999",): 99, ("-99.999999999999999",): -99, ("0.6", "0.4"): 1, ("0.6", "0.39999999999999999"): 0,
            ("100", "-0.00000000000000001"): 99, ("-1", "0.5"): 0, ("x", "5", None, "1.000.000", "9" * 30): 5, (".5", "7.", "+1.5"): 9}
    for cells, want in sums.items():
        got = spark.range(1).select(text.truncated_sum([F.lit(cell).cast("string") for cell in cells]).alias("n")).first().n
        assert got == want, cells
