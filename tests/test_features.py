"""Quartiles and fences, standardisation, codes and the saved state."""

import random
from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerloom.operators import features as feat
from ledgerloom.operators.reconcile import reconcile
from ledgerloom.plans import ledger_jobs


def col(spark, values, name="total_moved"):
    return spark.createDataFrame([(None if v is None else Decimal(v),) for v in values],
                                 f"{name} decimal(18,2)")


def test_fences_interpolate(spark):
    row = feat.quartile_fences(col(spark, ["1", "2", "3", "10"]), "total_moved").first()
    assert (row.q1, row.q3, row.lower, row.upper) == (1.75, 4.75, -2.75, 9.25)
    flagged = feat.with_outlier_flag(col(spark, ["1", "2", "3", "10"]),
                                     feat.fit_fences(col(spark, ["1", "2", "3", "10"])))
    assert sorted(r.is_outlier for r in flagged.collect()) == [0, 0, 0, 1]


def test_constant_column(spark):
    df = col(spark, ["5", "5", "5"])
    state = feat.fit_scaler(df, ["total_moved"])
    assert state["total_moved"] == (5.0, 1.0)
    assert {r[0] for r in feat.apply_scaler(df, state).select("total_moved_scaled").collect()} == {0.0}
    assert {r.is_outlier for r in feat.with_outlier_flag(df, feat.fit_fences(df)).collect()} == {0}


def test_population_scale(spark):
    state = feat.fit_scaler(col(spark, ["1", "2", "3", "10"]), ["total_moved"])
    assert state["total_moved"][1] == pytest.approx(3.535534, abs=1e-6)


def test_codes_sorted_by_code_point(spark):
    df = spark.createDataFrame([("TUNAI",), ("CASH",), ("cash",), ("TO",), ("CASH",)], "pay_method string")
    vocab = {r.value: r.code for r in feat.fit_vocabulary(df, "pay_method").collect()}
    assert vocab == {"CASH": 0, "TO": 1, "TUNAI": 2, "cash": 3}


def test_state_round_trip(spark, tmp_path):
    df = spark.createDataFrame(
        [(Decimal(v), Decimal(v), Decimal(0), Decimal(0), Decimal(v), Decimal(0), m, a)
         for v, m, a in [("1", "TUNAI", "X"), ("2", "TO", "Y"), ("3", "TUNAI", "X"), ("10", "CASH", "Z")]],
        "amt_cl decimal(18,2), amt_ak decimal(18,2), amt_tf decimal(18,2), amt_to decimal(18,2), "
        "total_moved decimal(18,2), difference decimal(18,2), pay_method string, account string")
    state = feat.fit_state(df)
    path = str(tmp_path / "state")
    state.write.parquet(path)
    reloaded = df.sparkSession.read.parquet(path)
    new = spark.createDataFrame([(Decimal(3), "TO", "Q")], "amt_cl decimal(18,2), pay_method string, account string")
    out = feat.apply_state(new, reloaded).first()
    mean, scale = 4.0, 3.5355339059327378
    assert out.amt_cl_scaled == pytest.approx((3 - mean) / scale)
    assert out.pay_method_code == 1 and out.account_code is None


def test_calendar(spark):
    import datetime
    df = spark.createDataFrame([(datetime.date(2026, 5, 4),), (datetime.date(2026, 5, 10),), (None,)], "txn_date date")
    got = [tuple(r[1:]) for r in feat.with_calendar(df).collect()]
    assert got == [(4, 0, 0), (10, 6, 1), (None, None, 0)]


def test_fences_equal_sorted_values(spark):
    import numpy as np
    rng = np.random.default_rng(4)
    groups = {"many": rng.integers(0, 10**9, 60_000), "ties": rng.integers(0, 9, 5000), None: rng.integers(0, 99, 37)}
    groups |= {str(n): rng.integers(0, 99, n) for n in range(1, 30)}
    df = spark.createDataFrame([(g, float(v)) for g, vs in groups.items() for v in vs] + [("blank", None)], "g string, v double")
    got = {r.g: (r.q1, r.q3) for r in feat.quartile_fences(df, "v", ["g"]).collect()}
    assert got.keys() == groups.keys()
    for g, vs in groups.items():
        assert got[g] == pytest.approx(np.percentile(vs, [25, 75])), g


def test_model_outputs_compute_their_table_once(spark, tmp_path):
    lines = spark.createDataFrame(
        [("B", source, row, date(2026, 5, 4), f"NAME {row % 6}", Decimal(10 * row), "TUNAI", "A") for row in range(1, 13) for source in ("CL", "AK")],
        "batch_id string, source string, row_no long, txn_date date, name string, amount decimal(18,2), pay_method string, account string")
    labelled = reconcile(lines)
    table = ledger_jobs.training_table(labelled)
    # Sides drawn anew each time that the table is computed.
    drawn = F.udf(lambda _: random.choice(["train", "test"]), "string").asNondeterministic()
    paths = ledger_jobs.write_model_outputs(table.withColumn("split", drawn("split")), labelled, str(tmp_path))
    x, y = (spark.read.parquet(paths[f"{part}_train"]).select("row_cl") for part in "Xy")
    assert sorted(map(tuple, x.collect())) == sorted(map(tuple, y.collect()))
