"""Sheet jobs read the raw rows at most twice: for the facts of each upload, and for its rows."""

import os

import pytest

from ledgerloom.operators import cleaning, refusals
from ledgerloom.plans import sheet_jobs

JOBS = ["clean_cashier_sheet", "clean_transfer_sheet", "clean_closing_sheet", "clean_cashbook_sheet",
        "sheet_data_rows", "preview_sheet_rows", "promote_sheet_headers", "land_current_sheet_rows"]


@pytest.mark.parametrize("name", JOBS)
def test_rows_are_scanned_twice_at_most(spark, data_root, name):
    job = getattr(sheet_jobs, name)(spark, os.path.join(data_root, "sf0.001"))
    plan = job._jdf.queryExecution().optimizedPlan().toString()
    assert 1 <= plan.count(" parquet") <= 2


def test_reconciliation_reads_the_rows_twice_in_all(spark, data_root, monkeypatch):
    facts = []
    monkeypatch.setattr(refusals, "materialise", lambda df: facts.append(df) or df.checkpoint())
    rows = spark.read.parquet(os.path.join(data_root, "sf0.001", "sheet_rows.parquet"))
    current = refusals.usable_rows(rows, cleaning.CLEANING_COLUMNS)
    scans = [df._jdf.queryExecution().optimizedPlan().toString().count(" parquet") for df in (*facts, current)]
    assert scans == [1, 1]


def test_training_run_counts_its_steps(spark, data_root):
    data = os.path.join(data_root, "sf0.001")
    rows = spark.read.parquet(os.path.join(data, "sheet_rows.parquet"))
    table, counts = sheet_jobs.training_run(rows.unionByName(rows))
    usable = sheet_jobs.complete_batches(spark, data)
    lines = {r.source: r["count"] for r in cleaning.sheet_ledgers(usable).groupBy("source").count().collect()}
    assert {source: counts[source] for source in lines} == lines
    assert counts["audit"] == sheet_jobs.reconcile_sheet_batches(spark, data).count()
    assert counts["train"] + counts["test"] == counts["audit"] - counts["duplicates"] == table.count()
    assert counts["test"] == -(-table.count() // 5)
    assert counts["outliers"] == table.where("is_outlier = 1").count() > 0


def test_sheets_are_cleaned_without_keeping_their_cells(spark, data_root, monkeypatch):
    kept = []
    monkeypatch.setattr(sheet_jobs, "materialise", lambda df, *args, **measures: kept.append(df.columns) or df.checkpoint())
    sheet_jobs.sheet_lines(spark.read.parquet(os.path.join(data_root, "sf0.001", "sheet_rows.parquet")))
    assert kept and not any("cells" in columns for columns in kept)
