"""The landing stream: a micro-batch that fails midway, a refused upload, and pruned reads."""

import os

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from ledgerloom.plans import sheet_jobs
from ledgerloom.sources import sheets as sh
from ledgerloom.streaming import landing


@pytest.fixture(scope="module")
def sheets(spark, data_root):
    return spark.read.parquet(os.path.join(data_root, "sf0.001", "sheet_rows.parquet"))


def rows_of(df):
    return sorted((tuple(r) for r in df.select(sorted(df.columns)).collect()), key=repr)


def test_restart_after_a_failed_micro_batch(spark, data_root, sheets, tmp_path, monkeypatch):
    incoming, table, state = (str(tmp_path / name) for name in ("incoming", "table", "state"))
    sheets.select(*landing.SHEET_COLUMNS).repartition(3, "upload_id").write.parquet(incoming)
    note, calls = landing.note_touched, []

    def fail_once(*args):
        calls.append(args)
        if len(calls) == 2:
            raise RuntimeError("stopped midway")
        note(*args)

    monkeypatch.setattr(landing, "note_touched", fail_once)
    with pytest.raises(StreamingQueryException):
        landing.start_landing_stream(spark, incoming, table, state).awaitTermination()
    landing.start_landing_stream(spark, incoming, table, state).awaitTermination()
    want = sheet_jobs.land_current_sheet_rows(spark, os.path.join(data_root, "sf0.001"))
    assert len(calls) == 4
    assert rows_of(landing.read_landed(spark, table)) == rows_of(want)


def test_refused_upload_withdraws_the_old_audit(spark, data_root, sheets, tmp_path):
    table, audit = str(tmp_path / "table"), str(tmp_path / "audit")
    usable = sheet_jobs.complete_batches(spark, os.path.join(data_root, "sf0.001"))
    first, second = [r.batch_id for r in usable.select("batch_id").distinct().orderBy("batch_id").limit(2).collect()]
    landing.land_and_reconcile(usable.where(F.col("batch_id").isin(first, second)), 0, table, audit)
    before = landing.read_audit(spark, audit)
    kept = rows_of(before.where(F.col("batch_id") == second))
    assert kept and before.where(F.col("batch_id") == first).count()
    # A later upload of the cashier sheet with one column too many.
    wide = (usable.where((F.col("batch_id") == first) & (F.col("source") == "TO"))
            .withColumns({"upload_id": F.col("upload_id") + 1_000_000, "cells": F.concat("cells", F.array(F.lit("x"))),
                          "landed_at": F.col("landed_at") + F.expr("interval 400 days")}))
    landing.land_and_reconcile(wide, 1, table, audit)
    after = landing.read_audit(spark, audit)
    assert after.where(F.col("batch_id") == first).count() == 0
    assert rows_of(after) == kept
    plan = landing.read_landed(spark, table, 1)._jdf.queryExecution().executedPlan().toString()
    assert "dynamicpruning" in plan


def test_landed_rows_are_audited_without_a_copy(spark, data_root, sheets, tmp_path, monkeypatch):
    monkeypatch.setattr(landing, "reliable_copy", lambda df: pytest.fail("all landed rows were copied"))
    landing.land_and_reconcile(sheets, 0, str(tmp_path / "table"), str(tmp_path / "audit"))
    want = sheet_jobs.sheet_audit(sheets)
    assert rows_of(landing.read_audit(spark, str(tmp_path / "audit"))) == rows_of(want)


def test_a_new_stream_goes_on_from_the_last_version(spark, data_root, tmp_path):
    audit = str(tmp_path / "audit")
    batches = spark.createDataFrame([("b",)], "batch_id string")
    for number in range(12):  # versions sort as numbers, whatever writes them
        landing.write_audit(batches.withColumn("number", F.lit(number)), batches, audit)
    assert [r.number for r in landing.read_audit(spark, audit).collect()] == [11]
    landing.compact_audit(spark, audit, f"{audit}-small")
    assert [r.number for r in landing.read_audit(spark, f"{audit}-small").collect()] == [11]
    assert spark.read.parquet(f"{audit}-small/rows").count() == 1
    landing.write_audit(batches.withColumn("number", F.lit(12)), batches, f"{audit}-small")
    assert [r.number for r in landing.read_audit(spark, f"{audit}-small").collect()] == [12]


def test_compaction_keeps_what_readers_see(spark, sheets, tmp_path):
    old, new, newest = (str(tmp_path / name) for name in ("old", "new", "newest"))
    landing.append_landed(sheets, old, 0)
    report = landing.compact_landed(spark, old, new).collect()
    assert sum(r.kept_rows + r.removed_rows for r in report) == sheets.count()
    assert sum(r.removed_uploads for r in report) == sheets.select("upload_id").distinct().count() - len(report) > 0
    seen = rows_of(landing.read_landed(spark, old))
    assert rows_of(spark.read.schema(landing.SHEET_SCHEMA).parquet(f"{new}/rows")) == seen == rows_of(landing.read_landed(spark, new))
    again = landing.compact_landed(spark, new, newest)
    assert again.where("removed_uploads > 0 or removed_rows > 0").count() == 0
    later = sheets.where(F.col("batch_id") == report[0].batch_id).withColumns(
        {"upload_id": F.col("upload_id") + 1_000_000, "landed_at": F.col("landed_at") + F.expr("interval 400 days")})
    landing.append_landed(later, new, 1)
    assert landing.read_landed(spark, new).where("upload_id >= 1000000").count() > 0


def test_landed_files_grow_with_clinics_not_with_batches(spark, tmp_path):
    rows = spark.range(300).select(
        F.concat(F.lit("b"), "id").alias("batch_id"), F.col("id").alias("upload_id"), (F.col("id") % 2).alias("clinic_id"),
        *[F.lit("x").alias(c) for c in ("source", "path", "sheet")], F.lit(1).cast("long").alias("row_no"),
        F.array(F.lit("x")).alias("cells"), F.lit("2026-05-04").cast("timestamp").alias("landed_at"))
    landing.append_landed(rows, str(tmp_path / "table"), 0)
    assert len(list((tmp_path / "table" / "rows").rglob("*.parquet"))) <= 2 * landing.FILES_PER_CLINIC
    assert landing.read_landed(spark, str(tmp_path / "table"), 0).count() == 300


def test_many_small_files_make_one_micro_batch(spark, sheets, tmp_path):
    sheets.repartition(6, "upload_id").write.parquet(f"{tmp_path}/in")
    landing.start_landing_stream(spark, f"{tmp_path}/in", f"{tmp_path}/landed", f"{tmp_path}/state", bytes_per_trigger=512 << 20).awaitTermination()
    assert os.listdir(f"{tmp_path}/landed/touched").count("epoch=0") == 1
    assert not os.path.exists(f"{tmp_path}/landed/touched/epoch=1")
    assert rows_of(landing.read_landed(spark, f"{tmp_path}/landed")) == rows_of(sh.current_rows(sheets).select(*landing.SHEET_COLUMNS))


def test_landed_uploads_count_copies_once(spark):
    rows = spark.createDataFrame([("B", "CL", 1, row, day) for row, day in [(1, 1), (2, 1), (2, 1), (40_000, 1)]] + [("B", "CL", 2, 1, 2)],
                                 "batch_id string, source string, upload_id long, row_no long, landed_at int")
    assert sorted(landing.landed_uploads(rows).select("upload_id", "landed_at", "landed", "distinct").collect()) == [(1, 1, 4, 3), (2, 2, 1, 1)]
