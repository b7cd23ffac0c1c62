"""Writing landed rows: a rerun replaces only the batches it read; column profiles."""

import os

from pyspark.sql import functions as F

from ledgerloom.operators.profile import column_profile
from ledgerloom.plans import sheet_jobs


def test_rerun_replaces_only_its_batches(spark, data_root, tmp_path):
    data = os.path.join(data_root, "sf0.001")
    landed = sheet_jobs.land_current_sheet_rows(spark, data)
    path = str(tmp_path / "landed")
    sheet_jobs.write_landed(landed, path)
    batches = sorted(r.batch_id for r in landed.select("batch_id").distinct().collect())
    first, rest = batches[0], batches[1:]
    # Rerun for one batch with fewer rows: only that batch's partition changes.
    subset = landed.where((F.col("batch_id") == first) & (F.col("source") == "CL"))
    sheet_jobs.write_landed(subset, path)
    back = spark.read.parquet(path)
    assert back.where(F.col("batch_id") == first).count() == subset.count()
    assert back.where(F.col("batch_id").isin(rest)).count() == landed.where(F.col("batch_id").isin(rest)).count()


def test_column_profile(spark):
    df = spark.createDataFrame([(1, None), (None, "a"), (3, "b")], "x int, y string")
    got = {r.column_name: (r.data_type, r.filled, r.missing) for r in column_profile(df).collect()}
    assert got == {"x": ("int", 2, 1), "y": ("string", 2, 1)}
