"""Held-out accuracy of the audit classifier, and the delimited export round trip."""

import os

from pyspark.sql import functions as F

from ledgerloom.operators.materialise import materialise
from ledgerloom.operators.model import fit_predict
from ledgerloom.operators.split import stratified_split
from ledgerloom.plans import ledger_jobs


def test_classifier_beats_majority_and_reaches_080(spark, data_root):
    data = os.path.join(data_root, "sf0.01")
    table = materialise(ledger_jobs.assemble_feature_table(spark, data))
    split = stratified_split(table, ledger_jobs.AUDIT_KEY, "target", 0.2, 42)
    predicted = fit_predict(split, ledger_jobs.FEATURE_COLUMNS)
    test = predicted.select("target", "predicted_target").collect()
    accuracy = sum(r.target == r.predicted_target for r in test) / len(test)
    train = split.where(F.col("split") == "train")
    majority = train.groupBy("target").count().orderBy(F.desc("count")).first().target
    baseline = sum(r.target == majority for r in test) / len(test)
    seen = {r.target for r in train.select("target").distinct().collect()}
    assert {r.predicted_target for r in test} <= seen
    assert accuracy >= 0.8 and accuracy >= baseline


def test_export_writes_header_and_rows(spark, data_root, tmp_path):
    data = os.path.join(data_root, "sf0.001")
    export = ledger_jobs.audit_export_sorted(spark, data)
    path = str(tmp_path / "audit_csv")
    ledger_jobs.write_delimited(export, path)
    back = spark.read.option("header", True).csv(path)
    assert back.columns == export.columns
    assert back.count() == export.count()
    dates = [r.date_text for r in back.where(F.col("date_text").isNotNull()).limit(5).collect()]
    assert all(len(d) == 10 and d[2] == "-" and d[5] == "-" for d in dates)
