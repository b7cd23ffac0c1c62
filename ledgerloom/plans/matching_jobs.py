"""Named jobs for name matching and the fuzzy-matched reconciliation of ledger exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import matching as mt
from ..operators import reconcile as rc
from ..operators.materialise import materialise
from .ledger_jobs import lines


def same_person_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Same-day movement and closing names judged to be the same patient, with the rule."""
    return mt.same_person_pairs(lines(spark, data_dir)).drop("first_row")


def resolve_movement_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each cash, transfer and cashier line with the closing name it resolves to."""
    out = mt.resolve_lines(lines(spark, data_dir)).where(F.col("source") != "CL")
    return out.select("batch_id", "source", "row_no", "name", "resolved_name")


def name_resolution_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per batch and source: lines, lines renamed, and undated lines (never renamed)."""
    out = mt.resolve_lines(lines(spark, data_dir)).where(F.col("source") != "CL")
    return out.groupBy("batch_id", "source").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("resolved_name") != F.col("name")).alias("renamed"),
        F.count_if(F.col("txn_date").isNull()).alias("undated"))


def resolved_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled audit rows after movement names are resolved to closing names."""
    resolved = materialise(mt.resolve_lines(materialise(lines(spark, data_dir).drop("name_raw"))))
    joinable = resolved.withColumn("name", F.col("resolved_name")).drop("resolved_name")
    return rc.reconcile(joinable)


def reconcile_ledger_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled audit rows of every batch, with fuzzy name resolution."""
    audit = resolved_audit(spark, data_dir)
    return audit.withColumn("label", rc.label_text(F.col("rule_id")))


def audit_rule_ids_fuzzy_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule of every audit row after names are resolved, with the joined lines' row numbers."""
    return resolved_audit(spark, data_dir).select(
        "batch_id", "txn_date", "name", "rule_id", "row_cl", "row_ak", "row_tf", "row_to")


def batch_workbook_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """One spreadsheet workbook per batch holding its labelled audit rows."""
    from ..sources.workbooks import workbook_reports
    audit = reconcile_ledger_batches(spark, data_dir)
    return workbook_reports(audit)
