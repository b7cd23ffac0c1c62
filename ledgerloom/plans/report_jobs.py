"""Named reports for clinic staff: closing the month, open balances, corrections, unreadable cells."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import normalise_name
from ..operators import balances, corrections
from ..operators import matching as mt
from ..operators.cleaning import CLEANING_COLUMNS
from ..operators.materialise import materialise
from ..operators.refusals import first_closes, refused_sheets, usable_rows
from ..session import checkpoint_dir
from ..sources import tables
from ..streaming.landing import write_audit
from .sheet_jobs import label_lines, sheet_audit, sheet_lines


def _money(of_closings: bool) -> Column:
    """Amounts billed (of closings) or received (of all other sources)."""
    wanted = (F.col("source") == "CL") == F.lit(of_closings)
    return F.sum(F.when(wanted, F.col("amount")).otherwise(0)).cast("decimal(28,2)")


def _patient_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ledger lines under the names that they resolve to, kept for reports that read them more than once."""
    lines = tables.normalised_lines(tables.ledger_lines(spark, data_dir, ["clinic_id", "txn_date", "name", "amount"]))
    return materialise(mt.resolve_lines(materialise(lines)).withColumn("name", F.col("resolved_name")).drop("resolved_name"))


def late_payment_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bills left unpaid on their day, each with a payment of the same amount from another day."""
    return balances.late_payment_links(_patient_lines(spark, data_dir))


def misassigned_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payments given to one patient though a similarly named one has a bill of exactly that amount."""
    lines = materialise(tables.normalised_lines(tables.ledger_lines(spark, data_dir, ["txn_date", "name", "amount"])))
    return balances.misassigned_payments(lines, materialise(mt.same_person_pairs(lines)))


def overdue_bills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bills still owed after payments have settled the oldest ones, with their age."""
    return balances.overdue_bills(_patient_lines(spark, data_dir))


def closing_account_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Billing by clinic, month and closing account, with the part for which no money came in."""
    rows = tables.sheet_rows(spark, data_dir)
    lines = sheet_lines(usable_rows(rows, CLEANING_COLUMNS)).withColumns(
        {"name": F.col("resolved_name"), "account": normalise_name(F.col("account"))})
    return balances.account_revenue(lines.join(rows.select("batch_id", "clinic_id").distinct(), "batch_id"))


def patient_open_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Patients who owe a clinic money, or have credit, over all its dates and months."""
    lines = tables.normalised_lines(tables.ledger_lines(spark, data_dir, ["clinic_id", "txn_date", "name", "amount"]))
    totals = mt.resolve_lines(materialise(lines)).groupBy("clinic_id", F.col("resolved_name").alias("name")).agg(
        _money(True).alias("billed"), _money(False).alias("received"))
    balance = (F.col("billed") - F.col("received")).cast("decimal(28,2)")
    return totals.withColumn("balance", balance).where("balance <> 0")


def upload_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ledger lines that corrected uploads added or withdrew."""
    return corrections.upload_corrections(tables.sheet_rows(spark, data_dir))


def unreadable_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dates and amounts in current sheets that cleaning can't read."""
    return corrections.unreadable_cells(tables.sheet_rows(spark, data_dir))


def close_month(rows: DataFrame, out_dir: str) -> DataFrame:
    """Audit all sound batches among unchecked sheet rows, and give control totals for every batch.

    Adds to two tables in ``out_dir``: ``refused`` (each unusable sheet with its reason) and
    ``audit``, where a refused batch loses the rows of earlier runs (``landing.read_audit``).
    """
    refused = materialise(refused_sheets(rows))
    batches = rows.select("batch_id").distinct().join(
        refused.select("batch_id", F.lit(True).alias("refused")).distinct(), "batch_id", "left").fillna(False, ["refused"])
    lines = sheet_lines(rows.join(refused.select("batch_id").distinct(), "batch_id", "left_anti"))
    version = write_audit(label_lines(lines), batches, f"{out_dir}/audit")
    refused.withColumn("version", F.lit(version)).write.mode("append").parquet(f"{out_dir}/refused")

    audit = rows.sparkSession.read.parquet(f"{out_dir}/audit/rows").where(F.col("version") == version)
    counts = audit.groupBy("batch_id").agg(
        F.count("*").alias("audit_rows"), F.count_if(F.col("rule_id") == 16).alias("cleared_rows"))
    sums = lines.groupBy("batch_id").agg(_money(True).alias("billed"), _money(False).alias("received"))
    totals = ["audit_rows", "cleared_rows", "billed", "received"]
    joined = batches.join(counts, "batch_id", "left").join(sums, "batch_id", "left")
    return joined.select("batch_id", "refused", *[
        F.when(~F.col("refused"), F.coalesce(c, F.lit(0).cast(joined.schema[c].dataType))).alias(c) for c in totals])


def compare_closes(rows: DataFrame) -> DataFrame:
    """Audit outcomes that differ between a batch's first close and now.

    A batch first closes when all four sheets are there and sound. Only batches that got an upload
    after that are audited, both as they stood then and as they stand now, in one run. A batch that
    is refused by now has no current audit rows.
    """
    reopened = materialise(first_closes(rows).where("changed_at > closed_at").select("batch_id", "closed_at"))
    then, now = F.when(F.col("landed_at") <= F.col("closed_at"), "T"), F.lit("N")
    states = rows.join(reopened, "batch_id").withColumn("state", F.explode(F.array_compact(F.array(then, now))))
    audit = sheet_audit(states.withColumn("batch_id", F.concat("state", "batch_id")).drop("state", "closed_at"))
    count = lambda state: F.count_if(F.substring("batch_id", 1, 1) == state)
    return audit.groupBy(F.expr("substring(batch_id, 2)").alias("batch_id"), "txn_date", "name", "rule_id").agg(
        count("T").alias("first_rows"), count("N").alias("current_rows")).where("first_rows <> current_rows")


def restated_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit outcomes of closed months that later uploads overturned."""
    return compare_closes(tables.sheet_rows(spark, data_dir))


def monthly_close_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Close the month from unchecked sheets; the tables go to the shared checkpoint folder."""
    rows = tables.read_table(spark, data_dir, "intake_rows")
    return close_month(rows, f"{checkpoint_dir(spark)}/close-{uuid.uuid4().hex}")
