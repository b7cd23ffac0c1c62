"""Bills and payments set against each other beyond exact matches of a day.

All functions take ledger lines whose missing amounts are 0. But for ``misassigned_payments``, their
``name`` is the resolved one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BILL = "source = 'CL' and amount > 0"
PAYMENT = "source <> 'CL' and amount > 0"


def unmatched(lines: DataFrame) -> DataFrame:
    """Bills and payments above 0 without a counterpart of the same batch, date and name. Undated
    lines count as lines of one day."""
    day = Window.partitionBy("batch_id", "txn_date", "name")
    seen = lines.withColumns({"has_bill": F.max(F.expr(BILL)).over(day), "has_payment": F.max(F.expr(PAYMENT)).over(day)})
    return seen.where((F.expr(BILL) & ~F.col("has_payment")) | (F.expr(PAYMENT) & ~F.col("has_bill"))).drop("has_bill", "has_payment")


def late_payment_links(lines: DataFrame) -> DataFrame:
    """Link the nth unmatched bill of a clinic's patient to the nth unmatched payment of the same amount."""
    same = ["clinic_id", "name", "amount"]
    order = Window.partitionBy(*same, F.col("source") == "CL").orderBy(F.col("txn_date").asc_nulls_last(), "batch_id", "source", "row_no")
    numbered = unmatched(lines).withColumn("n", F.row_number().over(order))
    line = {"batch_id": "batch_id", "source": "source", "row_no": "row_no", "txn_date": "date"}
    side = lambda which, prefix: numbered.where(which).select(*same, "n", *[F.col(c).alias(f"{prefix}_{alias}") for c, alias in line.items()])
    linked = side(F.expr(BILL), "bill").join(side(F.expr(PAYMENT), "paid"), [*same, "n"])
    return linked.select(*same, "bill_batch_id", "bill_row_no", "bill_date", "paid_batch_id", "paid_source", "paid_row_no", "paid_date",
                         F.date_diff("paid_date", "bill_date").alias("days_late"))


def overdue_bills(lines: DataFrame) -> DataFrame:
    """Bills that are not settled in full once each patient's credit has paid the oldest ones first.

    Running totals are taken over days first and then within a day, so that the many lines
    of one name don't meet in one task.
    """
    patient, day = ["clinic_id", "name"], F.coalesce("txn_date", F.lit("9999-12-31").cast("date"))
    latest = lines.agg(F.max("txn_date")).first()[0]
    money = lambda which: F.coalesce(F.sum(F.when(which, F.col("amount"))), F.lit(0)).cast("decimal(28,2)")
    days = lines.withColumn("day", day).groupBy(*patient, "day").agg(money(F.expr(BILL)).alias("billed"), money(~F.expr(BILL) & (F.col("source") == "CL")).alias("returned"),
                                                                     money(F.col("source") != "CL").alias("paid"))
    whole = Window.partitionBy(*patient)
    earlier = whole.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = days.where("billed > 0 or returned <> 0 or paid <> 0").select(
        *patient, "day", F.greatest(F.sum(F.col("paid") - F.col("returned")).over(whole), F.lit(0)).alias("credit"),
        F.coalesce(F.sum("billed").over(earlier), F.lit(0)).alias("before"))
    within = Window.partitionBy(*patient, "day").orderBy("batch_id", "row_no").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    due = F.col("before") + F.sum("amount").over(within) - F.col("credit")
    bills = lines.where(F.expr(BILL)).withColumn("day", day).join(days, [*patient, "day"]).withColumn("open_amount", F.least(F.col("amount"), due).cast("decimal(28,2)"))
    return bills.where("open_amount > 0").select(
        "batch_id", "row_no", *patient, "txn_date", "amount", "open_amount", F.date_diff(F.lit(latest), "txn_date").alias("age_days"))


def account_revenue(lines: DataFrame) -> DataFrame:
    """Billing of each clinic by month and closing account, and what of it brought no money on its day."""
    unpaid = unmatched(lines).where(F.expr(BILL)).select("batch_id", "source", "row_no", F.lit(True).alias("is_unpaid"))
    bills = lines.where(F.col("source") == "CL").join(unpaid, ["batch_id", "source", "row_no"], "left")
    total = lambda which: F.coalesce(F.sum(F.when(which, F.col("amount"))), F.lit(0)).cast("decimal(28,2)")
    return bills.groupBy("clinic_id", F.trunc("txn_date", "month").alias("month"), "account").agg(
        F.count(F.lit(1)).alias("bills"), total(F.lit(True)).alias("billed"), total(F.col("is_unpaid")).alias("unpaid"))


def misassigned_payments(lines: DataFrame, same_person: DataFrame) -> DataFrame:
    """Payments whose resolved name has no bill of their amount that day, while another candidate has.

    ``lines`` have their own names; ``same_person`` are their pairs from ``matching.same_person_pairs``.
    Equal payments under one name are judged once, then joined back to their lines.
    """
    day = ["batch_id", "txn_date"]
    resolved = same_person.groupBy(*day, "movement_name").agg(
        F.min(F.struct("first_row", "closing_name"))["closing_name"].alias("resolved_name"), F.count(F.lit(1)).alias("candidate_names"))
    bills = lines.where(F.expr(BILL)).groupBy(*day, F.col("name").alias("closing_name"), "amount").agg(F.min("row_no").alias("bill_row"))
    payments = lines.where(F.expr(PAYMENT) & F.col("txn_date").isNotNull()).withColumnRenamed("name", "movement_name")
    wrong = (payments.select(*day, "movement_name", "amount").distinct()
             .join(same_person.select(*day, "movement_name", "closing_name"), [*day, "movement_name"])
             .join(bills, [*day, "closing_name", "amount"]).join(resolved, [*day, "movement_name"])
             .groupBy(*day, "movement_name", "amount", "resolved_name", "candidate_names")
             .agg(F.min(F.struct("bill_row", "closing_name"))["closing_name"].alias("suggested_name"),
                  F.bool_or(F.col("closing_name") == F.col("resolved_name")).alias("fits")).where("not fits"))
    return payments.join(wrong, [*day, "movement_name", "amount"]).select(
        "batch_id", "source", "row_no", "txn_date", "amount", "resolved_name", "suggested_name", "candidate_names")
