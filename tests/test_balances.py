"""Bills against payments of other days, compared with plain loops over the sample ledgers."""

from collections import defaultdict
from datetime import date
from decimal import Decimal

import pytest

from ledgerloom.operators.balances import account_revenue, late_payment_links, misassigned_payments, overdue_bills
from ledgerloom.operators.matching import same_person_pairs
from ledgerloom.plans import matching_jobs, report_jobs
from ledgerloom.sources import tables

LATEST = date(9999, 12, 31)


@pytest.fixture(scope="module")
def lines(spark, data_root):
    return report_jobs._patient_lines(spark, f"{data_root}/sf0.001")


@pytest.fixture(scope="module")
def rows(lines):
    return sorted(lines.collect(), key=lambda r: (r.txn_date or LATEST, r.batch_id, r.source, r.row_no))


def by_day(rows):
    """For bills and payments above 0, the (batch, date, name) keys on which there are any."""
    return ({(r.batch_id, r.txn_date, r.name) for r in rows if r.amount > 0 and (r.source == "CL") == bills} for bills in (True, False))


def test_each_unpaid_bill_gets_the_next_free_payment(lines, rows):
    billed, paid = by_day(rows)
    sides = defaultdict(lambda: ([], []))
    for r in rows:
        if r.amount > 0 and (r.batch_id, r.txn_date, r.name) not in (paid if r.source == "CL" else billed):
            sides[r.clinic_id, r.name, r.amount][r.source != "CL"].append(r)
    want = {(b.batch_id, b.row_no, p.batch_id, p.source, p.row_no, (p.txn_date - b.txn_date).days if p.txn_date and b.txn_date else None)
            for bills, payments in sides.values() for b, p in zip(bills, payments)}
    got = late_payment_links(lines).collect()
    assert {(r.bill_batch_id, r.bill_row_no, r.paid_batch_id, r.paid_source, r.paid_row_no, r.days_late) for r in got} == want
    assert len(got) == len(want) > 0


def test_payments_settle_the_oldest_bills_first(lines, rows):
    credit, latest = defaultdict(Decimal), max(r.txn_date for r in rows if r.txn_date)
    for r in rows:
        credit[r.clinic_id, r.name] += r.amount if r.source != "CL" else -min(r.amount, 0)
    left, want = {key: max(value, 0) for key, value in credit.items()}, {}
    for r in rows:
        if r.source == "CL" and r.amount > 0:
            settled = min(left[r.clinic_id, r.name], r.amount)
            left[r.clinic_id, r.name] -= settled
            if settled < r.amount:
                want[r.batch_id, r.row_no] = r.amount - settled, (latest - r.txn_date).days if r.txn_date else None
    assert {(r.batch_id, r.row_no): (r.open_amount, r.age_days) for r in overdue_bills(lines).collect()} == want and want


def test_unpaid_bills_are_summed_by_account(spark):
    lines = [("b", "CL", 1, 7, date(2026, 5, 4), "ANA", "10", "KAS"), ("b", "CL", 2, 7, date(2026, 5, 9), "BO", "5", "KAS"), ("b", "CL", 3, 7, None, "BO", "3", "KAS"),
             ("b", "AK", 1, 7, date(2026, 5, 4), "ANA", "4", None), ("b", "TO", 1, 7, date(2026, 5, 4), "ANA", "6", None), ("b", "TF", 1, 7, None, "BO", "1", None)]
    lines = spark.createDataFrame(lines, "batch_id string, source string, row_no long, clinic_id long, txn_date date, name string, amount string, account string")
    got = {(r.month, r.account): (r.bills, int(r.billed), int(r.unpaid)) for r in account_revenue(lines.withColumn("amount", lines.amount.cast("decimal(18,2)"))).collect()}
    assert got == {(date(2026, 5, 1), "KAS"): (2, 15, 5), (None, "KAS"): (1, 3, 0)}


def test_account_revenue_covers_every_closing_line(spark, data_root):
    found = report_jobs.closing_account_revenue(spark, f"{data_root}/sf0.001").collect()
    assert found and all(r.unpaid >= 0 and r.bills > 0 for r in found)
    assert len({(r.clinic_id, r.month, r.account) for r in found}) == len(found)


def test_misassigned_payments_equal_a_plain_search(spark, data_root):
    folder = f"{data_root}/sf0.001"
    lines = tables.normalised_lines(tables.ledger_lines(spark, folder, ["txn_date", "name", "amount"])).collect()
    pairs, bills = defaultdict(set), defaultdict(list)
    for r in matching_jobs.same_person_pairs(spark, folder).collect():
        pairs[r.batch_id, r.txn_date, r.movement_name].add(r.closing_name)
    for r in lines:
        if r.source == "CL":
            bills[r.batch_id, r.txn_date].append((r.row_no, r.name, r.amount))
    want = {}
    for r in lines:
        if r.source == "CL" or not r.txn_date or r.amount <= 0:
            continue
        names = pairs[r.batch_id, r.txn_date, r.name]
        candidates = sorted(bill for bill in bills[r.batch_id, r.txn_date] if bill[1] in names)
        fits = [name for _, name, amount in candidates if amount == r.amount]
        if fits and candidates[0][1] not in fits:
            want[r.batch_id, r.source, r.row_no] = candidates[0][1], fits[0], len(names)
    got = report_jobs.misassigned_payments(spark, folder).collect()
    assert {(r.batch_id, r.source, r.row_no): (r.resolved_name, r.suggested_name, r.candidate_names) for r in got} == want
    assert len(got) == len(want)


def test_a_payment_is_offered_to_the_patient_with_that_bill(spark):
    day = date(2026, 5, 4)
    lines = [("b", "CL", 1, day, "SITI AMINAH", 10), ("b", "CL", 2, day, "SITI AMINA", 25), ("b", "CL", 3, day, "SITI AMINI", 25),
             ("b", "TF", 1, day, "SITI AMINAH", 25), ("b", "TF", 2, day, "SITI AMINAH", 25), ("b", "TO", 1, day, "SITI AMINAH", 10), ("b", "AK", 1, day, "SITI AMINAH", 7), ("b", "AK", 2, None, "SITI AMINAH", 25)]
    lines = spark.createDataFrame(lines, "batch_id string, source string, row_no long, txn_date date, name string, amount int")
    got = misassigned_payments(lines, same_person_pairs(lines)).collect()
    assert sorted((r.source, r.row_no, r.resolved_name, r.suggested_name, r.candidate_names) for r in got) == [
        ("TF", 1, "SITI AMINAH", "SITI AMINA", 3), ("TF", 2, "SITI AMINAH", "SITI AMINA", 3)]
