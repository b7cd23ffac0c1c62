"""The four-way fan-out and the sixteen audit rules on small hand-built ledgers."""

import datetime
from decimal import Decimal

from pyspark.sql import functions as F

from ledgerloom.operators import reconcile as rc
from ledgerloom.sources.tables import normalised_lines

D1 = datetime.date(2026, 5, 4)
D2 = datetime.date(2026, 5, 5)
SCHEMA = ("batch_id string, source string, row_no long, txn_date date, name string, "
          "amount decimal(18,2), pay_method string, account string")


def ledger(spark, rows):
    full = [(r[0], r[1], r[2], r[3], r[4], None if r[5] is None else Decimal(r[5]),
             r[6] if len(r) > 6 else None, r[7] if len(r) > 7 else None) for r in rows]
    return normalised_lines(spark.createDataFrame(full, SCHEMA))


def rules(spark, rows, **kw):
    out = rc.reconcile(ledger(spark, rows), **kw)
    return sorted((r["name"], r["rule_id"]) for r in out.collect())


def test_fanout_multiplies_repeated_keys(spark):
    rows = [("B", "CL", 1, D1, "SARI", "100", "TUNAI", "A"), ("B", "CL", 2, D1, "SARI", "100", "TUNAI", "A")]
    rows += [("B", "AK", i, D1, "SARI", "40") for i in range(3)]
    rows += [("B", "TO", 9, D1, "SARI", "20")]
    out = rc.fan_out(ledger(spark, rows))
    assert out.count() == 6
    assert {(r.row_cl, r.row_ak, r.row_tf, r.row_to) for r in out.collect()} == \
        {(c, a, None, 9) for c in (1, 2) for a in range(3)}


def test_salted_fanout_gives_the_same_rows(spark):
    rows = [("B", "CL", i, D1, "HOT", "100", "TUNAI", "A") for i in range(30)]
    rows += [("B", "AK", 100 + i, D1, "HOT", "50") for i in range(20)]
    rows += [("B", "TF", 200 + i, None, "NAN", "0") for i in range(5)]
    df = ledger(spark, rows)
    plain = {tuple(r) for r in rc.fan_out(df).collect()}
    salted = {tuple(r) for r in rc.fan_out(df, split_rows=10).collect()}
    assert len(plain) == 30 * 20 + 5 and plain == salted


def test_names_with_few_lines_are_multiplied_without_joins(spark):
    rows = [("B", "CL", 1, D1, "SARI", "100"), ("B", "AK", 2, D1, "SARI", "40"), ("B", "AK", 3, D2, "SARI", "60")]
    df = ledger(spark, rows)
    collected, joined = rc.fan_out(df), rc.fan_out(df, group_rows=0)
    assert sorted(map(tuple, collected.collect())) == sorted(map(tuple, joined.collect()))
    plans = [out._jdf.queryExecution().optimizedPlan().toString() for out in (collected, joined)]
    assert ["Join" in plan for plan in plans] == [False, True]


def test_null_dates_join_each_other(spark):
    rows = [("B", "CL", 1, None, "SARI", "100", "TUNAI", "A"), ("B", "AK", 2, None, "sari ", "100")]
    assert rules(spark, rows) == [("SARI", 16)]


def test_undated_zero_closing_is_rule_1(spark):
    assert rules(spark, [("B", "CL", 1, None, "SARI", "0", "TUNAI", "A")]) == [("SARI", 1)]


def test_refund_counts_as_absent_but_enters_total(spark):
    rows = [("B", "CL", 1, D1, "SARI", "100", "TUNAI", "A"), ("B", "AK", 2, D1, "SARI", "120"),
            ("B", "TF", 3, D1, "SARI", "-20")]
    out = rc.reconcile(ledger(spark, rows)).first()
    assert (out.n_channels, out.difference, out.rule_id) == (1, Decimal("0.00"), 16)


def test_substring_method_auto_debit_is_rule_9(spark):
    rows = [("B", "CL", 1, D1, "SARI", "100", "AUTO DEBIT", "A"), ("B", "TF", 2, D1, "SARI", "100")]
    assert rules(spark, rows) == [("SARI", 9)]


def test_every_rule(spark):
    rows = [
        # 1: money, closed on another date
        ("B", "CL", 1, D2, "R1", "100", "TUNAI", "A"), ("B", "AK", 2, D1, "R1", "100"),
        ("B", "TF", 3, D1, "R2", "100"),                     # 2
        ("B", "TO", 4, D1, "R3", "100"),                     # 3
        ("B", "AK", 5, D1, "R4", "100"),                     # 4
        ("B", "TF", 6, D1, "R5", "0"),                       # 5
        ("B", "CL", 7, D1, "R6", "100", "TUNAI", "A"), ("B", "AK", 8, D2, "R6", "100"),  # 6 (and 1)
        ("B", "CL", 9, D1, "R7", "100", "TUNAI", "A"),       # 7
        ("B", "CL", 10, D1, "R8", "100", "TRANSFER", "A"), ("B", "AK", 11, D1, "R8", "100"),  # 8
        ("B", "CL", 12, D1, "R9", "100", "TO", "A"), ("B", "AK", 13, D1, "R9", "100"),        # 9
        ("B", "CL", 14, D1, "R10", "100", "TUNAI", "A"), ("B", "TF", 15, D1, "R10", "100"),   # 10
        ("B", "CL", 16, D1, "R11", "100", "TUNAI", "A"), ("B", "AK", 17, D1, "R11", "50"),
        ("B", "TF", 18, D1, "R11", "50"),                    # 11
        ("B", "CL", 19, D1, "R12", "100", "TUNAI", "A"), ("B", "AK", 20, D1, "R12", "100"),
        ("B", "TF", 21, D1, "R12", "100"),                   # 12
        ("B", "CL", 22, D1, "R13", "100", "TUNAI", "A"), ("B", "AK", 23, D1, "R13", "50"),
        ("B", "TF", 24, D1, "R13", "40"),                    # 13
        ("B", "CL", 25, D1, "R14", "100", "TUNAI", "A"), ("B", "AK", 26, D1, "R14", "90"),   # 14
        ("B", "CL", 27, D1, "R15", "100", "TUNAI", "A"), ("B", "AK", 28, D1, "R15", "110"),  # 15
        ("B", "CL", 29, D1, "R16", "100", " ", "A"), ("B", "TF", 30, D1, "R16", "100"),      # 16
    ]
    got = rules(spark, rows)
    by_name = {}
    for name, rule in got:
        by_name.setdefault(name, []).append(rule)
    # R1: the closing on D2 has no money that day (paid on D1: rule 6); the money on
    # D1 has no closing that day but one on D2 (rule 1).
    assert sorted(by_name["R1"]) == [1, 6]
    single = {n: r for n, r in got if n not in ("R1", "R6")}
    assert single == {"R2": 2, "R3": 3, "R4": 4, "R5": 5, "R7": 7, "R8": 8, "R9": 9, "R10": 10,
                      "R11": 11, "R12": 12, "R13": 13, "R14": 14, "R15": 15, "R16": 16}
    assert sorted(by_name["R6"]) == [1, 6]
    method = rc.reconcile(ledger(spark, rows)).where(F.col("name") == "R16").first().pay_method
    assert method == "TRANSFER"


def test_target_codes_follow_first_appearance(spark):
    rows = [("A", "TF", 1, D1, "X", "5"), ("B", "CL", 2, D1, "Y", "100", "TUNAI", "A"),
            ("B", "AK", 3, D1, "Y", "100"), ("C", "TF", 4, D1, "Z", "5")]
    codes = {r.rule_id: r.target for r in rc.target_codes(rc.reconcile(ledger(spark, rows))).collect()}
    assert codes == {2: 0, 16: 1}


def test_dedupe_collapses_identical_payments(spark):
    rows = [("B", "CL", 1, D1, "SARI", "100", "TUNAI", "A"), ("B", "AK", 2, D1, "SARI", "50"),
            ("B", "AK", 3, D1, "SARI", "50")]
    out = rc.dedupe_audit(rc.reconcile(ledger(spark, rows))).collect()
    assert len(out) == 1 and out[0].copies == 2 and (out[0].row_cl, out[0].row_ak) == (1, 2)
    assert out[0].rule_id == 14
