"""Reconciliation: the four-way fan-out of closings and money received, and the audit rules.

Input is one ledger DataFrame holding all four sources of any number of batches::

    batch_id, source, row_no, txn_date, name, amount, pay_method, account

with names already in the form to join on (normalised, or resolved to closing names)
and null amounts as 0.

The result is that of a chain of outer joins on (date, name) in which repeated keys
multiply and undated rows join each other. The lines of a name are dealt out once, collected
by key and multiplied there. Names with a key whose fan-out is large are set apart, as their
lines might not fit one task. For them the result is planned as:

1. one aggregate per key (batch_id, txn_date, name) counting rows per source, joined to
   one aggregate per (batch_id, name) for the "other date" evidence;
2. a placeholder row for every source a key lacks, so that the outer joins become inner
   joins on the same key (inner joins can be split by adaptive skew handling);
3. for keys whose fan-out is large, a salt: the largest source of the key is spread over
   ``n_salt`` buckets and the other sources are copied into each bucket, so no single
   task has to produce a hot key's whole product.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.text import is_blank_method, strip_ws
from ..sources.tables import SOURCES
from .materialise import materialise

MONEY = "decimal(18,2)"
# Day number standing for a missing date in join keys; no real date maps to it.
NULL_DAY = -10_000_000
# The name comes first, as it differs most: Spark sorts by it without reading whole rows.
KEY = ["name", "d_key", "batch_id"]

# Audit outcome text for rule ids 1 to 16, in rule order (Indonesian, as auditors read it).
AUDIT_LABELS = {
    1: "Tanggal Closing Tidak Sesuai (Uang masuk, tapi Closing di tanggal beda)",
    2: "Unrecorded: Uang Masuk TF, Tanpa Closing",
    3: "Unrecorded: Uang Masuk TO, Tanpa Closing",
    4: "Unrecorded: Uang Masuk Kasir, Tanpa Closing",
    5: "Unrecorded: Multi-Mutasi",
    6: "Pasien Telat Closing / Tanggal Mutasi Tidak Sesuai",
    7: "Critical: Ada di Closing, Tidak ada di arus kas",
    8: "Fraud Risk: Klaim TF, tapi masuk kas lain",
    9: "Fraud Risk: Klaim TO, tapi masuk kas lain",
    10: "Fraud Risk: Klaim Tunai, tapi masuk kas lain",
    11: "Match via Split Payment",
    12: "Anomaly: Double Input",
    13: "Split Payment: Kurang Bayar",
    14: "Kurang Bayar (Nominal CL > Mutasi)",
    15: "Lebih Bayar (Nominal CL < Mutasi)",
    16: "Cleared & Matched",
}

AUDIT_COLUMNS = ["batch_id", "txn_date", "name", "pay_method", "account",
                 "amt_cl", "amt_ak", "amt_tf", "amt_to", "total_moved", "difference",
                 "n_channels", "row_cl", "row_ak", "row_tf", "row_to"]
ROW_COLUMNS = ["row_cl", "row_ak", "row_tf", "row_to"]


def date_key(col: Column) -> Column:
    """Non-null join key of a date: its day number, or NULL_DAY when missing."""
    return F.coalesce(F.unix_date(col), F.lit(NULL_DAY))


def other_date_flag(row_date: Column, n: Column, first: Column, last: Column,
                    has_null: Column) -> Column:
    """True when the name occurs in the source on a date other than ``row_date``.

    A missing date differs from every date, itself included.
    """
    differs = row_date.isNull() | has_null | (first != row_date) | (last != row_date)
    return F.coalesce((n > 0) & differs, F.lit(False))


def name_date_stats(lines: DataFrame) -> DataFrame:
    """Per (batch_id, name): rows, first and last date and any undated row, for closings
    and for money movements separately. One small row per name."""
    is_cl = F.col("source") == "CL"
    is_mv = ~is_cl
    d = F.col("txn_date")
    return lines.groupBy("batch_id", "name").agg(
        F.count_if(is_cl).alias("cl_n"),
        F.min(F.when(is_cl, d)).alias("cl_first"),
        F.max(F.when(is_cl, d)).alias("cl_last"),
        F.bool_or(is_cl & d.isNull()).alias("cl_has_null"),
        F.count_if(is_mv).alias("mv_n"),
        F.min(F.when(is_mv, d)).alias("mv_first"),
        F.max(F.when(is_mv, d)).alias("mv_last"),
        F.bool_or(is_mv & d.isNull()).alias("mv_has_null"),
    )


def key_flags(lines: DataFrame) -> DataFrame:
    """Per distinct (batch_id, txn_date, name): rows per source and the two
    other-date flags (closed_elsewhere, paid_elsewhere)."""
    counts = lines.groupBy("batch_id", "txn_date", "name").agg(
        *[F.count_if(F.col("source") == s).alias(f"c_{s.lower()}") for s in SOURCES])
    stats = name_date_stats(lines)
    d = F.col("txn_date")
    return (counts.join(stats, ["name", "batch_id"], "inner")
            .withColumn("closed_elsewhere", other_date_flag(
                d, F.col("cl_n"), F.col("cl_first"), F.col("cl_last"), F.col("cl_has_null")))
            .withColumn("paid_elsewhere", other_date_flag(
                d, F.col("mv_n"), F.col("mv_first"), F.col("mv_last"), F.col("mv_has_null")))
            .select("batch_id", "txn_date", "name", "c_cl", "c_ak", "c_tf", "c_to",
                    "closed_elsewhere", "paid_elsewhere"))


def _salting(keys: DataFrame, split_rows: int) -> DataFrame:
    """Add n_salt and split_src to the key table."""
    c = [F.col(f"c_{s.lower()}") for s in SOURCES]
    fan = reduce(lambda a, b: a * b, [F.greatest(x, F.lit(1)).cast("long") for x in c])
    biggest = F.greatest(*c)
    n_salt = F.when(fan > split_rows, F.least(
        biggest.cast("long"), F.ceil(fan / F.lit(split_rows)))).otherwise(1)
    split_src = F.lit(None).cast("string")
    for s, x in reversed(list(zip(SOURCES, c))):
        split_src = F.when(x == biggest, F.lit(s)).otherwise(split_src)
    return keys.withColumn("n_salt", n_salt.cast("int")).withColumn("split_src", split_src)


def fan_out(lines: DataFrame, split_rows: int = 2_000_000, group_rows: int = 100_000) -> DataFrame:
    """Audit rows: every way of picking one row (or none, when the source has none)
    from each source of a (batch_id, txn_date, name) key.

    Returns AUDIT_COLUMNS plus ``closed_elsewhere`` and ``paid_elsewhere``.
    ``split_rows`` bounds the rows one salt bucket of a key may produce, ``group_rows`` those
    of a key whose lines are collected.
    """
    lines = lines.where(F.col("name").isNotNull() & F.col("batch_id").isNotNull()).withColumn("who", F.xxhash64("name", "batch_id"))
    large = materialise(_large_names(lines, min(split_rows, group_rows)))
    if large.isEmpty():
        return _audit_columns(_collected(lines))
    apart = _joined(lines.join(large, "who", "left_semi"), split_rows)
    return _audit_columns(_collected(lines.join(large, "who", "left_anti")).unionByName(apart.select(*JOINED_COLUMNS)))


def _fan(counts: list[Column]) -> Column:
    """Audit rows of a key by its number of lines in each source."""
    return reduce(lambda a, b: a * b, [F.greatest(n, F.lit(1)).cast("double") for n in counts])


def _large_names(lines: DataFrame, most_rows: int) -> DataFrame:
    """Hashes (``who``) of the names with a key that gives more than ``most_rows`` audit rows. Keys are
    counted by their hash, which is narrow; should two share one, their names are only set apart needlessly."""
    counts = lines.groupBy("who", F.xxhash64("who", "txn_date").alias("key")).agg(
        *[F.count_if(F.col("source") == s).alias(s) for s in SOURCES])
    return counts.where(_fan([F.col(s) for s in SOURCES]) > most_rows).select("who").distinct()


JOINED_COLUMNS = ["batch_id", "txn_date", "name", "closed_elsewhere", "paid_elsewhere", "pm_cl", "acc_cl",
                  *[f"{part}_{s.lower()}" for s in SOURCES for part in ("row", "amt")]]


def _collected(lines: DataFrame) -> DataFrame:
    """The fan-out of keys with few lines each: collected by key, then multiplied. All of it needs the
    lines dealt out by name only once."""
    name = ["name", "batch_id"]
    line = F.struct("row_no", "amount", "pay_method", "account")
    short = F.struct("row_no", "amount")
    keys = lines.repartition(*name).groupBy(*name, "txn_date").agg(
        *[F.collect_list(F.when(F.col("source") == s, line if s == "CL" else short)).alias(s.lower()) for s in SOURCES])
    days, date = Window.partitionBy(*name), F.col("txn_date")

    def elsewhere(there: Column) -> Column:
        seen = F.when(there, date)
        return other_date_flag(date, F.count_if(there).over(days), F.min(seen).over(days), F.max(seen).over(days),
                               F.bool_or(there & date.isNull()).over(days))

    out = keys.withColumns({"closed_elsewhere": elsewhere(F.size("cl") > 0),
                            "paid_elsewhere": elsewhere((F.size("ak") > 0) | (F.size("tf") > 0) | (F.size("to") > 0))})
    for s in SOURCES:
        out = out.withColumn(s.lower(), F.explode_outer(s.lower()))
    parts = {"row": "row_no", "amt": "amount"}
    return out.select(*JOINED_COLUMNS[:5], F.col("cl.pay_method").alias("pm_cl"), F.col("cl.account").alias("acc_cl"),
                      *[F.col(f"{s.lower()}.{field}").alias(f"{part}_{s.lower()}") for s in SOURCES for part, field in parts.items()])


def _joined(lines: DataFrame, split_rows: int) -> DataFrame:
    """The fan-out by joins on the key, which Spark can split, with the keys of most rows salted."""
    lines = lines.withColumn("d_key", date_key(F.col("txn_date")))
    # One narrow row per key, read by the hot-key check and by every branch below.
    keys = materialise(_salting(key_flags(lines).withColumn("d_key", date_key(F.col("txn_date"))),
                                split_rows))
    hot = keys.where(F.col("n_salt") > 1).select(*KEY, "n_salt", "split_src")

    rows = lines.select(*KEY, "source", "row_no", "amount", "pay_method", "account")
    if hot.isEmpty():
        rows = rows.withColumn("salt", F.lit(0))
        key_side = keys.withColumn("salt", F.lit(0))
        keys_for_fill = keys.withColumn("salt", F.lit(0))
    else:
        rows = (rows.join(hot, KEY, "left")
                .withColumn("salt", F.explode(
                    F.when(F.col("n_salt").isNull(), F.array(F.lit(0)))
                    .when(F.col("source") == F.col("split_src"),
                          F.array(F.pmod(F.xxhash64("row_no"), F.col("n_salt")).cast("int")))
                    .otherwise(F.sequence(F.lit(0), F.col("n_salt") - 1))))
                .drop("n_salt", "split_src"))
        key_side = keys.withColumn("salt", F.explode(F.sequence(F.lit(0), F.col("n_salt") - 1)))
        keys_for_fill = key_side

    zero = F.lit(0).cast(MONEY)
    joined = key_side.select(*KEY, "salt", "txn_date", "closed_elsewhere", "paid_elsewhere")
    for s in SOURCES:
        lo = s.lower()
        present = rows.where(F.col("source") == s).select(
            *KEY, "salt", F.col("row_no").alias(f"row_{lo}"), F.col("amount").alias(f"amt_{lo}"),
            *([F.col("pay_method").alias("pm_cl"), F.col("account").alias("acc_cl")]
              if s == "CL" else []))
        missing = keys_for_fill.where(F.col(f"c_{lo}") == 0).select(
            *KEY, "salt", F.lit(None).cast("long").alias(f"row_{lo}"), zero.alias(f"amt_{lo}"),
            *([F.lit(None).cast("string").alias("pm_cl"), F.lit(None).cast("string").alias("acc_cl")]
              if s == "CL" else []))
        joined = joined.join(present.unionByName(missing), [*KEY, "salt"], "inner")
    return joined


def _audit_columns(df: DataFrame) -> DataFrame:
    amt = {s: F.coalesce(F.col(f"amt_{s}"), F.lit(0).cast(MONEY)) for s in ("cl", "ak", "tf", "to")}
    total = (amt["ak"] + amt["tf"] + amt["to"]).cast(MONEY)
    n_channels = sum((amt[s] > 0).cast("int") for s in ("ak", "tf", "to"))
    has_cl = F.col("row_cl").isNotNull()
    method = F.when(has_cl, strip_ws(F.upper(F.col("pm_cl"))))
    method = F.when(~is_blank_method(method), method) \
        .when(amt["tf"] > 0, F.lit("TRANSFER")) \
        .when(amt["to"] > 0, F.lit("TO")) \
        .when(amt["ak"] > 0, F.lit("TUNAI")) \
        .otherwise(F.lit(""))
    account = F.when(has_cl, strip_ws(F.upper(F.coalesce(F.col("acc_cl"), F.lit("nan")))))
    return df.select(
        "batch_id", "txn_date", "name",
        method.alias("pay_method"), account.alias("account"),
        amt["cl"].alias("amt_cl"), amt["ak"].alias("amt_ak"),
        amt["tf"].alias("amt_tf"), amt["to"].alias("amt_to"),
        total.alias("total_moved"), (amt["cl"] - total).cast(MONEY).alias("difference"),
        n_channels.alias("n_channels"),
        *ROW_COLUMNS, "closed_elsewhere", "paid_elsewhere")


def audit_rule(amt_cl: Column, amt_ak: Column, amt_tf: Column, amt_to: Column,
               n: Column, diff: Column, method: Column,
               closed_elsewhere: Column, paid_elsewhere: Column) -> Column:
    """The first of the sixteen reconciliation rules that holds (exact, no tolerance)."""
    no_cl = amt_cl <= 0
    m = F.coalesce(method, F.lit(""))
    settled_one = (n == 1) & (diff == 0)
    return (F.when(no_cl & closed_elsewhere, 1)
            .when(no_cl & (amt_tf > 0), 2)
            .when(no_cl & (amt_to > 0), 3)
            .when(no_cl & (amt_ak > 0), 4)
            .when(no_cl, 5)
            .when((n == 0) & paid_elsewhere, 6)
            .when(n == 0, 7)
            .when(settled_one & (m.contains("TRANS") | m.contains("TF")) & (amt_tf <= 0), 8)
            .when(settled_one & m.contains("TO") & (amt_to <= 0), 9)
            .when(settled_one & (m.contains("TUNAI") | m.contains("CASH")) & (amt_ak <= 0), 10)
            .when((n > 1) & (diff == 0), 11)
            .when((n > 1) & (diff < 0), 12)
            .when((n > 1) & (diff > 0), 13)
            .when(diff > 0, 14)
            .when(diff < 0, 15)
            .otherwise(16)).cast("int")


def label_audit_rows(audit: DataFrame) -> DataFrame:
    """Add ``rule_id`` to fanned-out audit rows."""
    c = F.col
    return audit.withColumn("rule_id", audit_rule(
        c("amt_cl"), c("amt_ak"), c("amt_tf"), c("amt_to"), c("n_channels"), c("difference"),
        c("pay_method"), c("closed_elsewhere"), c("paid_elsewhere")))


def reconcile(lines: DataFrame, **fan_out_options) -> DataFrame:
    """Labelled audit rows (AUDIT_COLUMNS + rule_id) from joinable ledger lines."""
    return label_audit_rows(fan_out(lines, **fan_out_options)).drop(
        "closed_elsewhere", "paid_elsewhere")


def label_text(rule_id: Column) -> Column:
    """Audit outcome text for a rule id."""
    mapping = F.create_map(*[x for k, v in AUDIT_LABELS.items() for x in (F.lit(k), F.lit(v))])
    return F.element_at(mapping, rule_id)


def _first_appearance_order() -> list[Column]:
    """Row order that decides target codes: batch, date, name and row numbers, nulls first."""
    cols = []
    for name in ["batch_id", "txn_date", "name", *ROW_COLUMNS]:
        cols += [F.col(name).isNotNull(), F.col(name)]
    return cols


def target_codes(labelled: DataFrame) -> DataFrame:
    """Number the rule ids that occur 0, 1, 2, ... in order of their first row.

    The aggregate leaves at most sixteen rows, so the final numbering is tiny.
    """
    first = labelled.groupBy("rule_id").agg(
        F.min(F.struct(*[c.alias(f"k{i}") for i, c in enumerate(_first_appearance_order())]))
        .alias("first_row"))
    w = Window.orderBy("first_row")
    return first.select("rule_id", (F.row_number().over(w) - 1).cast("int").alias("target"))


UNKNOWN = "TIDAK DIKETAHUI"


def dedupe_audit(labelled: DataFrame) -> DataFrame:
    """Fill missing categories, then collapse audit rows equal on every business column.

    ``copies`` counts the collapsed rows; the row numbers kept are those of the first
    one by (row_cl, row_ak, row_tf, row_to), nulls first. Both aggregates combine
    partially before the shuffle, so a heavily repeated row costs one small record.
    """
    pm = F.col("pay_method")
    filled = labelled.withColumn(
        "pay_method", F.when(pm.isNull() | pm.isin("", "NAN", "NONE", "nan", "None"),
                             F.lit(UNKNOWN)).otherwise(pm)
    ).withColumn("account", F.coalesce(F.col("account"), F.lit(UNKNOWN)))
    business = ["batch_id", "txn_date", "name", "pay_method", "account", "amt_cl", "amt_ak",
                "amt_tf", "amt_to", "total_moved", "difference", "n_channels", "rule_id"]
    order = []
    for r in ROW_COLUMNS:
        order += [F.col(r).isNotNull().alias(f"has_{r}"), F.col(r)]
    return (filled.groupBy(*business)
            .agg(F.min(F.struct(*order)).alias("first"), F.count(F.lit(1)).alias("copies"))
            .select(*business[:-1], *[F.col(f"first.{r}").alias(r) for r in ROW_COLUMNS],
                    "rule_id", "copies"))
