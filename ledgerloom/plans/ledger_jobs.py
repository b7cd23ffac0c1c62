"""Named jobs over typed ledger exports (the ``ledger_lines`` table).

Each job takes a SparkSession and the folder holding the tables and returns a DataFrame.
Identical ledger lines count once; names are joined in their normalised form (upper
case, stripped, a missing name read as ``NAN``) and missing amounts count as 0.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.text import match_key, normalise_name
from ..operators import features as feat
from ..operators import reconcile as rc
from ..operators.materialise import materialise
from ..operators.split import stratified_split as split_rows
from ..sources import tables

AUDIT_KEY = ["batch_id", "row_cl", "row_ak", "row_tf", "row_to"]


# ------------------------------------------------------------------ building blocks

def lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicated ledger lines with normalised names and missing amounts as 0."""
    return tables.normalised_lines(tables.ledger_lines(spark, data_dir))


def exact_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled audit rows, names matched exactly."""
    return rc.reconcile(lines(spark, data_dir))


def deduped_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return rc.dedupe_audit(exact_audit(spark, data_dir))


def _with_target(spark: SparkSession, data_dir: str, audit: DataFrame | None = None) -> DataFrame:
    """Deduplicated audit rows with their integer target."""
    labelled = materialise(exact_audit(spark, data_dir))
    codes = rc.target_codes(labelled)
    deduped = rc.dedupe_audit(labelled) if audit is None else audit
    return materialise(deduped.join(F.broadcast(codes), "rule_id"))


def batch_clinic(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clinic of each batch, from the ledger lines."""
    return tables.read_table(spark, data_dir, "ledger_lines").groupBy("batch_id").agg(
        F.min("clinic_id").alias("clinic_id"))


# ------------------------------------------------------------------ names and keys

def normalise_ledger_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every ledger line with its normalised name and its match key."""
    df = tables.ledger_lines(spark, data_dir, ["name"])
    norm = normalise_name(F.col("name"))
    return df.select("batch_id", "source", "row_no", norm.alias("norm_name"),
                     match_key(norm).alias("match_key"))


def candidate_closing_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct closing names per batch and date, with the first row they appear on."""
    df = lines(spark, data_dir).where((F.col("source") == "CL") & F.col("txn_date").isNotNull())
    return df.groupBy("batch_id", "txn_date", "name").agg(F.min("row_no").alias("first_row"))


def closing_name_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per closing name: first and last closing date, any undated closing, and count."""
    df = lines(spark, data_dir).where(F.col("source") == "CL")
    return df.groupBy("batch_id", "name").agg(
        F.min("txn_date").alias("first_date"), F.max("txn_date").alias("last_date"),
        F.bool_or(F.col("txn_date").isNull()).alias("has_null_date"),
        F.count(F.lit(1)).alias("closings"))


def movement_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct (batch, date, name) of money movements with the sources having them."""
    df = lines(spark, data_dir).where(F.col("source").isin(*tables.MOVEMENT_SOURCES))
    return df.groupBy("batch_id", "txn_date", "name").agg(
        F.array_sort(F.collect_set("source")).alias("sources"),
        F.count(F.lit(1)).alias("lines"))


def other_date_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per (batch, date, name) key: was the name closed, or paid, on another date."""
    return rc.key_flags(lines(spark, data_dir)).select(
        "batch_id", "txn_date", "name", "closed_elsewhere", "paid_elsewhere")


def profile_ledger_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type, filled and missing counts of every ledger column (identical lines once)."""
    from ..operators.profile import column_profile
    return column_profile(tables.ledger_lines(spark, data_dir, ["clinic_id", *tables.LINE_COLUMNS]))


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar features of every distinct transaction date (a missing date included)."""
    dates = tables.read_table(spark, data_dir, "ledger_lines").select("txn_date").distinct()
    return feat.with_calendar(dates)


# ------------------------------------------------------------------ reconciliation

def audit_fanout_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four-way fan-out on exact names, with totals, difference and imputed method."""
    return rc.fan_out(lines(spark, data_dir)).select(*rc.AUDIT_COLUMNS)


def audit_rule_ids_exact_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each fanned-out audit row with the first reconciliation rule that holds."""
    return exact_audit(spark, data_dir).select("batch_id", "rule_id", *rc.ROW_COLUMNS)


def audit_label_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit rows per rule, largest first (at most sixteen rows)."""
    counts = exact_audit(spark, data_dir).groupBy("rule_id").agg(F.count(F.lit(1)).alias("rows"))
    w = Window.orderBy(F.desc("rows"), F.asc("rule_id"))
    return counts.withColumn("position", F.row_number().over(w).cast("int"))


def audit_target_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Integer target per rule id, numbered by first appearance."""
    return rc.target_codes(exact_audit(spark, data_dir))


def dedupe_audit_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit rows with categories filled and business duplicates collapsed."""
    return deduped_audit(spark, data_dir)


def closings_without_money(spark: SparkSession, data_dir: str) -> DataFrame:
    """Billed closing lines with no money on the same date and name."""
    df = lines(spark, data_dir).withColumn("d_key", rc.date_key(F.col("txn_date")))
    paid = (df.where(F.col("source").isin(*tables.MOVEMENT_SOURCES) & (F.col("amount") > 0))
            .select("batch_id", "d_key", "name").distinct())
    stats = rc.name_date_stats(df)
    cl = df.where((F.col("source") == "CL") & (F.col("amount") > 0))
    out = cl.join(paid, ["batch_id", "d_key", "name"], "left_anti").join(
        stats, ["batch_id", "name"], "left")
    flag = rc.other_date_flag(F.col("txn_date"), F.coalesce(F.col("mv_n"), F.lit(0)),
                              F.col("mv_first"), F.col("mv_last"), F.col("mv_has_null"))
    return out.select("batch_id", "row_no", "txn_date", "name", "amount", flag.alias("paid_elsewhere"))


def unrecorded_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Money received with no positive closing on the same date and name."""
    df = lines(spark, data_dir).withColumn("d_key", rc.date_key(F.col("txn_date")))
    closed = (df.where((F.col("source") == "CL") & (F.col("amount") > 0))
              .select("batch_id", "d_key", "name").distinct())
    stats = rc.name_date_stats(df)
    mv = df.where(F.col("source").isin(*tables.MOVEMENT_SOURCES))
    out = mv.join(closed, ["batch_id", "d_key", "name"], "left_anti").join(
        stats, ["batch_id", "name"], "left")
    flag = rc.other_date_flag(F.col("txn_date"), F.coalesce(F.col("cl_n"), F.lit(0)),
                              F.col("cl_first"), F.col("cl_last"), F.col("cl_has_null"))
    return out.select("batch_id", "source", "row_no", "txn_date", "name", "amount",
                      flag.alias("closed_elsewhere"))


def batch_settlement_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, billed and moved totals per batch and rule (fan-out repeats included)."""
    return exact_audit(spark, data_dir).groupBy("batch_id", "rule_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum("amt_cl").cast("decimal(28,2)").alias("billed"),
        F.sum("total_moved").cast("decimal(28,2)").alias("moved"))


def clinic_monthly_rule_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of audit rows per rule for every clinic and month."""
    per_batch = (exact_audit(spark, data_dir)
                 .groupBy("batch_id", F.trunc("txn_date", "month").alias("month"), "rule_id")
                 .agg(F.count(F.lit(1)).alias("rows")))
    clinic = batch_clinic(spark, data_dir).join(
        tables.clinics(spark, data_dir).select("clinic_id", "clinic_code"), "clinic_id")
    counts = (per_batch.join(clinic, "batch_id")
              .groupBy("clinic_code", "month", "rule_id").agg(F.sum("rows").alias("rows")))
    w = Window.partitionBy("clinic_code", "month")
    return counts.withColumn("share", F.col("rows") / F.sum("rows").over(w))


def clinic_underpaid_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shortfall of underpaid closings (rules 13 and 14) per clinic."""
    per_batch = (deduped_audit(spark, data_dir).where(F.col("rule_id").isin(13, 14)).groupBy("batch_id")
                 .agg(F.count(F.lit(1)).alias("rows"), F.sum("difference").alias("shortfall")))
    clinic = batch_clinic(spark, data_dir).join(
        tables.clinics(spark, data_dir).select("clinic_id", "clinic_code"), "clinic_id")
    return (per_batch.join(clinic, "batch_id").groupBy("clinic_code")
            .agg(F.sum("rows").alias("rows"),
                 F.sum("shortfall").cast("decimal(28,2)").alias("shortfall")))


def channel_mismatch_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Settled single-channel rows paid through another channel than claimed."""
    audit = exact_audit(spark, data_dir).where(F.col("rule_id").isin(8, 9, 10))
    claimed = F.when(F.col("rule_id") == 8, "TF").when(F.col("rule_id") == 9, "TO").otherwise("TUNAI")
    return audit.select(*AUDIT_KEY, "rule_id", claimed.alias("claimed"), "pay_method",
                        "amt_ak", "amt_tf", "amt_to")


# ------------------------------------------------------------------ features

def amount_quartile_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact quartiles and 1.5 IQR fences of line amounts per source."""
    df = tables.ledger_lines(spark, data_dir, ["amount"]).where(F.col("amount").isNotNull())
    return feat.quartile_fences(df, "amount", ["source"])


def approx_amount_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-pass approximate quartiles and fences of line amounts per clinic."""
    df = tables.ledger_lines(spark, data_dir, ["clinic_id", "amount"])
    return feat.approx_quartile_fences(df, "amount", ["clinic_id"])


def iqr_outlier_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outlier flag of total moved amount against fences fitted over all audit rows."""
    audit = materialise(deduped_audit(spark, data_dir))
    return feat.with_outlier_flag(audit, feat.fit_fences(audit)).select(*AUDIT_KEY, "is_outlier")


def standardise_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The six amounts standardised with mean and population deviation of all rows."""
    audit = materialise(deduped_audit(spark, data_dir))
    scaled = feat.apply_scaler(audit, feat.fit_scaler(audit))
    return scaled.select(*AUDIT_KEY, *[f"{c}_scaled" for c in feat.SCALED_COLUMNS])


def encode_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payment method and account as 0-based codes in sorted order."""
    audit = materialise(deduped_audit(spark, data_dir))
    out = audit
    for c, code_col in feat.CATEGORY_COLUMNS.items():
        out = feat.apply_vocabulary(out, c, feat.fit_vocabulary(audit, c), code_col)
    return out.select(*AUDIT_KEY, "pay_method_code", "account_code")


def fit_feature_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fitted scaler and encoders as one reloadable table."""
    return feat.fit_state(materialise(deduped_audit(spark, data_dir)))


def apply_feature_state(spark: SparkSession, data_dir: str, cutoff: str = "202604") -> DataFrame:
    """Fit on batches before ``cutoff`` (yyyyMM) and apply unchanged to the later ones."""
    audit = materialise(deduped_audit(spark, data_dir))
    period = feat.period_of(F.col("batch_id"))
    state = feat.fit_state(audit.where(period < cutoff))
    later = feat.apply_state(audit.where(period >= cutoff), state)
    return later.select(*AUDIT_KEY, *[f"{c}_scaled" for c in feat.SCALED_COLUMNS],
                        "pay_method_code", "account_code")


FEATURE_COLUMNS = [*[f"{c}_scaled" for c in feat.SCALED_COLUMNS], "n_channels",
                   "day_of_month", "day_of_week", "is_weekend", "is_outlier",
                   "pay_method_code", "account_code"]


def feature_table(audit_with_target: DataFrame) -> DataFrame:
    """All model features and the target for every audit row.

    Pass materialised audit rows: four statistics are fitted over them before the
    features are applied.
    """
    df = audit_with_target
    df = feat.apply_scaler(df, feat.fit_scaler(df))
    df = feat.with_calendar(df)
    df = feat.with_outlier_flag(df, feat.fit_fences(df))
    for c, code_col in feat.CATEGORY_COLUMNS.items():
        df = feat.apply_vocabulary(df, c, feat.fit_vocabulary(df, c), code_col)
    return df.select(*AUDIT_KEY, *FEATURE_COLUMNS, "target")


def assemble_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The model table: scaled amounts, counts, calendar, outlier flag, codes, target."""
    return feature_table(_with_target(spark, data_dir))


def split_feasibility(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row: rows, classes, smallest class and whether a stratified split is possible."""
    per_class = _with_target(spark, data_dir).groupBy("target").agg(F.count(F.lit(1)).alias("n"))
    return per_class.agg(
        F.sum("n").cast("long").alias("rows"), F.count(F.lit(1)).cast("int").alias("classes"),
        F.min("n").cast("long").alias("smallest"),
        F.coalesce(F.min("n") >= 2, F.lit(False)).alias("stratified"))


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train/test membership with test share 0.2 and seed 42."""
    df = _with_target(spark, data_dir).select(*AUDIT_KEY, "target")
    return split_rows(df, AUDIT_KEY, "target", 0.2, 42).select(*AUDIT_KEY, "target", "split")


def train_audit_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decision tree trained on the training split, predicting the test rows."""
    from ..operators.model import fit_predict
    table = materialise(feature_table(_with_target(spark, data_dir)))
    split = split_rows(table, AUDIT_KEY, "target", 0.2, 42)
    return fit_predict(split, FEATURE_COLUMNS).select(*AUDIT_KEY, "predicted_target")


# ------------------------------------------------------------------ outputs

def export_sorted(deduped: DataFrame) -> DataFrame:
    """Audit rows for people: dates as dd-MM-yyyy text, sorted by date then name."""
    order = [F.col("txn_date").asc_nulls_last(), F.col("name").asc()] + \
        [F.col(c).asc_nulls_first() for c in rc.ROW_COLUMNS]
    return deduped.orderBy(*order).select(
        *AUDIT_KEY, F.date_format("txn_date", "dd-MM-yyyy").alias("date_text"), "name",
        "pay_method", "account", "amt_cl", "amt_ak", "amt_tf", "amt_to", "total_moved",
        "difference", "n_channels", "rule_id")


def audit_export_sorted(spark: SparkSession, data_dir: str) -> DataFrame:
    """The deduplicated audit table sorted and formatted for export."""
    return export_sorted(deduped_audit(spark, data_dir))


def write_delimited(df: DataFrame, path: str) -> None:
    """Write a table as comma-separated text with a header row and no index column."""
    df.write.mode("overwrite").option("header", True).csv(path)


def label_json(codes: DataFrame) -> DataFrame:
    """One row, column ``json``: the target code to label text mapping (at most 16)."""
    entries = codes.select(F.struct(F.col("target").cast("string").alias("k"),
                                    rc.label_text(F.col("rule_id")).alias("v")).alias("e"),
                           "target")
    return entries.agg(F.to_json(F.map_from_entries(
        F.transform(F.array_sort(F.collect_list(F.struct("target", "e"))), lambda s: s["e"])))
        .alias("json"))


def label_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The target code to audit label mapping as one JSON document."""
    return label_json(rc.target_codes(exact_audit(spark, data_dir)))


def write_json_document(doc: DataFrame, path: str) -> None:
    """Write a one-row ``json`` DataFrame as a UTF-8 text file folder."""
    doc.coalesce(1).write.mode("overwrite").text(path)


def training_table(labelled: DataFrame, test_size: float = 0.2, seed: int = 42,
                   counts: dict[str, int] | None = None) -> DataFrame:
    """From labelled audit rows: dedupe, target codes, features and the split. ``counts`` gets the
    number of audit rows, distinct ones, outliers, and rows in each part of the split."""
    rows = F.count(F.lit(1))
    labelled = materialise(labelled, counts, audit=rows)
    codes = rc.target_codes(labelled)
    with_target = materialise(rc.dedupe_audit(labelled).join(F.broadcast(codes), "rule_id"), counts, distinct=rows)
    table = materialise(feature_table(with_target), counts, outliers=F.count_if(F.col("is_outlier") == 1))
    split = split_rows(table, AUDIT_KEY, "target", test_size, seed)
    if counts is None:
        return split
    return materialise(split, counts, **{part: F.count_if(F.col("split") == part) for part in ("train", "test")})


def write_model_outputs(table: DataFrame, labelled: DataFrame, out_dir: str) -> dict[str, str]:
    """Write the model table, the four split tables, the label dictionary and the fitted
    state under ``out_dir``; returns the path of each output.

    ``table`` is the output of ``training_table`` (features, target, split); X and y
    tables keep the row key so they can be joined back.
    """
    import os
    paths = {name: os.path.join(out_dir, name) for name in
             ("features", "X_train", "X_test", "y_train", "y_test", "label_mapping", "state")}
    table = materialise(table)
    table.write.mode("overwrite").parquet(paths["features"])
    for side in ("train", "test"):
        rows = table.where(F.col("split") == side)
        rows.select(*AUDIT_KEY, *FEATURE_COLUMNS).write.mode("overwrite").parquet(paths[f"X_{side}"])
        rows.select(*AUDIT_KEY, "target").write.mode("overwrite").parquet(paths[f"y_{side}"])
    write_json_document(label_json(rc.target_codes(labelled)), paths["label_mapping"])
    feat.fit_state(materialise(rc.dedupe_audit(labelled))).write.mode("overwrite").parquet(paths["state"])
    return paths
