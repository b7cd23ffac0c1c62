"""Named jobs over raw spreadsheet rows (the ``sheet_rows`` and ``upload_log`` tables)."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators import cleaning as cln
from ..operators import matching as mt
from ..operators import reconcile as rc
from ..operators import refusals
from ..operators.materialise import materialise
from ..operators.ordered import dense_number
from ..sources import sheets as sh
from ..sources import tables
from ..sources.workbooks import ingest_workbooks
from .ledger_jobs import training_table

SOURCES = list(tables.SOURCES)
logger = logging.getLogger(__name__)


# ------------------------------------------------------------------ landing

def land_current_sheet_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of the current upload of every batch and source, each once."""
    rows = tables.sheet_rows(spark, data_dir)
    return sh.current_rows(rows).select(*rows.columns)


def write_landed(landed: DataFrame, path: str) -> None:
    """Write landed rows partitioned by batch; a rerun replaces only its batches."""
    (landed.repartition("batch_id").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("batch_id").parquet(path))


def check_upload_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Announced batches lacking landed rows for one of the four sources."""
    log = tables.upload_log(spark, data_dir)
    batches = log.groupBy("batch_id").agg(F.min("clinic_id").alias("clinic_id"))
    expected = batches.withColumn("source", F.explode(F.array(*[F.lit(s) for s in SOURCES])))
    landed = tables.sheet_rows(spark, data_dir).select("batch_id", "source").distinct()
    announced = log.select("batch_id", "source").distinct().withColumn("announced", F.lit(True))
    missing = expected.join(landed, ["batch_id", "source"], "left_anti")
    return (missing.join(announced, ["batch_id", "source"], "left")
            .select("batch_id", "source", "clinic_id",
                    F.coalesce(F.col("announced"), F.lit(False)).alias("announced")))


def complete_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sheet rows of the batches whose four sheets have landed and can all be cleaned."""
    return refusals.usable_batches(tables.sheet_rows(spark, data_dir))


def refused_sheets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing and unusable sheets of the batches handed in, with every reason."""
    return refusals.refused_sheets(spark.read.parquet(f"{data_dir}/intake_rows.parquet"))


def cashbook_fraction_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cash books refused because an amount has a fraction, and how many rows have one."""
    books = refusals.current_sheets(tables.sheet_rows(spark, data_dir).where(F.col("source") == "AK"))
    return books.where(F.col("fractional_rows") > 0).select("batch_id", "upload_id", "data_rows", "fractional_rows")


def resolve_sheet_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each cleaned cash, transfer and cashier line with the closing name it resolves to."""
    lines = sheet_lines(tables.sheet_rows(spark, data_dir))
    return lines.where(F.col("source") != "CL").select("batch_id", "source", "row_no", "name", "resolved_name")


def validate_sheet_width(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current cashier and transfer sheets whose column count differs from the layout."""
    return cln.width_problems(tables.sheet_rows(spark, data_dir))


# ------------------------------------------------------------------ sheet shape

def promote_sheet_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unique column names, by position, of the closing and cash-book header rows."""
    rows = tables.sheet_rows(spark, data_dir).where(F.col("source").isin("CL", "AK"))
    headers = sh.sheet_headers(rows)
    return headers.select("batch_id", "source", F.posexplode("names").alias("position", "column_name")) \
        .withColumn("position", F.col("position").cast("int"))


def sheet_data_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Data rows of every current sheet, renumbered densely from 0."""
    data = sh.data_rows(tables.sheet_rows(spark, data_dir))
    numbered = dense_number(data, sh.UPLOAD, "row_no", "data_no")
    return numbered.select("batch_id", "source", "row_no", "data_no", "cells")


def sheet_stage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per batch and source: landed, of the current upload, and inside the data range."""
    rows = tables.sheet_rows(spark, data_dir)
    landed = rows.groupBy("batch_id", "source").agg(
        F.count(F.lit(1)).alias("landed"), F.countDistinct("upload_id").alias("uploads"))
    current = sh.current_rows(rows).groupBy("batch_id", "source").agg(
        F.count(F.lit(1)).alias("current"),
        F.count_if(sh.in_data_range(F.col("source"), F.col("row_no"), F.col("last_row"))).alias("data"))
    return (landed.join(current, ["batch_id", "source"], "left")
            .select("batch_id", "source", "landed",
                    F.coalesce("current", F.lit(0)).alias("current"),
                    F.coalesce("data", F.lit(0)).alias("data"), "uploads"))


def preview_sheet_rows(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The first and last ``n`` data rows of every current sheet."""
    data = sh.data_rows(tables.sheet_rows(spark, data_dir))
    numbered = dense_number(data, sh.UPLOAD, "row_no", "data_no")
    size = F.count(F.lit(1)).over(Window.partitionBy(*sh.UPLOAD))
    parts = F.array_compact(F.array(F.when(F.col("data_no") < n, "head"),
                                    F.when(F.col("data_no") >= F.col("n_data") - n, "tail")))
    return numbered.withColumn("n_data", size).select(
        "batch_id", "source", F.explode(parts).alias("part"), "row_no", "cells")


def profile_sheet_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per source and column position: current rows filling it and leaving it empty."""
    cur = sh.current_rows(tables.sheet_rows(spark, data_dir))
    per_source = cur.groupBy("source").agg(F.count(F.lit(1)).alias("rows"),
                                           F.max(F.size("cells")).alias("width"))
    filled = (cur.select("source", F.posexplode("cells").alias("position", "v"))
              .where(F.col("v").isNotNull())
              .groupBy("source", "position").agg(F.count(F.lit(1)).alias("filled")))
    positions = per_source.select("source", "rows", F.explode(
        F.sequence(F.lit(0), F.col("width") - 1)).alias("position"))
    out = positions.join(filled, ["source", "position"], "left")
    return out.select("source", F.col("position").cast("int").alias("position"),
                      F.coalesce("filled", F.lit(0)).alias("filled"),
                      (F.col("rows") - F.coalesce("filled", F.lit(0))).alias("empty"))


# ------------------------------------------------------------------ cleaning

def clean_cashier_sheet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cashier sheets as a ledger of date, name and amount."""
    return cln.clean_cashier(tables.sheet_rows(spark, data_dir))


def clean_transfer_sheet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transfer sheets as a ledger of date, name and summed amount."""
    return cln.clean_transfers(tables.sheet_rows(spark, data_dir))


def clean_closing_sheet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Closing sheets as billed lines with method and account."""
    return cln.clean_closings(tables.sheet_rows(spark, data_dir))


def clean_cashbook_sheet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cash-book sheets as a ledger of patient lines."""
    return cln.clean_cashbook(tables.sheet_rows(spark, data_dir))


def workbook_ledgers(files: DataFrame, manifest: DataFrame) -> DataFrame:
    """The cleaned lines of all four sources, straight from workbooks.

    ``files`` has ``path`` and ``content``; ``manifest`` names the sheets as for ``ingest_workbooks``
    and has ``upload_id`` and ``landed_at``. Files that can't be read give no lines;
    ``ingest_workbooks`` reports them.
    """
    # Kept, as both the shape of each sheet and its rows are taken from it: files are parsed once.
    rows = materialise(ingest_workbooks(files, manifest).where(F.col("error").isNull()))
    return cln.sheet_ledgers(rows)


# ------------------------------------------------------------------ reconciliation

def sheet_lines(rows: DataFrame, counts: dict[str, int] | None = None) -> DataFrame:
    """Cleaned ledger lines of raw sheet rows, or of current rows with their sheet's shape, with the
    names that they resolve to. ``counts`` gets the number of lines by source."""
    by_source = {source: F.count_if(F.col("source") == source) for source in SOURCES}
    lines = materialise(tables.normalised_lines(cln.sheet_ledgers(rows)).drop("name_raw"), counts, **by_source)
    return materialise(mt.resolve_lines(lines))


def label_lines(resolved: DataFrame) -> DataFrame:
    """Labelled audit rows of ledger lines, joined by their resolved names."""
    return rc.reconcile(resolved.withColumn("name", F.col("resolved_name")).drop("resolved_name"))


def sheet_audit(rows: DataFrame, counts: dict[str, int] | None = None) -> DataFrame:
    """Labelled audit rows from raw sheet rows: clean, resolve names, fan out, label. Batches with a
    missing or unusable sheet have none."""
    return label_lines(sheet_lines(refusals.usable_rows(rows, cln.CLEANING_COLUMNS), counts))


def reconcile_sheet_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled audit rows of every batch whose four sheets have landed and can be cleaned."""
    audit = sheet_audit(tables.sheet_rows(spark, data_dir))
    return audit.withColumn("label", rc.label_text(F.col("rule_id")))


# ------------------------------------------------------------------ whole job

STEPS = [*SOURCES, "audit", "duplicates", "outliers", "train", "test"]


def training_run(rows: DataFrame) -> tuple[DataFrame, dict[str, int]]:
    """The model table of raw sheet rows, and how many rows each step of making it gave, dropped
    or flagged. The counts are taken while the steps run and cost no pass of their own."""
    counts: dict[str, int] = {}
    table = training_table(sheet_audit(rows, counts), counts=counts)
    counts["duplicates"] = counts["audit"] - counts["distinct"]
    counts = {step: counts[step] for step in STEPS}
    logger.info("Rows by step: %s", counts)
    return table, counts


def prepare_training_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw sheets to the model table: every audit row's features, target and split."""
    return training_run(tables.sheet_rows(spark, data_dir))[0]


def training_run_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows that each step of the training job gave, dropped or flagged."""
    _, counts = training_run(tables.sheet_rows(spark, data_dir))
    return spark.createDataFrame(list(counts.items()), "step string, rows long")
