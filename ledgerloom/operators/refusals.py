"""Which sheets can't be cleaned, and why, so that their whole batch is set aside.

A batch reconciled without one of its sheets would look as if that money had never arrived.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.text import is_fraction
from ..sources.sheets import EXPECTED_WIDTH, UPLOAD, rows_of_uploads
from .materialise import materialise

REQUIRED_HEADERS = {
    "CL": ("No.", "No.Rawat/No.Nota", "Tanggal", "Nama Pasien", "Jenis/Cara Bayar"),
    "AK": ("Tanggal Transaksi", "KETERANGAN"),
}
CASHBOOK_AMOUNT = 5
SOURCES = ("CL", "AK", "TF", "TO")


def upload_facts(rows: DataFrame) -> DataFrame:
    """One row for each upload: its last row and width, its first row's cells, its data rows and those of
    them whose cash-book amount has a fraction.

    Row numbers are marked in bitmaps, which count copies once without holding or shuffling the rows.
    """
    fraction = is_fraction(F.try_element_at("cells", F.lit(CASHBOOK_AMOUNT + 1)))
    data_row = F.when(F.col("row_no") >= 2, F.bitmap_bit_position("row_no"))
    narrow = rows.select(
        *UPLOAD, "landed_at", "row_no", F.bitmap_bucket_number("row_no").alias("part"), F.size("cells").alias("width"),
        F.when(F.col("row_no") == 1, F.col("cells")).alias("header"),
        data_row.alias("data_row"), F.when(fraction, data_row).alias("fractional_row"))
    shape = [F.max(c).alias(c) for c in ("landed_at", "width", "header")]
    parts = narrow.groupBy(*UPLOAD, "part").agg(
        *shape, F.max("row_no").alias("last_row"), F.bitmap_count(F.bitmap_construct_agg("data_row")).alias("data_rows"),
        F.bitmap_count(F.bitmap_construct_agg("fractional_row")).alias("fractional_rows"))
    return parts.groupBy(*UPLOAD).agg(
        *shape, F.max("last_row").alias("last_row"), F.sum("data_rows").alias("data_rows"), F.sum("fractional_rows").alias("fractional_rows"))


def current_sheets(rows: DataFrame) -> DataFrame:
    """The facts about the current upload of each batch and source. Reads the rows once."""
    facts = F.struct("landed_at", "upload_id", "last_row", "width", "header", "data_rows", "fractional_rows")
    return upload_facts(rows).groupBy("batch_id", "source").agg(F.max(facts).alias("sheet")).select("batch_id", "source", "sheet.*")


def refused_sheets(rows: DataFrame) -> DataFrame:
    """Every reason against a sheet: missing, width, header or fraction; sound sheets give no row."""
    return reasons_against(current_sheets(rows))


def faults() -> Column:
    """What makes a sheet unusable, by the facts about its upload: width, header or fraction."""
    wrong_width, no_header = F.lit(False), F.lit(False)
    for source, width in EXPECTED_WIDTH.items():
        wrong_width = wrong_width | ((F.col("source") == source) & (F.col("width") != width))
    for source, names in REQUIRED_HEADERS.items():
        found = F.size(F.array_intersect(F.array(*map(F.lit, names)), F.coalesce("header", F.array().cast("array<string>"))))
        no_header = no_header | ((F.col("source") == source) & (found < len(names)))
    return F.array_compact(F.array(
        F.when(wrong_width, "width"), F.when(no_header, "header"),
        F.when((F.col("source") == "AK") & (F.col("fractional_rows") > 0), "fraction")))


def reasons_against(sheets: DataFrame) -> DataFrame:
    unusable = sheets.select("batch_id", "source", F.explode(faults()).alias("reason"), "upload_id")
    missing = sheets.groupBy("batch_id").agg(F.collect_set("source").alias("there")).select(
        "batch_id", F.explode(F.array_except(F.array(*map(F.lit, SOURCES)), "there")).alias("source"),
        F.lit("missing").alias("reason"), F.lit(None).cast("long").alias("upload_id"))
    return unusable.unionByName(missing)


def first_closes(rows: DataFrame) -> DataFrame:
    """Per batch ``closed_at``, when all four sheets had first landed and were sound, and ``changed_at``,
    its last landing. Batches that were never complete give no row."""
    so_far = Window.partitionBy("batch_id").orderBy("landed_at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    upload = F.struct("landed_at", "upload_id", (F.size(faults()) == 0).alias("sound"))
    current = [F.max(F.when(F.col("source") == source, upload)).over(so_far)["sound"].alias(source) for source in SOURCES]
    return upload_facts(rows).select("batch_id", "landed_at", *current).groupBy("batch_id").agg(
        F.min(F.when(F.expr(" and ".join(SOURCES)), F.col("landed_at"))).alias("closed_at"),
        F.max("landed_at").alias("changed_at")).where("closed_at is not null")


def usable_batches(rows: DataFrame) -> DataFrame:
    """The rows of batches whose four sheets are all there and sound."""
    return rows.join(refused_sheets(rows).select("batch_id").distinct(), "batch_id", "left_anti")


def usable_rows(rows: DataFrame, columns: list[str]) -> DataFrame:
    """Current rows of usable batches, each once, with ``columns`` and the shape of their sheet.

    The facts about each sheet decide both which uploads are current and which batches are set
    aside, so the rows are read twice in all: for the facts, and for themselves.
    """
    sheets = materialise(current_sheets(rows))
    refused = reasons_against(sheets).select("batch_id").distinct()
    return rows_of_uploads(rows, sheets.join(refused, "batch_id", "left_anti").select(*UPLOAD, "last_row", "width"), columns)
