"""What staff should look at in uploaded sheets: later edits to money, and cells nobody can read."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.text import parse_amount, parse_sheet_date, strip_ws
from ..sources import sheets as sh
from .cleaning import CLEANING_COLUMNS, landed, sheet_ledgers
from .materialise import materialise
from .ordered import last_above

LINE = ["txn_date", "name", "pay_method", "account", "amount"]


def upload_corrections(rows: DataFrame) -> DataFrame:
    """Ledger lines that a later upload added (change above 0) or withdrew (below 0), against the
    upload just before it. Moved lines are no change; an upload that can't be cleaned has no lines."""
    in_order = Window.partitionBy("batch_id", "source").orderBy("landed_at", "upload_id")
    uploads = (sh.upload_shapes(rows)
               .withColumn("before", F.lag("upload_id").over(in_order))
               .withColumn("after", F.lead("upload_id").over(in_order))
               .where("before is not null or after is not null").drop("landed_at"))
    uploads = materialise(uploads)
    # Most sheets are never corrected: their rows are left out before any are shuffled. The list of the
    # others is short, with one number for each. Replaced uploads are cleaned too, each by itself.
    corrected = rows.join(F.broadcast(uploads.select("upload_id")), "upload_id", "left_semi")
    sheets = sh.rows_of_uploads(corrected, uploads.select(*sh.UPLOAD, "last_row", "width"), CLEANING_COLUMNS)
    lines = sheet_ledgers(sheets, "upload_id").groupBy("upload_id", *LINE).agg(F.count("*").alias("n"))
    effects = F.array(F.struct(F.when(F.col("before").isNotNull(), F.col("upload_id")).alias("later"), F.col("n").alias("change")),
                      F.struct(F.col("after").alias("later"), (-F.col("n")).alias("change")))
    return (lines.join(uploads, "upload_id").select("batch_id", "source", *LINE, F.inline(effects))
            .where("later is not null").groupBy("batch_id", "source", F.col("later").alias("upload_id"), *LINE)
            .agg(F.sum("change").alias("change")).where("change <> 0"))


def unreadable_cells(rows: DataFrame) -> DataFrame:
    """Cells of current data rows that hold text where a date or an amount belongs, but none that
    can be read. Sheets of the wrong width are left out, as nobody knows what their columns mean."""
    source, titles = F.col("source"), sh.promoted_names(F.col("cells"), F.col("width"))
    named = F.when(source == "CL", sh.header_position(titles, "Tanggal")).when(
        source == "AK", sh.header_position(titles, "Tanggal Transaksi"))
    date_at = F.when(source == "TO", 0).when(source == "TF", 1).otherwise(F.col("named"))
    amounts_at = F.when(source == "TO", F.array(F.lit(9))).when(source == "TF", F.sequence(F.lit(3), F.lit(9))).when(
        source == "CL", F.array(F.lit(6))).otherwise(F.array(F.lit(5)))
    places = F.concat(F.array(F.struct(date_at.alias("position"), F.lit("date").alias("kind"))),
                      F.transform(amounts_at, lambda at: F.struct(at.alias("position"), F.lit("amount").alias("kind"))))
    expected = F.when(source == "TO", sh.EXPECTED_WIDTH["TO"]).when(source == "TF", sh.EXPECTED_WIDTH["TF"]).otherwise(F.col("width"))
    value = F.col("value")
    unread = F.when(F.col("kind") == "date", parse_sheet_date(value).isNull()).otherwise(parse_amount(value).isNull())
    return (landed(rows).withColumn("named", last_above(F.when(F.col("row_no") == 1, named), sh.UPLOAD, "row_no"))
            .where(sh.in_data_range(source, F.col("row_no"), F.col("last_row")) & (F.col("width") == expected))
            .select("batch_id", "source", "row_no", "cells", F.inline(places))
            .withColumn("value", sh.cell(F.col("position"))).where((strip_ws(value) != "") & unread)
            .select("batch_id", "source", "row_no", "position", "kind", "value"))
