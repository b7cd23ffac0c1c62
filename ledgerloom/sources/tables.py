"""Reading the input tables.

Each table is one Parquet dataset inside a data folder. Readers drop repeated rows using
the columns that identify a row, which is cheaper to shuffle than whole-row distinct and
lets Catalyst prune every other column the job does not use.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from ..functions.text import normalise_name

# Sources of a batch: billing closings, cash book, bank transfers, cashier sheet.
SOURCES = ("CL", "AK", "TF", "TO")
MOVEMENT_SOURCES = ("AK", "TF", "TO")


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


LINE_KEY = ["batch_id", "source", "row_no"]
LINE_COLUMNS = ["txn_date", "name", "amount", "pay_method", "account"]


def ledger_lines(spark: SparkSession, data_dir: str,
                 columns: list[str] | None = None) -> DataFrame:
    """Typed ledger lines, each (batch_id, source, row_no) once, with ``columns``.

    Lines equal in (batch_id, source, row_no) are identical copies, so projecting the
    needed columns first and then taking a distinct (a hash aggregate) removes them while
    the scan reads only those columns.
    """
    wanted = LINE_KEY + [c for c in (LINE_COLUMNS if columns is None else columns) if c not in LINE_KEY]
    return read_table(spark, data_dir, "ledger_lines").select(*wanted).distinct()


def normalised_lines(lines: DataFrame) -> DataFrame:
    """Ledger lines with the normalised name and null amounts as 0.

    Keeps ``name_raw`` for jobs that report the name as entered.
    """
    from pyspark.sql import functions as F
    return (lines
            .withColumn("name_raw", F.col("name"))
            .withColumn("name", normalise_name(F.col("name")))
            .withColumn("amount", F.coalesce(F.col("amount"), F.lit(0).cast("decimal(18,2)"))))


def sheet_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "sheet_rows")


def upload_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "upload_log")


def clinics(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "clinics")
