"""Raw spreadsheet rows: choosing the current upload, sheet shape and data-row ranges.

A raw row is ``batch_id, upload_id, clinic_id, source, path, sheet, row_no, cells,
landed_at`` with ``cells`` the cell texts in column order. A batch's source may be
uploaded more than once; the current upload is the one that landed last (ties to the
larger upload id). Rows equal in (upload_id, row_no) are copies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Data rows of each source's sheet layout: first data row (1-based sheet row) and the
# number of footer rows after the data (totals and sign-off lines).
DATA_ROWS = {"TO": (6, 0), "TF": (5, 2), "CL": (2, 10), "AK": (2, 0)}
# Fixed column counts of the positional layouts.
EXPECTED_WIDTH = {"TO": 10, "TF": 11}
UPLOAD = ["batch_id", "source", "upload_id"]


def upload_shapes(rows: DataFrame) -> DataFrame:
    """Every upload with when it landed, its sheet's last row number ``last_row`` and its ``width`` (most cells)."""
    return rows.groupBy(*UPLOAD).agg(
        F.max("landed_at").alias("landed_at"), F.max("row_no").alias("last_row"),
        F.max(F.size("cells")).cast("int").alias("width"))


def current_uploads(rows: DataFrame) -> DataFrame:
    """The current upload of every batch and source, with its shape."""
    return (upload_shapes(rows).groupBy("batch_id", "source")
            .agg(F.max(F.struct("landed_at", "upload_id", "last_row", "width")).alias("c"))
            .select("batch_id", "source", "c.upload_id", "c.last_row", "c.width"))


def current_rows(rows: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Rows of current uploads, each (upload_id, row_no) once, with ``last_row`` and ``width``.

    Rows equal in (upload_id, row_no) are identical copies. With ``columns``, only those (besides the upload and row
    number) are read. Rows are dealt out by upload first, and a sheet holds at most
    1,048,576 rows, so every later step within an upload reuses that one shuffle.
    """
    return rows_of_uploads(rows, current_uploads(rows), rows.columns if columns is None else columns)


def rows_of_uploads(rows: DataFrame, uploads: DataFrame, columns: list[str]) -> DataFrame:
    """The rows of the given uploads, each once, with ``columns`` and those of ``uploads``.

    Copies are found in row order, which later steps within a sheet need anyway, so the cells are
    sorted once and never held in a hash table. Uploads are few against rows: each task looks its own up.
    """
    kept = rows.select(*UPLOAD, "row_no", *[c for c in columns if c not in (*UPLOAD, "row_no")])
    return kept.repartition(*UPLOAD).join(uploads.hint("shuffle_hash"), UPLOAD).dropDuplicates([*UPLOAD, "row_no"])


def in_data_range(source: Column, row_no: Column, last_row: Column) -> Column:
    """True for data rows of the source's layout (title, header and footer cut)."""
    cond = F.lit(False)
    for src, (first, footer) in DATA_ROWS.items():
        in_range = row_no >= first
        if footer:
            in_range = in_range & (row_no <= last_row - footer)
        cond = F.when(source == src, in_range).otherwise(cond)
    return cond


def data_rows(rows: DataFrame) -> DataFrame:
    """Current data rows with the sheet shape columns."""
    return current_rows(rows).where(in_data_range(F.col("source"), F.col("row_no"), F.col("last_row")))


def cell(pos: int | Column) -> Column:
    """Cell text at 0-based position, null when the row is shorter."""
    if isinstance(pos, int):
        return F.try_element_at(F.col("cells"), F.lit(pos + 1))
    return F.when(pos >= 0, F.try_element_at(F.col("cells"), pos + 1))


# ---------------------------------------------------------------- header promotion

def promoted_names(header_cells: Column, width: Column) -> Column:
    """Unique column names of a header row: blanks are ``Unnamed: i``; a name equal to
    an earlier one gets ``.k``, k counting its earlier occurrences."""
    positions = F.sequence(F.lit(0), width - 1)
    base = F.transform(positions, lambda i: F.coalesce(
        F.try_element_at(header_cells, i + 1), F.concat(F.lit("Unnamed: "), i.cast("string"))))
    return F.transform(base, lambda name, i: F.when(
        F.size(F.filter(F.slice(base, 1, i), lambda x: x == name)) > 0,
        F.concat(name, F.lit("."), F.size(F.filter(F.slice(base, 1, i), lambda x: x == name)).cast("string")))
        .otherwise(name))


def sheet_headers(rows: DataFrame, header_row: int = 1) -> DataFrame:
    """Per current upload: ``names``, the promoted column names of its header row."""
    header = current_rows(rows).where(F.col("row_no") == header_row)
    return header.select(*UPLOAD, "sheet", "width",
                         promoted_names(F.col("cells"), F.col("width")).alias("names"))


def header_position(names: Column, name: str) -> Column:
    """0-based position of the column named exactly ``name``, -1 when absent."""
    return (F.array_position(names, F.lit(name)) - 1).cast("int")
