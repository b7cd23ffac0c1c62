"""Order-dependent steps within a sheet: forward fill and dense renumbering.

Each is one window over the rows of an upload, which a spreadsheet bounds at 1,048,576.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def last_above(value: Column | str, part_cols: list[str], order_col: str) -> Column:
    """The last non-null value in this row or an earlier one of its part."""
    rows = Window.partitionBy(*part_cols).orderBy(order_col).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    return F.last(value, ignorenulls=True).over(rows)


def forward_fill(df: DataFrame, part_cols: list[str], order_col: str, cols: list[str]) -> DataFrame:
    """Replace nulls in ``cols`` by the last non-null value at an earlier ``order_col``
    within ``part_cols``; leading nulls stay null."""
    return df.withColumns({c: last_above(c, part_cols, order_col) for c in cols})


def dense_number(df: DataFrame, part_cols: list[str], order_col: str, out_col: str) -> DataFrame:
    """0-based rank of each row by ``order_col`` within ``part_cols`` (``order_col``
    unique within a part)."""
    rank = F.row_number().over(Window.partitionBy(*part_cols).orderBy(order_col))
    return df.withColumn(out_col, (rank - 1).cast("int"))
