"""Column profiles: for every column its type and how many rows fill it or leave it null."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def column_profile(df: DataFrame) -> DataFrame:
    """One row per column: ``column_name, data_type, filled, missing``, from a single
    aggregate over the table (partial counts combine before the shuffle)."""
    aggs = []
    for c in df.columns:
        aggs += [F.count(F.col(c)).alias(f"{c}__filled"), F.count_if(F.col(c).isNull()).alias(f"{c}__missing")]
    counts = df.agg(*aggs)
    types = dict(df.dtypes)
    stacked = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.lit(types[c]).alias("data_type"),
                 F.col(f"{c}__filled").alias("filled"), F.col(f"{c}__missing").alias("missing"))
        for c in df.columns]))
    return counts.select(stacked.alias("p")).select("p.*")
