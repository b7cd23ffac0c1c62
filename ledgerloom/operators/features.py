"""Feature preparation: calendar features, the IQR outlier flag, standardisation and
category codes, with separate fit and apply steps.

Fitting reduces the whole input to a handful of numbers (means, deviations, quartiles) or
to a vocabulary of category values. The numbers are brought to the driver as one row and
applied as literals; vocabularies stay DataFrames and are joined back.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SCALED_COLUMNS = ["amt_cl", "amt_ak", "amt_tf", "amt_to", "total_moved", "difference"]
CATEGORY_COLUMNS = {"pay_method": "pay_method_code", "account": "account_code"}


# ------------------------------------------------------------------ calendar

def with_calendar(df: DataFrame, date_col: str = "txn_date") -> DataFrame:
    """Day of month, weekday (Monday 0) and weekend flag (0 for a missing date)."""
    d = F.col(date_col)
    return (df.withColumn("day_of_month", F.dayofmonth(d).cast("int"))
              .withColumn("day_of_week", F.weekday(d).cast("int"))
              .withColumn("is_weekend", F.coalesce(F.weekday(d) >= 5, F.lit(False)).cast("int")))


# ------------------------------------------------------------------ quartiles

def quartile_fences(df: DataFrame, value_col: str, group_cols: list[str] | None = None,
                    k: float = 1.5, accuracy: int = 10_000) -> DataFrame:
    """Exact, linearly interpolated quartiles and the k * IQR fences of a column,
    over non-null values, per group when ``group_cols`` is given.

    Approximate quantiles first bracket each quartile within a few ``accuracy``-ths of the
    rows. Rows outside a bracket are only counted; the distinct values inside it are ranked.
    """
    groups = group_cols or []
    values = df.select(*groups, F.col(value_col).cast("double").alias("v")).where("v is not null")
    near, shares = 2 / accuracy, (0.25, 0.75)
    bounds = F.percentile_approx("v", [edge for share in shares for edge in (share - near, share + near)], accuracy)
    brackets = values.groupBy(*groups).agg(F.count("*").alias("n"), bounds.alias("b")).select(
        *[F.col(c).alias(f"__{c}") for c in groups], "n", F.array(*[
            F.struct(F.lit(share).alias("share"), F.col("b")[2 * i].alias("low"), F.col("b")[2 * i + 1].alias("high"))
            for i, share in enumerate(shares)]).alias("brackets"))
    same_group = [F.col(c).eqNullSafe(F.col(f"__{c}")) for c in groups] or [F.lit(True)]
    placed = (values.join(F.broadcast(brackets) if not groups else brackets, reduce(and_, same_group))
              .select(*groups, "n", "v", F.explode("brackets").alias("q")).select(
                  *groups, "n", "v", "q.share",
                  F.when(F.col("v") < F.col("q.low"), -1).when(F.col("v") > F.col("q.high"), 1).otherwise(0).alias("side")))
    # The greatest value below a bracket and the least above it are its neighbours in rank.
    counted = placed.groupBy(*groups, "n", "share", "side", F.when(F.col("side") == 0, F.col("v")).alias("inside")).agg(
        F.count("*").alias("rows"), F.max("v").alias("last"), F.min("v").alias("first"))
    upto = F.sum("rows").over(Window.partitionBy(*groups, "share").orderBy("side", "inside"))
    place = F.col("share") * (F.col("n") - 1)
    lower = F.min(F.when(F.col("upto") > F.floor(place), F.struct("upto", "last")))["last"]
    upper = F.min(F.when(F.col("upto") > F.ceil(place), F.struct("upto", "first")))["first"]
    quartile = lower + (upper - lower) * F.first(place - F.floor(place))
    ranked = counted.withColumn("upto", upto).groupBy(*groups, "share").agg(quartile.alias("quartile"))
    q1, q3 = (F.max(F.when(F.col("share") == share, F.col("quartile"))) for share in shares)
    return ranked.groupBy(*groups).agg(q1.alias("q1"), q3.alias("q3")).select(
        *groups, "q1", "q3", (F.col("q1") - k * (F.col("q3") - F.col("q1"))).alias("lower"),
        (F.col("q3") + k * (F.col("q3") - F.col("q1"))).alias("upper"))


def approx_quartile_fences(df: DataFrame, value_col: str, group_cols: list[str],
                           accuracy: int = 10_000, k: float = 1.5) -> DataFrame:
    """One-pass approximate quartiles (rank error about n / accuracy) and fences."""
    v = F.col(value_col).cast("double")
    q = F.percentile_approx(v, [0.25, 0.75], accuracy)
    q1, q3 = F.col("q")[0], F.col("q")[1]
    return (df.where(v.isNotNull()).groupBy(*group_cols).agg(q.alias("q"))
            .select(*group_cols, q1.alias("q1"), q3.alias("q3"),
                    (q1 - k * (q3 - q1)).alias("lower"), (q3 + k * (q3 - q1)).alias("upper")))


def fit_fences(df: DataFrame, value_col: str = "total_moved") -> tuple[float | None, float | None]:
    """Lower and upper fence over the whole input (one row reaches the driver)."""
    row = quartile_fences(df, value_col).first()
    return (row["lower"], row["upper"]) if row else (None, None)


def with_outlier_flag(df: DataFrame, fences: tuple[float | None, float | None],
                      value_col: str = "total_moved") -> DataFrame:
    """is_outlier 1 outside the inclusive fences (or when the value is missing)."""
    lower, upper = fences
    v = F.col(value_col).cast("double")
    if lower is None or upper is None:
        inside = F.lit(False)
    else:
        inside = v.between(F.lit(lower), F.lit(upper))
    return df.withColumn("is_outlier", (~F.coalesce(inside, F.lit(False))).cast("int"))


# ------------------------------------------------------------------ scaling

def fit_scaler(df: DataFrame, columns: list[str] = SCALED_COLUMNS) -> dict[str, tuple[float, float]]:
    """Mean and population deviation (1 when 0) per column, from one aggregate."""
    present = [c for c in columns if c in df.columns]
    if not present:
        return {}
    aggs = []
    for c in present:
        x = F.col(c).cast("double")
        aggs += [F.avg(x).alias(f"{c}__mean"), F.stddev_pop(x).alias(f"{c}__sd")]
    row = df.agg(*aggs).first()
    state = {}
    for c in present:
        mean, sd = row[f"{c}__mean"], row[f"{c}__sd"]
        state[c] = (mean, 1.0 if (sd is None or sd == 0) else sd)
    return state


def apply_scaler(df: DataFrame, state: dict[str, tuple[float, float]]) -> DataFrame:
    """Add ``<column>_scaled`` = (value - mean) / scale for every fitted column present."""
    cols = {}
    for c, (mean, scale) in state.items():
        if c in df.columns:
            mean_lit = F.lit(mean if mean is not None else 0.0)
            cols[f"{c}_scaled"] = (F.col(c).cast("double") - mean_lit) / F.lit(scale)
    return df.withColumns(cols)


# ------------------------------------------------------------------ encoding

def fit_vocabulary(df: DataFrame, column: str) -> DataFrame:
    """Distinct values of a column with 0-based codes in ascending code-point order.

    The window runs over the distinct values only, which are few.
    """
    values = df.select(F.col(column).alias("value")).distinct()
    return values.select("value", (F.row_number().over(Window.orderBy(F.col("value").asc_nulls_first())) - 1)
                         .cast("int").alias("code"))


def apply_vocabulary(df: DataFrame, column: str, vocabulary: DataFrame, code_col: str) -> DataFrame:
    """Replace a category value by its code; values outside the vocabulary get null."""
    vocab = vocabulary.select(F.col("value").alias(f"__{column}"), F.col("code").alias(code_col))
    return df.join(vocab, F.col(column).eqNullSafe(F.col(f"__{column}")), "left").drop(f"__{column}")


# ------------------------------------------------------------------ saved state

def fit_state(df: DataFrame) -> DataFrame:
    """Scaler and encoders as one table: kind, column_name, value, mean, scale, code."""
    spark = df.sparkSession
    scaler = fit_scaler(df)
    scaler_rows = spark.createDataFrame(
        [("scaler", c, None, float(m) if m is not None else None, float(s), None)
         for c, (m, s) in scaler.items()],
        "kind string, column_name string, value string, mean double, scale double, code int")
    parts = [scaler_rows]
    for c in CATEGORY_COLUMNS:
        parts.append(fit_vocabulary(df, c).select(
            F.lit("encoder").alias("kind"), F.lit(c).alias("column_name"), "value",
            F.lit(None).cast("double").alias("mean"), F.lit(None).cast("double").alias("scale"),
            "code"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def apply_state(df: DataFrame, state: DataFrame) -> DataFrame:
    """Scale and encode with a saved state table; unseen categories get null codes."""
    scaler_rows = state.where(F.col("kind") == "scaler").select("column_name", "mean", "scale").collect()
    out = apply_scaler(df, {r["column_name"]: (r["mean"], r["scale"]) for r in scaler_rows})
    for c, code_col in CATEGORY_COLUMNS.items():
        vocab = state.where((F.col("kind") == "encoder") & (F.col("column_name") == c)).select("value", "code")
        out = apply_vocabulary(out, c, vocab, code_col)
    return out


def period_of(batch_id: Column) -> Column:
    """The yyyyMM period inside a batch id (characters 8 to 13)."""
    return F.substring(batch_id, 8, 6)
