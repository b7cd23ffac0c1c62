"""Exact, reproducible train/test split, stratified by class when every class allows it.

Sizes follow the usual stratified-shuffle rule: the test side gets ceil(test_size * n)
rows; class k gets floor(n_k * n_train / n) training rows and the remaining training
rows go one each to the classes with the largest fractional parts (ties to the smaller
class). Membership is decided by a seeded hash of the row's key columns, so it depends
on the seed and the row's content only, never on partitioning or input order.

To rank rows inside a class without putting a whole class into one task, rows are
counted per (class, hash bucket); rows of buckets wholly below or above the quota are
decided at once, and only the one bucket per class that straddles the quota is ranked
row by row.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

HASH_BUCKETS = 4096


def class_counts(df: DataFrame, target_col: str = "target") -> dict:
    """Rows per class; the number of classes is small, so this reaches the driver."""
    return {r[0]: r[1] for r in df.groupBy(target_col).count().collect()}


def can_stratify(counts: dict) -> bool:
    return bool(counts) and min(counts.values()) >= 2


def split_quotas(counts: dict, test_size: float = 0.2, stratify: bool = True) -> dict:
    """Training rows per class, or for the single stratum 0 when not stratified."""
    n = sum(counts.values())
    n_test = math.ceil(test_size * n)
    n_train = n - n_test
    if not stratify:
        return {0: n_train}
    classes = sorted(counts)
    if n_train < len(classes) or n_test < len(classes):
        raise ValueError(
            f"a stratified split needs at least {len(classes)} rows on each side, "
            f"got train={n_train} test={n_test}")
    base = {k: (counts[k] * n_train) // n for k in classes}
    left = n_train - sum(base.values())
    by_fraction = sorted(classes, key=lambda k: (-((counts[k] * n_train) % n), k))
    for k in by_fraction[:left]:
        base[k] += 1
    return base


def stratified_split(df: DataFrame, key_cols: list[str], target_col: str = "target",
                     test_size: float = 0.2, seed: int = 42) -> DataFrame:
    """Add ``split`` ('train' or 'test') to every row."""
    counts = class_counts(df, target_col)
    stratify = can_stratify(counts)
    quotas = split_quotas(counts, test_size, stratify)
    spark = df.sparkSession

    stratum = F.col(target_col).cast("long") if stratify else F.lit(0).cast("long")
    h = F.xxhash64(F.lit(seed), *[F.col(c) for c in key_cols])
    ranked = (df.withColumn("__s", stratum).withColumn("__h", h)
                .withColumn("__b", F.pmod(F.col("__h"), F.lit(HASH_BUCKETS)).cast("int")))

    quota_df = spark.createDataFrame([(int(k), int(v)) for k, v in quotas.items()],
                                     "__s long, __quota long")
    # Rows per (class, bucket) with the rows of earlier buckets: at most
    # classes * HASH_BUCKETS rows, small enough to broadcast.
    w = Window.partitionBy("__s").orderBy("__b").rowsBetween(Window.unboundedPreceding, -1)
    per_bucket = (ranked.groupBy("__s", "__b").agg(F.count(F.lit(1)).alias("__n"))
                  .withColumn("__before", F.coalesce(F.sum("__n").over(w), F.lit(0)))
                  .join(F.broadcast(quota_df), "__s"))
    tagged = ranked.join(F.broadcast(per_bucket), ["__s", "__b"])

    before, n, quota = F.col("__before"), F.col("__n"), F.col("__quota")
    straddles = (before < quota) & (before + n > quota)
    decided = tagged.where(~straddles).withColumn(
        "split", F.when(before + n <= quota, F.lit("train")).otherwise(F.lit("test")))
    rank = F.row_number().over(Window.partitionBy("__s", "__b").orderBy("__h", *key_cols))
    ranked_rows = tagged.where(straddles).withColumn(
        "split", F.when(before + rank <= quota, F.lit("train")).otherwise(F.lit("test")))
    return decided.unionByName(ranked_rows).drop("__s", "__h", "__b", "__before", "__n", "__quota")
