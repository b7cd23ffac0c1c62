"""Exact, reproducible stratified split."""

import pytest
from pyspark.sql import functions as F

from ledgerloom.operators import split as sp

PUBLISHED = {0: 81, 1: 119, 2: 165, 3: 99, 4: 37, 5: 40, 6: 22, 7: 9, 8: 12, 9: 7}
PUBLISHED_TRAIN = {0: 65, 1: 95, 2: 132, 3: 79, 4: 29, 5: 32, 6: 17, 7: 7, 8: 10, 9: 6}


def test_quotas_reproduce_published_sizes():
    assert sp.split_quotas(PUBLISHED, 0.2) == PUBLISHED_TRAIN


def rows(spark, sizes, parts=4):
    data = [(f"b{k}", i, k) for k, n in sizes.items() for i in range(n)]
    return spark.createDataFrame(data, "batch_id string, row_cl long, target int").repartition(parts)


def test_exact_sizes_and_determinism(spark):
    df = rows(spark, PUBLISHED)
    a = sp.stratified_split(df, ["batch_id", "row_cl"])
    counts = {r.target: r["count"] for r in a.where(F.col("split") == "train").groupBy("target").count().collect()}
    assert counts == PUBLISHED_TRAIN
    b = sp.stratified_split(rows(spark, PUBLISHED, parts=13).orderBy(F.rand(3)), ["batch_id", "row_cl"])
    key = lambda df: sorted((r.batch_id, r.row_cl, r.split) for r in df.collect())
    assert key(a) == key(b)
    assert a.count() == sum(PUBLISHED.values())


def test_lone_class_falls_back_to_totals(spark):
    sizes = {0: 10, 1: 1, 2: 9}
    out = sp.stratified_split(rows(spark, sizes), ["batch_id", "row_cl"])
    n = sum(sizes.values())
    assert out.where(F.col("split") == "test").count() == 4  # ceil(0.2 * 20)
    assert out.count() == n


def test_too_few_rows_for_classes():
    with pytest.raises(ValueError):
        sp.split_quotas({0: 2, 1: 2, 2: 2}, 0.2)
