"""Reusing an expensive intermediate result across the branches of one job."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Observation


def _checkpoint_dir(df: DataFrame) -> str | None:
    spark = df.sparkSession
    sc = spark.sparkContext
    configured = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if configured and not sc.getCheckpointDir():
        sc.setCheckpointDir(configured)
    return configured


def materialise(df: DataFrame, counts: dict[str, int] | None = None, **measures: Column) -> DataFrame:
    """Compute ``df`` once for every later use. With ``counts``, the ``measures`` (aggregates of its
    rows) are taken during that same run and added to it.

    With a shared ``spark.checkpoint.dir`` the result is checkpointed there, which also
    cuts the lineage, so losing an executor never reruns the work behind it. Without one
    it is persisted to memory and disk, and Spark recomputes lost blocks from lineage.
    """
    if counts is None:
        return df.checkpoint(eager=True) if _checkpoint_dir(df) else df.persist(StorageLevel.MEMORY_AND_DISK)
    seen = Observation()
    out = materialise(df.observe(seen, *[measure.alias(name) for name, measure in measures.items()]))
    if not _checkpoint_dir(df):
        out.count()  # a persisted table is computed when first used
    counts.update(seen.get)
    return out


def reliable_copy(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` into the shared checkpoint folder, eagerly.

    Needed before overwriting files the result was read from: after the overwrite the
    lineage could no longer be recomputed.
    """
    if not _checkpoint_dir(df):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder for this job")
    return df.checkpoint(eager=True)
