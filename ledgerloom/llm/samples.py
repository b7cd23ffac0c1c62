"""Bounded, repeatable samples of labelled documents for fitting small models."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(folds: int) -> Column:
    """A document's fold, from the checksum of its id as text."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def labelled_sample(documents: DataFrame, labels: DataFrame, column: str, most: int, kind: str = "int") -> DataFrame:
    """doc_id, text and label of at most so many labelled documents, chosen by a hash of the id.

    The chosen labels are few enough to broadcast, so the texts need no shuffle. Rows without a
    label don't count.
    """
    chosen = (
        labels.select(F.col("doc_id").cast("long").alias("labelled_id"), F.col(column).cast(kind).alias("label"))
        .where(F.col("label").isNotNull())
        .orderBy(F.xxhash64("labelled_id"), "labelled_id", "label")
        .limit(most)
    )
    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).join(
        F.broadcast(chosen), F.col("doc_id") == F.col("labelled_id")
    ).select("doc_id", "text", "label")
