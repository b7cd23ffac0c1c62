"""How far the word use of each source departs from the other sources of its language.

Every kept term has a count level in each source. Marking (source, level) by an indicator column
and multiplying the indicators by their transpose gives, for every pair of sources, the joint table
of levels: how many terms stand at which level here and which there. A divergence is then priced
once for each cell of a table instead of once for each term.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.llm.words import LETTERS, in_blocks, number_words
from ledgerloom.operators.materialise import materialise

SCALE = 1_000_000_000
COUNT_BLOCK = 16 << 20
MOST_COLUMNS = 1024
SMALL_TABLE = 100_000


def count_terms(documents: DataFrame) -> DataFrame:
    """Occurrences of every term and documents that have it, by language and source."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in in_blocks(batches, most=COUNT_BLOCK):
            term, names, first = number_words(block.column("text"), LETTERS, lower=True)
            document = np.repeat(np.arange(block.num_rows), np.diff(first))
            langs, sources = (block.column(name).dictionary_encode() for name in ("lang", "source"))
            group = langs.indices.to_numpy().astype(np.int64) * len(sources.dictionary) + sources.indices.to_numpy()
            size = max(1, len(names))
            in_document, times = np.unique(document * size + term, return_counts=True)
            key, place = np.unique(group[in_document // size] * size + in_document % size, return_inverse=True)
            yield pa.RecordBatch.from_arrays(
                [
                    langs.dictionary.take(pa.array(key // size // len(sources.dictionary))),
                    sources.dictionary.take(pa.array(key // size % len(sources.dictionary))),
                    names.take(pa.array(key % size)).cast(pa.string()),
                    pa.array(np.bincount(place, times, len(key)).astype(np.int64)),
                    pa.array(np.bincount(place, minlength=len(key))),
                ],
                ["lang", "source", "term", "n", "documents"],
            )

    counted = documents.mapInArrow(count, "lang string, source string, term string, n long, documents long")
    return counted.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("documents").alias("documents"))


def probability(count: np.ndarray, total: np.ndarray) -> np.ndarray:
    """1 + floor(SCALE * (count + 1) / total) by long division, which can't overflow."""
    whole, rest = np.divmod(count + 1, total)
    for _ in range(3):
        digit, rest = np.divmod(rest * 1000, total)
        whole = whole * 1000 + digit
    return whole + 1


def _column_probability(count: Column, total: Column) -> Column:
    exact = lambda value, digits: value.cast(f"decimal({digits},0)")
    return F.call_function("div", exact(F.lit(SCALE), 10) * exact(count + 1, 20), exact(total, 20)) + 1


def _divergence(p: Column, q: Column) -> Column:
    return F.call_function("div", (p - q) * (p - q), q)


def joint_tables(levels: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
    """Cells of the joint tables of all sources: (source, level, other source, other level, terms).

    levels has a row for each term and a column for each source. Terms are taken in blocks that
    have few enough distinct (source, level) columns; cells of different blocks add up.
    """
    blocks = [levels[np.argsort(levels.sum(axis=1), kind="stable")]]
    while blocks:
        block = blocks.pop()
        terms, sources = block.shape
        key = np.arange(sources) * (int(levels.max(initial=0)) + 1) + block
        columns, place = np.unique(key, return_inverse=True)
        if len(columns) > MOST_COLUMNS and terms > 1:
            blocks += [block[: terms // 2], block[terms // 2 :]]
            continue
        marks = np.zeros((terms, len(columns)), np.float32)
        marks[np.arange(terms)[:, None], place.reshape(terms, sources)] = 1
        table = marks.T @ marks
        here, there = np.nonzero(table)
        source, level = np.divmod(columns, int(levels.max(initial=0)) + 1)
        yield source[here], level[here], source[there], level[there], table[here, there].astype(np.int64)


def _price_pairs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Summed divergence of every two sources over the terms of each batch."""
    for batch in batches:
        langs = batch.column("lang").dictionary_encode()
        for number, lang in enumerate(langs.dictionary.to_pylist()):
            rows = batch.filter(pa.array(langs.indices.to_numpy() == number))
            totals = rows.column("totals")[0].values.to_numpy()
            found = rows.column("found")
            levels = np.zeros((rows.num_rows, len(totals)), np.int64)
            term = np.repeat(np.arange(rows.num_rows), found.value_lengths().to_numpy())
            levels[term, found.flatten().field("place").to_numpy()] = found.flatten().field("n").to_numpy()
            value = np.zeros((len(totals), len(totals)), np.int64)
            for source, level, other, other_level, terms in joint_tables(levels):
                p, q = probability(level, totals[source]), probability(other_level, totals[other])
                np.add.at(value, (source, other), (p - q) * (p - q) // q * terms)
            here, there = np.nonzero(value)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(here), pa.string()), pa.array(here), pa.array(there), pa.array(value[here, there])],
                ["lang", "place", "other_place", "value"],
            )


def audit_sources(documents: DataFrame, least_documents: int = 3, most_terms: int = 200) -> DataFrame:
    """Rank, for every source of a language, the other sources and its own marked terms by divergence.

    A term is a run of letters and of characters beyond ASCII, with A-Z taken as a-z. A language
    keeps the terms that at least ``least_documents`` of its rows have. With N the kept terms'
    occurrences in a source and V the number of kept terms, a term's share is
    p = 1 + floor(10^9 (count + 1) / (N + V)), and it departs from another share q by
    floor((p - q)^2 / q). Part ``pair`` sums this over all kept terms for each other source; part
    ``term`` lists up to ``most_terms`` terms that the source uses more than its language does.

    Null text, lang and source count as ''. Every row is a document, repeated ones too. Sources
    without any term take part in the pairs, and ties go to the smaller item. The result holds
    every pair of a language's sources, so a language's sources must be few enough to list in pairs.
    """
    texts = documents.select(*[F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name) for name in ("text", "lang", "source")])
    groups = texts.select("lang", "source").distinct()
    terms = count_terms(texts).groupBy("lang", "term").agg(
        F.sum("documents").alias("documents"), F.collect_list(F.struct("source", "n")).alias("found")
    )
    terms = materialise(terms.where(F.col("documents") >= least_documents).drop("documents"))
    by_source = terms.select("lang", "term", F.inline("found"), F.aggregate("found", F.lit(0).cast("long"), lambda s, x: s + x["n"]).alias("n_lang"))

    kept = terms.groupBy("lang").agg(F.count(F.lit(1)).alias("kept"))
    totals = by_source.groupBy("lang", "source").agg(F.sum("n").alias("occurrences"))
    place = F.row_number().over(Window.partitionBy("lang").orderBy("source")) - 1
    groups = materialise(
        groups.join(kept, "lang", "left").join(totals, ["lang", "source"], "left").select(
            "lang", "source", place.alias("place"), F.coalesce("kept", F.lit(0)).alias("kept"),
            F.coalesce("occurrences", F.lit(0)).alias("occurrences"),
        )
    )
    small = F.broadcast if groups.count() <= SMALL_TABLE else lambda table: table
    total = (F.col("occurrences") + F.col("kept")).alias("total")

    listed = groups.groupBy("lang").agg(F.sort_array(F.collect_list(F.struct("place", "source", total))).alias("sources"))
    numbered = F.transform("found", lambda x: F.struct(
        (F.array_position("sources.source", x["source"]) - 1).cast("int").alias("place"), x["n"].alias("n")))
    priced = terms.join(small(listed), "lang").select(
        "lang", numbered.alias("found"), F.col("sources.total").alias("totals")
    ).mapInArrow(_price_pairs, "lang string, place long, other_place long, value long")
    sums = priced.groupBy("lang", "place", "other_place").agg(F.sum("value").alias("value"))
    others = groups.select("lang", F.col("source").alias("item"), F.col("place").alias("other_place"))
    pairs = (
        groups.join(small(others), "lang").where(F.col("place") != F.col("other_place"))
        .join(sums, ["lang", "place", "other_place"], "left")
        .select("lang", "source", F.lit("pair").alias("part"), "item", F.coalesce("value", F.lit(0)).alias("value"))
    )

    whole = groups.groupBy("lang").agg((F.sum("occurrences") + F.max("kept")).alias("total_lang"))
    p, q = _column_probability(F.col("n"), F.col("total")), _column_probability(F.col("n_lang"), F.col("total_lang"))
    marked = (
        by_source.join(small(groups.select("lang", "source", total)), ["lang", "source"]).join(small(whole), "lang")
        .select("lang", "source", "term", p.alias("p"), q.alias("q")).where(F.col("p") > F.col("q"))
        .select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), _divergence(F.col("p"), F.col("q")).alias("value"))
    )
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")).cast("int")
    return pairs.withColumn("rank", rank).unionByName(marked.withColumn("rank", rank).where(F.col("rank") <= most_terms))
