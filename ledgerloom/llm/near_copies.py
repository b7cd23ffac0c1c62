"""Join documents whose sets of word n-grams are similar, pruning pairs by their odds.

Texts with the same words form one class, and only one text of a class is compared. Bands of
MinHash values propose pairs. Values are then compared a few at a time: a pair goes as soon as the
posterior probability of reaching the threshold falls below a tolerance. What is left is verified
on the full n-gram sets. A crowded band is dealt out as pairs of chunks, so that no task gets a
whole group, and pairs stay inside tasks: only counts and one edge for each text leave them.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from ledgerloom.llm.words import Words, in_blocks, join_words, mix, split_words
from ledgerloom.operators.materialise import materialise

BANDS, ROWS = 32, 4
STEP = 32
CHUNK = 1024
TEXT_ID = "near_copy_text_id"
_FACTORS = np.random.default_rng(17).integers(1, 1 << 31, BANDS * ROWS, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_SHIFTS = np.random.default_rng(19).integers(0, 1 << 32, BANDS * ROWS, dtype=np.uint32)


def least_matches(threshold: float, tolerance: float) -> dict[int, int]:
    """For each number of compared values, the fewest equal ones that keep a pair alive.

    With a uniform prior, the similarity after m matches of n has a Beta(m + 1, n - m + 1) posterior;
    its mass above the threshold equals the chance of at most m successes in n + 1 trials.
    """
    least = {}
    for compared in range(STEP, BANDS * ROWS + 1, STEP):
        trials, mass = compared + 1, 0.0
        for matches in range(compared + 1):
            mass += math.comb(trials, matches) * threshold**matches * (1 - threshold) ** (trials - matches)
            if mass >= tolerance:
                least[compared] = matches
                break
    return least


def _sum_words(words: Words, full: np.ndarray, seed: int) -> np.ndarray:
    """A sum over the words in order of each document that has any."""
    place = (np.arange(len(words.hashes)) - words.first[words.documents()]).astype(np.uint64)
    placed = mix(words.hashes + (place * np.uint64(2) + np.uint64(1)) * np.uint64(0xC2B2AE3D27D4EB4F + 2 * seed))
    return np.add.reduceat(placed, words.first[full]).view(np.int64)


def with_text_id(documents: DataFrame) -> DataFrame:
    """The documents with the first sum over their words as TEXT_ID, null if the text has none."""

    def number(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in in_blocks(batches):
            words = split_words(block.column("text"))
            full = np.flatnonzero(np.diff(words.first))
            ids, empty = np.zeros(block.num_rows, np.int64), np.ones(block.num_rows, bool)
            if len(full):
                ids[full], empty[full] = _sum_words(words, full, 1), False
            yield block.append_column(TEXT_ID, pa.array(ids, mask=empty))

    return documents.mapInArrow(number, StructType([*documents.schema.fields, StructField(TEXT_ID, LongType())]))


def sketch_texts(documents: DataFrame, length: int) -> DataFrame:
    """For each document two sums over its words in order, equal for equal texts, and its MinHash
    values; all null if the text has no words."""

    def sketch(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in in_blocks(batches):
            words = split_words(block.column("text"))
            grams, first = join_words(words, length)
            full = np.flatnonzero(np.diff(first))
            sums, values = [], np.empty((len(full), BANDS * ROWS), np.uint16)
            if len(full):
                sums = [_sum_words(words, full, seed) for seed in (1, 2)]
                short = grams.astype(np.uint32)
                for k, (factor, shift) in enumerate(zip(_FACTORS, _SHIFTS)):
                    values[:, k] = np.minimum.reduceat((short ^ shift) * factor, first[full]) >> np.uint32(3)
            columns = [[None] * block.num_rows for _ in range(3)]
            for row, at in enumerate(full.tolist()):
                columns[0][at], columns[1][at], columns[2][at] = int(sums[0][row]), int(sums[1][row]), values[row].tobytes()
            yield pa.RecordBatch.from_arrays(
                [block.column("doc_id"), pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.int64()), pa.array(columns[2], pa.binary())],
                ["doc_id", "sum_1", "sum_2", "sketch"],
            )

    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        sketch, "doc_id long, sum_1 long, sum_2 long, sketch binary"
    )


def _values(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint16).reshape(-1, BANDS * ROWS)


def _band_keys(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        bands = np.ascontiguousarray(_values(batch.column("sketch"))).view(np.uint64)
        keys = mix(bands + np.arange(1, BANDS + 1, dtype=np.uint64) * np.uint64(0xA0761D6478BD642F))
        yield pa.RecordBatch.from_arrays(
            [pa.array(keys.ravel().view(np.int64)), pa.array(np.tile(np.arange(BANDS, dtype=np.int32), len(keys))), pa.array(np.repeat(batch.column("text_id").to_numpy(), BANDS))],
            ["band_key", "band", "text_id"],
        )


def whole_groups(batches: Iterable[pa.RecordBatch], column: str) -> Iterator[pa.RecordBatch]:
    """Regroup sorted batches so that no value of the column is spread over two of them."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(column).to_numpy()
        begin = int(np.searchsorted(keys != keys[-1], False)) if keys[0] == keys[-1] else int(np.flatnonzero(keys != keys[-1])[-1]) + 1
        if held and (begin or held[-1].column(column)[0].as_py() != keys[0]):
            changed = np.flatnonzero(keys != held[-1].column(column)[0].as_py())
            until = int(changed[0]) if len(changed) else len(keys)
            yield pa.concat_batches([*held, batch.slice(0, until)])
            held = []
            if until < begin:
                yield batch.slice(until, begin - until)
        elif begin:
            yield batch.slice(0, begin)
        held.append(batch.slice(begin))
    if held:
        yield pa.concat_batches(held)


def single_groups(batches: Iterable[pa.RecordBatch], column: str) -> Iterator[pa.RecordBatch]:
    """One batch for each value of the column, from sorted batches."""
    for block in whole_groups(batches, column):
        keys = block.column(column).to_numpy()
        bounds = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1).tolist(), len(keys)]
        for begin, end in zip(bounds, bounds[1:]):
            yield block.slice(begin, end - begin)


def _likely_pairs(least: dict[int, int]):
    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in whole_groups(batches, "cell"):
            cell, side, cross, band, text = (block.column(name).to_numpy() for name in ("cell", "side", "cross", "band", "text_id"))
            values = _values(block.column("sketch"))
            left, right = [], []
            near, distance = np.arange(len(cell)), 0
            while True:
                distance += 1
                near = near[near + distance < len(cell)]
                near = near[cell[near] == cell[near + distance]]
                if not len(near):
                    break
                one = near[(cross[near] == 0) | (side[near] != side[near + distance])]
                equal = np.zeros(len(one), np.int64)
                for compared, fewest in least.items():
                    here = slice(compared - STEP, compared)
                    equal += (values[one, here] == values[one + distance, here]).sum(1)
                    one, equal = one[equal >= fewest], equal[equal >= fewest]
                bands = (values[one] == values[one + distance]).reshape(-1, BANDS, ROWS).all(2)
                one = one[bands.argmax(1) == band[one]]  # each pair counts in its first common band only
                left.append(one)
                right.append(one + distance)
            if not left or not sum(map(len, left)):
                continue
            first, second = np.concatenate(left), np.concatenate(right)
            order = np.argsort(first, kind="stable")
            first, second = first[order], second[order]
            members = np.unique(np.concatenate([first, second]))
            bounds = np.searchsorted(first, np.append(members, len(cell)))
            partners = pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(text[second]))
            yield pa.RecordBatch.from_arrays(
                [pa.array(cell[members]), pa.array(text[members]), partners, block.column("copies").take(pa.array(members))],
                ["cell", "text_id", "partners", "copies"],
            )

    return compare


def _verified_links(threshold: float, length: int):
    def verify(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in whole_groups(batches, "cell"):
            cell, text, copies = (block.column(name).to_numpy() for name in ("cell", "text_id", "copies"))
            grams, first = join_words(split_words(block.column("text")), length)
            grams = np.unique(grams, return_inverse=True)[1]
            marks = np.unique(np.repeat(np.arange(len(cell)), np.diff(first)) * (len(grams) + 1) + grams)
            sets, grams = np.divmod(marks, len(grams) + 1)
            first = np.searchsorted(sets, np.arange(len(cell) + 1))
            sizes, marked = np.diff(first), np.zeros(len(grams) + 1, bool)
            links, root = np.zeros(len(cell), np.int64), np.arange(len(cell))
            starts = np.searchsorted(cell, cell)
            ends = np.searchsorted(cell, cell, "right")
            pairs = []
            for at, partners in enumerate(block.column("partners")):
                if not len(partners):
                    continue
                others = starts[at] + np.searchsorted(text[starts[at] : ends[at]], partners.values.to_numpy())
                marked[grams[first[at] : first[at + 1]]] = True
                widths = sizes[others]
                inside = np.concatenate([[0], np.cumsum(widths)])
                rows = np.arange(inside[-1]) + np.repeat(first[others] - inside[:-1], widths)
                common = np.add.reduceat(marked[grams[rows]].astype(np.int64), inside[:-1])
                marked[grams[first[at] : first[at + 1]]] = False
                others = others[common >= threshold * (sizes[at] + widths - common) - 1e-9]
                links[at] += copies[others].sum()
                links[others] += copies[at]
                pairs.append(np.stack([np.full(len(others), at), others]))
            one, other = np.concatenate(pairs, 1) if pairs else np.empty((2, 0), np.int64)
            while len(one) and (root[one] != root[other]).any():
                lower = np.minimum(root[one], root[other])
                np.minimum.at(root, one, lower)
                np.minimum.at(root, other, lower)
            linked = np.flatnonzero(links)
            yield pa.RecordBatch.from_arrays(
                [pa.array(text[linked]), pa.array(links[linked]), pa.array(text[root[linked]])], ["text_id", "links", "root"]
            )

    return verify


def connect(edges: DataFrame) -> DataFrame:
    """The smallest id that each node reaches over edges (node, other): columns node and group,
    without the nodes that are smallest themselves.

    Each round hangs a node's larger neighbours, then its smaller ones, on the smallest that it
    knows, until only stars are left; the rounds grow with the logarithm of the longest chain.
    """
    def turned(pairs: DataFrame) -> DataFrame:
        return pairs.select(F.col("other").alias("node"), F.col("node").alias("other"))

    stars, before = materialise(edges.where("node > other").union(turned(edges.where("node < other"))).distinct()), None
    while True:
        after = stars.agg(F.count("*"), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first()
        if after == before:
            return stars.withColumnRenamed("other", "group")
        before = after
        both = stars.union(turned(stars))
        lowest = both.groupBy("node").agg(F.min(F.least("node", "other")).alias("low"))
        larger = both.where("other > node").join(lowest, "node").select(F.col("other").alias("node"), F.col("low").alias("other")).distinct()
        lowest = larger.groupBy("node").agg(F.min("other").alias("low"))
        smaller = larger.join(lowest, "node").where("other <> low").select(F.col("other").alias("node"), F.col("low").alias("other"))
        stars = materialise(smaller.union(lowest.select("node", F.col("low").alias("other"))).distinct())


def _classed_rows(documents: DataFrame, threshold: float, length: int, tolerance: float) -> DataFrame:
    """For each row doc_id, text_id, class_id, n_links and stays, which is true for rows without
    words and for one pair of doc_id and text_id in each class.

    Texts are told apart by their words, so that rows may share a doc_id or have none.
    """
    sketches = materialise(sketch_texts(documents, length))
    same = ["sum_1", "sum_2"]
    classes = materialise(
        sketches.where("sketch is not null")
        .groupBy(same)
        .agg(F.min("doc_id").alias("least_id"), F.count("*").alias("copies"), F.first("sketch").alias("sketch"))
        .withColumn("text_id", F.col("sum_1"))
    )
    texts = classes.select("text_id", "copies", "sketch")

    bands = texts.select("text_id", "sketch").mapInArrow(_band_keys, "band_key long, band int, text_id long")
    crowded = bands.groupBy("band_key").count().where("count > 1")
    chunks = F.ceil(F.col("count") / CHUNK).cast("int")
    own = F.pmod(F.xxhash64("text_id"), chunks).cast("int")
    members = (
        bands.join(crowded, "band_key")
        .select("band_key", "band", "text_id", own.alias("side"), F.explode(F.sequence(F.lit(0), chunks - 1)).alias("facing"))
        .select(
            F.xxhash64("band_key", F.least("side", "facing"), F.greatest("side", "facing")).alias("cell"),
            "band", "text_id", "side", (F.col("side") != F.col("facing")).cast("int").alias("cross"),
        )
    )
    likely = (
        members.join(texts, "text_id")
        .repartition("cell")
        .sortWithinPartitions("cell", "text_id")
        .mapInArrow(_likely_pairs(least_matches(threshold, tolerance)), "cell long, text_id long, partners array<long>, copies long")
    )
    one_of_each = with_text_id(documents.select(F.col("text").cast("string"))).withColumnRenamed(TEXT_ID, "text_id").where("text_id is not null").dropDuplicates(["text_id"])
    links = materialise(
        likely.join(one_of_each, "text_id")
        .repartition("cell")
        .sortWithinPartitions("cell", "text_id")
        .mapInArrow(_verified_links(threshold, length), "text_id long, links long, root long")
    )
    groups = connect(links.where("text_id <> root").select(F.col("text_id").alias("node"), F.col("root").alias("other")))
    linked = materialise(
        classes.drop("sketch").join(links.groupBy("text_id").agg(F.sum("links").alias("links")), "text_id", "left")
        .join(groups.withColumnRenamed("node", "text_id"), "text_id", "left")
        .select(*same, "text_id", "least_id", F.coalesce("group", "text_id").alias("group"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    )
    first = linked.groupBy("group").agg(F.min(F.struct(F.col("least_id").isNull(), "least_id", "text_id")).alias("first"))
    linked = linked.join(first, "group").select(*same, "text_id", "first", "n_links")
    is_first = F.col("doc_id").eqNullSafe(F.col("first.least_id")) & (F.col("text_id") == F.col("first.text_id"))
    return (
        sketches.select("doc_id", *same).join(linked, same, "left")
        .select(
            "doc_id", "text_id", F.coalesce("first.least_id", "doc_id").alias("class_id"),
            F.coalesce("n_links", F.lit(0).cast("long")).alias("n_links"), (F.col("text_id").isNull() | is_first).alias("stays"),
        )
    )


def join_near_copies(documents: DataFrame, threshold: float = 0.8, length: int = 5, tolerance: float = 1e-6) -> DataFrame:
    """One row for each document: class_id, the smallest doc_id that it reaches over links, and
    n_links, how many other documents share at least the threshold of their word n-grams with it.

    Case A-Z and punctuation don't count. A text of fewer words than an n-gram is one n-gram. Null
    texts and texts without words have no links and are classes of their own. Repeated rows are
    copies of each other. class_id is null if no document of the class has an id.
    """
    return _classed_rows(documents, threshold, length, tolerance).select("doc_id", "class_id", "n_links")


def keep_one_of_each(documents: DataFrame, threshold: float = 0.8, length: int = 5) -> DataFrame:
    """One document of each class, with the smallest id that there is; every column stays.

    An id that only one row has says whether the row stays. Rows that share an id or have none are
    looked up by id and text, and one of equal ones stays.
    """
    rows = materialise(_classed_rows(documents, threshold, length, tolerance=1e-6))
    shared = rows.groupBy("doc_id").count().where("count > 1 or doc_id is null").select(F.col("doc_id").alias("copy_id"))
    extra = rows.where("not stays").select(F.col("doc_id").alias("copy_id"))
    is_copy = F.col("doc_id") == F.col("copy_id")
    if shared.isEmpty():
        return documents.join(extra, is_copy, "left_anti")
    alone = documents.where("doc_id is not null").join(extra.union(shared), is_copy, "left_anti")
    unclear = with_text_id(documents.where("doc_id is null").union(documents.join(shared, is_copy, "left_semi")))
    first = rows.where("stays and text_id is not null").select(F.col("doc_id").alias("first_id"), F.col("text_id").alias("first_text"))
    is_first = (F.col(TEXT_ID) == F.col("first_text")) & F.col("doc_id").eqNullSafe(F.col("first_id"))
    chosen = unclear.where(F.col(TEXT_ID).isNotNull()).dropDuplicates(["doc_id", TEXT_ID]).join(first.distinct(), is_first, "left_semi")
    return alone.union(chosen.drop(TEXT_ID)).union(unclear.where(F.col(TEXT_ID).isNull()).drop(TEXT_ID))
