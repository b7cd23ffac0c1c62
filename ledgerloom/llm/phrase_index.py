"""Find benchmark passages in documents with an FM-index over each shard of the corpus.

A shard's words become symbols: one for each word that the benchmark uses, and one separator
for all others and for the ends of texts. Runs between separators that are too short to hold
any phrase are left out, which loses no occurrence. Phrases are then found by backward search
over ranks in a wavelet matrix, and their places by walking back to sampled suffix positions.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.words import in_blocks, join_words, split_words
from ledgerloom.operators.materialise import materialise

SEPARATOR = 1
SAMPLED = 8
FINDINGS = (
    "doc_id long, n_words long, n_hit long, n_items long, items_sha256 string, contaminated boolean, "
    "item_ids array<long>, removal_spans array<struct<start: long, end: long>>"
)


class Phrases(NamedTuple):
    """vocabulary: sorted word hashes; windows: by length, the symbols of each distinct window, and
    the items of window i from first[i] to first[i + 1]."""

    vocabulary: np.ndarray
    windows: dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]]


def sort_suffixes(symbols: np.ndarray) -> np.ndarray:
    """Suffix array by prefix doubling; the last symbol must be smaller than all others."""
    size, width = len(symbols), 1
    rank = symbols.astype(np.int64)
    while True:
        follower = np.zeros(size, np.int64)
        follower[: max(0, size - width)] = rank[width:] + 1
        key = rank * (max(size, int(rank.max(initial=0))) + 2) + follower
        order = np.argsort(key, kind="stable")
        steps = np.diff(key[order], prepend=key[order[0]]) != 0
        rank = np.empty(size, np.int64)
        rank[order] = np.cumsum(steps)
        if rank[order[-1]] == size - 1:
            return order
        width *= 2


class FMIndex:
    """Counts and locates phrases of symbols from 1 up in a sequence."""

    def __init__(self, symbols: np.ndarray):
        symbols = np.append(symbols, 0)
        suffixes = sort_suffixes(symbols)
        last = symbols[suffixes - 1]
        self.size = len(symbols)
        self.before = np.concatenate([[0], np.cumsum(np.bincount(symbols))])
        self.levels, self.zeros = [], []
        for bit in reversed(range(max(1, int(symbols.max()).bit_length()))):
            ones = (last >> bit) & 1
            self.levels.append(np.concatenate([[0], np.cumsum(ones)]))
            self.zeros.append(len(ones) - int(ones.sum()))
            last = np.concatenate([last[ones == 0], last[ones == 1]])
        self.is_sampled = suffixes % SAMPLED == 0
        self.sample_rank = np.cumsum(self.is_sampled) - 1
        self.samples = suffixes[self.is_sampled]

    def rank(self, symbol: np.ndarray, row: np.ndarray) -> np.ndarray:
        """How often the symbol stands in the last column above the row."""
        start = np.zeros_like(row)
        for level, (ones, zeros) in enumerate(zip(self.levels, self.zeros)):
            bit = (symbol >> (len(self.levels) - 1 - level)) & 1
            row = np.where(bit, zeros + ones[row], row - ones[row])
            start = np.where(bit, zeros + ones[start], start - ones[start])
        return row - start

    def search(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For phrases of one length, the range of suffixes that begin with each."""
        low, high = np.zeros(len(phrases), np.int64), np.full(len(phrases), self.size, np.int64)
        live = np.arange(len(phrases))
        for symbol in phrases.T[::-1]:
            known = symbol[live] < len(self.before) - 1
            high[live[~known]] = low[live[~known]]
            live = live[known]
            here = symbol[live]
            low[live] = self.before[here] + self.rank(here, low[live])
            high[live] = self.before[here] + self.rank(here, high[live])
            live = live[high[live] > low[live]]
        return low, np.maximum(low, high)

    def step_back(self, row: np.ndarray) -> np.ndarray:
        """The row of the suffix that is one symbol longer."""
        start, symbol = np.zeros_like(row), np.zeros_like(row)
        for ones, zeros in zip(self.levels, self.zeros):
            bit = ones[row + 1] - ones[row]
            row = np.where(bit, zeros + ones[row], row - ones[row])
            start = np.where(bit, zeros + ones[start], start - ones[start])
            symbol = symbol * 2 + bit
        return self.before[symbol] + row - start

    def locate(self, row: np.ndarray) -> np.ndarray:
        row, steps = row.copy(), np.zeros(len(row), np.int64)
        while len(walking := np.flatnonzero(~self.is_sampled[row])):
            row[walking] = self.step_back(row[walking])
            steps[walking] += 1
        return self.samples[self.sample_rank[row]] + steps


def cut_phrases(item_ids: list[int | None], texts: list[str | None], length: int) -> Phrases:
    """Every window of so many consecutive words, each once; an item of fewer words is one window."""
    words = split_words(pa.array(texts, pa.string()))
    vocabulary, symbols = np.unique(words.hashes, return_inverse=True)
    hashes, first = join_words(words, length)
    item = np.repeat(np.arange(len(texts)), np.diff(first))
    begin = words.first[item] + np.arange(len(hashes)) - first[item]
    width = np.minimum(np.diff(words.first), length)[item]
    ids = np.array([-1 if i is None else i for i in item_ids], np.int64)
    windows = {}
    for size in np.unique(width).tolist():
        rows = np.flatnonzero(width == size)
        _, one, window = np.unique(hashes[rows], return_index=True, return_inverse=True)
        pairs = np.unique(np.stack([window, ids[item[rows]]], 1), axis=0)
        spelled = symbols[begin[rows[one]][:, None] + np.arange(size)] + SEPARATOR + 1
        windows[size] = spelled, np.searchsorted(pairs[:, 0], np.arange(len(one) + 1)), pairs[:, 1]
    return Phrases(vocabulary, windows)


def spread(begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    """The numbers of all ranges from begin to end, one range after the other."""
    many = end - begin
    return np.repeat(begin - np.cumsum(many) + many, many) + np.arange(many.sum())


class Findings(NamedTuple):
    """Words by document; for each hit run of words its document, first and last word, and byte range;
    (document, item) pairs."""

    n_words: np.ndarray
    n_hit: np.ndarray
    run_document: np.ndarray
    run_first: np.ndarray
    run_last: np.ndarray
    run_start: np.ndarray
    run_end: np.ndarray
    pairs: np.ndarray


def search_texts(texts: pa.Array, phrases: Phrases, earlier: pa.Array | None = None) -> Findings:
    """Index the texts as one shard and look up all phrases. ``earlier`` has, for each text, what
    other phrases have hit; both are put together."""
    words = split_words(texts)
    counts = np.diff(words.first)
    depth = np.zeros(len(words.hashes) + 1, np.int64)
    pairs = np.empty((0, 2), np.int64)
    document = words.documents()
    if earlier is not None:
        for number, known in enumerate(earlier.to_pylist()):
            for run in known["runs"]:
                depth[words.first[number] + run["first"]] += 1
                depth[words.first[number] + run["last"] + 1] -= 1
            pairs = np.concatenate([pairs, np.array([(number, item) for item in known["items"]], np.int64).reshape(-1, 2)])
    hit = np.cumsum(depth[:-1]) > 0
    if phrases.windows and len(hit):
        places, symbols = _worth_indexing(words.hashes, document, phrases)
        if len(places):
            index, found = FMIndex(symbols), [pairs]
            for width, (windows, first, items) in phrases.windows.items():
                low, high = index.search(windows)
                at = places[index.locate(spread(low, high))]
                depth = np.zeros(len(hit) + 1, np.int64)
                np.add.at(depth, at, 1)
                np.add.at(depth, at + width, -1)
                hit |= np.cumsum(depth[:-1]) > 0
                here = np.unique(np.stack([document[at], np.repeat(np.arange(len(windows)), high - low)], 1), axis=0)
                begin, end = first[here[:, 1]], first[here[:, 1] + 1]
                found.append(np.stack([np.repeat(here[:, 0], end - begin), items[spread(begin, end)]], 1))
            pairs = np.unique(np.concatenate(found), axis=0)
    edge = np.diff(np.where(hit, document + 1, 0), prepend=0, append=0) != 0
    begins = np.flatnonzero(edge[:-1] & hit)
    ends = np.flatnonzero(edge[1:] & hit)
    return Findings(
        counts,
        np.bincount(document[hit], minlength=len(counts)),
        document[begins],
        begins - words.first[document[begins]],
        ends - words.first[document[begins]],
        words.starts[begins] - words.offsets[document[begins]],
        words.ends[ends] - words.offsets[document[begins]],
        pairs,
    )


def _worth_indexing(hashes: np.ndarray, document: np.ndarray, phrases: Phrases) -> tuple[np.ndarray, np.ndarray]:
    """Places and symbols of the runs of benchmark words that are long enough for some phrase."""
    low_bits = np.zeros(1 << 16, bool)
    low_bits[phrases.vocabulary & np.uint64(0xFFFF)] = True
    maybe = np.flatnonzero(low_bits[hashes & np.uint64(0xFFFF)])
    nearest = np.minimum(np.searchsorted(phrases.vocabulary, hashes[maybe]), len(phrases.vocabulary) - 1)
    known = phrases.vocabulary[nearest] == hashes[maybe]
    places, symbols = maybe[known], nearest[known] + SEPARATOR + 1
    breaks = np.flatnonzero((np.diff(places) != 1) | (np.diff(document[places]) != 0)) + 1
    bounds = np.concatenate([[0], breaks, [len(places)]])
    lengths = np.diff(bounds)
    keep = np.repeat(lengths >= min(phrases.windows), lengths)
    if not keep.any():
        return places[:0], symbols[:0]
    run = np.repeat(np.arange(len(lengths)), lengths)[keep]
    places, symbols = places[keep], symbols[keep]
    gaps = np.flatnonzero(np.diff(run)) + 1
    return np.insert(places, gaps, -1), np.insert(symbols, gaps, SEPARATOR)


def _listed(found: Findings, documents: int, begins: np.ndarray, ends: np.ndarray, names: tuple[str, str]) -> tuple[list, list]:
    """The items and the hit runs of each document."""
    items: list[list[int]] = [[] for _ in range(documents)]
    for document, item in found.pairs[found.pairs[:, 1] >= 0].tolist():
        items[document].append(item)
    runs: list[list[dict]] = [[] for _ in range(documents)]
    for document, *run in zip(found.run_document.tolist(), begins.tolist(), ends.tolist()):
        runs[document].append(dict(zip(names, run)))
    return items, runs


def search_in_parts(documents: DataFrame, benchmark: DataFrame, length: int, part_bytes: int) -> tuple[DataFrame, Phrases, str | None]:
    """Bring the benchmark to the tasks in parts of about so many bytes of text, chosen by a hash of the item.

    Documents are searched for all parts but the last, and get a column with what was found. Returns
    them with the last part's phrases and the column's name; with a single part there is none.
    """
    items = benchmark.select(F.col("item_id").cast("long"), F.col("text").cast("string"))
    size = items.select(F.sum(F.octet_length("text"))).first()[0] or 0
    parts, column = max(1, -(-size // part_bytes)), None
    for part in range(parts):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part).collect()
        phrases = cut_phrases([row[0] for row in rows], [row[1] for row in rows], length)
        if part == parts - 1:
            return documents, phrases, column
        if column is None:
            column = "earlier_hits"
            while column in documents.columns:
                column += "_"
            documents = documents.withColumn(column, F.expr(
                "struct(cast(array() as array<struct<first: long, last: long>>) as runs, cast(array() as array<long>) as items)"))

        def search(batches: Iterable[pa.RecordBatch], phrases: Phrases = phrases) -> Iterator[pa.RecordBatch]:
            for block in in_blocks(batches):
                at = block.schema.get_field_index(column)
                found = search_texts(block.column("text").cast(pa.string()), phrases, block.column(at))
                items, runs = _listed(found, block.num_rows, found.run_first, found.run_last, ("first", "last"))
                known = pa.array([{"runs": r, "items": i} for r, i in zip(runs, items)], block.schema.field(at).type)
                yield block.set_column(at, block.schema.field(at), known)

        documents = materialise(documents.mapInArrow(search, documents.schema))
    raise AssertionError("there is always a last part")


def find_benchmark_passages(
    documents: DataFrame, benchmark: DataFrame, length: int = 10, part_bytes: int = 64 << 20
) -> DataFrame:
    """One row for each document: its words, the words inside any benchmark window, the items found.

    Null or empty texts have no words and no hits. An item without an id still marks words, but
    isn't listed. Repeated rows are searched each. removal_spans are merged runs of hit words as byte
    offsets into the UTF-8 text. A benchmark of more than ``part_bytes`` is searched part by part.
    """
    texts = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    texts, phrases, earlier = search_in_parts(texts, benchmark, length, part_bytes)

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in in_blocks(batches):
            found = search_texts(block.column("text"), phrases, block.column(earlier) if earlier else None)
            items, spans = _listed(found, block.num_rows, found.run_start, found.run_end, ("start", "end"))
            digests = [hashlib.sha256(",".join(sorted(map(str, ids))).encode()).hexdigest() for ids in items]
            yield pa.RecordBatch.from_arrays(
                [
                    block.column("doc_id"),
                    pa.array(found.n_words),
                    pa.array(found.n_hit),
                    pa.array([len(ids) for ids in items], pa.int64()),
                    pa.array(digests, pa.string()),
                    pa.array(found.n_hit > 0),
                    pa.array(items, pa.list_(pa.int64())),
                    pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
                ],
                ["doc_id", "n_words", "n_hit", "n_items", "items_sha256", "contaminated", "item_ids", "removal_spans"],
            )

    return texts.mapInArrow(search, FINDINGS)


def cut_benchmark_passages(
    documents: DataFrame, benchmark: DataFrame, length: int = 10, part_bytes: int = 64 << 20
) -> DataFrame:
    """The documents without the runs of words that stand in benchmark windows.

    A document left without any word goes; all others keep every column, with n_chars counted anew
    where it exists. Documents without hits come back unchanged, empty and repeated ones too.
    """
    schema = documents.schema
    documents, phrases, earlier = search_in_parts(documents, benchmark, length, part_bytes)

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in in_blocks(batches):
            found = search_texts(block.column("text"), phrases, block.column(earlier) if earlier else None)
            block = block.drop_columns([earlier]) if earlier else block
            if len(found.run_document):
                texts = block.column("text").to_pylist()
                begins = np.flatnonzero(np.diff(found.run_document, prepend=-1))
                for begin, end in zip(begins, np.append(begins[1:], len(found.run_document))):
                    document = found.run_document[begin]
                    text, kept, at = texts[document].encode(), [], 0
                    for run in range(begin, end):
                        kept.append(text[at : found.run_start[run]])
                        at = found.run_end[run]
                    texts[document] = b"".join([*kept, text[at:]]).decode()
                block = replace_texts(block, texts)
                block = block.filter(pa.array((found.n_hit == 0) | (found.n_hit < found.n_words)))
            yield block

    return documents.mapInArrow(cut, schema)


def replace_texts(block: pa.RecordBatch, texts: list[str | None]) -> pa.RecordBatch:
    """Put new texts in place of the old, and their lengths in n_chars if that column exists."""
    at = block.schema.get_field_index("text")
    block = block.set_column(at, block.schema.field(at), pa.array(texts, block.schema.field(at).type))
    counted = block.schema.get_field_index("n_chars")
    if counted >= 0:
        field = block.schema.field(counted)
        lengths = pa.array([None if text is None else len(text) for text in texts], pa.int64())
        block = block.set_column(counted, field, lengths.cast(field.type))
    return block
