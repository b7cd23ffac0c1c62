"""Remove passages that occur more than once in a corpus, by a distributed merge sort of suffixes.

Every passage of the given length holds an anchor: its piece with the smallest hash, which stands at
the same offset in equal passages. Only suffixes that begin at an anchor whose piece occurs again are
sorted. Tasks send each other sorted, front-coded runs of them. A loser tree merges the runs and knows
how much each candidate shares with the last suffix that it gave out, so it compares no prefix twice.
Neighbours in the merged order tell how far texts agree to the right of an anchor; the text before
the anchor tells how far they agree to the left.
"""

from __future__ import annotations

from bisect import bisect
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.words import in_blocks, mix, text_bytes

PIECE = 100
ANCHOR_BLOCK = 1 << 20
RUN_BYTES = 64 << 20
CROWD = 50_000
_PLACE_BITS = np.uint64((ANCHOR_BLOCK << 1) - 1)
_CODES = np.random.default_rng(23).integers(1, 1 << 63, 256, dtype=np.uint64)
_POWERS: dict[int, np.ndarray] = {}
_RUNS = ("part int, shared binary, tail_sizes binary, tails binary, left_sizes binary, lefts binary, "
         "context binary, one binary, two binary, place binary")
_SPANS = "one long, two long, start long, end long"


# ---------------------------------------------------------------- anchors

def _powers(factor: int, count: int) -> np.ndarray:
    if len(_POWERS.get(factor, ())) < count:
        powers = np.full(count, factor, np.uint64)
        powers[0] = 1
        _POWERS[factor] = np.multiply.accumulate(powers)
    return _POWERS[factor][:count]


def _piece_hashes(data: np.ndarray) -> np.ndarray:
    """A hash of the PIECE bytes from each place on."""
    factor = 0x9E3779B97F4A7C15
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_CODES[data] * _powers(factor, len(data)), out=sums[1:])
    return mix((sums[PIECE:] - sums[:-PIECE]) * _powers(pow(factor, -1, 1 << 64), len(data) + 1 - PIECE))


def find_anchors(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Anchors of texts that lie end to end: for every ``length`` bytes of a text, its first piece
    with the smallest hash. Returns places in ``data`` and the pieces' hashes."""
    crossing = np.zeros(len(data) + 1, np.int32)  # bytes from which so many reach into another text
    np.add.at(crossing, np.maximum(offsets[:-1], offsets[1:] - length + 1), 1)
    np.add.at(crossing, offsets[1:], -1)
    inside = np.cumsum(crossing[:-1]) == 0
    width, found, hashed = length - PIECE + 1, [np.empty(0, np.int64)], [np.empty(0, np.int64)]
    for begin in range(0, len(data) - length + 1, ANCHOR_BLOCK):
        hashes = _piece_hashes(data[begin : begin + ANCHOR_BLOCK + length - 1])
        order = np.full(-(-len(hashes) // width) * width, np.iinfo(np.uint64).max, np.uint64)
        order[: len(hashes)] = hashes & ~_PLACE_BITS | np.arange(len(hashes), dtype=np.uint64)
        order = order.reshape(-1, width)
        to_here = np.minimum.accumulate(order, axis=1).ravel()
        from_here = np.minimum.accumulate(order[:, ::-1], axis=1)[:, ::-1].ravel()
        windows = len(hashes) - width + 1
        least = np.minimum(from_here[:windows], to_here[width - 1 : width - 1 + windows])[inside[begin : begin + windows]]
        changes = np.ones(len(least), bool)
        changes[1:] = least[1:] != least[:-1]
        place = np.unique((least[changes] & _PLACE_BITS).astype(np.int64))
        found.append(place + begin)
        hashed.append(hashes[place].view(np.int64))
    place, first = np.unique(np.concatenate(found), return_index=True)
    return place, np.concatenate(hashed)[first]


# ---------------------------------------------------------------- sorted runs

def agree(a: bytes, b: bytes, known: int = 0) -> int:
    """Length of the common prefix, of which ``known`` bytes needn't be compared."""
    size = min(len(a), len(b))
    a, b = a[known:size], b[known:size]
    if a == b:
        return size
    return size - ((int.from_bytes(a) ^ int.from_bytes(b)).bit_length() + 7) // 8


class Run:
    """A sorted run of suffixes, each with the length of the prefix that it shares with the one before."""

    def __init__(self, shared: Sequence[int], tails: Iterable[bytes]):
        self.shared, self.suffixes, last = shared, [], b""
        for same, tail in zip(shared, tails):
            last = last[:same] + tail
            self.suffixes.append(last)


def merge_runs(runs: list[Run]) -> Iterator[tuple[int, int, int]]:
    """Merge sorted runs. Gives for each suffix its run, its number there, and the length of the
    prefix that it shares with the suffix given before it."""
    size = max(1, len(runs))
    at = [0] * size
    heads = [run.suffixes[0] if run.suffixes else None for run in runs]
    known = [0] * size  # shared with the suffix given last

    def beats(a: int, b: int) -> bool:
        if heads[a] is None or heads[b] is None:
            return heads[b] is None
        if known[a] != known[b]:
            return known[a] > known[b]
        one, other = heads[a], heads[b]
        same = agree(one, other, known[a])
        first = same == len(one) or same < len(other) and one[same] < other[same]
        known[b if first else a] = same
        return first

    losers = [0] * size

    def play(node: int) -> int:
        if node >= size:
            return node - size
        a, b = play(2 * node), play(2 * node + 1)
        winner, losers[node] = (a, b) if beats(a, b) else (b, a)
        return winner

    winner = play(1) if runs else 0
    while runs and heads[winner] is not None:
        run = runs[winner]
        yield winner, at[winner], known[winner]
        at[winner] += 1
        if at[winner] < len(run.suffixes):
            heads[winner], known[winner] = run.suffixes[at[winner]], run.shared[at[winner]]
        else:
            heads[winner] = None
        node = (winner + size) // 2
        while node:
            if beats(losers[node], winner):
                winner, losers[node] = losers[node], winner
            node //= 2


def furthest(lefts: list[bytes], shared: list[int], length: int) -> tuple[list[int], list[int]]:
    """For anchors in the order of their suffixes, how far a repeated passage of ``length`` bytes
    reaches to the left and to the right; 0 where there is none.

    ``lefts`` are the texts before the anchors, read backwards; ``shared`` is what each suffix shares
    with the one before it. Anchors are joined to groups from the longest shared prefix down. As a
    smaller group joins a larger one, each of its members meets its neighbours by left text only:
    any other member shares no more with it on either side.
    """
    left, right = [0] * len(lefts), [0] * len(lefts)
    by_left = sorted(range(len(lefts)), key=lefts.__getitem__)
    rank = [0] * len(lefts)
    for number, member in enumerate(by_left):
        rank[member] = number
    group, ranks = list(range(len(lefts))), [[number] for number in rank]

    def group_of(member: int) -> int:
        while group[member] != member:
            group[member] = member = group[group[member]]
        return member

    for member in sorted(range(1, len(lefts)), key=lambda member: -shared[member]):
        large, small = group_of(member - 1), group_of(member)
        if len(ranks[large]) < len(ranks[small]):
            large, small = small, large
        group[small], after = large, shared[member]
        for number in ranks[small]:
            place = bisect(ranks[large], number)
            for other in ranks[large][max(0, place - 1) : place + 1]:
                a, b = by_left[number], by_left[other]
                before = agree(lefts[a], lefts[b])
                if before + after >= length:
                    left[a], left[b] = max(left[a], before), max(left[b], before)
                    right[a], right[b] = max(right[a], after), max(right[b], after)
            ranks[large].insert(place, number)
        ranks[small] = []
    return left, right


# ---------------------------------------------------------------- tasks

def _anchor_rows(length: int):
    def find(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in in_blocks(batches, most=ANCHOR_BLOCK):
            data, offsets = text_bytes(block.column("text"))
            place, piece = find_anchors(data, offsets, length)
            text = np.searchsorted(offsets, place, "right") - 1
            yield pa.RecordBatch.from_arrays(
                [pa.array(piece), block.column("one").take(pa.array(text)), pa.array(place - offsets[text])], ["piece", "one", "place"])

    return find


def _in_texts(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[int, int, bytes, np.ndarray, np.ndarray]]:
    """Keys, text and anchors of each row. Of rows with the same text in a row, two are enough to
    show that it is repeated."""
    last, times = None, 0
    for batch in batches:
        for one, two, text, anchors in zip(*(batch.column(name) for name in ("one", "two", "text", "anchors"))):
            times = times + 1 if last == (one, two) else 1
            last = one, two
            if times <= 2:
                yield one.as_py(), two.as_py(), text.as_py().encode(), anchors.values.field("place").to_numpy(), anchors.values.field("piece").to_numpy()


def _send_runs(length: int, parts: int):
    """Sorted, front-coded runs of anchored suffixes, one for each part. A part gets all suffixes with the same first piece."""
    reach = length - PIECE

    def message(part: int, contexts: list[tuple[bytes, bytes]], owners: list[list[tuple[int, int, int]]]) -> pa.RecordBatch:
        order = sorted(range(len(contexts)), key=contexts.__getitem__)
        shared, tails, last = [], [], b""
        for number in order:
            suffix = contexts[number][0]
            shared.append(agree(last, suffix))
            tails.append(suffix[shared[-1] :])
            last = suffix
        lefts = [contexts[number][1] for number in order]
        flat = np.array([(context, *owner) for context, number in enumerate(order) for owner in owners[number]], np.int64)
        pack = lambda texts: pa.compress(b"".join(texts), "zstd", asbytes=True)
        sizes = lambda texts: np.fromiter(map(len, texts), np.int32, len(texts)).tobytes()
        values = [np.array(shared, np.int32).tobytes(), sizes(tails), pack(tails), sizes(lefts), pack(lefts), *(np.ascontiguousarray(c).tobytes() for c in flat.T)]
        names = [field.split()[0] for field in _RUNS.split(", ")]
        return pa.RecordBatch.from_arrays([pa.array([part], pa.int32()), *(pa.array([v], pa.binary()) for v in values)], names)

    def send(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, dict[tuple[bytes, bytes], list[tuple[int, int, int]]]] = {}
        size = 0
        for one, two, text, places, pieces in _in_texts(batches):
            for place, part in zip(places.tolist(), (pieces % parts).tolist()):
                context = text[place : place + length], text[max(0, place - reach) : place][::-1]
                owners = held.setdefault(part, {}).setdefault(context, [])
                size += 0 if owners else 2 * length
                size += 100
                owners.append((one, two, place))
            if size > RUN_BYTES:
                for part, contexts in held.items():
                    yield message(part, list(contexts), list(contexts.values()))
                held, size = {}, 0
        for part, contexts in held.items():
            yield message(part, list(contexts), list(contexts.values()))

    return send


def _merge_parts(length: int):
    """Merge a part's runs and give the repeated stretch around each anchor."""

    def cut(packed: bytes, sizes: bytes) -> list[bytes]:
        ends = np.cumsum(np.frombuffer(sizes, np.int32)).tolist()
        data = pa.decompress(packed, ends[-1], "zstd", asbytes=True)
        return [data[begin:end] for begin, end in zip([0, *ends], ends)]

    def merge(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        runs, lefts, owners, bounds = [], [], [], []
        for row in (row for batch in batches for row in batch.to_pylist()):
            runs.append(Run(np.frombuffer(row["shared"], np.int32).tolist(), cut(row["tails"], row["tail_sizes"])))
            lefts.append(cut(row["lefts"], row["left_sizes"]))
            context = np.frombuffer(row["context"], np.int64)
            bounds.append(np.searchsorted(context, np.arange(len(lefts[-1]) + 1)).tolist())
            owners.append(np.stack([np.frombuffer(row[name], np.int64) for name in ("one", "two", "place")], 1))

        found: list[np.ndarray] = []

        def finish(group: list[tuple[int, int]], shared: list[int]) -> None:
            before = [lefts[run][number] for run, number in group]
            left, right = furthest(before, shared, length)
            for i, (run, number) in enumerate(group):
                own = owners[run][bounds[run][number] : bounds[run][number + 1]]
                if len(own) > 1 and len(before[i]) + len(runs[run].suffixes[number]) >= length:
                    left[i], right[i] = len(before[i]), len(runs[run].suffixes[number])
                if right[i]:
                    found.append(np.column_stack([own[:, :2], own[:, 2] - left[i], own[:, 2] + right[i]]))

        group: list[tuple[int, int]] = []
        shared: list[int] = []
        for run, number, same in merge_runs(runs):
            if group and same < PIECE:
                finish(group, shared)
                group, shared = [], []
            group.append((run, number))
            shared.append(same)
        if group:
            finish(group, shared)
        spans = np.concatenate([np.empty((0, 4), np.int64), *found])
        for begin in range(0, len(spans), 100_000):
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in spans[begin : begin + 100_000].T], ["one", "two", "start", "end"])

    return merge


def _crowded_windows(length: int):
    """Digests of all passages that hold a crowded piece, to be counted instead of sorted."""

    def find(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for one, two, text, places, _ in _in_texts(batches):
            view, last = memoryview(text), len(text) - length
            starts = sorted({s for place in places.tolist() for s in range(max(0, place + PIECE - length), min(place, last) + 1)})
            digests = [xxhash.xxh3_128_digest(view[s : s + length]) for s in starts]
            yield pa.RecordBatch.from_arrays(
                [pa.array(digests, pa.binary()), pa.array([one] * len(starts), pa.int64()), pa.array([two] * len(starts), pa.int64()), pa.array(starts, pa.int64())],
                ["digest", "one", "two", "start"])

    return find


# ---------------------------------------------------------------- the whole corpus

def repeated_spans(documents: DataFrame, length: int = 400, crowd: int = CROWD) -> DataFrame:
    """Stretches of the distinct texts that repeated passages cover, as byte offsets that may overlap.

    ``documents`` has ``text`` without nulls and its two hashes ``one`` and ``two``. A piece that
    occurs more than ``crowd`` times is not sorted in one task: all passages that hold it are counted
    by their digests, with the same result.
    """
    long_enough = documents.where(F.octet_length("text") >= length)
    anchors = long_enough.select("one", "text").mapInArrow(_anchor_rows(length), "piece long, one long, place long")
    repeated = anchors.groupBy("piece").count().where("count > 1")
    wanted = anchors.join(repeated, "piece").groupBy("one", (F.col("count") > crowd).alias("crowded")).agg(
        F.collect_set(F.struct("place", "piece")).alias("anchors"))
    placed = lambda crowded: long_enough.join(wanted.where(F.col("crowded") == crowded).drop("crowded"), "one")
    parts = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sorted_spans = placed(False).mapInArrow(_send_runs(length, parts), _RUNS).repartitionById(parts, F.col("part")).mapInArrow(_merge_parts(length), _SPANS)
    windows = placed(True).mapInArrow(_crowded_windows(length), "digest binary, one long, two long, start long")
    common = windows.groupBy("digest").count().where("count > 1").select("digest")
    counted = windows.join(common, "digest", "left_semi").select("one", "two", "start", (F.col("start") + length).alias("end"))
    return sorted_spans.unionByName(counted)


def remove_repeated_passages(documents: DataFrame, length: int = 400, crowd: int = CROWD) -> DataFrame:
    """One row for each document: its bytes, the removed stretches, and the UTF-8 bytes that are left.

    A byte goes if some string of ``length`` bytes that covers it also starts anywhere else, in the
    same text or another; no string reaches over the end of a text. Every row is a document, so rows
    with the same text lose all of it if it is long enough. Null and empty texts have no bytes.
    ``removed`` lists maximal stretches in order. What is left may begin inside a character.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    keyed = documents.select(F.col("doc_id").cast("long"), text.alias("text")).select(
        "doc_id", "text", F.xxhash64("text").alias("one"), F.xxhash64(F.lit(7), "text").alias("two"))
    spans = repeated_spans(keyed.drop("doc_id"), length, crowd).groupBy("one", "two").agg(
        F.sort_array(F.collect_set(F.struct("start", "end"))).alias("spans"))

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        span = pa.struct([("start", pa.int64()), ("end", pa.int64())])
        for block in in_blocks(batches):
            sizes, removed, kept = [], [], []
            for text, spans in zip(block.column("text").to_pylist(), block.column("spans")):
                data, merged, rest, at = text.encode(), [], [], 0
                if spans.is_valid:
                    start, end = (spans.values.field(name).to_numpy() for name in ("start", "end"))
                    reach = np.maximum.accumulate(end)
                    breaks = np.flatnonzero(start[1:] > reach[:-1])
                    merged = list(zip(start[np.append(0, breaks + 1)].tolist(), reach[np.append(breaks, len(end) - 1)].tolist()))
                for start, end in merged:
                    rest.append(data[at:start])
                    at = end
                sizes.append(len(data))
                removed.append([{"start": start, "end": end} for start, end in merged])
                kept.append(b"".join([*rest, data[at:]]))
            yield pa.RecordBatch.from_arrays(
                [block.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(removed, pa.list_(span)), pa.array(kept, pa.binary())],
                ["doc_id", "n_bytes", "removed", "kept"])

    return keyed.join(spans, ["one", "two"], "left").select("doc_id", "text", "spans").mapInArrow(
        cut, "doc_id long, n_bytes long, removed array<struct<start: long, end: long>>, kept binary")
