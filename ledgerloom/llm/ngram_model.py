"""Score texts by an n-gram model kept in Elias-Fano tries, one for each shard of the word pairs.

Documents become blocks of word numbers. A block sends each shard the distinct words and word pairs
that it holds, with their counts in its training documents. The shard adds the counts of all blocks,
keeps the pairs in a trie of two levels, and answers each block, which then scores its documents.
So neither the model nor a frequent word ever meets in one place: pairs are dealt out by both words.
"""

from __future__ import annotations

import tempfile
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.near_copies import single_groups
from ledgerloom.llm.words import NOT_SPACE, in_blocks, mix, split_words
from ledgerloom.operators.materialise import materialise

BLOCK_TEXT = 12 << 20
SHARD_TOKENS = 4_000_000
END = np.uint64(1)
PRIOR = 20.0
STRETCH = 4096
OPEN_CONTEXTS = 1 << 16
NO_ID = np.iinfo(np.int64).min
BLOCK = "block long, doc_ids binary, lengths binary, trains binary, vocabulary binary, tokens binary, n_tokens long, n_training long"


def _pack(column: np.ndarray) -> bytes:
    return pa.compress(column.tobytes(), "zstd", asbytes=True)


def _unpack(packed: bytes, kind: type, size: int) -> np.ndarray:
    return np.frombuffer(pa.decompress(packed, size * np.dtype(kind).itemsize, "zstd"), kind)


class EliasFano:
    """A rising sequence as its lower bytes and, for the rest, one bit for each value and step."""

    def __init__(self, values: np.ndarray):
        values = values.astype(np.uint64)
        top = int(values[-1]) if len(values) else 0
        spare = max(1, top // max(1, len(values))).bit_length()
        self.size, self.shift = len(values), next(bits for bits in (8, 16, 32, 64) if spare <= bits or bits == 64) % 64
        self.low = values.astype(f"u{(self.shift or 64) // 8}")
        steps = np.zeros((top >> self.shift if self.shift else 0) + len(values) + 1, bool)
        steps[self._high(values) + np.arange(len(values))] = True
        self.high = np.packbits(steps)
        # How many values begin before each stretch of the upper bits.
        self.before = np.append(0, np.cumsum(np.add.reduceat(np.bitwise_count(self.high), np.arange(0, len(self.high), STRETCH), dtype=np.int64)))

    def _high(self, values: np.ndarray) -> np.ndarray:
        return (values >> np.uint64(self.shift)).astype(np.int64) if self.shift else np.zeros(len(values), np.int64)

    def decode(self, begin: int = 0, end: int | None = None) -> np.ndarray:
        """The values from one number to another; only their stretch of bits is unpacked."""
        end = self.size if end is None else end
        if begin == end:
            return np.empty(0, np.uint64)
        first, last = np.searchsorted(self.before, [begin, end - 1], "right") - 1
        ones = np.flatnonzero(np.unpackbits(self.high[first * STRETCH : (last + 1) * STRETCH])) + first * STRETCH * 8
        ones = ones[begin - self.before[first] : end - self.before[first]] - np.arange(begin, end)
        return (ones.astype(np.uint64) << np.uint64(self.shift)) | self.low[begin:end]


def quantise(counts: np.ndarray) -> np.ndarray:
    """Two bytes for a count of any size: exact up to 64, then in sixteen steps for each doubling."""
    return np.where(counts <= 64, counts, 64 + np.rint(16 * np.log2(np.maximum(counts, 64) / 64))).astype(np.uint16)


def restore(codes: np.ndarray) -> np.ndarray:
    codes = codes.astype(float)
    return np.where(codes <= 64, codes, 64 * 2 ** ((codes - 64) / 16))


def pack_codes(codes: np.ndarray) -> bytes:
    """All lower bytes, then all upper ones, which are nearly always zero and take no room."""
    return _pack(codes.view(np.uint8).reshape(-1, 2).T)


def unpack_codes(packed: bytes, size: int) -> np.ndarray:
    lower, upper = _unpack(packed, np.uint8, 2 * size).reshape(2, size)
    return lower + upper.astype(np.uint16) * np.uint16(256)


class PairTrie:
    """Contexts, rising pointers to their followers, the followers and their quantised counts.

    Followers restart at each context; adding the last value of the context before makes them one
    rising sequence, in which a follower is found by a successor search relative to its context.
    All levels lie in one file without a name that is mapped into memory and goes with the trie.
    """

    def __init__(self, contexts: np.ndarray, followers: np.ndarray, counts: np.ndarray):
        """Distinct pairs in order of context, then follower."""
        first = np.flatnonzero(np.diff(contexts, prepend=~contexts[:1]) != 0)
        bounds = np.append(first, len(contexts))
        base = np.concatenate([[0], np.cumsum(followers[bounds[1:] - 1].astype(np.uint64) + np.uint64(1))]).astype(np.uint64)
        rising = followers.astype(np.uint64) + np.repeat(base[:-1], np.diff(bounds))
        self.pointers, self.followers = EliasFano(bounds), EliasFano(rising)
        levels = [contexts[first], self.pointers.low, self.pointers.high, self.followers.low, self.followers.high, quantise(counts)]
        with tempfile.TemporaryFile() as file:
            places = []
            for level in levels:
                file.write(bytes(-file.tell() % 8))
                places.append(file.tell())
                file.write(level.tobytes())
            file.write(b"\0")
            file.flush()
            mapped = np.memmap(file, np.uint8, "r")
        levels = [mapped[at : at + level.nbytes].view(level.dtype) for at, level in zip(places, levels)]
        self.contexts, self.pointers.low, self.pointers.high, self.followers.low, self.followers.high, self.counts = levels

    def look_up(self, contexts: np.ndarray, followers: np.ndarray) -> np.ndarray:
        """Quantised counts of many pairs at once; zero for pairs that it hasn't. The levels stay
        packed: they are opened for some contexts at a time."""
        codes = np.zeros(len(contexts), np.uint16)
        if not len(self.contexts):
            return codes
        at = np.minimum(np.searchsorted(self.contexts, contexts), len(self.contexts) - 1)
        order = np.argsort(at, kind="stable")
        order = order[self.contexts[at[order]] == contexts[order]]
        for low in range(0, len(self.contexts), OPEN_CONTEXTS):
            high = min(low + OPEN_CONTEXTS, len(self.contexts))
            asked = order[slice(*np.searchsorted(at[order], [low, high]))]
            if not len(asked):
                continue
            bounds = self.pointers.decode(low, high + 1).astype(np.int64)
            begin = bounds[0] - (low > 0)  # the value before tells where the first context's followers start
            rising = self.followers.decode(begin, bounds[-1])
            base = np.zeros(high - low, np.uint64)
            base[low == 0 :] = rising[bounds[low == 0 : -1] - 1 - begin] + np.uint64(1)
            context = at[asked] - low
            wanted = base[context] + followers[asked]
            successor = np.minimum(np.searchsorted(rising, wanted), len(rising) - 1)
            found = (rising[successor] == wanted) & (successor + begin < bounds[context + 1])
            codes[asked[found]] = self.counts[successor[found] + begin]
        return codes


def _read_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number each block's words by the order of their hashes; every text ends with an end token."""
    number = TaskContext.get().partitionId() << 32
    for block in in_blocks(batches, most=BLOCK_TEXT):
        words = split_words(block.column("text"), NOT_SPACE)
        lengths = np.diff(words.first) + 1
        hashes = np.insert(words.hashes, words.first[1:], END)
        vocabulary, tokens = np.unique(hashes, return_inverse=True)
        trains = block.column("trains").to_numpy(zero_copy_only=False).astype(bool)
        columns = [block.column("doc_id").fill_null(NO_ID).to_numpy().tobytes(), lengths.tobytes(), trains.tobytes(), vocabulary.tobytes(), _pack(tokens.astype(np.uint32))]
        yield pa.RecordBatch.from_arrays(
            [pa.array([number]), *(pa.array([column], pa.binary()) for column in columns), pa.array([len(tokens)]), pa.array([int(lengths[trains].sum())])],
            [name.split()[0] for name in BLOCK.split(", ")],
        )
        number += 1


class _Block:
    """A block's words and distinct pairs, each with its shard; pairs are ordered by shard, then by their words."""

    def __init__(self, row: dict, shards: int):
        self.doc_ids, self.lengths = np.frombuffer(row["doc_ids"], np.int64), np.frombuffer(row["lengths"], np.int64)
        self.trains = np.repeat(np.frombuffer(row["trains"], bool), self.lengths)
        self.vocabulary, self.tokens = np.frombuffer(row["vocabulary"], np.uint64), _unpack(row["tokens"], np.uint32, row["n_tokens"]).astype(np.int64)
        self.short = (self.vocabulary >> np.uint64(32)).astype(np.uint32)  # two halves still tell a shard's pairs apart
        self.later = np.ones(len(self.tokens), bool)
        self.later[np.cumsum(self.lengths) - self.lengths] = False
        at = np.flatnonzero(self.later)
        pairs, self.pair_of_token = np.unique(self.tokens[at - 1] * len(self.vocabulary) + self.tokens[at], return_inverse=True)
        self.context, self.word = np.divmod(pairs, len(self.vocabulary))
        self.pair_seen = np.bincount(self.pair_of_token[self.trains[at]], minlength=len(pairs))
        self.word_seen = np.bincount(self.tokens[self.trains], minlength=len(self.vocabulary))
        self.word_order, self.word_bounds = self._deal(self.vocabulary, shards)
        self.pair_order, self.pair_bounds = self._deal(mix(self.vocabulary[self.context] * np.uint64(3) + self.vocabulary[self.word]), shards)

    @staticmethod
    def _deal(hashes: np.ndarray, shards: int) -> tuple[np.ndarray, np.ndarray]:
        shard = ((hashes >> np.uint64(20)) % np.uint64(shards)).astype(np.int32)
        order = np.argsort(shard, kind="stable")
        return order, np.searchsorted(shard[order], np.arange(shards + 1))


def _ask(shards: int):
    def ask(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            block = _Block(row, shards)
            for shard in range(shards):
                words = block.word_order[slice(*block.word_bounds[shard : shard + 2])]
                pairs = block.pair_order[slice(*block.pair_bounds[shard : shard + 2])]
                contexts, sizes = np.unique(block.context[pairs], return_counts=True)
                columns = [
                    block.vocabulary[words].tobytes(), _pack(block.word_seen[words].astype(np.uint32)), block.short[contexts].tobytes(),
                    _pack(sizes.astype(np.uint32)), block.short[block.word[pairs]].tobytes(), _pack(block.pair_seen[pairs].astype(np.uint32)),
                ]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([shard], pa.int32()), pa.array([row["block"]]), *(pa.array([column], pa.binary()) for column in columns)],
                    ["shard", "block", "words", "word_seen", "contexts", "sizes", "followers", "pair_seen"],
                )

    return ask


def _answer(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add up what all blocks saw of a shard's words and pairs, and tell each block the totals."""
    for group in single_groups(batches, "shard"):
        def read(name: str, kind: type) -> list[np.ndarray]:
            return [np.frombuffer(part, kind) for part in group.column(name).to_pylist()]

        def read_packed(name: str, like: list[np.ndarray]) -> np.ndarray:
            return np.concatenate([_unpack(part, np.uint32, len(by)) for part, by in zip(group.column(name).to_pylist(), like)])

        words = read("words", np.uint64)
        known, place = np.unique(np.concatenate(words), return_inverse=True)
        totals = np.bincount(place, read_packed("word_seen", words), minlength=len(known)).astype(np.int64)
        counts = [_pack(part) for part in np.split(totals[place], np.cumsum([len(part) for part in words])[:-1])]
        del words, known, place

        followers = read("followers", np.uint32)
        ends = np.cumsum([len(part) for part in followers])[:-1]
        followers, seen = np.concatenate(followers), read_packed("pair_seen", followers)
        contexts = read("contexts", np.uint32)
        contexts = np.repeat(np.concatenate(contexts), read_packed("sizes", contexts))
        pairs = (contexts[seen > 0].astype(np.uint64) << np.uint64(32)) | followers[seen > 0]
        order = np.argsort(pairs, kind="stable")  # merges the blocks' sorted runs
        pairs, sums = pairs[order], seen[seen > 0][order].astype(np.int64)
        new = np.flatnonzero(np.append(True, pairs[1:] != pairs[:-1])[: len(pairs)])
        sums, pairs = np.add.reduceat(sums, new) if len(new) else sums, pairs[new]
        trie = PairTrie((pairs >> np.uint64(32)).astype(np.uint32), pairs.astype(np.uint32), sums)
        del pairs, order, sums, seen
        codes = [pack_codes(part) for part in np.split(trie.look_up(contexts, followers), ends)]
        first = np.zeros(group.num_rows, np.int64)
        first[0] = np.count_nonzero(totals)
        yield pa.RecordBatch.from_arrays(
            [group.column("block"), group.column("shard"), pa.array(counts, pa.binary()), pa.array(codes, pa.binary()), pa.array(first)],
            ["block", "shard", "word_counts", "pair_codes", "known_words"],
        )


def _score(shards: int, training: int, known: int):
    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            block = _Block(row, shards)
            answers = sorted(row["answers"], key=lambda answer: answer["shard"])
            counts, pairs = np.zeros(len(block.vocabulary)), np.zeros(len(block.context))
            sizes = np.diff(block.word_bounds).tolist()
            counts[block.word_order] = np.concatenate([_unpack(answer["word_counts"], np.int64, size) for answer, size in zip(answers, sizes)])
            sizes = np.diff(block.pair_bounds).tolist()
            pairs[block.pair_order] = np.concatenate([unpack_codes(answer["pair_codes"], size) for answer, size in zip(answers, sizes)])
            pairs = restore(pairs)
            alone = (counts + 1) / (training + known + 1)
            chance = alone[block.tokens]
            base = np.log10(chance)
            together = (pairs + PRIOR * alone[block.word]) / (np.maximum(counts[block.context], pairs) + PRIOR)
            chance[block.later] = together[block.pair_of_token]
            starts = np.cumsum(block.lengths) - block.lengths
            sums = [np.add.reduceat(part, starts) for part in ((counts[block.tokens] > 0).astype(np.int64), base, np.log10(chance))]
            yield pa.RecordBatch.from_arrays(
                [pa.array(block.doc_ids, mask=block.doc_ids == NO_ID), pa.array(block.lengths), pa.array(sums[0]), pa.array(np.full(len(starts), training)), pa.array(sums[1]), pa.array(sums[2])],
                ["doc_id", "n_tokens", "n_known", "train_tokens", "base_score", "score"],
            )

    return score


def score_texts(documents: DataFrame, trains: Column) -> DataFrame:
    """Base and model log10 probability of every whole text, learned from the documents that train.

    Words are runs without white space, A-Z taken as a-z, and each text has an end token more; null
    counts as empty. The base is add-one smoothed word frequency. The model mixes a pair's frequency
    with the base as a prior of PRIOR tokens. With no training documents all words are unknown.
    Repeated rows and rows without an id are scored each, and count in training like any other.
    """
    texts = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), F.coalesce(trains, F.lit(False)).alias("trains"))
    blocks = materialise(texts.mapInArrow(_read_blocks, BLOCK))
    tokens, training = blocks.agg(F.coalesce(F.sum("n_tokens"), F.lit(0)), F.coalesce(F.sum("n_training"), F.lit(0))).first()
    shards = max(1, -(-tokens // SHARD_TOKENS))
    asked = blocks.mapInArrow(_ask(shards), "shard int, block long, words binary, word_seen binary, contexts binary, sizes binary, followers binary, pair_seen binary")
    answers = materialise(
        asked.repartition("shard").sortWithinPartitions("shard", "block")
        .mapInArrow(_answer, "block long, shard int, word_counts binary, pair_codes binary, known_words long")
    )
    known = answers.agg(F.coalesce(F.sum("known_words"), F.lit(0))).first()[0]
    gathered = answers.groupBy("block").agg(F.collect_list(F.struct("shard", "word_counts", "pair_codes")).alias("answers"))
    return blocks.join(gathered, "block").mapInArrow(
        _score(shards, training, known), "doc_id long, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    )
