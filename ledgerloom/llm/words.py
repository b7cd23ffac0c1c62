"""Words of whole texts as numpy arrays, read straight from Arrow's UTF-8 buffers."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 4 << 20
HASH_BYTES = 1 << 20
LETTERS_AND_DIGITS = np.array([chr(b).isalnum() and b < 128 or b >= 128 for b in range(256)])
LETTERS = np.array([chr(b).isalpha() and b < 128 or b >= 128 for b in range(256)])
NOT_SPACE = np.array([b not in b" \t\n\v\f\r" for b in range(256)])
_SMALL = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)

_MULTIPLIER = 0x9E3779B97F4A7C15


def _powers(factor: int, count: int) -> np.ndarray:
    powers = np.full(count, factor, np.uint64)
    powers[0] = 1
    return np.multiply.accumulate(powers)


def _byte_codes() -> np.ndarray:
    """One random number for each byte, the same for a capital letter A-Z and its small one."""
    codes = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)
    codes[65:91] = codes[97:123]
    return codes


_CODES = _byte_codes()
_TABLES: dict[str, np.ndarray] = {}


class Words(NamedTuple):
    """hashes, starts and ends (byte offsets into data) by word; word i of document d has
    first[d] <= i < first[d + 1]; document d is data[offsets[d]:offsets[d + 1]]."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray
    data: np.ndarray
    offsets: np.ndarray

    def documents(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts' UTF-8 bytes end to end, and where each begins; null counts as empty."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if not len(texts) or offsets[-1] == offsets[0]:
        return np.empty(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def in_blocks(
    batches: Iterable[pa.RecordBatch], column: str = "text", most: int = BLOCK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Cut batches so that a block holds at most so many bytes of text, or one longer text."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        total, begin = np.cumsum(sizes), 0
        while begin < batch.num_rows:
            before = total[begin - 1] if begin else 0
            end = max(begin + 1, int(np.searchsorted(total, before + most, "right")))
            yield batch.slice(begin, end - begin)
            begin = end


def hash_ranges(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of data[start:end] for ascending ranges that don't overlap."""
    hashes, at = np.empty(len(starts), np.uint64), 0
    while at < len(starts):
        until = max(at + 1, int(np.searchsorted(ends, starts[at] + HASH_BYTES, "right")))
        low, high = starts[at], ends[until - 1]
        if len(_TABLES.get("up", ())) <= high - low:
            size = max(HASH_BYTES, int(high - low)) + 1
            _TABLES["up"] = _powers(_MULTIPLIER, size)
            _TABLES["down"] = _powers(pow(_MULTIPLIER, -1, 1 << 64), size)
        sums = np.zeros(high - low + 1, np.uint64)
        np.cumsum(_CODES[data[low:high]] * _TABLES["up"][: high - low], out=sums[1:])
        begin = starts[at:until] - low
        hashes[at:until] = (sums[ends[at:until] - low] - sums[begin]) * _TABLES["down"][begin]
        at = until
    return mix(hashes)


def mix(hashes: np.ndarray) -> np.ndarray:
    hashes = (hashes ^ (hashes >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return hashes ^ (hashes >> np.uint64(29))


def word_edges(data: np.ndarray, offsets: np.ndarray, word_bytes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the runs of word bytes begin and end; the edge of a text ends a run."""
    inside = word_bytes[data]
    begins, finishes = inside.copy(), inside.copy()
    if len(data):
        begins[1:] &= ~inside[:-1]
        finishes[:-1] &= ~inside[1:]
        edges = offsets[(offsets > 0) & (offsets < len(data))]
        begins[edges] = inside[edges]
        finishes[edges - 1] = inside[edges - 1]
    return np.flatnonzero(begins), np.flatnonzero(finishes) + 1


def split_words(texts: pa.Array, word_bytes: np.ndarray = LETTERS_AND_DIGITS) -> Words:
    """The runs of word bytes in every text, with A-Z taken as a-z in their hashes."""
    data, offsets = text_bytes(texts)
    starts, ends = word_edges(data, offsets, word_bytes)
    return Words(hash_ranges(data, starts, ends), starts, ends, np.searchsorted(starts, offsets), data, offsets)


def number_words(
    texts: pa.Array, word_bytes: np.ndarray, lower: bool = False
) -> tuple[np.ndarray, pa.Array, np.ndarray]:
    """A number for each word, the same for equal words; the distinct words by number; and where
    each text's words begin. Words are compared as they are, or with A-Z as a-z if ``lower``."""
    data, offsets = text_bytes(texts)
    starts, ends = word_edges(data, offsets, word_bytes)
    letters = data[word_bytes[data]]
    if lower:
        letters = _SMALL[letters]
    bounds = np.concatenate([[0], np.cumsum(ends - starts)]).astype(np.int64)
    words = pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(bounds), pa.py_buffer(letters)).dictionary_encode()
    return words.indices.to_numpy(), words.dictionary, np.searchsorted(starts, offsets)


def join_words(words: Words, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of so many words, and where each document's runs begin.
    A text of fewer words, but not none, is one run."""
    counts = np.diff(words.first)
    runs = np.where(counts >= length, counts - length + 1, np.minimum(counts, 1))
    first = np.concatenate([[0], np.cumsum(runs)])
    at = np.arange(first[-1]) + np.repeat(words.first[:-1] - first[:-1], runs)
    stop = np.repeat(words.first[1:], runs)
    hashes = np.zeros(len(at), np.uint64)
    for step in range(length):
        there = at + step
        word = np.where(there < stop, words.hashes[np.minimum(there, len(words.hashes) - 1)], np.uint64(0)) if len(at) else hashes
        hashes = hashes * np.uint64(_MULTIPLIER) + word
    return mix(hashes), first
