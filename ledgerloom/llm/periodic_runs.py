"""Stretches of text that repeat the same few words, found on a grammar of the word numbers.

Re-Pair replaces frequent pairs of neighbours by new symbols, round after round, until each text is
one symbol. Equal passages, also those of different texts, then share a symbol. A run that lies in
a symbol's text and crosses the boundary of its two halves is computed once for the symbol, and
carried to every place where the symbol stands. Among what is found, the maximal runs are kept.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.words import NOT_SPACE, in_blocks, number_words

GRAM = 8
PERIODS_AT_ONCE = 1 << 22
RUN = "struct<start: long, length: long, period: long>"
FOUND = f"doc_id long, n_words long, runs array<{RUN}>, strongest {RUN}, collapsed string"


class Grammar(NamedTuple):
    """By symbol: its halves (-1 for a word), length, and one place where its text stands; the
    symbols' numbers at the end of each round; each text's symbol."""

    left: np.ndarray
    right: np.ndarray
    length: np.ndarray
    place: np.ndarray
    rounds: list[int]
    roots: np.ndarray


def _chosen_pairs(key: np.ndarray, count: np.ndarray, joined: np.ndarray) -> np.ndarray:
    """Repeated pairs that are more frequent than both overlapping ones. Of a chain of equal pairs,
    as in a a a a, every second one."""
    order = np.where(joined & (count > 1), count.astype(np.int64) * (len(key) + 1) + key, -1)
    padded = np.concatenate([[-2], order, [-2]])
    chain = np.cumsum(np.diff(order, prepend=-3) != 0) - 1
    begin = np.flatnonzero(np.diff(order, prepend=-3) != 0)
    end = np.append(begin[1:], len(order))
    peak = (padded[begin] < order[begin]) & (padded[end + 1] < order[begin]) & (order[begin] >= 0)
    return np.flatnonzero(peak[chain] & ((np.arange(len(order)) - begin[chain]) % 2 == 0))


def build_grammar(words: np.ndarray, first: np.ndarray) -> Grammar:
    """A grammar of texts that each have a word at least. When few pairs repeat any more,
    neighbours are joined two by two."""
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))
    distinct, place, symbol = np.unique(words, return_index=True, return_inverse=True)
    parts = [(np.full(len(distinct), -1), np.full(len(distinct), -1), np.ones(len(distinct), np.int64), place)]
    start, rounds, frequent = np.arange(len(words)), [len(distinct)], True
    length = np.ones(len(words), np.int64)
    while len(symbol) > len(first) - 1:
        joined = text[:-1] == text[1:]
        pairs, at, key, count = np.unique(
            symbol[:-1] * rounds[-1] + symbol[1:], return_index=True, return_inverse=True, return_counts=True)
        chosen = _chosen_pairs(key, count[key], joined) if frequent else np.empty(0, np.int64)
        if len(chosen) * 10 < len(symbol):
            frequent = False
            begins = np.flatnonzero(np.diff(text, prepend=-1))
            chosen = np.flatnonzero(((np.arange(len(text)) - begins[text]) % 2 == 0)[:-1] & joined)
        new, where, number = np.unique(key[chosen], return_index=True, return_inverse=True)
        parts.append((symbol[chosen[where]], symbol[chosen[where] + 1], (length[chosen] + length[chosen + 1])[where], start[chosen[where]]))
        symbol[chosen] = rounds[-1] + number
        length[chosen] += length[chosen + 1]
        kept = np.ones(len(symbol), bool)
        kept[chosen + 1] = False
        symbol, length, start, text = symbol[kept], length[kept], start[kept], text[kept]
        rounds.append(rounds[-1] + len(new))
    return Grammar(*map(np.concatenate, zip(*parts)), rounds, symbol)


class Passages:
    """Tells how far two places of the same sequence agree, from numbers for its passages of 1, 2, 4 ... words."""

    def __init__(self, words: np.ndarray, longest: int):
        self.levels = [words.astype(np.int64)]
        while 2 << (len(self.levels) - 1) <= longest:
            half, low = 1 << (len(self.levels) - 1), self.levels[-1]
            key = low[:-half] * (int(low.max(initial=0)) + 1) + low[half:]
            self.levels.append(np.unique(key, return_inverse=True)[1])

    def agree(self, one: np.ndarray, other: np.ndarray, most: np.ndarray, step: int) -> np.ndarray:
        """Length of the longest equal passages that begin (step 1) or end before (step -1) the two places."""
        done = np.zeros(len(one), np.int64)
        for level in reversed(range(len(self.levels))):
            size = 1 << level
            live = np.flatnonzero(done + size <= most)
            shift = done[live] if step > 0 else -done[live] - size
            same = self.levels[level][one[live] + shift] == self.levels[level][other[live] + shift]
            done[live[same]] += size
        return done


def runs_of_symbols(words: np.ndarray, grammar: Grammar, least: int, times: int) -> tuple[np.ndarray, np.ndarray]:
    """For the symbols' texts, the runs across the boundary of the halves: symbol and (start, end, period)."""
    passages = Passages(words, int(grammar.length.max(initial=1)))
    grams = passages.levels[min(3, len(passages.levels) - 1)]
    symbols = np.flatnonzero((grammar.left >= 0) & (grammar.length >= least))
    found_symbol, found = [np.empty(0, np.int64)], [np.empty((0, 3), np.int64)]
    periods = grammar.length[symbols] // times
    reach, at = np.cumsum(periods), 0
    while at < len(symbols):
        until = max(at + 1, int(np.searchsorted(reach, reach[at] - periods[at] + PERIODS_AT_ONCE, "right")))
        several = periods[at:until]
        symbol = np.repeat(symbols[at:until], several)
        period = np.arange(len(symbol)) - np.repeat(np.cumsum(several) - several, several) + 1
        low = grammar.place[symbol]
        high, middle = low + grammar.length[symbol], low + grammar.length[grammar.left[symbol]]
        for pivot in (middle, middle - period):  # words a period apart agree from one of these places
            near = np.zeros(len(symbol), bool)
            for begin in (pivot, pivot - GRAM):  # and for eight words after it or before it
                there = np.flatnonzero((begin >= low) & (begin + period + GRAM <= high))
                near[there] |= grams[begin[there]] == grams[begin[there] + period[there]]
            near = np.flatnonzero(near)
            one, other = pivot[near], pivot[near] + period[near]
            start = one - passages.agree(one, other, one - low[near], -1)
            end = other + passages.agree(one, other, high[near] - other, 1)
            long = (end - start >= np.maximum(least, times * period[near])) & (start < middle[near]) & (end > middle[near])
            kept = near[long]
            found_symbol.append(symbol[kept])
            found.append(np.stack([start[long] - low[kept], end[long] - low[kept], period[kept]], 1))
        at = until
    symbol, runs = np.concatenate(found_symbol), np.concatenate(found)
    order = np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0], symbol))  # of equal stretches, the smallest period
    symbol, runs = symbol[order], runs[order]
    new = np.ones(len(symbol), bool)
    new[1:] = (np.diff(symbol) != 0) | (np.diff(runs[:, :2], axis=0) != 0).any(axis=1)
    return symbol[new], runs[new]


def find_runs(words: np.ndarray, first: np.ndarray, least: int = 24, times: int = 3) -> tuple[np.ndarray, np.ndarray]:
    """All maximal runs of the texts: the text, and (start, end, period) by start and then period."""
    grammar = build_grammar(words, first)
    symbol, runs = runs_of_symbols(words, grammar, least, times)
    inside = np.zeros(len(grammar.left), bool)
    inside[symbol] = True
    for begin, end in zip(grammar.rounds, grammar.rounds[1:]):
        inside[begin:end] |= inside[grammar.left[begin:end]] | inside[grammar.right[begin:end]]
    text, here, start = np.arange(len(first) - 1), grammar.roots, np.zeros(len(first) - 1, np.int64)
    texts, placed = [np.empty(0, np.int64)], [np.empty((0, 3), np.int64)]
    while len(here):
        going = inside[here]
        text, here, start = text[going], here[going], start[going]
        low, high = np.searchsorted(symbol, here), np.searchsorted(symbol, here, "right")
        many = high - low
        row = np.repeat(low - np.cumsum(many) + many, many) + np.arange(many.sum())
        texts.append(np.repeat(text, many))
        placed.append(runs[row] + np.repeat(start, many)[:, None] * np.array([1, 1, 0]))
        split = grammar.left[here] >= 0
        text, here, start = text[split], here[split], start[split]
        left, right = grammar.left[here], grammar.right[here]
        text, start, here = np.tile(text, 2), np.concatenate([start, start + grammar.length[left]]), np.concatenate([left, right])
    return _maximal(np.concatenate(texts), np.concatenate(placed))


def _maximal(text: np.ndarray, runs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The runs that lie in no other run of the same text and period."""
    order = np.lexsort((-runs[:, 1], runs[:, 0], runs[:, 2], text))
    text, runs = text[order], runs[order]
    if not len(text):
        return text, runs
    group = np.cumsum((np.diff(text, prepend=-1) != 0) | (np.diff(runs[:, 2], prepend=-1) != 0))
    reach = np.maximum.accumulate(group * (int(runs[:, 1].max()) + 1) + runs[:, 1])
    keep = np.diff(reach, prepend=-1) > 0
    text, runs = text[keep], runs[keep]
    order = np.lexsort((runs[:, 2], runs[:, 0], text))
    return text[order], runs[order]


def may_have_runs(words: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Texts in which some passage of eight words occurs twice; others have no run of 24 words."""
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))
    grams = np.zeros(max(0, len(words) - GRAM + 1), np.uint64)
    for step in range(GRAM):
        grams = (grams + words[step : len(grams) + step].astype(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
        grams ^= grams >> np.uint64(29)
    whole = text[: len(grams)] == text[GRAM - 1 :][: len(grams)]
    grams, text = (grams + text[: len(grams)].astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93))[whole], text[: len(grams)][whole]
    order = np.argsort(grams, kind="stable")
    repeated = np.flatnonzero((np.diff(grams[order]) == 0) & (np.diff(text[order]) == 0))
    return np.unique(text[order[repeated]])


def find_periodic_runs(documents: DataFrame, least: int = 24, times: int = 3) -> DataFrame:
    """One row for each document: its words, its runs, the strongest run, and the text without repetition.

    Words are separated by ASCII white space and compared as they are. A run is a stretch of at
    least ``least`` (24 or more) words and ``times`` (3 or more) periods, in which words a period
    apart are equal, and which no neighbouring word extends; the period is the smallest. The
    strongest run has the greatest length by period, then the smallest start and period; null if
    there is none. ``collapsed`` joins by single spaces the words that no run has after its first
    period. Null and empty texts have no words and no runs. Repeated rows each give a row.
    """
    if least < 3 * GRAM or times < 3:
        raise ValueError("runs must have at least 24 words and three periods")

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in in_blocks(batches):
            words, names, first = number_words(block.column("text"), NOT_SPACE)
            counts = np.diff(first)
            some = may_have_runs(words, first)
            own = np.concatenate([[0], np.cumsum(counts[some])])
            chosen = np.repeat(first[some] - own[:-1], counts[some]) + np.arange(own[-1])
            text, runs = find_runs(words[chosen].astype(np.int64), own, least, times) if len(some) else (some, np.empty((0, 3), np.int64))
            texts = block.column("text").to_pylist()
            listed: list[list[dict]] = [[] for _ in texts]
            strongest: list[dict | None] = [None] * len(texts)
            collapsed = [b" ".join((value or "").encode().split()) for value in texts]
            begins = np.flatnonzero(np.diff(text, prepend=-1))
            for begin, end in zip(begins, np.append(begins[1:], len(text))):
                document = some[text[begin]]
                listed[document] = [{"start": s, "length": e - s, "period": q} for s, e, q in runs[begin:end].tolist()]
                strongest[document] = max(listed[document], key=lambda run: Fraction(run["length"], run["period"]))
                depth = np.zeros(counts[document] + 1, np.int64)
                np.add.at(depth, runs[begin:end, 0] + runs[begin:end, 2], 1)
                np.add.at(depth, runs[begin:end, 1], -1)
                kept = np.flatnonzero(np.cumsum(depth[:-1]) == 0)
                split = collapsed[document].split(b" ")
                collapsed[document] = b" ".join([split[i] for i in kept])
            run = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
            yield pa.RecordBatch.from_arrays(
                [block.column("doc_id"), pa.array(counts.astype(np.int64)), pa.array(listed, pa.list_(run)), pa.array(strongest, run),
                 pa.array(collapsed, pa.binary()).cast(pa.string())],
                ["doc_id", "n_words", "runs", "strongest", "collapsed"],
            )

    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(search, FOUND)
