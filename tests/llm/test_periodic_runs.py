import time
from fractions import Fraction

import numpy as np
import pytest

from ledgerloom.llm.periodic_runs import build_grammar, find_periodic_runs, find_runs


def by_hand(words, least=24, times=3):
    """Every maximal run, found by comparing all words that are a period apart."""
    found = {}
    for period in range(1, len(words) // times + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end + period - start >= max(least, times * period):
                found.setdefault((start, end + period), period)
            start = max(end, start) + 1
    return sorted((start, period, end - start) for (start, end), period in found.items())


def invented_texts():
    """Invented word lists: periodic stretches with breaks, nested and touching runs, one repeated word."""
    random = np.random.default_rng(3)
    texts = [[], ["a"], ["a"] * 23, ["a"] * 24, ["a", "b"] * 200, [*"abcabcab"] * 9 + [*"xyz"] * 20, [*"aab"] * 12 + [*"aabaac"] * 9]
    for _ in range(150):
        words = []
        while len(words) < random.integers(0, 400):
            phrase = random.integers(0, 4, random.integers(1, 30)).tolist()
            words += (phrase * int(random.integers(1, 9)))[: int(random.integers(1, 200))]
        texts.append([f"w{word}" for word in words])
    return texts


def test_equals_comparing_all_words(spark):
    texts = invented_texts()
    rows = [(i, ("\t\n " if i % 2 else " ").join(words)) for i, words in enumerate(texts)]
    documents = spark.createDataFrame(rows + [(900, None)], "doc_id long, text string").selectExpr("*", "1 as runs", "2 as period")
    got = {row.doc_id: row for row in find_periodic_runs(documents.coalesce(2)).collect()}
    for i, words in enumerate(texts):
        want = by_hand(words)
        assert [(r.start, r.period, r.length) for r in got[i].runs] == want, words
        dropped = {w for start, period, length in want for w in range(start + period, start + length)}
        assert got[i].collapsed == " ".join(w for k, w in enumerate(words) if k not in dropped)
        best = min(((-Fraction(length, period), start, period) for start, period, length in want), default=None)
        assert (got[i].strongest and (got[i].strongest.start, got[i].strongest.period)) == (best and best[1:])
        assert got[i].n_words == len(words)
    assert got[900].runs == [] and got[900].collapsed == "" and got[900].strongest is None


def test_repeated_rows_and_null_ids_each_give_a_row(spark):
    documents = spark.createDataFrame([(1, "a b " * 20)] * 3 + [(None, "a b " * 20)], "doc_id long, text string")
    rows = find_periodic_runs(documents).collect()
    assert len(rows) == 4 and {tuple(row.runs[0]) for row in rows} == {(0, 40, 2)}
    assert find_periodic_runs(documents.where("false")).count() == 0


def test_grammar_spells_the_texts_and_shares_symbols():
    words = np.array([1, 2, 3, 1, 2, 3, 4, 1, 2, 3, 1, 2, 3])
    grammar = build_grammar(words, np.array([0, 6, 7, 13]))

    def spell(symbol):
        if grammar.left[symbol] < 0:
            return [int(words[grammar.place[symbol]])]
        return spell(grammar.left[symbol]) + spell(grammar.right[symbol])

    assert [spell(root) for root in grammar.roots] == [[1, 2, 3] * 2, [4], [1, 2, 3] * 2]
    assert grammar.roots[0] == grammar.roots[2]


@pytest.mark.parametrize("period", [1, 7, 50_000])
def test_very_long_texts_take_seconds(period):
    words = np.tile(np.random.default_rng(1).integers(0, 1000, period), 300_000 // period)
    began = time.monotonic()
    _, runs = find_runs(words, np.array([0, len(words)]))
    assert runs.tolist() == [[0, len(words), period]]
    assert time.monotonic() - began < 30
