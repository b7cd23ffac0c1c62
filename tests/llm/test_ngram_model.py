import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerloom.llm import ngram_model
from ledgerloom.llm.ngram_model import PRIOR, EliasFano, PairTrie, pack_codes, quantise, restore, score_texts, unpack_codes


def test_rising_sequences_come_back():
    rng = np.random.default_rng(1)
    for top, size in ((1, 1), (50, 400), (1 << 20, 300), (1 << 45, 1000), (1 << 62, 3)):
        values = np.sort(rng.integers(0, top, size)).astype(np.uint64)
        assert (EliasFano(values).decode() == values).all()
        for begin, end in ((0, size // 2), (size // 3, size), (size // 2, size // 2 + 1)):
            assert (EliasFano(values).decode(begin, end) == values[begin:end]).all()
    assert len(EliasFano(np.empty(0, np.uint64)).decode()) == 0


def test_counts_are_kept_within_a_few_percent():
    counts = np.array([0, 1, 63, 64, 65, 100, 5000, 100_000])
    assert np.allclose(restore(quantise(counts)), counts, rtol=0.03)


def test_counts_of_many_millions_are_not_cut():
    counts = np.array([3, 251_030, 600_000, 14_000_000, 5_000_000_000, 1 << 62])
    trie = PairTrie(np.full(6, 7, np.uint32), np.arange(6, dtype=np.uint32), counts)
    codes = trie.look_up(np.full(7, 7, np.uint32), np.arange(7, dtype=np.uint32))
    assert np.allclose(restore(unpack_codes(pack_codes(codes), 7)), [*counts, 0], rtol=0.03)


@pytest.mark.parametrize("contexts_at_once", [1, 7, 1000])
def test_trie_finds_each_pair_and_no_other(monkeypatch, contexts_at_once):
    monkeypatch.setattr(ngram_model, "OPEN_CONTEXTS", contexts_at_once)
    monkeypatch.setattr(ngram_model, "STRETCH", 3)
    rng = np.random.default_rng(4)
    pairs = sorted({(int(a), int(b)) for a, b in rng.integers(0, 60, (700, 2))})
    kept, contexts, followers = set(pairs[::2]), *np.array(pairs, np.uint64).T
    trie = PairTrie(contexts[::2], followers[::2].astype(np.uint32), np.arange(len(kept)) % 60 + 1)
    expected = [i // 2 % 60 + 1 if i % 2 == 0 else 0 for i in range(len(pairs))]
    assert trie.look_up(contexts, followers.astype(np.uint32)).tolist() == expected


def brute_force(rows):
    cut = lambda text: re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) + [None]
    words, pairs = Counter(), Counter()
    for _, text, trains in rows:
        if trains:
            words.update(cut(text))
            pairs.update(zip(cut(text), cut(text)[1:]))
    total, result = sum(words.values()), {}
    kept = {pair: float(restore(quantise(np.array([count])))[0]) for pair, count in pairs.items()}  # as codes
    alone = lambda w: (words[w] + 1) / (total + len(words) + 1)
    for doc_id, text, _ in rows:
        tokens = cut(text)
        together = [alone(tokens[0])] + [(kept.get((h, w), 0) + PRIOR * alone(w)) / (max(words[h], kept.get((h, w), 0)) + PRIOR) for h, w in zip(tokens, tokens[1:])]
        result[doc_id] = (len(tokens), sum(words[w] > 0 for w in tokens), total, sum(map(math.log10, map(alone, tokens))), sum(map(math.log10, together)))
    return result


def test_scores_equal_plain_counting(spark, monkeypatch):
    rng = random.Random(6)
    rows = [(i, " ".join(rng.choices(["The", "the", "of", "réd", "a,", "b\tc", "new", f"w{i}"], k=rng.randrange(40))), i % 7 != 2) for i in range(150)]
    rows += [(500, None, True), (501, "", False), (502, "\n", None), (503, "unseen words", False), (None, "the new", False)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, used boolean").repartition(4)
    for shard_tokens in (10**6, 300):
        monkeypatch.setattr(ngram_model, "SHARD_TOKENS", shard_tokens)
        found = {r[0]: tuple(r)[1:] for r in score_texts(documents, F.col("used")).collect()}
        expected = brute_force(rows)
        assert found.keys() == expected.keys()
        assert all(np.allclose(found[i], expected[i], rtol=1e-9) for i in found)
    assert score_texts(documents.limit(0), F.col("used")).count() == 0
