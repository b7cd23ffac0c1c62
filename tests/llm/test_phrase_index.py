import hashlib
import random
import re
import time

import numpy as np
import pyarrow as pa

from ledgerloom.llm.phrase_index import FMIndex, cut_benchmark_passages, cut_phrases, find_benchmark_passages, search_texts
from ledgerloom.llm.words import split_words

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


def plain_words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute_force(documents, items, length=10):
    rows = {}
    for doc_id, text in documents:
        words, hit, found = plain_words(text), set(), set()
        for item_id, item in items:
            wanted = plain_words(item)
            width = min(length, len(wanted))
            windows = {tuple(wanted[i : i + width]) for i in range(len(wanted) - width + 1)} if width else set()
            for i in range(len(words) - width + 1):
                if tuple(words[i : i + width]) in windows:
                    hit.update(range(i, i + width))
                    found.add(item_id)
        digest = hashlib.sha256(",".join(sorted(map(str, found))).encode()).hexdigest()
        rows[doc_id] = (len(words), len(hit), len(found), digest, bool(hit))
    return rows


def test_words_match_the_pattern():
    texts = ["Ünder the_Sea 42x", None, "", "...", "a", "b" * 3000, "é\nA-b", "ab"]
    words = split_words(pa.array(texts))
    assert np.diff(words.first).tolist() == [len(plain_words(t)) for t in texts]
    spelled = [bytes(words.data[a:b]).decode().lower() for a, b in zip(words.starts, words.ends)]
    assert spelled == [w.lower() for t in texts for w in plain_words(t)]
    assert len(set(words.hashes.tolist())) == len(set(spelled))


def test_index_counts_and_locates_every_occurrence():
    rng = np.random.default_rng(1)
    for size, symbols in ((1, 3), (40, 3), (500, 4), (300, 40)):
        sequence = rng.integers(1, symbols, size)
        index = FMIndex(sequence)
        phrases = rng.integers(1, symbols + 1, (60, 3))
        low, high = index.search(phrases)
        for phrase, a, b in zip(phrases, low, high):
            places = [i for i in range(size - 2) if (sequence[i : i + 3] == phrase).all()]
            assert sorted(index.locate(np.arange(a, b)).tolist()) == places


def test_findings_equal_a_plain_search(spark):
    rng = random.Random(3)
    vocabulary = ["Red", "blue", "océan", "tree", "on", "the", "of", "a1"]
    passage = [" ".join(rng.choices(vocabulary, k=rng.choice([3, 9, 10, 14, 30]))) for _ in range(12)]
    items = [(i * 7, text) for i, text in enumerate(passage)] + [(900, None), (901, ""), (902, "?!"), (903, "blue zebra")]
    documents = [(i, " ".join(rng.choices(vocabulary + ["xyz"], k=40)) + "; " + rng.choice(passage).upper()) for i in range(60)]
    documents += [(100, None), (101, ""), (102, "--"), (103, "Zebra"), (104, "blue\nZEBRA blue"), (105, passage[0]), (106, passage[0])]
    found = find_benchmark_passages(
        spark.createDataFrame(documents, "doc_id long, text string").repartition(3),
        spark.createDataFrame(items, "item_id long, text string"),
    )
    got = {r[0]: tuple(r[1:6]) for r in found.collect()}
    assert got == brute_force(documents, items)
    texts = spark.createDataFrame(documents, "doc_id long, text string").selectExpr("*", "1 earlier_hits")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    in_parts = find_benchmark_passages(texts, benchmark, part_bytes=300)
    assert sorted(map(tuple, in_parts.collect())) == sorted(map(tuple, found.collect()))
    whole, parted = (cut_benchmark_passages(texts, benchmark, part_bytes=size) for size in (1 << 20, 300))
    assert parted.columns == texts.columns and sorted(map(repr, parted.collect())) == sorted(map(repr, whole.collect()))


def test_a_word_repeated_very_often_takes_seconds():
    item = "again " * 100_000
    phrases = cut_phrases([1, 2, 3], [item, item, "again"], 10)
    began = time.monotonic()
    found = search_texts(pa.array([item, "other", item + "end"]), phrases)
    assert found.n_hit.tolist() == [100_000, 0, 100_000]
    assert found.pairs.tolist() == [[d, i] for d in (0, 2) for i in (1, 2, 3)]
    assert time.monotonic() - began < 30


def test_cutting_leaves_clean_text_alone(spark):
    passage = "one two three four five six seven eight nine ten eleven"
    rows = [
        (1, f"Before, {passage.title()}! After é.", "en", "s", 1),
        (2, "Nothing to see", None, None, None),
        (3, passage, "en", "s", 5),
        (4, None, "en", "s", None),
        (5, "", "en", "s", 0),
    ]
    documents = spark.createDataFrame(rows, DOCUMENTS).selectExpr("*", "'x' item_id", "1 n_hit")
    benchmark = spark.createDataFrame([(1, passage)], "item_id long, text string")
    cut = cut_benchmark_passages(documents, benchmark)
    assert cut.columns == documents.columns
    got = {r.doc_id: (r.text, r.n_chars) for r in cut.collect()}
    assert got == {1: ("Before, ! After é.", 18), 2: ("Nothing to see", None), 4: (None, None), 5: ("", 0)}
    assert cut_benchmark_passages(documents.limit(0), benchmark.limit(0)).count() == 0
    assert cut_benchmark_passages(documents, benchmark.limit(0)).count() == 5
