import random

import numpy as np
import pyarrow as pa

from ledgerloom.llm import near_copies
from ledgerloom.llm.near_copies import connect, join_near_copies, keep_one_of_each, whole_groups

ROW = "doc_id long, text string"


def grams(text):
    words = "".join(c.lower() if c.isalnum() else " " for c in text or "").split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def brute_force(rows):
    sets = {doc_id: grams(text) for doc_id, text in rows}
    near = {a: {b for b in sets if b != a and sets[a] and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b])} for a in sets}
    result = {}
    for start in sorted(near):
        reached, ahead = {start}, [start]
        while ahead:
            fresh = near[ahead.pop()] - reached
            reached |= fresh
            ahead += fresh
        result[start] = (min(reached), len(near[start]))
    return result


def near_rows(count=400, seed=5):
    """Made-up texts: copies, texts with changed words, and texts with one passage in common."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choices("abcdefgh", k=4))
    passage, rows = [word() for _ in range(60)], []
    for i in range(count):
        if rows and rng.random() < 0.6:
            words = rng.choice(rows)[1].split()
            for _ in range(rng.choice([0, 0, 1, 2, 5])):
                words[rng.randrange(len(words))] = word()
        else:
            words = [word() for _ in range(rng.choice([2, 8, 90, 150]))] + passage * (rng.random() < 0.3)
        rows.append((i * 3, " ".join(words)))
    return rows + [(5000, None), (5001, ""), (5002, " .. "), (5003, ""), (5004, rows[0][1].upper() + "!"), (5005, "one"), (5006, "One.")]


def test_classes_and_links_equal_all_pairs(spark, monkeypatch):
    rows = near_rows()
    documents = spark.createDataFrame(rows, ROW).repartition(5)
    expected = brute_force(rows)
    assert {r[0]: (r[1], r[2]) for r in join_near_copies(documents).collect()} == expected
    monkeypatch.setattr(near_copies, "CHUNK", 7)  # crowded bands are then dealt out in pairs of chunks
    assert {r[0]: (r[1], r[2]) for r in join_near_copies(documents).collect()} == expected


def test_one_of_each_stays_with_all_columns(spark):
    text = " ".join(f"w{i}" for i in range(50))
    rows = [(3, text, 1), (2, text, 2), (9, text + " end", 3), (4, "else", 4), (5, None, 5), (6, "", 6)]
    documents = spark.createDataFrame(rows, ROW + ", class_id int")
    kept = keep_one_of_each(documents)
    assert kept.columns == documents.columns
    assert sorted(r.doc_id for r in kept.collect()) == [2, 4, 5, 6]
    assert keep_one_of_each(documents.limit(0)).count() == 0


def test_repeated_rows_and_rows_without_id_are_copies_too(spark):
    text, other = " ".join(f"w{i}" for i in range(50)), " ".join(f"v{i}" for i in range(9))
    rows = [(7, text)] * 3 + [(None, text), (9, text + " end"), (None, other), (None, other.upper()), (7, "else"), (5, None), (5, None), (8, "alone")]
    documents = spark.createDataFrame(rows, ROW).repartition(3)
    by_text = lambda found: sorted(map(tuple, found), key=repr)
    classes = [(7, 7, 4)] * 3 + [(None, 7, 4), (9, 7, 4), (None, None, 1), (None, None, 1), (7, 7, 0), (5, 5, 0), (5, 5, 0), (8, 8, 0)]
    assert by_text(join_near_copies(documents).collect()) == by_text(classes)
    kept = [(i, t and t.lower()) for i, t in keep_one_of_each(documents).collect()]
    assert by_text(kept) == by_text([(7, text), (None, other), (7, "else"), (5, None), (5, None), (8, "alone")])


def test_chains_are_followed_to_the_smallest_id(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, 101), (103, 101)]
    groups = {r[0]: r[1] for r in connect(spark.createDataFrame(edges, "node long, other long")).collect()}
    assert groups == {**{i: 0 for i in range(1, 41)}, 101: 100, 103: 100}


def test_groups_are_never_cut():
    rng = np.random.default_rng(2)
    keys = np.sort(rng.integers(0, 30, 200))
    cuts = np.sort(rng.integers(0, 200, 25))
    batches = [pa.record_batch({"k": part}) for part in np.split(keys, cuts)]
    found = [b.column("k").to_pylist() for b in whole_groups(batches, "k")]
    assert sum(found, []) == keys.tolist()
    assert all(set(a).isdisjoint(b) for i, a in enumerate(found) for b in found[i + 1 :])
