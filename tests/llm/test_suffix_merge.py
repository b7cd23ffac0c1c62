from collections import Counter

import numpy as np
import pytest

from ledgerloom.llm import suffix_merge
from ledgerloom.llm.suffix_merge import Run, agree, find_anchors, furthest, merge_runs, remove_repeated_passages

LENGTH = 130


def by_hand(texts, length=LENGTH):
    """Count every string of so many bytes and mark those that start more than once."""
    data = [(text or "").encode() for text in texts]
    times = Counter(d[i : i + length] for d in data for i in range(len(d) - length + 1))
    for d in data:
        gone = np.zeros(len(d) + 1, np.int64)
        for i in range(len(d) - length + 1):
            if times[d[i : i + length]] > 1:
                gone[i] += 1
                gone[i + length] -= 1
        gone = np.cumsum(gone[:-1]) > 0
        edges = np.flatnonzero(np.diff(np.concatenate([[0], gone, [0]])))
        yield list(zip(edges[::2].tolist(), edges[1::2].tolist())), bytes(b for b, g in zip(d, gone) if not g)


def invented_texts():
    """Invented texts: shared passages just under and over the length, copies with edits, periodic and odd ones."""
    random = np.random.default_rng(11)
    write = lambda size: "".join(random.choice(list("abcdé ñ\n"), size))
    passages = [write(n) for n in (100, 115, 118, 120, 125, 130, 300)]
    texts = [None, "", "a", "a" * 129, "b" * 130, "c" * 131, "d" * 700, "xyz" * 200, "end" + "xyz" * 45]
    for i in range(150):
        parts = [write(int(random.integers(0, 90)))]
        for _ in range(int(random.integers(0, 4))):
            parts += [passages[int(random.integers(0, len(passages)))], write(int(random.integers(0, 60)))]
        texts.append("".join(parts))
    for base in texts[20:35]:
        for _ in range(6):
            at = int(random.integers(0, len(base) + 1))
            texts.append(base[:at] + "Q" + base[at + 1 :])
    return texts + [texts[30]] * 4 + [write(20000) + passages[-1] + write(500)]


@pytest.mark.parametrize("crowd", [50_000, 3, 0])
def test_equals_counting_all_strings(spark, crowd, monkeypatch):
    texts = invented_texts()
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").selectExpr("*", "1 as one", "'x' as place", "2 as spans")
    got = {row.doc_id: row for row in remove_repeated_passages(documents.repartition(5), LENGTH, crowd).collect()}
    for i, (removed, kept) in enumerate(by_hand(texts)):
        assert [tuple(span) for span in got[i].removed] == removed, i
        assert bytes(got[i].kept) == kept and got[i].n_bytes == len((texts[i] or "").encode())
    assert len(got) == len(texts)


def test_repeated_rows_null_ids_and_empty_table(spark):
    text = "".join(map(str, range(200)))
    documents = spark.createDataFrame([(1, text), (1, text), (None, "x" + text)], "doc_id long, text string")
    assert sorted(bytes(row.kept) for row in remove_repeated_passages(documents).collect()) == [b"", b"", b"x"]
    assert remove_repeated_passages(documents.where("false")).count() == 0


def test_merge_gives_sorted_suffixes_and_what_neighbours_share():
    random = np.random.default_rng(4)
    runs, every = [], []
    for size in (0, 1, 40, 300, 7):
        suffixes = sorted(bytes(random.integers(97, 99, int(random.integers(0, 30))).tolist()) for _ in range(size))
        shared = [agree(a, b) for a, b in zip([b"", *suffixes], suffixes)]
        runs.append(Run(shared, [s[n:] for s, n in zip(suffixes, shared)]))
        every += suffixes
    merged = [(runs[run].suffixes[number], same) for run, number, same in merge_runs(runs)]
    assert [suffix for suffix, _ in merged] == sorted(every)
    assert [same for _, same in merged[1:]] == [agree(a, b) for a, b in zip(sorted(every), sorted(every)[1:])]
    assert list(merge_runs([])) == []


def test_furthest_equals_comparing_all_pairs():
    random = np.random.default_rng(8)
    for _ in range(200):
        count = int(random.integers(1, 12))
        rights = sorted(bytes(random.integers(97, 99, int(random.integers(0, 9))).tolist()) for _ in range(count))
        lefts = [bytes(random.integers(97, 99, int(random.integers(0, 9))).tolist()) for _ in range(count)]
        left, right = furthest(lefts, [agree(a, b) for a, b in zip([b"", *rights], rights)], 7)
        for i in range(count):
            pairs = [(agree(lefts[i], lefts[j]), agree(rights[i], rights[j])) for j in range(count) if j != i]
            pairs = [pair for pair in pairs if sum(pair) >= 7]
            assert (left[i], right[i]) == tuple(max((pair[side] for pair in pairs), default=0) for side in (0, 1))


def test_equal_passages_have_anchors_at_equal_offsets(monkeypatch):
    monkeypatch.setattr(suffix_merge, "ANCHOR_BLOCK", 700)
    random = np.random.default_rng(6)
    passage = random.integers(97, 123, 400).astype(np.uint8)
    texts = [np.concatenate([random.integers(97, 123, n).astype(np.uint8), passage, random.integers(97, 123, 900 - n).astype(np.uint8)]) for n in (0, 13, 650, 900)]
    offsets = np.concatenate([[0], np.cumsum([len(t) for t in texts])])
    place, piece = find_anchors(np.concatenate(texts), offsets, 400)
    own = [set(zip((place - offsets[i] - n).tolist(), piece.tolist())) for i, n in enumerate((0, 13, 650, 900))]
    assert set.intersection(*own)
