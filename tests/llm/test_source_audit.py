import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from ledgerloom.llm import source_audit
from ledgerloom.llm.source_audit import audit_sources, joint_tables, probability

TERM = re.compile("[^\x00-\x40\x5b-\x60\x7b-\x7f]+")
SMALL = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def by_hand(rows):
    """The audit counted term by term with Python's integers."""
    counts, documents, groups = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for _, text, lang, source in rows:
        lang, source = lang or "", source or ""
        terms = [t.translate(SMALL) for t in TERM.findall(text or "")]
        groups[lang].add(source)
        counts[lang, source].update(terms)
        documents[lang].update(set(terms))
    result = []
    for lang, sources in groups.items():
        kept = [t for t, n in documents[lang].items() if n >= 3]
        whole = sum((counts[lang, s] for s in sources), Counter())

        def shares(counter):
            total = sum(counter[t] for t in kept) + len(kept)
            return {t: 1 + 10**9 * (counter[t] + 1) // total for t in kept}

        share = {s: shares(counts[lang, s]) for s in sources}
        q = shares(whole)
        for s, p in share.items():
            pairs = [(-sum((p[t] - share[o][t]) ** 2 // share[o][t] for t in kept), o.encode()) for o in sources if o != s]
            terms = [(-((p[t] - q[t]) ** 2 // q[t]), t.encode()) for t in kept if counts[lang, s][t] and p[t] > q[t]]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(terms)[:200])):
                result += [(lang, s, part, item.decode(), -value, rank) for rank, (value, item) in enumerate(found, 1)]
    return sorted(result)


def made_up_rows():
    """Invented texts: skewed word use, null and empty columns, repeated rows, ties, a long text."""
    random = np.random.default_rng(5)
    words = [f"w{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(400)] + ["Éa", "éa", "ÀB"]
    rows = []
    for i in range(120):
        source = ["hot", "hot", "a", "b", "é", None][i % 6]
        size = 9000 if i == 7 else int(random.integers(0, 60))
        text = " ".join(words[int(w)] for w in random.zipf(1.3, size) % len(words))
        rows.append((i, text.upper() if i % 5 == 0 else text + " 12, x_y.", ["en", "de", None][i % 3], source))
    return rows + [rows[3], rows[3], (500, None, "en", "empty"), (501, "", "xx", "a"), (502, "one two", "xx", "b"), (None, "w w", "yy", "only")]


SCHEMA = "doc_id long, text string, lang string, source string"


def test_equals_counting_by_hand(spark):
    rows = made_up_rows()
    documents = spark.createDataFrame(rows, SCHEMA).selectExpr("*", "1 as n", "'x' as term", "2 as place").repartition(5)
    got = sorted(tuple(row) for row in audit_sources(documents).collect())
    assert got == by_hand(rows)
    assert {row[2] for row in got} == {"pair", "term"}


def test_beyond_the_small_table(spark, monkeypatch):
    monkeypatch.setattr(source_audit, "SMALL_TABLE", 0)
    rows = made_up_rows()[:30]
    assert sorted(tuple(row) for row in audit_sources(spark.createDataFrame(rows, SCHEMA)).collect()) == by_hand(rows)


def test_empty_table(spark):
    assert audit_sources(spark.createDataFrame([], SCHEMA)).count() == 0


@pytest.mark.parametrize("most", [4, 50, 1024])
def test_joint_tables_hold_every_term_once_in_each_pair(monkeypatch, most):
    monkeypatch.setattr(source_audit, "MOST_COLUMNS", most)
    levels = np.random.default_rng(2).integers(0, 9, (70, 4))
    got = Counter()
    for cells in joint_tables(levels):
        for a, level, b, other, terms in zip(*(c.tolist() for c in cells)):
            got[a, level, b, other] += terms
    want = Counter((a, int(row[a]), b, int(row[b])) for row in levels for a in range(4) for b in range(4))
    assert got == want


def test_shares_of_very_large_counts_are_exact():
    counts, total = np.array([0, 10**12, 7 * 10**14]), np.array([10**15 + 7] * 3)
    assert probability(counts, total).tolist() == [1 + 10**9 * (c + 1) // (10**15 + 7) for c in counts.tolist()]
