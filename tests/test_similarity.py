"""Block-matching ratio, the same-person rule and the exactness of the candidate bounds."""

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ledgerloom.functions import similarity as sim
from ledgerloom.functions.text import match_key
from name_scores import score


@pytest.mark.parametrize("a,b,expected", [
    ("M ARVAN", "MUHAMMAD ARVAN", 0.6667),
    ("KATRINA", "CATRINA", 0.8571),
    ("RATNA", "RATNI", 0.8),
    ("SITI AMINAH", "SITI RAHMA", 0.6667),
    ("BUDI SANTOSO", "SANTOSO BUDI", 0.5833),
    ("NAN", "NANI", 0.8571),
    ("", "", 1.0),
    ("TIDE", "DIET", 0.25),
])
def test_scores_worked_by_hand(a, b, expected):
    assert round(sim.ratio(a, b), 4) == expected
    assert round(score(a, b), 4) == expected


def test_long_keys_score_like_short_ones(spark):
    a = "SITI " * 50
    b = a[:-2] + "X "
    assert sim.ratio(a, b) > 0.99
    row = spark.createDataFrame([(a, b)], "a string, b string").select(sim.block_ratio(F.col("a"), F.col("b"))).first()
    assert abs(row[0] - score(a, b)) < 1e-12


def _tokens(s):
    seen, out = {}, []
    for c in s:
        seen[c] = seen.get(c, 0) + 1
        out.append((c, seen[c]))
    return out


@settings(max_examples=400, deadline=None)
@given(st.text(alphabet="ABCDE ", min_size=1, max_size=14), st.text(alphabet="ABCDE ", min_size=1, max_size=14))
def test_bounds_never_lose_a_match(a, b):
    """Every pair scoring above 0.8 passes the length, edit and prefix conditions."""
    r = sim.ratio(a, b)
    if r <= 0.8:
        return
    la, lb = len(a), len(b)
    assert 2 * min(la, lb) > 0.8 * (la + lb)
    # Edit distance by dynamic programming.
    prev = list(range(lb + 1))
    for i in range(1, la + 1):
        cur = [i] + [0] * lb
        for j in range(1, lb + 1):
            cur[j] = min(prev[j] + 1, cur[j - 1] + 1, prev[j - 1] + (a[i - 1] != b[j - 1]))
        prev = cur
    assert prev[lb] < 0.2 * (la + lb)
    order = sorted(set(_tokens(a)) | set(_tokens(b)))
    rank = {t: i for i, t in enumerate(order)}
    pa = sorted(_tokens(a), key=rank.get)[: la - (2 * la) // 3]
    pb = sorted(_tokens(b), key=rank.get)[: lb - (2 * lb) // 3]
    assert set(pa) & set(pb)


def test_native_tokens_and_prefix(spark):
    df = spark.createDataFrame([("ANNA",), ("KATRINA",)], "k string")
    toks = [r[0] for r in df.select(sim.char_tokens(F.col("k"))).collect()]
    assert [[t.replace("\u0001", "") for t in x] for x in toks] == [["A1", "N1", "N2", "A2"],
                                                                    ["K1", "A1", "T1", "R1", "I1", "N1", "A2"]]
    lens = [r[0] for r in df.select(F.size(sim.prefix_tokens(F.col("k")))).collect()]
    assert lens == [4 - 8 // 3, 7 - 14 // 3]


def test_keys_shown_as_bits_lose_no_match(spark):
    """Letters that occur too often for a bit of their own can't hide a pair above 0.8."""
    rnd = random.Random(3)
    pairs = []
    while len(pairs) < 300:
        a = "".join(rnd.choice("AXN ") for _ in range(rnd.randint(1, 40)))
        b = "".join(c for c in a if rnd.random() > 0.1)
        if sim.ratio(a, b) > 0.8:
            pairs.append((a, b))
    a, b = F.col("a"), F.col("b")
    keep = sim.overlap_bound(sim.token_bits(a), sim.token_bits(b), F.length(a), F.length(b))
    df = spark.createDataFrame([*pairs, ("ANNA", "XAXI")], "a string, b string")
    assert [r[0] for r in df.select(keep).collect()] == [True] * 300 + [False]


def test_column_score_equals_the_definition(spark):
    rnd = random.Random(7)
    pairs = [("".join(rnd.choice("ABN ") for _ in range(rnd.randint(0, 9))),
              "".join(rnd.choice("ABN ") for _ in range(rnd.randint(0, 9)))) for _ in range(300)]
    df = spark.createDataFrame(pairs, "a string, b string")
    got = df.select("a", "b", sim.block_ratio(F.col("a"), F.col("b")).alias("r")).collect()
    for row in got:
        assert abs(row["r"] - score(row["a"], row["b"])) < 1e-12


def test_match_key_native_equals_python(spark):
    names = ["Ny. Sári", "  m.  arvan ", "O'NEIL", "by. ny. siti", "x y", "123"]
    df = spark.createDataFrame([(n,) for n in names], "n string")
    got = [r[0] for r in df.select(match_key(F.upper(F.col("n")))).collect()]
    assert got == ["NY SRI", "M  ARVAN", "ONEIL", "BY NY SITI", "X\u00a0Y", ""]
