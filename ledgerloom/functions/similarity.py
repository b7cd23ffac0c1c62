"""Name similarity: the block-matching ratio and the native bounds that guard it.

The ratio of two match keys a and b is 2M / (len a + len b), M being the length of the
longest common block of a and b (earliest in a, then in b) plus, recursively, the M of
the parts to its left and to its right (Ratcliff/Obershelp, as Python's difflib computes
it without its junk heuristic). Two empty keys
score 1. The score is not symmetric; a is the movement key.

The ratio runs in Python, as an Arrow-batched UDF, and so do the tokens of each key, once per name.
Everything that decides on pairs before they reach the ratio is a native expression:

* ratio > t needs 2 * min(la, lb) > t * (la + lb), since M <= min(la, lb);
* M is at most the longest common subsequence, and la + lb - 2 * LCS bounds the edit
  distance from above, so ratio > t needs levenshtein(a, b) < (1 - t) * (la + lb);
* M is at most the multiset overlap of the two keys' characters. Treating each
  character with its occurrence number as a token, ratio > 0.8 means the overlap exceeds
  2/3 of either key, so both keys share a token among the first
  ``len - floor(2 len / 3)`` tokens of each in any fixed global order (prefix
  filtering). That turns candidate search into an equi-join on the token.
"""

from __future__ import annotations

import difflib

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, pandas_udf
from pyspark.sql.types import ArrayType, DoubleType, LongType, StringType, StructType

# Separator between a character and its occurrence number in a prefix token.
_SEP = "\u0001"
# Letters of Indonesian names by how common they are; any order gives the same matches.
RARE_TO_COMMON = "XQZVFCJWOPBGYKLHMDSTUERIN A"


def ratio(a: str, b: str) -> float:
    """Block-matching similarity of two strings (a first)."""
    return difflib.SequenceMatcher(None, a, b, autojunk=False).ratio()


def _make_block_ratio():
    # Built inside a function so the UDF is shipped to Python workers by value and needs
    # only the standard library and pandas there.
    def block_ratio(a: pd.Series, b: pd.Series) -> pd.Series:
        import difflib as _difflib
        return pd.Series([1.0 if x == y else _difflib.SequenceMatcher(None, x, y, autojunk=False).ratio() for x, y in zip(a, b)],
                         dtype="float64")
    return pandas_udf(block_ratio, DoubleType())


# Arrow-batched ratio over pairs of match keys.
block_ratio = _make_block_ratio()


def length_bound(la: Column, lb: Column, threshold: float = 0.8) -> Column:
    """Necessary condition on lengths for ratio > threshold."""
    return F.lit(2.0) * F.least(la, lb) > F.lit(threshold) * (la + lb)


def edit_bound(a: Column, b: Column, la: Column, lb: Column, threshold: float = 0.8) -> Column:
    """Necessary condition on edit distance for ratio > threshold."""
    return F.levenshtein(a, b).cast("double") < F.lit(1.0 - threshold) * (la + lb)


def overlap_bound(bits_a: Column, bits_b: Column, la: Column, lb: Column, threshold: float = 0.8) -> Column:
    """Necessary condition on the shared characters (with multiplicity) for
    ratio > threshold: matched characters can only be shared ones.

    Tokens of one key that fall on the same bit can hide shared ones, but no more than that key has
    characters without a bit of their own.
    """
    hidden = F.least(la - F.bit_count(bits_a), lb - F.bit_count(bits_b))
    shared = F.bit_count(bits_a.bitwiseAND(bits_b)) + hidden
    return F.lit(2.0) * shared > F.lit(threshold) * (la + lb)


def _make_token_functions():
    # Built inside a function for the same reason as the ratio.
    separator = _SEP
    # Place of each letter in the order, from 1; characters outside it have 0.
    places = np.array([RARE_TO_COMMON.find(chr(code)) + 1 for code in range(128)] + [0])
    letters = len(RARE_TO_COMMON)

    def tokens(keys: pd.Series) -> pd.Series:
        def tagged(key):
            seen = {}
            for char in key:
                seen[char] = seen.get(char, 0) + 1
                yield f"{char}{separator}{seen[char]}"
        return keys.map(lambda key: [*tagged(key)], na_action="ignore")

    def numbered(keys):
        """Key number, character, its place and its occurrence number for all characters of a block of keys, key by key."""
        texts = keys.fill_null("").to_pylist()
        lengths = np.fromiter(map(len, texts), np.int64, len(texts))
        char = np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32).astype(np.int64)
        both = np.sort(np.repeat(np.arange(len(texts)), lengths) << 21 | char)
        first = np.flatnonzero(np.diff(both, prepend=-1))
        count = np.arange(len(both)) - np.repeat(first, np.diff(first, append=len(both))) + 1
        key, char = both >> 21, both & 2**21 - 1
        return lengths, key, char, places[np.minimum(char, 128)], count

    def tokenised(keys: pa.Array) -> pa.Array:
        lengths, key, char, place, count = numbered(keys)
        # First and second occurrences and the third ones of common letters have a bit of their own.
        bits = np.zeros(len(lengths), np.int64)
        np.bitwise_or.at(bits, key, np.int64(1) << (letters * count - place) % 63)
        # A token's number begins with its rank, so that numbers sort as the tokens do.
        number = (place * 2**15 // count << 42) + (char << 21) + np.minimum(count, 2**21 - 1)
        number = number[np.lexsort((number, key))]
        wanted = lengths - lengths * 2 // 3
        kept = np.arange(len(key)) - (np.cumsum(lengths) - lengths)[key] < wanted[key]
        rarest = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(wanted)), pa.int32()), pa.array(number[kept], pa.int64()))
        return pa.StructArray.from_arrays([pa.array(bits), rarest], ["bits", "rarest"])

    fields = StructType().add("bits", LongType()).add("rarest", ArrayType(LongType()))
    return pandas_udf(tokens, ArrayType(StringType())), arrow_udf(tokenised, fields)


_tokens, _tokenised = _make_token_functions()


def char_tokens(key: Column) -> Column:
    """Characters of a key tagged with their occurrence number: ANNA -> A1 N1 N2 A2."""
    return _tokens(key)


def key_tokens(key: Column) -> Column:
    """What ``prefix_tokens`` and ``token_bits`` give, as fields ``rarest`` and ``bits``, from one pass over the keys."""
    return F.when(key.isNotNull(), _tokenised(key))


def prefix_tokens(key: Column) -> Column:
    """The tokens that a key must contribute so that any pair with ratio > 0.8 shares one: its first in
    one fixed order, the likely rarest first (rare letters, and the later occurrences of common ones).
    Tokens are numbers here, which join and shuffle faster than text."""
    return key_tokens(key)["rarest"]


def token_bits(key: Column) -> Column:
    """The tokens of a key as bits of one number, so that a pair's overlap is counted in one step."""
    return key_tokens(key)["bits"]
