"""Resolving movement names to closing names.

A cash, transfer or cashier line is renamed to the first closing name of the same batch
and date (in closing row order) that counts as the same person, or keeps its own name.
Two names are the same person when their match keys are equal, when the block ratio of
the keys is above 0.8, or when both keys are non-empty, start with the same letter and
share a word of three or more letters.

On most days a batch has few names, and comparing all of them with cheap native bounds costs
less than looking for candidates. Days with more than ``DAY_PAIRS`` pairs never form all of
them: equal keys and shared words are equi-joins on (batch, date, key) and (batch, date, first
letter, word), and pairs that might pass the ratio are found by an equi-join on prefix tokens.
Either way only pairs within the length, overlap and edit-distance bounds are scored in Python
(see ``functions.similarity``).

Joins name the column that differs most first: Spark sorts by it without reading whole rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import similarity as sim
from ..functions.text import key_words, match_key
from .materialise import materialise

THRESHOLD = 0.8

RULE_ORDER = {"equal": 1, "score": 2, "token": 3}


DAY = ["batch_id", "txn_date"]
# The most pairs of movement and closing keys that a day may have to be compared one by one.
DAY_PAIRS = 1_000_000


def day_keys(lines: DataFrame) -> DataFrame:
    """Each match key of a batch and date once: the first closing row that has it (null without one), and
    whether a movement has it. Whether two names match depends on their keys alone.

    The number of partitions is fixed, as the per-key expressions that follow are the costly part and
    small tables would otherwise be coalesced into a few tasks.
    """
    is_closing = F.col("source") == "CL"
    n = int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keyed = lines.where(F.col("txn_date").isNotNull()).select(
        *DAY, match_key(F.col("name")).alias("key"), F.when(is_closing, F.col("row_no")).alias("row"), (~is_closing).alias("moved"))
    return keyed.repartition(n, *DAY, "key").groupBy(*DAY, "key").agg(F.min("row").alias("first_row"), F.max("moved").alias("moved"))


def _closings(keys: DataFrame) -> DataFrame:
    return keys.where(F.col("first_row").isNotNull()).select(*DAY, "key", "first_row")


def _side(df: DataFrame, prefix: str) -> DataFrame:
    rest = [c for c in df.columns if c not in DAY]
    return df.select(*DAY, *[F.col(c).alias(f"{prefix}_{c}") for c in rest])


def _words(keys: DataFrame) -> DataFrame:
    """Keys with each of their words, and the key's first letter."""
    return keys.select("*", F.substring("key", 1, 1).alias("initial"), F.explode(key_words(F.col("key"))).alias("word"))


def token_pairs(keys: DataFrame) -> DataFrame:
    """Pairs of different keys with the same first letter and a shared word, once for each such word."""
    shared = ["word", "initial", *DAY]
    m = _words(keys.where("moved").select(*DAY, "key")).withColumnRenamed("key", "m_key")
    c = _words(_closings(keys).drop("first_row")).withColumnRenamed("key", "c_key")
    return m.join(c, shared).where(F.col("m_key") != F.col("c_key")).select(*DAY, "m_key", "c_key")


def score_candidates(mv: DataFrame, cl: DataFrame) -> DataFrame:
    """Pairs with different non-empty keys that may score above the threshold.

    Where ``mv`` has ``before``, only closing names whose first row comes before that one are candidates
    (all of them where it is null).
    """
    def prefixed(df, p):
        # Tokens are built once per distinct name, not once per pair.
        key = F.col(f"{p}_key")
        return (_side(df, p).where(F.length(key) > 0)
                .withColumn("tokens", sim.key_tokens(key))
                .select("*", F.col("tokens.bits").alias(f"{p}_bits"), F.explode("tokens.rarest").alias("tok")).drop("tokens"))
    m, c = prefixed(mv, "m"), prefixed(cl, "c")
    a, b = F.col("m_key"), F.col("c_key")
    la, lb = F.length(a), F.length(b)
    earlier = F.col("m_before").isNull() | (F.col("c_first_row") < F.col("m_before")) if "before" in mv.columns else F.lit(True)
    pairs = m.join(c, ["tok", *DAY], "inner").where(
        earlier & (a != b) & sim.length_bound(la, lb, THRESHOLD)
        & sim.overlap_bound(F.col("m_bits"), F.col("c_bits"), la, lb, THRESHOLD)
        & sim.edit_bound(a, b, la, lb, THRESHOLD)).drop("tok", "m_bits", "c_bits", "m_before")
    return pairs.distinct()  # a pair is found once for each token that both prefixes hold


def scored(cands: DataFrame) -> DataFrame:
    """Score candidate pairs in Python and keep those above the threshold."""
    return cands.where(sim.block_ratio(F.col("m_key"), F.col("c_key")) > THRESHOLD)


def same_person_pairs(lines: DataFrame) -> DataFrame:
    """Every same-day (movement name, closing name) pair judged the same person, with
    the first rule that holds: equal, else score, else token."""
    keys = materialise(day_keys(lines))
    pair = [*DAY, "m_key", "c_key"]
    found = {"equal": keys.where("moved and first_row is not null").select(*DAY, F.col("key").alias("m_key"), F.col("key").alias("c_key")),
             "score": scored(score_candidates(keys.where("moved").select(*DAY, "key"), _closings(keys).drop("first_row"))).select(*pair),
             "token": token_pairs(keys)}
    ranked = [pairs.withColumn("r", F.lit(RULE_ORDER[rule])) for rule, pairs in found.items()]
    best = reduce(DataFrame.unionByName, ranked).groupBy(*pair).agg(F.min("r").alias("r"))

    dated = lines.where(F.col("txn_date").isNotNull())
    movements = dated.where("source <> 'CL'").select(*DAY, F.col("name").alias("movement_name")).distinct().withColumn(
        "m_key", match_key(F.col("movement_name")))
    closings = dated.where("source = 'CL'").groupBy(*DAY, F.col("name").alias("closing_name")).agg(
        F.min("row_no").alias("first_row")).withColumn("c_key", match_key(F.col("closing_name")))
    rule = F.element_at(F.array(*map(F.lit, RULE_ORDER)), F.col("r"))
    return (best.join(movements, ["m_key", *DAY]).join(closings, ["c_key", *DAY])
            .select(*DAY, "movement_name", "closing_name", rule.alias("rule"), "first_row"))


def first_native_matches(keys: DataFrame) -> DataFrame:
    """Movement keys with ``before``: the first closing row with an equal key, or with the same initial
    and a shared word; null without such a row."""
    first = F.min("first_row").over(Window.partitionBy("word", "initial", *DAY))
    by_word = _words(keys).withColumn("row", first).where("moved and row is not null").select(*DAY, "key", "row")
    equal = keys.where("moved").select(*DAY, "key", F.col("first_row").alias("row"))
    return equal.unionByName(by_word).groupBy(*DAY, "key").agg(F.min("row").alias("before"))


def days_closings(lines: DataFrame) -> DataFrame:
    """The keys of ``day_keys`` with the closing name on their first row, their letters as bits, and how
    many pairs of movement and closing keys their day has.

    Rows are dealt out by day, which the later steps within a day need too. A day belongs to one batch, so
    it has at most the rows of four sheets.
    """
    is_closing = F.col("source") == "CL"
    n = int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keyed = lines.where(F.col("txn_date").isNotNull()).select(
        *DAY, match_key(F.col("name")).alias("key"), (~is_closing).alias("moved"),
        F.when(is_closing & F.col("row_no").isNotNull(), F.struct("row_no", "name")).alias("closing"))
    keys = keyed.repartition(n, *DAY).groupBy(*DAY, "key").agg(F.min("closing").alias("closing"), F.max("moved").alias("moved"))
    day = Window.partitionBy(*DAY)
    pairs = F.count("closing").over(day) * F.count_if("moved").over(day)
    return keys.select(*DAY, "key", "moved", F.col("closing.row_no").alias("first_row"), F.col("closing.name").alias("first_name"),
                       sim.token_bits(F.col("key")).alias("bits"), pairs.alias("pairs"))


def matches_by_day(keys: DataFrame) -> DataFrame:
    """Every movement key with each closing row that it matches, found by comparing all keys of a day."""
    worded = keys.withColumn("words", key_words(F.col("key")))
    m = _side(worded.where("moved").select(*DAY, "key", "bits", "words"), "m")
    c = _side(worded.where("first_row is not null").select(*DAY, "key", "bits", "words", "first_row", "first_name"), "c")
    a, b = F.col("m_key"), F.col("c_key")
    la, lb = F.length(a), F.length(b)
    certain = (a == b) | ((F.substring(a, 1, 1) == F.substring(b, 1, 1)) & F.arrays_overlap("m_words", "c_words"))
    possible = ((la > 0) & (lb > 0) & sim.length_bound(la, lb, THRESHOLD)
                & sim.overlap_bound(F.col("m_bits"), F.col("c_bits"), la, lb, THRESHOLD) & sim.edit_bound(a, b, la, lb, THRESHOLD))
    pairs = m.join(c, DAY).where(certain | possible).select(
        *DAY, a.alias("key"), F.col("c_first_row").alias("row_no"), F.col("c_first_name").alias("resolved_name"),
        # Certain pairs need no score: two empty texts are equal.
        F.when(~certain, a).otherwise("").alias("m_key"), F.when(~certain, b).otherwise("").alias("c_key"))
    return scored(pairs).drop("m_key", "c_key")


def matches_by_token(keys: DataFrame) -> DataFrame:
    """Movement keys with closing rows that they match, the first one among them, without forming all pairs of a day.

    Native matches are found first; only candidates whose closing row comes before the
    best native match are scored in Python.
    """
    native = materialise(first_native_matches(keys.select(*DAY, "key", "moved", "first_row")))
    by_score = scored(score_candidates(native, _closings(keys))).select(*DAY, F.col("m_key").alias("key"), F.col("c_first_row").alias("row_no"))
    found = native.where(F.col("before").isNotNull()).withColumnRenamed("before", "row_no").unionByName(by_score)
    names = keys.where("first_row is not null").select(*DAY, F.col("first_row").alias("row_no"), F.col("first_name").alias("resolved_name"))
    return found.join(names, ["row_no", *DAY]).select(*DAY, "key", "row_no", "resolved_name")


def resolved_keys(lines: DataFrame, day_pairs: int = DAY_PAIRS) -> DataFrame:
    """Per (batch, date, movement key) with a match: the first matching closing name."""
    keys = materialise(days_closings(lines))
    crowded = keys.where(F.col("pairs") > day_pairs)
    matches = matches_by_day(keys.where(F.col("pairs") <= day_pairs))
    if not crowded.isEmpty():
        matches = matches.unionByName(matches_by_token(crowded))
    first = F.min(F.struct("row_no", "resolved_name"))["resolved_name"]
    return matches.groupBy(*DAY, "key").agg(first.alias("resolved_name"))


def resolve_lines(lines: DataFrame) -> DataFrame:
    """All ledger lines with ``resolved_name``: closing lines and undated lines keep
    their name; movement lines take their first matching closing name."""
    key = F.when(F.col("source") != "CL", match_key(F.col("name")))
    out = lines.withColumn("key", key).join(resolved_keys(lines), ["key", *DAY], "left")
    return out.select(*lines.columns, F.coalesce("resolved_name", "name").alias("resolved_name"))
