"""Name resolution against a plain Python loop over the same rows."""

import datetime
import os
import re
from decimal import Decimal

import duckdb

from ledgerloom.operators import matching as mt
from ledgerloom.plans import matching_jobs
from ledgerloom.sources.tables import normalised_lines
from name_scores import score

D = datetime.date(2026, 5, 4)
SCHEMA = ("batch_id string, source string, row_no long, txn_date date, name string, "
          "amount decimal(18,2), pay_method string, account string")


def test_first_match_wins(spark):
    rows = [("B", "CL", 1, D, "SITI RAHMA"), ("B", "CL", 2, D, "SITI AMINAH"), ("B", "AK", 3, D, "SITI AMINAH"),
            ("B", "CL", 4, D, "KATRINA"), ("B", "TF", 5, D, "CATRINA"), ("B", "TO", 6, D, "RATNI"),
            ("B", "CL", 7, D, "RATNA"), ("B", "TF", 8, None, "KATRINA"), ("B", "AK", 9, D, "M. ARVAN"),
            ("B", "CL", 10, D, "MUHAMMAD ARVAN"), ("B", "TF", 11, D, None), ("B", "CL", 12, D, "NANI"),
            ("C", "TF", 13, D, "KATRINA")]
    df = normalised_lines(spark.createDataFrame(
        [(*r, Decimal(1), None, None) for r in rows], SCHEMA))
    got = {(r.batch_id, r.source, r.row_no): r.resolved_name
           for r in mt.resolve_lines(df).where("source != 'CL'").collect()}
    assert got == {
        ("B", "AK", 3): "SITI RAHMA",       # first letter and SITI, before the exact name further down
        ("B", "TF", 5): "KATRINA",          # score 0.857
        ("B", "TO", 6): "RATNI",            # score 0.8 isn't enough
        ("B", "TF", 8): "KATRINA",          # undated lines keep their name
        ("B", "AK", 9): "MUHAMMAD ARVAN",   # first letter and ARVAN
        ("B", "TF", 11): "NANI",            # a missing name is NAN, score 0.857
        ("C", "TF", 13): "KATRINA",         # another batch has no closings
    }


def day_names(data):
    """Distinct (batch, date, name, row) of movements and closings, names trimmed and in capitals."""
    lines = duckdb.sql(
        f"SELECT DISTINCT ON (batch_id, source, row_no) batch_id, txn_date, "
        f"upper(trim(coalesce(name, 'nan'), ' ' || chr(9) || chr(160))), row_no, source "
        f"FROM '{data}/ledger_lines.parquet'").fetchall()
    return [r for r in lines if r[4] != "CL"], [r for r in lines if r[4] == "CL" and r[1] is not None]


def test_pairs_hold_every_high_score_of_a_day(spark, data_root):
    data = os.path.join(data_root, "sf0.001")
    movements, closings = day_names(data)
    by_day = {}
    for batch, day, name, _, _ in closings:
        by_day.setdefault((batch, day), set()).add(name)
    got = {(r.batch_id, r.txn_date, r.movement_name, r.closing_name): r.rule
           for r in matching_jobs.same_person_pairs(spark, data).collect()}
    letters = lambda name: re.sub("[^A-Z ]", "", name).strip()
    high = {(batch, day, name, other) for batch, day, name, _, _ in set(movements)
            for other in by_day.get((batch, day), ()) if 2 * min(len(letters(name)), len(letters(other))) > 0.8 * len(letters(name) + letters(other))
            and score(letters(name), letters(other)) > 0.8}
    assert high <= got.keys()
    assert {pair for pair, rule in got.items() if rule == "score"} <= high


def test_lines_resolve_to_the_first_pair_of_the_day(spark, data_root):
    data = os.path.join(data_root, "sf0.001")
    movements, closings = day_names(data)
    pairs = {(r.batch_id, r.txn_date, r.movement_name, r.closing_name)
             for r in matching_jobs.same_person_pairs(spark, data).collect()}
    first = {}
    for batch, day, name, row, _ in closings:
        first[batch, day, name] = min(row, first.get((batch, day, name), row))
    choices = {}
    for batch, day, name, other in pairs:
        choices.setdefault((batch, day, name), []).append((first[batch, day, other], other))
    got = {(r.batch_id, r.source, r.row_no): r.resolved_name
           for r in matching_jobs.resolve_movement_names(spark, data).collect()}
    assert got == {(batch, source, row): min(choices.get((batch, day, name), [(0, name)]))[1]
                   for batch, day, name, row, source in movements}


def test_only_closings_before_the_native_match_are_scored(spark):
    names = spark.createDataFrame([("B", D, "KATRINA", "KATRINA", 2)], "batch_id string, txn_date date, name string, key string, before long")
    closings = spark.createDataFrame([("B", D, "CATRINA", 1, "CATRINA"), ("B", D, "KATRINE", 3, "KATRINE")],
                                     "batch_id string, txn_date date, name string, first_row long, key string")
    assert [r.c_name for r in mt.score_candidates(names, closings).collect()] == ["CATRINA"]
    assert {r.c_name for r in mt.score_candidates(names.drop("before"), closings).collect()} == {"CATRINA", "KATRINE"}


def test_names_that_differ_in_marks_only_are_compared_once(spark):
    rows = [("B", "CL", 4, D, "M. ARVAN"), ("B", "CL", 2, D, "M ARVAN"), ("B", "AK", 1, D, "M  ARVAN."), ("B", "TF", 3, D, "M ARVAN!"),
            ("B", "TO", 5, None, "M ARVAN")]
    lines = spark.createDataFrame([(*r, Decimal(1), None, None) for r in rows], SCHEMA)
    assert sorted(map(tuple, mt.day_keys(lines).select("key", "first_row", "moved").collect())) == [
        ("M  ARVAN", None, True), ("M ARVAN", 2, True)]


def test_crowded_days_resolve_as_quiet_ones_do(spark):
    rows = [("B", "CL", 1, D, "SITI RAHMA"), ("B", "CL", 2, D, "KATRINA"), ("B", "AK", 3, D, "SITI AMINAH"), ("B", "TF", 4, D, "CATRINA"),
            ("B", "TO", 5, D, "KATRINA"), ("B", "TO", 6, D, "BUDI"), ("C", "CL", None, D, "BUDI"), ("C", "AK", 7, D, "BUDI")]
    lines = spark.createDataFrame([(*r, Decimal(1), None, None) for r in rows], SCHEMA)
    quiet, crowded = (sorted(map(tuple, mt.resolved_keys(lines, most).collect())) for most in (100, 0))
    assert quiet == crowded == [("B", D, "CATRINA", "KATRINA"), ("B", D, "KATRINA", "KATRINA"), ("B", D, "SITI AMINAH", "SITI RAHMA")]
