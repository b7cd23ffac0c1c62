import random
import time

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from ledgerloom.llm.language import fit_languages, identify_languages
from ledgerloom.llm.neighbours import BitCodes, nearest_vectors
from ledgerloom.llm.quality import fit_quality, measure_passages, score_quality
from ledgerloom.llm.toxicity import Lexicon, fold_text, learn_lexicon, score_toxicity

ODD = [(900, None), (901, ""), (902, " \n"), (903, "12 .")]


def made_up_documents(spark, ways):
    """Invented texts, each way of writing in turn; the way's number is the label."""
    rng = random.Random(1)
    rows = [(i, ways[i % len(ways)](rng)) for i in range(240)]
    labels = spark.createDataFrame([(i, i % len(ways), i % len(ways)) for i in range(160)] + [(1, None, None)], "doc_id long, quality int, toxic int")
    return spark.createDataFrame(rows + ODD, "doc_id long, text string").selectExpr("*", "1 score"), labels


def held_out_accuracy(found, least=0.5):
    scores = {row.doc_id: row.score for row in found.collect()}
    assert len(scores) == 244 and all(0 <= score <= 1 for score in scores.values())
    return np.mean([(scores[i] >= least) == i % 2 for i in range(160, 240)])


def test_quality_is_learned_from_document_labels(spark):
    prose = lambda rng: " ".join("".join(rng.choices("aeionrst", k=rng.randint(2, 8))) for _ in range(150)) + "."
    documents, labels = made_up_documents(spark, [lambda rng: prose(rng).upper().replace(" ", "!! "), prose])
    assert held_out_accuracy(score_quality(documents, fit_quality(documents, labels))) > 0.95
    assert score_quality(documents, fit_quality(documents, labels.limit(0))).count() == 244
    assert measure_passages(pa.array(["a " * 200, None]))[1].tolist() == [0, 4, 5]


def test_insults_are_found_through_disguise(spark):
    lexicon = Lexicon({fold_text("idiot"): 5.0, fold_text("trash"): 5.0})
    assert min(map(lexicon.burden, ["you 1d10t", "IDIOT!!", "іdіоt", "ídiot,"])) > 4
    assert lexicon.burden("put it in the trash can") == lexicon.burden("idiotic") == lexicon.burden("") == 0
    assert lexicon.burden("idiot " + "word " * 900) < lexicon.burden("idiot")
    words = lambda rng: " ".join(rng.choices(["tree", "house", "on", "the", "blue"], k=40))
    documents, labels = made_up_documents(spark, [words, lambda rng: words(rng) + " blargface " + words(rng)])
    assert held_out_accuracy(score_toxicity(documents, learn_lexicon(documents, labels)), 0.3) > 0.95
    assert score_toxicity(documents, learn_lexicon(documents, labels.limit(0))).count() == 244


def test_burden_equals_searching_for_every_entry():
    rng = random.Random(5)
    lexicon = Lexicon({" aba ": 2.0, " ab": 1.0, " ba ": 3.0}, exceptions=["ab ba", "ba aba", "b ab"])
    for _ in range(300):
        folded = fold_text(" ".join("".join(rng.choices("ab", k=rng.randint(1, 4))) for _ in range(rng.randint(0, 30))))
        excepted = {i for phrase in lexicon.exceptions for at in range(len(folded)) if folded.startswith(phrase, at) for i in range(at, at + len(phrase) - 1)}
        heaviest = [max([0.0, *(w for entry, w in lexicon.weights.items() if folded.startswith(entry, at))]) for at in range(len(folded)) if at not in excepted]
        assert np.isclose(lexicon.burden(folded), sum(heaviest) / (1 + np.log10(1 + folded.count(" ") / 100)))


def test_very_many_exception_phrases_take_seconds():
    began = time.monotonic()
    assert Lexicon({fold_text("trash"): 5.0}).burden("trash can " * 100_000 + "trash") > 0
    assert time.monotonic() - began < 20


def test_languages_are_told_apart_by_their_bytes(spark):
    write = lambda letters: lambda rng: " ".join("".join(rng.choices(letters, k=5)) for _ in range(60))
    documents, _ = made_up_documents(spark, [write("abcdeéè"), write("wxyzкло")])
    labelled = documents.withColumn("lang", F.when(F.col("doc_id") < 160, F.when(F.col("doc_id") % 2 == 0, "aa").otherwise("ww")))
    found = {row.doc_id: row.lang_pred for row in identify_languages(documents, fit_languages(labelled)).collect()}
    assert np.mean([found[i] == ("ww" if i % 2 else "aa") for i in range(160, 240)]) > 0.95
    assert {found[i] for i, _ in ODD} == {"und"}
    assert {r.lang_pred for r in identify_languages(documents, fit_languages(labelled.limit(0))).collect()} == {"und"}


def test_codes_spare_most_comparisons():
    vectors = np.random.default_rng(7).normal(size=(3000, 64))
    vectors[0] = vectors[1]
    codes, units = BitCodes(vectors), vectors / np.sqrt((vectors**2).sum(1))[:, None]
    compared = found = 0
    for query, estimate in enumerate(codes.estimate(units[:60])):
        chosen = codes.worth_comparing(estimate, np.arange(3000) != query, 5)
        cosines = units @ units[query]
        cosines[query] = -2
        compared += len(chosen)
        found += len(set(np.argsort(-cosines)[:5]) & set(chosen))
    assert compared < 0.5 * 60 * 3000 and found >= 0.9 * 300


def test_nearest_vectors_equal_all_comparisons(spark, monkeypatch):
    from ledgerloom.llm import neighbours

    monkeypatch.setattr(neighbours, "BLOCK_VECTORS", 150)
    monkeypatch.setattr(neighbours, "BLOCK_QUERIES", 20)
    vectors = np.random.default_rng(3).normal(size=(600, 24)).astype(np.float32)
    vectors[300:340] = vectors[7]
    odd = [(700, None), (750, [0.0] * 24), (800, [float("nan")] * 24), (850, [None] * 24), (900, [1.0, 2.0]), (950, [])]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    table = spark.createDataFrame(rows + rows[:40] + odd + [(None, rows[0][1])], "vec_id long, embedding array<float>")
    found = nearest_vectors(table, F.col("vec_id") % 10 == 0).collect()
    exact, norms, ids = vectors.astype(float), np.sqrt((vectors.astype(float) ** 2).sum(1)), np.arange(600)
    right = 0
    for query in range(0, 600, 10):
        cosines = (exact * exact[query]).sum(1) / (norms * norms[query])
        cosines[query] = -2
        wanted = np.lexsort((ids, -cosines))[:5]
        rows = sorted((r.rank, r.vec_id, r.score) for r in found if r.query_id == query)
        assert np.allclose([r[2] for r in rows], cosines[wanted], atol=1e-12)
        right += [r[1] for r in rows] == wanted.tolist()
    assert right >= 58 and len(found) == 300 and {r.query_id for r in found} == set(range(0, 600, 10))
    assert nearest_vectors(table.limit(0), F.lit(True)).count() == 0
