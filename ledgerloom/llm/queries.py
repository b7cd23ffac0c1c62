"""Ready jobs over a folder of tables: each reads whole tables and returns its full result."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm import language, main_text, near_copies, neighbours, ngram_model, periodic_runs, personal_data, phrase_index, quality, source_audit, suffix_merge, token_automaton, toxicity
from ledgerloom.llm.samples import fold


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document; a third of the labels is held out from learning."""
    documents, held_out = _table(spark, folder, "documents"), fold(3) == 1
    model = quality.fit_quality(documents, _table(spark, folder, "labels").where(~held_out))
    return quality.score_quality(documents, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def nearest_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest vectors of every fiftieth vector."""
    return neighbours.nearest_vectors(_table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0)


def document_language(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document; a fifth of the documents is held out from learning."""
    documents, held_out = _table(spark, folder, "documents"), fold(5) == 0
    network = language.fit_languages(documents.where(~held_out))
    return language.identify_languages(documents, network).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document; a quarter of the labels is held out from learning."""
    documents, held_out = _table(spark, folder, "documents"), fold(4) == 2
    lexicon = toxicity.learn_lexicon(documents, _table(spark, folder, "labels").where(~held_out))
    return toxicity.score_toxicity(documents, lexicon).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted")
    )


def page_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """The article's text of every page."""
    return main_text.extract_main_text(_table(spark, folder, "pages"), main_text.fit_blocks(main_text.labelled_pages()))


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts and digest of the plain cases, and all spans."""
    documents = _table(spark, folder, "documents")
    found = personal_data.find_personal_data(documents, personal_data.fit_field(documents))
    plain = F.filter("spans", lambda span: span["base"])
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
    kinds = F.transform(plain, lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind in personal_data.KINDS]
    return found.select("doc_id", *counts, F.sha2(listed(plain).cast("binary"), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def near_copy_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Class of near copies and number of similar documents, for every document."""
    return near_copies.join_near_copies(_table(spark, folder, "documents"))


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document stands in the benchmark, and in which items."""
    return phrase_index.find_benchmark_passages(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def text_likelihood(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of every document under word counts and under the pair model; a seventh is held out."""
    held_out = fold(7) == 2
    return ngram_model.score_texts(_table(spark, folder, "documents"), ~held_out).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )


def tokenizer_definition(folder: str | None = None, name: str = "word_bpe_49k.json") -> str:
    """The text of a tokenizer file; the folder defaults to the one that TOKENIZER_DIR names."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Number of tokens, digest of the ids and digest of the text decoded from them, by document."""
    encoded = token_automaton.encode_documents(_table(spark, folder, "documents"), tokenizer_definition())
    return encoded.select(
        "doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256")
    )


def periodic_run_digests(documents: DataFrame) -> DataFrame:
    """The strongest periodic run of every document, with digests of all its runs and of the text without repetition."""
    found = periodic_runs.find_periodic_runs(documents)
    best = [F.col(f"strongest.{name}").alias(name) for name in ("start", "length", "period")]
    line = lambda run: F.concat(F.concat_ws(",", *[run[name].cast("string") for name in ("start", "length", "period")]), F.lit("\n"))
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), *best,
        F.call_function("div", F.col("strongest.length") * 1000, F.col("strongest.period")).alias("exponent_milli"),
        F.sha2(F.array_join(F.transform("runs", line), "").cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"),
    )


def source_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """How far every source's word use departs from its language's other sources, and by which terms."""
    return source_audit.audit_sources(_table(spark, folder, "documents"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without passages of 400 bytes that occur elsewhere: sizes and digest."""
    cut = suffix_merge.remove_repeated_passages(_table(spark, folder, "documents"))
    gone = F.aggregate("removed", F.lit(0).cast("long"), lambda total, span: total + span["end"] - span["start"])
    return cut.select(
        "doc_id", "n_bytes", gone.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
