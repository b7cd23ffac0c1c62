"""Prepare a corpus for training: judge quality, drop near copies, cut benchmark passages, redact
personal data, and encode what is left as tokens.

Every stage reads all rows that the one before it kept. All stages but the last return the columns
of documents; the last returns token ids. Intermediate tables go to the shared checkpoint folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.llm.near_copies import keep_one_of_each
from ledgerloom.llm.personal_data import fit_field, redact_documents
from ledgerloom.llm.phrase_index import cut_benchmark_passages
from ledgerloom.llm.quality import fit_quality, keep_good_documents
from ledgerloom.llm.queries import tokenizer_definition
from ledgerloom.llm.token_automaton import encode_documents
from ledgerloom.session import checkpoint_dir


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return keep_good_documents(docs, fit_quality(docs, spark.read.parquet(f"{sf_dir}/labels.parquet")))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return keep_one_of_each(docs)


def cut_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return cut_benchmark_passages(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def redact_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return redact_documents(docs, fit_field(docs))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return encode_documents(docs, tokenizer_definition()).select("doc_id", "n_tokens", "ids")


STAGES = [
    ("quality", drop_low_quality),
    ("near copies", drop_near_copies),
    ("benchmark passages", cut_benchmark),
    ("personal data", redact_personal_data),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to documents, each written as a table and read again by the next."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = f"{checkpoint_dir(spark)}/corpus-{uuid.uuid4().hex}"
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
