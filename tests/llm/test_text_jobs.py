"""The ready jobs return what they promise for a small folder of documents."""

import hashlib
import os

import pytest

from ledgerloom.llm import queries

# Made up for the test: no real person, card or number.
TEXTS = ["Write to ana@example.org or bo@example.org, call +62 812-3456-7890.", "Card 4111 1111 1111 1111 from 10.0.0.1", "", None]


@pytest.fixture
def folder(spark, tmp_path):
    spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(0, 1), (1, 0)], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    return str(tmp_path)


def test_personal_data_counts_and_digest(spark, folder):
    rows = {r.doc_id: r for r in queries.personal_data_spans(spark, folder).collect()}
    assert {i: (r.n_email, r.n_ip, r.n_card, r.n_phone) for i, r in rows.items()} == {
        0: (2, 0, 0, 1), 1: (0, 1, 1, 0), 2: (0, 0, 0, 0), 3: (0, 0, 0, 0)}
    plain = {0: "email:9:24,email:28:42,phone:49:66", 1: "ip:30:38,card:5:24", 2: "", 3: ""}
    assert {i: r.base_sha256 for i, r in rows.items()} == {i: hashlib.sha256(s.encode()).hexdigest() for i, s in plain.items()}


def test_quality_scores_every_document(spark, folder):
    rows = queries.document_quality(spark, folder).collect()
    assert sorted(r.doc_id for r in rows) == [0, 1, 2, 3]
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in rows)


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs the tokenizer files")
def test_token_digests_equal_the_tokenizers_library(spark, folder):
    import numpy as np
    from tokenizers import Tokenizer
    reference = Tokenizer.from_str(queries.tokenizer_definition())
    for row in queries.token_digests(spark, folder).collect():
        ids = reference.encode(TEXTS[row.doc_id] or "", add_special_tokens=False).ids
        decoded = reference.decode(ids, skip_special_tokens=False)
        assert (row.n_tokens, row.ids_sha256, row.decoded_sha256) == (
            len(ids), hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest(), hashlib.sha256(decoded.encode()).hexdigest())
