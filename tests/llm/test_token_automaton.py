import os
import random
import unicodedata

import numpy as np
import pytest
from tokenizers import Tokenizer

from ledgerloom.llm import token_automaton
from ledgerloom.llm.token_automaton import TokenAutomaton, encode_documents


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def texts():
    rng = random.Random(4)
    parts = ["the", "Übergröße", "don't", "we'll", "aaaaaaaaaaaa", "hahahahaha", "x²½", "12345", "İIΣ", "é", "<|endoftext|>", "<|x", "日本語", "🙂🙂", "!!!???", "\x1c\x85 ", "\n\t ", "", "zzzqqqxxxjjj", "internationalisation"]
    made = ["".join(rng.choices("abcdeinorst ", k=rng.randrange(60))) for _ in range(1500)]
    return made + [rng.choice([" ", ""]).join(rng.choices(parts, k=rng.randrange(8))) for _ in range(1500)] + ["ab" * 20000]


def test_ids_and_text_equal_the_library(path):
    library, automaton = Tokenizer.from_file(path), TokenAutomaton(open(path, encoding="utf-8").read())
    for text in texts():
        ids = np.frombuffer(automaton.encode(text), "<u4").tolist()
        assert ids == library.encode(text, add_special_tokens=False).ids, text[:80]
        assert automaton.decode(automaton.encode(text)) == library.decode(ids, skip_special_tokens=False)


def test_every_character_counts_as_in_the_library(path):
    library, automaton = Tokenizer.from_file(path), TokenAutomaton(open(path, encoding="utf-8").read())
    recent = [c for c in range(0x20000) if unicodedata.category(chr(c)) == "Cn"]
    marks = [f"a{chr(c)}b 1{chr(c)}!{chr(c)}" for c in [*range(0, 0xD800, 5), *recent]]
    for text, expected in zip(marks, library.encode_batch(marks, add_special_tokens=False)):
        assert np.frombuffer(automaton.encode(text), "<u4").tolist() == expected.ids, ascii(text)


def test_forgetting_states_and_words_changes_nothing(path, monkeypatch):
    definition = open(path, encoding="utf-8").read()
    expected = list(map(TokenAutomaton(definition).encode, texts()))
    monkeypatch.setattr(token_automaton, "KEPT_STATES", 5)
    monkeypatch.setattr(token_automaton, "KEPT_BYTES", 50)
    assert list(map(TokenAutomaton(definition).encode, texts())) == expected


def test_every_row_is_encoded(spark, path):
    rows = [(1, "Hello there", 1), (2, None, 2), (3, "", 3), (1, "Hello there", 1)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, ids int")
    found = encode_documents(documents, open(path, encoding="utf-8").read())
    assert sorted((r.doc_id, r.n_tokens, r.decoded) for r in found.collect()) == [
        (1, 2, "hello</w> there</w>"), (1, 2, "hello</w> there</w>"), (2, 0, ""), (3, 0, "")]
    assert encode_documents(documents.limit(0), open(path, encoding="utf-8").read()).count() == 0
