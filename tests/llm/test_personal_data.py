import random
import re
import time

from ledgerloom.llm.personal_data import Field, SkipChainField, all_spans, find_personal_data, fit_field, passes_luhn, plain_spans, redact_documents, training_labels

CARD, OTHER_CARD = "4111111111111111", "5500005555555559"  # public test numbers, no real cards
PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def brute_force(text):
    spans = []
    for kind, pattern in PATTERNS.items():
        for m in re.finditer(pattern, text):
            digits = "".join(c for c in m[0] if c in "0123456789")
            right = {
                "email": True,
                "ip": kind == "ip" and all(int(p) <= 255 for p in m[0].split(".")),
                "card": 16 <= len(digits) <= 19 and passes_luhn(digits),
                "phone": 8 <= len(digits) <= 15,
            }[kind]
            if right:
                spans.append((kind, *m.span()))
    return spans


def made_up_texts(count=300):
    """Invented sentences with invented addresses and numbers."""
    rng = random.Random(8)
    number = lambda n: "".join(rng.choices("0123456789", k=n))
    things = [
        lambda: f"a.{number(2)}@mail{number(1)}.example.com", lambda: ".".join(str(rng.randrange(256)) for _ in range(4)),
        lambda: f"+1 ({number(3)}) 555-{number(4)}", lambda: CARD, lambda: OTHER_CARD, lambda: number(16), lambda: f"version {number(1)}.", lambda: f'"{rng.randbytes(12).hex()}"',
    ]
    return [" ".join(rng.choice(things)() if rng.random() < 0.06 else rng.choice(["and", "thé", "other,", "words"]) for _ in range(80)) for _ in range(count)]


def test_check_sum():
    assert passes_luhn(CARD) and passes_luhn(OTHER_CARD) and not passes_luhn("4111111111111112")


def test_plain_spans_equal_the_patterns():
    rng = random.Random(2)
    texts = made_up_texts() + ["".join(rng.choices("a1.9@+-( )é5", k=60)) for _ in range(4000)] + ["a@b@c.d@e.f", "@", "", "0001.2.3.255", "1.2.3.4.5.6.7.8", "a" * 3000, "1" * 3000]
    for text in texts:
        assert plain_spans(text) == brute_force(text), text[:99]


def test_field_adds_what_patterns_miss_and_nothing_to_clean_text():
    texts = made_up_texts()
    field = Field(texts)
    model = SkipChainField().fit(field, training_labels(field, texts))
    side_by_side = f"pay {CARD} {OTHER_CARD} now"
    found = all_spans([side_by_side, "Licensed under version 3. of 2024, 12 pages", ""], model)
    assert [(side_by_side[a:b], base) for _, a, b, base in found[0]] == [(CARD, False), (OTHER_CARD, False)]
    assert found[1:] == [[], []]


def test_distant_mentions_share_an_edge_with_only_words_between():
    field = Field([f"pay {CARD} and later, once more, {CARD} again", f"{CARD} {CARD}", f"{CARD} or", CARD])
    assert field.edges[field.is_skip].tolist() == [[0, 1]]
    assert field.edges[~field.is_skip].tolist() == [[2, 3]]


def test_redaction_keeps_rows_and_columns(spark):
    rows = [(1, "write to a.1@b.example.com, or 10.0.0.1!", 40), (2, None, None), (3, "", 0), (4, "clean", 5)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, n_chars int").selectExpr("*", "1 spans")
    model = fit_field(documents)
    redacted = redact_documents(documents, model)
    assert redacted.columns == documents.columns
    assert sorted(tuple(r)[:3] for r in redacted.collect()) == [(1, "write to [email], or [ip]!", 26), *rows[1:]]
    assert find_personal_data(documents.limit(0), fit_field(documents.limit(0))).count() == 0


def test_very_long_texts_take_seconds():
    texts = ["a.1@b.example.com " * 100_000, "0" * 100_000 + "7.1.1.1", f"{CARD} or 10.0.0.1, " * 30_000]  # invented addresses
    model, began = SkipChainField(), time.monotonic()
    addresses, zeros, mixed = all_spans(texts, model)
    assert len(addresses) == 100_000 and zeros == [("ip", 0, 100_007, True)] and len(mixed) == 60_000
    assert time.monotonic() - began < 60
