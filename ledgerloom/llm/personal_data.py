"""Find and redact personal data with a skip-chain conditional random field.

Patterns find the plain cases. Tokens with a digit or an at sign are then nodes of a random field
for each document; all other tokens are fixed to "none", which splits the chain without changing
its marginals. Neighbours in the text share an edge, and so do tokens that repeat or look alike
anywhere in the document, so that they tend to get one label. Weights are learned from the plain
cases by pseudo-likelihood, labels are inferred by loopy belief propagation, and spans that the
patterns missed (two card numbers side by side, say) are added when the field is sure of them.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.phrase_index import replace_texts
from ledgerloom.llm.words import in_blocks

KINDS = ("email", "ip", "card", "phone")
TRAINING_DOCUMENTS = 4000
SURE = 0.95
FOUND = "doc_id long, spans array<struct<kind: string, start: long, end: long, base: boolean>>"
Span = tuple[str, int, int]

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_TOKEN = re.compile(r"(?<!\S)[^\s0-9@]*[0-9@]\S*")
_DIGIT = re.compile("[0-9@]")


def passes_luhn(digits: str) -> bool:
    total = sum(map(int, digits[-1::-2])) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def _emails(text: str) -> Iterator[Span]:
    """From each at sign outwards, which finds the leftmost matches in linear time."""
    free, at = 0, text.find("@")
    while at >= 0:
        begin = at
        while begin > free and text[begin - 1] in _LOCAL:
            begin -= 1
        domain = _DOMAIN.match(text, at + 1) if begin < at else None
        if domain:
            free = domain.end()
            yield "email", begin, free
        at = text.find("@", max(at + 1, free))


def plain_spans(text: str) -> list[Span]:
    """What the patterns find, by kind and place; matches of a kind don't overlap."""
    if not _DIGIT.search(text):
        return list(_emails(text)) if "@" in text else []
    spans = list(_emails(text))
    spans += [("ip", *m.span()) for m in _IP.finditer(text) if all(len(p := part.lstrip("0") or "0") <= 3 and int(p) <= 255 for part in m[0].split("."))]
    for kind, pattern, least, most in (("card", _CARD, 16, 19), ("phone", _PHONE, 8, 15)):
        for match in pattern.finditer(text):
            digits = re.sub("[^0-9]", "", match[0]) if len(match[0]) >= least else ""
            if least <= len(digits) <= most and (kind == "phone" or passes_luhn(digits)):
                spans.append((kind, *match.span()))
    return spans


def _looks(token: str) -> list[float]:
    """What a token looks like; digits with a right check sum and parts up to 255 count too."""
    digits = re.sub("[^0-9]", "", token)
    letters = any(c.isalpha() for c in token)
    parts = token.strip(".,;:!?'\"()*#$%&|").split(".")
    address = len(parts) == 4 and all(p.isascii() and p.isdigit() and len(p) <= 3 and int(p) <= 255 for p in parts)
    count, dots = len(digits), token.count(".")
    card = 16 <= count <= 19 and not letters and dots <= 1
    return [
        1, "@" in token and "." in token.partition("@")[2], "@" in token, letters, address, card and passes_luhn(digits), card, dots >= 3,
        token[0] == "+", token[0] == "(" or ")" in token, "-" in token, count == 0, count <= 2, 3 <= count <= 4, 5 <= count <= 7, 8 <= count <= 15, count > 19,
    ]


class Field:
    """Tokens of some documents with their looks, edges (chain first, then skip) and places."""

    def __init__(self, texts: list[str]):
        self.document, self.place, looks, chain, skip = [], [], [], [], []
        for number, text in enumerate(texts):
            last_end, same = -9, {}
            for match in _TOKEN.finditer(text):
                node = len(looks)
                token = match[0]
                looks.append(_looks(token))
                self.document.append(number)
                self.place.append(match.span())
                beside = match.start() - last_end == 1
                if beside:
                    chain.append((node - 1, node))
                last_end = match.end()
                shape = re.sub("[A-Za-z]+", "a", re.sub("[0-9]+", "9", token))
                before = {same.get(("token", token)), same.get(("shape", shape))} - {None, node - 1 if beside else None}
                skip += [(other, node) for other in before]
                same["token", token] = same["shape", shape] = node
        self.looks = np.array(looks, float).reshape(len(looks), len(_looks("1")))
        self.edges = np.array(chain + skip, int).reshape(-1, 2)
        self.is_skip = np.arange(len(self.edges)) >= len(chain)


class SkipChainField:
    """Weights of looks, of neighbouring labels and of agreement over skip edges; label 0 is none."""

    def __init__(self):
        size = len(KINDS) + 1
        self.look, self.chain, self.agree = np.zeros((len(_looks("1")), size)), np.zeros((size, size)), np.zeros(size)

    def fit(self, field: Field, labels: np.ndarray, rounds: int = 400, rate: float = 0.5) -> SkipChainField:
        if not len(labels):
            return self
        one_hot = np.eye(len(self.agree))[labels]
        (left, right), (early, late) = field.edges[~field.is_skip].T, field.edges[field.is_skip].T
        agreeing = np.zeros_like(one_hot)
        np.add.at(agreeing, early, one_hot[late])
        np.add.at(agreeing, late, one_hot[early])
        for _ in range(rounds):
            power = field.looks @ self.look + agreeing * self.agree
            np.add.at(power, right, self.chain[labels[left]])
            np.add.at(power, left, self.chain[:, labels[right]].T)
            power = np.exp(power - power.max(1, keepdims=True))
            error = (one_hot - power / power.sum(1, keepdims=True)) / np.sqrt(len(labels))
            self.look += rate * (field.looks.T @ error / np.sqrt(len(labels)) - 1e-5 * self.look)
            self.agree += rate * 0.1 * ((agreeing * error).sum(0) / np.sqrt(len(labels)) - 1e-3 * self.agree)
            step = one_hot[left].T @ error[right] + error[left].T @ one_hot[right]
            self.chain += rate * (step / np.sqrt(len(labels)) - 1e-4 * self.chain)
        return self

    def marginals(self, field: Field, rounds: int = 12) -> np.ndarray:
        """Loopy belief propagation over all documents' edges at once, with damped messages."""
        belief = field.looks @ self.look
        source = np.concatenate([field.edges[:, 0], field.edges[:, 1]])
        target = np.concatenate([field.edges[:, 1], field.edges[:, 0]])
        reverse = np.roll(np.arange(len(source)), len(field.edges))
        skips = np.diag(np.clip(self.agree, 0, 2))
        pair = np.where(np.concatenate([field.is_skip] * 2)[:, None, None], skips, self.chain)
        pair[len(field.edges) :] = pair[len(field.edges) :].transpose(0, 2, 1)
        messages, own = np.zeros((len(source), belief.shape[1])), belief
        for _ in range(rounds if len(source) else 0):
            into = (belief[source] - messages[reverse])[:, :, None] + pair
            top = into.max(1)
            fresh = top + np.log(np.exp(into - top[:, None]).sum(1))
            fresh -= fresh.max(1, keepdims=True)
            moved = np.abs(fresh - messages).max()
            messages = 0.5 * (messages + fresh)
            belief = own.copy()
            np.add.at(belief, target, messages)
            if moved < 1e-3:
                break
        belief = np.exp(belief - belief.max(1, keepdims=True))
        return belief / belief.sum(1, keepdims=True)


def plain_labels(field: Field, spans: list[list[Span]]) -> np.ndarray:
    """For each token the kind of the plain span that touches it, or 0."""
    labels, last, by_kind = np.zeros(len(field.place), int), None, {}
    for node, (number, (start, end)) in enumerate(zip(field.document, field.place)):
        if number != last:
            last, by_kind = number, {kind: [span[1:] for span in spans[number] if span[0] == kind] for kind in KINDS}
        for label, kind in enumerate(KINDS, 1):
            # Spans of a kind are in order and don't overlap, so only the last one that begins before the token's end can touch it.
            before = bisect_left(by_kind[kind], (end,))
            if before and by_kind[kind][before - 1][1] > start:
                labels[node] = label
                break
    return labels


def training_labels(field: Field, texts: list[str]) -> np.ndarray:
    """Labels of the plain cases, in the text or in the token taken alone."""
    labels = plain_labels(field, list(map(plain_spans, texts)))
    for node in np.flatnonzero(labels == 0).tolist():
        start, end = field.place[node]
        alone = plain_spans(texts[field.document[node]][start:end])
        labels[node] = KINDS.index(alone[0][0]) + 1 if alone else 0
    return labels


def fit_field(documents: DataFrame, most: int = TRAINING_DOCUMENTS) -> SkipChainField:
    """Learn from the plain cases in at most so many documents, chosen by a hash of the id."""
    chosen = documents.select(F.col("doc_id").cast("long").alias("chosen_id")).distinct().orderBy(F.xxhash64("chosen_id"), "chosen_id").limit(most)
    texts = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).join(F.broadcast(chosen), F.col("doc_id") == F.col("chosen_id"), "left_semi")

    def with_tokens(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([t for t in batch.column("text").to_pylist() if t and _DIGIT.search(t)], pa.string())], ["text"])

    rows = [row[0] for row in texts.select("text").mapInArrow(with_tokens, "text string").collect()]
    field = Field(rows)
    return SkipChainField().fit(field, training_labels(field, rows))


def all_spans(texts: list[str], model: SkipChainField) -> list[list[tuple[str, int, int, bool]]]:
    """Plain spans, and those that only the field finds, by kind and place."""
    plain = list(map(plain_spans, texts))
    found = [[(*span, True) for span in spans] for spans in plain]
    field = Field(texts)
    if len(field.place):
        marginals = model.marginals(field)
        label = marginals.argmax(1)
        sure = np.flatnonzero((label > 0) & (marginals.max(1) >= SURE) & (plain_labels(field, plain) == 0))
        for node in sure.tolist():
            number, (start, end) = field.document[node], field.place[node]
            token, kind = texts[number][start:end], KINDS[label[node] - 1]
            core = re.search(r"[0-9+(].*[0-9]" if kind != "email" else r"[A-Za-z0-9].*[A-Za-z0-9]", token, re.S)
            if core:
                found[number].append((kind, start + core.start(), start + core.end(), False))
    for spans in found:
        spans.sort(key=lambda span: (KINDS.index(span[0]), span[1]))
    return found


def find_personal_data(documents: DataFrame, model: SkipChainField) -> DataFrame:
    """Every document's spans in code points, end exclusive; base marks those of the patterns.
    Null texts have none. Repeated rows are searched each."""

    def find(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("base", pa.bool_())]))
        for block in in_blocks(batches):
            spans = all_spans([text or "" for text in block.column("text").to_pylist()], model)
            rows = [[dict(zip(("kind", "start", "end", "base"), span)) for span in each] for each in spans]
            yield pa.RecordBatch.from_arrays([block.column("doc_id"), pa.array(rows, kind)], ["doc_id", "spans"])

    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(find, FOUND)


def redact(text: str, spans: list[tuple[str, int, int, bool]]) -> str:
    """Put the kind in brackets in place of each span; spans that overlap become one."""
    parts, at = [], 0
    for kind, start, end, _ in sorted(spans, key=lambda span: (span[1], -span[2])):
        if start >= at:
            parts += [text[at:start], f"[{kind}]"]
        at = max(at, end)
    return "".join([*parts, text[at:]])


def redact_documents(documents: DataFrame, model: SkipChainField) -> DataFrame:
    """All documents with personal data replaced by its kind; other texts and columns stay as they are."""

    def replace(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in in_blocks(batches):
            texts = block.column("text").to_pylist()
            spans = all_spans([text or "" for text in texts], model)
            yield replace_texts(block, [redact(t, s) if s else t for t, s in zip(texts, spans)]) if any(spans) else block

    return documents.mapInArrow(replace, documents.schema)
