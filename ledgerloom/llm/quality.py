"""Judge whole documents by attention over their passages.

Every text is cut into passages. Each passage becomes a small vector of measurements, an encoder
turns it into a representation, and gated attention decides how much each passage counts for the
document. Encoder, attention and classifier learn together from document labels alone.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.samples import labelled_sample
from ledgerloom.llm.words import NOT_SPACE, in_blocks, join_words, mix, split_words

PASSAGE_WORDS = 64
PAIR_BUCKETS = 32
TRAINING_DOCUMENTS = 20_000
_KINDS = np.select(
    [[chr(b).isupper() and b < 128 for b in range(256)], [chr(b).islower() and b < 128 for b in range(256)],
     [chr(b).isdigit() and b < 128 for b in range(256)], [b >= 128 for b in range(256)],
     [b in b".,;:!?'\"()-" for b in range(256)], [b in b" \t\v\f\r" for b in range(256)], [b == 10 for b in range(256)]],
    range(7), 7,
)
_PAIRS = np.random.default_rng(5).integers(0, PAIR_BUCKETS, (8, 8))


def _share(part: np.ndarray, passage: np.ndarray, count: int, size: np.ndarray) -> np.ndarray:
    return np.bincount(passage, part, minlength=count)[:count] / size


def measure_passages(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A row of measurements for each passage, and where each document's passages begin.
    A text without words is one passage of zeros."""
    words = split_words(texts, NOT_SPACE)
    counts = np.diff(words.first)
    passages = np.maximum(1, -(-counts // PASSAGE_WORDS))
    first = np.concatenate([[0], np.cumsum(passages)])
    total = int(first[-1])
    if not len(words.hashes):
        return np.zeros((total, 8 + 6 + PAIR_BUCKETS), np.float32), first
    document = words.documents()
    place = np.arange(len(words.hashes)) - words.first[document]
    passage = first[document] + place // PASSAGE_WORDS
    size = np.maximum(1, np.bincount(passage, minlength=total))

    kinds = _KINDS[words.data].astype(np.int64)
    widths = np.diff(np.append(words.starts, len(words.data)))
    before = words.starts[0]
    of_byte = np.repeat(passage, widths)
    kinds = kinds[before:]
    in_bytes = np.maximum(1, np.bincount(of_byte, minlength=total))
    shares = np.bincount(of_byte * 8 + kinds, minlength=total * 8).reshape(total, 8) / in_bytes[:, None]
    pairs = _PAIRS[kinds[:-1], kinds[1:]]
    shapes = np.bincount(of_byte[1:] * PAIR_BUCKETS + pairs, minlength=total * PAIR_BUCKETS)

    lengths = (words.ends - words.starts).astype(float)
    last = _KINDS[words.data[words.ends - 1]]
    mean = _share(lengths, passage, total, size)
    spread = np.sqrt(np.maximum(0, _share(lengths**2, passage, total, size) - mean**2))
    runs, of_run = join_words(words, 3)
    run_document = np.repeat(np.arange(len(counts)), np.diff(of_run))
    seen_before = _repeats(runs + mix(run_document.astype(np.uint64)))
    run_passage = first[run_document] + (np.arange(len(runs)) - of_run[run_document]) // PASSAGE_WORDS
    alone = _repeats(words.hashes + mix(passage.astype(np.uint64)))
    more = [
        np.log1p(mean), np.log1p(spread), _share(last == 7, passage, total, size), _share(last == 4, passage, total, size),
        _share(seen_before, run_passage, total, size), _share(alone, passage, total, size),
    ]
    return np.column_stack([shares, *more, np.sqrt(shapes.reshape(total, -1) / in_bytes[:, None])]).astype(np.float32), first


def _repeats(keys: np.ndarray) -> np.ndarray:
    """Which keys also stand elsewhere in the array."""
    order = np.argsort(keys)
    same = keys[order[1:]] == keys[order[:-1]]
    repeated = np.zeros(len(keys), bool)
    repeated[order[1:]] |= same
    repeated[order[:-1]] |= same
    return repeated


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class PassageAttention:
    """Encoder, gated attention and classifier over passages, fitted by gradient descent."""

    def __init__(self, width: int, hidden: int = 24, gate: int = 12, seed: int = 11):
        rng = np.random.default_rng(seed)
        shapes = {"encode": (width, hidden), "shift": (hidden,), "look": (hidden, gate), "open": (hidden, gate), "weigh": (gate,), "judge": (hidden,), "base": (1,)}
        self.weights = {name: rng.normal(0, 1 / np.sqrt(shape[0]), shape) for name, shape in shapes.items()}
        for name in ("shift", "base"):
            self.weights[name][:] = 0
        self.centre, self.scale = np.zeros(width), np.ones(width)

    def _forward(self, passages: np.ndarray, first: np.ndarray) -> dict[str, np.ndarray]:
        w = self.weights
        coded = np.tanh(passages @ w["encode"] + w["shift"])
        looked, opened = np.tanh(coded @ w["look"]), _sigmoid(coded @ w["open"])
        power = np.exp((looked * opened) @ w["weigh"])
        document = np.repeat(np.arange(len(first) - 1), np.diff(first))
        share = power / np.add.reduceat(power, first[:-1])[document]
        blend = np.add.reduceat(share[:, None] * coded, first[:-1])
        return {"coded": coded, "looked": looked, "opened": opened, "share": share, "document": document, "blend": blend, "score": _sigmoid(blend @ w["judge"] + w["base"])}

    def _slopes(self, passages: np.ndarray, first: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        w, x = self.weights, self._forward(passages, first)
        error = (x["score"] - labels) / len(labels)
        to_blend = (error[:, None] * w["judge"])[x["document"]]
        worth = (to_blend * x["coded"]).sum(1)
        mean = np.add.reduceat(x["share"] * worth, first[:-1])[x["document"]]
        to_power = (x["share"] * (worth - mean))[:, None]
        to_look = to_power * w["weigh"] * x["opened"] * (1 - x["looked"] ** 2)
        to_open = to_power * w["weigh"] * x["looked"] * x["opened"] * (1 - x["opened"])
        to_code = (x["share"][:, None] * to_blend + to_look @ w["look"].T + to_open @ w["open"].T) * (1 - x["coded"] ** 2)
        return {
            "encode": passages.T @ to_code, "shift": to_code.sum(0), "look": x["coded"].T @ to_look, "open": x["coded"].T @ to_open,
            "weigh": (to_power * x["looked"] * x["opened"]).sum(0), "judge": x["blend"].T @ error, "base": error.sum(keepdims=True),
        }

    def fit(self, passages: np.ndarray, first: np.ndarray, labels: np.ndarray, rounds: int = 1500, batch: int = 256, rate: float = 0.01) -> PassageAttention:
        if not len(labels):
            return self
        self.centre, self.scale = passages.mean(0), passages.std(0) + 1e-3
        passages, rng = (passages - self.centre) / self.scale, np.random.default_rng(3)
        prior = np.clip(labels.mean(), 0.01, 0.99)
        self.weights["base"][:] = np.log(prior / (1 - prior))
        speed = {name: np.zeros_like(value) for name, value in self.weights.items()}
        size = {name: np.zeros_like(value) for name, value in self.weights.items()}
        for step in range(1, rounds + 1):
            chosen = rng.integers(0, len(labels), batch)
            counts = first[chosen + 1] - first[chosen]
            begins = np.concatenate([[0], np.cumsum(counts)])
            rows = np.arange(begins[-1]) + np.repeat(first[chosen] - begins[:-1], counts)
            for name, slope in self._slopes(passages[rows], begins, labels[chosen]).items():
                slope = slope + 1e-5 * self.weights[name]
                speed[name] += 0.1 * (slope - speed[name])
                size[name] += 0.001 * (slope**2 - size[name])
                pace = rate * min(1, 2 * (1 - step / (rounds + 1)))
                self.weights[name] -= pace * speed[name] / (1 - 0.9**step) / (np.sqrt(size[name] / (1 - 0.999**step)) + 1e-8)
        return self

    def score(self, passages: np.ndarray, first: np.ndarray) -> np.ndarray:
        return self._forward((passages - self.centre) / self.scale, first)["score"]


def fit_quality(documents: DataFrame, labels: DataFrame, most: int = TRAINING_DOCUMENTS) -> PassageAttention:
    """Learn from at most so many labelled documents; passages are measured on the executors.
    Without labelled documents every score is one half."""

    def measure(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in in_blocks(batches):
            passages, first = measure_passages(block.column("text"))
            rows = [passages[a:b].tobytes() for a, b in zip(first, first[1:])]
            yield pa.RecordBatch.from_arrays([block.column("label"), pa.array(rows, pa.binary())], ["label", "passages"])

    found = labelled_sample(documents, labels, "quality", most).mapInArrow(measure, "label int, passages binary").toArrow()
    width = measure_passages(pa.array([""]))[0].shape[1]
    bags = [np.frombuffer(row, np.float32).reshape(-1, width) for row in found.column("passages").to_pylist()]
    first = np.concatenate([[0], np.cumsum([len(bag) for bag in bags])]).astype(np.int64)
    wanted = (found.column("label").to_numpy() > 0).astype(float)
    return PassageAttention(width).fit(np.concatenate([*bags, np.empty((0, width))]), first, wanted)


def score_quality(documents: DataFrame, model: PassageAttention) -> DataFrame:
    """Every document's quality from 0 to 1; null and empty texts are scored as one empty passage."""

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in in_blocks(batches):
            yield pa.RecordBatch.from_arrays([block.column("doc_id"), pa.array(model.score(*measure_passages(block.column("text"))))], ["doc_id", "score"])

    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(score, "doc_id long, score double")


def keep_good_documents(documents: DataFrame, model: PassageAttention, least: float = 0.5) -> DataFrame:
    """The documents that score at least so much, with every column as it was."""

    def keep(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in in_blocks(batches):
            yield block.filter(pa.array(model.score(*measure_passages(block.column("text"))) >= least))

    return documents.mapInArrow(keep, documents.schema)
