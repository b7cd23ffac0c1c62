"""Tell languages apart with a convolutional network over bytes.

Texts are cut into windows of fixed length. Filters of several widths slide over the bytes'
embeddings, each keeps its highest answer in a window, and a softmax turns the answers into
probabilities. A text's probabilities are the mean over all its windows.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.samples import labelled_sample
from ledgerloom.llm.words import in_blocks, text_bytes

WINDOW = 128
WIDTHS = (2, 3, 4)
TRAINING_DOCUMENTS = 6000
NO_LANGUAGE = "und"


def cut_windows(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes by window, zeros after a text's end, and where each text's windows begin; none for empty texts."""
    data, offsets = text_bytes(texts)
    sizes = np.diff(offsets)
    counts = -(-sizes // WINDOW)
    first = np.concatenate([[0], np.cumsum(counts)])
    windows = np.zeros(first[-1] * WINDOW, np.uint8)
    windows[np.arange(len(data)) + np.repeat(first[:-1] * WINDOW - offsets[:-1], sizes)] = data
    return windows.reshape(-1, WINDOW), first


class ByteNetwork:
    def __init__(self, languages: list[str], depth: int = 8, filters: int = 16, seed: int = 2):
        rng = np.random.default_rng(seed)
        self.languages = languages
        self.weights = {"embed": rng.normal(0, 1, (256, depth)), "class": rng.normal(0, 0.1, (len(WIDTHS) * filters, len(languages))), "bias": np.zeros(len(languages))}
        self.weights |= {f"filter{width}": rng.normal(0, 1 / np.sqrt(width * depth), (width * depth, filters)) for width in WIDTHS}
        self.weights = {name: value.astype(np.float32) for name, value in self.weights.items()}

    def _answers(self, windows: np.ndarray) -> Iterator[tuple[str, np.ndarray, np.ndarray]]:
        embedded = self.weights["embed"][windows].reshape(len(windows), -1)
        depth = self.weights["embed"].shape[1]
        for width in WIDTHS:
            places = np.lib.stride_tricks.sliding_window_view(embedded, width * depth, axis=1)[:, ::depth]
            places = np.ascontiguousarray(places)
            yield f"filter{width}", places, places @ self.weights[f"filter{width}"]

    def _classify(self, pooled: np.ndarray) -> np.ndarray:
        power = np.maximum(pooled, 0) @ self.weights["class"] + self.weights["bias"]
        power = np.exp(power - power.max(1, keepdims=True))
        return power / power.sum(1, keepdims=True)

    def probabilities(self, windows: np.ndarray, at_once: int = 256) -> np.ndarray:
        parts = [
            self._classify(np.concatenate([answers.max(1) for _, _, answers in self._answers(windows[at : at + at_once])], 1))
            for at in range(0, len(windows), at_once)
        ]
        return np.concatenate(parts) if parts else np.empty((0, len(self.languages)))

    def _slopes(self, windows: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        found = list(self._answers(windows))
        best = [answers.argmax(1) for _, _, answers in found]
        pooled = np.concatenate([np.take_along_axis(answers, at[:, None], 1)[:, 0] for (_, _, answers), at in zip(found, best)], 1)
        error = (self._classify(pooled) - np.eye(len(self.languages), dtype=np.float32)[labels]) / len(labels)
        slopes = {"class": np.maximum(pooled, 0).T @ error, "bias": error.sum(0), "embed": np.zeros_like(self.weights["embed"])}
        to_pooled = np.split((error @ self.weights["class"].T) * (pooled > 0), len(WIDTHS), 1)
        rows, depth = np.arange(len(windows))[:, None], self.weights["embed"].shape[1]
        for width, (name, places, _), at, push in zip(WIDTHS, found, best, to_pooled):
            slopes[name] = np.einsum("nfd,nf->df", places[rows, at], push)
            to_bytes = (push[:, :, None] * self.weights[name].T).reshape(-1, width, depth)
            np.add.at(slopes["embed"], windows[rows[..., None], at[..., None] + np.arange(width)].reshape(-1, width), to_bytes)
        return slopes

    def fit(self, windows: np.ndarray, labels: np.ndarray, rounds: int = 900, batch: int = 128, rate: float = 0.01) -> ByteNetwork:
        rng = np.random.default_rng(6)
        speed = {name: np.zeros_like(value) for name, value in self.weights.items()}
        size = {name: np.zeros_like(value) for name, value in self.weights.items()}
        for step in range(1, rounds + 1 if len(labels) else 1):
            chosen = rng.integers(0, len(labels), batch)
            for name, slope in self._slopes(windows[chosen], labels[chosen]).items():
                speed[name] += 0.1 * (slope - speed[name])
                size[name] += 0.01 * (slope**2 - size[name])
                pace = rate * min(1, 2 * (1 - step / (rounds + 1)))
                self.weights[name] -= pace * speed[name] / (1 - 0.9**step) / (np.sqrt(size[name] / (1 - 0.99**step)) + 1e-7)
        return self

    def predict(self, texts: pa.Array) -> tuple[list[str], np.ndarray]:
        if not self.languages:
            return [NO_LANGUAGE] * len(texts), np.zeros(len(texts))
        windows, first = cut_windows(texts)
        sums = np.concatenate([np.zeros((1, len(self.languages))), np.cumsum(self.probabilities(windows), 0, dtype=float)])
        mean = (sums[first[1:]] - sums[first[:-1]]) / np.maximum(1, np.diff(first))[:, None]
        lettered = np.array([any(map(str.isalpha, text or "")) for text in texts.to_pylist()], bool)
        names = [self.languages[at] if known else NO_LANGUAGE for at, known in zip(mean.argmax(1), lettered)]
        return names, np.where(lettered, mean.max(1), 0.0).clip(0, 1)


def fit_languages(documents: DataFrame, most: int = TRAINING_DOCUMENTS) -> ByteNetwork:
    """Learn from all windows of at most so many documents whose lang isn't null."""

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in in_blocks(batches):
            windows, first = cut_windows(block.column("text"))
            rows = [windows[a:b].tobytes() for a, b in zip(first, first[1:])]
            yield pa.RecordBatch.from_arrays([block.column("label"), pa.array(rows, pa.binary())], ["label", "windows"])

    found = labelled_sample(documents, documents, "lang", most, "string").select("text", "label").mapInArrow(cut, "label string, windows binary").toArrow()
    names, rows = found.column("label").to_pylist(), found.column("windows").to_pylist()
    languages = sorted(set(names))
    labels = np.repeat([languages.index(name) for name in names], [len(row) // WINDOW for row in rows]).astype(int)
    return ByteNetwork(languages).fit(np.frombuffer(b"".join(rows), np.uint8).reshape(-1, WINDOW), labels)


def identify_languages(documents: DataFrame, network: ByteNetwork) -> DataFrame:
    """Every whole text's language and its probability; "und" with 0 if it is null or has no letter."""

    def identify(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in in_blocks(batches, most=1 << 20):
            names, scores = network.predict(block.column("text"))
            yield pa.RecordBatch.from_arrays([block.column("doc_id"), pa.array(names, pa.string()), pa.array(scores)], ["doc_id", "lang_pred", "score"])

    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(identify, "doc_id long, lang_pred string, score double")
