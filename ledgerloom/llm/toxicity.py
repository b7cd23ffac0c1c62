"""Score toxicity by a weighted lexicon that sees through look-alike letters.

Texts and entries are folded alike: accents go, letters of other scripts that look Latin become
Latin, and digits used as letters become letters. Entries are whole words or beginnings of words.
Their weights are log odds learned from labelled documents. One Aho-Corasick pass finds them all;
hits inside exception phrases don't count, and the sum is set against the text's length.
"""

from __future__ import annotations

import unicodedata
from bisect import bisect
from collections.abc import Iterable, Iterator, Mapping

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.samples import labelled_sample
from ledgerloom.llm.words import in_blocks

TRAINING_DOCUMENTS = 20_000
STEMS = (4, 5, 6, 7, 8)
LEAST_DOCUMENTS, LEAST_ODDS, LEAST_EVIDENCE = 3, 3.5, 30.0
# Insults that count even where no labels show them.
KNOWN_INSULTS = ("idiot", "moron", "stupid", "scum", "worthless", "pathetic", "disgusting", "loser", "imbecile", "dumbass")
# Everyday phrases in which such a word insults nobody.
EXCEPTIONS = ("trash can", "trash bin", "clown fish", "pond scum", "disgusting smell", "sore loser rule")
# Cyrillic and Greek letters that look like Latin ones, and digits and signs used as letters.
LOOK_ALIKES = dict(zip("аеорсухіјѕкмтнвαοερτυινκ", "aeopcyxijskmthbaoeptuivk")) | dict(zip("0134578@", "oieastba"))


def _folding() -> dict[int, str]:
    table = {code: " " for code in range(128) if not chr(code).isalnum()}
    for code in range(0xC0, 0x250):
        base = unicodedata.normalize("NFD", chr(code))[0].lower()
        if base.isascii():
            table[code] = base
    return table | {ord(sign): letter for sign, letter in LOOK_ALIKES.items()} | {ord("l"): "i", ord("L"): "i"}


_FOLDING = _folding()


def fold_text(text: str) -> str:
    """Words in one letter shape, with a space before and after each; l, i and 1 are one letter."""
    return f" {' '.join(text.lower().translate(_FOLDING).split())} "


def _joined(ranges: list[tuple[int, int]]) -> tuple[list[int], list[int]]:
    """Starts and ends of the stretches that the ranges cover, in order."""
    starts, ends = [], []
    for start, end in sorted(ranges):
        if ends and start <= ends[-1]:
            ends[-1] = max(ends[-1], end)
        else:
            starts.append(start)
            ends.append(end)
    return starts, ends


class Lexicon:
    """Entries as folded text with their weights, and the curve from weight and length to a score."""

    def __init__(self, weights: Mapping[str, float], exceptions: Iterable[str] = EXCEPTIONS):
        self.weights = dict(weights)
        self.exceptions = [fold_text(phrase) for phrase in exceptions]
        self.slope, self.base = 2.0, -3.0
        self._automaton = None

    def __getstate__(self) -> dict:
        return self.__dict__ | {"_automaton": None}

    def _matches(self, folded: str) -> Iterator[tuple[int, tuple[int, float]]]:
        if self._automaton is None:
            automaton = ahocorasick.Automaton()
            for entry, weight in self.weights.items():
                automaton.add_word(entry, (len(entry), weight))
            for phrase in self.exceptions:
                automaton.add_word(phrase, (len(phrase), 0.0))
            automaton.make_automaton()
            self._automaton = automaton
        return self._automaton.iter(folded) if len(self._automaton) else iter(())

    def burden(self, text: str) -> float:
        """The weights found, one for each word, eased by the logarithm of the text's length."""
        folded = fold_text(text)
        heaviest: dict[int, float] = {}
        excepted: list[tuple[int, int]] = []
        for end, (length, weight) in self._matches(folded):
            start = end - length + 1
            if weight:
                heaviest[start] = max(weight, heaviest.get(start, 0.0))
            else:
                excepted.append((start, end))
        if not heaviest:
            return 0.0
        starts, ends = _joined(excepted)
        total = sum(w for at, w in heaviest.items() if not (before := bisect(starts, at)) or ends[before - 1] <= at)
        return total / (1 + np.log10(1 + folded.count(" ") / 100))

    def calibrate(self, burdens: np.ndarray, labels: np.ndarray) -> Lexicon:
        """Fit the curve by logistic regression; without both labels it stays as it is."""
        if 0 < labels.sum() < len(labels):
            x = np.log1p(burdens)
            for _ in range(4000):
                error = 1 / (1 + np.exp(-np.clip(self.slope * x + self.base, -30, 30))) - labels
                self.slope -= (error * x).mean() + 1e-4 * self.slope
                self.base -= error.mean()
            self.slope = max(self.slope, 0.1)
        return self

    def score(self, texts: Iterable[str | None]) -> np.ndarray:
        burdens = np.array([self.burden(text or "") for text in texts], float)
        return 1 / (1 + np.exp(-np.clip(self.slope * np.log1p(burdens) + self.base, -30, 30)))


def _entries(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text's distinct words and beginnings of words, as lexicon entries."""
    for block in in_blocks(batches, most=1 << 20):
        entries, labels = [], []
        for text, label in zip(block.column("text").to_pylist(), block.column("label").to_pylist()):
            words = set(fold_text(text or "").split())
            found = [f" {w} " for w in words] + list({f" {w[:n]}" for w in words for n in STEMS if len(w) > n})
            entries += found
            labels += [int(label > 0)] * len(found)
        yield pa.RecordBatch.from_arrays([pa.array(entries, pa.string()), pa.array(labels, pa.int32())], ["entry", "label"])


def learn_lexicon(documents: DataFrame, labels: DataFrame, most: int = TRAINING_DOCUMENTS) -> Lexicon:
    """Weigh entries by how much likelier they are in toxic documents, among at most so many labelled ones.

    An entry needs enough evidence (a likelihood ratio) not to be there by chance, so the toxic
    documents of the sample bound their number.
    """
    sample = labelled_sample(documents, labels, "toxic", most)
    totals = {int(row[0]): row[1] for row in sample.groupBy((F.col("label") > 0).cast("int")).count().collect()}
    toxic, clean = totals.get(1, 0), totals.get(0, 0)
    share, weights = toxic / max(1, toxic + clean), {fold_text(word): 4.0 for word in KNOWN_INSULTS}
    if toxic and clean:
        bad, all_ = F.col("bad"), F.col("all")
        good = all_ - bad
        odds = F.log((bad + 0.5) / (toxic + 1)) - F.log((good + 0.5) / (clean + 1))
        evidence = 2 * (bad * F.log(bad / all_ / share) + F.when(good > 0, good * F.log(good / all_ / (1 - share))).otherwise(0))
        counted = sample.select("text", "label").mapInArrow(_entries, "entry string, label int").groupBy("entry").agg(F.sum("label").alias("bad"), F.count("*").alias("all"))
        chosen = (
            counted.where(bad >= LEAST_DOCUMENTS)
            .select("entry", odds.alias("odds"), evidence.alias("evidence"))
            .where((F.col("odds") >= LEAST_ODDS) & (F.col("evidence") >= LEAST_EVIDENCE))
            .orderBy("entry")
        )
        weights |= {row.entry: row.odds for row in chosen.collect()}
    lexicon = Lexicon(weights)

    def weigh(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in in_blocks(batches):
            burdens = [lexicon.burden(text or "") for text in block.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array(burdens, pa.float64()), block.column("label")], ["burden", "label"])

    weighed = sample.select("text", "label").mapInArrow(weigh, "burden double, label int").toArrow()
    return lexicon.calibrate(weighed.column("burden").to_numpy(), (weighed.column("label").to_numpy() > 0).astype(float))


def score_toxicity(documents: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Every document's toxicity from 0 to 1; null and empty texts score as texts without hits.
    Repeated rows are scored each."""

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in in_blocks(batches):
            yield pa.RecordBatch.from_arrays([block.column("doc_id"), pa.array(lexicon.score(block.column("text").to_pylist()))], ["doc_id", "score"])

    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(score, "doc_id long, score double")
