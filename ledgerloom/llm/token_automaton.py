"""Byte-pair encoding by a deterministic automaton over letters, and decoding from its arc labels.

Merges decide which token may follow which: a merge of u and v lets the merged token be read wherever
u and then v could be, while v may no longer follow u. Adding this gadget for every merge, in order,
leaves exactly one path of tokens for each beginning of a word. The automaton reads a word letter by
letter. Its state holds the last token of what was read so far, and the tokens that are half read, each
with the token before it. States and their rows of the transition table are made when they are first
reached and then looked up; beginnings that words share are thus worked out once.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ledgerloom.llm.words import in_blocks

KEPT_BYTES = 48 << 20
KEPT_STATES = 150_000
NEVER = 1 << 40
ENCODED = "doc_id long, n_tokens long, ids binary, decoded string"


class State:
    """What was read ends with ``token``, made of ``length`` letters; ``open`` holds every token that
    may be half read, as the token before it and its letters so far. ``row`` leads on by letter."""

    __slots__ = ("token", "length", "open", "row")

    def __init__(self, token: int, length: int, half_read: tuple[tuple[int, str], ...]):
        self.token, self.length, self.open = token, length, half_read
        self.row: dict[str, State] = {}


class TokenAutomaton:
    """Built from a tokenizers file that holds a BPE model with a word-end suffix.

    The file's own rules fold texts and split them into words, so characters of any Unicode version
    count as they do in the library.
    """

    def __init__(self, definition: str):
        parts = json.loads(definition)
        model = parts["model"]
        ids: dict[str, int] = model["vocab"]
        suffix: str = model["end_of_word_suffix"]
        self.added = {token["content"]: token["id"] for token in parts["added_tokens"]}
        self.rules = json.dumps(parts | {"added_tokens": [], "model": {"type": "BPE", "vocab": {}, "merges": []}})
        size = max(*ids.values(), *self.added.values()) + 1
        self.labels = [""] * size
        for text, number in [*ids.items(), *self.added.items()]:
            self.labels[number] = text
        self.rank: dict[tuple[int, int], int] = {}
        self.born, self.left, self.right = [-1] * size, [-1] * size, [-1] * size
        readable = bytearray(b"\1" * size)
        for order, merge in enumerate(model["merges"]):
            one, other = merge if isinstance(merge, list) else merge.split(" ")
            pair = ids[one], ids[other]
            whole = ids[one + other]
            readable[whole] = readable[pair[0]] and readable[pair[1]] and self._may_follow(*pair)
            self.rank[pair] = order
            self.born[whole], (self.left[whole], self.right[whole]) = order, pair
        kept = {text: number for text, number in ids.items() if readable[number]}
        self.final = {text.removesuffix(suffix): number for text, number in kept.items() if text.endswith(suffix)}
        self.inner = {text: number for text, number in kept.items() if not text.endswith(suffix)}
        self._ready()

    def _ready(self) -> None:
        rules = Tokenizer.from_str(self.rules)
        self.fold, self.split = rules.normalizer.normalize_str, rules.pre_tokenizer.pre_tokenize_str
        self.cut = regex.compile("(" + "|".join(map(regex.escape, self.added)) + ")").split if self.added else None
        self.beginnings = {text[:end] for text in (*self.inner, *self.final) for end in range(1, len(text) + 1)}
        self.packed = [number.to_bytes(4, "little") for number in range(len(self.labels))]
        self._forget_words()
        self._forget_states()

    def _forget_words(self) -> None:
        self.pieces: dict[str, bytes] = {}
        self.words: dict[str, bytes] = {}
        self.held = 0

    def _forget_states(self) -> None:
        self.start = State(-1, 0, ((-1, ""),))
        self.states: dict[tuple, State] = {}
        self.arcs: dict[tuple[int, int], bool] = {}

    def __getstate__(self) -> dict:
        made = ("fold", "split", "cut", "beginnings", "packed", "pieces", "words", "held", "start", "states", "arcs")
        return {k: v for k, v in self.__dict__.items() if k not in made}

    def __setstate__(self, state: dict) -> None:
        self.__dict__ |= state
        self._ready()

    def _may_follow(self, token: int, follower: int) -> bool:
        """Whether no merge so far joins the two across their border while both parts stand free."""
        rank, born = self.rank, self.born
        edge, taken = token, NEVER
        while edge >= 0:
            start, held = follower, NEVER
            while start >= 0:
                order = rank.get((edge, start))
                # Of equal merges the left one comes first, hence the two different comparisons.
                if order is not None and order < taken and order <= held:
                    return False
                held, start = born[start], self.left[start]
            taken, edge = born[edge], self.right[edge]
        return True

    def _complete(self, half_read: Iterable[tuple[int, str]], tokens: dict[str, int]) -> tuple[int, int]:
        """The one token that is now read to its end and may follow the token before it, with its length."""
        for before, letters in half_read:
            token = tokens.get(letters)
            if token is None:
                continue
            allowed = before < 0 or self.arcs.get((before, token))
            if allowed is None:
                allowed = self.arcs[before, token] = self._may_follow(before, token)
            if allowed:
                return token, len(letters)
        raise ValueError(f"the tokenizer has no token for a part of {half_read!r}")

    def _step(self, state: State, letter: str) -> State:
        """Fill a cell of the transition table."""
        longer = [(before, more) for before, letters in state.open if (more := letters + letter) in self.beginnings]
        token, length = self._complete(longer, self.inner)
        half_read = (*longer, (token, ""))
        reached = self.states.get(half_read)
        if reached is None:
            reached = self.states[half_read] = State(token, length, half_read)
        state.row[letter] = reached
        return reached

    def encode_word(self, letters: str) -> bytes:
        """Read all letters but the last, end the word with it, and follow the tokens back to the start.
        letters stand for the bytes of the word."""
        if len(self.states) > KEPT_STATES or len(self.arcs) > 4 * KEPT_STATES:
            self._forget_states()
        state = self.start
        path = [state]
        for letter in letters[:-1]:
            state = state.row.get(letter) or self._step(state, letter)
            path.append(state)
        token, length = self._complete([(before, begun + letters[-1]) for before, begun in state.open], self.final)
        tokens, end = [self.packed[token]], len(letters) - length
        while end:
            state = path[end]
            tokens.append(self.packed[state.token])
            end -= state.length
        self.words[letters] = ids = b"".join(reversed(tokens))
        self.held += len(letters) + len(ids)
        return ids

    def _split_piece(self, piece: str) -> list[str]:
        """The words of a piece between spaces, as letters that stand for bytes. Plain letters are one word."""
        if piece.isascii() and piece.isalpha():
            return [piece.lower()]
        return [word for word, _ in self.split(self.fold(piece))]

    def encode(self, text: str) -> bytes:
        """Token ids of a whole text as little-endian 32-bit numbers."""
        if self.cut and any(mark in text for mark in self.added):
            return b"".join(self.packed[self.added[part]] if part in self.added else self.encode(part) for part in self.cut(text))
        pieces = text.replace("\n", " ").split(" ")
        try:
            return b"".join([self.pieces[piece] for piece in pieces])
        except KeyError:
            if self.held > KEPT_BYTES:
                self._forget_words()
            known, words = self.pieces, self.words
            for piece in set(pieces):
                if piece not in known:
                    known[piece] = ids = b"".join([words.get(word) or self.encode_word(word) for word in self._split_piece(piece)])
                    self.held += len(piece) + len(ids)
            return b"".join([known[piece] for piece in pieces])

    def decode(self, ids: bytes) -> str:
        labels = self.labels
        return " ".join([labels[number] for number in np.frombuffer(ids, "<u4").tolist()])


_LOADED: dict[int, TokenAutomaton] = {}


def encode_documents(documents: DataFrame, definition: str) -> DataFrame:
    """Encode every whole text and decode it again.

    definition is the text of a tokenizer file. ids are little-endian 32-bit numbers end to end;
    null counts as the empty text, which has no tokens. Repeated rows are encoded each.
    """
    automaton = TokenAutomaton(definition)

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = _LOADED.setdefault(hash(definition), automaton)  # a worker keeps what it has read between tasks
        for block in in_blocks(batches):
            ids = [known.encode(text or "") for text in block.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [block.column("doc_id"), pa.array([len(x) // 4 for x in ids], pa.int64()), pa.array(ids, pa.binary()), pa.array(map(known.decode, ids), pa.string())],
                ["doc_id", "n_tokens", "ids", "decoded"],
            )

    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(encode, ENCODED)
