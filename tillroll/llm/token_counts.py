"""Count word pieces by greedy longest match, without building the pieces.

The vocabulary is a trie.  A node's failure link leads to the node to go on
from when no child fits, and its count says how many pieces are complete by
then; both are worked out once.  A word is then read symbol by symbol, never
going back, so the time is linear in its length.

Words are runs of letters, single digits, and runs of other characters, in
lower case.  A symbol is a byte, the last one of a word marked as such.  A word
that the vocabulary cannot spell counts as one unknown piece.  Null and empty
texts have no pieces.
"""

from __future__ import annotations

import json
from collections import deque
from collections.abc import Iterable

import pyarrow as pa
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

_LAST = 256
_SYMBOLS = 512
_MAX_WORDS = 500_000


def visible_bytes() -> dict[int, int]:
    """The byte that each character of a vocabulary file stands for, by its code point.

    Printable characters stand for themselves, the other bytes follow in order
    from code point 256 on.
    """
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in visible]
    return {b: b for b in visible} | {256 + i: b for i, b in enumerate(hidden)}


def read_vocabulary(tokenizer_json: str, word_end: str = "</w>") -> list[tuple[int, ...]]:
    """A tokenizer's pieces as symbols; pieces that end a word carry the mark ``word_end``."""
    pieces, byte_of = [], visible_bytes()
    for piece in json.loads(tokenizer_json)["model"]["vocab"]:
        text = piece.removesuffix(word_end)
        if text and all(ord(c) in byte_of for c in text):
            symbols = [byte_of[ord(c)] for c in text]
            pieces.append((*symbols[:-1], symbols[-1] + _LAST * (text != piece)))
    return pieces


def read_word_pattern(tokenizer_json: str) -> str:
    """The pattern by which a tokenizer file cuts texts into words."""
    step = json.loads(tokenizer_json)["pre_tokenizer"]
    return next(s["pattern"]["Regex"] for s in step.get("pretokenizers", [step]) if s["type"] == "Split")


class PieceCounter:
    """The automaton.  State 0 is the start, -1 means that a word cannot be spelled."""

    def __init__(self, vocabulary: Iterable[tuple[int, ...]]):
        self.next: dict[int, int] = {}
        whole = {0: False}
        for piece in vocabulary:
            state = 0
            for symbol in piece:
                state = self.next.setdefault(state * _SYMBOLS + symbol, len(whole))
                whole.setdefault(state, False)
            whole[state] = True
        self.fail, self.popped = [-1] * len(whole), [0] * len(whole)
        below: dict[int, list[tuple[int, int]]] = {}
        for edge, child in self.next.items():
            below.setdefault(edge // _SYMBOLS, []).append((edge % _SYMBOLS, child))
        waiting = deque([0])
        while waiting:
            parent = waiting.popleft()
            for symbol, child in below.get(parent, ()):
                waiting.append(child)
                if whole[child]:
                    self.fail[child], self.popped[child] = 0, 1
                else:
                    self.fail[child], self.popped[child] = self._step(
                        self.fail[parent], self.popped[parent], symbol)

    def _step(self, state: int, count: int, symbol: int) -> tuple[int, int]:
        """Read a symbol, following failure links and adding up the pieces they complete."""
        while state >= 0:
            following = self.next.get(state * _SYMBOLS + symbol)
            if following is not None:
                return following, count
            count += self.popped[state]
            state = self.fail[state]
        return -1, 0

    def count(self, word: bytes) -> int:
        """Pieces of one word."""
        state, count = 0, 0
        for symbol in (*word[:-1], word[-1] + _LAST):
            state, count = self._step(state, count, symbol)
            if state < 0:
                return 1
        while state > 0:
            count += self.popped[state]
            state = self.fail[state]
        return count if state == 0 else 1


def count_pieces(text: Column, vocabulary: Iterable[tuple[int, ...]], word_pattern: str) -> Column:
    """The number of word pieces of each text; null and empty texts have none."""
    counter, pattern = PieceCounter(vocabulary), regex.compile(word_pattern)
    seen: dict[str, int] = {}

    def of_word(word: str) -> int:
        if len(seen) >= _MAX_WORDS:
            seen.clear()
        seen[word] = found = sum(counter.count(part.encode()) for part in pattern.findall(word))
        return found

    def of(texts: pa.Array) -> pa.Array:
        totals = []
        for text in texts:
            total = 0
            for word in (text.as_py() or "").lower().split():
                known = seen.get(word)
                total += of_word(word) if known is None else known
            totals.append(total)
        return pa.array(totals, pa.int64())

    return F.arrow_udf(of, "bigint")(text)
