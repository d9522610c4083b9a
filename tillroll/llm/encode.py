"""Token ids of many texts, each distinct word encoded once.

Tokenizers never join a character to white space that follows it, nor a line break
to a letter, so a text may be cut there and its parts encoded alone.  Words repeat so often
that looking up their ids is far cheaper than encoding each text anew.  A new word of
plain letters goes straight to the tokenizer's model, past the steps that would
leave it as it is; words with anything else take the whole way.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Callable
from dataclasses import dataclass
from functools import lru_cache
from itertools import repeat

import numpy as np
import pyarrow as pa

from tillroll.llm.token_counts import visible_bytes

# A run of white space must stay whole.
_WHITE_RUN = re.compile(r"\s\s")
# The stores of encoded words start afresh beyond these sizes.
_MAX_WORDS, _MAX_IDS, _MAX_STEMS = 500_000, 5_000_000, 300_000
# Letters up to here have one form only, so normalising them changes at most their case.
_LAST_PLAIN = "\u012f"
_VISIBLE = {b: chr(c) for c, b in visible_bytes().items()}


def _spell(word: str) -> str:
    """A word's bytes, each written as one visible character."""
    if word.isascii():
        return word.replace(" ", _VISIBLE[0x20])
    return word.encode().decode("latin-1").translate(_VISIBLE)


# How models see a plain word: with its case and leading space, or without.
_FORMS = (_spell, lambda word: _spell(word.lstrip(" ").lower()))


def _plain_form(tokenizer) -> Callable[[str], str] | None:
    """The form in which this tokenizer's model sees plain words, if it is a known one."""
    def seen(word: str) -> list[str]:
        if tokenizer.normalizer:
            word = tokenizer.normalizer.normalize_str(word)
        return [part for part, _ in tokenizer.pre_tokenizer.pre_tokenize_str(word)] if tokenizer.pre_tokenizer else []

    words = ("thing", " thing", " Th\u00e9", "\u00dcBER")
    return next((form for form in _FORMS if all(seen(w) == [form(w)] for w in words)
                 and all(seen(w + ".,") == [form(w), ".,"] for w in words)), None)


class WordEncoder:
    """Encodes parts of texts, each plain word once for all its spellings that the model cannot tell apart."""

    def __init__(self, tokenizer_json: str):
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.encode_special_tokens = True
        self.form, self._model = _plain_form(self._tokenizer), self._tokenizer.model
        self._stems: dict[str, bytes] = {}
        self._marks: dict[str, bytes] = {"": b""}

    def encode(self, words: list[str]) -> list[bytes]:
        """The ids of each word as little-endian 32-bit numbers."""
        found, others = [b""] * len(words), []
        if len(self._stems) > _MAX_STEMS:
            self._stems.clear()
        form, stems, marks, tokenize = self.form, self._stems, self._marks, self._model.tokenize
        lower = form is _FORMS[1]
        for i, word in enumerate(words):
            stem = word.rstrip(".,")
            ids = stems.get(stem)
            if ids is None:
                if lower and stem.isascii() and stem.isalpha():
                    seen = stem.lower()
                elif form and stem.lstrip(" ").isalpha() and (stem.isascii() or max(stem) <= _LAST_PLAIN):
                    seen = form(stem)
                else:
                    others.append(i)
                    continue
                ids = stems[stem] = array("I", [t.id for t in tokenize(seen)]).tobytes()
            if len(stem) < len(word):
                end = word[len(stem):]
                if end not in marks:
                    marks[end] = array("I", self._tokenizer.encode(end, add_special_tokens=False).ids).tobytes()
                ids += marks[end]
            found[i] = ids
        encoded = self._tokenizer.encode_batch_fast([words[i] for i in others], add_special_tokens=False)
        for i, encoding in zip(others, encoded):
            found[i] = array("I", encoding.ids).tobytes()
        return found


class _Words:
    """A tokenizer with the ids of the words it has encoded so far."""

    def __init__(self, tokenizer_json: str, end_id: int):
        self._encoder, self._end_id = WordEncoder(tokenizer_json), end_id
        self._restart()

    def _restart(self) -> None:
        self._place: dict[str | None, int] = {None: 0}
        self._ids = np.array([self._end_id], dtype="<u4")
        self._starts, self._sizes = np.zeros(1, np.int64), np.ones(1, np.int64)

    def _learn(self, words: list[str]) -> None:
        found = self._encoder.encode(words)
        sizes = np.fromiter(map(len, found), np.int64, len(found)) // 4
        self._place.update(zip(words, range(len(self._sizes), len(self._sizes) + len(words))))
        self._starts = np.append(self._starts, len(self._ids) + np.cumsum(sizes) - sizes)
        self._sizes = np.append(self._sizes, sizes)
        self._ids = np.append(self._ids, np.frombuffer(b"".join(found), "<u4"))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words: list[str | None] = []
        last = np.empty(len(texts), np.int64)
        for i, text in enumerate(texts.to_pylist()):
            if text:
                if self._encoder.form is _FORMS[1]:
                    # This tokenizer drops white space, so any cut at a space or line break will do.
                    words += (text.lower() if text.isascii() else text).replace("\n", " ").split(" ")
                elif _WHITE_RUN.search(text):
                    words.append(text)
                else:
                    for line in text.split("\n"):
                        first, *rest = line.split(" ")
                        words.append(first)
                        words += [" " + word for word in rest]
                        words.append("\n")
                    words.pop()
            last[i] = len(words)
            words.append(None)
        if len(self._place) > _MAX_WORDS or len(self._ids) > _MAX_IDS:
            self._restart()
        place = np.fromiter(map(self._place.get, words, repeat(-1)), np.int64, len(words))
        if len(missing := np.flatnonzero(place < 0)):
            new = [words[i] for i in missing]
            self._learn(list(dict.fromkeys(new)))
            place[missing] = [self._place[word] for word in new]
        sizes = self._sizes[place]
        ends = np.cumsum(sizes)
        total = int(ends[-1]) if len(ends) else 0
        ids = self._ids[np.arange(total) + np.repeat(self._starts[place] - ends + sizes, sizes)]
        return ids, ends[last]


# A Python worker keeps its words from one task to the next.
_words_of = lru_cache(maxsize=1)(_Words)


@dataclass(frozen=True)
class Encoder:
    """Encodes texts with a tokenizer, given as its JSON, and ends each with ``end_id``."""

    tokenizer_json: str
    end_id: int

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids in a row, and where each text's ids end.  A null text counts as empty."""
        return _words_of(self.tokenizer_json, self.end_id).encode(texts)


def read_tokenizer(path: str) -> str:
    """A tokenizer file's JSON; it is sent to the executors, which need not see the file."""
    with open(path, encoding="utf-8") as file:
        return file.read()
