"""Links between the tokens that two tokenizers make of the same texts.

Both tokenizers' tokens are rows of a sparse matrix over the text's bytes.  The
product of one with the other transposed gives every pair of tokens that share
bytes.  Where tokens of both end at the same byte, a group ends.  The product of the
matrices of token ids over groups gives how often two ids meet in a group; these
are the links.

Neither tokenizer joins a character to white space after it, nor a letter to a full
stop or comma, so texts are cut there and each distinct word is aligned once.  Texts that are null or empty, or that one of
the tokenizers changes, have no tokens.  Each row is aligned on its own, also where
a doc_id repeats or is null.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.encode import WordEncoder
from tillroll.llm.sparse import Matrix, ranges
from tillroll.llm.token_counts import visible_bytes
from tillroll.llm.words import slice_bounds
from tillroll.store import write_table

# Id pairs with this share of all links' documents are broadcast: as many as one divided by it at most.
COMMON_SHARE = 5e-7
# The store of aligned words starts afresh beyond these sizes.
_MAX_WORDS, _MAX_LINKS = 200_000, 3_000_000
_LAYOUT = {"compression": "zstd", "parquet.writer.version": "v2", "parquet.enable.dictionary": "false"}
_WORD_CUT, _WHITE_RUN = re.compile(r"(?<=\S) "), re.compile(r"^\s|\s\s")
_MARK = re.compile(r"(?<=[A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u012f])([.,])(?!\S)")
# Words follow a space unless they start with one of these, which no text can hold: after a line break, after nothing.
_LINE, _JOINED = "\ud800", "\ud801"


def cut(text: str) -> list[str]:
    """A text's words.  A run of white space stays with the word after it."""
    if _WHITE_RUN.search(text):
        return _WORD_CUT.split(text)
    return _MARK.sub(rf" {_JOINED}\1", text).replace("\n", f" {_LINE}").split(" ")


def _whole(word: str) -> str:
    """A word with what stands before it."""
    return "\n" + word[1:] if word[:1] == _LINE else word[1:] if word[:1] == _JOINED else " " + word


@dataclass(frozen=True)
class Tokenizers:
    """A byte-level tokenizer as its JSON, and a piece model that puts a space before each text."""

    byte_level: str
    pieces: bytes


class _Side:
    """One tokenizer's ids with the bytes they stand for."""

    def __init__(self, spellings: list[bytes]):
        sizes = np.fromiter(map(len, spellings), np.int64, len(spellings))
        self.sizes, self.starts = sizes, np.cumsum(sizes) - sizes
        self.bytes = np.frombuffer(b"".join(spellings) + b" ", np.uint8)
        self.digits = [str(i) for i in range(len(spellings))]

    def spell(self, ids: np.ndarray) -> np.ndarray:
        return self.bytes[ranges(self.starts[ids], self.sizes[ids])]


def _byte_level_spellings(tokenizer_json: str) -> list[bytes]:
    from tokenizers import Tokenizer

    byte_of = {chr(c): b for c, b in visible_bytes().items()}
    vocabulary = Tokenizer.from_str(tokenizer_json).get_vocab()
    out = [b""] * (max(vocabulary.values()) + 1)
    for token, i in vocabulary.items():
        out[i] = bytes(byte_of[c] for c in token) if all(c in byte_of for c in token) else b""
    return out


def _piece_spelling(model, i: int) -> bytes:
    if model.is_byte(i):
        return bytes([int(model.id_to_piece(i)[3:-1], 16)])
    return b"" if model.is_control(i) or model.is_unknown(i) else model.id_to_piece(i).replace("▁", " ").encode()


def piece_count(model: bytes) -> int:
    from sentencepiece import SentencePieceProcessor

    return SentencePieceProcessor(model_proto=model).get_piece_size()


class Aligner:
    """Aligns words and keeps the result for the texts to come."""

    def __init__(self, tokenizers: Tokenizers):
        from sentencepiece import SentencePieceProcessor

        self._encoder, self._model = WordEncoder(tokenizers.byte_level), SentencePieceProcessor(model_proto=tokenizers.pieces)
        self.a = _Side(_byte_level_spellings(tokenizers.byte_level))
        self.b = _Side([_piece_spelling(self._model, i) for i in range(self._model.get_piece_size())])
        self._space = self._model.piece_to_id("▁")
        self._restart()

    def _restart(self) -> None:
        self._place: dict[str, int] = {}
        self._groups: list[str] = []
        # For each word: tokens of either side, groups, pairs that share bytes, whether its bytes are unchanged.
        self._facts = np.zeros((5, 0), np.int64)
        self._edges = np.zeros(1, np.int64)
        self._pairs, self._times = np.zeros(0, np.int64), np.zeros(0, np.int64)

    def _ids(self, texts: list[str]) -> list[tuple[np.ndarray, np.ndarray]]:
        """Both tokenizers' ids of all words in a row, and how many each word has."""
        ours = self._encoder.encode(texts)
        # The model puts a space before each text.  Before a line break it stands alone.
        extra = [0 if text[:1] == " " else 1 if text[:1] == "\n" else 2 for text in texts]
        theirs = self._model.encode([(text[1:], text, "\n" + text)[n] for text, n in zip(texts, extra)], num_threads=1)
        theirs = [ids[n:] if n else ids or [self._space] for ids, n in zip(theirs, extra)]
        return [(np.frombuffer(b"".join(ours), "<u4").astype(np.int64), np.fromiter(map(len, ours), np.int64) // 4),
                (np.fromiter(chain.from_iterable(theirs), np.int64), np.fromiter(map(len, theirs), np.int64))]

    def align(self, words: list[str]) -> tuple[np.ndarray, list[str], np.ndarray, np.ndarray, np.ndarray]:
        """Facts, groups, and the id pairs with how often each is linked, of distinct words."""
        texts = [_whole(word) for word in words]
        found, texts = self._ids(texts), [text.encode() for text in texts]
        lengths, whole = np.fromiter(map(len, texts), np.int64), np.frombuffer(b"".join(texts), np.uint8)
        intact = np.ones(len(words), bool)
        for side, (ids, counts) in zip((self.a, self.b), found):
            word = np.repeat(np.arange(len(words)), counts)
            intact &= np.bincount(word, side.sizes[ids], len(words)).astype(np.int64) == lengths
        starts = np.cumsum(lengths) - lengths
        for side, (ids, counts) in zip((self.a, self.b), found):
            kept = np.repeat(intact, counts)
            same = side.spell(ids[kept]) == whole[ranges(starts[intact], lengths[intact])]
            wrong = np.flatnonzero(intact)[np.unique(np.repeat(np.arange(intact.sum()), lengths[intact])[~same])]
            intact[wrong] = False
        # Only intact words have tokens from here on.
        sides = []
        for side, (ids, counts) in zip((self.a, self.b), found):
            ids, word = ids[np.repeat(intact, counts)], np.repeat(np.arange(len(words)), np.where(intact, counts, 0))
            sides.append((side, ids, word, np.cumsum(side.sizes[ids])))
        (_, a, word_a, ends_a), (_, b, word_b, ends_b) = sides

        n_bytes = int(ends_a[-1]) if len(ends_a) else 0
        of_bytes = [Matrix(np.append(0, ends), np.arange(n_bytes), np.ones(n_bytes, np.int64), max(1, n_bytes))
                    for ends in (ends_a, ends_b)]
        shared = of_bytes[0].times(of_bytes[1].transposed())
        group_ends = np.intersect1d(ends_a, ends_b, assume_unique=True)
        n_groups = len(group_ends)

        def of_groups(side: _Side, ids: np.ndarray, word: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, Matrix]:
            """The matrix of each word's distinct ids over the groups, and what its rows stand for."""
            rows, row = np.unique(word * len(side.sizes) + ids, return_inverse=True)
            return rows, Matrix.of(row, np.searchsorted(group_ends, ends), np.ones(len(ids), np.int64), len(rows), max(1, n_groups))

        (rows_a, in_a), (rows_b, in_b) = (of_groups(*side) for side in sides)
        links = in_a.times(in_b.transposed())
        word, id_a = np.divmod(rows_a[links.rows], len(self.a.sizes))
        pairs = id_a * len(self.b.sizes) + rows_b[links.columns] % len(self.b.sizes)
        first_in_group = np.searchsorted(ends_a, group_ends)
        count = lambda words_of: np.bincount(words_of, minlength=len(words))
        facts = np.stack([count(word_a), count(word_b), count(word_a[first_in_group]), count(word_a[shared.rows]), intact])
        return facts, self._spell_groups(sides, group_ends, len(words)), count(word), pairs, links.values

    def _spell_groups(self, sides: list, group_ends: np.ndarray, n_words: int) -> list[str]:
        """Each word's groups as ``a1,a2|b1;``."""
        texts, groups, words = [], [], []
        for (side, ids, word, ends), last in zip(sides, "|;"):
            group = np.searchsorted(group_ends, ends)
            ended = group_ends[group] == ends if len(ids) else group.astype(bool)
            digits = side.digits
            texts += [digits[i] + (last if end else ",") for i, end in zip(ids.tolist(), ended.tolist())]
            groups.append(group)
            words.append(word)
        group, word = np.concatenate(groups), np.concatenate(words)
        order = np.argsort(group, kind="stable")
        edges = np.cumsum(np.bincount(word, minlength=n_words)).tolist()
        texts = [texts[i] for i in order.tolist()]
        return ["".join(texts[a:b]) for a, b in zip([0, *edges], edges)]

    def _learn(self, words: list[str]) -> None:
        facts, groups, sizes, pairs, times = self.align(words)
        self._place.update(zip(words, range(len(self._groups), len(self._groups) + len(words))))
        self._groups += groups
        self._facts = np.concatenate([self._facts, facts], axis=1)
        self._edges = np.append(self._edges, self._edges[-1] + np.cumsum(sizes))
        self._pairs, self._times = np.append(self._pairs, pairs), np.append(self._times, times)

    def texts(self, texts: pa.Array) -> pa.RecordBatch:
        """Per text the facts, its groups, and its distinct id pairs with how often each is linked."""
        words: list[str] = []
        ends = np.empty(len(texts), np.int64)
        for i, text in enumerate(texts.to_pylist()):
            if text:
                words += cut(text)
            ends[i] = len(words)
        if len(self._groups) > _MAX_WORDS or len(self._pairs) > _MAX_LINKS:
            self._restart()
        place = np.fromiter(map(self._place.get, words, repeat(-1)), np.int64, len(words))
        if len(missing := np.flatnonzero(place < 0)):
            new = [words[i] for i in missing]
            self._learn(list(dict.fromkeys(new)))
            place[missing] = [self._place[word] for word in new]

        text = np.repeat(np.arange(len(texts)), np.diff(ends, prepend=0))
        broken = np.bincount(text, self._facts[4][place] == 0, len(texts)) > 0
        place, text = place[~broken[text]], text[~broken[text]]
        facts = [np.bincount(text, fact[place], len(texts)).astype(np.int64) for fact in self._facts[:4]]
        edges = np.searchsorted(text, np.arange(len(texts) + 1)).tolist()
        spelled = [self._groups[i] for i in place.tolist()]
        groups = ["".join(spelled[a:b])[:-1] for a, b in zip(edges, edges[1:])]
        sizes = np.diff(self._edges)[place]
        at = ranges(self._edges[place], sizes)
        links = Matrix.of(np.repeat(text, sizes), self._pairs[at], self._times[at], len(texts),
                          len(self.a.sizes) * len(self.b.sizes))
        listed = lambda values: pa.ListArray.from_arrays(pa.array(links.edges, pa.int32()), pa.array(values))
        return pa.RecordBatch.from_arrays([*map(pa.array, facts), pa.array(groups, pa.string()), listed(links.columns),
                                           listed(links.values)],
                                          names=["n_a", "n_b", "n_groups", "n_overlaps", "groups", "pairs", "times"])


@lru_cache(maxsize=1)
def _aligner(tokenizers: Tokenizers) -> Aligner:
    """A Python worker keeps its words from one task to the next."""
    return Aligner(tokenizers)


def align_texts(docs: DataFrame, tokenizers: Tokenizers) -> DataFrame:
    """Per row of ``docs`` its tokens of both sides, groups, and linked id pairs.

    ``n_overlaps`` counts the pairs of tokens that share bytes.  ``groups`` lists the
    ids of both sides in order, as in ``a1,a2|b1;a3|b2,b3``.  ``pairs`` has each
    linked pair of ids once, as the first id times the size of the second vocabulary
    plus the second id, and ``times`` how often it is linked.  ``row`` numbers the rows.
    """
    def aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = TaskContext.get().partitionId() << 40
        for batch in batches:
            for a, b in slice_bounds(batch.column("text")):
                found = _aligner(tokenizers).texts(batch.column("text").slice(a, b - a))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(a, b - a), pa.array(row + np.arange(b - a)), *found.columns],
                    names=["doc_id", "row", *found.schema.names])
                row += b - a

    return docs.select("doc_id", "text").mapInArrow(
        aligned, "doc_id bigint, row bigint, n_a bigint, n_b bigint, n_groups bigint, n_overlaps bigint, groups string, "
                 "pairs array<bigint>, times array<bigint>")


def _add_common(shared):
    """Add up what the broadcast counts tell of each row's links, and list the other pairs."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, counts, best = shared.value
        for batch in batches:
            lists, times = batch.column("pairs"), batch.column("times").flatten().to_numpy()
            pairs, sizes = lists.flatten().to_numpy(), lists.value_lengths().to_numpy()
            row = np.repeat(np.arange(len(lists)), sizes)
            place = np.minimum(np.searchsorted(known, pairs), max(0, len(known) - 1))
            common = known[place] == pairs if len(known) else np.zeros(len(pairs), bool)
            place = place[common]

            def per_row(values: np.ndarray, chosen: np.ndarray) -> pa.Array:
                total = np.zeros(len(pairs), np.int64)
                total[chosen] = values
                up_to = np.append(0, np.cumsum(total))
                return pa.array(up_to[np.cumsum(sizes)] - up_to[np.cumsum(sizes) - sizes])

            sums = [per_row(times, slice(None)), per_row(times[common] * best[place], common),
                    per_row(times[common] * counts[place], common)]
            edges = pa.array(np.searchsorted(row[~common], np.arange(len(lists) + 1)), pa.int32())
            rest = [pa.ListArray.from_arrays(edges, pa.array(values[~common])) for values in (pairs, times)]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in _KEPT), *sums, *rest],
                names=[*_KEPT, "n_links", "n_best", "count_sum", "pairs", "times"])

    return add


_KEPT = ["doc_id", "row", "n_a", "n_b", "n_groups", "n_overlaps", "groups_sha256"]


def weigh_links(docs: DataFrame, tokenizers: Tokenizers, folder: str) -> DataFrame:
    """How well each text's links agree with those of all texts.

    A pair of ids counts as often as there are rows of ``docs`` that link it.
    ``n_links`` counts a text's links, ``n_best`` those to a partner that no other
    partner of the first id beats, and ``count_sum`` adds up their counts.
    ``folder`` is a new shared folder for links and counts.
    """
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256)).alias("groups_sha256")
    (align_texts(docs, tokenizers).select(*_KEPT[:-1], digest, "pairs", "times")
     .write.options(**_LAYOUT).parquet(f"{folder}/aligned"))
    aligned = docs.sparkSession.read.parquet(f"{folder}/aligned")

    counts = write_table(aligned.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count("*").alias("n")),
                         f"{folder}/counts")
    id_a = F.expr(f"pair div {piece_count(tokenizers.pieces)}")
    # One row for each id of the first vocabulary.
    highest = counts.groupBy(id_a.alias("id")).agg(F.max("n").alias("highest"))
    counts = (counts.withColumn("id", id_a).join(F.broadcast(highest), "id")
              .select("pair", "n", (F.col("n") == F.col("highest")).cast("bigint").alias("best")))

    lowest = COMMON_SHARE * (counts.agg(F.sum("n")).first()[0] or 0)
    common = counts.where(F.col("n") >= lowest).toArrow().sort_by("pair")
    shared = docs.sparkSession.sparkContext.broadcast([common[c].to_numpy() for c in ("pair", "n", "best")])
    partial = aligned.mapInArrow(_add_common(shared), (
        "doc_id bigint, row bigint, n_a bigint, n_b bigint, n_groups bigint, n_overlaps bigint, groups_sha256 string, "
        "n_links bigint, n_best bigint, count_sum bigint, pairs array<bigint>, times array<bigint>"))
    partial = write_table(partial, f"{folder}/partial")
    rest = (partial.select("row", F.explode(F.arrays_zip("pairs", "times")).alias("link"))
            .select("row", F.col("link.pairs").alias("pair"), F.col("link.times").alias("times"))
            .join(counts.where(F.col("n") < lowest), "pair")
            .groupBy("row").agg(F.sum(F.col("times") * F.col("best")).alias("more_best"),
                                F.sum(F.col("times") * F.col("n")).alias("more_count")))
    add = lambda column, more: (F.col(column) + F.coalesce(more, F.lit(0))).alias(column)
    return partial.join(rest, "row", "left").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_overlaps", "n_links", add("n_best", "more_best"),
        add("count_sum", "more_count"), "groups_sha256")
