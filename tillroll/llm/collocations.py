"""Phrases whose words stand together far more often than apart, per language.

Words are counted first.  Those that can be part of a phrase get a number, and runs
of numbers are counted in quotient filters: every task fills sorted ones, which are
shuffled by shard and merged.  Pairs come first; longer runs are counted only where
all their pairs are frequent.  Nothing is estimated.

The numbered words are broadcast.  They are limited to those above a fixed share of
all words, of which there can be only so many.  Phrases with a rarer word are
counted by a join on their first rare word, which can't be a hot key.

Pieces end at line breaks and punctuation, words at white space; A to Z count as a
to z.  A null text has no words, and a null language counts as ``und``.  Equal rows
count as often as they stand there.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm import key_filter, quotient_filter
from tillroll.llm.words import TextBatch, join_hashes, mix, slice_bounds
from tillroll.store import write_table

MIN_COUNT = 30
LONGEST = 4
# A longer phrase with this percentage of a phrase's occurrences replaces it.
REPLACES_PERCENT = 80
# Words that are numbered and broadcast.
MAX_WORDS = 3_000_000
# Phrases in one shard at most, and those a task gathers before it packs them.
_SHARD_SIZE, _GATHER = 2_000_000, 3_000_000

_BREAKS = np.isin(np.arange(256), np.frombuffer(b".,;:!?\n\v\f\r", np.uint8))
_SEPARATORS = _BREAKS | np.isin(np.arange(256), np.frombuffer(b" \t", np.uint8))
_LETTERS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_PHRASES = "lang string, phrase string, n bigint, key bigint"


def count_words(docs: DataFrame) -> DataFrame:
    """Occurrences ``n`` of each ``word`` per ``lang``."""
    text = F.translate("text", _LETTERS, _LETTERS.lower())
    return (docs.select("lang", F.explode(F.split(text, r"[ \t.,;:!?\n-\r]+")).alias("word")).where("word != ''")
            .groupBy("lang", "word").agg(F.count("*").alias("n")))


@dataclass
class Numbered:
    """The broadcast words in order of their hashes; a word's number is its place, from 1."""

    langs: list[str]
    hashes: np.ndarray
    lang_of: np.ndarray
    words: pa.Array

    @staticmethod
    def of(table: pa.Table) -> Numbered:
        langs = sorted(set(table["lang"].to_pylist()))
        words, numbered = table["word"].combine_chunks(), Numbered(langs, *(np.zeros(0, np.uint64),) * 2, None)
        hashes = [numbered.hashes_of(TextBatch(words.slice(a, b - a), _SEPARATORS), table["lang"].slice(a, b - a))
                  for a, b in slice_bounds(words)]
        hashes, codes = np.concatenate([*hashes, np.zeros(0, np.uint64)]), numbered.codes(table["lang"])
        order = np.argsort(hashes)
        return Numbered(langs, hashes[order], codes[order], words.take(pa.array(order)))

    @property
    def width(self) -> int:
        return max(4, len(self.hashes).bit_length())

    def codes(self, langs: pa.Array | pa.ChunkedArray) -> np.ndarray:
        places = pc.fill_null(pc.index_in(langs, pa.array(self.langs, pa.string())), len(self.langs))
        return np.asarray(places).astype(np.uint64)

    def hashes_of(self, batch: TextBatch, langs: pa.Array) -> np.ndarray:
        """A hash of every word of some texts with its text's language."""
        return join_hashes(batch.word_hashes(lower=True), mix(self.codes(langs))[batch.word_text])

    def numbers(self, hashes: np.ndarray) -> np.ndarray:
        """The number of every word; 0 for words that have none."""
        if not len(self.hashes):
            return np.zeros(len(hashes), np.uint64)
        place = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        return np.where(self.hashes[place] == hashes, place + 1, 0).astype(np.uint64)

    def phrases(self, fields: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
        words = [self.words.take(pa.array(f.astype(np.int64) - 1, mask=f == 0)) for f in fields]
        langs = pa.array(self.langs, pa.string()).take(pa.array(self.lang_of[fields[0].astype(np.int64) - 1]))
        return pa.RecordBatch.from_arrays(
            [langs, pc.binary_join_element_wise(*words, pa.scalar(" ", words[0].type), null_handling="skip"),
             pa.array(counts), pa.array(join_hashes(*fields[:2]).view(np.int64))], names=["lang", "phrase", "n", "key"])


def _piece_numbers(batch: TextBatch) -> np.ndarray:
    """A number for each word that changes from one piece of text to the next."""
    return np.cumsum(_BREAKS[batch.bytes])[batch.word_starts]


def _runs(numbers: np.ndarray, pieces: np.ndarray, lengths: range, pairs: key_filter.KeyFilter | None) -> np.ndarray:
    """All runs of numbered words within a piece, as rows of four fields; given ``pairs``, only runs of those."""
    linked = (numbers[:-1] > 0) & (numbers[1:] > 0) & (pieces[:-1] == pieces[1:])
    if pairs:
        at = np.flatnonzero(linked)
        linked[at] = pairs.holds(join_hashes(numbers[at], numbers[at + 1]))
    found = [np.zeros((LONGEST, 0), np.uint64)]
    for length in lengths:
        if len(numbers) >= length:
            starts = len(numbers) - length + 1
            at = np.flatnonzero(np.all([linked[i:i + starts] for i in range(length - 1)], axis=0))
            fields = np.zeros((LONGEST, len(at)), np.uint64)
            fields[:length] = [numbers[at + i] for i in range(length)]
            found.append(fields)
    return np.concatenate(found, axis=1)


def _fill_filters(shared, layout: quotient_filter.Layout, lengths: range, pairs):
    """Count the phrases of a task in sorted filters, one for each shard."""
    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbered: Numbered = shared.value
        parts, size = [], 0
        for batch in batches:
            for a, b in slice_bounds(batch.column("text")):
                texts = TextBatch(batch.column("text").slice(a, b - a), _SEPARATORS)
                numbers = numbered.numbers(numbered.hashes_of(texts, batch.column("lang").slice(a, b - a)))
                runs = _runs(numbers, _piece_numbers(texts), lengths, pairs and pairs.value)
                parts.append(quotient_filter.permute(runs, layout.width))
                size += len(parts[-1][0])
                if size > _GATHER:
                    yield quotient_filter.packed(parts, layout)
                    parts, size = [], 0
        if size:
            yield quotient_filter.packed(parts, layout)

    return fill


def _merge_filters(shared, layout: quotient_filter.Layout, min_count: int):
    """Merge the filters of each shard, which come one after the other, and tell the frequent phrases."""
    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for first, second, counts in quotient_filter.merged(batches, layout):
            often = counts >= min_count
            yield shared.value.phrases(quotient_filter.restore(first[often], second[often], layout.width), counts[often])

    return merge


def _rare_contexts(shared, rare):
    """Each word that the filter ``rare`` holds, with up to three numbered words before it and any three after it."""
    def contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in slice_bounds(batch.column("text")):
                langs = batch.column("lang").slice(a, b - a)
                texts = TextBatch(batch.column("text").slice(a, b - a), _SEPARATORS)
                hashes, pieces = shared.value.hashes_of(texts, langs), _piece_numbers(texts)
                numbers, content, rows = shared.value.numbers(hashes), texts.bytes.tobytes(), []
                for at in np.flatnonzero((numbers == 0) & rare.value.holds(hashes)).tolist():
                    start, end = at, at + 1
                    while start > max(0, at - LONGEST + 1) and numbers[start - 1] and pieces[start - 1] == pieces[at]:
                        start -= 1
                    while end < min(len(numbers), at + LONGEST) and pieces[end] == pieces[at]:
                        end += 1
                    near = [content[s:e].decode().translate(_LOWER) for s, e in zip(
                        texts.word_starts[start:end].tolist(), texts.word_ends[start:end].tolist())]
                    rows.append((langs[int(texts.word_text[at])].as_py(), near[at - start], at - start, near))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([r[i] for r in rows], kind) for i, kind in enumerate(
                        (pa.string(), pa.string(), pa.int32(), pa.list_(pa.string())))],
                    names=["lang", "word", "place", "near"])

    return contexts


_LOWER = str.maketrans(_LETTERS, _LETTERS.lower())


def _word_keys(shared):
    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes = shared.value.hashes_of(TextBatch(batch.column("word"), _SEPARATORS), batch.column("lang"))
            yield pa.RecordBatch.from_arrays([pa.array(hashes.view(np.int64))], names=["key"])

    return keys


def _phrases_of_rare_words(docs: DataFrame, rare: DataFrame, shared, min_count: int) -> DataFrame:
    """Frequent phrases with a word that has no number, each counted at the first such word."""
    held = docs.sparkSession.sparkContext.broadcast(
        key_filter.build(rare.select("lang", "word").mapInArrow(_word_keys(shared), "key bigint")))
    contexts = docs.mapInArrow(_rare_contexts(shared, held), "lang string, word string, place int, near array<string>")

    def ending_at(end: Column) -> Column:
        starts = F.filter(F.sequence(F.lit(0), F.col("place")), lambda start: (end - start).between(1, LONGEST - 1))
        return F.transform(starts, lambda start: F.array_join(F.slice("near", start + 1, end - start + 1), " "))

    phrases = F.flatten(F.transform(F.sequence("place", F.size("near") - 1), ending_at))
    return (contexts.join(rare.select("lang", "word"), ["lang", "word"], "left_semi")
            .select("lang", F.explode(phrases).alias("phrase"))
            .groupBy("lang", "phrase").agg(F.count("*").alias("n")).where(F.col("n") >= min_count))


def count_phrases(docs: DataFrame, words: DataFrame, folder: str, min_count: int = MIN_COUNT,
                  max_words: int = MAX_WORDS) -> DataFrame:
    """Occurrences ``n`` of every ``phrase`` of two to four words with ``min_count`` or more, per ``lang``.

    ``words`` is what ``count_words`` gives for the same texts.
    """
    total = words.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    lowest = max(min_count, -(-total // max_words))
    numbered = Numbered.of(words.where(F.col("n") >= lowest).select("lang", "word").toArrow())
    shared = docs.sparkSession.sparkContext.broadcast(numbered)
    shard_bits = min((total // _SHARD_SIZE).bit_length(), 2 * numbered.width - 1)
    layout = quotient_filter.Layout(numbered.width, shard_bits)

    def runs(lengths: range, pairs=None) -> DataFrame:
        return (docs.mapInArrow(_fill_filters(shared, layout, lengths, pairs), quotient_filter.SCHEMA)
                .repartition(1 << shard_bits, "shard").sortWithinPartitions("shard")
                .mapInArrow(_merge_filters(shared, layout, min_count), _PHRASES))

    pairs = write_table(runs(range(2, 3)), f"{folder}/pairs")
    frequent = docs.sparkSession.sparkContext.broadcast(key_filter.build(pairs))
    phrases = pairs.unionByName(runs(range(3, LONGEST + 1), frequent)).drop("key")
    if lowest > min_count:
        rare = words.where(F.col("n").between(min_count, lowest - 1))
        phrases = phrases.unionByName(_phrases_of_rare_words(docs, rare, shared, min_count))
    return write_table(phrases, f"{folder}/phrases")


def _parts(words: Column) -> Column:
    """Every way to cut a phrase in two, each half with the number of words before the cut."""
    def cut(k: Column) -> Column:
        return F.array(*(F.struct(k.alias("k"), F.lit(side).alias("side"), F.array_join(part, " ").alias("part"))
                         for side, part in (("l", F.slice(words, 1, k)), ("r", F.slice(words, k + 1, F.size(words))))))
    return F.flatten(F.transform(F.sequence(F.lit(1), F.size(words) - 1), cut))


def _shorter(words: Column) -> Column:
    """All shorter phrases of two or more words within a phrase."""
    def of_length(length: Column) -> Column:
        return F.transform(F.sequence(F.lit(1), F.size(words) - length + 1),
                           lambda start: F.array_join(F.slice(words, start, length), " "))
    return F.flatten(F.transform(F.sequence(F.lit(2), F.size(words) - 1), of_length))


def score_phrases(phrases: DataFrame, words: DataFrame) -> DataFrame:
    """Each phrase's weakest cut: occurrences ``a`` of the phrase, ``l`` and ``r`` of its parts, and the score.

    The score is two million times a / (l + r), rounded down; the earliest of equal cuts counts.
    """
    counts = phrases.unionByName(words.select("lang", F.col("word").alias("phrase"), "n"))
    parts = phrases.select("lang", "phrase", F.col("n").alias("a"), F.inline(_parts(F.split("phrase", " "))))
    halves = (parts.join(counts.select("lang", F.col("phrase").alias("part"), "n"), ["lang", "part"])
              .groupBy("lang", "phrase", "k").agg(F.first("a").alias("a"), *(
                  F.max(F.when(F.col("side") == side, F.col("n"))).alias(side) for side in "lr")))
    score = F.expr("cast(a as decimal(38, 0)) * 2000000 div (cast(l as decimal(38, 0)) + r)")
    return (halves.groupBy("lang", "phrase").agg(F.first("a").alias("a"), F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
            .select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score"))


def drop_replaced(phrases: DataFrame) -> DataFrame:
    """Leave out phrases that mostly stand within one longer phrase."""
    words = F.split("phrase", " ")
    longer = (phrases.where(F.size(words) > 2).select("lang", F.explode(_shorter(words)).alias("phrase"), F.col("n").alias("longer"))
              .groupBy("lang", "phrase").agg(F.max("longer").alias("longer")))
    often = F.col("longer").cast("decimal(38,0)") * 100 >= F.col("n").cast("decimal(38,0)") * REPLACES_PERCENT
    return phrases.join(longer, ["lang", "phrase"], "left").where(~F.coalesce(often, F.lit(False))).select(*phrases.columns)


def collocations(docs: DataFrame, folder: str, top: int = 2000, min_count: int = MIN_COUNT,
                 max_words: int = MAX_WORDS) -> DataFrame:
    """The ``top`` phrases of each language by score, with the counts behind it and all words ``n`` of the language.

    ``folder`` is a new shared folder for the counts.
    """
    docs = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    words = write_table(count_words(docs), f"{folder}/words")
    phrases = count_phrases(docs, words, folder, min_count, max_words)
    scored = score_phrases(phrases, words.where(F.col("n") >= min_count)).join(
        drop_replaced(phrases).select("lang", "phrase"), ["lang", "phrase"], "left_semi")
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    best = scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return (best.join(words.groupBy("lang").agg(F.sum("n").alias("n")), "lang")
            .select("lang", F.col("rank").cast("bigint").alias("rank"), "phrase", "a", "l", "r", "n",
                    F.col("score").cast("bigint").alias("score")))
