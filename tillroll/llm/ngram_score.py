"""Log probability of texts under a word-pair model learned from the corpus.

Every pair seen twice or more is in the model, its frequency as a level on a
logarithmic scale.  (A pair seen once has nothing left after the discount.)
Pairs above a fixed share of all tokens are kept in a Bloom filter, which is
broadcast: a pair is entered for every level up to its own, and its level is
read by probing upwards until a probe fails.  What pairs leave over goes to
single words by their exact counts.  The most frequent words are broadcast with
their counts, up to a fixed number of them.  All other words and pairs are
joined, and none of them can be a hot key.

A pair can only be seen twice if both its words are.  Pairs of broadcast words
are counted in quotient filters by their words' places in the broadcast table.

A token's probability is the left-over share of the word before it times its own
share, raised by a gain if the pair is known.  Within a text every token stands
once before another, the end before the first, so shares are summed by word and
gains by pair, each where its counts are.

Tokens are a text's words, A to Z counted as a to z, and one end.  A null text
counts as empty.  Each row is scored on its own, also where a doc_id repeats.
Learning from no text at all leaves only the unknown word, with probability 1.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm import key_filter, quotient_filter
from tillroll.llm.words import TextBatch, join_hashes, mix, slice_bounds
from tillroll.store import write_table

END = np.uint64(1)
# The most frequent words that are seen twice or more are broadcast with their counts: this many at most.
MAX_COMMON = 2_000_000
# Pairs with at least this share of all tokens are in the filter: a hundred million at most.
PAIR_SHARE = 1e-8
# How much of a pair's count is given to words not seen after its first word.
DISCOUNT = 1.0

_LOWEST = 2
_LEVEL_BASE = 1.5
_PROBES = 9
_BITS_PER_ENTRY = 14
_SEGMENTS = 64
_GATHER = 1_000_000
# Pairs in one shard of the quotient filters at most.  The task that merges a shard needs some 100 bytes for each.
_SHARD_SIZE = 1_000_000


def tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all tokens in a row, and where each text's end token stands."""
    batch = TextBatch(texts)
    ends = np.cumsum(batch.n_words + 1) - 1
    found = np.full(len(batch.word_text) + len(texts), END)
    found[np.arange(len(batch.word_text)) + batch.word_text] = batch.word_hashes(lower=True)
    return found, ends


class HashTable:
    """Finds hashes in a sorted table, starting from where their first bits begin."""

    def __init__(self, table: np.ndarray):
        self.table, bits = table, max(1, len(table).bit_length())
        self.shift = np.uint64(64 - bits)
        self.starts = np.searchsorted(table >> self.shift, np.arange((1 << bits) + 1, dtype=np.uint64)).astype(np.int32)

    def find(self, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places of values in the table, and whether they are there."""
        slot = (values >> self.shift).astype(np.int64)
        place, end, found = self.starts[slot].astype(np.int64), self.starts[slot + 1], np.zeros(len(values), bool)
        left = np.flatnonzero(place < end)
        while len(left):
            same = self.table[place[left]] == values[left]
            found[left[same]] = True
            left = left[~same]
            place[left] += 1
            left = left[place[left] < end[left]]
        return place, found


def _pair_keys(words: np.ndarray, following: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each pair's segment of the filter, which SQL can compute as well, and its hash."""
    return ((words ^ following << np.uint64(7)) >> np.uint64(58)).astype(np.int64), join_hashes(words, following)


def _count_rows(keys_of: Callable[[np.ndarray, np.ndarray], np.ndarray]):
    """Count rows of keys within a task, a few million at a time, before Spark adds them up."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def counted(parts: list[np.ndarray]) -> pa.RecordBatch:
            keys = np.concatenate(parts, axis=1)
            order = np.lexsort(keys)
            keys = keys[:, order]
            new = np.flatnonzero(np.append(True, (keys[:, 1:] != keys[:, :-1]).any(axis=0)))
            columns = [pa.array(k[new].view(np.int64)) for k in keys]
            names = ["word", "next"][:len(columns)]
            return pa.RecordBatch.from_arrays([*columns, pa.array(np.diff(np.append(new, keys.shape[1])))],
                                              names=[*names, "n"])

        parts, size = [], 0
        for batch in batches:
            for a, b in slice_bounds(batch.column("text")):
                parts.append(keys_of(*tokens(batch.column("text").slice(a, b - a))))
                size += parts[-1].shape[1]
                if size > _GATHER:
                    yield counted(parts)
                    parts, size = [], 0
        if size:
            yield counted(parts)

    return count


class LogFrequencyFilter:
    """A Bloom filter of (pair, level) entries from level ``first`` on, in segments that are built apart."""

    def __init__(self, segments: Iterable[tuple[int, bytes]], bits: int, first: int):
        self.table = np.zeros((_SEGMENTS, bits // 8), np.uint8)
        for segment, content in segments:
            self.table[segment] = np.frombuffer(content, np.uint8)
        self.bits, self.first = bits, first

    @staticmethod
    def places(pairs: np.ndarray, level: int, bits: int) -> np.ndarray:
        """The bits of an entry within the pair's segment, one row per probe."""
        return np.stack(list(LogFrequencyFilter._probes(pairs, level, bits)))

    @staticmethod
    def _probes(pairs: np.ndarray, level: int, bits: int) -> Iterator[np.ndarray]:
        h = mix(pairs + np.uint64(level * 0x9E3779B97F4A7C15 % 2**64))
        step = h << np.uint64(32) | np.uint64(1)
        # The upper half of a hash, scaled to the number of bits.
        half = np.uint64(32)
        return (((h + np.uint64(i) * step >> half) * np.uint64(bits) >> half).astype(np.int64) for i in range(_PROBES))

    def counts(self, words: np.ndarray, following: np.ndarray) -> np.ndarray:
        """The count that each pair's level stands for; 0 for pairs not in the filter."""
        segments, pairs = _pair_keys(words, following)
        # Frequent pairs take the most probes, so each pair is looked up once.
        pairs, at, place = np.unique(pairs, return_index=True, return_inverse=True)
        segments, found = segments[at], np.zeros(len(pairs))
        alive, level = np.arange(len(pairs)), self.first
        while len(alive):
            # Most pairs fail the first probe, so the others are only made for those that pass it.
            places = next(self._probes(pairs[alive], level, self.bits))
            alive = alive[(self.table[segments[alive], places >> 3] >> (places & 7) & 1) > 0]
            places = self.places(pairs[alive], level, self.bits)
            alive = alive[(self.table[segments[alive], places >> 3] >> (places & 7) & 1).all(axis=0)]
            found[alive] = _LOWEST * _LEVEL_BASE ** level
            level += 1
        return found[place]


@dataclass
class Model:
    """What is broadcast: totals, common words with counts and left-over counts, and the filter."""

    total: int
    distinct: int
    discount: float
    lowest: int
    words: HashTable
    counts: np.ndarray
    left_over: np.ndarray
    pairs: LogFrequencyFilter

    def unknown_share(self) -> float:
        return self.discount * self.distinct / self.total if self.total else 1.0


def _lowest_common(counts: DataFrame, max_common: int) -> int:
    """A low count, two or more, that no more than ``max_common`` words reach."""
    step = F.floor(F.log("n") / float(np.log(1.2))).cast("int")
    reached, lowest = 0, None
    for row in sorted(counts.where(F.col("n") >= _LOWEST).groupBy(step.alias("step")).count().collect(), reverse=True):
        reached += row["count"]
        if reached > max_common:
            return lowest or int(np.ceil(1.2 ** (row["step"] + 1)))
        lowest = max(_LOWEST, int(np.ceil(1.2 ** row["step"])))
    return _LOWEST


def count_words(docs: DataFrame) -> DataFrame:
    """Exact counts ``n`` of every token, by its hash ``word``."""
    return (docs.select("text").mapInArrow(_count_rows(lambda found, ends: found[None, :]), "word bigint, n bigint")
            .groupBy("word").agg(F.sum("n").alias("n")))


def _pair_layout(n_words: int, total: int) -> quotient_filter.Layout:
    """The filters' layout for ``total`` pairs of ``n_words`` broadcast words."""
    width = max(4, -(-n_words.bit_length() // 2))
    return quotient_filter.Layout(width, min((total // _SHARD_SIZE).bit_length(), 2 * width - 1))


def _fill_pair_filters(shared, layout: quotient_filter.Layout):
    """Count neighbouring broadcast words of a task in sorted filters, one for each shard."""
    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, size = [], 0
        for batch in batches:
            for a, b in slice_bounds(batch.column("text")):
                place, known = shared.value.find(tokens(batch.column("text").slice(a, b - a))[0])
                # The end of a text also stands before the slice's first one.
                at, end = np.flatnonzero(known & np.append(True, known[:-1])), shared.value.find(np.array([END]))
                before = np.append(end[0], place[:-1])[at]
                if len(at) and not at[0] and not end[1][0]:
                    at, before = at[1:], before[1:]
                low = (1 << layout.width) - 1
                fields = np.stack([f(x) for x in (before, place[at]) for f in (
                    lambda x: x >> layout.width, lambda x: x & low)]).astype(np.uint64)
                parts.append(quotient_filter.permute(fields, layout.width))
                size += len(at)
                if size > _GATHER:
                    yield quotient_filter.packed(parts, layout)
                    parts, size = [], 0
        if size:
            yield quotient_filter.packed(parts, layout)

    return fill


def _merge_pair_filters(shared, layout: quotient_filter.Layout):
    """Merge the filters of each shard, and give the pairs that are seen twice or more by their hashes."""
    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for first, second, counts in quotient_filter.merged(batches, layout):
            often = counts >= _LOWEST
            fields = quotient_filter.restore(first[often], second[often], layout.width).astype(np.int64)
            word, following = (shared.value.table[fields[i] << layout.width | fields[i + 1]] for i in (0, 2))
            yield pa.RecordBatch.from_arrays([pa.array(word.view(np.int64)), pa.array(following.view(np.int64)),
                                              pa.array(counts[often])], names=["word", "next", "n"])

    return merge


def _other_pairs(shared, repeated):
    """Neighbouring tokens of which one is not broadcast, but both may be seen twice or more."""
    def keys(found: np.ndarray, ends: np.ndarray) -> np.ndarray:
        common, often = shared.value.find(found)[1], repeated.value.holds(found)
        before = np.append(END, found[:-1])
        first_common, first_often = (np.append(test(np.array([END])), x[:-1]) for test, x in (
            (lambda end: shared.value.find(end)[1], common), (repeated.value.holds, often)))
        return np.stack([before, found])[:, often & first_often & ~(common & first_common)]

    return _count_rows(keys)


def _count_pairs(docs: DataFrame, counts: DataFrame, lowest: int, total: int) -> DataFrame:
    """All neighbouring tokens that are seen twice or more, with their count; an end also stands before each text."""
    context = docs.sparkSession.sparkContext
    common = np.sort(counts.where(F.col("n") >= lowest).select("word").toArrow()["word"].to_numpy().view(np.uint64))
    shared = context.broadcast(HashTable(common))
    layout = _pair_layout(len(common), total)
    pairs = (docs.select("text").mapInArrow(_fill_pair_filters(shared, layout), quotient_filter.SCHEMA)
             .repartition(1 << layout.shard_bits, "shard").sortWithinPartitions("shard")
             .mapInArrow(_merge_pair_filters(shared, layout), "word bigint, next bigint, n bigint"))
    if lowest > _LOWEST:
        repeated = context.broadcast(key_filter.build(counts.where(F.col("n") >= _LOWEST).select(F.col("word").alias("key"))))
        others = docs.select("text").mapInArrow(_other_pairs(shared, repeated), "word bigint, next bigint, n bigint")
        pairs = pairs.unionByName(others.groupBy("word", "next").agg(F.sum("n").alias("n")).where(F.col("n") >= _LOWEST))
    return pairs


def _filter_segments(bits: int, first: int):
    """Build each segment of the filter where its pairs have been gathered."""
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        segments: dict[int, np.ndarray] = {}
        for batch in batches:
            word, following = (batch.column(c).to_numpy().view(np.uint64) for c in ("word", "next"))
            (segment, pairs), levels = _pair_keys(word, following), batch.column("level").to_numpy()
            for number in np.unique(segment).tolist():
                own = segments.setdefault(number, np.zeros(bits, bool))
                for level in range(first, int(levels[segment == number].max()) + 1):
                    entered = pairs[(segment == number) & (levels >= level)]
                    own[LogFrequencyFilter.places(entered, level, bits)] = True
        for number, own in segments.items():
            yield pa.RecordBatch.from_arrays(
                [pa.array([number], pa.int32()), pa.array([np.packbits(own, bitorder="little").tobytes()])],
                names=["segment", "content"])

    return build


def learn(docs: DataFrame, folder: str, max_common: int = MAX_COMMON) -> tuple[Model, DataFrame, DataFrame]:
    """Fit the model to all texts of ``docs``.

    Returns what is to be broadcast, all words with count ``n`` and left-over
    count ``left_over``, and all pairs seen twice or more with their ``level``.
    """
    counts = write_table(count_words(docs), f"{folder}/counts")
    total, distinct, once, twice = counts.agg(
        F.coalesce(F.sum("n"), F.lit(0)), F.count("*"), F.count_if(F.col("n") == 1),
        F.count_if(F.col("n") == 2)).first()

    lowest = _lowest_common(counts, max_common)

    level = F.floor(F.log(F.col("n") / _LOWEST) / float(np.log(_LEVEL_BASE)) + 1e-9).cast("int")
    pairs = write_table(_count_pairs(docs, counts, lowest, total).select("word", "next", level.alias("level")),
                        f"{folder}/pairs")
    given = F.lit(float(_LOWEST)) * F.pow(F.lit(_LEVEL_BASE), F.col("level")) - DISCOUNT
    words = write_table(
        counts.join(pairs.groupBy("word").agg(F.sum(given).alias("given")), "word", "left")
        .select("word", "n", (F.col("n") - F.coalesce("given", F.lit(0.0))).alias("left_over")), f"{folder}/words")

    first = max(0, int(np.ceil(np.log(max(PAIR_SHARE * total, 1) / _LOWEST) / np.log(_LEVEL_BASE))))
    frequent = pairs.where(F.col("level") >= first)
    entries = frequent.agg(F.coalesce(F.sum(F.col("level") - first + 1), F.lit(0))).first()[0]
    bits = 8 * (128 + entries * _BITS_PER_ENTRY // (8 * _SEGMENTS))
    segment = F.shiftrightunsigned(F.col("word").bitwiseXOR(F.shiftleft("next", 7)), 58)
    segments = (frequent.repartition(segment)
                .mapInArrow(_filter_segments(bits, first), "segment int, content binary").collect())

    common = words.where(F.col("n") >= lowest).toArrow()
    hashes = common["word"].to_numpy().view(np.uint64)
    order = np.argsort(hashes)
    discount = min(0.9, once / (once + 2 * twice)) if once else 0.5
    return Model(total, distinct, discount, lowest, HashTable(hashes[order]), common["n"].to_numpy()[order],
                 common["left_over"].to_numpy()[order], LogFrequencyFilter(segments, bits, first)), words, pairs


def _open_pairs(shared):
    """Pairs whose gain the broadcast model cannot tell, with what it knows of their words.

    A word that it knows needs no join; its key is the pair's own, so that no common word gathers rows.
    """
    def select(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model: Model = shared.value
        for batch in batches:
            word, following = (batch.column(c).to_numpy().view(np.uint64) for c in ("word", "next"))
            level, pair = batch.column("level").to_numpy(), _pair_keys(word, following)[1]
            (context, paired), (place, known) = model.words.find(word), model.words.find(following)
            left, count = np.zeros(len(pair)), np.zeros(len(pair))
            left[paired], count[known] = model.left_over[context[paired]], model.counts[place[known]]
            needed = ~(paired & known) | (level < model.pairs.first)
            columns = [pa.array(pair.view(np.int64)), pa.array(_LOWEST * _LEVEL_BASE ** level - DISCOUNT),
                       pa.array(np.where(paired, pair, word).view(np.int64)), pa.array(left, mask=~paired),
                       pa.array(np.where(known, pair, following).view(np.int64)), pa.array(count, mask=~known)]
            yield pa.RecordBatch.from_arrays([c.filter(pa.array(needed)) for c in columns],
                                             names=["pair", "given", "word", "left_over", "next", "n"])

    return select


def _pair_gains(pairs: DataFrame, words: DataFrame, model: Model, shared) -> DataFrame:
    """The ``gain`` of every ``pair`` that has a rare word or is too rare for the filter."""
    rare = words.where(F.col("n") < model.lowest)
    open_pairs = pairs.mapInArrow(_open_pairs(shared), "pair bigint, given double, word bigint, left_over double, "
                                                       "next bigint, n double")
    before = rare.select("word", F.col("left_over").alias("rare_left_over"))
    after = rare.select(F.col("word").alias("next"), F.col("n").alias("rare_n"))
    single = (F.coalesce("n", "rare_n") - model.discount) / max(model.total, 1)
    return (open_pairs.join(before, "word", "left").join(after, "next", "left")
            .select("pair", F.log10(1 + F.col("given") / (F.coalesce("left_over", "rare_left_over") * single))
                    .alias("gain")))


SCORED = ("doc_id bigint, row bigint, n_tokens bigint, n_known bigint, base_score double, score double, "
          "rare array<bigint>, open array<bigint>")


def _score_common(shared):
    """Score all that the broadcast model knows, and list the rare words and open pairs of each text."""
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model: Model = shared.value
        row = TaskContext.get().partitionId() << 40
        for batch in batches:
            for a, b in slice_bounds(batch.column("text")):
                found, ends = tokens(batch.column("text").slice(a, b - a))
                before = np.append(END, found[:-1])
                place, known = model.words.find(found)
                starts = np.append(0, ends[:-1] + 1)
                # The word before the first token of a text is an end as well.
                context, paired = (np.append(x[ends[-1]], x[:-1]) for x in (place, known))
                count, left = model.counts[place[known]], model.left_over[place[known]]
                base, own = np.zeros(len(found)), np.zeros(len(found))
                base[known] = np.log10((count + 1) / (model.total + model.distinct + 1))
                own[known] = np.log10((count - model.discount) / max(model.total, 1) * left / count)

                seen, both = model.pairs.counts(before, found), known & paired
                here = np.flatnonzero(both & (seen > 0))
                single = (model.counts[place[here]] - model.discount) / max(model.total, 1)
                own[here] += np.log10(1 + (seen[here] - DISCOUNT) / (model.left_over[context[here]] * single))

                def listed(chosen: np.ndarray, values: np.ndarray) -> pa.Array:
                    at = np.flatnonzero(chosen)
                    edges = np.append(0, np.searchsorted(at, ends, side="right"))
                    return pa.ListArray.from_arrays(pa.array(edges, pa.int32()), pa.array(values[at].view(np.int64)))

                # A filter that starts at the lowest level holds every pair there is.
                open_pairs = np.where(seen > 0, ~both, model.pairs.first > 0)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(a, b - a), pa.array(row + np.arange(b - a)),
                     pa.array(ends + 1 - starts), pa.array(np.add.reduceat(known.astype(np.int64), starts)),
                     pa.array(np.add.reduceat(base, starts)), pa.array(np.add.reduceat(own, starts)),
                     listed(~known, found), listed(open_pairs, _pair_keys(before, found)[1])],
                    names=["doc_id", "row", "n_tokens", "n_known", "base_score", "score", "rare", "open"])
                row += b - a

    return score


def score_texts(docs: DataFrame, learn_from: DataFrame, folder: str, max_common: int = MAX_COMMON) -> DataFrame:
    """Score every row of ``docs`` with a model of the texts of ``learn_from``.

    Returns doc_id, n_tokens, n_known (tokens seen in learning), train_tokens,
    base_score (single words with add-one smoothing) and score, both log10.
    ``folder`` is a new shared folder for counts and partial scores.
    """
    model, words, pairs = learn(learn_from, folder, max_common)
    shared = docs.sparkSession.sparkContext.broadcast(model)
    partial = write_table(docs.select("doc_id", "text").mapInArrow(_score_common(shared), SCORED), f"{folder}/partial")

    total, n = max(model.total, 1), F.col("n")
    unknown = float(np.log10(model.unknown_share()))
    of_words = (partial.select("row", F.explode("rare").alias("word"))
                .join(words.where(F.col("n") < model.lowest), "word", "left")
                .select("row", n.isNotNull().cast("int").alias("known"),
                        F.log10((F.coalesce(n, F.lit(0)) + 1) / (model.total + model.distinct + 1)).alias("base"),
                        F.when(n.isNull(), unknown).otherwise(
                            F.log10((n - model.discount) / total * F.col("left_over") / n)).alias("own")))
    of_pairs = (partial.select("row", F.explode("open").alias("pair"))
                .join(_pair_gains(pairs, words, model, shared), "pair")
                .select("row", F.lit(0).alias("known"), F.lit(0.0).alias("base"), F.col("gain").alias("own")))
    more = of_words.unionByName(of_pairs).groupBy("row").agg(*(F.sum(c).alias(c) for c in ("known", "base", "own")))
    add = lambda column, more: (F.col(column) + F.coalesce(more, F.lit(0))).alias(column)
    return partial.drop("rare", "open").join(more, "row", "left").select(
        "doc_id", "n_tokens", add("n_known", "known"), F.lit(model.total).cast("bigint").alias("train_tokens"),
        add("base_score", "base"), add("score", "own"))
