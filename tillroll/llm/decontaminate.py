"""Find documents that hold test items of a benchmark.

The test items are indexed, the training passages are the queries.  An inverted
index keeps the BM25 impact of each pair of neighbouring words on the items that
hold it, in blocks with their largest impact.  (Single words are too common to
tell passages apart.)  Every passage of every document is looked up.  Block-max
WAND skips items that cannot reach the threshold; a passage whose pairs cannot
reach it together is dismissed by one running sum.  An item that is retrieved is
then checked for the overlap of its question and its answer.

Passages are windows of twice the longest item that move on by its length, so
each occurrence of an item lies whole in one of them.  Null and empty texts hold
nothing; items of fewer than two words are never found.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.words import NOT_ALPHANUMERIC, TextBatch, join_hashes, slice_bounds

SHINGLE_WORDS = 5
MIN_OVERLAP = 0.8
# A passage must reach this share of the score that the item has for its own text.
MIN_SCORE = 0.6
# Items of one index.  Larger benchmarks are searched for in several blocks.
ITEMS_AT_ONCE = 20_000
_BLOCK = 16
_SATURATION, _LENGTH_WEIGHT = 1.2, 0.75


def split_item(text: str) -> tuple[str, str]:
    """A test item's question and its answer: the last line, or else the last sentence."""
    text = text.strip()
    for pattern in (r"\n", r"[.?!]\s+"):
        if cuts := [m.end() for m in re.finditer(pattern, text)]:
            return text[:cuts[-1]], text[cuts[-1]:]
    return text, ""


def _word_lists(texts: list[str]) -> list[np.ndarray]:
    batch = TextBatch(pa.array(texts, pa.string()), NOT_ALPHANUMERIC)
    return np.split(batch.word_hashes(lower=True), np.cumsum(batch.n_words)[:-1])


def _pairs(words: np.ndarray) -> np.ndarray:
    return join_hashes(words[:-1], words[1:])


def shingles(words: np.ndarray, length: int = SHINGLE_WORDS) -> np.ndarray:
    """The distinct word shingles of a text, shorter ones if it has fewer words."""
    length = min(length, len(words))
    return np.unique(join_hashes(*(words[i:len(words) - length + 1 + i] for i in range(length)))) if length else words


class ItemIndex:
    """An inverted index of test items with impacts as shares of each item's own score."""

    def __init__(self, ids: list[int], questions: list[str], answers: list[str]):
        self.ids = ids
        self.questions, self.answers = _word_lists(questions), _word_lists(answers)
        words = [np.concatenate(pair) for pair in zip(self.questions, self.answers)]
        self.longest = max(map(len, words), default=0)
        pairs = [_pairs(w) for w in words]
        mean = max(1.0, np.mean([len(p) for p in pairs])) if pairs else 1.0
        held = Counter(t for item in pairs for t in np.unique(item).tolist())
        postings: dict[int, list[tuple[int, float]]] = {}
        for item, own in enumerate(pairs):
            norm = _SATURATION * (1 - _LENGTH_WEIGHT + _LENGTH_WEIGHT * len(own) / mean)
            score = {t: np.log1p((len(ids) - held[t] + 0.5) / (held[t] + 0.5)) * n * (_SATURATION + 1) / (n + norm)
                     for t, n in Counter(own.tolist()).items()}
            whole = sum(score.values())
            for t, impact in score.items():
                postings.setdefault(t, []).append((item, impact / whole))
        self.terms = np.array(sorted(postings), dtype=np.uint64)
        self.items = [[item for item, _ in postings[t]] for t in self.terms.tolist()]
        self.impacts = [[impact for _, impact in postings[t]] for t in self.terms.tolist()]
        self.block_max = [[max(p[i:i + _BLOCK]) for i in range(0, len(p), _BLOCK)] for p in self.impacts]
        self.term_max = np.array([max(b) for b in self.block_max])

    def retrieve(self, terms: list[int], threshold: float) -> list[tuple[int, float]]:
        """Items that a set of terms scores at ``threshold`` or more, by block-max WAND."""
        found = []
        cursors = [[self.items[t][0], 0, t] for t in terms]
        while cursors:
            cursors.sort()
            bound, pivot = 0.0, -1
            for i, (_, _, t) in enumerate(cursors):
                bound += self.term_max[t]
                if bound >= threshold:
                    pivot = i
                    break
            if pivot < 0:
                return found
            item = cursors[pivot][0]
            while pivot + 1 < len(cursors) and cursors[pivot + 1][0] == item:
                pivot += 1
            ahead = cursors[:pivot + 1]
            for cursor in ahead:
                self._advance(cursor, item)
            ahead = [c for c in ahead if c[0] is not None]
            if sum(self.block_max[t][at // _BLOCK] for _, at, t in ahead) >= threshold:
                score = sum(self.impacts[t][at] for now, at, t in ahead if now == item)
                if score >= threshold:
                    found.append((item, score))
                following = item + 1
            else:
                # No item before the end of these blocks, or before the next cursor, can reach the threshold.
                ends = [self.items[t][min((at // _BLOCK + 1) * _BLOCK, len(self.items[t])) - 1] + 1
                        for _, at, t in ahead]
                following = max(item + 1, min([*ends, *(c[0] for c in cursors[pivot + 1:pivot + 2])]))
            for cursor in ahead:
                self._advance(cursor, following)
            cursors = [c for c in ahead if c[0] is not None] + cursors[pivot + 1:]
        return found

    def _advance(self, cursor: list, item: int) -> None:
        """Move a cursor to its first item that is not before ``item``; None at the end."""
        _, at, term = cursor
        items = self.items[term]
        while at < len(items) and items[at] < item:
            block_end = min((at // _BLOCK + 1) * _BLOCK, len(items))
            at = block_end if items[block_end - 1] < item else at + 1
        cursor[0], cursor[1] = (items[at] if at < len(items) else None), at


class _Search:
    """Looks up all passages of a slice of texts in an index."""

    def __init__(self, index: ItemIndex, min_score: float, min_overlap: float):
        self.index, self.min_score, self.min_overlap = index, min_score, min_overlap

    def _passages(self, words: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Windows of one text whose terms could reach the threshold together."""
        index, pairs = self.index, _pairs(words)
        place = np.minimum(np.searchsorted(index.terms, pairs), len(index.terms) - 1)
        known = index.terms[place] == pairs
        reach = np.concatenate([[0.0], np.cumsum(np.where(known, index.term_max[place], 0.0))])
        starts = np.arange(0, max(1, len(words) - index.longest), index.longest)
        ends = np.minimum(starts + 2 * index.longest, len(words))
        for i in np.flatnonzero(reach[ends - 1] - reach[starts] >= self.min_score - 1e-9):
            window = slice(starts[i], ends[i] - 1)
            yield int(starts[i]), words[starts[i]:ends[i]], np.unique(place[window][known[window]])

    def _overlaps(self, item: int, words: np.ndarray) -> tuple[float, float]:
        """The shares of an item's question and answer in a passage; what is empty counts as found."""
        question, answer = self.index.questions[item], self.index.answers[item]
        own = shingles(words, min(SHINGLE_WORDS, len(question)))
        return (float(np.isin(shingles(question), own).mean()) if len(question) else 1.0,
                float(np.isin(answer, words).mean()) if len(answer) else 1.0)

    def texts(self, texts: pa.Array) -> Iterator[tuple[int, dict[int, tuple]]]:
        """Each text with items, by its place, and their best score, overlaps and negative first word."""
        for a, b in slice_bounds(texts):
            batch = TextBatch(texts.slice(a, b - a), NOT_ALPHANUMERIC)
            ends, hashes = np.cumsum(batch.n_words), batch.word_hashes(lower=True)
            for i in np.flatnonzero(batch.n_words):
                best: dict[int, tuple] = {}
                for start, words, terms in self._passages(hashes[ends[i] - batch.n_words[i]:ends[i]]):
                    for item, score in self.index.retrieve(terms.tolist(), self.min_score):
                        overlaps = self._overlaps(item, words)
                        if min(overlaps) >= self.min_overlap:
                            best[item] = max(best.get(item, ()), (float(score), *overlaps, -start))
                if best:
                    yield a + int(i), best

    def leaks(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(batch.column("doc_id")[i].as_py(), self.index.ids[item], *found[:3], -found[3])
                    for i, best in self.texts(batch.column("text")) for item, found in sorted(best.items())]
            yield pa.RecordBatch.from_arrays(
                [pa.array([r[i] for r in rows], kind) for i, kind in enumerate(
                    [pa.int64(), pa.int64(), pa.float64(), pa.float64(), pa.float64(), pa.int64()])],
                names=["doc_id", "item_id", "score", "question_overlap", "answer_overlap", "first_word"])

    def clean(self, texts: pa.Array) -> pa.Array:
        """Whether each text holds no item."""
        out = np.ones(len(texts), bool)
        out[[i for i, _ in self.texts(texts)]] = False
        return pa.array(out)


def _searches(benchmark: DataFrame, min_score: float, min_overlap: float, items_at_once: int) -> Iterator[_Search]:
    """A search for each block of about ``items_at_once`` items."""
    whole = "text" in benchmark.columns
    items = benchmark.select("item_id", *(["text"] if whole else ["question", "answer"])).distinct()
    blocks = -(-items.count() // items_at_once)
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64(*items.columns), F.lit(blocks)) == block).collect()
        parts = [split_item(r["text"] or "") if whole else (r["question"] or "", r["answer"] or "") for r in rows]
        index = ItemIndex([r["item_id"] for r in rows], [q for q, _ in parts], [a for _, a in parts])
        if len(index.terms):
            yield _Search(index, min_score, min_overlap)


def find_leaks(docs: DataFrame, benchmark: DataFrame, min_score: float = MIN_SCORE,
               min_overlap: float = MIN_OVERLAP, items_at_once: int = ITEMS_AT_ONCE) -> DataFrame:
    """One row per document and test item that it holds, with score, overlaps and the passage's first word.

    ``benchmark`` has item_id and text, or item_id, question and answer.  All
    documents are searched for each block of items, so no index outgrows an
    executor.  Each row is searched on its own, also where a doc_id repeats.
    """
    schema = ("doc_id bigint, item_id bigint, score double, question_overlap double, answer_overlap double, "
              "first_word bigint")
    leaks = docs.sparkSession.createDataFrame([], schema)
    for search in _searches(benchmark, min_score, min_overlap, items_at_once):
        leaks = leaks.unionByName(docs.select("doc_id", "text").mapInArrow(search.leaks, schema))
    return leaks


def remove_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows that hold no test item, with all their columns, whatever their doc_id."""
    for search in _searches(benchmark, MIN_SCORE, MIN_OVERLAP, ITEMS_AT_ONCE):
        docs = docs.where(F.arrow_udf(search.clean, "boolean")("text"))
    return docs
