"""Quality rules: text statistics and a learned, readable list of reasons to reject.

Two fixed rules reject very short and very repetitive texts.  Beyond them a
decision list is learned from labelled documents by sequential covering: grow a
conjunction of thresholds until it covers only bad documents, prune it on
documents it has not seen, set aside what it covers, repeat.  The list becomes
one ordered Spark ``CASE WHEN`` expression over the statistics.

A null text has no words, so all its statistics are zero and it is rejected.  Each
row is judged on its own, also where a doc_id repeats or is null.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.words import TextBatch, by_slice, join_hashes

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
# At most this many labelled documents are used to learn the rules.
SAMPLE_DOCUMENTS = 6000

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
          "n_lines", "n_capitals", "n_digits", "n_marks"]


def _table(characters: str) -> np.ndarray:
    return np.isin(np.arange(256), list(characters.encode()))


_SYMBOLS = _table("#*$%&|<>")
_CAPITALS = _table("ABCDEFGHIJKLMNOPQRSTUVWXYZ")
_DIGITS = _table("0123456789")
_MARKS = _table("!?.,;:")
_CHARACTER_STARTS = np.array([b & 0xC0 != 0x80 for b in range(256)])
_BREAK = ord("\n")


def repeated_in_text(keys: np.ndarray) -> np.ndarray:
    """Whether each key occurs more than once."""
    _, place, times = np.unique(keys, return_inverse=True, return_counts=True)
    return times[place] > 1


def _statistics(texts: pa.Array) -> pa.Array:
    batch = TextBatch(texts)
    n, words = len(texts), batch.word_hashes()
    text = batch.word_text.astype(np.uint64)

    same = batch.word_text[2:] == batch.word_text[:-2]
    windows = np.flatnonzero(same)
    again = windows[repeated_in_text(join_hashes(text[windows], words[windows], words[windows + 1],
                                                 words[windows + 2]))]
    repeats = np.zeros(len(words), dtype=bool)
    for step in range(3):
        repeats[again + step] = True

    ends = np.flatnonzero(batch.bytes == _BREAK)
    starts = np.concatenate([[0], ends + 1])[:-1]
    has_word = np.searchsorted(batch.word_starts, ends) > np.searchsorted(batch.word_starts, starts)
    starts, ends = starts[has_word], ends[has_word]
    line_text = np.searchsorted(batch.edges, starts, side="right") - 1
    lines = join_hashes(line_text.astype(np.uint64), batch.hashes(starts, ends))
    _, first = np.unique(lines, return_index=True)
    n_lines = np.bincount(line_text, minlength=n)

    white = np.zeros(256, dtype=bool)
    white[[0x20, *range(0x09, 0x0E)]] = True
    columns = [batch.n_words, batch.count(_CHARACTER_STARTS & ~white), batch.count(_SYMBOLS),
               n_lines - np.bincount(line_text[first], minlength=n),
               np.bincount(batch.word_text[repeats], minlength=n),
               n_lines, batch.count(_CAPITALS), batch.count(_DIGITS), batch.count(_MARKS)]
    return pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in columns], names=COUNTS)


def text_statistics(text: Column) -> Column:
    """Counts per text as a struct with the fields ``COUNTS``."""
    schema = "struct<" + ",".join(f"{c}:bigint" for c in COUNTS) + ">"
    return F.arrow_udf(by_slice(_statistics), schema)(text)


def features(counts: Column) -> dict[str, Column]:
    """The ratios that rules may set thresholds on; null for a text without words."""
    per = lambda part, whole: F.try_divide(counts[part].cast("double"), counts[whole])
    return {
        "words": counts["n_words"].cast("double"),
        "characters_per_word": per("word_chars", "n_words"),
        "symbols_per_word": per("n_symbols", "n_words"),
        "repeated_line_share": per("n_dup_lines", "n_lines"),
        "repeated_word_share": per("n_repeat_words", "n_words"),
        "words_per_line": per("n_words", "n_lines"),
        "capital_share": per("n_capitals", "word_chars"),
        "digit_share": per("n_digits", "word_chars"),
        "marks_per_word": per("n_marks", "n_words"),
    }


@dataclass(frozen=True)
class Condition:
    """``feature >= threshold``, or ``feature < threshold`` where ``above`` is false."""

    feature: str
    above: bool
    threshold: float

    def holds(self, values: dict[str, np.ndarray]) -> np.ndarray:
        found = values[self.feature] >= self.threshold
        return found if self.above else ~found


Rule = tuple[Condition, ...]


def _covered(rule: Rule, values: dict[str, np.ndarray], among: np.ndarray) -> np.ndarray:
    for condition in rule:
        among = among & condition.holds(values)
    return among


def _best_condition(values: dict[str, np.ndarray], bad: np.ndarray, among: np.ndarray) -> Condition | None:
    """The condition that gains most information about the bad documents it keeps."""
    p0, n0 = (among & bad).sum(), (among & ~bad).sum()
    best, most = None, 1e-9
    for name, column in values.items():
        steps = np.unique(column[among])
        middles = (steps[1:] + steps[:-1]) / 2
        if len(middles) > 64:
            middles = np.unique(np.quantile(middles, np.linspace(0, 1, 64), method="nearest"))
        for threshold in middles:
            high = column >= threshold
            for above, side in ((True, among & high), (False, among & ~high)):
                p, n = (side & bad).sum(), (side & ~bad).sum()
                gain = p * (np.log2(p / (p + n)) - np.log2(p0 / (p0 + n0))) if p else 0
                if gain > most:
                    best, most = Condition(name, above, float(threshold)), gain
    return best


def learn_rules(values: dict[str, np.ndarray], bad: np.ndarray, min_precision: float = 0.95,
                max_conditions: int = 4) -> list[Rule]:
    """Sequential covering: rules, in order, that each pick out bad documents.

    A third of the documents only prunes and judges rules.  Learning stops
    when a rule's precision there falls below ``min_precision``, so that good
    documents are left alone.
    """
    rules: list[Rule] = []
    left = np.ones(len(bad), dtype=bool)
    judge = np.arange(len(bad)) % 3 == 0
    while (left & ~judge & bad).any() and (left & judge & bad).any():
        rule: Rule = ()
        among = left & ~judge
        while (among & ~bad).any() and len(rule) < max_conditions:
            condition = _best_condition(values, bad, among)
            if condition is None:
                break
            rule += (condition,)
            among = among & condition.holds(values)
        scores = []
        for length in range(1, len(rule) + 1):
            found = _covered(rule[:length], values, left & judge)
            p, n = (found & bad).sum(), (found & ~bad).sum()
            scores.append(((p - n) / (p + n) if p + n else -1.0, -length, p / (p + n) if p + n else 0.0))
        if not scores or max(scores)[2] < min_precision:
            break
        rule = rule[:-max(scores)[1]]
        rules.append(rule)
        left &= ~_covered(rule, values, left)
    return rules


def learn_from_labels(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE_DOCUMENTS) -> list[Rule]:
    """Learn rules from up to ``sample`` labelled documents, picked by a hash of their id.

    ``labels`` has doc_id and quality (1 good, 0 bad); rows with a null in
    either are left out.  Without labels there are no rules.
    """
    picked = (labels.where("doc_id is not null and quality is not null")
              .groupBy("doc_id").agg(F.min("quality").alias("quality"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample))
    known = (docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id")
             .select("quality", text_statistics(F.col("text")).alias("counts")))
    rows = known.select("quality", *[c.alias(n) for n, c in features(F.col("counts")).items()]).toPandas()
    # Not a filter in Spark, which would count the words of all documents before the join.
    rows = rows[rows["words"] >= MIN_WORDS]
    rows = rows.sort_values(list(rows.columns), ignore_index=True)
    values = {name: rows[name].to_numpy(float) for name in rows.columns if name != "quality"}
    return learn_rules(values, rows["quality"].to_numpy() == 0)


def rules_expression(rules: list[Rule], counts: Column) -> Column:
    """True where no rule rejects; the rules are tried in order."""
    columns = features(counts)
    verdict = None
    for rule in rules:
        test = F.lit(True)
        for c in rule:
            test = test & (columns[c.feature] >= c.threshold if c.above else columns[c.feature] < c.threshold)
        verdict = F.when(test, False) if verdict is None else verdict.when(test, False)
    return F.lit(True) if verdict is None else verdict.otherwise(True)


def fixed_rules_fail(counts: Column) -> Column:
    """Too short, or more than half its words stand in repeated three-word windows."""
    return ((counts["n_words"] < MIN_WORDS)
            | (100 * counts["n_repeat_words"] > MAX_REPEAT_PERCENT * counts["n_words"]))


def judge_quality(docs: DataFrame, rules: list[Rule]) -> DataFrame:
    """One row per document: doc_id, its counts, ``base_failed`` (fixed rules) and ``kept``."""
    judged = docs.select("doc_id", text_statistics(F.col("text")).alias("counts"))
    failed, counts = fixed_rules_fail(F.col("counts")), F.col("counts")
    return judged.select("doc_id", "counts.*", failed.alias("base_failed"),
                         (~failed & rules_expression(rules, counts)).alias("kept"))


def keep_good(docs: DataFrame, rules: list[Rule]) -> DataFrame:
    """The documents that pass, with all their columns."""
    own = "_counts_of_text"
    counts = F.col(own)
    return (docs.withColumn(own, text_statistics(F.col("text")))
            .where(~fixed_rules_fail(counts) & rules_expression(rules, counts)).drop(own))
