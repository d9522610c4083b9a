"""Fingerprints of texts and the pairing of neighbouring rows, against plain Python."""

from __future__ import annotations

import hashlib
import re

import pytest
from pyspark.sql import functions as F

from tillroll.llm import fingerprints, queries


def found(spark, texts):
    rows = spark.createDataFrame(list(enumerate(texts)), "i int, text string")
    return [r.found for r in rows.select("i", fingerprints.fingerprint(F.col("text")).alias("found")).orderBy("i").collect()]


def test_equal_paragraphs_in_any_order_have_equal_fingerprints(spark):
    a, b, c, d, e, f, g = found(spark, ["One. Two.\nThree", "Three\nOne. Two.", "One. Two.\nThree\nThree", None, "", "\n", "One. Two.\nThree"])
    assert a == b == g and a != c and d == e == [0] * len(a) and f != e
    assert a[0] == 3 and c[0] == 4 and f[0] == 2


def test_paragraphs_are_added_and_taken_away(spark):
    long = "A line. " * 5_000 + "\n"
    rows = spark.createDataFrame([("x y. z", long), ("\n", "x\n"), ("a\na", "a")], "one string, more string")
    whole, one, more = (fingerprints.fingerprint(c) for c in (F.concat_ws("\n", "one", "more"), F.col("one"), F.col("more")))
    for row in rows.select((fingerprints.add(one, more) == whole).alias("added"),
                           (fingerprints.take_away(whole, more) == one).alias("left")).collect():
        assert row.added and row.left


def test_likeness_is_near_the_true_share(spark):
    # Sentences made up for the test.
    line = lambda i: f"Sentence number {i} is here. "
    texts = [("".join(map(line, range(200))), "".join(map(line, range(start, start + 200)))) for start in (0, 20, 100, 200)]
    rows = spark.createDataFrame([*texts, ("", None), ("", "x")], "one string, other string")
    near = [r[0] for r in rows.select(fingerprints.likeness(
        fingerprints.fingerprint(F.col("one")), fingerprints.fingerprint(F.col("other")))).collect()]
    assert near[0] == 1.0 and near[4] == 1.0 and near[5] == 0.0
    assert [abs(got - want) < 0.25 for got, want in zip(near[1:4], (0.9, 0.5, 0.0))] == [True] * 3


@pytest.mark.parametrize("keys", [[], [5], [None, None], [*range(100), 10**12], [3, 3, 3, 1, None], [-(2**62), 0, 2**62]])
def test_each_row_meets_the_next_smaller_key(spark, keys):
    rows = spark.createDataFrame([(k, f"t{i}") for i, k in enumerate(keys)], "key bigint, text string").repartition(3)
    got = fingerprints.with_next_below(rows, "key", ["text"])
    pairs = {r.text: r.next and r.next.text for r in got.collect()}
    order = sorted(((k, f"t{i}") for i, k in enumerate(keys) if k is not None), reverse=True)
    assert pairs == {**{f"t{i}": None for i, k in enumerate(keys) if k is None},
                     **{text: order[(i + 1) % len(order)][1] for i, (_, text) in enumerate(order)}}


def test_documents_and_their_edited_copies(spark, data_root):
    for folder in ("sf0.001", "odd"):
        tables = f"{data_root}/{folder}"
        docs = queries.read(spark, tables, "documents").select("doc_id", "text").collect()
        got = [tuple(r) for r in queries.fingerprint_documents(spark, tables)
               .select("doc_id", "n_chars", "edited_sha256", "fingerprint", "near_edited").collect()]
        assert len(got) == len(docs)
        if len({d.doc_id for d in docs}) < len(docs):
            continue
        docs.sort(key=lambda d: -d.doc_id)
        rows = {r[0]: r for r in got}
        for doc, following in zip(docs, [*docs[1:], docs[0]]):
            text, other = doc.text or "", following.text or ""
            half = len(text) // 2
            edited = text[:len(text) - half] + other[:half]
            assert rows[doc.doc_id][1:3] == (len(text), hashlib.sha256(edited.encode()).hexdigest())
            assert re.fullmatch("[0-9a-f]+", rows[doc.doc_id][3]) and 0 <= rows[doc.doc_id][4] <= 1
