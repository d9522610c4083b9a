"""Phrase counts and scores against a plain count of all phrases."""

from __future__ import annotations

import random
import re
import tempfile
from collections import Counter

import numpy as np
import pytest

from tillroll.llm import collocations, quotient_filter


def plain(rows, min_count, top):
    counts, totals = Counter(), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for size in range(1, 5):
                counts.update((lang, *words[i:i + size]) for i in range(len(words) - size + 1))
    candidates = {p: a for p, a in counts.items() if len(p) > 2 and a >= min_count}
    out = []
    for phrase, a in candidates.items():
        inside = any(len(o) > len(phrase) and o[0] == phrase[0] and 100 * f >= 80 * a
                     and any(o[i:i + len(phrase) - 1] == phrase[1:] for i in range(1, len(o))) for o, f in candidates.items())
        if not inside:
            score, k = min((2_000_000 * a // (counts[phrase[:k + 1]] + counts[phrase[:1] + phrase[k + 1:]]), k)
                           for k in range(1, len(phrase) - 1))
            out.append((phrase[0], " ".join(phrase[1:]), a, counts[phrase[:k + 1]], counts[phrase[:1] + phrase[k + 1:]],
                        totals[phrase[0]], score))
    ranked = []
    for lang in sorted(totals):
        own = sorted((r for r in out if r[0] == lang), key=lambda r: (-r[6], -r[2], r[1].encode()))
        ranked += [(lang, i + 1, *r[1:]) for i, r in enumerate(own[:top])]
    return ranked


@pytest.fixture(scope="module")
def rows():
    """Texts made up for the test: few words with set phrases, odd characters and missing values."""
    dice = random.Random(3)
    words = ["a", "B", "ça", "ß-x", "New", "york", " ", "😀", "z" * 40, "it's"]
    texts = []
    for i in range(150):
        text = ""
        for _ in range(60):
            text += dice.choice(words[:4] + words) if dice.random() < 0.8 else "New York city hall"
            text += dice.choice([" ", " ", " ", " ", "\t", "  ", ", ", ".", "\n", "\v!"])
        texts.append((dice.choice(["en", "fr", None]), text))
    return texts + texts[:5] + [("en", None), ("en", ""), ("de", "\n"), ("x", "word " * 3_000), ("en", "a b")]


@pytest.mark.parametrize("max_words", [1_000_000, 20])
def test_collocations_match_a_plain_count(spark, rows, max_words):
    docs = spark.createDataFrame([(*r, "k") for r in rows], "lang string, text string, phrase string").repartition(3)
    got = collocations.collocations(docs, tempfile.mkdtemp(prefix="collocations-", dir="/tmp"), 25, 10, max_words)
    assert sorted(tuple(r) for r in got.collect()) == plain(rows, 10, 25)


def test_no_texts_give_no_phrases(spark):
    docs = spark.createDataFrame([], "lang string, text string")
    assert collocations.collocations(docs, tempfile.mkdtemp(prefix="collocations-", dir="/tmp")).collect() == []


@pytest.mark.parametrize("width, shard_bits", [(4, 0), (17, 5), (32, 3)])
def test_filters_give_back_every_key_and_count(width, shard_bits):
    dice = np.random.default_rng(1)
    fields = dice.integers(0, 1 << width, (4, 3000), np.uint64) if width > 4 else dice.integers(0, 3, (4, 3000), np.uint64)
    layout = quotient_filter.Layout(width, shard_bits)
    keys = quotient_filter.add_up(*quotient_filter.permute(fields, width), np.ones(3000, np.int64))
    shards = layout.shards(keys[0])
    back = []
    for shard in np.unique(shards).tolist():
        own = [k[shards == shard] for k in keys]
        found = layout.unpack(shard, *layout.pack(*own))
        assert all((a == b).all() for a, b in zip(own, found))
        back += zip(*quotient_filter.restore(found[0], found[1], width).tolist(), found[2].tolist())
    assert {b[:4]: b[4] for b in back} == Counter(zip(*fields.tolist()))
