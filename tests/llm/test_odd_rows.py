"""Rows with null or repeated ids each count on their own; ties, and verdicts against plain versions."""

from __future__ import annotations

import random
from collections import Counter

import pytest
import zstandard
from pyspark.sql import functions as F

from tests.llm.test_operators import tokenizer_of, words_of
from tillroll.llm import language_id, ngram_score, packing, quality_rules, token_files
from tillroll.llm.quality_rules import Condition

# Texts made up for the test; ids repeat with equal and with other texts.
LONG = " ".join(f"word{i % 90} of" for i in range(300))
ROWS = [(1, "one two"), (1, "one two"), (1, LONG), (None, LONG), (None, None), (None, ""), (2, "three"), (2, None)]


@pytest.fixture(scope="module")
def odd(spark):
    return spark.createDataFrame(ROWS, "doc_id bigint, text string").repartition(3)


def test_every_row_is_packed_once(odd):
    source, own = tokenizer_of("byte_bpe_50k.json")
    rows = packing.pack_documents(odd, source, capacity=64).collect()
    sizes = [(doc, len(own.encode(text or "", add_special_tokens=False).ids) + 1) for doc, text in ROWS]
    want = Counter((doc, piece) for doc, size in sizes for piece in range(-(-size // 64)))
    assert Counter((r.doc_id, r.piece) for r in rows) == want
    assert sum(r.length for r in rows) == sum(size for _, size in sizes)
    ends = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends.get(r.sequence_id, 0)
        ends[r.sequence_id] = r.offset + r.length
    assert max(ends.values()) <= 64


def test_token_files_keep_every_row(spark, odd, tmp_path):
    source, own = tokenizer_of("word_bpe_49k.json")
    token_files.write_token_files(odd, f"{tmp_path}/tokens", source)
    found = token_files.read_token_files(spark, f"{tmp_path}/tokens").orderBy("start").collect()
    want = Counter((doc, tuple(own.encode(text or "", add_special_tokens=False).ids + [2])) for doc, text in ROWS)
    assert Counter((r.doc_id, tuple(r.ids)) for r in found) == want
    assert [r.doc_id for r in found] == [None] * 3 + [1] * 3 + [2] * 2
    assert [r.start for r in found] == [sum(r.n_tokens for r in found[:i]) for i in range(len(found))]


def test_every_row_is_scored(odd, tmp_path):
    found = ngram_score.score_texts(odd, odd, f"{tmp_path}/scores").collect()
    assert Counter((r.doc_id, r.n_tokens) for r in found) == Counter((doc, len(words_of(text)) + 1) for doc, text in ROWS)
    # Equal texts have equal scores, whatever their ids.
    scores = {}
    for r in found:
        scores.setdefault(r.n_tokens, []).append(r.score)
    same = {len(words_of(text)) + 1 for text in (LONG, "one two", "")}
    assert all(max(scores[n]) == pytest.approx(min(scores[n])) for n in same)


def test_verdicts_match_the_rules_read_one_by_one(odd):
    dice = random.Random(3)
    names = ["words", "characters_per_word", "repeated_word_share", "words_per_line", "marks_per_word"]
    counts = quality_rules.text_statistics(F.col("text"))
    values = odd.select(counts.alias("c")).select(
        *(c.alias(n) for n, c in quality_rules.features(F.col("c")).items()), "c").collect()
    for _ in range(5):
        rules = [tuple(Condition(dice.choice(names), dice.random() < 0.5, dice.choice([0.0, 0.5, 2.0, 4.0, 100.0]))
                       for _ in range(dice.randint(1, 3))) for _ in range(3)]
        holds = lambda c, row: row[c.feature] is not None and (row[c.feature] >= c.threshold) == c.above
        want = Counter((row.c.n_words, row.c.n_words >= 50 and 2 * row.c.n_repeat_words <= row.c.n_words
                        and not any(all(holds(c, row) for c in rule) for rule in rules)) for row in values)
        assert Counter((r.n_words, r.kept) for r in quality_rules.judge_quality(odd, rules).collect()) == want


def test_the_smallest_result_names_the_language(spark):
    dice = random.Random(4)
    stock = {lang: ["".join(dice.choice(letters) for _ in range(5)) for _ in range(80)]
             for lang, letters in (("aa", "abcdefgh"), ("bb", "efghijkl"), ("cc", "ijklmnop"))}
    dictionaries = {lang: " ".join(words * 2).encode() for lang, words in stock.items()}
    texts = [" ".join(dice.choices(stock[a], k=20) + dice.choices(stock[b], k=12)) for a in stock for b in stock]

    def size(text: str, lang: str) -> int:
        settings = zstandard.ZstdCompressionParameters(**language_id._SETTINGS)
        own = zstandard.ZstdCompressionDict(dictionaries[lang], dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        return len(zstandard.ZstdCompressor(dict_data=own, compression_params=settings).compress(text.encode()))

    table = spark.createDataFrame([(t,) for t in texts], "text string")
    found = dict(table.select("text", language_id.identify_language(F.col("text"), dictionaries)["lang"]).collect())
    assert found == {t: min(dictionaries, key=lambda lang: (size(t, lang), lang)) for t in texts}
    # With equal dictionaries all sizes tie: the first language wins, without being accepted.
    tied = language_id.identify_language(F.col("text"), {"zz": dictionaries["aa"], "yy": dictionaries["aa"]})
    assert {tuple(r[0]) for r in table.select(tied).collect()} == {("yy", 0.5, False)}
    long = spark.createDataFrame([(texts[0] * 3000,)], "text string")
    assert long.select(language_id.identify_language(F.col("text"), dictionaries)["lang"]).first()[0] == "aa"
