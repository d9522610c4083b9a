"""The whole pipeline on a small folder of tables with copies, test items, and null and repeated ids."""

from __future__ import annotations

import os
import random
import tempfile
from collections import Counter

from tokenizers import Tokenizer

import corpus_pipeline


def test_pipeline_keeps_clean_documents_once(spark, data_root):
    # Sentences of real words in a random order, made up for the test.
    dice, folder = random.Random(6), tempfile.mkdtemp(prefix="corpus-", dir="/tmp")
    words = {"en": "the of and water house river that people which under light never other story small great".split(),
             "fr": "le des et eau maison qui les dans sous jamais autre histoire petite grande rue avec".split()}
    prose = lambda lang: ". ".join(" ".join(dice.choice(words[lang]) for _ in range(9)) for _ in range(20)) + "."
    good = [(i, prose(lang), lang) for i, lang in enumerate(["en", "fr"] * 20)]
    item = "which small river never had a great story under the old stone bridge\nthe silent water of the north"
    rows = [*good, (100, good[0][1], "en"), (101, good[1][1], "fr"), (5, prose("en"), "en"), (None, prose("en"), "en"),
            (None, good[2][1], "en"), (102, f"{prose('en')} {item} {prose('en')}", "en"),
            (None, f"{prose('en')} {item} {prose('en')}", "en"), (103, "too short", "en"), (104, None, "en"), (105, "", None)]
    table = lambda data, schema, name: spark.createDataFrame(data, schema).write.parquet(f"{folder}/{name}.parquet")
    table([(*r, "source", len(r[1] or "")) for r in rows], "doc_id bigint, text string, lang string, source string, n_chars bigint",
          "documents")
    table([], "doc_id bigint, quality int, toxic int", "labels")
    table([(1, item)], "item_id bigint, text string", "benchmark")

    packed = corpus_pipeline.run(spark, folder).collect()
    tokenizer = Tokenizer.from_file(f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json")
    size = lambda text: len(tokenizer.encode(text, add_special_tokens=False).ids) + 1
    want = Counter((r[0], size(r[1])) for r in [*good, rows[42], rows[43]])
    got = Counter()
    for row in packed:
        got[row.doc_id, row.start + row.length] += 1
    assert got == want
