"""Links between two tokenizers' tokens against a plain alignment of whole texts."""

from __future__ import annotations

import hashlib
import os
import random
import tempfile
from collections import Counter, defaultdict

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tillroll.llm import alignment, queries, sparse
from tillroll.llm.token_counts import visible_bytes

FOLDER = os.environ["TOKENIZER_DIR"]
PIECES = os.path.join(FOLDER, "piece_bpe_32k.model")


def plain_groups(text, ours, theirs):
    """Groups of ids whose tokens cover the same bytes; none if a tokenizer changes the text."""
    if not text:
        return []
    byte_of, want = {chr(c): b for c, b in visible_bytes().items()}, (" " + text).encode()
    a = ours.encode(" " + text, add_special_tokens=False).ids
    b = theirs.encode(text)
    spelled_a = [bytes(byte_of[c] for c in ours.id_to_token(i)) for i in a]
    spelled_b = [bytes([int(theirs.id_to_piece(i)[3:-1], 16)]) if theirs.is_byte(i)
                 else theirs.id_to_piece(i).replace("▁", " ").encode() for i in b]
    if b"".join(spelled_a) != want or b"".join(spelled_b) != want:
        return []
    ends_a, ends_b = (np.cumsum([len(s) for s in side]).tolist() for side in (spelled_a, spelled_b))
    groups, start = [], 0
    for end in sorted(set(ends_a) & set(ends_b)):
        groups.append(([i for i, e in zip(a, ends_a) if start < e <= end], [i for i, e in zip(b, ends_b) if start < e <= end]))
        start = end
    return groups


@pytest.fixture(scope="module")
def texts():
    """Texts made up for the test, with white space, marks and letters of many kinds."""
    dice = random.Random(4)
    parts = [" ", "  ", "\n", "\n ", "\t", ".", ",", "word", "Words", "don't", "naïve", "日本語", "😀", "١٢٣", "é", " ",
             "x" * 30, "----", "​", "</s>", "<|endoftext|>", "<0x41>", "12345", "ſ", "ﬁ", "½", "\r", "\x1c", "　"]
    made = ["".join(dice.choice(parts) + dice.choice(["", " "]) for _ in range(dice.randint(1, 40))) for _ in range(150)]
    return made + ["a▁b", "The same text.", "The same text.", None, "", " ", "a ", " a", "\n", "long " * 2_000, "y" * 3_000]


@pytest.mark.parametrize("share", [alignment.COMMON_SHARE, 0.002])
def test_links_match_a_plain_alignment(spark, texts, share, monkeypatch):
    monkeypatch.setattr(alignment, "COMMON_SHARE", share)
    ours, theirs = Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json")), SentencePieceProcessor(model_file=PIECES)
    ours.encode_special_tokens = True
    with open(PIECES, "rb") as file:
        tokenizers = alignment.Tokenizers(queries.tokenizer("byte_bpe_50k.json"), file.read())
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id bigint, text string, row int").repartition(3)
    groups = [plain_groups(t, ours, theirs) for t in texts]
    links = [Counter((x, y) for a, b in g for x in a for y in b) for g in groups]
    counts = Counter(pair for found in links for pair in found)
    highest = defaultdict(int)
    for (x, _), n in counts.items():
        highest[x] = max(highest[x], n)
    got = {r.doc_id: r for r in alignment.weigh_links(docs, tokenizers, tempfile.mkdtemp(prefix="align-", dir="/tmp")).collect()}
    assert len(got) == len(texts)
    for i, (own, found) in enumerate(zip(groups, links)):
        spelled = ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in own)
        assert (got[i].n_a, got[i].n_b, got[i].n_groups, got[i].n_links, got[i].n_best, got[i].count_sum, got[i].groups_sha256) == (
            sum(len(a) for a, _ in own), sum(len(b) for _, b in own), len(own), found.total(),
            sum(n for (x, y), n in found.items() if counts[x, y] == highest[x]), sum(n * counts[p] for p, n in found.items()),
            hashlib.sha256(spelled.encode()).hexdigest() if own else ""), texts[i] and texts[i][:80]
        assert got[i].n_overlaps >= max(got[i].n_a, got[i].n_b)


def test_no_texts(spark, data_root):
    with open(PIECES, "rb") as file:
        tokenizers = alignment.Tokenizers(queries.tokenizer("byte_bpe_50k.json"), file.read())
    docs = spark.createDataFrame([], "doc_id bigint, text string")
    assert alignment.weigh_links(docs, tokenizers, tempfile.mkdtemp(prefix="align-", dir="/tmp")).count() == 0


def test_products_of_sparse_matrices(monkeypatch):
    dice = np.random.default_rng(2)
    monkeypatch.setattr(sparse, "_BLOCK", 50)
    for height, middle, width in [(1, 1, 1), (30, 20, 10), (5, 40, 7)]:
        one, other = (dice.integers(0, 3, shape) * dice.integers(0, 2, shape) for shape in ((height, middle), (middle, width)))
        a, b = (sparse.Matrix.of(*np.nonzero(m), m[np.nonzero(m)], *m.shape) for m in (one, other))
        product = a.times(b)
        dense = np.zeros((height, width), np.int64)
        dense[product.rows, product.columns] = product.values
        assert (dense == one @ other).all()
