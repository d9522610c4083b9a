"""Merging the counts of word pairs: complete, and in bounded memory."""

from __future__ import annotations

import tracemalloc

import numpy as np

from tillroll.llm import ngram_score, quotient_filter


def test_a_shard_of_many_pairs_is_merged_in_bounded_memory():
    """Eight million pairs drawn at random: each shard needs less than 100 MB, and no pair is lost."""
    chunks, size = 8, 1_000_000
    layout = ngram_score._pair_layout(1_000_000, chunks * size)
    rng, shards = np.random.default_rng(1), {}
    for _ in range(chunks):
        fields = rng.integers(0, 1000, (4, size)).astype(np.uint64)
        filters = quotient_filter.packed([quotient_filter.permute(fields, layout.width)], layout)
        for i, shard in enumerate(filters.column("shard").to_pylist()):
            shards.setdefault(shard, []).append(filters.slice(i, 1))

    total = 0
    for filters in shards.values():
        tracemalloc.start()
        total += sum(int(counts.sum()) for _, _, counts in quotient_filter.merged(filters, layout))
        peak = tracemalloc.get_traced_memory()[1]
        tracemalloc.stop()
        assert peak < 100_000_000
    assert total == chunks * size
