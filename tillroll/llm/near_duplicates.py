"""Near duplicates by SimHash fingerprints and BK-trees.

Texts that share most of their word shingles get fingerprints that differ in
few bits.  Two fingerprints within r bits agree on all but r of their bytes, so
each is dealt to one shard for every way to leave r bytes out.  A shard holds
fingerprints that differ in those r bytes only, at most 256**r of them whatever
the size of the corpus.  Each shard is a BK-tree: a node's children are keyed
by their distance to it, and a search follows only the edges that can lead to a
match.  Links are joined into groups with ``components``.

A null text counts as empty.  Texts without words share the fingerprint zero.
Rows that repeat a doc_id count as one document.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.components import checkpointed, connected_components

SHINGLE_WORDS = 3
MAX_BITS = 2
HASH_SEED = 42

# Pairs of fingerprints compared at once, and rows gathered before trees are built.
_PAIRS_AT_ONCE = 2_000_000
_ROWS_AT_ONCE = 200_000


def text_fingerprint(text: str | None, shingle: int = SHINGLE_WORDS) -> int:
    """The SimHash of a text's word shingles, A to Z counted as a to z."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    runs = zip(*(words[i:] for i in range(min(shingle, len(words)))))
    hashes = np.fromiter((xxhash.xxh64_intdigest(b" ".join(run), HASH_SEED) for run in runs), dtype=">u8")
    ones = np.zeros(64, np.int64)
    for i in range(0, len(hashes), 65_536):
        ones += np.unpackbits(hashes[i:i + 65_536].view(np.uint8)).reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big", signed=True)


def fingerprint(text: Column, shingle: int = SHINGLE_WORDS) -> Column:
    """The fingerprint of each text as a signed 64-bit number."""
    def of(texts: pa.Array) -> pa.Array:
        return pa.array((text_fingerprint(t.as_py(), shingle) for t in texts), pa.int64(), size=len(texts))

    return F.arrow_udf(of, "bigint")(text)


class Forest:
    """BK-trees of many shards at once.  Values are unique and sorted by shard."""

    def __init__(self, shards: np.ndarray, values: np.ndarray):
        self.values = values
        _, self.tree, sizes = np.unique(shards, return_inverse=True, return_counts=True)
        self.roots = np.cumsum(sizes) - sizes
        parents, distances, nodes = [], [], []
        root = self.roots[self.tree]
        waiting = np.flatnonzero(root != np.arange(len(values)))
        root = root[waiting]
        # Each pass gives every node's waiting values to its children, the first of each distance.
        while len(waiting):
            distance = np.bitwise_count(values[waiting] ^ values[root]).astype(np.int64)
            _, first, child = np.unique(root * 65 + distance, return_index=True, return_inverse=True)
            parents.append(root[first]), distances.append(distance[first]), nodes.append(waiting[first])
            root = waiting[first][child]
            waiting, root = waiting[root != waiting], root[root != waiting]
        edges = np.concatenate([p * 65 + d for p, d in zip(parents, distances)]) if parents else np.zeros(0, np.int64)
        order = np.argsort(edges)
        self.edges, self.children = edges[order], np.concatenate(nodes)[order] if nodes else edges

    def search(self, queries: np.ndarray, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pairs (query, match) of places in the same tree within ``radius`` bits, in parts."""
        waiting = [(queries, self.roots[self.tree[queries]])]
        while waiting:
            query, node = waiting.pop()
            if len(query) > _PAIRS_AT_ONCE:
                half = len(query) // 2
                waiting += [(query[:half], node[:half]), (query[half:], node[half:])]
                continue
            distance = np.bitwise_count(self.values[query] ^ self.values[node]).astype(np.int64)
            near = (distance <= radius) & (query != node)
            yield query[near], node[near]
            # By the triangle inequality a match lies below an edge of nearly the query's own distance.
            low = np.searchsorted(self.edges, node * 65 + np.maximum(distance - radius, 0))
            many = np.searchsorted(self.edges, node * 65 + np.minimum(distance + radius, 64), side="right") - low
            if total := int(many.sum()):
                step = np.arange(total) - np.repeat(np.cumsum(many) - many, many)
                waiting.append((np.repeat(query, many), self.children[np.repeat(low, many) + step]))

    def groups(self, radius: int) -> np.ndarray:
        """For each value the first place that it can reach by links of at most ``radius`` bits."""
        group = np.arange(len(self.values))
        for start in range(0, len(group), 65_536):
            for query, match in self.search(np.arange(start, min(start + 65_536, len(group))), radius):
                while len(query):
                    a, b = group[query], group[match]
                    apart = a != b
                    query, match, a, b = query[apart], match[apart], a[apart], b[apart]
                    np.minimum.at(group, np.maximum(a, b), np.minimum(a, b))
                    while (group[group] != group).any():
                        group = group[group]
        return group


def _shard_links(radius: int):
    """Link each fingerprint to the first of its group, shard by shard, over sorted rows."""
    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def found(shards: np.ndarray, values: np.ndarray) -> pa.RecordBatch:
            alone = np.ones(len(shards) + 1, dtype=bool)
            alone[1:-1] = shards[1:] != shards[:-1]
            shared = ~(alone[1:] & alone[:-1])
            shards, values = shards[shared], values[shared]
            group = Forest(shards, values).groups(radius) if len(values) else np.zeros(0, np.int64)
            linked = group != np.arange(len(group))
            return pa.RecordBatch.from_arrays([pa.array(values[linked].view(np.int64)),
                                               pa.array(values[group[linked]].view(np.int64))], names=["a", "b"])

        kept: list[tuple[np.ndarray, np.ndarray]] = []
        rows = 0
        for batch in batches:
            kept.append((batch.column(0).to_numpy(), batch.column(1).to_numpy().view(np.uint64)))
            rows += batch.num_rows
            if rows >= _ROWS_AT_ONCE:
                shards, values = (np.concatenate(x) for x in zip(*kept))
                # The last shard may go on in the next batch.
                cut = int(np.argmax(shards == shards[-1]))
                yield found(shards[:cut], values[:cut])
                kept, rows = [(shards[cut:], values[cut:])], len(shards) - cut
        if rows:
            yield found(*(np.concatenate(x) for x in zip(*kept)))

    return links


def fingerprint_links(fingerprints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links (a, b) that join all distinct ``fingerprint`` values within ``max_bits`` of each other.

    Not every close pair is listed: within a shard each value is linked to the
    first of its group, which connects the same values.
    """
    shards = []
    for i, left_out in enumerate(combinations(range(8), max_bits)):
        mask = sum(0xFF << 8 * byte for byte in range(8) if byte not in left_out)
        signed = mask - 2**64 if mask >= 2**63 else mask
        shards.append(F.xxhash64(F.lit(i), F.col("fingerprint").bitwiseAND(F.lit(signed))))
    return (fingerprints.select(F.explode(F.array(*shards)).alias("shard"), "fingerprint")
            .repartition("shard").sortWithinPartitions("shard", "fingerprint")
            .mapInArrow(_shard_links(max_bits), "a bigint, b bigint").distinct())


def _components(prints: DataFrame, max_bits: int) -> DataFrame:
    """Each distinct ``fingerprint`` with the smallest one that it can reach, ``component``."""
    distinct = checkpointed(prints.select("fingerprint").distinct())
    members = connected_components(fingerprint_links(distinct, max_bits)).withColumnRenamed("node", "fingerprint")
    return distinct.join(members, "fingerprint", "left").select(
        "fingerprint", F.coalesce("component", "fingerprint").alias("component"))


def near_duplicate_groups(docs: DataFrame, shingle: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """One row per document: doc_id, fingerprint, and component_id, the smallest doc_id of its group."""
    prints = checkpointed(docs.select("doc_id", fingerprint(F.col("text"), shingle).alias("fingerprint")))
    firsts = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    placed = checkpointed(firsts.join(_components(prints, max_bits), "fingerprint"))
    ids = placed.groupBy("component").agg(F.min("first_id").alias("component_id"))
    return (prints.join(placed.join(ids, "component").select("fingerprint", "component_id"), "fingerprint")
            .select("doc_id", "fingerprint", "component_id"))


def _with_places(docs: DataFrame) -> DataFrame:
    """Add the file and row in which each document is stored; others are stored first."""
    place = [F.xxhash64("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_row")]
    try:
        return docs.select("*", *place)
    except AnalysisException:
        return checkpointed(docs).select("*", *place)


def keep_one_of_each(docs: DataFrame, shingle: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """The documents without near duplicates: of each group the smallest doc_id stays.

    Rows are told apart by where they are stored, so exactly one row of a group
    stays, also where a doc_id repeats or is null.
    """
    docs, columns = _with_places(docs), docs.columns
    prints = checkpointed(docs.select("doc_id", "_file", "_row", fingerprint(F.col("text"), shingle).alias("fingerprint")))
    row = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "_file", "_row")
    firsts = prints.groupBy("fingerprint").agg(F.min(row).alias("first"))
    placed = checkpointed(firsts.join(_components(prints, max_bits), "fingerprint"))
    kept = placed.groupBy("component").agg(F.min("first").alias("kept"))
    dropped = (prints.join(placed.select("fingerprint", "component"), "fingerprint").join(kept, "component")
               .where((F.col("_file") != F.col("kept._file")) | (F.col("_row") != F.col("kept._row"))))
    # Written first, so that Spark knows their size and can broadcast a small table in place of shuffling all texts.
    return docs.join(checkpointed(dropped.select("_file", "_row")), ["_file", "_row"], "left_anti").select(*columns)
