"""Pack documents into as few sequences of a fixed number of tokens as possible.

Only documents longer than a sequence are cut.  What counts for packing is how
many pieces have each length, at most one number per length, so the plan is
made on these counts however many documents there are:

1. Dominance, after Martello and Toth.  Where a piece with some one partner is
   at least as good as with any other set that fits, that pair is fixed for
   good: a partner that fills the sequence, or the largest that fits if no
   other set can hold more.
2. What is left, a much smaller instance, is packed best-fit, longest first.

Spark then numbers the pieces of each length and looks up their places.
Null and empty texts are a single end token.  Each row is packed on its own, also
where a doc_id repeats or is null.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.components import checkpointed
from tillroll.llm.encode import Encoder
from tillroll.llm.words import slice_bounds

SEQUENCE_TOKENS = 1024
END_ID = 2
# Pieces of one length are numbered in groups of about this many.
_GROUP_ROWS = 50_000

# A way to fill a sequence (lengths in order) and how many sequences are filled so.
Filling = tuple[tuple[int, ...], int]


def _best_pair(left: np.ndarray, room: int) -> int:
    """The largest sum of two available lengths that is at most ``room``."""
    lengths = np.flatnonzero(left[:room + 1])
    partner = np.searchsorted(lengths, room - lengths, side="right") - 1
    single = (partner >= 0) & (lengths[partner] == lengths) & (left[lengths] < 2)
    partner = partner - single
    fits = partner >= 0
    return int((lengths[fits] + lengths[partner[fits]]).max(initial=0))


def _dominant_partner(left: np.ndarray, length: int, capacity: int) -> int | None:
    """The partner that dominates every other set beside one piece of ``length``.

    0 if nothing fits beside it, None if no single partner is known to dominate.
    """
    room = capacity - length
    left[length] -= 1
    try:
        if room and left[room]:
            return room
        lengths = np.flatnonzero(left[:room + 1])
        if not len(lengths):
            return 0
        smallest = np.repeat(lengths[:3], np.minimum(left[lengths[:3]], 3))[:3]
        if smallest[:2].sum() > room or len(smallest) < 2:
            return int(lengths[-1])
        if (smallest.sum() > room or len(smallest) < 3) and lengths[-1] >= _best_pair(left, room):
            return int(lengths[-1])
        return None
    finally:
        left[length] += 1


def reduce_by_dominance(left: np.ndarray, capacity: int) -> list[Filling]:
    """Fix all sets that dominance allows, and take their pieces off the counts ``left``."""
    fixed: list[Filling] = []
    changed = True
    while changed:
        changed = False
        for length in range(capacity, 0, -1):
            while left[length] and (partner := _dominant_partner(left, length, capacity)) is not None:
                pieces = (length, partner) if partner else (length,)
                times = int(left[length] // 2 if partner == length else min(left[length], left[partner])
                            if partner else left[length])
                for piece in pieces:
                    left[piece] -= times
                fixed.append((pieces, times))
                changed = True
    return fixed


def best_fit(left: np.ndarray, capacity: int) -> list[Filling]:
    """Longest first, each piece into the fullest sequence that it fits, many alike at a time."""
    open_by_room: dict[int, list[Filling]] = {}
    for length in range(capacity, 0, -1):
        count = int(left[length])
        while count:
            room = min((r for r in open_by_room if r >= length), default=None)
            if room is None:
                room, (pieces, times) = capacity, ((), count)
            else:
                pieces, times = open_by_room[room].pop()
                if not open_by_room[room]:
                    del open_by_room[room]
            # After one piece a sequence is the fullest that fits, so it takes as many as it can.
            each = min(room // length, count)
            filled = min(times, count // each)
            count -= filled * each
            open_by_room.setdefault(room - each * length, []).append((pieces + (length,) * each, filled))
            if pieces and times > filled:
                open_by_room.setdefault(room, []).append((pieces, times - filled))
    return [filling for group in open_by_room.values() for filling in group]


def plan_fillings(counts: dict[int, int], capacity: int = SEQUENCE_TOKENS) -> list[Filling]:
    """Sequences that hold ``counts[length]`` pieces of each length from 1 to ``capacity``."""
    left = np.zeros(capacity + 1, np.int64)
    for length, count in counts.items():
        left[length] = count
    fixed = reduce_by_dominance(left, capacity)
    return fixed + best_fit(left, capacity)


def cut_documents(docs: DataFrame, tokenizer_json: str, capacity: int = SEQUENCE_TOKENS,
                  end_id: int = END_ID) -> DataFrame:
    """One row per piece: doc_id, piece, start and length in tokens, and a CRC-32 of its ids.

    A document of more than ``capacity`` tokens is cut into full pieces, the
    first of which may be shorter.
    """
    encoder = Encoder(tokenizer_json, end_id)

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in slice_bounds(batch.column("text")):
                ids, ends = encoder.encode(batch.column("text").slice(a, b - a))
                sizes = np.diff(ends, prepend=0)
                many = -(-sizes // capacity)
                text = np.repeat(np.arange(b - a), many)
                piece = np.arange(len(text)) - np.repeat(np.cumsum(many) - many, many)
                stop = sizes[text] - (many[text] - 1 - piece) * capacity
                start = np.maximum(stop - capacity, 0)
                base = (ends - sizes)[text]
                crc = [zlib.crc32(ids[i:j]) for i, j in zip(base + start, base + stop)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").take(pa.array(a + text)), pa.array(piece, pa.int32()), pa.array(start),
                     pa.array(stop - start), pa.array(crc, pa.int64())],
                    names=["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select("doc_id", "text").mapInArrow(
        pieces, "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint")


def pack(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Add sequence_id and offset to pieces with doc_id, piece and a length of 1 to ``capacity``."""
    pieces = checkpointed(pieces)
    spark = pieces.sparkSession
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    slots, sequence = [], 0
    taken = dict.fromkeys(counts, 0)
    for lengths, times in plan_fillings(counts, capacity):
        offset = 0
        for length in lengths:
            slots.append((length, taken[length], taken[length] + times, sequence, offset))
            taken[length] += times
            offset += length
        sequence += times
    places = spark.createDataFrame(slots, "length bigint, low bigint, high bigint, first_sequence bigint, "
                                          "offset bigint")

    # Number the pieces of each length: count them by group, then number each group on its own.
    groups = 1 + sum(counts.values()) // _GROUP_ROWS
    grouped = pieces.withColumn("group", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(groups)))
    before = Window.partitionBy("length").orderBy("group").rowsBetween(Window.unboundedPreceding, -1)
    sizes = (grouped.groupBy("length", "group").count()
             .select("length", "group", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("earlier")))
    within = Window.partitionBy("length", "group").orderBy("doc_id", "piece")
    numbered = (grouped.withColumn("number", F.row_number().over(within) - 1).join(sizes, ["length", "group"])
                .withColumn("number", F.col("number") + F.col("earlier")))
    return (numbered.join(F.broadcast(places), "length").where("number >= low and number < high")
            .select(*[c for c in pieces.columns], (F.col("first_sequence") + F.col("number") - F.col("low"))
                    .alias("sequence_id"), "offset"))


def pack_documents(docs: DataFrame, tokenizer_json: str, capacity: int = SEQUENCE_TOKENS,
                   end_id: int = END_ID) -> DataFrame:
    """Where each document's tokens go: one row per piece with its sequence and offset."""
    return pack(cut_documents(docs, tokenizer_json, capacity, end_id), capacity)
