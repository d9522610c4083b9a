"""A Bloom filter of many 64-bit keys, built in parts by Spark and small enough to broadcast.

Keys that were entered are always found.  Its size has a limit; beyond it, more of
the other keys are found as well, so callers use it only to skip work.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_SEGMENTS, _PROBES, _BITS_PER_KEY = 64, 4, 16
MAX_BYTES = 32 << 20


def _places(keys: np.ndarray, bits: int) -> np.ndarray:
    """The bits of each key within its segment, one row per probe."""
    step = (keys >> np.uint64(20)) | np.uint64(1)
    return np.stack([(keys + np.uint64(i) * step) & np.uint64(bits - 1) for i in range(_PROBES)]).astype(np.int64)


def _segments(keys: np.ndarray) -> np.ndarray:
    return (keys >> np.uint64(58)).astype(np.int64)


class KeyFilter:
    def __init__(self, segments: Iterable[tuple[int, bytes]], bits: int):
        self.bits, self.table = bits, np.zeros((_SEGMENTS, bits // 8), np.uint8)
        for segment, content in segments:
            self.table[segment] = np.frombuffer(content, np.uint8)

    def holds(self, keys: np.ndarray) -> np.ndarray:
        segments, found = _segments(keys), np.ones(len(keys), bool)
        for places in _places(keys, self.bits):
            found &= (self.table[segments, places >> 3] >> (places & 7).astype(np.uint8) & 1).astype(bool)
        return found


def build(keys: DataFrame, max_bytes: int = MAX_BYTES) -> KeyFilter:
    """A filter of the column ``key``, whose values must be hashes."""
    wanted = max(keys.count() * _BITS_PER_KEY, 64 * _SEGMENTS)
    bits = min(1 << (wanted // _SEGMENTS).bit_length(), 8 * max_bytes // _SEGMENTS)

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        segments: dict[int, np.ndarray] = {}
        for batch in batches:
            found = batch.column("key").to_numpy().view(np.uint64)
            numbers = _segments(found)
            for number in np.unique(numbers).tolist():
                segments.setdefault(number, np.zeros(bits, bool))[_places(found[numbers == number], bits)] = True
        for number, own in segments.items():
            yield pa.RecordBatch.from_arrays([pa.array([number], pa.int32()), pa.array(
                [np.packbits(own, bitorder="little").tobytes()])], names=["segment", "content"])

    return KeyFilter((keys.select("key").repartition(_SEGMENTS, F.shiftrightunsigned("key", 58))
                      .mapInArrow(fill, "segment int, content binary").collect()), bits)
