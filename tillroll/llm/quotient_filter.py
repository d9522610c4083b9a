"""Counting quotient filters of keys with four fields, lossless and sorted.

A key is a row of four numbers below ``2 ** width``, packed into two halves.  A
permutation that can be undone scatters the keys evenly.  Its first bits name the
shard and the quotient within it, which are not stored: each quotient has as many
one bits as keys, and a zero bit after them.  All other bits are the remainder,
kept in full, so that every key can be told again.  Filters are sorted by permuted
key, and those of one shard are merged by adding up the counts of equal keys.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa

from tillroll.llm.words import mix

_ROUND_KEYS = (0x243F6A8885A308D3, 0x13198A2E03707344, 0xA4093822299F31D0, 0x082EFA98EC4E6C89)


def _stir(half: np.ndarray, key: int, width: int) -> np.ndarray:
    return mix(half + np.uint64(key)) >> np.uint64(64 - 2 * width)


def permute(fields: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The permuted halves of keys, given as four rows of fields."""
    first, second = (fields[i] << np.uint64(width) | fields[i + 1] for i in (0, 2))
    for key in _ROUND_KEYS:
        first, second = second, first ^ _stir(second, key, width)
    return first, second


def restore(first: np.ndarray, second: np.ndarray, width: int) -> np.ndarray:
    """The four fields of permuted keys."""
    for key in reversed(_ROUND_KEYS):
        first, second = second ^ _stir(first, key, width), first
    low = np.uint64((1 << width) - 1)
    return np.stack([first >> np.uint64(width), first & low, second >> np.uint64(width), second & low])


def add_up(first: np.ndarray, second: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sort permuted keys and add up the counts of equal ones."""
    short = len(first) and max(first.max(), second.max()) >> np.uint64(32) == 0
    order = np.argsort(first << np.uint64(32) | second) if short else np.lexsort([second, first])
    first, second, counts = first[order], second[order], counts[order]
    new = np.flatnonzero(np.append(True, (first[1:] != first[:-1]) | (second[1:] != second[:-1]))[:len(first)])
    return first[new], second[new], np.add.reduceat(counts, new) if len(new) else counts


def _to_bytes(values: np.ndarray, size: int) -> np.ndarray:
    return np.ascontiguousarray(values.astype("<u8")).view(np.uint8).reshape(-1, 8)[:, :size]


def _from_bytes(content: np.ndarray) -> np.ndarray:
    out = np.zeros((len(content), 8), np.uint8)
    out[:, :content.shape[1]] = content
    return out.view("<u8").ravel().astype(np.uint64)


@dataclass(frozen=True)
class Layout:
    """How keys are cut: the bits of a field, and the first bits that name the shard."""

    width: int
    shard_bits: int

    def _sizes(self, quotient_bits: int) -> tuple[int, int, int]:
        rest = 2 * self.width - self.shard_bits - quotient_bits
        return rest, -(-rest // 8), -(-2 * self.width // 8)

    def shards(self, first: np.ndarray) -> np.ndarray:
        return (first >> np.uint64(2 * self.width - self.shard_bits)).astype(np.int64)

    def pack(self, first: np.ndarray, second: np.ndarray, counts: np.ndarray) -> tuple[int, bytes, bytes, bytes]:
        """One shard's sorted keys as quotient bits, runs, remainders and counts."""
        bits = min(len(first).bit_length(), 2 * self.width - self.shard_bits)
        rest, size, second_size = self._sizes(bits)
        quotients = (first >> np.uint64(rest)).astype(np.int64) & ((1 << bits) - 1)
        runs = np.zeros(len(first) + (1 << bits), bool)
        runs[quotients + np.arange(len(first))] = True
        remainders = np.hstack([_to_bytes(first & np.uint64((1 << rest) - 1), size), _to_bytes(second, second_size)])
        return bits, np.packbits(runs).tobytes(), remainders.tobytes(), counts.astype("<i8").tobytes()

    def unpack(self, shard: int, bits: int, runs: bytes, remainders: bytes,
               counts: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        rest, size, second_size = self._sizes(bits)
        content = np.frombuffer(remainders, np.uint8).reshape(-1, size + second_size)
        ones = np.flatnonzero(np.unpackbits(np.frombuffer(runs, np.uint8)))
        quotients = (ones - np.arange(len(ones))).astype(np.uint64) | np.uint64(shard << bits)
        return (quotients << np.uint64(rest) | _from_bytes(content[:, :size]), _from_bytes(content[:, size:]),
                np.frombuffer(counts, "<i8"))


SCHEMA = "shard bigint, bits int, runs binary, remainders binary, counts binary"


def packed(keys: list[tuple[np.ndarray, np.ndarray]], layout: Layout) -> pa.RecordBatch:
    """Count permuted keys in one sorted filter for each shard, as rows of ``SCHEMA``."""
    first, second = (np.concatenate(halves) for halves in zip(*keys))
    first, second, counts = add_up(first, second, np.ones(len(first), np.int64))
    shards = layout.shards(first)
    cuts = np.flatnonzero(np.diff(shards, prepend=-1, append=-1))
    rows = [(int(shards[a]), *layout.pack(first[a:b], second[a:b], counts[a:b])) for a, b in zip(cuts, cuts[1:])]
    kinds = (pa.int64(), pa.int32(), pa.binary(), pa.binary(), pa.binary())
    return pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*rows), kinds)],
                                      names=["shard", "bits", "runs", "remainders", "counts"])


def merged(batches: Iterable[pa.RecordBatch], layout: Layout) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """The permuted keys and counts of each shard, whose filters come one after the other."""
    rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
    for _, filters in groupby(rows, key=itemgetter(0)):
        yield add_up(*(np.concatenate(c) for c in zip(*(layout.unpack(*f) for f in filters))))
