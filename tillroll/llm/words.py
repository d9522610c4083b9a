"""Words, lines and characters of a whole batch of texts at once, as NumPy arrays.

The operators that count words read texts as UTF-8 bytes straight from Arrow
and never build a Python string per word.  Words and lines are compared by a
64-bit hash: a random value per byte, weighted by its place, summed and mixed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Texts are worked on in slices of about this many bytes, which bounds memory.
SLICE_BYTES = 2_000_000

WHITE_SPACE = np.zeros(256, dtype=bool)
WHITE_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True

# Everything in ASCII but letters and digits; bytes of other scripts stay in words.
NOT_ALPHANUMERIC = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])

_BYTE_VALUES = np.random.default_rng(20).integers(1, 2**64, 256, dtype=np.uint64)
_LOWER_BYTE_VALUES = _BYTE_VALUES.copy()
_LOWER_BYTE_VALUES[ord("A"):ord("Z") + 1] = _BYTE_VALUES[ord("a"):ord("z") + 1]
_STEP = 0x9E3779B97F4A7C15
_powers: tuple[np.ndarray, np.ndarray] = (np.ones(1, np.uint64), np.ones(1, np.uint64))


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def join_hashes(*parts: np.ndarray) -> np.ndarray:
    """One hash per row of a sequence of hashes; the order matters."""
    out = np.zeros_like(parts[0])
    for part in parts:
        out = mix(out * np.uint64(_STEP) + part)
    return out


def _place_weights(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the step and of its inverse modulo 2**64, for places 0 to n - 1."""
    global _powers
    if len(_powers[0]) < n:
        steps = np.full((2, n), [[_STEP], [pow(_STEP, -1, 2**64)]], dtype=np.uint64)
        steps[:, 0] = 1
        _powers = tuple(np.multiply.accumulate(steps, axis=1))
    return _powers[0][:n], _powers[1][:n]


class TextBatch:
    """The bytes of some texts, each followed by a line break, and their words.

    A null text counts as empty.  ``separators`` says which bytes lie between
    words; ``word_text`` gives each word's text by its place in the batch.
    """

    def __init__(self, texts: pa.Array, separators: np.ndarray = WHITE_SPACE):
        kind = pa.large_string()
        texts = pc.binary_join_element_wise(pc.fill_null(texts.cast(kind), ""), pa.scalar("", kind),
                                            pa.scalar("\n", kind))
        offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
        data = texts.buffers()[2]
        self.bytes = np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]] if data else np.zeros(0, np.uint8)
        self.edges = offsets - offsets[0]
        inside = ~separators[self.bytes]
        change = np.flatnonzero(np.diff(inside, prepend=False))
        self.word_starts, self.word_ends = change[::2], change[1::2]
        self.word_text = np.searchsorted(self.edges, self.word_starts, side="right") - 1
        self.n_words = np.bincount(self.word_text, minlength=len(texts))

    def count(self, of_interest: np.ndarray) -> np.ndarray:
        """Bytes per text for which the 256-entry table ``of_interest`` is true."""
        total = np.concatenate([[0], np.cumsum(of_interest[self.bytes])])
        return total[self.edges[1:]] - total[self.edges[:-1]]

    def hashes(self, starts: np.ndarray, ends: np.ndarray, lower: bool = False) -> np.ndarray:
        """A hash of each byte run, the runs being in order, apart and not empty.

        With ``lower``, A to Z count as a to z.
        """
        values, out = _LOWER_BYTE_VALUES if lower else _BYTE_VALUES, np.empty(len(starts), np.uint64)
        first = 0
        while first < len(starts):
            last = max(first + 1, int(np.searchsorted(ends, starts[first] + SLICE_BYTES, side="right")))
            base, end = starts[first], ends[last - 1]
            up, down = _place_weights(end - base + 1)
            weighted = np.append(values[self.bytes[base:end]] * up[:-1], np.uint64(0))
            runs = np.column_stack([starts[first:last], ends[first:last]]).ravel() - base
            out[first:last] = np.add.reduceat(weighted, runs)[::2] * down[starts[first:last] - base]
            first = last
        return mix(out)

    def word_hashes(self, lower: bool = False) -> np.ndarray:
        return self.hashes(self.word_starts, self.word_ends, lower)


def slice_bounds(texts: pa.Array) -> Iterator[tuple[int, int]]:
    """Row ranges that each hold about ``SLICE_BYTES`` of text, or a single longer text."""
    sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    part = np.cumsum(sizes) // SLICE_BYTES
    cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(texts)]
    yield from ((a, b) for a, b in zip(cuts, cuts[1:]) if b > a)


def by_slice(function: Callable[[pa.Array], pa.Array]) -> Callable[[pa.Array], pa.Array]:
    """Let a function of a text array see it slice by slice, so that memory stays bounded."""
    def over_slices(texts: pa.Array) -> pa.Array:
        parts = [function(texts.slice(a, b - a)) for a, b in slice_bounds(texts)]
        return pa.concat_arrays(parts) if parts else function(texts)

    return over_slices
