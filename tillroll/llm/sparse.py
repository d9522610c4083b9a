"""Sparse matrices in compressed rows, built and multiplied by hand."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

# Products of single entries that are held at once.
_BLOCK = 4_000_000


def ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers of all runs from ``starts`` on, each ``sizes`` long, in a row."""
    ends = np.cumsum(sizes)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + sizes, sizes)


@dataclass(frozen=True)
class Matrix:
    """Row ``i`` holds ``values`` in ``columns`` from ``edges[i]`` up to ``edges[i + 1]``."""

    edges: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    width: int

    @staticmethod
    def of(rows: np.ndarray, columns: np.ndarray, values: np.ndarray, height: int, width: int) -> Matrix:
        """A matrix of single entries in any order; those at one place are added up."""
        keys = rows * width + columns
        order = np.argsort(keys, kind="stable")
        keys = keys[order]
        new = np.flatnonzero(np.diff(keys, prepend=-1))
        rows, columns = np.divmod(keys[new], width)
        return Matrix(np.searchsorted(rows, np.arange(height + 1)), columns,
                      np.add.reduceat(values[order], new) if len(new) else values[:0], width)

    @property
    def rows(self) -> np.ndarray:
        """The row of every entry."""
        return np.repeat(np.arange(len(self.edges) - 1), np.diff(self.edges))

    def transposed(self) -> Matrix:
        return Matrix.of(self.columns, self.rows, self.values, self.width, len(self.edges) - 1)

    def _row_blocks(self, products: np.ndarray) -> Iterator[tuple[int, int]]:
        """Ranges of rows that need about ``_BLOCK`` products of entries each."""
        up_to = np.append(0, np.cumsum(products))[self.edges]
        first = 0
        while first < len(self.edges) - 1:
            last = max(first + 1, int(np.searchsorted(up_to, up_to[first] + _BLOCK, side="right")) - 1)
            yield first, last
            first = last

    def times(self, other: Matrix) -> Matrix:
        """The product, row by row: each row adds up the rows of ``other`` that its own entries name."""
        sizes = np.diff(other.edges)[self.columns]
        parts = []
        for first, last in self._row_blocks(sizes):
            own = slice(self.edges[first], self.edges[last])
            at = ranges(other.edges[self.columns[own]], sizes[own])
            rows = np.repeat(np.repeat(np.arange(last - first), np.diff(self.edges[first:last + 1])), sizes[own])
            parts.append(Matrix.of(rows, other.columns[at], np.repeat(self.values[own], sizes[own]) * other.values[at],
                                   last - first, other.width))
        if not parts:
            return Matrix(self.edges, self.columns[:0], self.values[:0], other.width)
        before = np.cumsum([0] + [len(p.columns) for p in parts])
        return Matrix(np.concatenate([*(p.edges[:-1] + n for p, n in zip(parts, before)), before[-1:]]),
                      np.concatenate([p.columns for p in parts]), np.concatenate([p.values for p in parts]), other.width)
