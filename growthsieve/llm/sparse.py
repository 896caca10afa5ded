"""Sparse integer matrices in compressed sparse row (CSR) format, multiplied with Gustavson's algorithm (1978)."""

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from growthsieve.llm.words import sizes_to_bounds, ranges

_TERMS_PER_BLOCK = 1 << 16


class SparseMatrix(NamedTuple):
    """Nonzero matrix entries in coordinate (COO) format, sorted by row and then column."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray


class Csr(NamedTuple):
    """A CSR matrix. Row ``i`` is stored in the slice ``bounds[i]:bounds[i + 1]`` of ``columns`` and ``values``."""

    bounds: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    width: int

    @classmethod
    def incidence(cls, bounds: np.ndarray, columns: np.ndarray, width: int) -> "Csr":
        """Build an incidence matrix, in which every stored value is 1."""
        return cls(bounds, columns, np.ones(len(columns), np.int64), width)

    @classmethod
    def counting(
        cls, rows: np.ndarray, columns: np.ndarray, height: int, width: int
    ) -> "Csr":
        """Build a matrix that counts the occurrences of each (row, column) pair."""
        entries = _sum_duplicate_entries(
            SparseMatrix(rows.astype(np.int64), columns, np.ones(len(rows), np.int64)),
            width,
        )
        return cls(
            sizes_to_bounds(np.bincount(entries.rows, minlength=height)),
            entries.columns,
            entries.values,
            width,
        )

    @property
    def height(self) -> int:
        """The number of rows."""
        return len(self.bounds) - 1

    def transposed(self) -> "Csr":
        """Return the transpose."""
        order = np.argsort(self.columns, kind="stable")
        rows = np.repeat(np.arange(self.height), np.diff(self.bounds))
        bounds = sizes_to_bounds(np.bincount(self.columns, minlength=self.width))
        return Csr(bounds, rows[order], self.values[order], self.height)


def multiply_in_blocks(left: Csr, right: Csr) -> Iterator[SparseMatrix]:
    """Yield ``left @ right`` in blocks of whole rows, each exceeding a fixed multiplication budget by at most one row.

    Row ``i`` of the product is the sum of the rows of ``right``, weighted by the nonzero entries in row ``i`` of
    ``left``. The cost therefore scales with the number of nonzero products, regardless of the matrix shapes.
    """
    term_counts = np.diff(right.bounds)[left.columns]
    block_ids = sizes_to_bounds(term_counts)[left.bounds[:-1]] // _TERMS_PER_BLOCK
    for start, end in pairwise(
        [*np.flatnonzero(np.diff(block_ids, prepend=-1)), left.height]
    ):
        left_slice = slice(left.bounds[start], left.bounds[end])
        rows = np.repeat(np.arange(start, end), np.diff(left.bounds[start : end + 1]))
        right_indices = ranges(
            right.bounds[left.columns[left_slice]], term_counts[left_slice]
        )
        products = (
            np.repeat(left.values[left_slice], term_counts[left_slice])
            * right.values[right_indices]
        )
        yield _sum_duplicate_entries(
            SparseMatrix(
                np.repeat(rows, term_counts[left_slice]),
                right.columns[right_indices],
                products,
            ),
            right.width,
        )


def _sum_duplicate_entries(entries: SparseMatrix, width: int) -> SparseMatrix:
    """Sum entries with the same (row, column) index. The stable sort runs in linear time on already sorted input."""
    flat_indices = entries.rows * width + entries.columns
    order = np.argsort(flat_indices, kind="stable")
    group_starts = np.flatnonzero(np.diff(flat_indices[order], prepend=-1) != 0)
    first_indices = order[group_starts]
    return SparseMatrix(
        entries.rows[first_indices],
        entries.columns[first_indices],
        np.add.reduceat(entries.values[order], group_starts),
    )
