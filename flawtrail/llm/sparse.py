"""Integer matrices in compressed sparse row (CSR) format, with row-wise multiplication (Gustavson 1978)."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from flawtrail.llm.batches import lengths_to_offsets, concat_ranges, find_run_starts


@dataclass(frozen=True)
class Csr:
    """A CSR matrix. Row ``i`` is the slice ``offsets[i]:offsets[i + 1]`` of ``columns`` and ``values``."""

    offsets: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    width: int

    @classmethod
    def incidence(cls, offsets: np.ndarray, columns: np.ndarray, width: int) -> "Csr":
        """Build an incidence matrix with a 1 in each listed column of each row."""
        return cls(offsets, columns, np.ones(len(columns), np.int64), width)

    @classmethod
    def stacked(cls, matrices: Sequence["Csr"]) -> "Csr":
        """Vertically stack matrices of the same width."""
        lengths, columns, values = map(
            np.concatenate, zip(*((m.lengths, m.columns, m.values) for m in matrices))
        )
        return cls(lengths_to_offsets(lengths), columns, values, matrices[0].width)

    @property
    def lengths(self) -> np.ndarray:
        """The number of stored entries in each row."""
        return np.diff(self.offsets)

    @property
    def rows(self) -> np.ndarray:
        """The row index of each stored entry."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.lengths)

    def transposed(self) -> "Csr":
        """Return the transpose of this matrix."""
        order = np.argsort(self.columns, kind="stable")
        offsets = lengths_to_offsets(np.bincount(self.columns, minlength=self.width))
        return Csr(offsets, self.rows[order], self.values[order], len(self.offsets) - 1)

    def __matmul__(self, other: "Csr") -> "Csr":
        """Return the matrix product, computing each output row as a weighted sum of the rows of ``other``.

        Partial products for all rows are computed at once, then sorted and summed, so output columns are sorted.
        """
        starts = other.offsets[self.columns]
        counts = other.offsets[self.columns + 1] - starts
        other_indices = concat_ranges(starts, counts)
        flat_indices = (
            np.repeat(self.rows * other.width, counts) + other.columns[other_indices]
        )
        products = np.repeat(self.values, counts) * other.values[other_indices]
        if np.any(flat_indices[1:] < flat_indices[:-1]):
            order = np.argsort(flat_indices)
            flat_indices = flat_indices[order]
            products = products[order]
        run_starts = find_run_starts(flat_indices)
        flat_indices = flat_indices[run_starts]
        row_starts = np.arange(len(self.offsets)) * other.width
        offsets = np.searchsorted(flat_indices, row_starts)
        columns = flat_indices - np.repeat(row_starts[:-1], np.diff(offsets))
        return Csr(offsets, columns, np.add.reduceat(products, run_starts), other.width)
