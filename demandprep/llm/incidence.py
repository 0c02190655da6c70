"""Incidence matrices in compressed sparse row (CSR) format, with sparse matrix multiplication."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from demandprep.llm.tasks import sizes_to_offsets, split_ranges_by_size

ENTRIES_PER_STEP = 1 << 15


@dataclass(frozen=True)
class IncidenceMatrix:
    """A binary CSR matrix. The nonzero columns of row ``i`` are ``columns[starts[i] : starts[i + 1]]``."""

    starts: np.ndarray
    columns: np.ndarray

    @classmethod
    def of_parts(cls, offsets: np.ndarray) -> IncidenceMatrix:
        """Build the segment-by-element matrix of a sequence split at ``offsets``, which run from 0 to its length."""
        return cls(offsets, np.arange(offsets[-1], dtype=np.int32))

    @classmethod
    def of_elements(cls, offsets: np.ndarray) -> IncidenceMatrix:
        """Build the element-by-segment matrix, the transpose of `of_parts`."""
        segment_ids = np.arange(len(offsets) - 1, dtype=np.int32)
        return cls(
            np.arange(offsets[-1] + 1, dtype=np.int32),
            np.repeat(segment_ids, np.diff(offsets)),
        )

    def times(
        self, other: IncidenceMatrix
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Multiply by ``other`` and return the rows, columns and values of the nonzero entries in row-major order.

        Each output row is the sum of the rows of ``other`` selected by the corresponding row of this matrix
        (Gustavson, "Two fast algorithms for sparse matrices", 1978). Consecutive rows are processed in chunks
        sized to fit in the CPU cache.
        """
        chunks = [
            self._rows_times(other, *row_range)
            for row_range in split_ranges_by_size(
                np.diff(self.starts), ENTRIES_PER_STEP
            )
        ]
        return tuple(np.concatenate([np.zeros((3, 0), np.int32), *chunks], axis=1))

    def _rows_times(
        self, other: IncidenceMatrix, start_row: int, end_row: int
    ) -> np.ndarray:
        starts = self.starts[start_row : end_row + 1]
        selected_rows = self.columns[starts[0] : starts[-1]]
        src_offsets = other.starts.take(selected_rows)
        lengths = other.starts[1:].take(selected_rows) - src_offsets
        dst_offsets = sizes_to_offsets(lengths)
        columns = other.columns.take(
            np.repeat(src_offsets - dst_offsets[:-1], lengths)
            + np.arange(dst_offsets[-1])
        )
        rows = np.repeat(
            np.arange(start_row, end_row), np.diff(dst_offsets[starts - starts[0]])
        )

        # The packed (row, column) keys form sorted runs, which a stable sort merges, making duplicates adjacent.
        keys = np.sort(rows << 32 | columns, kind="stable")
        group_offsets = np.flatnonzero(np.diff(keys, prepend=-1, append=-1))
        unique_keys = keys[group_offsets[:-1]]
        return np.array(
            [unique_keys >> 32, unique_keys & 0xFFFFFFFF, np.diff(group_offsets)],
            np.int32,
        )
