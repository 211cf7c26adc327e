"""Ragged arrays: variable-length rows stored in one flat array for vectorized NumPy operations on whole batches."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert row lengths to start offsets, followed by the final end offset."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + length)` for all rows."""
    offsets = lengths_to_offsets(lengths)
    positions = np.repeat(starts - offsets[:-1], lengths)
    positions += np.arange(offsets[-1])
    return positions


def run_offsets(*keys: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal keys, followed by the final end offset."""
    is_boundary = np.ones(len(keys[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return np.flatnonzero(is_boundary)


def slice_by_budget(costs: np.ndarray, budget: int) -> Iterator[slice]:
    """Split rows into consecutive slices with a total cost of at most `budget`. An oversized row gets its own slice."""
    cumulative_costs = lengths_to_offsets(costs)
    start = 0
    while start < len(costs):
        stop = max(
            start + 1,
            int(
                np.searchsorted(
                    cumulative_costs, cumulative_costs[start] + budget, "right"
                )
            )
            - 1,
        )
        yield slice(start, stop)
        start = stop


@dataclass(frozen=True)
class RaggedArray:
    """Variable-length rows, where row i is `values[offsets[i]:offsets[i + 1]]`. Every value belongs to a row."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_bytes(cls, rows: Sequence[bytes], dtype: type = np.uint8) -> RaggedArray:
        sizes = np.fromiter(map(len, rows), np.int64, len(rows))
        return cls(
            np.frombuffer(b"".join(rows), dtype),
            lengths_to_offsets(sizes) // np.dtype(dtype).itemsize,
        )

    @classmethod
    def of_strings(cls, rows: Sequence[str]) -> RaggedArray:
        """Build an array with one row of code points per string."""
        return cls.of_bytes([row.encode("utf-32-le") for row in rows], np.uint32)

    @classmethod
    def of_binary(cls, column: pa.Array, dtype: type = np.uint8) -> RaggedArray:
        """Return a view of an Arrow string or binary column, which must not contain nulls."""
        column = column.cast(pa.large_binary())
        _, offsets, data = column.buffers()
        bounds = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        values = np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]].view(
            dtype
        )
        return cls(values, (bounds - bounds[0]) // values.itemsize)

    @classmethod
    def of_lists(cls, column: pa.Array) -> RaggedArray:
        """Return a view of an Arrow list column, which must not contain nulls."""
        return cls(
            column.flatten().to_numpy(),
            lengths_to_offsets(column.value_lengths().to_numpy()),
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def take(self, indices: np.ndarray) -> RaggedArray:
        lengths = self.lengths.take(indices)
        return RaggedArray(
            self.values.take(concat_ranges(self.offsets.take(indices), lengths)),
            lengths_to_offsets(lengths),
        )

    def distinct(self) -> tuple[RaggedArray, np.ndarray]:
        """Dictionary-encode the rows, returning the distinct rows and each original row's index into them."""
        encoded = self.to_binary().dictionary_encode()
        return RaggedArray.of_binary(
            encoded.dictionary, self.values.dtype
        ), encoded.indices.to_numpy().astype(np.intp)

    def to_binary(self) -> pa.Array:
        bounds = pa.array(self.offsets * self.values.itemsize, pa.int32()).buffers()[1]
        return pa.Array.from_buffers(
            pa.binary(), len(self), [None, bounds, pa.py_buffer(self.values)]
        )

    def to_lists(self) -> pa.Array:
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), self.values)

    def to_strings(self) -> list[str]:
        return [row.decode("utf-32-le") for row in self.to_binary().to_pylist()]
