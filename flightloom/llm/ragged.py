"""Ragged arrays: variable-length lists stored as a flat values array plus offsets."""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa

# Token ids are serialized between Spark and Python as byte strings of little-endian unsigned 32-bit integers.
ID_DTYPE = np.dtype("<u4")


def lengths_to_offsets(lengths: np.ndarray | Sequence[int]) -> np.ndarray:
    """Return the start offset of each list, followed by the end offset of the last one."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


@dataclass(frozen=True)
class Ragged:
    """A ragged array where list ``i`` is ``values[offsets[i]:offsets[i + 1]]``. The offsets span all values."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, lists: Sequence[Sequence[int]]) -> "Ragged":
        """Build a ragged array from Python lists of ids."""
        return cls(
            np.fromiter(chain.from_iterable(lists), ID_DTYPE),
            lengths_to_offsets([*map(len, lists)]),
        )

    @classmethod
    def joined(cls, parts: Sequence["Ragged"]) -> "Ragged":
        """Concatenate ragged arrays in order."""
        lengths = np.concatenate([part.lengths for part in parts])
        return cls(
            np.concatenate([part.values for part in parts]), lengths_to_offsets(lengths)
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, index: int) -> np.ndarray:
        return self.values[self.offsets[index] : self.offsets[index + 1]]

    @property
    def lengths(self) -> np.ndarray:
        """The length of each list."""
        return np.diff(self.offsets)

    def take(self, indices: np.ndarray) -> "Ragged":
        """Return the lists at ``indices``, which may contain duplicates."""
        starts = self.offsets[indices]
        lengths = self.offsets[1:][indices] - starts
        offsets = lengths_to_offsets(lengths)
        return Ragged(
            self.values[
                np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])
            ],
            offsets,
        )

    def substitute(self, lookup: "Ragged") -> "Ragged":
        """Replace each value ``v`` with the elements of ``lookup[v]``."""
        expanded = lookup.take(self.values)
        return Ragged(expanded.values, expanded.offsets[self.offsets])

    def to_lists(self, value_type: pa.DataType) -> pa.ListArray:
        """Convert to an Arrow list array with elements of ``value_type``."""
        return pa.ListArray.from_arrays(
            pa.array(self.offsets, pa.int32()), pa.array(self.values, value_type)
        )

    def to_binary(self) -> pa.BinaryArray:
        """Convert to an Arrow binary array holding the raw bytes of each list."""
        offsets = pa.array(self.offsets * self.values.itemsize, pa.int32())
        return pa.Array.from_buffers(
            pa.binary(),
            len(self),
            [None, offsets.buffers()[1], pa.py_buffer(self.values)],
        )
