"""NumPy helpers for ragged arrays: variable-length texts or lists stored in one flat array."""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

_HASH_BASE = 0x9E3779B97F4A7C15
_SPACE = ord(" ")


class Ragged(NamedTuple):
    """Variable-length rows, where row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_bytes(cls, array: pa.Array) -> "Ragged":
        """Build a ragged byte array from an Arrow string or binary array with no nulls."""
        if not len(array):
            return cls(np.empty(0, np.uint8), np.zeros(1, np.int64))
        array = array.cast(pa.large_binary())
        _, offsets, data = array.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(array) + 1, 8 * array.offset)
        values = np.frombuffer(data or b"", np.uint8)
        return cls(values[offsets[0] : offsets[-1]], offsets - offsets[0])

    @property
    def lengths(self) -> np.ndarray:
        """The number of values in each row."""
        return np.diff(self.offsets)

    def row_of(self, positions: np.ndarray) -> np.ndarray:
        """Return the row index for each of the given positions in ``values``."""
        return np.searchsorted(self.offsets, positions, side="right") - 1

    def to_binary(self) -> pa.Array:
        """Convert to an Arrow binary array with one element per row."""
        values = np.ascontiguousarray(self.values)
        offsets = np.ascontiguousarray(self.offsets, np.int64)
        if values.itemsize > 1:
            offsets = offsets * values.itemsize
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(values)]
        return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert row lengths to start offsets, followed by the end offset of the last row."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def weighted_slices(weights: np.ndarray, max_weight: int) -> Iterator[slice]:
    """Yield consecutive slices whose total weight is at most ``max_weight``.

    A row that exceeds the limit gets its own slice.
    """
    cum_weights = lengths_to_offsets(weights)
    start = 0
    while start < len(weights):
        stop = max(
            start + 1,
            int(np.searchsorted(cum_weights, cum_weights[start] + max_weight, "right"))
            - 1,
        )
        yield slice(start, stop)
        start = stop


def build_struct_lists(
    row_indices: np.ndarray, row_count: int, /, **fields: np.ndarray | pa.Array
) -> pa.Array:
    """Group structs into ``row_count`` Arrow lists by ``row_indices``, which must be ascending."""
    offsets = np.searchsorted(row_indices, np.arange(row_count + 1)).astype(np.int32)
    structs = pa.StructArray.from_arrays(list(fields.values()), list(fields))
    return pa.ListArray.from_arrays(offsets, structs)


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """Return the minimum of each sliding window of ``width`` values."""
    return _sliding_reduce(
        values, width, lambda left, right, _: np.minimum(left, right)
    )


def sliding_hash(values: np.ndarray, width: int) -> np.ndarray:
    """Return a 64-bit polynomial hash of each sliding window of ``width`` values."""

    def merge(left: np.ndarray, right: np.ndarray, step: int) -> np.ndarray:
        merged = left * np.uint64(pow(_HASH_BASE, step, 2**64))
        merged += right
        return merged

    return _sliding_reduce(
        values.astype(np.uint64) * np.uint64(_HASH_BASE), width, merge
    )


def _sliding_reduce(
    values: np.ndarray,
    width: int,
    merge: Callable[[np.ndarray, np.ndarray, int], np.ndarray],
) -> np.ndarray:
    """Reduce sliding windows by repeatedly doubling their width, in about log2(width) passes."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = merge(values[:-step], values[step:], step)
        current_width += step
    return values


class Words(NamedTuple):
    """A batch of texts split into ASCII-lowercased words, each followed by one space in ``data``.

    Word ``i`` starts at byte ``starts[i]``, and text ``t`` starts at word ``offsets[t]``.
    """

    data: bytes
    starts: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: Ragged, separators: bytes) -> "Words":
        """Split texts on runs of ``separators``, which must be ASCII and include the space."""
        table = bytes.maketrans(separators, b" " * len(separators)).lower()
        terminated = np.insert(texts.values, texts.offsets[1:], _SPACE)
        normalized = np.frombuffer(terminated.tobytes().translate(table), np.uint8)
        in_word = normalized != _SPACE
        follows_word = np.concatenate([[False], in_word[:-1]])
        data = normalized[in_word | follows_word]
        word_ends = np.flatnonzero(follows_word & ~in_word)
        offsets = np.searchsorted(
            word_ends, texts.offsets + np.arange(len(texts.offsets))
        )
        return cls(
            data.tobytes(), np.append(0, np.flatnonzero(data == _SPACE) + 1), offsets
        )

    def phrases(self, start_word: np.ndarray, stop_word: np.ndarray) -> list[bytes]:
        """Return the words in each ``[start_word, stop_word)`` range, joined by spaces."""
        data = self.data
        bounds = zip(
            self.starts[start_word].tolist(), (self.starts[stop_word] - 1).tolist()
        )
        return [data[begin:end] for begin, end in bounds]
