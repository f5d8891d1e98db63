"""Array helpers for the work inside a task."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
MIX_1 = np.uint64(0xBF58476D1CE4E5B9)
MIX_2 = np.uint64(0x94D049BB133111EB)

_BYTE_MASKS = np.array([256**n - 1 for n in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """A one-to-one scramble of 64-bit values, in which every bit affects every other."""
    values = (values ^ (values >> np.uint64(30))) * MIX_1
    values = (values ^ (values >> np.uint64(27))) * MIX_2
    return values ^ (values >> np.uint64(31))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where each of consecutive pieces starts, and where the last one ends."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """The integers from each start on, as many as its length, one range after the other."""
    offsets = lengths_to_offsets(lengths)
    values = np.repeat(starts - offsets[:-1], lengths)
    values += np.arange(offsets[-1])
    return values


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Whether each value differs from the one before it."""
    starts = np.ones(len(values), bool)
    starts[1:] = values[1:] != values[:-1]
    return starts


def chunk_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Consecutive items, in chunks whose sizes add up to at most `limit` plus one item."""
    starts = np.flatnonzero(run_start_mask(lengths_to_offsets(sizes)[:-1] // limit))
    return (slice(*bounds) for bounds in pairwise([*starts.tolist(), len(sizes)]))


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str, max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """The same rows, in batches in which a non-null column holds about `max_bytes`."""
    for batch in batches:
        for chunk in chunk_by_size(
            pc.binary_length(batch[column]).to_numpy(), max_bytes
        ):
            yield batch[chunk]


def unaligned_view(data: bytes, dtype: str) -> np.ndarray:
    """A view of the integer that starts at every byte."""
    count = max(len(data) - np.dtype(dtype).itemsize + 1, 0)
    return np.ndarray(count, dtype, data, strides=(1,))


def find_words(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """The start and length of every run of bytes other than ASCII white space."""
    codes = np.frombuffer(data, np.uint8)
    inside = (codes != 0x20) & (codes - np.uint8(0x09) > 0x0D - 0x09)
    edges = np.flatnonzero(np.diff(inside, prepend=False, append=False))
    return edges[::2].copy(), edges[1::2] - edges[::2]


def read_prefix_bytes(
    data: bytes, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Up to eight bytes from each start, as an integer. `data` must go on for eight more."""
    return unaligned_view(data, "<u8")[starts] & _BYTE_MASKS.take(lengths, mode="clip")


def to_list_array(values: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    """Flat values as one list per pair of offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))


def flatten_list_column(
    column: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """The values of a non-null list column, and the length of each list."""
    return pc.list_flatten(column).to_numpy(), pc.list_value_length(column).to_numpy()
