"""Vectorised operations on flat arrays segmented into runs, such as the words of multiple documents."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa


class UniqueResult(NamedTuple):
    """The distinct ``values`` of an array in ascending order, with the ``first`` index of each.

    ``values[inverse]`` reconstructs the original array.
    """

    values: np.ndarray
    first: np.ndarray
    inverse: np.ndarray


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_run_start)


def count_values(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct values in ascending order and their counts."""
    sorted_values = np.sort(values)
    starts = find_run_starts(sorted_values)
    return sorted_values[starts], np.diff(starts, append=len(sorted_values))


def unique_hashes(hashes: np.ndarray) -> UniqueResult:
    """Deduplicate unsigned 64-bit hashes. Equivalent to ``np.unique``, but faster.

    NumPy's sort is six times as fast as argsort, so the index is packed into the low bits of each hash. A
    second sort then only has to reorder the few adjacent hashes that differ in those bits alone.
    """
    index_mask = np.uint64((1 << len(hashes).bit_length()) - 1)
    order = hashes & ~index_mask
    order |= np.arange(len(hashes), dtype=np.uint64)
    order.sort()
    order &= index_mask
    order = order.view(np.int64)
    sorted_hashes = hashes.take(order)
    if (sorted_hashes[1:] < sorted_hashes[:-1]).any():
        permutation = np.argsort(sorted_hashes, kind="stable")
        order = order[permutation]
        sorted_hashes = sorted_hashes[permutation]
    starts = find_run_starts(sorted_hashes)
    ranks = np.zeros(len(hashes), np.int64)
    inverse = np.empty(len(hashes), np.int64)
    ranks[starts[1:]] = 1
    inverse[order] = np.cumsum(ranks, out=ranks)
    return UniqueResult(sorted_hashes.take(starts), order.take(starts), inverse)


def find_hashes(sorted_hashes: np.ndarray, queries: np.ndarray) -> np.ndarray:
    """Return the index of each query hash in the ascending ``sorted_hashes``, or an arbitrary index if it is absent.

    Hashes are uniformly distributed, so an index on their leading bits leaves only a short linear scan per query.
    """
    shift = np.uint64(
        max(
            int(sorted_hashes[-1] - sorted_hashes[0]).bit_length()
            - len(sorted_hashes).bit_length(),
            0,
        )
    )
    bucket_sizes = np.bincount(
        (sorted_hashes - sorted_hashes[0] >> shift).view(np.int64)
    )
    queries = np.clip(queries, sorted_hashes[0], sorted_hashes[-1])
    positions = (np.cumsum(bucket_sizes) - bucket_sizes).take(
        (queries - sorted_hashes[0] >> shift).view(np.int64)
    )
    pending = np.flatnonzero(sorted_hashes.take(positions) < queries)
    while len(pending):
        positions[pending] = next_positions = positions.take(pending) + 1
        pending = pending.compress(
            sorted_hashes.take(next_positions) < queries.take(pending)
        )
    return positions


def run_ids(lengths: np.ndarray) -> np.ndarray:
    """Return the run index of each element, given the run lengths."""
    return np.repeat(np.arange(len(lengths)), lengths)


def run_positions(lengths: np.ndarray) -> np.ndarray:
    """Return the zero-based position of each element within its run, given the run lengths."""
    return np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)


def run_sums(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the sum of each run, or 0 for an empty run."""
    sums = np.zeros(len(lengths), np.result_type(values.dtype, np.int64))
    non_empty = lengths > 0
    sums[non_empty] = np.add.reduceat(
        values, (np.cumsum(lengths) - lengths)[non_empty], dtype=sums.dtype
    )
    return sums


def to_list_array(
    values: np.ndarray | pa.Array, lengths: np.ndarray | list[int]
) -> pa.ListArray:
    """Build an Arrow array with one list per run."""
    return pa.ListArray.from_arrays(
        pa.array(np.append(0, np.cumsum(lengths, dtype=np.int64)), pa.int32()), values
    )


def to_binary_array(values: np.ndarray, lengths: np.ndarray) -> pa.BinaryArray:
    """Pack the raw bytes of each run into one binary value, which Spark transfers without per-element overhead."""
    offsets = pa.array(np.append(0, np.cumsum(lengths)) * values.itemsize, pa.int32())
    buffers = [None, offsets.buffers()[1], pa.py_buffer(np.ascontiguousarray(values))]
    return pa.Array.from_buffers(pa.binary(), len(lengths), buffers)


def flatten_binary_array(array: pa.Array | pa.ChunkedArray, dtype: type) -> np.ndarray:
    """Concatenate the bytes of binary or string values into one ``dtype`` array. The input must not contain nulls."""
    if not len(array):
        return np.empty(0, dtype)
    binary_array = array.cast(pa.large_binary())
    binary_array = (
        binary_array.combine_chunks()
        if isinstance(binary_array, pa.ChunkedArray)
        else binary_array
    )
    _, offsets_buffer, data_buffer = binary_array.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(binary_array) + 1, 8 * binary_array.offset
    )
    return np.frombuffer(data_buffer[offsets[0] : offsets[-1]], dtype)


def to_byte_planes(values: np.ndarray) -> np.ndarray:
    """Split non-negative integers into the fewest byte planes, most significant first, for better compression."""
    n_bytes = max(int(values.max(initial=0)).bit_length() + 7 >> 3, 1)
    return np.stack(
        [(values >> 8 * byte).astype(np.uint8) for byte in reversed(range(n_bytes))]
    )


def from_byte_planes(planes: np.ndarray) -> np.ndarray:
    """Reconstruct integers from the output of :func:`to_byte_planes`."""
    values = planes[0].astype(np.int64)
    for plane in planes[1:]:
        values <<= 8
        values |= plane
    return values


def mix64(hashes: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer to unsigned 64-bit integers, using the SplitMix64 constants."""
    mixed = hashes >> 30
    mixed ^= hashes
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> 27
    mixed *= np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> 31
    return mixed
