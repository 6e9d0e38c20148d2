"""NumPy utilities for working with flat views of the Arrow batches that tasks receive.

A list of segments is stored as a flat array plus *offsets*: segment ``i`` is ``flat[offsets[i]:offsets[i + 1]]``.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN = np.uint64(0x9E3779B97F4A7C15)
_FIRST = np.uint64(0xBF58476D1CE4E5B9)
_SECOND = np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective hash of 64-bit integers."""
    values = (values ^ (values >> 30)) * _FIRST
    values = (values ^ (values >> 27)) * _SECOND
    return values ^ (values >> 31)


def hash_windows(values: np.ndarray, window_size: int) -> np.ndarray:
    """Hash each sliding window of ``window_size`` 64-bit values. Requires at least ``window_size - 1`` values."""
    num_windows = len(values) - window_size + 1
    hashes = values[:num_windows].copy()
    for offset in range(1, window_size):
        hashes *= GOLDEN
        hashes += values[offset : offset + num_windows]
    return mix64(hashes)


def argsort_hashes(hashes: np.ndarray) -> np.ndarray:
    """Return the indices that sort 64-bit hashes, about twice as fast as ``argsort``.

    A plain sort of each hash's high bits packed with its index leaves the final ``argsort`` nearly sorted input.
    """
    index_bits = len(hashes).bit_length()
    packed = hashes >> index_bits << index_bits | np.arange(
        len(hashes), dtype=np.uint64
    )
    approx_order = (np.sort(packed) & (2**index_bits - 1)).view(np.int64)
    return approx_order[np.argsort(hashes[approx_order], kind="stable")]


def factorize_hashes(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct hashes and the index of each input hash among them."""
    order = argsort_hashes(hashes)
    sorted_hashes = hashes[order]
    run_offsets = find_run_offsets(sorted_hashes)
    codes = np.empty(len(hashes), np.int64)
    codes[order] = np.repeat(np.arange(len(run_offsets) - 1), np.diff(run_offsets))
    return sorted_hashes[run_offsets[:-1]], codes


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def find_run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the offsets of the runs of consecutive equal values."""
    is_boundary = np.ones(len(values) + 1, bool)
    np.not_equal(values[1:], values[:-1], out=is_boundary[1:-1])
    return np.flatnonzero(is_boundary)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def flatten_bytes(values: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat bytes and offsets of a string or binary array."""
    values = values.cast(pa.large_binary())
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    _, offsets_buffer, data_buffer = values.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(values) + 1, values.offset * 8
    )
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(flat: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack the raw bytes of each segment into one binary value."""
    byte_offsets = (offsets * flat.itemsize).astype(np.int64)
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(np.ascontiguousarray(flat)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def matrix_to_binary(matrix: np.ndarray) -> pa.Array:
    return to_binary_array(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


def binary_to_matrix(values: pa.Array, dtype: type) -> np.ndarray:
    """Decode the output of ``matrix_to_binary`` back into a matrix. Requires at least one row."""
    return np.require(flatten_bytes(values)[0].view(dtype), requirements="A").reshape(
        len(values), -1
    )


def encode_varints(numbers: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Encode each segment of non-negative integers as one binary value of varints, so small ones take one byte."""
    widths = np.ones(len(numbers), np.int8)
    for bits in range(7, int(numbers.max(initial=0)).bit_length(), 7):
        widths += numbers >= 1 << bits
    byte_offsets = lengths_to_offsets(widths)
    data = np.empty(byte_offsets[-1], np.uint8)
    positions = byte_offsets[:-1]
    while len(numbers):
        has_more = numbers > 127
        data[positions] = numbers.astype(np.uint8) & 127 | has_more.view(np.uint8) << 7
        numbers = numbers[has_more] >> 7
        positions = positions[has_more] + 1
    return to_binary_array(data, byte_offsets[offsets])


def decode_varints(values: pa.Array) -> np.ndarray:
    """Decode the output of ``encode_varints`` into a single flat array of integers."""
    data, _ = flatten_bytes(values)
    ends = np.flatnonzero(data < 128)
    numbers = data[ends].astype(np.int64)
    widths = np.diff(ends, prepend=-1)
    pending = np.flatnonzero(widths > 1)
    for offset in range(1, widths.max(initial=0)):
        pending = pending[widths[pending] > offset]
        numbers[pending] = numbers[pending] << 7 | data[ends[pending] - offset] & 127
    return numbers


def slice_by_size(values: pa.Array, max_size: int = 2**21) -> Iterator[slice]:
    """Split an array into slices by size, measured in bytes for strings and in elements for lists.

    A slice exceeds ``max_size`` by at most one value.
    """
    sizes = (
        values.value_lengths()
        if pa.types.is_list(values.type)
        else pc.binary_length(values)
    )
    starts = lengths_to_offsets(sizes.fill_null(0).to_numpy())[:-1]
    return (
        slice(*bounds)
        for bounds in pairwise(find_run_offsets(starts // max_size).tolist())
    )


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Rebatch input sorted by ``key`` so that no group spans batches, yielding each batch with its group offsets.

    For many small groups this is far cheaper than ``applyInArrow``. The caller must limit the group size.
    """
    pending_group = None
    for batch in batches:
        if pending_group is not None:
            batch = pa.concat_batches([pending_group, batch])
        offsets = find_run_offsets(batch[key].to_numpy())
        if len(offsets) > 2:
            yield batch[: offsets[-2]], offsets[:-1]
        if len(offsets) > 1:
            pending_group = batch[offsets[-2] :]
    if pending_group is not None:
        yield pending_group, np.array([0, len(pending_group)])
