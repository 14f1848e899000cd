"""Utilities for ragged arrays, hashing and conversion between Arrow and NumPy.

A ragged array is a flat array with ``offsets``: item ``i`` is ``flat[offsets[i]:offsets[i + 1]]``.
"""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective 64-bit mix with full avalanche."""
    values = values.astype(np.uint64)
    values ^= values >> 30
    values *= _MULTIPLIERS[0]
    values ^= values >> 27
    values *= _MULTIPLIERS[1]
    values ^= values >> 31
    return values


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert item lengths to ragged array offsets."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the parent item for each element of a ragged array."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the offsets that delimit runs of consecutive equal values."""
    is_boundary = np.ones(len(values) + 1, bool)
    np.not_equal(values[1:], values[:-1], out=is_boundary[1:-1])
    return np.flatnonzero(is_boundary)


def true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end indices of each run of true values."""
    boundaries = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return boundaries[::2], boundaries[1::2]


def to_single_array(column: pa.Array | pa.ChunkedArray) -> pa.Array:
    """Return a column as a single array, combining chunks if needed."""
    return column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column


def text_bytes(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Convert string or binary values to a ragged byte array, treating nulls as empty."""
    texts = to_single_array(texts).cast(pa.large_binary()).fill_null(b"")
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Convert a ragged array to an Arrow binary array."""
    offsets_buffer = pa.array(offsets * data.itemsize, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, offsets_buffer, pa.py_buffer(data)]
    )


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Convert a ragged array to an Arrow list array."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def matrix_to_list_array(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list array with one list per row."""
    return to_list_array(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


def slice_by_weight(weights: np.ndarray, target_weight: int) -> Iterator[slice]:
    """Yield consecutive slices whose total weight is within one item of ``target_weight``."""
    for start, end in pairwise(
        run_offsets(lengths_to_offsets(weights)[:-1] // target_weight).tolist()
    ):
        yield slice(start, end)


def slice_by_bytes(
    texts: pa.Array | pa.ChunkedArray, target_bytes: int
) -> Iterator[slice]:
    """Split texts into slices of about ``target_bytes``, so work arrays fit in the CPU cache."""
    overhead_per_text = 64
    return slice_by_weight(
        pc.binary_length(texts).fill_null(0).to_numpy() + overhead_per_text,
        target_bytes,
    )


def iter_sorted_groups(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Yield one batch per run of consecutive rows with the same ``key``, across input batches."""
    group_slices, current_key = [], None
    for batch in batches:
        keys = batch[key].to_numpy()
        for start, end in pairwise(run_offsets(keys).tolist()):
            if group_slices and keys[start] != current_key:
                yield (
                    group_slices[0]
                    if len(group_slices) == 1
                    else pa.concat_batches(group_slices)
                )
                group_slices = []
            group_slices.append(batch.slice(start, end - start))
            current_key = keys[start]
    if group_slices:
        yield pa.concat_batches(group_slices)


def coalesce_batches(
    chunks: Iterable[dict[str, np.ndarray]], target_rows: int = 8192
) -> Iterator[pa.RecordBatch]:
    """Combine small chunks, each mapping column names to arrays, into larger record batches."""

    def build_batch() -> pa.RecordBatch:
        return pa.record_batch(
            {name: np.concatenate([c[name] for c in buffer]) for name in buffer[0]}
        )

    buffer, count = [], 0
    for chunk in chunks:
        buffer.append(chunk)
        count += 1 + len(next(iter(chunk.values())))
        if count >= target_rows:
            yield build_batch()
            buffer, count = [], 0
    if buffer:
        yield build_batch()


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Read a little-endian uint64 at every byte offset, zero-padding past the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=(1,))


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each byte span. Spans must be non-empty."""
    counts = (ends - starts + 7) >> 3
    offsets = lengths_to_offsets(counts)
    positions = 8 * np.arange(offsets[-1]) + np.repeat(
        starts - 8 * offsets[:-1], counts
    )
    remaining = (np.repeat(ends, counts) - positions).astype(np.uint64)
    chunks = sliding_uint64(data)[positions] << (64 - 8 * np.minimum(remaining, 8))
    return segment_sums(mix64(chunks + remaining * GOLDEN_RATIO_64), offsets)


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each item of a ragged array of hashes, modulo 2**64."""
    prefix_sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values, out=prefix_sums[1:])
    return np.diff(prefix_sums[offsets])


def space_prefixed_bytes(
    texts: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return :func:`text_bytes` with a space before each text, so no word spans two texts."""
    data, offsets = text_bytes(texts)
    return np.insert(data, offsets[:-1], ord(" ")), offsets + np.arange(len(offsets))


def is_space(codes: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes or code points that are ASCII whitespace."""
    return (codes == 0x20) | ((codes >= 0x09) & (codes <= 0x0D))


def word_hashes(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Split each text on whitespace and return the word hashes as a ragged array."""
    data, offsets = space_prefixed_bytes(texts)
    starts, ends = true_runs(~is_space(data))
    return span_hashes(data, starts, ends), np.searchsorted(starts, offsets)


def code_points(texts: Iterable[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Decode UTF-8 texts to a ragged array of code points. Invalid bytes map to U+DC80-U+DCFF."""
    decoded = [text.decode(errors="surrogateescape") for text in texts]
    codes = np.frombuffer("".join(decoded).encode("utf-32-le", "surrogatepass"), "<u4")
    return codes, lengths_to_offsets(
        np.array([len(text) for text in decoded], np.int64)
    )
