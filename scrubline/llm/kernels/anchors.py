"""Compute anchors: a sparse, content-defined sample of a text.

The anchor of a byte window is the minimum hash of its shorter, fixed-length substrings, also known
as its minimizer (Roberts et al., 2004). Identical windows have identical anchors, and consecutive
windows usually share an anchor.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from scrubline.llm.kernels import arrays

_CHUNK_BYTES = 48 * 1024


@dataclass(frozen=True)
class AnchorRuns:
    """Runs of windows sharing an ``anchor``, at offsets ``[start, stop)`` in text ``row``."""

    row: np.ndarray
    start: np.ndarray
    stop: np.ndarray
    anchor: np.ndarray


def find_anchor_runs(texts: pa.Array, window: int, anchor_length: int) -> AnchorRuns:
    """Return the runs covering all windows, in order. Each text must contain a full window."""
    chunk_results = []
    for chunk in arrays.slice_by_bytes(texts, _CHUNK_BYTES):
        data, offsets = arrays.text_bytes(texts[chunk])
        candidates = _substring_hashes(data, anchor_length)
        anchors = _sliding_minima(candidates, window - anchor_length + 1)
        # Windows that cross a text boundary form separate runs, which are dropped below.
        limits = offsets[1:] - window + 1
        is_boundary = np.ones(len(anchors) + 1, bool)
        np.not_equal(anchors[1:], anchors[:-1], out=is_boundary[1:-1])
        is_boundary[offsets[:-1]] = is_boundary[limits] = True
        boundaries = np.flatnonzero(is_boundary)
        first_runs = np.searchsorted(boundaries, offsets[:-1])
        run_counts = np.searchsorted(boundaries, limits) - first_runs
        valid_runs = arrays.concat_ranges(first_runs, run_counts)
        text_starts = np.repeat(offsets[:-1], run_counts)
        row_indices = np.repeat(np.arange(chunk.start, chunk.stop), run_counts)
        hashes = arrays.mix64(anchors[boundaries[valid_runs]])
        chunk_results.append(
            (
                row_indices,
                boundaries[valid_runs] - text_starts,
                boundaries[valid_runs + 1] - text_starts,
                hashes,
            )
        )
    return AnchorRuns(*map(np.concatenate, zip(*chunk_results)))


def _substring_hashes(data: np.ndarray, length: int) -> np.ndarray:
    words = arrays.sliding_uint64(data) << 8 * max(8 - length, 0)
    words *= arrays.GOLDEN_RATIO_64
    words ^= words >> 29
    count = len(data) - length + 1
    hashes = words[:count] * arrays.GOLDEN_RATIO_64
    for offset in range(8, length, 8):
        hashes += words[min(offset, length - 8) :][:count]
        hashes *= arrays.GOLDEN_RATIO_64
    return hashes


def _sliding_minima(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values
