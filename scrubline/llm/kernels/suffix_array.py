"""Maximal repeats from an enhanced suffix array (Abouelhoda, Kurtz and Ohlebusch, 2004)."""

from dataclasses import dataclass

import numpy as np

from scrubline.llm.kernels import arrays
from scrubline.llm.kernels.union_find import compress_paths


class SuffixArray:
    """Suffix array over a ragged byte array. Suffixes do not cross item boundaries.

    Built by prefix doubling. ``_ranks[k]`` ranks the first ``2**k`` bytes at each position. These
    ranks are also sufficient to compute longest common prefix (LCP) lengths.
    """

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        size = len(data)
        self.remaining = np.repeat(offsets[1:], np.diff(offsets)) - np.arange(size)
        ranks, max_rank = data.astype(np.int32) + 1, 256
        self._ranks = [ranks]
        while True:
            prefix_len = 2 ** (len(self._ranks) - 1)
            keys = ranks * np.int64(max_rank + 1)
            keys[:-prefix_len] += ranks[prefix_len:] * (
                self.remaining[:-prefix_len] > prefix_len
            )
            self.order, keys = _sort_with_indices(keys, (max_rank + 1) ** 2)
            ranks = np.empty(size, np.int32)
            ranks[self.order] = np.cumsum(
                np.diff(keys, prepend=-1) != 0, dtype=np.int32
            )
            max_rank = int(ranks.max(initial=0))
            self._ranks.append(ranks)
            if 2 * prefix_len >= self.remaining[offsets[:-1]].max(initial=0):
                break

    def share_prefix(self, suffixes: np.ndarray, length: int) -> np.ndarray:
        """Return whether each suffix shares its first ``length`` bytes with the previous one.

        Every suffix must be at least ``length`` bytes long.
        """
        level = length.bit_length() - 1
        heads = self._ranks[level][suffixes]
        tails = self._ranks[level][suffixes + (length - 2**level)]
        return np.concatenate(
            [[False], (heads[1:] == heads[:-1]) & (tails[1:] == tails[:-1])]
        )

    def common_prefix(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the longest common prefix length for each pair of suffixes."""
        max_lcp = np.minimum(self.remaining[left], self.remaining[right])
        lcp = np.zeros_like(max_lcp)
        for level, ranks in reversed(list(enumerate(self._ranks))):
            is_match = ranks.take(left + lcp, mode="clip") == ranks.take(
                right + lcp, mode="clip"
            )
            lcp += (is_match & (lcp + 2**level <= max_lcp)) * 2**level
        return lcp


def _sort_with_indices(keys: np.ndarray, limit: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sort indices and the sorted keys. All keys must be less than ``limit``."""
    index_bits = len(keys).bit_length()
    if limit.bit_length() + index_bits > 63:
        order = np.argsort(keys)
        return order, keys[order]
    # Sorting keys with the index packed into the low bits is several times faster than argsort.
    packed = keys << index_bits | np.arange(len(keys))
    packed.sort()
    return packed & (2**index_bits - 1), packed >> index_bits


@dataclass(frozen=True)
class RepeatTree:
    """LCP interval tree over the sorted ``suffixes``. Interval 0 is the root (the empty prefix).

    Interval ``i`` represents the substring of ``length[i]`` bytes that occurs at exactly the
    positions ``suffixes[begin[i]:end[i]]``. It is a maximal repeat if those occurrences differ in
    the preceding byte and span more than one document. ``innermost`` is the deepest interval
    containing each suffix.
    """

    suffixes: np.ndarray
    documents: np.ndarray
    innermost: np.ndarray
    length: np.ndarray
    begin: np.ndarray
    end: np.ndarray
    parent: np.ndarray
    first_document: np.ndarray
    is_maximal: np.ndarray

    def repeated_lengths(self) -> np.ndarray:
        """Return the length of each suffix's longest maximal repeat in an earlier document, or 0."""
        nodes = np.arange(len(self.parent))
        repeat = compress_paths(np.where(self.is_maximal, nodes, self.parent))[
            self.innermost
        ]
        parent_is_earlier = self.first_document[self.parent] < self.first_document
        earlier_ancestor = self.parent[
            compress_paths(np.where(parent_is_earlier, nodes, self.parent))
        ]
        has_earlier_doc = self.first_document[repeat] < self.documents
        return self.length[np.where(has_earlier_doc, repeat, earlier_ancestor[repeat])]


def build_repeat_tree(
    data: np.ndarray, offsets: np.ndarray, item_doc_ids: np.ndarray, min_length: int
) -> RepeatTree:
    """Build the tree of repeats of at least ``min_length`` bytes.

    Every item must be at least that long. ``item_doc_ids`` holds each item's source document id.
    """
    suffix_array = SuffixArray(data, offsets)
    suffixes = suffix_array.order[
        suffix_array.remaining[suffix_array.order] >= min_length
    ]
    shares_prefix = suffix_array.share_prefix(suffixes, min_length)
    # Item starts have no preceding byte, so each gets a unique sentinel outside the byte range.
    prev_bytes = np.roll(data, 1).astype(np.int32)
    prev_bytes[offsets[:-1]] = 256 + np.arange(len(item_doc_ids))
    prev_bytes = prev_bytes[suffixes]
    doc_ids = np.repeat(item_doc_ids, np.diff(offsets))[suffixes]

    # Prune top-level intervals that are not maximal repeats, since they cannot contain one.
    # This removes most of them, as most repeats are substrings of longer ones.
    top_level_offsets = np.append(np.flatnonzero(~shares_prefix), len(suffixes))
    begin = top_level_offsets[:-1]
    end = top_level_offsets[1:]
    keep_mask = np.repeat(
        _has_multiple_values(prev_bytes, begin, end)
        & _has_multiple_values(doc_ids, begin, end),
        end - begin,
    )
    suffixes = suffixes[keep_mask]
    prev_bytes = prev_bytes[keep_mask]
    doc_ids = doc_ids[keep_mask]

    lcp = np.zeros(len(suffixes) + 1, np.int64)
    lcp[1:-1] = (
        suffix_array.common_prefix(suffixes[:-1], suffixes[1:])
        * shares_prefix[keep_mask][1:]
    )
    deepest_open, (length, begin, end, parent, first_document) = (
        _build_lcp_interval_tree(lcp, doc_ids)
    )
    innermost = np.where(lcp[:-1] >= lcp[1:], deepest_open[:-1], deepest_open[1:])
    is_maximal = np.zeros(len(length), bool)
    is_maximal[1:] = _has_multiple_values(
        prev_bytes, begin[1:], end[1:]
    ) & _has_multiple_values(doc_ids, begin[1:], end[1:])
    return RepeatTree(
        suffixes,
        doc_ids,
        innermost,
        length,
        begin,
        end,
        parent,
        first_document,
        is_maximal,
    )


def _has_multiple_values(
    values: np.ndarray, begin: np.ndarray, end: np.ndarray
) -> np.ndarray:
    """Return whether each range contains more than one distinct value."""
    change_counts = arrays.lengths_to_offsets(values[1:] != values[:-1])
    return change_counts[end - 1] > change_counts[begin]


def _build_lcp_interval_tree(
    lcp: np.ndarray, doc_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Build the LCP interval tree bottom-up using a stack of open intervals.

    ``lcp[i]`` is the common prefix length of suffixes ``i - 1`` and ``i``, with 0 at both ends.
    The stack only changes where the LCP value does. Returns the deepest open interval at each
    ``i``, and each interval's length, begin, end, parent and smallest document id.
    """
    run_offsets = arrays.run_offsets(lcp)
    run_starts = run_offsets[1:-1]
    # Find the smallest document id per run of equal LCP values, including both boundary suffixes.
    padded = np.append(doc_ids, np.iinfo(np.int64).max)
    min_doc_ids = np.minimum(
        np.minimum.reduceat(padded, run_starts), padded[run_starts - 1]
    )

    length = [0]
    begin = [0]
    end = [len(doc_ids)]
    parent = [0]
    first_doc = [np.iinfo(np.int64).min]
    stack, deepest = [0], [0]
    for i, depth, doc_id in zip(
        run_starts.tolist(), lcp[run_starts].tolist(), min_doc_ids.tolist()
    ):
        start = i - 1
        while depth < length[stack[-1]]:
            closed = stack.pop()
            start, end[closed] = begin[closed], i
            if depth > length[stack[-1]]:
                parent[closed], doc_id = len(length), min(doc_id, first_doc[closed])
            else:
                parent[closed] = enclosing = stack[-1]
                first_doc[enclosing] = min(first_doc[enclosing], first_doc[closed])
        if depth > length[stack[-1]]:
            stack.append(len(length))
            length.append(depth)
            begin.append(start)
            end.append(i)
            parent.append(0)
            first_doc.append(doc_id)
        else:
            first_doc[stack[-1]] = min(first_doc[stack[-1]], doc_id)
        deepest.append(stack[-1])
    return np.repeat(deepest, np.diff(run_offsets)), np.array(
        [length, begin, end, parent, first_doc]
    )
