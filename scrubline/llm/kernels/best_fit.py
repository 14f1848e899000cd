"""Bounded-space online best-fit (Csirik and Johnson, "Best is Better than First", 2001)."""

from collections import defaultdict


class BestFitPacker:
    """An online bin packer that keeps at most ``max_open_bins`` bins open.

    An integer bitset tracks free space: bit ``n`` is set if an open bin has exactly ``n`` units
    free. The best fit for an item is the lowest set bit at or above the item's length.
    """

    def __init__(self, capacity: int, max_open_bins: int):
        self._capacity = capacity
        self._vacancies = max_open_bins
        self._free_spaces = 0
        self._bins_by_space: dict[int, list[int]] = defaultdict(list)
        self.bins = 0

    def place(self, length: int) -> tuple[int, int]:
        """Place an item and return its bin id and offset. Opening a bin may close the fullest."""
        if not 0 < length <= self._capacity:
            raise ValueError(
                f"a piece of length {length} does not go into {self._capacity}"
            )
        if self._free_spaces >> length:
            bin_id, free_space = self._take_tightest(length)
        else:
            if not self._vacancies:
                self._take_tightest(0)
            bin_id, free_space = self.bins, self._capacity
            self.bins += 1
        if remaining := free_space - length:
            self._bins_by_space[remaining].append(bin_id)
            self._free_spaces |= 1 << remaining
            self._vacancies -= 1
        return bin_id, self._capacity - free_space

    def _take_tightest(self, length: int) -> tuple[int, int]:
        candidate_mask = self._free_spaces >> length
        free_space = length + (candidate_mask & -candidate_mask).bit_length() - 1
        bin_id = self._bins_by_space[free_space].pop()
        if not self._bins_by_space[free_space]:
            self._free_spaces ^= 1 << free_space
        self._vacancies += 1
        return bin_id, free_space
