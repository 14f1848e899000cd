"""Shingle sets, SuperMinHash signatures (Ertl, 2017) and exact intersection sizes."""

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from scrubline.llm.kernels import arrays

SIGNATURE_SIZE = 256

_EMPTY_SLOT = np.uint64(2**64 - 1)
_FRACTION_BITS = 40
_COLUMNS_PER_BATCH = 2048


def shingle_sets(texts: pa.Array, shingle_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingle hashes as a ragged array.

    ASCII letters are lowercased. A text shorter than a shingle yields one shingle of all its words.
    """
    words, offsets = arrays.word_hashes(pc.ascii_lower(texts))
    word_counts = np.diff(offsets)
    shingle_counts = np.minimum(
        word_counts, np.maximum(word_counts - shingle_words + 1, 1)
    )
    # Zero-pad short texts to a full shingle so it does not extend into the next text.
    pad_lengths = np.maximum(shingle_words - word_counts, 0)
    padded = np.insert(words, np.repeat(offsets[1:], pad_lengths), 0)
    hashes = np.zeros(max(len(padded) - shingle_words + 1, 0), np.uint64)
    for shift in range(shingle_words):
        hashes *= arrays.GOLDEN_RATIO_64
        hashes += padded[shift : shift + len(hashes)]
    hashes = arrays.mix64(
        hashes[
            arrays.concat_ranges(
                arrays.lengths_to_offsets(word_counts + pad_lengths)[:-1],
                shingle_counts,
            )
        ]
    )

    offsets = arrays.lengths_to_offsets(shingle_counts)
    for start, end in pairwise(offsets.tolist()):
        hashes[start:end].sort()
    is_first = np.ones(len(hashes) + 1, bool)
    is_first[1:-1] = hashes[1:] != hashes[:-1]
    is_first[offsets] = True
    unique_indices = np.flatnonzero(is_first[:-1])
    return hashes[unique_indices], np.searchsorted(unique_indices, offsets)


class _LazyPermutations:
    """Per-element Fisher-Yates shuffles of the signature slots, advanced one level at a time.

    Large sets finish at level 0, so permutations are only allocated for elements still active.
    """

    def __init__(self):
        self._first_choices = self._starts = self._permutations = np.zeros(0, np.int64)

    def draw(self, level: int, choices: np.ndarray) -> np.ndarray:
        """Return each element's slot for ``level``. ``choices`` indexes the slots not yet drawn."""
        if level <= 1:
            self._starts = np.arange(len(choices)) * SIGNATURE_SIZE
        if level == 0:
            self._first_choices = choices
            return choices
        if level == 1:
            self._permutations = np.tile(
                np.arange(SIGNATURE_SIZE, dtype=np.uint8), len(choices)
            )
            self._permutations[self._starts + self._first_choices] = 0
        positions = self._starts + level
        slots = self._permutations[positions + choices]
        self._permutations[positions + choices] = self._permutations[positions]
        return slots

    def keep(self, mask: np.ndarray) -> None:
        """Keep only the elements selected by ``mask``."""
        self._first_choices, self._starts = (
            self._first_choices[mask],
            self._starts[mask],
        )


def compute_signatures(elements: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Compute one signature per set. Slots match with probability equal to the Jaccard similarity.

    Each element permutes the slots and, at each level, proposes ``level + fraction`` for the slot
    it draws. Each slot keeps its minimum. Once all slots of a set are filled, later levels cannot
    lower them, so the set stops early. Each level is vectorised across all sets.
    """
    signatures = np.full((len(offsets) - 1, SIGNATURE_SIZE), _EMPTY_SLOT)
    set_ids = arrays.parent_indices(offsets)
    active_sets = np.flatnonzero(np.diff(offsets))
    states = elements.copy()
    permutations = _LazyPermutations()
    for level in range(SIGNATURE_SIZE):
        states += arrays.GOLDEN_RATIO_64
        random_bits = arrays.mix64(states)
        choices = (random_bits >> _FRACTION_BITS) * (SIGNATURE_SIZE - level) >> (
            64 - _FRACTION_BITS
        )
        slots = permutations.draw(level, choices.view(np.int64))
        candidates = random_bits & (2**_FRACTION_BITS - 1) | level << _FRACTION_BITS
        np.minimum.at(signatures.ravel(), set_ids * SIGNATURE_SIZE + slots, candidates)

        has_empty_slot = signatures[active_sets].max(axis=1) == _EMPTY_SLOT
        if not has_empty_slot.any():
            break
        if not has_empty_slot.all():
            is_active = np.repeat(has_empty_slot, np.diff(offsets)[active_sets])
            set_ids = set_ids[is_active]
            states = states[is_active]
            active_sets = active_sets[has_empty_slot]
            permutations.keep(is_active)
    return signatures


def band_keys(signatures: np.ndarray, rows: int) -> np.ndarray:
    """Hash each signature into one LSH key per band of ``rows`` slots, salted by position."""
    bands = SIGNATURE_SIZE // rows
    salted = (
        signatures[:, : bands * rows]
        + np.arange(bands * rows, dtype=np.uint64) * arrays.GOLDEN_RATIO_64
    )
    return (
        arrays.mix64(salted)
        .reshape(len(signatures), bands, rows)
        .sum(axis=2)
        .view(np.int64)
    )


def pairwise_intersection_sizes(
    elements: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Return the matrix of pairwise intersection sizes. Only off-diagonal entries are valid.

    Elements that belong to the same sets collapse into one weighted column of the membership
    matrix. Near duplicates produce few such columns.
    """
    order = np.argsort(elements)
    set_ids = arrays.parent_indices(offsets)[order]
    run_offsets = arrays.run_offsets(elements[order])
    shared = np.flatnonzero(np.diff(run_offsets) > 1)
    membership_hashes = arrays.segment_sums(arrays.mix64(set_ids + 1), run_offsets)[
        shared
    ]
    _, first_indices, weights = np.unique(
        membership_hashes, return_index=True, return_counts=True
    )
    starts = run_offsets[shared[first_indices]]
    counts = np.diff(run_offsets)[shared[first_indices]]

    intersections = np.zeros((len(offsets) - 1, len(offsets) - 1))
    for batch_start in range(0, len(weights), _COLUMNS_PER_BATCH):
        batch = slice(batch_start, batch_start + _COLUMNS_PER_BATCH)
        membership = np.zeros((len(intersections), len(weights[batch])))
        columns = arrays.parent_indices(arrays.lengths_to_offsets(counts[batch]))
        membership[
            set_ids[arrays.concat_ranges(starts[batch], counts[batch])], columns
        ] = 1
        intersections += (membership * weights[batch]) @ membership.T
    return intersections.astype(np.int64)
