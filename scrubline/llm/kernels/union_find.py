"""Vectorised union-find over edge arrays."""

import numpy as np


def compress_paths(parents: np.ndarray) -> np.ndarray:
    """Resolve each parent pointer to its root, a node that is its own parent."""
    while not np.array_equal(parents, grandparents := parents[parents]):
        parents = grandparents
    return parents


def find_roots(num_nodes: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Map each node in ``0 .. num_nodes - 1`` to the smallest node in its connected component."""
    roots = np.arange(num_nodes)
    while (is_unmerged := left != right).any():
        left = left[is_unmerged]
        right = right[is_unmerged]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        roots = compress_paths(roots)
        left, right = roots[left], roots[right]
    return roots
