"""Learn binary codes for LSH keys using iterative quantisation (Gong and Lazebnik, 2011)."""

from dataclasses import dataclass
from math import asin, ceil, log, pi, sqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from scrubline.llm.kernels import arrays

_BITS_PER_ROTATION = 64
_ITERATIONS = 20
# Centring widens the angle between neighbours; capping the centre's norm limits this to 2x.
_MAX_CENTRE_NORM = 0.5
# Keys are shortened until neighbours collide with this probability, bounding the table count.
_MIN_COLLISION_PROBABILITY = 0.05


def normalise_vectors(vectors: pa.Array, dimensions: int = 0) -> np.ndarray:
    """Return a matrix of zero-padded, L2-normalised rows. Vectors must be finite and non-zero."""
    lengths = pc.list_value_length(vectors).to_numpy()
    dimensions = lengths.max(initial=dimensions)
    matrix = np.zeros((len(vectors), dimensions))
    matrix[np.arange(dimensions) < lengths[:, None]] = vectors.flatten().to_numpy()
    # Scaling by a power of two is exact and prevents overflow or underflow when squaring.
    matrix = np.ldexp(
        matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True, initial=0))[1]
    )
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _nearest_rotation(matrix: np.ndarray) -> np.ndarray:
    u, _, vt = np.linalg.svd(matrix, full_matrices=False)
    return u @ vt


def learn_rotation(points: np.ndarray, initial_matrix: np.ndarray) -> np.ndarray:
    """Learn a rotation that maps centred points close to the vertices of a hypercube.

    Starting from ``initial_matrix``, alternate between computing sign codes and fitting the
    rotation to those codes.
    """
    rotation = _nearest_rotation(initial_matrix)
    for _ in range(_ITERATIONS):
        codes = np.where(points @ rotation > 0, 1.0, -1.0)
        # The regularisation term preserves directions in which the points have zero variance.
        rotation = _nearest_rotation(points.T @ codes + 1e-6 * rotation)
    return rotation


@dataclass(frozen=True)
class Quantiser:
    """A binary quantiser with a centre, one hyperplane per bit and ``key_bits`` bits per key."""

    centre: np.ndarray
    planes: np.ndarray
    key_bits: int

    def keys(self, vectors: pa.Array) -> np.ndarray:
        """Encode each vector and split its code into one integer key per hash table."""
        bits = (
            normalise_vectors(vectors, len(self.centre)) - self.centre
        ) @ self.planes > 0
        bits_by_table = bits.reshape(
            len(bits), self.planes.shape[1] // self.key_bits, self.key_bits
        )
        return bits_by_table @ (1 << np.arange(self.key_bits))


def fit(
    sample: pa.Array,
    dimensions: int,
    key_bits: int,
    threshold: float,
    recall: float,
    seed: int,
) -> Quantiser:
    """Fit a quantiser with enough tables to reach ``recall`` for pairs exactly at ``threshold``.

    A hyperplane separates two points with probability at most about ``angle / pi``. This sets the
    code length, which is reached by concatenating rotations learned from different initialisations.
    """
    points = normalise_vectors(arrays.to_single_array(sample), dimensions)
    centre = points.sum(axis=0) / max(len(points), 1)
    centre *= _MAX_CENTRE_NORM / max(np.linalg.norm(centre), _MAX_CENTRE_NORM)
    points -= centre
    principal_axes = np.linalg.eigh(points.T @ points)[1][:, -_BITS_PER_ROTATION:]

    half_chord = sqrt(2 - 2 * threshold) / 2
    angle = 2 * asin(min(half_chord / (1 - np.linalg.norm(centre)), sqrt(0.5)))
    bit_match_prob = 1 - angle / pi
    while key_bits > 1 and bit_match_prob**key_bits < _MIN_COLLISION_PROBABILITY:
        key_bits -= 1
    num_tables = ceil(log(1 - recall) / log(max(1 - bit_match_prob**key_bits, 1e-9)))

    rng = np.random.default_rng(seed)
    num_bits = num_tables * key_bits
    num_rotations = ceil(num_bits / _BITS_PER_ROTATION)
    initial_matrices = rng.standard_normal(
        (num_rotations, principal_axes.shape[1], _BITS_PER_ROTATION)
    )
    planes = np.hstack(
        [
            principal_axes @ learn_rotation(points @ principal_axes, matrix)
            for matrix in initial_matrices
        ]
    )
    return Quantiser(centre, planes[:, :num_bits], key_bits)
