"""Binary codes for unit vectors using iterative quantisation (ITQ; Gong and Lazebnik, 2011), fitted on a sample."""

from typing import NamedTuple

import numpy as np

MAX_TABLES = 256

# Code bits stored with each entry for Hamming distance filtering, regardless of the number of hash tables.
FILTER_BITS = 128

_MAX_COMPONENTS = 64
_MIN_HELD_OUT = 128
_N_ITERATIONS = 20
_N_TRIAL_PAIRS = 4096


class BinaryEncoder(NamedTuple):
    """Hyperplane hash encoder. Each code has `FILTER_BITS` filter bits followed by `n_tables` hash table keys.

    Similar vectors are expected to share at least one key and have filter bits within Hamming distance `radius`.
    """

    centre: np.ndarray
    planes: np.ndarray
    key_bits: int
    n_tables: int
    radius: int

    def bits(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return the binary code of each unit vector."""
        return (unit_vectors - self.centre) @ self.planes > 0

    def keys(self, bits: np.ndarray) -> np.ndarray:
        """Pack the key bits of each code into `n_tables` integer keys."""
        substrings = bits[:, FILTER_BITS:].reshape(
            len(bits), self.n_tables, self.key_bits
        )
        return substrings @ (1 << np.arange(self.key_bits, dtype=np.int32))


def fit_binary_encoder(
    sample: np.ndarray, key_bits: int, min_cosine: float, recall: float, seed: int
) -> BinaryEncoder:
    """Fit an encoder with the fewest hash tables that achieve `recall` on trial pairs at the `min_cosine` threshold.

    If `MAX_TABLES` tables are not enough, the keys are shortened. This slows lookups but never reduces recall.
    """
    rng = np.random.default_rng(seed)
    # Project onto the span of the sample to keep small, high-dimensional samples cheap to fit.
    basis = np.linalg.qr(sample.T).Q
    sample = sample @ basis
    centre = sample.mean(axis=0)
    centred = sample - centre
    principal_axes = np.linalg.eigh(centred.T @ centred).eigenvectors[
        :, -_MAX_COMPONENTS:
    ]
    # ITQ pushes the hyperplanes away from its training vectors, so measure recall on held-out vectors.
    projected = centred[::2] @ principal_axes
    left, right = _generate_trial_pairs(
        sample[1::2] if len(sample) >= _MIN_HELD_OUT else sample, min_cosine, rng
    )
    planes = np.empty((len(centre), 0))
    bit_diffs = np.empty((len(left), 0), bool)
    for n_bits in range(key_bits, -1, -1):
        has_collision = np.zeros(len(left), bool)
        for n_tables in range(1, MAX_TABLES + 1):
            code_length = FILTER_BITS + n_tables * n_bits
            while planes.shape[1] < code_length:
                new_planes = principal_axes @ learn_rotation(projected, rng)
                planes = np.hstack([planes, new_planes])
                bit_diffs = np.hstack(
                    [
                        bit_diffs,
                        ((left - centre) @ new_planes > 0)
                        != ((right - centre) @ new_planes > 0),
                    ]
                )
            has_collision |= ~bit_diffs[:, code_length - n_bits : code_length].any(
                axis=1
            )
            if has_collision.mean() >= recall:
                radius = int(bit_diffs[:, :FILTER_BITS].sum(axis=1).max())
                return BinaryEncoder(
                    basis @ centre,
                    basis @ planes[:, :code_length],
                    n_bits,
                    n_tables,
                    radius,
                )
    raise ValueError(f"recall must be at most 1, not {recall}")


def learn_rotation(projected: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Learn an ITQ rotation for centred points by alternating sign and Procrustes steps from a random start."""
    rotation = np.linalg.qr(rng.normal(size=(projected.shape[1],) * 2)).Q
    for _ in range(_N_ITERATIONS):
        u, _, vt = np.linalg.svd(projected.T @ np.copysign(1, projected @ rotation))
        rotation = u @ vt
    return rotation


def _generate_trial_pairs(
    sample: np.ndarray, min_cosine: float, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray]:
    """Pair each sampled vector with a copy rotated towards another sampled vector, as far as `min_cosine` allows."""
    anchors, targets = sample[rng.integers(len(sample), size=(2, _N_TRIAL_PAIRS))]
    cosines = np.einsum("ij,ij->i", anchors, targets)[:, None]
    orthogonal = targets - cosines * anchors
    orthogonal /= np.maximum(np.linalg.norm(orthogonal, axis=1, keepdims=True), 1e-9)
    rotated = min_cosine * anchors + np.sqrt(1 - min_cosine**2) * orthogonal
    return anchors, np.where(cosines >= min_cosine, targets, rotated)
