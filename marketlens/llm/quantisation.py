"""Binary codes for unit vectors using iterative quantisation (ITQ), split into substrings for multi-index hashing.

See Gong and Lazebnik, "Iterative Quantization", 2011, and Norouzi, Punjani and Fleet, "Fast Search in Hamming Space
with Multi-Index Hashing", 2012.
"""

import math
from dataclasses import dataclass, replace

import numpy as np

_COMPONENTS = 128
_ITERATIONS = 30
_CALIBRATION_PAIRS = 5000
_MAX_CENTRE_NORM = 0.5


@dataclass(frozen=True)
class Quantiser:
    """A binary quantiser in which each bit records which side of a hyperplane through ``centre`` a vector lies on."""

    centre: np.ndarray
    normals: np.ndarray
    tables: int
    substring_bits: int

    def bits(self, unit_vectors: np.ndarray) -> np.ndarray:
        return (unit_vectors - self.centre) @ self.normals[
            :, : self.tables * self.substring_bits
        ] >= 0

    def substrings(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return each vector's code as one integer key per hash table.

        Codes whose Hamming distance is less than the number of tables collide in at least one table.
        """
        bits_by_table = self.bits(unit_vectors).reshape(
            len(unit_vectors), self.tables, self.substring_bits
        )
        return bits_by_table @ (1 << np.arange(self.substring_bits))


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    """Scale each row to unit L2 norm without overflow. Zero rows stay zero."""
    scaled = vectors / np.maximum(
        np.abs(vectors).max(axis=1, keepdims=True), np.finfo(float).smallest_subnormal
    )
    return scaled / np.maximum(np.linalg.norm(scaled, axis=1, keepdims=True), 1)


def fit_rotation(points: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Fit an ITQ rotation by alternately binarising the points and solving the orthogonal Procrustes problem."""
    rotation, _ = np.linalg.qr(rng.standard_normal((points.shape[1],) * 2))
    for _ in range(_ITERATIONS):
        u, _, vt = np.linalg.svd(points.T @ np.copysign(1, points @ rotation))
        rotation = u @ vt
    return rotation


def fit_quantiser(
    sample: np.ndarray, min_cosine: float, recall: float, substring_bits: int
) -> Quantiser:
    """Fit a quantiser to the unit vectors in ``sample``, with enough hash tables to reach ``recall`` at ``min_cosine``.

    Each rotation yields one bit per principal component, so longer codes use several rotations with different random
    initialisations. The table count is calibrated on synthetic pairs at exactly ``min_cosine``, the worst case, and
    the substrings are shortened if the target recall is not met.
    """
    rng = np.random.default_rng(0)
    # Mean-centring balances the bits. Clip the centre's norm, as hyperplanes through a tight cluster would split it.
    centre = sample.mean(axis=0)
    centre *= _MAX_CENTRE_NORM / max(np.linalg.norm(centre), _MAX_CENTRE_NORM)
    components = np.linalg.eigh((sample - centre).T @ (sample - centre))[1][
        :, -_COMPONENTS:
    ]
    projected = (sample - centre) @ components

    collision_probability = (1 - math.acos(min_cosine) / math.pi) ** substring_bits
    bit_budget = substring_bits * math.ceil(
        -1.5 * math.log1p(-recall) / collision_probability
    )
    rotations = [
        fit_rotation(projected, rng)
        for _ in range(math.ceil(bit_budget / projected.shape[1]))
    ]
    normals = components @ np.hstack(rotations)

    left, right = _make_calibration_pairs(sample, min_cosine, rng)
    for bits in range(substring_bits, 0, -1):
        candidate = Quantiser(centre, normals, normals.shape[1] // bits, bits)
        cumulative_recall = np.logical_or.accumulate(
            candidate.substrings(left) == candidate.substrings(right), axis=1
        ).mean(axis=0)
        if cumulative_recall[-1] >= recall:
            return replace(
                candidate, tables=int(np.searchsorted(cumulative_recall, recall)) + 1
            )
    return Quantiser(centre, normals, tables=1, substring_bits=0)


def _make_calibration_pairs(
    sample: np.ndarray, cosine: float, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray]:
    """Generate pairs with the given ``cosine`` similarity by rotating each sampled vector towards another."""
    anchors = rng.choice(sample, _CALIBRATION_PAIRS)
    targets = rng.choice(sample, _CALIBRATION_PAIRS)
    targets = targets + 1e-6 * rng.standard_normal(targets.shape)
    orthogonal = l2_normalize(
        targets - anchors * (targets * anchors).sum(axis=1, keepdims=True)
    )
    return anchors, cosine * anchors + math.sqrt(1 - cosine**2) * orthogonal
