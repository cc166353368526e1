"""Binary codes for vectors using iterative quantization (Gong and Lazebnik, 2011), sized for a target recall."""

from dataclasses import dataclass

import numpy as np

# Hamming radius searched around a key in each hash table.
RADIUS = 2
# Beyond this many tables, shortening the keys is a cheaper way to improve recall.
MAX_TABLES = 32
MAX_KEY_BITS = 32
MAX_COMPONENTS = 128
ROTATION_STEPS = 30


@dataclass(frozen=True)
class Quantizer:
    """Maps vectors to hash keys. Each ``projection`` column gives one bit, and ``width`` bits form one table's key.

    ``max_distance`` is the maximum Hamming distance between full codes for a pair to be reranked. ``recall`` is the
    fraction of calibration pairs, exactly at the similarity threshold, that the tables retrieve within that distance.
    """

    centre: np.ndarray
    projection: np.ndarray
    width: int
    max_distance: int
    recall: float

    @property
    def tables(self) -> int:
        return self.projection.shape[1] // self.width

    def keys(self, vectors: np.ndarray) -> np.ndarray:
        """Return hash keys for unit vectors, with one row per vector and one column per table."""
        bits = (vectors - self.centre) @ self.projection > 0
        return bits.reshape(len(vectors), self.tables, self.width) @ (
            1 << np.arange(self.width)
        )


def unit_vectors(vectors: np.ndarray) -> np.ndarray:
    """L2-normalize in double precision, scaling first to avoid overflow when squaring. Zero vectors stay zero."""
    tiny = np.finfo(np.float64).smallest_subnormal
    vectors = vectors.astype(np.float64)
    vectors /= np.maximum(np.abs(vectors).max(axis=1, keepdims=True), tiny)
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), tiny)


def learn_rotation(points: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Learn the rotation that moves centred points closest to the hypercube's vertices, which balances their bits."""
    rotation, _ = np.linalg.qr(rng.standard_normal((points.shape[1], points.shape[1])))
    for _ in range(ROTATION_STEPS):
        u, _, vt = np.linalg.svd(points.T @ np.sign(points @ rotation))
        rotation = u @ vt
    return rotation


def fit_quantizer(
    sample: np.ndarray, num_rows: int, threshold: float, recall: float, seed: int = 0
) -> Quantizer:
    """Fit a quantizer for a dataset of ``num_rows`` vectors from a sample of at least two of them.

    The key space is sized to roughly the row count to limit random collisions. Hash tables are added, using as many
    independently learned rotations as needed, until they reach the target ``recall`` on calibration pairs. If that
    takes too many tables, keys are shortened, in the worst case until every pair is a candidate.
    """
    rng = np.random.default_rng(seed)
    # A rotation pushes its training vectors away from its hyperplanes, so measure recall on held-out vectors.
    train = unit_vectors(sample[::2])
    held_out = unit_vectors(sample[1::2])
    centre = train.mean(axis=0)
    components = np.linalg.eigh((train - centre).T @ (train - centre)).eigenvectors[
        :, -MAX_COMPONENTS:
    ]
    anchors, neighbours = _make_calibration_pairs(held_out, threshold, rng)
    projection = np.empty((len(centre), 0))
    bit_diffs = np.empty((len(anchors), 0), bool)

    for width in range(
        max(min(num_rows.bit_length() + 2, MAX_KEY_BITS), RADIUS), RADIUS - 1, -1
    ):
        retrieved = np.zeros(len(anchors), bool)
        for bits in range(width, width * MAX_TABLES + 1, width):
            while projection.shape[1] < bits:
                axes = components @ learn_rotation((train - centre) @ components, rng)
                projection = np.hstack([projection, axes])
                bit_diffs = np.hstack(
                    [
                        bit_diffs,
                        ((anchors - centre) @ axes > 0)
                        != ((neighbours - centre) @ axes > 0),
                    ]
                )
            retrieved |= bit_diffs[:, bits - width : bits].sum(axis=1) <= RADIUS
            if retrieved.mean() >= recall:
                max_distance = int(bit_diffs[:, :bits].sum(axis=1).max())
                return Quantizer(
                    centre,
                    projection[:, :bits],
                    width,
                    max_distance,
                    float(retrieved.mean()),
                )
    raise ValueError("recall cannot be above 1")


def _make_calibration_pairs(
    vectors: np.ndarray, cosine: float, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray]:
    """Pair sampled unit vectors with neighbours at exactly ``cosine``, rotated along the difference of two others."""
    anchors, towards, away = vectors[rng.integers(len(vectors), size=(3, 4000))]
    direction = towards - away + 1e-9 * rng.standard_normal(anchors.shape)
    direction = unit_vectors(
        direction - anchors * (anchors * direction).sum(axis=1, keepdims=True)
    )
    return anchors, cosine * anchors + np.sqrt(1 - cosine**2) * direction
