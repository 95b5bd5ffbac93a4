"""Binary codes from iterative quantisation (Gong and Lazebnik, 2011) and multi-index hashing for Hamming search."""

import math
from dataclasses import dataclass

import numpy as np

CODE_BITS = 256
ROTATION_ITERATIONS = 30
MIN_KEY_BITS = 8
BUCKET_ROWS = 128
MAX_TABLES = 512
N_PROBES = 4096


def normalize_rows(vectors: np.ndarray) -> np.ndarray:
    """L2-normalize each row in double precision, avoiding overflow. Zero rows stay zero."""
    tiny = np.finfo(float).tiny
    scaled = vectors / np.maximum(
        np.abs(vectors).max(axis=1, keepdims=True).astype(float), tiny
    )
    return scaled / np.maximum(np.linalg.norm(scaled, axis=1, keepdims=True), tiny)


def fit_rotation(centred: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Fit a rotation that moves rows close to vertices of the binary hypercube, balancing variance across bits."""
    rotation, _ = np.linalg.qr(rng.normal(size=(centred.shape[1],) * 2))
    for _ in range(ROTATION_ITERATIONS):
        u, _, vt = np.linalg.svd(
            centred.T @ np.where(centred @ rotation > 0, 1.0, -1.0)
        )
        rotation = u @ vt
    return rotation


@dataclass(frozen=True)
class Quantiser:
    mean: np.ndarray
    projection: np.ndarray

    def bits(self, unit_vectors: np.ndarray) -> np.ndarray:
        return (unit_vectors - self.mean) @ self.projection > 0


def fit_quantiser(sample: np.ndarray, rng: np.random.Generator) -> Quantiser:
    """Fit a rotation of the top principal components, concatenating several if there are fewer components than bits."""
    mean = sample.mean(axis=0)
    # Pad with zero rows so the SVD returns a full set of components even for a small sample.
    padded = np.pad(sample - mean, ((0, max(0, CODE_BITS - len(sample))), (0, 0)))
    components = np.linalg.svd(padded, full_matrices=False)[2][:CODE_BITS].T
    centred = (sample - mean) @ components
    rotations = [
        fit_rotation(centred, rng)
        for _ in range(math.ceil(CODE_BITS / components.shape[1]))
    ]
    return Quantiser(mean, (components @ np.hstack(rotations))[:, :CODE_BITS])


@dataclass(frozen=True)
class HammingTables:
    """Hash tables where table ``t`` is keyed on bits ``substrings[t]``. Candidates differ in at most ``radius`` bits."""

    substrings: np.ndarray
    radius: int

    def keys(self, bits: np.ndarray) -> np.ndarray:
        """Return a bucket key for each code and table. The key modulo ``MAX_TABLES`` is the table index."""
        powers = MAX_TABLES << np.arange(self.substrings.shape[1])
        return np.column_stack(
            [
                bits[:, indices] @ powers + table
                for table, indices in enumerate(self.substrings)
            ]
        )


def plan_hash_tables(
    quantiser: Quantiser,
    sample: np.ndarray,
    n_vectors: int,
    min_cosine: float,
    recall: float,
    rng: np.random.Generator,
) -> HammingTables:
    """Choose a key length that keeps buckets small, and enough tables to reach ``recall`` on worst-case pairs.

    Worst-case recall is estimated with probes: sample vectors, each rotated towards another by exactly the threshold
    angle. Key length and table count grow with ``n_vectors`` while recall stays constant.
    """
    anchors, targets = sample[rng.integers(len(sample), size=(2, N_PROBES))]
    targets += 0.01 * normalize_rows(rng.normal(size=targets.shape))
    orthogonal = normalize_rows(
        targets - (targets * anchors).sum(axis=1, keepdims=True) * anchors
    )
    probes = normalize_rows(
        min_cosine * anchors + math.sqrt(1 - min_cosine**2) * orthogonal
    )
    bit_diffs = quantiser.bits(anchors) != quantiser.bits(probes)

    for key_bits in range(
        max(MIN_KEY_BITS, math.ceil(math.log2(n_vectors / BUCKET_ROWS))), 0, -1
    ):
        # Split each permutation of the bits into disjoint substrings.
        tables_per_perm = CODE_BITS // key_bits
        perms = [
            rng.permutation(CODE_BITS)[: tables_per_perm * key_bits]
            for _ in range(0, MAX_TABLES, tables_per_perm)
        ]
        substrings = np.reshape(perms, (-1, key_bits))[:MAX_TABLES]
        missed = np.ones(N_PROBES, bool)
        for table, indices in enumerate(substrings):
            missed &= bit_diffs[:, indices].any(axis=1)
            if missed.mean() <= 1 - recall:
                return HammingTables(
                    substrings[: table + 1], int(bit_diffs.sum(axis=1).max())
                )
    return HammingTables(np.zeros((1, 0), int), CODE_BITS)
