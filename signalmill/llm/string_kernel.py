"""Gap-weighted subsequence kernel (Lodhi et al., 2002) and a landmark-based support vector machine.

Similarity is measured by shared three-character subsequences, including start and end markers. Each skipped
character halves a subsequence's weight, so a string with an inserted character still matches partially.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from signalmill.llm.batches import positions_within_groups, iter_text_slices

MAX_SKIPPED = 3
GAP_DECAY = 0.5
FEATURE_HASH_BITS = 22
SLICE_BYTES = 2**15
MAX_NEWTON_STEPS = 100

_SKIP_BITS = MAX_SKIPPED.bit_length()
_MULTIPLIERS = np.array([[0x9E3779B1], [0x85EBCA77], [0xC2B2AE3D]], np.uint32)


def _hash_subsequences(
    strings: pa.Array,
) -> tuple[np.ndarray, list[tuple[np.ndarray, list[np.ndarray]]]]:
    """Return the row index and hashed subsequences for each start position in the concatenated strings.

    Subsequences are grouped by the number of skipped characters. Each group holds a mask of the start positions
    where they fit within the string, and one array of hash buckets per offset of the middle character.
    """
    lengths = pc.utf8_length(strings).to_numpy().astype(np.int64) + 2
    n_left = np.repeat(lengths, lengths) - positions_within_groups(lengths)
    padded = (
        "^"
        + "$^".join(strings.to_numpy(zero_copy_only=False))
        + "$" * (MAX_SKIPPED + 3)
    )
    first, mid, last = (
        np.frombuffer(padded.encode("utf-32-le"), np.uint32) * _MULTIPLIERS
    )

    def hash_at(mid_pos: int, last_pos: int) -> np.ndarray:
        return (
            first[: len(n_left)]
            + mid[mid_pos:][: len(n_left)]
            + last[last_pos:][: len(n_left)]
            >> 32 - FEATURE_HASH_BITS
        )

    groups = [
        (n_left > span, [hash_at(pos, span) for pos in range(1, span)])
        for span in range(2, MAX_SKIPPED + 3)
    ]
    return np.repeat(np.arange(len(strings)), lengths), groups


def embed(strings: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Encode strings as sparse unit vectors of hashed subsequences, returning ``(row, bucket, value)`` in row order.

    The kernel of two strings is the inner product of their vectors.
    """
    rows, subsequences = _hash_subsequences(strings)
    packed_keys = [
        (rows[in_bounds] << FEATURE_HASH_BITS | buckets[in_bounds]) << _SKIP_BITS
        | n_skipped
        for n_skipped, (in_bounds, bucket_arrays) in enumerate(subsequences)
        for buckets in bucket_arrays
    ]
    packed_keys = np.sort(np.concatenate(packed_keys))
    is_first = np.diff(packed_keys >> _SKIP_BITS, prepend=-1) > 0
    decays = GAP_DECAY ** np.arange(2**_SKIP_BITS)
    values = np.bincount(
        np.cumsum(is_first) - 1, decays[packed_keys & 2**_SKIP_BITS - 1]
    )
    flat_idx = packed_keys[is_first] >> _SKIP_BITS
    rows = flat_idx >> FEATURE_HASH_BITS
    return (
        rows,
        flat_idx & 2**FEATURE_HASH_BITS - 1,
        values / np.sqrt(np.bincount(rows, values**2))[rows],
    )


def kernel_matrix(strings: pa.Array, landmarks: pa.Array) -> np.ndarray:
    """Compute the pairwise kernel between strings and landmarks."""
    landmark_rows, landmark_buckets, weights = embed(landmarks)
    order = np.argsort(landmark_buckets)
    blocks = []
    for batch in iter_text_slices(strings, SLICE_BYTES // 4, bytes_per_row=2):
        rows, buckets, values = embed(batch)
        start, end = (
            np.searchsorted(landmark_buckets[order], buckets, side)
            for side in ("left", "right")
        )
        left_idx = np.repeat(np.arange(len(rows)), end - start)
        right_idx = order[start[left_idx] + positions_within_groups(end - start)]
        flat_idx = rows[left_idx] * len(landmarks) + landmark_rows[right_idx]
        sums = np.bincount(
            flat_idx, values[left_idx] * weights[right_idx], len(batch) * len(landmarks)
        )
        blocks.append(sums.reshape(len(batch), -1))
    return np.concatenate(blocks)


@dataclass(frozen=True)
class KernelSum:
    """Decision function ``bias + sum(coefficient * kernel(string, landmark))``, collapsed into one weight vector."""

    slots: np.ndarray
    weights: np.ndarray
    bias: float

    @classmethod
    def of(
        cls, landmarks: pa.Array, coefficients: np.ndarray, bias: float = 0.0
    ) -> "KernelSum":
        rows, buckets, values = embed(landmarks)
        return cls(buckets, values * coefficients[rows], bias)

    def evaluator(self, floor: float | None = None):
        """Return a vectorized scoring function whose cost is independent of the number of landmarks.

        If ``floor`` is set, a string skips full evaluation and scores ``floor`` when a cheap upper bound shows that
        its score cannot exceed ``floor``, or cannot exceed the bias.
        """
        dense_weights = np.bincount(self.slots, self.weights, 2**FEATURE_HASH_BITS)

        def may_exceed_floor(strings: pa.Array) -> np.ndarray:
            rows, subsequences = _hash_subsequences(strings)
            dot_product = min_squared_norm = 0
            for n_skipped, (in_bounds, bucket_arrays) in enumerate(subsequences):
                weight = in_bounds * GAP_DECAY**n_skipped
                dot_product += weight * sum(map(dense_weights.take, bucket_arrays))
                min_squared_norm += weight**2
            threshold = max(floor - self.bias, 0) * np.sqrt(
                np.bincount(rows, min_squared_norm)
            )
            return np.bincount(rows, dot_product) > threshold

        def evaluate_slice(strings: pa.Array) -> np.ndarray:
            is_candidate = (
                np.ones(len(strings), bool)
                if floor is None
                else may_exceed_floor(strings)
            )
            (rows, buckets, values), scores = embed(
                strings.filter(is_candidate)
            ), np.full(len(strings), floor, float)
            scores[is_candidate] = (
                np.bincount(rows, values * dense_weights[buckets]) + self.bias
            )
            return scores

        return lambda strings: np.concatenate(
            [[], *map(evaluate_slice, iter_text_slices(strings, SLICE_BYTES, 2))]
        )


def fit_svm(
    strings: pa.Array, labels: np.ndarray, costs: np.ndarray, landmarks: pa.Array
) -> KernelSum:
    """Minimize the squared hinge loss on Nystroem features (Williams and Seeger, 2001) using Newton's method.

    ``labels`` are 1 or -1. ``costs`` are per-sample loss weights relative to the L2 penalty.
    """
    eigenvalues, eigenvectors = np.linalg.eigh(kernel_matrix(landmarks, landmarks))
    is_positive = eigenvalues > 1e-8
    whitening = eigenvectors[:, is_positive] / np.sqrt(eigenvalues[is_positive])
    features = np.column_stack(
        [kernel_matrix(strings, landmarks) @ whitening, np.ones(len(strings))]
    )
    penalty = np.diag([*np.ones(is_positive.sum()), 1e-3])

    def compute_loss(coef: np.ndarray) -> float:
        return (
            coef @ penalty @ coef
            + costs @ np.maximum(0, 1 - labels * (features @ coef)) ** 2
        )

    coef = np.zeros(features.shape[1])
    for _ in range(MAX_NEWTON_STEPS):
        in_margin = labels * (features @ coef) < 1
        support = features[in_margin] * np.sqrt(costs[in_margin])[:, None]
        step = (
            np.linalg.solve(
                penalty + support.T @ support,
                support.T @ (labels * np.sqrt(costs))[in_margin],
            )
            - coef
        )
        while np.abs(step).max() > 1e-9 and compute_loss(coef + step) > compute_loss(
            coef
        ):
            step /= 2
        coef += step
        if np.abs(step).max() <= 1e-9:
            return KernelSum.of(landmarks, whitening @ coef[:-1], float(coef[-1]))
    raise ArithmeticError(
        f"the support vector machine did not converge in {MAX_NEWTON_STEPS} steps"
    )
