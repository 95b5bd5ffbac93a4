"""Weighted word shingles, DartMinHash signatures (Christiani, 2020) and exact weighted Jaccard similarity."""

import math
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from signalmill.functions.hashing import splitmix64
from signalmill.llm.batches import (
    fold,
    positions_within_groups,
    split_words,
    utf8_bytes,
)

SHINGLE_BITS = 48
MAX_TEXTS = 2 ** (64 - SHINGLE_BITS)
MATRIX_CELLS = 2**21
EMPTY_SIGNATURE_VALUE = np.uint64(2**64 - 1)

_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# Lookup table from 16 random bits to the number of darts in an area, which is Poisson distributed with mean 1.
_POISSON_CDF = np.cumsum([math.exp(-1) / math.factorial(k) for k in range(12)])
_DARTS_IN_AREA = np.searchsorted(_POISSON_CDF, (np.arange(2**16) + 0.5) / 2**16)


class Shingles(NamedTuple):
    """The distinct shingles of ``n_texts`` texts, sorted by ``rows``."""

    n_texts: int
    rows: np.ndarray
    hashes: np.ndarray
    weights: np.ndarray

    @property
    def totals(self) -> np.ndarray:
        return np.bincount(self.rows, self.weights, self.n_texts).astype(float)


def _hash_words(words: pa.Array) -> np.ndarray:
    """Compute a 64-bit hash of each word, processing it in eight-byte chunks."""
    data, offsets = utf8_bytes(words)
    byte_windows = np.ndarray(len(data), "<u8", np.pad(data, (0, 8)), strides=(1,))
    counts = (np.diff(offsets) + 7) // 8
    chunk_idx = positions_within_groups(counts)
    starts = np.repeat(offsets[:-1], counts) + 8 * chunk_idx
    excess_bits = 8 * np.maximum(starts + 8 - np.repeat(offsets[1:], counts), 0)
    chunks = (byte_windows[starts] << excess_bits.view(np.uint64)) + chunk_idx.view(
        np.uint64
    ) * _ODD_MULTIPLIER
    return np.add.reduceat(splitmix64(chunks), np.cumsum(counts) - counts)


def weighted_shingles(texts: pa.Array, ngram_size: int) -> Shingles:
    """Extract shingles of ``ngram_size`` words from up to ``MAX_TEXTS`` texts, ignoring case and punctuation.

    A shingle that occurs n times has weight 1 + ln n, so one repeated line cannot dominate a text.
    A text shorter than ``ngram_size`` words produces one shingle, and a text with no words produces none.
    """
    words = split_words(fold(texts))
    word_hashes = np.append(_hash_words(words.values), np.zeros(ngram_size, np.uint64))
    n_words = np.diff(words.bounds)
    counts = np.maximum(n_words - ngram_size + 1, n_words > 0)
    rows = np.repeat(np.arange(len(texts)), counts)
    starts = words.bounds[rows] + positions_within_groups(counts)
    text_lengths = n_words[rows]
    hashes = np.zeros(len(rows), np.uint64)
    for offset in range(ngram_size):
        hashes *= _ODD_MULTIPLIER
        hashes += word_hashes[starts + offset] * (offset < text_lengths)

    shift = np.uint64(SHINGLE_BITS)
    keys, freqs = np.unique(
        rows.astype(np.uint64) << shift | hashes >> (np.uint64(64) - shift),
        return_counts=True,
    )
    rows = (keys >> shift).astype(np.int64)
    hashes = keys & np.uint64(2**SHINGLE_BITS - 1)
    return Shingles(len(texts), rows, hashes, 1 + np.log(freqs))


def _generate_darts(
    hashes: np.ndarray, weights: np.ndarray, weight_level: int, rank_level: int
) -> tuple[np.ndarray, ...]:
    """Return ``(element_idx, darts)`` for the darts in one region that fall below each element's weight.

    Each element has a weight-by-rank plane of random points (darts) determined only by its hash. Level ``n`` of
    either axis spans from ``2 ** n - 1`` to the next level, and a region averages one dart per unit area.
    A dart is encoded as 64 random bits, from high to low: 32 for rank within the region, 16 for weight and 16 spare.
    """
    area_ids = (
        weight_level << 56
        | rank_level << 48
        | np.arange(2 ** (weight_level + rank_level))
    )
    area_hashes = splitmix64(hashes[:, None] ^ area_ids.view(np.uint64)).ravel()
    n_darts = _DARTS_IN_AREA[area_hashes.astype(np.uint16)]
    area_idx = np.repeat(np.arange(len(area_hashes)), n_darts)
    dart_ids = np.cumsum(n_darts)[area_idx] - np.arange(len(area_idx))
    element_idx = area_idx >> weight_level + rank_level
    darts = splitmix64(area_hashes[area_idx] + dart_ids.view(np.uint64))
    coverage = (weights + 1) / 2**weight_level - 1
    hits = (
        slice(None)
        if (coverage >= 1).all()
        else (darts >> np.uint64(16)).astype(np.uint16) < 2**16 * coverage[element_idx]
    )
    return element_idx[hits], darts[hits]


def compute_signatures(shingles: Shingles, size: int) -> np.ndarray:
    """Compute each text's DartMinHash signature: the lowest-ranked dart in each of ``size`` coordinates.

    Texts with no shingles get ``EMPTY_SIGNATURE_VALUE``. Darts are generated one rank level at a time until every
    coordinate is filled. Two texts match in a coordinate with probability equal to their weighted Jaccard similarity.
    The cost is about ``size * ln(size)`` plus the number of shingles, rather than their product.
    """
    signatures = np.full((shingles.n_texts, size), EMPTY_SIGNATURE_VALUE)
    rows = shingles.rows
    hashes = splitmix64(shingles.hashes)
    weights = shingles.weights
    for rank_level in count():
        if not len(rows):
            return signatures
        for weight_level in range(math.ceil(math.log2(weights.max() + 1))):
            level_mask = weights > 2**weight_level - 1
            element_idx, darts = _generate_darts(
                hashes[level_mask], weights[level_mask], weight_level, rank_level
            )
            flat_idx = (rows[level_mask] * size)[element_idx] + (
                darts.astype(np.uint16).astype(np.int64) * size >> 16
            )
            np.minimum.at(
                signatures.reshape(-1),
                flat_idx,
                np.uint64(rank_level << 56) | darts >> np.uint64(8),
            )
        incomplete = (signatures == EMPTY_SIGNATURE_VALUE).any(axis=1)[rows]
        rows = rows[incomplete]
        hashes = hashes[incomplete]
        weights = weights[incomplete]


def compute_band_keys(signatures: np.ndarray, n_bands: int) -> np.ndarray:
    """Compute a 64-bit LSH key for each text and band."""
    return (
        splitmix64(signatures)
        .reshape(len(signatures), n_bands, -1)
        .sum(axis=2)
        .view(np.int64)
    )


def find_similar_pairs(
    shingles: Shingles, threshold: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the pairs of rows whose exact weighted Jaccard similarity is at least ``threshold``.

    Each shingle's weight is decomposed into the increments between its sorted weights across the texts. The weighted
    intersection of two texts is the sum of the increments they share, which is computed as a matrix product.
    """
    order = np.lexsort((shingles.weights, shingles.hashes))
    rows = shingles.rows[order]
    hashes = shingles.hashes[order]
    weights = shingles.weights[order]
    increments = weights.copy()
    increments[1:] -= weights[:-1] * (hashes[1:] == hashes[:-1])
    doc_freq = np.searchsorted(hashes, hashes, "right") - np.arange(len(hashes))
    shared_idx = np.flatnonzero((increments > 0) & (doc_freq > 1))

    intersection = np.zeros((shingles.n_texts, shingles.n_texts))
    chunk_size = MATRIX_CELLS // shingles.n_texts
    for start in range(0, len(shared_idx), chunk_size):
        chunk = shared_idx[start : start + chunk_size]
        cols = np.repeat(np.arange(len(chunk)), doc_freq[chunk])
        matrix = np.zeros((shingles.n_texts, len(chunk)))
        matrix[rows[chunk[cols] + positions_within_groups(doc_freq[chunk])], cols] = (
            np.sqrt(increments[chunk])[cols]
        )
        intersection += matrix @ matrix.T
    totals = shingles.totals
    is_similar = intersection * (1 + threshold) > threshold * (
        totals[:, None] + totals
    ) * (1 - 1e-12)
    return np.nonzero(np.triu(is_similar, 1))
