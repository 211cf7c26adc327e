"""Gap-weighted subsequence kernel (Lodhi et al., JMLR 2002) and an SVM trained on its Nyström approximation.

Word similarity is based on shared three-character subsequences, with a decay factor applied for each skipped character.
Word boundaries count as characters. This keeps obfuscated spellings like "idxiot" and "stuupid" close to the originals.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np

from weirlake.llm.ragged import RaggedArray, run_offsets

DECAY = 0.7
MAX_SKIPPED = 3

_BUCKET_BITS = 21
_HASH_MULTIPLIERS = np.array([0x9E3779B1, 0x85EBCA6B, 0xC2B2AE35], np.uint32)
_WORD_BATCH_SIZE = 1024
_NEWTON_STEPS = 30


@dataclass(frozen=True)
class StringKernelSvm:
    """Kernel SVM whose weighted sum over landmarks is collapsed into one weight per hashed landmark subsequence."""

    buckets: np.ndarray
    weights: np.ndarray
    bias: float

    def margins(self, words: RaggedArray) -> np.ndarray:
        bucket_weights = np.zeros(1 << _BUCKET_BITS, np.float32)
        bucket_weights[self.buckets] = self.weights
        margins = np.empty(len(words))
        for rows, buckets, feature_values in _subsequence_features(words):
            margins[rows] = np.einsum(
                "ij,ij->i", bucket_weights.take(buckets), feature_values
            )
        return margins + self.bias


class Landmarks:
    """Landmark words that form the basis of the low-rank kernel approximation."""

    def __init__(self, words: RaggedArray):
        feature_batches = list(_subsequence_features(words))
        self.buckets = np.unique(
            np.concatenate([buckets.ravel() for _, buckets, _ in feature_batches])
        )
        self._row_of = np.full(1 << _BUCKET_BITS, len(self.buckets), np.int32)
        self._row_of[self.buckets] = np.arange(len(self.buckets))
        self._vectors = np.zeros((len(self.buckets) + 1, len(words)), np.float32)
        for rows, buckets, feature_values in feature_batches:
            np.add.at(
                self._vectors, (self._row_of[buckets], rows[:, None]), feature_values
            )

    def kernel(self, words: RaggedArray) -> np.ndarray:
        """Return the (words, landmarks) kernel matrix, normalised so that a word's self-similarity is 1."""
        kernel = np.zeros((len(words), self._vectors.shape[1]), np.float32)
        for rows, buckets, feature_values in _subsequence_features(words):
            for row, vector_rows, values in zip(
                rows, self._row_of[buckets], feature_values
            ):
                kernel[row] = values @ self._vectors[vector_rows]
        return kernel

    def machine(self, coefficients: np.ndarray, bias: float) -> StringKernelSvm:
        return StringKernelSvm(
            self.buckets, self._vectors[:-1] @ coefficients.astype(np.float32), bias
        )


def subsequence_totals(
    words: RaggedArray, count_arrays: list[np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    """Sum each array of per-word counts by subsequence bucket, returning the nonzero buckets and their totals."""
    totals = np.zeros((len(count_arrays), 1 << _BUCKET_BITS), np.int64)
    for rows, buckets, _ in _subsequence_features(words):
        for total, counts in zip(totals, count_arrays):
            np.add.at(total, buckets.ravel(), np.repeat(counts[rows], buckets.shape[1]))
    nonzero_buckets = np.flatnonzero(totals.any(axis=0))
    return nonzero_buckets, totals[:, nonzero_buckets]


def fit_kernel_svm(
    words: RaggedArray,
    is_positive: np.ndarray,
    costs: np.ndarray,
    landmark_rows: np.ndarray,
) -> StringKernelSvm:
    """Fit a soft-margin SVM in the span of the landmark words (Williams and Seeger, NIPS 2000)."""
    landmarks = Landmarks(words.take(landmark_rows))
    kernel = landmarks.kernel(words)
    eigenvalues, eigenvectors = np.linalg.eigh(kernel[landmark_rows].astype(np.float64))
    whitening = (
        eigenvectors[:, eigenvalues > 1e-4] / np.sqrt(eigenvalues[eigenvalues > 1e-4])
    ).astype(np.float32)
    features = np.column_stack([kernel @ whitening, np.ones(len(words), np.float32)])
    solution = _minimize_squared_hinge(
        features,
        np.where(is_positive, 1, -1).astype(np.float32),
        costs.astype(np.float32),
    )
    return landmarks.machine(whitening @ solution[:-1], float(solution[-1]))


def _minimize_squared_hinge(
    features: np.ndarray, labels: np.ndarray, costs: np.ndarray
) -> np.ndarray:
    """Minimise the primal objective with Newton's method. Each step is a ridge regression on the margin violators."""

    def objective(weights: np.ndarray) -> float:
        return (
            weights @ weights
            + costs @ np.maximum(1 - labels * (features @ weights), 0) ** 2
        )

    weights = np.zeros(features.shape[1], np.float32)
    for _ in range(_NEWTON_STEPS):
        is_active = labels * (features @ weights) < 1
        weighted = features[is_active].T * costs[is_active]
        target = np.linalg.solve(
            np.eye(len(weights)) + weighted @ features[is_active],
            weighted @ labels[is_active],
        )
        candidate = min(
            (
                weights + (target - weights).astype(np.float32) / 2**halvings
                for halvings in range(6)
            ),
            key=objective,
        )
        if objective(candidate) > 0.9999 * objective(weights):
            break
        weights = candidate
    return weights


def _subsequence_features(
    words: RaggedArray,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield (row indices, subsequence hash buckets, normalised feature values) for batches of equal-length words."""
    lengths = words.lengths
    for length in np.unique(lengths):
        positions = np.array(
            [
                idx
                for idx in combinations(range(length + 2), 3)
                if idx[2] - idx[0] - 2 <= MAX_SKIPPED
            ]
        ).T
        gaps = (positions[2] - positions[0] - 2).astype(np.uint32)
        same_length_rows = np.flatnonzero(lengths == length)
        for rows in np.array_split(
            same_length_rows, 1 + len(same_length_rows) // _WORD_BATCH_SIZE
        ):
            codes = np.pad(
                words.values[words.offsets[rows, None] + np.arange(length)],
                ((0, 0), (1, 1)),
            )
            hashes = np.zeros((len(rows), len(gaps)), np.uint32)
            for char_positions, multiplier in zip(positions, _HASH_MULTIPLIERS):
                mixed = (codes + 1) * multiplier
                hashes += ((mixed ^ mixed >> 15) * multiplier).take(
                    char_positions, axis=1
                )
            buckets = hashes >> 32 - _BUCKET_BITS
            yield rows, buckets, (DECAY**gaps).astype(np.float32) / _norms(
                buckets, gaps
            )[:, None]


def _norms(buckets: np.ndarray, gaps: np.ndarray) -> np.ndarray:
    """Return the L2 norm of each word's feature vector, summing repeated subsequences into one component."""
    sorted_keys = np.sort(buckets << 4 | gaps, axis=1)
    decay_factors = DECAY ** np.arange(MAX_SKIPPED + 1)
    is_same_bucket = (sorted_keys[:, 1:] ^ sorted_keys[:, :-1]) < 16
    rows, cols = np.nonzero(
        np.pad(is_same_bucket, ((0, 0), (1, 0)))
        | np.pad(is_same_bucket, ((0, 0), (0, 1)))
    )
    values = decay_factors[sorted_keys[rows, cols] & 15]
    run_starts = run_offsets(rows, sorted_keys[rows, cols] >> 4)[:-1]
    cross_terms = np.add.reduceat(values, run_starts) ** 2 - np.add.reduceat(
        values**2, run_starts
    )
    return np.sqrt(
        (decay_factors[gaps] ** 2).sum()
        + np.bincount(rows[run_starts], cross_terms, len(buckets))
    ).astype(np.float32)
