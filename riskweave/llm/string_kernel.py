"""A support vector machine using the gap-weighted subsequence kernel and a Nyström approximation.

Two words are similar when they share subsequences of ``LENGTH`` characters (Lodhi et al., 2002).
Each skipped character multiplies an occurrence's weight by ``DECAY``, so ``idioot`` stays close
to ``idiot``. Capping the number of skips keeps the cost linear in word length.

The SVM is trained on each word's kernel values against a few hundred landmark words, whitened by
the landmark kernel matrix. Its decision function is a weighted sum over the landmarks, which reduces
to one weight per subsequence. Scoring cost is therefore independent of the number of landmarks.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np

from riskweave.llm import arrays
from riskweave.llm.words import CODE_POINT

LENGTH = 4
MAX_SKIPS = 3
DECAY = 0.7
WORDS_PER_STEP = 2048
NEWTON_STEPS = 30

# Pack the subsequence hash, word index and skip count into one integer so a single sort groups them.
_SKIP_BITS = np.uint64(2)
_WORD_BITS = np.uint64(12)


@dataclass(frozen=True)
class SubsequenceFeatures:
    """L2-normalised feature vectors for a batch of words, as sparse entries sorted by ``feature``."""

    feature: np.ndarray
    word: np.ndarray
    value: np.ndarray

    @classmethod
    def of(cls, words: Sequence[str]) -> SubsequenceFeatures:
        """Extract features for at most ``WORDS_PER_STEP`` words, adding start and end markers to each."""
        code_points = np.frombuffer(
            "".join(f"<{word}>" for word in words).encode("utf-32-le"), CODE_POINT
        )
        offsets = arrays.lengths_to_offsets([len(word) + 2 for word in words])
        word_indices = arrays.offsets_to_row_indices(offsets)
        remaining_chars = offsets[word_indices + 1] - np.arange(len(code_points)) - 1
        shift = _WORD_BITS + _SKIP_BITS
        hashes = [
            arrays.splitmix64(code_points + np.uint64(position << 32)) << shift
            for position in range(1, LENGTH + 1)
        ]
        hashes[0] |= word_indices.astype(np.uint64) << _SKIP_BITS

        keys = []
        for skips in range(MAX_SKIPS + 1):
            span = LENGTH - 1 + skips
            span_starts = np.flatnonzero(remaining_chars >= span)
            endpoint_keys = (
                hashes[0][span_starts]
                + hashes[-1][span_starts + span]
                + np.uint64(skips)
            )
            for inner_offsets in combinations(range(1, span), LENGTH - 2):
                keys.append(
                    sum(
                        (
                            hashes[position][span_starts + offset]
                            for position, offset in enumerate(inner_offsets, 1)
                        ),
                        endpoint_keys,
                    )
                )
        keys = np.sort(np.concatenate(keys))

        starts = arrays.find_run_starts(keys >> _SKIP_BITS)
        weights = (DECAY ** np.arange(MAX_SKIPS + 1)).take(_low_bits(keys, _SKIP_BITS))
        value = np.add.reduceat(weights, starts)
        word = _low_bits(keys[starts] >> _SKIP_BITS, _WORD_BITS)
        return cls(
            keys[starts] >> shift,
            word,
            value / np.sqrt(np.bincount(word, value**2))[word],
        )

    def matches(self, other: SubsequenceFeatures) -> tuple[np.ndarray, np.ndarray]:
        """Inner-join with ``other`` on ``feature`` and return the matching entry indices for each side."""
        match_starts = self.feature.searchsorted(other.feature, "left")
        offsets = arrays.lengths_to_offsets(
            self.feature.searchsorted(other.feature, "right") - match_starts
        )
        right_indices = arrays.offsets_to_row_indices(offsets)
        return (
            match_starts[right_indices]
            + np.arange(len(right_indices))
            - offsets[right_indices],
            right_indices,
        )


def kernel(
    words: Sequence[str], others: SubsequenceFeatures, n_others: int
) -> np.ndarray:
    """Compute the kernel matrix between ``words`` and the ``n_others`` feature vectors in ``others``."""
    products = np.zeros((len(words), n_others), np.float32)
    for batch in _steps(len(words)):
        features = SubsequenceFeatures.of(words[batch])
        left_indices, right_indices = features.matches(others)
        flat_indices = (
            features.word[left_indices] * n_others + others.word[right_indices]
        )
        sums = np.bincount(
            flat_indices,
            features.value[left_indices] * others.value[right_indices],
            products[batch].size,
        )
        products[batch] = sums.reshape(products[batch].shape)
    return products


@dataclass(frozen=True)
class KernelMachine:
    """An SVM that scores words by margin: 1 or more for the positive class, -1 or less for the negative."""

    direction: SubsequenceFeatures
    bias: float

    @classmethod
    def fit(
        cls,
        words: Sequence[str],
        labels: np.ndarray,
        sample_weights: np.ndarray,
        landmarks: Sequence[str],
    ) -> KernelMachine:
        """Minimise the squared hinge loss, weighted by ``sample_weights``, in the span of ``landmarks``."""
        if len(landmarks) > WORDS_PER_STEP:
            raise ValueError(f"at most {WORDS_PER_STEP} landmarks")
        basis = SubsequenceFeatures.of(landmarks)
        eigenvalues, eigenvectors = np.linalg.eigh(
            kernel(landmarks, basis, len(landmarks)).astype(float)
        )
        whitening = (
            eigenvectors[:, eigenvalues > 1e-4]
            / np.sqrt(eigenvalues[eigenvalues > 1e-4])
        ).astype(np.float32)
        features = np.ones((len(words), whitening.shape[1] + 1), np.float32)
        for batch in _steps(len(words)):
            features[batch, :-1] = (
                kernel(words[batch], basis, len(landmarks)) @ whitening
            )
        *weights, bias = _minimise_squared_hinge(features, labels, sample_weights)

        starts = arrays.find_run_starts(basis.feature)
        feature_weights = np.add.reduceat(
            basis.value * (whitening @ np.array(weights))[basis.word], starts
        )
        return cls(
            SubsequenceFeatures(
                basis.feature[starts], np.zeros(len(starts), np.intp), feature_weights
            ),
            float(bias),
        )

    def margins(self, words: Sequence[str]) -> np.ndarray:
        return kernel(words, self.direction, 1)[:, 0] + self.bias


def _minimise_squared_hinge(
    features: np.ndarray, labels: np.ndarray, sample_weights: np.ndarray
) -> np.ndarray:
    """Solve the primal with Newton's method on the rows that violate the margin (Keerthi and DeCoste, 2005)."""

    def slack(weights: np.ndarray) -> np.ndarray:
        return np.maximum(1 - labels * (features @ weights.astype(np.float32)), 0)

    def loss(weights: np.ndarray) -> float:
        return weights @ weights + sample_weights @ slack(weights) ** 2

    weights = np.zeros(features.shape[1])
    for _ in range(NEWTON_STEPS):
        active_rows = np.flatnonzero(slack(weights))
        hessian = np.eye(len(weights))
        rhs = np.zeros(len(weights))
        for rows in (active_rows[batch] for batch in _steps(len(active_rows))):
            weighted = features[rows].T * sample_weights[rows]
            hessian += weighted @ features[rows]
            rhs += weighted @ labels[rows]
        newton_step = np.linalg.solve(hessian, rhs) - weights
        new_weights = min(
            (weights + newton_step / 2**halvings for halvings in range(6)), key=loss
        )
        if loss(new_weights) > loss(weights) * (1 - 1e-4):
            break
        weights = new_weights
    return weights


def _steps(n_words: int) -> Iterator[slice]:
    return (
        slice(start, start + WORDS_PER_STEP)
        for start in range(0, n_words, WORDS_PER_STEP)
    )


def _low_bits(keys: np.ndarray, n_bits: np.uint64) -> np.ndarray:
    return (keys & ((np.uint64(1) << n_bits) - np.uint64(1))).astype(np.intp)
