"""A linear-chain conditional random field (Lafferty, McCallum and Pereira, 2001), vectorized over sequences.

Sequences are concatenated, as in ``arrays``. Every element has the same number of features, each indexing a row of
the weight matrix. Sequences implicitly start and end with label 0.
"""

from typing import NamedTuple

import numpy as np

from tastemill.llm.adam import Weights, minimize
from tastemill.llm.arrays import (
    distinct,
    timestep_indices,
    lengths_to_offsets,
    concat_ranges,
)


class Crf(NamedTuple):
    """CRF parameters: feature-by-label weights and label-to-label transition scores."""

    weights: np.ndarray
    transitions: np.ndarray

    def emissions(self, features: np.ndarray) -> np.ndarray:
        """Return the emission score for each element and label; ``features`` has one column per element."""
        scores = self.weights.take(features[0], axis=0)
        for row in features[1:]:
            scores += self.weights.take(row, axis=0)
        return scores

    def decode(self, features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the most likely labels for every sequence.

        Viterbi decoding is skipped for sequences in which no span can outscore label 0. The upper bound assumes a
        span that starts at the best-scoring element and continues over only the elements with a positive gain.
        """
        emissions = self.emissions(features)
        offsets = distinct(offsets)
        lengths = np.diff(offsets)
        transition_gains = self.transitions - self.transitions[0, 0]
        emission_gains = np.subtract(emissions.T[1:], emissions.T[0], order="C")
        start_gains = (emission_gains + transition_gains[0, 1:, None]).max(
            axis=0, initial=-np.inf
        )
        extend_gains = (
            emission_gains + transition_gains[1:, 1:, None].max(axis=0, initial=-np.inf)
        ).max(axis=0, initial=0)
        upper_bounds = np.maximum.reduceat(start_gains, offsets[:-1]) + np.add.reduceat(
            extend_gains, offsets[:-1]
        )
        candidates = np.flatnonzero(upper_bounds + transition_gains[:, 0].max() >= 0)
        indices = concat_ranges(offsets[candidates], lengths[candidates])
        labels = np.zeros(len(emissions), np.int64)
        labels[indices] = self._viterbi(
            emissions[indices], lengths_to_offsets(lengths[candidates])
        )
        return labels

    def _viterbi(self, emissions: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        steps, trellis = timestep_indices(offsets), []
        for positions in steps:
            if trellis:
                scores = (
                    trellis[-1][:, None, : len(positions)]
                    + self.transitions[:, :, None]
                ).max(axis=0)
            else:
                scores = np.repeat(self.transitions[0][:, None], len(positions), axis=1)
            scores += emissions.take(positions, axis=0).T
            # Only score differences matter, so subtract label 0's score to preserve precision on long sequences.
            trellis.append(scores - scores[0])

        labels = np.zeros(len(emissions), np.int64)
        next_labels = np.zeros(len(offsets), np.int64)
        for positions, best_scores in zip(reversed(steps), reversed(trellis)):
            best_labels = (
                best_scores
                + self.transitions.take(next_labels[: len(positions)], axis=1)
            ).argmax(axis=0)
            labels[positions] = next_labels[: len(positions)] = best_labels
        return labels

    def gradients(
        self,
        features: np.ndarray,
        offsets: np.ndarray,
        labels: np.ndarray,
        margin: float = 0,
    ) -> Weights:
        """Compute negative log-likelihood gradients (expected minus observed counts) with scaled forward-backward.

        Incorrect labels are boosted by ``margin`` (softmax-margin; Gimpel and Smith, 2010) to encourage confident
        predictions.
        """
        exp_trans = np.exp(self.transitions)
        steps = timestep_indices(offsets)
        one_hot = np.eye(len(self.transitions))
        emissions = self.emissions(features) - margin * one_hot[labels]
        potentials = np.exp(emissions - emissions.max(axis=1, keepdims=True))
        alphas = [one_hot[np.zeros(len(offsets), int)]]
        for positions in steps:
            alphas.append(
                _normalize_rows(
                    alphas[-1][: len(positions)] @ exp_trans * potentials[positions]
                )
            )

        emission_grad = -one_hot[labels]
        transition_grad = np.zeros_like(exp_trans)
        beta = np.tile(exp_trans[:, 0], (len(offsets), 1))
        for step, positions in reversed(list(enumerate(steps))):
            prev_alpha = alphas[step][: len(positions)]
            weighted_beta = potentials[positions] * beta[: len(positions)]
            weighted_beta /= (prev_alpha @ exp_trans * weighted_beta).sum(
                axis=1, keepdims=True
            )
            emission_grad[positions] += prev_alpha @ exp_trans * weighted_beta
            transition_grad += prev_alpha.T @ weighted_beta * exp_trans
            np.subtract.at(
                transition_grad,
                (labels[positions - 1] * (step > 0), labels[positions]),
                1,
            )
            beta[: len(positions)] = _normalize_rows(weighted_beta @ exp_trans.T)
        transition_grad[:, 0] += emission_grad[
            offsets[1:][np.diff(offsets) > 0] - 1
        ].sum(axis=0)

        tiled_grad = np.tile(emission_grad.T, len(features))
        weight_grad = np.column_stack(
            [
                np.bincount(features.ravel(), row, len(self.weights))
                for row in tiled_grad
            ]
        )
        return {"weights": weight_grad, "transitions": transition_grad}


def fit_crf(
    features: np.ndarray,
    offsets: np.ndarray,
    labels: np.ndarray,
    shape: tuple[int, int],
    steps: int = 400,
    batch_size: int = 64,
    l2: float = 0.02,
    margin: float = 4,
    seed: int = 0,
) -> Crf:
    """Fit a CRF with weights of ``shape`` (features, labels) on mini-batches of sequences, with L2 penalty ``l2``."""
    model = Crf(np.zeros(shape), np.zeros((shape[1], shape[1])))
    rng = np.random.default_rng(seed)
    lengths = np.diff(offsets)

    def compute_gradients() -> Weights:
        batch = rng.integers(len(lengths), size=batch_size)
        indices = concat_ranges(offsets[batch], lengths[batch])
        grads = model.gradients(
            features[:, indices],
            lengths_to_offsets(lengths[batch]),
            labels[indices],
            margin,
        )
        return {
            name: grads[name] + l2 * batch_size / len(lengths) * values
            for name, values in model._asdict().items()
        }

    minimize(model._asdict(), compute_gradients, steps if len(labels) else 0, rate=0.2)
    return Crf(*(values.astype(np.float32) for values in model))


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / matrix.sum(axis=1, keepdims=True)
