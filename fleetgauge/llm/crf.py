"""A linear-chain conditional random field (Lafferty et al., 2001) for BIO (begin, inside, outside) span tagging.

Sequences are concatenated into one array, separated by boundary tokens that are always tagged outside. The first
and last tokens must be boundaries. ``features`` holds, for each feature template, one small integer per token.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from fleetgauge.llm.arrays import order_by_length_desc, find_true_runs

OUTSIDE, BEGIN, INSIDE = range(3)
_BOUNDARY_PENALTY = -1e3


@dataclass(frozen=True)
class ChainCrf:
    """Linear-chain CRF. ``weights`` holds begin and inside scores per template and value. Outside scores zero."""

    weights: list[np.ndarray]
    transitions: np.ndarray

    def emissions(self, features: Sequence[np.ndarray]) -> np.ndarray:
        scores = np.zeros((len(features[0]), 2), np.float32)
        for table, values in zip(self.weights, features, strict=True):
            scores += table.take(values, axis=0)
        return scores

    def decode(
        self, features: Sequence[np.ndarray], is_boundary: np.ndarray
    ) -> np.ndarray:
        """Return the most probable tags using Viterbi decoding, vectorised across sequences."""
        emissions = self.emissions(features)
        starts, ends = find_true_runs(self._may_be_in_span(emissions, is_boundary))
        order, active_counts = order_by_length_desc(ends - starts)
        starts, ends = starts[order], ends[order]
        best_scores = np.zeros((len(emissions), 3))
        tags = np.full(len(emissions), OUTSIDE, np.uint8)
        best_scores[starts - 1, BEGIN:] = -np.inf
        for step, count in enumerate(active_counts):
            positions = starts[:count] + step
            best_scores[positions] = (
                best_scores[positions - 1, :, None] + self.transitions
            ).max(axis=1)
            best_scores[positions, BEGIN:] += emissions[positions]
        for step, count in enumerate(active_counts):
            positions = ends[:count] - 1 - step
            tags[positions] = (
                best_scores[positions] + self.transitions.T[tags[positions + 1]]
            ).argmax(axis=1)
        return tags

    def pair_probabilities(
        self, features: Sequence[np.ndarray], is_boundary: np.ndarray
    ) -> np.ndarray:
        """Compute pairwise tag marginals for adjacent tokens using the forward-backward algorithm."""
        potentials = np.exp(
            np.pad(self.emissions(features), ((0, 0), (1, 0))), dtype=np.float64
        )
        exp_transitions, (starts, ends) = np.exp(self.transitions), find_true_runs(
            ~is_boundary
        )
        order, active_counts = order_by_length_desc(ends - starts)
        forward, backward = np.zeros((2, len(potentials), 3))
        forward[:, OUTSIDE] = backward[:, OUTSIDE] = 1
        passes = (
            (forward, starts[order], 1, exp_transitions),
            (backward, ends[order] - 1, -1, exp_transitions.T),
        )
        for messages, origins, direction, matrix in passes:
            for step, count in enumerate(active_counts):
                positions = origins[:count] + direction * step
                scores = (
                    messages.take(positions - direction, axis=0)
                    @ matrix
                    * potentials.take(positions, axis=0)
                )
                messages[positions] = scores / (scores @ np.ones((3, 1)))
        pair_scores = np.einsum(
            "ti,ij,tj->tij", forward[:-1], exp_transitions, backward[1:]
        )
        return pair_scores / np.einsum("tij->t", pair_scores)[:, None, None]

    def _may_be_in_span(
        self, emissions: np.ndarray, is_boundary: np.ndarray
    ) -> np.ndarray:
        """Mask out tokens that the best path is guaranteed to tag outside, so Viterbi can skip most of the text.

        A run of begin or inside tags is on the best path only if it scores at least as high as tagging it outside.
        Prefix sums give an upper bound on that gain for the best run through each token.
        """
        relative = self.transitions - self.transitions[OUTSIDE, OUTSIDE]
        max_in_span = relative[BEGIN:, BEGIN:].max()
        entry_exit_gain = (
            relative[OUTSIDE, BEGIN:].max()
            + relative[BEGIN:, OUTSIDE].max()
            - max_in_span
        )
        gains = np.where(
            is_boundary, _BOUNDARY_PENALTY, np.maximum(*emissions.T) + max_in_span
        )
        prefix_sums = np.append(0, gains.cumsum())
        best_run_gain = np.maximum.accumulate(prefix_sums[:0:-1])[
            ::-1
        ] - np.minimum.accumulate(prefix_sums[:-1])
        return (best_run_gain + entry_exit_gain > -1e-3) & ~is_boundary


def fit_crf(
    features: Sequence[np.ndarray],
    cardinalities: Sequence[int],
    tags: np.ndarray,
    is_boundary: np.ndarray,
    num_iterations: int = 50,
    step_size: float = 0.4,
    l2: float = 0.1,
) -> ChainCrf:
    """Maximise the regularised likelihood of ``tags`` with AdaGrad. ``cardinalities`` has one entry per template."""
    crf = ChainCrf(
        [np.zeros((size, 2), np.float32) for size in cardinalities], np.zeros((3, 3))
    )
    observed = np.zeros((len(tags) - 1, 3, 3))
    observed[np.arange(len(observed)), tags[:-1], tags[1:]] = 1
    parameters = [*crf.weights, crf.transitions]
    sq_sums = [np.ones(param.shape) for param in parameters]
    for _ in range(num_iterations):
        residuals = observed - crf.pair_probabilities(features, is_boundary)
        residuals_by_tag = np.einsum("tij->it", residuals)[BEGIN:]
        gradients = [
            np.column_stack(
                [
                    np.bincount(values[:-1], tag_residuals, size)
                    for tag_residuals in residuals_by_tag
                ]
            )
            for values, size in zip(features, cardinalities)
        ]
        for param, gradient, sq_sum in zip(
            parameters, [*gradients, np.einsum("tij->ij", residuals)], sq_sums
        ):
            # Clip so that large early gradients do not collapse the learning rate of frequent features.
            gradient = (gradient - l2 * param).clip(-10, 10)
            sq_sum += gradient**2
            param += step_size * gradient / np.sqrt(sq_sum)
    return crf
