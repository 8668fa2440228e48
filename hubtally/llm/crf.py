"""A linear-chain conditional random field (CRF) over named binary features.

Sequences are concatenated and processed as a batch. Each timestep is vectorised over all sequences that reach it.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from hubtally.llm.arrays import lengths_to_offsets

# The active feature names at each position of a sequence. Every position must have at least one.
FeatureSequence = Sequence[Sequence[str]]


class LinearChainCRF(NamedTuple):
    """Feature index, emission weights and transition weights. The last emission row is zero, for unseen features."""

    features: dict[str, int]
    weights: np.ndarray
    transitions: np.ndarray

    def decode(self, sequences: Sequence[FeatureSequence]) -> list[np.ndarray]:
        """Return the most likely state path for each sequence."""
        feature_ids, starts, lengths = _index_features(sequences, self.features)
        states = viterbi(
            np.add.reduceat(self.weights[feature_ids], starts),
            self.transitions,
            lengths,
        )
        return np.split(states, lengths_to_offsets(lengths)[1:-1])


def fit_crf(
    sequences: Sequence[FeatureSequence],
    labels: Sequence[Sequence[int]],
    states: int,
    l2: float = 3.0,
    steps: int = 100,
) -> LinearChainCRF:
    """Fit a CRF with Adam, maximising the conditional log-likelihood of `labels` minus `l2 / 2 * ||weights||^2`."""
    names = sorted(
        {name for sequence in sequences for position in sequence for name in position}
    )
    feature_index = {name: index for index, name in enumerate(names)}
    feature_ids, starts, lengths = _index_features(sequences, feature_index)
    features = np.zeros((len(starts), len(names) + 1), np.float32)
    features[
        np.repeat(np.arange(len(starts)), np.diff(starts, append=len(feature_ids))),
        feature_ids,
    ] = 1
    targets = np.eye(states)[np.concatenate(labels)]
    successor_indices = np.setdiff1d(
        np.arange(len(targets)), lengths_to_offsets(lengths)
    )
    observed_counts = targets[successor_indices - 1].T @ targets[successor_indices]

    params = np.zeros((len(names) + 1 + states, states))
    mean = np.zeros_like(params)
    variance = np.zeros_like(params)
    for step in range(1, steps + 1):
        probs, expected_counts = marginals(
            features @ params[:-states].astype(np.float32), params[-states:], lengths
        )
        gradient = np.vstack(
            [
                features.T @ (targets - probs).astype(np.float32),
                observed_counts - expected_counts,
            ]
        )
        gradient -= l2 * params
        mean = 0.8 * mean + 0.2 * gradient
        variance = 0.9 * variance + 0.1 * gradient**2
        params += 0.3 * (1 - step / (steps + 1)) * mean / (np.sqrt(variance) + 1e-8)
    return LinearChainCRF(feature_index, params[:-states], params[-states:])


def viterbi(
    emissions: np.ndarray, transitions: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Return the highest-scoring state path for each sequence, breaking ties by lowest state index."""
    best_scores = emissions.astype(float)
    timesteps = _indices_by_timestep(lengths)
    for indices in timesteps:
        best_scores[indices] += (best_scores[indices - 1, :, None] + transitions).max(
            axis=1
        )
    states = best_scores.argmax(axis=1)
    for indices in reversed(timesteps):
        states[indices - 1] = (
            best_scores[indices - 1] + transitions.T[states[indices]]
        ).argmax(axis=1)
    return states


def marginals(
    emissions: np.ndarray, transitions: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute per-position state probabilities and expected transition counts with the forward-backward algorithm."""
    exp_emit = np.exp((emissions - emissions.max(axis=1, keepdims=True)).astype(float))
    exp_trans = np.exp(transitions)
    forward = _normalize_rows(exp_emit)
    backward = np.ones_like(exp_emit)
    timesteps = _indices_by_timestep(lengths)
    for indices in timesteps:
        forward[indices] = _normalize_rows(
            forward[indices - 1] @ exp_trans * exp_emit[indices]
        )
    pair_weights = np.zeros_like(exp_trans)
    for indices in reversed(timesteps):
        weighted_backward = _normalize_rows(exp_emit[indices] * backward[indices])
        backward[indices - 1] = weighted_backward @ exp_trans.T
        totals = np.einsum("ij,ij->i", forward[indices - 1], backward[indices - 1])
        pair_weights += (forward[indices - 1].T / totals) @ weighted_backward
    return _normalize_rows(forward * backward), pair_weights * exp_trans


def _index_features(
    sequences: Sequence[FeatureSequence], feature_index: dict[str, int]
) -> tuple[np.ndarray, ...]:
    """Return the flattened feature ids, each position's start offset, and each sequence's length."""
    positions = [position for sequence in sequences for position in sequence]
    feature_ids = np.array(
        [feature_index.get(name, -1) for position in positions for name in position],
        np.intp,
    )
    return (
        feature_ids,
        lengths_to_offsets(list(map(len, positions)))[:-1],
        np.array(list(map(len, sequences))),
    )


def _indices_by_timestep(lengths: np.ndarray) -> list[np.ndarray]:
    """Return the flat position indices across all sequences for each timestep after the first."""
    starts = lengths_to_offsets(lengths)[:-1]
    return [starts[lengths > step] + step for step in range(1, lengths.max(initial=0))]


def _normalize_rows(weights: np.ndarray) -> np.ndarray:
    return weights / np.einsum("ij->i", weights)[:, None]
