"""Batched forward-backward algorithm for a linear-chain conditional random field (CRF).

Sequences are concatenated, and ``is_start`` marks the first position of each. Scores and
probabilities have one row per label and one column per position.
"""

from typing import NamedTuple

import numpy as np

LANE_LENGTH = 128
TOLERANCE = 1e-10


class Posterior(NamedTuple):
    """Marginal label probabilities at each position, and expected transition counts."""

    labels: np.ndarray
    transitions: np.ndarray


def forward_backward(
    scores: np.ndarray, transitions: np.ndarray, is_start: np.ndarray
) -> Posterior:
    """Compute the posterior from emission and transition scores."""
    emissions = np.exp(scores - scores.max(axis=0))
    exp_transitions = np.exp(transitions - transitions.max())
    left_messages = _compute_messages(emissions, exp_transitions, is_start)
    right_messages = _compute_messages(
        emissions[:, ::-1], exp_transitions.T, np.roll(is_start, -1)[::-1]
    )[:, ::-1]
    forward = left_messages * emissions
    backward = right_messages * emissions
    marginals = forward * right_messages

    prev_forward = forward[:, :-1]
    next_backward = backward[:, 1:]
    weights = ~is_start[1:] / (prev_forward * (exp_transitions @ next_backward)).sum(
        axis=0
    )
    return Posterior(
        marginals / marginals.sum(axis=0),
        exp_transitions * ((prev_forward * weights) @ next_backward.T),
    )


def _compute_messages(
    emissions: np.ndarray, exp_transitions: np.ndarray, is_start: np.ndarray
) -> np.ndarray:
    """Compute the unnormalised forward message into each position.

    The chain is split into vectorised lanes, each initialised with the preceding lane's final
    belief from the previous iteration. Iteration stops when these boundary beliefs converge, which
    matches one sequential pass over the chain. The influence of earlier positions decays quickly,
    so two iterations are usually enough.
    """
    num_labels, length = emissions.shape
    padding = -length % LANE_LENGTH
    padded = np.pad(emissions, ((0, 0), (0, padding)), constant_values=1)
    lanes = np.ascontiguousarray(
        padded.reshape(num_labels, -1, LANE_LENGTH).transpose(2, 0, 1)
    )
    reset_mask = (
        np.pad(is_start, (0, padding), constant_values=True).reshape(-1, LANE_LENGTH).T
    )
    messages = np.empty_like(lanes)
    boundary_beliefs = np.ones(lanes.shape[1:])
    while True:
        belief = boundary_beliefs
        for step in range(LANE_LENGTH):
            messages[step] = np.where(reset_mask[step], 1.0, exp_transitions.T @ belief)
            belief = messages[step] * lanes[step]
            belief /= belief.sum(axis=0)
        prev_beliefs = boundary_beliefs
        boundary_beliefs = np.roll(belief, 1, axis=1)
        if np.allclose(
            boundary_beliefs, prev_beliefs, rtol=TOLERANCE, atol=0, equal_nan=True
        ):
            return messages.transpose(1, 2, 0).reshape(num_labels, -1)[:, :length]
