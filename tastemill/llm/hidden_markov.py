"""Scaled forward-backward algorithm for a hidden Markov model (Rabiner, 1989), vectorized across sequences."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from tastemill.llm.batches import lengths_to_offsets, expand_ranges


@dataclass(frozen=True)
class HiddenMarkovModel:
    """HMM probabilities or expected counts, stored as a single matrix with one column per state.

    The first row is the initial state distribution, followed by one row of outgoing transitions per state
    and one row of emissions per symbol.
    """

    matrix: np.ndarray

    @property
    def states(self) -> int:
        return self.matrix.shape[1]

    @property
    def initial(self) -> np.ndarray:
        return self.matrix[0]

    @property
    def moves(self) -> np.ndarray:
        return self.matrix[1 : 1 + self.states]

    @property
    def emissions(self) -> np.ndarray:
        return self.matrix[1 + self.states :]

    def normalized(self, pseudo_counts: np.ndarray) -> HiddenMarkovModel:
        """Normalize counts to probabilities, splitting each symbol's pseudo-count across states by occupancy."""
        occupancy = self.emissions.sum(axis=0) + 1
        emissions = self.emissions + np.outer(
            pseudo_counts, occupancy / occupancy.sum()
        )
        state_probs = self.matrix[: 1 + self.states] + 1 / self.states
        state_probs /= state_probs.sum(axis=1, keepdims=True)
        return HiddenMarkovModel(
            np.vstack([state_probs, emissions / emissions.sum(axis=0)])
        )

    def log10_likelihoods(self, symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the exact log10 likelihood, over all paths, of each non-empty sequence delimited by ``offsets``."""
        positions, step_ranges = _order_by_time_step(offsets)
        scales = np.empty(len(symbols))
        scales[positions] = self._forward(
            self.emissions.take(symbols[positions], axis=0), step_ranges
        )
        return np.add.reduceat(np.log10(scales), offsets[:-1])

    def add_expected_counts(
        self, symbols: np.ndarray, offsets: np.ndarray, counts: HiddenMarkovModel
    ) -> None:
        """Run the Baum-Welch E-step on the non-empty sequences delimited by ``offsets``, adding to ``counts``."""
        positions, step_ranges = _order_by_time_step(offsets)
        symbols = symbols[positions].astype(np.intp)
        emission_probs = self.emissions.take(symbols, axis=0)
        posterior = emission_probs.copy()
        emission_probs /= self._forward(posterior, step_ranges)[:, None]

        transition_sums = np.zeros((self.states, self.states))
        for (prev_start, _), (start, end) in reversed(list(pairwise(step_ranges))):
            weighted_backward = emission_probs[start:end]
            prev_rows = slice(prev_start, prev_start + end - start)
            transition_sums += posterior[prev_rows].T @ weighted_backward
            backward = weighted_backward @ self.moves.T
            posterior[prev_rows] *= backward
            emission_probs[prev_rows] *= backward

        counts.initial[:] += posterior[: step_ranges[0][1]].sum(axis=0)
        counts.moves[:] += transition_sums * self.moves
        for state in range(self.states):
            counts.emissions[:, state] += np.bincount(
                symbols, posterior[:, state], len(self.emissions)
            )

    def _forward(
        self, emission_probs: np.ndarray, step_ranges: list[tuple[int, int]]
    ) -> np.ndarray:
        """Overwrite ``emission_probs`` with the filtered state probabilities and return each row's scaling factor."""
        scales = np.empty(len(emission_probs), emission_probs.dtype)
        ones = np.ones(self.states, emission_probs.dtype)
        predicted = self.initial[None]
        transitions = self.moves
        for start, end in step_ranges:
            current = emission_probs[start:end]
            current *= predicted[: end - start]
            current /= np.dot(current, ones, out=scales[start:end])[:, None]
            predicted = current @ transitions
        return scales


def _order_by_time_step(
    offsets: np.ndarray,
) -> tuple[np.ndarray, list[tuple[int, int]]]:
    """Return positions sorted by time step, longest sequence first, and each step's index range in that order."""
    lengths = np.diff(offsets)
    longest_first = np.argsort(-lengths, kind="stable")
    active_counts = len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
    seq_idx, time_step = expand_ranges(np.zeros_like(active_counts), active_counts)
    return offsets[longest_first][seq_idx] + time_step, list(
        pairwise(lengths_to_offsets(active_counts).tolist())
    )
