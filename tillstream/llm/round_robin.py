"""Closed-form deficit round-robin scheduling over token queues.

In every round, each queue is credited its quantum, emits as many whole tokens as its credit covers and
carries the remainder (its deficit) into the next round (Shreedhar and Varghese, "Efficient fair queuing
using deficit round robin", 1996). Credit grows linearly until a queue is exhausted, so any task can
compute the deficits at any round without replaying earlier rounds.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

# Fixed-point scale for credit. At this scale, 10**14 tokens still fit in a 64-bit integer.
CREDIT_PER_TOKEN = 1 << 16


@dataclass(frozen=True)
class DeficitRoundRobin:
    """Schedule for queues of ``sizes`` tokens.

    Each phase has a first round, starting credits and quanta, and ends when a queue is exhausted.
    """

    sizes: np.ndarray
    first_rounds: np.ndarray
    credits: np.ndarray
    quanta: np.ndarray

    @classmethod
    def plan(
        cls, sizes: Sequence[int], weights: Sequence[float], tokens_per_round: int
    ) -> DeficitRoundRobin:
        """Divide each round among the non-empty queues by weight. Zero-weight queues are served last."""
        sizes = np.array(sizes, np.int64)
        weights = np.array(weights, float)
        first_round = 0
        credit = np.zeros(len(sizes), np.int64)
        first_rounds, credits, quanta = [], [], []
        while (remaining := np.maximum(sizes * CREDIT_PER_TOKEN - credit, 0)).any():
            shares = (
                weights * (remaining > 0) if weights[remaining > 0].any() else remaining
            )
            quantum = np.ceil(
                shares / shares.sum() * tokens_per_round * CREDIT_PER_TOKEN
            ).astype(np.int64)
            first_rounds.append(first_round)
            credits.append(credit)
            quanta.append(quantum)
            num_rounds = (-(-remaining[quantum > 0] // quantum[quantum > 0])).min()
            first_round = first_round + num_rounds
            credit = credit + num_rounds * quantum
        return cls(
            sizes, np.array(first_rounds), np.array(credits).T, np.array(quanta).T
        )

    def round_of(self, queue: int, positions: np.ndarray) -> np.ndarray:
        """Return the round in which each zero-based token position in ``queue`` is served."""
        required = (positions + 1) * CREDIT_PER_TOKEN
        phases = np.searchsorted(self.credits[queue], required) - 1
        return (
            self.first_rounds[phases]
            + (required - self.credits[queue][phases] - 1) // self.quanta[queue][phases]
        )

    def served(self, queue: int, rounds: np.ndarray) -> np.ndarray:
        """Return the number of tokens served from ``queue`` before each of the given rounds."""
        phases = np.searchsorted(self.first_rounds, rounds, side="right") - 1
        credit = (
            self.credits[queue][phases]
            + (rounds - self.first_rounds[phases]) * self.quanta[queue][phases]
        )
        return np.minimum(credit // CREDIT_PER_TOKEN, self.sizes[queue])

    def turn_start(self, queue: int, rounds: np.ndarray) -> np.ndarray:
        """Return the total tokens served from all queues before this queue's turn in each of the given rounds."""
        return sum(
            self.served(other, rounds + (other < queue))
            for other in range(len(self.sizes))
        )
