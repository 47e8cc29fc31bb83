"""Byte automata as sorted arrays, run on many texts at once."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

_WIDTH = np.int64(256)


class Edges(NamedTuple):
    """Transitions of an automaton, in order of state and symbol."""

    keys: np.ndarray
    targets: np.ndarray

    def follow(self, states: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        """The next state for each state and symbol, or -1."""
        wanted = states * _WIDTH + symbols
        at = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
        return np.where(self.keys[at] == wanted, self.targets[at], -1)


def edges(transitions: list[dict[int, int]]) -> Edges:
    """Arrays of ``transitions``, one dictionary from symbol to state per state."""
    rows = sorted((state * int(_WIDTH) + symbol, to) for state, row in enumerate(transitions) for symbol, to in row.items())
    table = np.array(rows or [(-1, -1)], dtype=np.int64)
    return Edges(table[:, 0], table[:, 1])
