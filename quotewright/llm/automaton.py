"""Vectorized execution of a deterministic finite automaton (DFA) over a byte array."""

from dataclasses import dataclass
from typing import Self

import numpy as np

_LANE_LENGTH = 1_000
_WARMUP_LENGTH = 64


@dataclass(frozen=True)
class Automaton:
    """A DFA transition table. Each state is encoded as its row offset in `moves`; the start state is 0."""

    columns: np.ndarray
    moves: np.ndarray
    width: int

    @classmethod
    def from_table(cls, columns: np.ndarray, table: np.ndarray) -> Self:
        """Build a DFA from a `table` of next-state row indices. `columns` maps each byte to a table column."""
        width = table.shape[1]
        return cls(
            columns.astype(np.uint8), table.astype(np.int32).ravel() * width, width
        )

    def run(self, data: np.ndarray) -> np.ndarray:
        """Return the state after each byte.

        The input is split into lanes that advance in lockstep. Each lane predicts its initial state from a
        short warm-up. A mispredicted lane is recomputed until it converges with the speculative states.
        """
        symbols = np.zeros((len(data) // _LANE_LENGTH + 1) * _LANE_LENGTH, np.uint8)
        symbols[: len(data)] = np.frombuffer(
            data.tobytes().translate(self.columns.tobytes()), np.uint8
        )
        symbols_by_step = np.ascontiguousarray(symbols.reshape(-1, _LANE_LENGTH).T)
        predicted_states = np.zeros(symbols_by_step.shape[1], np.int32)
        for step_symbols in symbols_by_step[-_WARMUP_LENGTH:, :-1]:
            predicted_states[1:] = self.moves[predicted_states[1:] + step_symbols]

        states_by_step = np.empty(symbols_by_step.shape, np.int32)
        current = predicted_states
        for step_symbols, step_states in zip(
            symbols_by_step, states_by_step, strict=True
        ):
            current = self.moves.take(
                current + step_symbols, out=step_states, mode="clip"
            )
        states = states_by_step.T.ravel()
        self._redo(
            memoryview(states),
            memoryview(symbols),
            np.flatnonzero(predicted_states[1:] != current[:-1]) + 1,
        )
        return states[: len(data)]

    def _redo(
        self, states: memoryview, symbols: memoryview, mispredicted_lanes: np.ndarray
    ) -> None:
        transitions = memoryview(self.moves)
        pos = 0
        for lane in mispredicted_lanes.tolist():
            pos = max(pos, lane * _LANE_LENGTH)
            while (
                pos < len(states)
                and (state := transitions[states[pos - 1] + symbols[pos]])
                != states[pos]
            ):
                states[pos] = state
                pos += 1
