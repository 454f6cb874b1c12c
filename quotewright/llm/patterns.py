"""Compile regular expressions into a single minimal byte-level DFA."""

from collections.abc import Iterable, Sequence
from re import DOTALL, IGNORECASE, _parser

import numpy as np

from quotewright.llm.automaton import Automaton

MAX_PATTERNS = 63
MAX_STATES = 20_000

_ALL_BYTES = frozenset(range(256))


def compile_patterns(
    patterns: Sequence[str], backwards: bool = False
) -> tuple[Automaton, np.ndarray]:
    """Return the DFA and, for each state, a bitmask of the patterns it accepts.

    A forward DFA is anchored at the first input byte. A backward DFA scans the entire reversed text
    and accepts wherever a match starts. Patterns may use ASCII literals, character classes, `.`, groups,
    alternation, greedy quantifiers and the flags `i` and `s`; anything else raises ValueError.
    """
    if len(patterns) > MAX_PATTERNS:
        raise ValueError(f"at most {MAX_PATTERNS} patterns fit into one automaton")
    nfa = _NFA(backwards)
    final_states = [nfa.add_pattern(pattern) for pattern in patterns]
    byte_classes, transitions, subsets = nfa.determinise()
    accept_masks = np.array(
        [
            sum(1 << bit for bit, state in enumerate(final_states) if state in subset)
            for subset in subsets
        ]
    )
    transitions, accept_masks = _minimise_dfa(transitions, accept_masks)
    return Automaton.from_table(byte_classes, transitions), accept_masks


class _NFA:
    """An NFA built with Thompson's construction. Each builder appends a fragment and returns its end state."""

    def __init__(self, backwards: bool):
        self.backwards = backwards
        self.steps: list[list[tuple[frozenset[int], int]]] = [
            [(_ALL_BYTES, 0)] if backwards else []
        ]
        self.jumps: list[list[int]] = [[]]

    def add_pattern(self, pattern: str) -> int:
        parsed = _parser.parse(pattern.encode("ascii"))
        return self._sequence(parsed, self._state(0), parsed.state.flags)

    def determinise(self) -> tuple[np.ndarray, np.ndarray, list[frozenset[int]]]:
        """Convert to a DFA by subset construction, with one table column per byte equivalence class."""
        byte_sets = list(
            {allowed for edges in self.steps for allowed, _ in edges} | {_ALL_BYTES}
        )
        membership = [[byte in allowed for allowed in byte_sets] for byte in range(256)]
        _, representatives, byte_classes = np.unique(
            membership, axis=0, return_index=True, return_inverse=True
        )
        subsets = [self._closure([0])]
        state_ids = {subsets[0]: 0}
        transitions = []
        for subset in subsets:
            edges = [edge for state in subset for edge in self.steps[state]]
            for byte in representatives.tolist():
                next_subset = self._closure(
                    target for allowed, target in edges if byte in allowed
                )
                if next_subset not in state_ids:
                    state_ids[next_subset] = len(subsets)
                    subsets.append(next_subset)
                transitions.append(state_ids[next_subset])
            if len(subsets) > MAX_STATES:
                raise ValueError(f"the patterns need more than {MAX_STATES} states")
        return byte_classes, np.reshape(transitions, (len(subsets), -1)), subsets

    def _closure(self, states: Iterable[int]) -> frozenset[int]:
        visited, stack = set(), list(states)
        while stack:
            if (state := stack.pop()) not in visited:
                visited.add(state)
                stack += self.jumps[state]
        return frozenset(visited)

    def _state(self, *sources: int) -> int:
        state = len(self.steps)
        self.steps.append([])
        self.jumps.append([])
        for source in sources:
            self.jumps[source].append(state)
        return state

    def _sequence(self, nodes: Iterable, state: int, flags: int) -> int:
        for opcode, value in list(nodes)[:: -1 if self.backwards else 1]:
            state = self._node(opcode.name, value, state, flags)
        return state

    def _node(self, opcode: str, value, state: int, flags: int) -> int:
        match opcode, value:
            case "SUBPATTERN", (_, add_flags, del_flags, nodes):
                return self._sequence(nodes, state, (flags | add_flags) & ~del_flags)
            case "BRANCH", (_, branches):
                return self._state(
                    *(
                        self._sequence(branch, self._state(state), flags)
                        for branch in branches
                    )
                )
            case "MAX_REPEAT", (min_repeats, max_repeats, nodes):
                for _ in range(min_repeats):
                    state = self._sequence(nodes, state, flags)
                if max_repeats == _parser.MAXREPEAT:
                    loop = self._state(state)
                    self.jumps[self._sequence(nodes, loop, flags)].append(loop)
                    return self._state(loop)
                for _ in range(max_repeats - min_repeats):
                    state = self._state(
                        state, self._sequence(nodes, self._state(state), flags)
                    )
                return state
        target = self._state()
        self.steps[state].append((_byte_set(opcode, value, flags), target))
        return target


def _byte_set(opcode: str, value, flags: int) -> frozenset[int]:
    match opcode:
        case "ANY":
            return _ALL_BYTES if flags & DOTALL else _ALL_BYTES - {ord("\n")}
        case "LITERAL":
            return _byte_set("RANGE", (value, value), flags)
        case "NOT_LITERAL":
            return _ALL_BYTES - _byte_set("LITERAL", value, flags)
        case "RANGE":
            members = bytes(range(value[0], value[1] + 1))
            return frozenset(
                members + members.swapcase() if flags & IGNORECASE else members
            )
        case "IN" if value[0][0].name == "NEGATE":
            return _ALL_BYTES - _byte_set("IN", value[1:], flags)
        case "IN":
            return frozenset().union(
                *(_byte_set(item_op.name, members, flags) for item_op, members in value)
            )
    raise ValueError(f"a pattern uses {opcode.lower()}, which is not supported")


def _minimise_dfa(
    transitions: np.ndarray, accept_masks: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Minimise a DFA with Moore's algorithm, refining state equivalence classes until they are stable."""
    classes = np.unique(accept_masks, return_inverse=True)[1]
    while True:
        signatures = np.column_stack([classes, classes[transitions]])
        _, representatives, refined = np.unique(
            signatures, axis=0, return_index=True, return_inverse=True
        )
        if len(representatives) == classes.max() + 1:
            states = np.sort(representatives)
            return (
                np.searchsorted(states, representatives[refined])[transitions[states]],
                accept_masks[states],
            )
        classes = refined
