"""Byte-level deterministic finite automata (DFAs), compiled from regexes and run on NumPy arrays.

Patterns use Python syntax. Anchors, lookarounds, backreferences and lazy quantifiers are unsupported.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from re import _constants as syntax
from re import _parser

import numpy as np

# This byte never occurs in UTF-8 and no pattern matches it, so it can delimit texts in one buffer.
SEPARATOR = 0xFF
MAX_STATES = 1 << 16

_LANE_BYTES = 250
_ALL_BYTES = frozenset(range(256)) - {SEPARATOR}
_CATEGORIES = {
    syntax.CATEGORY_DIGIT: rb"\d",
    syntax.CATEGORY_NOT_DIGIT: rb"\D",
    syntax.CATEGORY_SPACE: rb"\s",
    syntax.CATEGORY_NOT_SPACE: rb"\S",
    syntax.CATEGORY_WORD: rb"\w",
    syntax.CATEGORY_NOT_WORD: rb"\W",
}


def _byte_set(items: Iterable[tuple], flags: int) -> frozenset[int]:
    members, negated = set(), False
    for opcode, value in items:
        if opcode is syntax.NEGATE:
            negated = True
        elif opcode is syntax.LITERAL:
            members.add(value)
        elif opcode is syntax.RANGE:
            members.update(range(value[0], value[1] + 1))
        else:
            members.update(b"".join(re.findall(_CATEGORIES[value], bytes(_ALL_BYTES))))
    if flags & re.IGNORECASE:
        members.update(bytes(members).swapcase())
    return _ALL_BYTES - members if negated else _ALL_BYTES & members


class _NFA:
    """A Thompson NFA. State 0 is the start state, and `finals` maps accepting states to pattern indices."""

    def __init__(self, patterns: Sequence[str], backward: bool):
        self.moves: list[list[tuple[frozenset[int], int]]] = [[]]
        self.free_moves: list[list[int]] = [[]]
        self._step = -1 if backward else 1
        trees = [_parser.parse(pattern.encode()) for pattern in patterns]
        if any(tree.getwidth()[0] == 0 for tree in trees):
            raise ValueError("a pattern must not match the empty string")
        self.finals = {
            self._chain(tree, self._state(0), tree.state.flags): i
            for i, tree in enumerate(trees)
        }

    def _state(self, *predecessors: int) -> int:
        self.moves.append([])
        self.free_moves.append([])
        for source in predecessors:
            self.free_moves[source].append(len(self.moves) - 1)
        return len(self.moves) - 1

    def _chain(self, nodes: Iterable[tuple], state: int, flags: int) -> int:
        for opcode, value in list(nodes)[:: self._step]:
            state = self._node(opcode, value, state, flags)
        return state

    def _node(self, opcode: object, value: object, state: int, flags: int) -> int:
        """Add the NFA fragment for one parse tree node, starting at `state`, and return its end state."""
        if opcode is syntax.SUBPATTERN:
            _, added_flags, removed_flags, subpattern = value
            return self._chain(subpattern, state, flags & ~removed_flags | added_flags)
        if opcode is syntax.BRANCH:
            return self._state(
                *(self._chain(branch, self._state(state), flags) for branch in value[1])
            )
        if opcode is syntax.MAX_REPEAT:
            return self._repeat(*value, state, flags)
        newline = [] if flags & re.DOTALL else [(syntax.LITERAL, ord("\n"))]
        char_classes = {
            syntax.LITERAL: [(syntax.LITERAL, value)],
            syntax.NOT_LITERAL: [(syntax.NEGATE, None), (syntax.LITERAL, value)],
            syntax.ANY: [(syntax.NEGATE, None), *newline],
            syntax.IN: value,
        }
        if opcode not in char_classes:
            raise ValueError(f"an automaton cannot match {opcode}")
        target = self._state()
        self.moves[state].append((_byte_set(char_classes[opcode], flags), target))
        return target

    def _repeat(
        self,
        min_count: int,
        max_count: int,
        subpattern: Iterable[tuple],
        state: int,
        flags: int,
    ) -> int:
        for _ in range(min_count):
            state = self._chain(subpattern, state, flags)
        end_states = [self._state(state)]
        if max_count == syntax.MAXREPEAT:
            self.free_moves[self._chain(subpattern, end_states[0], flags)].append(
                end_states[0]
            )
        else:
            for _ in range(max_count - min_count):
                end_states.append(self._chain(subpattern, end_states[-1], flags))
        return self._state(*end_states)

    def closure(self, states: Iterable[int]) -> frozenset[int]:
        visited, stack = set(), list(states)
        while stack:
            if (state := stack.pop()) not in visited:
                visited.add(state)
                stack += self.free_moves[state]
        return frozenset(visited)


def _nfa_to_dfa(
    nfa: _NFA, representatives: Sequence[int], anywhere: bool
) -> tuple[np.ndarray, ...]:
    """Build the transition and accept tables by subset construction, using one byte per equivalence class."""
    start = nfa.closure([0])
    state_ids = {start: 0}
    subsets = [start]
    table = []
    for subset in subsets:
        transitions = [
            transition for state in subset for transition in nfa.moves[state]
        ]
        for byte in representatives:
            target = nfa.closure(
                state for members, state in transitions if byte in members
            )
            target = target | start if anywhere else target
            if state_ids.setdefault(target, len(subsets)) == len(subsets):
                subsets.append(target)
            table.append(state_ids[target])
        if len(subsets) > MAX_STATES:
            raise ValueError(
                "too many states: replace counted repeats by + and check the length afterwards"
            )
    accepts = [[final in subset for final in nfa.finals] for subset in subsets]
    return np.reshape(table, (len(subsets), -1)), np.array(accepts, bool)


def _minimise_dfa(
    table: np.ndarray, accepts: np.ndarray
) -> tuple[np.ndarray, np.ndarray, int]:
    """Apply Moore's algorithm: partition states by accepted patterns, then refine by transitions until stable."""
    signatures = np.column_stack([np.zeros(len(table), int), accepts])
    num_blocks = 0
    while True:
        _, representatives, blocks = np.unique(
            signatures, axis=0, return_index=True, return_inverse=True
        )
        if len(representatives) == num_blocks:
            return (
                blocks[table[representatives]],
                accepts[representatives],
                int(blocks[0]),
            )
        signatures = np.column_stack([blocks, blocks[table]])
        num_blocks = len(representatives)


@dataclass(frozen=True)
class Automaton:
    """A DFA where `table[state, byte]` is the next state and `accepts[state, pattern]` marks a complete match."""

    table: np.ndarray
    accepts: np.ndarray
    start: int

    @classmethod
    def compile(
        cls, patterns: Sequence[str], anywhere: bool = False, backward: bool = False
    ) -> Automaton:
        """Compile all patterns into a single minimal DFA.

        Args:
            anywhere: Whether a match may start at any input byte instead of only the first one read.
            backward: Whether bytes are read from last to first.
        """
        nfa = _NFA(patterns, backward)
        byte_sets = {_ALL_BYTES} | {
            members for transitions in nfa.moves for members, _ in transitions
        }
        membership = [[byte in members for members in byte_sets] for byte in range(256)]
        _, representatives, byte_classes = np.unique(
            membership, axis=0, return_index=True, return_inverse=True
        )
        table, accepts, start = _minimise_dfa(
            *_nfa_to_dfa(nfa, representatives.tolist(), anywhere)
        )
        return cls(
            np.ascontiguousarray(table[:, byte_classes], np.int32), accepts, start
        )

    def states(self, data: np.ndarray) -> np.ndarray:
        """Return the DFA state after each byte.

        The input is split into lanes that run in lockstep, each speculatively from the start state.
        Each lane is then rerun from its actual initial state until the two runs converge, which
        takes a byte or two in typical text.
        """
        lanes = np.pad(data, (0, -len(data) % _LANE_BYTES)).reshape(-1, _LANE_BYTES)
        lane_states = np.empty(lanes.T.shape, np.int32)
        table = self.table.ravel()
        state = np.full(len(lanes), self.start, np.int32)
        for step, column in enumerate(np.ascontiguousarray(lanes.T)):
            lane_states[step] = state = table.take(state << 8 | column)
        states = lane_states.T.ravel()[: len(data)].copy()

        table_view = memoryview(table)
        data_view = memoryview(lanes.ravel())
        states_view = memoryview(states)
        for lane_start in range(_LANE_BYTES, len(data), _LANE_BYTES):
            for pos in range(lane_start, min(lane_start + _LANE_BYTES, len(data))):
                actual_state = table_view[states_view[pos - 1] << 8 | data_view[pos]]
                if actual_state == states_view[pos]:
                    break
                states_view[pos] = actual_state
        return states
