"""Compile multiple regular expressions into a minimal byte-level deterministic automaton (DFA).

Patterns must be ASCII and may use character classes, escapes, groups, ``|``, greedy quantifiers and
a leading ``(?i)`` to ignore case. Anchors, lookarounds and backreferences are rejected.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property, reduce
from operator import or_
from typing import NamedTuple

import numpy as np

from scorewright.errors import InputError

# This byte never occurs in valid UTF-8 and no pattern matches it, so it is a safe delimiter.
SEPARATOR = b"\xff"
MAX_STATES = 50_000
MAX_PATTERNS = 63

_TOKEN = re.compile(
    r"\[\^?\]?(?:\\.|[^]\\])*\]|\\x..|\\.|\{\d+(?:,\d*)?\}|\(\?:|.", re.DOTALL
)
_UNSUPPORTED = re.compile(r"[$^*+?]|\{.*|\\[AZbB0-9]")
_REPEATS = {"?": "{0,1}", "*": "{0,}", "+": "{1,}"}
_LANE_BYTES = 1024


@dataclass(frozen=True)
class Automaton:
    """A table-driven DFA. State 0 is the start state; bit i of ``accepts`` represents pattern i."""

    byte_class: bytes
    transitions: np.ndarray
    accepts: np.ndarray

    def states(self, data: bytes) -> np.ndarray:
        """Return the DFA state after each byte of ``data``.

        The input is split into lanes for a vectorized scan, each speculatively starting in state 0.
        Each lane is then rescanned from its actual start state until the two scans converge.
        """
        num_lanes = -(-len(data) // _LANE_BYTES)
        classes = data.ljust(num_lanes * _LANE_BYTES, SEPARATOR).translate(
            self.byte_class
        )
        steps = (
            np.frombuffer(classes, np.uint8).reshape(num_lanes, _LANE_BYTES).T.copy()
        )
        lane_states = np.empty(steps.shape, np.uint16)
        current = np.zeros(num_lanes, np.intp)
        table = self.transitions.ravel()
        num_classes = self.transitions.shape[1]
        for step, step_classes in enumerate(steps):
            lane_states[step] = current = table.take(
                current * num_classes + step_classes
            )

        states, rows = lane_states.T.flatten(), self._rows
        view = memoryview(states)
        for lane_start in range(_LANE_BYTES, len(data), _LANE_BYTES):
            for offset in range(lane_start, len(data)):
                actual_state = rows[view[offset - 1]][classes[offset]]
                if actual_state == view[offset]:
                    break
                view[offset] = actual_state
        return states[: len(data)]

    def longest_match(self, data: bytes, start: int) -> tuple[int, int]:
        """Return the end offset and pattern bitmask of the longest match at ``start``."""
        rows = self._rows
        accepts = self._accepts
        dead_states = self._dead
        state = 0
        match = (start, 0)
        for offset in range(start, len(data)):
            state = rows[state][self.byte_class[data[offset]]]
            if accepts[state]:
                match = (offset + 1, accepts[state])
            elif state in dead_states:
                break
        return match

    @cached_property
    def _rows(self) -> list[list[int]]:
        return self.transitions.tolist()

    @cached_property
    def _accepts(self) -> list[int]:
        return self.accepts.tolist()

    @cached_property
    def _dead(self) -> set[int]:
        return {state for state, row in enumerate(self._rows) if set(row) == {state}}


def build_matcher(patterns: Sequence[str]) -> Automaton:
    """Build an anchored DFA that accepts when the bytes consumed so far match a pattern."""
    return _minimise(
        _determinise(_GlushkovNfa(patterns, backwards=False), anywhere=False)
    )


def build_reverse_matcher(patterns: Sequence[str]) -> Automaton:
    """Build an unanchored DFA over reversed input that accepts wherever a match starts."""
    return _minimise(
        _determinise(_GlushkovNfa(patterns, backwards=True), anywhere=True)
    )


class _NfaFragment(NamedTuple):
    """A subexpression's first and last position sets, and whether it matches the empty string."""

    optional: bool = True
    first: int = 0
    last: int = 0


class _GlushkovNfa:
    """A Glushkov NFA with one state per literal or character class. State sets are bitmasks."""

    def __init__(self, patterns: Sequence[str], backwards: bool):
        if len(patterns) > MAX_PATTERNS:
            raise InputError(f"an automaton holds at most {MAX_PATTERNS} patterns")
        self.follow = [0]
        self.reading = [0] * 256
        self.finals = []
        self._backwards = backwards
        for pattern in patterns:
            try:
                self._flags = re.compile(pattern.encode("ascii")).flags
            except (re.error, UnicodeError) as error:
                raise InputError(f"bad pattern {pattern!r}: {error}") from error
            self._tokens = [*_TOKEN.findall(pattern.removeprefix("(?i)")), ")"]
            root, _ = self._group(0)
            if root.optional:
                raise InputError(f"pattern {pattern!r} matches the empty text")
            self.follow[0] |= root.first
            self.finals.append(root.last)

    def _group(self, index: int) -> tuple[_NfaFragment, int]:
        """Parse alternatives up to the closing ``)``; return the fragment and next token index."""
        branches = [_NfaFragment()]
        while self._tokens[index] != ")":
            if self._tokens[index] == "|":
                branches, index = [*branches, _NfaFragment()], index + 1
            else:
                fragment, index = self._repetition(index)
                branches[-1] = self._then(branches[-1], fragment)
        return (
            _NfaFragment(*(reduce(or_, field) for field in zip(*branches))),
            index + 1,
        )

    def _repetition(self, index: int) -> tuple[_NfaFragment, int]:
        atom, next_index = self._atom(index)
        quantifier = _REPEATS.get(self._tokens[next_index], self._tokens[next_index])
        if not quantifier.endswith("}") or not quantifier.startswith("{"):
            return atom, next_index
        min_count, *rest = quantifier[1:-1].split(",")
        min_count = int(min_count)
        unbounded = rest == [""]
        count = max(min_count, 1) if unbounded else int(rest[0]) if rest else min_count
        fragment = _NfaFragment()
        for i in reversed(range(count)):
            atom_copy = self._atom(index)[0] if i else atom
            if unbounded and i == (0 if self._backwards else count - 1):
                self._connect(atom_copy.last, atom_copy.first)
            fragment = self._then(atom_copy, fragment)
            fragment = fragment._replace(optional=fragment.optional or i >= min_count)
        return fragment, next_index + 1

    def _atom(self, index: int) -> tuple[_NfaFragment, int]:
        token = self._tokens[index]
        if token in ("(", "(?:"):
            return self._group(index + 1)
        if _UNSUPPORTED.fullmatch(token):
            raise InputError(f"{token!r} is not supported at its place in a pattern")
        regex = re.compile(token.encode(), self._flags)
        position_bit = 1 << len(self.follow)
        self.follow.append(0)
        for byte in range(SEPARATOR[0]):
            if regex.fullmatch(bytes([byte])):
                self.reading[byte] |= position_bit
        return _NfaFragment(False, position_bit, position_bit), index + 1

    def _then(self, left: _NfaFragment, right: _NfaFragment) -> _NfaFragment:
        prefix, suffix = (right, left) if self._backwards else (left, right)
        self._connect(prefix.last, suffix.first)
        return _NfaFragment(
            prefix.optional and suffix.optional,
            prefix.first | (suffix.first if prefix.optional else 0),
            suffix.last | (prefix.last if suffix.optional else 0),
        )

    def _connect(self, sources: int, targets: int) -> None:
        for position in iter_set_bits(sources):
            self.follow[position] |= targets


def iter_set_bits(mask: int) -> Iterator[int]:
    """Yield the indices of the set bits in ``mask``, least significant first."""
    while mask:
        yield (mask & -mask).bit_length() - 1
        mask &= mask - 1


def _determinise(nfa: _GlushkovNfa, anywhere: bool) -> Automaton:
    """Convert an NFA to a DFA by subset construction over byte equivalence classes."""
    classes = list(dict.fromkeys(nfa.reading))
    subsets, state_ids, transitions = [1], {1: 0}, []
    for subset in subsets:
        reachable = reduce(
            or_, (nfa.follow[position] for position in iter_set_bits(subset)), 0
        )
        targets = [reachable & class_mask | anywhere for class_mask in classes]
        for target in targets:
            if state_ids.setdefault(target, len(subsets)) == len(subsets):
                subsets.append(target)
        if len(subsets) > MAX_STATES:
            raise InputError(
                "the patterns need too many states; shorten their counted repetitions"
            )
        transitions.append([state_ids[target] for target in targets])
    accepts = [
        sum(
            1 << pattern_id
            for pattern_id, final in enumerate(nfa.finals)
            if subset & final
        )
        for subset in subsets
    ]
    byte_class = bytes(map(classes.index, nfa.reading))
    return Automaton(
        byte_class, np.array(transitions, np.intp), np.array(accepts, np.int64)
    )


def _minimise(dfa: Automaton) -> Automaton:
    """Merge equivalent DFA states using Moore's partition refinement algorithm."""
    blocks, num_blocks = dfa.accepts, 0
    while True:
        ids = {}
        signatures = np.column_stack([blocks, blocks[dfa.transitions]])
        blocks = np.array(
            [ids.setdefault(row.tobytes(), len(ids)) for row in signatures]
        )
        if len(ids) == num_blocks:
            break
        num_blocks = len(ids)
    representatives = np.unique(blocks, return_index=True)[1]
    transitions = blocks[dfa.transitions[representatives]]
    return Automaton(dfa.byte_class, transitions, dfa.accepts[representatives])
