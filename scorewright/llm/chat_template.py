"""Declarative chat templates that define each role's markers and the allowed turn order."""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

from scorewright.errors import InputError

START = "start"
INVALID = "invalid"

_CHAR_REFERENCE = re.compile(r"&#(\d+);")


class Segment(NamedTuple):
    """A span of formatted text, and whether it contributes to the training loss."""

    text: str
    loss: bool


@dataclass(frozen=True)
class Turn:
    """The markers around a role's text, with loss flags for the text and the closing marker."""

    opening: str
    closing: str
    loss: bool = False
    closing_loss: bool = False


@dataclass(frozen=True)
class ChatTemplate:
    """A finite-state machine that consumes roles and emits segments.

    ``transitions`` maps a state and a role to the next state, beginning at ``START``. An undefined
    transition leads permanently to ``INVALID``, but the turn is still rendered. A conversation is
    complete if it ends in one of ``final_states``. For a role missing from ``turns``, the role name
    and its text are delimited by the three fallback markers in ``other``.
    """

    begin: str
    turns: Mapping[str, Turn]
    transitions: Mapping[str, Mapping[str, str]]
    final_states: frozenset[str]
    other: tuple[str, str, str] = ("[ROLE]", "[SAYS]", "[/ROLE]")

    def __post_init__(self):
        edges = [
            edge for allowed in self.transitions.values() for edge in allowed.items()
        ]
        if START not in self.transitions or INVALID in self.transitions:
            raise InputError(
                f"transitions must leave {START!r} and must not leave {INVALID!r}"
            )
        if any(
            role not in self.turns or state not in self.transitions
            for role, state in edges
        ):
            raise InputError(
                "transitions name a role or a state that the template does not define"
            )
        if any(
            not marker or re.search(r"^[\d#;]|&", marker)
            for marker in self.control_strings
        ):
            raise InputError(
                "markers must not be blank, hold '&' or start with a digit, '#' or ';'"
            )
        openings = [turn.opening for turn in self.turns.values()] + [self.other[0]]
        if any(
            sum(marker.startswith(prefix) for marker in openings) > 1
            for prefix in openings
        ):
            raise InputError("no role's opening marker may begin with that of another")

    @cached_property
    def control_strings(self) -> frozenset[str]:
        """All markers, stripped of surrounding whitespace. These never appear in escaped text."""
        markers = [
            marker
            for turn in self.turns.values()
            for marker in (turn.opening, turn.closing)
        ]
        return frozenset(
            map(str.strip, [*markers, *self.other, *filter(None, [self.begin])])
        )

    def advance(self, state: str, role: str) -> str:
        """Return the next state after a turn by ``role``."""
        return self.transitions.get(state, {}).get(role, INVALID)

    def segments(self, role: str, text: str, is_first: bool) -> list[Segment]:
        """Render one turn as its opening marker, escaped text and closing marker."""
        turn = self.turns.get(role)
        if turn is None:
            turn = Turn(
                f"{self.other[0]}{self.escape(role)}{self.other[1]}", self.other[2]
            )
        return [
            Segment(self.begin * is_first + turn.opening, False),
            Segment(self.escape(text), turn.loss),
            Segment(turn.closing, turn.closing_loss),
        ]

    def parse(self, formatted: str) -> Iterator[tuple[str, str]]:
        """Yield the role and original text of each turn in a formatted string."""
        roles = list(self.turns)
        pos = len(self.begin) * formatted.startswith(self.begin)
        while pos < len(formatted):
            match = self._turn_finder.match(formatted, pos)
            if not match:
                raise InputError(f"no turn starts at character {pos}")
            is_known = match.lastindex <= len(roles)
            role = (
                roles[match.lastindex - 1]
                if is_known
                else self.unescape(match[len(roles) + 1])
            )
            yield role, self.unescape(match[match.lastindex])
            pos = match.end()

    def escape(self, text: str) -> str:
        """Replace the first character of each control string with a reference such as ``&#60;``.

        Also escapes the ``&`` of anything resembling a character reference, and the start of a
        partial control string that a closing marker could complete. All other text is unchanged.
        """
        return self._unsafe_finder.sub(lambda match: f"&#{ord(match[0])};", text)

    @staticmethod
    def unescape(text: str) -> str:
        """Restore the original text from the output of ``escape``."""
        return _CHAR_REFERENCE.sub(lambda match: chr(int(match[1])), text)

    @cached_property
    def _unsafe_finder(self) -> re.Pattern:
        closings = [turn.closing for turn in self.turns.values()] + list(self.other[1:])
        patterns = ["&(?=#)"]
        for control in sorted(self.control_strings):
            lookaheads = [re.escape(control[1:])]
            for split_pos in range(1, len(control)):
                tail = control[split_pos:]
                if any(
                    end.startswith(tail) or tail.startswith(end) for end in closings
                ):
                    lookaheads.append(re.escape(control[1:split_pos]) + r"\Z")
            patterns.append(f"{re.escape(control[0])}(?={'|'.join(lookaheads)})")
        return re.compile("|".join(patterns))

    @cached_property
    def _turn_finder(self) -> re.Pattern:
        formats = [(turn.opening, turn.closing) for turn in self.turns.values()] + [
            self.other
        ]
        return re.compile(
            "|".join("(.*?)".join(map(re.escape, fmt)) for fmt in formats), re.DOTALL
        )


# An optional system turn, then alternating user and assistant turns. Loss is on assistant text only.
INSTRUCT = ChatTemplate(
    begin="<s>",
    turns={
        "system": Turn("[SYS]", "[/SYS]"),
        "user": Turn("[INST]", "[/INST]"),
        "assistant": Turn("[REPLY]", "</s>", loss=True),
    },
    transitions={
        START: {"system": "instructed", "user": "asked"},
        "instructed": {"user": "asked"},
        "asked": {"assistant": "answered"},
        "answered": {"user": "asked"},
    },
    final_states=frozenset({"answered"}),
)
