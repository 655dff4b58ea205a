"""Detect and redact credentials using a single automaton for all rules.

The combined automaton scans the input once in reverse to find the start offsets of each rule's
matches. Only the matches themselves are then rescanned forwards to find their end offsets.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from scorewright.llm import arrays, automaton, frames, tasks
from scorewright.llm.spans import merge_spans, split_around_spans


@dataclass(frozen=True)
class Rule:
    """A detection rule that finds non-overlapping, leftmost-longest matches of ``pattern``.

    If ``confirm`` is set, a match is reported only if it also matches that pattern. Put long counted
    repetitions in ``confirm`` to avoid state explosion in the combined automaton.
    """

    kind: str
    pattern: str
    confirm: str | None = None

    @classmethod
    def prefixed(cls, kind: str, prefix: str, char_class: str, min_length: int) -> Rule:
        """Build a rule for ``prefix`` followed by at least ``min_length`` characters of a class."""
        return cls(
            kind, f"{prefix}{char_class}+", f"{prefix}{char_class}{{{min_length},}}"
        )


# Password and token assignments, cloud access key ids, and long hexadecimal strings.
BASE_RULES = (
    Rule.prefixed(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?""",
        "[A-Za-z0-9+/_.=-]",
        6,
    ),
    Rule.prefixed("access", "AKIA", "[A-Z0-9]", 16),
    Rule("hex", "[0-9a-f]{24,}"),
)

# The base rules plus the published formats of other common credentials.
RULES = (
    *BASE_RULES,
    Rule(
        "private_key",
        r"-----BEGIN [A-Z ]*PRIVATE KEY-----([A-Za-z0-9+/=\s]*-----END [A-Z ]*PRIVATE KEY-----)?",
    ),
    Rule("jwt", r"eyJ[\w-]+\.eyJ[\w-]+\.[\w-]+"),
    Rule("url_password", r"://[\w.%+-]+:[\w.%+!$*~=-]+@"),
    Rule.prefixed("bearer", "Authorization: Bearer ", r"[\w.~+/=-]", 16),
    Rule.prefixed("github", "gh[pousr]_", "[A-Za-z0-9]", 36),
    Rule.prefixed("google", "AIza", r"[\w-]", 35),
    Rule.prefixed("slack", "xox[abprs]-", "[A-Za-z0-9-]", 10),
    Rule.prefixed("stripe", "[rs]k_live_", "[A-Za-z0-9]", 24),
)


class SecretScanner:
    """Column functions that detect and redact secrets in texts of any length.

    Each text is scanned independently, so duplicate rows and other columns do not affect the result.
    """

    def __init__(self, rules: Sequence[Rule] = RULES):
        self._kinds = [rule.kind for rule in rules]
        self._starts = automaton.build_reverse_matcher([rule.pattern for rule in rules])
        self._matchers = [
            automaton.build_matcher([r.pattern, r.confirm or r.pattern]) for r in rules
        ]

    def spans(self, text: str | Column) -> Column:
        """Return an array column of (kind, start, end) spans, ordered by start and then by rule.

        Offsets are in code points, and spans of different kinds may overlap. Null and empty texts
        produce an empty array.
        """
        return_type = "array<struct<kind:string,start:int,end:int>>"
        return tasks.column_function(frames.to_valid_text(text), self.find, return_type)

    def redact(self, text: str | Column, placeholder: str = "[SECRET]") -> Column:
        """Replace each contiguous run of secrets with ``placeholder``, preserving nulls."""

        def redact_batch(texts: pa.Array) -> list[str]:
            merged_spans = (
                merge_spans(span[1:] for span in spans) for spans in self.find(texts)
            )
            return [
                placeholder.join(split_around_spans(item.as_py(), row_spans))
                for item, row_spans in zip(texts, merged_spans)
            ]

        redacted = tasks.column_function(
            frames.to_valid_text(text), redact_batch, "string"
        )
        return frames.propagate_null(text, redacted)

    def find(self, texts: pa.Array) -> list[list[tuple[str, int, int]]]:
        """Return the (kind, start, end) spans for each text in a batch."""
        contents = texts.cast(pa.binary()).to_pylist()
        data = automaton.SEPARATOR.join(contents)
        rule_indices, starts, ends = (
            np.array(list(self._matches(data)), np.int64).reshape(-1, 3).T
        )
        offsets = arrays.offsets([len(content) + 1 for content in contents])
        row_indices = np.searchsorted(offsets, starts, "right") - 1

        continuation_offsets = np.flatnonzero(np.frombuffer(data, np.uint8) >> 6 == 2)
        byte_offsets = np.stack([offsets[row_indices], starts, ends])
        text_starts, starts, ends = byte_offsets - np.searchsorted(
            continuation_offsets, byte_offsets
        )
        matches = np.column_stack(
            [row_indices, rule_indices, starts - text_starts, ends - text_starts]
        )
        spans_by_row = [[] for _ in contents]
        for row_idx, rule_idx, *span in matches.tolist():
            spans_by_row[row_idx].append((self._kinds[rule_idx], *span))
        return spans_by_row

    def _matches(self, data: bytes) -> Iterator[tuple[int, int, int]]:
        states = self._starts.states(data[::-1])[::-1]
        starts = np.flatnonzero((self._starts.accepts != 0)[states])
        last_match_end = [0] * len(self._matchers)
        for start, rule_mask in zip(
            starts.tolist(), self._starts.accepts[states[starts]].tolist()
        ):
            for rule_idx in automaton.iter_set_bits(rule_mask):
                if start >= last_match_end[rule_idx]:
                    last_match_end[rule_idx], accept_mask = self._matchers[
                        rule_idx
                    ].longest_match(data, start)
                    if accept_mask == 0b11:
                        yield rule_idx, start, last_match_end[rule_idx]
