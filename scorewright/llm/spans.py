"""Utilities for half-open ``[start, end)`` text spans."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import AnyStr

Span = tuple[int, int]


def merge_spans(spans: Iterable[Span]) -> list[Span]:
    """Merge overlapping or adjacent spans and return them in sorted order."""
    merged = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(merged[-1][1], end))
        else:
            merged.append((start, end))
    return merged


def split_around_spans(text: AnyStr, spans: Iterable[Span]) -> Iterator[AnyStr]:
    """Yield the parts of ``text`` before, between and after sorted, non-overlapping ``spans``."""
    position = 0
    for start, end in spans:
        yield text[position:start]
        position = end
    yield text[position:]
