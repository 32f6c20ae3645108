"""Spans of text: (start, kind, end) in code points, end exclusive; kind is a place in a tuple of names."""

from __future__ import annotations

import hashlib

Span = tuple[int, int, int]


def listed(spans: list[Span], kinds: tuple[str, ...]) -> str:
    """kind:start:end of each span, joined by commas, in the given order."""
    return ",".join([f"{kinds[kind]}:{start}:{end}" for start, kind, end in spans])


def digest(spans: list[Span], kinds: tuple[str, ...]) -> str:
    """Lower-case hex SHA-256 of the listed spans."""
    return hashlib.sha256(listed(spans, kinds).encode()).hexdigest()


def merged(spans: list[Span]) -> list[tuple[int, int]]:
    """Start and end of the union of sorted spans."""
    out: list[tuple[int, int]] = []
    for start, _, end in spans:
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out
