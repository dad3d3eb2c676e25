"""Labelled stretches of a text, and short forms of them that two runs can be compared by."""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Sequence

#: (kind, start, end) in code points, end exclusive.
Span = tuple[str, int, int]


def listed(spans: Iterable[Span], kinds: Sequence[str]) -> str:
    """``kind:start:end`` joined by commas, by start and then by the kind's place in ``kinds``."""
    order = {kind: i for i, kind in enumerate(kinds)}
    return ",".join(f"{k}:{a}:{b}" for k, a, b in sorted(spans, key=lambda s: (s[1], order[s[0]], s[2])))


def digest(spans: Iterable[Span], kinds: Sequence[str]) -> str:
    return hashlib.sha256(listed(spans, kinds).encode()).hexdigest()


def redacted(text: str, spans: Iterable[Span]) -> str:
    """The text with every stretch replaced by its kind in brackets; overlapping stretches count as one."""
    out, at = [], 0
    for kind, start, end in sorted(spans, key=lambda s: (s[1], -s[2])):
        if start >= at:
            out += [text[at:start], f"[{kind}]"]
        at = max(at, end)
    return "".join([*out, text[at:]])
