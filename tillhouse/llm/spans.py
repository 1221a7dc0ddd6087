"""Kinds and places of findings in a text, written as text."""

from __future__ import annotations

import hashlib
from bisect import bisect_left
from collections.abc import Iterable
from itertools import accumulate


def joined(spans: Iterable[tuple[str, int, int]]) -> str:
    """``kind:start:end`` of each span, joined by commas."""
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)


def digest(spans: Iterable[tuple[str, int, int]]) -> str:
    return hashlib.sha256(joined(spans).encode()).hexdigest()


def apart_from(found: list[tuple[str, int, int]], others: list[tuple[str, int, int]]) -> list[tuple[str, int, int]]:
    """Those of ``others`` that overlap nothing in ``found``."""
    taken = sorted((start, end) for _, start, end in found)
    starts, furthest = [start for start, _ in taken], [0, *accumulate((end for _, end in taken), max)]
    return [x for x in others if furthest[bisect_left(starts, x[2])] <= x[1]]
