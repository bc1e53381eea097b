"""Byte-pair merging with a heap over a linked list of symbols."""

from __future__ import annotations

from collections.abc import Mapping
from heapq import heapify, heappop, heappush
from operator import add
from typing import AnyStr


def merge_pairs(symbols: list[AnyStr | None], ranks: Mapping[AnyStr, float]) -> int:
    """Merge adjacent symbols in place, lowest rank first, and return the number of merges.

    A merge leaves the joined symbol at the left place and ``None`` at the
    right one. Among pairs of equal rank the leftmost goes first. The work for
    ``n`` symbols is of order ``n log n``, so one very long word stays cheap.
    """
    n, rank_of = len(symbols), ranks.get
    heap = [
        (rank, i, joined)
        for i, joined in enumerate(map(add, symbols, symbols[1:]))
        if (rank := rank_of(joined)) is not None
    ]
    if not heap:
        return 0
    heapify(heap)
    after, before = list(range(1, n + 1)), list(range(-1, n - 1))
    merges = 0
    while heap:
        _, i, joined = heappop(heap)
        left, j = symbols[i], after[i]
        # A pair is out of date once either side was merged into something else.
        if left is None or j >= n or len(left) + len(symbols[j]) != len(joined):
            continue
        symbols[i], symbols[j] = joined, None
        merges += 1
        after[i] = k = after[j]
        if k < n:
            before[k] = i
            pair = joined + symbols[k]
            if (rank := rank_of(pair)) is not None:
                heappush(heap, (rank, i, pair))
        if (h := before[i]) >= 0:
            pair = symbols[h] + joined
            if (rank := rank_of(pair)) is not None:
                heappush(heap, (rank, h, pair))
    return merges
