"""Byte-pair encoding (BPE) merges using a heap of candidate pairs over a linked list of symbols."""

from collections.abc import Iterable, Mapping
from heapq import heapify, heappop, heappush
from itertools import pairwise

PairRanks = Mapping[tuple[str, str], int]


def compute_merge_steps(
    symbols: Iterable[str], ranks: PairRanks
) -> list[tuple[int, int, int]]:
    """Merge the lowest-ranked adjacent pair, leftmost on ties, until no ranked pair remains.

    Each step is returned as its rank and the start offsets of its two symbols. Runs in
    ``O(n log n)`` for ``n`` symbols, so word length does not need to be limited.
    """
    # The trailing None sentinel also precedes the first symbol, via index -1.
    symbols = [*symbols, None]
    next_idx = list(range(1, len(symbols) + 1))
    prev_idx = list(range(-1, len(symbols) - 1))
    get_rank = ranks.get
    heap = [
        (rank, left, left + 1, left + 2)
        for left, rank in enumerate(map(get_rank, pairwise(symbols)))
        if rank is not None
    ]
    heapify(heap)
    steps = []
    while heap:
        rank, left, right, end = heappop(heap)
        if next_idx[left] != right or next_idx[right] != end:
            continue
        steps.append((rank, left, right))
        merged = symbols[left] = symbols[left] + symbols[right]
        next_idx[left], next_idx[right], prev_idx[end] = end, None, left
        if (rank := get_rank((symbols[prev_idx[left]], merged))) is not None:
            heappush(heap, (rank, prev_idx[left], left, end))
        if (rank := get_rank((merged, symbols[end]))) is not None:
            heappush(heap, (rank, left, end, next_idx[end]))
    return steps
