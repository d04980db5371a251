"""Distributed earliest-deadline-first scheduling of weighted sources.

Sources of equal weight have the same release times and deadlines, so they can form a group (the
``team`` column) whose members are scheduled round-robin. The scheduler state is then one counter
per group: the number of slots allocated to it. Integer weights that sum to ``n`` need fewer than
``sqrt(2 * n)`` groups, regardless of the number of sources.

The slots are partitioned into ranges. A first pass simulates each range assuming no backlog at its
start. Backlogged blocks are eligible for any slot in the range, so they fill its idle slots and
then displace the blocks with the latest deadlines. This gives the exact state at every range
boundary, from which a second pass schedules each range.
"""

import heapq
from collections.abc import Iterator, Sequence
from itertools import batched
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from quotemill.session import get_shuffle_partitions

_SCHEDULE_COLUMNS = ("team", "member", "block", "release", "deadline", "slot")
_BATCH_SLOTS = 2**13


class SourceGroup(NamedTuple):
    """A group of ``size`` sources, each with the integer weight ``share``."""

    share: int
    size: int


def build_schedule(
    spark: SparkSession, groups: Sequence[SourceGroup], num_slots: int
) -> DataFrame:
    """Compute `turns` for the first ``num_slots`` slots. The result is independent of task count."""
    num_tasks = max(1, min(num_slots // _BATCH_SLOTS, get_shuffle_partitions(spark)))
    bounds = [num_slots * task // num_tasks for task in range(num_tasks + 1)]

    def estimate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for task in batch["id"].to_pylist():
                state = estimate_end_state(groups, bounds[task], bounds[task + 1])
                yield pa.record_batch({"id": [task], "served": [state]})

    def schedule_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for task, state in zip(batch["id"].to_pylist(), batch["served"]):
                assignments = turns(
                    groups, state.as_py(), bounds[task], bounds[task + 1]
                )
                for rows in batched(assignments, _BATCH_SLOTS):
                    yield pa.record_batch(dict(zip(_SCHEDULE_COLUMNS, zip(*rows))))

    states = [np.zeros(len(groups), np.int64)]
    estimates = spark.range(0, num_tasks - 1, 1, num_tasks).mapInArrow(
        estimate, "id long, served array<long>"
    )
    for end, estimated in zip(bounds[1:], estimates.toArrow().sort_by("id")["served"]):
        states.append(
            np.array(
                resolve_end_state(groups, states[-1].tolist(), estimated.as_py(), end)
            )
        )
    start_states = spark.createDataFrame(
        pa.table({"id": range(num_tasks), "served": states})
    )
    schema = ", ".join(f"{name} long" for name in _SCHEDULE_COLUMNS)
    return start_states.repartitionByRange(num_tasks, "id").mapInArrow(
        schedule_partition, schema
    )


def turns(
    groups: Sequence[SourceGroup], state: list[int], start: int, end: int
) -> Iterator[tuple[int, ...]]:
    """Yield (group, member, block, release, deadline, slot) assignments from ``start`` to ``end``.

    Deadline ties go to the first group. ``state`` holds the number of slots allocated to each group
    at ``start`` and is updated in place.
    """
    period = schedule_period(groups)
    ready = []
    pending = sorted(
        (state[group] // size * period // share, group)
        for group, (share, size) in enumerate(groups)
    )
    for slot in range(start, end):
        while pending and pending[0][0] <= slot:
            release, group = heapq.heappop(pending)
            share, size = groups[group]
            heapq.heappush(
                ready, (deadline(state[group] // size, share, period), group, release)
            )
        if not ready:
            continue
        block_deadline, group, release = ready[0]
        share, size = groups[group]
        block, member = divmod(state[group], size)
        state[group] += 1
        if member == size - 1:
            heapq.heappop(ready)
            heapq.heappush(pending, ((block + 1) * period // share, group))
        yield group, member, block, release, block_deadline, slot


def estimate_end_state(
    groups: Sequence[SourceGroup], start: int, end: int
) -> list[int]:
    """Estimate the state at ``end``, assuming no backlog of blocks released before ``start``."""
    period = schedule_period(groups)
    state = [-(-start * share // period) * size for share, size in groups]
    for _ in turns(groups, state, start, end):
        pass
    return state


def resolve_end_state(
    groups: Sequence[SourceGroup],
    start_state: Sequence[int],
    estimate: Sequence[int],
    end: int,
) -> list[int]:
    """Return the exact state at ``end`` from a range's start state and `estimate_end_state`."""
    period = schedule_period(groups)
    state = list(estimate)
    excess = sum(estimate) - end
    blocks = [end * share // period for share, _ in groups]
    deadlines = [
        deadline(block, share, period) for block, (share, _) in zip(blocks, groups)
    ]
    for i in reversed(sorted(range(len(groups)), key=deadlines.__getitem__)):
        state[i] = max(estimate[i] - excess, start_state[i], blocks[i] * groups[i].size)
        excess -= estimate[i] - state[i]
    return state


def schedule_period(groups: Sequence[SourceGroup]) -> int:
    """Return the sum of all weights: the number of slots after which the schedule repeats."""
    return sum(share * size for share, size in groups)


def deadline(block: int, share: int, period: int) -> int:
    """Return the slot before which a source's ``block`` must be scheduled."""
    return -(-(block + 1) * period // share)
