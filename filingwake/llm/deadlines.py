"""Earliest-deadline-first (EDF) scheduling of single-slot blocks, partitioned into time spans.

Sources with equal weight form a `tier`, and their blocks with the same index share a release time and deadline.
These blocks are run-length encoded as one row, a run, covering `count` tier members starting at member `first`.
A long tail of small sources therefore takes only a few rows, regardless of the number of sources.

The first pass schedules each span using only the runs released in it. Blocks that overflow would also overflow
with more contention. The remaining blocks compete with the backlog from earlier spans in deadline order. This
determines each block's span, and a second pass assigns the same slots as a single global EDF pass would.

A run that is due within its release span stays there. Only the other runs, at most one per tier and span,
stream through the single task that carries runs over between spans; span length grows with the number of tiers.
"""

import heapq
from collections.abc import Iterable, Iterator
from itertools import groupby
from math import ceil
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from filingwake.llm.staging import Workspace, get_shuffle_partitions

MIN_SPAN_SLOTS = 2**10
MAX_SPAN_SLOTS = 2**20
MIN_SLOTS_PER_TIER = 16

_RUN_COLUMNS = ["tier", "block", "release", "deadline", "first", "count"]
_RUN_SCHEMA = "tier string, block long, release long, deadline long, first long, count long, span long"
_PRIORITY_ORDER = [
    ("deadline", "ascending"),
    ("tier", "ascending"),
    ("first", "ascending"),
]


def assign_slots(
    runs: DataFrame, n_tiers: int, horizon: int, workspace: Workspace
) -> DataFrame:
    """Assign a `slot` to each (`tier`, `member`, `block`), keeping its `release` and `deadline`.

    All runs must be released before `horizon`, and their deadlines must be feasible.
    """
    slots_per_task = ceil(horizon / get_shuffle_partitions(runs.sparkSession))
    span_slots = min(
        max(slots_per_task, MIN_SPAN_SLOTS, MIN_SLOTS_PER_TIER * n_tiers),
        MAX_SPAN_SLOTS,
    )
    by_release_span = runs.select(
        *_RUN_COLUMNS, expr(f"release div {span_slots} as span")
    ).groupBy("span")
    tentative_df = by_release_span.applyInArrow(
        lambda span_runs: try_span(span_runs, span_slots),
        f"{_RUN_SCHEMA}, fitted long, settled boolean, room long",
    )
    tentative_df = workspace.stage(tentative_df)
    unsettled_df = (
        tentative_df.where("not settled").repartition(1).sortWithinPartitions("span")
    )
    carried_over_df = unsettled_df.mapInArrow(
        lambda batches: carry_over_runs(batches, span_slots), _RUN_SCHEMA
    )
    by_assigned_span = (
        tentative_df.where("settled")
        .select(*_RUN_COLUMNS, "span")
        .union(carried_over_df)
        .groupBy("span")
    )
    scheduled_df = by_assigned_span.applyInArrow(
        lambda span_runs: serve(span_runs, span_slots), f"{_RUN_SCHEMA}, slot long"
    )
    blocks_df = scheduled_df.selectExpr("*", "explode(sequence(0L, count - 1)) as step")
    return workspace.stage(
        blocks_df.selectExpr(
            *_RUN_COLUMNS[:4], "first + step as member", "slot + step as slot"
        )
    )


def serve(runs: pa.Table, span_slots: int) -> pa.Table:
    """Schedule the runs of one `span`, splitting them at preemption points and adding each one's starting `slot`."""
    runs = runs.sort_by(_PRIORITY_ORDER)
    row_indices, block_offsets, counts, start_slots = _schedule_span(runs, span_slots)
    return _trim_runs(runs.take(row_indices), block_offsets, counts).append_column(
        "slot", pa.array(start_slots)
    )


def try_span(runs: pa.Table, span_slots: int) -> pa.Table:
    """Schedule a span in isolation, adding `fitted` block counts, a `settled` flag and `room` (slots left by settled runs)."""
    runs = runs.sort_by(_PRIORITY_ORDER)
    row_indices, _, counts, _ = _schedule_span(runs, span_slots)
    is_settled = (
        runs["deadline"].to_numpy() <= (runs["span"][0].as_py() + 1) * span_slots
    )
    # Always leave one run unsettled so that `carry_over_runs` receives the span's remaining capacity.
    is_settled[-1] = False
    capacity = np.full(
        len(runs), span_slots - runs["count"].to_numpy()[is_settled].sum()
    )
    tentative = runs.append_column(
        "fitted", pa.array(np.bincount(row_indices, counts, len(runs)).astype(np.int64))
    )
    return tentative.append_column("settled", pa.array(is_settled)).append_column(
        "room", pa.array(capacity)
    )


def carry_over_runs(
    batches: Iterable[pa.RecordBatch], span_slots: int
) -> Iterator[pa.RecordBatch]:
    """Allocate unsettled runs to spans, splitting them and carrying overflow forward. Input must be sorted by `span`."""
    span_groups = _group_by_span(batches)
    next_group = next(span_groups, None)
    backlog = []
    span = 0
    while next_group or sum(map(len, backlog)):
        capacity, overflow = span_slots, []
        if next_group and next_group[0] == span:
            tentative = next_group[1]
            next_group = next(span_groups, None)
            fitted, *overflow = _split_runs(
                tentative.select(_RUN_COLUMNS), tentative["fitted"].to_numpy()
            )
            capacity = tentative["room"][0].as_py()
            backlog = [*backlog, fitted]
        if backlog:
            candidates = pa.concat_tables(backlog).sort_by(_PRIORITY_ORDER)
            counts = candidates["count"].to_numpy()
            scheduled, deferred = _split_runs(
                candidates, np.clip(capacity - (counts.cumsum() - counts), 0, counts)
            )
            yield from scheduled.append_column(
                "span", pa.array(np.full(len(scheduled), span))
            ).to_batches()
            backlog = [deferred, *overflow]
        span += 1


def _schedule_span(runs: pa.Table, span_slots: int) -> np.ndarray:
    """Schedule priority-sorted runs, returning each time slice's row index, block offset, block count and start slot."""
    slot = runs["span"][0].as_py() * span_slots
    span_end = slot + span_slots
    releases = runs["release"].to_pylist()
    counts = runs["count"].to_pylist()
    unreleased = sorted(range(len(runs)), key=releases.__getitem__, reverse=True)
    ready_heap = []
    n_scheduled, time_slices = [0] * len(runs), []
    while slot < span_end:
        while unreleased and releases[unreleased[-1]] <= slot:
            heapq.heappush(ready_heap, unreleased.pop())
        slice_end = releases[unreleased[-1]] if unreleased else span_end
        if ready_heap:
            row = ready_heap[0]
            slice_end = min(slice_end, slot + counts[row] - n_scheduled[row])
            time_slices += [row, n_scheduled[row], slice_end - slot, slot]
            n_scheduled[row] += slice_end - slot
            if n_scheduled[row] == counts[row]:
                heapq.heappop(ready_heap)
        slot = slice_end
    return np.array(time_slices, np.int64).reshape(-1, 4).T.copy()


def _trim_runs(runs: pa.Table, offset: np.ndarray | int, count: np.ndarray) -> pa.Table:
    """Trim each run to `count` blocks starting at `offset`, dropping empty runs."""
    columns = dict(zip(runs.column_names, runs.columns, strict=True))
    return pa.table(
        columns | {"first": runs["first"].to_numpy() + offset, "count": count}
    ).filter(count > 0)


def _split_runs(runs: pa.Table, split_at: np.ndarray) -> tuple[pa.Table, pa.Table]:
    return _trim_runs(runs, 0, split_at), _trim_runs(
        runs, split_at, runs["count"].to_numpy() - split_at
    )


def _group_by_span(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[int, pa.Table]]:
    span_slices = (
        (int(span), batch.slice(start, count))
        for batch in batches
        for span, start, count in zip(
            *np.unique(batch["span"], return_index=True, return_counts=True),
            strict=True,
        )
    )
    for span, group in groupby(span_slices, itemgetter(0)):
        yield span, pa.Table.from_batches([batch_slice for _, batch_slice in group])
