"""Throttle events so that those retained for a symbol are at least `pause` apart.

A hot symbol, one with too many events for a single task, is partitioned into buckets (lanes) by phase,
the time modulo `pause`. When events are dense, the next retained event comes only slightly more than `pause`
later, so it usually falls in the same lane. Each lane can therefore compute these runs independently. A run
can only start at the lane's first event of a period, so only the runs from those events need to be chained
across lanes, regardless of how many events lie between them.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from quotewright import settings
from quotewright.functions.columns import aggregate, extend, project
from quotewright.operators import measures
from quotewright.operators.joins import LookupTable, AsOfInput, as_of_join
from quotewright.operators.series import Series
from quotewright.session import pickle_module_by_value
from quotewright.sources.scratch import materialise

pickle_module_by_value(__name__)

_EVENT_KEY = ("symbol", "at")
_TIMES_SCHEMA = "symbol string, at bigint"
_RUNS_SCHEMA = f"{_TIMES_SCHEMA}, event bigint"


def throttle(events: DataFrame, pause: int) -> DataFrame:
    """Retain each symbol's first event, then each event at least `pause` after the last retained one.

    `events` must have `symbol`, an integer `at`, and an `event` of any orderable type. Ties on `at`
    go to the smallest `event`. The result adds `kept_no`, a 1-based sequence number per symbol.
    """
    if pause < 1:
        raise ValueError("the pause must be positive")
    events = materialise(project(events, *_EVENT_KEY, "event"))
    next_allowed_expr = f"at + {pause}"
    if not (hot_symbols := _find_hot_symbols(events)):
        return _throttle_by_fold(events, next_allowed_expr)
    hot_events = hot_symbols.join(events, "left_semi")
    # At most one event is retained per `pause`, so the time range bounds the size of these series.
    times = (
        Series.bounded(_select_event_times(hot_events, pause), ["symbol"], ["at"])
        .running(kept_no=measures.count())
        .rows()
    )
    retained = aggregate(
        LookupTable(times, _EVENT_KEY).join(hot_events),
        [*_EVENT_KEY, "kept_no"],
        event="min(event)",
    )
    return _throttle_by_fold(
        hot_symbols.join(events, "left_anti"), next_allowed_expr
    ).unionByName(retained)


def _find_hot_symbols(events: DataFrame) -> LookupTable | None:
    """Return the symbols with too many events for one task, or None if there are none."""
    symbol_stats = aggregate(
        events, ["symbol"], _events="count(*)", _first="min(at)", _last="max(at)"
    )
    hot_symbols = LookupTable(
        symbol_stats.filter(f"_events > {settings.FOLD_ROWS.of(events.sparkSession)}"),
        ["symbol"],
    )
    return hot_symbols if hot_symbols.size_bytes else None


def _throttle_by_fold(events: DataFrame, next_allowed_expr: str) -> DataFrame:
    """Throttle by folding over a sorted array of each symbol's events. Callers must exclude hot symbols."""
    event_arrays = aggregate(
        events,
        ["symbol"],
        events=f"sort_array(collect_list(struct(at, event, {next_allowed_expr} AS due)))",
    )
    merge_expr = (
        "IF(next.at >= element_at(kept, -1).due, concat(kept, array(next)), kept)"
    )
    retained = project(
        event_arrays,
        "symbol",
        f"posexplode(aggregate(events, slice(events, 1, 1), (kept, next) -> {merge_expr}))",
    )
    return project(retained, "symbol", "col.at", "col.event", kept_no="pos + 1L")


def _select_event_times(events: DataFrame, pause: int) -> DataFrame:
    """Return the `symbol` and `at` of the events to retain, using two passes over the lanes."""
    times = materialise(
        project(events, "symbol", at="bigint(at)", phase=f"pmod(at, {pause})")
    )
    lanes = Series.split(times, ["symbol"], ["phase"])
    runs = lanes.frame.groupBy(*lanes.task_keys).applyInArrow(
        lambda lane: _summarise_runs(lane, pause), _RUNS_SCHEMA
    )
    run_starts = LookupTable(
        project(_chain(materialise(runs), pause), *_EVENT_KEY, entered="true"),
        _EVENT_KEY,
    )
    flagged_lanes = run_starts.join(lanes.frame, "left").groupBy(*lanes.task_keys)
    return materialise(
        flagged_lanes.applyInArrow(
            lambda lane: _expand_runs(lane, pause), _TIMES_SCHEMA
        )
    )


def _find_successors(times: np.ndarray, pause: int) -> np.ndarray:
    """Return the next retained index for each of a lane's sorted times, or its own index at the end of a run."""
    next_indices = np.minimum(np.searchsorted(times, times + pause), len(times) - 1)
    continues_run = (times[next_indices] >= times + pause) & (
        times[next_indices] // pause == times // pause + 1
    )
    return np.where(continues_run, next_indices, np.arange(len(times)))


def _summarise_runs(lane: pa.Table, pause: int) -> pa.Table:
    """Return the lane's first time in each period as `at`, and the end time of the run it starts as `event`."""
    times = np.sort(lane["at"].to_numpy())
    run_ends = _find_successors(times, pause)
    while (run_ends[run_ends] != run_ends).any():
        run_ends = run_ends[run_ends]
    run_starts = np.unique(times // pause, return_index=True)[1]
    return pa.table(
        {
            "symbol": lane["symbol"][: len(run_starts)],
            "at": times[run_starts],
            "event": times[run_ends[run_starts]],
        }
    )


def _expand_runs(lane: pa.Table, pause: int) -> pa.Table:
    """Return every time in the runs that start at rows flagged as `entered`."""
    times = np.sort(lane["at"].to_numpy())
    pointers = _find_successors(times, pause)
    retained = np.unique(
        np.searchsorted(times, lane["at"].filter(lane["entered"]).to_numpy())
    )
    while len(reachable := np.union1d(retained, pointers[retained])) > len(retained):
        retained, pointers = reachable, pointers[pointers]
    return pa.table({"symbol": lane["symbol"][: len(retained)], "at": times[retained]})


def _chain(runs: DataFrame, pause: int) -> DataFrame:
    """Select each symbol's first run, then each run starting at least `pause` after the last selected one ends."""
    next_allowed_expr = f"event + {pause}"
    if not (hot_symbols := _find_hot_symbols(runs)):
        return _throttle_by_fold(runs, next_allowed_expr)
    [(max_steps,)] = hot_symbols.table.selectExpr(
        f"max(least((_last - _first) DIV {pause}, _events))"
    ).collect()
    starts = project(hot_symbols.table, "symbol", at="_first", kept_no="1L")
    hot_runs = _throttle_by_pointer_doubling(
        hot_symbols.join(runs, "left_semi"), starts, next_allowed_expr, max_steps
    )
    return _throttle_by_fold(
        hot_symbols.join(runs, "left_anti"), next_allowed_expr
    ).unionByName(hot_runs)


def _throttle_by_pointer_doubling(
    events: DataFrame, starts: DataFrame, next_allowed_expr: str, max_steps: int
) -> DataFrame:
    """Follow the chain from each start by pointer doubling, for symbols too large for one task.

    Every event points to the one that would be retained after it. Each iteration extends the known
    part of the chain along the pointers, then doubles the distance they span.
    """
    left = AsOfInput(events, f"-({next_allowed_expr})", "at")
    right = AsOfInput(events, "-at", "0")
    pointers = as_of_join(left, right, ["symbol"], target=measures.least("at")).drop(
        "event"
    )
    retained = starts
    for iteration in range(max_steps.bit_length()):
        pointer_lookup = LookupTable(pointers.filter("target IS NOT NULL"), _EVENT_KEY)
        reachable = project(
            pointer_lookup.join(retained),
            "symbol",
            at="target",
            kept_no=f"kept_no + {1 << iteration}",
        )
        retained = materialise(retained.unionByName(reachable).hint("rebalance"))
        first_hop = project(pointer_lookup.table, "symbol", origin="at", at="target")
        pointers = extend(pointer_lookup.join(first_hop), at="origin").drop("origin")
    return LookupTable(retained, _EVENT_KEY).join(events)
