"""Trailing alerts, whose thresholds reset around the price of the previous alert (the anchor).

A quote's successor is the first later quote at or beyond its trigger levels. Successors are computed with
vectorised array operations, and the alerts are the chain of successors from the start of a series.

Hot series are also processed in parallel. Whatever a segment's initial anchor is, its first alert falls
on a new high or low of the segment, and that row determines all later alerts. Each segment is therefore
reduced to these candidate rows and their end states. Chaining them gives the anchor at every segment boundary.
"""

from collections.abc import Iterator
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotewright import settings
from quotewright.functions.columns import extend, latest_by_key, project
from quotewright.functions.numbers import to_micros, round_to_micros
from quotewright.operators.prices import TICK_COLUMNS, TICK_ORDER, valid_ticks
from quotewright.operators.series import SEGMENT, Series
from quotewright.operators.windows import Ordering
from quotewright.session import pickle_module_by_value
from quotewright.sources.scratch import materialise

pickle_module_by_value(__name__)

_TRIGGER_COLUMNS = ("_level", "_down", "_up")
_ANCHOR_COLUMNS = ("close_price", "_down", "_up")

# The anchor and cumulative alert count at the end of a segment.
_SEGMENT_STATE_SCHEMA = f"symbol string, {SEGMENT} int, close_price double, _down double, _up double, _alerts bigint"

# The end state of a segment whose first alert is the row at `_position`. `_alerts` counts only the later alerts.
_CANDIDATE_SCHEMA = f"{_SEGMENT_STATE_SCHEMA}, _position bigint, _level double"


def trailing_alerts(quotes: DataFrame, basis_points: int = 200) -> DataFrame:
    """Emit an alert and reset the anchor each time a symbol's close moves `basis_points` from its anchor."""
    if not 0 < basis_points < 10_000:
        raise ValueError("the move must lie between 0 and 10,000 basis points")
    series = Series.split(
        valid_ticks(quotes).filter(f"{round_to_micros('close_price')} > 0"),
        ["symbol"],
        TICK_ORDER,
    )
    series = series.extend(_level=round_to_micros("close_price"))
    series = series.extend(
        _down=_trigger_level_expr(-basis_points),
        _up=_trigger_level_expr(basis_points),
        _alerts="0L",
    )
    df = series.frame
    if series.segmented:
        # An anchor carried forward has a null timestamp, so it sorts first in the next segment.
        initial_states = extend(
            _compute_segment_end_states(series, basis_points),
            **{SEGMENT: f"{SEGMENT} + 1"},
        )
        df = df.unionByName(initial_states, allowMissingColumns=True)

    window = Ordering(series.task_keys, TICK_ORDER).over()
    df = extend(df, _opens=f"row_number() {window} = 1").sortWithinPartitions(
        *series.task_keys, *TICK_ORDER
    )
    anchors = extend(
        df.mapInArrow(_find_anchors, df.schema),
        anchor_price=f"lag(close_price) {window}",
        alert_no=f"max(_alerts) {window} + row_number() {window} - 1",
    )
    direction = "IF(close_price > anchor_price, 'up', 'down') AS direction"
    return project(
        anchors.filter("NOT _opens"),
        *TICK_COLUMNS,
        "anchor_price",
        direction,
        "alert_no",
    )


def _trigger_level_expr(basis_points: int) -> str:
    """Return SQL for the trigger level `basis_points` from a row's close.

    The level is exact to six decimals for closes below 1e9, and limited by double precision otherwise.
    """
    level_micros = f"bigint({to_micros('_level')})"
    abs_bps = abs(basis_points)
    move_micros = f"({level_micros} DIV 10000 * {abs_bps} + ({level_micros} % 10000 * {abs_bps} + 9999) DIV 10000)"
    sign = "+" if basis_points > 0 else "-"
    return f"IF(_level < 1e9, ({level_micros} {sign} {move_micros}) / 1e6, _level * (1 {sign} {abs_bps / 10_000 - 4e-16!r}D))"


def _compute_segment_end_states(series: Series, basis_points: int) -> DataFrame:
    """Compute the end state of each hot segment by chaining candidate rows in batches of bounded size.

    One batch is usually enough. More are needed only when a price drifts one way through very many levels.
    """
    keys = list(series.task_keys)
    candidates = (
        series.hot_rows()
        .groupBy(*keys)
        .applyInArrow(
            lambda rows: _find_first_alert_candidates(rows, basis_points),
            _CANDIDATE_SCHEMA,
        )
    )
    candidates = materialise(candidates)
    preceding_count = (
        f"sum(count) OVER (PARTITION BY symbol ORDER BY {SEGMENT}) - count"
    )
    batch_size = settings.FOLD_ROWS.of(candidates.sparkSession)
    segment_batches = materialise(
        project(
            candidates.groupBy(*keys).count(),
            *keys,
            _leg=f"({preceding_count}) DIV {batch_size}",
        )
    )

    end_states = [candidates.drop("_position", "_level").limit(0)]
    for (batch_id,) in sorted(segment_batches.select("_leg").distinct().collect()):
        latest_states = latest_by_key(
            reduce(DataFrame.union, end_states),
            ["symbol"],
            SEGMENT,
            [SEGMENT, *_ANCHOR_COLUMNS, "_alerts"],
        )
        batch_candidates = candidates.join(
            F.broadcast(segment_batches.filter(f"_leg = {batch_id}")), keys, "left_semi"
        )
        batch_input = batch_candidates.unionByName(
            latest_states, allowMissingColumns=True
        )
        end_states.append(
            materialise(
                batch_input.groupBy("symbol").applyInArrow(
                    _chain, _SEGMENT_STATE_SCHEMA
                )
            )
        )
    return reduce(DataFrame.union, end_states)


def _find_successors(
    levels: np.ndarray, lower_bounds: np.ndarray, upper_bounds: np.ndarray
) -> np.ndarray:
    """For each row, return the index of the first later row at or beyond its bounds, or the row count if none.

    A segment tree stores the minimum and maximum of each range of rows. The search skips ranges that stay
    within the row's bounds, first in increasing and then in decreasing size.
    """
    depth = len(levels).bit_length()
    max_tree = [np.pad(levels, (0, (1 << depth) - len(levels)), constant_values=np.inf)]
    min_tree = max_tree.copy()
    for _ in range(depth):
        max_tree.append(np.maximum(max_tree[-1][::2], max_tree[-1][1::2]))
        min_tree.append(np.minimum(min_tree[-1][::2], min_tree[-1][1::2]))
    indices = np.arange(1, len(levels) + 1)
    for height, remainder in [
        *((h, 1 << h) for h in range(depth)),
        *((h, 0) for h in reversed(range(depth))),
    ]:
        nodes = indices >> height
        can_skip = (
            (indices & (2 << height) - 1 == remainder)
            & (max_tree[height][nodes] < upper_bounds)
            & (min_tree[height][nodes] > lower_bounds)
        )
        indices += can_skip * (1 << height)
    return indices


def _find_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the rows that become anchors. The last anchor of each batch is prepended to the next."""
    last_anchor = (np.inf, 0.0, 0.0)
    for batch in batches:
        levels, lower_bounds, upper_bounds = (
            np.append(value, batch[name])
            for value, name in zip(last_anchor, _TRIGGER_COLUMNS, strict=True)
        )
        levels[1:][batch["_opens"].to_numpy(False)] = np.inf
        pointers = np.append(
            _find_successors(levels, lower_bounds, upper_bounds), len(levels)
        )
        chain = np.array([0])
        while chain[-1] < len(levels):
            chain = np.append(chain, pointers[chain])
            pointers = pointers[pointers]
        chain = chain[chain < len(levels)]
        last_anchor = (np.inf, lower_bounds[chain[-1]], upper_bounds[chain[-1]])
        yield batch.take(chain[1:] - 1)


def _find_first_alert_candidates(rows: pa.Table, basis_points: int) -> pa.Table:
    """Return the rows that could be a segment's first alert, each with its final anchor and later alert count."""
    rows = rows.sort_by([(column, "ascending") for column in TICK_ORDER])
    levels, lower_bounds, upper_bounds = (
        rows[name].to_numpy() for name in _TRIGGER_COLUMNS
    )
    successors = _find_successors(levels, lower_bounds, upper_bounds)
    alert_counts = (successors < len(levels)).astype(np.int64)
    final_anchors = np.where(alert_counts, successors, np.arange(len(levels)))
    while alert_counts[final_anchors].any():
        alert_counts = alert_counts + alert_counts[final_anchors]
        final_anchors = final_anchors[final_anchors]

    # An anchor not triggered by the first row is close to it, so it triggers within twice the move.
    max_ratio = (10_001 + basis_points) / (10_000 - basis_points)
    running_max = np.maximum.accumulate(levels[:-1])
    running_min = np.minimum.accumulate(levels[:-1])
    is_new_high = (levels[1:] > running_max) & (running_max / max_ratio < levels[0])
    is_new_low = (levels[1:] < running_min) & (running_min > levels[0] / max_ratio)
    candidates = np.flatnonzero(np.append(True, is_new_high | is_new_low))
    end_states = (
        rows.select(["symbol", SEGMENT, *_ANCHOR_COLUMNS])
        .take(final_anchors[candidates])
        .append_column("_alerts", [alert_counts[candidates]])
    )
    return end_states.append_column("_position", [candidates]).append_column(
        "_level", [levels[candidates]]
    )


def _chain(records: pa.Table) -> pa.Table:
    """Return the end state of each segment in one batch of candidates.

    A leading row with a null `_position` holds the end state of the previous batch.
    """
    records = records.sort_by([(SEGMENT, "ascending"), ("_position", "ascending")])
    levels, lower_bounds, upper_bounds, later_alert_counts = (
        records[name].to_numpy() for name in (*_TRIGGER_COLUMNS, "_alerts")
    )
    segments, starts = np.unique(records[SEGMENT], return_index=True)
    anchors = [0]
    alert_counts = [later_alert_counts[0]]
    for start, end in pairwise([*starts[1:], len(records)]):
        triggered = (levels[start:end] <= lower_bounds[anchors[-1]]) | (
            levels[start:end] >= upper_bounds[anchors[-1]]
        )
        anchors.append(start + triggered.argmax() if triggered.any() else anchors[-1])
        alert_counts.append(
            alert_counts[-1] + triggered.any() * (1 + later_alert_counts[anchors[-1]])
        )
    end_states = (
        records.select(["symbol", *_ANCHOR_COLUMNS])
        .take(anchors)
        .add_column(1, SEGMENT, [segments])
    )
    return end_states.append_column("_alerts", [alert_counts])[
        records["_position"].null_count :
    ]
