"""Skew-tolerant window operations on ordered series of any length.

A window partitioned by symbol puts each symbol into one task, which fails when one symbol holds a
large share of all rows. `Series` splits such hot series into evenly sized segments, runs the same
windows on each segment, and keeps the results exact across segment boundaries:

* for a bounded lookback, each segment is padded with copies of the preceding rows;
* for a running total, each segment is aggregated to one row, those summaries are accumulated, and
  every segment starts from the total of the preceding segments.

Short series occupy a single segment and need no boundary handling. If no series is hot, the plan
is an ordinary window with a single shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotewright.functions.columns import (
    aggregate,
    evaluate_once,
    extend,
    join_on,
    comma_separated,
    project,
    struct,
)
from quotewright.functions.numbers import decay_weight
from quotewright.operators.measures import (
    DecayedSum,
    Lookback,
    Measure,
    count,
    lookback_rows,
)
from quotewright.operators.skew import KeyProfile, is_small, profile_keys
from quotewright.operators.windows import (
    WHOLE_PARTITION_FRAME,
    Ordering,
    add_decayed,
    add_rolling,
    add_running,
)
from quotewright.sources.scratch import materialise

SEGMENT = "_segment"
_UNSEGMENTED = -1

# Every Nth sampled row is a segment boundary, so all but a series' last segment have at least N rows.
_SAMPLES_PER_SEGMENT = 32

# Using many segments per task balances hash partitioning; the cap bounds the size of the broadcast summaries.
_SEGMENTS_PER_TASK = 16
MAX_SEGMENTS = 262_144


@dataclass(frozen=True)
class Series:
    """Rows grouped by the `by` columns, in ascending order of the `order` columns.

    The sort key must be unique within a series. Null is a valid key and sorts first.
    """

    frame: DataFrame
    by: tuple[str, ...]
    order: tuple[str, ...]
    segmented: bool = False

    @classmethod
    def bounded(cls, df: DataFrame, by: Sequence[str], order: Sequence[str]) -> Series:
        """Create unsegmented series from data known to be short, such as one row per calendar day."""
        return cls(df, tuple(by), tuple(order))

    @classmethod
    def split(cls, df: DataFrame, by: Sequence[str], order: Sequence[str]) -> Series:
        """Create series of unknown length, eagerly counting rows and splitting hot series into segments.

        Without `by` columns the whole DataFrame is one series. It is read more than once, so it
        must be deterministic, and should be materialised first if it is expensive to compute.
        """
        if by and is_small(df):
            return cls.bounded(df, by, order)
        profile = profile_keys(df, by)
        if by and not profile.skewed:
            return cls.bounded(df, by, order)
        segments = _assign_segments(df, Ordering(tuple(by), tuple(order)), profile)
        return cls(segments, tuple(by), tuple(order), segmented=True)

    @property
    def task_keys(self) -> tuple[str, ...]:
        """The partition columns that identify a group of rows small enough for one task."""
        return (*self.by, SEGMENT) if self.segmented else self.by

    def rows(self) -> DataFrame:
        """Return the DataFrame with all added columns, without the internal segment column."""
        return self.frame.drop(SEGMENT) if self.segmented else self.frame

    def extend(self, **columns: str) -> Series:
        """Add columns computed from row-level expressions."""
        return replace(self, frame=extend(self.frame, **columns))

    def drop(self, *columns: str) -> Series:
        return replace(self, frame=self.frame.drop(*columns))

    def rolling(self, **specs: Lookback) -> Series:
        """Add lags and rolling aggregates. An aggregate may reference a lag defined in the same call."""
        ordering = Ordering(self.task_keys, self.order)
        lookback = lookback_rows(specs)
        if not self.segmented or lookback == 0:
            return replace(self, frame=add_rolling(self.frame, ordering, specs))
        padded = add_rolling(self.overlapping(lookback), ordering, specs)
        return replace(self, frame=padded.filter("NOT _borrowed").drop("_borrowed"))

    def running(self, **specs: Measure | DecayedSum) -> Series:
        """Add running aggregates from the start of each series.

        All decayed sums in one call must have null inputs in the same rows.
        """
        if conflicts := specs.keys() & set(self.frame.columns):
            raise ValueError(
                f"running totals need new column names, unlike {sorted(conflicts)}"
            )
        measures = {
            name: spec for name, spec in specs.items() if isinstance(spec, Measure)
        }
        decayed = {
            name: spec for name, spec in specs.items() if isinstance(spec, DecayedSum)
        }
        if decayed:
            measures["_ticks"] = count(
                f"({next(iter(decayed.values())).value}) IS NOT NULL"
            )
        ordering = Ordering(self.task_keys, self.order)
        df = add_decayed(
            add_running(self.frame, ordering, measures), ordering, "_ticks", decayed
        )
        result = replace(self, frame=df)
        if self.segmented and specs:
            result = result._continue_totals(measures, decayed)
        return result.drop("_ticks") if decayed else result

    def ahead(self, **exprs: str) -> Series:
        """Add the lead (next-row value) of each expression, or null on the last row of a series."""
        lead_struct = struct(f"{expr} AS {name}" for name, expr in exprs.items())
        result = self.extend(
            _next=f"lead({lead_struct}) {Ordering(self.task_keys, self.order).over()}"
        )
        if self.segmented:
            first_rows = aggregate(
                self.hot_rows(),
                self.task_keys,
                _opening=f"min_by({lead_struct}, {struct(self.order)})",
            )
            result = result.hand_on(first_rows, step=-1).extend(
                _next="coalesce(_next, _opening)"
            )
        return result.extend(**{name: f"_next.{name}" for name in exprs}).drop(
            "_next", "_opening"
        )

    def with_length(self, name: str) -> Series:
        """Add a column with the row count of the whole series."""
        counted = self.extend(
            **{
                name: f"count(*) {Ordering(self.task_keys, self.order).over(WHOLE_PARTITION_FRAME)}"
            }
        )
        if not self.segmented:
            return counted
        segment_sizes = aggregate(self.hot_rows(), self.task_keys, _rows="count(*)")
        series_window = Ordering(self.by, (SEGMENT,)).over(WHOLE_PARTITION_FRAME)
        joined = counted.hand_on(
            extend(segment_sizes, _rows=f"sum(_rows) {series_window}"), step=0
        )
        return joined.extend(**{name: f"coalesce(_rows, {name})"}).drop("_rows")

    def overlapping(self, lookback: int) -> DataFrame:
        """Pad each `task_keys` group with copies of the preceding `lookback` rows, flagged `_borrowed`."""
        original_rows = extend(self.frame, _borrowed="false")
        return (
            original_rows.unionByName(self._borrowed_rows(lookback))
            if self.segmented
            else original_rows
        )

    def hot_rows(self) -> DataFrame:
        """Return the rows of the series that were split, with their segment numbers."""
        return self.frame.filter(f"{SEGMENT} != {_UNSEGMENTED}")

    def hand_on(self, summaries: DataFrame, step: int = 1) -> Series:
        """Left join each row to the summary of the segment `step` positions before its own.

        `summaries` has at most one row per segment of a hot series. That is no more than about
        MAX_SEGMENTS rows regardless of data size, so it is safe to broadcast.
        """
        shifted = materialise(extend(summaries, **{SEGMENT: f"{SEGMENT} + {step}"}))
        return replace(self, frame=_join_null_safe(self.frame, shifted, self.task_keys))

    def _borrowed_rows(self, lookback: int) -> DataFrame:
        """Replicate each hot segment's trailing rows to the later segments that may need them."""
        descending_order = comma_separated(f"{column} DESC" for column in self.order)
        reverse_rank = f"row_number() OVER (PARTITION BY {comma_separated(self.task_keys)} ORDER BY {descending_order})"
        tails = materialise(
            extend(self.hot_rows(), _from_end=reverse_rank).filter(
                f"_from_end <= {lookback}"
            )
        )
        max_offset = "1"
        if lookback > _SAMPLES_PER_SEGMENT:
            # A row is needed beyond the next segment only if that segment is shorter than the lookback.
            next_sizes = aggregate(
                tails, [*self.by, f"{SEGMENT} - 1 AS {SEGMENT}"], _next_rows="count(*)"
            )
            tails = _join_null_safe(tails, next_sizes, self.task_keys)
            max_offset = f"1 + greatest(0, int(ceil(({lookback + 1} - _from_end - _next_rows) / {_SAMPLES_PER_SEGMENT})))"
        copies = extend(tails, _ahead=f"explode(sequence(1, {max_offset}))")
        overlap_rows = extend(
            copies, **{SEGMENT: f"{SEGMENT} + _ahead"}, _borrowed="true"
        )
        return overlap_rows.drop("_from_end", "_next_rows", "_ahead")

    def _continue_totals(
        self, measures: dict[str, Measure], decayed: dict[str, DecayedSum]
    ) -> Series:
        """Convert per-segment running totals into running totals over the whole series."""
        segment_aggs = {}
        carry_measures = {}
        carry_decayed = {}
        merge_exprs = {}
        for name, spec in measures.items():
            if agg_func := {"first": "min_by", "last": "max_by"}.get(spec.function):
                segment_aggs[name] = (
                    f"{agg_func}({spec.value}, IF(({spec.value}) IS NULL, NULL, {struct(self.order)}))"
                )
            else:
                segment_aggs[name] = f"{spec.function}({spec.value})"
            carry_measures[f"{name}_in"] = Measure(spec.function, name)
            merge_exprs[name] = spec.merge(f"{name}_in", name)
        for name, spec in decayed.items():
            segment_aggs[name] = f"max_by({name}, _ticks)"
            carry_decayed[f"{name}_in"] = DecayedSum(name, spec.ratio)
            merge_exprs[name] = (
                f"coalesce({name}_in * {decay_weight(spec.ratio, '_ticks')} + coalesce({name}, 0), {name})"
            )

        segment_order = Ordering(self.by, (SEGMENT,))
        summaries = add_running(
            aggregate(self.hot_rows(), self.task_keys, **segment_aggs),
            segment_order,
            carry_measures,
        )
        summaries = add_decayed(
            summaries, segment_order, "_ticks_in", carry_decayed
        ).drop(*segment_aggs)
        return (
            self.hand_on(summaries)
            .extend(**merge_exprs)
            .drop(*carry_measures, *carry_decayed)
        )


def _assign_segments(
    df: DataFrame, ordering: Ordering, profile: KeyProfile
) -> DataFrame:
    """Range-partition each hot series into segments, using boundaries drawn from a hash sample."""
    by, sort_key = ordering.by, struct(ordering.order)
    segment_rows = max(
        profile.fair_share // _SEGMENTS_PER_TASK,
        profile.total // MAX_SEGMENTS,
        _SAMPLES_PER_SEGMENT,
    )
    stride = segment_rows // _SAMPLES_PER_SEGMENT

    sample = project(df, *by, *ordering.order).filter(
        f"pmod(xxhash64({sort_key}), {stride}) = 0"
    )
    boundary_rows = extend(sample, _place=f"row_number() {ordering.over()}").filter(
        f"_place % {_SAMPLES_PER_SEGMENT} = 0"
    )
    boundaries = aggregate(
        boundary_rows, by, _cuts=f"sort_array(collect_list({sort_key}))"
    )
    boundaries = materialise(
        boundaries.filter(f"size(_cuts) >= {profile.fair_share // (2 * segment_rows)}")
    )

    # Count the boundaries before each row with a binary search, unrolled so that it stays in codegen.
    df = (
        _join_null_safe(df, boundaries, by)
        if by
        else df.withColumn("_cuts", boundaries.scalar())
    )
    df = extend(df, _passed="0")
    for bit in reversed(range((2 * profile.largest // segment_rows + 1).bit_length())):
        is_after_boundary = f"get(_cuts, _passed + {(1 << bit) - 1}) < {sort_key}"
        df = extend(df, _passed=f"_passed | IF({is_after_boundary}, {1 << bit}, 0)")
    return evaluate_once(
        df, **{SEGMENT: f"IF(_cuts IS NULL, {_UNSEGMENTED}, _passed)"}
    ).drop("_cuts", "_passed")


def _join_null_safe(df: DataFrame, lookup: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Broadcast a lookup table with one row per hot key or segment and left join it using null-safe equality."""
    return join_on(df, F.broadcast(lookup), keys, "left", equals="<=>")
