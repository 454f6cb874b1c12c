"""Window computations over groups that fit in a single task, all linear in the number of rows."""

import math
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame

from quotewright.functions.columns import extend, comma_separated
from quotewright.operators.measures import (
    DecayedSum,
    Lag,
    Lookback,
    Measure,
    MovingAggregate,
)

WHOLE_PARTITION_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"
_RUNNING_FRAME = "ROWS UNBOUNDED PRECEDING"
_PRECEDING_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"

# Spark recomputes a sliding frame for every row, so longer sums are built from partial sums.
_MAX_SLIDING_ROWS = 16

# Bounds on the orders of magnitude that the weights span within one block of a decayed sum.
_FEWEST_DIGITS, _MOST_DIGITS = 50, 210


@dataclass(frozen=True)
class Ordering:
    """A window specification: partition columns and ascending sort columns."""

    by: tuple[str, ...]
    order: tuple[str, ...]

    def over(self, frame: str = "") -> str:
        """Return the OVER clause, with an optional window frame."""
        partition = f"PARTITION BY {comma_separated(self.by)} " if self.by else ""
        return f"OVER ({partition}ORDER BY {comma_separated(self.order)} {frame})"


def add_rolling(
    df: DataFrame, ordering: Ordering, terms: Mapping[str, Lookback]
) -> DataFrame:
    """Add the lag columns, then the moving aggregates, which may reference them.

    Sums never use subtraction, so a value has no effect once it has left the window.
    """
    lags = {}
    aggregates = {}
    partial_sums = {}
    combined_sums = {}

    def sliding_sum_expr(value: str, rows: int) -> str:
        return (
            f"sum(coalesce({value}, 0D)) {ordering.over(f'ROWS {rows - 1} PRECEDING')}"
        )

    for name, term in terms.items():
        if isinstance(term, Lag):
            lags[name] = f"lag({term.value}, {term.rows}) {ordering.over()}"
        elif isinstance(term, MovingAggregate):
            aggregates[name] = (
                f"{term.call} {ordering.over(f'ROWS {term.rows - 1} PRECEDING')}"
            )
        elif term.rows <= _MAX_SLIDING_ROWS:
            aggregates[name] = sliding_sum_expr(term.value, term.rows)
        else:
            chunk_size = max(_MAX_SLIDING_ROWS, math.isqrt(term.rows))
            lengths = {
                offset: min(chunk_size, term.rows - offset)
                for offset in range(0, term.rows, chunk_size)
            }
            partial_sums |= {
                f"{name}_of_{rows}": sliding_sum_expr(term.value, rows)
                for rows in lengths.values()
            }
            lagged_sums = (
                f"lag({name}_of_{rows}, {offset}, 0D) {ordering.over()}"
                for offset, rows in lengths.items()
            )
            combined_sums[name] = " + ".join(lagged_sums)
    df = extend(extend(df, **lags), **aggregates, **partial_sums)
    return extend(df, **combined_sums).drop(*partial_sums) if partial_sums else df


def add_running(
    df: DataFrame, ordering: Ordering, measures: Mapping[str, Measure]
) -> DataFrame:
    """Add each measure as a running aggregate from the start of the group."""

    def running_expr(measure: Measure) -> str:
        null_treatment = (
            " IGNORE NULLS" if measure.function in ("first", "last") else ""
        )
        window = ordering.over(
            _PRECEDING_FRAME if measure.exclusive else _RUNNING_FRAME
        )
        return f"{measure.function}({measure.value}){null_treatment} {window}"

    return extend(
        df, **{name: running_expr(measure) for name, measure in measures.items()}
    )


def add_decayed(
    df: DataFrame, ordering: Ordering, step_column: str, sums: Mapping[str, DecayedSum]
) -> DataFrame:
    """Add exponentially decayed sums, whose terms decay by their ratio with each increment of `step_column`.

    The sum of x(i) * r^(t - i) equals r^t times a plain running sum of x(i) * r^-i, but those
    weights overflow on a long series. Instead, weights rise to 1 within each block of steps and then reset,
    and each block carries over the previous block's final sum. Older blocks weigh less than 1e-50 and are ignored.
    """
    block_window = Ordering((*ordering.by, "_block"), ordering.order).over(
        _RUNNING_FRAME
    )
    preceding_window = Ordering(ordering.by, ("_block",)).over(
        "RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    )
    for block_size, terms in _group_by_block_size(sums).items():
        weights = {"_block": f"{step_column} DIV {block_size}"}
        block_sums = {}
        results = {}
        for name, term in terms.items():
            weights[f"{name}_weight"] = (
                f"pow({term.ratio!r}D, {block_size - 1} - {step_column} % {block_size})"
            )
            block_sums[name] = f"sum(({term.value}) * {name}_weight) {block_window}"
            previous_sum = f"IF(max(_block) {preceding_window} = _block - 1, max_by({name}, {step_column}) {preceding_window}, 0)"
            results[name] = (
                f"({name} + {previous_sum} * {term.ratio**block_size!r}D) / {name}_weight"
            )
        df = extend(extend(extend(df, **weights), **block_sums), **results).drop(
            *weights
        )
    return df


def _group_by_block_size(
    sums: Mapping[str, DecayedSum],
) -> dict[int, dict[str, DecayedSum]]:
    """Group the sums so that similar decay ratios share a block size, and therefore a single sort."""
    groups: dict[int, dict[str, DecayedSum]] = {}
    block_size = 0
    for name, term in sorted(sums.items(), key=lambda item: item[1].ratio):
        digits_per_step = -math.log10(term.ratio)
        if block_size * digits_per_step < _FEWEST_DIGITS:
            block_size = int(_MOST_DIGITS / digits_per_step)
        groups.setdefault(block_size, {})[name] = term
    return groups
