"""Specifications for window computations over a series: bounded lookbacks and mergeable running aggregates."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, replace


@dataclass(frozen=True)
class Lag:
    """The value `rows` rows before the current row."""

    value: str
    rows: int = 1


@dataclass(frozen=True)
class MovingSum:
    """The sum of an integer value over the last `rows` rows, including the current row. Nulls count as 0."""

    value: str
    rows: int


@dataclass(frozen=True)
class MovingAggregate:
    """Any SQL aggregate call over the last `rows` rows. Its cost per row grows with `rows`."""

    call: str
    rows: int


Lookback = Lag | MovingSum | MovingAggregate


@dataclass(frozen=True)
class Measure:
    """An aggregate that ignores nulls and whose partial results can be merged with the same function.

    With `exclusive`, a running aggregate excludes the current row.
    """

    function: str
    value: str
    exclusive: bool = False

    def only(self, condition: str) -> Measure:
        """Return this measure restricted to rows matching `condition`."""
        return replace(self, value=f"IF({condition}, {self.value}, NULL)")

    def merge(self, earlier: str, later: str) -> str:
        """Return a SQL expression that merges the partial results of two consecutive row ranges."""
        return {
            "sum": f"coalesce({earlier} + {later}, {earlier}, {later})",
            "min": f"least({earlier}, {later})",
            "max": f"greatest({earlier}, {later})",
            "first": f"coalesce({earlier}, {later})",
            "last": f"coalesce({later}, {earlier})",
        }[self.function]


@dataclass(frozen=True)
class DecayedSum:
    """An exponentially decayed running sum: each non-null value updates it to `ratio * sum + value`."""

    value: str
    ratio: float


def total(value: str) -> Measure:
    return Measure("sum", value)


def count(condition: str = "true") -> Measure:
    return total(f"IF({condition}, 1L, 0L)")


def least(value: str, exclusive: bool = False) -> Measure:
    return Measure("min", value, exclusive)


def greatest(value: str, exclusive: bool = False) -> Measure:
    return Measure("max", value, exclusive)


def first(value: str) -> Measure:
    return Measure("first", value)


def last(value: str, exclusive: bool = False) -> Measure:
    return Measure("last", value, exclusive)


def decayed_sum(value: str, ratio: float) -> Measure | DecayedSum:
    return DecayedSum(value, ratio) if ratio > 0 else last(value)


def to_aggregate_exprs(wanted: Mapping[str, Measure]) -> dict[str, str]:
    """Convert sum, min and max measures to aggregate expressions for a GROUP BY."""
    return {
        name: f"{measure.function}({measure.value})" for name, measure in wanted.items()
    }


def merge_measures(wanted: Mapping[str, Measure]) -> dict[str, Measure]:
    """Return measures that merge partial results stored in columns of the same names."""
    return {name: Measure(measure.function, name) for name, measure in wanted.items()}


def lookback_rows(terms: Mapping[str, Lookback]) -> int:
    """Return how many preceding rows the terms can depend on, allowing for windows over lagged values."""
    lag_offsets = [term.rows for term in terms.values() if isinstance(term, Lag)]
    window_offsets = [
        term.rows - 1 for term in terms.values() if not isinstance(term, Lag)
    ]
    return max(lag_offsets, default=0) + max(window_offsets, default=0)
