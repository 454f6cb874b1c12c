"""Helpers for applying named SQL expressions to a DataFrame.

The library builds expressions as SQL strings: a whole expression reaches the JVM in one call, whereas
a tree of Column objects takes several calls per node.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def comma_separated(expressions: Iterable[str]) -> str:
    """Join the expressions with commas."""
    return ", ".join(expressions)


def struct(expressions: Iterable[str]) -> str:
    """Build a struct from the expressions. Structs compare field by field, with nulls first."""
    return f"struct({comma_separated(expressions)})"


def aliased_columns(**columns: str) -> list[Column]:
    """Return an aliased Column for each expression."""
    return [F.expr(f"{sql} AS {name}") for name, sql in columns.items()]


def extend(frame: DataFrame, /, **columns: str) -> DataFrame:
    """Add or replace columns."""
    return (
        frame.withColumns({name: F.expr(sql) for name, sql in columns.items()})
        if columns
        else frame
    )


def evaluate_once(frame: DataFrame, /, **columns: str) -> DataFrame:
    """Add expensive columns through a single-row generator so downstream filters do not recompute them."""
    for name, sql in columns.items():
        frame = extend(frame, **{name: f"explode_outer(array({sql}))"})
    return frame


def project(frame: DataFrame, /, *kept: str, **columns: str) -> DataFrame:
    """Select the `kept` expressions, followed by the aliased `columns`."""
    return frame.selectExpr(
        *kept, *(f"{sql} AS {name}" for name, sql in columns.items())
    )


def aggregate(frame: DataFrame, keys: Iterable[str], /, **columns: str) -> DataFrame:
    """Group by the key expressions and compute the named aggregates."""
    return frame.groupBy(*map(F.expr, keys)).agg(*aliased_columns(**columns))


def latest_by_key(
    frame: DataFrame, keys: Iterable[str], version: str, columns: Iterable[str]
) -> DataFrame:
    """Return `columns` from the row with the highest `version` per key. Versions must not tie within a key.

    Uses an aggregate instead of a window so that partial aggregation removes duplicates before the shuffle.
    """
    return aggregate(
        frame, keys, **{column: f"max_by({column}, {version})" for column in columns}
    )


def join_on(
    left: DataFrame,
    right: DataFrame,
    keys: Iterable[str],
    how: str,
    where: str = "true",
    equals: str = "=",
) -> DataFrame:
    """Join on same-named keys plus an extra condition, preserving the left side's column order."""
    aliases = {key: f"_right_{key}" for key in keys}
    condition = " AND ".join(
        [*(f"{key} {equals} {alias}" for key, alias in aliases.items()), f"({where})"]
    )
    return left.join(right.withColumnsRenamed(aliases), F.expr(condition), how).drop(
        *aliases.values()
    )
