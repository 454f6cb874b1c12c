"""Deduplicate repeated and corrected rows to one per symbol and day."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotewright.functions.columns import extend, join_on, latest_by_key, struct
from quotewright.operators.series import Series
from quotewright.operators.skew import is_small, profile_keys
from quotewright.operators.windows import Ordering
from quotewright.sources.scratch import materialise


def latest_per_day(df: DataFrame, day_col: str, version_cols: Sequence[str]) -> Series:
    """Return each symbol's daily series, keeping the latest row per day as ordered by `version_cols`.

    The series length is bounded by the number of dates, but the number of input duplicates is not.
    To avoid skew, rows for hot symbols are deduplicated first with an aggregation. All other rows
    are deduplicated in the shuffle that is already needed to sort the series.
    """
    if not is_small(df) and (profile := profile_keys(df, ["symbol"])).skewed:
        hot_symbols = F.broadcast(materialise(profile.hot_keys()))
        hot_df, other_df = (
            join_on(df, hot_symbols, ["symbol"], how, equals="<=>")
            for how in ("left_semi", "left_anti")
        )
        value_cols = [
            column for column in df.columns if column not in ("symbol", day_col)
        ]
        df = other_df.unionByName(
            latest_by_key(
                hot_df,
                ["symbol", day_col],
                struct(version_cols) if version_cols[1:] else version_cols[0],
                value_cols,
            )
        )
    with_next_day = extend(
        df,
        _next_day=f"lead({day_col}) {Ordering(('symbol',), (day_col, *version_cols)).over()}",
    )
    return Series.bounded(
        with_next_day.filter(f"NOT _next_day <=> {day_col}").drop("_next_day"),
        ["symbol"],
        [day_col],
    )
