"""Approximate aggregates from mergeable quantile sketches, built map-side before the shuffle."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame

from quotewright.functions.columns import aggregate, extend, comma_separated, project
from quotewright.operators.joins import LookupTable
from quotewright.operators.prices import IS_PRICED_QUOTE, IS_PRICED_RULE

# The relative rank error of a quantile is at most 1 / _ACCURACY.
_ACCURACY = 2_000

# Number of equal-frequency buckets used to approximate a symbol's close prices when estimating matches.
_QUANTILE_BUCKETS = 128


def _quantiles_expr(value: str, levels: Iterable[float]) -> str:
    return f"percentile_approx({value}, array({comma_separated(f'{level!r}D' for level in levels)}), {_ACCURACY})"


def approx_percentiles(
    frame: DataFrame,
    keys: Sequence[str],
    value: str,
    percents: Sequence[int],
    **exact_aggs: str,
) -> DataFrame:
    """Compute approximate percentiles per group, in columns such as `p90`, alongside `exact_aggs`."""
    groups = aggregate(
        frame,
        keys,
        **exact_aggs,
        _values=_quantiles_expr(value, [percent / 100 for percent in percents]),
    )
    return extend(
        groups, **{f"p{percent}": f"_values[{n}]" for n, percent in enumerate(percents)}
    ).drop("_values")


def estimate_match_counts(quotes: DataFrame, rules: DataFrame) -> DataFrame:
    """Estimate the number of matching quote-rule pairs per symbol, to within 1% of `quote_count * rule_count`.

    Close prices are approximated by the midpoints of equal-frequency buckets. The fraction of midpoints at
    or above a threshold differs from the true fraction by at most half a bucket plus the sketch's error.
    """
    midpoints = [(n + 0.5) / _QUANTILE_BUCKETS for n in range(_QUANTILE_BUCKETS)]
    price_quantiles = aggregate(
        quotes.filter(IS_PRICED_QUOTE),
        ["symbol"],
        quote_count="count(*)",
        _closes=_quantiles_expr("close_price", midpoints),
    )
    joined = LookupTable(price_quantiles, ["symbol"]).join(
        project(rules.filter(IS_PRICED_RULE), "symbol", "threshold")
    )
    return aggregate(
        extend(joined, _reaching="size(filter(_closes, price -> price >= threshold))"),
        ["symbol", "quote_count"],
        rule_count="count(*)",
        estimated_matches=f"bigint(round(sum(_reaching) / {_QUANTILE_BUCKETS} * quote_count))",
    )
