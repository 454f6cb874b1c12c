"""Select each symbol's EMA period by how well it forecasts the next close.

Evaluating dozens of periods as window columns makes every row several hundred bytes wide. Instead,
each series (or each segment, for hot keys) is scored for all periods at once with numpy, and the
task returns only the error sums.
"""

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from quotewright.functions.columns import aggregate, project
from quotewright.operators.indicators import EMA_PERIOD
from quotewright.operators.prices import TICK_ORDER
from quotewright.operators.series import Series
from quotewright.session import pickle_module_by_value

pickle_module_by_value(__name__)

_SCORES_SCHEMA = "symbol string, quotes bigint, misses array<double>"

# Each segment warms up its EMA on the preceding closes that have at least this weight.
_MIN_WEIGHT = 1e-17

# Rows per cumulative sum. The weights of period 2 grow by a factor of 3^256 over one chunk.
_CHUNK_SIZE = 256


def best_periods(series: Series, periods: Sequence[int], min_quotes: int) -> DataFrame:
    """Return the period with the lowest mean absolute error per tick series, plus the default period's error."""
    if not periods or min(periods) < 2:
        raise ValueError("name at least one period, and none below 2")
    decay_factors = 1 - 2 / (np.array([*periods, EMA_PERIOD]) + 1)
    weights = decay_factors[:, None] ** -np.arange(1.0, _CHUNK_SIZE + 1)
    lookback_rows = math.ceil(math.log(_MIN_WEIGHT, decay_factors.max()))

    segments = series.overlapping(lookback_rows).groupBy(*series.task_keys)
    scores = segments.applyInArrow(
        lambda segment: _score_segment(segment, weights), _SCORES_SCHEMA
    )
    mae_exprs = ", ".join(
        f"try_divide(sum(misses[{i}]), sum(quotes) - 1)" for i in range(len(periods))
    )
    errors = aggregate(
        scores,
        ["symbol"],
        quote_count="sum(quotes)",
        errors=f"array({mae_exprs})",
        default_error="try_divide(sum(element_at(misses, -1)), sum(quotes) - 1)",
    )
    return project(
        errors.filter(f"quote_count >= {max(2, min_quotes)}"),
        "symbol",
        "quote_count",
        best_period=f"array({', '.join(map(str, periods))})[array_position(errors, array_min(errors)) - 1]",
        best_error="array_min(errors)",
        default_error="default_error",
    )


def _score_segment(segment: pa.Table, weights: np.ndarray) -> pa.Table:
    """Return a segment's quote count and total absolute forecast error per row of `weights`, excluding overlap rows."""
    segment = segment.sort_by([(column, "ascending") for column in TICK_ORDER])
    closes = segment["close_price"].to_numpy()
    non_overlap_mask = ~segment["_borrowed"].to_numpy()
    error_sums = np.zeros(len(weights))
    prev_numerator = prev_denominator = np.zeros((len(weights), 1))
    for start in range(1, len(closes), _CHUNK_SIZE):
        actual = closes[start : start + _CHUNK_SIZE]
        chunk_weights = weights[:, : len(actual)]
        numerators = prev_numerator + np.cumsum(
            chunk_weights * closes[start - 1 : start - 1 + len(actual)], axis=1
        )
        denominators = prev_denominator + np.cumsum(chunk_weights, axis=1)
        error_sums += np.abs(actual - numerators / denominators).sum(
            axis=1, where=non_overlap_mask[start : start + _CHUNK_SIZE]
        )
        prev_numerator = numerators[:, -1:] / chunk_weights[:, -1:]
        prev_denominator = denominators[:, -1:] / chunk_weights[:, -1:]
    return pa.table(
        {
            "symbol": segment["symbol"][:1],
            "quotes": [int(non_overlap_mask.sum())],
            "misses": [error_sums],
        }
    )
