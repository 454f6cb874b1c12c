"""Price outlier detection by iterative sigma clipping per symbol and day.

An iteration needs only a group's count, sum and sum of squares, and removes prices only from its
tails, so no task has to hold a whole group. Spark reduces each group to those aggregates and its
most extreme prices, and the iterations run on that summary in exact integer arithmetic. A group
that exhausts either collected tail is summarised again in another pass.
"""

from collections import deque
from collections.abc import Iterator
from decimal import Decimal
from math import inf, isqrt, nextafter

import pyarrow as pa
from pyspark.sql import DataFrame

from quotewright import settings
from quotewright.functions.columns import aggregate, extend, comma_separated, project
from quotewright.functions.numbers import round_to_micros
from quotewright.functions.times import utc_day
from quotewright.operators.joins import LookupTable
from quotewright.operators.prices import IS_TIMED_QUOTE
from quotewright.session import pickle_module_by_value
from quotewright.sources.scratch import materialise

pickle_module_by_value(__name__)

_GROUP_KEYS = ("symbol", "_day")
_PRICE_LEVEL = round_to_micros("close_price")

# Prices are split into two limbs of this base, so sums of squares fit in 38 digits for any price.
_LIMB_BASE = 10**14

# One row per iteration that removed prices, with the exclusive bounds on retained prices before and after it.
_BOUND_COLUMNS = ("_old_low", "_old_high", "_low", "_high")
_ITERATIONS_DDL = comma_separated(
    [
        "symbol string, _day date, round_no int",
        *(f"{bound} double" for bound in _BOUND_COLUMNS),
        "_unfinished boolean",
    ]
)
_ITERATIONS_SCHEMA = pa.schema(
    [
        ("symbol", pa.string()),
        ("_day", pa.date32()),
        ("round_no", pa.int32()),
        *((bound, pa.float64()) for bound in _BOUND_COLUMNS),
        ("_unfinished", pa.bool_()),
    ]
)


def flag_bad_ticks(quotes: DataFrame, sigmas: int = 4) -> DataFrame:
    """Return the valid quotes with `round_no`: the iteration that clips the quote, or null if it is retained.

    An iteration removes every close more than `sigmas` population standard deviations from the
    mean of the remaining closes of its symbol and UTC day. There is no limit on iterations.
    """
    if sigmas < 1:
        raise ValueError("sigmas must be at least 1")
    valid_quotes = extend(quotes.filter(IS_TIMED_QUOTE), _day=utc_day("quote_time"))
    candidates = LookupTable(
        _find_candidate_groups(valid_quotes, sigmas), _GROUP_KEYS
    ).join(valid_quotes, "left_semi")
    levels = aggregate(
        candidates, [*_GROUP_KEYS, f"{_PRICE_LEVEL} AS _level"], _count="count(*)"
    )
    levels = extend(
        _with_digits(levels), round_no="0", _low="double('-inf')", _high="double('inf')"
    )
    tail_size = settings.OUTLIER_TAIL.of(quotes.sparkSession)

    iterations = None
    while True:
        levels = materialise(levels)
        summaries = _summarize_groups(levels, tail_size)
        new_iterations = materialise(
            summaries.mapInArrow(
                lambda batches: _sigma_clip_batches(batches, sigmas, tail_size),
                _ITERATIONS_DDL,
            )
        )
        iterations = (
            new_iterations
            if iterations is None
            else iterations.unionByName(new_iterations)
        )
        unfinished = project(
            new_iterations.filter("_unfinished"),
            *_GROUP_KEYS,
            "round_no",
            "_low",
            "_high",
        )
        if unfinished.count() == 0:
            break
        levels = LookupTable(unfinished, _GROUP_KEYS).join(
            levels.drop("round_no", "_low", "_high"),
            where="_low < _level AND _level < _high",
        )

    is_clipped = "_old_low < _level AND _level < _old_high AND (_level <= _low OR _level >= _high)"
    flagged = LookupTable(iterations, _GROUP_KEYS).join(
        extend(valid_quotes, _level=_PRICE_LEVEL), "left", is_clipped
    )
    return project(flagged, *quotes.columns, "round_no")


def _with_digits(levels: DataFrame) -> DataFrame:
    """Represent each price level in micros as `_digits` (up to 28) * 10^`_scale`, which covers any double."""
    with_text = extend(levels, _text="split(concat(string(_level), 'E0'), 'E')")
    with_scale = extend(with_text, _scale="greatest(int(_text[1]) - 20, 0)")
    digits_expr = (
        "CAST(concat(_text[0], 'E', int(_text[1]) + 6 - _scale) AS DECIMAL(28, 0))"
    )
    return extend(with_scale, _digits=digits_expr).drop("_text")


def _find_candidate_groups(quotes: DataFrame, sigmas: int) -> DataFrame:
    """Find groups that may contain an outlier by a conservative floating-point check, or whose squares could overflow."""
    group_stats = aggregate(
        extend(quotes, _price="close_price"),
        _GROUP_KEYS,
        quotes="count(*)",
        reach="greatest(max(_price) - avg(_price), avg(_price) - min(_price))",
        spread="stddev_pop(_price)",
        margin="1e-6 + 1e-8 * max(abs(_price))",
    )
    is_candidate = f"quotes > {sigmas**2 + 1} AND (margin > 1e100 OR reach > {sigmas} * (0.999 * spread - 2 * margin))"
    return project(group_stats.filter(is_candidate), *_GROUP_KEYS)


def _summarize_groups(levels: DataFrame, tail_size: int) -> DataFrame:
    """Return each group's iteration state, aggregates and up to `tail_size` price levels from each tail."""
    limbs = extend(
        levels,
        weight="CAST(_count AS DECIMAL(38, 0))",
        upper=f"_digits DIV {_LIMB_BASE}",
        lower=f"bigint(_digits % {_LIMB_BASE})",
    )
    state_columns = [*_GROUP_KEYS, "round_no", "_low", "_high"]
    by_scale = aggregate(
        limbs,
        [*state_columns, "_scale"],
        levels="count(*)",
        quotes="sum(_count)",
        amount="sum(weight * _digits)",
        squares="array(sum(weight * lower * lower), sum(2 * weight * lower * upper), sum(weight * upper * upper))",
    )
    partial_sums_expr = "collect_list(struct(_scale, amount, squares))"
    sums = aggregate(
        by_scale,
        state_columns,
        levels="sum(levels)",
        quotes="sum(quotes)",
        parts=partial_sums_expr,
    )

    def select_tail(direction: str) -> DataFrame:
        rank_expr = f"row_number() OVER (PARTITION BY {comma_separated(_GROUP_KEYS)} ORDER BY _level {direction})"
        return extend(levels, _place=rank_expr).filter(f"_place <= {tail_size}")

    sorted_levels_expr = (
        "sort_array(collect_set(struct(_level, _count, _digits, _scale)))"
    )
    tails = aggregate(
        select_tail("ASC").union(select_tail("DESC")),
        _GROUP_KEYS,
        ends=sorted_levels_expr,
    )
    return sums.join(tails, list(_GROUP_KEYS))


def _sigma_clip_batches(
    batches: Iterator[pa.RecordBatch], sigmas: int, tail_size: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        groups = (batch.slice(i, 1).to_pylist()[0] for i in range(batch.num_rows))
        yield pa.RecordBatch.from_pylist(
            [
                row
                for group in groups
                for row in _sigma_clip_group(group, sigmas, tail_size)
            ],
            _ITERATIONS_SCHEMA,
        )


def _sigma_clip_group(group: dict, sigmas: int, tail_size: int) -> Iterator[dict]:
    """Sigma-clip one group's summary until it converges or one of its collected tails is exhausted."""
    tails = deque(
        (
            int(level["_digits"]) * 10 ** level["_scale"],
            level["_count"],
            level["_level"],
        )
        for level in group["ends"]
    )
    has_all_levels = len(tails) == group["levels"]
    count = group["quotes"]
    price_sum = 0
    sum_squares = 0
    for part in group["parts"]:
        price_sum += int(part["amount"]) * 10 ** part["_scale"]
        sum_squares += (
            sum(
                int(limb) * _LIMB_BASE**power
                for power, limb in enumerate(part["squares"])
            )
            * 100 ** part["_scale"]
        )
    iteration = group["round_no"]
    low = group["_low"]
    high = group["_high"]
    num_clipped_low = num_clipped_high = 0

    while True:
        # A price of x micros is retained if |count * x - price_sum| <= threshold.
        threshold = isqrt(sigmas**2 * (count * sum_squares - price_sum**2))
        min_micros = -((threshold - price_sum) // count)
        max_micros = (price_sum + threshold) // count
        old_bounds, clipped = (low, high), []
        while tails and tails[0][0] < min_micros:
            clipped.append(tails.popleft())
            low = clipped[-1][2]
            num_clipped_low = num_clipped_low + 1
        while tails and tails[-1][0] > max_micros:
            clipped.append(tails.pop())
            high = clipped[-1][2]
            num_clipped_high = num_clipped_high + 1
        if not clipped:
            return

        iteration += 1
        is_unfinished = (
            not has_all_levels and max(num_clipped_low, num_clipped_high) >= tail_size
        )
        if is_unfinished:
            # This iteration may also clip levels that are not in the collected tails.
            low = (
                max(low, _level_below(min_micros))
                if num_clipped_low >= tail_size
                else low
            )
            high = (
                min(high, -_level_below(-max_micros))
                if num_clipped_high >= tail_size
                else high
            )
        yield dict(
            zip(
                _ITERATIONS_SCHEMA.names,
                (
                    group["symbol"],
                    group["_day"],
                    iteration,
                    *old_bounds,
                    low,
                    high,
                    is_unfinished,
                ),
            )
        )
        if is_unfinished:
            return
        for price, frequency, _ in clipped:
            count = count - frequency
            price_sum = price_sum - frequency * price
            sum_squares = sum_squares - frequency * price**2


def _level_below(micros: int) -> float:
    """Return the largest double whose decimal representation is less than `micros` / 10^6."""
    limit = Decimal(f"{micros}e-6")
    return (
        float(limit)
        if Decimal(repr(float(limit))) < limit
        else nextafter(float(limit), -inf)
    )
