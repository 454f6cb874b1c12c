"""Technical indicators.

An indicator is a SQL formula over rolling and cumulative terms of a price. `add_indicators` merges
the terms of all requested indicators, so they share one shuffle and each term is computed once:

    add_indicators(series, "close_price", fast=sma(3), trend=ema(12), strength=rsi(14)).rows()

Periods count rows, not calendar days. A null, NaN or infinite price counts as a row but is excluded
from aggregates. Rounded indicators are exact for prices at six decimal places.
"""

from __future__ import annotations

from dataclasses import dataclass, field, replace

from quotewright.functions.numbers import (
    decay_weight,
    finite_or_null,
    from_micros,
    split_limbs,
    to_micros,
    round_ratio,
)
from quotewright.operators import measures
from quotewright.operators.measures import (
    DecayedSum,
    Lag,
    Lookback,
    Measure,
    MovingAggregate,
    MovingSum,
)
from quotewright.operators.series import Series

SMA_PERIOD = 3
EMA_PERIOD = 12
RSI_PERIOD = 14


@dataclass(frozen=True)
class Indicator:
    """A SQL formula and the terms it references. `_price` is the price and `_micros` the price in millionths."""

    formula: str
    rolling: dict[str, Lookback] = field(default_factory=dict)
    running: dict[str, Measure | DecayedSum] = field(default_factory=dict)

    def __str__(self) -> str:
        return f"({self.formula})"


def derive(formula: str, *dependencies: Indicator) -> Indicator:
    """Build an indicator from a formula over other indicators, merging their terms."""
    return Indicator(
        formula,
        {
            name: term
            for dependency in dependencies
            for name, term in dependency.rolling.items()
        },
        {
            name: term
            for dependency in dependencies
            for name, term in dependency.running.items()
        },
    )


def add_indicators(series: Series, price: str, /, **indicators: Indicator) -> Series:
    """Add one column per indicator, computed from the `price` column."""
    combined = derive("", *indicators.values())
    return _evaluate(series, price, combined, indicators).drop(*combined.running)


def continue_indicators(
    series: Series, price: str, /, **indicators: Indicator
) -> Series:
    """Incremental version of `add_indicators` that resumes from previously processed rows.

    Every row also gets a `totals` state struct. To resume, prepend the last `required_history_rows`
    rows to the new ones, with `carried` set to true and `totals` retained only on the last of them.
    """
    combined = derive("", *indicators.values())
    if "carried" in series.frame.columns:
        seeded_terms = {
            name: replace(term, value=f"IF(carried, totals.{name}, {term.value})")
            for name, term in combined.running.items()
        }
        combined = replace(combined, running=seeded_terms)
    result = _evaluate(series, price, combined, indicators)
    return result.extend(totals=f"struct({', '.join(combined.running)})").drop(
        *combined.running
    )


def required_history_rows(**indicators: Indicator) -> int:
    """Return the number of trailing rows `continue_indicators` needs to resume a series."""
    return max(1, measures.lookback_rows(derive("", *indicators.values()).rolling))


def _evaluate(
    series: Series, price: str, combined: Indicator, indicators: dict[str, Indicator]
) -> Series:
    with_prices = series.extend(_price=finite_or_null(f"double({price})")).extend(
        _micros=to_micros("_price")
    )
    with_terms = with_prices.rolling(**combined.rolling).running(**combined.running)
    result = with_terms.extend(
        **{name: indicator.formula for name, indicator in indicators.items()}
    )
    return result.drop("_price", "_micros", *combined.rolling)


def _make_term(
    name: str, term: Lookback | Measure | DecayedSum, *dependencies: Indicator
) -> Indicator:
    is_lookback = isinstance(term, Lookback)
    indicator = (
        Indicator(name, rolling={name: term})
        if is_lookback
        else Indicator(name, running={name: term})
    )
    return derive(name, *dependencies, indicator)


def _validate_period(period: int) -> int:
    if isinstance(period, bool) or not isinstance(period, int) or period < 1:
        raise ValueError(
            f"a period must be a whole number of at least 1, not {period!r}"
        )
    return period


def _decay(period: int) -> float:
    return 1 - 2 / (_validate_period(period) + 1)


def _exact_total(name: str, value_expr: str, *dependencies: Indicator) -> Indicator:
    high_sum, low_sum = (
        _make_term(f"{name}_{n}", measures.total(limb), *dependencies)
        for n, limb in enumerate(split_limbs(value_expr))
    )
    return derive(f"{high_sum} + {low_sum}", high_sum, low_sum)


POSITION = _make_term("_position", measures.count())
CHANGE_MICROS = derive("_micros - _previous", _make_term("_previous", Lag("_micros")))

_PRICES = _make_term("_prices", measures.count("_price IS NOT NULL"))
_LOWEST = _make_term("_lowest", measures.least("_price"))
_HIGHEST = _make_term("_highest", measures.greatest("_price"))

# An unchanged price is a gain of zero. Whichever of gain and loss does not apply is null and is not counted.
_GAIN = derive(f"IF({CHANGE_MICROS} >= 0, {CHANGE_MICROS}, NULL)", CHANGE_MICROS)
_LOSS = derive(f"IF({CHANGE_MICROS} < 0, -{CHANGE_MICROS}, NULL)", CHANGE_MICROS)
_GAIN_SUM = _exact_total("_gain_sum", str(_GAIN), _GAIN)
_LOSS_SUM = _exact_total("_loss_sum", str(_LOSS), _LOSS)
_GAINS = _make_term("_gains", measures.count(f"{CHANGE_MICROS} >= 0"), CHANGE_MICROS)
_LOSSES = _make_term("_losses", measures.count(f"{CHANGE_MICROS} < 0"), CHANGE_MICROS)


def window_sum(period: int) -> Indicator:
    """Sum of the prices in the last `period` rows, in micros."""
    return _make_term(f"_sum_{_validate_period(period)}", MovingSum("_micros", period))


def window_count(period: int) -> Indicator:
    """Count of non-null prices in the last `period` rows."""
    return _make_term(
        f"_count_{_validate_period(period)}",
        MovingSum("IF(_micros IS NULL, 0, 1)", period),
    )


def _rounded_mean(price_sum: Indicator, price_count: Indicator) -> Indicator:
    cents = round_ratio(f"try_divide({price_sum}, {price_count} * 1e4)")
    return derive(f"{cents} / 100", price_sum, price_count)


def cma() -> Indicator:
    """Cumulative moving average: the mean of all prices so far, rounded to two decimals."""
    return _rounded_mean(_exact_total("_total", "_micros"), _PRICES)


def sma(period: int = SMA_PERIOD) -> Indicator:
    """Simple moving average of the last `period` rows, rounded to two decimals. Allows partial windows."""
    return _rounded_mean(window_sum(period), window_count(period))


def moving_mean(period: int) -> Indicator:
    """Simple moving average, unrounded."""
    price_sum = window_sum(period)
    price_count = window_count(period)
    return derive(
        f"try_divide({price_sum}, {price_count} * 1e6)", price_sum, price_count
    )


def trend(fast_period: int, slow_period: int) -> Indicator:
    """Sign (1, 0 or -1) of the fast SMA minus the slow SMA; null unless both windows are full."""
    fast_sum = window_sum(fast_period)
    slow_sum = window_sum(slow_period)
    max_period = max(fast_period, slow_period)
    price_count = window_count(max_period)
    scaled_diff = f"{fast_sum} * {slow_period} - {slow_sum} * {fast_period}"
    return derive(
        f"IF({price_count} = {max_period}, int(signum({scaled_diff})), NULL)",
        fast_sum,
        slow_sum,
        price_count,
    )


def _weighted_sum(period: int) -> Indicator:
    return _make_term(
        f"_weighted_{_validate_period(period)}",
        measures.decayed_sum("_price", _decay(period)),
    )


def _clamp_to_price_range(formula: str, *dependencies: Indicator) -> Indicator:
    """Clamp an average to the running min and max price, so a constant series stays exactly constant."""
    return derive(
        f"least(greatest({formula}, {_LOWEST}), {_HIGHEST})",
        *dependencies,
        _LOWEST,
        _HIGHEST,
    )


def ema(period: int = EMA_PERIOD) -> Indicator:
    """Exponential moving average, normalised by the sum of its weights and unrounded.

    The k-th previous price has weight r^k, where r = 1 - 2 / (period + 1).
    """
    decay = _decay(period)
    weighted_sum = _weighted_sum(period)
    formula = f"try_divide({1 - decay!r}D * {weighted_sum}, 1 - {decay_weight(decay, str(_PRICES))})"
    return _clamp_to_price_range(formula, weighted_sum, _PRICES)


def recursive_ema(period: int = EMA_PERIOD) -> Indicator:
    """Exponential moving average seeded with the first price, with smoothing factor 2 / (period + 1)."""
    decay = _decay(period)
    weighted_sum = _weighted_sum(period)
    first_price = _make_term("_opening", measures.first("_price"))
    formula = f"{1 - decay!r}D * {weighted_sum} + {decay_weight(decay, str(_PRICES))} * {first_price}"
    return _clamp_to_price_range(formula, weighted_sum, _PRICES, first_price)


def _after_warm_up(period: int, formula: str, *dependencies: Indicator) -> Indicator:
    return derive(
        f"IF({POSITION} > {_validate_period(period)}, {formula}, NULL)",
        POSITION,
        *dependencies,
    )


def _relative_strength_hundredths(period: int) -> Indicator:
    ratio = round_ratio(
        f"try_divide(100 * {_GAIN_SUM} * {_LOSSES}, {_LOSS_SUM} * {_GAINS})"
    )
    return _after_warm_up(period, ratio, _GAIN_SUM, _LOSS_SUM, _GAINS, _LOSSES)


def rsi(period: int = RSI_PERIOD) -> Indicator:
    """Relative strength index, 100 - 100 / (1 + rs), rounded to two decimals.

    rs is the average gain divided by the average loss over the full history, also rounded to two decimals.
    `period` only sets the warm-up length. The index is null until there is both a gain and a loss.
    """
    rs_hundredths = _relative_strength_hundredths(period)
    return derive(
        f"(10000 - ceil(1e6 / (100 + {rs_hundredths}) - 0.5D)) / 100D", rs_hundredths
    )


def rsi_steps(period: int = RSI_PERIOD) -> dict[str, Indicator]:
    """Return the intermediate values of `rsi`, keyed by column name."""
    rs_hundredths = _relative_strength_hundredths(period)

    def mean(change_sum: Indicator, change_count: Indicator) -> Indicator:
        return _after_warm_up(
            period,
            f"try_divide({change_sum}, {change_count} * 1e6)",
            change_sum,
            change_count,
        )

    return {
        "session_index": POSITION,
        "price_change": derive(from_micros(str(CHANGE_MICROS)), CHANGE_MICROS),
        "gain": derive(from_micros(str(_GAIN)), _GAIN),
        "loss": derive(from_micros(str(_LOSS)), _LOSS),
        "avg_gain": mean(_GAIN_SUM, _GAINS),
        "avg_loss": mean(_LOSS_SUM, _LOSSES),
        "rs": derive(f"{rs_hundredths} / 100", rs_hundredths),
    }


def recent_moves(period: int) -> tuple[Indicator, Indicator]:
    """Return the sums of gains and of absolute changes over the last `period` changes, in micros.

    The second is null for the first `period` rows of a series and for windows with no price change.
    """
    gain_sum = _make_term(
        f"_rises_{_validate_period(period)}", MovingSum(str(_GAIN), period), _GAIN
    )
    abs_change_sum = _make_term(
        f"_moves_{period}", MovingSum(f"abs({CHANGE_MICROS})", period), CHANGE_MICROS
    )
    is_warmed_up = _has_row(period)
    return gain_sum, derive(
        f"IF({is_warmed_up} AND {abs_change_sum} > 0, {abs_change_sum}, NULL)",
        is_warmed_up,
        abs_change_sum,
    )


def _has_row(offset: int) -> Indicator:
    lagged = _make_term(f"_back_{offset}", Lag("true", offset))
    return derive(f"{lagged} IS NOT NULL", lagged)


def rolling_rsi(period: int = RSI_PERIOD) -> Indicator:
    """Gains as a percentage of the last `period` absolute changes, rounded to two decimals."""
    gain_sum, abs_change_sum = recent_moves(period)
    return derive(
        round_ratio(f"10000 * {gain_sum} / {abs_change_sum}") + " / 100",
        gain_sum,
        abs_change_sum,
    )


def standard_indicators(
    sma_period: int = SMA_PERIOD,
    ema_period: int = EMA_PERIOD,
    rsi_period: int = RSI_PERIOD,
) -> dict[str, Indicator]:
    """Return the four indicators used in the indicator tables, keyed by column name."""
    return {
        "cma": cma(),
        "sma": sma(sma_period),
        "ema": ema(ema_period),
        "rsi": rsi(rsi_period),
    }


def add_wilder_rsi(series: Series, price: str, period: int = RSI_PERIOD) -> Series:
    """Add an `rsi` column using Wilder's smoothing. The series must have no missing prices.

    Average gain and loss are seeded with the means of the first `period` changes, then updated with
    smoothing factor 1 / period. An unchanged price does not affect their ratio, so the index is
    forward-filled over such rows to avoid dividing two values that decay to zero.
    """
    gain_sum, abs_change_sum = recent_moves(period)
    has_seed = _has_row(period)
    is_past_seed = _has_row(period + 1)

    def smooth(name: str, seed: Indicator, change_expr: str) -> Indicator:
        value = f"double(CASE WHEN {is_past_seed} THEN {change_expr} WHEN {has_seed} THEN coalesce({seed}, 0) END)"
        return _make_term(
            name,
            measures.decayed_sum(value, 1 - 1 / period),
            seed,
            has_seed,
            is_past_seed,
        )

    smoothed_gain = smooth("_smoothed_rises", gain_sum, f"greatest({CHANGE_MICROS}, 0)")
    smoothed_abs_change = smooth(
        "_smoothed_moves", abs_change_sum, f"abs({CHANGE_MICROS})"
    )
    rsi_expr = f"IF({CHANGE_MICROS} != 0 OR NOT {is_past_seed}, 100 * ({smoothed_gain} / nullif({smoothed_abs_change}, 0)), NULL)"
    with_sparse_rsi = add_indicators(
        series, price, _fresh=derive(rsi_expr, smoothed_gain, smoothed_abs_change)
    )
    return with_sparse_rsi.running(rsi=measures.last("_fresh")).drop("_fresh")


def add_macd(
    series: Series, price: str, fast: int = 12, slow: int = 26, signal: int = 9
) -> Series:
    """Add `macd` (fast EMA minus slow EMA), `signal_line` (its EMA) and `histogram` (their difference)."""
    fast_ema, slow_ema = ema(fast), ema(slow)
    with_macd = add_indicators(
        series, price, macd=derive(f"{fast_ema} - {slow_ema}", fast_ema, slow_ema)
    )
    return add_indicators(with_macd, "macd", signal_line=ema(signal)).extend(
        histogram="macd - signal_line"
    )


def bollinger_bands(period: int = 20, width: float = 2.0) -> dict[str, Indicator]:
    """Return the `period`-row moving average and bands `width` population standard deviations around it."""
    mean = _make_term(
        f"_mean_{_validate_period(period)}", MovingAggregate("avg(_price)", period)
    )
    stddev = _make_term(
        f"_spread_{period}", MovingAggregate("stddev_pop(_price)", period)
    )
    middle = derive(f"IF({stddev} = 0, coalesce(_price, {mean}), {mean})", mean, stddev)
    return {
        "middle_band": middle,
        "upper_band": derive(f"{middle} + {float(width)!r}D * {stddev}", middle),
        "lower_band": derive(f"{middle} - {float(width)!r}D * {stddev}", middle),
    }
