"""Feature engineering for the predictive models. Features are point-in-time to avoid look-ahead bias."""

from pyspark.sql import DataFrame

from quotewright.functions.columns import project
from quotewright.functions.numbers import clip, is_finite
from quotewright.operators import indicators, measures
from quotewright.operators.alerts import RULE_COLUMNS, first_triggers
from quotewright.operators.joins import AsOfInput, as_of_join
from quotewright.operators.measures import Lag, MovingAggregate
from quotewright.operators.prices import clipped_return, valid_ticks
from quotewright.operators.series import Series

PRICE_FEATURES = ("over_previous", "over_sma", "over_ema")
MOVE_FEATURES = (*PRICE_FEATURES, "fell", "strength")
RULE_FEATURES = ("closeness",)


def price_examples(daily_prices: Series) -> DataFrame:
    """Build examples with indicator features and the next row's date and price, skipping each symbol's first row."""
    series = indicators.add_indicators(
        daily_prices.rolling(
            before=Lag("price"),
            sma=MovingAggregate("avg(price)", indicators.SMA_PERIOD),
        ),
        "price",
        ema=indicators.ema(),
        rsi=indicators.rolling_rsi(),
    )
    return project(
        series.ahead(next_date="price_date", next_price="price")
        .rows()
        .filter("before IS NOT NULL"),
        "symbol",
        "price_date",
        "price",
        "next_date",
        "next_price",
        over_previous=clipped_return("price", "before"),
        over_sma=clipped_return("price", "sma"),
        over_ema=clipped_return("price", "ema"),
        fell="double(price < before)",
        strength="coalesce(rsi / 100 - 0.5D, 0D)",
    )


def rule_examples(quotes: DataFrame, rules: DataFrame, horizon_hours: int) -> DataFrame:
    """Build examples with the close as of each rule's time and whether the rule triggered within the horizon.

    Rules set before their symbol's first quote are excluded. `closeness` is the percentage distance
    to the threshold on an asinh scale (linear near the price, logarithmic far from it), so that
    outlier thresholds do not flatten the fit.
    """
    closes = valid_ticks(quotes).filter("close_price > 0")
    valid_rules = rules.filter(
        f"symbol IS NOT NULL AND rule_time IS NOT NULL AND threshold > 0 AND {is_finite('threshold')}"
    )
    rules_with_close = as_of_join(
        AsOfInput(project(valid_rules, *RULE_COLUMNS), "rule_time", "rule_id"),
        AsOfInput(closes, "quote_time", "quote_id"),
        ["symbol"],
        last_close=measures.last("close_price"),
    )
    wait_times = first_triggers(closes, valid_rules, strict=True).select(
        "rule_id", "wait_seconds"
    )
    return project(
        rules_with_close.filter("last_close IS NOT NULL").join(wait_times, "rule_id"),
        *RULE_COLUMNS,
        "last_close",
        reached=f"coalesce(wait_seconds <= {horizon_hours * 3600}, false)",
        closeness=clip("asinh(100 * (ln(last_close) - ln(threshold)))", -8, 8),
    )
