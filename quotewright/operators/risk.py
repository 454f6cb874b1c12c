"""Risk metrics on daily prices: market beta, historical value at risk and expected shortfall."""

from pyspark.sql import DataFrame

from quotewright.functions.columns import aggregate, extend, project
from quotewright.operators.joins import LookupTable
from quotewright.operators.measures import Lag
from quotewright.operators.prices import with_returns
from quotewright.operators.series import Series
from quotewright.operators.windows import Ordering
from quotewright.sources.scratch import materialise_to_parquet

# A standard deviation below this is rounding error, so the returns are treated as constant.
_MIN_STDDEV = 1e-7


def compute_betas(daily: Series) -> DataFrame:
    """Compute each symbol's OLS beta, alpha and correlation against the equal-weighted market return."""
    returns = materialise_to_parquet(with_returns(daily).drop("price"))
    market_returns = LookupTable(
        aggregate(returns, ["price_date"], market="avg(daily_return)"), ["price_date"]
    )
    moments = aggregate(
        market_returns.join(returns, "left", "daily_return IS NOT NULL"),
        ["symbol"],
        return_count="count(daily_return)",
        own_mean="avg(daily_return)",
        own_deviation="stddev_pop(daily_return)",
        market_mean="avg(market)",
        market_deviation="stddev_pop(market)",
        covariance="covar_pop(daily_return, market)",
    )
    beta_expr = f"IF(market_deviation >= {_MIN_STDDEV}, covariance / pow(market_deviation, 2), NULL)"
    return project(
        extend(moments, beta=beta_expr),
        "symbol",
        "return_count",
        "beta",
        alpha="own_mean - beta * market_mean",
        correlation=f"IF(own_deviation >= {_MIN_STDDEV}, beta * market_deviation / own_deviation, NULL)",
    )


def compute_historical_risk(
    daily: Series, lookback: int, tail_percent: int
) -> DataFrame:
    """Compute daily historical value at risk (VaR) and expected shortfall, and flag VaR breaches.

    Both metrics use the worst `tail_percent` of the symbol's previous `lookback` price ratios.
    """
    if lookback < 1 or not 0 < tail_percent <= 100:
        raise ValueError(
            "the history must be at least one row, and the tail from 1 to 100 percent"
        )
    ratios = (
        daily.rolling(before=Lag("price")).extend(price_ratio="price / before").rows()
    )
    lookback_window = Ordering(daily.by, daily.order).over(
        f"ROWS BETWEEN {lookback} PRECEDING AND 1 PRECEDING"
    )
    with_history = extend(ratios, ratios=f"collect_list(price_ratio) {lookback_window}")
    tails = extend(
        with_history,
        worst=f"slice(sort_array(ratios), 1, int((size(ratios) * {tail_percent} + 99) DIV 100))",
    )
    risk_metrics = project(
        tails,
        "symbol",
        "price_date",
        "price_ratio",
        history_count="size(ratios)",
        var_ratio="array_max(worst)",
        shortfall_ratio="try_divide(aggregate(worst, 0D, (total, ratio) -> total + ratio), size(worst))",
    )
    return extend(risk_metrics, breached="price_ratio < var_ratio")
