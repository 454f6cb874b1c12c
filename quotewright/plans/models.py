"""Jobs that fit a model, save it, and score with the saved model."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from quotewright.functions.columns import extend, project
from quotewright.functions.times import timestamp_literal
from quotewright.models import clusters, features, periods, regimes
from quotewright.models.linear import LinearModel, fit_least_squares, fit_logistic
from quotewright.operators.prices import (
    clipped_return,
    daily_returns,
    daily_series,
    tick_series,
    with_returns,
)
from quotewright.sources.scratch import materialise, materialise_to_parquet
from quotewright.sources.tables import load, output_table


def _load_price_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.price_examples(daily_series(load(spark, data_dir, "daily_prices")))


def _load_daily_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_returns(daily_series(load(spark, data_dir, "daily_prices")))


def _save_and_reload_model(
    spark: SparkSession, fitted: LinearModel, location: str | None
) -> LinearModel:
    table = output_table(spark, location)
    fitted.save(table)
    return LinearModel.load(table)


def next_move_model(
    spark: SparkSession,
    data_dir: str,
    *,
    score_from: date = date(2024, 2, 1),
    model: str | None = None,
) -> DataFrame:
    """Predict the probability that a symbol's next change is a gain, splitting training and scoring at `score_from`."""
    labelled = _load_price_examples(spark, data_dir).filter("next_price IS NOT NULL")
    examples = materialise_to_parquet(extend(labelled, gained="next_price >= price"))
    fitted = fit_logistic(
        examples.filter(f"next_date < '{score_from}'"), features.MOVE_FEATURES, "gained"
    )
    scoring_set = examples.filter(f"price_date >= '{score_from}'")
    return project(
        scoring_set,
        "symbol",
        "price_date",
        "gained",
        p_gain=_save_and_reload_model(spark, fitted, model).probability,
    )


def next_price_forecast(
    spark: SparkSession, data_dir: str, *, model: str | None = None
) -> DataFrame:
    """Fit one linear model of the next return across all symbols, and forecast each symbol's next price."""
    columns = ("symbol", "price_date", "price")
    next_return = clipped_return("next_price", "price")
    examples = materialise_to_parquet(
        project(
            _load_price_examples(spark, data_dir),
            *columns,
            *features.PRICE_FEATURES,
            target=next_return,
        )
    )
    fitted = fit_least_squares(
        examples.filter("target IS NOT NULL"), features.PRICE_FEATURES, "target"
    )
    forecast_expr = (
        f"price * (1 + {_save_and_reload_model(spark, fitted, model).value})"
    )
    return project(
        examples.filter("target IS NULL"), *columns, forecast_price=forecast_expr
    )


def rule_trigger_model(
    spark: SparkSession,
    data_dir: str,
    *,
    score_from: date = date(2024, 3, 11),
    horizon_hours: int = 24,
    model: str | None = None,
) -> DataFrame:
    """Model the probability that a new threshold is reached within the horizon, and score rules from `score_from` on.

    Training data ends one horizon before `score_from` to prevent label leakage from the scoring period.
    """
    quotes = load(spark, data_dir, "live_quotes")
    rules = load(spark, data_dir, "alert_rules")
    examples = materialise_to_parquet(
        features.rule_examples(quotes, rules, horizon_hours)
    )
    scoring_start = timestamp_literal(str(score_from))
    training_set = examples.filter(
        f"unix_seconds(rule_time) < unix_seconds({scoring_start}) - {horizon_hours * 3600}"
    )
    probability_expr = _save_and_reload_model(
        spark, fit_logistic(training_set, features.RULE_FEATURES, "reached"), model
    ).probability
    scoring_set = examples.filter(f"rule_time >= {scoring_start}")
    return project(
        scoring_set,
        "rule_id",
        "symbol",
        "threshold",
        "last_close",
        "reached",
        p_reached=probability_expr,
    )


def symbol_clusters(
    spark: SparkSession,
    data_dir: str,
    *,
    count: int = 5,
    seed: int = 0,
    model: str | None = None,
) -> DataFrame:
    """Cluster symbols by drift, volatility and fraction of gains, so that similar symbols can share settings."""
    profiles = materialise(
        clusters.symbol_profiles(_load_daily_returns(spark, data_dir))
    )
    saved_model = output_table(spark, model).replace(
        clusters.fit_clusters(profiles, count, seed)
    )
    return clusters.assign_clusters(profiles, saved_model)


def volatility_regimes(
    spark: SparkSession, data_dir: str, *, model: str | None = None
) -> DataFrame:
    """Label each symbol's days as low or high volatility, with a suggested alert distance and moving average period."""
    fitted = materialise_to_parquet(
        regimes.fit_regimes(
            with_returns(daily_series(load(spark, data_dir, "daily_prices")))
        )
    )
    output_table(spark, model).replace(project(fitted, *regimes.PARAMETERS))
    return regimes.daily_regimes(fitted)


def ema_period_fit(
    spark: SparkSession,
    data_dir: str,
    *,
    shortest: int = 2,
    longest: int = 30,
    min_quotes: int = 30,
) -> DataFrame:
    """Select the EMA period that best forecasts each symbol's next live close."""
    series = tick_series(load(spark, data_dir, "live_quotes"))
    return periods.best_periods(series, range(shortest, longest + 1), min_quotes)
