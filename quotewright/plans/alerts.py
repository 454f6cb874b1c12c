"""Batch jobs that evaluate live quotes against user-defined alert thresholds."""

from pyspark.sql import DataFrame, SparkSession

from quotewright.functions.columns import join_on, project
from quotewright.operators import alerts, indicators, sketches
from quotewright.operators.prices import IS_PRICED_QUOTE, TICK_COLUMNS, tick_series
from quotewright.operators.rule_book import RuleMatcher, build_threshold_lookup
from quotewright.operators.trailing import trailing_alerts
from quotewright.schemas import QUOTE_COLUMNS, RULE_COLUMNS
from quotewright.sources.scratch import materialise
from quotewright.sources.tables import load, output_table


def _load_quotes_and_rules(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return load(spark, data_dir, "live_quotes"), load(spark, data_dir, "alert_rules")


def threshold_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join quotes to rules on symbol where the close is at or above the threshold, regardless of timestamps."""
    quotes, rules = _load_quotes_and_rules(spark, data_dir)
    matches = RuleMatcher.of(rules.drop("arrived_at")).matches(quotes)
    return project(matches, "quote_id", "rule_id", *QUOTE_COLUMNS, *RULE_COLUMNS[1:])


def latest_alert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest match across all symbols, or an empty DataFrame if nothing matches."""
    quotes, rules = _load_quotes_and_rules(spark, data_dir)
    return alerts.find_latest_match(
        alerts.latest_alerting_quotes(quotes, rules), rules, on=["symbol"], per=[]
    )


def alert_outbox(
    spark: SparkSession, data_dir: str, *, outbox: str | None = None
) -> DataFrame:
    """Append a notification for each symbol's latest match to the outbox, skipping matches already there."""
    quotes, rules = _load_quotes_and_rules(spark, data_dir)
    latest_matches = alerts.find_latest_match(
        alerts.latest_alerting_quotes_by_symbol(quotes, rules),
        rules,
        on=["symbol"],
        per=["symbol"],
    )
    notifications = alerts.with_notification(latest_matches)
    table = output_table(spark, outbox)
    messages = materialise(
        project(notifications, "symbol", "quote_id", "rule_id", "subject", "body")
    )
    table.append(
        join_on(
            messages,
            table.read_or_empty(messages.schema),
            ["quote_id", "rule_id"],
            "left_anti",
        )
    )
    return messages


def rule_match_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each rule's matches, both in total and on quotes that predate the rule."""
    return alerts.match_counts(*_load_quotes_and_rules(spark, data_dir))


def rule_first_trigger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each rule's first matching quote at or after its creation, with the elapsed time."""
    return alerts.first_triggers(*_load_quotes_and_rules(spark, data_dir))


def current_threshold_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each quote only against the threshold in effect for its symbol as of the quote time."""
    return alerts.current_matches(*_load_quotes_and_rules(spark, data_dir))


def stale_rule_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each rule's matches after a newer rule for its symbol superseded it, to find rules to retire."""
    return alerts.stale_matches(*_load_quotes_and_rules(spark, data_dir))


def threshold_crossings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match only where the price crosses a threshold from below, not on every quote above it."""
    return alerts.find_threshold_crossings(*_load_quotes_and_rules(spark, data_dir))


def pending_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rules with no matching quote, with the distance from the last close to the threshold."""
    return alerts.find_unreached_rules(*_load_quotes_and_rules(spark, data_dir))


def alerts_with_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each alerting quote with its latest matching rule and moving averages computed on the full series."""
    quotes, rules = _load_quotes_and_rules(spark, data_dir)
    series = indicators.add_indicators(
        tick_series(quotes), "close_price", sma=indicators.sma(), ema=indicators.ema()
    )
    matches = build_threshold_lookup(rules, rule=alerts.LATEST_RULE).join(
        series.rows(), "close_price"
    )
    return project(
        matches, *TICK_COLUMNS, "rule.rule_id", "rule.threshold", "sma", "ema"
    )


def trailing_threshold_alerts(
    spark: SparkSession, data_dir: str, *, basis_points: int = 200
) -> DataFrame:
    """Alert whenever a symbol's close has moved `basis_points` from the close of its previous alert."""
    return trailing_alerts(load(spark, data_dir, "live_quotes"), basis_points)


def approx_threshold_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest thresholds from the approximate median, 90th and 99th percentiles of each symbol's closes."""
    quotes = load(spark, data_dir, "live_quotes").filter(IS_PRICED_QUOTE)
    exact_aggregates = {"quote_count": "count(*)", "max_close": "max(close_price)"}
    return sketches.approx_percentiles(
        quotes, ["symbol"], "close_price", [50, 90, 99], **exact_aggregates
    )


def approx_match_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many matches each symbol's rules would produce, before running the full join."""
    return sketches.estimate_match_counts(*_load_quotes_and_rules(spark, data_dir))
