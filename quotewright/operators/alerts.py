"""Match quotes against alert rule thresholds without materialising every matching pair."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from quotewright.functions.columns import aggregate, extend, comma_separated, project
from quotewright.functions.numbers import is_finite, format_plain_decimal
from quotewright.functions.times import (
    timestamp_from_micros,
    elapsed_micros,
    format_utc,
)
from quotewright.operators import measures
from quotewright.operators.bars import last_quote_value
from quotewright.operators.joins import LookupTable, AsOfInput, as_of_join
from quotewright.operators.measures import Lag
from quotewright.operators.prices import (
    IS_PRICED_QUOTE,
    IS_PRICED_RULE,
    TICK_COLUMNS,
    tick_series,
    valid_ticks,
)
from quotewright.operators.range_index import AsOfLookup
from quotewright.operators.rule_book import RULE_KEY, RuleMatcher, SinceRuleMeasures
from quotewright.operators.series import Series
from quotewright.sources.scratch import materialise

RULE_COLUMNS = ("rule_id", "symbol", "threshold", "rule_time")
MATCH_COLUMNS = (
    "quote_id",
    "rule_id",
    "symbol",
    "quote_time",
    "close_price",
    "threshold",
    "rule_time",
)
LATEST_RULE = measures.greatest("struct(rule_time, rule_id, threshold)")

# The notification's fixed subject ("data notice") and the labels of its four lines.
SUBJECT = "Thông báo về dữ liệu"
_BODY_LABELS = ("Date", "Close", "Price Config", "Timestamp Config")


def find_latest_match(
    quotes: DataFrame, rules: DataFrame, on: Sequence[str], per: Sequence[str]
) -> DataFrame:
    """Return the latest match for each `per` group (or overall if empty), using `on` as the join keys.

    Matches are ranked by quote time, then rule time (nulls lowest), then quote id, then rule id.
    """
    closes = AsOfInput(quotes.filter(IS_PRICED_QUOTE), "close_price", "quote_id")
    thresholds = AsOfInput(rules.filter(IS_PRICED_RULE), "threshold", "rule_id")
    matches = as_of_join(closes, thresholds, on, _rule=LATEST_RULE).filter(
        "_rule IS NOT NULL"
    )
    sort_keys = "quote_time, _rule.rule_time, quote_id, _rule.rule_id"
    latest = aggregate(
        matches,
        per,
        _best=f"max(struct({sort_keys}, symbol, close_price, _rule.threshold))",
    )
    return project(
        latest.filter("_best IS NOT NULL"),
        *(f"_best.{column}" for column in MATCH_COLUMNS),
    )


def latest_alerting_quotes_by_symbol(quotes: DataFrame, rules: DataFrame) -> DataFrame:
    """Return each symbol's latest quotes that match any rule, including ties on quote time.

    Only these quotes can be part of a latest match, and finding them needs just scans and per-symbol aggregates.
    """
    priced_quotes = project(quotes.filter(IS_PRICED_QUOTE), *TICK_COLUMNS)
    latest_times = LookupTable(
        aggregate(
            _filter_alerting_quotes(priced_quotes, rules),
            ["symbol", "_floor"],
            _newest="max(quote_time)",
        ),
        ["symbol"],
    )
    return materialise(
        latest_times.join(
            priced_quotes,
            "left_semi",
            "close_price >= _floor AND quote_time <=> _newest",
        )
    )


def latest_alerting_quotes(quotes: DataFrame, rules: DataFrame) -> DataFrame:
    """Return all priced quotes at the latest time any quote matches a rule, using a filter that allows data skipping."""
    priced_quotes = project(quotes.filter(IS_PRICED_QUOTE), *TICK_COLUMNS)
    [(latest_micros,)] = (
        _filter_alerting_quotes(priced_quotes, rules)
        .selectExpr("unix_micros(max(quote_time))")
        .collect()
    )
    return priced_quotes.filter(
        f"quote_time <=> {timestamp_from_micros(latest_micros)}"
    )


def _filter_alerting_quotes(quotes: DataFrame, rules: DataFrame) -> DataFrame:
    min_thresholds = LookupTable(
        aggregate(rules.filter(IS_PRICED_RULE), ["symbol"], _floor="min(threshold)"),
        ["symbol"],
    )
    return min_thresholds.join(quotes, where="close_price >= _floor")


def with_notification(matches: DataFrame) -> DataFrame:
    """Add the `subject` and the four-line `body` of each match's notification."""
    values = (
        format_utc("quote_time"),
        format_plain_decimal("close_price"),
        format_plain_decimal("threshold"),
        format_utc("rule_time"),
    )
    lines = comma_separated(
        f"concat('{label}: ', coalesce({value}, 'None'))"
        for label, value in zip(_BODY_LABELS, values)
    )
    return extend(matches, subject=f"'{SUBJECT}'", body=rf"concat_ws('\n', {lines})")


def match_counts(quotes: DataFrame, rules: DataFrame) -> DataFrame:
    """Count total matches and matches predating each rule (valid or not), with the first and last match times."""
    summary = RuleMatcher.of(project(rules, *RULE_COLUMNS)).summarise(
        project(quotes, *TICK_COLUMNS),
        SinceRuleMeasures("quote_time", "rule_time", {"later": measures.count()}),
        matches=measures.count(),
        timed=measures.count("quote_time IS NOT NULL"),
        first_match_time=measures.least("quote_time"),
        last_match_time=measures.greatest("quote_time"),
    )
    return project(
        rules.join(summary, RULE_KEY, "left"),
        "rule_id",
        "symbol",
        "coalesce(matches, 0) AS match_count",
        "IF(rule_time IS NULL, 0, coalesce(timed, 0) - coalesce(later, 0)) AS earlier_count",
        "first_match_time",
        "last_match_time",
    )


def first_triggers(
    quotes: DataFrame, rules: DataFrame, strict: bool = False
) -> DataFrame:
    """Return each timestamped rule with its first match at or after `rule_time` (only after, if `strict`), or nulls."""
    matcher = RuleMatcher.of(
        project(rules.filter("rule_time IS NOT NULL"), *RULE_COLUMNS)
    )
    earliest_quote = measures.least("struct(quote_time, quote_id, close_price)")
    since_rule = SinceRuleMeasures(
        "unix_micros(quote_time)",
        f"unix_micros(rule_time) + {int(strict)}",
        {"_first": earliest_quote},
    )
    return project(
        matcher.rules.join(
            matcher.summarise(valid_ticks(quotes), since_rule), RULE_KEY, "left"
        ),
        *RULE_COLUMNS,
        "_first.quote_id",
        "_first.quote_time",
        "_first.close_price",
        wait_seconds=f"{elapsed_micros('rule_time', '_first.quote_time')} / 1e6",
    )


def current_matches(quotes: DataFrame, rules: DataFrame) -> DataFrame:
    """Match quotes against their symbol's latest rule as of the quote time. A rule without a threshold disables alerts."""
    rule_history = AsOfInput(
        rules.filter("symbol IS NOT NULL AND rule_time IS NOT NULL"),
        "rule_time",
        "rule_id",
    )
    rule_lookup = AsOfLookup(rule_history, _rule=LATEST_RULE)
    pairs = project(
        rule_lookup.join(valid_ticks(quotes), "quote_time"), *TICK_COLUMNS, "_rule.*"
    )
    return project(
        pairs.filter(f"{is_finite('threshold')} AND close_price >= threshold"),
        *MATCH_COLUMNS,
    )


def find_threshold_crossings(quotes: DataFrame, rules: DataFrame) -> DataFrame:
    """Return quote-rule pairs where the close rose to or through a threshold set at or before the quote time."""
    ticks = tick_series(quotes).rolling(previous_close=Lag("close_price")).rows()
    matcher = RuleMatcher.of(
        project(rules.filter("rule_time IS NOT NULL"), *RULE_COLUMNS)
    )
    pairs = matcher.matches(
        ticks.filter("previous_close < close_price"),
        "previous_close",
        "quote_time >= rule_time",
    )
    return project(pairs, *MATCH_COLUMNS, "previous_close")


def find_unreached_rules(quotes: DataFrame, rules: DataFrame) -> DataFrame:
    """Return rules whose threshold no close has reached, with the distance from the symbol's last close."""
    closes = aggregate(
        quotes.filter(IS_PRICED_QUOTE),
        ["symbol"],
        max_close="max(close_price)",
        last_close=last_quote_value("close_price"),
    )
    priced_rules = project(
        rules.filter(IS_PRICED_RULE), "rule_id", "symbol", "threshold"
    )
    rules_with_closes = LookupTable(closes, ["symbol"]).join(priced_rules, "left")
    return extend(
        rules_with_closes.filter("max_close IS NULL OR max_close < threshold"),
        distance="threshold - last_close",
    )


def stale_matches(quotes: DataFrame, rules: DataFrame) -> DataFrame:
    """Count each superseded rule's matches since the next rule for the same symbol replaced it."""
    rule_history = project(
        rules.filter("symbol IS NOT NULL AND rule_time IS NOT NULL"), *RULE_COLUMNS
    )
    rule_intervals = (
        Series.split(rule_history, ["symbol"], ["rule_time", "rule_id"])
        .ahead(superseded_at="rule_time")
        .rows()
    )
    matcher = RuleMatcher.of(
        materialise(rule_intervals.filter("superseded_at IS NOT NULL"))
    )
    stale_measures = {
        "_stale": measures.count(),
        "last_stale_time": measures.greatest("quote_time"),
    }
    summary = matcher.summarise(
        valid_ticks(quotes),
        SinceRuleMeasures("quote_time", "superseded_at", stale_measures),
    )
    stale_count = "coalesce(_stale, 0) AS stale_matches"
    return project(
        matcher.rules.join(summary, RULE_KEY, "left"),
        *RULE_COLUMNS,
        "superseded_at",
        stale_count,
        "last_stale_time",
    )
