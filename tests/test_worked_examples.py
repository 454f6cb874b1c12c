"""Test jobs on small inputs against hand-calculated expected results."""

import math
from datetime import date, timedelta
from decimal import Decimal

import pytest

from quotewright.plans import alerts, indicators, market, quality, replays
from tests.support import assert_same_rows, at, collect_sorted_rows, write_tables


def nth_day(n):
    return date(2024, 1, 1) + timedelta(days=n - 1)


def nth_day_iso(n):
    return str(nth_day(n))


def nth_minute(n):
    return at("03-04") + timedelta(minutes=n)


def make_prices(**series):
    """Build daily price rows for each symbol, starting on day 1."""
    rows = [
        (symbol, nth_day_iso(n), price)
        for symbol, prices in series.items()
        for n, price in enumerate(prices, 1)
    ]
    return [
        dict(zip(("price_id", "symbol", "price_date", "price"), (n, *row)))
        for n, row in enumerate(rows)
    ]


def make_quote(n, close, **overrides):
    """Build a quote with ID n, defaulting to symbol A at minute n."""
    timestamps = dict.fromkeys(["quote_time", "arrived_at"], nth_minute(n))
    return {
        "quote_id": n,
        "symbol": "A",
        "close_price": close,
        **timestamps,
        **overrides,
    }


def quotes(*closes):
    return [make_quote(n, close) for n, close in enumerate(closes, 1)]


def make_rule(rule_id, threshold, minute, symbol="A"):
    rule_time = None if minute is None else nth_minute(minute)
    return {
        "rule_id": rule_id,
        "symbol": symbol,
        "threshold": threshold,
        "rule_time": rule_time,
        "arrived_at": nth_minute(0),
    }


def make_bar(archive_id, symbol, day, close=None, volume=None, **extra_prices):
    prices = {
        name: value and Decimal(str(value))
        for name, value in {"close_price": close, **extra_prices}.items()
    }
    return {
        "archive_id": archive_id,
        "symbol": symbol,
        "trade_date": nth_day(day),
        "volume": volume,
        **prices,
    }


def make_message(partition_no, offset_no, arrived_at, payload=b"{}"):
    position = {"partition_no": partition_no, "offset_no": offset_no}
    return {
        **position,
        "topic": "any",
        "arrived_at": at(arrived_at),
        "payload": payload,
    }


@pytest.fixture
def gives(spark, tmp_path):
    """Return a helper that runs a job on the given tables and asserts it produces the expected rows."""
    return lambda job, expected, **tables: assert_same_rows(
        job(spark, write_tables(tmp_path, **tables)), expected
    )


def test_macd(gives):
    # After prices 10 and 62, the fast and slow EMAs are 10 + 52 * 13/24 and 10 + 52 * 27/52; the signal line weights their difference by 5/9.
    expected = [
        ("A", nth_day_iso(1), 10.0, 0.0, 0.0, 0.0),
        ("A", nth_day_iso(2), 62.0, 7 / 6, 35 / 54, 28 / 54),
    ]
    gives(indicators.macd, expected, daily_prices=make_prices(A=[10, 62]))


def test_indicator_screen(spark, tmp_path):
    high_rsi_prices = [10] * 13 + [9, 35]
    neutral_rsi_prices = [10] * 13 + [9, 22]
    data_dir = write_tables(
        tmp_path,
        daily_prices=make_prices(
            A=high_rsi_prices, B=high_rsi_prices, C=neutral_rsi_prices, D=[4, 28]
        ),
    )
    screen_df = indicators.indicator_screen(spark, data_dir)
    assert collect_sorted_rows(screen_df.drop("ema")) == [
        *((symbol, nth_day_iso(15), 35.0, 11.6, 18.0, 66.67, 1) for symbol in "AB"),
        ("C", nth_day_iso(15), 22.0, 10.73, 13.67, 50.0, 3),
        ("D", nth_day_iso(2), 28.0, 16.0, 16.0, None, None),
    ]
    assert screen_df.filter("symbol = 'D'").first().ema == pytest.approx(17)


def test_crossover_signals_skip_first_sma_difference(gives):
    expected = [
        (14, "A", nth_minute(14), 34.0, 16.0, 11.5, "buy"),
        (17, "A", nth_minute(17), 4.0, 8.0, 11.0, "sell"),
    ]
    gives(
        market.sma_crossover_signals,
        expected,
        live_quotes=quotes(*[10] * 12, 4, 34, 10, 10, 4),
    )


def test_backtest_accrues_returns_only_when_previous_row_is_long(gives):
    expected = [
        ("A", 3, 12, 0.75, 0.5, 1, 1.5),
        ("A", 10, 50, 1.0, 1.0, 0, 1.5),
        ("A", 50, 200, 1.0, 1.0, 0, 1.5),
    ]
    gives(
        market.crossover_backtest,
        expected,
        daily_prices=make_prices(A=[10] * 12 + [20, 30, 15]),
    )


def test_rsi_zone_thresholds_are_inclusive(gives):
    # The RSI is 70, 70, 50 and then 30.
    expected = [
        ("A", nth_day_iso(15), nth_day_iso(16), "overbought", 2, False),
        ("A", nth_day_iso(18), nth_day_iso(18), "oversold", 1, True),
    ]
    gives(
        market.rsi_zone_episodes,
        expected,
        daily_prices=make_prices(A=[100] * 13 + [121, 112, 112, 100, 72]),
    )


def test_forward_returns_are_not_clipped(gives):
    prices = make_prices(A=[5] * 14 + [10] * 5 + [80], B=[5] * 14 + [10] * 5 + [5])
    gives(market.rsi_forward_returns, [(90, 2, 1, 1, 3.25, 1.0)], daily_prices=prices)


def test_market_breadth(gives):
    expected = [
        (nth_day_iso(1), 3, 0, 0, 0, 0, 0),
        (nth_day_iso(2), 2, 1, 0, 1, 1, 1),
        (nth_day_iso(3), 2, 0, 2, 0, 1, -1),
    ]
    gives(
        market.market_breadth,
        expected,
        daily_prices=make_prices(A=[1, 9, 6], B=[5, 5], C=[3, None, 2]),
    )


def test_top_movers_break_ties_by_symbol_and_limit_to_ten(gives):
    prices = make_prices(
        **dict.fromkeys("ABCDEFGHIJ", [2, 3]), Z=[1, 2], FLAT=[1, 1], DOWN=[4, 1]
    )
    gainers = [
        (nth_day_iso(2), "gainer", rank, symbol, 3.0, 1.5)
        for rank, symbol in enumerate("ABCDEFGHI", 2)
    ]
    top_ranked = [
        (nth_day_iso(2), "gainer", 1, "Z", 2.0, 2.0),
        (nth_day_iso(2), "loser", 1, "DOWN", 1.0, 0.25),
    ]
    gives(market.top_movers, top_ranked + gainers, daily_prices=prices)


def test_market_beta(gives):
    # The returns are (0.2, -0.1) after clipping, (0.1, 0.1) and (0, 0), so the market returns are (0.1, 0).
    prices = make_prices(A=[100, 200, 180], B=[100, 110, 121], C=[7, 7, 7], D=[1])
    expected = [
        ("A", 2, 3.0, -0.1, 1.0),
        ("B", 2, 0.0, 0.1, None),
        ("C", 2, 0.0, 0.0, None),
    ]
    gives(
        market.market_beta, [*expected, ("D", 0, None, None, None)], daily_prices=prices
    )


def test_value_at_risk_uses_two_lowest_ratios_at_21_observations(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, daily_prices=make_prices(A=[16, 8] + [2] * 20 + [0.75])
    )
    rows = [
        row[2:] for row in collect_sorted_rows(market.value_at_risk(spark, data_dir))
    ]
    assert rows[:3] == [
        (None, 0, None, None, None),
        (0.5, 0, None, None, None),
        (0.25, 1, 0.5, 0.5, True),
    ]
    assert rows[-2:] == [(1.0, 20, 0.25, 0.25, False), (0.375, 21, 0.5, 0.375, True)]


def test_daily_bars_fall_back_to_close_price(gives):
    ticks = [
        make_quote(1, 10, high_price=math.inf, volume=1),
        make_quote(2, 30, low_price=8, volume=3),
        make_quote(3, 20, volume=-5),
    ]
    gives(
        market.daily_bars,
        [("A", date(2024, 3, 4), 10.0, 30.0, 8.0, 20.0, 4, 25.0, 3)],
        live_quotes=ticks,
    )


def test_chart_downsample_buckets_quotes(gives):
    merged_bucket = ("A", 0, 2, nth_minute(1), nth_minute(2), 1.0, 9.0, 1.0)
    single_quote_buckets = [
        ("A", n, 1, nth_minute(n + 2), nth_minute(n + 2), 5.0, 5.0, 5.0)
        for n in range(1, 100)
    ]
    gives(
        market.chart_downsample,
        [merged_bucket, *single_quote_buckets],
        live_quotes=quotes(9, 1, *[5] * 99),
    )


def test_range_indicators(gives):
    bars = [
        make_bar(1, "A", 1, 10, 5),
        make_bar(2, "A", 2, 13, 7, high_price=12, low_price=14),
        make_bar(3, "A", 3, 11, -9),
    ]
    expected = [
        ("A", nth_day(1), 10, 0, 0.0, None, 0),
        ("A", nth_day(2), 13, 4, 2.0, 75.0, 7),
    ]
    expected += [("A", nth_day(3), 11, 2, 2.0, 25.0, 7)]
    gives(indicators.archive_range_indicators, expected, quote_archive=bars)


TICKS = quotes(12, 8, 12, 25, 25)
RULES = [
    make_rule(1, 10, 2),
    make_rule(2, 20, 4),
    make_rule(3, None, 5),
    make_rule(4, 11, None),
]


def test_only_the_current_threshold_matches(gives):
    expected = [
        (3, 1, "A", nth_minute(3), 12.0, 10.0, nth_minute(2)),
        (4, 2, "A", nth_minute(4), 25.0, 20.0, nth_minute(4)),
    ]
    gives(
        alerts.current_threshold_matches, expected, live_quotes=TICKS, alert_rules=RULES
    )


def test_stale_rule_matches(gives):
    expected = [
        (1, "A", 10.0, nth_minute(2), nth_minute(4), 2, nth_minute(5)),
        (2, "A", 20.0, nth_minute(4), nth_minute(5), 1, nth_minute(5)),
    ]
    gives(alerts.stale_rule_matches, expected, live_quotes=TICKS, alert_rules=RULES)


def test_threshold_crossings(gives):
    expected = [
        (3, 1, "A", nth_minute(3), 12.0, 10.0, nth_minute(2), 8.0),
        (4, 2, "A", nth_minute(4), 25.0, 20.0, nth_minute(4), 12.0),
    ]
    gives(alerts.threshold_crossings, expected, live_quotes=TICKS, alert_rules=RULES)


def test_pending_rules(gives):
    rules = [
        make_rule(1, 12, 9),
        make_rule(2, 13, 0),
        make_rule(3, 1, 0, "B"),
        make_rule(4, math.inf, 0),
    ]
    expected = [(2, "A", 13.0, 12.0, 8.0, 5.0), (3, "B", 1.0, None, None, None)]
    gives(alerts.pending_rules, expected, live_quotes=quotes(12, 8), alert_rules=rules)


def test_alert_moving_averages_include_non_alerting_quotes(gives):
    expected = [(2, "A", nth_minute(2), 28.0, 2, 20.0, 16.0, 17.0)]
    gives(
        alerts.alerts_with_indicators,
        expected,
        live_quotes=quotes(4, 28),
        alert_rules=RULES,
    )


def test_stream_static_join_matches_quotes_to_rules(gives):
    expected = [
        (1, "A", nth_minute(1), 11.0, 2, 11.0, 4),
        (3, "A", nth_minute(3), 25.0, 3, 20.0, 2),
    ]
    gives(
        replays.stream_static_matches,
        expected,
        live_quotes=quotes(11, 8, 25),
        alert_rules=RULES,
    )


DELIVERIES = {
    "quote_messages": [
        *[make_message(0, 5, "03-10 09:10", b"abc")] * 2,
        make_message(0, 6, "03-10 09:50", None),
        make_message(0, 4, "03-11 00:00"),
        *[make_message(0, 10, "03-11 00:00", b"")] * 2,
    ],
    "rule_messages": [make_message(0, 1, "03-12 08:00", None)],
}


def test_ingest_audit_returns_summary_and_writes_log(spark, tmp_path):
    summary_df = quality.ingest_audit(
        spark, write_tables(tmp_path / "data", **DELIVERIES), log=str(tmp_path / "log")
    )
    assert collect_sorted_rows(summary_df) == [
        ("quotes", 0, at("03-10 09:00"), 3, 2, 5, 6, 3, 1),
        ("quotes", 0, at("03-11 00:00"), 3, 2, 4, 10, 2, 1),
        ("rules", 0, at("03-12 08:00"), 1, 1, 1, 1, 0, 1),
    ]
    assert spark.read.parquet(str(tmp_path / "log")).count() == 7


def test_offset_gaps(gives):
    gives(quality.offset_gap_audit, [("quotes", 0, 7, 9, 3, at("03-11"))], **DELIVERIES)


def test_subscribe_latest_starts_after_max_existing_offset(gives):
    expected = [
        ("quotes", 0, 10, at("03-11"), 0),
        ("rules", 0, 1, at("03-12 08:00"), None),
    ]
    gives(replays.stream_subscribe_latest, expected, **DELIVERIES)


def test_quality_report_counts_verdicts_and_writes_valid_and_quarantine_tables(
    spark, tmp_path
):
    invalid_quotes = {
        "no_symbol": make_quote(1, None, symbol=""),
        "no_time": make_quote(2, None, quote_time=None),
        "no_close": make_quote(3, math.nan, open_price=0),
        "bad_price": make_quote(4, 5, adj_close=0, volume=-1),
        "bad_range": make_quote(5, 5, high_price=4, low_price=3, volume=-1),
        "bad_volume": make_quote(6, 5, volume=-1),
    }
    data_dir = write_tables(
        tmp_path / "data",
        live_quotes=[
            *invalid_quotes.values(),
            make_quote(7, 5, high_price=4),
            make_quote(8, 5),
        ],
    )
    output_paths = {name: str(tmp_path / name) for name in ("valid", "quarantine")}
    verdicts = [(verdict, row["quote_id"]) for verdict, row in invalid_quotes.items()]
    expected = [
        (date(2024, 3, 4), verdict, 1 + (quote_id == 7), 1, quote_id)
        for verdict, quote_id in [*verdicts, ("ok", 7)]
    ]
    assert_same_rows(
        quality.quote_quality_report(spark, data_dir, **output_paths), expected
    )
    assert_same_rows(
        spark.read.parquet(output_paths["valid"]).select("quote_id"), [(7,), (8,)]
    )
    assert_same_rows(
        spark.read.parquet(output_paths["quarantine"]).select("verdict", "quote_id"),
        verdicts,
    )
