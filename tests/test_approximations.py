"""Tests that approximate jobs stay within their documented error bounds."""

from quotewright.plans import alerts, quality, replays
from quotewright.plans.common_sql import MATCHES
from tests.support import at, collect_sorted_rows, run_sql, write_tables


def _assert_quantiles(values, estimates, probabilities):
    assert list(estimates) == sorted(estimates)
    for estimate, probability in zip(estimates, probabilities, strict=True):
        assert estimate in values
        assert sum(value < estimate for value in values) <= (probability + 0.005) * len(
            values
        )
        assert sum(value <= estimate for value in values) >= (
            probability - 0.005
        ) * len(values)


def _zip_with_sql_rows(result_df, data_dir, sql):
    return zip(
        collect_sorted_rows(result_df),
        collect_sorted_rows(run_sql(data_dir, sql)),
        strict=True,
    )


def test_threshold_levels(spark, data_dir):
    sql = """SELECT symbol, list(close_price) FROM live_quotes
             WHERE symbol IS NOT NULL AND isfinite(close_price) GROUP BY symbol"""
    for row, (symbol, close_prices) in _zip_with_sql_rows(
        alerts.approx_threshold_levels(spark, data_dir), data_dir, sql
    ):
        assert row[:3] == (symbol, len(close_prices), max(close_prices))
        _assert_quantiles(close_prices, row[3:], [0.5, 0.9, 0.99])


def test_arrival_delays(spark, data_dir):
    sql = """SELECT feed, arrived_at::DATE, list((epoch_us(arrived_at) - epoch_us(sent)) / 1e6)
             FROM (SELECT 'quotes' AS feed, arrived_at, quote_time AS sent FROM live_quotes
                   UNION ALL SELECT 'rules', arrived_at, rule_time FROM alert_rules)
             WHERE sent IS NOT NULL GROUP BY ALL"""
    for row, (feed, day, delays) in _zip_with_sql_rows(
        quality.approx_arrival_delay(spark, data_dir), data_dir, sql
    ):
        max_delay_seconds = 86_400 if feed == "quotes" else 1
        assert row[:4] == (
            feed,
            day,
            len(delays),
            sum(delay > max_delay_seconds for delay in delays),
        )
        _assert_quantiles(delays, row[4:], [0.5, 0.95, 0.99])


def test_match_volume(spark, data_dir):
    sql = f"""SELECT symbol, quotes, rules, coalesce(matches, 0)
        FROM (SELECT symbol, count(*) AS quotes FROM live_quotes WHERE isfinite(close_price) GROUP BY 1)
        JOIN (SELECT symbol, count(*) AS rules FROM alert_rules WHERE isfinite(threshold) GROUP BY 1) USING (symbol)
        LEFT JOIN (SELECT symbol, count(*) AS matches FROM {MATCHES} GROUP BY 1) USING (symbol)"""
    for row, (symbol, quote_count, rule_count, match_count) in _zip_with_sql_rows(
        alerts.approx_match_volume(spark, data_dir), data_dir, sql
    ):
        assert row[:3] == (symbol, quote_count, rule_count)
        assert (
            0 <= row[3] <= quote_count * rule_count
            and abs(row[3] - match_count) <= 0.01 * quote_count * rule_count
        )


def _write_high_cardinality_data(folder):
    """Write quotes with far more symbols than the sketches track, including a few near the reporting thresholds."""
    symbols = (
        [f"S{n}" for n in range(58_000)] + [""] * 600 + ["BIG"] * 1101 + ["SMALL"] * 299
    )
    hours = [at(f"03-04 {hour:02d}:00") for hour in range(7)]
    quotes = [
        {"quote_id": n, "symbol": symbol, "arrived_at": hours[n % 7]}
        for n, symbol in enumerate(symbols)
    ]
    return write_tables(folder, live_quotes=quotes)


def test_active_symbols(spark, awkward_dir, tmp_path):
    sql = """WITH quotes AS (
                 SELECT symbol, date_trunc('hour', arrived_at) AS h FROM live_quotes WHERE symbol IS NOT NULL)
             SELECT h, count(*), count(DISTINCT symbol), (SELECT count(DISTINCT symbol) FROM quotes WHERE h <= q.h)
             FROM quotes q GROUP BY h"""
    for folder in (awkward_dir, _write_high_cardinality_data(tmp_path)):
        for row, exact_row in _zip_with_sql_rows(
            replays.approx_active_symbols(spark, folder), folder, sql
        ):
            assert row[:2] == exact_row[:2]
            assert all(
                abs(estimate - exact) <= max(2, 0.05 * exact)
                for estimate, exact in zip(row[2:], exact_row[2:])
            )


def test_busiest_symbols(spark, sample_dir, tmp_path):
    sql = "SELECT symbol, count(*) FROM live_quotes WHERE symbol IS NOT NULL GROUP BY symbol"
    for folder in (sample_dir, _write_high_cardinality_data(tmp_path)):
        exact_counts, heavy_hitters = dict(
            collect_sorted_rows(run_sql(folder, sql))
        ), collect_sorted_rows(replays.approx_busiest_symbols(spark, folder))
        total = sum(exact_counts.values())
        assert {row[0] for row in heavy_hitters} >= {
            symbol for symbol, count in exact_counts.items() if count >= 0.01 * total
        }
        for symbol, estimate, total_quotes in heavy_hitters:
            assert total_quotes == total and exact_counts[symbol] >= 0.005 * total
            assert abs(estimate - exact_counts[symbol]) <= 0.002 * total
