"""Tests comparing sequential jobs with plain Python reference implementations."""

import random
from collections import defaultdict
from datetime import timedelta
from decimal import Decimal
from fractions import Fraction
from itertools import accumulate, pairwise

import pytest

from quotewright.operators import throttle as throttling
from quotewright.operators.throttle import throttle
from quotewright.plans import alerts, indicators, quality, replays
from quotewright.settings import FOLD_ROWS
from quotewright.sources.tables import Table
from quotewright.streaming import notifications
from tests import by_hand
from tests.by_hand import is_finite, round_to_six_decimals
from tests.support import assert_same_rows, configured, read_table, write_closes


def _compute_expected_wilder_rsi(data_dir):
    for ticks in by_hand.load_tick_series(data_dir).values():
        changes = [
            current - previous
            for previous, current in pairwise(
                round_to_six_decimals(tick[3]) for tick in ticks
            )
        ]
        gain = loss = Decimal(0)
        yield (*ticks[0], None)
        for count, (tick, change) in enumerate(zip(ticks[1:], changes), 1):
            weight = 14 if count <= 14 else 13
            gain = (weight * gain + max(change, 0)) / 14
            loss = (weight * loss + max(-change, 0)) / 14
            yield (
                *tick,
                (
                    float(100 * gain / (gain + loss))
                    if count >= 14 and gain + loss
                    else None
                ),
            )


def _compute_expected_trailing_alerts(data_dir):
    for ticks in by_hand.load_tick_series(data_dir).values():
        anchor, count = None, 0
        for tick in (tick for tick in ticks if round_to_six_decimals(tick[3]) > 0):
            anchor = anchor or tick[3]
            ratio = Fraction(round_to_six_decimals(tick[3])) / Fraction(
                round_to_six_decimals(anchor)
            )
            if abs(ratio - 1) >= Fraction(2, 100):
                count += 1
                yield (*tick, anchor, "up" if ratio > 1 else "down", count)
                anchor = tick[3]


def _compute_expected_outliers(data_dir):
    groups = defaultdict(dict)
    for ticks in by_hand.load_tick_series(data_dir).values():
        for tick in ticks:
            groups[tick[1], by_hand.to_utc_date(tick[2])][tick] = Fraction(
                round_to_six_decimals(tick[3])
            )
    for remaining in groups.values():
        for iteration in range(1, len(remaining)):
            mean = sum(remaining.values()) / len(remaining)
            limit = (
                16
                * sum((close - mean) ** 2 for close in remaining.values())
                / len(remaining)
            )
            outliers = [
                tick for tick, close in remaining.items() if (close - mean) ** 2 > limit
            ]
            if not outliers:
                break
            for tick in outliers:
                del remaining[tick]
                yield (*tick, iteration)


def test_wilder_rsi(spark, data_dir):
    assert_same_rows(
        indicators.rsi_wilder(spark, data_dir), _compute_expected_wilder_rsi(data_dir)
    )


def test_wilder_rsi_handles_underflow_during_long_flat_period(spark, tmp_path):
    folder = write_closes(
        tmp_path, [5.0] * 20 + [6.0, 5.5] + [5.5] * 12_000 + [5.4, 5.45]
    )
    assert_same_rows(
        indicators.rsi_wilder(spark, folder), _compute_expected_wilder_rsi(folder)
    )


def test_trailing_alerts(spark, data_dir):
    assert_same_rows(
        alerts.trailing_threshold_alerts(spark, data_dir),
        _compute_expected_trailing_alerts(data_dir),
        tolerance=0,
    )


@pytest.mark.parametrize(
    "closes",
    [
        pytest.param([100 + n / 50 for n in range(3000)], id="only rising"),
        pytest.param(
            [100 - n / 1000 for n in range(3000)], id="segments without alerts"
        ),
        pytest.param(
            [100.0, 102.0, 99.96, 101.9592, 101.9591] * 500,
            id="exactly on the threshold",
        ),
        pytest.param(
            [
                c / 100
                for c in accumulate(
                    random.Random(3).choices([-9, 9], k=6000), initial=9000
                )
            ],
            id="walk",
        ),
        pytest.param(
            [c / 1e6 for c in random.Random(4).choices(range(48, 54), k=2000)],
            id="smallest prices",
        ),
        pytest.param(
            [100 + n / 1e4 for n in range(25_000)], id="creeping up in many legs"
        ),
        pytest.param(
            [1e301, 1e305, 1.02e305, 1.021e305, 1.7e308, 1e10, 9.8e9, 9.7e9] * 40,
            id="largest prices",
        ),
    ],
)
def test_trailing_alerts_propagate_anchor_across_segments(
    spark, tmp_path, tiny_limits, closes
):
    folder = write_closes(tmp_path, closes)
    with configured(
        spark,
        {
            FOLD_ROWS.key: len(closes) // 5,
            "spark.sql.execution.arrow.maxRecordsPerBatch": 50,
        },
    ):
        assert_same_rows(
            alerts.trailing_threshold_alerts(spark, folder),
            _compute_expected_trailing_alerts(folder),
            tolerance=0,
        )


def test_bad_tick_filter_returns_outliers_and_writes_clean_ticks(
    spark, data_dir, tmp_path
):
    expected = list(_compute_expected_outliers(data_dir))
    assert_same_rows(
        quality.bad_tick_filter(spark, data_dir, cleaned=str(tmp_path)), expected
    )
    valid_ids = {
        tick[0]
        for ticks in by_hand.load_tick_series(data_dir).values()
        for tick in ticks
    }
    remaining = [(quote_id,) for quote_id in valid_ids - {row[0] for row in expected}]
    assert_same_rows(Table(spark, str(tmp_path)).read().select("quote_id"), remaining)


@pytest.mark.parametrize(
    ("closes", "removed"),
    [
        pytest.param([10.0] * 16 + [99.0], 0, id="exactly four deviations"),
        pytest.param([10.0] * 17 + [10.000001], 1, id="just beyond"),
        pytest.param(
            [10.0, 10.5] * 20 + [(-30.0) ** n for n in range(1, 13)],
            12,
            id="one per iteration",
        ),
        pytest.param([10.0, 10.5] * 20 + [1e300], 1, id="absurd price"),
        pytest.param([1e22] * 30 + [1e30], 1, id="all huge"),
        pytest.param(
            [-1e250] * 16 + [1.7e308], 0, id="huge and exactly four deviations"
        ),
        pytest.param(
            [10.0, 10.5] * 20 + [-1.7e308, 1e200, 3e21, 2e9], 4, id="every size"
        ),
    ],
)
def test_bad_tick_edge_cases(spark, tmp_path, closes, removed):
    folder = write_closes(tmp_path, closes)
    expected = list(_compute_expected_outliers(folder))
    assert len(expected) == removed
    assert_same_rows(quality.bad_tick_filter(spark, folder), expected)


def test_throttle_handles_long_event_chain(spark, tiny_limits):
    times_by_symbol = {
        "busy": sorted(random.Random(5).sample(range(20_000), 1500)),
        "quiet": [0, 99, 100, 150, 200],
    }
    expected = []
    for symbol, times in times_by_symbol.items():
        emitted_times = [times[0]]
        for ts in times:
            emitted_times += [ts] * (ts >= emitted_times[-1] + 100)
        expected += [
            (symbol, ts, -ts, sequence_no)
            for sequence_no, ts in enumerate(emitted_times, 1)
        ]
    rows = [
        (symbol, ts, -ts) for symbol, times in times_by_symbol.items() for ts in times
    ]
    assert_same_rows(
        throttle(
            spark.createDataFrame(rows, "symbol string, at bigint, event bigint"), 100
        ),
        expected,
    )


@pytest.mark.parametrize("fold_rows", [150, 3_000])
def test_throttle_limits_chained_runs_for_hot_symbol(
    spark, tiny_limits, monkeypatch, fold_rows
):
    rng = random.Random(6)
    run_counts = []
    original_chain = throttling._chain
    times = [
        *rng.choices(range(-3_000, 2_000), k=4_000),
        *rng.choices(range(9_500, 12_000), k=2_000),
        50_000,
    ]
    expected = []
    for ts, event in sorted((ts, event) for event, ts in enumerate(times)):
        if not expected or ts >= expected[-1][1] + 1_000:
            expected.append(("busy", ts, event, len(expected) + 1))
    rows = [("busy", ts, event) for event, ts in enumerate(times)] + [
        ("quiet", 5, 2),
        ("quiet", 5, 1),
    ]
    monkeypatch.setattr(
        throttling,
        "_chain",
        lambda runs, cooldown: run_counts.append(runs.count())
        or original_chain(runs, cooldown),
    )
    with configured(spark, {FOLD_ROWS.key: fold_rows}):
        throttled_df = throttle(
            spark.createDataFrame(rows, "symbol string, at bigint, event bigint"), 1_000
        )
    assert_same_rows(throttled_df, [*expected, ("quiet", 5, 1, 1)])
    assert 150 < run_counts[0] < len(times) / 4


def test_threshold_filter_keeps_only_rules_setting_new_minimum(spark):
    rules = [
        ("AAA", None, None, 8.0),
        *(
            ("AAA", n, n, threshold)
            for n, threshold in enumerate([9.0, 7.0, 7.0, 7.5, 6.0])
        ),
    ]
    schema = "symbol string, arrived_at bigint, rule_id bigint, lowest double"
    filtered_df = notifications._filter_new_min_thresholds(
        spark.createDataFrame([*rules, ("BBB", 2, 9, 50.0)], schema)
    )
    assert_same_rows(filtered_df.select("rule_id"), [(None,), (1,), (4,), (9,)])


def test_cooldown(spark, data_dir):
    rules = defaultdict(list)
    for rule in read_table(data_dir, "alert_rules"):
        if rule["symbol"] is not None and is_finite(rule["threshold"]):
            rules[rule["symbol"]].append(rule)
    sent_times, expected = defaultdict(list), []
    for quote in sorted(
        read_table(data_dir, "live_quotes"),
        key=lambda row: (row["arrived_at"], row["quote_id"]),
    ):
        symbol, close, now = quote["symbol"], quote["close_price"], quote["arrived_at"]
        eligible = is_finite(close) and any(
            r["arrived_at"] < now and r["threshold"] <= close for r in rules[symbol]
        )
        if eligible and (
            not sent_times[symbol] or now - sent_times[symbol][-1] >= timedelta(hours=1)
        ):
            sent_times[symbol].append(now)
            expected.append(
                (quote["quote_id"], symbol, close, now, len(sent_times[symbol]))
            )
    assert_same_rows(
        replays.stream_alert_cooldown(spark, data_dir, batches=7), expected
    )
