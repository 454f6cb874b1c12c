"""Model tests: exact checks where the fit is unique, otherwise evaluation on held-out data."""

from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest

from quotewright.models.linear import LinearModel
from quotewright.plans import models
from quotewright.sources.tables import Table
from tests import by_hand
from tests.support import (
    assert_same_rows,
    at,
    collect_sorted_rows,
    run_sql,
    write_tables,
)


def _compute_brier_score(probabilities, outcomes):
    return np.mean((np.array(probabilities) - np.array(outcomes)) ** 2)


def _compute_roc_auc(scores, outcomes):
    scores = np.array(scores)
    outcomes = np.array(outcomes)
    return (np.sign(scores[outcomes][:, None] - scores[~outcomes]).mean() + 1) / 2


def _write_returns(folder, returns):
    rows = [
        {
            "symbol": symbol,
            "price_date": str(date(2020, 1, 1) + timedelta(days=n)),
            "price": price,
        }
        for symbol, series in returns.items()
        for n, price in enumerate(100 * np.cumprod([1, *(1 + np.array(series))]))
    ]
    return write_tables(
        folder, daily_prices=[{**row, "price_id": n} for n, row in enumerate(rows)]
    )


def test_next_move_model_is_on_par_with_persistence_baseline(
    spark, sample_dir, tmp_path
):
    train_outcomes = {True: [], False: []}
    holdout = []
    for symbol, series in by_hand.load_daily_series(sample_dir).items():
        days, prices = list(series), list(series.values())
        for n in range(1, len(days) - 1):
            fell, gained = prices[n] < prices[n - 1], prices[n + 1] >= prices[n]
            if days[n + 1] < "2024-02-01":
                train_outcomes[fell].append(gained)
            if days[n] >= "2024-02-01":
                holdout.append((symbol, days[n], gained, fell))
    holdout.sort()
    rows = collect_sorted_rows(
        models.next_move_model(spark, sample_dir, model=str(tmp_path))
    )
    assert [row[:3] for row in rows] == [row[:3] for row in holdout]
    outcomes = [row[2] for row in rows]
    gain_rates = {fell: np.mean(gains) for fell, gains in train_outcomes.items()}
    baseline = _compute_brier_score([gain_rates[row[3]] for row in holdout], outcomes)
    assert _compute_brier_score([row[3] for row in rows], outcomes) <= baseline + 0.004
    assert LinearModel.load(Table(spark, str(tmp_path))).weights["fell"] < 0
    assert_same_rows(models.next_move_model(spark, sample_dir), rows, tolerance=0)


def test_forecast_matches_least_squares_fit(spark, data_dir):
    designs, targets, last_rows = [], [], []
    for symbol, series in by_hand.load_daily_series(data_dir).items():
        prices = pd.Series(series)
        if len(prices) > 1:
            bases = (
                prices.shift(),
                prices.rolling(3, min_periods=1).mean(),
                prices.ewm(span=12).mean(),
            )
            design = np.column_stack(
                [
                    np.ones(len(prices)),
                    *((prices / b - 1).clip(-0.2, 0.2) for b in bases),
                ]
            )
            designs.append(design[1:-1])
            targets.append(design[2:, 1])
            last_rows.append((symbol, prices.index[-1], prices.iloc[-1], design[-1]))
    weights = np.linalg.lstsq(np.vstack(designs), np.concatenate(targets))[0]
    expected = [
        (symbol, day, price, price * (1 + row @ weights))
        for symbol, day, price, row in last_rows
    ]
    assert_same_rows(models.next_price_forecast(spark, data_dir), expected)


def test_forecast_predicts_no_change_for_constant_prices(spark, tmp_path):
    folder = _write_returns(tmp_path, {"FLAT": [0.0] * 5})
    assert_same_rows(
        models.next_price_forecast(spark, folder),
        [("FLAT", "2020-01-06", 100.0, 100.0)],
    )


_RULE_EXAMPLES_SQL = """
SELECT rule_id, symbol, threshold,
       last(close_price ORDER BY quote_time, quote_id) FILTER (quote_time <= rule_time) AS last_close,
       bool_or(close_price >= threshold AND quote_time > rule_time AND quote_time <= rule_time + INTERVAL 24 HOURS),
       rule_time
FROM alert_rules JOIN live_quotes USING (symbol)
WHERE close_price > 0 AND isfinite(close_price) AND threshold > 0 AND isfinite(threshold)
GROUP BY rule_id, symbol, threshold, rule_time
HAVING last_close IS NOT NULL
"""


def test_rule_examples_and_outcomes_match_reference_sql(
    spark, awkward_dir, tiny_limits
):
    expected = [
        row[:5]
        for row in collect_sorted_rows(run_sql(awkward_dir, _RULE_EXAMPLES_SQL))
        if row[5] >= at("03-11")
    ]
    assert_same_rows(
        models.rule_trigger_model(spark, awkward_dir).drop("p_reached"), expected
    )


def test_rule_model_ranking_and_calibration_on_holdout(spark, sample_dir):
    examples = collect_sorted_rows(run_sql(sample_dir, _RULE_EXAMPLES_SQL))
    rows = collect_sorted_rows(models.rule_trigger_model(spark, sample_dir))
    assert_same_rows(
        [row[:5] for row in rows],
        [row[:5] for row in examples if row[5] >= at("03-11")],
    )
    outcomes = [row[4] for row in rows]
    probabilities = [row[5] for row in rows]
    assert (
        _compute_roc_auc(probabilities, outcomes)
        >= _compute_roc_auc([row[3] / row[2] for row in rows], outcomes) - 0.05
    )
    train_base_rate = np.mean([row[4] for row in examples if row[5] < at("03-10")])
    assert _compute_brier_score(probabilities, outcomes) <= _compute_brier_score(
        train_base_rate, outcomes
    )


def test_clustering_converges_and_is_deterministic(spark, data_dir, tmp_path):
    rows = collect_sorted_rows(
        models.symbol_clusters(spark, data_dir, model=str(tmp_path))
    )
    returns = {
        symbol: np.array(list(days.values()))
        for symbol, days in by_hand.compute_daily_returns(data_dir).items()
    }
    profiles = [
        (symbol, 1 + r.mean(), r.std(), (r >= 0).mean())
        for symbol, r in returns.items()
    ]
    assert_same_rows([row[:4] for row in rows], profiles)

    points, labels = np.array([row[1:4] for row in rows]), np.array(
        [row[4] for row in rows]
    )
    points = (points - points.mean(0)) / points.std(0)
    assert set(labels) == set(range(5))
    centroids = np.array([points[labels == label].mean(0) for label in range(5)])
    assert (
        np.linalg.norm(points[:, None] - centroids, axis=2).argmin(1) == labels
    ).mean() >= 0.98
    assert np.allclose(
        Table(spark, str(tmp_path)).read().first().centres, centroids, atol=1e-3
    )
    assert_same_rows(models.symbol_clusters(spark, data_dir), rows)


@pytest.mark.parametrize("distinct", [1, 3, 5])
def test_few_distinct_profiles_get_one_cluster_each(spark, tmp_path, distinct):
    folder = _write_returns(
        tmp_path,
        {f"S{n}": [0.01 * min(n, distinct - 1), -0.01] * 20 for n in range(40)},
    )
    assert (
        models.symbol_clusters(spark, folder).select("cluster_no").distinct().count()
        == distinct
    )


def test_best_ema_period(spark, data_dir):
    series = {
        s: pd.Series([tick[3] for tick in ticks])
        for s, ticks in by_hand.load_tick_series(data_dir).items()
    }
    rows = collect_sorted_rows(models.ema_period_fit(spark, data_dir))
    assert [row[:2] for row in rows] == sorted(
        (s, len(closes)) for s, closes in series.items() if len(closes) >= 30
    )
    for symbol, _, best_period, best_error, default_error in rows:
        closes = series[symbol]
        errors = {
            period: (closes - closes.ewm(span=period).mean().shift()).abs().mean()
            for period in range(2, 31)
        }
        expected = (errors[best_period], min(errors.values()), errors[12])
        assert (best_error, best_error, default_error) == pytest.approx(
            expected, rel=0, abs=1e-9 * closes.abs().mean()
        )


def test_recovers_synthetic_regimes_and_labels_stationary_noise_calm(spark, tmp_path):
    rng = np.random.default_rng(0)
    is_turbulent = np.arange(900) % 150 >= 100
    returns = {
        f"PHASED{n}": rng.normal(0, np.where(is_turbulent, 0.04, 0.01))[: 900 - 70 * n]
        for n in range(4)
    }
    folder = _write_returns(
        tmp_path / "data",
        {**returns, "STEADY": rng.normal(0, 0.02, 700), "FLAT": [0.0] * 40},
    )
    regimes = (
        models.volatility_regimes(spark, folder, model=str(tmp_path / "model"))
        .toPandas()
        .sort_values("price_date")
    )
    saved_model = (
        Table(spark, str(tmp_path / "model")).read().toPandas().set_index("symbol")
    )

    for symbol, series in returns.items():
        labels = regimes[regimes.symbol == symbol].regime.to_numpy() == "turbulent"
        assert (labels == is_turbulent[: len(series)]).mean() > 0.93
        assert saved_model.calm_volatility[symbol] == pytest.approx(0.01, rel=0.15)
        assert saved_model.turbulent_volatility[symbol] == pytest.approx(0.04, rel=0.15)
    assert set(regimes[regimes.symbol.isin(["STEADY", "FLAT"])].regime) == {"calm"}
    assert not regimes.isna().any(axis=None)
    medians = (
        regimes[regimes.symbol.isin(returns)]
        .groupby("regime")[["alert_move", "ema_period"]]
        .median()
    )
    assert medians.alert_move.turbulent > 2 * medians.alert_move.calm
    assert medians.ema_period.turbulent < medians.ema_period.calm


def test_all_series_are_labelled_and_short_series_are_calm(spark, data_dir):
    regimes_by_symbol = (
        models.volatility_regimes(spark, data_dir).toPandas().groupby("symbol")
    )
    lengths = {
        symbol: max(len(prices) - 1, 1)
        for symbol, prices in by_hand.load_daily_series(data_dir).items()
    }
    assert regimes_by_symbol.size().to_dict() == lengths
    assert all(
        set(rows.regime) == {"calm"} for _, rows in regimes_by_symbol if len(rows) < 30
    )


def test_regime_probabilities_are_stable_under_tighter_tolerance(
    spark, sample_dir, monkeypatch
):
    def compute_probabilities():
        return collect_sorted_rows(
            models.volatility_regimes(spark, sample_dir).select(
                "symbol", "price_date", "p_turbulent"
            )
        )

    baseline = compute_probabilities()
    monkeypatch.setattr("quotewright.models.regimes._TOLERANCE", 1e-10)
    assert (
        max(
            abs(a[2] - b[2])
            for a, b in zip(baseline, compute_probabilities(), strict=True)
        )
        < 0.01
    )
