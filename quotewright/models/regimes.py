"""Detect calm and turbulent regimes with a two-state hidden Markov model of each symbol's daily returns.

Returns are modelled as zero-mean normal, with one variance per state. The variances and transition
probabilities are estimated per symbol by expectation maximisation (Baum-Welch). A daily series has
at most one entry per date, so Spark collects each into a single row and buckets the rows into batches
of similar series length. Each batch is fitted in vectorised form, with one matrix column per symbol.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from quotewright.functions.columns import aggregate, extend, project
from quotewright.operators.indicators import EMA_PERIOD
from quotewright.operators.joins import LookupTable
from quotewright.operators.prices import MIN_RETURNS
from quotewright.session import pickle_module_by_value
from quotewright.sources.scratch import materialise

pickle_module_by_value(__name__)

PARAMETERS = (
    "symbol",
    "has_regimes",
    "calm_volatility",
    "turbulent_volatility",
    "p_flare_up",
    "p_calm_down",
)

_FITTED_SCHEMA = (
    "symbol string, has_regimes boolean, calm_volatility double, turbulent_volatility double, "
    "p_flare_up double, p_calm_down double, "
    "days array<struct<price_date: string, daily_return: double, p_turbulent: double>>"
)
_RETURNS_PER_BATCH = 100_000
_MIN_VARIANCE = 1e-10

# A symbol's fit has converged once an iteration improves its log posterior by less than this.
_TOLERANCE = 1e-5

# Prior pseudo-counts for each state: self-transitions, switches, and days at the overall variance.
_PRIOR_STAYS = 19.0
_PRIOR_SWITCHES = 1.0
_PRIOR_DAYS = 2.0


class _FilteredProbabilities(NamedTuple):
    """Turbulent-state probabilities per day and symbol, before and after observing that day's return."""

    predicted: np.ndarray
    updated: np.ndarray
    log_likelihood: np.ndarray


def fit_regimes(returns: DataFrame) -> DataFrame:
    """Fit a model per symbol, returning its PARAMETERS and each day's turbulent-state probability.

    If there are too few returns, or two states fit no better than one by the Bayesian information
    criterion, `has_regimes` is false and every day is calm. A symbol's first day has a null return;
    it is included only if it is the only day, in which case the volatilities are null.
    """
    collected = aggregate(
        returns,
        ["symbol"],
        days="sort_array(collect_list(struct(price_date, daily_return)))",
    )
    days_after_first = "IF(size(days) > 1, slice(days, 2, size(days)), days)"
    bucketed = materialise(
        extend(collected, days=days_after_first, length_class="int(log2(size(days)))")
    )
    batch_counts = aggregate(
        bucketed,
        ["length_class"],
        bundles=f"ceil(sum(size(days)) / {_RETURNS_PER_BATCH})",
    )
    batched = extend(
        LookupTable(batch_counts, ["length_class"]).join(bucketed),
        bundle="pmod(xxhash64(symbol), bundles)",
    )
    return batched.groupBy("length_class", "bundle").applyInArrow(
        _fit_batch, _FITTED_SCHEMA
    )


def daily_regimes(fitted: DataFrame) -> DataFrame:
    """Return the regime, suggested alert distance and suggested EMA period for each symbol and day.

    `p_turbulent` is conditioned on the returns up to that day, using parameters fitted on the whole
    series. `expected_volatility` is a one-day-ahead forecast and `alert_move` is twice that.
    `ema_period` decreases from the default as volatility rises above its calm level.
    """
    days = project(fitted, *PARAMETERS, "inline(days)")
    next_day_prob = "(p_flare_up + p_turbulent * (1 - p_flare_up - p_calm_down))"
    variance = f"(1 - {next_day_prob}) * pow(calm_volatility, 2) + {next_day_prob} * pow(turbulent_volatility, 2)"
    return project(
        extend(days, expected_volatility=f"sqrt({variance})"),
        "symbol",
        "price_date",
        "daily_return",
        "p_turbulent",
        "IF(p_turbulent > 0.5, 'turbulent', 'calm') AS regime",
        "expected_volatility",
        alert_move="2 * expected_volatility",
        ema_period=f"greatest(2, int(round({EMA_PERIOD} * calm_volatility / expected_volatility)))",
    )


def _fit_batch(bundle: pa.Table) -> pa.Table:
    dates, returns = pc.list_flatten(bundle["days"]).combine_chunks().flatten()
    lengths = pc.list_value_length(bundle["days"]).to_numpy()
    valid_mask = np.arange(lengths.max())[:, None] < lengths
    squared_returns = np.zeros(valid_mask.shape)
    squared_returns.T[valid_mask.T] = returns.fill_null(0).to_numpy() ** 2

    overall_var = np.maximum(squared_returns.sum(0) / lengths, _MIN_VARIANCE)
    variances, switch_probs = _run_em(squared_returns, valid_mask, overall_var)
    state_order = np.argsort(variances, axis=0)
    variances, switch_probs = (
        np.take_along_axis(values, state_order, 0)
        for values in (variances, switch_probs)
    )

    filtered = _forward_filter(squared_returns, valid_mask, variances, switch_probs)
    one_state_loglik = -0.5 * (
        lengths * np.log(overall_var) + squared_returns.sum(0) / overall_var
    )
    has_regimes = (lengths >= MIN_RETURNS) & (
        filtered.log_likelihood - one_state_loglik > 1.5 * np.log(lengths)
    )
    has_no_returns = returns.is_null().to_numpy(False)[lengths.cumsum() - 1]
    volatilities = [
        pa.array(row, mask=has_no_returns)
        for row in np.sqrt(np.where(has_regimes, variances, overall_var))
    ]
    turbulent_probs = (filtered.updated * has_regimes).T[valid_mask.T]
    day_structs = pa.StructArray.from_arrays(
        [dates, returns, turbulent_probs], ["price_date", "daily_return", "p_turbulent"]
    )
    days = pa.ListArray.from_arrays(np.r_[0, lengths.cumsum()], day_structs)
    columns = [
        bundle["symbol"],
        has_regimes,
        *volatilities,
        *(switch_probs * has_regimes),
        days,
    ]
    return pa.table(columns, [*PARAMETERS, "days"])


def _run_em(
    squared_returns: np.ndarray, valid_mask: np.ndarray, overall_var: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Estimate variances and transition probabilities. Each symbol converges independently of the rest of its batch."""
    lengths = valid_mask.sum(0)
    variances = np.stack([overall_var / 2, overall_var * 2])
    switch_probs = np.full_like(
        variances, _PRIOR_SWITCHES / (_PRIOR_SWITCHES + _PRIOR_STAYS)
    )
    active = np.flatnonzero(lengths >= MIN_RETURNS)
    prev_log_posterior = -np.inf
    while len(active):
        active_slice = np.s_[: lengths[active].max(), active]
        variance = variances[:, active]
        switch_prob = switch_probs[:, active]
        filtered = _forward_filter(
            squared_returns[active_slice],
            valid_mask[active_slice],
            variance,
            switch_prob,
        )
        log_prior = _PRIOR_SWITCHES * np.log(switch_prob) + _PRIOR_STAYS * np.log1p(
            -switch_prob
        )
        log_prior -= (
            _PRIOR_DAYS / 2 * (np.log(variance) + overall_var[active] / variance)
        )
        log_posterior = filtered.log_likelihood + log_prior.sum(0)
        new_params = _em_step(
            squared_returns[active_slice],
            valid_mask[active_slice],
            overall_var[active],
            filtered,
            switch_prob,
        )
        variances[:, active], switch_probs[:, active] = new_params
        is_improving = log_posterior - prev_log_posterior >= _TOLERANCE
        active = active[is_improving]
        prev_log_posterior = log_posterior[is_improving]
    return variances, switch_probs


def _forward_filter(
    squared_returns: np.ndarray,
    valid_mask: np.ndarray,
    variances: np.ndarray,
    switch_probs: np.ndarray,
) -> _FilteredProbabilities:
    """Run the forward pass. Padding beyond the end of a series has equal likelihood in both states."""
    log_density = (
        -0.5
        * (np.log(variances)[:, None] + squared_returns / variances[:, None])
        * valid_mask
    )
    likelihood_ratios = np.exp(np.clip(log_density[1] - log_density[0], -300, 300))
    predicted = np.empty_like(likelihood_ratios)
    updated = np.empty_like(likelihood_ratios)
    turbulent_prob = switch_probs[0] / switch_probs.sum(0)
    persistence = 1 - switch_probs.sum(0)
    for day, likelihood_ratio in enumerate(likelihood_ratios):
        weighted = turbulent_prob * likelihood_ratio
        predicted[day], updated[day] = turbulent_prob, weighted / (
            weighted + (1 - turbulent_prob)
        )
        turbulent_prob = switch_probs[0] + persistence * updated[day]
    log_mixture = np.logaddexp(
        log_density[0] + np.log1p(-predicted), log_density[1] + np.log(predicted)
    )
    return _FilteredProbabilities(predicted, updated, (log_mixture * valid_mask).sum(0))


def _em_step(
    squared_returns: np.ndarray,
    valid_mask: np.ndarray,
    overall_var: np.ndarray,
    filtered: _FilteredProbabilities,
    switch_probs: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Run one EM iteration: apply backward smoothing, then re-estimate variances and transition probabilities."""
    predicted, updated, _ = filtered
    # Probability that a day was turbulent, given that the next day is turbulent or calm.
    p_given_turbulent = updated[:-1] * (1 - switch_probs[1]) / predicted[1:]
    p_given_calm = updated[:-1] * switch_probs[1] / (1 - predicted[1:])
    smoothed = updated.copy()
    smoother_gain = p_given_turbulent - p_given_calm
    for day in reversed(range(len(smoother_gain))):
        smoothed[day] = p_given_calm[day] + smoother_gain[day] * smoothed[day + 1]

    state_probs = np.stack([1 - smoothed, smoothed]) * valid_mask
    expected_switches = (
        np.stack(
            [smoothed[1:] * (1 - p_given_turbulent), (1 - smoothed[1:]) * p_given_calm]
        )
        * valid_mask[1:]
    )
    expected_transitions = (state_probs[:, :-1] * valid_mask[1:]).sum(1)
    return (
        ((state_probs * squared_returns).sum(1) + _PRIOR_DAYS * overall_var)
        / (state_probs.sum(1) + _PRIOR_DAYS),
        (expected_switches.sum(1) + _PRIOR_SWITCHES)
        / (expected_transitions + _PRIOR_SWITCHES + _PRIOR_STAYS),
    )
