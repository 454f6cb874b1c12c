"""Cluster symbols by their daily return statistics."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotewright.functions.columns import aggregate, extend, comma_separated
from quotewright.operators.prices import MIN_RETURNS

FEATURES = ("mean_growth", "volatility", "gain_share")

_PROFILES_PER_TASK = 20_000
_NUM_RESTARTS = 10


def symbol_profiles(returns: DataFrame) -> DataFrame:
    """Compute mean growth, volatility and share of non-negative returns for each symbol with enough returns."""
    profiles = aggregate(
        returns,
        ["symbol"],
        mean_growth="1 + avg(daily_return)",
        volatility="stddev_pop(daily_return)",
        gain_share="avg(double(daily_return >= 0))",
        returns="count(*)",
    )
    return profiles.filter(f"returns >= {MIN_RETURNS}").drop("returns")


def fit_clusters(profiles: DataFrame, num_clusters: int, seed: int) -> DataFrame:
    """Fit k-means on standardised profiles and return the model as one row of `means`, `scales` and `centres`.

    K-means initialises by sampling partitions, so the profiles are first partitioned and sorted
    deterministically. If a fit leaves a cluster empty, it is retried with a different seed.
    """
    [(count, means, stddevs)] = profiles.selectExpr(
        "count(*)",
        f"array({comma_separated(f'coalesce(avg({feature}), 0D)' for feature in FEATURES)})",
        f"array({comma_separated(f'IF(min({feature}) < max({feature}), stddev_pop({feature}), 0D)' for feature in FEATURES)})",
    ).collect()
    scales = [1 / stddev if stddev else 0.0 for stddev in stddevs]
    partitioned = profiles.repartition(
        2 + count // _PROFILES_PER_TASK, "symbol"
    ).sortWithinPartitions("symbol")
    points = partitioned.select(
        array_to_vector(
            F.expr(f"array({comma_separated(_standardize_features(means, scales))})")
        ).alias("features")
    )

    centres = [[0.0] * len(FEATURES)]
    for attempt in range(_NUM_RESTARTS if any(scales) else 0):
        model = KMeans(k=num_clusters, seed=seed + attempt, maxIter=300, tol=1e-4).fit(
            points
        )
        non_empty_centres = [
            centre.tolist()
            for centre, size in zip(model.clusterCenters(), model.summary.clusterSizes)
            if size
        ]
        centres = max(centres, sorted(non_empty_centres), key=len)
        if len(centres) == min(num_clusters, count):
            break
    return profiles.sparkSession.sql(
        f"SELECT {_array_literal(means)} AS means, {_array_literal(scales)} AS scales, array({comma_separated(map(_array_literal, centres))}) AS centres"
    )


def assign_clusters(profiles: DataFrame, model: DataFrame) -> DataFrame:
    """Add `cluster_no`, the zero-based index of the nearest cluster centre."""
    [(means, scales, centres)] = model.collect()
    point = _standardize_features(means, scales)
    distances = comma_separated(
        " + ".join(f"pow({x} - {c!r}D, 2)" for x, c in zip(point, centre))
        for centre in centres
    )
    return extend(
        profiles,
        cluster_no=f"int(array_position(array({distances}), array_min(array({distances})))) - 1",
    )


def _standardize_features(means: list[float], scales: list[float]) -> list[str]:
    return [
        f"({feature} - {mean!r}D) * {scale!r}D"
        for feature, mean, scale in zip(FEATURES, means, scales)
    ]


def _array_literal(numbers: list[float]) -> str:
    return f"array({comma_separated(f'{number!r}D' for number in numbers)})"
