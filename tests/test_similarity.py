"""Tests comparing similar symbol pairs and groups with the full cosine similarity matrix."""

import random
import tracemalloc
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa

from quotewright import settings
from quotewright.operators import similarity
from quotewright.operators.components import contract_to_stars
from quotewright.plans import market
from tests import by_hand
from tests.support import (
    assert_same_rows,
    configured,
    get_query_plan,
    collect_sorted_rows,
)


def _pairs(data_dir, threshold):
    returns = pd.DataFrame(by_hand.compute_daily_returns(data_dir)).fillna(0)
    returns = returns.loc[:, returns.any()]
    unit_vectors = returns / np.linalg.norm(returns, axis=0)
    return {
        (a, b): cosine
        for (a, b), cosine in (unit_vectors.T @ unit_vectors).stack().items()
        if a <= b and cosine >= threshold
    }


def _create_paired_returns(spark, num_symbols, num_days):
    """Generate pseudorandom daily returns, with symbols grouped into pairs that share the same series."""
    return spark.range(num_symbols * num_days).selectExpr(
        f"format_string('S%02d', id DIV {num_days}) AS symbol",
        f"string(date_add(DATE '2000-01-01', int(id % {num_days}))) AS price_date",
        f"xxhash64(id DIV {2 * num_days}, id % {num_days}) / 1e20 AS daily_return",
    )


def test_comovement_groups_match_connected_components(spark, data_dir):
    pairs = _pairs(data_dir, 0.6)
    groups = {a: {a} for a, b in pairs if a == b}
    for a, b in pairs:
        merged = groups[a] | groups[b]
        groups.update(dict.fromkeys(merged, merged))
    expected = [
        (s, min(group), len(group), sum(s in pair for pair in pairs) - 1)
        for s, group in groups.items()
    ]
    assert any(size > degree + 1 for _, _, size, degree in expected)
    assert_same_rows(market.comovement_groups(spark, data_dir), expected)


def test_approx_similarity_has_high_recall_and_no_false_positives(spark, data_dir):
    exact_pairs = {
        pair: cosine
        for pair, cosine in _pairs(data_dir, 0.7).items()
        if pair[0] != pair[1]
    }
    approx_pairs = collect_sorted_rows(market.approx_similar_symbols(spark, data_dir))
    assert (
        len({row[:2] for row in approx_pairs})
        == len(approx_pairs)
        >= max(1, int(0.9 * len(exact_pairs)))
    )
    assert_same_rows(
        approx_pairs, [(a, b, exact_pairs[a, b]) for a, b, _ in approx_pairs]
    )


def test_vectors_over_size_limit_are_not_broadcast(spark):
    with configured(
        spark,
        {
            settings.BROADCAST_BYTES.key: 20_000,
            "spark.sql.autoBroadcastJoinThreshold": -1,
        },
    ):
        pairs = similarity.find_similar_pairs(
            _create_paired_returns(spark, 10, 300), 0.7
        )
        assert "Broadcast" not in get_query_plan(pairs)
        assert_same_rows(
            pairs, [(f"S{n:02d}", f"S{n + 1:02d}", 1.0) for n in range(0, 10, 2)]
        )


def test_long_chain_contracts_to_minimum_node(spark):
    chain = random.Random(2).sample([f"n{n:03d}" for n in range(60)], 60)
    edges = [(max(pair), min(pair)) for pair in pairwise(chain)] + [("z", "y")]
    stars = contract_to_stars(spark.createDataFrame(edges, "high string, low string"))
    assert_same_rows(
        stars, [(node, "n000") for node in chain if node != "n000"] + [("z", "y")]
    )


def test_tile_size_stays_bounded_for_long_histories(spark):
    returns = _create_paired_returns(spark, 32, 4_000)
    tiles = (
        similarity._tile_by_date_range(similarity._build_unit_vectors(returns, 0.6), 32)
        .count()
        .collect()
    )
    assert max(tile["count"] for tile in tiles) <= 16
    with configured(spark, {settings.SIMILARITY_BLOCK.key: 32}):
        groups = similarity.find_connected_components(returns, 0.6)
    assert_same_rows(
        groups, [(f"S{n:02d}", f"S{n - n % 2:02d}", 2, 1) for n in range(32)]
    )


def test_fully_connected_tile_peak_memory_is_under_twice_matrix_size():
    size = settings.SIMILARITY_BLOCK.default
    shared_fields = {
        "days": list(range(64)),
        "weights": [1 / 8] * 64,
        "block": 0,
        "tile_row": 0,
        "tile_column": 0,
    }
    tile = pa.Table.from_pylist(
        [{"symbol": f"S{n:04d}", **shared_fields} for n in reversed(range(size))]
    )
    tracemalloc.start()
    try:
        forest = similarity._build_spanning_forest(tile, 0.6)
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert_same_rows(forest, [(f"S{n:04d}", "S0000", size - 1) for n in range(size)])
    assert peak_bytes < 2 * 8 * size**2
