"""Tests that series segmentation and salted joins mitigate skew without changing results."""

import random

import pytest
from pyspark.sql import functions as F

from quotewright import settings
from quotewright.operators import measures
from quotewright.operators.joins import LookupTable, AsOfInput, as_of_join
from quotewright.operators.measures import Lag, MovingAggregate, MovingSum
from quotewright.operators.range_index import AsOfLookup
from quotewright.operators.rule_book import RuleMatcher, SinceRuleMeasures
from quotewright.operators.series import Series
from tests.support import (
    assert_same_rows,
    configured,
    get_query_plan,
    collect_sorted_rows,
)


@pytest.fixture(scope="module")
def skewed(spark):
    """Return a DataFrame skewed towards the null and "hot" keys, with a long run of null values."""
    rng = random.Random(11)
    keys = [None] * 4 + ["hot"] * 5 + ["a", "b"]
    rows = [
        (
            rng.choice(keys),
            n // 3,
            n,
            None if 900 < n < 2200 or n % 7 == 0 else float(rng.randrange(-50, 900)),
        )
        for n in range(4000)
    ]
    return spark.createDataFrame(
        rows + [("single", None, -1, 1.0)], "key string, time int, id int, value double"
    )


def _everything(series):
    with_rolling = series.rolling(
        previous=Lag("value"),
        far=Lag("id", 70),
        short_sum=MovingSum("value - previous", 3),
        long_sum=MovingSum("value", 150),
        peak=MovingAggregate("max(value)", 5),
    )
    with_running = with_rolling.running(
        position=measures.count(),
        amount=measures.total("previous"),
        lowest=measures.least("value"),
        highest=measures.greatest("struct(value, id)"),
        opening=measures.first("value"),
        before=measures.last("value", exclusive=True),
        quick=measures.decayed_sum("value", 1e-4),
        slow=measures.decayed_sum("value", 0.999),
    )
    return with_running.ahead(following="value").with_length("length").rows()


@pytest.mark.parametrize("by", [["key"], []])
def test_segmented_series_match_unsegmented_series(skewed, tiny_limits, by):
    segmented_series = Series.split(skewed, by, ["time", "id"])
    assert segmented_series.segmented
    assert_same_rows(
        _everything(segmented_series),
        _everything(Series.bounded(skewed, by, ["time", "id"])),
    )


def test_hot_series_is_balanced_across_partitions(spark):
    df = spark.range(600_000).selectExpr(
        "IF(id % 3 = 0, -1, id % 1000) AS key", "0 AS time", "id"
    )
    series = Series.split(df, ["key"], ["time", "id"]).running(
        position=measures.count()
    )
    stats_df = (
        series.rows()
        .groupBy(F.spark_partition_id())
        .agg(F.count_if(F.expr("key = -1")), F.max("position"))
    )
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        partition_stats = collect_sorted_rows(stats_df)
    assert max(position for _, _, position in partition_stats) == 200_000
    assert max(hot_rows for _, hot_rows, _ in partition_stats) < 60_000


def test_short_series_use_one_shuffle_and_no_join(skewed):
    plan = get_query_plan(_everything(Series.split(skewed, ["key"], ["time", "id"])))
    assert plan.count("Exchange") == 1 and "Join" not in plan


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_too_large_to_broadcast_uses_salted_join(
    spark, skewed, tiny_limits, how
):
    lookup_df = spark.createDataFrame(
        [("hot", 10), ("hot", 500), ("a", 0), (None, 0)], "key string, floor int"
    )
    salted_df = LookupTable(lookup_df, ["key"]).join(skewed, how, "value >= floor")
    assert "SortMergeJoin" in get_query_plan(salted_df) and "_salt" in get_query_plan(
        salted_df
    )
    expected_df = skewed.join(
        lookup_df.toDF("other", "floor"), F.expr("key = other AND value >= floor"), how
    ).drop("other")
    assert_same_rows(salted_df, expected_df)


def test_as_of_join_and_lookup_sum_rows_at_or_before_probe(spark):
    event_rows = [("a", 10, 1), ("a", 10, 2), ("a", 20, 4), ("b", 0, 8)]
    events = spark.createDataFrame(event_rows, "symbol string, at int, n int")
    probes = spark.createDataFrame(
        [("a", position) for position in (5, 10, 15, 20)], "symbol string, place int"
    )
    events_input = AsOfInput(events, "at", "n")
    total = measures.total("n")
    rows = collect_sorted_rows(
        as_of_join(
            AsOfInput(probes, "place", "0"), events_input, ["symbol"], total=total
        )
    )
    assert [row[2] for row in rows] == [None, 3, 3, 7]
    assert_same_rows(
        AsOfLookup(events_input, total=total).join(probes, "place"), rows[1:]
    )


def test_hot_symbol_matching_avoids_cartesian_product(spark):
    size = 200_000
    quotes = spark.range(size).selectExpr(
        "id AS quote_id", "'HOT' AS symbol", "IF(id = 7, 1e9, 5D) AS close_price"
    )
    rules = spark.range(size).selectExpr(
        "id AS rule_id", "'HOT' AS symbol", "IF(id = 9, 0D, 10D + id) AS threshold"
    )
    matcher = RuleMatcher.of(rules)
    assert size > settings.HOT_SYMBOL_RULES.of(spark) ** 2
    assert matcher.matches(quotes).count() == 2 * size - 1
    summary = matcher.summarise(
        quotes,
        SinceRuleMeasures("quote_id", "rule_id", {"later": measures.count()}),
        ever=measures.count(),
    )
    assert collect_sorted_rows(summary.selectExpr("sum(ever)", "sum(later)")) == [
        (2 * size - 1, 8 + size - 9)
    ]
