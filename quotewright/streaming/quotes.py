"""Streaming services that incrementally update derived tables as typed quotes arrive in a folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from quotewright import schemas
from quotewright.functions.columns import aggregate, extend, project
from quotewright.functions.numbers import finite_or_null
from quotewright.functions.times import HOUR, epoch_day, elapsed_micros, utc_hour
from quotewright.operators import indicators
from quotewright.operators.bars import TRADED_VOLUME
from quotewright.operators.prices import IS_PRICED_QUOTE, IS_TIMED_QUOTE
from quotewright.operators.series import Series
from quotewright.sources.scratch import materialise
from quotewright.sources.tables import Table
from quotewright.sources.topics import folder_stream
from quotewright.streaming.history import SYMBOL_BUCKET
from quotewright.streaming.runner import Batch, StateTable, UpsertSink, start

INDICATORS_SCHEMA = "quote_id bigint, symbol string, close_price double, cma double, sma double, ema double, rsi double"
FIRST_ARRIVALS_SCHEMA = (
    "symbol string, quote_time timestamp, open_price double, high_price double, low_price double, "
    "close_price double, adj_close double, volume bigint, first_arrived_at timestamp"
)

_BOARD_SCHEMA = "symbol string, quote_time timestamp, close_price double, rule_time timestamp, threshold double, reached boolean"
_TICK_STRUCT = "struct(quote_time, quote_id, close_price)"
_TICK_TYPE = "struct<quote_time: timestamp, quote_id: bigint, close_price: double>"
_BAR_KEY = ("symbol", "hour_start", "clock_hour")
_BARS_SCHEMA = (
    f"symbol string, hour_start timestamp, clock_hour timestamp, opening {_TICK_TYPE}, closing {_TICK_TYPE}, "
    "min_close double, max_close double, volume bigint, quote_count bigint"
)


def track_indicators(
    spark: SparkSession,
    *,
    quotes: str,
    output: str,
    progress: str,
    every: str | None = None,
    sma_period: int = indicators.SMA_PERIOD,
    ema_period: int = indicators.EMA_PERIOD,
    rsi_period: int = indicators.RSI_PERIOD,
) -> StreamingQuery:
    """Append the CMA, SMA, EMA and RSI for each quote, computed over its symbol's closes in arrival order.

    The state holds only each symbol's last few rows and running totals. Within a batch, a skewed
    symbol is split like any other series. The periods must stay the same across restarts.
    """
    indicator_specs = indicators.standard_indicators(sma_period, ema_period, rsi_period)
    state = StateTable(spark, f"{progress}/tails")
    output_table = Table(spark, output)

    def process_batch(batch: Batch) -> None:
        df = batch.rows
        if batch.number:
            history = extend(state.recall(batch), carried="true")
            df = history.unionByName(
                extend(df, carried="false"), allowMissingColumns=True
            )
        series = Series.split(df, ["symbol"], ["arrived_at", "quote_id"])
        results = materialise(
            indicators.continue_indicators(
                series, "close_price", **indicator_specs
            ).rows()
        )
        new_rows = results.filter("NOT carried") if batch.number else results
        batch.add(
            output_table,
            project(new_rows, "quote_id", "symbol", "close_price", *indicator_specs),
        )
        recency_rank = "row_number() OVER (PARTITION BY symbol ORDER BY arrived_at DESC, quote_id DESC)"
        recent_rows = extend(results, age=recency_rank).filter(
            f"age <= {indicators.required_history_rows(**indicator_specs)}"
        )
        state.remember(
            batch,
            project(
                recent_rows, *batch.rows.columns, totals="IF(age = 1, totals, NULL)"
            ),
        )

    priced_quotes = folder_stream(spark, quotes, schemas.QUOTES).filter(IS_PRICED_QUOTE)
    return start(
        project(priced_quotes, "quote_id", "symbol", "close_price", "arrived_at"),
        process_batch,
        progress,
        every,
    )


def maintain_hourly_bars(
    spark: SparkSession,
    *,
    quotes: str,
    output: str,
    progress: str,
    every: str | None = None,
    max_delay_hours: int = 24,
) -> StreamingQuery:
    """Upsert the hourly bars that each micro-batch changes. Read them with `read_hourly_bars`.

    A future-dated quote must not advance the watermark past quotes that have yet to arrive.
    The watermark therefore uses the earlier of event time and arrival time, and future-dated
    quotes form a separate partial aggregate of their bar.
    """
    is_on_time = f"{IS_TIMED_QUOTE} AND {elapsed_micros('quote_time', 'arrived_at')} <= {max_delay_hours * HOUR}"
    df = extend(
        folder_stream(spark, quotes, schemas.QUOTES).filter(is_on_time),
        clock="least(quote_time, arrived_at)",
    )
    partial_bars = aggregate(
        df.withWatermark("clock", f"{max_delay_hours} hours"),
        [
            "symbol",
            f"{utc_hour('quote_time')} AS hour_start",
            "window(clock, '1 hour')",
        ],
        opening=f"min({_TICK_STRUCT})",
        closing=f"max({_TICK_STRUCT})",
        min_close="min(close_price)",
        max_close="max(close_price)",
        volume=TRADED_VOLUME,
        quote_count="count(*)",
    )
    sink = UpsertSink(
        Table(spark, output), _BAR_KEY, progress, day_no=epoch_day("hour_start")
    )
    updates = extend(partial_bars, clock_hour="window.start").drop("window")
    return start(updates, sink.upsert, progress, every, mode="update")


def read_hourly_bars(spark: SparkSession, location: str) -> DataFrame:
    """Return the current bar for each symbol and UTC hour."""
    return aggregate(
        Table(spark, location).read_or_empty(_BARS_SCHEMA),
        ["symbol", "hour_start"],
        first_close="min(opening).close_price",
        last_close="max(closing).close_price",
        min_close="min(min_close)",
        max_close="max(max_close)",
        volume="sum(volume)",
        quote_count="sum(quote_count)",
    )


def pass_first_arrivals(
    spark: SparkSession,
    *,
    quotes: str,
    output: str,
    progress: str,
    every: str | None = None,
) -> StreamingQuery:
    """Deduplicate quotes and append each with its first arrival time, however late its duplicates arrive.

    `dropDuplicates` would keep an arbitrary duplicate within a batch, so an aggregation is used to keep
    the earliest. A quote is new if all its occurrences so far arrived in the same batch.
    """
    timestamped = extend(
        folder_stream(spark, quotes, schemas.QUOTES), batch_time="current_timestamp()"
    )
    deduplicated = aggregate(
        timestamped,
        schemas.QUOTE_COLUMNS,
        first_arrived_at="min(arrived_at)",
        is_new="min(batch_time) = max(batch_time)",
    )
    output_table = Table(spark, output)

    def process_batch(batch: Batch) -> None:
        if batch.part_of(output_table).is_complete():
            batch.recompute()
        batch.add(output_table, batch.rows)

    return start(
        deduplicated.filter("is_new").drop("is_new"),
        process_batch,
        progress,
        every,
        mode="update",
    )


def maintain_board(
    spark: SparkSession,
    *,
    quotes: str,
    rules: str,
    output: str,
    progress: str,
    every: str | None = None,
) -> StreamingQuery:
    """Upsert each symbol's latest close and latest threshold. Read them with `read_board`."""
    closes = project(
        folder_stream(spark, quotes, schemas.QUOTES).filter(IS_TIMED_QUOTE),
        "symbol",
        tick=_TICK_STRUCT,
    )
    timed_rules = folder_stream(spark, rules, schemas.RULES).filter(
        "symbol IS NOT NULL AND rule_time IS NOT NULL"
    )
    thresholds = project(
        timed_rules,
        "symbol",
        rule=f"struct(rule_time, rule_id, {finite_or_null('threshold')} AS threshold)",
    )
    events = closes.unionByName(thresholds, allowMissingColumns=True)
    updates = project(
        aggregate(events, ["symbol"], tick="max(tick)", rule="max(rule)"),
        *(
            "symbol",
            "tick.quote_time",
            "tick.close_price",
            "rule.rule_time",
            "rule.threshold",
        ),
        reached="tick.close_price >= rule.threshold",
    )
    sink = UpsertSink(Table(spark, output), ["symbol"], progress, bucket=SYMBOL_BUCKET)
    return start(updates, sink.upsert, progress, every, mode="update")


def read_board(spark: SparkSession, location: str) -> DataFrame:
    """Return the current quote board, with one row per symbol."""
    return Table(spark, location).read_or_empty(_BOARD_SCHEMA)
