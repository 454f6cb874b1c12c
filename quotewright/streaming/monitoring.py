"""Streaming services that monitor the health of the quote feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from quotewright import schemas
from quotewright.functions.columns import aggregate, latest_by_key, project
from quotewright.functions.times import MINUTE, epoch_day, elapsed_micros
from quotewright.operators import measures
from quotewright.operators.measures import Lag
from quotewright.operators.series import Series
from quotewright.sources.scratch import cached
from quotewright.sources.tables import Table
from quotewright.sources.topics import folder_stream
from quotewright.streaming.runner import Batch, StateTable, UpsertSink, start

_SESSION_KEY = ("symbol", "first_arrival")
_SESSIONS_SCHEMA = (
    "symbol string, first_arrival timestamp, last_arrival timestamp, quote_count bigint"
)
_COVERAGE_SCHEMA = "hour_start timestamp, quote_count bigint, symbols binary"
_HEAVY_HITTERS_SCHEMA = (
    "total_quotes bigint, leaders array<struct<item: string, count: bigint>>"
)

# HyperLogLog sketches of 2^14 registers have a standard error of 0.8%.
_REGISTER_BITS = 14

# A frequent-items sketch of this size has an error below 0.05% of the total quote count.
_TRACKED_SYMBOLS = 6_000
_REPORTED_SYMBOLS = 1_000


def _read_arrival_stream(spark: SparkSession, quotes: str) -> DataFrame:
    return (
        folder_stream(spark, quotes, schemas.QUOTES)
        .filter("symbol IS NOT NULL")
        .select("symbol", "arrived_at")
    )


def track_sessions(
    spark: SparkSession,
    *,
    quotes: str,
    output: str,
    progress: str,
    every: str | None = None,
    gap_minutes: int = 60,
) -> StreamingQuery:
    """Upsert each symbol's sessions, split on gaps longer than `gap_minutes`. Read them with `read_sessions`.

    Unlike a session window, this also emits open sessions. Quotes in a tumbling window of the gap's
    length always belong to the same session, so they are pre-aggregated before sorting.
    """
    if gap_minutes < 1:
        raise ValueError("the gap must be at least one minute")
    gap_micros = gap_minutes * MINUTE
    sink = UpsertSink(
        Table(spark, output), _SESSION_KEY, progress, day_no=epoch_day("first_arrival")
    )
    state = StateTable(spark, f"{progress}/newest")

    def process_batch(batch: Batch) -> None:
        windowed = aggregate(
            batch.rows,
            ["symbol", f"window(arrived_at, '{gap_minutes} minutes')"],
            first_arrival="min(arrived_at)",
            last_arrival="max(arrived_at)",
            quote_count="count(*)",
            is_new="true",
        )
        open_sessions = state.recall(batch, _SESSIONS_SCHEMA)
        spans = Series.bounded(
            open_sessions.unionByName(windowed, allowMissingColumns=True),
            ["symbol"],
            ["first_arrival"],
        )
        idle_micros = elapsed_micros("before", "first_arrival")
        numbered = spans.rolling(before=Lag("last_arrival")).running(
            session_no=measures.count(f"{idle_micros} > {gap_micros}")
        )
        merged = aggregate(
            numbered.rows(),
            ["symbol", "session_no"],
            first_arrival="min(first_arrival)",
            last_arrival="max(last_arrival)",
            quote_count="sum(quote_count)",
            changed="any(is_new)",
        )
        with cached(merged.filter("changed").drop("session_no", "changed")) as updates:
            sink.upsert(batch, updates)
            sessions = open_sessions.unionByName(updates)
            state.remember(
                batch,
                latest_by_key(
                    sessions,
                    ["symbol"],
                    "struct(first_arrival, quote_count)",
                    sessions.columns[1:],
                ),
            )

    return start(_read_arrival_stream(spark, quotes), process_batch, progress, every)


def read_sessions(spark: SparkSession, location: str) -> DataFrame:
    """Return all sessions, including open ones."""
    return Table(spark, location).read_or_empty(_SESSIONS_SCHEMA)


def sketch_coverage(
    spark: SparkSession,
    *,
    quotes: str,
    output: str,
    progress: str,
    every: str | None = None,
) -> StreamingQuery:
    """Upsert the quote count and a mergeable HyperLogLog sketch of symbols per arrival hour. See `read_coverage`."""
    hourly_stats = aggregate(
        _read_arrival_stream(spark, quotes).withWatermark("arrived_at", "1 day"),
        ["window(arrived_at, '1 hour')"],
        quote_count="count(*)",
        # Hash first because the sketch ignores the empty string, which is a valid symbol.
        symbols=f"hll_sketch_agg(xxhash64(symbol), {_REGISTER_BITS})",
    )
    sink = UpsertSink(
        Table(spark, output), ["hour_start"], progress, day_no=epoch_day("hour_start")
    )
    updates = project(
        hourly_stats, "window.start AS hour_start", "quote_count", "symbols"
    )
    return start(updates, sink.upsert, progress, every, mode="update")


def read_coverage(spark: SparkSession, location: str) -> DataFrame:
    """Return hourly and cumulative distinct symbol estimates. The unpartitioned window reads only one row per hour."""
    return project(
        Table(spark, location).read_or_empty(_COVERAGE_SCHEMA),
        "hour_start",
        "quote_count",
        hour_symbols="hll_sketch_estimate(symbols)",
        symbols_so_far="hll_sketch_estimate(hll_union_agg(symbols) OVER (ORDER BY hour_start))",
    )


def sketch_busiest(
    spark: SparkSession,
    *,
    quotes: str,
    output: str,
    progress: str,
    every: str | None = None,
) -> StreamingQuery:
    """Track the top symbols by quote count using a fixed-size sketch. Read them with `read_busiest`."""
    summary = aggregate(
        _read_arrival_stream(spark, quotes),
        [],
        total_quotes="count(*)",
        leaders=f"approx_top_k(symbol, {_REPORTED_SYMBOLS}, {_TRACKED_SYMBOLS})",
    )
    output_table = Table(spark, output)
    return start(
        summary,
        lambda batch: output_table.replace(batch.rows),
        progress,
        every,
        mode="complete",
    )


def read_busiest(spark: SparkSession, location: str, share: float = 0.01) -> DataFrame:
    """Return the heavy hitters: every symbol with at least `share` of all quotes, and none below half that share."""
    if not 0.002 <= share <= 1:
        raise ValueError("the sketch resolves shares from 0.002 to 1")
    summary = Table(spark, location).read_or_empty(_HEAVY_HITTERS_SCHEMA)
    counts = project(
        summary, "inline(leaders) AS (symbol, estimated_count)", "total_quotes"
    )
    return counts.filter(f"estimated_count >= {0.75 * share} * total_quotes")
