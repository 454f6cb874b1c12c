"""Services that join the quote stream to rules.

Spark's built-in stream-stream join puts all of a symbol's rows in one task and compares every quote with
every rule. These services instead store the rules and quote history under `progress`, and match each
micro-batch using the batch operators, which split skewed symbols and avoid unnecessary comparisons.
`quotes` and `rules` are input directories that receive Parquet files of typed rows.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from quotewright import schemas
from quotewright.functions.columns import aggregate, extend, project
from quotewright.functions.times import HOUR, timestamp_from_micros, elapsed_micros
from quotewright.operators import measures
from quotewright.operators.alerts import MATCH_COLUMNS
from quotewright.operators.prices import IS_PRICED_QUOTE, TICK_COLUMNS
from quotewright.operators.rule_book import (
    RULE_KEY,
    RuleMatcher,
    build_threshold_lookup,
)
from quotewright.sources.tables import Table
from quotewright.sources.topics import folder_stream
from quotewright.streaming.events import (
    PRICED_EVENT,
    event_stream,
    select_quotes,
    select_rules,
)
from quotewright.streaming.history import CloseHistory, QuoteHistory
from quotewright.streaming.lateness import ON_TIME, Watermark, batch_day, observe_times
from quotewright.streaming.redelivery import ArrivalSpan
from quotewright.streaming.runner import Batch, StateTable, StateValues, start

MATCHES_SCHEMA = (
    "quote_id bigint, rule_id bigint, symbol string, quote_time timestamp, close_price double, "
    "threshold double, rule_time timestamp"
)
TIMED_MATCHES_SCHEMA = f"{MATCHES_SCHEMA}, matched_at timestamp"
MATCH_COUNTS_SCHEMA = "batch_day date, rule_id bigint, symbol string, new_matches bigint, newest_quote_time timestamp"
LATE_ROWS_SCHEMA = "feed string, row_id bigint, symbol string, event_time timestamp, batch_day date, cutoff timestamp"
CHECKED_QUOTES_SCHEMA = (
    "quote_id bigint, symbol string, quote_time timestamp, close_price double, "
    "rule_count bigint, top_threshold double, top_rule_id bigint"
)


@contextmanager
def _incremental_join_inputs(
    batch: Batch,
    events: DataFrame,
    known: StateTable,
    history: QuoteHistory,
    alive: str = "true",
) -> Iterator[list[tuple[RuleMatcher, DataFrame]]]:
    """Yield a batch's join inputs: (all active rules, new quotes) and (new rules, historical quotes).

    Rules from earlier batches stay active while they satisfy `alive`. Rule state is saved before the `with` block,
    and quotes are written while it runs. Rules are read back from storage because Spark does not prune a
    micro-batch: every use of `events` scans both feeds in full.
    """
    quotes = select_quotes(events, "arrived_at")
    rules = select_rules(events, "arrived_at AS rule_arrived_at", "true AS is_new")
    existing_rules = extend(
        known.recall(batch, rules.schema).filter(alive), is_new="false"
    )
    # A union runs in its left operand's session, and only the batch's session reports the batch's observed metrics.
    stored_rules = known.remember(batch, rules.union(existing_rules))
    historical_quotes = history.within_reach(batch, stored_rules.filter("is_new"))
    with batch.meanwhile(history.add, batch, quotes):
        matcher = RuleMatcher.of(stored_rules)
        yield [(matcher, quotes), (matcher.only("is_new"), historical_quotes)]


def _join_matches(
    join_inputs: list[tuple[RuleMatcher, DataFrame]], where: str = "true"
) -> DataFrame:
    matches = reduce(
        DataFrame.unionByName,
        (matcher.matches(quotes, where=where) for matcher, quotes in join_inputs),
    )
    return project(
        matches, *MATCH_COLUMNS, matched_at="greatest(arrived_at, rule_arrived_at)"
    )


def match_all(
    spark: SparkSession,
    *,
    quotes: str,
    rules: str,
    output: str,
    progress: str,
    every: str | None = None,
) -> StreamingQuery:
    """Append each match once both its quote and rule have arrived, without duplicates, expiry or a watermark."""
    history = QuoteHistory(spark, f"{progress}/quotes")
    rule_state = StateTable(spark, f"{progress}/rules")
    sink = Table(spark, output)

    def process_batch(batch: Batch) -> None:
        with _incremental_join_inputs(
            batch, batch.rows, rule_state, history
        ) as join_inputs:
            batch.add(sink, _join_matches(join_inputs))

    return start(
        event_stream(spark, quotes, rules).filter(PRICED_EVENT),
        process_batch,
        progress,
        every,
    )


def match_within_lifetime(
    spark: SparkSession,
    *,
    quotes: str,
    rules: str,
    output: str,
    progress: str,
    every: str | None = None,
    lifetime_hours: int = 48,
    max_delay_hours: int = 24,
) -> StreamingQuery:
    """Append each match whose quote falls within the rule's lifetime, evicting state that can no longer match.

    Rows arriving more than `max_delay_hours` after their event time are dropped. No future row can therefore be
    older than the latest arrival minus that delay, so state that expired before then is evicted: rules in the
    next batch, and quotes once per delay interval, when the remaining quotes are rewritten to the alternate history.
    """
    lifetime = lifetime_hours * HOUR
    max_delay = max_delay_hours * HOUR
    histories = [QuoteHistory(spark, f"{progress}/quotes/turn={idx}") for idx in (0, 1)]
    rule_state = StateTable(spark, f"{progress}/rules")
    clock_store = StateValues(spark, f"{progress}/clock")
    sink = Table(spark, output)
    within_lifetime = (
        f"{elapsed_micros('rule_time', 'quote_time')} BETWEEN 0 AND {lifetime}"
    )

    def process_batch(batch: Batch) -> None:
        state = clock_store.recall(batch)
        active_idx = state.get("turn", 0)
        not_expired = (
            f"rule_time >= {timestamp_from_micros(state['clock'] - max_delay - lifetime)}"
            if state
            else "true"
        )
        with _incremental_join_inputs(
            batch, batch.rows, rule_state, histories[active_idx], not_expired
        ) as join_inputs:
            batch.add(
                sink, _join_matches(join_inputs, within_lifetime).drop("matched_at")
            )

        if (last_arrival := ArrivalSpan.of(batch.rows).last) is not None:
            state = {
                "swept": last_arrival,
                **state,
                "clock": max(last_arrival, state.get("clock", last_arrival)),
            }
            if state["clock"] - state["swept"] > max_delay:
                retained_quotes = (
                    histories[active_idx]
                    .read()
                    .filter(
                        f"quote_time >= {timestamp_from_micros(state['clock'] - max_delay)}"
                    )
                )
                histories[1 - active_idx].start_over(batch, retained_quotes)
                state |= {"swept": state["clock"], "turn": 1 - active_idx}
        clock_store.remember(batch, state)

    on_time_filter = f"{PRICED_EVENT} AND {elapsed_micros('event_time', 'arrived_at')} <= {max_delay}"
    return start(
        event_stream(spark, quotes, rules).filter(on_time_filter),
        process_batch,
        progress,
        every,
    )


def count_timely_matches(
    spark: SparkSession,
    *,
    quotes: str,
    rules: str,
    output: str,
    progress: str,
    every: str | None = None,
) -> StreamingQuery:
    """Drop late quotes and rules, then count each batch's new matches per rule."""
    history = CloseHistory(spark, f"{progress}/quotes")
    rule_state = StateTable(spark, f"{progress}/rules")
    sink = Table(spark, output)
    watermark = Watermark(spark, progress)
    aggregations = {
        "new_matches": measures.total(history.QUOTE_COUNT),
        "newest_quote_time": measures.greatest("quote_time"),
    }

    def process_batch(batch: Batch) -> None:
        classified_df, observation = observe_times(watermark.classify(batch))
        with _incremental_join_inputs(
            batch, classified_df.filter(ON_TIME), rule_state, history
        ) as [(all_rules, _), historical_input]:
            arrival_span = watermark.advance(batch, observation)
        join_inputs = [(all_rules, history.added_by(batch)), historical_input]
        partial_counts = reduce(
            DataFrame.union,
            (
                matcher.summarise(closes, **aggregations)
                for matcher, closes in join_inputs
            ),
        )
        rule_counts = aggregate(
            partial_counts,
            RULE_KEY,
            **measures.to_aggregate_exprs(measures.merge_measures(aggregations)),
        )
        batch.add(
            sink,
            project(
                rule_counts.filter("new_matches > 0"),
                f"{batch_day(arrival_span)} AS batch_day",
                "*",
            ),
        )

    return start(event_stream(spark, quotes, rules), process_batch, progress, every)


def quarantine_late_rows(
    spark: SparkSession,
    *,
    quotes: str,
    rules: str,
    output: str,
    progress: str,
    every: str | None = None,
) -> StreamingQuery:
    """Append late quotes and rules to a quarantine table, along with the watermark cutoff they missed."""
    sink = Table(spark, output)
    watermark = Watermark(spark, progress)

    def process_batch(batch: Batch) -> None:
        events = watermark.classify(batch)
        late_events = extend(
            events.filter("usable AND late"),
            batch_day=batch_day(watermark.advance(batch, events)),
        )
        batch.add(
            sink,
            project(
                late_events,
                "feed",
                "row_id",
                "symbol",
                "event_time",
                "batch_day",
                "cutoff",
            ),
        )

    return start(event_stream(spark, quotes, rules), process_batch, progress, every)


def check_against_table(
    spark: SparkSession,
    *,
    quotes: str,
    rule_table: str,
    output: str,
    progress: str,
    every: str | None = None,
) -> StreamingQuery:
    """Append each quote that matches a stored rule, with its match count and highest-threshold matching rule.

    The rules are read once, when the service starts.
    """
    top_rule = measures.greatest("struct(threshold, rule_id)")
    threshold_lookup = build_threshold_lookup(
        Table(spark, rule_table).read(schemas.RULES),
        rule_count=measures.count(),
        top=top_rule,
    )
    sink = Table(spark, output)

    def process_batch(batch: Batch) -> None:
        top_rule_columns = {
            "top_threshold": "top.threshold",
            "top_rule_id": "top.rule_id",
        }
        batch.add(
            sink,
            project(
                threshold_lookup.join(batch.rows, "close_price"),
                *TICK_COLUMNS,
                "rule_count",
                **top_rule_columns,
            ),
        )

    priced_quotes = folder_stream(spark, quotes, schemas.QUOTES).filter(IS_PRICED_QUOTE)
    return start(project(priced_quotes, *TICK_COLUMNS), process_batch, progress, every)
