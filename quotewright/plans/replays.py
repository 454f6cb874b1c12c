"""Jobs that replay the stored feeds through a streaming service and return its output.

Use them to backfill a service's table or simulate its behaviour. Unless stated otherwise, the
service is stopped and resumed between batches.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from quotewright import schemas
from quotewright.functions.columns import extend, project
from quotewright.functions.times import HOUR, elapsed_micros, timestamp_literal
from quotewright.operators.audit import union_feeds
from quotewright.operators.messages import decode_submissions
from quotewright.sources.tables import Table, load, resolve_table_path, output_table
from quotewright.sources.topics import RULE_TOPIC, FolderTopic
from quotewright.streaming import ingest, matching, monitoring, notifications, quotes
from quotewright.streaming.replay import Replay

BATCHES = 3
JOIN_AT = "2024-03-11T00:00:00Z"

# Map each service input argument to the source table replayed into it.
_QUOTE_TABLES = {"quotes": "live_quotes"}
_QUOTE_AND_RULE_TABLES = {**_QUOTE_TABLES, "rules": "alert_rules"}
_QUOTE_TOPIC = {"topic": "quote_messages"}
_BOTH_TOPICS = {"quote_topic": "quote_messages", "rule_topic": "rule_messages"}

# Only deduplication reads these columns, so the other replays do not stage them.
_UNUSED_COLUMNS = ("open_price", "high_price", "low_price", "adj_close")

Service = Callable[..., StreamingQuery]


def _load_feeds(
    spark: SparkSession, data_dir: str, tables: dict[str, str]
) -> dict[str, DataFrame]:
    return {
        arg_name: load(spark, data_dir, table).drop(*_UNUSED_COLUMNS)
        for arg_name, table in tables.items()
    }


def _run_replay(
    spark: SparkSession,
    replay: Replay,
    service: Service,
    target: str | None,
    into: str = "output",
) -> Table:
    table = output_table(spark, target)
    replay.run(
        partial(
            service,
            spark,
            progress=replay.progress,
            **replay.inbox,
            **{into: table.location},
        )
    )
    return table


def _load_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    return extend(
        load(spark, data_dir, "threshold_submissions"), arrived_at="submitted_at"
    )


def _build_midstream_replay(
    spark: SparkSession, data_dir: str, join_at: str, hours_per_batch: int
) -> Replay:
    """Build a replay of both topics with messages before `join_at` published and the rest staged in batches."""
    elapsed_expr = elapsed_micros(timestamp_literal(join_at), "arrived_at")
    batch_id_expr = (
        f"IF({elapsed_expr} < 0, -1, {elapsed_expr} DIV {hours_per_batch * HOUR})"
    )
    replay = Replay(batch_id_expr, **_load_feeds(spark, data_dir, _BOTH_TOPICS))
    replay.release(-1)
    return replay


def stream_rule_publish(
    spark: SparkSession,
    data_dir: str,
    *,
    batches: int = BATCHES,
    topic: str | None = None,
) -> DataFrame:
    """Publish each submitted threshold once on arrival, and return the rules in the topic directory."""
    replay = Replay.evenly(batches, submissions=_load_submissions(spark, data_dir))
    topic_dir = _run_replay(
        spark, replay, ingest.publish_rules, topic, into="topic"
    ).location
    return decode_submissions(
        FolderTopic(spark, topic_dir, RULE_TOPIC).read("submission_id bigint")
    )


def stream_topic_decode(
    spark: SparkSession,
    data_dir: str,
    *,
    batches: int = BATCHES,
    quote_feed: str | None = None,
    rule_feed: str | None = None,
) -> DataFrame:
    """Decode both raw topics into typed feeds for downstream services, and return the decoded rows."""
    replay = Replay.evenly(batches, **_load_feeds(spark, data_dir, _BOTH_TOPICS))
    rule_table = output_table(spark, rule_feed)
    quote_table = _run_replay(
        spark,
        replay,
        partial(ingest.decode_topics, rules=rule_table.location),
        quote_feed,
        "quotes",
    )
    column_mapping = {
        "quote_id": "row_id",
        "rule_id": "row_id",
        "quote_time": "event_time",
        "rule_time": "event_time",
    }
    decoded_feeds = (
        table.read_or_empty(
            f"{schema}, partition_no bigint, offset_no bigint"
        ).withColumnsRenamed(column_mapping)
        for table, schema in (
            (quote_table, schemas.QUOTES),
            (rule_table, schemas.RULES),
        )
    )
    value_columns = (
        *schemas.PRICE_COLUMNS,
        "volume",
        "price_type",
        "condition_text",
        "threshold",
    )
    metadata_columns = ("feed", *schemas.MESSAGE_POSITION, "row_id", "arrived_at")
    return union_feeds(*decoded_feeds).select(
        *metadata_columns, "symbol", "event_time", *value_columns
    )


def submission_to_alert(
    spark: SparkSession,
    data_dir: str,
    *,
    batches: int = BATCHES,
    rule_topic: str | None = None,
    outbox: str | None = None,
) -> DataFrame:
    """Run the alert pipeline from threshold submission to the outbox, and return each submission's outcome."""
    feeds = {
        "submissions": _load_submissions(spark, data_dir),
        "quote_topic": load(spark, data_dir, "quote_messages"),
    }
    reviews = output_table(spark, None)
    topic_dir = output_table(spark, rule_topic).location
    service = partial(
        notifications.alert_on_submissions,
        reviews=reviews.location,
        rule_topic=topic_dir,
    )
    outbox_table = _run_replay(
        spark, Replay.evenly(batches, **feeds), service, outbox, into="outbox"
    )
    alerts = outbox_table.read_or_empty(
        notifications.FIRED_SUBMISSIONS_SCHEMA
    ).withColumnRenamed("rule_id", "submission_id")
    outcome_expr = """CASE WHEN NOT accepted THEN 'dropped' WHEN threshold IS NULL THEN 'no_threshold'
                      WHEN fired_at IS NULL THEN 'waiting' ELSE 'alerted' END AS outcome"""
    columns = (
        "submission_id",
        "symbol",
        outcome_expr,
        "threshold",
        "quote_id.*",
        "close_price",
        "fired_at AS alerted_at",
    )
    return project(
        reviews.read_or_empty(notifications.REVIEWS_SCHEMA).join(
            alerts, "submission_id", "left"
        ),
        *columns,
    )


def stream_archive_ingest(
    spark: SparkSession,
    data_dir: str,
    *,
    batches: int = BATCHES,
    archive: str | None = None,
    rejects: str | None = None,
    audit: str | None = None,
) -> DataFrame:
    """Archive the quote messages as a stream, with an audit log and a rejects table."""
    replay = Replay.evenly(batches, **_load_feeds(spark, data_dir, _QUOTE_TOPIC))
    side_outputs = {
        "rejects": output_table(spark, rejects).location,
        "audit": output_table(spark, audit).location,
    }
    service = partial(ingest.archive_quotes, **side_outputs)
    return _run_replay(spark, replay, service, archive, into="archive").read_or_empty(
        ingest.ARCHIVED
    )


def stream_close_feed(
    spark: SparkSession,
    data_dir: str,
    *,
    batches: int = BATCHES,
    output: str | None = None,
) -> DataFrame:
    """Emit one price chart point per well-formed quote message."""
    replay = Replay.evenly(batches, **_load_feeds(spark, data_dir, _QUOTE_TOPIC))
    return _run_replay(spark, replay, ingest.feed_closes, output).read_or_empty(
        ingest.CLOSE_POINTS
    )


def stream_subscribe_latest(
    spark: SparkSession,
    data_dir: str,
    *,
    join_at: str = JOIN_AT,
    hours_per_batch: int = 72,
    output: str | None = None,
) -> DataFrame:
    """Subscribe to both topics at `join_at` from their latest offsets, and list the messages received."""
    replay = _build_midstream_replay(spark, data_dir, join_at, hours_per_batch)
    table = output_table(spark, output)
    subscribe = partial(
        ingest.subscribe,
        spark,
        output=table.location,
        progress=replay.progress,
        **replay.inbox,
    )
    subscribe().awaitTermination()
    replay.run(subscribe)
    columns = (
        "feed",
        "partition_no",
        "offset_no",
        "arrived_at",
        "bigint(octet_length(payload)) AS payload_bytes",
    )
    return table.read_or_empty(ingest.RECEIVED).selectExpr(*columns)


def stream_price_alerts(
    spark: SparkSession, data_dir: str, *, outbox: str | None = None
) -> DataFrame:
    """Join the raw quote and rule topics in daily batches, and alert on the latest match in each batch."""
    replay = Replay.daily(**_load_feeds(spark, data_dir, _BOTH_TOPICS))
    table = _run_replay(
        spark, replay, notifications.notify_newest_match, outbox, into="outbox"
    )
    return table.read_or_empty(notifications.NOTIFICATIONS_SCHEMA).drop(
        "batch_no", "subject"
    )


def stream_price_alerts_free_running(
    spark: SparkSession,
    data_dir: str,
    *,
    join_at: str = JOIN_AT,
    hours_per_batch: int = 48,
    outbox: str | None = None,
) -> DataFrame:
    """Start the alert service at `join_at` from the latest offsets, and keep it running as messages arrive.

    Micro-batch boundaries depend on trigger timing, so the notifications can differ between runs.
    """
    replay = _build_midstream_replay(spark, data_dir, join_at, hours_per_batch)
    table = output_table(spark, outbox)
    query = notifications.notify_newest_match(
        spark,
        outbox=table.location,
        progress=replay.progress,
        every="0 seconds",
        from_latest=True,
        **replay.inbox,
    )
    try:
        for batch_id in replay.waiting:
            replay.release(batch_id)
            query.processAllAvailable()
    finally:
        query.stop()
    return table.read_or_empty(notifications.NOTIFICATIONS_SCHEMA)


def stream_threshold_matches(
    spark: SparkSession,
    data_dir: str,
    *,
    batches: int = BATCHES,
    output: str | None = None,
) -> DataFrame:
    """Join the quote and rule streams, emitting each match once when both sides have arrived."""
    replay = Replay.evenly(
        batches, **_load_feeds(spark, data_dir, _QUOTE_AND_RULE_TABLES)
    )
    return _run_replay(spark, replay, matching.match_all, output).read_or_empty(
        matching.TIMED_MATCHES_SCHEMA
    )


def stream_rule_ttl_matches(
    spark: SparkSession,
    data_dir: str,
    *,
    batches: int = BATCHES,
    output: str | None = None,
) -> DataFrame:
    """Join the quote and rule streams with a two-day rule TTL to keep state bounded."""
    replay = Replay.evenly(
        batches, **_load_feeds(spark, data_dir, _QUOTE_AND_RULE_TABLES)
    )
    return _run_replay(
        spark, replay, matching.match_within_lifetime, output
    ).read_or_empty(matching.MATCHES_SCHEMA)


def stream_late_matches(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Count new matches per rule in daily batches, after dropping rows behind the watermark."""
    replay = Replay.daily(**_load_feeds(spark, data_dir, _QUOTE_AND_RULE_TABLES))
    return _run_replay(
        spark, replay, matching.count_timely_matches, output
    ).read_or_empty(matching.MATCH_COUNTS_SCHEMA)


def stream_late_rows(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Quarantine the quotes and rules that the alert stream would drop as late when run in daily batches."""
    replay = Replay.daily(**_load_feeds(spark, data_dir, _QUOTE_AND_RULE_TABLES))
    return _run_replay(
        spark, replay, matching.quarantine_late_rows, output
    ).read_or_empty(matching.LATE_ROWS_SCHEMA)


def stream_static_matches(
    spark: SparkSession,
    data_dir: str,
    *,
    batches: int = BATCHES,
    output: str | None = None,
) -> DataFrame:
    """Match the quote stream against the static rules table, emitting one row per quote that reaches any threshold."""
    replay = Replay.evenly(batches, **_load_feeds(spark, data_dir, _QUOTE_TABLES))
    service = partial(
        matching.check_against_table,
        rule_table=resolve_table_path(data_dir, "alert_rules"),
    )
    return _run_replay(spark, replay, service, output).read_or_empty(
        matching.CHECKED_QUOTES_SCHEMA
    )


def stream_fire_once_alerts(
    spark: SparkSession,
    data_dir: str,
    *,
    batches: int = BATCHES,
    outbox: str | None = None,
) -> DataFrame:
    """Fire each rule on the first matching quote that arrives after it, then deactivate the rule."""
    replay = Replay.evenly(
        batches, **_load_feeds(spark, data_dir, _QUOTE_AND_RULE_TABLES)
    )
    table = _run_replay(
        spark, replay, notifications.fire_rules_once, outbox, into="outbox"
    )
    return table.read_or_empty(notifications.FIRED_RULES_SCHEMA)


def stream_alert_cooldown(
    spark: SparkSession,
    data_dir: str,
    *,
    batches: int = BATCHES,
    outbox: str | None = None,
) -> DataFrame:
    """Emit alerts, throttled to at most one per symbol per hour."""
    replay = Replay.evenly(
        batches, **_load_feeds(spark, data_dir, _QUOTE_AND_RULE_TABLES)
    )
    table = _run_replay(
        spark, replay, notifications.notify_with_cooldown, outbox, into="outbox"
    )
    return table.read_or_empty(notifications.THROTTLED_ALERTS_SCHEMA)


def stream_indicators(
    spark: SparkSession,
    data_dir: str,
    *,
    batches: int = BATCHES,
    output: str | None = None,
) -> DataFrame:
    """Update all four indicators for each symbol as quotes arrive."""
    replay = Replay.evenly(batches, **_load_feeds(spark, data_dir, _QUOTE_TABLES))
    return _run_replay(spark, replay, quotes.track_indicators, output).read_or_empty(
        quotes.INDICATORS_SCHEMA
    )


def stream_hourly_bars(
    spark: SparkSession,
    data_dir: str,
    *,
    batches: int = BATCHES,
    output: str | None = None,
) -> DataFrame:
    """Maintain hourly bars from the quote stream, updating them for quotes up to a day late."""
    replay = Replay.evenly(batches, **_load_feeds(spark, data_dir, _QUOTE_TABLES))
    return quotes.read_hourly_bars(
        spark, _run_replay(spark, replay, quotes.maintain_hourly_bars, output).location
    )


def stream_quote_dedup(
    spark: SparkSession,
    data_dir: str,
    *,
    batches: int = BATCHES,
    output: str | None = None,
) -> DataFrame:
    """Deduplicate quotes resent by the producer, keeping the first arrival of each."""
    replay = Replay.evenly(batches, quotes=load(spark, data_dir, "live_quotes"))
    return _run_replay(spark, replay, quotes.pass_first_arrivals, output).read_or_empty(
        quotes.FIRST_ARRIVALS_SCHEMA
    )


def stream_quote_board(
    spark: SparkSession,
    data_dir: str,
    *,
    batches: int = BATCHES,
    output: str | None = None,
) -> DataFrame:
    """Maintain a snapshot of each symbol's latest close and current threshold from both streams."""
    replay = Replay.evenly(
        batches, **_load_feeds(spark, data_dir, _QUOTE_AND_RULE_TABLES)
    )
    return quotes.read_board(
        spark, _run_replay(spark, replay, quotes.maintain_board, output).location
    )


def stream_feed_sessions(
    spark: SparkSession,
    data_dir: str,
    *,
    batches: int = BATCHES,
    output: str | None = None,
) -> DataFrame:
    """Track each symbol's feed activity sessions to reveal gaps with no quotes to alert on."""
    replay = Replay.evenly(batches, **_load_feeds(spark, data_dir, _QUOTE_TABLES))
    return monitoring.read_sessions(
        spark, _run_replay(spark, replay, monitoring.track_sessions, output).location
    )


def approx_active_symbols(
    spark: SparkSession,
    data_dir: str,
    *,
    batches: int = BATCHES,
    output: str | None = None,
) -> DataFrame:
    """Estimate hourly and cumulative distinct counts of quoted symbols."""
    replay = Replay.evenly(batches, **_load_feeds(spark, data_dir, _QUOTE_TABLES))
    return monitoring.read_coverage(
        spark, _run_replay(spark, replay, monitoring.sketch_coverage, output).location
    )


def approx_busiest_symbols(
    spark: SparkSession,
    data_dir: str,
    *,
    batches: int = BATCHES,
    share: float = 0.01,
    output: str | None = None,
) -> DataFrame:
    """Find heavy hitters (symbols with at least `share` of all quotes) using a fixed-size sketch."""
    replay = Replay.evenly(batches, **_load_feeds(spark, data_dir, _QUOTE_TABLES))
    return monitoring.read_busiest(
        spark,
        _run_replay(spark, replay, monitoring.sketch_busiest, output).location,
        share,
    )
