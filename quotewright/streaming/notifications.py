"""Streaming jobs that write rule matches to an outbox table. A downstream consumer handles delivery."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from quotewright.functions.columns import aggregate, extend, project, struct
from quotewright.functions.times import MINUTE, timestamp_from_micros
from quotewright.operators import measures
from quotewright.operators.alerts import find_latest_match, with_notification
from quotewright.operators.audit import union_feeds
from quotewright.operators.joins import AsOfInput
from quotewright.operators.messages import (
    SUBMISSION_ORDER,
    decode_quotes,
    decode_rules,
    encode_submissions,
    validate_submissions,
)
from quotewright.operators.prices import IS_PRICED_RULE
from quotewright.operators.range_index import AsOfLookup
from quotewright.operators.rule_book import RULE_KEY, RuleMatcher, SinceRuleMeasures
from quotewright.operators.series import Series
from quotewright.operators.throttle import throttle
from quotewright.schemas import MESSAGE_POSITION, SUBMISSIONS
from quotewright.sources.scratch import cached, materialise
from quotewright.sources.tables import Table
from quotewright.sources.topics import (
    QUOTE_TOPIC,
    RULE_TOPIC,
    folder_stream,
    open_topic,
)
from quotewright.streaming.events import (
    PRICED_EVENT,
    as_events,
    event_stream,
    select_quotes,
    select_rules,
)
from quotewright.streaming.lateness import ON_TIME, Watermark, batch_day
from quotewright.streaming.redelivery import ArrivalSpan, RedeliveryDetector
from quotewright.streaming.runner import Batch, StateTable, start

NOTIFICATIONS_SCHEMA = (
    "batch_no bigint, batch_day date, symbol string, quote_time timestamp, close_price double, "
    "threshold double, rule_time timestamp, subject string, body string"
)
FIRED_RULES_SCHEMA = "rule_id bigint, symbol string, threshold double, quote_id bigint, close_price double, fired_at timestamp"
REVIEWS_SCHEMA = (
    "submission_id bigint, symbol string, threshold double, accepted boolean"
)
FIRED_SUBMISSIONS_SCHEMA = "rule_id bigint, quote_id struct<partition_no: bigint, offset_no: bigint>, close_price double, fired_at timestamp"
THROTTLED_ALERTS_SCHEMA = "quote_id bigint, symbol string, close_price double, alerted_at timestamp, alert_no bigint"

# How often match candidates are pruned across all partitions instead of only within each input partition.
_BATCHES_PER_SWEEP = 16

_THROTTLE_STATE_SCHEMA = "symbol string, arrived_at timestamp, lowest double, alerted_at timestamp, alerts bigint"

# A rule takes effect 1 microsecond after it arrives. Its arrival time is set to null once no future quote can tie with it.
_EFFECTIVE_FROM = f"coalesce(unix_micros(arrived_at) + 1, {-(2**62)})"


def notify_newest_match(
    spark: SparkSession,
    *,
    quote_topic: str,
    rule_topic: str,
    outbox: str,
    progress: str,
    every: str | None = None,
    from_latest: bool = False,
) -> StreamingQuery:
    """Write one notification per micro-batch, for its latest match across all symbols.

    Late messages are dropped. On-time messages never expire: a new rule matches earlier quotes, and an
    existing rule keeps matching new quotes.
    """
    seen_table = Table(spark, f"{progress}/seen")
    candidate_state = StateTable(spark, f"{progress}/contenders")
    notifications = Table(spark, outbox)
    watermark = Watermark(spark, progress, resolution=1)
    redelivery_detector = RedeliveryDetector(seen_table, ["feed", "row_id"], progress)

    def find_latest_batch_match(batch: Batch, on_time_events: DataFrame) -> DataFrame:
        new_events = project(
            on_time_events,
            "feed",
            "symbol",
            "row_id",
            "price",
            "event_time",
            is_new="true",
        )
        candidates = extend(
            candidate_state.recall(batch, new_events.schema), is_new="false"
        ).union(new_events)
        candidates = candidate_state.remember(
            batch,
            _drop_dominated_events(
                candidates, thorough=(batch.number + 1) % _BATCHES_PER_SWEEP == 0
            ),
        )

        # `lane` is an extra join key: 0 joins new quotes to all rules, and 1 joins old quotes to new rules.
        quotes = select_quotes(candidates, "IF(is_new, 0, 1) AS lane")
        rules = select_rules(candidates, "explode(sequence(0, int(is_new))) AS lane")
        return find_latest_match(quotes, rules, on=["symbol", "lane"], per=[]).drop(
            "quote_id", "rule_id"
        )

    def process_batch(batch: Batch) -> None:
        with cached(watermark.classify(batch)) as events:
            arrivals = watermark.advance(batch, events)
            with redelivery_detector.first_deliveries(
                batch, events.filter("usable"), arrivals
            ) as deduplicated_events:
                latest_match = with_notification(
                    find_latest_batch_match(batch, deduplicated_events.filter(ON_TIME))
                )
                batch_columns = (
                    f"{batch.number}L AS batch_no",
                    f"{batch_day(arrivals)} AS batch_day",
                )
                batch.add(notifications, project(latest_match, *batch_columns, "*"))

    def read_topic_stream(location: str, topic_name: str, id_column: str) -> DataFrame:
        topic = open_topic(spark, location, topic_name)
        stream = topic.from_latest(progress) if from_latest else topic.from_earliest()
        return extend(stream, **{id_column: struct(MESSAGE_POSITION)})

    quote_stream = decode_quotes(
        read_topic_stream(quote_topic, QUOTE_TOPIC, "quote_id")
    )
    rule_stream = decode_rules(read_topic_stream(rule_topic, RULE_TOPIC, "rule_id"))
    return start(as_events(quote_stream, rule_stream), process_batch, progress, every)


def _drop_dominated_events(events: DataFrame, thorough: bool) -> DataFrame:
    """Drop events that can never be part of a latest match.

    A quote is dominated by a newer quote for the same symbol with an equal or higher close, and a rule by a newer
    rule with an equal or lower threshold. New and old events are pruned separately. Unless `thorough` is set, events are
    only compared within their input partition, which avoids profiling the data and still removes nearly all dominated events.
    """
    partition_keys = ["feed", "symbol", "is_new"]
    sort_keys = ["_weakness", "row_id"]
    ranked_events = project(
        events,
        *partition_keys,
        "row_id",
        "price",
        "event_time",
        _weakness="IF(feed = 'quotes', -price, price)",
    )
    if thorough:
        series = Series.split(ranked_events, partition_keys, sort_keys)
    else:
        series = Series.bounded(
            extend(ranked_events, _part="spark_partition_id()"),
            ["_part", *partition_keys],
            sort_keys,
        )
    recency_key = "struct(event_time, row_id)"
    rows = series.running(_best=measures.greatest(recency_key, exclusive=True)).rows()
    return rows.filter(f"_best IS NULL OR {recency_key} > _best").drop(
        "_part", "_weakness", "_best"
    )


def fire_rules_once(
    spark: SparkSession,
    *,
    quotes: str,
    rules: str,
    outbox: str,
    progress: str,
    every: str | None = None,
) -> StreamingQuery:
    """Fire each rule on the first quote that arrives after it and meets its threshold, then remove it from state."""
    pending_rule_state = StateTable(spark, f"{progress}/waiting")
    alerts = Table(spark, outbox)

    def process_batch(batch: Batch) -> None:
        with cached(batch.rows) as events:
            _fire_rules(
                batch,
                select_rules(events, "arrived_at"),
                select_quotes(events, "arrived_at"),
                pending_rule_state,
                alerts,
            )

    return start(
        event_stream(spark, quotes, rules).filter(PRICED_EVENT),
        process_batch,
        progress,
        every,
    )


def alert_on_submissions(
    spark: SparkSession,
    *,
    submissions: str,
    quote_topic: str,
    rule_topic: str,
    reviews: str,
    outbox: str,
    progress: str,
    every: str | None = None,
) -> StreamingQuery:
    """Publish submitted thresholds as rules, and fire each once on the first quote message that meets its threshold.

    Every submission is written to the `reviews` table with its validation result. In the outbox, `rule_id` is the
    submission ID and `quote_id` is the partition and offset of the quote message.
    """
    pending_rule_state = StateTable(spark, f"{progress}/waiting")
    alerts = Table(spark, outbox)
    reviews_table = Table(spark, reviews)
    topic = open_topic(spark, rule_topic, RULE_TOPIC)

    def process_batch(batch: Batch) -> None:
        validation_results = batch.add(
            reviews_table, validate_submissions(batch.rows.filter("feed = 'rules'"))
        )
        published_rules = decode_rules(
            topic.publish(
                encode_submissions(validation_results), 0, SUBMISSION_ORDER, batch.name
            )
        )
        rules = project(
            published_rules,
            "symbol",
            "threshold",
            rule_id="submission_id",
            arrived_at="submitted_at",
        )
        quotes = decode_quotes(batch.rows.filter("feed = 'quotes'").distinct())
        close_prices = project(
            quotes,
            "symbol",
            "close_price",
            "arrived_at",
            quote_id=struct(MESSAGE_POSITION),
        )
        with cached(close_prices):
            _fire_rules(
                batch,
                materialise(rules.filter(IS_PRICED_RULE)),
                close_prices,
                pending_rule_state,
                alerts,
            )

    quote_messages = open_topic(spark, quote_topic, QUOTE_TOPIC).from_earliest()
    return start(
        union_feeds(quote_messages, folder_stream(spark, submissions, SUBMISSIONS)),
        process_batch,
        progress,
        every,
    )


def _fire_rules(
    batch: Batch,
    rules: DataFrame,
    quotes: DataFrame,
    pending_rule_state: StateTable,
    alerts: Table,
) -> None:
    """Activate the batch's rules, write an alert for each active rule its quotes trigger, and keep the rest in state."""
    first_quote = measures.least("struct(arrived_at, quote_id, close_price)")
    post_arrival_measures = SinceRuleMeasures(
        "unix_micros(arrived_at)", "unix_micros(armed_at) + 1", {"hit": first_quote}
    )
    new_rules = project(rules, *RULE_KEY, "threshold", armed_at="arrived_at")
    active_rules = pending_rule_state.recall(batch, new_rules.schema).unionByName(
        new_rules
    )
    matches = (
        RuleMatcher.of(active_rules)
        .summarise(quotes, post_arrival_measures)
        .filter("hit IS NOT NULL")
    )
    alert_columns = (
        *RULE_KEY,
        "threshold",
        "hit.quote_id",
        "hit.close_price",
        "hit.arrived_at AS fired_at",
    )
    fired_rules = batch.add(
        alerts, project(active_rules.join(matches, RULE_KEY), *alert_columns)
    )
    pending_rule_state.remember(
        batch, active_rules.join(fired_rules, "rule_id", "left_anti").hint("rebalance")
    )


def notify_with_cooldown(
    spark: SparkSession,
    *,
    quotes: str,
    rules: str,
    outbox: str,
    progress: str,
    every: str | None = None,
    pause_minutes: int = 60,
) -> StreamingQuery:
    """Alert on quotes that trigger a rule that arrived before them, at most once per symbol per cooldown period.

    Rules never expire, so the state only needs each symbol's minimum threshold and latest alert.
    """
    cooldown_micros = pause_minutes * MINUTE
    cooldown_state = StateTable(spark, f"{progress}/pauses")
    alerts = Table(spark, outbox)
    state_measures = {
        "lowest": measures.least("lowest"),
        "alerted_at": measures.greatest("alerted_at"),
        "alerts": measures.greatest("alerts"),
    }

    def process_batch(batch: Batch) -> None:
        events = batch.rows
        new_rules = project(
            events.filter("feed = 'rules'"),
            "symbol",
            "arrived_at",
            rule_id="row_id",
            lowest="price",
        )
        thresholds = _filter_new_min_thresholds(
            cooldown_state.recall(batch, _THROTTLE_STATE_SCHEMA).unionByName(
                new_rules, allowMissingColumns=True
            )
        )
        threshold_lookup = AsOfLookup(
            AsOfInput(thresholds, _EFFECTIVE_FROM, "struct(rule_id)"), **state_measures
        )
        enriched_quotes = threshold_lookup.join(
            events.filter("feed = 'quotes'"), "unix_micros(arrived_at)"
        )
        cooldown_elapsed = f"coalesce(unix_micros(arrived_at) >= unix_micros(alerted_at) + {cooldown_micros}, true)"
        candidates = project(
            enriched_quotes.filter(f"price >= lowest AND {cooldown_elapsed}"),
            "symbol",
            at="unix_micros(arrived_at)",
            event="struct(row_id AS quote_id, price AS close_price, alerts)",
        )
        throttled_alerts = project(
            throttle(candidates, cooldown_micros),
            *("event.quote_id", "symbol", "event.close_price"),
            alerted_at="timestamp_micros(at)",
            alert_no="coalesce(event.alerts, 0) + kept_no",
        )
        written_alerts = project(
            batch.add(alerts, throttled_alerts),
            "symbol",
            "alerted_at",
            alerts="alert_no",
        )
        state_rows = thresholds.unionByName(written_alerts, allowMissingColumns=True)
        latest_arrival_expr = f"IF(arrived_at < {timestamp_from_micros(ArrivalSpan.of(thresholds).last)}, NULL, arrived_at) AS arrived_at"
        cooldown_state.remember(
            batch,
            aggregate(
                state_rows,
                ["symbol", latest_arrival_expr],
                **measures.to_aggregate_exprs(state_measures),
            ),
        )

    return start(
        event_stream(spark, quotes, rules).filter(PRICED_EVENT).drop("event_time"),
        process_batch,
        progress,
        every,
    )


def _filter_new_min_thresholds(thresholds: DataFrame) -> DataFrame:
    """Drop new rules that do not lower their symbol's minimum threshold, to avoid joining quotes against them."""
    series = Series.split(
        materialise(thresholds), ["symbol"], ["arrived_at", "rule_id"]
    )
    rows = series.running(_before=measures.least("lowest", exclusive=True)).rows()
    return materialise(
        rows.filter("rule_id IS NULL OR _before IS NULL OR lowest < _before").drop(
            "_before"
        )
    )
