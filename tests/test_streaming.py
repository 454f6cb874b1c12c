"""Tests for streaming services under varying batch boundaries, crashes and message redelivery."""

import json
from datetime import timedelta
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from quotewright.plans import replays
from quotewright.sources.files import Folder
from quotewright.sources.tables import Table, load
from quotewright.sources.topics import FolderTopic, folder_stream
from quotewright.streaming import matching, notifications
from quotewright.streaming.events import (
    PRICED_EVENT,
    as_events,
    select_quotes,
    select_rules,
)
from quotewright.streaming.history import QuoteHistory
from quotewright.streaming.replay import Replay
from quotewright.streaming.runner import Batch
from tests import by_hand
from tests.support import (
    create_arrow_table,
    assert_same_rows,
    at,
    configured,
    get_query_plan,
    collect_sorted_rows,
    write_tables,
)


@pytest.fixture
def places(tmp_path):
    """Return a function that maps the given names, plus "progress", to paths under tmp_path."""
    return lambda *names: {name: str(tmp_path / name) for name in (*names, "progress")}


@pytest.fixture
def deliver(tmp_path):
    """Return a function that writes a table's rows to a new Parquet file in a folder."""

    def write(folder, table, rows):
        (tmp_path / folder).mkdir(exist_ok=True)
        file_count = len(list((tmp_path / folder).iterdir()))
        pq.write_table(
            create_arrow_table(table, rows), tmp_path / folder / f"{file_count}.parquet"
        )

    return write


@pytest.fixture
def crashing(monkeypatch):
    """Crash replayed services after the first write to each target in a batch, and restart them until they succeed."""
    crashed_steps, replay_state = set(), {}

    def inject_crash(write):
        def write_then_crash(target, *args):
            result = write(target, *args)
            if (
                replay_state
                and (
                    step := (
                        getattr(target, "location", "topic"),
                        replay_state["slice"],
                    )
                )
                not in crashed_steps
            ):
                crashed_steps.add(step)
                raise RuntimeError("planned crash")
            return result

        return write_then_crash

    def run_with_restarts(replay, start_service):
        for slice_no in replay.waiting:
            replay.release(slice_no)
            replay_state["slice"] = slice_no
            while True:
                try:
                    start_service().awaitTermination()
                    break
                except StreamingQueryException as error:
                    assert "planned crash" in str(error)
        replay_state.clear()

    write_methods = (
        (Table, "replace"),
        (Table, "replace_partitions"),
        (Folder, "write_text"),
        (FolderTopic, "publish"),
    )
    for cls, method_name in write_methods:
        monkeypatch.setattr(cls, method_name, inject_crash(getattr(cls, method_name)))
    monkeypatch.setattr(Replay, "run", run_with_restarts)
    yield
    assert crashed_steps


def _make_message(offset_no, arrived_at, **fields):
    envelope = {
        "partition_no": 0,
        "offset_no": offset_no,
        "topic": "any",
        "arrived_at": at(arrived_at),
    }
    return {**envelope, "payload": json.dumps({"name": "AAA", **fields}).encode()}


def _make_quote(time, close, **overrides):
    times = dict.fromkeys(["quote_time", "arrived_at"], at(time))
    return {"quote_id": 1, "symbol": "AAA", "close_price": close, **times, **overrides}


def _make_rule(time, threshold, **overrides):
    times = dict.fromkeys(["rule_time", "arrived_at"], at(time))
    return {"rule_id": 1, "symbol": "AAA", "threshold": threshold, **times, **overrides}


@pytest.mark.parametrize(
    "job", [replays.stream_archive_ingest, replays.stream_alert_cooldown]
)
def test_output_after_crash_recovery_matches_single_batch_run(
    spark, awkward_dir, request, job
):
    expected = collect_sorted_rows(job(spark, awkward_dir, batches=1))
    request.getfixturevalue("crashing")
    assert_same_rows(job(spark, awkward_dir, batches=4), expected)


def test_notifications_are_unaffected_by_crashes_and_frequent_cleanup(
    spark, awkward_dir, request, monkeypatch
):
    expected = collect_sorted_rows(replays.stream_price_alerts(spark, awkward_dir))
    request.getfixturevalue("crashing")
    monkeypatch.setattr(notifications, "_BATCHES_PER_SWEEP", 2)
    assert_same_rows(replays.stream_price_alerts(spark, awkward_dir), expected)


def test_match_counting_reads_batch_twice_and_deduplicates_closes(
    spark, places, deliver
):
    locations = places("quotes", "rules", "output")
    for day in ("03-04", "03-05"):
        deliver(
            "quotes", "live_quotes", [_make_quote(day, 2.0 + n % 2) for n in range(9)]
        )
        deliver("rules", "alert_rules", [_make_rule(day, 1.0)])
        query = matching.count_timely_matches(spark, **locations)
        query.awaitTermination()
        assert query.lastProgress.numInputRows == 2 * 10
    history = spark.read.parquet(f"{locations['progress']}/quotes")
    assert collect_sorted_rows(history.select("batch_no", "close_price")) == [
        (0, 2.0),
        (0, 3.0),
        (1, 2.0),
        (1, 3.0),
    ]


@pytest.mark.parametrize("begun_with_single_quotes", [False, True])
def test_match_counting_handles_duplicates_nulls_and_empty_batches(
    spark, places, deliver, begun_with_single_quotes
):
    locations = places("quotes", "rules", "output")

    def run_batch(quotes, rules):
        deliver("quotes", "live_quotes", quotes)
        deliver("rules", "alert_rules", rules)
        matching.count_timely_matches(spark, **locations).awaitTermination()

    invalid_quotes = [
        _make_quote("03-04", 9.0, symbol=None),
        _make_quote("03-04", None),
        _make_quote("03-04", float("nan")),
    ]
    null_time_quotes = [
        _make_quote("03-04", close, quote_time=None) for close in (2.0, 3.0)
    ]
    with pytest.MonkeyPatch.context() as patch:
        if begun_with_single_quotes:
            patch.setattr(matching.CloseHistory, "add", QuoteHistory.add)
        run_batch(
            [_make_quote("03-04", 2.0)] * 2 + null_time_quotes + invalid_quotes,
            [_make_rule("03-04", 2.0), _make_rule("03-04", 1.0, symbol=None)],
        )
    run_batch([], [])
    # The late quote matches no rules, but its arrival time is the latest and determines the batch date.
    run_batch(
        [_make_quote("03-06", 9.0, quote_time=at("03-03"))],
        [_make_rule("03-05", 3.0, rule_id=2)] * 2,
    )
    run_batch([_make_quote("03-07", 3.0), _make_quote("03-07 10:00", 3.0)], [])
    run_batch([], [_make_rule("03-08", 0.0, rule_id=3)])
    assert collect_sorted_rows(
        Table(spark, locations["output"]).read(matching.MATCH_COUNTS_SCHEMA)
    ) == [
        (at("03-04").date(), 1, "AAA", 4, at("03-04")),
        (at("03-06").date(), 2, "AAA", 2, None),
        (at("03-07").date(), 1, "AAA", 2, at("03-07 10:00")),
        (at("03-07").date(), 2, "AAA", 4, at("03-07 10:00")),
        (at("03-08").date(), 3, "AAA", 6, at("03-07 10:00")),
    ]


def test_late_data_cutoff_matches_native_watermarked_join(spark, awkward_dir):
    events = as_events(
        load(spark, awkward_dir, "live_quotes"), load(spark, awkward_dir, "alert_rules")
    )
    replay = Replay.daily(events=events.filter(PRICED_EVENT).coalesce(1))
    stream = folder_stream(spark, replay.inbox["events"], events.schema)
    quotes = select_quotes(stream).withWatermark("quote_time", "1 day")
    pairs = quotes.join(
        select_rules(stream).withWatermark("rule_time", "1 second"), "symbol"
    )
    with configured(spark, {"spark.sql.streaming.noDataMicroBatches.enabled": False}):
        writer = pairs.filter("close_price >= threshold").writeStream.format("memory")
        query = writer.start(
            queryName="native_pairs", checkpointLocation=replay.progress
        )
    for day in replay.waiting:
        replay.release(day)
        query.processAllAvailable()
    query.stop()
    actual_df = (
        replays.stream_late_matches(spark, awkward_dir)
        .groupBy("rule_id")
        .sum("new_matches")
    )
    assert_same_rows(actual_df, spark.table("native_pairs").groupBy("rule_id").count())


def test_close_feed_has_one_row_per_well_formed_message(spark, data_dir):
    expected = []
    for position, message in by_hand.deduplicate_messages(
        data_dir, "quote_messages"
    ).items():
        if (quote := by_hand.json_object(message["payload"])) is not None:
            symbol = by_hand.text(quote.get("name"))
            time = by_hand.parse_timestamp(quote.get("date"))
            expected.append(
                (*position, symbol, time, by_hand.number(quote.get("close")))
            )
    assert_same_rows(replays.stream_close_feed(spark, data_dir), expected, tolerance=0)


def test_emits_expected_alerts_for_each_batch(spark, places, deliver):
    def make_quote_event(offset_no, close, day, symbol="AAA"):
        return "quote", _make_message(
            offset_no, "07-01", close=close, date=day and f"2024-{day}", name=symbol
        )

    def make_rule_event(offset_no, threshold, day):
        return "rule", _make_message(
            offset_no, "07-01", priceConfig=threshold, timestampConfig=f"2024-{day}"
        )

    steps = [
        (
            "no rule yet",
            [
                make_quote_event(1, 100, "01-10"),
                make_quote_event(2, 90, "01-11"),
                make_quote_event(3, 120, "01-01"),
            ],
            None,
        ),
        ("inclusive and retroactive", [make_rule_event(1, 100, "06-01")], (100, 100)),
        (
            "symbols are separate",
            [
                make_quote_event(4, 110, "01-12"),
                make_quote_event(5, 500, "01-13", "BBB"),
            ],
            (110, 100),
        ),
        (
            "redeliveries repeat nothing",
            [make_quote_event(4, 110, "01-12"), make_rule_event(1, 100, "06-01")],
            None,
        ),
        (
            "the cutoff is late, a null time is not",
            [make_quote_event(6, 106, "01-12"), make_quote_event(7, 105, None)],
            (105, 100),
        ),
        (
            "the slower stream sets the cutoff",
            [make_rule_event(2, 115, "05-01"), make_rule_event(3, 200, "06-02")],
            (120, 115),
        ),
        (
            "the newest rule reached wins",
            [make_quote_event(8, 250, "01-14")],
            (250, 200),
        ),
    ]
    locations = places("quote_topic", "rule_topic", "outbox")
    for batch_no, (description, events, expected_alert) in enumerate(steps):
        for kind, message in events:
            deliver(f"{kind}_topic", f"{kind}_messages", [message])
        notifications.notify_newest_match(spark, **locations).awaitTermination()
        alerts_df = (
            Table(spark, locations["outbox"]).read().filter(f"batch_no = {batch_no}")
        )
        assert collect_sorted_rows(alerts_df.select("close_price", "threshold")) == (
            [expected_alert] if expected_alert else []
        ), description


def test_evicts_expired_rows_and_retains_future_dated_rule(spark, places, deliver):
    locations = places("quotes", "rules", "output")
    start_query = partial(matching.match_within_lifetime, spark, **locations)
    rule = {"symbol": "AAA", "threshold": 1.0, "arrived_at": at("01-01")}
    deliver(
        "rules",
        "alert_rules",
        [{**rule, "rule_id": n, "rule_time": at(f"01-{n:02d}")} for n in (1, 19)],
    )
    for day in (2, 10, 20):
        times = dict.fromkeys(["quote_time", "arrived_at"], at(f"01-{day:02d}"))
        deliver(
            "quotes",
            "live_quotes",
            [{"quote_id": day, "symbol": "AAA", "close_price": 2.0, **times}],
        )
        start_query().awaitTermination()
    assert collect_sorted_rows(
        Table(spark, locations["output"]).read().select("quote_id", "rule_id")
    ) == [(2, 1), (20, 19)]
    quotes, rules = (
        spark.read.parquet(f"{locations['progress']}/{name}/turn=0")
        for name in ("quotes", "rules")
    )
    assert (
        collect_sorted_rows(quotes.select("quote_id")),
        collect_sorted_rows(rules.select("rule_id")),
    ) == ([(20,)], [(19,)])


@pytest.mark.parametrize(
    ("service", "output"),
    [
        (matching.match_within_lifetime, "output"),
        (notifications.fire_rules_once, "outbox"),
    ],
)
def test_stored_state_stays_bounded_over_twenty_restarts(
    spark, places, deliver, service, output
):
    locations = places("quotes", "rules", output)
    state_row_counts = []
    for n in range(20):
        rule_time = at("01-01") + timedelta(days=4 * n)
        quote_times = dict.fromkeys(
            ["quote_time", "arrived_at"], rule_time + timedelta(hours=1)
        )
        rule = {
            "rule_id": n,
            "symbol": "AAA",
            "threshold": 1.0,
            "rule_time": rule_time,
            "arrived_at": rule_time,
        }
        deliver("rules", "alert_rules", [rule])
        deliver(
            "quotes",
            "live_quotes",
            [{"quote_id": n, "symbol": "AAA", "close_price": 2.0, **quote_times}],
        )
        service(spark, **locations).awaitTermination()
        state_row_counts.append(
            sum(
                pq.read_metadata(path).num_rows
                for path in Path(locations["progress"]).rglob("*.parquet")
            )
        )
    assert collect_sorted_rows(
        spark.read.parquet(locations[output]).select("quote_id", "rule_id")
    ) == [(n, n) for n in range(20)]
    assert max(state_row_counts) == max(state_row_counts[:4]) <= 7


def test_new_rules_read_only_their_quote_history_bucket(spark, awkward_dir, tmp_path):
    events = as_events(
        load(spark, awkward_dir, "live_quotes"), load(spark, awkward_dir, "alert_rules")
    )
    quotes = select_quotes(events.filter(PRICED_EVENT), "arrived_at")
    history = QuoteHistory(spark, str(tmp_path))
    first_batch, second_batch = (
        Batch(events, batch_no, "query") for batch_no in (0, 1)
    )
    for batch in (first_batch, first_batch, second_batch):
        history.add(batch, quotes)
    rule = spark.sql("SELECT 'AAA' AS symbol, 100D AS threshold")

    assert history.within_reach(second_batch, rule.limit(0)).inputFiles() == []
    candidates = history.within_reach(second_batch, rule)
    assert (
        len({name.split("/")[-3] for name in candidates.inputFiles()})
        == 1
        < len(list(tmp_path.glob("bucket=*")))
    )
    assert "GreaterThanOrEqual(close_price,100.0)" in get_query_plan(candidates)
    assert_same_rows(
        candidates.filter("symbol = 'AAA'"),
        quotes.filter("symbol = 'AAA' AND close_price >= 100"),
    )
    for closes in (
        pq.read_table(path)["close_price"].to_pylist()
        for path in tmp_path.rglob("*.parquet")
    ):
        assert closes == sorted(closes)


@pytest.mark.parametrize(
    "job",
    [
        replays.stream_alert_cooldown,
        replays.stream_fire_once_alerts,
        replays.stream_threshold_matches,
        replays.stream_rule_ttl_matches,
        replays.stream_static_matches,
        replays.stream_indicators,
        replays.stream_hourly_bars,
        replays.stream_quote_dedup,
        replays.stream_quote_board,
        replays.stream_feed_sessions,
    ],
)
def test_batch_boundary_between_simultaneous_arrivals_does_not_change_output(
    spark, tmp_path, monkeypatch, job
):
    times = {1: at("03-04 10:00"), 2: at("03-04 10:00"), 3: at("03-04 10:30")}
    quotes = [
        {
            "quote_id": n,
            "symbol": "AAA",
            "close_price": 2.0,
            "quote_time": time,
            "arrived_at": time,
        }
        for n, time in times.items()
    ]
    rule = {
        "rule_id": 0,
        "symbol": "AAA",
        "threshold": 1.0,
        "rule_time": times[1],
        "arrived_at": times[1],
    }
    folder = write_tables(tmp_path, live_quotes=quotes, alert_rules=[rule])
    expected = collect_sorted_rows(job(spark, folder, batches=1))

    def replay_row_by_row(_, **feeds):
        return Replay(
            "place",
            **{name: feed.withColumn("place", feed[0]) for name, feed in feeds.items()},
        )

    monkeypatch.setattr(Replay, "evenly", replay_row_by_row)
    assert expected
    assert_same_rows(job(spark, folder), expected)
