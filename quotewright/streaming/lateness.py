"""Watermark tracking and allowed lateness for the alert stream.

The cutoff follows Spark's semantics for a join of two watermarked streams: it is the minimum of the two
watermarks, and batch N's cutoff is computed from batches up to N-2. It is tracked here instead of with
`withWatermark` so that late rows can be retained and the watermark advances across restarts.
"""

from pyspark.sql import DataFrame, Observation, SparkSession

from quotewright.functions.columns import extend, aliased_columns, project
from quotewright.functions.times import DAY, SECOND, timestamp_from_micros, utc_day
from quotewright.streaming.events import PRICED_EVENT
from quotewright.streaming.redelivery import ARRIVAL_SPAN, ArrivalSpan
from quotewright.streaming.runner import Batch, StateValues

LATENESS_LIMITS = {"quotes": DAY, "rules": SECOND}
ON_TIME = "usable AND NOT late"

_TIME_METRICS = {
    **dict(zip(("first_arrival", "last_arrival"), ARRIVAL_SPAN)),
    **{
        feed: f"unix_micros(max(IF(usable AND feed = '{feed}', event_time, NULL)))"
        for feed in LATENESS_LIMITS
    },
}


def batch_day(arrival_span: ArrivalSpan) -> str:
    """Return a SQL expression for the UTC date of a batch's last arrival."""
    return utc_day(timestamp_from_micros(arrival_span.last))


def observe_times(classified_df: DataFrame) -> tuple[DataFrame, Observation]:
    """Attach an observation of time metrics for `Watermark.advance`. The first action must scan every row."""
    observation = Observation()
    return (
        classified_df.observe(observation, *aliased_columns(**_TIME_METRICS)),
        observation,
    )


class Watermark:
    """Tracks each batch's late-data cutoff, rounded down to a multiple of `resolution` microseconds."""

    def __init__(self, spark: SparkSession, progress: str, resolution: int = 1_000):
        self._notes = StateValues(spark, f"{progress}/watermark")
        self._resolution = resolution

    def classify(self, batch: Batch) -> DataFrame:
        """Add `usable`, `cutoff` and `late` columns to the batch's events. A null event time is never late."""
        cutoff = timestamp_from_micros(self._notes.recall(batch).get("next_cutoff"))
        return extend(
            batch.rows,
            usable=f"coalesce({PRICED_EVENT}, false)",
            cutoff=cutoff,
            late=f"coalesce(event_time <= {cutoff}, false)",
        )

    def advance(self, batch: Batch, source: DataFrame | Observation) -> ArrivalSpan:
        """Save each feed's maximum event time and the next cutoff, and return the batch's arrival span.

        `source` is either the classified events, which are aggregated now, or an observation from `observe_times`.
        """
        previous_state = self._notes.recall(batch)
        metrics = (
            source.get
            if isinstance(source, Observation)
            else project(source, **_TIME_METRICS).collect()[0]
        )

        new_state = dict(previous_state)
        for feed in LATENESS_LIMITS:
            if (max_event_time := metrics[feed]) is not None:
                new_state[feed] = max(
                    max_event_time, previous_state.get(feed, max_event_time)
                )
        if LATENESS_LIMITS.keys() <= previous_state.keys():
            cutoff = min(
                previous_state[feed] - limit for feed, limit in LATENESS_LIMITS.items()
            )
            new_state["next_cutoff"] = cutoff - cutoff % self._resolution
        self._notes.remember(batch, new_state)
        return ArrivalSpan(metrics["first_arrival"], metrics["last_arrival"])
