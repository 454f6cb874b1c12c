"""Exact deduplication of redelivered messages without per-message state.

A redelivered message matches the original in every column, including the broker timestamp. It can
therefore only duplicate a message from a batch with an overlapping arrival time range, so only those
batches need to be read. Usually that means no batches, or just the previous one.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import replace
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame

from quotewright.functions.columns import join_on
from quotewright.functions.times import timestamp_from_micros
from quotewright.sources.tables import Table
from quotewright.streaming.runner import Batch, StateValues

ARRIVAL_SPAN = ("unix_micros(min(arrived_at))", "unix_micros(max(arrived_at))")

# Messages older than this many batches are checked against the full log.
_RETAINED_BATCHES = 20


class ArrivalSpan(NamedTuple):
    """A batch's first and last arrival times in epoch microseconds; both are None for an empty batch."""

    first: int | None
    last: int | None

    @classmethod
    def of(cls, messages: DataFrame) -> ArrivalSpan:
        return cls(*messages.selectExpr(*ARRIVAL_SPAN).collect()[0])


class RedeliveryDetector:
    """Detects duplicates by their `position` columns, using the `log` table that every batch appends to."""

    def __init__(self, log: Table, position: Sequence[str], progress: str):
        self._log = log
        self._position = list(position)
        self._notes = StateValues(log.spark, f"{progress}/arrivals")

    def drop(
        self,
        batch: Batch,
        df: DataFrame,
        arrival_span: ArrivalSpan,
        is_distinct: bool = False,
    ) -> DataFrame:
        """Drop rows already logged by an earlier batch. Duplicates within this batch may remain.

        Unless `is_distinct` is set, rows are deduplicated before the anti join so that duplicates cannot skew it.
        """
        # The most recent non-empty batches, as (batch number, arrival time high-water mark) pairs.
        history = self._notes.recall(batch).get("reached", [])
        if arrival_span.last is None:
            self._notes.remember(batch, {"reached": history})
            return df
        entry = (
            batch.number,
            max([arrival_span.last, *(max_arrival for _, max_arrival in history)]),
        )
        self._notes.remember(batch, {"reached": [*history, entry][-_RETAINED_BATCHES:]})

        overlapping = [
            replace(batch, number=number)
            for number, max_arrival in history
            if max_arrival >= arrival_span.first
        ]
        if not overlapping:
            return df
        if len(overlapping) < _RETAINED_BATCHES:
            schema = df.select(*self._position, "arrived_at").schema
            logged = reduce(
                DataFrame.union,
                (
                    prior_batch.part_of(self._log).read(schema)
                    for prior_batch in overlapping
                ),
            )
        else:
            logged = self._log.read().filter(f"batch_id != '{batch.name}'")
        seen_keys = (
            logged.filter(f"arrived_at >= {timestamp_from_micros(arrival_span.first)}")
            .select(self._position)
            .distinct()
        )
        return join_on(
            df if is_distinct else df.distinct(), seen_keys, self._position, "left_anti"
        )

    @contextmanager
    def first_deliveries(
        self,
        batch: Batch,
        df: DataFrame,
        arrival_span: ArrivalSpan,
        is_distinct: bool = False,
    ) -> Iterator[DataFrame]:
        """Like `drop`, for a deduplication-only log. Logs just positions and arrival times while the block runs."""
        with batch.meanwhile(
            batch.add, self._log, df.select(*self._position, "arrived_at")
        ):
            yield self.drop(batch, df, arrival_span, is_distinct)

    def log_once(self, batch: Batch, df: DataFrame) -> DataFrame:
        """Deduplicate rows derived from the batch's messages and append the new ones to the log."""
        return batch.add(
            self._log, self.drop(batch, df.distinct(), ArrivalSpan.of(batch.rows))
        )
