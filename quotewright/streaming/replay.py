"""Replay stored feeds through a streaming service in arrival order, for backfills or testing."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from quotewright.functions.columns import extend
from quotewright.functions.times import utc_day
from quotewright.sources.files import Folder
from quotewright.sources.scratch import create_scratch_folder
from quotewright.streaming.redelivery import ArrivalSpan

_SLICE_COLUMN = "replay_slice"


class Replay:
    """Partitions feeds into numbered slices and releases them one at a time into each feed's input folder.

    Each feed is written once, in parallel; releasing a slice only moves its folder.
    """

    def __init__(self, slice_expr: str, **feeds: DataFrame):
        spark = next(iter(feeds.values())).sparkSession
        root = create_scratch_folder(spark)
        self.progress = f"{root}/progress"
        self.inbox = {
            name: Folder(spark, f"{root}/inbox/{name}").create().location
            for name in feeds
        }
        self._staged = {name: Folder(spark, f"{root}/staged/{name}") for name in feeds}
        self._waiting: dict[int, list[str]] = {}
        for name, feed in feeds.items():
            extend(feed, **{_SLICE_COLUMN: slice_expr}).write.partitionBy(
                _SLICE_COLUMN
            ).parquet(self._staged[name].location)
            for partition_dir in self._staged[name].children(f"{_SLICE_COLUMN}=*"):
                self._waiting.setdefault(
                    int(partition_dir.partition("=")[2]), []
                ).append(name)

    @classmethod
    def daily(cls, **feeds: DataFrame) -> Replay:
        """Create a replay with one slice per UTC day of `arrived_at`."""
        return cls(f"unix_date({utc_day('arrived_at')})", **feeds)

    @classmethod
    def evenly(cls, num_slices: int, **feeds: DataFrame) -> Replay:
        """Create a replay whose slices cover equal intervals of `arrived_at`."""
        if num_slices < 1:
            raise ValueError("a replay needs at least one batch")
        arrival_span = ArrivalSpan.of(
            reduce(
                DataFrame.union, (feed.select("arrived_at") for feed in feeds.values())
            )
        )
        first = arrival_span.first or 0
        last = arrival_span.last or 0
        return cls(
            f"(unix_micros(arrived_at) - {first}) DIV {(last - first) // num_slices + 1}",
            **feeds,
        )

    @property
    def waiting(self) -> list[int]:
        """The pending slice numbers, in ascending order."""
        return sorted(self._waiting)

    def release(self, slice_no: int) -> None:
        for name in self._waiting.pop(slice_no, []):
            self._staged[name].move(
                f"{_SLICE_COLUMN}={slice_no}", f"{self.inbox[name]}/slice{slice_no}"
            )

    def run(self, start_service: Callable[[], StreamingQuery]) -> None:
        """Release each slice and run the service to completion, so the query restarts for every batch."""
        for slice_no in self.waiting:
            self.release(slice_no)
            start_service().awaitTermination()
