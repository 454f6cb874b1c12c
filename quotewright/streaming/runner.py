"""Run checkpointed streaming queries with exactly-once semantics.

Every service takes a `progress` folder holding the checkpoint and state it resumes from, and a trigger
interval `every`, such as "10 seconds". Without `every`, it processes all available data and stops.
"""

import json
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from quotewright import settings
from quotewright.functions.columns import extend
from quotewright.session import with_defaults
from quotewright.sources.files import Folder
from quotewright.sources.scratch import is_local
from quotewright.sources.tables import Table, empty_dataframe

_STATE_STORE = "spark.sql.streaming.stateStore"


@dataclass(frozen=True)
class Batch:
    """A micro-batch. After a failure, Spark retries it with the same rows and batch number."""

    rows: DataFrame
    number: int
    query_id: str

    @property
    def name(self) -> str:
        """A batch identifier that is stable across retries and unique across checkpoints."""
        return f"{self.number:09d}-{self.query_id}"

    def part_of(self, table: Table) -> Table:
        """Return this batch's partition of an output table."""
        return table.partition("batch_id", self.name)

    def add(self, table: Table, df: DataFrame) -> DataFrame:
        """Write `df` to this batch's partition unless an earlier attempt already did, and return the stored rows."""
        return self.part_of(table).write_once(df)

    def recompute(self) -> None:
        """Force evaluation of a batch whose output is already stored. Spark only commits state for evaluated batches."""
        self.rows.write.format("noop").save(mode="append")

    @contextmanager
    def meanwhile(self, write_fn: Callable, *args: object) -> Iterator[None]:
        """Run a write in a background thread and wait for it on exit. The block must not depend on the write."""
        with ThreadPoolExecutor(1) as pool:
            future = pool.submit(
                inheritable_thread_target(self.rows.sparkSession)(write_fn), *args
            )
            yield
            future.result()


class StateTable:
    """DataFrame state persisted between micro-batches.

    Even and odd batches write to separate folders. A retried batch therefore finds its input state
    intact, and no older versions accumulate, however often the service restarts.
    """

    def __init__(self, spark: SparkSession, location: str):
        self._spark, self._location = spark, location

    def recall(self, batch: Batch, schema: StructType | str | None = None) -> DataFrame:
        return (
            self._written_by(batch.number - 1).read(schema)
            if batch.number
            else empty_dataframe(self._spark, schema)
        )

    def remember(self, batch: Batch, df: DataFrame) -> DataFrame:
        return self._written_by(batch.number).replace(df)

    def _written_by(self, batch_no: int) -> Table:
        return Table(self._spark, f"{self._location}/turn={batch_no % 2}")


class StateValues:
    """Like `StateTable`, for a few JSON-serialisable values."""

    def __init__(self, spark: SparkSession, location: str):
        self._folder = Folder(spark, location)

    def recall(self, batch: Batch) -> dict:
        return (
            json.loads(self._folder.read_text(f"{(batch.number - 1) % 2}.json"))
            if batch.number
            else {}
        )

    def remember(self, batch: Batch, values: dict) -> None:
        self._folder.write_text(f"{batch.number % 2}.json", json.dumps(values))


class UpsertSink:
    """A sink that upserts each batch into a table. See `Table.upsert` for `key` and `partition`.

    A crash during a partition overwrite can leave the partition incomplete. Merged partitions are therefore
    staged under `progress` first, and a retried batch copies them again instead of merging with partial data.
    """

    def __init__(
        self, table: Table, key: Sequence[str], progress: str, **partition: str
    ):
        self._table = table
        self._key = key
        self._partition = partition
        self._staged = Table(table.spark, f"{progress}/staged")

    def upsert(self, batch: Batch, updates: DataFrame | None = None) -> None:
        """Upsert `updates` into the table, defaulting to the batch's rows."""
        staged_partition = batch.part_of(self._staged)
        if staged_partition.exists() and self._staged.is_complete():
            batch.recompute()
            merged = staged_partition.read()
        else:
            with self._table.merging(
                batch.rows if updates is None else updates, self._key, **self._partition
            ) as df:
                merged = self._staged.replace(
                    extend(df, batch_id=f"'{batch.name}'"), ["batch_id"]
                ).drop("batch_id")
        self._table.replace_partitions(merged, list(self._partition))


def start(
    stream: DataFrame,
    process_batch: Callable[[Batch], object],
    progress: str,
    every: str | None,
    mode: str = "append",
) -> StreamingQuery:
    """Start a streaming query that passes each micro-batch to `process_batch`."""
    checkpoint = Folder(stream.sparkSession, f"{progress}/checkpoint")

    def on_batch(df: DataFrame, batch_no: int) -> None:
        process_batch(
            Batch(df, batch_no, json.loads(checkpoint.read_text("metadata"))["id"])
        )

    writer = stream.writeStream.outputMode(mode).foreachBatch(on_batch)
    writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    with _streaming_defaults(stream.sparkSession):
        return writer.option("checkpointLocation", checkpoint.location).start()


@contextmanager
def _streaming_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset session configs so that the query copies them at startup."""
    # The checkpoint fixes the partition count, and a cluster's core count may change after the first run.
    num_partitions = (
        spark.sparkContext.defaultParallelism
        if is_local(spark)
        else settings.STATE_PARTITIONS.default
    )
    defaults = {
        # Use RocksDB to keep state on disk instead of on the heap.
        f"{_STATE_STORE}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        f"{_STATE_STORE}.rocksdb.changelogCheckpointing.enabled": "true",
        "spark.sql.shuffle.partitions": spark.conf.get(
            settings.STATE_PARTITIONS.key, str(num_partitions)
        ),
        # No service waits for the watermark to emit rows, so no-data micro-batches are unnecessary.
        "spark.sql.streaming.noDataMicroBatches.enabled": "false",
    }
    with with_defaults(spark, defaults):
        yield
