"""Message topics backed by Kafka or a Parquet directory, with a common schema."""

import json
import uuid
from collections.abc import Sequence
from urllib.parse import urlsplit

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotewright import schemas
from quotewright.functions.columns import (
    aggregate,
    extend,
    join_on,
    comma_separated,
    project,
)
from quotewright.operators import measures
from quotewright.operators.joins import LookupTable
from quotewright.operators.series import Series
from quotewright.sources.files import Folder
from quotewright.sources.scratch import create_scratch_folder
from quotewright.sources.tables import Table

QUOTE_TOPIC = "data"
RULE_TOPIC = "config"

_END_OFFSETS_FILE = "_end_offsets.json"

# monotonically_increasing_id() stores the row number within each task in the low 33 bits.
_ROW_IN_TASK = f"monotonically_increasing_id() & {(1 << 33) - 1}"


def folder_stream(
    spark: SparkSession, location: str, schema: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream Parquet files as they arrive in a directory or its subdirectories."""
    Folder(spark, location).create()
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", "true")
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    ).parquet(location)


class FolderTopic:
    """A topic stored as Parquet files. Supports one publisher at a time."""

    def __init__(self, spark: SparkSession, location: str, name: str):
        self.spark = spark
        self.name = name
        self._folder = Folder(spark, location)

    def publish(
        self,
        messages: DataFrame,
        partition: int | None = None,
        order: Sequence[str] = (),
        token: str = "",
    ) -> DataFrame:
        """Write each `payload` as a keyless message, along with any other columns, and return the stored rows.

        If `partition` is set, messages get consecutive offsets in that partition in the given `order`.
        Otherwise each task writes to its own partition, avoiding a shuffle. `token` is an
        idempotency key: publishing again with the same token writes nothing.
        """
        target = Table(
            self.spark, self._folder / f"published-{token or uuid.uuid4().hex}"
        )
        if target.is_complete():
            return target.read()
        last_offsets = self._take_ends()
        with_offsets = (
            self._per_task(messages, last_offsets)
            if partition is None
            else _assign_offsets(messages, partition, order, last_offsets)
        )
        published_df = target.replace(
            extend(
                with_offsets, topic=f"'{self.name}'", arrived_at="current_timestamp()"
            )
        )
        if token:
            self._folder.write_text(
                _END_OFFSETS_FILE,
                json.dumps(
                    [
                        *(
                            last_offsets | dict(_end_offsets(published_df).collect())
                        ).items()
                    ]
                ),
            )
        return published_df

    def read(self, *extra_columns: str) -> DataFrame:
        """Read all stored messages, including any `extra_columns`, each given as a DDL `name type` string."""
        reader = self.spark.read.schema(
            comma_separated([schemas.MESSAGES, *extra_columns])
        )
        return reader.parquet(self._folder.create().location, recursiveFileLookup=True)

    def from_earliest(self, batch_size: int | None = None) -> DataFrame:
        """Stream all messages, reading at most `batch_size` files per micro-batch."""
        return folder_stream(
            self.spark, self._folder.location, schemas.MESSAGES, batch_size
        )

    def from_latest(self, progress: str) -> DataFrame:
        """Stream messages after the offsets recorded when the `progress` checkpoint directory was first used."""
        offsets_table = Table(self.spark, f"{progress}/start-{self.name}")
        start_offsets = offsets_table.write_once(_end_offsets(self.read()))
        messages = join_on(
            self.from_earliest(), F.broadcast(start_offsets), ["partition_no"], "left"
        )
        return messages.filter("_end IS NULL OR offset_no > _end").drop("_end")

    def _take_ends(self) -> dict[int, int]:
        """Return each partition's last offset. Services cache these after each batch to avoid scanning the topic.

        The cache file is cleared on read, so it cannot go stale if a publish fails or does not refresh it.
        """
        if self._folder.children(_END_OFFSETS_FILE) and (
            offsets_json := self._folder.read_text(_END_OFFSETS_FILE)
        ):
            self._folder.write_text(_END_OFFSETS_FILE, "")
            return dict(json.loads(offsets_json))
        return (
            dict(_end_offsets(self.read()).collect()) if self._folder.children() else {}
        )

    def _per_task(self, messages: DataFrame, last_offsets: dict[int, int]) -> DataFrame:
        with_offsets = extend(
            messages,
            partition_no="bigint(spark_partition_id())",
            offset_no=_ROW_IN_TASK,
        )
        if not last_offsets:
            return with_offsets
        last_offsets_df = self.spark.createDataFrame(
            pa.table(
                {
                    "partition_no": list(last_offsets),
                    "_end": list(last_offsets.values()),
                }
            )
        )
        joined_df = LookupTable(last_offsets_df, ["partition_no"]).join(
            with_offsets, "left"
        )
        return extend(joined_df, offset_no="offset_no + coalesce(_end + 1, 0)").drop(
            "_end"
        )


def _assign_offsets(
    messages: DataFrame,
    partition: int,
    order: Sequence[str],
    last_offsets: dict[int, int],
) -> DataFrame:
    numbered_df = (
        Series.split(messages, [], order).running(offset_no=measures.count()).rows()
    )
    return extend(
        numbered_df,
        partition_no=f"{partition}L",
        offset_no=f"offset_no + {last_offsets.get(partition, -1)}",
    )


def _end_offsets(messages: DataFrame) -> DataFrame:
    """Return the maximum offsets: one row per partition, regardless of message count."""
    return aggregate(messages, ["partition_no"], _end="max(offset_no)")


class KafkaTopic:
    """A Kafka topic. Requires Spark's Kafka connector on the classpath. Unavailable offsets are skipped."""

    def __init__(self, spark: SparkSession, bootstrap_servers: str, name: str):
        self.spark = spark
        self.name = name
        self._brokers = {"kafka.bootstrap.servers": bootstrap_servers}

    def publish(
        self,
        messages: DataFrame,
        partition: int | None = None,
        order: Sequence[str] = (),
        token: str = "",
    ) -> DataFrame:
        """Send each `payload` as a keyless message, sorted by `order` within each task, and return the sent rows.

        Delivery is at-least-once: Spark's Kafka sink cannot deduplicate by `token`, so it is ignored.
        """
        sorted_df = messages.sortWithinPartitions(*order) if order else messages
        target_partition = "NULL" if partition is None else partition
        published_df = extend(
            sorted_df,
            topic=f"'{self.name}'",
            partition_no=f"bigint({target_partition})",
        )
        records = project(
            published_df, "topic", value="payload", partition="int(partition_no)"
        )
        records.write.format("kafka").options(**self._brokers).save()
        return published_df

    def read(self) -> DataFrame:
        """Read all messages still retained by the brokers."""
        return self.as_messages(
            self.spark.read.format("kafka")
            .options(**self.reader_options("earliest"))
            .load()
        )

    def from_earliest(self, batch_size: int | None = None) -> DataFrame:
        """Stream all messages, reading at most `batch_size` messages per micro-batch."""
        return self._stream(self.reader_options("earliest", batch_size))

    def from_latest(self, progress: str) -> DataFrame:
        """Stream new messages. Spark itself saves the starting offsets in the query's checkpoint under `progress`."""
        return self._stream(self.reader_options("latest"))

    def reader_options(
        self, starting_offsets: str, batch_size: int | None = None
    ) -> dict[str, str]:
        options = {
            **self._brokers,
            "subscribe": self.name,
            "startingOffsets": starting_offsets,
            "failOnDataLoss": "false",
        }
        return (
            {**options, "maxOffsetsPerTrigger": str(batch_size)}
            if batch_size
            else options
        )

    @staticmethod
    def as_messages(records: DataFrame) -> DataFrame:
        """Map Kafka connector records to the library's message schema."""
        return project(
            records,
            "offset AS offset_no",
            "bigint(partition) AS partition_no",
            "topic",
            arrived_at="timestamp",
            payload="value",
        )

    def _stream(self, options: dict[str, str]) -> DataFrame:
        return self.as_messages(
            self.spark.readStream.format("kafka").options(**options).load()
        )


def open_topic(
    spark: SparkSession, location: str | None, name: str
) -> FolderTopic | KafkaTopic:
    """Open the topic at `kafka://host:port[,host:port][/name]`, in a directory, or in scratch storage if None."""
    if location and location.startswith("kafka://"):
        url = urlsplit(location)
        return KafkaTopic(spark, url.netloc, url.path.strip("/") or name)
    return FolderTopic(spark, location or create_scratch_folder(spark), name)
