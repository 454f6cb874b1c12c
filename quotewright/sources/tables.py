"""Tables stored as plain Parquet directories that any reader can open. Each supports one writer at a time."""

import re
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quotewright import schemas
from quotewright.functions.columns import extend, join_on
from quotewright.sources.files import Folder
from quotewright.sources.scratch import (
    cached,
    create_scratch_folder,
    materialise_to_parquet,
)

# Entries that Spark writes to a table directory: data files, partition directories and hidden marker files.
_SPARK_OUTPUT_PATTERN = re.compile(
    r"part-.*\.parquet|\w+=.*|_SUCCESS|_temporary|\..*\.crc|\.spark-staging-.*"
)


class Table:
    """The Parquet table at `location`."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location
        self._folder = Folder(spark, location)

    def exists(self) -> bool:
        """Return whether the table has any data files or partitions."""
        return bool(self._folder.children("[^_.]*"))

    def partition(self, column: str, value: object) -> "Table":
        """Return one partition as a `Table`, which can be read or written without listing the other partitions."""
        return Table(self.spark, self._folder / f"{column}={value}")

    def read(self, schema: StructType | str | None = None) -> DataFrame:
        """Read the table, selecting only the columns of `schema` if one is given."""
        if schema is None:
            return self.spark.read.parquet(self.location)
        parsed_schema = _parse_schema(schema)
        df = self.spark.read.schema(parsed_schema).parquet(self.location)
        return (
            df if df.columns == parsed_schema.names else df.select(parsed_schema.names)
        )

    def read_or_empty(self, schema: StructType | str) -> DataFrame:
        """Read the table, or return an empty DataFrame if its directory does not exist."""
        return (
            self.read(schema)
            if self._folder.exists()
            else empty_dataframe(self.spark, schema)
        )

    def append(self, frame: DataFrame) -> None:
        frame.write.parquet(self.location, mode="append")

    def replace(self, frame: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
        """Overwrite the table with `frame` and read it back.

        Raise if the location contains anything other than Spark output. If `frame` reads from this table,
        it is staged in scratch storage first.
        """
        if self._folder.exists():
            if self._folder.is_file() or not all(
                map(_SPARK_OUTPUT_PATTERN.fullmatch, self._folder.children())
            ):
                raise ValueError(
                    f"{self.location} already holds files that are not part of a table"
                )
            if self._folder.holds_any(frame.inputFiles()):
                frame = materialise_to_parquet(frame)
        writer = frame.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        writer.option("partitionOverwriteMode", "static").parquet(
            self.location, "overwrite", list(partition_by)
        )
        return self.read(frame.schema)

    def write_once(self, frame: DataFrame) -> DataFrame:
        """Like `replace`, but skip the write and return the existing rows if an earlier attempt succeeded."""
        return self.read(frame.schema) if self.is_complete() else self.replace(frame)

    def is_complete(self) -> bool:
        return bool(self._folder.children("_SUCCESS"))

    def replace_partitions(self, frame: DataFrame, partition_by: Sequence[str]) -> None:
        """Overwrite only the partitions present in `frame` (dynamic partition overwrite)."""
        frame.write.option("partitionOverwriteMode", "dynamic").parquet(
            self.location, "overwrite", list(partition_by)
        )

    def upsert(self, updates: DataFrame, key: Sequence[str], **partition: str) -> None:
        """Insert or replace rows by key, rewriting only the affected partitions.

        `partition` maps the partition column to its expression, which must be a non-null, low-cardinality
        integer derived from the key, such as a day or a hash bucket.
        """
        if not self.exists():
            # With nothing to merge, the updates are read only once and do not need caching.
            self.replace_partitions(
                extend(updates, **partition).hint("rebalance", *partition),
                list(partition),
            )
            return
        with self.merging(updates, key, **partition) as merged_df:
            self.replace_partitions(merged_df, list(partition))

    @contextmanager
    def merging(
        self, updates: DataFrame, key: Sequence[str], **partition: str
    ) -> Iterator[DataFrame]:
        """Yield the rows that `upsert` would write: the full merged contents of each affected partition."""
        [partition_col] = partition
        with cached(extend(updates, **partition)) as source_df:
            affected_partitions = [
                value
                for (value,) in source_df.select(partition_col).distinct().collect()
            ]
            target_df = self.read_or_empty(source_df.schema).filter(
                F.col(partition_col).isin(affected_partitions)
            )
            unchanged_df = join_on(
                target_df, source_df.select(*key), key, "left_anti", equals="<=>"
            )
            yield unchanged_df.unionByName(source_df).hint("rebalance", partition_col)


def empty_dataframe(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Return an empty DataFrame that the optimiser can prune from any plan."""
    null_columns = ", ".join(
        f"CAST(NULL AS {f.dataType.simpleString()}) AS `{f.name}`"
        for f in _parse_schema(schema)
    )
    return spark.sql(f"SELECT {null_columns} LIMIT 0")


def resolve_table_path(
    data_dir: str | None, name: str, location: str | None = None
) -> str:
    """Return an input table's path: `location` if given, otherwise `<data_dir>/<name>.parquet`."""
    if not (location or data_dir):
        raise ValueError(f"name a data folder or the location of {name}")
    return location or f"{data_dir}/{name}.parquet"


def load(
    spark: SparkSession, data_dir: str | None, name: str, location: str | None = None
) -> DataFrame:
    """Read an input table with its declared schema."""
    return Table(spark, resolve_table_path(data_dir, name, location)).read(
        schemas.TABLES[name]
    )


def output_table(spark: SparkSession, location: str | None) -> Table:
    """Return the table at `location`, or a scratch table if no location is given."""
    return Table(spark, location or f"{create_scratch_folder(spark)}/table")


def _parse_schema(schema: StructType | str) -> StructType:
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema
