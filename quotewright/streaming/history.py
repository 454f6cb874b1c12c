"""Quote history, partitioned and sorted so that a new rule scans only the quotes it could match."""

from pyspark.sql import DataFrame, SparkSession

from quotewright.functions.columns import aggregate, evaluate_once, extend
from quotewright.sources.files import Folder
from quotewright.sources.tables import Table, empty_dataframe
from quotewright.streaming.runner import Batch

# Stored tables are partitioned by this expression, so it must not change while a service's checkpoint is retained.
SYMBOL_BUCKET = "int(pmod(xxhash64(symbol), 16))"

_QUOTES_SCHEMA = "symbol string, arrived_at timestamp, quote_id bigint, close_price double, quote_time timestamp"
_PARTITION_COLUMNS = ("bucket", "batch_no")


class QuoteHistory:
    """A Parquet table partitioned by symbol bucket and batch, with files sorted by close price."""

    _schema = _QUOTES_SCHEMA

    def __init__(self, spark: SparkSession, location: str):
        self._spark = spark
        self._table = Table(spark, location)
        self._folder = Folder(spark, location)

    def add(self, batch: Batch, quotes: DataFrame) -> None:
        """Write a batch's quotes idempotently: a retried batch overwrites its own partitions."""
        self._table.replace_partitions(
            _partition_and_sort(batch, quotes), _PARTITION_COLUMNS
        )

    def start_over(self, batch: Batch, quotes: DataFrame) -> None:
        """Overwrite the entire history with the given quotes."""
        self._table.replace(_partition_and_sort(batch, quotes), _PARTITION_COLUMNS)

    def read(self) -> DataFrame:
        return self._table.read_or_empty(self._schema)

    def within_reach(self, batch: Batch, rules: DataFrame) -> DataFrame:
        """Read quotes from earlier batches in the rules' buckets, priced at or above the minimum threshold."""
        if not (existing_buckets := set(self._folder.children("bucket=*"))):
            return empty_dataframe(self._spark, self._schema)
        min_thresholds = dict(
            aggregate(
                rules, [f"concat('bucket=', {SYMBOL_BUCKET})"], floor="min(threshold)"
            ).collect()
        )
        if not (buckets := sorted(existing_buckets & min_thresholds.keys())):
            return empty_dataframe(self._spark, self._schema)
        df = self._read_folders(buckets)
        return df.filter(
            f"batch_no < {batch.number} AND close_price >= {min(min_thresholds.values())!r}D"
        ).drop(*_PARTITION_COLUMNS)

    def _read_folders(self, subdirs: list[str]) -> DataFrame:
        reader = self._spark.read.schema(f"{self._schema}, bucket int, batch_no bigint")
        return reader.option("basePath", self._folder.location).parquet(
            *(self._folder / subdir for subdir in subdirs)
        )


class CloseHistory(QuoteHistory):
    """Pre-aggregated history with the quote count and latest quote time per batch, symbol and close price."""

    _schema = (
        "symbol string, close_price double, quote_count bigint, quote_time timestamp"
    )

    # Number of quotes a row represents. Batches written by a plain `QuoteHistory` have one row per quote and no count.
    QUOTE_COUNT = "coalesce(quote_count, 1L)"

    def add(self, batch: Batch, quotes: DataFrame) -> None:
        close_counts = aggregate(
            quotes,
            ["symbol", "close_price"],
            quote_count="count(*)",
            quote_time="max(quote_time)",
        )
        super().add(batch, close_counts)

    def added_by(self, batch: Batch) -> DataFrame:
        """Read the rows written by the given batch."""
        batch_dir = f"batch_no={batch.number}"
        if not (buckets := self._folder.children("bucket=*", containing=batch_dir)):
            return empty_dataframe(self._spark, self._schema)
        return self._read_folders([f"{bucket}/{batch_dir}" for bucket in buckets]).drop(
            *_PARTITION_COLUMNS
        )


def _partition_and_sort(batch: Batch, quotes: DataFrame) -> DataFrame:
    # The optimiser would drop a literal batch_no from the sort order, making the writer re-sort without close_price.
    bucketed_df = evaluate_once(
        extend(quotes, bucket=SYMBOL_BUCKET), batch_no=f"{batch.number}L"
    )
    return bucketed_df.hint("rebalance", "bucket").sortWithinPartitions(
        *_PARTITION_COLUMNS, "close_price"
    )
