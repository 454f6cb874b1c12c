"""Performance settings read from the Spark session. They affect how work is distributed, never the results."""

from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Setting:
    """An integer session setting with a default value."""

    key: str
    default: int

    def of(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.key, str(self.default)))


# A key with at most this many rows is never treated as hot, regardless of its share of the data.
HOT_KEY_ROWS = Setting("spark.quotewright.hotKeyRows", 50_000)

# Maximum measured size of a lookup table to broadcast; larger tables are shuffled.
BROADCAST_BYTES = Setting("spark.quotewright.broadcastBytes", 64 * 1024 * 1024)

# A symbol with more rules than this is matched using sorted ranks instead of per-rule comparisons.
HOT_SYMBOL_RULES = Setting("spark.quotewright.crowdedRules", 256)

# Maximum number of distinct prices the outlier filter can trim from each tail of a group in one pass.
OUTLIER_TAIL = Setting("spark.quotewright.outlierTail", 1_000)

# Maximum number of events or records per symbol that a single task processes sequentially.
FOLD_ROWS = Setting("spark.quotewright.foldRows", 500_000)

# Number of return vectors on each side of one similarity matrix product. A long vector counts as several.
SIMILARITY_BLOCK = Setting("spark.quotewright.similarityBlock", 2_048)

# Number of streaming state partitions, unless the session sets shuffle partitions. Local mode uses one per core.
STATE_PARTITIONS = Setting("spark.quotewright.statePartitions", 200)

SHUFFLE_PARTITIONS = Setting("spark.sql.shuffle.partitions", 200)
