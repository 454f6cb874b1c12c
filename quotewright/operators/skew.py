"""Skew detection and size estimation for partitioning decisions."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    DecimalType,
    MapType,
    StringType,
    StructType,
)

from quotewright import settings
from quotewright.functions.columns import aggregate

MAX_HOT_KEYS = 65_536

# Keys with more rows than this are split even if the average partition is larger, subject to MAX_HOT_KEYS.
_MAX_SINGLE_TASK_ROWS = 4_000_000

_TYPICAL_ROW_BYTES = 32


@dataclass(frozen=True)
class KeyProfile:
    """The distribution of a DataFrame's rows across its keys.

    A key is hot if it has more than `fair_share` rows, the size of an evenly balanced shuffle
    partition. By that definition there are fewer than MAX_HOT_KEYS hot keys at any data size.
    """

    counts: DataFrame
    total: int
    largest: int
    fair_share: int

    @property
    def skewed(self) -> bool:
        return self.largest > self.fair_share

    def hot_keys(self) -> DataFrame:
        """Return the hot keys, with their row counts in `_rows`."""
        return self.counts.filter(f"_rows > {self.fair_share}")


def is_small(df: DataFrame) -> bool:
    """Return whether the DataFrame fits in one task, based only on the plan's file size statistics."""
    size_bytes = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return int(str(size_bytes)) <= _TYPICAL_ROW_BYTES * settings.HOT_KEY_ROWS.of(
        df.sparkSession
    )


def profile_keys(df: DataFrame, keys: Sequence[str]) -> KeyProfile:
    """Count rows per key. This reads only the key and filter columns and shuffles only the counts."""
    spark = df.sparkSession
    counts = aggregate(df, keys, _rows="count(*)")
    [(total, largest)] = counts.selectExpr(
        "coalesce(sum(_rows), 0)", "coalesce(max(_rows), 0)"
    ).collect()
    rows_per_task = min(
        total // settings.SHUFFLE_PARTITIONS.of(spark), _MAX_SINGLE_TASK_ROWS
    )
    return KeyProfile(
        counts,
        total,
        largest,
        max(rows_per_task, settings.HOT_KEY_ROWS.of(spark), total // MAX_HOT_KEYS),
    )


def repartition_if_few_splits(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition by `keys` if the input has too few splits to parallelise expensive parsing across the cores.

    Large inputs already have enough splits and are returned unchanged.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores, *keys) if 2 * df.rdd.getNumPartitions() < cores else df


def row_bytes(df: DataFrame) -> str:
    """Return a SQL expression that estimates each row's in-memory size in bytes."""
    return " + ".join(
        [
            "16L",
            *(_value_bytes(f"`{field.name}`", field.dataType) for field in df.schema),
        ]
    )


def _value_bytes(expr: str, data_type: DataType) -> str:
    if isinstance(data_type, (StringType, BinaryType)):
        return f"16 + coalesce(octet_length({expr}), 0)"
    if isinstance(data_type, StructType):
        return " + ".join(
            ["16", *(_value_bytes(f"{expr}.`{f.name}`", f.dataType) for f in data_type)]
        )
    if isinstance(data_type, ArrayType):
        element_bytes = _value_bytes("element", data_type.elementType)
        return f"16 + coalesce(aggregate({expr}, 0L, (size, element) -> size + {element_bytes}), 0)"
    if isinstance(data_type, MapType):
        key_bytes = _value_bytes(f"map_keys({expr})", ArrayType(data_type.keyType))
        return f"{key_bytes} + {_value_bytes(f'map_values({expr})', ArrayType(data_type.valueType))}"
    return "24" if isinstance(data_type, DecimalType) else "8"
