"""Read an archive of daily bars, regardless of which job wrote it."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from quotewright import schemas
from quotewright.functions.columns import extend
from quotewright.sources.database import COLUMNS, TABLE_NAME, BarTable
from quotewright.sources.tables import Table

# An archived row is keyed by a serial id, its source message position, or its CSV file and line.
_CANDIDATE_KEYS = (("archive_id",), schemas.MESSAGE_POSITION, schemas.LINE_KEY)


def read_archive(
    spark: SparkSession,
    location: str,
    table: str = TABLE_NAME,
    columns: Sequence[str] = COLUMNS,
) -> DataFrame:
    """Read the key and bar columns from a directory, or from `table` at a JDBC URL, and validate their types."""
    if location.startswith("jdbc:"):
        jdbc_df = BarTable(spark, location, table, columns=columns).read()
        bars = extend(jdbc_df, archive_id="bigint(row_id)", symbol="string(NULL)")
    else:
        bars = Table(spark, location).read()
    key_columns = next(
        (key for key in _CANDIDATE_KEYS if set(key) <= set(bars.columns)),
        _CANDIDATE_KEYS[0],
    )
    return _require_schema(
        bars, "".join(f"{column} bigint, " for column in key_columns) + schemas.BAR
    )


def _require_schema(df: DataFrame, schema: str) -> DataFrame:
    """Select the columns of `schema`, allowing widened types. Raise on missing columns or other type mismatches."""
    actual_types = dict(df.dtypes)
    expected_types = {
        field.name: field.dataType.simpleString()
        for field in StructType.fromDDL(schema)
    }
    if schemas.WIDE_TYPES.items() <= actual_types.items():
        expected_types |= schemas.WIDE_TYPES
    mismatches = [
        f"{name} should be {dtype} but is {actual_types.get(name, 'missing')}"
        for name, dtype in expected_types.items()
        if actual_types.get(name) != dtype
    ]
    if mismatches:
        raise ValueError("unexpected schema: " + "; ".join(mismatches))
    return df.selectExpr(*expected_types)
