"""Load CSV files into the two DataFrames the quote parser expects: file metadata and numbered lines."""

import uuid
from contextlib import suppress

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from quotewright.functions.columns import extend, project
from quotewright.operators import measures
from quotewright.operators.series import Series
from quotewright.sources.scratch import materialise

_FOLDER_ID = "try_cast(regexp_extract(_metadata.file_path, '/file_id=(-?[0-9]+)/[^/]+$', 1) AS BIGINT)"
_FILE_STEM = "regexp_replace(url_decode(replace(file_name, '+', '%2B')), '(?i)[.]csv([.][a-z0-9]+)?$', '')"

_DRIVER_LISTING_CONF = {
    "spark.sql.sources.parallelPartitionDiscovery.threshold": str(2**31 - 1)
}


def read_text_lines(
    reader: DataFrameReader | DataStreamReader,
    location: str,
    has_file_ids: bool = False,
) -> DataFrame:
    """Read lines from a file, directory or glob, each with its source file and split start offset.

    With `has_file_ids`, each file is in its own `file_id=N` directory; otherwise its id is a hash of its path.
    """
    return project(
        reader.text(location, lineSep="\n", recursiveFileLookup=has_file_ids),
        "_metadata.file_name",
        file_id=_FOLDER_ID if has_file_ids else "xxhash64(_metadata.file_path)",
        split_start="_metadata.file_block_start",
        line_text="value",
    )


def watch_text_lines(
    spark: SparkSession, location: str, has_file_ids: bool = False
) -> DataFrame:
    """Stream lines from files as they arrive, with the same columns as `read_text_lines`.

    A file stream lists its directory several times on startup, and then each new file. Spark's parallel
    listing runs one task per path, and each task result is about as large as a quote file. Listing therefore
    runs on the driver, unless the session sets the parallel partition discovery threshold explicitly.
    """
    # A source keeps reading config from the session that created it, so isolate it to avoid affecting other jobs.
    source_session = spark.newSession()
    view_name = f"lines_{uuid.uuid4().hex}"
    for key, value in (
        _DRIVER_LISTING_CONF | spark.conf.getAll
    ).items() - source_session.conf.getAll.items():
        # Application-level configs cannot be set here, but already apply to every session.
        with suppress(AnalysisException):
            source_session.conf.set(key, value)
    read_text_lines(
        source_session.readStream, location, has_file_ids
    ).createGlobalTempView(view_name)
    try:
        return spark.table(
            f"`{spark.conf.get('spark.sql.globalTempDatabase')}`.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)


def number_lines(
    raw_lines: DataFrame, symbol: str | None = None
) -> tuple[DataFrame, DataFrame]:
    """Number each file's lines across its input splits and return `(files, lines)`.

    Each file is assigned `symbol`, which defaults to the file name without `.csv`.
    """
    indexed_df = materialise(extend(raw_lines, read_no="monotonically_increasing_id()"))
    lines = (
        Series.split(indexed_df, ["file_id"], ["split_start", "read_no"])
        .running(line_no=measures.count())
        .rows()
    )
    symbol_col = F.expr(_FILE_STEM) if symbol is None else F.lit(symbol)
    files = (
        indexed_df.select("file_id", "file_name")
        .distinct()
        .withColumn("symbol", symbol_col)
    )
    return files, materialise(lines.select("file_id", "line_no", "line_text"))
