"""Store intermediate results in shared storage so that they survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from quotewright.sources.files import Folder


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a local session may go without that setting."""
    sc = spark.sparkContext
    current_dir = sc.getCheckpointDir()
    location = spark.conf.get("spark.checkpoint.dir", None) or current_dir
    if not location:
        if not is_local(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        location = tempfile.mkdtemp(prefix="quotewright-")
    if not current_dir:
        sc.setCheckpointDir(location)
    return location


def create_scratch_folder(spark: SparkSession) -> str:
    """Create an empty directory that is deleted when the application exits."""
    return Folder(spark, get_checkpoint_dir(spark)).claim_until_exit("quotewright")


def materialise(frame: DataFrame) -> DataFrame:
    """Eagerly compute a DataFrame and truncate its lineage with a reliable checkpoint."""
    get_checkpoint_dir(frame.sparkSession)
    return frame.checkpoint()


def materialise_to_parquet(frame: DataFrame) -> DataFrame:
    """Materialise a DataFrame as Parquet, so that readers of large results benefit from column pruning.

    The files remain until the application exits, so use this in batch jobs, not long-running services.
    """
    location = f"{create_scratch_folder(frame.sparkSession)}/rows"
    frame.write.parquet(location)
    return frame.sparkSession.read.schema(frame.schema).parquet(location)


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame for reuse across several writes, and unpersist it on exit."""
    try:
        yield frame.persist()
    finally:
        frame.unpersist()
