"""Tests for table storage, topics and scratch directories."""

from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException

from quotewright.sources.scratch import create_scratch_folder, get_checkpoint_dir
from quotewright.sources.tables import Table
from quotewright.sources.topics import KafkaTopic, open_topic
from tests.support import at, collect_sorted_rows

SCHEMA = "key string, value int"


@pytest.fixture
def frame(spark):
    return lambda *rows: spark.createDataFrame(list(rows), SCHEMA)


def test_parquet_readers_see_last_overwrite_and_later_appends(spark, tmp_path, frame):
    table = Table(spark, str(tmp_path / "with space"))
    assert collect_sorted_rows(table.read_or_empty(SCHEMA)) == []
    table.append(frame(("old", 0)))
    Table(spark, table.location).replace(frame(("a", 1)))
    table.append(frame(("a", 2)))
    assert (
        collect_sorted_rows(spark.read.parquet(table.location))
        == collect_sorted_rows(pq.read_table(table.location))
        == [("a", 1), ("a", 2)]
    )


def test_write_once_rewrites_only_after_failure(spark, tmp_path, frame):
    table = Table(spark, str(tmp_path))
    with pytest.raises(PySparkException):
        table.write_once(
            frame(("b", 1), ("c", 0)).selectExpr("key", "int(1 / value) AS value")
        )
    for value in (1, 2):
        assert collect_sorted_rows(table.write_once(frame(("a", value)))) == [("a", 1)]
    assert collect_sorted_rows(spark.read.parquet(table.location)) == [("a", 1)]


def test_upsert_replaces_by_key_and_rewrites_only_affected_partitions(
    spark, tmp_path, frame
):
    def upsert(*rows):
        Table(spark, str(tmp_path)).upsert(
            frame(*rows), ["key"], size="coalesce(length(key), 0)"
        )
        return sorted((tmp_path / "size=2").iterdir())

    assert (
        upsert(("a", 1), ("b", 1), ("cc", 1), (None, 1))
        == upsert(("a", None), (None, 2))
        == upsert()
    )
    assert collect_sorted_rows(spark.read.parquet(str(tmp_path)).drop("size")) == [
        (None, 2),
        ("a", None),
        ("b", 1),
        ("cc", 1),
    ]


def test_table_can_be_overwritten_from_its_own_data(spark, tmp_path, frame):
    table = Table(spark, str(tmp_path / "with space"))
    table.replace(frame(("a", 1), ("b", 0)))
    with pytest.raises(PySparkException):
        table.replace(table.read().selectExpr("key", "int(1 / value) AS value"))
    assert collect_sorted_rows(
        table.replace(table.read().selectExpr("key", "value + 1 AS value"))
    ) == [("a", 2), ("b", 1)]


@pytest.mark.parametrize("target", ["", "notes.txt"])
def test_unrelated_files_are_not_overwritten(spark, tmp_path, frame, target):
    (tmp_path / "notes.txt").write_text("keep")
    with pytest.raises(ValueError, match="already holds files"):
        Table(spark, str(tmp_path / target)).replace(frame(("a", 1)))
    assert (tmp_path / "notes.txt").read_text() == "keep"


def test_scratch_folders_are_unique_and_under_checkpoint_dir(spark):
    first = create_scratch_folder(spark)
    second = create_scratch_folder(spark)
    assert first != second
    assert Path(second).parent == Path(get_checkpoint_dir(spark))


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_requires_explicit_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_folder_topic_offsets_are_contiguous_across_publishes(
    spark, tmp_path, tiny_limits
):
    topic = open_topic(spark, str(tmp_path), "config")
    messages = spark.range(300, numPartitions=3).selectExpr(
        "-id AS place", "binary(string(id)) AS payload"
    )
    topic.publish(messages, partition=0, order=["place"])
    republished_df = topic.publish(messages, partition=0, order=["place"])
    assert collect_sorted_rows(republished_df.select("offset_no", "place")) == [
        (300 + n, n - 299) for n in range(300)
    ]
    for token in ("first", "first", "second", "", "third"):
        topic.publish(messages, token=token)
    expected_offsets = [(0, n) for n in range(1_000)] + [
        (partition, n) for partition in (1, 2) for n in range(400)
    ]
    assert (
        collect_sorted_rows(topic.read().select("partition_no", "offset_no"))
        == expected_offsets
    )


def test_kafka_topic_reader_options_and_message_schema(spark):
    topic = open_topic(
        spark, "kafka://one.example:9092,two.example:9092/quotes", "data"
    )
    assert topic.reader_options("earliest", 10) == {
        "kafka.bootstrap.servers": "one.example:9092,two.example:9092",
        "subscribe": "quotes",
        "startingOffsets": "earliest",
        "failOnDataLoss": "false",
        "maxOffsetsPerTrigger": "10",
    }
    connector_schema = "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp"
    records = spark.createDataFrame(
        [(None, b"{}", "data", 1, 7, at("03-04"))], connector_schema
    )
    messages = KafkaTopic.as_messages(records)
    assert messages.dtypes == open_topic(spark, None, "data").read().dtypes
    assert collect_sorted_rows(messages) == [(7, 1, "data", at("03-04"), b"{}")]
