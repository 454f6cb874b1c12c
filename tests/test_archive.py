"""Tests for archive ingestion: stored records, rejected records and idempotency."""

import pytest
from quotewright.plans import indicators, replays
from quotewright.sources.tables import Table, load
from tests import by_hand
from tests.support import assert_same_rows, read_table, run_sql


def _compute_archive_outcomes(data_dir):
    for position, message in by_hand.deduplicate_messages(
        data_dir, "quote_messages"
    ).items():
        yield position, message, by_hand.to_archive_row(
            by_hand.json_object(message["payload"])
        )


def _compute_expected_rejects(data_dir):
    return [
        (*position, message["arrived_at"], message["payload"], outcome)
        for position, message, outcome in _compute_archive_outcomes(data_dir)
        if isinstance(outcome, str)
    ]


def test_streamed_messages_are_logged_then_archived_or_rejected_exactly_once(
    spark, data_dir, tmp_path
):
    output_paths = {name: str(tmp_path / name) for name in ("rejects", "audit")}
    archive_df = replays.stream_archive_ingest(spark, data_dir, **output_paths)
    assert_same_rows(
        archive_df,
        [
            (*position, *outcome)
            for position, _, outcome in _compute_archive_outcomes(data_dir)
            if isinstance(outcome, tuple)
        ],
    )
    assert_same_rows(
        spark.read.parquet(output_paths["rejects"]).drop("batch_id"),
        _compute_expected_rejects(data_dir),
    )
    audit_df = spark.read.parquet(output_paths["audit"]).drop("batch_id")
    assert_same_rows(
        audit_df, run_sql(data_dir, "SELECT DISTINCT * FROM quote_messages")
    )


def test_indicators_reject_archive_with_mismatched_schema(spark, awkward_dir):
    with pytest.raises(
        ValueError,
        match=r"trade_date should be date but is missing.*volume should be int",
    ):
        indicators.archive_indicators(
            spark, awkward_dir, archive=f"{awkward_dir}/live_quotes.parquet"
        )
