"""Tests for invariants shared by all jobs and for the CLI that runs them."""

import inspect
from datetime import date

import pytest

from quotewright import cli
from quotewright.plans import alerts, indicators, market
from tests.support import get_query_plan, collect_sorted_rows, write_tables

JOBS = [
    job
    for job in cli.discover_commands().values()
    if "data_dir" in inspect.signature(job).parameters
]


@pytest.mark.parametrize("job", JOBS)
def test_empty_input_returns_no_rows(spark, tmp_path, job):
    result_df = job(spark, write_tables(tmp_path))
    assert result_df.collect() == []
    assert not [column for column in result_df.columns if column.startswith("_")]


@pytest.mark.parametrize(
    "job",
    [
        indicators.rsi_components,
        indicators.single_series_indicators,
        alerts.threshold_crossings,
    ],
)
def test_plans_avoid_python_udfs_single_partitions_and_cross_joins(
    spark, data_dir, job
):
    plan = get_query_plan(job(spark, data_dir))
    for forbidden_operator in (
        "Python",
        "Arrow",
        "SinglePartition",
        "CartesianProduct",
        "NestedLoop",
    ):
        assert forbidden_operator not in plan


def test_scans_prune_columns_and_push_down_filters(spark, sample_dir):
    plan = get_query_plan(indicators.rsi_rolling(spark, sample_dir))
    assert "open_price" not in plan and "IsNotNull(symbol)" in plan


def test_top_movers_are_limited_before_the_shuffle(spark, sample_dir):
    assert "10, Partial" in get_query_plan(market.top_movers(spark, sample_dir))


def test_cli_parses_options_using_job_parameter_types():
    parse = cli.build_parser().parse_args
    assert parse(
        ["indicator_period_sweep", "--data-dir", "d", "--periods", "2", "5"]
    ).periods == [2, 5]
    assert parse(
        ["price_series_table", "--data-dir", "d", "--first-day", "2024-02-29"]
    ).first_day == date(2024, 2, 29)
    stream_args = [
        "--quote-topic",
        "q",
        "--rule-topic",
        "r",
        "--outbox",
        "o",
        "--progress",
        "p",
    ]
    assert (
        parse(["notify_newest_match", *stream_args, "--from-latest"]).from_latest
        is True
    )


def test_cli_runs_job_and_reports_invalid_period(
    spark, awkward_dir, tmp_path, monkeypatch, capsys
):
    monkeypatch.setattr(cli, "build_session", lambda master, conf: spark)
    cli.main(
        [
            "--save",
            str(tmp_path / "result"),
            "sma",
            "--data-dir",
            awkward_dir,
            "--period",
            "5",
        ]
    )
    saved_df = spark.read.parquet(str(tmp_path / "result"))
    assert collect_sorted_rows(saved_df) == collect_sorted_rows(
        indicators.sma(spark, awkward_dir, period=5)
    )
    with pytest.raises(SystemExit, match="2"):
        cli.main(["sma", "--data-dir", awkward_dir, "--period", "0"])
    assert "at least 1" in capsys.readouterr().err
