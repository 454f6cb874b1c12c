"""Data quality jobs that check the feeds for missing, late and invalid rows."""

from pyspark.sql import DataFrame, SparkSession

from quotewright.functions.columns import extend, project
from quotewright.functions.times import SECOND, elapsed_micros, utc_day
from quotewright.operators import audit, sketches
from quotewright.operators.outliers import flag_bad_ticks
from quotewright.operators.prices import TICK_COLUMNS
from quotewright.sources.tables import load, output_table
from quotewright.streaming.events import as_events
from quotewright.streaming.lateness import LATENESS_LIMITS


def _load_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.union_feeds(
        load(spark, data_dir, "quote_messages"), load(spark, data_dir, "rule_messages")
    )


def ingest_audit(
    spark: SparkSession, data_dir: str, *, log: str | None = None
) -> DataFrame:
    """Write one audit row per delivery on either topic, and summarise that log by partition and hour."""
    return audit.hourly_deliveries(
        output_table(spark, log).replace(_load_deliveries(spark, data_dir))
    )


def offset_gap_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing offset ranges, which are silently skipped by consumers that tolerate data loss."""
    return audit.offset_gaps(_load_deliveries(spark, data_dir))


def quote_quality_report(
    spark: SparkSession,
    data_dir: str,
    *,
    valid: str | None = None,
    quarantine: str | None = None,
) -> DataFrame:
    """Write valid and invalid live quotes to separate tables, and count validation results per day."""
    classified = audit.with_verdict(load(spark, data_dir, "live_quotes"))
    output_table(spark, valid).replace(
        classified.filter("verdict = 'ok'").drop("verdict")
    )
    output_table(spark, quarantine).replace(classified.filter("verdict != 'ok'"))
    return audit.daily_verdicts(classified)


def bad_tick_filter(
    spark: SparkSession, data_dir: str, *, sigmas: int = 4, cleaned: str | None = None
) -> DataFrame:
    """Write the live quotes with outliers removed, and return each outlier with the iteration that flagged it."""
    flagged = flag_bad_ticks(load(spark, data_dir, "live_quotes"), sigmas)
    output_table(spark, cleaned).replace(
        flagged.filter("round_no IS NULL").drop("round_no")
    )
    return project(flagged.filter("round_no IS NOT NULL"), *TICK_COLUMNS, "round_no")


def approx_arrival_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate delay percentiles and count rows exceeding the allowed lateness, per feed and arrival day."""
    events = as_events(
        load(spark, data_dir, "live_quotes"), load(spark, data_dir, "alert_rules")
    )
    delays = extend(
        events.filter("event_time IS NOT NULL"),
        delay=elapsed_micros("event_time", "arrived_at"),
    )
    late_condition = " OR ".join(
        f"feed = '{feed}' AND delay > {limit}"
        for feed, limit in LATENESS_LIMITS.items()
    )
    return sketches.approx_percentiles(
        delays,
        ["feed", f"{utc_day('arrived_at')} AS arrival_day"],
        f"delay / {SECOND}D",
        [50, 95, 99],
        row_count="count(*)",
        over_limit=f"count_if({late_condition})",
    )
