"""Each stage of the default job as a query over a folder of tables.

Every function takes ``(spark, folder)``, reads ``turbine_readings`` (and reference
tables where named) from that folder and returns a lazy DataFrame. Calendar days are
UTC days.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gustline.config import RunConfig
from gustline.functions.columns import LINEAR_MEASURES, on_the_hour
from gustline.operators.ingest import date_range_filter, rejected_records, typed_parse, valid_readings
from gustline.operators.quality import dedup_most_complete, range_sanitize, registry_sanitize
from gustline.operators.scoring import anomalies_only, peer_baseline
from gustline.operators.series import (
    date_bounds,
    entity_roster,
    gap_fill,
    hourly_grid,
    resolve_date_bounds,
    tier_table,
)
from gustline.plans.job import JobResult, clean_and_score
from gustline.tables import READINGS, REGISTRY, load, use_utc

# The example date-limited run: the first two weeks of April 2025.
APRIL_START = date(2025, 4, 1)
APRIL_END = date(2025, 4, 14)


def raw_readings(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    return load(spark, folder, READINGS)


def default_run(spark: SparkSession, folder: str, config: RunConfig | None = None, **options) -> JobResult:
    """The job over the folder's readings with ``config`` (defaults when omitted)."""
    return clean_and_score(raw_readings(spark, folder), config, **options)


def typed_readings(spark: SparkSession, folder: str) -> DataFrame:
    return typed_parse(raw_readings(spark, folder))


def typed_parse_query(spark: SparkSession, folder: str) -> DataFrame:
    """Every raw line parsed into typed columns, with the trimmed raw text kept."""
    return typed_readings(spark, folder)


def valid_readings_query(spark: SparkSession, folder: str) -> DataFrame:
    """Lines whose timestamp and turbine id were recovered."""
    return valid_readings(typed_readings(spark, folder))


def rejected_records_query(spark: SparkSession, folder: str) -> DataFrame:
    """Lines whose key cannot be recovered, with the reason."""
    return rejected_records(typed_readings(spark, folder))


def date_range_filter_query(spark: SparkSession, folder: str) -> DataFrame:
    """Valid readings of 1-14 April 2025 inclusive."""
    return date_range_filter(valid_readings_query(spark, folder), APRIL_START, APRIL_END)


def dedup_most_complete_query(spark: SparkSession, folder: str) -> DataFrame:
    """One most complete reading per turbine and timestamp."""
    return dedup_most_complete(valid_readings_query(spark, folder))


def range_sanitize_query(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicated readings with impossible values nulled and flagged (default limits)."""
    return range_sanitize(dedup_most_complete_query(spark, folder))


def registry_limits_sanitize_query(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicated readings range-checked against each turbine's registered limits."""
    return registry_sanitize(dedup_most_complete_query(spark, folder), load(spark, folder, REGISTRY))


def entity_roster_query(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct turbines of all valid readings."""
    return entity_roster(valid_readings_query(spark, folder))


def date_bounds_query(spark: SparkSession, folder: str) -> DataFrame:
    """First and last UTC date of the valid readings."""
    return date_bounds(valid_readings_query(spark, folder))


def off_hour_readings_query(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicated valid readings not on the hour, which the grid drops."""
    sanitized = range_sanitize_query(spark, folder)
    return sanitized.filter(~on_the_hour(F.col("timestamp"))).select("timestamp", "turbine_id", "source_file")


def hourly_grid_query(spark: SparkSession, folder: str) -> DataFrame:
    """Every expected slot of the default run; turbines and dates come from the valid lines, copies included."""
    valid = valid_readings_query(spark, folder)
    return hourly_grid(entity_roster(valid), *resolve_date_bounds(valid))


def gap_fill_query(spark: SparkSession, folder: str) -> DataFrame:
    """Grid slots joined to their sanitized reading, not yet imputed."""
    run = default_run(spark, folder)
    return gap_fill(run.sanitized, run.roster, run.start_date, run.end_date)


def _tiers(spark: SparkSession, folder: str) -> DataFrame:
    run = default_run(spark, folder)
    return tier_table(run.matched, run.roster, run.start_date, run.end_date)


def tiered_medians_query(spark: SparkSession, folder: str) -> DataFrame:
    """Lower medians of speed and power per turbine-day, turbine and fleet."""
    return _tiers(spark, folder).select(
        "tier", "turbine_id", "measurement_date", *(f"{m}_median" for m in LINEAR_MEASURES)
    )


def tiered_circular_means_query(spark: SparkSession, folder: str) -> DataFrame:
    """Circular mean direction per turbine-day, turbine and fleet."""
    return _tiers(spark, folder).select("tier", "turbine_id", "measurement_date", "wind_direction_mean")


def cleaned_measurements_query(spark: SparkSession, folder: str) -> DataFrame:
    """The cleaned hourly series of the default run."""
    return default_run(spark, folder).cleaned


def cleaned_measurements_exact_query(spark: SparkSession, folder: str) -> DataFrame:
    """The cleaned hourly series with exact medians at every tier."""
    return default_run(spark, folder, exact_fleet_median=True).cleaned


def supplied_roster_cleaned_query(spark: SparkSession, folder: str) -> DataFrame:
    """The cleaned series built for the registered turbines instead of the reporting ones."""
    registry = load(spark, folder, REGISTRY).select(F.col("turbine_id").try_cast("int").alias("turbine_id"))
    return default_run(spark, folder, roster=registry.dropna()).cleaned


def daily_summary_query(spark: SparkSession, folder: str) -> DataFrame:
    """Per turbine-day power statistics and quality counts."""
    return default_run(spark, folder).daily_summary


def turbine_daily_summary_query(spark: SparkSession, folder: str) -> DataFrame:
    """The scored turbine-day table."""
    return default_run(spark, folder).scored


def turbine_daily_anomalies_query(spark: SparkSession, folder: str) -> DataFrame:
    """The anomalous turbine-days."""
    return anomalies_only(turbine_daily_summary_query(spark, folder))


def fleet_daily_baseline_query(spark: SparkSession, folder: str) -> DataFrame:
    """Per day: the fleet's mean and sample deviation of turbine daily averages."""
    return peer_baseline(default_run(spark, folder).daily_summary)


def date_limited_run_query(spark: SparkSession, folder: str) -> DataFrame:
    """The scored table of a run limited to 1-14 April 2025."""
    return default_run(spark, folder, RunConfig(start_date=APRIL_START, end_date=APRIL_END)).scored


def run_report(run: JobResult) -> DataFrame:
    """Row counts of the four published datasets of a run, as ``(dataset, rows)``.

    The turbine-days tell how many hours, days and anomalies there are, so the hourly series isn't built again.
    """
    counts = run.scored.agg(
        F.coalesce(F.sum("records_expected"), F.lit(0)).alias("cleaned_measurements"),
        F.count("*").alias("turbine_daily_summary"),
        F.count_if("is_anomaly").alias("turbine_daily_anomalies"),
    )
    rejected = run.rejected.agg(F.count("*").alias("rejected_records"))
    return counts.unpivot([], counts.columns, "dataset", "rows").union(rejected.unpivot([], rejected.columns, "dataset", "rows"))


def run_report_query(spark: SparkSession, folder: str) -> DataFrame:
    """Row counts of the four results of the default run, without writing anything."""
    return run_report(default_run(spark, folder))
