"""Analytics and audit queries over a folder of tables, each taking ``(spark, folder)``."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gustline.functions.columns import on_the_hour
from gustline.operators import accuracy, audit, fleet, models, outages, performance
from gustline.operators.ingest import typed_parse, valid_readings
from gustline.operators.quality import dedup_most_complete, registry_sanitize, without_spare_text
from gustline.operators.iterative import global_rank, iterative_peer_baseline
from gustline.operators.requests import validate_run_requests
from gustline.plans.job import clean_and_score, up_to
from gustline.plans.stages import default_run, range_sanitize_query, raw_readings, registry_limits_sanitize_query, valid_readings_query
from gustline.tables import DELIVERIES, REGISTRY, RUN_REQUESTS, SITES, load


def site_daily_energy_query(spark: SparkSession, folder: str) -> DataFrame:
    """Energy per wind farm and day from the cleaned series."""
    return fleet.site_daily_energy(default_run(spark, folder).cleaned, load(spark, folder, REGISTRY))


def capacity_factor_daily_query(spark: SparkSession, folder: str) -> DataFrame:
    """Daily capacity factor per registered turbine."""
    return fleet.capacity_factor_daily(default_run(spark, folder).daily_summary, load(spark, folder, REGISTRY))


def power_curve_bins_query(spark: SparkSession, folder: str) -> DataFrame:
    """Empirical power curve per model in half-metre-per-second bins."""
    return fleet.power_curve_bins(default_run(spark, folder).cleaned, load(spark, folder, REGISTRY))


def wind_rose_query(spark: SparkSession, folder: str) -> DataFrame:
    """Observed direction hours per farm in twelve 30-degree sectors."""
    return fleet.wind_rose(default_run(spark, folder).cleaned, load(spark, folder, REGISTRY))


def site_peer_zscore_query(spark: SparkSession, folder: str) -> DataFrame:
    """Turbine-days scored against the same farm's turbines."""
    return fleet.site_peer_zscore(default_run(spark, folder).daily_summary, load(spark, folder, REGISTRY))


def local_day_summary_query(spark: SparkSession, folder: str) -> DataFrame:
    """Daily power per turbine on its farm's local calendar day."""
    return fleet.local_day_summary(
        default_run(spark, folder).cleaned, load(spark, folder, REGISTRY), load(spark, folder, SITES)
    )


def hourly_fleet_power_query(spark: SparkSession, folder: str) -> DataFrame:
    """Fleet output per hour."""
    return fleet.hourly_fleet_power(default_run(spark, folder).cleaned)


def approx_fleet_power_quantiles_query(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate daily power percentiles over observed on-hour readings."""
    readings = range_sanitize_query(spark, folder).filter(on_the_hour(F.col("timestamp")))
    return fleet.approx_power_quantiles(readings)


def approx_distinct_turbines_query(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct reporting turbines per day."""
    return fleet.approx_distinct_turbines(valid_readings_query(spark, folder))


def iterative_peer_baseline_query(spark: SparkSession, folder: str) -> DataFrame:
    """Peer baseline with outlying turbines dropped until stable."""
    return iterative_peer_baseline(default_run(spark, folder).daily_summary)


def threshold_sensitivity_query(spark: SparkSession, folder: str) -> DataFrame:
    """Turbine-days flagged per candidate threshold."""
    return fleet.threshold_sensitivity(default_run(spark, folder).scored)


def top_underperformers_query(spark: SparkSession, folder: str) -> DataFrame:
    """Per day, the five turbines furthest below their peers."""
    return fleet.top_underperformers(default_run(spark, folder).scored)


def anomaly_streaks_query(spark: SparkSession, folder: str) -> DataFrame:
    """Runs of consecutive anomalous days per turbine."""
    return fleet.anomaly_streaks(default_run(spark, folder).scored)


def duplicate_conflicts_query(spark: SparkSession, folder: str) -> DataFrame:
    """Turbine hours delivered more than once and whether the copies disagree."""
    return audit.duplicate_conflicts(valid_readings_query(spark, folder))


def key_collisions_query(spark: SparkSession, folder: str) -> DataFrame:
    """Turbine ids shared by several controllers, from same-file disagreements."""
    return audit.key_collisions(valid_readings_query(spark, folder))


def roster_reconciliation_query(spark: SparkSession, folder: str) -> DataFrame:
    """Asset register versus reporting turbines."""
    return audit.roster_reconciliation(valid_readings_query(spark, folder), load(spark, folder, REGISTRY))


def file_quality_report_query(spark: SparkSession, folder: str) -> DataFrame:
    """Per source file: lines, rejects, off-hour rows and outliers."""
    return audit.file_quality_report(typed_parse(raw_readings(spark, folder)))


def late_file_report_query(spark: SparkSession, folder: str) -> DataFrame:
    """How late each file arrived relative to its readings."""
    return audit.late_file_report(valid_readings_query(spark, folder), load(spark, folder, DELIVERIES))


def manifest_reconciliation_query(spark: SparkSession, folder: str) -> DataFrame:
    """Files missing from the delivery log and logged files that delivered nothing."""
    return audit.manifest_reconciliation(raw_readings(spark, folder), load(spark, folder, DELIVERIES))


def gap_episodes_query(spark: SparkSession, folder: str) -> DataFrame:
    """Outage episodes per turbine."""
    return audit.gap_episodes(default_run(spark, folder).cleaned)


def fleet_daily_quality_query(spark: SparkSession, folder: str) -> DataFrame:
    """Fleet data-quality totals per day and overall."""
    return audit.fleet_daily_quality(default_run(spark, folder).daily_summary)


def turbine_quality_ranking_query(spark: SparkSession, folder: str) -> DataFrame:
    """Turbines ranked by completeness, worst first."""
    per_turbine = audit.turbine_completeness(default_run(spark, folder).cleaned)
    ranked = global_rank(per_turbine, [F.col("completeness").asc(), F.col("turbine_id").asc()])
    return ranked.select(
        "turbine_id", "expected_hours", "observed_hours", "completeness", "imputed_power_hours", "outlier_power_hours", "rank"
    )


def monthly_availability_query(spark: SparkSession, folder: str) -> DataFrame:
    """Availability per turbine and month with fleet and grand totals."""
    return audit.monthly_availability(default_run(spark, folder).cleaned)


def validate_run_requests_query(spark: SparkSession, folder: str) -> DataFrame:
    """Each requested run's parameters checked, with the first broken rule."""
    return validate_run_requests(load(spark, folder, RUN_REQUESTS)).select("request_id", "is_valid", "reason")


def power_curve_model_query(spark: SparkSession, folder: str) -> DataFrame:
    """Observed hours against their model's learned power curve, with underperformance flags."""
    return models.underperforming_hours(default_run(spark, folder).cleaned, load(spark, folder, REGISTRY))


def turbine_day_clusters_query(spark: SparkSession, folder: str) -> DataFrame:
    """Turbine-days clustered by the shape of their 24-hour power profile."""
    return models.turbine_day_clusters(default_run(spark, folder).cleaned)


def next_day_power_forecast_query(spark: SparkSession, folder: str) -> DataFrame:
    """Each farm's hourly power forecast for the day after its cleaned history ends."""
    site_hours = models.site_hourly_power(default_run(spark, folder).cleaned, load(spark, folder, REGISTRY))
    return models.next_day_forecast(site_hours)


def forecast_backtest_query(spark: SparkSession, folder: str) -> DataFrame:
    """Errors of the next-day forecast per farm on the last day, which the history's run never sees."""
    registry = load(spark, folder, REGISTRY)
    full = default_run(spark, folder)
    history = up_to(full, full.end_date and full.end_date - timedelta(days=1))
    return models.forecast_backtest(
        models.site_hourly_power(history.cleaned, registry), models.site_hourly_power(full.cleaned, registry)
    )


def turbine_day_outliers_query(spark: SparkSession, folder: str) -> DataFrame:
    """Each turbine's day that fits the fleet's daily power patterns worst."""
    return models.most_unusual_days(default_run(spark, folder).cleaned)


def model_underperformance_summary_query(spark: SparkSession, folder: str) -> DataFrame:
    """Hours far below the power expected of the turbine's model, and the energy lost, per turbine and day."""
    return models.underperformance_by_day(power_curve_model_query(spark, folder))


def imputation_error_report_query(spark: SparkSession, folder: str) -> DataFrame:
    """How far imputed values would miss, by measure and length of the gap."""
    return accuracy.imputation_errors(default_run(spark, folder).matched)


def sensor_calibration_report_query(spark: SparkSession, folder: str) -> DataFrame:
    """Anemometers that read high or low and turned wind vanes, per turbine and month."""
    return accuracy.sensor_calibration(default_run(spark, folder).matched, load(spark, folder, REGISTRY))


def _by_registered_limits(spark: SparkSession, folder: str) -> DataFrame:
    """The deduplicated readings within their turbines' registered limits, for their values: texts that parse aren't shuffled."""
    readings = dedup_most_complete(without_spare_text(valid_readings_query(spark, folder)))
    return registry_sanitize(readings, load(spark, folder, REGISTRY))


def outage_last_readings_query(spark: SparkSession, folder: str) -> DataFrame:
    """What each turbine measured last before each of its outages."""
    gaps = audit.gap_episodes(default_run(spark, folder).cleaned)
    return outages.last_readings_before(gaps, _by_registered_limits(spark, folder))


def farm_joint_outages_query(spark: SparkSession, folder: str) -> DataFrame:
    """How many of a farm's turbines were down at once, per day."""
    run = default_run(spark, folder)
    return outages.joint_outages(audit.gap_episodes(run.cleaned), run.roster, load(spark, folder, REGISTRY), run.start_date, run.end_date)


def lost_energy_report_query(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly energy per farm: produced, lost by weak turbines, and lost by silent ones."""
    registry = load(spark, folder, REGISTRY)
    silent = default_run(spark, folder).cleaned.filter("is_gap_filled")
    return performance.lost_energy(performance.observed_hours(_by_registered_limits(spark, folder), registry), silent, registry)


def performance_shifts_query(spark: SparkSession, folder: str) -> DataFrame:
    """Stretches of days between lasting changes in a turbine's output at a given wind."""
    registry = load(spark, folder, REGISTRY)
    hours = performance.observed_hours(registry_limits_sanitize_query(spark, folder), registry)
    return performance.performance_shifts(performance.daily_performance(hours))


def default_id_energy_query(spark: SparkSession, folder: str) -> DataFrame:
    """Energy reported under the factory-default turbine id, per farm and day."""
    return audit.default_id_energy(valid_readings_query(spark, folder), load(spark, folder, DELIVERIES))


# Delivery cut-off of the restatement audit: what had landed by mid-April.
RESTATEMENT_CUTOFF = "2025-04-15 00:00:00"


def late_reading_restatement_query(spark: SparkSession, folder: str) -> DataFrame:
    """Turbine-days whose average or anomaly label changes once late or unlogged files count.

    'Before' runs the job over the lines of files first logged by the cut-off;
    'after' over all lines. Averages differing by at most 1e-9 relative are equal.
    """
    raw = raw_readings(spark, folder)
    first = audit.first_delivery(load(spark, folder, DELIVERIES))
    on_time = first.filter(F.col("delivered_at") <= F.lit(RESTATEMENT_CUTOFF).cast("timestamp")).select("source_file")
    keys = ["measurement_date", "turbine_id"]

    def side(frame: DataFrame, label: str) -> DataFrame:
        scored = clean_and_score(frame).scored
        return scored.select(*keys, F.col("avg_power_output_mw").alias(f"avg_{label}"), F.col("is_anomaly").alias(f"anomaly_{label}"))

    before = side(raw.join(on_time, "source_file", "left_semi"), "before")
    after = side(raw, "after")
    joined = before.join(after, keys, "full_outer")
    a, b = F.col("avg_before"), F.col("avg_after")
    close = a.isNotNull() & b.isNotNull() & (F.abs(a - b) <= F.lit(1e-9) * F.greatest(F.abs(a), F.abs(b)))
    avg_changed = ~(a.eqNullSafe(b) | close)
    label_changed = ~F.col("anomaly_before").eqNullSafe(F.col("anomaly_after"))
    return joined.filter(avg_changed | label_changed).select(
        *keys, "avg_before", "avg_after", "anomaly_before", "anomaly_after"
    )
