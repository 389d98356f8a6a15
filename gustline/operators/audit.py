"""Data-quality audits of the landing zone and of the cleaned series."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gustline.config import DEFAULT_MAX_WIND_SPEED_MPS, DEFAULT_RATED_POWER_MW
from gustline.functions.columns import MEASURES, on_the_hour
from gustline.operators.quality import outlier_flag


def _disagree(measure: str) -> Column:
    """Two different non-NULL values among a group's rows (NaN equals NaN, 0.0 equals -0.0).

    Spark orders NaN above every number and compares -0.0 equal to 0.0, so the
    group minimum and maximum differ exactly when two values differ.
    """
    return F.min(measure) != F.max(measure)


def _any_disagree() -> Column:
    return F.coalesce(_disagree(MEASURES[0]) | _disagree(MEASURES[1]) | _disagree(MEASURES[2]), F.lit(False))


def _some_disagree() -> list[Column]:
    return [F.coalesce(_disagree(m), F.lit(False)).alias(f"_{m}_differs") for m in MEASURES]


def duplicate_conflicts(valid: DataFrame) -> DataFrame:
    """Turbine hours delivered more than once: copies, distinct files, and whether values clash.

    Plain min / max / count aggregates with a partial step on each task, so a key
    repeated thousands of times (the factory-default id) is combined before the shuffle.
    """
    grouped = valid.groupBy("timestamp", "turbine_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("source_file").alias("files"),
        *_some_disagree(),
    )
    conflicting = F.col("_wind_speed_differs") | F.col("_wind_direction_differs") | F.col("_power_output_differs")
    return grouped.filter(F.col("rows") >= 2).select(
        "timestamp", "turbine_id", "rows", "files", conflicting.alias("conflicting")
    )


def key_collisions(valid: DataFrame) -> DataFrame:
    """Per turbine id: distinct hours, and hours where one file holds clashing rows for it.

    Two rows from the same file at the same hour with different values mean two
    controllers report under one id. Three aggregation levels of shrinking size:
    (turbine, hour, file), then (turbine, hour), then turbine.
    """
    per_file = valid.groupBy("turbine_id", "timestamp", "source_file").agg(*_some_disagree())
    clash = F.col("_wind_speed_differs") | F.col("_wind_direction_differs") | F.col("_power_output_differs")
    per_hour = per_file.groupBy("turbine_id", "timestamp").agg(F.max(clash).alias("_collides"))
    return per_hour.groupBy("turbine_id").agg(
        F.count(F.lit(1)).alias("hours"),
        F.count_if(F.col("_collides")).alias("colliding_hours"),
    )


def roster_reconciliation(valid: DataFrame, registry: DataFrame) -> DataFrame:
    """Register versus reporting turbines, as 64-bit ids, with valid row counts."""
    reporting = valid.groupBy(F.col("turbine_id").cast("long").alias("turbine_id")).agg(
        F.count(F.lit(1)).alias("valid_rows")
    )
    registered = registry.select(F.col("turbine_id").cast("long").alias("turbine_id")).distinct().withColumn(
        "_registered", F.lit(True)
    )
    joined = registered.join(reporting, "turbine_id", "full_outer")
    return joined.select(
        "turbine_id",
        F.coalesce("_registered", F.lit(False)).alias("in_registry"),
        F.col("valid_rows").isNotNull().alias("in_readings"),
        F.coalesce("valid_rows", F.lit(0)).cast("long").alias("valid_rows"),
    )


def file_quality_report(
    typed: DataFrame,
    max_wind_speed: float = DEFAULT_MAX_WIND_SPEED_MPS,
    rated_power: float = DEFAULT_RATED_POWER_MW,
) -> DataFrame:
    """Per source file: lines, rejects, valid lines, off-hour lines and outliers per measure.

    Counted on every line before deduplication, in one aggregate.
    """
    valid = F.col("timestamp").isNotNull() & F.col("turbine_id").isNotNull() & (F.col("turbine_id") > 0)
    valid = F.coalesce(valid, F.lit(False))
    names = {"wind_speed": "speed_outliers", "wind_direction": "direction_outliers", "power_output": "power_outliers"}
    return typed.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(~valid).alias("rejected"),
        F.count_if(valid).alias("valid"),
        F.count_if(valid & ~on_the_hour(F.col("timestamp"))).alias("off_hour"),
        *(F.count_if(valid & outlier_flag(m, max_wind_speed, rated_power)).alias(names[m]) for m in MEASURES),
    )


def first_delivery(deliveries: DataFrame) -> DataFrame:
    """Earliest logged delivery time per file (NULL when only logged without a time)."""
    return deliveries.groupBy("source_file").agg(F.min("delivered_at").alias("delivered_at"))


def late_file_report(valid: DataFrame, deliveries: DataFrame, late_after_hours: float = 24.0) -> DataFrame:
    """How long after the end of its last reading's day each file arrived."""
    spans = valid.groupBy("source_file").agg(
        F.min("timestamp").alias("first_reading"), F.max("timestamp").alias("last_reading")
    )
    joined = spans.join(first_delivery(deliveries), "source_file", "left")
    day_end = F.date_add(F.to_date("last_reading"), 1).cast("timestamp")
    lag = (F.unix_micros(F.col("delivered_at")) - F.unix_micros(day_end)) / F.lit(3_600_000_000.0)
    return joined.select(
        "source_file",
        "first_reading",
        "last_reading",
        "delivered_at",
        lag.alias("lag_hours"),
        (lag > late_after_hours).alias("is_late"),
    )


def manifest_reconciliation(readings: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Files found in only one of the readings and the delivery log, names compared exactly."""
    read = readings.groupBy("source_file").agg(F.count(F.lit(1)).alias("readings_rows"))
    logged = deliveries.select("source_file").distinct().withColumn("_logged", F.lit(True))
    joined = read.join(logged, "source_file", "full_outer")
    in_readings = F.col("readings_rows").isNotNull()
    in_manifest = F.col("_logged").isNotNull()
    return joined.filter(in_readings != in_manifest).select(
        "source_file",
        in_readings.alias("in_readings"),
        in_manifest.alias("in_manifest"),
        F.coalesce("readings_rows", F.lit(0)).cast("long").alias("readings_rows"),
    )


def gap_episodes(cleaned: DataFrame) -> DataFrame:
    """Maximal runs of consecutive gap-filled hours per turbine, across midnight.

    The hour number minus the position within the turbine's gap slots is constant
    along a run. The window holds a turbine's gap slots, bounded by its grid span.
    """
    gaps = cleaned.filter(F.col("is_gap_filled")).select("turbine_id", "timestamp")
    hour_no = F.floor(F.unix_seconds(F.col("timestamp")) / 3600)
    order = Window.partitionBy("turbine_id").orderBy("timestamp")
    return (
        gaps.withColumn("_run", hour_no - F.row_number().over(order))
        .groupBy("turbine_id", "_run")
        .agg(
            F.min("timestamp").alias("gap_start"),
            F.max("timestamp").alias("gap_end"),
            F.count(F.lit(1)).alias("hours"),
        )
        .drop("_run")
    )


def fleet_daily_quality(summary: DataFrame) -> DataFrame:
    """Quality totals per day plus one grand-total row (``measurement_date`` NULL)."""
    agg = summary.rollup("measurement_date").agg(
        F.count(F.lit(1)).alias("turbines"),
        F.sum("records_expected").cast("long").alias("records_expected"),
        F.sum("records_observed").cast("long").alias("records_observed"),
        F.sum("power_measurements_imputed").cast("long").alias("power_measurements_imputed"),
        F.sum("power_outliers_cleaned").cast("long").alias("power_outliers_cleaned"),
    )
    return agg.withColumn("data_completeness_ratio", F.col("records_observed") / F.col("records_expected"))


def turbine_completeness(cleaned: DataFrame) -> DataFrame:
    """Per turbine over its whole grid: expected, observed, completeness and flagged power hours."""
    return cleaned.groupBy("turbine_id").agg(
        F.count(F.lit(1)).alias("expected_hours"),
        F.count_if(~F.col("is_gap_filled")).alias("observed_hours"),
        F.count_if(F.col("power_output_was_imputed")).alias("imputed_power_hours"),
        F.count_if(F.col("power_output_was_outlier")).alias("outlier_power_hours"),
    ).withColumn("completeness", F.col("observed_hours") / F.col("expected_hours"))


def monthly_availability(cleaned: DataFrame) -> DataFrame:
    """Availability per turbine and month, per month for the fleet, and overall (a rollup)."""
    month = F.trunc(F.col("measurement_date"), "month").alias("month")
    agg = cleaned.rollup(month, "turbine_id").agg(
        F.count(F.lit(1)).alias("expected_hours"),
        F.count_if(~F.col("is_gap_filled")).alias("observed_hours"),
    )
    return agg.select(
        "turbine_id",
        "month",
        "expected_hours",
        "observed_hours",
        (F.col("observed_hours") / F.col("expected_hours")).alias("availability"),
    )


def default_id_energy(valid: DataFrame, deliveries: DataFrame, default_id: int = 1) -> DataFrame:
    """Energy per farm and day of the controllers that still report under the factory-default id.

    The hourly series merges them into one turbine. Here every different line of an hour counts, as
    it came from another controller; copies, within a file or in one sent again, count once. Equal lines are
    combined in each task before the shuffle, so the id's many rows don't meet in one place.
    The farm is that of the file's delivery; lines of unlogged files have none.
    """
    lines = valid.filter((F.col("turbine_id") == default_id) & on_the_hour(F.col("timestamp")))
    lines = lines.filter(F.col("power_output").between(0, DEFAULT_RATED_POWER_MW))
    farms = deliveries.groupBy("source_file").agg(F.min("site_code").alias("site_code"))
    different = lines.join(farms, "source_file", "left").select("site_code", "timestamp", *MEASURES).distinct()
    hours = different.groupBy("site_code", "timestamp").agg(F.count("*").alias("lines"), F.sum("power_output").alias("power"))
    return hours.groupBy("site_code", F.to_date("timestamp").alias("measurement_date")).agg(
        F.sum("lines").alias("readings"), F.max("lines").alias("controllers"), F.sum("power").alias("energy_mwh")
    )
