"""Fleet and wind-farm analytics over the cleaned series and the scored turbine-days.

Reference tables (asset register, wind farms) are dimension tables with one row per
turbine or farm. They are joined without hints: Spark broadcasts them when their
measured size is under the broadcast threshold and sort-merges otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gustline.operators.scoring import score_against_peers

THRESHOLD_CANDIDATES = (1.5, 2.0, 2.5, 3.0)


def with_registry(frame: DataFrame, registry: DataFrame, *columns: str) -> DataFrame:
    """Inner join to the asset register on the turbine id, compared as 64-bit integers."""
    reg = registry.select(F.col("turbine_id").cast("long").alias("_registry_id"), *columns)
    joined = frame.join(reg, frame["turbine_id"].cast("long") == reg["_registry_id"], "inner")
    return joined.drop("_registry_id")


def model_key(model: Column) -> Column:
    """Model code upper-cased with spaces and hyphens removed (``wx-5.0`` -> ``WX5.0``)."""
    return F.upper(F.regexp_replace(model, "[ -]", ""))


def site_daily_energy(cleaned: DataFrame, registry: DataFrame) -> DataFrame:
    """Energy per farm and day: each hourly MW value counts as that many MWh."""
    joined = with_registry(cleaned, registry, "site_code")
    return joined.groupBy("site_code", "measurement_date").agg(
        F.count_distinct("turbine_id").alias("turbines"),
        F.sum("power_output").alias("energy_mwh"),
        F.count_if(F.col("power_output_was_imputed")).alias("imputed_hours"),
    )


def capacity_factor_daily(summary: DataFrame, registry: DataFrame) -> DataFrame:
    """Average power over nameplate rating per registered turbine-day with a known rating."""
    joined = with_registry(summary, registry, "rated_power_mw").filter(F.col("rated_power_mw").isNotNull())
    return joined.select(
        "measurement_date",
        "turbine_id",
        "rated_power_mw",
        (F.col("avg_power_output_mw") / F.col("rated_power_mw")).alias("capacity_factor"),
    )


def _observed(measure: str) -> Column:
    """A slot value that was delivered and used as is: not a gap, not imputed, not an outlier."""
    return (
        ~F.col("is_gap_filled")
        & ~F.col(f"{measure}_was_imputed")
        & ~F.col(f"{measure}_was_outlier")
        & F.col(measure).isNotNull()
    )


def power_curve_bins(cleaned: DataFrame, registry: DataFrame, bin_width: float = 0.5) -> DataFrame:
    """Mean observed power per model and wind-speed bin (bins start at multiples of the width)."""
    observed = cleaned.filter(_observed("wind_speed") & _observed("power_output"))
    joined = with_registry(observed, registry, "model")
    return joined.groupBy(
        model_key(F.col("model")).alias("model_key"),
        (F.floor(F.col("wind_speed") / bin_width) * bin_width).cast("double").alias("bin_start"),
    ).agg(F.count(F.lit(1)).alias("hours"), F.avg("power_output").alias("mean_power_mw"))


def wind_rose(cleaned: DataFrame, registry: DataFrame, sectors: int = 12) -> DataFrame:
    """Observed direction hours per farm and sector, with each sector's share of the farm."""
    width = 360.0 / sectors
    observed = with_registry(cleaned.filter(_observed("wind_direction")), registry, "site_code")
    counts = observed.groupBy("site_code", F.floor(F.col("wind_direction") / width).cast("int").alias("sector")).agg(
        F.count(F.lit(1)).alias("hours")
    )
    # At most `sectors` rows per farm, so this window partition is bounded.
    site = Window.partitionBy("site_code")
    return counts.withColumn("share", F.col("hours") / F.sum("hours").over(site))


def site_peer_zscore(summary: DataFrame, registry: DataFrame, threshold: float = 2.0) -> DataFrame:
    """Score registered turbine-days against the same farm's registered turbines that day."""
    placed = with_registry(summary, registry, "site_code").select("measurement_date", "turbine_id", "site_code", "avg_power_output_mw")
    return score_against_peers(placed, ("site_code", "measurement_date"), threshold).select(
        *("measurement_date", "turbine_id", "site_code", "avg_power_output_mw"),
        F.col("fleet_avg_power_output_mw").alias("site_avg_mw"),
        F.col("fleet_stddev_power_output_mw").alias("site_stddev_mw"),
        F.col("anomaly_z_score").alias("z"),
        "is_anomaly",
    )


def local_day_summary(cleaned: DataFrame, registry: DataFrame, sites: DataFrame) -> DataFrame:
    """Daily power per turbine on its farm's local calendar day (daylight saving included)."""
    zones = sites.filter(F.col("time_zone").isNotNull()).select("site_code", "time_zone")
    placed = with_registry(cleaned, registry, "site_code").join(zones, "site_code", "inner")
    local = F.to_date(F.from_utc_timestamp(F.col("timestamp"), F.col("time_zone")))
    return placed.groupBy("turbine_id", local.alias("local_date")).agg(
        F.count(F.lit(1)).alias("hours"),
        F.avg("power_output").alias("avg_power_output_mw"),
    )


def hourly_fleet_power(cleaned: DataFrame) -> DataFrame:
    """Per grid hour: slots, reporting slots and total power (imputed values included)."""
    return cleaned.groupBy("timestamp").agg(
        F.count(F.lit(1)).alias("turbines"),
        F.count_if(~F.col("is_gap_filled")).alias("reporting"),
        F.sum("power_output").alias("total_power_mw"),
    )


def approx_power_quantiles(readings: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Daily 10th, 50th and 90th percentiles of observed power from mergeable sketches."""
    observed = readings.filter(F.col("power_output").isNotNull())
    q = F.percentile_approx("power_output", [0.1, 0.5, 0.9], accuracy)
    return (
        observed.groupBy(F.to_date("timestamp").alias("measurement_date"))
        .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
        .select("measurement_date", "n", F.col("q")[0].alias("p10"), F.col("q")[1].alias("p50"), F.col("q")[2].alias("p90"))
    )


def approx_distinct_turbines(valid: DataFrame, relative_sd: float = 0.02) -> DataFrame:
    """HyperLogLog++ estimate of distinct reporting turbines per day."""
    return valid.groupBy(F.to_date("timestamp").alias("measurement_date")).agg(
        F.approx_count_distinct("turbine_id", relative_sd).alias("turbines")
    )


def threshold_sensitivity(scored: DataFrame, thresholds: tuple[float, ...] = THRESHOLD_CANDIDATES) -> DataFrame:
    """Turbine-days each candidate threshold would flag high and low, from one aggregate."""
    z = F.col("anomaly_z_score")
    counts = []
    for i, t in enumerate(thresholds):
        counts += [F.count_if(z > t).alias(f"h{i}"), F.count_if(z < -t).alias(f"l{i}")]
    wide = scored.agg(*counts)
    rows = F.array(
        *(
            F.struct(F.lit(float(t)).alias("threshold"), F.col(f"h{i}").alias("high"), F.col(f"l{i}").alias("low"))
            for i, t in enumerate(thresholds)
        )
    )
    return wide.select(F.inline(rows)).withColumn("total", F.col("high") + F.col("low"))


def top_underperformers(scored: DataFrame, k: int = 5) -> DataFrame:
    """Per day, the ``k`` lowest z-scores (ties to the smaller turbine id).

    ``rank <= k`` over a per-day window lets Spark keep only the top ``k`` of each
    map task before the shuffle, so a day with a large fleet moves few rows.
    """
    order = Window.partitionBy("measurement_date").orderBy(F.col("anomaly_z_score").asc(), F.col("turbine_id").asc())
    ranked = scored.filter(F.col("anomaly_z_score").isNotNull()).withColumn("rank", F.row_number().over(order))
    return ranked.filter(F.col("rank") <= k).select("measurement_date", "rank", "turbine_id", "anomaly_z_score")


def anomaly_streaks(scored: DataFrame) -> DataFrame:
    """Maximal runs of consecutive days on which a turbine is anomalous in one direction.

    Consecutive dates minus their position within (turbine, direction) are constant
    along a run. The window holds one row per anomalous day of a turbine, so it is
    bounded by the span of days.
    """
    anomalous = scored.filter(F.col("is_anomaly")).select("turbine_id", "anomaly_direction", "measurement_date")
    order = Window.partitionBy("turbine_id", "anomaly_direction").orderBy("measurement_date")
    island = F.date_sub(F.col("measurement_date"), F.row_number().over(order).cast("int"))
    return (
        anomalous.withColumn("_island", island)
        .groupBy("turbine_id", "anomaly_direction", "_island")
        .agg(
            F.min("measurement_date").alias("first_date"),
            F.max("measurement_date").alias("last_date"),
            F.count(F.lit(1)).alias("days"),
        )
        .drop("_island")
    )
