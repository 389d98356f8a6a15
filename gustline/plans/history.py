"""Stored history: tables laid out by turbine, and small daily summaries that months are built from."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gustline.functions.columns import on_the_hour
from gustline.operators.fleet import with_registry
from gustline.plans.job import JobResult
from gustline.plans.stages import default_run, registry_limits_sanitize_query
from gustline.sources.warehouse import CLEANED_TABLE, SCORED_TABLE, TableStore
from gustline.tables import REGISTRY, load

HISTORY_DATABASE = "turbine_history"
POWER_DAYS_TABLE = "farm_power_days"
#: Size of the stored sketches: quantiles within about 0.3 % of the rank, turbines within about 2 %.
QUANTILE_SIZE, DISTINCT_BITS = 1000, 12


def store_history(store: TableStore, run: JobResult) -> None:
    """Keep the hourly series and the scored days of a run, both in the same buckets by turbine."""
    buckets = int(store.spark.conf.get("spark.sql.shuffle.partitions"))
    store.initialise()
    store.replace_bucketed(run.cleaned, CLEANED_TABLE, "turbine_id", buckets)
    run = replace(run, cleaned=store.table(CLEANED_TABLE))  # already together by turbine, so summing up needs no shuffle
    store.replace_bucketed(run.scored, SCORED_TABLE, "turbine_id", buckets)


def wind_by_direction(store: TableStore) -> DataFrame:
    """Per turbine and anomaly direction: the days, and the wind measured on them.

    All steps go by turbine, as the stored tables do, so nothing is shuffled: a turbine's days
    are put in one row, which each of its hours then looks up.
    """
    day = F.struct("measurement_date", "anomaly_direction")
    days = store.table(SCORED_TABLE).groupBy("turbine_id").agg(F.map_from_entries(F.collect_list(day)).alias("directions"))
    wind = F.when(~F.col("wind_speed_was_imputed"), F.col("wind_speed"))
    hours = store.table(CLEANED_TABLE).join(days, "turbine_id").select(
        "turbine_id", "measurement_date", F.element_at("directions", F.col("measurement_date")).alias("anomaly_direction"), wind.alias("wind")
    )
    by_day = hours.groupBy("turbine_id", "measurement_date", "anomaly_direction").agg(F.count("wind").alias("hours"), F.sum("wind").alias("total"))
    return by_day.groupBy("turbine_id", "anomaly_direction").agg(
        F.count("*").alias("days"),
        F.sum("hours").alias("wind_hours"),
        (F.sum("total") / F.nullif(F.sum("hours"), F.lit(0))).alias("avg_wind_speed_mps"),
    )


def turbine_history_store(spark: SparkSession, folder: str) -> DataFrame:
    """Store the default run by turbine and show how windy normal and anomalous days were."""
    store = TableStore(spark, HISTORY_DATABASE)
    store_history(store, default_run(spark, folder))
    return wind_by_direction(store)


def farm_power_days(readings: DataFrame, registry: DataFrame) -> DataFrame:
    """Per farm and date: the number of power values, and sketches of their spread and of the turbines they came from.

    The sketches have a fixed largest size, so a farm's day takes a few kilobytes however many readings it has.
    """
    values = readings.filter(on_the_hour(F.col("timestamp")) & F.col("power_output").isNotNull())
    return with_registry(values, registry, "site_code").groupBy("site_code", F.to_date("timestamp").alias("measurement_date")).agg(
        F.count("*").alias("readings"),
        F.hll_sketch_agg("turbine_id", DISTINCT_BITS).alias("turbines"),
        F.kll_sketch_agg_double("power_output", QUANTILE_SIZE).alias("power"),
    )


def farm_power_months(days: DataFrame) -> DataFrame:
    """Monthly power quantiles and active turbines per farm, merged from ``farm_power_days``."""
    months = days.groupBy("site_code", F.trunc("measurement_date", "month").alias("month")).agg(
        F.sum("readings").alias("readings"),
        F.hll_sketch_estimate(F.hll_union_agg("turbines")).alias("turbines"),
        F.kll_merge_agg_double("power", QUANTILE_SIZE).alias("power"),
    )
    quantile = lambda q: F.kll_sketch_get_quantile_double("power", F.lit(q))
    return months.select(
        "site_code", "month", "readings", "turbines", quantile(0.1).alias("p10"), quantile(0.5).alias("p50"), quantile(0.9).alias("p90")
    )


def monthly_power_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Store one summary per farm and day, then build the months from these alone.

    The summaries are partitioned by date, so a late file only restates its own days.
    """
    store = TableStore(spark, HISTORY_DATABASE)
    store.initialise()
    store.replace(farm_power_days(registry_limits_sanitize_query(spark, folder), load(spark, folder, REGISTRY)), POWER_DAYS_TABLE)
    return farm_power_months(store.table(POWER_DAYS_TABLE))
