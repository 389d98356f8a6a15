"""Outages seen from the turbine and from its farm. An outage is a run of hours without a reading."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gustline.functions.columns import MEASURES
from gustline.operators.fleet import with_registry
from gustline.operators.series import hourly_grid


def last_readings_before(outages: DataFrame, readings: DataFrame) -> DataFrame:
    """Each outage with the turbine's last reading of both wind speed and power before it.

    Outages and readings are put in one line per turbine, ordered by time, and each outage takes the last
    reading it has passed: one shuffle and one pass, instead of a join over time ranges. A line is
    bounded by the turbine's deduplicated readings. Outages before any usable reading are kept,
    with NULLs.
    """
    usable = readings.filter("wind_speed IS NOT NULL AND power_output IS NOT NULL").select(
        "turbine_id",
        F.col("timestamp").alias("at"),
        F.struct(F.col("timestamp").alias("last_reading_at"), *(F.col(m).alias(f"last_{m}") for m in MEASURES)).alias("reading"),
    )
    line = outages.select("turbine_id", F.col("gap_start").alias("at"), "hours").unionByName(usable, allowMissingColumns=True)
    # At one moment the outage comes first: hours are only set for outages.
    passed = Window.partitionBy("turbine_id").orderBy("at", F.col("hours").isNull()).rowsBetween(Window.unboundedPreceding, 0)
    found = line.withColumn("reading", F.last("reading", ignorenulls=True).over(passed)).filter("hours IS NOT NULL")
    return found.select("turbine_id", F.col("at").alias("gap_start"), "hours", "reading.*")


def joint_outages(outages: DataFrame, roster: DataFrame, registry: DataFrame, start: date | None, end: date | None) -> DataFrame:
    """Per farm and date: the most turbines down at one hour, the first such hour, and the hours with most of the farm down.

    A sweep over time: an outage adds one when it starts and takes one off after its last hour. The
    changes are summed per farm and hour before they are put in order, so a farm has at
    most one row per hour however many turbines it has, and outages are never paired.
    """
    turbines = with_registry(roster, registry, "site_code")
    farms = turbines.groupBy("site_code").agg(F.count("*").alias("turbines"))
    edges = F.array(
        F.struct(F.col("gap_start").alias("timestamp"), F.lit(1).alias("change")),
        F.struct((F.col("gap_end") + F.expr("INTERVAL 1 HOUR")).alias("timestamp"), F.lit(-1).alias("change")),
    )
    changes = with_registry(outages, registry, "site_code").select("site_code", F.inline(edges))
    changes = changes.groupBy("site_code", "timestamp").agg(F.sum("change").alias("change"))
    # The same grid that turbines have, with farms in their place.
    hours = hourly_grid(farms.withColumnRenamed("site_code", "turbine_id"), start, end).withColumnRenamed("turbine_id", "site_code")
    so_far = Window.partitionBy("site_code").orderBy("timestamp").rowsBetween(Window.unboundedPreceding, 0)
    down = hours.join(changes, ["site_code", "timestamp"], "left").withColumn("down", F.coalesce(F.sum("change").over(so_far), F.lit(0)))
    days = down.join(farms, "site_code").groupBy("site_code", "measurement_date").agg(
        F.first("turbines").alias("turbines"),
        F.max("down").alias("most_down"),
        F.max_by("timestamp", F.struct("down", -F.unix_seconds("timestamp"))).alias("most_down_at"),
        F.count_if(2 * F.col("down") > F.col("turbines")).alias("majority_hours"),
    )
    return days.withColumn("most_down_at", F.when(F.col("most_down") > 0, F.col("most_down_at")))
