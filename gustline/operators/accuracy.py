"""How well imputed values and sensors agree with what is known: the turbine's own values and its neighbours'."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gustline.functions.columns import MEASURES, circular_mean_degrees, cos_deg, sin_deg
from gustline.operators.fleet import with_registry


def _angle(difference: Column) -> Column:
    """A difference of directions, above -180 and up to 180 degrees."""
    return F.lit(180.0) - F.pmod(F.lit(180.0) - difference, F.lit(360.0))


def _sum(values: Column, of) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda total, v: total + of(F.radians(v)))


def _median_without_one(values: Column) -> Column:
    """For each of the sorted ``values``: the lower median of the others, and the value."""
    middle = F.floor(F.size(values) / 2).cast("int")
    return F.transform(
        values, lambda v, i: F.struct(F.element_at(values, middle + F.when(middle > i, 1).otherwise(0)).alias("estimate"), v.alias("value"))
    )


def _median_without_day(everything: Column, day: Column) -> Column:
    """The lower median of the sorted ``everything`` without the sorted values of ``day``, which are part of it.

    From the place it would have without the day, each value of the day that is not larger moves it up by one.
    """
    rank = F.ceil((F.size(everything) - F.size(day)) / 2).cast("int")
    return F.element_at(
        everything, F.aggregate(day, rank, lambda at, v: at + F.when(v <= F.element_at(everything, at), 1).otherwise(0))
    )


def imputation_errors(matched: DataFrame) -> DataFrame:
    """Error of the values that imputation would give, had the known ones been missing.

    Each value of ``matched``, the readings that own an hourly slot, is estimated twice: from the other values of its
    turbine-day (``hour``), and from the turbine's other days (``day``). Medians of the rest are
    read from one sorted list per turbine and measure, circular means come from sums without the
    value. Always returns ``measure, gap, estimates, mean_abs_error, mean_error`` for all three measures and both gaps;
    directions differ by the smaller angle and have no mean error.

    The readings are shuffled once, by turbine and measure. A turbine has one value per hour, so
    the list is bounded by the span of time.
    """
    value = [F.struct(F.lit(m).alias("measure"), F.col(m).alias("value")) for m in MEASURES]
    known = matched.select("turbine_id", F.to_date("timestamp").alias("day"), F.inline(F.array(*value))).filter("value IS NOT NULL")
    days = known.repartition("turbine_id", "measure").groupBy("turbine_id", "measure", "day").agg(F.sort_array(F.collect_list("value")).alias("own"))
    turbines = days.groupBy("turbine_id", "measure").agg(F.collect_list("own").alias("days"))
    turbines = turbines.withColumn("all", F.sort_array(F.flatten("days")))

    own, everything = F.col("own"), F.col("all")
    linear = F.col("measure") != "wind_direction"
    sums = [_sum(everything, F.sin).alias("all_sin"), _sum(everything, F.cos).alias("all_cos")]
    by_day = turbines.select("measure", "all", "days", *(F.when(~linear, s).alias(n) for s, n in zip(sums, ("all_sin", "all_cos"))))
    by_day = by_day.select(
        "measure",
        F.explode(
            F.transform(
                "days",
                lambda day: F.struct(
                    day.alias("own"),
                    F.when(
                        F.size("all") > F.size(day),
                        F.when(linear, _median_without_day(everything, day)).otherwise(
                            circular_mean_degrees(F.col("all_sin") - _sum(day, F.sin), F.col("all_cos") - _sum(day, F.cos))
                        ),
                    ).alias("other_days"),
                ),
            )
        ).alias("day"),
    ).select("measure", "day.*")
    by_day = by_day.withColumns({"day_sin": F.when(~linear, _sum(own, F.sin)), "day_cos": F.when(~linear, _sum(own, F.cos))})

    def rest_of_day(v: Column) -> Column:
        mean = circular_mean_degrees(F.col("day_sin") - F.sin(F.radians(v)), F.col("day_cos") - F.cos(F.radians(v)))
        return F.struct(mean.alias("estimate"), v.alias("value"))

    hour = F.when(F.size("own") > 1, F.when(linear, _median_without_one(own)).otherwise(F.transform(own, rest_of_day)))
    day = F.when(F.col("other_days").isNotNull(), F.transform(own, lambda v: F.struct(F.col("other_days").alias("estimate"), v.alias("value"))))
    gaps = F.array(F.struct(F.lit("hour").alias("gap"), hour.alias("pairs")), F.struct(F.lit("day").alias("gap"), day.alias("pairs")))
    pairs = by_day.select("measure", F.inline(gaps)).select("measure", "gap", F.inline("pairs"))
    off = F.col("estimate") - F.col("value")
    errors = pairs.select("measure", "gap", F.when(linear, off).alias("error"), F.when(linear, F.abs(off)).otherwise(F.abs(_angle(off))).alias("size"))
    found = errors.groupBy("measure", "gap").agg(
        F.count("size").alias("estimates"), F.avg("size").alias("mean_abs_error"), F.avg("error").alias("mean_error")
    )
    rows = [F.struct(F.lit(m).alias("measure"), F.lit(g).alias("gap")) for m in MEASURES for g in ("hour", "day")]
    return matched.sparkSession.range(1).select(F.inline(F.array(*rows))).join(found, ["measure", "gap"], "left").fillna(0, ["estimates"])


def sensor_calibration(matched: DataFrame, registry: DataFrame) -> DataFrame:
    """Per turbine and month: how its wind speed and direction compare with the rest of its farm at the same times.

    The others' mean is the farm's total without the turbine's own share, so turbines are never joined
    with each other. The totals have one row per farm and time: small next to the readings,
    and usually broadcast. A ``speed_ratio`` above 1 means an anemometer that reads high, a positive
    ``direction_offset`` a vane turned clockwise.
    """
    keys = ["site_code", "timestamp"]
    placed = with_registry(matched, registry, "site_code").select(*keys, "turbine_id", "wind_speed", "wind_direction").withColumns(
        {"_sin": sin_deg("wind_direction"), "_cos": cos_deg("wind_direction")}
    )
    totals = placed.groupBy(*keys).agg(
        F.count("wind_speed").alias("speeds"),
        F.sum("wind_speed").alias("speed"),
        F.count("wind_direction").alias("directions"),
        F.sum("_sin").alias("sin"),
        F.sum("_cos").alias("cos"),
    )
    peers_speed = F.when((F.col("speeds") > 1) & F.col("wind_speed").isNotNull(), (F.col("speed") - F.col("wind_speed")) / (F.col("speeds") - 1))
    peers_direction = F.when(F.col("directions") > 1, circular_mean_degrees(F.col("sin") - F.col("_sin"), F.col("cos") - F.col("_cos")))
    compared = placed.join(totals, keys).select(
        "turbine_id",
        F.trunc("timestamp", "month").alias("month"),
        peers_speed.alias("peers_speed"),
        F.when(peers_speed.isNotNull(), F.col("wind_speed")).alias("own_speed"),
        (F.col("wind_direction") - peers_direction).alias("turned"),
    )
    months = compared.groupBy("turbine_id", "month").agg(
        F.count("own_speed").alias("speed_hours"),
        F.count("turned").alias("direction_hours"),
        (F.sum("own_speed") / F.nullif(F.sum("peers_speed"), F.lit(0.0))).alias("speed_ratio"),
        _angle(circular_mean_degrees(F.avg(sin_deg("turned")), F.avg(cos_deg("turned")))).alias("direction_offset"),
    )
    return months.filter("speed_hours + direction_hours > 0")
