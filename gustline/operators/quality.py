"""Duplicate resolution and physical range checks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gustline.config import DEFAULT_MAX_WIND_SPEED_MPS, DEFAULT_RATED_POWER_MW
from gustline.functions.columns import MEASURES, reading_fingerprint
from gustline.operators.ingest import RAW_FIELDS

KEY = ("timestamp", "turbine_id")
SANITIZED_COLUMNS = (
    "timestamp",
    "turbine_id",
    *MEASURES,
    "source_file",
    *(f"{m}_was_outlier" for m in MEASURES),
)


def dedup_most_complete(valid: DataFrame, *within: str) -> DataFrame:
    """Keep one whole row per ``(timestamp, turbine_id)``: the most complete one.

    A first pass keeps the rows that miss the fewest measures and come from the first file by
    name; values count as present even if they are impossible. Few keys have several such rows,
    lines repeated inside one file. Only these are hashed, and the smallest fingerprint of values and
    file wins; rows still equal differ at most in their raw text, which then decides.

    Spark limits the first pass to each task's best rows before the shuffle, and the second works
    on the same partitions. ``within`` names columns that follow from the key, such as its date: rows that are
    already partitioned by some of these aren't shuffled again.
    """
    missing = sum((F.col(m).isNull().cast("int") for m in MEASURES), F.lit(0))
    key = Window.partitionBy(*KEY, *within)
    best = valid.withColumn("_place", F.rank().over(key.orderBy(missing, "source_file"))).filter("_place = 1")
    tied = best.withColumn("_tied", F.count("*").over(key) > 1)
    order = key.orderBy(F.when(F.col("_tied"), reading_fingerprint()), *(f"raw_{name}" for name in RAW_FIELDS))
    return tied.withColumn("_place", F.row_number().over(order)).filter("_place = 1").drop("_place", "_tied")


def without_spare_text(valid: DataFrame) -> DataFrame:
    """The valid readings with raw text only where a measure couldn't be read: all that the range checks need of it.

    The text of a row is longer than its values, and deduplication shuffles whole rows.
    """
    unread = {f"raw_{m}": F.when(F.col(m).isNull(), F.col(f"raw_{m}")).otherwise("") for m in MEASURES}
    return valid.withColumns({f"raw_{name}": F.lit(None).cast("string") for name in ("timestamp", "turbine_id")} | unread)


def _limit(value: float | Column) -> Column:
    return value if isinstance(value, Column) else F.lit(float(value))


def in_range(measure: str, max_wind_speed: float | Column, rated_power: float | Column) -> Column:
    """True when a measure's value is physically possible; NaN and infinities never are.

    Speed ``[0, max]``, direction ``[0, 360)``, power ``[0, rated]``. In Spark NaN
    compares above every number, so the upper checks exclude it.
    """
    value = F.col(measure)
    if measure == "wind_speed":
        return (value >= 0) & (value <= _limit(max_wind_speed))
    if measure == "wind_direction":
        return (value >= 0) & (value < 360)
    if measure == "power_output":
        return (value >= 0) & (value <= _limit(rated_power))
    raise ValueError(f"unknown measure {measure}")


def outlier_flag(measure: str, max_wind_speed: float | Column, rated_power: float | Column) -> Column:
    """True when the raw text was non-blank but no usable value remains."""
    kept = F.col(measure).isNotNull() & in_range(measure, max_wind_speed, rated_power)
    return F.col(f"raw_{measure}").isNotNull() & ~F.coalesce(kept, F.lit(False))


def range_sanitize(
    readings: DataFrame,
    max_wind_speed: float | Column = DEFAULT_MAX_WIND_SPEED_MPS,
    rated_power: float | Column = DEFAULT_RATED_POWER_MW,
    *kept: str,
) -> DataFrame:
    """NULL impossible values, keep every row, and flag each present-but-unusable measure.

    Limits may be literals (fleet-wide) or columns (per turbine, after a join with
    the asset register). Drops the ``raw_*`` audit columns and others that aren't ``kept``.
    """
    return readings.select(
        *kept,
        "timestamp",
        "turbine_id",
        *(F.when(in_range(m, max_wind_speed, rated_power), F.col(m)).alias(m) for m in MEASURES),
        "source_file",
        *(outlier_flag(m, max_wind_speed, rated_power).alias(f"{m}_was_outlier") for m in MEASURES),
    )


def registry_limits(readings: DataFrame, registry: DataFrame) -> DataFrame:
    """Attach each turbine's own limits from the asset register, defaults where unknown.

    A left join on the register, which holds one row per turbine: Spark broadcasts it
    when its measured size is under the broadcast threshold, else sort-merges.
    """
    limits = registry.select(
        F.col("turbine_id").cast("long").alias("_registry_id"),
        F.col("rated_power_mw").alias("_rated_power"),
        F.col("max_wind_speed_mps").alias("_max_wind_speed"),
    )
    joined = readings.join(limits, F.col("turbine_id").cast("long") == F.col("_registry_id"), "left")
    return joined.select(
        *(readings[c] for c in readings.columns),
        F.coalesce("_max_wind_speed", F.lit(DEFAULT_MAX_WIND_SPEED_MPS)).alias("_max_wind_speed"),
        F.coalesce("_rated_power", F.lit(DEFAULT_RATED_POWER_MW)).alias("_rated_power"),
    )


def registry_sanitize(readings: DataFrame, registry: DataFrame) -> DataFrame:
    """:func:`range_sanitize` with per-turbine upper limits from the asset register."""
    limited = registry_limits(readings, registry)
    return range_sanitize(limited, F.col("_max_wind_speed"), F.col("_rated_power"))
