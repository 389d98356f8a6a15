"""Hourly grid, gap fill and tiered imputation.

Every roster turbine gets 24 hourly slots for every date in the bounds. Slots with a
reading keep it; the rest are gap rows. NULL measures are then filled from the
turbine-day, the turbine and the fleet, in that order: lower medians for speed and
power, circular means for direction. Statistics come from the readings that match
a slot, never from filled values.

Plan. After deduplication a turbine holds at most one reading per hour, so no group
below is skewed, however often a raw id repeats. The readings of a turbine-day are
gathered into one row (at most 24 slots, a proven bound), which also yields the
day-tier statistics. A day with a value of every measure needs no other tier and is
filled where it lies. Only the other days of the roster-times-dates table look up their
turbine's and the fleet's statistics. The 24 hours are generated locally from each day, so
the grid is never shuffled or joined row by row. The fleet tier is a single global
aggregate (exactly one row), the only side that is broadcast.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gustline.functions.columns import (
    LINEAR_MEASURES,
    MEASURES,
    approx_lower_median,
    circular_mean_degrees,
    cos_deg,
    lower_median,
    on_the_hour,
    sin_deg,
)
from gustline.tables import stage_parquet

CLEANED_COLUMNS = (
    "timestamp",
    "measurement_date",
    "turbine_id",
    *MEASURES,
    "source_file",
    "is_gap_filled",
    *(f"{m}_was_imputed" for m in MEASURES),
    *(f"{m}_was_outlier" for m in MEASURES),
)
GAP_FILL_COLUMNS = (
    "timestamp",
    "measurement_date",
    "turbine_id",
    *MEASURES,
    "source_file",
    "is_gap_filled",
    *(f"{m}_was_outlier" for m in MEASURES),
)
SLOT_FIELDS = (*MEASURES, "source_file", *(f"{m}_was_outlier" for m in MEASURES))
TIERS = ("turbine_day", "turbine", "fleet")


# ---------------------------------------------------------------------------
# Roster and bounds


def entity_roster(valid: DataFrame) -> DataFrame:
    """Distinct turbine ids of the valid readings (a partial aggregate per map task)."""
    return valid.select("turbine_id").distinct()


def observed_date_bounds(readings: DataFrame) -> DataFrame:
    """One row: least and greatest calendar date of ``timestamp``; NULLs when empty."""
    return readings.agg(
        F.min(F.to_date("timestamp")).alias("start_date"),
        F.max(F.to_date("timestamp")).alias("end_date"),
    )


def date_bounds(readings: DataFrame, start: date | None = None, end: date | None = None) -> DataFrame:
    """Grid bounds as a one-row frame; a configured bound replaces its own side."""
    observed = observed_date_bounds(readings)
    return observed.select(
        (F.lit(start) if start else F.col("start_date")).alias("start_date"),
        (F.lit(end) if end else F.col("end_date")).alias("end_date"),
    )


def resolve_date_bounds(
    readings: DataFrame, start: date | None = None, end: date | None = None
) -> tuple[date | None, date | None]:
    """Grid bounds as Python dates. Runs one global min/max aggregate only when a side is unset.

    The grid is then built from literals, so its size (turbines times days) is known
    before any join is planned.
    """
    if start and end:
        return start, end
    row = date_bounds(readings, start, end).first()
    return row["start_date"], row["end_date"]


# ---------------------------------------------------------------------------
# Grid


def _dates(start: date | None, end: date | None) -> Column:
    """The inclusive list of dates; empty when a bound is missing or start is after end."""
    if start is None or end is None or start > end:
        return F.array().cast("array<date>")
    return F.sequence(F.lit(start), F.lit(end))


def _slot_time(date_col: Column, hour: Column) -> Column:
    return date_col.cast("timestamp") + F.make_dt_interval(F.lit(0), hour)


def turbine_days(roster: DataFrame, start: date | None, end: date | None) -> DataFrame:
    """Roster times dates: one row per turbine and grid date (a local explode, no join)."""
    return roster.select("turbine_id", F.explode(_dates(start, end)).alias("measurement_date"))


def hourly_grid(roster: DataFrame, start: date | None, end: date | None) -> DataFrame:
    """Every expected slot: roster turbines times dates times hours 0-23."""
    days = turbine_days(roster, start, end)
    hours = days.select("turbine_id", "measurement_date", F.explode(F.sequence(F.lit(0), F.lit(23))).alias("hour"))
    return hours.select("turbine_id", "measurement_date", _slot_time(F.col("measurement_date"), F.col("hour")).alias("timestamp"))


def grid_readings(
    sanitized: DataFrame,
    roster: DataFrame | None = None,
    start: date | None = None,
    end: date | None = None,
) -> DataFrame:
    """Sanitized readings that own a grid slot: on the hour, inside the dates, on the roster.

    Off-hour readings vanish here: they match no slot and feed no statistic. The
    roster filter is a semi join and is only needed when the roster was supplied
    rather than taken from the readings themselves.
    """
    out = sanitized.filter(on_the_hour(F.col("timestamp")))
    if start is not None:
        out = out.filter(F.col("timestamp") >= F.lit(start).cast("timestamp"))
    if end is not None:
        out = out.filter(F.to_date("timestamp") <= F.lit(end))
    if roster is not None:
        out = out.join(roster.select("turbine_id"), "turbine_id", "left_semi")
    return out


def day_slots(matched: DataFrame, *run: str) -> DataFrame:
    """One row per turbine-day with its readings as ``slots`` and the day-tier statistics.

    ``slots`` holds at most 24 structs (one per hour), because readings are
    deduplicated per turbine and hour and are on the hour.
    """
    return matched.groupBy(*run, "turbine_id", F.to_date("timestamp").alias("measurement_date")).agg(
        F.collect_list(F.struct(F.hour("timestamp").alias("hour"), *SLOT_FIELDS)).alias("slots"),
        *(lower_median(m).alias(f"day_{m}") for m in LINEAR_MEASURES),
        F.avg(sin_deg("wind_direction")).alias("day_sin"),
        F.avg(cos_deg("wind_direction")).alias("day_cos"),
    )


def stored_days(sanitized: DataFrame) -> DataFrame:
    """:func:`day_slots` of all sanitized readings, which have a ``measurement_date``, for storing: off-hour ones are in ``slots`` too, without an ``hour``.

    They own no slot and feed no statistic. :func:`stored_readings_of` gives all readings back.
    """
    hourly = on_the_hour(F.col("timestamp"))
    owned = {f"_{m}": F.when(hourly, F.col(m)) for m in MEASURES}
    return sanitized.withColumns(owned).groupBy("turbine_id", "measurement_date").agg(
        F.collect_list(F.struct(F.when(hourly, F.hour("timestamp")).alias("hour"), "timestamp", *SLOT_FIELDS)).alias("slots"),
        *(lower_median(f"_{m}").alias(f"day_{m}") for m in LINEAR_MEASURES),
        F.avg(sin_deg("_wind_direction")).alias("day_sin"),
        F.avg(cos_deg("_wind_direction")).alias("day_cos"),
    )


def stored_readings_of(days: DataFrame) -> DataFrame:
    """The sanitized readings in :func:`stored_days`, one row each."""
    return days.select("turbine_id", F.inline("slots")).select("timestamp", "turbine_id", *SLOT_FIELDS)


def _direction_means(prefix: str) -> list[Column]:
    return [F.avg(sin_deg("wind_direction")).alias(f"{prefix}_sin"), F.avg(cos_deg("wind_direction")).alias(f"{prefix}_cos")]


def turbine_tier(matched: DataFrame, *run: str) -> DataFrame:
    """Exact lower medians and mean sine / cosine per turbine (at most one value per hour)."""
    medians = [lower_median(m).alias(f"turbine_{m}") for m in LINEAR_MEASURES]
    return matched.groupBy(*run, "turbine_id").agg(*medians, *_direction_means("turbine"))


def exact_fleet_medians(matched: DataFrame) -> DataFrame:
    """One row with the exact lower median of each linear measure over all readings.

    Equal values are counted first. The counts are dealt by value range and stored, so the
    totals of the ranges tell which range holds the middle value, and only that range is
    looked through: no task ever sees all values.
    """
    values = matched.select(F.inline(F.array(*(F.struct(F.lit(m).alias("measure"), F.col(m).alias("value")) for m in LINEAR_MEASURES))))
    counts = values.filter("value IS NOT NULL").groupBy("measure", "value").agg(F.count(F.lit(1)).alias("copies"))
    ranges = int(matched.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = counts.repartitionByRange(ranges, "measure", "value").withColumn("part", F.spark_partition_id())
    dealt = stage_parquet(dealt, "fleet-values")

    # One row per range and measure.
    whole = Window.partitionBy("measure")
    totals = dealt.groupBy("measure", "part").agg(F.sum("copies").alias("size"))
    totals = totals.select(
        "measure",
        "part",
        (F.sum("size").over(whole.orderBy("part")) - F.col("size")).alias("before"),
        "size",
        F.ceil(F.sum("size").over(whole) / 2).alias("middle"),
    )
    holding = totals.filter("before < middle AND middle <= before + size").drop("size")
    running = F.col("before") + F.sum("copies").over(whole.orderBy("value"))
    reached = dealt.join(holding, ["measure", "part"]).withColumn("reached", running).filter("reached >= middle")
    return reached.agg(*(F.min(F.when(F.col("measure") == m, F.col("value"))).alias(f"fleet_{m}") for m in LINEAR_MEASURES))


def fleet_tier(matched: DataFrame, *run: str, exact_median: bool = False) -> DataFrame:
    """Fleet medians and mean sine / cosine: one row, or one for each ``run``.

    By default the medians are ``percentile_approx`` sketches, exact up to 10,000 values
    and merged from one partial sketch per task.
    """
    if exact_median:
        return matched.agg(*_direction_means("fleet")).crossJoin(F.broadcast(exact_fleet_medians(matched)))
    medians = [approx_lower_median(m).alias(f"fleet_{m}") for m in LINEAR_MEASURES]
    return matched.groupBy(*run).agg(*medians, *_direction_means("fleet"))


def tiered_statistics(
    matched: DataFrame, roster: DataFrame, start: date | None, end: date | None, exact_fleet: bool = False, gathered: DataFrame | None = None
) -> DataFrame:
    """Per grid turbine-day: day, turbine and fleet statistics side by side, plus ``slots``.

    Joins run at turbine and turbine-day grain. The fleet row is one row by
    construction, so broadcasting it is safe at any scale.

    ``gathered`` are the :func:`stored_days` of the same turbines and dates, if they exist. Those that have a value of every
    measure fill their gaps from their own statistics. They come without the other tiers and aren't shuffled.
    """
    per_turbine = roster.select("turbine_id").join(turbine_tier(matched), "turbine_id", "left")
    with_fleet = per_turbine.crossJoin(F.broadcast(fleet_tier(matched, exact_median=exact_fleet)))
    days = with_fleet.select("*", F.explode(_dates(start, end)).alias("measurement_date"))
    keys = ["turbine_id", "measurement_date"]
    if gathered is None:
        return days.join(day_slots(matched), keys, "left")
    own = F.col("day_wind_speed").isNotNull() & F.col("day_power_output").isNotNull() & F.col("day_sin").isNotNull()
    complete = gathered.filter(own)
    others = days.join(complete.select(keys), keys, "left_anti").join(gathered.filter(~own), keys, "left")
    return others.unionByName(complete, allowMissingColumns=True)


def _fallback(name: str) -> Column:
    """First non-NULL fill value of a measure over the three tiers."""
    if name == "wind_direction":
        return F.coalesce(
            *(circular_mean_degrees(F.col(f"{t}_sin"), F.col(f"{t}_cos")) for t in ("day", "turbine", "fleet"))
        )
    return F.coalesce(*(F.col(f"{t}_{name}") for t in ("day", "turbine", "fleet")))


def _expand_hours(stats: DataFrame, impute: bool, *run: str) -> DataFrame:
    """Generate the 24 slots of each turbine-day and fill them from its readings or fallbacks."""
    hours = F.sequence(F.lit(0), F.lit(23))
    per_hour = F.transform(
        hours,
        lambda h: F.struct(
            h.alias("hour"),
            F.try_element_at(F.filter("slots", lambda s: s["hour"] == h), F.lit(1)).alias("r"),
        ),
    )
    fills = [_fallback(m).alias(f"_fill_{m}") for m in MEASURES] if impute else []
    exploded = stats.select(*run, "turbine_id", "measurement_date", F.inline(per_hour), *fills)
    gap = F.col("r").isNull()
    columns: list[Column] = [
        *(F.col(c) for c in run),
        _slot_time(F.col("measurement_date"), F.col("hour")).alias("timestamp"),
        F.col("measurement_date"),
        F.col("turbine_id"),
    ]
    for m in MEASURES:
        observed = F.col("r")[m]
        columns.append(F.coalesce(observed, F.col(f"_fill_{m}")).alias(m) if impute else observed.alias(m))
    columns += [F.col("r")["source_file"].alias("source_file"), gap.alias("is_gap_filled")]
    if impute:
        columns += [
            (F.col("r")[m].isNull() & F.col(f"_fill_{m}").isNotNull()).alias(f"{m}_was_imputed") for m in MEASURES
        ]
    columns += [F.coalesce(F.col("r")[f"{m}_was_outlier"], F.lit(False)).alias(f"{m}_was_outlier") for m in MEASURES]
    return exploded.select(*columns)


def gap_fill(sanitized: DataFrame, roster: DataFrame, start: date | None, end: date | None) -> DataFrame:
    """Grid slots with their reading, if any; ``is_gap_filled`` marks the empty ones. Not imputed."""
    matched = grid_readings(sanitized, roster, start, end)
    days = turbine_days(roster, start, end)
    slots = matched.groupBy("turbine_id", F.to_date("timestamp").alias("measurement_date")).agg(
        F.collect_list(F.struct(F.hour("timestamp").alias("hour"), *SLOT_FIELDS)).alias("slots")
    )
    return _expand_hours(days.join(slots, ["turbine_id", "measurement_date"], "left"), impute=False)


def impute_hourly(
    sanitized: DataFrame,
    roster: DataFrame,
    start: date | None,
    end: date | None,
    exact_fleet: bool = False,
    matched: DataFrame | None = None,
    gathered: DataFrame | None = None,
) -> DataFrame:
    """The cleaned hourly series: grid, gap fill and three-tier imputation in one plan."""
    matched = matched if matched is not None else grid_readings(sanitized, roster, start, end)
    stats = tiered_statistics(matched, roster, start, end, exact_fleet, gathered)
    return _expand_hours(stats, impute=True)


def impute_runs(matched: DataFrame, turbines: DataFrame, run: str) -> DataFrame:
    """The cleaned series of several runs in one plan, told apart by the column ``run``.

    ``turbines`` lists every turbine of each run with the run's ``start_date`` and ``end_date``; ``matched``
    holds each run's own readings. A run whose start is NULL or after its end has no hours.
    """
    dates = F.when(F.col("start_date") <= F.col("end_date"), F.sequence("start_date", "end_date"))
    per_turbine = turbines.join(turbine_tier(matched, run), [run, "turbine_id"], "left").join(fleet_tier(matched, run), run, "left")
    days = per_turbine.select("*", F.explode(dates).alias("measurement_date"))
    return _expand_hours(days.join(day_slots(matched, run), [run, "turbine_id", "measurement_date"], "left"), True, run)


def tier_table(matched: DataFrame, roster: DataFrame, start: date | None, end: date | None, exact_fleet: bool = False) -> DataFrame:
    """The three tiers as rows: ``tier``, ``turbine_id``, ``measurement_date`` and statistics.

    ``turbine_day`` rows cover every grid turbine-day (NULL statistics when the day
    has no reading); ``turbine`` rows every roster turbine; ``fleet`` is one row.
    """

    def shape(frame: DataFrame, tier: str, prefix: str, turbine: Column, day: Column) -> DataFrame:
        return frame.select(
            F.lit(tier).alias("tier"),
            turbine.alias("turbine_id"),
            day.alias("measurement_date"),
            *(F.col(f"{prefix}_{m}").alias(f"{m}_median") for m in LINEAR_MEASURES),
            circular_mean_degrees(F.col(f"{prefix}_sin"), F.col(f"{prefix}_cos")).alias("wind_direction_mean"),
        )

    day_stats = day_slots(matched).drop("slots")
    grid_days = turbine_days(roster, start, end).join(day_stats, ["turbine_id", "measurement_date"], "left")
    turbines = roster.select("turbine_id").join(turbine_tier(matched), "turbine_id", "left")
    fleet = fleet_tier(matched, exact_median=exact_fleet)
    null_int, null_date = F.lit(None).cast("int"), F.lit(None).cast("date")
    return (
        shape(grid_days, "turbine_day", "day", F.col("turbine_id"), F.col("measurement_date"))
        .unionByName(shape(turbines, "turbine", "turbine", F.col("turbine_id"), null_date))
        .unionByName(shape(fleet, "fleet", "fleet", null_int, null_date))
    )
