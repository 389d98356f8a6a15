"""The cleaning and scoring job: raw reading lines in, four result frames out.

Order: parse, split off rejects, take the roster, date-filter, deduplicate,
range-check, build the hourly grid, impute, summarise per day, score against the
day's fleet. The deduplicated readings are staged at once, the turbine-day summary when it
is first asked for; all else runs when the caller reads or publishes the frames.

Days are calendar days in the session time zone; run the session in UTC for UTC days.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gustline.config import RunConfig
from gustline.operators.ingest import date_range_filter, split_rejected, typed_parse
from gustline.operators.quality import dedup_most_complete, range_sanitize, without_spare_text
from gustline.operators.scoring import anomalies_only, daily_summary, score_against_fleet
from gustline.tables import stage_parquet
from gustline.operators.series import (
    entity_roster,
    grid_readings,
    impute_hourly,
    resolve_date_bounds,
    stored_days,
    stored_readings_of,
)


@dataclass(frozen=True)
class JobResult:
    """The frames of one run. ``scored`` is stored as ``turbine_daily_summary``."""

    cleaned: DataFrame
    rejected: DataFrame
    valid: DataFrame
    sanitized: DataFrame
    matched: DataFrame
    roster: DataFrame
    start_date: date | None
    end_date: date | None
    threshold: float
    days: DataFrame | None = None
    """The stored readings of the roster's turbines, a row for each turbine and date."""

    @cached_property
    def daily_summary(self) -> DataFrame:
        """One row per turbine-day, stored once: the hourly grid isn't expanded again to score it."""
        return stage_parquet(daily_summary(self.cleaned), "turbine-days")

    @cached_property
    def scored(self) -> DataFrame:
        return score_against_fleet(self.daily_summary, self.threshold)

    @property
    def anomalies(self) -> DataFrame:
        return anomalies_only(self.scored)


def up_to(run: JobResult, end: date | None) -> JobResult:
    """The run as it would be with readings up to the date ``end`` only, from the days it has stored. The roster stays."""
    days = run.days.filter(F.col("measurement_date") <= F.lit(end))
    readings = stored_readings_of(days)
    start, end = resolve_date_bounds(readings, None, end)
    matched = grid_readings(readings, None, start, end)
    cleaned = impute_hourly(readings, run.roster, start, end, matched=matched, gathered=days)
    return replace(run, cleaned=cleaned, sanitized=readings, matched=matched, start_date=start, end_date=end, days=days)


def stored_readings(raw: DataFrame) -> DataFrame:
    """The raw lines' valid readings, deduplicated and stored for several runs to share."""
    return stage_parquet(dedup_most_complete(split_rejected(typed_parse(raw))[0]), "deduplicated-readings")


def clean_and_score(
    raw: DataFrame,
    config: RunConfig | None = None,
    roster: DataFrame | None = None,
    exact_fleet_median: bool = False,
    stage: bool = True,
    deduplicated: DataFrame | None = None,
) -> JobResult:
    """Run the job on raw lines (five strings plus ``source_file``).

    ``roster`` replaces the turbines taken from the data (for example the asset
    register); readings of turbines outside it then vanish and feed no statistic.
    The roster ignores the date range, statistics obey it.

    With ``stage`` (the default) the deduplicated, range-checked readings are written
    once, a row for each turbine and date, as Parquet under ``spark.checkpoint.dir`` and every later branch (roster,
    bounds, the three statistic tiers and the grid) reads them from there, so the
    raw lines are parsed and deduplicated once per run. Runs that differ only in their
    ``config`` can share ``deduplicated``, the ``stored_readings`` of ``raw``: the date
    filter looks at the time alone, which is part of the deduplication key.
    """
    config = config or RunConfig()
    typed = typed_parse(raw)
    valid, rejected = split_rejected(typed)
    if deduplicated is None:
        # Dealt by turbine and date, so that gathering each turbine's day needs no other shuffle.
        dated = without_spare_text(date_range_filter(valid, config.start_date, config.end_date)).withColumn("measurement_date", F.to_date("timestamp"))
        selected = dedup_most_complete(dated.repartition("turbine_id", "measurement_date"), "measurement_date")
    else:
        dated = date_range_filter(deduplicated, config.start_date, config.end_date).withColumn("measurement_date", F.to_date("timestamp"))
        selected = without_spare_text(dated).repartition("turbine_id", "measurement_date")
    sanitized = range_sanitize(selected, config.max_wind_speed_mps, config.rated_power_mw, "measurement_date")
    gathered = None
    if stage:
        gathered = stage_parquet(stored_days(sanitized), "sanitized-readings")
        sanitized = stored_readings_of(gathered)
    else:
        sanitized = sanitized.drop("measurement_date")
    supplied = roster is not None
    if supplied:
        roster = roster.select("turbine_id").distinct()
        if gathered is not None:
            gathered = gathered.join(roster, "turbine_id", "left_semi")
    else:
        # Deduplication keeps every turbine, so without a date range the roster can
        # come from the staged readings instead of another pass over the raw lines.
        unfiltered = config.start_date is None and config.end_date is None
        everything = valid if deduplicated is None else deduplicated
        roster = entity_roster(sanitized if unfiltered else everything)
    # Deduplication keeps every date too, so the bounds come from the staged readings.
    start, end = resolve_date_bounds(sanitized, config.start_date, config.end_date)
    matched = grid_readings(sanitized, roster if supplied else None, start, end)
    cleaned = impute_hourly(sanitized, roster, start, end, exact_fleet=exact_fleet_median, matched=matched, gathered=gathered)
    return JobResult(cleaned, rejected, valid, sanitized, matched, roster, start, end, config.anomaly_threshold, gathered)
