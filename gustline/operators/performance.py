"""Energy that turbines should have produced, and lasting changes in what they do produce.

A turbine is measured against the power curve of its model: the median power of all hours with
the same wind speed, learned from readings within each turbine's own limits.
"""

from __future__ import annotations

from collections.abc import Iterator
from datetime import date

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from gustline.functions.columns import lower_median, on_the_hour
from gustline.operators.fleet import model_key, with_registry
from gustline.operators.models import expected_power
from gustline.tables import stage_parquet

#: Hours in which a healthy turbine gives less than this tell little about its condition.
LEAST_EXPECTED_MW = 0.5


def observed_hours(readings: DataFrame, registry: DataFrame, bin_width: float = 0.5) -> DataFrame:
    """On-hour readings of registered turbines with wind speed and power, stored once for the curve and its users."""
    usable = readings.filter(on_the_hour(F.col("timestamp")) & F.col("wind_speed").isNotNull() & F.col("power_output").isNotNull())
    hours = with_registry(usable, registry, "site_code", "model").select(
        "turbine_id",
        "timestamp",
        "site_code",
        model_key(F.col("model")).alias("model_key"),
        "wind_speed",
        (F.floor(F.col("wind_speed") / bin_width) * bin_width).alias("bin_start"),
        "power_output",
    )
    return stage_parquet(hours, "observed-hours")


def lost_energy(hours: DataFrame, silent: DataFrame, registry: DataFrame, bin_width: float = 0.5) -> DataFrame:
    """Per farm and month: energy produced, lost by turbines far below their curve, and lost while turbines were silent.

    ``silent`` lists the hours without a reading. Their wind is taken from the farm's other turbines at that time, and
    ``unknown_hours`` counts those where none reported, or where the model has no hour at such wind.
    """
    curve = expected_power(hours).drop("bin_hours")
    keys = ["site_code", F.trunc("timestamp", "month").alias("month")]
    expected = F.col("expected_power_mw")
    short = (expected >= LEAST_EXPECTED_MW) & (F.col("power_output") < expected / 2)
    running = hours.join(curve, ["model_key", "bin_start"]).select(
        *keys, F.col("power_output").alias("produced_mwh"), F.when(short, expected - F.col("power_output")).alias("shortfall_mwh")
    )
    wind = hours.groupBy("site_code", "timestamp").agg(lower_median("wind_speed").alias("wind_speed"))
    placed = with_registry(silent.select("turbine_id", "timestamp"), registry, "site_code", "model").join(wind, ["site_code", "timestamp"], "left")
    placed = placed.withColumns(
        {"model_key": model_key(F.col("model")), "bin_start": F.floor(F.col("wind_speed") / bin_width) * bin_width}
    )
    missed = placed.join(curve, ["model_key", "bin_start"], "left").select(
        *keys, F.lit(1).alias("silent"), expected.isNull().cast("int").alias("unknown"), expected.alias("silent_mwh")
    )
    total = lambda name: F.coalesce(F.sum(name), F.lit(0))
    return running.unionByName(missed, allowMissingColumns=True).groupBy("site_code", "month").agg(
        total("produced_mwh").alias("produced_mwh"),
        total("shortfall_mwh").alias("shortfall_mwh"),
        total("silent").alias("silent_hours"),
        total("unknown").alias("unknown_hours"),
        total("silent_mwh").alias("silent_mwh"),
    )


def daily_performance(hours: DataFrame) -> DataFrame:
    """Per turbine and date: power delivered over power expected, from hours in which the curve gives enough."""
    windy = hours.join(expected_power(hours), ["model_key", "bin_start"]).filter(F.col("expected_power_mw") >= LEAST_EXPECTED_MW)
    return windy.groupBy("turbine_id", F.to_date("timestamp").alias("measurement_date")).agg(
        (F.sum("power_output") / F.sum("expected_power_mw")).alias("ratio")
    )


#: What one more stretch costs, in squared differences of the ratio.
STRETCH_COST = 0.25


@F.udtf(returnType="turbine_id int, start_date date, end_date date, days long, mean_ratio double")
class Stretches:
    """Divides one turbine's days, which come in order of date, where its ratio changed lastingly.

    The division has the least total of squared differences from each stretch's mean plus ``STRETCH_COST`` per
    stretch. Each day is compared with every earlier day after which the last stretch could begin, and those
    that can't be part of a best division any more are dropped. Four numbers per day are kept.
    """

    def __init__(self) -> None:
        self.turbine: int | None = None
        self.dates: list[date] = []
        self.sums, self.squares = [0.0], [0.0]
        self.best, self.before = [0.0], [0]
        self.open = [0]

    def spread(self, start: int, end: int) -> float:
        total = self.sums[end] - self.sums[start]
        return self.squares[end] - self.squares[start] - total * total / (end - start)

    def eval(self, day: Row) -> None:
        self.turbine = day["turbine_id"]
        self.dates.append(day["measurement_date"])
        self.sums.append(self.sums[-1] + day["ratio"])
        self.squares.append(self.squares[-1] + day["ratio"] ** 2)
        now = len(self.dates)
        totals = [(self.best[start] + self.spread(start, now), start) for start in self.open]
        least, start = min(totals)
        self.best.append(least + STRETCH_COST)
        self.before.append(start)
        self.open = [s for total, s in totals if total <= self.best[now]] + [now]

    def terminate(self) -> Iterator[tuple]:
        end = len(self.dates)
        while end:
            start = self.before[end]
            mean = (self.sums[end] - self.sums[start]) / (end - start)
            yield self.turbine, self.dates[start], self.dates[end - 1], end - start, mean
            end = start


def performance_shifts(days: DataFrame) -> DataFrame:
    """The stretches of steady performance of every turbine, from ``daily_performance``."""
    return Stretches(days.asTable().partitionBy("turbine_id").orderBy("measurement_date"))
