"""Performance stretches, tables stored by turbine, and monthly power from stored summaries."""

from __future__ import annotations

import datetime as dt
import math
import random
from itertools import combinations

import pytest

from gustline.operators.performance import STRETCH_COST, daily_performance, performance_shifts
from gustline.plans import history
from gustline.plans.job import clean_and_score
from gustline.sources.warehouse import TableStore

RAW = "timestamp string, turbine_id string, wind_speed string, wind_direction string, power_output string, source_file string"
DAY = dt.date(2024, 2, 25)


def best_total(ratios: list[float]) -> float:
    """The least total over every possible division."""

    def spread(part):
        mean = sum(part) / len(part)
        return sum((r - mean) ** 2 for r in part) + STRETCH_COST

    inner = range(1, len(ratios))
    return min(
        sum(spread(ratios[a:b]) for a, b in zip((0, *cuts), (*cuts, len(ratios)))) for n in range(len(ratios)) for cuts in combinations(inner, n)
    )


def test_stretches_are_the_best_division(spark):
    draw = random.Random(3)
    levels = {t: [draw.choice((0.2, 1.0, 1.7)) for _ in range(12)] for t in range(8)} | {8: [1.0] * 12, 9: [0.0] * 4 + [1.0] * 8, 10: [2.0]}
    ratios = {t: [v + draw.uniform(-0.2, 0.2) for v in values] for t, values in levels.items()}
    days = [(t, DAY + dt.timedelta(days=2 * i), v) for t, values in ratios.items() for i, v in enumerate(values)]
    draw.shuffle(days)
    found = performance_shifts(spark.createDataFrame(days, "turbine_id int, measurement_date date, ratio double")).collect()
    for turbine, values in ratios.items():
        stretches = sorted((r for r in found if r.turbine_id == turbine), key=lambda r: r.start_date)
        total, at = 0.0, 0
        for r in stretches:
            part = values[at : at + r.days]
            assert (r.start_date, r.end_date) == (DAY + dt.timedelta(days=2 * at), DAY + dt.timedelta(days=2 * (at + r.days - 1)))
            assert r.mean_ratio == pytest.approx(sum(part) / len(part))
            total, at = total + sum((v - r.mean_ratio) ** 2 for v in part) + STRETCH_COST, at + r.days
        assert at == len(values) and total == pytest.approx(best_total(values))
    assert [sum(r.turbine_id == t for r in found) for t in (8, 9, 10)] == [1, 2, 1]


def test_ratio_of_a_day_counts_windy_hours_only(spark):
    at = dt.datetime(2024, 2, 25)
    hours = [(t, at, "A", "M", b, b, power) for t, powers in {1: (2.0, 0.1), 2: (2.0, 0.1), 3: (1.0, 0.4)}.items() for b, power in zip((9.0, 3.0), powers)]
    frame = spark.createDataFrame(hours, "turbine_id int, timestamp timestamp, site_code string, model_key string, wind_speed double, bin_start double, power_output double")
    assert {r.turbine_id: r.ratio for r in daily_performance(frame).collect()} == {1: 1.0, 2: 1.0, 3: 0.5}


def test_tables_stored_by_turbine_join_without_a_shuffle(spark):
    """Made-up readings: turbine t gives t MW at t m/s; the wind of turbine 3 is missing on the second day."""
    rows = [
        (f"2024-06-0{d} {h:02d}:00:00", str(t), "" if (d, t) == (2, 3) else f"{t}", "90", f"{t}", "f.csv") for d in (1, 2) for t in (1, 2, 3) for h in range(24)
    ]
    store = TableStore(spark, "history_test")
    for _ in range(2):
        history.store_history(store, clean_and_score(spark.createDataFrame(rows, RAW)))
    kept = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        answer = history.wind_by_direction(store)
        assert "Exchange" not in answer._jdf.queryExecution().executedPlan().toString()
        found = {r.turbine_id: tuple(r)[1:] for r in answer.collect()}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", kept)
    assert found == {1: ("NORMAL", 2, 48, 1.0), 2: ("NORMAL", 2, 48, 2.0), 3: ("NORMAL", 2, 24, 3.0)}


def test_months_from_stored_days(spark):
    draw = random.Random(8)
    values = [(i % 300, DAY + dt.timedelta(days=i % 9), round(draw.expovariate(1), 3)) for i in range(60_000)]
    values += [(1, dt.date(2024, 4, 1), 0.5), (999, DAY, 1.0)]  # turbine 999 isn't registered
    readings = spark.createDataFrame(values, "turbine_id int, day date, power_output double").selectExpr("turbine_id", "timestamp(day) AS timestamp", "power_output")
    registry = spark.createDataFrame([(t, f"farm{t % 2}") for t in range(300)], "turbine_id bigint, site_code string")
    days = history.farm_power_days(readings, registry)
    assert days.count() == 19 and days.selectExpr("max(length(power) + length(turbines))").first()[0] < 40_000
    months = history.farm_power_months(days).collect()
    assert len(months) == 5
    for r in months:
        own = sorted(v for t, day, v in values if t < 300 and f"farm{t % 2}" == r.site_code and day.replace(day=1) == r.month)
        turbines = len({t for t, day, _ in values if t < 300 and f"farm{t % 2}" == r.site_code and day.replace(day=1) == r.month})
        assert r.readings == len(own) and abs(r.turbines - turbines) <= 0.1 * turbines
        for q, estimate in ((0.1, r.p10), (0.5, r.p50), (0.9, r.p90)):
            low, rank = own.index(estimate) + 1, math.ceil(q * len(own))
            high, margin = low + own.count(estimate) - 1, max(1, 0.01 * len(own))
            assert low - margin <= rank <= high + margin
