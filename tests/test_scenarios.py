"""Small fleets with answers worked out by hand: duplicates, gaps, scoring, publishing and limits."""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F

from gustline.config import RunConfig
from gustline.functions.columns import approx_lower_median, parse_int
from gustline.operators.iterative import iterative_peer_baseline
from gustline.plans.job import clean_and_score, up_to
from gustline.plans.stages import run_report
from gustline.sources.warehouse import PUBLISHED_TABLES, SCORED_TABLE, TableStore, publish_results

RAW = "timestamp string, turbine_id string, wind_speed string, wind_direction string, power_output string, source_file string"


def fleet(days: int = 1, turbines: int = 3, skip=()) -> list[tuple]:
    """Made-up readings: turbine t gives t MW at 5 m/s from the east, hour by hour."""
    return [
        (f"2024-06-{day:02d} {hour:02d}:00:00", str(t), "5.0", "90", f"{t}.0", "day.csv")
        for day in range(1, days + 1)
        for t in range(1, turbines + 1)
        for hour in range(24)
        if (day, t, hour) not in skip
    ]


def test_a_missing_reading_takes_its_turbines_own_day(spark):
    run = clean_and_score(spark.createDataFrame(fleet(skip={(1, 2, 13), (1, 2, 14)}), RAW))
    filled = run.cleaned.filter("is_gap_filled").orderBy("timestamp").collect()
    assert [(r.timestamp.hour, r.power_output, r.wind_direction) for r in filled] == [(13, 2.0, pytest.approx(90.0)), (14, 2.0, pytest.approx(90.0))]
    day = run.daily_summary.filter("turbine_id = 2").first()
    assert (day.records_expected, day.records_observed, day.power_measurements_imputed) == (24, 22, 2)
    assert (day.min_power_output_mw, day.avg_power_output_mw, day.power_output_stddev_mw) == (2.0, 2.0, 0.0)


def test_only_days_that_lack_a_measure_look_at_other_days(spark):
    lines = [line if line[0] < "2024-06-02" or line[1] != "2" else (*line[:4], None, "day.csv") for line in fleet(days=3, turbines=2, skip={(1, 2, 5), *((3, 1, h) for h in range(24))})]
    run = clean_and_score(spark.createDataFrame(lines, RAW))
    filled = run.cleaned.filter("power_output_was_imputed").groupBy("turbine_id", "measurement_date").agg(F.count("*"), F.min("power_output"), F.max("power_output"))
    assert {(t, d.day): tuple(rest) for t, d, *rest in filled.collect()} == {(2, 1): (1, 2.0, 2.0), (2, 2): (24, 2.0, 2.0), (2, 3): (24, 2.0, 2.0), (1, 3): (24, 1.0, 1.0)}
    assert run.cleaned.count() == 2 * 3 * 24
    # A day that needs nothing from other days stays where it is stored: readings only meet others to find the missing days.
    plan = run.cleaned._jdf.queryExecution().optimizedPlan().toString()
    assert "Union" in plan and "LeftAnti" in plan


def test_a_run_cut_short_equals_one_that_ends_there(spark):
    raw = spark.createDataFrame(fleet(days=3, turbines=2, skip={(2, 1, 5), *((d, 2, h) for d in (1, 2) for h in range(24))}), RAW)
    short, fresh = up_to(clean_and_score(raw), dt.date(2024, 6, 2)), clean_and_score(raw, RunConfig(end_date="2024-06-02"))
    rows = [sorted(map(str, run.cleaned.collect())) for run in (short, fresh)]
    assert rows[0] == rows[1] and len(rows[0]) == 2 * 2 * 24
    assert (short.start_date, short.end_date) == (fresh.start_date, fresh.end_date)


def test_the_report_counts_hours_days_anomalies_and_rejects(spark):
    lines = [*fleet(days=2), ("yesterday", "1", "5", "90", "1", "day.csv"), ("2024-06-01 00:00:00", "12\n", "5", "90", "1", "day.csv")]
    rows = {r.dataset: r.rows for r in run_report(clean_and_score(spark.createDataFrame(lines, RAW))).collect()}
    assert rows == {"cleaned_measurements": 144, "turbine_daily_summary": 6, "turbine_daily_anomalies": 0, "rejected_records": 2}


def test_an_id_with_a_line_break_is_no_number(spark):
    texts = spark.createDataFrame([("12",), ("12\n",), ("-3",)], "t string")
    assert [r[0] for r in texts.select(parse_int(F.col("t"))).collect()] == [12, None, -3]


@pytest.mark.parametrize("n", [5_001, 9_999, 10_000])
def test_the_fleet_median_is_exact_up_to_ten_thousand_values(spark, n):
    values = spark.range(n).select(((F.col("id") * 7919) % n).cast("double").alias("v"))
    assert values.agg(approx_lower_median("v")).first()[0] == (n - 1) // 2


def test_peers_are_removed_until_nothing_changes(spark):
    # Each pass removes the largest value left, so three passes are needed before the fourth finds nothing.
    values = [1.0] * 12 + [1.1] * 12 + [5.0, 40.0, 400.0]
    rows = [(dt.date(2024, 6, 1), i, v) for i, v in enumerate(values)]
    found = iterative_peer_baseline(spark.createDataFrame(rows, "measurement_date date, turbine_id int, avg_power_output_mw double"))
    assert {r.avg_power_output_mw for r in found.filter("is_outlier").collect()} == {5.0, 40.0, 400.0}


def test_overlapping_runs_publish_whole_tables(spark):
    frames = [spark.createDataFrame(fleet(turbines=n), RAW) for n in (2, 3, 4)]

    def publish(frame):
        store = TableStore(spark, "overlapping")
        counts = {r.table_name: r.rows for r in publish_results(store, clean_and_score(frame)).collect()}
        return counts["cleaned_measurements"], store.table(SCORED_TABLE).count()

    with ThreadPoolExecutor(3) as pool:
        assert list(pool.map(publish, frames)) == [(48, 2), (72, 3), (96, 4)]
    assert spark.table("overlapping.turbine_daily_summary").count() in (2, 3, 4)


def test_restating_one_date_keeps_the_others(spark):
    store = TableStore(spark, "restated")
    publish_results(store, clean_and_score(spark.createDataFrame(fleet(days=3), RAW)))
    part = clean_and_score(spark.createDataFrame(fleet(days=2, turbines=1), RAW), RunConfig(start_date="2024-06-02", end_date="2024-06-02"))
    store.replace_partitions(part.scored, SCORED_TABLE)
    days = {str(r.measurement_date): r["count"] for r in store.table(SCORED_TABLE).groupBy("measurement_date").count().collect()}
    assert days == {"2024-06-01": 3, "2024-06-02": 1, "2024-06-03": 3}


def test_published_tables_are_real_ones(spark):
    spark.sql("CREATE DATABASE IF NOT EXISTS replaced")
    spark.range(3).write.saveAsTable("replaced.turbine_daily_summary")
    spark.sql("CREATE VIEW replaced.rejected_records AS SELECT 1 AS old")
    run = clean_and_score(spark.createDataFrame(fleet(days=3), RAW))
    for _ in range(2):
        publish_results(TableStore(spark, "replaced"), run)
    tables = {t.name: t.tableType for t in spark.catalog.listTables("replaced") if "_before_" not in t.name}
    assert tables == dict.fromkeys(PUBLISHED_TABLES, "EXTERNAL")
    for name, days in ((PUBLISHED_TABLES[0], 3), (PUBLISHED_TABLES[1], 3), (PUBLISHED_TABLES[2], 0)):
        assert spark.sql(f"SHOW PARTITIONS replaced.{name}").count() == days
    assert [spark.table(f"replaced.{name}").count() for name in PUBLISHED_TABLES] == [216, 9, 0, 0]
    # The files of the managed table that had the name are still there.
    assert [spark.table(f"replaced.{t.name}").count() for t in spark.catalog.listTables("replaced") if "_before_" in t.name] == [3]


def test_another_session_restates_a_date_and_adds_one(spark):
    publish_results(TableStore(spark, "daily"), clean_and_score(spark.createDataFrame(fleet(days=2), RAW)))
    later = spark.newSession()
    part = clean_and_score(later.createDataFrame(fleet(days=3, turbines=2), RAW), RunConfig(start_date="2024-06-02"))
    TableStore(later, "daily").replace_partitions(part.scored, SCORED_TABLE)
    days = {r.measurement_date.day: r["count"] for r in spark.table("daily.turbine_daily_summary").groupBy("measurement_date").count().collect()}
    assert days == {1: 3, 2: 2, 3: 2}


@pytest.mark.parametrize("wrong", [{"rated_power_mw": 0.0}, {"start_date": "June"}, {"start_date": "2024-06-03", "end_date": "2024-06-02"}])
def test_impossible_limits_are_refused(wrong):
    with pytest.raises(ValueError):
        RunConfig(**wrong)
