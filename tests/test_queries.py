"""Registered queries over small folders of made-up tables, with answers worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from gustline.plans import reports, stages

RAW = "timestamp string, turbine_id string, wind_speed string, wind_direction string, power_output string, source_file string"
REGISTRY = "turbine_id bigint, site_code string, gateway_id bigint, model string, rated_power_mw double, max_wind_speed_mps double"
REQUESTS = (
    "request_id bigint, submitted_at timestamp, start_date string, end_date string, max_wind_speed_mps double,"
    " rated_power_mw double, anomaly_threshold double, database_name string"
)


def power(day: int, turbine: int, hour: int) -> float:
    """Made-up output: turbine t gives t MW, but turbine 3 stands still from noon on 3 June."""
    return 0.0 if (day, turbine) == (3, 3) and hour >= 12 else float(turbine)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    root = str(tmp_path_factory.mktemp("tables"))
    readings = [
        (f"2024-06-0{day} {hour:02d}:00:00", str(t), "7.2", "90", str(power(day, t, hour)), f"day{day}.csv")
        for day in (1, 2, 3)
        for t in (1, 2, 3)
        for hour in range(24)
    ]
    registry = [(1, "EAST", 1, "m-1", 1.5, None), (2, "EAST", 1, "M1", 1.5, None), (3, "WEST", 2, "m 1", None, 7.0), (9, "WEST", 2, "X", 2.0, None)]
    sites = [("EAST", "Asia/Tokyo"), ("WEST", None)]
    logged = [(f"day{day}.csv", 1, "EAST", dt.datetime(2025, month, 2), 1) for day, month in ((1, 4), (2, 4), (3, 5))]
    requests = [
        (1, dt.datetime(2024, 7, 1), None, None, None, None, 0.9, None),
        (2, dt.datetime(2024, 7, 2), "2024-06-03", "2024-06-03", None, None, 0.5, None),
        (3, dt.datetime(2024, 7, 3), "2024-06-03", "2024-06-01", None, None, 0.5, None),
    ]
    for name, rows, schema in (
        ("turbine_readings", readings, RAW),
        ("turbine_registry", registry, REGISTRY),
        ("wind_sites", sites, "site_code string, time_zone string"),
        ("file_deliveries", logged, "source_file string, gateway_id bigint, site_code string, delivered_at timestamp, attempt int"),
        ("run_requests", requests, REQUESTS),
    ):
        spark.createDataFrame(rows, schema).write.parquet(f"{root}/{name}.parquet")
    return root


def test_local_days_follow_the_farms_clock(spark, folder):
    rows = {(r.turbine_id, r.local_date.day): (r.hours, r.avg_power_output_mw) for r in reports.local_day_summary_query(spark, folder).collect()}
    assert rows == {(t, day): (hours, float(t)) for t in (1, 2) for day, hours in ((1, 15), (2, 24), (3, 24), (4, 9))}


def test_a_registered_turbine_without_readings_takes_fleet_values(spark, folder):
    cleaned = stages.supplied_roster_cleaned_query(spark, folder)
    assert cleaned.count() == 4 * 72
    silent = {(r.power_output, r.wind_speed, r.is_gap_filled) for r in cleaned.filter("turbine_id = 9").collect()}
    assert silent == {(2.0, 7.2, True)}


def test_registered_limits_replace_the_fleets(spark, folder):
    rows = stages.registry_limits_sanitize_query(spark, folder).groupBy("turbine_id").agg({"power_output": "count", "wind_speed": "count"})
    kept = {r[0]: (r["count(power_output)"], r["count(wind_speed)"]) for r in rows.collect()}
    assert kept == {1: (72, 72), 2: (0, 72), 3: (72, 0)}


def test_files_after_the_cut_off_restate_their_days(spark, folder):
    rows = reports.late_reading_restatement_query(spark, folder).collect()
    assert {(r.measurement_date.day, r.turbine_id, r.avg_before, r.avg_after) for r in rows} == {(3, 1, None, 1.0), (3, 2, None, 2.0), (3, 3, None, 1.5)}


def test_the_backtest_scores_the_day_its_history_lacks(spark, folder):
    rows = {r.site_code: (r.test_date.day, r.forecast_mae_mw, r.persistence_mae_mw) for r in reports.forecast_backtest_query(spark, folder).collect()}
    assert rows == {"EAST": (3, 0.0, 0.0), "WEST": (3, 1.5, 1.5)}


def test_the_most_unusual_day_names_its_centre(spark, folder):
    rows = {r.turbine_id: r for r in reports.turbine_day_outliers_query(spark, folder).collect()}
    assert {t: r.distance for t, r in rows.items()} == {1: 0.0, 2: 0.0, 3: 0.0}
    assert rows[1].measurement_date == dt.date(2024, 6, 1) and rows[1].centre == [1.0] * 24
    clusters = reports.turbine_day_clusters_query(spark, folder).collect()
    assert sorted(r.cluster_days for r in clusters) == [1] + [8] * 8


def test_hours_below_the_models_median_add_up_to_lost_energy(spark, folder):
    rows = {(r.turbine_id, r.measurement_date.day): (r.observed_hours, r.flagged_hours, r.shortfall_mwh) for r in reports.model_underperformance_summary_query(spark, folder).collect()}
    # All three turbines are one model: its median is 2 MW, and 1 MW is not below half of that.
    assert rows == {(t, day): (24, 0, 0.0) for t in (1, 2, 3) for day in (1, 2, 3)} | {(3, 3): (24, 12, 24.0)}
