"""Edge cases of parsing, deduplication, ranges, the grid and scoring, on rows built here."""

from __future__ import annotations

import datetime as dt
import hashlib

from pyspark.sql import functions as F

from gustline.config import RunConfig
from gustline.operators.ingest import typed_parse
from gustline.operators.quality import dedup_most_complete, range_sanitize
from gustline.plans.job import clean_and_score

RAW = "timestamp string, turbine_id string, wind_speed string, wind_direction string, power_output string, source_file string"


def test_strict_parsing(spark):
    rows = [
        ("2025-03-01 00:00:00", "01", " 1 ", "NaN", "inf", "f"),
        ("2025-03-01T00:00:00", "1.0", "1,5", "\t", "-0", "f"),
        ("2025-3-1 00:00:00", "1e6", "n/a", "1e3", "ERR", "f"),
        ("  2025-03-01 10:30:00  ", "4294967296", "", "-", "Infinity", "f"),
        ("2025-03-01", "WTG-5", None, "360", "+2.5", "f"),
    ]
    got = typed_parse(spark.createDataFrame(rows, RAW)).collect()
    assert got[0]["timestamp"] == dt.datetime(2025, 3, 1) and got[0]["turbine_id"] == 1
    assert got[0]["wind_speed"] == 1.0 and str(got[0]["wind_direction"]) == "nan" and got[0]["power_output"] == float("inf")
    assert got[1]["timestamp"] is None and got[1]["turbine_id"] is None and got[1]["wind_speed"] is None
    assert got[1]["raw_wind_direction"] == "\t" and got[1]["wind_direction"] is None
    assert got[2]["timestamp"] is None and got[2]["turbine_id"] is None and got[2]["wind_direction"] == 1000.0
    assert got[3]["timestamp"] == dt.datetime(2025, 3, 1, 10, 30) and got[3]["turbine_id"] is None
    assert got[3]["raw_wind_speed"] is None and got[3]["raw_timestamp"] == "2025-03-01 10:30:00"
    assert got[4]["timestamp"] is None and got[4]["power_output"] == 2.5


def test_range_boundaries_and_flags(spark):
    rows = [
        ("2025-03-01 00:00:00", "1", "60", "0", "5", "f"),
        ("2025-03-01 01:00:00", "1", "60.0001", "360", "5.0001", "f"),
        ("2025-03-01 02:00:00", "1", "NaN", "-0", "-0.01", "f"),
        ("2025-03-01 03:00:00", "1", "", None, "words", "f"),
    ]
    got = {r["timestamp"].hour: r for r in range_sanitize(typed_parse(spark.createDataFrame(rows, RAW))).collect()}
    assert (got[0]["wind_speed"], got[0]["wind_direction"], got[0]["power_output"]) == (60.0, 0.0, 5.0)
    assert not any(got[0][f"{m}_was_outlier"] for m in ("wind_speed", "wind_direction", "power_output"))
    assert all(got[1][f"{m}_was_outlier"] for m in ("wind_speed", "wind_direction", "power_output"))
    assert got[2]["wind_speed"] is None and got[2]["wind_speed_was_outlier"] and got[2]["wind_direction"] == 0.0
    assert got[3]["wind_speed_was_outlier"] is False and got[3]["wind_direction_was_outlier"] is False
    assert got[3]["power_output_was_outlier"] is True


def test_dedup_ranks_completeness_then_file_then_fingerprint(spark):
    rows = [
        ("2025-03-01 00:00:00", "1", "999", "999", "999", "b.csv"),
        ("2025-03-01 00:00:00", "1", "5", "", "1", "a.csv"),
        ("2025-03-01 01:00:00", "1", "5", "10", "1", "b.csv"),
        ("2025-03-01 01:00:00", "1", "6", "10", "1", "a.csv"),
        ("2025-03-01 02:00:00", "1", "7", "10", "1", "a.csv"),
        ("2025-03-01 02:00:00", "1", "8", "10", "1", "a.csv"),
    ]
    got = {r["timestamp"].hour: r for r in dedup_most_complete(typed_parse(spark.createDataFrame(rows, RAW))).collect()}
    assert got[0]["wind_speed"] == 999.0
    assert got[1]["source_file"] == "a.csv"
    prints = {v: hashlib.sha256(f"{v}|10.0|1.0|a.csv".encode()).hexdigest() for v in ("7.0", "8.0")}
    assert got[2]["wind_speed"] == float(min(prints, key=prints.get))


def test_off_hour_readings_vanish_but_count_for_roster_and_bounds(spark):
    rows = [
        ("2025-03-01 10:30:00", "2", "5", "10", "1", "f"),
        ("2025-03-02 00:00:00", "3", "5", "10", "1", "f"),
    ]
    run = clean_and_score(spark.createDataFrame(rows, RAW))
    assert {r[0] for r in run.roster.collect()} == {2, 3}
    assert (run.start_date, run.end_date) == (dt.date(2025, 3, 1), dt.date(2025, 3, 2))
    assert run.cleaned.count() == 2 * 2 * 24
    assert run.cleaned.filter("turbine_id = 2 AND NOT is_gap_filled").count() == 0


def test_turbine_seen_only_outside_the_range_is_imputed_from_the_fleet(spark):
    rows = [
        ("2025-03-01 00:00:00", "1", "4", "10", "1", "f"),
        ("2025-03-05 00:00:00", "2", "6", "20", "2", "f"),
        ("2025-03-05 01:00:00", "2", "8", "20", "3", "f"),
    ]
    run = clean_and_score(spark.createDataFrame(rows, RAW), RunConfig(start_date="2025-03-05", end_date="2025-03-05"))
    one = run.cleaned.filter("turbine_id = 1").collect()
    assert len(one) == 24 and all(r["is_gap_filled"] and r["power_output_was_imputed"] for r in one)
    assert {r["power_output"] for r in one} == {2.0}


def test_empty_and_reversed_inputs(spark):
    empty = spark.createDataFrame([], RAW)
    run = clean_and_score(empty)
    assert run.cleaned.count() == 0 and run.scored.count() == 0 and run.rejected.count() == 0
    bounded = clean_and_score(empty, RunConfig(start_date="2025-03-01", end_date="2025-03-01"))
    assert bounded.cleaned.count() == 0


def test_readings_are_shuffled_once_until_their_days_are_stored(spark, monkeypatch):
    stored = {}

    def keep(frame, purpose):
        stored[purpose] = frame
        return frame

    monkeypatch.setattr("gustline.plans.job.stage_parquet", keep)
    line = ("2025-03-01 {}", "1", "7.0", "10.0", "1.0", "a.csv")
    raw = spark.createDataFrame([(line[0].format(at), *line[1:]) for at in ("00:00:00", "00:00:00", "01:30:00")], "timestamp string, turbine_id string, wind_speed string, wind_direction string, power_output string, source_file string")
    run = clean_and_score(raw)
    plan = stored["sanitized-readings"]._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange ") == 1
    assert sorted(r.timestamp.minute for r in run.sanitized.collect()) == [0, 30]
    assert run.cleaned.filter("NOT is_gap_filled").count() == 1
