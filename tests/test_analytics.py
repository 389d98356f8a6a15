"""Analytics without SQL checked against brute-force Python on rows built here."""

from __future__ import annotations

import datetime as dt
import statistics

import pytest
from pyspark.sql import functions as F
from gustline.operators import audit, fleet
from gustline.operators.iterative import global_rank, iterative_peer_baseline

DAY = dt.date(2025, 3, 1)


def brute_iterative(values: list[float], k: float = 2.0):
    kept, rounds = list(range(len(values))), 0
    while True:
        sample = [values[i] for i in kept]
        if len(sample) < 2:
            return kept, rounds, (sample[0] if sample else None), None
        m, s = statistics.fmean(sample), statistics.stdev(sample)
        if s == 0:
            return kept, rounds, m, s
        nxt = [i for i in kept if abs(values[i] - m) <= k * s]
        if len(nxt) == len(kept):
            return kept, rounds, m, s
        kept, rounds = nxt, rounds + 1


def test_iterative_baseline_matches_brute_force(spark):
    values = [3.0] * 12 + [3.2, 2.9, 9.0, 0.1, 5.5]
    summary = spark.createDataFrame(
        [(DAY, i, v) for i, v in enumerate(values)] + [(DAY, 99, None)],
        "measurement_date date, turbine_id int, avg_power_output_mw double",
    )
    got = {r["turbine_id"]: r for r in iterative_peer_baseline(summary).collect()}
    kept, rounds, mean, sd = brute_iterative(values)
    assert 99 not in got and len(got) == len(values)
    assert {i for i, r in got.items() if not r["is_outlier"]} == set(kept)
    assert all(r["rounds"] == rounds for r in got.values())
    assert got[0]["baseline_mean"] == pytest.approx(mean) and got[0]["baseline_stddev"] == pytest.approx(sd)


def test_global_rank_is_a_dense_numbering_of_the_order(spark):
    rows = [(i, (i * 7919) % 101 / 100.0) for i in range(500)]
    frame = spark.createDataFrame(rows, "turbine_id int, completeness double")
    got = global_rank(frame, [F.col("completeness").asc(), F.col("turbine_id").asc()], partitions=5).collect()
    expected = {tid: n + 1 for n, (tid, _) in enumerate(sorted(rows, key=lambda r: (r[1], r[0])))}
    assert {r["turbine_id"]: r["rank"] for r in got} == expected


def test_gap_episodes_and_streaks(spark):
    gaps = [h for h in range(48) if h in (0, 1, 2, 23, 24, 25, 40)]
    cleaned = spark.createDataFrame(
        [(1, dt.datetime(2025, 3, 1) + dt.timedelta(hours=h), h in gaps) for h in range(48)],
        "turbine_id int, timestamp timestamp, is_gap_filled boolean",
    )
    runs = sorted((r["gap_start"].hour, r["hours"]) for r in audit.gap_episodes(cleaned).collect())
    assert runs == [(0, 3), (16, 1), (23, 3)]
    days = [("HIGH", 1), ("HIGH", 2), ("LOW", 3), ("HIGH", 5), ("HIGH", 6), ("NORMAL", 7), ("HIGH", 8)]
    scored = spark.createDataFrame(
        [(7, d, dt.date(2025, 3, n), d != "NORMAL") for d, n in days],
        "turbine_id int, anomaly_direction string, measurement_date date, is_anomaly boolean",
    )
    streaks = sorted((r["first_date"].day, r["days"], r["anomaly_direction"]) for r in fleet.anomaly_streaks(scored).collect())
    assert streaks == [(1, 2, "HIGH"), (3, 1, "LOW"), (5, 2, "HIGH"), (8, 1, "HIGH")]


def test_duplicate_conflicts_and_key_collisions(spark):
    ts = dt.datetime(2025, 3, 1)
    valid = spark.createDataFrame(
        [
            (ts, 1, 5.0, None, 1.0, "a"),
            (ts, 1, 5.0, 10.0, 1.0, "a"),
            (ts, 2, float("nan"), 10.0, 0.0, "a"),
            (ts, 2, float("nan"), 10.0, -0.0, "b"),
            (ts, 3, 5.0, 10.0, 1.0, "a"),
            (ts, 3, 6.0, 10.0, 1.0, "b"),
            (ts, 4, 5.0, 10.0, 1.0, "a"),
            (ts, 4, 6.0, 10.0, 1.0, "a"),
            (ts, 5, 5.0, 10.0, 1.0, "a"),
        ],
        "timestamp timestamp, turbine_id int, wind_speed double, wind_direction double, power_output double, source_file string",
    )
    conflicts = {r["turbine_id"]: (r["rows"], r["files"], r["conflicting"]) for r in audit.duplicate_conflicts(valid).collect()}
    assert conflicts == {1: (2, 1, False), 2: (2, 2, False), 3: (2, 2, True), 4: (2, 1, True)}
    collisions = {r["turbine_id"]: r["colliding_hours"] for r in audit.key_collisions(valid).collect()}
    assert collisions == {1: 0, 2: 0, 3: 0, 4: 1, 5: 0}
