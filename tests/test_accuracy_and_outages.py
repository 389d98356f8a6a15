"""Imputation errors, sensor comparison and outages against plain Python over made-up readings."""

from __future__ import annotations

import datetime as dt
import math
import random
from collections import defaultdict

import pytest

from gustline.operators.accuracy import imputation_errors, sensor_calibration
from gustline.operators.audit import gap_episodes
from gustline.operators.outages import joint_outages, last_readings_before

START = dt.datetime(2024, 6, 28)
DAYS, TURBINES = 5, 7
READING = "turbine_id int, timestamp timestamp, wind_speed double, wind_direction double, power_output double"
MEASURES = ("wind_speed", "wind_direction", "power_output")


def made_up_readings() -> list[tuple]:
    """Hours of seven turbines with gaps, missing values and many equal ones; turbine 7 has a single reading."""
    draw = random.Random(4)
    rows = []
    for turbine in range(1, TURBINES):
        for hour in range(24 * DAYS):
            if draw.random() < 0.25 or (hour // 24 == 2 and hour % 24 > 0 and turbine == 2):
                continue
            speed, direction = float(draw.randint(0, 6)), draw.uniform(200, 420) % 360
            rows.append((turbine, START + dt.timedelta(hours=hour), *(None if draw.random() < 0.1 else v for v in (speed, direction, speed / 2))))
    return [*rows, (7, START, 3.0, 10.0, None)]


ROWS = made_up_readings()
FARMS = {1: "A", 2: "A", 3: "A", 4: "A", 5: "B", 7: "C", 99: "B"}  # turbine 6 isn't registered


@pytest.fixture(scope="module")
def readings(spark):
    return spark.createDataFrame(ROWS, READING).repartition(5)


@pytest.fixture(scope="module")
def registry(spark):
    return spark.createDataFrame(list(FARMS.items()), "turbine_id bigint, site_code string")


def circular(angles) -> float:
    s, c = (sum(f(math.radians(a)) for a in angles) for f in (math.sin, math.cos))
    return math.degrees(math.atan2(s, c)) % 360


def between(a: float, b: float) -> float:
    """From b to a, in degrees above -180 up to 180."""
    return 180 - (180 - (a - b)) % 360


def test_errors_of_values_taken_as_missing(readings):
    expected = {}
    for m, name in enumerate(MEASURES):
        known = [(r[0], r[1].date(), r[2 + m]) for r in ROWS if r[2 + m] is not None]
        for gap in ("hour", "day"):
            errors = []
            for i, (turbine, day, value) in enumerate(known):
                others = sorted(v for j, (t, d, v) in enumerate(known) if t == turbine and j != i and (d == day) == (gap == "hour"))
                if others:
                    estimate = circular(others) if name == "wind_direction" else others[math.ceil(len(others) / 2) - 1]
                    errors.append(between(estimate, value) if name == "wind_direction" else estimate - value)
            mean = None if name == "wind_direction" else sum(errors) / len(errors)
            expected[name, gap] = (len(errors), sum(map(abs, errors)) / len(errors), mean)
    found = {(r.measure, r.gap): (r.estimates, r.mean_abs_error, r.mean_error) for r in imputation_errors(readings).collect()}
    assert set(found) == set(expected)
    for key, values in expected.items():
        assert found[key] == pytest.approx(values, abs=1e-9), key


def test_errors_without_readings(readings):
    rows = imputation_errors(readings.limit(0)).collect()
    assert len(rows) == 6 and {tuple(r)[2:] for r in rows} == {(0, None, None)}


def test_turbines_against_the_rest_of_their_farm(readings, registry):
    sums = defaultdict(lambda: [[], [], []])
    for turbine, at, speed, direction, _ in ROWS:
        others = [r for r in ROWS if r[1] == at and r[0] != turbine and turbine in FARMS and FARMS.get(r[0]) == FARMS[turbine]]
        speeds, directions = ([r[i] for r in others if r[i] is not None] for i in (2, 3))
        own, peers, turned = sums[turbine, at.date().replace(day=1)]
        if speed is not None and speeds:
            own.append(speed)
            peers.append(sum(speeds) / len(speeds))
        if direction is not None and directions:
            turned.append(between(direction, circular(directions)))
    expected = {
        key: (len(own), len(turned), sum(own) / sum(peers), between(circular(turned), 0)) for key, (own, peers, turned) in sums.items() if own or turned
    }
    found = {(r.turbine_id, r.month): tuple(r)[2:] for r in sensor_calibration(readings, registry).collect()}
    assert set(found) == set(expected) and {turbine for turbine, _ in found} == {1, 2, 3, 4}
    for key, values in expected.items():
        assert found[key] == pytest.approx(values, abs=1e-9), key


@pytest.fixture(scope="module")
def outages(spark):
    present = {(r[0], r[1]) for r in ROWS}
    hours = [START + dt.timedelta(hours=h) for h in range(24 * DAYS)]
    grid = [(t, at, (t, at) not in present) for t in range(1, TURBINES + 1) for at in hours]
    return gap_episodes(spark.createDataFrame(grid, "turbine_id int, timestamp timestamp, is_gap_filled boolean"))


def test_last_reading_before_each_outage(readings, outages):
    rows = last_readings_before(outages, readings).collect()
    assert len(rows) == outages.count() and {r.hours for r in rows if r.turbine_id == 7} == {24 * DAYS - 1}
    for r in rows:
        usable = [q for q in ROWS if q[0] == r.turbine_id and q[1] < r.gap_start and q[2] is not None and q[4] is not None]
        assert tuple(r)[3:] == (max(usable, key=lambda q: q[1])[1:] if usable else (None,) * 4)


def test_turbines_down_at_the_same_time(spark, outages, registry):
    roster = spark.createDataFrame([(t,) for t in range(1, TURBINES + 1)], "turbine_id int")
    end = (START + dt.timedelta(days=DAYS - 1)).date()
    found = {(r.site_code, r.measurement_date): tuple(r)[2:] for r in joint_outages(outages, roster, registry, START.date(), end).collect()}
    present, expected = {(r[0], r[1]) for r in ROWS}, {}
    for farm, turbines in {"A": (1, 2, 3, 4), "B": (5,), "C": (7,)}.items():
        for day in range(DAYS):
            hours = [START + dt.timedelta(days=day, hours=h) for h in range(24)]
            down = [sum((t, at) not in present for t in turbines) for at in hours]
            first = hours[down.index(max(down))] if max(down) else None
            expected[farm, hours[0].date()] = (len(turbines), max(down), first, sum(2 * d > len(turbines) for d in down))
    assert found == expected
