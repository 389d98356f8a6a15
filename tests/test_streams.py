"""Streams over small landing folders of made-up files, with answers worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest
from gustline.operators.series import exact_fleet_medians

HEADER = "timestamp,turbine_id,wind_speed,wind_direction,power_output\n"


def lines(day: int, turbines: dict[int, float], hours=range(24), direction: str = "90") -> str:
    return "".join(f"2024-06-0{day} {h:02d}:00:00,{t},7,{direction},{mw}\n" for t, mw in turbines.items() for h in hours)


@pytest.mark.parametrize("speeds, median", [([4.0, 1.0, 3.0, 2.0], 2.0), ([5.0] * 7 + [1.0] * 6, 5.0), ([None], None), ([], None)])
def test_exact_fleet_medians(spark, speeds, median):
    readings = spark.createDataFrame([(s, 1.0) for s in speeds], "wind_speed double, power_output double")
    assert tuple(exact_fleet_medians(readings).first()) == (median, 1.0 if speeds else None)


LOG = "source_file string, gateway_id bigint, site_code string, delivered_at timestamp, attempt int"
