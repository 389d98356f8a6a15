"""Stage queries against their reference SQL, run by DuckDB on the same small tables."""

from __future__ import annotations

import pytest

from compare import assert_same_rows, duck_connection
from gustline.plans import reference_sql as R
from gustline.plans import reports, stages

CASES = {
    "typed_parse": (stages.typed_parse_query, R.TYPED_PARSE_SQL),
    "rejected_records": (stages.rejected_records_query, R.REJECTED_RECORDS_SQL),
    "date_range_filter": (stages.date_range_filter_query, R.DATE_RANGE_FILTER_SQL),
    "range_sanitize": (stages.range_sanitize_query, R.RANGE_SANITIZE_SQL),
    "entity_roster": (stages.entity_roster_query, R.ENTITY_ROSTER_SQL),
    "date_bounds": (stages.date_bounds_query, R.DATE_BOUNDS_SQL),
    "off_hour_readings": (stages.off_hour_readings_query, R.OFF_HOUR_READINGS_SQL),
    "hourly_grid": (stages.hourly_grid_query, R.HOURLY_GRID_SQL),
    "gap_fill": (stages.gap_fill_query, R.GAP_FILL_SQL),
    "tiered_circular_means": (stages.tiered_circular_means_query, R.TIERED_CIRCULAR_MEANS_SQL),
    "cleaned_measurements_exact": (stages.cleaned_measurements_exact_query, R.CLEANED_MEASUREMENTS_EXACT_SQL),
    "daily_summary": (stages.daily_summary_query, R.DAILY_SUMMARY_SQL),
    "turbine_daily_summary": (stages.turbine_daily_summary_query, R.TURBINE_DAILY_SUMMARY_SQL),
    "fleet_daily_baseline": (stages.fleet_daily_baseline_query, R.FLEET_DAILY_BASELINE_SQL),
    "run_report": (stages.run_report_query, R.RUN_REPORT_SQL),
    "hourly_fleet_power": (reports.hourly_fleet_power_query, R.HOURLY_FLEET_POWER_SQL),
    "fleet_daily_quality": (reports.fleet_daily_quality_query, R.FLEET_DAILY_QUALITY_SQL),
    "threshold_sensitivity": (reports.threshold_sensitivity_query, R.THRESHOLD_SENSITIVITY_SQL),
    "site_daily_energy": (reports.site_daily_energy_query, R.SITE_DAILY_ENERGY_SQL),
    "capacity_factor_daily": (reports.capacity_factor_daily_query, R.CAPACITY_FACTOR_DAILY_SQL),
    "power_curve_bins": (reports.power_curve_bins_query, R.POWER_CURVE_BINS_SQL),
    "wind_rose": (reports.wind_rose_query, R.WIND_ROSE_SQL),
    "top_underperformers": (reports.top_underperformers_query, R.TOP_UNDERPERFORMERS_SQL),
    "gap_episodes": (reports.gap_episodes_query, R.GAP_EPISODES_SQL),
    "monthly_availability": (reports.monthly_availability_query, R.MONTHLY_AVAILABILITY_SQL),
    "duplicate_conflicts": (reports.duplicate_conflicts_query, R.DUPLICATE_CONFLICTS_SQL),
    "roster_reconciliation": (reports.roster_reconciliation_query, R.ROSTER_RECONCILIATION_SQL),
    "manifest_reconciliation": (reports.manifest_reconciliation_query, R.MANIFEST_RECONCILIATION_SQL),
    "file_quality_report": (reports.file_quality_report_query, R.FILE_QUALITY_REPORT_SQL),
    "anomaly_streaks": (reports.anomaly_streaks_query, R.ANOMALY_STREAKS_SQL),
    "key_collisions": (reports.key_collisions_query, R.KEY_COLLISIONS_SQL),
    "default_id_energy": (reports.default_id_energy_query, R.DEFAULT_ID_ENERGY_SQL),
    "lost_energy": (reports.lost_energy_report_query, R.LOST_ENERGY_SQL),
    "site_peer_zscore": (reports.site_peer_zscore_query, R.SITE_PEER_ZSCORE_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_stage_matches_reference_sql(spark, data_root, folder, name):
    query, sql = CASES[name]
    path = f"{data_root}/{folder}"
    assert_same_rows(query(spark, path), duck_connection(path).sql(sql).df(), rel_tol=1e-9, abs_tol=1e-9)
