"""Reference SQL (DuckDB dialect) stating what the stage queries return.

These are written independently of the Spark plans, as a straightforward relational
reading of the rules, over views named after the tables. Tests run them in DuckDB on
small tables and compare with the Spark results. Medians are exact lower medians
(``quantile_disc``); doubles are written in Spark's text form for the fingerprint.
"""

from __future__ import annotations



def _spark_text(x: str) -> str:
    """Spark's text form of a double (NaN, Infinity) for values in [1e-3, 1e7) and zero."""
    return (
        f"CASE WHEN {x} IS NULL THEN NULL WHEN isnan({x}) THEN 'NaN' "
        f"WHEN {x} = 'inf'::DOUBLE THEN 'Infinity' WHEN {x} = '-inf'::DOUBLE THEN '-Infinity' "
        f"ELSE CAST({x} AS VARCHAR) END"
    )


_TYPED = r"""
trimmed AS (
  SELECT nullif(trim(timestamp, ' '), '') AS raw_timestamp,
         nullif(trim(turbine_id, ' '), '') AS raw_turbine_id,
         nullif(trim(wind_speed, ' '), '') AS raw_wind_speed,
         nullif(trim(wind_direction, ' '), '') AS raw_wind_direction,
         nullif(trim(power_output, ' '), '') AS raw_power_output,
         source_file
  FROM turbine_readings
),
typed AS (
  SELECT
    CASE WHEN regexp_full_match(raw_timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
         THEN try_strptime(raw_timestamp, '%Y-%m-%d %H:%M:%S') END AS timestamp,
    CASE WHEN regexp_full_match(raw_turbine_id, '[+-]?[0-9]+') THEN try_cast(raw_turbine_id AS INTEGER) END AS turbine_id,
    CASE WHEN regexp_full_match(raw_wind_speed, '[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|(?i:nan|inf|infinity))')
         THEN try_cast(raw_wind_speed AS DOUBLE) END AS wind_speed,
    CASE WHEN regexp_full_match(raw_wind_direction, '[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|(?i:nan|inf|infinity))')
         THEN try_cast(raw_wind_direction AS DOUBLE) END AS wind_direction,
    CASE WHEN regexp_full_match(raw_power_output, '[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|(?i:nan|inf|infinity))')
         THEN try_cast(raw_power_output AS DOUBLE) END AS power_output,
    raw_timestamp, raw_turbine_id, raw_wind_speed, raw_wind_direction, raw_power_output, source_file
  FROM trimmed
),
valid AS (
  SELECT * FROM typed WHERE timestamp IS NOT NULL AND turbine_id IS NOT NULL AND turbine_id > 0
)"""

_DEDUP = """,
ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY timestamp, turbine_id
    ORDER BY (CAST(wind_speed IS NOT NULL AS INT) + CAST(wind_direction IS NOT NULL AS INT)
              + CAST(power_output IS NOT NULL AS INT)) DESC,
             source_file ASC NULLS LAST,
             sha256(concat_ws('|', coalesce({speed_text}, '<null>'),
                                   coalesce({direction_text}, '<null>'),
                                   coalesce({power_text}, '<null>'),
                                   coalesce(source_file, '<null>'))) ASC,
             raw_timestamp ASC NULLS LAST, raw_turbine_id ASC NULLS LAST, raw_wind_speed ASC NULLS LAST,
             raw_wind_direction ASC NULLS LAST, raw_power_output ASC NULLS LAST) AS rn
  FROM {source}
),
deduped AS (SELECT * EXCLUDE (rn) FROM ranked WHERE rn = 1),
sanitized AS (
  SELECT timestamp, turbine_id,
    CASE WHEN wind_speed >= 0 AND wind_speed <= {max_speed} THEN wind_speed END AS wind_speed,
    CASE WHEN wind_direction >= 0 AND wind_direction < 360 THEN wind_direction END AS wind_direction,
    CASE WHEN power_output >= 0 AND power_output <= {rated} THEN power_output END AS power_output,
    source_file,
    raw_wind_speed IS NOT NULL AND NOT coalesce(wind_speed >= 0 AND wind_speed <= {max_speed}, false) AS wind_speed_was_outlier,
    raw_wind_direction IS NOT NULL AND NOT coalesce(wind_direction >= 0 AND wind_direction < 360, false) AS wind_direction_was_outlier,
    raw_power_output IS NOT NULL AND NOT coalesce(power_output >= 0 AND power_output <= {rated}, false) AS power_output_was_outlier
  FROM deduped
)"""

_GRID = """,
roster AS (SELECT DISTINCT turbine_id FROM valid),
bounds AS (SELECT {start} AS s, {end} AS e FROM (SELECT min(CAST(timestamp AS DATE)) AS lo, max(CAST(timestamp AS DATE)) AS hi FROM {source})),
days AS (SELECT CAST(unnest(generate_series(CAST(s AS TIMESTAMP), CAST(e AS TIMESTAMP), INTERVAL 1 DAY)) AS DATE) AS measurement_date FROM bounds WHERE s <= e),
grid AS (
  SELECT r.turbine_id, d.measurement_date, CAST(d.measurement_date AS TIMESTAMP) + to_hours(h.range) AS timestamp
  FROM roster r CROSS JOIN days d CROSS JOIN range(24) h
),
matched AS (
  SELECT s.*, CAST(s.timestamp AS DATE) AS measurement_date FROM sanitized s
  WHERE date_trunc('hour', s.timestamp) = s.timestamp
    AND CAST(s.timestamp AS DATE) BETWEEN (SELECT s FROM bounds) AND (SELECT e FROM bounds)
    AND s.turbine_id IN (SELECT turbine_id FROM roster)
),
gap_filled AS (
  SELECT g.timestamp, g.measurement_date, g.turbine_id, m.wind_speed, m.wind_direction, m.power_output,
         m.source_file, m.turbine_id IS NULL AS is_gap_filled,
         coalesce(m.wind_speed_was_outlier, false) AS wind_speed_was_outlier,
         coalesce(m.wind_direction_was_outlier, false) AS wind_direction_was_outlier,
         coalesce(m.power_output_was_outlier, false) AS power_output_was_outlier
  FROM grid g LEFT JOIN matched m ON g.turbine_id = m.turbine_id AND g.timestamp = m.timestamp
),
day_tier AS (
  SELECT turbine_id, measurement_date,
         quantile_disc(wind_speed, 0.5) AS d_speed, quantile_disc(power_output, 0.5) AS d_power,
         avg(sin(radians(wind_direction))) AS d_sin, avg(cos(radians(wind_direction))) AS d_cos
  FROM matched GROUP BY turbine_id, measurement_date
),
turbine_tier AS (
  SELECT turbine_id,
         quantile_disc(wind_speed, 0.5) AS t_speed, quantile_disc(power_output, 0.5) AS t_power,
         avg(sin(radians(wind_direction))) AS t_sin, avg(cos(radians(wind_direction))) AS t_cos
  FROM matched GROUP BY turbine_id
),
fleet_tier AS (
  SELECT quantile_disc(wind_speed, 0.5) AS f_speed, quantile_disc(power_output, 0.5) AS f_power,
         avg(sin(radians(wind_direction))) AS f_sin, avg(cos(radians(wind_direction))) AS f_cos
  FROM matched
),
cleaned AS (
  SELECT g.timestamp, g.measurement_date, g.turbine_id,
    coalesce(g.wind_speed, d.d_speed, t.t_speed, f.f_speed) AS wind_speed,
    coalesce(g.wind_direction,
             (degrees(atan2(d.d_sin, d.d_cos)) + 360) % 360,
             (degrees(atan2(t.t_sin, t.t_cos)) + 360) % 360,
             (degrees(atan2(f.f_sin, f.f_cos)) + 360) % 360) AS wind_direction,
    coalesce(g.power_output, d.d_power, t.t_power, f.f_power) AS power_output,
    g.source_file, g.is_gap_filled,
    g.wind_speed IS NULL AND coalesce(d.d_speed, t.t_speed, f.f_speed) IS NOT NULL AS wind_speed_was_imputed,
    g.wind_direction IS NULL AND coalesce(d.d_sin, t.t_sin, f.f_sin) IS NOT NULL AS wind_direction_was_imputed,
    g.power_output IS NULL AND coalesce(d.d_power, t.t_power, f.f_power) IS NOT NULL AS power_output_was_imputed,
    g.wind_speed_was_outlier, g.wind_direction_was_outlier, g.power_output_was_outlier
  FROM gap_filled g
  LEFT JOIN day_tier d ON g.turbine_id = d.turbine_id AND g.measurement_date = d.measurement_date
  LEFT JOIN turbine_tier t ON g.turbine_id = t.turbine_id
  CROSS JOIN fleet_tier f
),
summary AS (
  SELECT CAST(measurement_date AS TIMESTAMP) AS window_start,
         CAST(measurement_date AS TIMESTAMP) + INTERVAL 24 HOUR AS window_end,
         measurement_date, turbine_id,
         CAST(count(*) AS BIGINT) AS records_expected,
         CAST(count(*) FILTER (WHERE NOT is_gap_filled) AS BIGINT) AS records_observed,
         count(*) FILTER (WHERE NOT is_gap_filled) / count(*) AS data_completeness_ratio,
         CAST(count(power_output) AS BIGINT) AS power_measurements_available,
         CAST(count(*) FILTER (WHERE power_output_was_imputed) AS BIGINT) AS power_measurements_imputed,
         CAST(count(*) FILTER (WHERE power_output_was_outlier) AS BIGINT) AS power_outliers_cleaned,
         min(power_output) AS min_power_output_mw, max(power_output) AS max_power_output_mw,
         avg(power_output) AS avg_power_output_mw, stddev_samp(power_output) AS power_output_stddev_mw
  FROM cleaned GROUP BY turbine_id, measurement_date
),
baseline AS (
  SELECT measurement_date, CAST(count(avg_power_output_mw) AS BIGINT) AS turbines,
         avg(avg_power_output_mw) AS fleet_avg_power_output_mw,
         stddev_samp(avg_power_output_mw) AS fleet_stddev_power_output_mw
  FROM summary GROUP BY measurement_date
),
scored AS (
  SELECT s.measurement_date, s.window_start, s.window_end, s.turbine_id, s.records_expected, s.records_observed,
         s.data_completeness_ratio, s.power_measurements_available, s.power_measurements_imputed,
         s.power_outliers_cleaned, s.min_power_output_mw, s.max_power_output_mw, s.avg_power_output_mw,
         s.power_output_stddev_mw, b.fleet_avg_power_output_mw, b.fleet_stddev_power_output_mw,
         CASE WHEN b.fleet_stddev_power_output_mw > 0
              THEN (s.avg_power_output_mw - b.fleet_avg_power_output_mw) / b.fleet_stddev_power_output_mw END AS anomaly_z_score,
         b.fleet_avg_power_output_mw - {threshold} * b.fleet_stddev_power_output_mw AS lower_anomaly_bound_mw,
         b.fleet_avg_power_output_mw + {threshold} * b.fleet_stddev_power_output_mw AS upper_anomaly_bound_mw
  FROM summary s LEFT JOIN baseline b USING (measurement_date)
),
labelled AS (
  SELECT *, coalesce(abs(anomaly_z_score) > {threshold}, false) AS is_anomaly,
         CASE WHEN coalesce(abs(anomaly_z_score) > {threshold}, false) AND anomaly_z_score > 0 THEN 'HIGH'
              WHEN coalesce(abs(anomaly_z_score) > {threshold}, false) THEN 'LOW' ELSE 'NORMAL' END AS anomaly_direction
  FROM scored
)"""


def _run_ctes(start: str | None = None, end: str | None = None, max_speed: float = 60.0, rated: float = 5.0, threshold: float = 2.0) -> str:
    source = "valid"
    filtered = ""
    if start or end:
        conds = []
        if start:
            conds.append(f"CAST(timestamp AS DATE) >= DATE '{start}'")
        if end:
            conds.append(f"CAST(timestamp AS DATE) <= DATE '{end}'")
        filtered = f",\nin_range AS (SELECT * FROM valid WHERE {' AND '.join(conds)})"
        source = "in_range"
    lo = f"DATE '{start}'" if start else "lo"
    hi = f"DATE '{end}'" if end else "hi"
    return (
        "WITH " + _TYPED + filtered
        + _DEDUP.format(
            source=source,
            max_speed=float(max_speed),
            rated=float(rated),
            speed_text=_spark_text("wind_speed"),
            direction_text=_spark_text("wind_direction"),
            power_text=_spark_text("power_output"),
        )
        + _GRID.format(source=source, start=lo, end=hi, threshold=float(threshold))
    )


def with_run(select: str, **params) -> str:
    """A full statement: the job's CTE chain, then ``select``."""
    return _run_ctes(**params) + "\n" + select


TYPED_PARSE_SQL = with_run("SELECT * FROM typed")
VALID_READINGS_SQL = with_run("SELECT * FROM valid")
REJECTED_RECORDS_SQL = with_run(
    "SELECT *, concat_ws('; ', CASE WHEN timestamp IS NULL THEN 'invalid timestamp' END, "
    "CASE WHEN turbine_id IS NULL OR turbine_id <= 0 THEN 'invalid turbine_id' END) AS rejection_reason "
    "FROM typed WHERE NOT (timestamp IS NOT NULL AND turbine_id IS NOT NULL AND turbine_id > 0)"
)
DATE_RANGE_FILTER_SQL = with_run(
    "SELECT * FROM valid WHERE CAST(timestamp AS DATE) BETWEEN DATE '2025-04-01' AND DATE '2025-04-14'"
)
DEDUP_MOST_COMPLETE_SQL = with_run(
    "SELECT timestamp, turbine_id, wind_speed, wind_direction, power_output, source_file FROM deduped"
)
RANGE_SANITIZE_SQL = with_run("SELECT * FROM sanitized")
ENTITY_ROSTER_SQL = with_run("SELECT * FROM roster")
DATE_BOUNDS_SQL = with_run("SELECT s AS start_date, e AS end_date FROM bounds")
OFF_HOUR_READINGS_SQL = with_run(
    "SELECT timestamp, turbine_id, source_file FROM sanitized WHERE date_trunc('hour', timestamp) <> timestamp"
)
HOURLY_GRID_SQL = with_run("SELECT turbine_id, measurement_date, timestamp FROM grid")
GAP_FILL_SQL = with_run("SELECT * FROM gap_filled")
CLEANED_MEASUREMENTS_EXACT_SQL = with_run("SELECT * FROM cleaned")
DAILY_SUMMARY_SQL = with_run("SELECT * FROM summary")
TURBINE_DAILY_SUMMARY_SQL = with_run("SELECT * FROM labelled")
TURBINE_DAILY_ANOMALIES_SQL = with_run("SELECT * FROM labelled WHERE is_anomaly")
FLEET_DAILY_BASELINE_SQL = with_run("SELECT * FROM baseline")
DATE_LIMITED_RUN_SQL = with_run("SELECT * FROM labelled", start="2025-04-01", end="2025-04-14")
RUN_REPORT_SQL = with_run(
    "SELECT 'cleaned_measurements' AS dataset, CAST(count(*) AS BIGINT) AS rows FROM cleaned "
    "UNION ALL SELECT 'turbine_daily_summary', CAST(count(*) AS BIGINT) FROM labelled "
    "UNION ALL SELECT 'turbine_daily_anomalies', CAST(count(*) AS BIGINT) FROM labelled WHERE is_anomaly "
    "UNION ALL SELECT 'rejected_records', CAST(count(*) AS BIGINT) FROM typed "
    "WHERE NOT (timestamp IS NOT NULL AND turbine_id IS NOT NULL AND turbine_id > 0)"
)
TIERED_MEDIANS_SQL = with_run(
    "SELECT 'turbine_day' AS tier, g.turbine_id, g.measurement_date, d.d_speed AS wind_speed_median, "
    "d.d_power AS power_output_median FROM (SELECT DISTINCT turbine_id, measurement_date FROM grid) g "
    "LEFT JOIN day_tier d USING (turbine_id, measurement_date) "
    "UNION ALL SELECT 'turbine', r.turbine_id, NULL, t.t_speed, t.t_power FROM roster r LEFT JOIN turbine_tier t USING (turbine_id) "
    "UNION ALL SELECT 'fleet', NULL, NULL, f_speed, f_power FROM fleet_tier"
)
TIERED_CIRCULAR_MEANS_SQL = with_run(
    "SELECT 'turbine_day' AS tier, g.turbine_id, g.measurement_date, "
    "(degrees(atan2(d.d_sin, d.d_cos)) + 360) % 360 AS wind_direction_mean "
    "FROM (SELECT DISTINCT turbine_id, measurement_date FROM grid) g LEFT JOIN day_tier d USING (turbine_id, measurement_date) "
    "UNION ALL SELECT 'turbine', r.turbine_id, NULL, (degrees(atan2(t.t_sin, t.t_cos)) + 360) % 360 "
    "FROM roster r LEFT JOIN turbine_tier t USING (turbine_id) "
    "UNION ALL SELECT 'fleet', NULL, NULL, (degrees(atan2(f_sin, f_cos)) + 360) % 360 FROM fleet_tier"
)

# Analytics over the default run's results.
HOURLY_FLEET_POWER_SQL = with_run(
    "SELECT timestamp, CAST(count(*) AS BIGINT) AS turbines, CAST(count(*) FILTER (WHERE NOT is_gap_filled) AS BIGINT) AS reporting, "
    "sum(power_output) AS total_power_mw FROM cleaned GROUP BY timestamp"
)
FLEET_DAILY_QUALITY_SQL = with_run(
    "SELECT measurement_date, CAST(count(*) AS BIGINT) AS turbines, CAST(sum(records_expected) AS BIGINT) AS records_expected, "
    "CAST(sum(records_observed) AS BIGINT) AS records_observed, "
    "CAST(sum(power_measurements_imputed) AS BIGINT) AS power_measurements_imputed, "
    "CAST(sum(power_outliers_cleaned) AS BIGINT) AS power_outliers_cleaned, "
    "sum(records_observed) / sum(records_expected) AS data_completeness_ratio FROM summary GROUP BY ROLLUP (measurement_date)"
)
THRESHOLD_SENSITIVITY_SQL = with_run(
    "SELECT t.threshold, CAST(count(*) FILTER (WHERE anomaly_z_score > t.threshold) AS BIGINT) AS high, "
    "CAST(count(*) FILTER (WHERE anomaly_z_score < -t.threshold) AS BIGINT) AS low, "
    "CAST(count(*) FILTER (WHERE anomaly_z_score > t.threshold) + count(*) FILTER (WHERE anomaly_z_score < -t.threshold) AS BIGINT) AS total "
    "FROM labelled CROSS JOIN (VALUES (1.5), (2.0), (2.5), (3.0)) t(threshold) GROUP BY t.threshold"
)
SITE_DAILY_ENERGY_SQL = with_run(
    "SELECT r.site_code, c.measurement_date, CAST(count(DISTINCT c.turbine_id) AS BIGINT) AS turbines, "
    "sum(c.power_output) AS energy_mwh, CAST(count(*) FILTER (WHERE c.power_output_was_imputed) AS BIGINT) AS imputed_hours "
    "FROM cleaned c JOIN turbine_registry r ON CAST(c.turbine_id AS BIGINT) = r.turbine_id GROUP BY r.site_code, c.measurement_date"
)
CAPACITY_FACTOR_DAILY_SQL = with_run(
    "SELECT s.measurement_date, s.turbine_id, r.rated_power_mw, s.avg_power_output_mw / r.rated_power_mw AS capacity_factor "
    "FROM summary s JOIN turbine_registry r ON CAST(s.turbine_id AS BIGINT) = r.turbine_id WHERE r.rated_power_mw IS NOT NULL"
)
POWER_CURVE_BINS_SQL = with_run(
    "SELECT upper(regexp_replace(r.model, '[ -]', '', 'g')) AS model_key, floor(c.wind_speed / 0.5) * 0.5 AS bin_start, "
    "CAST(count(*) AS BIGINT) AS hours, avg(c.power_output) AS mean_power_mw "
    "FROM cleaned c JOIN turbine_registry r ON CAST(c.turbine_id AS BIGINT) = r.turbine_id "
    "WHERE NOT c.is_gap_filled AND NOT c.wind_speed_was_imputed AND NOT c.wind_speed_was_outlier "
    "AND NOT c.power_output_was_imputed AND NOT c.power_output_was_outlier "
    "AND c.wind_speed IS NOT NULL AND c.power_output IS NOT NULL GROUP BY 1, 2"
)
WIND_ROSE_SQL = with_run(
    "SELECT site_code, sector, hours, hours / sum(hours) OVER (PARTITION BY site_code) AS share FROM ("
    "SELECT r.site_code, CAST(floor(c.wind_direction / 30.0) AS INTEGER) AS sector, CAST(count(*) AS BIGINT) AS hours "
    "FROM cleaned c JOIN turbine_registry r ON CAST(c.turbine_id AS BIGINT) = r.turbine_id "
    "WHERE NOT c.is_gap_filled AND NOT c.wind_direction_was_imputed AND NOT c.wind_direction_was_outlier "
    "AND c.wind_direction IS NOT NULL GROUP BY 1, 2)"
)
TOP_UNDERPERFORMERS_SQL = with_run(
    "SELECT measurement_date, rank, turbine_id, anomaly_z_score FROM ("
    "SELECT measurement_date, CAST(row_number() OVER (PARTITION BY measurement_date ORDER BY anomaly_z_score, turbine_id) AS INTEGER) AS rank, "
    "turbine_id, anomaly_z_score FROM labelled WHERE anomaly_z_score IS NOT NULL) WHERE rank <= 5"
)
GAP_EPISODES_SQL = with_run(
    "SELECT turbine_id, min(timestamp) AS gap_start, max(timestamp) AS gap_end, CAST(count(*) AS BIGINT) AS hours FROM ("
    "SELECT turbine_id, timestamp, CAST(floor(epoch(timestamp) / 3600) AS BIGINT) "
    "- row_number() OVER (PARTITION BY turbine_id ORDER BY timestamp) AS run FROM cleaned WHERE is_gap_filled) "
    "GROUP BY turbine_id, run"
)
MONTHLY_AVAILABILITY_SQL = with_run(
    "SELECT turbine_id, month, CAST(count(*) AS BIGINT) AS expected_hours, "
    "CAST(count(*) FILTER (WHERE NOT is_gap_filled) AS BIGINT) AS observed_hours, "
    "count(*) FILTER (WHERE NOT is_gap_filled) / count(*) AS availability "
    "FROM (SELECT *, CAST(date_trunc('month', measurement_date) AS DATE) AS month FROM cleaned) GROUP BY ROLLUP (month, turbine_id)"
)
DUPLICATE_CONFLICTS_SQL = with_run(
    "SELECT timestamp, turbine_id, CAST(count(*) AS BIGINT) AS rows, CAST(count(DISTINCT source_file) AS BIGINT) AS files, "
    "coalesce(min(wind_speed) <> max(wind_speed), false) OR coalesce(min(wind_direction) <> max(wind_direction), false) "
    "OR coalesce(min(power_output) <> max(power_output), false) AS conflicting "
    "FROM valid GROUP BY timestamp, turbine_id HAVING count(*) >= 2"
)
ROSTER_RECONCILIATION_SQL = with_run(
    "SELECT coalesce(r.turbine_id, v.turbine_id) AS turbine_id, r.turbine_id IS NOT NULL AS in_registry, "
    "v.turbine_id IS NOT NULL AS in_readings, CAST(coalesce(v.n, 0) AS BIGINT) AS valid_rows "
    "FROM (SELECT DISTINCT turbine_id FROM turbine_registry) r FULL OUTER JOIN "
    "(SELECT CAST(turbine_id AS BIGINT) AS turbine_id, count(*) AS n FROM valid GROUP BY 1) v ON r.turbine_id = v.turbine_id"
)
MANIFEST_RECONCILIATION_SQL = with_run(
    "SELECT coalesce(t.source_file, d.source_file) AS source_file, t.source_file IS NOT NULL AS in_readings, "
    "d.source_file IS NOT NULL AS in_manifest, CAST(coalesce(t.n, 0) AS BIGINT) AS readings_rows "
    "FROM (SELECT source_file, count(*) AS n FROM turbine_readings GROUP BY 1) t FULL OUTER JOIN "
    "(SELECT DISTINCT source_file FROM file_deliveries) d ON t.source_file = d.source_file "
    "WHERE (t.source_file IS NULL) <> (d.source_file IS NULL)"
)
FILE_QUALITY_REPORT_SQL = with_run(
    "SELECT source_file, CAST(count(*) AS BIGINT) AS lines, CAST(count(*) FILTER (WHERE NOT ok) AS BIGINT) AS rejected, "
    "CAST(count(*) FILTER (WHERE ok) AS BIGINT) AS valid, "
    "CAST(count(*) FILTER (WHERE ok AND date_trunc('hour', timestamp) <> timestamp) AS BIGINT) AS off_hour, "
    "CAST(count(*) FILTER (WHERE ok AND raw_wind_speed IS NOT NULL AND NOT coalesce(wind_speed >= 0 AND wind_speed <= 60, false)) AS BIGINT) AS speed_outliers, "
    "CAST(count(*) FILTER (WHERE ok AND raw_wind_direction IS NOT NULL AND NOT coalesce(wind_direction >= 0 AND wind_direction < 360, false)) AS BIGINT) AS direction_outliers, "
    "CAST(count(*) FILTER (WHERE ok AND raw_power_output IS NOT NULL AND NOT coalesce(power_output >= 0 AND power_output <= 5, false)) AS BIGINT) AS power_outliers "
    "FROM (SELECT *, coalesce(timestamp IS NOT NULL AND turbine_id IS NOT NULL AND turbine_id > 0, false) AS ok FROM typed) GROUP BY source_file"
)
ANOMALY_STREAKS_SQL = with_run(
    "SELECT turbine_id, anomaly_direction, min(measurement_date) AS first_date, max(measurement_date) AS last_date, "
    "CAST(count(*) AS BIGINT) AS days FROM ("
    "SELECT turbine_id, anomaly_direction, measurement_date, measurement_date - CAST(row_number() OVER "
    "(PARTITION BY turbine_id, anomaly_direction ORDER BY measurement_date) AS INTEGER) AS run FROM labelled WHERE is_anomaly) "
    "GROUP BY turbine_id, anomaly_direction, run"
)
KEY_COLLISIONS_SQL = with_run(
    "SELECT turbine_id, CAST(count(*) AS BIGINT) AS hours, CAST(count(*) FILTER (WHERE collides) AS BIGINT) AS colliding_hours FROM ("
    "SELECT turbine_id, timestamp, bool_or(differs) AS collides FROM ("
    "SELECT turbine_id, timestamp, source_file, coalesce(min(wind_speed) <> max(wind_speed), false) "
    "OR coalesce(min(wind_direction) <> max(wind_direction), false) OR coalesce(min(power_output) <> max(power_output), false) AS differs "
    "FROM valid GROUP BY turbine_id, timestamp, source_file) GROUP BY turbine_id, timestamp) GROUP BY turbine_id"
)
SITE_PEER_ZSCORE_SQL = with_run(
    "SELECT measurement_date, turbine_id, site_code, avg_power_output_mw, site_avg_mw, site_stddev_mw, z, "
    "coalesce(abs(z) > 2.0, false) AS is_anomaly FROM ("
    "SELECT *, CASE WHEN site_stddev_mw > 0 THEN (avg_power_output_mw - site_avg_mw) / site_stddev_mw END AS z FROM ("
    "SELECT s.measurement_date, s.turbine_id, r.site_code, s.avg_power_output_mw, "
    "avg(s.avg_power_output_mw) OVER (PARTITION BY r.site_code, s.measurement_date) AS site_avg_mw, "
    "stddev_samp(s.avg_power_output_mw) OVER (PARTITION BY r.site_code, s.measurement_date) AS site_stddev_mw "
    "FROM summary s JOIN turbine_registry r ON CAST(s.turbine_id AS BIGINT) = r.turbine_id))"
)

DEFAULT_ID_ENERGY_SQL = with_run("""
SELECT site_code, measurement_date, CAST(sum(lines) AS BIGINT) AS readings, max(lines) AS controllers, sum(power) AS energy_mwh FROM (
  SELECT site_code, CAST(timestamp AS DATE) AS measurement_date, count(*) AS lines, sum(power_output) AS power FROM (
    SELECT DISTINCT site_code, timestamp, wind_speed + 0.0 AS wind_speed, wind_direction + 0.0 AS wind_direction, power_output + 0.0 AS power_output
    FROM valid LEFT JOIN (SELECT source_file, min(site_code) AS site_code FROM file_deliveries GROUP BY source_file) USING (source_file)
    WHERE turbine_id = 1 AND date_trunc('hour', timestamp) = timestamp AND power_output BETWEEN 0 AND 5
  ) GROUP BY site_code, timestamp
) GROUP BY site_code, measurement_date
""")

# Readings within each registered turbine's own limits, and the power expected of its model at that wind.
_OBSERVED = """,
registered AS (
  SELECT turbine_id, site_code, upper(regexp_replace(model, '[ -]', '', 'g')) AS model_key, rated_power_mw, max_wind_speed_mps
  FROM turbine_registry
),
limited AS (
  SELECT d.turbine_id, timestamp, site_code, model_key,
    CASE WHEN wind_speed >= 0 AND wind_speed <= coalesce(max_wind_speed_mps, 60) THEN wind_speed END AS wind_speed,
    CASE WHEN wind_direction >= 0 AND wind_direction < 360 THEN wind_direction END AS wind_direction,
    CASE WHEN power_output >= 0 AND power_output <= coalesce(rated_power_mw, 5) THEN power_output END AS power_output
  FROM deduped d LEFT JOIN registered r ON d.turbine_id = r.turbine_id
),
observed AS (
  SELECT *, floor(wind_speed / 0.5) * 0.5 AS bin_start FROM limited
  WHERE site_code IS NOT NULL AND date_trunc('hour', timestamp) = timestamp AND wind_speed IS NOT NULL AND power_output IS NOT NULL
),
curve AS (SELECT model_key, bin_start, quantile_disc(power_output, 0.5) AS expected FROM observed GROUP BY model_key, bin_start)
"""
LOST_ENERGY_SQL = with_run(
    _OBSERVED
    + """,
wind AS (SELECT site_code, timestamp, quantile_disc(wind_speed, 0.5) AS wind_speed FROM observed GROUP BY site_code, timestamp),
entries AS (
  SELECT site_code, timestamp, power_output AS produced,
    CASE WHEN expected >= 0.5 AND power_output < expected / 2 THEN expected - power_output END AS shortfall, 0 AS silent, 0 AS unknown, NULL AS missed
  FROM observed JOIN curve USING (model_key, bin_start)
  UNION ALL
  SELECT r.site_code, g.timestamp, NULL, NULL, 1, CAST(expected IS NULL AS INT), expected
  FROM gap_filled g JOIN registered r ON g.turbine_id = r.turbine_id
  LEFT JOIN wind w ON r.site_code = w.site_code AND g.timestamp = w.timestamp
  LEFT JOIN curve c ON r.model_key = c.model_key AND floor(w.wind_speed / 0.5) * 0.5 = c.bin_start
  WHERE g.is_gap_filled
)
SELECT site_code, CAST(date_trunc('month', timestamp) AS DATE) AS month, coalesce(sum(produced), 0) AS produced_mwh, coalesce(sum(shortfall), 0) AS shortfall_mwh,
  CAST(sum(silent) AS BIGINT) AS silent_hours, CAST(sum(unknown) AS BIGINT) AS unknown_hours, coalesce(sum(missed), 0) AS silent_mwh
FROM entries GROUP BY 1, 2
"""
)
