"""Order-insensitive comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime

import duckdb
import numpy as np
import pandas as pd

TABLES = ("turbine_readings", "turbine_registry", "file_deliveries", "wind_sites", "run_requests")


def duck_connection(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.sql("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.sql(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con


def _micros(value):
    """Dates and timestamps as microseconds since the epoch, so both engines' types compare."""
    if isinstance(value, (datetime.date, pd.Timestamp)):
        stamp = pd.Timestamp(value)
        if stamp.tzinfo is not None:
            stamp = stamp.tz_convert("UTC").tz_localize(None)
        return int(stamp.value // 1000)
    return value


def _normalise(frame: pd.DataFrame) -> pd.DataFrame:
    out = frame.copy()
    for col in out.columns:
        series = out[col]
        if pd.api.types.is_datetime64_any_dtype(series):
            if getattr(series.dt, "tz", None) is not None:
                series = series.dt.tz_convert("UTC").dt.tz_localize(None)
            out[col] = series.astype("datetime64[us]").astype("int64").where(series.notna(), None)
        elif series.dtype == object:
            out[col] = series.map(_micros)
    return out


def assert_same_rows(spark_df, expected: pd.DataFrame, rel_tol: float = 1e-9, abs_tol: float = 1e-9) -> None:
    """Both results hold the same rows, doubles equal within tolerance (NaN equals NaN)."""
    got = _normalise(spark_df.toPandas())
    want = _normalise(expected)
    assert list(got.columns) == list(want.columns), (list(got.columns), list(want.columns))
    assert len(got) == len(want), (len(got), len(want))
    floats = [c for c in got.columns if pd.api.types.is_float_dtype(got[c]) or pd.api.types.is_float_dtype(want[c])]
    others = [c for c in got.columns if c not in floats]

    def order(frame: pd.DataFrame) -> pd.DataFrame:
        keyed = pd.DataFrame(index=frame.index)
        for c in frame.columns:
            values = pd.to_numeric(frame[c], errors="coerce").round(6) if c in floats else frame[c]
            keyed[c] = values.astype(object).where(values.notna(), None).map(lambda v: "\uffff" if v is None else str(v))
        return frame.loc[keyed.sort_values(list(frame.columns), kind="stable").index].reset_index(drop=True)

    got, want = order(got), order(want)
    for c in others:
        a = got[c].astype(object).where(got[c].notna(), None).tolist()
        b = want[c].astype(object).where(want[c].notna(), None).tolist()
        mismatch = [i for i, (x, y) in enumerate(zip(a, b)) if not (x == y or (x is None and y is None) or str(x) == str(y))]
        assert not mismatch, f"column {c}: first differences at {mismatch[:5]}: {[(a[i], b[i]) for i in mismatch[:5]]}"
    for c in floats:
        a = pd.to_numeric(got[c], errors="coerce").to_numpy(dtype=float)
        b = pd.to_numeric(want[c], errors="coerce").to_numpy(dtype=float)
        same = np.isclose(a, b, rtol=rel_tol, atol=abs_tol, equal_nan=True) | (np.isinf(a) & (a == b))
        bad = np.where(~same)[0]
        assert len(bad) == 0, f"column {c}: {len(bad)} differences, e.g. {[(a[i], b[i]) for i in bad[:5]]}"
