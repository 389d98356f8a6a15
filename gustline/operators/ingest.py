"""Typed parsing, the reject split and the date-range filter.

All three are narrow transformations: no shuffle, and filters on the parsed timestamp
are plain range predicates that Spark can push into a typed scan.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gustline.functions.columns import (
    MEASURES,
    blank_to_null,
    parse_double,
    parse_int,
    parse_timestamp,
)

RAW_FIELDS = ("timestamp", "turbine_id", *MEASURES)
TYPED_COLUMNS = (
    "timestamp",
    "turbine_id",
    *MEASURES,
    *(f"raw_{name}" for name in RAW_FIELDS),
    "source_file",
)
REASON_TIMESTAMP = "invalid timestamp"
REASON_TURBINE = "invalid turbine_id"


def typed_parse(raw: DataFrame) -> DataFrame:
    """Parse raw text into typed columns and keep the trimmed text as ``raw_<field>``.

    Each field is trimmed of spaces (tabs stay) and blank text becomes NULL. The
    timestamp is read strictly as ``yyyy-MM-dd HH:mm:ss`` in the session time zone,
    the turbine id as a 32-bit integer and the measures as doubles; text that does
    not parse becomes NULL, so missing and garbage values stay distinguishable.
    """
    trimmed = {name: blank_to_null(name) for name in RAW_FIELDS}
    return raw.select(
        parse_timestamp(trimmed["timestamp"]).alias("timestamp"),
        parse_int(trimmed["turbine_id"]).alias("turbine_id"),
        *(parse_double(trimmed[m]).alias(m) for m in MEASURES),
        *(trimmed[name].alias(f"raw_{name}") for name in RAW_FIELDS),
        F.col("source_file"),
    )


def _valid_key():
    return F.col("timestamp").isNotNull() & F.col("turbine_id").isNotNull() & (F.col("turbine_id") > 0)


def rejection_reason():
    """``invalid timestamp``, ``invalid turbine_id`` or both joined by ``"; "``; empty when valid."""
    return F.concat_ws(
        "; ",
        F.when(F.col("timestamp").isNull(), F.lit(REASON_TIMESTAMP)),
        F.when(F.col("turbine_id").isNull() | (F.col("turbine_id") <= 0), F.lit(REASON_TURBINE)),
    )


def valid_readings(typed: DataFrame) -> DataFrame:
    """Rows whose timestamp and positive turbine id were recovered; measures may be anything."""
    return typed.filter(_valid_key())


def rejected_records(typed: DataFrame) -> DataFrame:
    """Rows with an unusable key plus ``rejection_reason``; complement of :func:`valid_readings`."""
    return typed.filter(~F.coalesce(_valid_key(), F.lit(False))).withColumn(
        "rejection_reason", rejection_reason()
    )


def split_rejected(typed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Both sides of the reject split: ``(valid, rejected)``."""
    return valid_readings(typed), rejected_records(typed)


def day_bounds(start: date | None, end: date | None):
    """Half-open timestamp bounds ``[start 00:00, end + 1 day 00:00)`` of inclusive dates.

    Midnights are taken in the session time zone, like ``to_date``; constant-folded.
    """
    lower = F.lit(start).cast("timestamp") if start else None
    upper = F.lit(end + timedelta(days=1)).cast("timestamp") if end else None
    return lower, upper


def date_range_filter(readings: DataFrame, start: date | None, end: date | None) -> DataFrame:
    """Keep readings whose calendar date lies in ``[start, end]``; an unset bound is open.

    The bounds become timestamp range predicates (``>=`` midnight of the start,
    ``<`` midnight after the end), which a typed source can push down.
    """
    lower, upper = day_bounds(start, end)
    out = readings
    if lower is not None:
        out = out.filter(F.col("timestamp") >= lower)
    if upper is not None:
        out = out.filter(F.col("timestamp") < upper)
    return out
