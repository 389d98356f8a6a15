"""Column expressions shared by the operators. All are Spark built-ins, evaluated in the JVM."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# The three measures of a reading, in their fixed order.
MEASURES = ("wind_speed", "wind_direction", "power_output")
# Measures whose fallback is a median; direction uses a circular mean instead.
LINEAR_MEASURES = ("wind_speed", "power_output")

# A turbine id is a base-10 integer with an optional sign and nothing else.
INTEGER_TEXT = r"^[+-]?[0-9]+\z"
# A measure is decimal or exponent notation, or NaN / Infinity / inf in any case.
DOUBLE_TEXT = r"^[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|(?i:nan|inf|infinity))\z"

TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss"


def blank_to_null(column: str | Column) -> Column:
    """Trim leading and trailing spaces (tabs stay) and turn an empty result into NULL."""
    return F.nullif(F.trim(F.col(column) if isinstance(column, str) else column), F.lit(""))


def parse_timestamp(text: Column) -> Column:
    """Strict ``yyyy-MM-dd HH:mm:ss`` with two-digit fields, else NULL; session time zone."""
    return F.try_to_timestamp(text, F.lit(TIMESTAMP_FORMAT))


def parse_int(text: Column) -> Column:
    """A base-10 32-bit integer with optional sign, else NULL (``1.0``, ``1e6`` are NULL)."""
    return F.when(text.rlike(INTEGER_TEXT), text.try_cast("int"))


def parse_double(text: Column) -> Column:
    """A double in decimal or exponent form, or NaN / Infinity; words and commas give NULL."""
    return F.when(text.rlike(DOUBLE_TEXT), text.try_cast("double"))


def count_present(*columns: str) -> Column:
    """Number of non-NULL values among ``columns`` (NaN counts as present)."""
    return reduce(lambda a, b: a + b, [F.col(c).isNotNull().cast("int") for c in columns])


def reading_fingerprint() -> Column:
    """SHA-256 hex of ``speed|direction|power|source_file``; doubles in Spark's text form.

    Spark writes doubles in shortest round-trip form with at least one decimal, in
    exponent form below 1e-3 or from 1e7; NULL is written ``<null>``.
    """
    parts = [F.coalesce(F.col(c).cast("string"), F.lit("<null>")) for c in (*MEASURES, "source_file")]
    return F.sha2(F.concat_ws("|", *parts), 256)


def on_the_hour(ts: Column) -> Column:
    """True when a timestamp has zero minutes and seconds (and no fraction)."""
    return F.date_trunc("hour", ts) == ts


def circular_mean_degrees(mean_sin: Column, mean_cos: Column) -> Column:
    """Angle in [0, 360) of the point (mean cosine, mean sine); NULL without a direction."""
    angle = F.pmod(F.degrees(F.atan2(mean_sin, mean_cos)) + F.lit(360.0), F.lit(360.0))
    return F.when(mean_sin.isNotNull() & mean_cos.isNotNull(), angle)


def sin_deg(column: str) -> Column:
    return F.sin(F.radians(F.col(column)))


def cos_deg(column: str) -> Column:
    return F.cos(F.radians(F.col(column)))


def day_start(date_col: Column) -> Column:
    """Midnight, in the session time zone, of a date."""
    return date_col.cast("timestamp")


def lower_median(column: str) -> Column:
    """Exact lower median of a column: the value at rank ceil(n/2) among its non-NULL values."""
    return F.expr(f"percentile_disc(0.5) WITHIN GROUP (ORDER BY `{column}`)")


def approx_lower_median(column: str, accuracy: int = 100_000) -> Column:
    """Mergeable-sketch median: exact up to 10,000 values, rank error below n / 10,000 beyond."""
    return F.percentile_approx(column, 0.5, accuracy)
