"""Run parameters of the cleaning and scoring job, checked before any data is read."""

from __future__ import annotations

import math
import re
from dataclasses import dataclass
from datetime import date

# Defaults of a run: fleet-wide physical limits, anomaly threshold and target database.
DEFAULT_MAX_WIND_SPEED_MPS = 60.0
DEFAULT_RATED_POWER_MW = 5.0
DEFAULT_ANOMALY_THRESHOLD = 2.0
DEFAULT_DATABASE = "wind_energy"

# Database and table names must be plain unquoted SQL identifiers.
SAFE_IDENTIFIER = re.compile(r"[A-Za-z_][A-Za-z0-9_]*")
# A bound is exactly a four-digit year, two-digit month and two-digit day.
ISO_DATE = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2}")


def check_identifier(name: str, what: str = "database") -> str:
    """Return ``name`` if it is a safe unquoted identifier, else raise ``ValueError``."""
    if not isinstance(name, str) or not SAFE_IDENTIFIER.fullmatch(name):
        raise ValueError(f"{what} must be a valid unquoted SQL identifier")
    return name


def parse_iso_date(text: str | date | None, what: str) -> date | None:
    """Parse an inclusive bound; ``None`` or an empty string means unset."""
    if text is None or isinstance(text, date):
        return text
    if text == "":
        return None
    if not ISO_DATE.fullmatch(text):
        raise ValueError(f"invalid {what}")
    try:
        return date.fromisoformat(text)
    except ValueError as exc:
        raise ValueError(f"invalid {what}") from exc


@dataclass(frozen=True)
class RunConfig:
    """Parameters of one run.

    ``start_date`` and ``end_date`` are inclusive UTC calendar dates, given as
    ``date`` objects or ``yyyy-MM-dd`` text; either may be unset. The limits apply
    to the whole fleet unless per-turbine limits are supplied to the sanitizer.
    """

    max_wind_speed_mps: float = DEFAULT_MAX_WIND_SPEED_MPS
    rated_power_mw: float = DEFAULT_RATED_POWER_MW
    anomaly_threshold: float = DEFAULT_ANOMALY_THRESHOLD
    start_date: date | str | None = None
    end_date: date | str | None = None

    def __post_init__(self) -> None:
        for name, message in (
            ("max_wind_speed_mps", "max_wind_speed_mps must be greater than zero"),
            ("rated_power_mw", "rated_power_mw must be greater than zero"),
            ("anomaly_threshold", "anomaly_stddev_threshold must be greater than zero"),
        ):
            value = getattr(self, name)
            if value is None or math.isnan(value) or value <= 0:
                raise ValueError(message)
        start = parse_iso_date(self.start_date, "start_date")
        end = parse_iso_date(self.end_date, "end_date")
        if start and end and start > end:
            raise ValueError("start_date must not be later than end_date")
        object.__setattr__(self, "start_date", start)
        object.__setattr__(self, "end_date", end)
