"""Cleaning, imputation and peer scoring of hourly wind-turbine telemetry on Spark."""

from gustline.config import RunConfig
from gustline.plans.job import JobResult, clean_and_score

__all__ = ["JobResult", "RunConfig", "clean_and_score"]
