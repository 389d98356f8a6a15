"""Publishing jobs over a folder of tables, each taking ``(spark, folder)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gustline.config import DEFAULT_DATABASE, RunConfig
from gustline.operators.ingest import RAW_FIELDS
from gustline.operators.scoring import SCORED_COLUMNS
from gustline.plans.job import clean_and_score
from gustline.plans.stages import APRIL_END, APRIL_START, default_run, raw_readings
from gustline.sources.warehouse import SCORED_TABLE, TableStore, publish_results


def readings_as_raw(spark: SparkSession, folder: str) -> DataFrame:
    """The readings with exactly the raw schema: five strings plus ``source_file``."""
    raw = raw_readings(spark, folder)
    return raw.select(*(raw[c].cast("string").alias(c) for c in (*RAW_FIELDS, "source_file")))


def publish_turbine_tables(spark: SparkSession, folder: str, database: str = DEFAULT_DATABASE) -> DataFrame:
    """Run the default job and replace the four result tables of ``database``."""
    return publish_results(TableStore(spark, database), clean_and_score(readings_as_raw(spark, folder), RunConfig()))


def partition_replace_run(spark: SparkSession, folder: str, database: str = DEFAULT_DATABASE) -> DataFrame:
    """Publish the default run's turbine-days, then restate 1-14 April only, keeping every other date."""
    store = TableStore(spark, database)
    publish_results(store, clean_and_score(readings_as_raw(spark, folder), RunConfig()))
    limited = default_run(spark, folder, RunConfig(start_date=APRIL_START, end_date=APRIL_END))
    store.replace_partitions(limited.scored, SCORED_TABLE)
    return store.table(SCORED_TABLE).select(*SCORED_COLUMNS)
