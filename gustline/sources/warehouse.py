"""Publishing results as Parquet tables in a database of the session catalog.

Every write goes to a new folder of its own, and the catalog's table is then replaced by one that lies
there. Runs that overlap never touch each other's files, queries already running finish on the files they
began with, and what a stopped run left behind is never read. Only the names change hands: no file
of an earlier run is deleted. Partitioned tables are rebalanced by date before writing, so each
date gets a few files of the advisory size rather than one file per task and date.
"""

from __future__ import annotations

import uuid
from dataclasses import replace

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gustline.config import DEFAULT_DATABASE, check_identifier
from gustline.operators.scoring import anomalies_only
from gustline.plans.job import JobResult

PARTITION_COLUMN = "measurement_date"
CLEANED_TABLE = "cleaned_measurements"
SCORED_TABLE = "turbine_daily_summary"
ANOMALIES_TABLE = "turbine_daily_anomalies"
REJECTED_TABLE = "rejected_records"
PUBLISHED_TABLES = (CLEANED_TABLE, SCORED_TABLE, ANOMALIES_TABLE, REJECTED_TABLE)


class TableStore:
    """Parquet tables of one database; names must be plain unquoted identifiers."""

    def __init__(self, spark: SparkSession, database: str = DEFAULT_DATABASE) -> None:
        self.spark = spark
        self.database = check_identifier(database, "database")
        self.written: dict[str, DataFrame] = {}

    def qualified(self, table: str) -> str:
        return f"{self.database}.{check_identifier(table, 'table')}"

    def initialise(self) -> None:
        """Create the database when missing."""
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {self.database}")

    def new_folder(self, table: str) -> str:
        """A folder that no other run writes to."""
        root = self.spark.catalog.getDatabase(self.database).locationUri.rstrip("/")
        return f"{root}/_runs/{check_identifier(table, 'table')}/{uuid.uuid4().hex}"

    def replace(self, frame: DataFrame, table: str, partitioned: bool = True) -> None:
        """Replace the whole table, partitioned by date when asked and possible."""
        by_date = partitioned and PARTITION_COLUMN in frame.columns
        folder = self.new_folder(table)
        write_parquet(frame, folder, by_date)
        self.point(table, folder, frame.schema, by_date)
        self.written[table] = self.spark.read.schema(frame.schema).parquet(folder)

    def replace_bucketed(self, frame: DataFrame, table: str, key: str, buckets: int) -> None:
        """Replace the whole table by one that keeps rows with the same ``key`` together.

        Tables with the same number of buckets are joined and grouped by that key without a shuffle.
        Rows are dealt out before writing, so each bucket is one file.
        """
        fresh = f"{table}_{uuid.uuid4().hex}"
        writer = frame.repartition(buckets, key).write.bucketBy(buckets, key).sortBy(key)
        writer.format("parquet").option("path", self.new_folder(table)).saveAsTable(self.qualified(fresh))
        self._rename(fresh, table)

    def point(self, table: str, folder: str, schema: StructType, by_date: bool) -> None:
        """Make ``table`` the Parquet files in ``folder``, in place of what had that name."""
        fresh = f"{table}_{uuid.uuid4().hex}"
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema)
        partitions = f"PARTITIONED BY ({PARTITION_COLUMN})" if by_date else ""
        self.spark.sql(f"CREATE TABLE {self.qualified(fresh)} ({columns}) USING parquet {partitions} LOCATION '{folder}'")
        if by_date:
            self.spark.sql(f"ALTER TABLE {self.qualified(fresh)} RECOVER PARTITIONS")
        self._rename(fresh, table)

    def _rename(self, fresh: str, table: str) -> None:
        """Give a complete new table its name, so that no reader ever sees it half done.

        The table that had the name only leaves the catalog, except a managed one, whose files would go with
        it: that stays as ``<table>_before_<id>`` for its owner to drop.
        """
        new, name, catalog = self.qualified(fresh), self.qualified(table), self.spark.catalog
        while True:  # another run may take the name between the two steps
            try:
                if catalog.tableExists(name):
                    kind = catalog.getTable(name).tableType
                    if kind == "MANAGED":
                        self.spark.sql(f"ALTER TABLE {name} RENAME TO {self.qualified(f'{table}_before_{uuid.uuid4().hex}')}")
                    else:
                        self.spark.sql(f"DROP {'VIEW' if kind == 'VIEW' else 'TABLE'} IF EXISTS {name}")
                self.spark.sql(f"ALTER TABLE {new} RENAME TO {name}")
                return
            except AnalysisException as error:
                taken = error.getCondition() == "TABLE_OR_VIEW_ALREADY_EXISTS"
                gone = error.getCondition() == "TABLE_OR_VIEW_NOT_FOUND" and catalog.tableExists(new)
                if not (taken or gone):
                    raise

    def replace_partitions(self, frame: DataFrame, table: str) -> None:
        """Restate the dates that ``frame`` holds in a published table; all other dates stay as they are.

        The new rows go to a new folder too, and the table's partitions of these dates then point there.
        """
        name, folder = self.qualified(table), self.new_folder(table)
        schema = self.spark.table(name).schema
        write_parquet(frame.select(schema.names), folder, by_date=True)
        dates = self.spark.read.schema(schema).parquet(folder).select(PARTITION_COLUMN).distinct().collect()
        for (day,) in dates:
            spec, location = f"PARTITION ({PARTITION_COLUMN} = DATE'{day}')", f"LOCATION '{folder}/{PARTITION_COLUMN}={day}'"
            self.spark.sql(f"ALTER TABLE {name} ADD IF NOT EXISTS {spec} {location}")
            self.spark.sql(f"ALTER TABLE {name} {spec} SET {location}")
        self.spark.catalog.refreshTable(name)
        self.written.pop(table, None)

    def table(self, table: str) -> DataFrame:
        """The table as this store wrote it, else as the catalog has it."""
        return self.written[table] if table in self.written else self.spark.table(self.qualified(table))

    def row_counts(self, tables: tuple[str, ...] = PUBLISHED_TABLES) -> DataFrame:
        """``(table_name, rows)`` counted by reading each table back."""
        counts = [
            self.table(t).agg(F.count(F.lit(1)).alias("rows")).select(F.lit(t).alias("table_name"), "rows")
            for t in tables
        ]
        out = counts[0]
        for frame in counts[1:]:
            out = out.unionByName(frame)
        return out


def write_parquet(frame: DataFrame, folder: str, by_date: bool) -> None:
    if by_date:
        frame.hint("rebalance", PARTITION_COLUMN).write.partitionBy(PARTITION_COLUMN).parquet(folder)
    else:
        frame.write.parquet(folder)


def publish_results(store: TableStore, run: JobResult) -> DataFrame:
    """Write the four tables of a run and return their row counts read back."""
    store.initialise()
    store.replace(run.cleaned, CLEANED_TABLE)
    run = replace(run, cleaned=store.table(CLEANED_TABLE))  # the days are summed up from the stored hours
    store.replace(run.scored, SCORED_TABLE)
    store.replace(anomalies_only(store.table(SCORED_TABLE)), ANOMALIES_TABLE)
    store.replace(run.rejected, REJECTED_TABLE, partitioned=False)
    return store.row_counts()
