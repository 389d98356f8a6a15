"""Spells of regular contact per gateway, kept up to date while the delivery log grows.

After every batch the spells are in one of three places. ``open`` ones may still grow and are
all that the next batch reads. ``closed`` ones ended so long before the newest delivery that
no line on time can reach them. ``late`` holds what came after its spell had closed. A reader puts the
three together, so the answer is that of the whole log in whatever order it came.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gustline.streaming.landing import BATCH_COLUMN, write_batch

GAP = timedelta(hours=36)
SPELL = "gateway_id long, session_start timestamp, session_end timestamp, files array<string>, resent array<string>"


def delivery_spells(deliveries: DataFrame) -> DataFrame:
    """Each line of the log as a spell of its own; lines without a time are left out."""
    return deliveries.filter("delivered_at IS NOT NULL").select(
        F.col("gateway_id").cast("long"),
        F.col("delivered_at").alias("session_start"),
        F.col("delivered_at").alias("session_end"),
        F.array("source_file").alias("files"),
        F.when(F.col("attempt") == 2, F.array("source_file")).otherwise(F.array().cast("array<string>")).alias("resent"),
    )


def joined_spells(spells: DataFrame, gap: timedelta = GAP) -> DataFrame:
    """Spells of one gateway that lie at most ``gap`` apart, made into one.

    Session windows whose length is each spell's own plus the gap; one that begins where another ends joins it.
    """
    micros = F.unix_micros("session_end") - F.unix_micros("session_start") + F.lit(gap // timedelta(microseconds=1))
    reach = F.make_interval(secs=(micros / F.lit(1_000_000).cast("decimal(7,0)")).cast("decimal(18,6)"))
    together = spells.groupBy("gateway_id", F.session_window("session_start", reach)).agg(
        F.min("session_start").alias("first"),
        F.max("session_end").alias("session_end"),
        *(F.array_distinct(F.flatten(F.collect_list(c))).alias(c) for c in ("files", "resent")),
    )
    return together.select("gateway_id", F.col("first").alias("session_start"), "session_end", "files", "resent")


def follow_deliveries(log: DataFrame, table: str, checkpoint: str, patience: timedelta = timedelta(days=3), gap: timedelta = GAP) -> StreamingQuery:
    """Start following a stream of delivery-log lines.

    A spell closes once the newest delivery is more than ``gap`` and ``patience`` past its end. Every batch has its own
    folder and starts from the open spells that the one before it left, so a batch that is run again writes the same.
    """

    def update(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        fresh = joined_spells(delivery_spells(batch), gap)
        waiting = spark.createDataFrame([], SPELL)
        if batch_id:
            waiting = spark.read.schema(f"{SPELL}, state string").parquet(f"{table}/{BATCH_COLUMN}={batch_id - 1}").filter("state = 'open'").drop("state")
        # The newest spell is always open, so the latest time of all earlier batches is found there. Each is one row.
        before = waiting.agg(F.max("session_end").alias("before"))
        now = fresh.agg(F.max("session_end").alias("now"))
        quiet = F.col("session_end") + F.lit(gap + patience)
        state = F.when(quiet < F.col("before"), "late").when(quiet < F.greatest("before", "now"), "closed").otherwise("open")
        spells = joined_spells(waiting.unionByName(fresh), gap).crossJoin(F.broadcast(before)).crossJoin(F.broadcast(now))
        write_batch(spells.withColumn("state", state).drop("before", "now"), table, batch_id)

    return log.writeStream.foreachBatch(update).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()


def gateway_sessions(spark: SparkSession, table: str, gap: timedelta = GAP) -> DataFrame:
    """All spells so far, with the number of files delivered in each and of those that were sent again."""
    batches = spark.read.schema(f"{SPELL}, state string, {BATCH_COLUMN} long").parquet(table)
    last = batches.agg(F.max(BATCH_COLUMN).alias("last"))  # one row
    valid = batches.crossJoin(F.broadcast(last)).filter(f"state != 'open' OR {BATCH_COLUMN} = last")
    counted = lambda c: F.size(F.array_compact(c)).cast("long").alias(c)
    return joined_spells(valid.select("gateway_id", "session_start", "session_end", "files", "resent"), gap).select(
        "gateway_id", "session_start", "session_end", counted("files"), counted("resent")
    )
