"""Iterative peer baselines and distributed global ranks, with lineage cut between passes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gustline.tables import materialize


def iterative_peer_baseline(summary: DataFrame, k: float = 2.0) -> DataFrame:
    """Per day, drop turbines further than ``k`` sample deviations from the peer mean until stable.

    Each pass is one per-day aggregate of the kept turbines, joined back (the
    per-day table is small and broadcast by the adaptive planner). The state is
    checkpointed after every pass, so the plan does not grow with the number of
    passes and a lost executor only repeats the current pass. A day whose pass
    removes nothing keeps the same set and so never changes again; the loop ends
    when no day removes anything.
    """
    state = summary.filter(F.col("avg_power_output_mw").isNotNull()).select(
        "measurement_date",
        "turbine_id",
        "avg_power_output_mw",
        F.lit(True).alias("kept"),
        F.lit(0).alias("rounds"),
    )
    state = materialize(state)
    while True:  # every pass but the last removes a turbine-day, so this ends
        stats = state.filter("kept").groupBy("measurement_date").agg(
            F.avg("avg_power_output_mw").alias("baseline_mean"),
            F.stddev_samp("avg_power_output_mw").alias("baseline_stddev"),
        )
        joined = state.select("measurement_date", "turbine_id", "avg_power_output_mw", "kept", "rounds").join(
            stats, "measurement_date", "left"
        )
        far = F.abs(F.col("avg_power_output_mw") - F.col("baseline_mean")) > F.lit(k) * F.col("baseline_stddev")
        drop = F.coalesce(F.col("kept") & (F.col("baseline_stddev") > 0) & far, F.lit(False))
        marked = joined.withColumn("_drop", drop)
        removed_today = marked.groupBy("measurement_date").agg(F.max("_drop").alias("_removed"))
        state = materialize(
            marked.join(removed_today, "measurement_date", "left").select(
                "measurement_date",
                "turbine_id",
                "avg_power_output_mw",
                (F.col("kept") & ~F.col("_drop")).alias("kept"),
                (F.col("rounds") + F.col("_removed").cast("int")).alias("rounds"),
                "baseline_mean",
                "baseline_stddev",
                "_drop",
            )
        )
        if state.filter("_drop").isEmpty():
            break
    sd = F.col("baseline_stddev")
    return state.select(
        "measurement_date",
        "turbine_id",
        "avg_power_output_mw",
        "baseline_mean",
        "baseline_stddev",
        F.col("rounds").cast("int").alias("rounds"),
        F.when(sd > 0, (F.col("avg_power_output_mw") - F.col("baseline_mean")) / sd).alias("z"),
        (~F.col("kept")).alias("is_outlier"),
    )


def global_rank(frame: DataFrame, order: list[Column], name: str = "rank", partitions: int | None = None) -> DataFrame:
    """``row_number`` over a global order without funnelling every row into one task.

    Rows are range-partitioned by the order and checkpointed (so the range split is
    fixed), numbered within their range, and offset by the row counts of the lower
    ranges. Only one count per range is gathered, and that small table is broadcast.
    """
    spark = frame.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = materialize(frame.repartitionByRange(n, *order).withColumn("_range", F.spark_partition_id()))
    sizes = ranged.groupBy("_range").agg(F.count(F.lit(1)).alias("_size"))
    # One row per range partition: a bounded global window.
    offsets = sizes.select(
        "_range",
        F.coalesce(
            F.sum("_size").over(Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_offset"),
    )
    local = Window.partitionBy("_range").orderBy(*order)
    numbered = ranged.withColumn("_local", F.row_number().over(local))
    return (
        numbered.join(F.broadcast(offsets), "_range")
        .withColumn(name, (F.col("_offset") + F.col("_local")).cast("int"))
        .drop("_range", "_offset", "_local")
    )
