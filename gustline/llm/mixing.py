"""Mixing sources to target weights by repeating documents a Poisson-distributed number of times."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gustline.tables import load, stage_parquet

#: Mean repetition rate above which a document's copies are made in several tasks.
OFTEN = 1000


def mix_sources(documents: DataFrame, weights: dict[str, float] | None = None, size: float = 1.0, seed: int = 11) -> DataFrame:
    """Documents repeated or left out so that each source gets its share, in random order.

    ``weights`` gives the wanted share of each source, relative to each other; sources that
    it doesn't name, and null, weigh 1. ``size`` is the expected number of rows out for each row in.
    A source's mean repetition rate is its wanted rows over its rows. Each document's count is the
    inverse of the Poisson distribution with that mean, at a point between 0 and 1 that
    a hash of the seed and the document sets: reruns and lost tasks give the same counts.
    The few documents of a rare source can each be repeated very many times.

    Columns stay as they are. Rows equal in id and text get equal counts. An empty table
    gives an empty table. The order is a random permutation: rows are dealt to
    partitions by hash and sorted by it inside.
    """
    counts = documents.groupBy("source").agg(F.count("*").alias("n_rows"))
    pairs = [part for source, weight in (weights or {}).items() for part in (F.lit(source), F.lit(float(weight)))]
    weight = F.coalesce(F.create_map(*pairs)[F.col("source")], F.lit(1.0)) if pairs else F.lit(1.0)
    weighed = stage_parquet(counts.withColumn("weight", weight), "source-counts")
    totals = weighed.agg(F.sum("n_rows").alias("n_rows"), F.sum("weight").alias("weight")).first()
    if not totals["n_rows"]:
        return documents
    mean = size * totals["n_rows"] * F.col("weight") / totals["weight"] / F.col("n_rows")
    rates = stage_parquet(_poisson_steps(weighed.select(F.col("source").alias("_mix_source"), mean.alias("mean"))), "source-rates")
    copies = _copies(documents, rates.filter(F.col("mean") <= OFTEN), seed)
    often = rates.filter(F.col("mean") > OFTEN)
    if not often.isEmpty():
        copies = copies.union(_copies(documents, often, seed, spread=True))
    place = F.xxhash64(F.lit(seed + 1), "doc_id", "text", "_mix_copy")
    return copies.withColumn("_mix_place", place).repartition("_mix_place").sortWithinPartitions("_mix_place").select(documents.columns)


def _poisson_steps(means: DataFrame) -> DataFrame:
    """Adds ``first`` and ``steps``: the Poisson distribution function at ``first``, ``first + 1`` and so on.

    Only counts within twelve standard deviations of the mean are listed, as no hash can hit the
    others. Each count's weight follows from the one before it, relative to the first, and the
    weights are then divided by their sum.
    """
    reach = 12 * F.sqrt("mean") + 24
    counts = means.withColumn("first", F.greatest(F.lit(0), F.floor(F.col("mean") - reach)).cast("long")).select(
        "*", F.explode(F.sequence("first", F.ceil(F.col("mean") + reach).cast("long"))).alias("k")
    )
    source = Window.partitionBy("_mix_source", "mean", "first")
    ratio = F.when(F.col("k") > F.col("first"), F.ln(F.col("mean") / F.col("k"))).otherwise(0.0)
    so_far = source.orderBy("k").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    weighed = counts.withColumn("weight", F.when(F.col("mean") > 0, F.exp(F.sum(ratio).over(so_far))).otherwise((F.col("k") == 0).cast("double")))
    return (
        weighed.withColumn("reached", F.sum("weight").over(so_far))
        .withColumn("reached", F.col("reached") / F.max("reached").over(source))
        .groupBy("_mix_source", "mean", "first")
        .agg(F.array_sort(F.collect_list("reached")).alias("steps"))
    )


def _copies(documents: DataFrame, rates: DataFrame, seed: int, spread: bool = False) -> DataFrame:
    """Each document of the sources in ``rates`` as often as its hash says, with the copy's number as ``_mix_copy``.

    ``spread`` deals the copies of one document to many tasks, ``OFTEN`` at a time.
    """
    names = {name: f"_mix_{name}" for name in ("mean", "first", "steps")}
    point = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "text"), 11) / F.lit(float(1 << 53))
    count = F.col("_mix_first") + F.size(F.filter("_mix_steps", lambda reached: reached <= F.col("_mix_point")))
    counted = (
        documents.withColumn("_mix_point", point)
        .join(rates.withColumnsRenamed(names), F.col("source").eqNullSafe(F.col("_mix_source")))
        .withColumn("_mix_count", count)
        .filter("_mix_count > 0")
        .select(*documents.columns, "_mix_count")
    )
    start, last = F.lit(1).cast("long"), F.col("_mix_count")
    if spread:
        counted = counted.withColumn("_mix_start", F.explode(F.sequence(start, last, F.lit(OFTEN).cast("long"))))
        counted = counted.repartition(F.xxhash64("doc_id", "text", "_mix_start"))
        start, last = F.col("_mix_start"), F.least(last, F.col("_mix_start") + (OFTEN - 1))
    return counted.select(*documents.columns, F.explode(F.sequence(start, last)).alias("_mix_copy"))


def even_mix_query(spark: SparkSession, folder: str) -> DataFrame:
    """All documents mixed so that every source has the same expected number of rows."""
    return mix_sources(load(spark, folder, "documents"))
