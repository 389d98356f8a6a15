"""Shards of bounded size by extendible hashing."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gustline.tables import load, stage_parquet

#: Bits by which the directory grows at once where a bucket is still too large.
STEP = 8


def _bits(depth: int | Column) -> Column:
    """The first ``depth`` bits of the document hash, as text."""
    return F.substring(F.lpad(F.bin("_shard_hash"), 64, "0"), F.lit(1), F.lit(depth) if isinstance(depth, int) else depth)


def with_shards(documents: DataFrame, limit_bytes: int) -> DataFrame:
    """All columns of the documents, with ``shard`` and ``shard_bytes`` added.

    A shard holds the documents whose hash starts with the bits that name it. A
    bucket over the limit splits on the next bit, others stay whole, so names differ in
    length. Sizes are summed once per hash prefix that is a few bits finer than the
    expected number of shards; only buckets too large even there are looked at
    again, with more bits.

    A shard is over the limit only where one document alone is. Rows equal in id and text
    have one hash; where they exceed the limit together they are dealt in turn to
    numbered parts of their shard. Null texts have no bytes. Existing columns named
    ``shard`` or ``shard_bytes`` are replaced.
    """
    kept = [c for c in documents.columns if c not in ("shard", "shard_bytes")]
    hashed = documents.select(
        *kept,
        F.xxhash64("doc_id", "text").alias("_shard_hash"),
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("_shard_size"),
    )
    sizes = stage_parquet(
        hashed.groupBy("_shard_hash").agg(F.sum("_shard_size").alias("bytes"), F.count("*").alias("copies")), "hash-sizes"
    )
    total = sizes.agg(F.sum("bytes")).first()[0] or 0
    depth = min(64, max(0, math.ceil(math.log2(max(1, total / limit_bytes)))) + 4)
    found, rest, before = [], sizes, 0
    while True:
        cells = rest.groupBy(_bits(depth).alias("cell")).agg(
            F.sum("bytes").alias("bytes"), F.min("_shard_hash").alias("low"), F.max("_shard_hash").alias("high")
        )
        cells = stage_parquet(cells, "shard-cells")
        levels = cells.select("cell", "bytes", F.explode(F.sequence(F.lit(before), F.lit(depth))).alias("depth"))
        buckets = levels.groupBy(F.expr("substring(cell, 1, depth)").alias("shard")).agg(F.sum("bytes").alias("shard_bytes"))
        small = levels.select("cell", F.expr("substring(cell, 1, depth)").alias("shard")).join(
            buckets.filter(F.col("shard_bytes") <= limit_bytes), "shard"
        )
        # The shortest prefix that fits. A single hash can't be split by more bits.
        alone = cells.filter((F.col("low") == F.col("high")) & (F.col("bytes") > limit_bytes))
        found.append(
            small.groupBy("cell")
            .agg(F.min_by(F.struct("shard", "shard_bytes"), F.length("shard")).alias("entry"))
            .select("cell", "entry.shard", "entry.shard_bytes")
            .union(alone.select("cell", "cell", "bytes"))
        )
        large = cells.filter((F.col("low") != F.col("high")) & (F.col("bytes") > limit_bytes)).select("cell")
        if depth == 64 or large.isEmpty():
            break
        rest = stage_parquet(rest.join(large, _bits(depth) == F.col("cell"), "left_semi"), "large-buckets")
        before, depth = depth + 1, min(64, depth + STEP)
    directory = found[0]
    for more in found[1:]:
        directory = directory.union(more)
    directory = stage_parquet(directory, "shard-directory")
    depths = sorted(r[0] for r in directory.select(F.length("cell")).distinct().collect())
    placed = hashed
    for n in depths:  # one, unless very large documents share a bucket
        entries = directory.filter(F.length("cell") == n).select(
            F.col("cell").alias(f"_cell_{n}"), F.struct("shard", "shard_bytes").alias(f"_entry_{n}")
        )
        placed = placed.join(entries, _bits(n) == F.col(f"_cell_{n}"), "left")
    entry = F.coalesce(*[F.col(f"_entry_{n}") for n in depths]) if depths else F.struct(F.lit("").alias("shard"), F.lit(0).cast("long").alias("shard_bytes"))
    placed = placed.select(*kept, "_shard_hash", "_shard_size", entry.alias("_shard_entry"))
    crowded = sizes.filter((F.col("bytes") > limit_bytes) & (F.col("copies") > 1))
    if crowded.isEmpty():
        return placed.select(*kept, "_shard_entry.shard", "_shard_entry.shard_bytes")
    return _with_parts(placed, crowded, kept, limit_bytes)


def _with_parts(placed: DataFrame, crowded: DataFrame, kept: list[str], limit_bytes: int) -> DataFrame:
    """Deal equal rows that are too many for one shard to numbered parts of it."""
    each = F.greatest(F.lit(1), F.floor(F.lit(limit_bytes) / F.col("_shard_size")))
    turn = F.floor((F.row_number().over(Window.partitionBy("_shard_hash").orderBy("_shard_size")) - 1) / each)
    equal = placed.join(crowded.select("_shard_hash"), "_shard_hash", "left_semi").withColumn("_part", turn)
    size = F.sum("_shard_size").over(Window.partitionBy("_shard_hash", "_part"))
    named = F.concat_ws("-", "_shard_entry.shard", F.col("_part").cast("string"))
    others = placed.join(crowded.select("_shard_hash"), "_shard_hash", "left_anti")
    return others.select(*kept, "_shard_entry.shard", "_shard_entry.shard_bytes").union(
        equal.select(*kept, named.alias("shard"), size.alias("shard_bytes"))
    )


def write_shards(documents: DataFrame, path: str, limit_bytes: int) -> None:
    """Write the documents with one folder for each shard below ``path``."""
    with_shards(documents, limit_bytes).repartition("shard").write.partitionBy("shard").parquet(path)


def shards_query(spark: SparkSession, folder: str) -> DataFrame:
    """The shard of every document, at most 4 MB of text each."""
    return with_shards(load(spark, folder, "documents"), 4_000_000).select("doc_id", "n_chars", "shard", "shard_bytes")
