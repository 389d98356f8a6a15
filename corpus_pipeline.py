"""From raw documents to training shards: quality, near copies, benchmark leaks, source mix, shards."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gustline.llm.decontaminate import without_contaminated
from gustline.llm.mixing import mix_sources
from gustline.llm.near_duplicates import keep_one_of_each_group
from gustline.llm.quality import without_low_quality
from gustline.llm.sharding import with_shards
from gustline.tables import load, stage_parquet

SHARD_BYTES = 64_000_000


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    return without_low_quality(docs, load(spark, sf_dir, "labels"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return keep_one_of_each_group(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no more than traces of the benchmark."""
    return without_contaminated(docs, load(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents repeated so that all sources weigh the same, in random order."""
    return mix_sources(docs)


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with the shard that each belongs to."""
    return with_shards(docs, SHARD_BYTES)


STAGES = [
    ("quality", drop_low_quality),
    ("near duplicates", drop_near_copies),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is written and read again by the next stage."""
    docs = load(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stage_parquet(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
