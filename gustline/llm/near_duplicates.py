"""Near-duplicate groups by one-permutation MinHash, banded buckets and star-shaped candidate links."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gustline.llm.components import connected_components
from gustline.llm.text import WordHashes, byte_texts, gram_hashes, mixed
from gustline.tables import load, stage_parquet

BINS = 128
ROWS_PER_BAND = 4
#: 64-bit words of the bitmap that marks where a set's hashes fall.
MAP_WORDS = 32


def shingle_set(words: np.ndarray, size: int) -> np.ndarray:
    """Sorted distinct hashes of the runs of ``size`` words; a shorter text is one shingle."""
    if 0 < len(words) < size:
        return gram_hashes(np.append(words, np.uint64(len(words))), len(words) + 1)
    return np.unique(gram_hashes(words, size))


def _donors() -> np.ndarray:
    """For each bin, the order in which it asks the others for a value while it is empty."""
    return np.argsort(np.random.default_rng(7).random((BINS, BINS)), axis=1)


def band_keys(shingles: np.ndarray, donors: np.ndarray) -> np.ndarray:
    """Bucket keys of a non-empty set: one hash per band of ``ROWS_PER_BAND`` bin minima.

    The top bits of a hash choose its bin, so one pass over the set fills all bins.
    An empty bin copies the first filled bin of its own random order, which keeps
    every bin an unbiased test of similarity, for sets smaller than ``BINS`` too.
    """
    starts = np.arange(BINS, dtype=np.uint64) << np.uint64(64 - BINS.bit_length() + 1)
    first = np.searchsorted(shingles, starts)
    ends = np.append(first[1:], len(shingles))
    filled = first < ends
    minima = shingles[np.minimum(first, len(shingles) - 1)]
    empty = np.flatnonzero(~filled)
    if len(empty):
        order = donors[empty]
        minima[empty] = minima[order[np.arange(len(empty)), filled[order].argmax(axis=1)]]
    bands = mixed(minima).reshape(-1, ROWS_PER_BAND)
    total = np.arange(len(bands), dtype=np.uint64)
    with np.errstate(over="ignore"):
        for column in range(ROWS_PER_BAND):
            total = total * np.uint64(0x9E3779B97F4A7C15) + bands[:, column]
    return mixed(total).view(np.int64)


def bitmap(shingles: np.ndarray) -> np.ndarray:
    """``MAP_WORDS`` longs with the bit of every hash set."""
    bits = np.zeros(64 * MAP_WORDS, np.uint8)
    bits[(shingles % np.uint64(64 * MAP_WORDS)).astype(np.int64)] = 1
    return np.packbits(bits).view(np.int64)


def signatures(documents: DataFrame, shingle_words: int) -> DataFrame:
    """``row, doc_id, n_shingles, digest, bands, marks`` of each row; all but the size are null without words."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, donors = WordHashes(), _donors()
        for batch in batches:
            sizes, digests, bands, marks = [], [], [], []
            for text in byte_texts(batch.column(2)):
                shingles = shingle_set(hashes.of(text.lower().split()), shingle_words)
                sizes.append(len(shingles))
                digests.append(hashlib.md5(shingles.tobytes()).digest() if len(shingles) else None)
                bands.append(band_keys(shingles, donors) if len(shingles) else None)
                marks.append(bitmap(shingles) if len(shingles) else None)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    batch.column(1),
                    pa.array(sizes, pa.int64()),
                    pa.array(digests, pa.binary()),
                    pa.array(bands, pa.list_(pa.int64())),
                    pa.array(marks, pa.list_(pa.int64())),
                ],
                ["row", "doc_id", "n_shingles", "digest", "bands", "marks"],
            )

    return documents.select("row", F.col("doc_id").cast("long"), "text").mapInArrow(
        sign, "row long, doc_id long, n_shingles long, digest binary, bands array<long>, marks array<long>"
    )


def shingle_sets(documents: DataFrame, shingle_words: int) -> DataFrame:
    """``row, shingles`` with the whole set of each row, as hashes."""

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            sets = [
                shingle_set(hashes.of(text.lower().split()), shingle_words).view(np.int64)
                for text in byte_texts(batch.column(1))
            ]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sets, pa.list_(pa.int64()))], ["row", "shingles"]
            )

    return documents.select("row", "text").mapInArrow(gather, "row long, shingles array<long>")


def _alike(n_left: str, n_right: str, percent: int):
    """Sets whose sizes differ too much can't reach the similarity."""
    return 100 * F.least(n_left, n_right) >= percent * F.greatest(n_left, n_right)


def _may_reach(n_left: str, left: str, n_right: str, right: str, percent: int):
    """False only where the bitmaps prove too many hashes of either set to be missing in the other.

    A bit set on one side alone stands for at least one hash that the other side lacks.
    """

    def alone(a: str, b: str):
        return reduce(add, (F.bit_count(F.col(a)[i].bitwiseAND(F.bitwise_not(F.col(b)[i]))) for i in range(MAP_WORDS)))

    common = F.least(F.col(n_left) - alone(left, right), F.col(n_right) - alone(right, left))
    return (100 + percent) * common >= percent * (F.col(n_left) + F.col(n_right))


def _confirmed(pairs: DataFrame, documents: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """The pairs ``a, b`` whose full shingle sets are similar enough.

    The rows wanted are written first: their size is known when the join with the texts
    is planned, so the texts are only shuffled where they are too many to broadcast.
    """
    pairs = stage_parquet(pairs, "candidate-pairs")
    wanted = stage_parquet(
        pairs.select(F.col("a").alias("row")).union(pairs.select("b")).distinct(), "candidate-rows"
    )
    sets = stage_parquet(
        shingle_sets(documents.join(wanted, "row", "left_semi"), shingle_words), "candidate-sets"
    )
    left = sets.select(F.col("row").alias("a"), F.col("shingles").alias("set_a"))
    right = sets.select(F.col("row").alias("b"), F.col("shingles").alias("set_b"))
    common = F.size(F.array_intersect("set_a", "set_b"))
    union = F.size("set_a") + F.size("set_b") - F.col("common")
    return (
        pairs.join(left, "a")
        .join(right, "b")
        .select("a", "b", "set_a", "set_b", common.alias("common"))
        .filter(100 * F.col("common") >= percent * union)
        .select("a", "b")
    )


def near_duplicate_groups(documents: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents linked by word-shingle similarity of ``percent`` or more.

    Returns ``doc_id, n_shingles, component_id, kept`` for every row. The component is
    the smallest ``doc_id`` reachable over links, and one row with it is kept.

    Rows with equal sets are one class, and only one of them goes on. Bands
    of the signature put classes into buckets. In each bucket all members are compared
    with the smallest one alone, so a bucket of n gives n - 1 pairs. Once the links
    found have joined classes into components, the members of a bucket that are still
    in different components are compared too: no link between bucket mates is lost,
    while a group of thousands of copies never gives all its pairs. A pair at
    80 percent shares no bucket with a probability under one in ten million.

    A text that is null or has no words has an empty set and stays alone. A row
    without ``doc_id`` is returned as not kept, its component being that of similar
    texts or null. Rows are grouped by their texts alone, also where they share a ``doc_id``. Other columns are ignored.
    """
    rows = stage_parquet(documents.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text"), "numbered-texts")
    return _grouped_rows(rows, shingle_words, percent).select(
        "doc_id", "n_shingles", "component_id", (F.col("first") & F.col("doc_id").isNotNull()).alias("kept")
    )


def _grouped_rows(documents: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """``row, doc_id, n_shingles, component_id, first`` of stored rows with a unique ``row``; each group has one ``first``."""
    signed = stage_parquet(signatures(documents, shingle_words), "signatures")
    members = (
        signed.filter("digest IS NOT NULL")
        .groupBy("digest")
        .agg(F.min(F.struct("row", "n_shingles", "bands", "marks")).alias("first"))
        .select("digest", "first.*")
    )
    members = stage_parquet(members, "equal-sets")
    classes = members.select("digest", F.col("row").alias("rep"))
    rows = members.select("row", "n_shingles", F.explode("bands").alias("bucket"))
    hubs = (
        rows.groupBy("bucket")
        .agg(F.min(F.struct("row", "n_shingles")).alias("hub"), F.max("row").alias("last"))
        .filter(F.col("hub.row") < F.col("last"))
        .select("bucket", F.col("hub.row").alias("hub"), F.col("hub.n_shingles").alias("n_hub"))
    )
    shared = stage_parquet(rows.join(hubs, "bucket"), "shared-buckets")
    stars = shared.filter((F.col("row") != F.col("hub")) & _alike("n_shingles", "n_hub", percent))
    links = stage_parquet(
        _confirmed(stars.select(F.col("row").alias("a"), F.col("hub").alias("b")).distinct(), documents, shingle_words, percent),
        "star-links",
    )
    found = connected_components(links, "a", "b")
    placed = shared.join(found, shared.row == found.node, "left").select(
        "bucket", "row", "n_shingles", F.coalesce("component", "row").alias("component")
    )
    placed = stage_parquet(placed, "placed-buckets")
    mixed_buckets = (
        placed.groupBy("bucket")
        .agg(F.min("component").alias("low"), F.max("component").alias("high"))
        .filter("low < high")
        .select("bucket")
    )
    rest = placed.join(mixed_buckets, "bucket", "left_semi").join(members.select("row", "marks"), "row")
    other = rest.select(
        "bucket",
        F.col("row").alias("b"),
        F.col("n_shingles").alias("n_b"),
        F.col("component").alias("component_b"),
        F.col("marks").alias("marks_b"),
    )
    across = (
        rest.join(other, "bucket")
        .filter(
            (F.col("component") < F.col("component_b"))
            & _alike("n_shingles", "n_b", percent)
            & _may_reach("n_shingles", "marks", "n_b", "marks_b", percent)
        )
        .select(F.greatest("row", "b").alias("a"), F.least("row", "b").alias("b"))
        .distinct()
        .join(stars.select(F.col("row").alias("a"), F.col("hub").alias("b")), ["a", "b"], "left_anti")
    )
    more = _confirmed(across, documents, shingle_words, percent)
    groups = connected_components(links.union(more), "a", "b")
    component = classes.join(groups, classes.rep == groups.node, "left").select("digest", F.coalesce("component", "rep").alias("component"))
    placed = stage_parquet(
        signed.join(component, "digest", "left").select("row", "doc_id", "n_shingles", F.coalesce("component", "row").alias("component")),
        "grouped-rows",
    )
    # Rows without doc_id come last, so they stand for a group only where no other row can.
    first = placed.groupBy("component").agg(F.min(F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", "row")).alias("first"))
    return placed.join(first, "component").select(
        "row", "doc_id", "n_shingles", F.col("first.doc_id").alias("component_id"), (F.col("row") == F.col("first.row")).alias("first")
    )


def keep_one_of_each_group(documents: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """The documents with exactly one row of each near-duplicate group left: one with the smallest ``doc_id``.

    Rows are told apart by a number stored with them, so repeated, missing and shared ids are no obstacle.
    """
    numbered = stage_parquet(
        documents.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("document")), "numbered-documents"
    )
    texts = numbered.select("row", "document.doc_id", "document.text")
    dropped = stage_parquet(_grouped_rows(texts, shingle_words, percent).filter("NOT first").select("row"), "near-copies")
    return numbered.join(dropped, "row", "left_anti").select("document.*")


def near_duplicates_query(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all documents on pairs of words."""
    return near_duplicate_groups(load(spark, folder, "documents"), shingle_words=2)
