"""Finding benchmark passages in documents: a broadcast hash set of word windows and one scan."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gustline.llm.text import byte_texts, gram_hashes
from gustline.tables import load, stage_parquet

#: Bytes to bytes: A-Z lower-cased; ASCII other than letters and digits to a space.
_FOLD = bytes(
    b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256)
)


def normalised_words(text: bytes) -> list[bytes]:
    """Runs of letters, digits and non-ASCII characters, with A-Z lower-cased."""
    return text.translate(_FOLD).split()


class WindowIndex:
    """The word windows of a bounded set of items, found again in any text.

    Words of the items get small numbers, all other words the number 0. Windows are
    looked up by hash and then compared word by word, so a hit is never an accident.
    """

    def __init__(self, items: list[tuple[str, bytes]], window: int):
        self.numbers: dict[bytes, int] = {}
        windows: dict[int, dict[tuple[int, ...], set[str]]] = defaultdict(lambda: defaultdict(set))
        for item, text in items:
            words = [self.numbers.setdefault(w, len(self.numbers) + 1) for w in normalised_words(text)]
            size = min(window, len(words))
            for start in range(len(words) - size + 1 if size else 0):
                windows[size][tuple(words[start : start + size])].add(item)
        self.by_size = {}
        for size, found in windows.items():
            grams = np.array(list(found), np.uint64)
            hashes = gram_hashes(grams.ravel(), size)[::size]
            by_hash = defaultdict(list)
            for value, gram in zip(hashes.tolist(), found):
                by_hash[value].append(gram)
            self.by_size[size] = (np.unique(hashes), dict(by_hash), {gram: sorted(ids) for gram, ids in found.items()})

    def scan(self, text: bytes) -> tuple[int, list[int], set[str]]:
        """Number of words, the flat starts and ends of hit stretches, and the items hit."""
        words = normalised_words(text)
        known = np.fromiter((self.numbers.get(w, 0) for w in words), np.uint64, len(words))
        hit, items = np.zeros(len(words) + 1, np.int32), set()
        absent = np.concatenate([[0], np.cumsum(known == 0)])
        for size, (hashes, by_hash, owners) in self.by_size.items():
            if len(words) < size:
                continue
            starts = np.flatnonzero(absent[size:] == absent[:-size])
            if not len(starts):
                continue
            grams = gram_hashes(known, size)[starts]
            places = np.minimum(np.searchsorted(hashes, grams), len(hashes) - 1)
            for start, value in zip(starts[hashes[places] == grams].tolist(), grams[hashes[places] == grams].tolist()):
                gram = tuple(known[start : start + size].tolist())
                if gram in by_hash[value]:
                    items.update(owners[gram])
                    hit[start] += 1
                    hit[start + size] -= 1
        inside = np.concatenate([[False], np.cumsum(hit[:-1]) > 0, [False]])
        return len(words), np.flatnonzero(inside[1:] != inside[:-1]).tolist(), items


def _scanned(documents: DataFrame, index: WindowIndex, key: str = "doc_id") -> DataFrame:
    """``key, n_words, edges, items`` of each row."""
    shared = documents.sparkSession.sparkContext.broadcast(index)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [shared.value.scan(text) for text in byte_texts(batch.column(1))]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    pa.array([x[0] for x in found], pa.int64()),
                    pa.array([x[1] for x in found], pa.list_(pa.int32())),
                    pa.array([sorted(x[2]) for x in found], pa.list_(pa.string())),
                ],
                [key, "n_words", "edges", "items"],
            )

    return documents.select(F.col(key).cast("long"), "text").mapInArrow(
        scan, f"{key} long, n_words long, edges array<int>, items array<string>"
    )


def _covered(spans: list[np.ndarray]) -> int:
    """Words covered by spans of several scans, each word once."""
    end = total = 0
    for start, stop in sorted((int(s[i]), int(s[i + 1])) for s in spans for i in range(0, len(s), 2)):
        total += max(0, stop - max(start, end))
        end = max(end, stop)
    return total


def benchmark_hits(documents: DataFrame, benchmark: DataFrame, window: int = 13, block_bytes: int = 16_000_000) -> DataFrame:
    """Which words of each document lie inside a window of a benchmark item.

    Returns ``doc_id, n_words, n_hit, items, contaminated`` for every row; ``items``
    holds the sorted ids of the items found. A window is ``window`` consecutive words of
    an item, or all words of a shorter one. A document is contaminated when at
    least a twentieth of its words are hit.

    The windows are broadcast in blocks of about ``block_bytes`` of item text, one
    scan of the documents for each block, so the broadcast never grows with the
    benchmark. Usually one block holds it all.

    Null and wordless texts have no words and no hits; an item without words or
    without id has no windows. Repeated items count once.
    """
    items = benchmark.filter("item_id IS NOT NULL AND text IS NOT NULL").select(
        F.col("item_id").cast("string").alias("item"), F.col("text").cast("binary").alias("text")
    )
    size = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = size // block_bytes + 1
    if blocks > 1:
        # Each scan reads the rows anew, so what tells them apart is stored with them.
        rows = documents.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long"), "text")
        documents = stage_parquet(rows, "numbered-documents")
    scans = []
    for block in range(blocks):
        part = items.filter(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block).distinct().collect()
        scans.append(_scanned(documents, WindowIndex([(r.item, bytes(r.text)) for r in part], window), "row" if blocks > 1 else "doc_id"))
    if blocks == 1:
        lengths = F.aggregate(
            F.transform("edges", lambda x, i: F.when(i % 2 == 1, x).otherwise(-x)), F.lit(0), lambda a, b: a + b
        )
        found = scans[0].select("doc_id", "n_words", lengths.cast("long").alias("n_hit"), "items")
    else:
        found = documents.select("row", "doc_id").join(_merged(scans), "row").drop("row")
    return found.withColumn("contaminated", (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words")))


def _merged(scans: list[DataFrame]) -> DataFrame:
    """One result for each ``row`` from the scans of several blocks."""
    parts = stage_parquet(_union(scans), "benchmark-scans")
    covered = F.udf(lambda spans: _covered([np.array(s) for s in spans]), "long")
    return parts.groupBy("row").agg(
        F.max("n_words").alias("n_words"),
        covered(F.collect_list(F.when(F.size("edges") > 0, F.col("edges")))).alias("n_hit"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"),
    )


def _union(frames: list[DataFrame]) -> DataFrame:
    total = frames[0]
    for frame in frames[1:]:
        total = total.union(frame)
    return total


def without_contaminated(documents: DataFrame, benchmark: DataFrame, window: int = 13) -> DataFrame:
    """The documents that are not contaminated by the benchmark, unchanged."""
    hits = benchmark_hits(documents, benchmark, window).filter("contaminated AND doc_id IS NOT NULL")
    found = stage_parquet(hits.select("doc_id").distinct(), "contaminated")
    return documents.join(found, "doc_id", "left_anti").select(documents.columns)


def benchmark_contamination_query(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items found in every document, with a digest of their ids."""
    hits = benchmark_hits(load(spark, folder, "documents"), load(spark, folder, "benchmark"))
    return hits.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
        "contaminated",
    )
