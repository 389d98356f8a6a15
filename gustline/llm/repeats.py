"""Passages that repeat across documents, found by sparse suffixes of their texts."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gustline.llm.text import WordHashes, byte_texts, gram_hashes, mixed
from gustline.tables import load, stage_parquet

#: Words at the start of a suffix, by which suffixes are first compared.
GRAM = 16
_BASE = 0x9E3779B97F4A7C15
_SUFFIX = pa.struct([("gram", pa.int64()), ("stretch", pa.int64()), ("start", pa.int32()), ("runs", pa.int32())])


class Stretches:
    """Hashes of any stretches of a text's words, each from two running sums."""

    def __init__(self, words: np.ndarray):
        powers = np.full(len(words) + 1, _BASE, np.uint64)
        inverses = np.full(len(words) + 1, pow(_BASE, -1, 1 << 64), np.uint64)
        powers[0] = inverses[0] = 1
        with np.errstate(over="ignore"):
            self.inverses = np.multiply.accumulate(inverses)
            self.sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(words * np.multiply.accumulate(powers)[:-1])])

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        with np.errstate(over="ignore"):
            return mixed((self.sums[ends] - self.sums[starts]) * self.inverses[starts]).view(np.int64)


def smallest_places(values: np.ndarray, window: int) -> np.ndarray:
    """The place of the smallest value, the first of equal ones, in each window; windows double until they are wide enough."""
    places, width = np.arange(len(values)), 1
    while width < window:
        step = min(width, window - width)
        left, right = places[:-step], places[step:]
        places, width = np.where(values[left] <= values[right], left, right), width + step
    return places


def retained_suffixes(words: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The suffixes kept of a text: hashes of their first ``GRAM`` words, and the runs of ``least`` words that each stands for.

    Every run of ``least`` words is looked for from the place inside it whose next ``GRAM`` words have
    the smallest hash. Two texts that share the run therefore keep a suffix at the same place of it. The runs of one
    suffix start at consecutive words, so the first start and their number tell them.
    """
    grams = gram_hashes(words, GRAM)
    window = least - GRAM + 1
    if len(grams) < window:
        return np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.int64)
    places = smallest_places(grams, window)
    starts = np.flatnonzero(np.diff(places, prepend=-1))
    return grams[places[starts]].view(np.int64), starts, np.diff(starts, append=len(places))


def _suffix_rows(documents: DataFrame, least: int) -> DataFrame:
    """``doc_id, key, n_words, suffixes`` of each text of ``least`` words or more; ``key`` stands for all its words.

    ``stretch`` is a hash of the words from a suffix's first run to the end of its last one.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = WordHashes()
        for batch in batches:
            docs, keys, lengths, parts = [], [], [], []
            for doc, text in zip(batch.column(0).to_pylist(), byte_texts(batch.column(1))):
                split = text.lower().split()
                if len(split) >= least:
                    words = known.of(split)
                    grams, starts, runs = retained_suffixes(words, least)
                    parts.append((grams, Stretches(words).hashes(starts, starts + runs + (least - 1)), starts, runs))
                    docs.append(doc)
                    keys.append(xxhash.xxh3_128_digest(b" ".join(split)))
                    lengths.append(len(split))
            if docs:
                columns = [pa.array(np.concatenate(part), field.type, safe=False) for part, field in zip(zip(*parts), _SUFFIX)]
                ends = np.cumsum([0, *(len(part[0]) for part in parts)])
                suffixes = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.StructArray.from_arrays(columns, fields=list(_SUFFIX)))
                columns = [pa.array(docs, pa.int64()), pa.array(keys, pa.binary()), pa.array(lengths, pa.int32()), suffixes]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "key", "n_words", "suffixes"])

    suffix = "array<struct<gram: long, stretch: long, start: int, runs: int>>"
    return documents.mapInArrow(find, f"doc_id long, key binary, n_words int, suffixes {suffix}")


def _run_rows(documents: DataFrame, least: int) -> DataFrame:
    """``doc_id, start, gram, run, low, high`` for each run of ``least`` words of the suffixes listed in ``wanted``.

    ``gram`` and ``run`` are hashes that together stand for the run's words.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = WordHashes()
        for batch in batches:
            for doc, text, wanted in zip(batch.column(0), byte_texts(batch.column(1)), batch.column(2)):
                words = known.of(text.lower().split())
                gram, stretch, start, runs, low, high = (part.to_numpy() for part in wanted.values.flatten())
                hashed, ends = Stretches(words), start + runs + (least - 1)
                # Where two texts share an id, each is asked for the other's suffixes too.
                own = np.flatnonzero(ends <= len(words))
                own = own[hashed.hashes(start[own], ends[own]) == stretch[own]]
                of = np.repeat(own, runs[own])
                starts = start[of] + np.arange(len(of)) - np.repeat(np.cumsum(runs[own]) - runs[own], runs[own])
                columns = [np.full(len(of), doc.as_py(), np.int64), starts.astype(np.int32), gram[of], hashed.hashes(starts, starts + least), low[of], high[of]]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["doc_id", "start", "gram", "run", "low", "high"])

    return documents.mapInArrow(cut, "doc_id long, start int, gram long, run long, low long, high long")


def _other() -> Column:
    return F.when(F.col("doc_id") == F.col("low"), F.col("high")).otherwise(F.col("low")).alias("other_id")


def repeated_passages(documents: DataFrame, least: int = 50) -> DataFrame:
    """``doc_id, start, end, n_words, other_id`` for each stretch of words that another document has too.

    Words are runs without white space, A-Z in lower case; ``start`` and ``end`` count words, the
    end being exclusive. A stretch is made of repeats of ``least`` words or more that touch or
    overlap; ``other_id`` is one document that shares part of it.

    Of each text, only the suffixes at places chosen by content are kept, about one in 18. Suffixes that start with
    the same words are compared to both sides. Where all runs of ``least`` words around them agree with another
    document, as inside long repeats, that settles them at once. Only the others, at the
    ends of repeats, are compared run by run. So every repeat is found, however often its words occur.

    A text that is null or shorter than ``least`` words repeats nothing, nor does a row without ``doc_id``.
    A passage repeated inside one document alone isn't reported. The stretches of several texts under
    one ``doc_id`` are reported together. Other columns are ignored.
    """
    texts = documents.filter("doc_id IS NOT NULL AND text IS NOT NULL").select(F.col("doc_id").cast("long"), "text")
    found = stage_parquet(_suffix_rows(texts, least), "suffixes-of-texts")
    equal = stage_parquet(found.groupBy("key").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high")), "distinct-texts")
    copies = (
        found.select("doc_id", "key", "n_words")
        .join(equal.filter("low < high"), "key")
        .filter("doc_id > low")
        .select("doc_id", F.lit(0).alias("start"), F.col("n_words").alias("end"), F.col("low").alias("other_id"))
    )

    # Of equal texts the one with the smallest id stands for all; ``last`` is the largest id.
    single = found.join(equal.select("key", F.col("low").alias("doc_id"), F.col("high").alias("last")), ["doc_id", "key"])
    suffixes = stage_parquet(single.select("doc_id", "last", F.inline("suffixes")), "suffixes")
    grams = suffixes.groupBy("gram").agg(F.min("doc_id").alias("low"), F.max("last").alias("high")).filter("low < high")
    shared = stage_parquet(suffixes.join(grams, "gram", "left_semi"), "shared-suffixes")
    alike = shared.groupBy("gram", "stretch").agg(
        F.min("doc_id").alias("low"), F.max("last").alias("high"), F.min(F.struct("doc_id", "start")).alias("first")
    )
    alike = stage_parquet(alike, "equal-stretches")
    unsettled = alike.groupBy("gram").agg(F.max(F.col("low") == F.col("high")).alias("unsettled"))
    compared = stage_parquet(shared.join(alike.join(unsettled, "gram"), ["gram", "stretch"]), "compared-suffixes")
    settled = compared.filter("low < high").select("doc_id", "start", (F.col("start") + F.col("runs") + (least - 1)).alias("end"), _other())

    # One suffix of each settled stretch is enough for the unsettled ones to be compared with.
    wanted = compared.filter("unsettled AND (low = high OR (first.doc_id = doc_id AND first.start = start))")
    wanted = wanted.groupBy("doc_id").agg(F.collect_list(F.struct("gram", "stretch", "start", "runs", "low", "high")).alias("wanted"))
    runs = stage_parquet(_run_rows(texts.join(wanted, "doc_id"), least), "runs")
    known = runs.groupBy("gram", "run").agg(F.min("low").alias("low"), F.max("high").alias("high")).filter("low < high")
    known = stage_parquet(known, "repeated-runs")
    ends = runs.filter("low = high").drop("low", "high").join(known, ["gram", "run"])
    ends = ends.select("doc_id", "start", (F.col("start") + least).alias("end"), _other())
    merged = _merged(settled.union(ends).union(copies))
    return merged.select("doc_id", "start", "end", (F.col("end") - F.col("start")).alias("n_words"), "other_id")


def _merged(spans: DataFrame) -> DataFrame:
    """Join touching spans of a document; a document's length bounds their number after ``groupBy``."""
    distinct = spans.groupBy("doc_id", "start").agg(F.max("end").alias("end"), F.min_by("other_id", -F.col("end")).alias("other_id"))
    order = Window.partitionBy("doc_id").orderBy("start")
    reached = F.max("end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    opened = distinct.withColumn("opens", F.when(F.col("start") <= reached, 0).otherwise(1))
    return (
        opened.withColumn("stretch", F.sum("opens").over(order))
        .groupBy("doc_id", "stretch")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"), F.min("other_id").alias("other_id"))
        .drop("stretch")
    )


def repeated_passages_query(spark: SparkSession, folder: str) -> DataFrame:
    """Stretches of 50 words or more that repeat across documents."""
    return repeated_passages(load(spark, folder, "documents"))
