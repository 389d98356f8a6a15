"""Ranked search for many queries at once: ball trees of sparse term vectors, scored exactly."""

from __future__ import annotations

import heapq
import itertools
import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gustline.llm.decontaminate import normalised_words
from gustline.llm.text import byte_texts
from gustline.tables import load, stage_parquet

#: Bytes of a text that are split into words at a time.
PIECE = 1_000_000
#: Share by which bounds are raised, far above the rounding error of the sums behind them.
SLACK = 1e-9


def _pieces(text: bytes) -> Iterator[bytes]:
    """The text in pieces of about ``PIECE`` bytes that end at an ASCII space or line break."""
    start = 0
    while len(text) - start > PIECE:
        ends = [end for end in (text.find(b" ", start + PIECE), text.find(b"\n", start + PIECE)) if end >= 0]
        if not ends:
            break
        yield text[start : min(ends)]
        start = min(ends)
    yield text[start:]


def _term_counts(documents: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """``doc_id, words, terms, counts``: how long each text is and how often it has the terms sought."""
    shared = documents.sparkSession.sparkContext.broadcast(vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = shared.value.get
        for batch in batches:
            sizes, found = [], []
            for text in byte_texts(batch.column(1)):
                size, counts = 0, Counter()
                for piece in _pieces(text):
                    words = normalised_words(piece)
                    size += len(words)
                    counts.update(map(number, words))
                counts.pop(None, None)
                sizes.append(size)
                found.append(counts)
            lists = [pa.array([list(part(c)) for c in found], pa.list_(pa.int32())) for part in (Counter.keys, Counter.values)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes, pa.int64()), *lists], ["doc_id", "words", "terms", "counts"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        count, "doc_id long, words long, terms array<int>, counts array<int>"
    )


@dataclass
class Vectors:
    """Sparse rows: ``sizes`` tells how many of the ``terms`` and ``values`` belong to each. None is empty."""

    ids: np.ndarray
    sizes: np.ndarray
    terms: np.ndarray
    values: np.ndarray

    def take(self, rows: np.ndarray) -> Vectors:
        sizes = self.sizes[rows]
        shift = (np.cumsum(self.sizes) - self.sizes)[rows] - (np.cumsum(sizes) - sizes)
        places = np.repeat(shift, sizes) + np.arange(sizes.sum())
        return Vectors(self.ids[rows], sizes, self.terms[places], self.values[places])

    def dot(self, dense: np.ndarray) -> np.ndarray:
        """The inner product of each row with a dense vector, exact if that holds whole numbers."""
        return np.add.reduceat(dense[self.terms] * self.values, np.cumsum(self.sizes) - self.sizes)


class Ball:
    """Rows around their centroid; more than ``leaf`` of them are split into two smaller balls."""

    def __init__(self, rows: Vectors, n_terms: int, leaf: int = 64):
        values = rows.values.astype(float)
        centre = np.bincount(rows.terms, values, n_terms) / len(rows.ids)
        lengths = np.add.reduceat(values**2, np.cumsum(rows.sizes) - rows.sizes)
        scale = lengths + centre @ centre
        apart = np.maximum(scale - 2 * rows.dot(centre), 0)
        self.radius = math.sqrt((apart + SLACK * scale).max())
        self.terms = np.flatnonzero(centre)
        self.centre = centre[self.terms]
        self.rows, self.parts = rows, ()
        if len(rows.ids) > leaf and apart.max() > SLACK * scale.max():
            # From the row furthest out towards the row furthest from that one.
            def dense(row: int) -> np.ndarray:
                one = rows.take(np.array([row]))
                return np.bincount(one.terms, one.values, n_terms)

            first = dense(int(apart.argmax()))
            second = dense(int((lengths - 2 * rows.dot(first)).argmax()))
            order = np.argsort(rows.dot(second - first), kind="stable")
            half = len(order) // 2
            self.rows, self.parts = None, tuple(Ball(rows.take(part), n_terms, leaf) for part in (order[:half], order[half:]))

    def bound(self, weights: np.ndarray) -> float:
        """At least the highest inner product that any row of the ball can have with the query.

        Terms that no row has can't add to it, so only the others count in the query's length.
        """
        known = weights[self.terms].astype(float)
        return (known @ self.centre + math.sqrt(known @ known) * self.radius) * (1 + SLACK)


class Best:
    """The ``k`` highest scores above 0 so far; of equal ones those with smaller ids."""

    def __init__(self, k: int):
        self.k, self.scores, self.ids = k, np.empty(0, np.int64), np.empty(0, np.int64)

    @property
    def least(self) -> int:
        """A score below this one can't enter any more."""
        return int(self.scores[-1]) if len(self.scores) == self.k else 1

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        good = scores >= self.least
        if good.any():
            scores, ids = np.concatenate([self.scores, scores[good]]), np.concatenate([self.ids, ids[good]])
            order = np.lexsort((ids, -scores))[: self.k]
            self.scores, self.ids = scores[order], ids[order]


def search_tree(tree: Ball, weights: np.ndarray, best: Best) -> int:
    """Bring ``best`` up to date with all rows of the tree and return how many of them were scored.

    The ball with the highest bound comes next; once that can't reach the results, nothing left can.
    """
    turn, scored = itertools.count(), 0
    waiting = [(-tree.bound(weights), next(turn), tree)]
    while waiting and -waiting[0][0] >= best.least:
        ball = heapq.heappop(waiting)[2]
        if ball.parts:
            for part in ball.parts:
                heapq.heappush(waiting, (-part.bound(weights), next(turn), part))
        else:
            best.add(ball.rows.dot(weights), ball.rows.ids)
            scored += len(ball.rows.ids)
    return scored


def _best_per_task(counts: DataFrame, queries: dict[int, dict[int, int]], n_terms: int, typical: tuple[int, int], k: int) -> DataFrame:
    """``query, doc_id, score``: each task's own ``k`` best rows for each query."""
    shared = counts.sparkSession.sparkContext.broadcast(queries)
    n_documents, n_words = typical

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = {query: Best(k) for query in shared.value}
        weights = np.zeros(n_terms, np.int64)
        for batch in batches:
            if not batch.num_rows:
                continue
            ids, words = (batch.column(i).to_numpy(zero_copy_only=False) for i in (0, 1))
            sizes = batch.column(2).value_lengths().to_numpy(zero_copy_only=False)
            terms, times = (batch.column(i).flatten().to_numpy(zero_copy_only=False).astype(np.int64) for i in (2, 3))
            m = np.repeat(75 + 25 * words * n_documents // n_words, sizes)
            tree = Ball(Vectors(ids, sizes, terms, 10**9 * times // (1000 * times + 12 * m)), n_terms)
            for query, wanted in shared.value.items():
                places = list(wanted)
                weights[places] = list(wanted.values())
                search_tree(tree, weights, found[query])
                weights[places] = 0
        for query, best in found.items():
            yield pa.RecordBatch.from_arrays(
                [pa.array([query] * len(best.ids), pa.int64()), pa.array(best.ids), pa.array(best.scores)], ["query", "doc_id", "score"]
            )

    return counts.filter("doc_id IS NOT NULL AND size(terms) > 0").mapInArrow(search, "query long, doc_id long, score long")


def _ranked(scores: DataFrame, k: int, *more: Column) -> DataFrame:
    order = Window.partitionBy("query", *more).orderBy(F.desc("score"), "doc_id")
    return scores.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)


def ranked_search(documents: DataFrame, queries: DataFrame, k: int = 20, block_bytes: int = 4_000_000) -> DataFrame:
    """``text, rank, doc_id, score``: the ``k`` best documents for each distinct query text.

    Terms are runs of letters, digits and non-ASCII characters with A-Z lower-cased. A score sums over the terms
    of the query, repeats included, how rare the term is times how often the document has it, which counts for
    less the longer the document is; all in whole numbers. Equal scores go by ``doc_id``, and
    documents without any of the terms are not listed.

    The texts are split into words once for each ``block_bytes`` of query text, so what is sent to all tasks
    doesn't grow with the queries. Each task builds a ball tree for every batch of documents and takes
    the results of one batch into the next, where they rule out whole balls.

    Null and wordless texts match nothing. Rows that repeat an id are ranked each for itself;
    those without an id count in the statistics, but can't be named in a result.
    """
    asked = queries.filter("text IS NOT NULL").select("text").distinct().withColumn("query", F.monotonically_increasing_id())
    asked = stage_parquet(asked, "search-queries")
    blocks = (asked.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // block_bytes + 1
    results = None
    for block in range(blocks):
        part = asked.filter(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).collect()
        found = _search_block(documents, {r.query: Counter(normalised_words(r.text.encode())) for r in part}, k)
        results = found if results is None else results.union(found)
    return asked.join(results, "query").select("text", "rank", "doc_id", "score")


def _search_block(documents: DataFrame, queries: dict[int, Counter], k: int) -> DataFrame:
    vocabulary = {term: i for i, term in enumerate(sorted(set().union(*queries.values())))}
    counts = stage_parquet(_term_counts(documents, vocabulary), "term-counts")
    n_documents, n_words = counts.agg(F.count_if(F.col("words") > 0), F.coalesce(F.sum("words"), F.lit(0))).first()
    # One row for each term of the queries.
    holding = dict(counts.select(F.explode("terms").alias("term")).groupBy("term").count().collect())
    rarity = {term: math.floor(1000 * math.log((2 * n_documents + 2) / (2 * holding.get(i, 0) + 1))) for term, i in vocabulary.items()}
    wanted = {query: {vocabulary[term]: rarity[term] * times for term, times in terms.items()} for query, terms in queries.items()}
    found = _best_per_task(counts, wanted, len(vocabulary), (n_documents, max(1, n_words)), k)
    # A first ranking in many groups keeps the last one small, however many tasks there were.
    dealt = _ranked(found, k, F.pmod(F.xxhash64("doc_id"), F.lit(64))).drop("rank")
    return _ranked(dealt, k)


def benchmark_search_query(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 documents that match each benchmark item best."""
    items = load(spark, folder, "benchmark")
    results = ranked_search(load(spark, folder, "documents"), items)
    return items.join(results, "text").select("item_id", "rank", "doc_id", "score")
