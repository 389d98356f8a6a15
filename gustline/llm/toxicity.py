"""Toxicity scores from averaged subword embeddings and a linear softmax, trained jointly in numpy."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gustline.llm.text import byte_texts
from gustline.tables import load

#: Rows of the embedding table, shared by all subwords, and the length of a row.
BUCKETS, SIZE = 1 << 16, 8
EDGES = b".,;:!?\"'()[]{}*#$%&|-_"
#: Bytes of a marked word that count as one word, and of the longest subword inside.
PIECE, GRAM = 66, 5


def subwords(marked: bytes) -> list[int]:
    """Embedding rows of a marked word, or a piece of one, and of its character 3- to 5-grams."""
    grams = {marked} | {marked[i : i + n] for n in range(3, GRAM + 1) for i in range(len(marked) - n + 1)}
    return [xxhash.xxh32_intdigest(gram) % BUCKETS for gram in grams]


def words_of(text: bytes) -> list[bytes]:
    """White-space words in lower case without punctuation at their ends, which are marked by ``<`` and ``>``.

    A longer run without white space, as in Chinese or Thai, gives several words. They overlap, so
    that every subword lies whole in one of them.
    """
    found = []
    for raw in text.lower().split():
        if word := raw.strip(EDGES):
            marked = b"<" + word + b">"
            if len(marked) <= PIECE:
                found.append(marked)
            else:
                found += [marked[i : i + PIECE] for i in range(0, len(marked) - GRAM + 1, PIECE - GRAM + 1)]
    return found


class ToxicityModel(dict):
    """Scores texts; as a dictionary it remembers the pull of a bounded number of words.

    The pull of a word is the mean, over its subwords, of the embedding times the
    difference between the two softmax columns. As averaging and softmax inputs
    are linear, the mean pull of its words is all that a text's score needs.
    """

    def __init__(self, pull: np.ndarray, bias: float, scale: float = 1.0, shift: float = 0.0):
        super().__init__()
        self.pull, self.bias, self.scale, self.shift = pull, bias, scale, shift

    def __reduce__(self):
        return ToxicityModel, (self.pull, self.bias, self.scale, self.shift)

    def __missing__(self, word: bytes) -> float:
        if len(self) >= 500_000:
            self.clear()
        value = self[word] = float(self.pull[subwords(word)].mean())
        return value

    def softmax_input(self, text: bytes) -> float:
        words = words_of(text)
        pulls = np.fromiter(map(self.__getitem__, words), np.float64, len(words))
        return self.bias + (pulls.mean() if len(words) else 0.0)

    def score(self, text: bytes) -> float:
        return float(1 / (1 + np.exp(-np.clip(self.softmax_input(text) * self.scale + self.shift, -30, 30))))


def _bag(text: bytes, known: dict[bytes, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """The distinct embedding rows of a text and the share that each has in its average."""
    words = words_of(text)
    for word in words:
        if word not in known:
            known[word] = np.array(subwords(word), np.int32)
    if not words:
        return np.empty(0, np.int32), np.empty(0, np.float32)
    ids = np.concatenate([known[word] for word in words])
    share = np.concatenate([np.full(len(known[word]), 1 / len(words) / len(known[word])) for word in words])
    rows, place = np.unique(ids, return_inverse=True)
    return rows, np.bincount(place, share).astype(np.float32)


def train(texts: list[bytes], toxic: np.ndarray, toxic_share: float, rounds: int = 8, seed: int = 3) -> ToxicityModel:
    """Fit embeddings and softmax together by gradient steps on labelled texts.

    The first embedding column starts at how much more often toxic texts hold the
    subword than clean ones, the others at random. Every fifth text is left out and
    sets the final scale and shift, so that scores are chances where ``toxic_share``
    of all labelled rows are toxic.
    """
    rng = np.random.default_rng(seed)
    known: dict[bytes, np.ndarray] = {}
    bags = [_bag(text, known) for text in texts]
    taught = np.array([i for i in range(len(texts)) if i % 5])
    counts = [np.full(BUCKETS, 0.0), np.full(BUCKETS, 0.0)]
    for i in taught:
        counts[toxic[i]][bags[i][0]] += 1
    sizes = [max(1, int((toxic[taught] == c).sum())) for c in (0, 1)]
    odds = [(counts[c] + 2) / (sizes[c] + 4) for c in (0, 1)]
    table = rng.normal(0, 0.01, (BUCKETS, SIZE)).astype(np.float32)
    table[:, 0] = np.log(odds[1] / odds[0])
    softmax = rng.normal(0, 0.1, (SIZE, 2)).astype(np.float32)
    softmax[0] = (-5, 5)
    bias, seen = np.zeros(2), np.full(BUCKETS, 1e-4)
    for turn in range(rounds):
        order = rng.permutation(taught)
        for start in range(0, len(order), 32):
            batch = order[start : start + 32]
            ids, share = (np.concatenate([bags[i][part] for i in batch]) for part in (0, 1))
            owner = np.repeat(np.arange(len(batch)), [len(bags[i][0]) for i in batch])
            hidden = np.stack([np.bincount(owner, table[ids, k] * share, len(batch)) for k in range(SIZE)], axis=1)
            inputs = hidden @ softmax + bias
            error = np.exp(inputs - inputs.max(axis=1, keepdims=True))
            error /= error.sum(axis=1, keepdims=True)
            error[np.arange(len(batch)), toxic[batch]] -= 1
            step = (error @ softmax.T)[owner] * share[:, None]
            seen += np.bincount(ids, (step**2).sum(axis=1), BUCKETS)
            np.subtract.at(table, ids, (0.1 * step / np.sqrt(seen[ids])[:, None]).astype(np.float32))
            softmax -= 0.1 * hidden.T @ error / len(batch)
            bias -= 0.1 * error.mean(axis=0)
    model = ToxicityModel(table @ (softmax[:, 1] - softmax[:, 0]), float(bias[1] - bias[0]))
    left = np.arange(0, len(texts), 5)
    inputs = np.array([model.softmax_input(texts[i]) for i in left])
    model.scale, model.shift = fitted_chance(inputs, toxic[left], toxic_share)
    return model


def fitted_chance(inputs: np.ndarray, label: np.ndarray, share: float) -> tuple[float, float]:
    """Scale and shift that turn inputs into log odds of label 1, when ``share`` of all rows have it."""
    spread = inputs.std() or 1.0
    weight = np.where(label == 1, share / max(label.mean(), 1e-9), (1 - share) / max(1 - label.mean(), 1e-9))
    design, theta, hold = np.stack([(inputs - inputs.mean()) / spread, np.ones(len(inputs))], axis=1), np.zeros(2), np.array([1e-2, 1e-3])
    for _ in range(50):
        chance = 1 / (1 + np.exp(-np.clip(design @ theta, -30, 30)))
        curve = (design * (weight * chance * (1 - chance))[:, None]).T @ design + np.diag(hold)
        theta -= np.clip(np.linalg.solve(curve, design.T @ (weight * (chance - label)) + hold * theta), -2, 2)
    return float(theta[0] / spread), float(theta[1] - theta[0] * inputs.mean() / spread)


def train_on(documents: DataFrame, labels: DataFrame, rows_per_class: int = 2000) -> ToxicityModel:
    """Train on at most ``rows_per_class`` labelled documents of each class, drawn by hash.

    ``labels`` has ``doc_id`` and ``toxic``; rows without either, or without a document,
    teach nothing. With one class or none the model scores every text by the share of
    toxic labels.
    """
    known = labels.filter("doc_id IS NOT NULL AND toxic IN (0, 1)").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    counts = {r.toxic: r["count"] for r in known.groupBy("toxic").count().collect()}
    share = counts.get(1, 0) / max(1, sum(counts.values()))
    if len(counts) < 2:
        return ToxicityModel(np.zeros(BUCKETS), 8.0 * (2 * share - 1) if counts else 0.0)
    picked = [known.filter(F.col("toxic") == c).orderBy(F.xxhash64("doc_id")).limit(rows_per_class) for c in (0, 1)]
    # At most twice rows_per_class ids: a bounded broadcast.
    sample = documents.select("doc_id", F.col("text").cast("binary").alias("text")).join(
        F.broadcast(picked[0].union(picked[1])), "doc_id"
    )
    rows = sorted(sample.collect(), key=lambda r: r.doc_id)
    return train([bytes(r.text or b"") for r in rows], np.array([r.toxic for r in rows]), share)


def toxicity_scores(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id, score, predicted`` of every row, from its whole text alone.

    A null or wordless text gets the score of a text without any pull. A row
    without ``doc_id`` is scored like any other.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = pa.array([shared.value.score(text) for text in byte_texts(batch.column(1))], pa.float64())
            yield pa.RecordBatch.from_arrays([batch.column(0), scores], ["doc_id", "score"])

    scored = documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(score, "doc_id long, score double")
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def toxicity_query(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document; a fifth of the ids, chosen by checksum, is never trained on."""
    documents, labels = load(spark, folder, "documents"), load(spark, folder, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    model = train_on(documents, labels.filter(~held_out))
    return toxicity_scores(documents, model).select("doc_id", held_out.alias("held_out"), "score", "predicted")
