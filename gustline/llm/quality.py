"""Document quality by co-training: what a text says and how its page looks teach each other."""

from __future__ import annotations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gustline.llm.toxicity import fitted_chance
from gustline.tables import load

#: Slots that character trigrams of the text are hashed to.
SLOTS = 2048
METADATA = ("source", "lang")


def content_view(text: bytes) -> np.ndarray:
    """Square roots of the shares of a text's hashed character trigrams."""
    codes = np.frombuffer(text, np.uint8).astype(np.uint32)
    if len(codes) < 3:
        return np.zeros(SLOTS, np.float32)
    grams = (codes[:-2] * np.uint32(0x01000193) ^ codes[1:-1]) * np.uint32(0x01000193) ^ codes[2:]
    counts = np.bincount((grams * np.uint32(0x9E3779B1)) >> np.uint32(21), minlength=SLOTS)
    return np.sqrt(counts / counts.sum()).astype(np.float32)


def page_view(text: bytes, source: str | None, lang: str | None) -> np.ndarray:
    """Lengths, layout and character classes of a page, with its hashed source and language."""
    codes = np.frombuffer(text, np.uint8)
    classes = np.bincount(_CLASS[codes], minlength=6)[:6] / max(1, len(codes))
    lines = text.count(b"\n") + 1
    numbers = [np.log1p(len(codes)) / 10, np.log1p(lines) / 5, np.log1p(len(codes) / lines) / 10]
    named = np.zeros(32)
    named[xxhash.xxh32_intdigest(source or "") % 24] = 0.3
    named[24 + xxhash.xxh32_intdigest(lang or "") % 8] = 0.3
    return np.concatenate([numbers, 5 * np.sqrt(classes), named]).astype(np.float32)


#: Class of each byte: lower case, capital, digit, white space, other ASCII, non-ASCII.
_CLASS = np.array(
    [0 if 97 <= b <= 122 else 1 if 65 <= b <= 90 else 2 if 48 <= b <= 57 else 3 if b in b" \t\n\r\x0b\f" else 4 if b < 128 else 5 for b in range(256)]
)


def _linear(rows: np.ndarray, good: np.ndarray, weight: np.ndarray, steps: int = 300) -> np.ndarray:
    """Logistic regression by accelerated gradient steps; the last value is the bias."""
    design = np.hstack([rows, np.ones((len(rows), 1), rows.dtype)])
    weight = (weight / weight.sum()).astype(np.float32)
    # The rows' mean square bounds the curvature, so this step never overshoots.
    rate = 4 / max(1e-9, float((weight * (design**2).sum(axis=1)).sum()))
    theta = ahead = np.zeros(design.shape[1], np.float32)
    for step in range(steps):
        chance = 1 / (1 + np.exp(-np.clip(ahead @ design.T, -30, 30)))
        moved = ahead - np.float32(rate) * ((weight * (chance - good)).astype(np.float32) @ design + np.float32(1e-5) * ahead)
        theta, ahead = moved, moved + np.float32(step / (step + 3)) * (moved - theta)
    return theta


def _inputs(theta: np.ndarray, rows: np.ndarray) -> np.ndarray:
    return rows @ theta[:-1] + theta[-1]


class QualityModel:
    """A linear model for each view, and the scale of each in the combined log odds."""

    def __init__(self, content: np.ndarray, page: np.ndarray, scales: np.ndarray):
        self.content, self.page, self.scales = content, page, scales

    def score(self, text: bytes, source: str | None, lang: str | None) -> tuple[float, float, float]:
        """The chance of good quality by content, by page, and by both."""
        content = _inputs(self.content, content_view(text)) * self.scales[0, 0] + self.scales[0, 1]
        page = _inputs(self.page, page_view(text, source, lang)) * self.scales[1, 0] + self.scales[1, 1]
        both = self.scales[2, 0] * (content + page) + self.scales[2, 1]
        return tuple(float(1 / (1 + np.exp(-np.clip(x, -30, 30)))) for x in (content, page, both))


def co_train(content: np.ndarray, page: np.ndarray, label: np.ndarray, rounds: int = 4, share: float = 0.1) -> QualityModel:
    """Train both views; ``label`` is 1, 0, or -1 where unknown.

    In each round either view labels the rows without label that it is surest of,
    ``share`` of them on each side in proportion to the known classes, and the other view
    learns from these at half weight. Every fifth labelled row is left out and sets the scales.
    """
    labelled = np.flatnonzero(label >= 0)
    left, taught = labelled[::5], np.setdiff1d(labelled, labelled[::5])
    free = np.flatnonzero(label < 0)
    views, lent = (content, page), [{}, {}]
    good = float(label[labelled].mean())
    for turn in range(rounds):
        models = []
        for view, extra in zip(views, lent):
            rows = np.concatenate([taught, np.fromiter(extra, np.int64, len(extra))])
            known = np.concatenate([label[taught], np.fromiter(extra.values(), np.int64, len(extra))])
            weight = np.concatenate([np.ones(len(taught)), np.full(len(extra), 0.5)])
            balance = np.where(known == 1, 0.5 / max(1, (known == 1).sum()), 0.5 / max(1, (known == 0).sum()))
            models.append(_linear(view[rows], known, weight * balance))
        for own, other in ((0, 1), (1, 0)):
            sure = free[np.argsort(_inputs(models[own], views[own][free]))]
            taken = (turn + 1) * share * len(free) / rounds
            low, high = int(taken * (1 - good)), int(taken * good)
            lent[other] = {int(i): 0 for i in sure[:low]} | {int(i): 1 for i in sure[len(sure) - high :]}
    inputs = [_inputs(model, view[left]) for model, view in zip(models, views)]
    scales = [fitted_chance(x, label[left], good) for x in inputs]
    both = sum(x * a + b for x, (a, b) in zip(inputs, scales))
    return QualityModel(models[0], models[1], np.array([*scales, fitted_chance(both, label[left], good)]))


def train_on(documents: DataFrame, labels: DataFrame, labelled: int = 2500, unlabelled: int = 2500) -> QualityModel | None:
    """Train on at most ``labelled`` documents with a quality label and ``unlabelled`` without, drawn by hash.

    None if the labels don't hold both classes.
    """
    known = labels.filter("doc_id IS NOT NULL AND quality IN (0, 1)").select("doc_id", F.col("quality").cast("int").alias("quality"))
    ids = documents.select("doc_id").filter("doc_id IS NOT NULL")
    some = lambda frame, n: frame.orderBy(F.xxhash64("doc_id")).limit(n)
    picked = some(known, labelled).union(some(ids.join(known, "doc_id", "left_anti"), unlabelled).select("doc_id", F.lit(-1)))
    # A bounded broadcast: as many ids as are drawn.
    columns = [F.col(c) if c in documents.columns else F.lit(None).cast("string").alias(c) for c in METADATA]
    rows = documents.select("doc_id", F.col("text").cast("binary").alias("text"), *columns).join(F.broadcast(picked), "doc_id")
    views, pages, label = [], [], []
    for row in rows.toLocalIterator():
        text = bytes(row.text or b"")
        views.append(content_view(text))
        pages.append(page_view(text, row.source, row.lang))
        label.append(row.quality)
    label = np.array(label, np.int64)
    if {0, 1} - set(label.tolist()):
        return None
    return co_train(np.array(views), np.array(pages), label)


def quality_scores(documents: DataFrame, labels: DataFrame, least: float = 0.5) -> DataFrame:
    """All columns of the documents, with ``content_score, page_score, quality_score, accepted`` added.

    ``labels`` has ``doc_id, quality`` with 1 for good. Scores are chances from 0 to 1 over the whole
    text; ``accepted`` says whether the combined one reaches ``least``. Null texts are
    scored as empty, a null source or language as a value of its own. Without labels of both
    classes nothing can be told: scores are 1 and all rows are accepted. Existing columns
    with the names of the new ones are replaced.
    """
    added = ("content_score", "page_score", "quality_score", "accepted")
    kept = [c for c in documents.columns if c not in added]
    model = train_on(documents, labels)
    if model is None:
        return documents.select(*kept, *[F.lit(1.0).alias(c) for c in added[:3]], F.lit(True).alias("accepted"))
    shared = documents.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("content_score double, page_score double, quality_score double")
    def score(texts: pd.Series, sources: pd.Series, langs: pd.Series) -> pd.DataFrame:
        rows = [shared.value.score(bytes(t or b""), s, l) for t, s, l in zip(texts, sources, langs)]
        return pd.DataFrame(rows, columns=added[:3])

    columns = [F.col(c).cast("string") if c in kept else F.lit(None).cast("string") for c in METADATA]
    scored = documents.select(*kept, score(F.col("text").cast("binary"), *columns).alias("_scores"))
    return scored.select(*kept, "_scores.*", (F.col("_scores.quality_score") >= least).alias("accepted"))


def without_low_quality(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that the classifier accepts, unchanged."""
    return quality_scores(documents, labels).filter("accepted").select(documents.columns)


def quality_query(spark: SparkSession, folder: str) -> DataFrame:
    """Quality scores of every document."""
    scored = quality_scores(load(spark, folder, "documents"), load(spark, folder, "labels"))
    return scored.select("doc_id", "content_score", "page_score", "quality_score", "accepted")
