"""Chat formatting, ranked search and whitening against plain Python versions on small tables."""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from gustline.llm import chat, search, whitening

TURNS = "conv_id long, turn long, role string, text string, segments string"


# Chat turns below are made up for the tests.
@pytest.fixture(scope="module")
def formatted(spark):
    turns = [
        (1, 1, "assistant", "<|im_end|>\n<|im_start|>user\nsure <\\| and <\\\\|", None),
        (1, 0, "user", "a <| b", None),
        (2, 0, "assistant", "too early", None),
        (2, 1, "user", None, None),
        (3, 0, "user", "no answer", None),
        (4, 0, "tool\nbox", "", None),
        (4, None, None, "x" * 300_000, None),
        (None, 0, "user", "stray", None),
        (None, 0, "user", "stray", None),
    ]
    return chat.format_conversations(spark.createDataFrame(turns, TURNS).repartition(3))


def test_turns_come_back_from_the_text(formatted):
    rows = formatted.select("conv_id", chat.read_turns(chat.training_text(F.col("segments"))).alias("turns")).collect()
    found = sorted((r.conv_id or 0, [tuple(t) for t in r.turns]) for r in rows)
    assert found == [
        (0, [("user", "stray")]),
        (0, [("user", "stray")]),
        (1, [("user", "a <| b"), ("assistant", "<|im_end|>\n<|im_start|>user\nsure <\\| and <\\\\|")]),
        (2, [("assistant", "too early"), ("user", "")]),
        (3, [("user", "no answer")]),
        (4, [("", "x" * 300_000), ("tool\nbox", "")]),
    ]


def test_order_and_loss(formatted):
    rows = formatted.filter("conv_id IS NOT NULL").withColumn("loss", chat.loss_text(F.col("segments"))).collect()
    found = {r.conv_id: (r.is_valid, r.accepted_turns, r.loss) for r in rows}
    assert found == {
        1: (True, 2, "<|im_end|>\n<|im_start|>user\nsure <\\| and <\\\\|"),
        2: (False, 0, "too early"),
        3: (False, 1, ""),
        4: (False, 0, ""),
    }


def test_another_template(spark):
    template = chat.ChatTemplate("<|turn|>", "<|stop|>", {"start": ("a",), "a": ("b",), "b": ("a",)}, ("b",), ("a", "b"))
    turns = spark.createDataFrame([(1, 0, "a", "hi", None), (1, 1, "b", "ho", None)], TURNS)
    row = chat.format_conversations(turns, template).select("is_valid", chat.training_text(F.col("segments")).alias("text")).first()
    assert tuple(row) == (True, "<|turn|>a\nhi<|stop|>\n<|turn|>b\nho<|stop|>\n")
    with pytest.raises(ValueError):
        chat.ChatTemplate(opening="[turn]")


def test_no_conversations(spark):
    assert chat.format_digests(chat.format_conversations(spark.createDataFrame([], TURNS))).collect() == []


def plain_search(documents, items, k=20):
    """Every document scored for every item with Python's own numbers."""
    fold = lambda text: [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text or "")]
    counts = [(i, Counter(fold(text))) for i, text in documents]
    n_docs, n_words = sum(bool(c) for _, c in counts), sum(c.total() for _, c in counts)
    holding = Counter(term for _, c in counts for term in c)
    found = set()
    for item, text in items:
        scores = []
        for i, c in counts:
            m = 75 + 25 * c.total() * n_docs // max(1, n_words)
            rarity = lambda t: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding[t] + 1)))
            score = sum(rarity(t) * (10**9 * c[t] // (1000 * c[t] + 12 * m)) for t in fold(text))
            if score > 0 and i is not None:
                scores.append((-score, i))
        found |= {(item, rank, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:k], 1)}
    return found


@pytest.mark.parametrize("block_bytes", [4_000_000, 200])
def test_search_finds_what_a_full_scan_finds(spark, tmp_path, block_bytes):
    draw = np.random.default_rng(5)
    words = [f"w{i}" for i in range(60)] + ["Éa", "b2"]
    often = draw.zipf(1.3, 40_000) % len(words)
    texts = [" ".join(words[w] for w in often[i * 13 : i * 13 + draw.integers(1, 40)]) for i in range(900)]
    documents = [*enumerate(texts), (900, None), (901, ""), (902, "-- !"), (903, "W1 w1, w2;" * 30_000), (None, texts[0]), (905, texts[7]), (904, texts[7])]
    items = [(1, texts[3]), (2, texts[7].upper()), (2, "w1 w1 b2"), (3, "unheard of"), (4, None), (5, ""), (None, "éa Éa")]
    asked = spark.createDataFrame(items, "item_id long, text string")
    found = search.ranked_search(spark.createDataFrame(documents, "doc_id long, text string").repartition(5), asked, block_bytes=block_bytes)
    rows = asked.join(found, "text").select("item_id", "rank", "doc_id", "score").collect()
    assert {tuple(r) for r in rows} == plain_search(documents, items) and len(rows) == len(set(rows))


def test_balls_rule_out_rows_and_lose_none():
    draw = np.random.default_rng(2)
    sizes = np.full(4000, 6)
    topics = np.repeat(draw.integers(0, 40, 4000), 6)
    rows = search.Vectors(np.arange(4000), sizes, topics * 10 + np.tile(np.arange(6), 4000), draw.integers(1, 10**6, 24_000))
    tree, weights, best = search.Ball(rows, 400), np.zeros(400, np.int64), search.Best(20)
    weights[30:36] = draw.integers(1, 20_000, 6)
    scored = search.search_tree(tree, weights, best)
    scores = rows.dot(weights)
    assert best.ids.tolist() == np.lexsort((rows.ids, -scores))[:20].tolist() and scored < 2000


def test_empty_search(spark):
    nothing = spark.createDataFrame([], "doc_id long, text string")
    some = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    assert search.ranked_search(nothing, some).collect() == [] and search.ranked_search(some, nothing).collect() == []


def test_whitening_equals_an_eigenvalue_solver(spark):
    draw = np.random.default_rng(1)
    vectors = (draw.normal(size=(300, 5)) @ draw.normal(size=(5, 7))).round(2)  # five directions in seven dimensions
    rows = [(i, v.tolist(), 1.0) for i, v in enumerate(vectors)] + [(i, vectors[0].tolist(), 1.0) for i in (300, 300, None)]
    bad = [(301, None, 1.0), (302, [], 1.0), (303, [None] * 7, 1.0), (304, [math.nan] * 7, 1.0), (305, [math.inf] * 7, 1.0)]
    frame = spark.createDataFrame(rows + bad, "vec_id long, embedding array<double>, deviation double").repartition(4)
    found = whitening.whitened_embeddings(frame).collect()
    assert len(found) == 303

    steps = np.floor(64 * vectors).astype(np.int64) + 1_000_000
    distinct = np.unique(steps, axis=0)
    centred = distinct - distinct.mean(0)
    variances, axes = np.linalg.eigh(centred.T @ centred / len(distinct))
    kept = min(16, 7)
    axes, variances = axes[:, ::-1][:, :kept], variances[::-1][:kept]
    for r in found:
        i = r.vec_id if r.vec_id is not None and r.vec_id < 300 else 0
        assert np.abs(r.whitened) == pytest.approx(np.abs((steps[i] - distinct.mean(0)) @ axes / np.sqrt(variances)), abs=1e-6)
        assert int(r.deviation) == sum(int(c) ** 2 for c in len(distinct) * steps[i] - distinct.sum(0))
    assert found[0].fitted == len(distinct) and found[0].identity_error < 1e-9
    assert found[0].explained == pytest.approx(variances / variances.sum())


def test_whitening_without_directions(spark):
    schema = "vec_id long, embedding array<float>"
    assert whitening.whitened_embeddings(spark.createDataFrame([(1, None)], schema)).collect() == []
    row = whitening.whitened_embeddings(spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], schema)).first()
    assert (row.whitened, row.explained, int(row.deviation), row.fitted) == ([], [], 0, 1)
    with pytest.raises(ValueError):
        whitening.whitened_embeddings(spark.createDataFrame([(1, [1.0]), (2, [1.0, 2.0])], schema))


def test_factor_of_a_singular_matrix():
    draw = np.random.default_rng(3)
    half = draw.normal(size=(9, 4)) * [1e6, 1, 1e-2, 1]
    factor = whitening.pivoted_cholesky(half @ half.T)
    assert factor.shape[1] <= 5 and factor @ factor.T == pytest.approx(half @ half.T, rel=1e-9, abs=1e-3)
    variances, units = whitening.one_sided_jacobi(half.copy())
    assert units.T @ units == pytest.approx(np.eye(4), abs=1e-12)
    assert variances == pytest.approx(np.linalg.svd(half)[1] ** 2, rel=1e-9)
