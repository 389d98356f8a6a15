"""Corpus operators on small tables built here, checked by hand or against plain Python versions."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from gustline.llm import decontaminate, fingerprints, mixing, near_duplicates, pages, quality, redirects, repeats, sharding, toxicity

DOCUMENTS = "doc_id bigint, text string, lang string, source string, mean double, hash string, shard string"


def words(seed: int, n: int) -> list[str]:
    draw = random.Random(seed)
    return ["".join(draw.choice("abdeghilmnorstu") for _ in range(draw.randint(2, 8))) for _ in range(n)]


def table(spark, texts: dict):
    """Documents with made-up columns whose names an operator might want for itself."""
    return spark.createDataFrame([(i, t, "en", f"s{(i or 0) % 2}", 1.0, "x", "y") for i, t in texts.items()], DOCUMENTS)


@pytest.fixture(scope="module")
def odd(spark):
    """Null and empty texts, a null id, copies, a near copy, and a long text of one word."""
    base = words(1, 200)
    near = [*base[:100], "changed", *base[101:]]
    texts = {None: "no id", 1: None, 2: "", 3: " \n ", 4: " ".join(base), 5: " ".join(base).upper(), 6: " ".join(near), 7: "a " * 50_000, 8: "one"}
    return table(spark, texts).union(table(spark, {8: "one"}))


def test_near_copies_form_one_group(odd):
    rows = {r.doc_id: r for r in near_duplicates.near_duplicate_groups(odd).collect()}
    assert [rows[i].component_id for i in range(1, 9)] == [1, 2, 3, 4, 4, 4, 7, 8]
    assert [rows[i].n_shingles for i in (1, 2, 3, 4, 7, 8)] == [0, 0, 0, 196, 1, 1]
    assert rows[4].kept and not rows[6].kept and not rows[None].kept


def test_one_row_of_each_group_stays(spark):
    """Repeated rows, rows without id, and an id on two texts, one of them a copy."""
    a, b, c, d = (" ".join(words(i, 60)) for i in range(40, 44))
    rows = [(1, a), (1, a), (2, a), (3, b), (4, a), (4, c), (None, d), (None, d), (None, b)]
    documents = spark.createDataFrame(rows, "doc_id int, text string").withColumn("row", F.lit("own"))
    kept = near_duplicates.keep_one_of_each_group(documents)
    assert kept.columns == documents.columns
    assert sorted(((r.doc_id or 0, r.text, r.row) for r in kept.collect())) == sorted([(1, a, "own"), (3, b, "own"), (4, c, "own"), (0, d, "own")])


def test_no_link_is_lost_around_the_limit(spark):
    """A made-up family of texts whose likeness lies on both sides of 80 percent."""
    draw, base, texts = random.Random(5), words(2, 120), {}
    for i in range(60):
        texts[i] = " ".join(w if draw.random() > 0.02 * (i % 7) else f"x{i}" for w in base)
    sets = {i: {tuple(t.split()[k : k + 2]) for k in range(119)} for i, t in texts.items()}
    root = {i: i for i in texts}
    for _ in texts:
        for i in texts:
            for j in texts:
                if 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]):
                    root[i] = root[j] = min(root[i], root[j])
    found = near_duplicates.near_duplicate_groups(table(spark, texts), shingle_words=2)
    assert {r.doc_id: r.component_id for r in found.collect()} == root


def test_benchmark_windows_are_found_word_by_word(spark, odd):
    item, short = words(3, 20), ["tiny", "item"]
    texts = {1: " ".join(["x"] * 5 + item[2:17] + ["y"] * 5), 2: " ".join(item[:12]), 3: "A tiny, ITEM!", 4: None, 5: "tiny " * 100 + "item"}
    benchmark = spark.createDataFrame([(1, " ".join(item)), (2, " ".join(short)), (3, None), (None, "lost"), (4, "")], "item_id int, text string")
    expected = {1: (25, 15, ["1"], True), 2: (12, 0, [], False), 3: (3, 2, ["2"], True), 4: (0, 0, [], False), 5: (101, 2, ["2"], False)}
    for block in (16_000_000, 40):  # all at once, and in several scans
        rows = decontaminate.benchmark_hits(table(spark, texts), benchmark, block_bytes=block).collect()
        assert {r.doc_id: (r.n_words, r.n_hit, r["items"], r.contaminated) for r in rows} == expected
    assert decontaminate.without_contaminated(odd, benchmark.limit(0)).count() == odd.count()


def test_hits_belong_to_rows_not_ids(spark):
    """Repeated rows, rows without id and an id on two texts give a result each, in one scan or several."""
    items = [" ".join(words(i, 13)) for i in (70, 71, 72)]
    rows = [(1, items[0]), (1, items[0]), (None, items[1]), (None, "none"), (2, items[1]), (2, f"{items[2]} more")]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id int, text string")
    expected = sorted([(1, 13, 13, "0"), (1, 13, 13, "0"), (0, 13, 13, "1"), (0, 1, 0, ""), (2, 13, 13, "1"), (2, 14, 13, "2")])
    for block in (16_000_000, 40):
        found = decontaminate.benchmark_hits(spark.createDataFrame(rows, "doc_id int, text string"), benchmark, block_bytes=block).collect()
        assert sorted((r.doc_id or 0, r.n_words, r.n_hit, ",".join(r["items"])) for r in found) == expected


def test_repeated_passages_match_a_plain_search(spark, odd):
    shared = words(4, 60)
    texts = {i: " ".join(words(10 + i, 80) + (shared if i < 3 else shared[:49]) + words(30 + i, 70)) for i in range(5)}
    found = {(r.doc_id, r.start, r.end) for r in repeats.repeated_passages(table(spark, texts)).collect()}
    assert found == {(i, 80, 140) for i in range(3)}
    assert {r.doc_id for r in repeats.repeated_passages(odd).collect()} == {4, 5, 6}


def test_repeats_are_found_between_many_similar_quotes(spark):
    """A shared passage, surrounded by shortened quotes that hold one side of it or the other."""
    shared, texts = words(4, 60), {}
    for i in range(40):
        low, high = (0, 30 + i % 19) if i % 2 else (12 + i % 19, 60)
        texts[i] = " ".join(words(100 + i, 40) + shared[low:high] + words(200 + i, 40))
    texts[50] = " ".join(words(50, 40) + shared + words(51, 40))
    texts[60] = " ".join(sum((words(60 + i, 40) + shared for i in range(5)), []))
    split = {i: t.split() for i, t in texts.items()}
    owners = {}
    for i, text in split.items():
        for k in range(len(text) - 49):
            owners.setdefault(tuple(text[k : k + 50]), set()).add(i)
    expected = {(i, w) for i, t in split.items() for k in range(len(t) - 49) if len(owners[tuple(t[k : k + 50])]) > 1 for w in range(k, k + 50)}
    rows = repeats.repeated_passages(table(spark, texts)).collect()
    assert {(r.doc_id, w) for r in rows for w in range(r.start, r.end)} == expected
    assert len([r for r in rows if r.doc_id == 60]) == 5


def test_shards_stay_below_the_limit(spark, odd):
    texts = table(spark, {i: "é" * (i % 50) for i in range(400)})
    rows = sharding.with_shards(texts, 1000)
    assert rows.columns == ["doc_id", "text", "lang", "source", "mean", "hash", "shard", "shard_bytes"] and rows.count() == 400
    sizes = rows.groupBy("shard").agg(F.sum(F.octet_length("text")).alias("size"), F.max("shard_bytes").alias("told")).collect()
    assert all(r["size"] == r.told <= 1000 for r in sizes)
    names = [r.shard for r in sizes]
    assert not any(a != b and b.startswith(a) for a in names for b in names)
    assert sharding.with_shards(odd, 50_000).count() == odd.count()
    assert sharding.with_shards(odd.limit(0), 10).count() == 0


def test_equal_rows_are_dealt_to_parts(spark):
    rows = sharding.with_shards(table(spark, {1: "a" * 100}).crossJoin(spark.range(25).select()), 1000)
    assert sorted(r["count"] for r in rows.groupBy("shard").count().collect()) == [5, 10, 10]


def test_mixing_reaches_the_weights_and_repeats_itself(spark, odd):
    texts = spark.range(4000).select("id", F.when(F.col("id") < 3000, "big").otherwise("small").alias("source"), F.lit("t").alias("text"))
    mixed = mixing.mix_sources(texts.withColumnRenamed("id", "doc_id"), {"small": 3.0})
    counts = {r.source: r["count"] for r in mixed.groupBy("source").count().collect()}
    # 1000 and 3000 rows expected, with Poisson deviations of about 32 and 55.
    assert abs(counts["big"] - 1000) < 160 and abs(counts["small"] - 3000) < 280
    assert mixed.exceptAll(mixing.mix_sources(texts.withColumnRenamed("id", "doc_id"), {"small": 3.0})).isEmpty()
    assert mixing.mix_sources(odd).columns == odd.columns and mixing.mix_sources(odd.limit(0)).isEmpty()


def test_mixing_counts_are_inverse_poisson(spark):
    """One document alone in its source among many, compared with sums of plain Poisson probabilities."""
    texts = spark.range(30_000).select(F.col("id").alias("doc_id"), F.when(F.col("id") == 7, "rare").when(F.col("id") < 60, "few").otherwise("big").alias("source"), F.lit("t").alias("text"))
    counts = {r.doc_id: r["count"] for r in mixing.mix_sources(texts, seed=5).groupBy("doc_id").count().collect()}
    sizes = {"rare": 1, "few": 59, "big": 29_940}
    for row in texts.filter("doc_id < 200").withColumn("point", F.shiftrightunsigned(F.xxhash64(F.lit(5), "doc_id", "text"), 11) / float(1 << 53)).collect():
        mean, k, reached = 10_000 / sizes[row.source], 0, 0.0
        while (reached := reached + math.exp(k * math.log(mean) - mean - math.lgamma(k + 1))) <= row.point:
            k += 1
        assert counts.get(row.doc_id, 0) == k


def test_url_decisions_reach_aliases(spark):
    rows = [
        (1, "http://A.org/x", '<link rel="canonical" href="https://b.net/es/1">'),
        (2, "https://a.org/x#top", None),
        (3, None, ""),
        (4, "http://c.org/", '<meta http-equiv="refresh" content="0; url=//a.org/x">'),
        (5, "http://d.org/", "<link href=/q rel=canonical>"),
        (6, "no address", "x"),
        (7, "http://e.org/", '<link rel="canonical" href="http://good.com/"><link rel="canonical" href="http://b.net/fr/">'),
    ]
    frame = spark.createDataFrame(rows, "page_id int, url string, html string")
    judged = {r.page_id: r for r in redirects.judge_urls(frame, redirects.page_links(frame), redirects.CRAWL_RULES).collect()}
    assert [judged[i].verdict for i in range(1, 8)] == ["block", "block", "allow", "block", "allow", "allow", "allow"]
    assert (judged[1].host, judged[1].path, judged[3].host) == ("a.org", "/x", "")


def test_relative_links_are_resolved(spark):
    url = "http://H.org/a/b/page.html?x=1#top"
    expected = {
        "article.html": "http://H.org/a/b/article.html", "../x": "http://H.org/a/x", "../../../x": "http://H.org/x", "./": "http://H.org/a/b/",
        "..": "http://H.org/a/", "?id=3": "http://H.org/a/b/page.html?id=3", "/q/./r/../s?t=..": "http://H.org/q/s?t=..", "//i.org/y": "http://i.org/y",
        "out?to=http://z.org/": "http://H.org/a/b/out?to=http://z.org/", "https://j.org": "https://j.org", "mailto:me": None, "a..b/.c": "http://H.org/a/b/a..b/.c",
    }
    rows = spark.createDataFrame([(url, t) for t in expected] + [("http://k.org", "x"), ("no address", "/x")], "url string, target string")
    found = {(r.url, r.target): r.full for r in rows.withColumn("full", redirects.resolved(F.col("url"), F.col("target"))).collect()}
    assert found == {(url, t): full for t, full in expected.items()} | {("http://k.org", "x"): "http://k.org/x", ("no address", "/x"): None}


def test_url_decisions_reach_aliases_over_relative_links(spark):
    rows = [
        (1, "http://example.com/en/a/old.html", '<link rel="canonical" href="../../new.html">'),
        (2, "http://example.org/b/", '<base href="//example.com/en/a/"><meta http-equiv="refresh" content="0; url=old.html">'),
    ]
    frame = spark.createDataFrame(rows, "page_id int, url string, html string")
    judged = redirects.judge_urls(frame, redirects.page_links(frame), [redirects.UrlRule("block", "example.com", "/new")]).collect()
    assert {r.page_id: r.verdict for r in judged} == {1: "block", 2: "block"}


PAGE = """<body class="with-sidebar"><header>Site</header><div class="cookie-notice">We use cookies</div><div id="wrap">
<div class="text"><h1>{0} title</h1><p>First&nbsp; text of {0} &amp; more<br>here<ul><li>one {0}<li>two {0}</ul><p>Read our terms</div>
<div class="sidebar"><p>Popular {0}</div></div><section id="comments"><p>nice {0}</section><form>{0}</form></body>"""


def test_wrappers_keep_the_article(spark):
    rows = [(i, f"http://h.org/{i}", PAGE.format(w)) for i, w in enumerate(words(7, 14))] + [(20, None, None), (21, "http://g.org", "<p>cut o")]
    found = {r.page_id: r.text for r in pages.extract_main_text(spark.createDataFrame(rows, "page_id int, url string, html string")).collect()}
    name = words(7, 14)[2]
    assert found[2] == f"{name} title\nFirst text of {name} & more here\none {name}\ntwo {name}"
    assert (found[20], found[21]) == ("", "cut o")


def test_all_articles_of_a_page_are_kept():
    page = "<body><nav>menu</nav>{}<article><p>two</p></article><footer>end</footer></body>"
    first = '<article><p>one</p><div class="related-work">earlier work</div><div class="related-links">links</div></article>'
    assert pages.main_text(page.format(first), "", set()) == "one\nearlier work\ntwo"
    assert pages.main_text(page.format(first), "/article", set()) == "one\nearlier work\ntwo"


def test_content_comes_from_the_slot_that_varies():
    """Made-up pages whose elements have no telling names: only their alignment shows what is article."""
    page = '<body><div class="a">Always here</div><div class="b"><p>{}</p><p>{}</p></div><div class="c">Always there</div></body>'
    sources = [page.format(" ".join(words(i, 30)), " ".join(words(90 + i, 30))) for i in range(6)]
    slot, fixed = pages.induce_wrapper(sources)
    assert slot == "/div.b"
    assert pages.main_text(sources[3], slot, set(fixed)) == " ".join(words(3, 30)) + "\n" + " ".join(words(93, 30))


@pytest.mark.parametrize("n", [5, 150, 3000])
def test_trees_are_aligned_in_order_at_any_length(n):
    left, right = (pages.parse(source) for source in ("<p>a</p>" * n + "<h2>b</h2>", "<h2>b</h2>" + "<p>a</p>" * n))
    pairs = []
    assert pages.simple_tree_matching(left, right, pairs) == len(pairs) == 2 * n
    assert {x.tag for x, _ in pairs if isinstance(x, pages.Node)} == {"p"}


def test_deeply_nested_pages_are_read():
    source = "<article>" + "<div>" * 5000 + "deep" + "</div>" * 5000 + "<p>after</p></article><footer>end</footer>"
    assert pages.main_text(source, "", set()) == "deep\nafter"
    assert pages.induce_wrapper([source.replace("deep", f"deep {i}") for i in range(5)])[0]


def test_fingerprints_give_back_the_differing_paragraphs(spark):
    base = [f"Line {i}." for i in range(200)]
    texts = [(1, base, base), (2, base, [*base[:50], "New.", *base[51:]]), (3, base[:100], base[100:]), (4, [], base[:3]), (5, [], [])]
    rows = spark.createDataFrame([(i, "\n".join(a), "\n".join(b)) for i, a, b in texts], "doc_id int, a string, b string")
    digested = rows.select("doc_id", *[fingerprints.paragraph_digests(F.col(c)).alias(c) for c in "ab"])
    apart = digested.select("*", fingerprints.difference(F.col("a"), F.col("b")).alias("apart"), fingerprints.likeness(F.col("a"), F.col("b")).alias("like"))
    for r in apart.collect():
        a, b = set(r.a), set(r.b)
        assert sorted((d.digest, d.n) for d in r.apart) == sorted([(d, 1) for d in a - b] + [(d, -1) for d in b - a])
        assert r.like == (len(a & b) / len(a | b) if a | b else 1.0)


def test_fingerprints_of_equal_texts_are_equal(spark):
    texts = ["A b.\nC d.", "A b.\nC d.", "C d.\nA b!", None, "", "x " * 100_000]
    rows = spark.createDataFrame([(t,) for t in texts], "text string").select(fingerprints.fingerprint(fingerprints.paragraph_digests(F.col("text"))).alias("f"))
    first, second, third, *empty, long = (r.f for r in rows.collect())
    assert first == second != third and empty == ["", ""] and 0 < len(long) <= 24 * 26


def test_an_edit_in_a_long_paragraph_leaves_most_digests(spark):
    """Texts without a sentence end: spaced, unspaced Chinese characters drawn at random, and one long run."""
    draw = random.Random(8)
    spaced, chinese, run = " ".join(words(80, 600)), "".join(chr(draw.randint(0x4E00, 0x9FFF)) for _ in range(900)), "".join(words(81, 300))
    rows = [(i, t, t[:100] + " edit " + t[110:]) for i, t in enumerate((spaced, chinese, run))]
    frame = spark.createDataFrame(rows, "doc_id int, a string, b string").select(*[fingerprints.paragraph_digests(F.col(c)).alias(c) for c in "ab"])
    for own, other in frame.collect():
        assert len(own) >= 15 and len(set(own) & set(other)) >= 0.8 * len(own)


def test_toxic_stems_are_found_in_unseen_words():
    """Made-up insults: words that start with a stem that clean texts never hold."""
    texts, label = [], []
    for i in range(400):
        text = words(100 + i, 60)
        if i % 2:
            text[5::20] = [f"zwick{w}" for w in words(900 + i, 3)]
        texts.append(" ".join(text).encode())
        label.append(i % 2)
    model = toxicity.train(texts[:300], np.array(label[:300]), 0.5)
    right = [(model.score(t) >= 0.5) == bool(y) for t, y in zip(texts[300:], label[300:])]
    assert sum(right) >= 90 and 0 <= model.score(b"") <= 1


def test_toxic_stems_are_found_late_in_long_runs():
    """Made-up insults far behind the start of texts without white space."""
    texts = [("_".join(words(100 + i, 60) + ([f"zwick{w}" for w in words(900 + i, 6)] if i % 2 else words(900 + i, 6)))).encode() for i in range(400)]
    label = np.arange(400) % 2
    model = toxicity.train(texts[:300], label[:300], 0.5)
    assert sum((model.score(t) >= 0.5) == bool(y) for t, y in zip(texts[300:], label[300:])) >= 90
    run = b"x" + bytes(range(97, 123)) * 9
    assert {run[i : i + 5] for i in range(len(run) - 4)} <= {w[i : i + 5] for w in toxicity.words_of(run) for i in range(len(w) - 4)}


def test_quality_accepts_prose_and_rejects_noise(spark, odd):
    texts = {i: (" " if i % 4 else "### ").join(words(i, 80)) for i in range(240)}
    documents = table(spark, texts)
    labels = spark.createDataFrame([(i, int(i % 4 > 0)) for i in range(0, 160)], "doc_id int, quality int")
    rows = quality.quality_scores(documents, labels).filter("doc_id >= 160").collect()
    assert sum(r.accepted == (r.doc_id % 4 > 0) for r in rows) >= 76
    assert quality.quality_scores(odd, labels.limit(0)).filter("accepted").count() == odd.count()
    assert quality.without_low_quality(documents, labels).columns == documents.columns
