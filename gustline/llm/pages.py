"""Main text of web pages by wrapper induction: pages of one host are aligned to tell template from content."""

from __future__ import annotations

import html
import re
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gustline.llm.redirects import host_of
from gustline.tables import load, stage_parquet

_TOKEN = re.compile(r"<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+)[^>]*(?:>|\Z)", re.S)
_ATTRIBUTE = re.compile(r"([^\s=/]+)(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+)))?")
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose text flows into the block around them.
INLINE = set("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split())
RAW = set("script style textarea title noscript iframe".split())
#: Elements that an open paragraph can't hold.
ENDS_PARAGRAPH = set("address article aside blockquote details div dl fieldset figure footer form h1 h2 h3 h4 h5 h6 header hr main menu nav ol p pre section table ul".split())
NEVER_TEXT = set("head script style noscript iframe template svg canvas object nav footer aside form button select textarea dialog menu".split())
#: Parts of class names, ids and roles that name something other than the article.
BESIDE = set(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner cookie cookies consent gdpr notice notices alert popup modal "
    "newsletter subscribe subscription signup login nav navbar navigation menu breadcrumb breadcrumbs pagination pager sidebar sidebars aside complementary "
    "footer contentinfo comment comments disqus replies respond discussion share sharing social related recommended recommendations widget search toolbar skip".split()
)
TOP = set("header masthead topbar".split())
#: Parts of names that say how something looks or is built. "related-links" is no article text, "related-work" may be.
PLAIN = set("area articles bar block body box btn button buttons card cards container content div form group inner item items left link links list main outer panel posts right row section slot stories unit wrap wrapper".split())
#: Elements nested deeper than this belong to the one around them.
DEEPEST = 150


class Node:
    """A block-level element; children are nodes and, as strings, the texts between them."""

    __slots__ = ("tag", "names", "children", "hidden", "beside")

    def __init__(self, tag: str, attributes: str = ""):
        found = {m[1].lower(): m[2] or m[3] or m[4] or "" for m in _ATTRIBUTE.finditer(attributes)} if attributes.strip() else {}
        self.tag = tag
        whole = " ".join(found.get(k, "") for k in ("class", "id", "role", "itemprop")).lower().split()
        parts = [{part for part in re.split(r"[^a-z0-9]+", name) if part} for name in whole]
        self.names = frozenset().union(*parts)
        self.beside = any(name & BESIDE and all(part in BESIDE or part in PLAIN or part.isdigit() for part in name) for name in parts)
        self.hidden = "hidden" in found or found.get("aria-hidden") == "true" or "display:none" in found.get("style", "").replace(" ", "").lower()
        self.children: list[Node | str] = []

    @property
    def label(self) -> str:
        return ".".join([self.tag, *sorted(n for n in self.names if not n.isdigit())])


def parse(source: str) -> Node:
    """The tree of block elements; broken and cut-off markup is taken as far as it goes."""
    root = Node("html")
    path, text, at, end = [root], [], 0, len(source)
    deeper: list[str] = []

    def close_text() -> None:
        words = " ".join(html.unescape("".join(text)).split())
        if words:
            path[-1].children.append(words)
        text.clear()

    while at < end:
        match = _TOKEN.search(source, at)
        text.append(source[at : match.start() if match else end])
        if not match:
            break
        at, tag = match.end(), (match[2] or "").lower()
        if not tag or tag in INLINE:
            continue
        if tag == "br":
            text.append(" ")
            continue
        if match[1] and tag in deeper:
            close_text()
            while deeper.pop() != tag:
                pass
            continue
        if match[1]:
            deeper.clear()
            depth = next((i for i in range(len(path) - 1, 0, -1) if path[i].tag == tag), 0)
            if depth:
                close_text()
                del path[depth:]
            continue
        close_text()
        if tag in ("html", "body"):
            continue
        if tag in RAW:
            closing = re.compile(rf"</{tag}\b[^>]*>", re.I).search(source, at)
            at = closing.end() if closing else end
            continue
        if len(path) > DEEPEST:
            if tag not in VOID:
                deeper.append(tag)
            continue
        if tag in ENDS_PARAGRAPH and path[-1].tag == "p":
            path.pop()
        elif tag in ("li", "dt", "dd", "tr", "td", "th", "option"):
            peers = {"dt": ("dt", "dd"), "dd": ("dt", "dd"), "td": ("td", "th"), "th": ("td", "th"), "tr": ("tr", "td", "th")}.get(tag, (tag,))
            lists = ("ul", "ol", "dl", "table", "select")
            for i in range(len(path) - 1, 0, -1):
                if path[i].tag in lists:
                    break
                if path[i].tag in peers and (tag != "tr" or path[i].tag == "tr"):
                    del path[i:]
                    break
        elif path[-1].tag == "head" and tag not in VOID:
            path.pop()
        node = Node(tag, match[3])
        path[-1].children.append(node)
        if tag not in VOID and not match[3].rstrip().endswith("/"):
            path.append(node)
    close_text()
    return root


def _holds(node: Node, tags: tuple[str, ...]) -> bool:
    return any(isinstance(c, Node) and (c.tag in tags or _holds(c, tags)) for c in node.children)


def is_beside(node: Node, inside: bool) -> bool:
    """Whether an element is a menu, notice, advert, form or the like.

    ``inside`` the article its header stays, and a name counts only if no part of it speaks of something else.
    """
    if node.tag in NEVER_TEXT or node.hidden:
        return True
    named = node.beside if inside else node.names & BESIDE or node.tag == "header" or node.names & TOP
    return bool(named) and node.tag != "main" and not _holds(node, ("article", "main"))


def blocks(node: Node, inside: bool, path: str = "") -> Iterator[tuple[str, str]]:
    """Path and text of each block that may belong to the article, in page order."""
    for child in node.children:
        if isinstance(child, str):
            yield path, child
        elif not is_beside(child, inside):
            yield from blocks(child, inside or child.tag in ("article", "main"), f"{path}/{child.label}")


def simple_tree_matching(left: Node, right: Node, pairs: list[tuple[Node | str, Node | str]]) -> int:
    """Align two trees in order, top down; adds the aligned nodes and texts to ``pairs`` and returns their number.

    Elements match by tag and names, texts match any text. How well two elements match depends only on
    their shapes, so each pair of shapes is aligned once, however many siblings are alike.
    """
    shapes: dict[tuple, int] = {}
    below: list[tuple[int, ...]] = [()]  # the shapes of a shape's children; 0 is a text
    labels = [""]
    shape_of: dict[int, int] = {}
    known: dict[tuple[int, int], tuple[int, list[tuple[int, int]]]] = {}

    def shape(child: Node | str) -> int:
        if isinstance(child, str):
            return 0
        inside = tuple([shape(c) for c in child.children])
        number = shapes.setdefault((child.label, inside), len(below))
        if number == len(below):
            below.append(inside)
            labels.append(child.label)
        shape_of[id(child)] = number
        return number

    def aligned(x: int, y: int) -> tuple[int, list[tuple[int, int]]]:
        if (x, y) not in known:
            known[x, y] = _in_order(below[x], below[y], lambda a, b: 1 + aligned(a, b)[0] if labels[a] == labels[b] else 0)
        return known[x, y]

    def collect(x: Node, y: Node) -> None:
        for i, j in aligned(shape_of[id(x)], shape_of[id(y)])[1]:
            pairs.append((x.children[i], y.children[j]))
            if isinstance(x.children[i], Node):
                collect(x.children[i], y.children[j])

    total = aligned(shape(left), shape(right))[0]
    collect(left, right)
    return total


def _in_order(a: tuple[int, ...], b: tuple[int, ...], weight: Callable[[int, int], int]) -> tuple[int, list[tuple[int, int]]]:
    """The heaviest matching of two lists that keeps their order: its weight and its pairs of positions, last first."""
    if not a or not b:
        return 0, []
    kinds, places = np.unique(b, return_inverse=True)
    weights = {x: np.array([weight(x, int(y)) for y in kinds])[places] for x in set(a)}
    best, above, before = np.zeros(len(b) + 1, np.int64), [], []
    for x in a:
        row = np.zeros_like(best)
        np.maximum.accumulate(np.maximum(best[1:], best[:-1] + weights[x]), out=row[1:])
        above.append(np.packbits(row[1:] == best[1:]))  # a bit for each place: the way back stays small for long lists
        before.append(np.packbits(row[1:] == row[:-1]))
        best = row
    bit = lambda bits, j: bits[j >> 3] >> (7 - (j & 7)) & 1
    i, j, chosen = len(a) - 1, len(b) - 1, []
    while i >= 0 and j >= 0:
        if bit(above[i], j):
            i -= 1
        elif bit(before[i], j):
            j -= 1
        else:
            chosen.append((i, j))
            i, j = i - 1, j - 1
    return int(best[-1]), chosen


def _texts(node: Node, path: str = "") -> Iterator[tuple[str, str]]:
    for child in node.children:
        if isinstance(child, str):
            yield path, child
        else:
            yield from _texts(child, f"{path}/{child.label}")


def block_key(path: str, text: str) -> int:
    return xxhash.xxh3_64_intdigest(f"{path}\n{text}") - (1 << 63)


def induce_wrapper(sources: list[str], least: int = 4) -> tuple[str, list[int]]:
    """The path of the content slot, and keys of the blocks that are the same on every page.

    All pages are aligned with the first one. A text aligned with an equal text on all of them is
    template. The slot is the deepest element that holds most of the text that varies.
    With fewer than ``least`` different pages nothing is learned, as copies of one
    article would pass for a template.
    """
    trees = [parse(source) for source in dict.fromkeys(sources)]
    articles = {tuple(text for _, text in blocks(tree, False)) for tree in trees}
    if len(articles) < least:
        return "", []
    first, same = trees[0], None
    for other in trees[1:]:
        pairs: list[tuple[Node | str, Node | str]] = []
        simple_tree_matching(first, other, pairs)
        equal = {x for x, y in pairs if isinstance(x, str) and x == y}
        same = equal if same is None else same & equal
    fixed = [block_key(path, text) for path, text in _texts(first) if text in same]
    weight: dict[str, int] = {}
    for path, text in blocks(first, False):
        if text not in same:
            parts = path.split("/")
            for depth in range(1, len(parts) + 1):
                weight["/".join(parts[:depth])] = weight.get("/".join(parts[:depth]), 0) + len(text)
    enough = [path for path, size in weight.items() if size >= 0.8 * weight.get("", 0) and path.rpartition("/")[2].partition(".")[0] not in ("p", "h1", "li")]
    return max(enough, key=lambda path: path.count("/"), default=""), fixed


def _find(node: Node, wanted, inside: bool = False) -> list[Node]:
    found = []
    for child in node.children:
        if isinstance(child, Node) and not is_beside(child, inside):
            found += [child] if wanted(child) else _find(child, wanted, inside)
    return found


def _at(node: Node, path: list[str]) -> list[Node]:
    """All elements at a path of labels, in page order."""
    level = [node]
    for label in path:
        level = [child for parent in level for child in parent.children if isinstance(child, Node) and child.label == label]
    return level


def main_text(source: str, slot: str, fixed: set[int]) -> str:
    """The blocks of the article, one a line: what the page has in the host's content slot.

    A slot inside an article element stands for all of that element, its heading included. Without a
    slot, or where a page has nothing there, the elements' own names decide.
    """
    root = parse(source)
    labels = slot.split("/")[1:]
    whole = next((i + 1 for i, label in enumerate(labels) if label.partition(".")[0] in ("article", "main")), len(labels))
    chosen = (
        (_at(root, labels[:whole]) if labels else [])
        or _find(root, lambda n: n.tag == "article")
        or _find(root, lambda n: "articlebody" in n.names)
        or _find(root, lambda n: n.tag == "main" or "main" in n.names)
    )
    if not chosen:
        return "\n".join(text for path, text in blocks(root, False) if block_key(path, text) not in fixed)
    found = ((at, text) for node in chosen if not is_beside(node, True) for at, text in blocks(node, True, _path_to(root, node, "")))
    return "\n".join(text for at, text in found if block_key(at, text) not in fixed)


def _path_to(node: Node, wanted: Node, path: str) -> str | None:
    if node is wanted:
        return path
    below = (_path_to(c, wanted, f"{path}/{c.label}") for c in node.children if isinstance(c, Node))
    return next((found for found in below if found is not None), None)


def extract_main_text(pages: DataFrame, samples: int = 8) -> DataFrame:
    """``page_id, url, text`` of every page, from its whole HTML.

    For each host, up to ``samples`` pages chosen by hash are aligned to find its template; the
    wrapper then goes to all of its pages. Only these samples are grouped by host, so one very large
    host is no larger a group than others.

    A null or empty page has an empty text. Pages without a host form one group. A host with
    few or equal pages has no wrapper, and the elements' own names decide. Repeated rows
    give equal texts. Other columns are ignored.
    """
    hosted = pages.select("page_id", "url", "html", host_of(F.col("url")).alias("host"))
    dealt = hosted.select("page_id", "host", F.xxhash64("page_id", "url").alias("order"))
    chosen = dealt.groupBy("host", F.pmod("order", F.lit(samples)).alias("turn")).agg(F.min_by("page_id", "order").alias("page_id"))
    chosen = stage_parquet(chosen.select("page_id").distinct(), "sample-pages")

    def induce(group: pd.DataFrame) -> pd.DataFrame:
        slot, fixed = induce_wrapper([text or "" for text in group.sort_values("page_id").html])
        return pd.DataFrame({"host": [group.host.iloc[0]], "slot": [slot], "fixed": [fixed]})

    wrappers = hosted.join(chosen, "page_id", "left_semi").groupBy("host").applyInPandas(induce, "host string, slot string, fixed array<long>")
    wrappers = stage_parquet(wrappers, "host-wrappers")

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = zip(batch.column("html"), batch.column("slot"), batch.column("fixed"))
            texts = [main_text(h.as_py() or "", s.as_py() or "", set(f.as_py() or ())) for h, s, f in rows]
            yield pa.RecordBatch.from_arrays(
                [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string())], ["page_id", "url", "text"]
            )

    kind = dict(pages.dtypes)["page_id"]
    return hosted.join(wrappers, "host", "left").select("page_id", "url", "html", "slot", "fixed").mapInArrow(
        extract, f"page_id {kind}, url string, text string"
    )


def page_texts_query(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page, with its length in code points."""
    return extract_main_text(load(spark, folder, "pages")).withColumn("n_chars", F.length("text").cast("long"))
