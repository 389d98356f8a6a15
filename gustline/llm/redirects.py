"""URL rules whose decisions reach the aliases of a page over redirects and canonical links."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gustline.llm.components import connected_components
from gustline.tables import load, stage_parquet

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclass(frozen=True)
class UrlRule:
    """Allow or block a host with its subdomains, for paths that start with ``path``."""

    verdict: str
    host: str
    path: str = "/"


def host_of(url: Column) -> Column:
    """What follows the first ``://``, up to the path; A-Z in lower case. Empty without ``://``."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def path_of(url: Column) -> Column:
    """The path, without query and fragment. Empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def address_of(url: Column) -> Column:
    """Host, path and query: the same for http and https and for any fragment or campaign tag."""
    query = F.regexp_replace(F.regexp_extract(url, r"(?s)^.*?://[^?#]*\?([^#]*)", 1), r"(^|&)utm_[^&]*", "")
    return F.concat_ws("?", F.concat(host_of(url), path_of(url)), F.nullif(F.ltrim(query, F.lit("&")), F.lit("")))


def matching_rule(host: Column, path: Column, rules: list[UrlRule]) -> Column:
    """The longest rule that fits, as ``name, verdict``; null where none does. At equal length allow wins."""
    ordered = sorted(rules, key=lambda r: (-len(r.host + r.path), r.verdict != "allow", r.host))
    fits = lambda r: ((host == r.host) | host.endswith("." + r.host)) & path.startswith(r.path)
    named = [F.when(fits(r), F.struct(F.lit(r.host + r.path).alias("name"), F.lit(r.verdict).alias("verdict"))) for r in ordered]
    return F.coalesce(*named)


def without_dots(path: Column) -> Column:
    """A path with its ``.`` and ``..`` segments carried out; ``..`` at the top stays there."""
    parts = F.split(F.regexp_replace(path, "^/", ""), "/")
    kept = F.aggregate(
        parts,
        F.array().cast("array<string>"),
        lambda done, part: F.when(part == "..", F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(0))))
        .when(part == ".", done)
        .otherwise(F.array_append(done, part)),
    )
    # A path that ends in dots names a folder.
    folder = F.when(path.rlike(r"/\.\.?$") & (F.size(kept) > 0), "/").otherwise("")
    return F.when(path.rlike(r"(^|/)\.\.?(/|$)"), F.concat(F.lit("/"), F.array_join(kept, "/"), folder)).otherwise(path)


def resolved(base: Column, target: Column) -> Column:
    """The address that ``target`` means on the page ``base``.

    Null for targets that name no page, such as ``mailto:``, and for relative ones where ``base`` is no address.
    """
    site = F.regexp_extract(base, r"(?s)^[^:/?#]+://[^/?#]*", 0)
    folder = F.coalesce(F.nullif(F.regexp_extract(path_of(base), r"(?s)^.*/", 0), F.lit("")), F.lit("/"))
    full = (
        F.when(target.rlike("^[A-Za-z][A-Za-z0-9+.-]*://"), target)
        .when(target.rlike("^[A-Za-z][A-Za-z0-9+.-]*:") | (site == ""), F.lit(None))
        .when(target.startswith("//"), F.concat(F.regexp_extract(site, "^[^:]+:", 0), target))
        .when(target.startswith("/"), F.concat(site, target))
        .when(target.startswith("?"), F.concat(site, path_of(base), target))
        .when(target.startswith("#"), F.concat(F.regexp_extract(base, "(?s)^[^#]*", 0), target))
        .otherwise(F.concat(site, folder, target))
    )
    return F.concat(F.regexp_extract(full, r"(?s)^[^:]+://[^/?#]*", 0), without_dots(path_of(full)), F.regexp_extract(full, r"(?s)[?#].*$", 0))


def page_links(pages: DataFrame) -> DataFrame:
    """``url, target`` for each canonical link and each refresh to another address in the pages' HTML.

    Relative targets start from the page's ``<base>``, if it has one, else from its own address.
    """
    tags = F.regexp_extract_all("html", F.lit(r"(?is)<(?:link|meta)\b[^>]*>"), F.lit(0))
    base = F.regexp_extract("html", r"""(?is)<base\b[^>]*?\bhref\s*=\s*["']?\s*([^"'\s>]+)""", 1)
    tagged = pages.filter(F.col("html").rlike("(?i)canonical|http-equiv")).select("url", base.alias("base"), F.explode(tags).alias("tag"))
    href = F.regexp_extract("tag", r"""(?is)\bhref\s*=\s*["']?\s*([^"'\s>]+)""", 1)
    refresh = F.regexp_extract("tag", r"""(?is)\bcontent\s*=\s*["']?[\d.\s]*[;,]\s*url\s*=\s*["']?([^"'\s>]+)""", 1)
    target = F.when(F.col("tag").rlike(r"""(?i)\brel\s*=\s*["']?canonical\b"""), href).when(
        F.col("tag").rlike(r"""(?i)\bhttp-equiv\s*=\s*["']?refresh\b"""), refresh
    )
    found = tagged.select("url", "base", F.replace(target, F.lit("&amp;"), F.lit("&")).alias("target")).filter("target <> ''")
    start = F.when(F.col("base") == "", F.col("url")).otherwise(F.coalesce(resolved(F.col("url"), F.col("base")), "url"))
    return found.withColumn("base", start).select("url", resolved(F.col("base"), F.col("target")).alias("target")).filter("target IS NOT NULL")


def judge_urls(pages: DataFrame, links: DataFrame, rules: list[UrlRule]) -> DataFrame:
    """``page_id, host, path, rule, verdict, component`` of every page.

    ``links`` has ``url, target`` for redirects and canonical links. URLs that they connect
    are aliases. A page's own longest rule decides; without one, a rule that allows
    any alias allows the page, else a rule that blocks any alias blocks it, else it
    is allowed. Targets count as aliases even if they aren't among the pages.

    A URL that is null or has no ``://`` has an empty host and path and fits no
    rule. Repeated pages are judged alike. ``component`` is the smallest alias, null
    for a page without links.
    """
    ends = links.select(F.col("url").alias("a"), F.col("target").alias("b")).filter("a IS NOT NULL AND b IS NOT NULL")
    ends = stage_parquet(ends.distinct(), "url-links")
    groups = stage_parquet(
        connected_components(ends.select(address_of(F.col("a")).alias("a"), address_of(F.col("b")).alias("b")), "a", "b"),
        "url-aliases",
    )
    known = ends.select(F.col("a").alias("url")).union(ends.select("b")).distinct()
    judged = known.select(
        address_of(F.col("url")).alias("node"),
        matching_rule(host_of(F.col("url")), path_of(F.col("url")), rules)["verdict"].alias("verdict"),
    )
    decided = (
        groups.join(judged, "node")
        .groupBy("component")
        .agg(F.min("verdict").alias("alias_verdict"))  # allow sorts before block
    )
    aliases = groups.join(decided, "component")
    own = matching_rule(F.col("host"), F.col("path"), rules)
    return (
        pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"), address_of(F.col("url")).alias("_node"))
        .withColumn("_rule", own)
        .join(aliases, F.col("_node") == F.col("node"), "left")
        .select(
            "page_id",
            "host",
            "path",
            F.col("_rule.name").alias("rule"),
            F.coalesce("_rule.verdict", "alias_verdict", F.lit("allow")).alias("verdict"),
            "component",
        )
    )


#: The rules of the published crawl filter.
CRAWL_RULES = [
    UrlRule("allow", "com"),
    UrlRule("block", "example.com", "/en/"),
    UrlRule("allow", "www.example.com", "/en/"),
    UrlRule("block", "net", "/es/"),
    UrlRule("block", "net", "/fr/"),
]


def url_verdicts_query(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every page, aliases included."""
    pages = load(spark, folder, "pages")
    return judge_urls(pages, page_links(pages), CRAWL_RULES)
