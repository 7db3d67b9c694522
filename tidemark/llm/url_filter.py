"""URL filter that carries block decisions over to aliases.

A rule names a host and a path. It fits the host and its subdomains when the URL's
path starts with the rule's path, and the longest fitting rule decides. A URL that
no rule fits is judged by its aliases: redirects, canonical links and spellings of
one address (scheme, ``www.`` or ``m.``, page suffix, tracking query, fragment) are
edges of a graph whose connected components are equivalent URLs. An allow rule
that fits any alias takes precedence, then a block rule; else the URL is allowed.

A null URL, or one without ``://``, has an empty host and path, no alias and no
rule, and is allowed. Repeated URLs get one verdict, and an empty table gives none.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.components import connected_components
from tidemark.llm.tables import ascii_lower, stored


class UrlRule(NamedTuple):
    """``host`` with its subdomains, below ``path``; ``verdict`` is allow or block."""

    host: str
    path: str
    verdict: str


RULES = (UrlRule("net", "/", "block"), UrlRule("example.net", "/en/", "allow"),
         UrlRule("example.com", "/de/", "block"), UrlRule("org", "/fr/", "allow"))


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased."""
    return ascii_lower(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def deciding_rule(host: Column, path: Column, rules: Sequence[UrlRule] = RULES) -> Column:
    """Struct of ``rule`` (host and path) and ``verdict`` of the longest fitting rule, else null."""
    out = F.lit(None).cast("struct<rule:string,verdict:string>")
    for r in sorted(rules, key=lambda r: len(r.host + r.path)):
        fits = ((host == r.host) | host.endswith("." + r.host)) & path.startswith(r.path)
        out = F.when(fits, F.struct(F.lit(r.host + r.path).alias("rule"), F.lit(r.verdict).alias("verdict"))).otherwise(out)
    return out


def address(url: Column) -> Column:
    """One spelling for the URLs that servers usually redirect to each other; null without a host."""
    host = F.regexp_replace(host_of(url), r"^(?:www|m)\.", "")
    path = F.regexp_replace(path_of(url), r"(?:/index)?(?:\.html?)?/*$", "")
    query = F.regexp_extract(url, r"\?([^#]*)", 1)
    kept = F.array_join(F.filter(F.split(query, "&"), lambda x: (x != "") & ~x.rlike(r"^(?:utm_\w+|ref|fbclid|gclid)=")), "&")
    return F.when(host != "", F.concat(host, path, F.when(kept != "", F.concat(F.lit("?"), kept)).otherwise("")))


def resolved(url: Column, target: Column) -> Column:
    """``target``, relative to the folder of ``url``, as an absolute URL; null if ``url`` has no host."""
    site = F.regexp_extract(url, r"(?s)^.*?://[^/?#]+", 0)
    own = F.regexp_extract(target, r"^[^?#]*", 0)
    folder = F.regexp_extract(path_of(url), r"(?s)^.*/", 0)
    parts = F.split(F.regexp_replace(F.concat(folder, own), r"^/", ""), "/")
    steps = F.aggregate(parts, F.array().cast("array<string>"), lambda done, x: F.when(
        x == "..", F.slice(done, F.lit(1), F.greatest(F.size(done) - 1, F.lit(0)))).when(x == ".", done).otherwise(F.concat(done, F.array(x))))
    path = F.when(own == "", path_of(url)).otherwise(F.concat(F.lit("/"), F.array_join(steps, "/")))
    return F.when(site != "", F.concat(site, path, F.regexp_extract(target, r"[?#].*$", 0)))


def page_links(url: Column, html: Column) -> Column:
    """Targets of a page's canonical link and of its refresh redirect, as absolute URLs."""
    tag = lambda pattern: F.regexp_extract(html, pattern, 0)
    value = lambda text, pattern: F.regexp_extract(text, pattern, 1)
    canonical = value(tag(r"""(?i)<link\b[^>]*\brel\s*=\s*["']?canonical\b[^>]*>"""), r"""(?i)\bhref\s*=\s*["']?([^"'\s>]+)""")
    refresh = value(tag(r"""(?i)<meta\b[^>]*\bhttp-equiv\s*=\s*["']?refresh\b[^>]*>"""), r"""(?i)\burl\s*=\s*["']?([^"'\s>]+)""")
    site = F.regexp_extract(url, r"(?s)^.*?://[^/?#]*", 0)
    absolute = lambda x: F.when(x.startswith("//"), F.concat(F.lit("http:"), x)).when(x.startswith("/"), F.concat(site, x)).when(
        (x == "") | x.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*:"), x).otherwise(resolved(url, x))
    return F.filter(F.array(absolute(canonical), absolute(refresh)), lambda x: x.contains("://"))


def judge_urls(pages: DataFrame, links: DataFrame, rules: Sequence[UrlRule] = RULES, url: str = "url") -> DataFrame:
    """Per distinct URL of ``pages``: ``url``, ``host``, ``path``, ``rule``, ``verdict`` and ``component``.

    ``links`` has pairs ``url`` and ``target``: redirects and canonical links. URLs
    met only there take part too, so a block can come from a page never fetched.
    """
    known = (pages.select(F.col(url).alias("url")).distinct().withColumn("asked", F.lit(True))
             .unionByName(links.select(F.explode(F.array("url", "target")).alias("url")).withColumn("asked", F.lit(False)))
             .groupBy("url").agg(F.max("asked").alias("asked")))
    judged = stored(known.withColumns({"host": host_of(F.col("url")), "path": path_of(F.col("url")),
                                       "node": address(F.col("url"))})
                    .withColumn("own", deciding_rule(F.col("host"), F.col("path"), rules)), "url_nodes")
    edges = links.select(address(F.col("url")).alias("a"), address(F.col("target")).alias("b"))
    groups = connected_components(edges)
    placed = (judged.join(groups, "node", "left")
              .withColumn("component", F.coalesce("component", "node")))
    # Decisions are counted per component first, so one with very many URLs stays small.
    decisions = (placed.where("own is not null and component is not null").groupBy("component")
                 .agg(F.min("own.verdict").alias("carried")))
    return (placed.where("asked").join(decisions, "component", "left")
            .select("url", "host", "path", "own.rule",
                    F.coalesce("own.verdict", "carried", F.lit("allow")).alias("verdict"), "component"))
