"""URL filters that follow redirects.

Explicit rules allow or block a host with its subdomains, from a path on. Pages
without a rule inherit the decision of their aliases: URLs that lead to the
same page by a redirect, by a canonical link in the page, or by spelling
(scheme, ``www.`` or ``m.``, query, fragment, a last slash or ``.html``). Aliases
are the connected components of these links. One allow rule anywhere among the
aliases outweighs every block rule.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricescope.llm.components import components
from pricescope.session import materialize

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


# Query parameters that follow a reader around and leave the page the same.
TRACKING = r"(?i)\A(?:utm_\w+|fbclid|gclid|dclid|msclkid|yclid|igshid|mc_cid|mc_eid)(?:=|\z)"


@dataclass(frozen=True)
class Rule:
    """``verdict`` (allow or block) for ``host``, its subdomains, and paths that start with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def text(self) -> str:
        return self.host + self.path


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and the path, query or fragment, lower-cased in A-Z; empty without ``://``."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)\A.*?://([^/?#]*)", 1), F.lit("")), _UPPER, _LOWER)


def url_path(url: Column) -> Column:
    """What follows the host up to the query or fragment."""
    return F.coalesce(F.regexp_extract(url, r"(?s)\A.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _query(url: Column) -> Column:
    """The query with its question mark, or nothing."""
    return F.regexp_extract(url, r"(?s)\A[^?#]*(\?[^#]*)", 1)


def _page_query(url: Column) -> Column:
    """The parts of the query that choose a page, in a fixed order; tracking parameters don't."""
    parts = F.filter(F.split(F.regexp_replace(_query(url), r"\A\?", ""), "&"), lambda part: (part != "") & ~part.rlike(TRACKING))
    return F.when(F.size(parts) > 0, F.concat(F.lit("?"), F.array_join(F.array_sort(parts), "&"))).otherwise("")


def address(url: Column) -> Column:
    """One spelling for the URLs that differ only in scheme, ``www.`` or ``m.``, tracking parameters, fragment, last slash or ``.html``."""
    host = F.regexp_replace(url_host(url), r"\A(?:www|m)\.", "")
    path = F.regexp_replace(url_path(url), r"(?:/index)?(?:\.html?)?/*\z", "")
    return F.when(host != "", F.concat(host, path, _page_query(url)))


def _resolved(url: Column, target: Column) -> Column:
    """The URL that a link ``target`` in the page at ``url`` leads to."""
    own, path = url_path(url), F.regexp_extract(target, r"(?s)\A[^?#]*", 0)
    folder = F.regexp_replace(own, r"[^/]*\z", "")
    full = F.when(path == "", own).when(path.startswith("/"), path).otherwise(F.concat(folder, path))

    def step(kept: Column, part: Column) -> Column:
        up = F.slice(kept, F.lit(1), F.greatest(F.size(kept) - 1, F.lit(0)))
        return F.when(part == "..", up).when(part == ".", kept).otherwise(F.concat(kept, F.array(part)))

    parts = F.aggregate(F.split(F.regexp_replace(full, r"\A/", ""), "/"), F.array().cast("array<string>"), step)
    query = F.when(F.regexp_extract(target, r"(?s)\A[^#]*", 0) == "", _query(url)).otherwise(_query(target))
    inside = F.concat(F.lit("http://"), url_host(url), F.lit("/"), F.array_join(parts, "/"), query)
    return F.when(target.rlike(r"\A[A-Za-z][A-Za-z0-9+.-]*:"), target).when(target.startswith("//"), F.concat(F.lit("http:"), target)).otherwise(inside)


def page_links(pages: DataFrame) -> DataFrame:
    """Links ``a, b`` between a page's address and the one it names as canonical or sends its reader on to."""
    tag = r"(?is)<link\b[^>]*\brel\s*=\s*[\"']?canonical\b[^>]*>"
    refresh = r"(?is)<meta\b[^>]*\bhttp-equiv\s*=\s*[\"']?refresh\b[^>]*>"
    named = F.regexp_extract(F.regexp_extract("html", tag, 0), r"(?is)\bhref\s*=\s*[\"']?([^\"'\s>]+)", 1)
    sent = F.regexp_extract(F.regexp_extract("html", refresh, 0), r"(?is)\burl\s*=\s*[\"']?([^\"'\s>]+)", 1)
    target = F.explode(F.array(named, sent))
    found = pages.where(F.lower("html").rlike("canonical|refresh")).select("url", target.alias("target")).where("target <> ''")
    return found.select(address(F.col("url")).alias("a"), address(_resolved(F.col("url"), F.col("target"))).alias("b"))


def _fitting(rules: list[Rule]) -> Column:
    """The longest rule that fits ``host`` and ``path``; null without one."""
    fits = [
        F.when(
            ((F.col("host") == rule.host) | F.col("host").endswith("." + rule.host)) & F.col("path").startswith(rule.path),
            F.struct(F.lit(rule.text).alias("rule"), F.lit(rule.verdict).alias("verdict")),
        )
        for rule in sorted(rules, key=lambda r: (-len(r.text), r.text))
    ]
    return F.coalesce(*fits, F.lit(None).cast("struct<rule:string,verdict:string>"))


def url_verdicts(pages: DataFrame, rules: list[Rule], redirects: DataFrame | None = None) -> DataFrame:
    """Allow or block each row of ``pages(page_id, url, html)``; other columns are ignored.

    ``redirects(url, target)`` adds redirects seen while crawling. Returns for
    each input row ``page_id``, ``host``, ``path``, ``rule`` (the fitting rule
    as host and path, or null) and ``verdict``. A page without a rule is
    blocked if a rule blocks one of its aliases and none allows one. A null URL,
    or one without ``://``, has neither host nor aliases and is allowed.
    """
    url = F.col("url")
    judged = pages.select("page_id", url_host(url).alias("host"), url_path(url).alias("path"), address(url).alias("address"))
    judged = judged.withColumn("fitting", _fitting(rules))
    judged = materialize(judged.select("page_id", "host", "path", "address", "fitting.rule", "fitting.verdict"), "url-rules")
    links = page_links(pages)
    if redirects is not None:
        links = links.unionByName(redirects.select(address(url).alias("a"), address(F.col("target")).alias("b")))
    aliases = components(links, "url-aliases")
    # One decision for each address first, so that a URL with very many rows is small from here on.
    addresses = judged.where("address is not null").groupBy("address").agg(
        F.coalesce(F.bool_or(F.col("verdict") == "allow"), F.lit(False)).alias("allowed"),
        F.coalesce(F.bool_or(F.col("verdict") == "block"), F.lit(False)).alias("blocked"),
    )
    addresses = materialize(
        addresses.join(aliases, F.col("address") == F.col("node"), "left").withColumn("group", F.coalesce("component", "address")), "url-addresses"
    )
    groups = addresses.groupBy("group").agg(F.bool_or("allowed").alias("any_allowed"), F.bool_or("blocked").alias("any_blocked"))
    blocked = addresses.join(groups.where("any_blocked and not any_allowed"), "group", "left_semi").select(F.col("address").alias("blocked_address"))
    blocked = materialize(blocked, "url-blocked")
    inherited = F.when(F.col("blocked_address").isNotNull(), "block").otherwise("allow")
    return judged.join(blocked, F.col("address") == F.col("blocked_address"), "left").select(
        "page_id", "host", "path", "rule", F.coalesce("verdict", inherited).alias("verdict")
    )
