"""URL rules whose decisions follow redirects and canonical links.

Pages that lead to each other are aliases: a canonical link or a refresh in a page names another address of the same
content.  Only such links count; similar addresses are independent without one.  Connected components over these edges form the alias classes.  A page under a rule has that rule's
verdict.  Any other page takes its class's: an explicit allow anywhere in the class outranks every block.  The rules
judge the targets of links too, as a blocked address often has no page of its own in the table.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from encore.llm.extraction import url_host
from encore.llm.graph import components
from encore.session import Scratch


class Rule(NamedTuple):
    """``verdict`` (allow or block) for a host with its subdomains and the paths that start with ``path``."""

    verdict: str
    host: str
    path: str


def url_path(url: Column) -> Column:
    """The part after the host up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: list[Rule]) -> tuple[Column, Column]:
    """Host and path of the longest rule that fits, and its verdict; null where none does.

    Between rules of one length an allow comes first.
    """
    name, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r.host) + len(r.path), r.verdict == "allow")):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        name = F.when(fits, F.lit(rule.host + rule.path)).otherwise(name)
        verdict = F.when(fits, F.lit(rule.verdict)).otherwise(verdict)
    return name, verdict


def address(url: Column) -> Column:
    """The url without scheme and fragment, its host in lower case; null without a host."""
    rest = F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^#]*)", 1)
    host = url_host(url)
    return F.when(host != "", F.concat(host, F.when(rest.startswith("/"), rest).otherwise(F.concat(F.lit("/"), rest))))


def linked_urls(url: Column, html: Column) -> Column:
    """The targets of all canonical links and refreshes of a page, as an array of full urls."""
    links = F.regexp_extract_all(html, F.lit(r"""(?is)<link\b[^>]*\brel\s*=\s*["']?canonical\b[^>]*>"""), F.lit(0))
    refreshes = F.regexp_extract_all(html, F.lit(r"""(?is)<meta\b[^>]*\bhttp-equiv\s*=\s*["']?refresh\b[^>]*>"""), F.lit(0))
    targets = F.concat(
        F.transform(links, lambda tag: F.regexp_extract(tag, r"""(?is)\bhref\s*=\s*["']?([^"'\s>]+)""", 1)),
        F.transform(refreshes, lambda tag: F.regexp_extract(tag, r"""(?is)\burl\s*=\s*["']?([^"'\s>]+)""", 1)),
    )
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)

    def full(target: Column) -> Column:
        return (
            F.when(target.contains("://"), target)
            .when(target.startswith("//"), F.concat(F.lit("http:"), target))
            .when(target.startswith("/"), F.concat(F.lit("http://"), host, target))
            .otherwise(F.concat(F.lit("http://"), host, F.regexp_extract(url_path(url), r"^(.*/)?", 0), target))
        )

    found = F.transform(F.filter(targets, lambda target: target != ""), full)
    return F.when(F.lower(html).rlike("canonical|refresh"), F.filter(found, lambda x: url_host(x) != ""))


def url_verdicts(pages: DataFrame, rules: list[Rule]) -> DataFrame:
    """Judge every page's url; ``pages`` has page_id, url and html.

    Returns a row per page: ``page_id``, ``host``, ``path``, ``rule`` (host and path of the rule that decides the
    page itself, else null) and ``verdict``.  A null url, or one without ``://``, has an empty host and path, fits no
    rule and has aliases only through its own links.  Without any rule in its class a page is allowed.  Repeated rows
    are judged alike, an empty table gives an empty result, and other columns are left aside.
    """
    scratch = Scratch(pages.sparkSession, "url-filter")
    url, html = F.col("url").cast("string"), F.col("html").cast("string")
    rows = pages.select("page_id", url_host(url).alias("host"), url_path(url).alias("path"),
                        address(url).alias("own"), F.coalesce(linked_urls(url, html), F.array().cast("array<string>")).alias("links"))
    rule, verdict = matching_rule(F.col("host"), F.col("path"), rules)
    rows = rows.select(
        "page_id", "host", "path", rule.alias("rule"), verdict.alias("own_verdict"), "own",
        F.transform("links", address).alias("targets"),
        F.transform("links", lambda x: matching_rule(url_host(x), url_path(x), rules)[1]).alias("link_verdicts"),
    )
    # a page without an address stands at its first target
    rows = scratch.materialise(rows.withColumn("node", F.coalesce("own", F.get("targets", F.lit(0)))).drop("own"), "pages")
    classes = components(rows.select(F.col("node").alias("a"), F.explode("targets").alias("b")), scratch)
    known = rows.join(classes, "node", "left").withColumn("alias_class", F.coalesce("component", "node"))
    verdicts = F.filter(F.concat(F.array("own_verdict"), "link_verdicts"), lambda x: x.isNotNull())
    decided = known.withColumn("verdicts", verdicts).filter("size(verdicts) > 0").groupBy("alias_class").agg(
        F.when(F.max(F.array_contains("verdicts", "allow")), "allow").otherwise("block").alias("class_verdict")
    )
    return known.join(decided, "alias_class", "left").select(
        "page_id", "host", "path", "rule", F.coalesce("own_verdict", "class_verdict", F.lit("allow")).alias("verdict")
    )
