"""URL filtering that sees through redirects and canonical links.

Rules allow or block parts of hosts; the longest rule that fits a url decides. A page under no rule
may still be an alias of one that has a decision: it redirects to it, or names it as its canonical
address. Such links join urls to groups, and a group passes its decision on to members without a
rule of their own. If a group holds both allowed and blocked urls, allow wins.

Everything runs as built-in column functions.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from snaplake.llm.components import connected_components
from snaplake.llm.text_columns import bind
from snaplake.sources.files import cut_lineage
from snaplake.sources.tables import read_table


class Rule(NamedTuple):
    """Applies to ``host`` and its subdomains where the path starts with ``path``."""

    verdict: str
    host: str
    path: str


RULES = (
    Rule("allow", "com", "/"),
    Rule("block", "example.com", "/en/"),
    Rule("allow", "www.example.com", "/en/"),
    Rule("block", "net", "/es/"),
    Rule("block", "net", "/fr/"),
)
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# The tags that name another address of the same page, and where the address stands in them.
CANONICAL_TAG = r"""(?i)<link\b[^>]*\brel\s*=\s*["']?canonical\b[^>]*>"""
CANONICAL_URL = r"""(?i)\bhref\s*=\s*["']?([^"'\s>]+)"""
REFRESH_TAG = r"""(?i)<meta\b[^>]*\bhttp-equiv\s*=\s*["']?refresh\b[^>]*>"""
REFRESH_URL = r"""(?i)\burl\s*=\s*["']?([^"'\s>]+)"""
# Where a page has its relative addresses start from, if not from its own.
BASE_TAG = r"(?i)<base\b[^>]*\bhref\b[^>]*>"


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and the path, A-Z lower-cased; empty without it."""
    return F.translate(F.regexp_extract(F.coalesce(url, F.lit("")),
                                        r"(?s)^.*?://([^/?#]*)", 1), UPPER, LOWER)


def url_path(url: Column) -> Column:
    """From the end of the host up to a query or fragment."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def plain_path(path: Column) -> Column:
    """``path`` with its ``.`` and ``..`` steps taken."""
    def step(taken: Column, name: Column) -> Column:
        return (F.when(name == ".", taken)
                .when(name == "..", F.slice(taken, 1, F.greatest(F.size(taken) - 1, F.lit(0))))
                .otherwise(F.concat(taken, F.array(name))))

    names = F.split(F.regexp_replace(path, "^/", ""), "/")
    return F.when(path.rlike(r"/\.\.?(/|$)"), F.concat(F.lit("/"), F.array_join(
        F.aggregate(names, F.array().cast("array<string>"), step), "/"))).otherwise(path)


def page_key(url: Column) -> Column:
    """What urls of the same page share: host, path without a closing slash, query; null if no url."""
    host = url_host(url)
    query = F.regexp_extract(url, r"(?s)^.*?://[^?#]*(\?[^#]+)", 1)
    return F.when(host != "", F.concat(
        host, F.regexp_replace(bind(url_path(url), plain_path), "/+$", ""), query))


def resolve(base: Column, address: Column) -> Column:
    """The url that ``address`` means on a page at ``base``; null if it leads to no other page."""
    root = F.when(url_host(base) != "", F.concat(F.lit("http://"), url_host(base)))
    folder = F.regexp_extract(url_path(base), "(?s)^.*/", 0)
    return (F.when(address.rlike("^[A-Za-z][A-Za-z0-9+.-]*://"), address)
            .when((address == "") | address.rlike("^(#|[A-Za-z][A-Za-z0-9+.-]*:)"), None)
            .when(address.startswith("//"), F.concat(F.lit("http:"), address))
            .when(address.startswith("/"), F.concat(root, address))
            .when(address.startswith("?"), F.concat(root, url_path(base), address))
            .otherwise(F.concat(root, F.when(folder == "", "/").otherwise(folder), address)))


def matching_rule(host: Column, path: Column, rules: Sequence[Rule] = RULES) -> Column:
    """The longest fitting rule as a struct (rule, verdict), or null."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for r in sorted(rules, key=lambda r: len(r.host) + len(r.path)):
        fits = ((host == r.host) | host.endswith("." + r.host)) & path.startswith(r.path)
        found = F.when(fits, F.struct(F.lit(r.host + r.path).alias("rule"),
                                      F.lit(r.verdict).alias("verdict"))).otherwise(found)
    return found


def page_links(pages: DataFrame, url: str = "url", html: str = "html") -> DataFrame:
    """Redirects and canonical links in page sources, as edges (a, b) of page keys.

    Relative addresses are completed from the page's base address, which is its url unless it names
    another.
    """
    def target(tag: str, address: str) -> Column:
        found = F.regexp_extract(F.regexp_extract(F.col(html), tag, 0), address, 1)
        # Queries join their parts by an ampersand, which page sources escape.
        return F.regexp_replace(found, "(?i)&(amp|#0*38|#x0*26);", "&")

    return (pages.where(F.col(html).rlike(f"{CANONICAL_TAG}|{REFRESH_TAG}"))
            .select(F.col(url).alias("url"), target(BASE_TAG, CANONICAL_URL).alias("base"),
                    F.explode(F.array(target(CANONICAL_TAG, CANONICAL_URL),
                                      target(REFRESH_TAG, REFRESH_URL))).alias("to"))
            .select(page_key(F.col("url")).alias("a"), bind(
                F.coalesce(bind(F.col("base"), lambda x: resolve(F.col("url"), x)), "url"),
                lambda base: bind(bind(F.col("to"), lambda x: resolve(base, x)), page_key)).alias("b"))
            .where("a IS NOT NULL AND b IS NOT NULL AND a <> b"))


def judge_urls(pages: DataFrame, links: DataFrame, rules: Sequence[Rule] = RULES,
               default: str = "allow", url: str = "url") -> DataFrame:
    """``pages`` with host, path, rule and verdict, which replace columns of those names.

    ``links`` has edges (a, b) of page keys. A url under no rule takes the decision of its group:
    allow if any address in it is allowed by a rule, else block if any is blocked, else
    ``default``. Addresses that are only linked to, not crawled, count too.
    """
    groups = cut_lineage(connected_components(links))
    # The smallest member stands for the group and belongs to it.
    members = groups.union(groups.select("component", F.col("component")).distinct())
    address = F.concat(F.lit("http://"), F.col("node"))
    path = F.concat(url_path(address), F.lit("/"))
    decided = F.col("decision.verdict")
    verdicts = (members.select("component", matching_rule(url_host(address), path, rules)
                               .alias("decision"))
                .groupBy("component").agg(F.bool_or(decided == "allow").alias("allowed"),
                                          F.bool_or(decided == "block").alias("blocked"))
                .where("allowed OR blocked")
                .select("component", F.when(F.col("allowed"), "allow").otherwise("block")
                        .alias("__group_verdict")))
    aliases = members.join(verdicts, "component").select(F.col("node").alias("__node"),
                                                         "__group_verdict")
    kept = [F.col(f"`{c}`") for c in pages.columns if c not in ("host", "path", "rule", "verdict")]
    ruled = (pages.select(*kept, url_host(F.col(f"`{url}`")).alias("host"),
                          url_path(F.col(f"`{url}`")).alias("path"),
                          page_key(F.col(f"`{url}`")).alias("__key"))
             .withColumn("__decision", matching_rule(F.col("host"), F.col("path"), rules)))
    return ruled.join(aliases, F.col("__key") == F.col("__node"), "left").select(
        *kept, "host", "path", F.col("__decision.rule").alias("rule"),
        F.coalesce("__decision.verdict", "__group_verdict", F.lit(default)).alias("verdict"))


def run_url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Verdict on every page: page_id, host, path, the rule that fits its url, allow or block."""
    pages = read_table(spark, root, "pages")
    return judge_urls(pages.select("page_id", "url"), page_links(pages)).select(
        "page_id", "host", "path", "rule", "verdict", "url")
