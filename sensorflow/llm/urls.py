"""URL filtering: allow and block rules, with decisions carried to aliases of a page.

A rule names a host and the start of a path. URLs that no rule fits take the decision of
the pages they redirect to or name as canonical: links between URLs form groups, found as
connected components. An explicit allow in a group takes precedence over any block in it,
and a URL's own rule over its group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorflow.llm.common import cut, load
from sensorflow.llm.components import connected_components

# Hosts with their path starts, and what to do with them.
RULES = [("block", "net", "/"), ("allow", "example.net", "/en/"),
         ("block", "example.com", "/de/"), ("allow", "org", "/fr/")]

# So many rules are written into the query itself.
FEW_RULES = 200

_ADDRESS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
# <link rel="canonical" href="..."> and <meta http-equiv="refresh" content="0; url=...">
_CANONICAL = r"""(?is)<link\b(?=[^>]*\brel\s*=\s*["']?canonical\b)[^>]*?\bhref\s*=\s*["']?([^"'\s>]+)"""
_REFRESH = r"""(?is)<meta\b(?=[^>]*\bhttp-equiv\s*=\s*["']?refresh\b)[^>]*?\burl\s*=\s*["']?([^"'\s>]+)"""


def _lower(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def host_of(url: Column) -> Column:
    """What stands between ``://`` and the path, A-Z in lower case; empty without ``://``."""
    return _lower(F.regexp_extract(F.coalesce(url, F.lit("")), _ADDRESS, 1))


def path_of(url: Column) -> Column:
    """What follows the host, up to a query or fragment; empty without ``://``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), _ADDRESS, 2)


def usual_form(url: Column) -> Column:
    """The address that servers usually redirect ``url`` to.

    It has no scheme, fragment, tracking parameters, ``www.``, final slash or ``.html``.
    Null for texts that are no URLs.
    """
    query = F.regexp_extract(url, r"(?s)^[^?#]*\?([^#]*)", 1)
    kept = F.array_join(F.filter(F.split(query, "&"), lambda x: (x != "") & ~x.rlike("^(utm_|ref=)")), "&")
    page = F.regexp_replace(path_of(url), r"(/|/index\.html?|\.html?)$", "")
    return F.when(host_of(url) != "", F.concat(
        F.regexp_replace(host_of(url), r"^www\.", ""), page, F.when(kept != "", F.concat(F.lit("?"), kept)).otherwise("")))


def absolute(link: Column, url: Column) -> Column:
    """The address that ``link`` means in a page at ``url``; empty links stay empty."""
    scheme, site = (F.regexp_extract(url, pattern, 1) for pattern in (r"(?s)^(.*?:)//", r"(?s)^(.*?://[^/?#]*)"))
    folder = F.regexp_extract(path_of(url), r"(?s)^(.*)/", 1)
    return (F.when((link == "") | link.rlike("^[A-Za-z][A-Za-z0-9+.-]*:"), link).when(link.startswith("//"), F.concat(scheme, link))
            .when(link.startswith("/"), F.concat(site, link)).otherwise(F.concat(site, folder, F.lit("/"), link)))


def alias_links(pages: DataFrame) -> DataFrame:
    """(a, b) between URLs of the same page, from ``url`` and the links that ``html`` declares.

    Every URL is tied to its usual form, and through it to the usual form of the canonical
    link and of the redirect in the page, where it has them.
    """
    own = usual_form(F.col("url"))
    links = [F.replace(F.regexp_extract(F.coalesce("html", F.lit("")), p, 1), F.lit("&amp;"), F.lit("&"))
             for p in (_CANONICAL, _REFRESH)]
    declared = [usual_form(absolute(link, F.col("url"))) for link in links]
    return (pages.select("url", own.alias("a"), F.array(F.col("url"), *declared).alias("to"))
            .select("a", F.explode("to").alias("b")).dropna().distinct())


def matching_rule(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """``urls`` (with ``host`` and ``path``) plus the longest fitting rule as struct ``fits``.

    ``rules`` has ``action``, ``host`` and ``path``. Up to ``FEW_RULES`` are held against every
    URL where it is. Of more, only distinct hosts meet the rules, by equality with each of
    their parent domains, so neither table needs to be small.
    """
    few = rules.select("action", "host", "path").limit(FEW_RULES + 1).collect()
    if len(few) <= FEW_RULES:
        host, path = F.col("host"), F.col("path")
        fitting = [F.when(((host == r.host) | host.endswith("." + r.host)) & path.startswith(r.path), F.struct(
            F.lit(len(r.host + r.path)).alias("size"), F.lit(r.action == "allow").alias("allow"),
            F.lit(r.host + r.path).alias("rule"), F.lit(r.action).alias("action"))) for r in few]
        none = F.lit(None).cast("struct<size:int,allow:boolean,rule:string,action:string>")
        return urls.withColumn("fits", F.array_max(F.array(none, *fitting)))
    parts = F.split("host", r"\.")
    parents = F.transform(F.sequence(F.lit(1), F.size(parts)),
                          lambda i: F.array_join(F.slice(parts, i, F.size(parts)), "."))
    hosts = urls.select("host").distinct().select("host", F.explode(parents).alias("domain"))
    named = rules.select(F.col("host").alias("domain"), F.struct(
        (F.length("host") + F.length("path")).alias("size"), (F.col("action") == "allow").alias("allow"),
        F.concat("host", "path").alias("rule"), "action", F.col("path").alias("start")).alias("known"))
    by_host = (hosts.join(named, "domain").groupBy("host")
               .agg(F.sort_array(F.collect_set("known"), asc=False).alias("known")))
    return (urls.join(by_host, "host", "left")
            .withColumn("fits", F.get(F.filter("known", lambda r: F.startswith(F.col("path"), r["start"])), F.lit(0)))
            .drop("known"))


def judge_urls(pages: DataFrame, rules: DataFrame, links: DataFrame) -> DataFrame:
    """One row per row of ``pages`` (``page_id``, ``url``) with the rule and the verdict.

    The longest fitting rule decides; of two as long, an allow. Other URLs are allowed if
    their group of aliases (by ``links`` with ``a`` and ``b``) holds an explicitly allowed
    URL or no blocked one, else blocked. Null and malformed URLs have an empty host and
    path and are allowed. ``decided_by`` says ``rule``, ``alias`` or ``default``.
    """
    urls = pages.select("page_id", "url", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    judged = cut(matching_rule(urls, rules).select("page_id", "url", "host", "path", "fits.rule", "fits.action"))
    groups = cut(connected_components(links))
    decided = (judged.where("action is not null").select(F.col("url").alias("node"), "action").distinct()
               .join(groups, "node").groupBy("component").agg(F.min("action").alias("group_action")))
    aliases = groups.join(decided, "component").select(F.col("node").alias("url"), "group_action")
    return judged.join(aliases, "url", "left").select(
        "page_id", "url", "host", "path", "rule",
        F.coalesce("action", "group_action", F.lit("allow")).alias("verdict"),
        F.when(F.col("action").isNotNull(), "rule").when(F.col("group_action").isNotNull(), "alias")
        .otherwise("default").alias("decided_by"))


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Judge every row of ``pages`` by the standing rules and the links that pages declare."""
    pages = load(spark, tables_dir, "pages")
    rules = spark.range(1).select(F.inline(F.array(*[
        F.struct(*[F.lit(x).alias(n) for n, x in zip(("action", "host", "path"), rule)]) for rule in RULES])))
    return judge_urls(pages, rules, alias_links(pages)).drop("url")
