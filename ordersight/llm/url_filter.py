"""Filtering pages by their address with a path-template tree per host.

Addresses of one host usually follow a few templates such as ``/news/*/*``.
Segments that vary become wildcards, templates whose share of unwanted pages
does not differ from the rest of their branch are merged with it, and a
template is rejected when its smoothed share of unwanted pages is high.
Explicit rules override the templates.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordersight.session import cut_lineage

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: A branch with more children than this, each rarer than that on average,
#: holds one variable segment.
MANY_CHILDREN, FEW_PAGES = 20, 5
#: Two shares differ when their distance exceeds this many standard errors.
DIFFERENT = 1.96
#: Pages of the host's own rate, and of the overall rate, added to each count.
HOST_WEIGHT, OVERALL_WEIGHT = 2.0, 2.0
REJECT_FROM = 0.5

#: Words in an address that mark gambling, drug, adult, advert and spam pages.
UNWANTED_WORDS = ("adult", "ads", "bet", "bets", "betting", "casino", "pills", "poker", "porn",
                  "sex", "spam", "viagra", "xxx")


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of an address; both are empty for a
    null address and for one without ``://``."""
    pattern = r"(?s)://([^/?#]*)([^?#]*)"
    part = lambda i: F.coalesce(F.regexp_extract(url, pattern, i), F.lit(""))
    return F.translate(part(1), UPPER, LOWER), part(2)


def matching_rule(host: Column, path: Column, rules: list[str]) -> Column:
    """The longest of ``rules`` (domain and path prefix, like
    ``example.org/news/``) that covers the address, else null.  A rule covers
    its domain and all subdomains."""
    found = []
    for rule in sorted(rules, key=len, reverse=True):
        domain, slash, rest = rule.partition("/")
        on_host = (host == domain) | F.endswith(host, F.lit("." + domain))
        found.append(F.when(on_host & F.startswith(path, F.lit(slash + rest)), F.lit(rule)))
    return F.coalesce(*found, F.lit(None).cast("string"))


def unwanted_words(host: Column, path: Column) -> Column:
    """1 when a word of the address is listed in UNWANTED_WORDS, else 0."""
    words = F.split(F.lower(F.concat_ws("/", host, path)), "[^a-z]+")
    return F.arrays_overlap(words, F.array(*map(F.lit, UNWANTED_WORDS))).cast("int")


def _shapes() -> Column:
    """Segments of the path; one that holds a digit is a wildcard."""
    segments = F.filter(F.split("path", "/"), lambda s: s != "")
    return F.transform(segments, lambda s: F.when(s.rlike("[0-9]"), F.lit("*")).otherwise(s))


def templates(urls: DataFrame) -> DataFrame:
    """The share of unwanted pages of each path template.

    ``urls`` has ``host``, ``path`` and ``unwanted`` (1, 0, or null where
    nothing is known).  Returns ``host`` and the ``shapes`` of all
    segments with their ``template`` and its smoothed ``share``.
    """
    growing = cut_lineage(
        urls.select("host", "unwanted", _shapes().alias("shapes")).groupBy("host", "shapes")
        .agg(F.count("*").alias("pages"), F.count("unwanted").alias("known"),
             F.coalesce(F.sum("unwanted"), F.lit(0)).alias("bad"))
        .withColumn("branch", F.lit("")))
    done, level, size = [], 0, F.size("shapes")
    while not done or not growing.isEmpty():
        segment = F.coalesce(F.get("shapes", F.lit(level)), F.lit(""))
        children = growing.groupBy("host", "branch", segment.alias("segment")).agg(
            F.sum("pages").alias("n"), F.count("*").alias("paths"))
        fans = children.groupBy("host", "branch").agg(
            F.count("*").alias("children"), F.avg("n").alias("average"), F.sum("paths").alias("paths"))
        variable = (F.col("children") > MANY_CHILDREN) & (F.col("average") < FEW_PAGES)
        # So few paths cannot have many children further down either.
        few = F.col("paths") <= MANY_CHILDREN
        rest = F.slice("shapes", F.lit(level + 1), F.greatest(size - level, F.lit(0)))
        template = (F.when(few, F.concat_ws("/", "branch", rest)).when(segment == "", F.col("branch"))
                    .when(variable, F.concat("branch", F.lit("/*")))
                    .otherwise(F.concat_ws("/", "branch", segment)))
        grown = cut_lineage(growing.join(fans, ["host", "branch"]).select(
            "host", "shapes", "pages", "known", "bad", template.alias("branch"),
            (few | (size <= level + 1)).alias("done")))
        done.append(grown.filter("done").drop("done"))
        growing = grown.filter("not done").drop("done")
        level += 1
    tree = reduce(DataFrame.unionByName, done).withColumnRenamed("branch", "template")

    sums = [F.sum("known").alias("known"), F.sum("bad").alias("bad")]
    leaves = tree.groupBy("host", "template").agg(*sums)
    hosts = leaves.groupBy("host").agg(F.sum("known").alias("host_known"),
                                       F.sum("bad").alias("host_bad"))
    overall = leaves.agg((F.sum("bad") / F.greatest(F.sum("known"), F.lit(1))).alias("overall"))
    # A leaf stands alone when its share differs from that of the host's other leaves.
    other_known = F.col("host_known") - F.col("known")
    other_bad = F.col("host_bad") - F.col("bad")
    pooled = F.col("host_bad") / F.col("host_known")
    error = F.sqrt(pooled * (1 - pooled) * (1 / F.col("known") + 1 / other_known))
    alone = F.when((F.col("known") > 0) & (other_known > 0) & (error > 0), F.abs(
        F.col("bad") / F.col("known") - other_bad / other_known) > DIFFERENT * error)
    leaves = leaves.join(hosts, "host").withColumn(
        "merged", F.when(alone, F.col("template")).otherwise("/**"))
    merged = leaves.groupBy("host", "merged").agg(*sums, F.first("host_known").alias("host_known"),
                                                  F.first("host_bad").alias("host_bad"))
    host_share = ((F.col("host_bad") + OVERALL_WEIGHT * F.col("overall"))
                  / (F.col("host_known") + OVERALL_WEIGHT))
    share = (F.col("bad") + HOST_WEIGHT * host_share) / (F.col("known") + HOST_WEIGHT)
    shares = merged.join(F.broadcast(overall)).select("host", "merged", share.alias("share"))
    return (tree.select("host", "shapes", "template")
            .join(leaves.select("host", "template", "merged"), ["host", "template"])
            .join(shares, ["host", "merged"])
            .select("host", "shapes", F.col("merged").alias("template"), "share"))


def judge(pages: DataFrame, allow: list[str], block: list[str],
          unwanted: Column | None = None) -> DataFrame:
    """``allow`` or ``block`` for the address of every row of ``pages``.

    ``unwanted`` is the evidence for single pages, 1 or 0 or null (by default
    the words of the address).  Rows come out one for one with ``page_id``,
    ``host``, ``path``, ``rule`` (null where no rule fits), ``verdict``,
    ``template`` and ``share``.
    """
    host, path = host_and_path(F.col("url"))
    urls = pages.withColumns({"__host": host, "__path": path})
    evidence = unwanted_words(F.col("__host"), F.col("__path")) if unwanted is None else unwanted
    urls = urls.select("page_id", F.col("__host").alias("host"), F.col("__path").alias("path"),
                       evidence.alias("unwanted"))
    keyed = urls.select("page_id", "host", "path", _shapes().alias("shapes"))
    rule = matching_rule(F.col("host"), F.col("path"), [*allow, *block])
    by_rule = reduce(lambda found, r: found.when(F.col("rule") == r, "allow" if r in allow
                                                 else "block"), [*allow, *block],
                     F.when(F.lit(False), ""))
    by_share = F.when(F.col("share") >= REJECT_FROM, "block").otherwise("allow")
    return (keyed.join(templates(urls), ["host", "shapes"]).withColumn("rule", rule)
            .select("page_id", "host", "path", "rule",
                    F.coalesce(by_rule, by_share).alias("verdict"), "template", "share"))
