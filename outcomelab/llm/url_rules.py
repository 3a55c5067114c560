"""Allow and block rules for urls, applied by a sorted sweep.

A host is keyed by its labels in reverse (``com.example.www.``), so a rule's host
and all its subdomains form one interval of keys.  Rule hosts and page hosts are
sorted together; the sweep carries the latest rule host of each depth.  That is
the stack of nested rules: an entry is active while its key is a prefix of the
current one.  Ranges are swept in parallel, each starting from the stack that the
ranges before it leave.

A rule fits a url when the host equals the rule's or is a subdomain of it and the
path starts with the rule's path.  The longest fitting rule decides; without one
the default verdict holds.

Defined cases: a url that is null or has no ``://`` has an empty host and path and
fits no rule; of rules repeated for one host and path with different actions,
``block`` holds; rules without a host or path are ignored; no rules, or no pages,
work.  The input row travels in the struct ``page``, so its columns never clash.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from outcomelab.session import materialize, read_table

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_URL = r"(?s)://([^/?#]*)([^?#]*)"

#: Host, path and action of each rule of the page filter.
PAGE_RULES = (
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
)
_ENTRY = "array<struct<size:int,action:string,host:string,path:string>>"


def host_key(host: Column) -> Column:
    """Labels in reverse order, each followed by a dot."""
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit("."))


def rule_table(spark: SparkSession, rules: tuple[tuple[str, str, str], ...]) -> DataFrame:
    """Rules as a table of ``host``, ``path`` and ``action``."""
    rows = F.array(*[F.struct(F.lit(h).alias("host"), F.lit(p).alias("path"), F.lit(a).alias("action"))
                     for h, p, a in rules])
    return spark.range(1).select(F.inline(rows))


def _rule_hosts(rules: DataFrame) -> DataFrame:
    """One row per rule host: its key, its depth and its path rules."""
    clean = rules.where("host IS NOT NULL AND path IS NOT NULL").select(
        F.translate("host", UPPER, LOWER).alias("host"), "path", "action")
    entry = F.struct((F.length("host") + F.length("path")).alias("size"), "action", "host", "path")
    return clean.groupBy("host").agg(F.collect_set(entry).alias("rules")).select(
        host_key(F.col("host")).alias("key"), F.size(F.split("host", r"\.")).alias("depth"), "rules")


def active_rules(hosts: DataFrame, rules: DataFrame) -> DataFrame:
    """For each distinct ``host``: the path rules of all rule hosts that it lies under."""
    marks = _rule_hosts(rules)
    depth = marks.agg(F.max("depth")).first()[0] or 0  # DNS allows 127 labels at most
    if not depth:
        return hosts.select("host", F.array().cast(_ENTRY).alias("rules"))
    events = marks.select("key", F.lit(0).alias("is_page"), "depth", "rules", F.lit(None).cast("string").alias("host"))
    events = events.unionByName(hosts.select(
        host_key(F.col("host")).alias("key"), F.lit(1).alias("is_page"), "host"), allowMissingColumns=True)
    ranged = materialize(events.repartitionByRange("key", "is_page")
                         .withColumn("range", F.spark_partition_id()), "host-ranges")
    levels = range(1, depth + 1)
    mark = {d: F.when(F.col("depth") == d, F.struct("key", "rules")) for d in levels}

    # What each range leaves on the stack, handed to those after it: one row per range.
    left = ranged.groupBy("range").agg(*[F.max(mark[d]).alias(f"left_{d}") for d in levels])
    before = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    carried = left.select("range", *[F.last(f"left_{d}", ignorenulls=True).over(before).alias(f"carried_{d}")
                                     for d in levels])
    sweep = Window.partitionBy("range").orderBy("key", "is_page").rowsBetween(Window.unboundedPreceding, 0)
    swept = ranged.select("range", "key", "host", "is_page",
                          *[F.last(mark[d], ignorenulls=True).over(sweep).alias(f"seen_{d}") for d in levels])
    stack = [F.coalesce(f"seen_{d}", f"carried_{d}") for d in levels]
    active = F.concat(*[F.when(F.startswith(F.col("key"), s["key"]), s["rules"]).otherwise(F.array().cast(_ENTRY))
                        for s in stack])
    return swept.where("is_page = 1").join(carried, "range").select("host", active.alias("rules"))


def judge_urls(pages: DataFrame, rules: DataFrame, url: str = "url", default: str = "allow") -> DataFrame:
    """``page`` (the input row), ``host``, ``path``, the deciding ``rule`` or null, and the ``verdict``."""
    text = F.coalesce(F.col(url), F.lit(""))
    parsed = pages.select(
        F.struct("*").alias("page"),
        F.translate(F.regexp_extract(text, _URL, 1), UPPER, LOWER).alias("host"),
        F.regexp_extract(text, _URL, 2).alias("path"))
    # Written, so that the join shuffles both sides and can split a host with very many pages.
    hosts = materialize(active_rules(parsed.select("host").distinct(), rules), "host-rules")
    best = F.array_max(F.filter("rules", lambda r: F.startswith(F.col("path"), r["path"])))
    return parsed.join(hosts, "host").select("page", "host", "path", best.alias("best")).select(
        "page", "host", "path", F.concat("best.host", "best.path").alias("rule"),
        F.coalesce("best.action", F.lit(default)).alias("verdict"))


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The verdict of the page filter on every url."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    return judge_urls(pages, rule_table(spark, PAGE_RULES)).select("page.page_id", "host", "path", "rule", "verdict")
