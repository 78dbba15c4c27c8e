"""Judges page addresses by allow and block rules for hosts and paths.

A rule ``host/path`` fits its host, all subdomains and every path that starts
with its own.  Each address is expanded into expressions, one for each pair of
a host suffix and a path up to a slash; each rule has exactly one such
expression.  Both sides meet on a short hash, and the full digest and the rest
of the rule's path confirm the match, so the work grows with the addresses and
not with their number times the number of rules.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jamtrail.llm.tables import free_name

#: Rules applied to crawled pages: path languages that are kept or left out, by host.
PAGE_RULES = [
    ("net/", "block"),
    ("example.net/en/", "allow"),
    ("example.com/de/", "block"),
    ("org/fr/", "allow"),
]


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, A-Z in lower case; else empty."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; else empty."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def _expression(host: Column, folder: Column) -> Column:
    return F.sha2(F.concat(host, folder), 256)


def _short(digest: Column) -> Column:
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("long")


def match_rules(addresses: DataFrame, rules: DataFrame) -> DataFrame:
    """``addresses`` (columns ``host`` and ``path``) with ``rule`` and its ``verdict``, null where no rule fits.

    ``rules`` has columns ``rule`` (host, slash and further path) and
    ``verdict``.  The longest rule that fits wins, then ``block`` over
    ``allow``; repeated and null rules change nothing.  Each distinct pair of
    host and path is judged once, however many rows have it.  Earlier columns
    named ``rule`` and ``verdict`` are replaced.
    """
    addresses = addresses.drop("rule", "verdict")
    parts = rules.where("rule like '%/%'").select(
        "rule", "verdict", F.substring_index("rule", "/", 1).alias("rule_host"),
        F.expr("substring(rule, instr(rule, '/'))").alias("rule_path")).distinct()
    parts = parts.withColumn("folder", F.regexp_extract("rule_path", "(?s)^.*/", 0))
    depth = parts.agg(F.max(F.size(F.split("rule_host", "\\."))).alias("labels"), F.max(F.size(F.split("folder", "/")) - 1).alias("folders")).first()
    digest = _expression(F.col("rule_host"), F.col("folder"))
    parts = parts.select("rule", "verdict", "rule_path", digest.alias("rule_digest"), _short(digest).alias("short"))

    # Suffixes and folders deeper than those of any rule can't match and aren't made.
    distinct = addresses.select("host", "path").distinct()
    def up_to(most: int | None, here: Column) -> Column:
        return F.slice(F.sequence(F.lit(1), F.lit(most or 1)), F.lit(1), here)

    def head(name: str, delimiter: str, count: Column) -> Column:
        return F.call_function("substring_index", F.col(name), F.lit(delimiter), count)

    hosts = F.transform(up_to(depth["labels"], F.size(F.split("host", "\\."))), lambda n: head("host", ".", -n))
    folders = F.transform(up_to(depth["folders"], F.size(F.split("path", "/")) - 1), lambda n: F.concat(head("path", "/", n), F.lit("/")))
    expanded = distinct.select("host", "path", F.explode(hosts).alias("suffix"), folders.alias("folders"))
    expanded = expanded.select("host", "path", "suffix", F.explode("folders").alias("folder"))
    expanded = expanded.select("host", "path", _expression(F.col("suffix"), F.col("folder")).alias("digest"))
    fitting = expanded.withColumn("short", _short(F.col("digest"))).join(parts, "short").where(
        (F.col("digest") == F.col("rule_digest")) & F.startswith("path", "rule_path"))
    order = F.struct(F.length("rule"), "verdict", "rule")
    best = fitting.groupBy("host", "path").agg(F.max_by(F.struct("rule", "verdict"), order).alias(found := free_name(addresses, "best")))
    return addresses.join(best, ["host", "path"], "left").select(*addresses.columns, f"{found}.rule", f"{found}.verdict")


def judged_pages(spark: SparkSession, base: str) -> DataFrame:
    """Host, path, deciding rule and verdict of every page; pages that no rule fits are allowed."""
    pages = spark.read.parquet(f"{base}/pages.parquet").select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    rules = spark.createDataFrame(PAGE_RULES, "rule string, verdict string")
    return match_rules(pages, rules).withColumn("verdict", F.coalesce("verdict", F.lit("allow")))
