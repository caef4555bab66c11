"""Allow and block rules for web addresses, looked up by hash.

A rule names a host and the beginning of a path. A URL is expanded into every
host suffix combined with every path prefix a rule could name, and these
expressions are joined with the rules on the first 32 bits of their SHA-256.
The full digest then confirms the match, and the longest rule decides.
"""

from __future__ import annotations

import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: (action, host and path) of the rules that the crawl uses.
RULES = [("block", "net/"), ("allow", "example.net/en/"), ("block", "example.com/de/"), ("allow", "org/fr/")]


def host_of(url):
    """The text between the first ``://`` and the next ``/``, ``?`` or ``#``, with A-Z in lower case."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, string.ascii_uppercase, string.ascii_lowercase), F.lit(""))


def path_of(url):
    """The text after the host up to ``?`` or ``#``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def rule_table(spark: SparkSession, rules: list[tuple[str, str]]) -> DataFrame:
    """One row per rule: rule, action, path_length, digest and prefix."""
    rows = F.array(*[F.struct(F.lit(a).alias("action"), F.lit(r).alias("rule")) for a, r in rules])
    return with_digest(
        spark.range(1).select(F.inline(rows))
        .withColumn("path_length", F.length("rule") - F.length(F.substring_index("rule", "/", 1))), "rule")


def with_digest(df: DataFrame, column: str) -> DataFrame:
    digest = F.sha2(F.col(column), 256)
    return df.withColumn("digest", digest).withColumn("prefix", F.conv(F.left(digest, F.lit(8)), 16, 10).cast("long"))


def judge_urls(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """The rule and verdict of every distinct ``url`` that a rule fits: url, rule, verdict.

    A rule fits its host and all subdomains if the path starts with the rule's
    path. Among fitting rules the longest text wins, then ``block``, then the
    first by name. URLs that are null, empty or without ``://`` fit no rule.
    Of the rules only the distinct path lengths come to the driver; no URL is
    longer than a few thousand characters, so they are few.
    """
    lengths = [r[0] for r in rules.select("path_length").distinct().orderBy("path_length").collect()]
    parts = F.split("host", r"\.")
    suffixes = F.transform(F.sequence(F.lit(1), F.size(parts)), lambda i: F.array_join(F.slice(parts, i, F.size(parts)), "."))
    fitting = F.filter(F.array(*[F.lit(n) for n in lengths] or [F.lit(-1)]), lambda n: (n >= 0) & (n <= F.length("path")))
    expressions = (
        urls.select("url").distinct()
        .select("url", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
        .where(F.col("host") != "")
        .select("url", F.explode(suffixes).alias("suffix"), fitting.alias("lengths"), "path")
        .select("url", "suffix", "path", F.explode("lengths").alias("n"))
        .select("url", F.concat("suffix", F.substring("path", F.lit(1), F.col("n"))).alias("expression"))
    )
    matched = with_digest(expressions, "expression").join(rules.withColumnRenamed("digest", "full"), "prefix").where("digest = full")
    rank = F.struct(-F.length("rule"), F.when(F.col("action") == "block", 0).otherwise(1), F.col("rule"))
    return matched.groupBy("url").agg(F.min_by(F.struct("rule", F.col("action").alias("verdict")), rank).alias("best")).select("url", "best.*")


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Judge the url of every page. Without a fitting rule a page is allowed."""
    pages = spark.read.parquet(f"{tables_dir}/pages.parquet").select("page_id", "url")
    judged = judge_urls(pages, rule_table(spark, RULES))
    return pages.join(judged, "url", "left").select(
        "page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"), "rule",
        F.coalesce("verdict", F.lit("allow")).alias("verdict"))
