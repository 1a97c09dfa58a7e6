"""URL filtering by host-suffix and path-prefix rules, matched through hashed expressions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Hex digits of a digest that the join compares first.
PREFIX_DIGITS = 8


def rules_table(spark: SparkSession, rules: list[tuple[str, str, str]]) -> DataFrame:
    """A rule table (verdict, host, path) from a short list."""
    rows = [F.struct(*(F.lit(v).alias(n) for n, v in zip(("verdict", "host", "path"), r))) for r in rules]
    return spark.range(1).select(F.inline(F.array(*rows)))


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty without ``://``."""
    rest = F.when(F.instr(url, "://") > 0, F.substring(url, F.instr(url, "://") + F.lit(3), F.length(url)))
    host = F.translate(F.regexp_extract(rest, "^[^/?#]*", 0), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.coalesce(host, F.lit("")), F.coalesce(F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1), F.lit(""))


def judge_urls(pages: DataFrame, rules: DataFrame, url_col: str = "url", default: str = "allow") -> DataFrame:
    """Add host, path, rule and verdict to each page.

    A rule (host, path, verdict) fits its host and all subdomains where the
    URL's path starts with the rule's path.  The longest fitting rule decides,
    and of equally long ones the alphabetically last; without one, ``rule`` is
    null and ``verdict`` is ``default``.  Null and malformed URLs have an empty
    host and path.  Repeated pages are judged one by one; input columns with
    the names of the new ones are replaced.

    Each URL is expanded into the suffixes and prefixes whose label counts and
    lengths occur among the rules, so very long URLs stay cheap.  Expressions
    meet rules on a short digest prefix; full digests confirm the match.
    """
    labels = F.size(F.split("host", "\\."))
    shape = rules.agg(F.collect_set(labels).alias("labels"), F.collect_set(F.length("path")).alias("lengths")).first()
    kept = [F.col(c) for c in pages.columns if c.lower() not in ("host", "path", "rule", "verdict")]
    host, path = host_and_path(F.col(url_col))
    split = pages.select(F.struct(*kept).alias("_page"), host.alias("_host"), path.alias("_path"),
                         F.monotonically_increasing_id().alias("_id"))
    hosts = F.array_distinct(F.array(F.lit(""), *(F.substring_index("_host", ".", -n) for n in sorted(shape["labels"]))))
    paths = F.array_distinct(F.array(F.lit(""), *(F.substring("_path", 1, n) for n in sorted(shape["lengths"]))))
    digest = F.sha2(F.concat("_suffix", "_prefix"), 256)
    expressions = (split.withColumn("_suffix", F.explode(hosts)).withColumn("_prefix", F.explode(paths))
                   .withColumn("_digest", digest).withColumn("_short", F.substring("_digest", 1, PREFIX_DIGITS)))
    hashed = (rules.select(F.concat("host", "path").alias("rule"), "verdict")
              .withColumn("_full", F.sha2("rule", 256)).withColumn("_short", F.substring("_full", 1, PREFIX_DIGITS)))
    fits = F.when(F.col("_digest") == F.col("_full"), F.struct(F.length("rule").alias("n"), "rule", "verdict"))
    judged = (expressions.join(hashed, "_short", "left").groupBy("_id")
              .agg(F.first("_page").alias("_page"), F.first("_host").alias("host"), F.first("_path").alias("path"),
                   F.max(fits).alias("_best")))
    return judged.select("_page.*", "host", "path", F.col("_best.rule").alias("rule"),
                         F.coalesce("_best.verdict", F.lit(default)).alias("verdict"))
