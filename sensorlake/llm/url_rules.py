"""Allow and block rules for URLs, found through an index on literal tokens."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SITE_RULES = (
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
)
"""Host, start of the path, verdict."""
DEFAULT_VERDICT = "allow"


def url_host(url: Column) -> Column:
    """The part after the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; else empty."""
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), upper, lower)


def url_path(url: Column) -> Column:
    """The part after the host up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _tokens(host: Column, path: Column) -> Column:
    """Host labels, and path segments that a slash ends: the literals a rule can require whole."""
    labels = F.transform(F.split(host, r"\."), lambda x: F.concat(F.lit("."), x))
    segments = F.split(path, "/")
    whole = F.transform(F.slice(segments, 1, F.size(segments) - 1), lambda x: F.concat(F.lit("/"), x))
    return F.array_distinct(F.concat(labels, F.filter(whole, lambda x: x != "/")))


def judge_urls(pages: DataFrame, rules: DataFrame, id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """One row per row of ``pages``: ``page_id, host, path, rule, verdict``.

    ``rules(host, path, verdict)`` fit their host and its subdomains where the
    URL's path starts with the rule's.  The longest fitting rule wins, then the
    alphabetically last.  A URL that no rule fits has a null rule and the
    default verdict; so has a null or malformed one.  Rules with a null or
    empty host never fit.  Other columns of ``pages`` are ignored.

    Every rule is listed under the one of its tokens that fewest URLs hold.  A
    URL fetches the rules listed under its own tokens, and only those run
    their regular expression.
    """
    urls = pages.select(F.col(id_col).alias("page_id"), url_host(F.col(url_col)).alias("host"), url_path(F.col(url_col)).alias("path"))
    urls = urls.withColumn("row", F.monotonically_increasing_id())
    tokens = urls.withColumn("token", F.explode(_tokens(F.col("host"), F.col("path"))))

    quoted = lambda c: F.concat(F.lit(r"\Q"), F.replace(c, F.lit(r"\E"), F.lit(r"\E\\E\Q")), F.lit(r"\E"))
    rules = rules.where("length(host) > 0").select(
        F.concat("host", F.coalesce("path", F.lit(""))).alias("rule"),
        "verdict",
        F.concat(F.lit(r"(?s)^([^/]*\.)?"), quoted(F.col("host")), quoted(F.coalesce("path", F.lit("/")))).alias("pattern"),
        F.explode(_tokens(F.col("host"), F.coalesce("path", F.lit("")))).alias("token"),
    ).distinct()
    held = tokens.join(rules.select("token").distinct(), "token", "left_semi").groupBy("token").agg(F.count("*").alias("urls"))
    index = rules.join(held, "token", "left").groupBy("rule", "verdict", "pattern").agg(
        F.min_by("token", F.struct(F.coalesce("urls", F.lit(0)), "token")).alias("token")
    )

    fits = F.regexp_like(F.concat("host", "path"), F.col("pattern"))
    best = F.max(F.when(fits, F.struct(F.length("rule").alias("length"), "rule", F.col("verdict").alias("verdict"))))
    judged = tokens.join(index, "token", "left").groupBy("row", "page_id", "host", "path").agg(best.alias("best"))
    return judged.select("page_id", "host", "path", F.col("best.rule").alias("rule"), F.coalesce("best.verdict", F.lit(DEFAULT_VERDICT)).alias("verdict"))


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The site rules applied to every page."""
    rules = spark.createDataFrame(SITE_RULES, "host string, path string, verdict string")
    return judge_urls(spark.read.parquet(f"{tables_dir}/pages.parquet"), rules)
