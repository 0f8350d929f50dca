"""URL rules looked up by their rarest literal token.

A rule is a pattern over ``host + path``. Running every pattern on every URL
costs rules x URLs, so each rule is filed under one token that any URL it fits
must contain: of its literal tokens, the one that fewest URLs hold. A URL's
own tokens fetch the rules filed under them, and only those patterns run.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmeans.sources.tables import read_table

#: (action, host and path): fits the host and its subdomains where the path starts so.
SITE_RULES = [
    ("allow", "com/"),
    ("block", "example.com/en/"),
    ("allow", "www.example.com/en/"),
    ("block", "net/es/"),
    ("block", "net/fr/"),
]

TOKEN = r"[\p{L}\p{N}]+"


def url_host(url: Column) -> Column:
    """Between the first ``://`` and the next ``/``, ``?``, ``#`` or the end, A-Z in lower case."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(F.coalesce(host, F.lit("")), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_path(url: Column) -> Column:
    """What follows the host, up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def rule_table(spark: SparkSession, rules: Sequence[tuple[str, str]]) -> DataFrame:
    """(action, rule, pattern, tokens) for rules written as host and path prefix.

    A pattern fits ``host + path``: the rule's host, alone or after a dot, then
    the path's beginning. Only tokens that are whole in every fitting URL count
    as literal ones: the last token of a path that doesn't end at a separator
    may be the beginning of a longer one.
    """
    rows = [F.struct(F.lit(action).alias("action"), F.lit(rule).alias("rule")) for action, rule in rules]
    raw = spark.range(1).select(F.inline(F.array(*rows)))
    cut = F.regexp_replace("rule", "(?<=/)[^/]*[\\p{L}\\p{N}]$", "")
    return raw.select(
        "action",
        "rule",
        F.concat(F.lit(r"(?s)^([^/]*\.)?\Q"), "rule", F.lit(r"\E")).alias("pattern"),
        F.array_distinct(F.regexp_extract_all(cut, F.lit(TOKEN), F.lit(0))).alias("tokens"),
    )


def by_rarest_token(rules: DataFrame, url_tokens: DataFrame) -> DataFrame:
    """Each rule once, with that of its tokens that fewest rows of ``url_tokens`` (token) hold."""
    listed = rules.withColumn("token", F.explode("tokens"))
    counts = url_tokens.join(F.broadcast(listed.select("token").distinct()), "token").groupBy("token").count()
    held = listed.join(counts, "token", "left")
    rarest = F.min(F.struct(F.coalesce("count", F.lit(0)).alias("n"), F.col("token"))).alias("least")
    return held.groupBy("action", "rule", "pattern").agg(rarest).select("action", "rule", "pattern", "least.token")


def judge_urls(pages: DataFrame, rules: DataFrame, url: str = "url", default: str = "allow") -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` and ``verdict``.

    Of the rules that fit a URL the longest decides, and of equally long ones
    the last in order of text. Without one, rule is null and the verdict is
    ``default``; so it is for null URLs and those without ``://``, whose host and
    path are empty. Repeated rows are judged each. Input columns with the names
    of result columns are replaced. ``rules`` is broadcast: a rule list is
    configuration of a few thousand lines, not data that grows with the pages.
    """
    results = ["host", "path", "rule", "verdict"]
    others = [c for c in pages.columns if c not in results or c == url]
    parted = pages.select(*others, url_host(F.col(url)).alias("_host"), url_path(F.col(url)).alias("_path"))
    site = F.concat("_host", "_path")
    tokens = F.array_distinct(F.regexp_extract_all(site, F.lit(TOKEN), F.lit(0)))
    filed = by_rarest_token(rules, parted.select(F.explode(tokens).alias("token")))
    index = filed.groupBy("token").agg(F.collect_list(F.struct("rule", "pattern", "action")).alias("_rules"))
    site_of = parted.select("_host", "_path").distinct()
    fetched = site_of.withColumn("token", F.explode(tokens)).join(F.broadcast(index), "token")
    rule = fetched.withColumn("_rule", F.explode("_rules")).where(F.expr("concat(_host, _path) rlike _rule.pattern"))
    best = F.max(F.struct(F.length("_rule.rule").alias("n"), F.col("_rule.rule"), F.col("_rule.action"))).alias("_best")
    decided = rule.groupBy("_host", "_path").agg(best)
    return parted.join(decided, ["_host", "_path"], "left").select(
        *others,
        F.col("_host").alias("host"),
        F.col("_path").alias("path"),
        F.col("_best.rule").alias("rule"),
        F.coalesce("_best.action", F.lit(default)).alias("verdict"),
    )


def judge_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page with its URL's host and path, the site rule that decides and the verdict."""
    pages = read_table(spark, tables_dir, "pages").select("page_id", "url")
    return judge_urls(pages, rule_table(spark, SITE_RULES)).select("page_id", "host", "path", "rule", "verdict")
