"""URL filtering: site rules first, then association rules mined from what the site rules decide.

Site rules name a host (with its subdomains) and a path prefix.  URLs that they
decide are the labelled examples: frequent-pattern mining finds token
combinations of host and path that imply a verdict, and the rules that pass the
support and confidence thresholds judge the URLs that no site rule covers.

Defined cases: a null URL, or one without ``://``, has an empty host and path;
a URL that nothing matches gets the default verdict; repeated URLs are judged
once and every row gets the result.
"""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .staging import small_side, staged

# (host and path prefix, verdict)
SITE_RULES = (
    ("org/", "allow"),
    ("example.org/es/", "block"),
    ("example.org/en/1", "block"),
    ("com/fr/", "allow"),
    ("com/de/", "block"),
)
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_URL = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def url_host(url: Column) -> Column:
    """From the first ``://`` up to ``/``, ``?``, ``#`` or the end, with A-Z lower-cased."""
    return F.translate(F.regexp_extract(F.coalesce(url, F.lit("")), _URL, 1), _UPPER, _LOWER)


def url_path(url: Column) -> Column:
    """What follows the host, up to ``?``, ``#`` or the end."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), _URL, 2)


def site_rule(host: Column, path: Column, rules=SITE_RULES) -> Column:
    """The longest rule that fits, or null."""
    fits = []
    for rule, _ in sorted(rules, key=lambda r: -len(r[0])):
        site, _, rest = rule.partition("/")
        fits.append(F.when(((host == site) | F.endswith(host, F.lit(f".{site}"))) & F.startswith(path, F.lit(f"/{rest}")),
                           F.lit(rule)))
    return F.coalesce(*fits, F.lit(None).cast("string"))


def _verdict_of(rule: Column, rules=SITE_RULES) -> Column:
    return F.coalesce(*[F.when(rule == r, F.lit(v)) for r, v in rules], F.lit(None).cast("string"))


def url_tokens(host: Column, path: Column) -> Column:
    """Distinct tokens: host labels from the right, then path segments; digits are read as ``0``."""
    labels = F.transform(F.reverse(F.split(host, r"\.")), lambda x: F.concat(F.lit("host:"), x))
    segments = F.transform(F.filter(F.split(path, "/"), lambda x: x != ""),
                           lambda x: F.concat(F.lit("path:"), F.regexp_replace(x, "[0-9]+", "0")))
    return F.array_distinct(F.concat(labels, segments))


def mine_rules(labelled: DataFrame, min_support: float = 0.005, min_confidence: float = 0.8) -> DataFrame:
    """Association rules ``(tokens, verdict, confidence, support)`` from ``(tokens, verdict)`` rows.

    All tokens of an example count, wherever they stand.  Those below the minimum
    support are dropped before combinations are formed, so the rare segments of a long
    path add none.
    """
    spark = labelled.sparkSession
    schema = "tokens array<string>, verdict string, confidence double, support double"
    if labelled.isEmpty():
        return spark.createDataFrame([], schema)
    baskets = labelled.select(F.concat("tokens", F.array(F.concat(F.lit("verdict:"), "verdict"))).alias("items"))
    model = FPGrowth(itemsCol="items", minSupport=min_support, minConfidence=min_confidence).fit(baskets)
    target = F.col("consequent")[0]
    return (model.associationRules
            .where(F.startswith(target, F.lit("verdict:"))
                   & ~F.exists("antecedent", lambda x: F.startswith(x, F.lit("verdict:"))))
            .select(F.array_sort("antecedent").alias("tokens"), F.substring_index(target, ":", -1).alias("verdict"),
                    "confidence", "support"))


def match_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """The best mined rule for each ``(host, path, tokens)`` row that has one.

    Rules are indexed under one of their tokens; a URL looks up its tokens and
    keeps the rules whose other tokens it has too.  The most confident rule
    wins, then the one with more tokens, more support, and the first by name.
    """
    index = small_side(rules.select(F.col("tokens")[F.size("tokens") - 1].alias("token"), F.col("tokens").alias("needed"),
                                    F.col("verdict").alias("mined"), "confidence", "support"))
    hits = (urls.select("host", "path", "tokens", F.explode("tokens").alias("token")).join(index, "token")
            .where(F.size(F.array_except("needed", "tokens")) == 0))
    rank = F.struct("confidence", F.size("needed"), "support", F.array_join("needed", " "), "mined")
    return hits.groupBy("host", "path").agg(F.max_by("mined", rank).alias("mined"))


def judge_urls(pages: DataFrame, rules=SITE_RULES, default: str = "allow", **mining) -> DataFrame:
    """``(page_id, host, path, rule, verdict)`` for every row of ``(page_id, url)``."""
    parts = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    judged = parts.withColumn("rule", site_rule(F.col("host"), F.col("path"), rules))
    sites = judged.select("host", "path", "rule").distinct().withColumn("tokens", url_tokens(F.col("host"), F.col("path")))
    sites = staged(sites, "url-sites")
    labelled = sites.where("rule is not null").select("tokens", _verdict_of(F.col("rule"), rules).alias("verdict"))
    mined = match_rules(sites.where("rule is null"), staged(mine_rules(labelled, **mining), "url-rules"))
    verdict = F.coalesce(_verdict_of(F.col("rule"), rules), "mined", F.lit(default))
    return judged.join(mined, ["host", "path"], "left").select("page_id", "host", "path", "rule", verdict.alias("verdict"))
