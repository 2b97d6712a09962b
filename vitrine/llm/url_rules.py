"""Allow and block rules for URLs, looked up by hashed host-suffix and path-prefix expressions.

A rule names a host and the beginning of a path and holds for the host, all its subdomains and all
paths that begin so. Each URL is expanded into the expressions that could be such a rule. They are
joined with the rules on the first bytes of a SHA-256 digest, which keeps the join keys short; the
full digests confirm a match, and the longest rule decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.llm.tables import read

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

#: Host, path, verdict: languages and sections of sites that the web corpus takes or leaves.
SITE_RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host (after the first `://` up to `/`, `?`, `#` or the end, A-Z in lower case) and the path
    (from there up to `?`, `#` or the end). Both are empty for null and for text without `://`."""
    at = F.coalesce(F.instr(url, "://"), F.lit(0))
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")
    host = F.regexp_extract(rest, r"^([^/?#]*)", 1)
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    return F.translate(host, UPPER, LOWER), path


def judge_urls(pages: DataFrame, rules: DataFrame, url: str = "url", default: str = "allow") -> DataFrame:
    """`pages` with `host`, `path`, `rule` (host and path of the rule that decides, null if none does)
    and `verdict` (that rule's, else `default`) in place of any columns of these names.

    `rules` has `host`, `path` and `verdict`. The rule with the longest text wins; `block` wins
    between rules of equal text or length. Rules with a null are ignored, and so is the case of
    A-Z in their hosts. A URL without a host matches no rule.
    """
    known = rules.select(F.translate("host", UPPER, LOWER).alias("h"), F.col("path").alias("p"), F.col("verdict").alias("v")).dropna()
    known = known.select(F.concat("h", "p").alias("rule"), "v", F.length("p").alias("n"), F.sha2(F.concat_ws("\n", "h", "p"), 256).alias("full"))
    # Paths are cut only where some rule's path ends: at most one number for each length in use.
    lengths = sorted(r["n"] for r in known.select("n").distinct().collect())
    host, path = host_and_path(F.col(url))
    keep = [c for c in pages.columns if c not in ("host", "path", "rule", "verdict")]
    rows = pages.select(*keep, host.alias("host"), path.alias("path"))
    distinct = rows.select("host", "path").filter(F.col("host") != "").distinct()
    suffixes = F.expr("transform(sequence(1, size(split(host, '[.]'))), i -> substring_index(host, '.', -i))")
    cuts = F.array(*[F.lit(n) for n in lengths]) if lengths else F.array().cast("array<int>")
    prefixes = F.transform(F.filter(cuts, lambda n: n <= F.length("path")), lambda n: F.substring(F.col("path"), F.lit(1), n))
    digest = F.sha2(F.concat_ws("\n", "suffix", "prefix"), 256)
    expressions = (
        distinct.select("host", "path", F.explode(suffixes).alias("suffix"))
        .select("host", "path", "suffix", F.explode(prefixes).alias("prefix"))
        .select("host", "path", digest.alias("digest"))
    )
    short = known.select("rule", "v", "full", F.substring("full", 1, 8).alias("short"))
    order = F.struct(F.length("rule"), F.col("v") == "block", "rule", "v")
    decided = (
        expressions.withColumn("short", F.substring("digest", 1, 8))
        .join(short, "short")
        .filter(F.col("digest") == F.col("full"))
        .groupBy("host", "path")
        .agg(F.max(order).alias("best"))
    )
    return rows.join(decided, ["host", "path"], "left").select(
        *keep, "host", "path", F.col("best")["rule"].alias("rule"), F.coalesce(F.col("best")["v"], F.lit(default)).alias("verdict")
    )


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """The site rules' verdict on every page's URL."""
    rules = spark.createDataFrame(SITE_RULES, "host string, path string, verdict string")
    return judge_urls(read(spark, folder, "pages").select("page_id", "url"), rules).drop("url")
