"""URL filtering by pattern rules that are indexed by their rarest literal token.

A rule is a host and a path prefix, such as ``example.com/en/``; ``*`` stands
for any run of characters.  It fits its host and all subdomains when the
URL's path starts with the rule's.  Of the rules that fit, the longest
decides; of equally long ones, the alphabetically first.

Each rule is filed under the one of its literal tokens (host labels, whole
path segments) that the fewest URLs contain.  A URL's tokens fetch their
rules by a join, and only those rules run their regular expression.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Rule lists up to this many bytes are broadcast; longer ones are joined by Spark's own choice.
BROADCAST_BYTES = 16 << 20


class UrlRule(NamedTuple):
    pattern: str
    verdict: str

    @property
    def tokens(self) -> set[str]:
        """Strings that every fitting URL has as a host label or path segment; never empty."""
        host, _, path = self.pattern.partition("/")
        labels = host.split(".")
        whole = labels + path.split("/")[:-1]
        return {x for x in whole if x and "*" not in x} or {""}

    @property
    def regex(self) -> str:
        body = ".*".join(re.sub(r"([^\w/])", r"\\\1", x, flags=re.A) for x in self.pattern.split("*"))
        return rf"(?s)^(?:[^/]*\.)?{body}"


def url_host(url: Column) -> Column:
    """Text after the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; else empty."""
    return F.translate(F.regexp_extract(_after_scheme(url), r"^[^/?#]*", 0), _UPPER, _LOWER)


def url_path(url: Column) -> Column:
    """Text after the host up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.regexp_extract(_after_scheme(url), r"^[^/?#]*([^?#]*)", 1)


def _after_scheme(url: Column) -> Column:
    at = F.instr(url, "://")
    return F.coalesce(F.when(at > 0, F.substring(url, at + 3, F.length(url))), F.lit(""))


def _tokens(host: Column, path: Column) -> Column:
    return F.array_distinct(F.concat(F.split(host, r"\."), F.split(path, "/"), F.array(F.lit(""))))


def filter_urls(df: DataFrame, rules: Sequence[UrlRule], url: str = "url", default: str = "allow") -> DataFrame:
    """One row per input row: its columns and ``host``, ``path``, ``rule``, ``verdict``.

    A URL that no rule fits has a null ``rule`` and the ``default`` verdict;
    so has a null URL or one without ``://``, whose host and path are empty.
    Input columns named like the added ones are replaced.  Repeated rows and
    repeated URLs each keep their row; URLs are judged once.
    """
    spark = df.sparkSession
    rules = sorted(set(rules))
    parts = df.withColumn("host", url_host(df[url])).withColumn("path", url_path(df[url])).drop("rule", "verdict")
    if not rules:
        return parts.withColumn("rule", F.lit(None).cast("string")).withColumn("verdict", F.lit(default))
    urls = parts.select("host", "path").distinct()
    tokens = urls.select("host", "path", F.explode(_tokens(F.col("host"), F.col("path"))).alias("token"))

    def rows(values: list[tuple], names: str) -> DataFrame:
        made = spark.createDataFrame(values, names)
        return F.broadcast(made) if sum(len(str(v)) for v in values) <= BROADCAST_BYTES else made

    wanted = sorted({t for rule in rules for t in rule.tokens})
    # One count per token that a rule has: as long as the rule list at most.
    counts = dict(map(tuple, tokens.join(rows([(t,) for t in wanted], "token string"), "token")
                      .groupBy("token").count().collect()))
    index = rows([(min(r.tokens, key=lambda t: (counts.get(t, 0), t)), r.pattern, r.verdict, r.regex) for r in rules],
                 "token string, rule string, verdict string, regex string")
    best = (tokens.join(index, "token")
            .where(F.rlike(F.concat("host", "path"), F.col("regex")))
            .groupBy("host", "path")
            .agg(F.min(F.struct((-F.length("rule")).alias("order"), "rule", "verdict")).alias("best"))
            .select("host", "path", "best.rule", "best.verdict"))
    return parts.join(best, ["host", "path"], "left").select(
        *[parts[c] for c in parts.columns], "rule", F.coalesce("verdict", F.lit(default)).alias("verdict"))


#: Language sections of the example sites: allowed and blocked places, the longest of which decides.
SECTION_RULES = (
    UrlRule("com/", "allow"),
    UrlRule("example.com/en/", "block"),
    UrlRule("www.example.com/en/", "allow"),
    UrlRule("net/es/", "block"),
    UrlRule("net/fr/", "block"),
)


def page_url_verdicts(spark, source_dir: str) -> DataFrame:
    """Every page's host, path, deciding rule and verdict."""
    pages = spark.read.parquet(f"{source_dir}/pages.parquet").select("page_id", "url")
    return filter_urls(pages, SECTION_RULES).select("page_id", "host", "path", "rule", "verdict")


PAGE_URL_VERDICTS_SQL = r"""
WITH parts AS (
  SELECT page_id, CASE WHEN contains(url, '://') THEN substr(url, instr(url, '://') + 3) ELSE '' END AS rest
  FROM pages),
urls AS (
  SELECT page_id, translate(regexp_extract(rest, '^[^/?#]*'), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
         regexp_extract(rest, '^[^/?#]*([^?#]*)', 1) AS path
  FROM parts),
rules(host_end, start, rule, verdict) AS (VALUES
  ('com', '/', 'com/', 'allow'), ('example.com', '/en/', 'example.com/en/', 'block'),
  ('www.example.com', '/en/', 'www.example.com/en/', 'allow'),
  ('net', '/es/', 'net/es/', 'block'), ('net', '/fr/', 'net/fr/', 'block')),
fits AS (
  SELECT page_id, arg_max(rule, length(rule)) AS rule, arg_max(verdict, length(rule)) AS verdict
  FROM urls JOIN rules ON (urls.host = host_end OR ends_with(urls.host, '.' || host_end)) AND starts_with(path, start)
  GROUP BY page_id)
SELECT page_id, host, path, rule, coalesce(verdict, 'allow') AS verdict
FROM urls LEFT JOIN fits USING (page_id)
"""
