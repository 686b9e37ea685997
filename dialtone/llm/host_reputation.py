"""URL filter: explicit rules, then the reputation of hosts.

Pages whose outcome is known (good or not) speak for their host.  A host with
few of them borrows from its registered domain, that from its public suffix,
and that from all pages: at each level the share of good pages gets a beta
prior around the level above, as strong as the spread between that level's
members suggests (empirical Bayes for the beta-binomial).  A URL is blocked
when even the upper bound of its host's posterior is below the least share of
good pages that is asked for.  A host without outcomes has its domain's
estimate, and so on up.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import materialized

LEAST_GOOD = 0.5
DEVIATIONS = 2.0  # between a posterior's mean and its upper bound
SECOND_LEVELS = ("ac", "co", "com", "edu", "gov", "net", "org")  # as in co.uk, below a country's two letters
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

Rule = tuple[str, str, str]  # verdict, host, path


def url_host(url: Column) -> Column:
    """What follows the first `://` up to a slash, question mark or number sign, A-Z lower-cased; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, "(?s)^.*?://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def url_path(url: Column) -> Column:
    """What follows the host, up to a question mark or number sign."""
    return F.coalesce(F.regexp_extract(url, "(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: list[Rule]) -> Column:
    """The longest rule that fits, as a struct of rule and verdict, or null."""
    out = F.lit(None).cast("struct<rule:string,verdict:string>")
    for verdict, rule_host, rule_path in sorted(rules, key=lambda r: (len(r[1] + r[2]), r[1])):
        fits = ((host == rule_host) | F.endswith(host, F.lit("." + rule_host))) & F.startswith(path, F.lit(rule_path))
        out = F.when(fits, F.struct(F.lit(rule_host + rule_path).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(out)
    return out


def _with_levels(rows: DataFrame) -> DataFrame:
    """Adds the registered domain and the public suffix of `host`."""
    labels = F.split(F.regexp_replace("host", ":[0-9]*$", ""), "\\.")
    country = (F.length(F.element_at(labels, -1)) == 2) & F.coalesce(F.get(labels, F.size(labels) - 2).isin(*SECOND_LEVELS), F.lit(False))
    last = lambda n: F.array_join(F.slice(labels, F.greatest(F.size(labels) - n + 1, F.lit(1)), F.lit(9)), ".")
    return rows.withColumn("domain", F.when(country, last(3)).otherwise(last(2))).withColumn(
        "suffix", F.when(country, last(2)).otherwise(last(1)))


def _shrunk(level: DataFrame, name: str, above: DataFrame, by: list[str]) -> DataFrame:
    """`level` (good, n by member) with its posterior a, b and mean, given the means of the level above.

    The prior's strength comes from moments: how much further members lie from
    their parents than chance alone would put them.
    """
    rows = level.join(above, by, "left") if by else level.crossJoin(above)
    noise = F.greatest(F.col("prior") * (1 - F.col("prior")), F.lit(1e-3))
    strange = F.sum(F.pow(F.col("good") - F.col("n") * F.col("prior"), 2) / (F.col("n") * noise))
    spare = F.greatest(F.sum("n") - F.count(F.lit(1)), F.lit(1))
    spread = F.least(F.greatest((strange - F.count(F.lit(1))) / spare, F.lit(0.001)), F.lit(0.5))
    strength = rows.agg((1 / spread - 1).alias("strength"))
    rows = rows.crossJoin(F.broadcast(strength))
    a, b = F.col("good") + F.col("strength") * F.col("prior"), F.col("n") - F.col("good") + F.col("strength") * (1 - F.col("prior"))
    return rows.withColumn("a", a).withColumn("b", b).withColumn(name, F.col("a") / (F.col("a") + F.col("b")))


def reputations(outcomes: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
    """From (host, good 0/1): upper bounds by host, domain and suffix, and over all, each as one row per member."""
    hosts = materialized(_with_levels(outcomes.groupBy("host").agg(
        F.sum("good").alias("good"), F.count("good").alias("n")).where("n > 0")))
    total = lambda by: hosts.groupBy(*by).agg(F.sum("good").alias("good"), F.sum("n").alias("n"))
    top = total([]).select(((F.coalesce("good", F.lit(0)) + 1) / (F.coalesce("n", F.lit(0)) + 2)).alias("prior"))
    suffixes = materialized(_shrunk(total(["suffix"]), "mean", F.broadcast(top), []))
    domains = materialized(_shrunk(
        total(["suffix", "domain"]), "mean", suffixes.select("suffix", F.col("mean").alias("prior")), ["suffix"]))
    own = _shrunk(hosts, "mean", domains.select("suffix", "domain", F.col("mean").alias("prior")), ["suffix", "domain"])
    n = F.col("a") + F.col("b")
    bound = (F.col("mean") + DEVIATIONS * F.sqrt(F.col("mean") * (1 - F.col("mean")) / (n + 1)))
    return (own.select("host", bound.alias("host_bound")), domains.select("domain", "suffix", bound.alias("domain_bound")),
            suffixes.select("suffix", bound.alias("suffix_bound")), top.select(F.col("prior").alias("top_bound")))


def judge_urls(pages: DataFrame, outcomes: DataFrame, rules: list[Rule]) -> DataFrame:
    """Per row of `pages` (page_id, url): page_id, host, path, rule, verdict and the bound on its host's good pages.

    `outcomes` has page_id and good (1 or 0; null for unknown).  A URL that is
    null or has no `://` has an empty host and path; such URLs share the
    reputation of the empty host.  Several outcomes of a page all count;
    repeated pages each get their verdict.
    """
    urls = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    known = urls.select("page_id", "host").join(outcomes.where("good is not null").select("page_id", "good"), "page_id")
    hosts, domains, suffixes, top = reputations(known)
    # bounds are looked up once for each host, not for each page
    seen = _with_levels(urls.select("host").distinct()).join(hosts, "host", "left").join(
        domains, ["domain", "suffix"], "left").join(suffixes, "suffix", "left").crossJoin(F.broadcast(top))
    bounds = seen.select("host", F.coalesce("host_bound", "domain_bound", "suffix_bound", "top_bound").alias("bound"))
    out = urls.withColumn("fit", matching_rule(F.col("host"), F.col("path"), rules)).join(bounds, "host")
    by_host = F.when(F.col("bound") < LEAST_GOOD, "block").otherwise("allow")
    return out.select("page_id", "host", "path", "fit.rule", F.coalesce("fit.verdict", by_host).alias("verdict"), "bound")
