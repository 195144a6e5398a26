"""URL filtering by fixed rules first, then by the reputation of the host.

A host's reputation is the share of bad pages among its labelled ones, shrunk towards its
registered domain's, that towards its suffix's, and that towards the overall share. How strongly is
estimated from how much the groups differ (empirical Bayes). A host is blocked only when even the
lower bound of its posterior is above the limit, so a few bad pages never condemn it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RULES = {
    "com/": "allow",
    "example.com/en/": "block",
    "www.example.com/en/": "allow",
    "net/es/": "block",
    "net/fr/": "block",
}
#: Suffixes of two labels under which domains are registered, beside all single labels.
DOUBLE_SUFFIXES = ["co.uk", "org.uk", "ac.uk", "com.au", "co.jp", "com.br", "co.in", "com.cn", "co.nz", "co.za"]
BAD_LIMIT = 0.5
DEVIATIONS = 1.645  # a one-sided bound of 95 %
LEVELS = ["suffix", "domain", "host"]


def with_host_and_path(pages: DataFrame, url: str = "url") -> DataFrame:
    """Add ``host`` (A-Z lower-cased) and ``path``; both are empty without ``://`` or url."""
    found = lambda group: F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", group), F.lit(""))
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return pages.withColumns({"host": F.translate(found(1), upper, upper.lower()), "path": found(2)})


def matching_rule(rules: dict[str, str]) -> Column:
    """The longest rule that fits ``host`` (or a parent domain) and the beginning of ``path``."""
    fits = []
    for rule in sorted(rules, key=lambda r: (-len(r), r)):
        host, path = rule.split("/", 1)
        own = (F.col("host") == host) | F.col("host").endswith("." + host)
        fits.append(F.when(own & F.col("path").startswith("/" + path), F.lit(rule)))
    return F.coalesce(*fits, F.lit(None).cast("string"))


def _with_levels(hosts: DataFrame) -> DataFrame:
    """Registered domain and suffix of each host; addresses and single labels are their own."""
    labels = F.split("host", r"\.")
    end = lambda n: F.array_join(F.slice(labels, F.greatest(F.size(labels) - n + 1, F.lit(1)), n), ".")
    double = end(2).isin(DOUBLE_SUFFIXES)
    return hosts.withColumns({"suffix": F.when(double, end(2)).otherwise(end(1)), "domain": F.when(double, end(3)).otherwise(end(2))})


def host_reputation(pages: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Posterior share of bad pages per host: ``host``, ``bad_share`` and its ``lower`` bound.

    ``outcomes`` has ``page_id`` and ``bad`` (0 or 1); rows with a missing value are ignored.
    Pages without a label take part with no outcome, so every host has a row.
    """
    outcomes = outcomes.where("page_id is not null and bad is not null").groupBy("page_id").agg(F.max("bad").alias("bad"))
    counts = pages.select("page_id", "host").join(outcomes, "page_id", "left").groupBy("host").agg(F.count("bad").alias("n"), F.coalesce(F.sum("bad"), F.lit(0)).alias("k"))
    hosts = _with_levels(counts)
    total = hosts.agg(F.sum("n").alias("n"), F.sum("k").alias("k")).first()
    # One good and one bad page are imagined, so the share is never 0 or 1.
    overall = ((total.k or 0) + 1) / ((total.n or 0) + 2)
    out, above = hosts, F.lit(overall)
    for level in LEVELS:
        groups = hosts.groupBy(level).agg(F.sum("n").alias("n"), F.sum("k").alias("k"))
        # Variance between groups beyond that of drawing n pages, by the method of moments.
        spread = groups.where("n > 0").agg(F.sum(F.col("n") * F.pow(F.col("k") / F.col("n") - overall, 2)).alias("s"), F.sum("n").alias("n"), F.count("*").alias("g")).first()
        noise = overall * (1 - overall)
        between = max(0.0, ((spread.s or 0) - spread.g * noise) / max((spread.n or 0) - spread.g, 1))
        strength = min(1000.0, max(2.0, noise / between - 1 if between else 1000.0))
        if level != "host":
            out = out.join(groups.select(level, F.col("n").alias(f"{level}_n"), F.col("k").alias(f"{level}_k")), level)
            above = (F.col(f"{level}_k") + strength * above) / (F.col(f"{level}_n") + strength)
        else:
            a = F.col("k") + strength * above
            size = F.col("n") + strength
    share = a / size
    lower = share - DEVIATIONS * F.sqrt(share * (1 - share) / (size + 1))
    return out.select("host", share.alias("bad_share"), F.greatest(lower, F.lit(0.0)).alias("lower"))


def judge_urls(pages: DataFrame, outcomes: DataFrame, rules: dict[str, str] = RULES) -> DataFrame:
    """Verdict of every page: its longest fitting rule's, else by the reputation of its host.

    One row per input row with ``page_id``, ``host``, ``path``, ``rule``, ``bad_share`` and
    ``verdict``. Pages without a url share the empty host.
    """
    pages = with_host_and_path(pages.select("page_id", "url"))
    known = pages.withColumn("rule", matching_rule(rules))
    own = F.coalesce(*[F.when(F.col("rule") == r, F.lit(v)) for r, v in rules.items()], F.when(F.col("lower") > BAD_LIMIT, "block"), F.lit("allow"))
    return known.join(host_reputation(pages, outcomes), "host", "left").select("page_id", "host", "path", "rule", "bad_share", own.alias("verdict"))
