"""Judge page URLs by explicit rules and, where none fits, by host reputation.

Pages under a rule are labelled outcomes (allowed or blocked).  A host's share
of blocked pages is shrunk towards its registered domain's share, that towards
its suffix's, and that towards the overall share.  Each level is a beta-binomial
model whose prior strength is estimated from how much the children differ.
A host is blocked when the lower bound of its posterior share exceeds a limit.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nodepulse.llm.tables import lower_ascii, written

ALLOW, BLOCK = "allow", "block"

# Public suffixes of two labels under which names are registered.
TWO_LABEL_SUFFIXES = ("co.uk", "org.uk", "ac.uk", "com.au", "com.br", "com.mx", "co.jp", "co.nz", "co.za")


def host_of(url: Column) -> Column:
    """Text after the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased."""
    return F.coalesce(lower_ascii(F.regexp_extract(url, "://([^/?#]*)", 1)), F.lit(""))


def path_of(url: Column) -> Column:
    """Text after the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, "://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: Sequence[str]) -> Column:
    """The longest rule (``host/path``) that fits, or NULL.

    A rule fits its host and every subdomain when the path starts with the
    rule's path.  Of equally long rules the one with the longer host wins.
    """
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r), r.index("/"))):
        name, slash, rest = rule.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(slash + rest)
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def registered_domain(host: Column) -> Column:
    """The last two labels of a host, or three under a two-label suffix."""
    two = F.substring_index(host, ".", -2)
    return F.when(two.isin(*TWO_LABEL_SUFFIXES), F.substring_index(host, ".", -3)).otherwise(two)


def _strength(children: DataFrame) -> float:
    """Prior strength (pseudo-counts) from the analysis of variance of the children's shares."""
    total = F.sum("n")
    share = F.col("bad") / F.col("n")
    row = (
        children.where("n > 0")
        .agg(
            F.count(F.lit(1)).alias("groups"),
            total.alias("n"),
            F.sum("bad").alias("bad"),
            F.sum(F.col("n").cast("double") * F.col("n")).alias("squares"),
            F.sum(F.col("bad") * share).alias("between"),
        )
        .first()
    )
    groups, n, squares = row["groups"], float(row["n"] or 0), row["squares"] or 0.0
    if groups < 2 or n <= groups:
        return 1.0
    overall = row["bad"] / n
    between = max(0.0, row["between"] - n * overall * overall) / (groups - 1)
    within = max(0.0, row["bad"] - row["between"]) / (n - groups)
    size = (n - squares / n) / (groups - 1)
    spread = between + (size - 1) * within
    correlation = (between - within) / spread if spread > 0 else 0.5
    correlation = min(0.999, max(0.001, correlation))
    return 1 / correlation - 1


def judge_urls(
    pages: DataFrame,
    allow: Sequence[str],
    block: Sequence[str],
    page_id: str = "page_id",
    url: str = "url",
    limit: float = 0.5,
    sigmas: float = 1.645,
) -> DataFrame:
    """One row per page: ``page_id, host, path, rule, verdict, blocked_share, lower_bound``.

    The verdict is the rule's where one fits, else ``block`` when the host's
    posterior share of blocked pages exceeds ``limit`` by ``sigmas`` standard
    deviations, else ``allow``.  A NULL URL, or one without ``://``, has an empty
    host and path and is judged as the host ``''``.  Repeated rows are judged
    alike and all kept; other columns of ``pages`` are not read.  Without any
    labelled page every verdict is ``allow``.
    """
    blocked = set(block)
    parsed = pages.select(
        F.col(page_id).alias("page_id"), host_of(F.col(url)).alias("host"), path_of(F.col(url)).alias("path")
    )
    parsed = parsed.withColumn("rule", matching_rule(F.col("host"), F.col("path"), [*allow, *block]))
    bad = F.col("rule").isin(*blocked) if blocked else F.lit(False)

    hosts = written(
        parsed.groupBy("host")
        .agg(F.count("rule").alias("n"), F.count(F.when(F.col("rule").isNotNull() & bad, 1)).alias("bad"))
        .withColumn("domain", registered_domain(F.col("host")))
        .withColumn("suffix", F.regexp_replace("domain", r"^[^.]*\.", "")),
        "hosts",
    )
    domains = hosts.groupBy("domain", "suffix").agg(F.sum("n").alias("n"), F.sum("bad").alias("bad"))
    suffixes = domains.groupBy("suffix").agg(F.sum("n").alias("n"), F.sum("bad").alias("bad"))
    overall = suffixes.agg(F.sum("n").alias("n"), F.sum("bad").alias("bad")).first()
    share = (overall["bad"] or 0) / overall["n"] if overall["n"] else 0.0

    def shrunk(prior: str, weight: Column) -> Column:
        return (F.col("bad") + weight * F.col(prior)) / (F.col("n") + weight)

    def weight(level: DataFrame, above: Column) -> Column:
        """Pseudo-counts a prior is worth: no more certain than what it was itself estimated from."""
        return 1 / (1 / F.lit(_strength(level)) + 1 / above)

    everywhere = F.lit(float(overall["n"] or 0) + 1)
    suffixes = (
        suffixes.withColumn("share", F.lit(share))
        .withColumn("weight", weight(suffixes, everywhere))
        .select("suffix", shrunk("share", F.col("weight")).alias("suffix_share"), (F.col("n") + F.col("weight")).alias("suffix_n"))
    )
    domains = (
        domains.join(suffixes, "suffix")
        .withColumn("weight", weight(domains, F.col("suffix_n")))
        .select("domain", shrunk("suffix_share", F.col("weight")).alias("domain_share"), (F.col("n") + F.col("weight")).alias("domain_n"))
    )
    mean = F.col("blocked_share")
    reputation = (
        hosts.join(domains, "domain")
        .withColumn("weight", weight(hosts, F.col("domain_n")))
        .select("host", shrunk("domain_share", F.col("weight")).alias("blocked_share"), (F.col("n") + F.col("weight")).alias("host_n"))
        .select("host", "blocked_share", (mean - sigmas * F.sqrt(mean * (1 - mean) / (F.col("host_n") + 1))).alias("lower_bound"))
    )
    verdict = (
        F.when(F.col("rule").isNotNull(), F.when(bad, BLOCK).otherwise(ALLOW))
        .when(F.col("lower_bound") > limit, BLOCK)
        .otherwise(ALLOW)
    )
    return parsed.join(reputation, "host", "left").select(
        "page_id", "host", "path", "rule", verdict.alias("verdict"), "blocked_share", "lower_bound"
    )
