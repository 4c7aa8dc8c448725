"""Judge urls by hand-kept rules and by the reputation of their hosts.

A host's share of bad pages is estimated by beta-binomial shrinkage: a suffix (`org`) is drawn towards the overall
share, a registered domain towards its suffix, a host towards its domain, each the more, the fewer labelled pages it
has. How strongly a level holds its members together is estimated from the data. A host is blocked when even the lower
bound of its posterior share is well above the overall share, so neither a few bad pages nor a corpus with many of them
block it. Everything is built-in expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faena.llm.stored import stored

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_URL = r"(?s)^.*?://([^/?#]*)([^?#]*)"

#: Block a host if the odds that a page of it is bad are this many times the overall odds, with the confidence that
#: `DEVIATIONS` stands for (97.5 %).
TIMES_WORSE = 1.5
DEVIATIONS = 1.96


def host_of(url: Column) -> Column:
    """What stands between the first `://` and the next `/`, `?` or `#`, A-Z lower-cased; empty if there is none."""
    return F.translate(F.coalesce(F.regexp_extract(url, _URL, 1), F.lit("")), UPPER, LOWER)


def path_of(url: Column) -> Column:
    """What follows the host up to `?` or `#`; empty if there is none."""
    return F.coalesce(F.regexp_extract(url, _URL, 2), F.lit(""))


def rule_for(host: Column, path: Column, rules: dict[str, str]) -> tuple[Column, Column]:
    """The longest of the rules (`host/path` to verdict) that fits, and its verdict; null if none does.

    A rule fits its host and all subdomains, for paths that start with the rule's. The rules become one conditional
    expression, which suits a list kept by hand.
    """
    which, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda rule: (len(rule), rule)):
        name, slash, start = rule.partition("/")
        fits = ((host == name) | host.endswith(f".{name}")) & path.startswith(slash + start)
        which, verdict = F.when(fits, rule).otherwise(which), F.when(fits, rules[rule]).otherwise(verdict)
    return which, verdict


def _strength(counts: DataFrame, mean: str) -> float:
    """How many pages a parent's share is worth to its members: large if their shares differ little from it.

    The moment estimate of the beta-binomial's correlation, with every member compared to its parent's share.
    """
    mean, n = F.col(mean), F.col("n")
    spread = F.pow(F.col("bad") - n * mean, 2) / (mean * (1 - mean)) - n
    row = counts.where((n > 1) & (mean > 0) & (mean < 1)).agg(F.sum(spread).alias("s"), F.sum(n * (n - 1)).alias("w")).first()
    alike = min(0.99, max(1e-4, row["s"] / row["w"])) if row["w"] else 0.5
    return 1 / alike - 1


def _shrunk(mean: str, strength: float) -> Column:
    return (F.col("bad") + F.lit(strength) * F.col(mean)) / (F.col("n") + F.lit(strength))


def host_reputation(pages: DataFrame) -> DataFrame:
    """The posterior share of bad pages of every host: `host`, `n` (labelled pages), `share`, its bound `low`, and `usual`.

    `usual` is the share of all labelled pages.

    `pages` has `url` and `bad` (1 or true for a bad page, null without a label). A registered domain is a host's last
    two names, a suffix its last. Hosts without labelled pages get their domain's share.
    """
    bad = F.col("bad").cast("int")
    name = F.regexp_replace(F.regexp_replace("host", r"^.*@", ""), r":\d*$", "")
    hosts = (
        pages.select(host_of(F.col("url")).alias("host"), bad.alias("bad"))
        .groupBy("host")
        .agg(F.count("bad").alias("n"), F.coalesce(F.sum("bad"), F.lit(0)).alias("bad"))
        .withColumn("domain", F.substring_index(name, ".", -2))
        .withColumn("suffix", F.substring_index(name, ".", -1))
    )
    hosts = stored(hosts, "hosts")
    total = hosts.agg(F.sum("n").alias("n"), F.sum("bad").alias("bad")).first()
    overall = (total["bad"] + 0.5) / (total["n"] + 1) if total["n"] else 0.5

    sums = [F.sum("n").alias("n"), F.sum("bad").alias("bad")]
    domains = hosts.groupBy("domain", "suffix").agg(*sums)
    suffixes = domains.groupBy("suffix").agg(*sums).withColumn("above", F.lit(overall))
    suffixes = suffixes.select("suffix", _shrunk("above", _strength(suffixes, "above")).alias("suffix_share"))
    domains = domains.join(suffixes, "suffix")
    domains = domains.select("domain", _shrunk("suffix_share", _strength(domains, "suffix_share")).alias("domain_share"))
    hosts = hosts.join(domains, "domain")
    strength = _strength(hosts, "domain_share")
    share = F.col("share")
    deviation = F.sqrt(share * (1 - share) / (F.col("n") + F.lit(strength + 1)))
    return hosts.withColumn("share", _shrunk("domain_share", strength)).select(
        "host", "n", "share", F.greatest(F.lit(0.0), share - DEVIATIONS * deviation).alias("low"), F.lit(overall).alias("usual")
    )


def judge_urls(pages: DataFrame, rules: dict[str, str], times_worse: float = TIMES_WORSE) -> DataFrame:
    """The pages with `host`, `path`, the `rule` that fits (else null) and the `verdict`, `allow` or `block`.

    Where no rule fits, a host is blocked if even the lower bound of its share of bad pages has more than `times_worse`
    times the odds of the overall share.
    Columns of `pages` by those four names are replaced; a null url, or one without `://`, has an empty host and path.
    Of equally long rules that fit, the last in alphabetical order wins. Every row is judged by itself, so repeated rows
    each stay.
    """
    low, usual = F.col("low"), F.col("usual")
    much_worse = low * (1 - usual) > times_worse * usual * (1 - low)
    blocked = host_reputation(pages).where(much_worse).select("host", F.lit("block").alias("__reputation"))
    host, path = host_of(F.col("url")), path_of(F.col("url"))
    rest = pages.drop("host", "path", "rule", "verdict").withColumns({"host": host, "path": path})
    rule, verdict = rule_for(F.col("host"), F.col("path"), rules)
    return (
        rest.join(blocked, "host", "left")
        .withColumns({"rule": rule, "verdict": F.coalesce(verdict, F.col("__reputation"), F.lit("allow"))})
        .drop("__reputation")
    )


def with_outcomes(pages: DataFrame, labels: DataFrame) -> DataFrame:
    """The pages with `bad`: whether the document that a page shows is labelled as of low quality or as toxic.

    A page shows the document whose number ends its path (`/en/825`). `labels` has `doc_id`, `quality` and `toxic`; any
    bad label of a document counts. `bad` is null for pages without such a number or label. A column of `pages` by that
    name is replaced.
    """
    bad = F.coalesce(F.col("quality") == 0, F.lit(False)) | F.coalesce(F.col("toxic") == 1, F.lit(False))
    outcomes = (
        labels.where("doc_id IS NOT NULL AND (quality IS NOT NULL OR toxic IS NOT NULL)")
        .groupBy(F.col("doc_id").alias("__shown"))
        .agg(F.bool_or(bad).alias("bad"))
    )
    shown = F.regexp_extract(path_of(F.col("url")), r"/([0-9]+)/?$", 1).try_cast("bigint")
    return pages.drop("bad").withColumn("__shown", shown).join(outcomes, "__shown", "left").drop("__shown")
