"""Allow or block URLs: by host and path rules where one fits, else by how their characters read.

Two smoothed variable-order Markov models are counted over the URLs that rules allow and block.  A URL
that no rule fits gets the mean difference of its characters' log-likelihoods, each under the longest
context that either model has seen, and the cut between the two kinds is set on URLs that were not
counted.  Everything is DataFrame operations; n-grams are tallied before they are shuffled.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docketry.llm.storage import stored

#: Characters that predict the next one, and the weight of shorter contexts against counts.
CONTEXT, SHORTER_WEIGHT = 4, 2.0
_START = "\x02" * CONTEXT


@dataclass(frozen=True)
class Rule:
    """``verdict`` for ``host`` and its subdomains, where the path starts with ``path``."""

    verdict: str
    host: str
    path: str

    @property
    def name(self) -> str:
        return self.host + self.path


def _after_scheme(url: Column) -> Column:
    at = F.locate("://", url)
    return F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?`` or ``#``, with A-Z in lower case; else empty."""
    upper = "".join(map(chr, range(65, 91)))
    host = F.regexp_extract(_after_scheme(url), r"^[^/?#]*", 0)
    return F.coalesce(F.translate(host, upper, upper.lower()), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; empty without ``://``."""
    return F.coalesce(F.regexp_extract(_after_scheme(url), r"^[^/?#]*([^?#]*)", 1), F.lit(""))


def _first_fitting(rules: list[Rule], value: str) -> Column:
    """``value`` of the longest rule that fits the columns ``host`` and ``path``, or null."""
    def fits(rule: Rule) -> Column:
        host = (F.col("host") == rule.host) | F.col("host").endswith(f".{rule.host}")
        return host & F.col("path").startswith(rule.path)

    longest_first = sorted(rules, key=lambda rule: len(rule.name), reverse=True)
    return F.coalesce(*[F.when(fits(rule), F.lit(getattr(rule, value))) for rule in longest_first], F.lit(None).cast("string"))


def _characters(urls: DataFrame, *kept: str) -> DataFrame:
    """A row for each character of ``url``: it and the ``CONTEXT`` characters before it, as ``gram``."""
    padded = F.concat(F.lit(_START), "url")
    each = urls.where(F.length("url") > 0).select(*kept, padded.alias("_p"), F.explode(F.sequence(F.lit(1), F.length("url"))).alias("_i"))
    return each.select(*kept, F.substring("_p", F.col("_i"), F.lit(CONTEXT + 1)).alias("gram"))


def _tail(gram: Column, length: int) -> Column:
    return F.substring(gram, CONTEXT + 2 - length, length)


def fit_gains(labelled: DataFrame) -> list[DataFrame]:
    """For each n-gram length, shortest first: ``gram`` and ``gain``, its last character's log-odds.

    ``labelled`` has ``url`` and ``good`` (was it allowed?).
    """
    counted = _characters(labelled, "good").groupBy("gram")
    full = stored(counted.agg(F.count_if("good").alias("good"), F.count_if(~F.col("good")).alias("bad")), "grams")
    levels: list[DataFrame] = []
    lower = None
    for length in range(1, CONTEXT + 2):
        counts = full.groupBy(_tail(F.col("gram"), length).alias("gram")).agg(F.sum("good").alias("good"), F.sum("bad").alias("bad"))
        context = F.substring("gram", 1, length - 1)
        totals = counts.groupBy(context.alias("context")).agg(F.sum("good").alias("all_good"), F.sum("bad").alias("all_bad"))
        joined = counts.withColumn("context", context).join(totals, "context")
        if lower is None:
            joined = joined.withColumns({"low_good": F.lit(1 / 256), "low_bad": F.lit(1 / 256)})
        else:
            shorter = lower.select(F.col("gram").alias("shorter"), F.col("p_good").alias("low_good"), F.col("p_bad").alias("low_bad"))
            joined = joined.withColumn("shorter", F.substring("gram", 2, length - 1)).join(shorter, "shorter")
        chance = lambda side: (F.col(side) + SHORTER_WEIGHT * F.col(f"low_{side}")) / (F.col(f"all_{side}") + SHORTER_WEIGHT)
        # Each length builds on the one before: written, so that no plan holds all of them.
        lower = stored(joined.select("gram", chance("good").alias("p_good"), chance("bad").alias("p_bad")), "chances")
        levels.append(lower.select("gram", F.log(F.col("p_good") / F.col("p_bad")).alias("gain")))
    return levels


def score_urls(urls: DataFrame, gains: list[DataFrame]) -> DataFrame:
    """``url`` and ``url_score`` for each distinct URL: the mean gain of its characters."""
    characters = _characters(urls.select("url").distinct(), "url")
    known = characters.select("gram").distinct()
    for length, level in enumerate(gains, 1):
        renamed = level.select(F.col("gram").alias(f"_g{length}"), F.col("gain").alias(f"_gain{length}"))
        known = known.join(renamed, _tail(F.col("gram"), length) == F.col(f"_g{length}"), "left")
    longest = F.coalesce(*[F.col(f"_gain{length}") for length in range(len(gains), 0, -1)], F.lit(0.0))
    return characters.join(known.select("gram", longest.alias("gain")), "gram").groupBy("url").agg(F.avg("gain").alias("url_score"))


def judge_urls(pages: DataFrame, rules: list[Rule], url: str = "url") -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule``, ``url_score`` and ``verdict`` (``allow`` or ``block``).

    The longest fitting rule decides, and its name is ``rule``.  Other URLs are allowed if they read
    more like allowed ones.  Null and empty URLs have no host, path or score, and are blocked.  If the
    rules allow or block no URL at all, there is nothing to compare with and the rest is allowed.
    Repeated URLs get equal verdicts; columns named like a new one are replaced.
    """
    new = ("host", "path", "rule", "url_score", "verdict")
    row = F.struct(*[F.col(f"`{c}`") for c in pages.columns if c.lower() not in new]).alias("_row")
    parsed = pages.select(row, F.col(url).alias("url"), host_of(F.col(url)).alias("host"), path_of(F.col(url)).alias("path"))
    ruled = parsed.withColumns({"rule": _first_fitting(rules, "name"), "_ruled": _first_fitting(rules, "verdict")})
    labelled = ruled.where("_ruled is not null").select("url", (F.col("_ruled") == "allow").alias("good"))
    kept_back = F.pmod(F.xxhash64("url"), F.lit(5)) == 0
    gains = fit_gains(labelled.where(~kept_back))
    scores = stored(score_urls(ruled.where(F.col("_ruled").isNull() | kept_back), gains), "scores")
    seen = scores.join(labelled.where(kept_back).distinct(), "url").groupBy("good").agg(
        F.avg("url_score").alias("mean"), F.coalesce(F.stddev_pop("url_score"), F.lit(0.0)).alias("spread")
    )
    sides = {r.good: r for r in seen.collect()}
    cut = float("-inf")
    if len(sides) == 2:
        good, bad = sides[True], sides[False]
        # As many standard deviations from one kind's mean as from the other's.
        weight = (good.spread + 1e-9) / (good.spread + bad.spread + 2e-9)
        cut = good.mean + (bad.mean - good.mean) * weight
    reads_well = F.when(F.col("url_score") >= cut, "allow").otherwise("block")
    joined = ruled.join(scores.withColumnRenamed("url", "_url"), F.col("url") == F.col("_url"), "left")
    return joined.select("_row.*", "host", "path", "rule", "url_score", F.coalesce("_ruled", reads_well).alias("verdict"))
