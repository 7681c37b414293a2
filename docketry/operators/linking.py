"""Linking supreme-court opinions to the appeal opinions they review.

A lower (appeal) opinion matches an upper (supreme) opinion of the same
jurisdiction when, at any docket marker, the text after the marker starts with
the upper's key.  Written literally this is a theta join (regex or
``startswith``) that Spark can only run as a nested loop.  Here it is an
equi-join: every marker's tail in a lower opinion is cut to the lengths of the
keys with its first character and joined on ``(jurisdiction, prefix)``.

Link winners do not need the pairs at all: the lower side is reduced to one row
per ``(jurisdiction, prefix)`` (largest lower id and distinct lower count)
before it meets the keys, so a docket cited by thousands of opinions never
fans out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docketry.functions import dockets as D
from docketry.operators.components import connected_members
from docketry.operators.positions import dense_positions

#: Characters after a marker by which citations meet keys; docket numbers are far shorter.
SEED = 64


def with_courts(opinions: DataFrame, courts: DataFrame) -> DataFrame:
    """Opinions with their court's jurisdiction and level."""
    return opinions.join(courts.select("court_id", "jurisdiction", "level"), "court_id")


def uppers(opinions: DataFrame, courts: DataFrame) -> DataFrame:
    return with_courts(opinions, courts).where(F.col("level") == "supreme")


def lowers(opinions: DataFrame, courts: DataFrame) -> DataFrame:
    return with_courts(opinions, courts).where(F.col("level") == "appeal")


def extract_dockets(upper: DataFrame, text_col: str = "opinion") -> DataFrame:
    """One key per upper opinion from its first docket marker; rows without a key drop.

    Keeps ``opinion_id`` and ``jurisdiction`` (when present) and adds ``docket``.
    """
    keep = [c for c in ("opinion_id", "jurisdiction") if c in upper.columns]
    keyed = D.with_docket_key(upper.select(*keep, text_col), text_col, "_docket")
    # Exploding a 0- or 1-element array drops keyless rows without a filter that
    # Catalyst could push below the key computation and so evaluate it twice.
    one = F.filter(F.array(F.col("_docket")), lambda k: k.isNotNull())
    return keyed.select(*keep, F.explode_outer(one).alias("docket")).where(F.col("docket").isNotNull())


def lower_citations(keys: DataFrame, lower: DataFrame, exact: bool = False) -> DataFrame:
    """Distinct ``(jurisdiction, prefix, lower_id)``: each key-length prefix cited after a marker.

    With ``exact`` a prefix counts only when no letter or digit follows it.  Only the first ``SEED``
    characters of a citation travel.  A longer key meets the citations by its start, and the rest is
    looked up in the few texts found so, so no key makes the citations of others longer.
    """
    longest = keys.agg(F.max(F.length("docket"))).first()[0] or 0
    tails = lower.select(
        F.col("opinion_id").alias("lower_id"),
        "jurisdiction",
        F.explode_outer(D.citation_tails(F.col("opinion"), min(longest, SEED) + 1)).alias("tail"),
    ).where(F.col("tail").isNotNull())
    lengths = keys.select(
        "jurisdiction", F.substring("docket", 1, 1).alias("first"), F.length("docket").alias("n")
    ).where(F.col("n") <= SEED).distinct()
    pref = (
        tails.withColumn("first", F.substring("tail", 1, 1))
        .join(lengths, ["jurisdiction", "first"])
        .where(F.length("tail") >= F.col("n"))
        .select(
            "lower_id",
            "jurisdiction",
            F.substring("tail", F.lit(1), F.col("n")).alias("prefix"),
            F.substring("tail", F.col("n") + 1, F.lit(1)).alias("next"),
        )
    )
    if exact:
        pref = pref.where(~F.col("next").rlike(r"[\p{L}\p{N}]"))
    found = pref.select("jurisdiction", "prefix", "lower_id").distinct()
    if longest > SEED:
        found = found.unionByName(_long_citations(keys, lower, tails, exact))
    return found


def _long_citations(keys: DataFrame, lower: DataFrame, tails: DataFrame, exact: bool) -> DataFrame:
    """As ``lower_citations``, for keys of more than ``SEED`` characters."""
    seed = ["jurisdiction", "seed"]
    long = keys.where(F.length("docket") > SEED).select(
        "jurisdiction", F.col("docket").alias("prefix"), F.substring("docket", 1, SEED).alias("seed")
    ).distinct()
    starts = tails.select("jurisdiction", F.substring("tail", 1, SEED).alias("seed"), "lower_id").distinct()
    texts = lower.select(F.col("opinion_id").alias("lower_id"), "opinion")
    cited = long.join(starts, seed).join(texts, "lower_id")
    return cited.where(D.cites(F.col("opinion"), F.col("prefix"), exact)).select("jurisdiction", "prefix", "lower_id")


def match_dockets(keys: DataFrame, lower: DataFrame, exact: bool = False) -> DataFrame:
    """Every distinct ``(upper_id, lower_id, docket)`` pair whose lower cites the key."""
    cites = lower_citations(keys, lower, exact)
    k = keys.select(F.col("opinion_id").alias("upper_id"), "jurisdiction", "docket")
    return k.join(
        cites,
        (k.jurisdiction == cites.jurisdiction) & (k.docket == cites.prefix),
    ).select("upper_id", "lower_id", "docket")


def lowers_per_key(keys: DataFrame, lower: DataFrame, exact: bool = False) -> DataFrame:
    """Per ``(jurisdiction, prefix)``: the last matching lower and the distinct lower count."""
    return lower_citations(keys, lower, exact).groupBy("jurisdiction", "prefix").agg(
        F.max("lower_id").alias("lower_id"), F.count(F.lit(1)).alias("n_matches")
    )


def link_opinions(keys: DataFrame, lower: DataFrame, exact: bool = False) -> DataFrame:
    """One row per upper with a match: the last matching lower in corpus order.

    Columns ``upper_id, lower_id, docket, n_matches``; ambiguous uppers are kept.
    """
    per_key = lowers_per_key(keys, lower, exact)
    k = keys.select(F.col("opinion_id").alias("upper_id"), "jurisdiction", "docket")
    return k.join(
        per_key,
        (k.jurisdiction == per_key.jurisdiction) & (k.docket == per_key.prefix),
    ).select("upper_id", "lower_id", "docket", "n_matches")


def link_stats(links: DataFrame) -> DataFrame:
    """Matched uppers, all matching pairs and kept pairs, from the link winners.

    Each linked upper has ``n_matches`` matching lowers, so the pair count is
    their sum and the pairs never need to exist.
    """
    return links.agg(
        F.count(F.lit(1)).alias("matched_uppers"),
        F.coalesce(F.sum("n_matches"), F.lit(0)).cast("bigint").alias("matches"),
        F.count(F.lit(1)).alias("pairs_kept"),
    )


def shared_lower_opinions(links: DataFrame) -> DataFrame:
    """Lower opinions that win the link for two or more uppers."""
    return (
        links.groupBy("lower_id")
        .agg(F.count(F.lit(1)).alias("n_uppers"), F.sort_array(F.collect_list("upper_id")).alias("upper_ids"))
        .where(F.col("n_uppers") >= 2)
    )


def docket_citation_counts(keys: DataFrame, lower: DataFrame) -> DataFrame:
    """Per distinct key: how many uppers carry it and how many distinct lowers it matches."""
    per_key = lowers_per_key(keys, lower)
    by_place = keys.groupBy("docket", "jurisdiction").agg(F.count(F.lit(1)).alias("n_up"))
    joined = by_place.join(
        per_key,
        (by_place.jurisdiction == per_key.jurisdiction) & (by_place.docket == per_key.prefix),
        "left",
    )
    return joined.groupBy("docket").agg(
        F.sum("n_up").cast("bigint").alias("n_uppers"),
        F.coalesce(F.sum("n_matches"), F.lit(0)).cast("bigint").alias("n_lowers"),
    )


def case_families(keys: DataFrame, lower: DataFrame) -> DataFrame:
    """The opinions of each lawsuit: those connected by dockets that uppers carry and lowers cite in full.

    ``family_id`` is the family's smallest opinion id.  Opinions meet at their docket, not in pairs, so a
    docket shared by very many opinions is one large group.  Opinions without a tie have no row.
    """
    docket = ["jurisdiction", "docket"]
    carried = keys.select("opinion_id", *docket, F.lit(True).alias("is_upper"))
    cited = lower_citations(keys, lower, exact=True).select(
        F.col("lower_id").alias("opinion_id"), "jurisdiction", F.col("prefix").alias("docket"), F.lit(False).alias("is_upper")
    )
    every = carried.unionByName(cited)
    tied = every.groupBy(*docket).agg(F.count_if("is_upper").alias("up"), F.count_if(~F.col("is_upper")).alias("low"))
    tied = tied.where((F.col("up") > 0) & (F.col("low") > 0)).select(*docket)
    members = every.join(tied, docket, "left_semi").select(
        F.col("opinion_id").alias("member"), F.struct(*docket).alias("group"), "is_upper"
    ).checkpoint(eager=True)
    families = connected_members(members).join(members.select("member", "is_upper").distinct(), "member")
    sizes = families.groupBy("root").agg(
        F.count_if("is_upper").alias("n_supreme"), F.count_if(~F.col("is_upper")).alias("n_appeal")
    )
    return families.join(sizes, "root").select(
        F.col("member").alias("opinion_id"), F.col("root").alias("family_id"), "n_supreme", "n_appeal"
    )


def build_examples(links: DataFrame, upper: DataFrame, lower: DataFrame) -> DataFrame:
    """Number link pairs 0, 1, ... in upper order and emit both sides.

    Side ``training`` carries the lower opinion and side ``label`` the upper one.
    A lower kept by several uppers appears once per pair with that pair's id.
    """
    numbered = dense_positions(links.select("upper_id", "lower_id"), ["upper_id"], out="example_id", narrow=True)
    fields = ["title", "url", "opinion", "summary"]
    up = upper.select(F.col("opinion_id").alias("upper_id"), *fields)
    lo = lower.select(F.col("opinion_id").alias("lower_id"), *fields)
    label = numbered.join(up, "upper_id").select(
        "example_id", F.lit("label").alias("side"), F.col("upper_id").alias("opinion_id"), *fields
    )
    training = numbered.join(lo, "lower_id").select(
        "example_id", F.lit("training").alias("side"), F.col("lower_id").alias("opinion_id"), *fields
    )
    return training.unionByName(label)


def link_rate_by_jurisdiction_year(upper: DataFrame, keys: DataFrame, links: DataFrame) -> DataFrame:
    """Per (jurisdiction, year): uppers, uppers with a key, linked uppers and the link rate."""
    k = keys.select("opinion_id", F.lit(1).alias("_keyed"))
    ln = links.select(F.col("upper_id").alias("opinion_id"), F.lit(1).alias("_linked"))
    u = upper.select("opinion_id", "jurisdiction", "year").join(k, "opinion_id", "left").join(
        ln, "opinion_id", "left"
    )
    return u.groupBy("jurisdiction", "year").agg(
        F.count(F.lit(1)).alias("n_uppers"),
        F.count("_keyed").alias("n_keyed"),
        F.count("_linked").alias("n_linked"),
    ).withColumn("link_rate", F.col("n_linked") / F.col("n_uppers"))


def ambiguous_links_by_jurisdiction(upper: DataFrame, links: DataFrame) -> DataFrame:
    """Per jurisdiction: linked uppers, those whose key matched several lowers, mean matches."""
    placed = links.join(upper.select(F.col("opinion_id").alias("upper_id"), "jurisdiction"), "upper_id")
    return placed.groupBy("jurisdiction").agg(
        F.count(F.lit(1)).alias("n_linked"),
        F.count(F.when(F.col("n_matches") > 1, 1)).alias("n_ambiguous"),
        F.avg("n_matches").alias("mean_matches"),
    )
