"""From a stored crawl to ordered opinion corpora.

Index pages list one link per year; each year's listing is a chain of pages
joined by "next" links; listing pages link to case pages holding the opinion
and summary.  Chains are walked by pointer doubling (log2 of the chain length
joins), not page by page, and a chain stops at a missing or already visited
page, so loops end.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from docketry.operators.positions import dense_positions
from docketry.operators.select import exclude_titles, resolve_links

BASE = "https://caselaw.example.test"


def index_links(parsed: DataFrame) -> DataFrame:
    """``(page_url, link_pos, href, text)`` for the year links of every index page."""
    return parsed.select(
        F.col("url").alias("page_url"), F.posexplode("index_links").alias("link_pos", "l")
    ).select("page_url", F.col("link_pos").cast("int"), "l.href", "l.text")


def case_links(parsed: DataFrame) -> DataFrame:
    """``(page_url, link_pos, title, href)`` for every case link; titles lose their first character."""
    return parsed.select(
        F.col("url").alias("page_url"), F.posexplode("case_links").alias("link_pos", "l")
    ).select("page_url", F.col("link_pos").cast("int"), "l.title", "l.href")


def opinion_fields(parsed: DataFrame) -> DataFrame:
    return parsed.select("url", "opinion", "summary")


def next_links(parsed: DataFrame, stored: DataFrame, base: str = BASE) -> DataFrame:
    """``(u, v)``: page u's next link resolves to stored page v."""
    nxt = resolve_links(parsed.where(F.col("next_href").isNotNull()), "next_href", base, "v")
    urls = stored.select(F.col("url").alias("v"))
    return nxt.select(F.col("url").alias("u"), "v").join(urls, "v").select("u", "v")


def follow_pagination(seeds: DataFrame, edges: DataFrame, stored: DataFrame) -> DataFrame:
    """``(seed_url, page_pos, page_url)``: every page of each seed's chain in visiting order.

    Each page has at most one successor, so a chain's pages are exactly the
    pages reachable from its seed and a page's position is its distance from
    the seed.  Reach is doubled each round: with ``J`` the 2^k-step jump table,
    pages at distance d + 2^k are the jumps of pages at distance d.
    """
    s = seeds.select(F.col("url").alias("seed_url")).distinct()
    s = s.join(stored.select(F.col("url").alias("seed_url")), "seed_url")
    reach = s.select("seed_url", F.col("seed_url").alias("page_url"), F.lit(0).cast("long").alias("d"))
    jump = edges.select("u", "v").checkpoint(eager=True)
    step = 1
    known = reach.count()
    while True:
        j = jump.select(F.col("u").alias("page_url"), F.col("v").alias("_to"))
        moved = reach.join(j, "page_url").select(
            "seed_url", F.col("_to").alias("page_url"), (F.col("d") + step).alias("d")
        )
        # Keep each page's first visit; a revisit means the chain looped.
        reach = (
            reach.unionByName(moved).groupBy("seed_url", "page_url").agg(F.min("d").alias("d"))
        ).checkpoint(eager=True)
        n = reach.count()
        if n == known:
            break
        known = n
        j2 = jump.select(F.col("u").alias("_mid"), F.col("v").alias("_end"))
        jump = jump.join(j2, jump.v == j2._mid).select("u", F.col("_end").alias("v")).checkpoint(eager=True)
        step *= 2
        if jump.limit(1).count() == 0:
            break
    return reach.select("seed_url", F.col("d").cast("int").alias("page_pos"), "page_url")


def chain_stops(chains: DataFrame, parsed: DataFrame, stored: DataFrame, base: str = BASE) -> DataFrame:
    """Chains that ended at a next link to a missing page or to a page already visited."""
    last = chains.groupBy("seed_url").agg(F.max_by("page_url", "page_pos").alias("page_url"))
    nxt = resolve_links(parsed.where(F.col("next_href").isNotNull()), "next_href", base, "next_url")
    ends = last.join(nxt.select(F.col("url").alias("page_url"), "next_url"), "page_url")
    visited = chains.select("seed_url", F.col("page_url").alias("next_url"), F.lit(True).alias("_seen"))
    st = stored.select(F.col("url").alias("next_url"), F.lit(True).alias("_stored"))
    return ends.join(visited, ["seed_url", "next_url"], "left").join(st, "next_url", "left").select(
        "seed_url", "page_url", "next_url",
        F.when(F.col("_seen"), "loop").when(F.col("_stored").isNull(), "missing").alias("reason"),
    ).where(F.col("reason").isNotNull())


def year_chains(parsed: DataFrame, base: str = BASE) -> DataFrame:
    """The listing pages of every year that an index links to, as ``follow_pagination`` gives them."""
    years = resolve_links(index_links(parsed), "href", base, "url").where(F.col("url").isNotNull())
    return follow_pagination(years.select("url"), next_links(parsed, parsed, base), parsed)


def assemble_corpus(parsed: DataFrame, chains: DataFrame, base: str = BASE, needle: str = "In re") -> DataFrame:
    """One row per kept case link of every index, in scraper order, with its page's text.

    ``chains`` are the ``year_chains`` of the same pages.
    """
    years = resolve_links(index_links(parsed), "href", base, "year_url").select(
        F.col("page_url").alias("index_url"), F.col("link_pos").alias("group_pos"), "year_url"
    )
    listings = years.join(chains.withColumnRenamed("seed_url", "year_url"), "year_url")
    links = resolve_links(exclude_titles(case_links(parsed), "title", needle), "href", base, "url")
    rows = listings.join(links.withColumnRenamed("page_url", "listing_url"), listings.page_url == F.col("listing_url"))
    rows = rows.select("index_url", "group_pos", "page_pos", "link_pos", "title", "url")
    rows = dense_positions(rows, ["group_pos", "page_pos", "link_pos"], ["index_url"], out="seq", narrow=True)
    rows = dense_positions(rows, ["page_pos", "link_pos"], ["index_url", "group_pos"], out="item_pos")
    fields = opinion_fields(parsed)
    out = rows.join(fields, "url", "left")
    return out.select(
        "index_url",
        F.col("group_pos").cast("int"),
        F.col("item_pos").cast("int"),
        F.col("seq").cast("long"),
        "title",
        "url",
        F.coalesce("opinion", F.lit("")).alias("opinion"),
        F.coalesce("summary", F.lit("")).alias("summary"),
    )


@dataclass
class Snapshot:
    """One crawl's cases, each url once per index, with the urls of its index pages and of all its pages."""

    cases: DataFrame
    indexes: DataFrame
    pages: DataFrame


def snapshot(parsed: DataFrame, corpus: DataFrame) -> Snapshot:
    """The cases of a crawl's ``corpus``, as ``assemble_corpus`` gives it; of repeated links the first counts."""
    pages = parsed.select("url").distinct()
    first = corpus.where(F.col("url").isNotNull()).groupBy("index_url", "url").agg(
        F.min_by(F.struct("title", "opinion", "summary"), "seq").alias("case")
    )
    cases = first.join(pages.withColumn("has_page", F.lit(True)), "url", "left")
    return Snapshot(cases, index_links(parsed).select(F.col("page_url").alias("url")).distinct(), pages)


def snapshot_changes(before: Snapshot, after: Snapshot) -> DataFrame:
    """``(index_url, url, title, change)``: cases ``added``, ``removed`` or ``changed`` from one crawl to the next.

    Sites whose index page one of the crawls lacks are left out.  Texts are compared only where both
    crawls have the case's page.
    """
    sites = before.indexes.union(after.indexes).distinct().join(before.pages, "url", "left_semi")
    sites = sites.join(after.pages, "url", "left_semi").select(F.col("url").alias("index_url"))
    old = before.cases.select("index_url", "url", F.struct("case", "has_page").alias("old"))
    new = after.cases.select("index_url", "url", F.struct("case", "has_page").alias("new"))
    both_read = F.col("old.has_page") & F.col("new.has_page")
    text_changed = (F.col("old.case.opinion") != F.col("new.case.opinion")) | (F.col("old.case.summary") != F.col("new.case.summary"))
    title_changed = ~F.col("old.case.title").eqNullSafe(F.col("new.case.title"))
    change = (
        F.when(F.col("old").isNull(), "added")
        .when(F.col("new").isNull(), "removed")
        .when(title_changed | (both_read & text_changed), "changed")
    )
    title = F.when(F.col("new").isNull(), F.col("old.case.title")).otherwise(F.col("new.case.title"))
    compared = old.join(new, ["index_url", "url"], "full_outer").join(sites, "index_url", "left_semi")
    return compared.select("index_url", "url", title.alias("title"), change.alias("change")).where(F.col("change").isNotNull())


def case_versions(snapshots: list[tuple[int, Snapshot]]) -> DataFrame:
    """One row per version of a case's title, opinion and summary, over numbered crawls.

    A crawl sees a case that it lists and whose page it stored.  Successive sightings with equal texts
    are one version, whatever the crawls between them missed; a text that returns later is a new one.
    A case's last version is ``current`` if the latest crawl with its index page still lists the case.
    """
    listed = reduce(
        DataFrame.unionByName,
        [s.cases.select(F.lit(number).cast("int").alias("crawl"), "index_url", "url", "case", "has_page") for number, s in snapshots],
    )
    reached = reduce(
        DataFrame.unionByName,
        [s.indexes.join(s.pages, "url", "left_semi").select(F.col("url").alias("index_url")) for _, s in snapshots],
    ).distinct()
    latest = reduce(
        DataFrame.unionByName,
        [
            reached.join(s.pages.select(F.col("url").alias("index_url")), "index_url").withColumn("crawl", F.lit(number))
            for number, s in snapshots
        ],
    ).groupBy("index_url").agg(F.max("crawl").alias("latest"))
    case = Window.partitionBy("index_url", "url")
    so_far = case.orderBy("crawl")
    seen = listed.withColumn("last_listed", F.max("crawl").over(case)).where("has_page")
    marked = seen.withColumn("starts", ~F.col("case").eqNullSafe(F.lag("case").over(so_far)))
    numbered = marked.withColumn("version", F.sum(F.col("starts").cast("int")).over(so_far).cast("int"))
    versions = numbered.groupBy("index_url", "url", "version").agg(
        F.min("crawl").alias("first_crawl"),
        F.max("crawl").alias("last_crawl"),
        F.min_by("case", "crawl").alias("case"),
        F.max("last_listed").alias("last_listed"),
    )
    is_last = F.col("version") == F.max("version").over(case)
    return versions.withColumn("is_last", is_last).join(latest, "index_url").select(
        "index_url", "url", "version", "first_crawl", "last_crawl", "case.title", "case.opinion", "case.summary",
        (F.col("is_last") & (F.col("last_listed") == F.col("latest"))).alias("current"),
    )


def missing_case_pages(parsed: DataFrame, pages: DataFrame, stored: DataFrame, base: str = BASE,
                       needle: str = "In re") -> DataFrame:
    """Distinct linked case urls with no stored page: link count and last fetch status."""
    links = resolve_links(exclude_titles(case_links(parsed), "title", needle), "href", base, "url")
    counts = links.where(F.col("url").isNotNull()).groupBy("url").agg(F.count(F.lit(1)).alias("n_links"))
    missing = counts.join(stored.select("url"), "url", "left_anti")
    last = pages.groupBy("url").agg(F.max_by("status", F.struct("fetched_at", "page_id")).alias("last_status"))
    return missing.join(last, "url", "left").select("url", "n_links", F.col("last_status").cast("int"))
