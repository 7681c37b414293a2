"""Crawl jobs over the ``court_pages`` table (a stored crawl of case-law sites).

Pages are parsed once per job in Arrow batches; every other step is a join,
an aggregate or a pointer-doubling walk over next links.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docketry.operators import crawl as CR
from docketry.operators.select import exclude_titles as _exclude_titles
from docketry.operators.select import resolve_links as _resolve
from docketry.session import read_table, stored, work_dir
from docketry.sources import corpus as CO
from docketry.sources import pages as PG


class Crawl:
    """The raw fetches, the page standing for each url, and its parsed content."""

    def __init__(self, pages: DataFrame, base: str = CR.BASE):
        self.base = base
        self.pages = pages
        # Every stored page has one parsed row, so later steps take the stored urls from here, not from the html.
        self.parsed = stored(PG.read_latest_pages(pages), "parsed-pages")

    def chains(self) -> DataFrame:
        return CR.year_chains(self.parsed, self.base)


def court_crawl(spark: SparkSession, tables_dir: str) -> Crawl:
    return Crawl(read_table(spark, tables_dir, "court_pages"))


def latest_page_fetches(spark: SparkSession, tables_dir: str) -> DataFrame:
    return PG.latest_page_fetches(read_table(spark, tables_dir, "court_pages"))


def extract_index_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    return CR.index_links(court_crawl(spark, tables_dir).parsed)


def extract_case_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    return CR.case_links(court_crawl(spark, tables_dir).parsed)


def exclude_titles(spark: SparkSession, tables_dir: str, needle: str = "In re") -> DataFrame:
    return _exclude_titles(CR.case_links(court_crawl(spark, tables_dir).parsed), "title", needle)


def resolve_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    c = court_crawl(spark, tables_dir)
    idx = CR.index_links(c.parsed).select(F.lit("index").alias("kind"), "page_url", "link_pos", "href")
    case = CR.case_links(c.parsed).select(F.lit("case").alias("kind"), "page_url", "link_pos", "href")
    return _resolve(idx.unionByName(case), "href", c.base, "url")


def follow_pagination(spark: SparkSession, tables_dir: str) -> DataFrame:
    return court_crawl(spark, tables_dir).chains()


def pagination_stops(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chains that stopped at a loop or at a next link to a missing page."""
    c = court_crawl(spark, tables_dir)
    return CR.chain_stops(c.chains(), c.parsed, c.parsed, c.base)


def extract_opinion_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    return CR.opinion_fields(court_crawl(spark, tables_dir).parsed)


def missing_case_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    c = court_crawl(spark, tables_dir)
    return CR.missing_case_pages(c.parsed, c.pages, c.parsed, c.base)


def crawl_court_site(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Each court index's ordered corpus; writes it as nested JSON with the crawl reports.

    Under ``out_dir``: ``corpus`` (one nested JSON file per index, an empty year
    as ``[]``), ``missing_case_pages`` and ``pagination_stops`` (Parquet).
    """
    out_dir = out_dir or work_dir(spark, "crawl")
    c = court_crawl(spark, tables_dir)
    chains = c.chains()
    corpus = stored(CR.assemble_corpus(c.parsed, chains, c.base), "crawled-corpus")
    groups = CR.index_links(c.parsed).select(F.col("page_url").alias("index_url"), F.col("link_pos").alias("group_pos"))
    indexes = groups.select("index_url").distinct()
    CO.write_nested(corpus, groups, indexes, "index_url", "seq", f"{out_dir}/corpus")
    CR.missing_case_pages(c.parsed, c.pages, c.parsed, c.base).write.parquet(f"{out_dir}/missing_case_pages")
    CR.chain_stops(chains, c.parsed, c.parsed, c.base).write.parquet(f"{out_dir}/pagination_stops")
    return corpus


def site_snapshots(spark: SparkSession, tables_dir: str) -> list[tuple[int, CR.Snapshot]]:
    """The cases of every stored crawl of the court sites, by crawl number."""
    pages = read_table(spark, tables_dir, "site_crawls")
    numbers = sorted(r.crawl for r in pages.select("crawl").where("crawl is not null").distinct().collect())
    snapshots = []
    for number in numbers:
        c = Crawl(pages.where(F.col("crawl") == number))
        snapshots.append((number, CR.snapshot(c.parsed, CR.assemble_corpus(c.parsed, c.chains(), c.base))))
    return snapshots


def recrawl_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cases added, removed or changed on the court sites from each stored crawl to the next."""
    snapshots = site_snapshots(spark, tables_dir)
    changes = [
        CR.snapshot_changes(before, after).select(F.lit(number).cast("int").alias("crawl"), "*")
        for (_, before), (number, after) in zip(snapshots, snapshots[1:])
    ]
    none = "crawl int, index_url string, url string, title string, change string"
    return reduce(DataFrame.unionByName, changes) if changes else spark.createDataFrame([], none)


def case_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version of each case's published text across the stored crawls of the court sites."""
    snapshots = site_snapshots(spark, tables_dir)
    none = (
        "index_url string, url string, version int, first_crawl int, last_crawl int, "
        "title string, opinion string, summary string, current boolean"
    )
    return CR.case_versions(snapshots) if snapshots else spark.createDataFrame([], none)


# Expected-result SQL (DuckDB) for latest_page_fetches.
LATEST_FETCHES_SQL = """
WITH ok AS (
  SELECT url, page_id, fetched_at,
         row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, page_id DESC) AS rn
  FROM court_pages WHERE status = 200 AND html IS NOT NULL
), n AS (SELECT url, count(*) AS n_fetches FROM court_pages GROUP BY url)
SELECT ok.url, ok.page_id, ok.fetched_at, n.n_fetches FROM ok JOIN n USING (url) WHERE ok.rn = 1
"""
