"""Linking jobs over a folder of tables (``opinions``, ``courts``).

"Which appeal decision did each supreme-court opinion review?"  Uppers get a
docket key from their first marker; lowers of the same jurisdiction that cite
that key after any marker match; the last matching lower wins; pairs become
numbered training (lower text) and label (upper) example sets.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docketry.operators import linking as L
from docketry.operators.reports import corpus_audit as _corpus_audit
from docketry.session import read_table, spread, stored, work_dir
from docketry.sources import examples as E


@dataclass
class Corpus:
    upper: DataFrame
    lower: DataFrame
    keys: DataFrame


def load_corpus(spark: SparkSession, tables_dir: str) -> Corpus:
    opinions = spread(read_table(spark, tables_dir, "opinions"))
    courts = read_table(spark, tables_dir, "courts")
    upper = L.uppers(opinions, courts)
    lower = L.lowers(opinions, courts)
    return Corpus(upper, lower, L.extract_dockets(upper))


def extract_dockets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Docket key of each supreme opinion that cites one."""
    return load_corpus(spark, tables_dir).keys.select("opinion_id", "docket")


def match_dockets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every (upper, lower) pair whose lower cites the upper's key (prefix match)."""
    c = load_corpus(spark, tables_dir)
    return L.match_dockets(c.keys, c.lower)


def match_dockets_exact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """As match_dockets, but the whole key must be cited."""
    c = load_corpus(spark, tables_dir)
    return L.match_dockets(c.keys, c.lower, exact=True)


def link_opinions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The winning lower for each matched upper, with its key and match count."""
    c = load_corpus(spark, tables_dir)
    return L.link_opinions(c.keys, c.lower)


def link_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    c = load_corpus(spark, tables_dir)
    return L.link_stats(L.link_opinions(c.keys, c.lower))


def shared_lower_opinions(spark: SparkSession, tables_dir: str) -> DataFrame:
    c = load_corpus(spark, tables_dir)
    return L.shared_lower_opinions(L.link_opinions(c.keys, c.lower))


def docket_citation_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    c = load_corpus(spark, tables_dir)
    return L.docket_citation_counts(c.keys, c.lower)


def case_families(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All opinions of one lawsuit, across courts and repeated reviews."""
    c = load_corpus(spark, tables_dir)
    return L.case_families(c.keys, c.lower)


def link_rate_by_jurisdiction_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    c = load_corpus(spark, tables_dir)
    return L.link_rate_by_jurisdiction_year(c.upper, c.keys, L.link_opinions(c.keys, c.lower))


def ambiguous_links_by_jurisdiction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often a supreme opinion's docket matched more than one appeal opinion, per jurisdiction."""
    c = load_corpus(spark, tables_dir)
    return L.ambiguous_links_by_jurisdiction(c.upper, L.link_opinions(c.keys, c.lower))


def corpus_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _corpus_audit(read_table(spark, tables_dir, "opinions"), read_table(spark, tables_dir, "courts"))


def examples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both sides of every link pair: ``example_id, side, opinion_id, title, url, opinion, summary``."""
    c = load_corpus(spark, tables_dir)
    return L.build_examples(L.link_opinions(c.keys, c.lower), c.upper, c.lower)


def label_examples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The label side of the link pairs (the supreme opinions to be labelled)."""
    return examples(spark, tables_dir).where(F.col("side") == "label").drop("side")


def link_court_opinions(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Link, number and write the training and label example sets.

    Writes ``training_data`` and ``label_data`` envelopes under ``out_dir`` (a new
    folder under the checkpoint root by default), and beside them the reports
    ``link_stats`` and ``corpus_audit`` as Parquet.  Returns both sides.
    """
    out_dir = out_dir or work_dir(spark, "examples")
    both = stored(examples(spark, tables_dir), "linked-examples")
    for side, name in (("training", "training_data"), ("label", "label_data")):
        rows = both.where(F.col("side") == side).drop("side", "opinion_id")
        # Example ids already run 0, 1, 2, ... in pair order.
        E.write_examples(rows, f"{out_dir}/{name}", order_col="example_id", id_col="example_id", dense=True)
    link_stats(spark, tables_dir).write.parquet(f"{out_dir}/link_stats")
    corpus_audit(spark, tables_dir).write.parquet(f"{out_dir}/corpus_audit")
    return both


# Expected-result SQL (DuckDB) for corpus_audit.
CORPUS_AUDIT_SQL = """
WITH last AS (SELECT max(year) AS y FROM opinions),
per AS (
  SELECT court_id, count(*) AS n, count(DISTINCT year) AS ny, list(DISTINCT year) AS ys
  FROM opinions GROUP BY court_id
)
SELECT c.court_id, c.level,
       coalesce(per.n, 0) AS n_records,
       coalesce(per.ny, 0)::INTEGER AS n_years,
       list_sort(list_filter(
         CASE WHEN last.y >= c.first_year THEN range(c.first_year, last.y + 1) ELSE [] END,
         lambda y: NOT list_contains(coalesce(per.ys, []), y)))::INTEGER[] AS empty_years
FROM courts c CROSS JOIN last LEFT JOIN per USING (court_id)
"""
