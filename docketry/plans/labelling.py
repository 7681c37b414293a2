"""Labelling jobs over ``opinions``, ``courts`` and ``annotations``.

The label side of the link pairs is labelled twice: by the primary annotator
(``reviewer_a``, front to back) and, on a separate copy, by the secondary
(``reviewer_b``, back to front).  The merge fills the primary's gaps from the
secondary, and the merged set feeds the outcome reports and the model job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docketry.operators import labels as LB
from docketry.operators.reports import outcome_rates_by_court
from docketry.operators.reports import outcome_rates_by_year as _outcome_rates
from docketry.plans import linking as PL
from docketry.session import read_table, work_dir
from docketry.session import stored as written
from docketry.sources import examples as E

PRIMARY = "reviewer_a"
SECONDARY = "reviewer_b"
LABEL_COLUMNS = ["example_id", "opinion_id", "affirmed", "reversed", "both", "labeled"]


def _answers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Annotation answers, exact duplicate rows once."""
    return read_table(spark, tables_dir, "annotations").distinct()


def labelled_examples(
    spark: SparkSession,
    tables_dir: str,
    annotator: str = PRIMARY,
    examples: DataFrame | None = None,
    stored: DataFrame | None = None,
) -> DataFrame:
    """The label side of the link pairs with one annotator's labels applied."""
    ex = examples if examples is not None else PL.label_examples(spark, tables_dir)
    return LB.apply_annotations(ex, _answers(spark, tables_dir), annotator, stored)


def _label_run(
    spark: SparkSession, tables_dir: str, annotator: str, name: str,
    out_dir: str | None, stored_path: str | None, reverse: bool = False,
) -> DataFrame:
    """Apply answers, write the set, and write what is left to label, in session order, as ``queue``."""
    stored = E.read_examples(spark, stored_path) if stored_path else None
    done = written(labelled_examples(spark, tables_dir, annotator, stored=stored), name)
    out_dir = out_dir or work_dir(spark, name)
    E.write_examples(done.drop("opinion_id"), f"{out_dir}/{name}", dense=True)
    LB.label_queue(done.select("example_id", "title", "url", "labeled"), reverse).drop("labeled").write.parquet(f"{out_dir}/queue")
    return done.select(*LABEL_COLUMNS)


def label_examples_primary(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, stored_path: str | None = None
) -> DataFrame:
    """Apply the primary annotator's answers and write the labelled set.

    ``stored_path`` names a previously written set whose labels are kept.
    """
    return _label_run(spark, tables_dir, PRIMARY, "full_labels", out_dir, stored_path)


def label_examples_from_end(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, stored_path: str | None = None
) -> DataFrame:
    """Apply the secondary annotator's answers to a separate copy of the label set."""
    return _label_run(spark, tables_dir, SECONDARY, "secondary_labels", out_dir, stored_path, reverse=True)


def label_queue(
    spark: SparkSession, tables_dir: str, annotator: str = PRIMARY, reverse: bool = False
) -> DataFrame:
    """Examples the annotator still has to label, in session order."""
    done = labelled_examples(spark, tables_dir, annotator).select("example_id", "title", "url", "summary", "labeled")
    return LB.label_queue(done, reverse).select("queue_pos", "example_id", "title", "url", "summary")


def _both_annotators(
    spark: SparkSession, tables_dir: str, examples: DataFrame | None = None
) -> tuple[DataFrame, DataFrame]:
    ex = examples if examples is not None else written(PL.label_examples(spark, tables_dir), "label-examples")
    return (
        labelled_examples(spark, tables_dir, PRIMARY, ex),
        labelled_examples(spark, tables_dir, SECONDARY, ex),
    )


def combined_labels(spark: SparkSession, tables_dir: str, examples: DataFrame | None = None) -> DataFrame:
    """The primary's labelled set with gaps filled from the secondary's.

    ``examples`` is the label side of the link pairs, where the caller has it already.
    """
    primary, secondary = _both_annotators(spark, tables_dir, examples)
    return LB.merge_labels(primary, secondary.select("example_id", *LB.LABEL_FIELDS))


def combine_annotator_labels(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Merge the two annotators' labels, write the combined set, report gaps and totals.

    Writes ``combined_labels`` (envelope), ``missing_labels`` (titles, CSV) and
    ``label_totals`` (CSV) under ``out_dir``.
    """
    out_dir = out_dir or work_dir(spark, "combined")
    merged = written(combined_labels(spark, tables_dir), "combined-labels")
    E.write_examples(merged.drop("opinion_id"), f"{out_dir}/combined_labels", dense=True)
    LB.missing_labels(merged).select("example_id", "title").write.mode("errorifexists").option(
        "header", True
    ).csv(f"{out_dir}/missing_labels")
    LB.label_totals(merged).write.mode("errorifexists").option("header", True).csv(f"{out_dir}/label_totals")
    return merged.select("example_id", "title", *LB.LABEL_FIELDS)


def missing_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return LB.missing_labels(combined_labels(spark, tables_dir)).select("example_id", "title")


def label_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return LB.label_totals(combined_labels(spark, tables_dir))


def annotator_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    primary, secondary = _both_annotators(spark, tables_dir)
    return LB.annotator_conflicts(primary, secondary)


def annotation_progress(spark: SparkSession, tables_dir: str) -> DataFrame:
    return LB.annotation_progress(read_table(spark, tables_dir, "annotations"))


def outcome_rates_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Affirmed, reversed and reversal rate per jurisdiction and year of the upper opinion."""
    merged = combined_labels(spark, tables_dir)
    ops = read_table(spark, tables_dir, "opinions").select("opinion_id", "court_id", "year")
    courts = read_table(spark, tables_dir, "courts").select("court_id", "jurisdiction")
    placed = merged.join(ops, "opinion_id").join(courts, "court_id")
    return _outcome_rates(placed)


def outcome_rates_by_court_level_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each supreme court affirmed or reversed, and each appeal court was, per year of its opinion."""
    both = PL.examples(spark, tables_dir).select("example_id", "side", "opinion_id")
    both = written(both, "example-ids")
    merged = combined_labels(spark, tables_dir, both.where(F.col("side") == "label").drop("side"))
    ops = read_table(spark, tables_dir, "opinions").select("opinion_id", "court_id", "year")
    courts = read_table(spark, tables_dir, "courts").select("court_id", "level")
    placed = both.join(merged.select("example_id", *LB.LABEL_FIELDS), "example_id")
    return outcome_rates_by_court(placed.join(ops, "opinion_id").join(courts, "court_id"))


def examples_round_trip(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the primary-labelled set in its envelope and read it back, one row per element."""
    out_dir = out_dir or work_dir(spark, "round-trip")
    done = labelled_examples(spark, tables_dir, PRIMARY)
    path = E.write_examples(done.drop("opinion_id"), f"{out_dir}/full_labels", dense=True)
    return E.read_examples(spark, path)


def stage_parquet(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet and scan it back; an existing path fails untouched."""
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def stage_training_parquet(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stage the written training examples (``data``) and combined labels (``labels``) as Parquet."""
    out_dir = out_dir or work_dir(spark, "staging")
    PL.link_court_opinions(spark, tables_dir, out_dir=f"{out_dir}/examples")
    combine_annotator_labels(spark, tables_dir, out_dir=f"{out_dir}/labels")
    data = E.read_examples(spark, f"{out_dir}/examples/training_data").drop("pos")
    labels = E.read_examples(spark, f"{out_dir}/labels/combined_labels").drop("pos")
    staged_data = stage_parquet(data, f"{out_dir}/data.parq")
    staged_labels = stage_parquet(labels, f"{out_dir}/labels.parq")
    return staged_data.withColumn("set", F.lit("data")).unionByName(
        staged_labels.withColumn("set", F.lit("labels"))
    ).select("set", "example_id", "title", "url", "opinion", "summary", *LB.LABEL_FIELDS)


# Expected-result SQL (DuckDB) for annotation_progress.
ANNOTATOR_PROGRESS_SQL = """
SELECT annotator,
       count(*) AS n_answers,
       count(*) FILTER (WHERE code IS NULL OR code NOT IN ('a', 'r', 'b')) AS n_invalid,
       count(DISTINCT opinion_id) FILTER (WHERE code IN ('a', 'r', 'b')) AS n_opinions,
       min(answered_at) AS first_at,
       max(answered_at) AS last_at
FROM (SELECT DISTINCT * FROM annotations)
GROUP BY annotator
"""
