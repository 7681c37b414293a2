"""Rate reports over scored comments, corpus audits and outcome rates.

The five comment reports share one aggregate: per group, the fraction of rows
flagged positive and negative (fractions in [0, 1], despite the column names).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SCORED_COLUMNS = (
    "id", "created_utc", "author_flair_text", "link_id", "submissions_title",
    "my_pos_label", "my_neg_label", "score", "submission_score",
)


def utc_date(epoch_seconds: Column) -> Column:
    """The UTC calendar date of epoch seconds, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(epoch_seconds / 86400).cast("int"))


def positive_probability(probability: Column) -> Column:
    """P(class 1) from an MLlib probability vector."""
    from pyspark.ml.functions import vector_to_array

    return vector_to_array(probability)[1]


def apply_thresholds(
    df: DataFrame,
    p_pos: Column,
    p_neg: Column,
    pos: float = 0.2,
    neg: float = 0.25,
) -> DataFrame:
    """Flag rows whose probabilities are strictly above the thresholds; both may be 1."""
    return df.withColumns(
        {
            "my_pos_label": (p_pos > pos).cast("int"),
            "my_neg_label": (p_neg > neg).cast("int"),
        }
    ).select(*SCORED_COLUMNS)


def _flagged_shares() -> list[Column]:
    n = F.count(F.lit(1))
    return [(F.sum("my_pos_label") / n).alias("percent_pos"), (F.sum("my_neg_label") / n).alias("percent_neg")]


def rates(df: DataFrame, *keys: Column) -> DataFrame:
    """Per group: ``percent_pos`` and ``percent_neg`` as fractions of the group's rows."""
    return df.groupBy(*keys).agg(*_flagged_shares())


def rates_by_parent(scored: DataFrame) -> DataFrame:
    return rates(scored, F.col("link_id"), F.col("submissions_title"))


def rates_by_day(scored: DataFrame) -> DataFrame:
    return rates(scored, utc_date(F.col("created_utc")).alias("date"))


def rates_by_state(scored: DataFrame) -> DataFrame:
    return rates(scored, F.col("author_flair_text").alias("state"))


def rates_by_score(scored: DataFrame) -> DataFrame:
    return rates(scored, F.col("score").alias("comment_score"))


def rates_by_parent_score(scored: DataFrame) -> DataFrame:
    return rates(scored, F.col("submission_score").alias("story_score"))


def rates_by_parent_day(scored: DataFrame) -> DataFrame:
    """Each thread's rates from day to day, with the comments behind them; days without comments have no row."""
    day = utc_date(F.col("created_utc")).alias("date")
    return scored.groupBy("link_id", day, "submissions_title").agg(
        F.count(F.lit(1)).alias("n_comments"), *_flagged_shares()
    )


def threshold_curve(scored: DataFrame) -> DataFrame:
    """Precision and recall per ``label`` where rows above each whole percentage are flagged.

    ``scored`` has ``label``, ``probability`` and ``target`` (0 or 1).  Rows are first counted by how many
    thresholds their probability exceeds, so the curve is built from at most 102 counts per label.
    Precision is null where nothing is flagged, recall where no target is 1.
    """
    percents = F.sequence(F.lit(0), F.lit(100))
    passed = F.size(F.filter(percents, lambda t: F.col("probability") > t / 100))
    counts = scored.groupBy("label", passed.alias("passed")).agg(
        F.count(F.lit(1)).alias("n"), F.coalesce(F.sum("target"), F.lit(0)).cast("long").alias("hits")
    )
    flagged = F.col("passed") > F.col("threshold_pct")
    curve = counts.withColumn("threshold_pct", F.explode(percents)).groupBy("label", "threshold_pct").agg(
        F.sum("n").alias("n_test"),
        F.sum("hits").alias("n_actual"),
        F.sum(F.when(flagged, F.col("n")).otherwise(0)).alias("n_flagged"),
        F.sum(F.when(flagged, F.col("hits")).otherwise(0)).alias("n_hits"),
    )
    return curve.select(
        "*",
        F.try_divide("n_hits", "n_flagged").alias("precision"),
        F.try_divide("n_hits", "n_actual").alias("recall"),
    )


REPORTS = {
    "rates_by_parent": rates_by_parent,
    "rates_by_day": rates_by_day,
    "rates_by_state": rates_by_state,
    "rates_by_score": rates_by_score,
    "rates_by_parent_score": rates_by_parent_score,
}


def write_report_csv(df: DataFrame, path: str) -> str:
    """Write a (small, aggregated) report as one CSV part with a header."""
    df.repartition(1).write.mode("errorifexists").option("header", True).csv(path)
    return path


def write_reports(scored: DataFrame, folder: str) -> dict[str, str]:
    """All five reports as CSV folders under ``folder``; returns name -> path."""
    return {name: write_report_csv(fn(scored), f"{folder}/{name}") for name, fn in REPORTS.items()}


def corpus_audit(opinions: DataFrame, courts: DataFrame) -> DataFrame:
    """Per court: records, years with records, and the empty years of its range.

    A court's range runs from its ``first_year`` to the largest year found in
    any court's opinions; courts without opinions still get a row.
    """
    per_year = opinions.groupBy("court_id", "year").agg(F.count(F.lit(1)).alias("n"))
    per_court = per_year.groupBy("court_id").agg(
        F.sum("n").alias("n_records"),
        F.count(F.lit(1)).alias("n_years"),
        F.collect_list("year").alias("_years"),
        F.max("year").alias("_max"),
    )
    c = courts.select("court_id", "level", "first_year").join(per_court, "court_id", "left")
    last = F.max("_max").over(Window.partitionBy())
    c = c.withColumn("_last", last)
    span = F.when(
        F.col("_last") >= F.col("first_year"), F.sequence(F.col("first_year"), F.col("_last"))
    ).otherwise(F.array().cast("array<int>"))
    return c.select(
        "court_id",
        "level",
        F.coalesce(F.col("n_records"), F.lit(0)).cast("bigint").alias("n_records"),
        F.coalesce(F.col("n_years"), F.lit(0)).cast("int").alias("n_years"),
        F.array_sort(F.array_except(span, F.coalesce(F.col("_years"), F.array().cast("array<int>")))).alias(
            "empty_years"
        ),
    )


def outcome_rates_by_court(placed: DataFrame) -> DataFrame:
    """Per court and year: examples, labelled ones, and how often these were affirmed or reversed.

    ``placed`` has a row for each example and court that ruled on it: ``court_id``, ``level``, ``year``
    and the label fields.  Examples of class ``both`` count as labelled, but in neither rate.
    """
    labelled = F.col("labeled").isNotNull()
    n = F.count(F.when(labelled, 1))

    def rate(flag: str) -> Column:
        return F.when(n > 0, F.count(F.when(labelled & (F.col(flag) == 1), 1)) / n).alias(f"{flag}_rate")

    return placed.groupBy("court_id", "level", "year").agg(
        F.count(F.lit(1)).alias("n_examples"),
        n.alias("n_labeled"),
        rate("affirmed"),
        rate("reversed"),
        (n / F.count(F.lit(1))).alias("labeled_share"),
    )


def outcome_rates_by_year(combined: DataFrame) -> DataFrame:
    """Per (jurisdiction, year): examples, labelled ones, class counts and reversal rate."""
    lab = F.col("labeled").isNotNull()
    g = combined.groupBy("jurisdiction", "year").agg(
        F.count(F.lit(1)).alias("n_examples"),
        F.count(F.when(lab, 1)).alias("n_labeled"),
        *[F.count(F.when(lab & (F.col(c) == 1), 1)).alias(c) for c in ("affirmed", "reversed", "both")],
    )
    return g.withColumn(
        "reversal_rate",
        F.when(F.col("n_labeled") > 0, F.col("reversed") / F.col("n_labeled")),
    )
