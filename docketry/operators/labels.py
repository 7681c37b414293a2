"""Outcome labels: annotators' answers, labelling queues and the label merge.

An example's labels are ``affirmed``, ``reversed`` and ``both`` (one-hot 0/1)
and ``labeled``; all four are null until the example is labelled, and they
always move together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docketry.operators.positions import dense_positions

VALID_CODES = ("a", "r", "b")
FLAGS = ("affirmed", "reversed", "both")
LABEL_FIELDS = FLAGS + ("labeled",)
CLASS_OF_CODE = {"a": "affirmed", "r": "reversed", "b": "both"}


def first_valid_answers(answers: DataFrame, annotator: str) -> DataFrame:
    """Per opinion, the first valid code by attempt, then answered_at, then answer_id."""
    valid = answers.where((F.col("annotator") == annotator) & F.col("code").isin(*VALID_CODES))
    order = F.struct("attempt", "answered_at", "answer_id")
    return valid.groupBy("opinion_id").agg(F.min_by("code", order).alias("code"))


def _flags_from_code(code) -> dict:
    out = {f: F.when(code.isNotNull(), (code == c).cast("int")) for c, f in CLASS_OF_CODE.items()}
    out["labeled"] = F.when(code.isNotNull(), F.lit(True))
    return out


def apply_annotations(
    examples: DataFrame,
    answers: DataFrame,
    annotator: str,
    stored: DataFrame | None = None,
) -> DataFrame:
    """Label examples (``example_id, opinion_id, ...``) from one annotator's answers.

    Labels already in ``stored`` (``example_id`` + the four fields) are kept, so a
    rerun after a stop only labels the rest and a second run changes nothing.
    """
    best = first_valid_answers(answers, annotator)
    base = examples.drop(*[c for c in LABEL_FIELDS if c in examples.columns])
    out = base.join(best, "opinion_id", "left")
    flags = _flags_from_code(F.col("code"))
    if stored is not None:
        st = stored.where(F.col("labeled").isNotNull()).select(
            "example_id", *[F.col(c).alias(f"_st_{c}") for c in LABEL_FIELDS]
        )
        out = out.join(st, "example_id", "left")
        had = F.col("_st_labeled").isNotNull()
        flags = {c: F.when(had, F.col(f"_st_{c}")).otherwise(v) for c, v in flags.items()}
        out = out.withColumns(flags).drop(*[f"_st_{c}" for c in LABEL_FIELDS])
    else:
        out = out.withColumns(flags)
    return out.drop("code")


def label_queue(labelled: DataFrame, reverse: bool = False) -> DataFrame:
    """Unlabelled examples in the order a session offers them, with ``queue_pos``.

    All columns are stored for the numbering, so leave out the opinions' texts.
    """
    todo = labelled.where(F.col("labeled").isNull())
    order = "_order"
    todo = todo.withColumn(order, -F.col("example_id") if reverse else F.col("example_id"))
    return dense_positions(todo, [order], out="queue_pos", narrow=True).drop(order)


def merge_labels(primary: DataFrame, secondary: DataFrame, order_col: str = "example_id") -> DataFrame:
    """Fill unlabelled primary rows from the secondary's labels for the same example.

    The primary always wins; ids found only in the secondary are ignored; when
    the secondary repeats an id, its last labelled row (by ``order_col``) wins.
    All four label fields are copied together.
    """
    fields = F.struct(*LABEL_FIELDS)
    sec = (
        secondary.where(F.col("labeled").isNotNull())
        .groupBy("example_id")
        .agg(F.max_by(fields, F.col(order_col)).alias("_sec"))
    )
    out = primary.join(sec, "example_id", "left")
    fill = F.col("labeled").isNull() & F.col("_sec").isNotNull()
    return out.withColumns(
        {c: F.when(fill, F.col(f"_sec.{c}")).otherwise(F.col(c)) for c in LABEL_FIELDS}
    ).drop("_sec")


def missing_labels(df: DataFrame) -> DataFrame:
    """Rows still lacking an outcome flag."""
    cond = F.lit(False)
    for c in LABEL_FIELDS:
        cond = cond | F.col(c).isNull()
    return df.where(cond)


def label_totals(df: DataFrame) -> DataFrame:
    """Totals of the three classes over labelled rows; 0 when there are none."""
    done = df.where(F.col("labeled").isNotNull())
    return done.agg(*[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in FLAGS])


def label_class(df: DataFrame, out: str = "label") -> DataFrame:
    """The class name whose flag is 1, or null."""
    c = F.when(F.col("affirmed") == 1, "affirmed").when(F.col("reversed") == 1, "reversed").when(
        F.col("both") == 1, "both"
    )
    return df.withColumn(out, c)


def annotator_conflicts(primary: DataFrame, secondary: DataFrame) -> DataFrame:
    """Examples labelled by both annotators with different classes."""
    p = label_class(primary, "primary_label").select("example_id", "primary_label")
    s = label_class(secondary, "secondary_label").select("example_id", "secondary_label")
    return p.join(s, "example_id").where(
        F.col("primary_label").isNotNull()
        & F.col("secondary_label").isNotNull()
        & (F.col("primary_label") != F.col("secondary_label"))
    )


def binarize_labels(df: DataFrame, col: str = "_c3", id_col: str = "_c0") -> DataFrame:
    """``polarity`` (integer text, else null) and its 0/1 targets ``pos`` and ``neg``."""
    t = F.trim(F.col(col))
    pol = F.when(t.rlike(r"^[+-]?[0-9]+$"), t.try_cast("int"))
    return df.select(
        F.col(id_col).alias("id"),
        pol.alias("polarity"),
    ).withColumns(
        {
            "pos": F.coalesce((F.col("polarity") == 1).cast("int"), F.lit(0)),
            "neg": F.coalesce((F.col("polarity") == -1).cast("int"), F.lit(0)),
        }
    )


def annotation_progress(answers: DataFrame) -> DataFrame:
    """Per annotator: answers, invalid keystrokes, opinions labelled, first and last time."""
    a = answers.distinct()
    valid = F.col("code").isin(*VALID_CODES)
    return a.groupBy("annotator").agg(
        F.count(F.lit(1)).alias("n_answers"),
        F.count(F.when(~F.coalesce(valid, F.lit(False)), 1)).alias("n_invalid"),
        F.count_distinct(F.when(valid, F.col("opinion_id"))).alias("n_opinions"),
        F.min("answered_at").alias("first_at"),
        F.max("answered_at").alias("last_at"),
    )
