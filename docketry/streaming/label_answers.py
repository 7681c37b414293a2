"""Combined outcome labels kept current while annotation answers arrive as a stream.

Per example the state holds each annotator's first valid answer by attempt,
then answered_at, then answer_id.  The minimum does not care about arrival
order or repeats, so a late answer with a lower attempt still wins and a
repeated row changes nothing.  Each micro-batch upserts the combined labels
(primary first, gaps from the secondary) of the examples it changed.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from docketry.operators import labels as LB
from docketry.streaming.tables import read_current, upsert_batch

ANNOTATIONS = T.StructType(
    [
        T.StructField("answer_id", T.LongType()),
        T.StructField("annotator", T.StringType()),
        T.StructField("opinion_id", T.LongType()),
        T.StructField("attempt", T.IntegerType()),
        T.StructField("code", T.StringType()),
        T.StructField("answered_at", T.TimestampType()),
    ]
)


def _flags(code) -> dict:
    out = {f: F.when(code.isNotNull(), (code == c).cast("int")) for c, f in LB.CLASS_OF_CODE.items()}
    out["labeled"] = F.when(code.isNotNull(), F.lit(True))
    return out


def combined_label_updates(
    answers: DataFrame, examples: DataFrame, annotators: tuple[str, str] = ("reviewer_a", "reviewer_b")
) -> DataFrame:
    """Streaming ``(example_id, affirmed, reversed, both, labeled)`` for every example an answer changed.

    The state keeps, per example, each annotator's best valid answer as a
    conditional minimum; the primary's answer wins and the secondary's fills
    the gap, so each update row is already the example's combined label.
    """
    valid = answers.where(F.col("code").isin(*LB.VALID_CODES) & F.col("annotator").isin(*annotators))
    placed = valid.join(examples.select("example_id", "opinion_id"), "opinion_id")
    order = F.struct("attempt", "answered_at", "answer_id", "code")
    best = placed.groupBy("example_id").agg(
        *[F.min(F.when(F.col("annotator") == who, order)).alias(f"_best{i}") for i, who in enumerate(annotators)]
    )
    code = F.coalesce(F.col("_best0.code"), F.col("_best1.code"))
    return best.select("example_id", *[v.alias(k) for k, v in _flags(code).items()])


def run_label_answers(
    spark: SparkSession,
    source_dir: str,
    examples: DataFrame,
    table_dir: str,
    checkpoint_dir: str,
    annotators: tuple[str, str] = ("reviewer_a", "reviewer_b"),
    files_per_trigger: int = 1,
) -> None:
    """Process every answer file now in ``source_dir``; ``examples`` is ``(example_id, opinion_id)``.

    Each micro-batch upserts the combined labels it changed into ``table_dir``.
    """
    stream = spark.readStream.schema(ANNOTATIONS).option("maxFilesPerTrigger", files_per_trigger).parquet(source_dir)
    q = (
        combined_label_updates(stream, examples, annotators)
        .writeStream.outputMode("update")
        .foreachBatch(upsert_batch(table_dir))
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()


def current_labels(spark: SparkSession, table_dir: str, examples: DataFrame) -> DataFrame:
    """``(example_id, affirmed, reversed, both, labeled)`` for every example; untouched ones unlabelled."""
    ex = examples.select("example_id")
    try:
        labels = read_current(spark, table_dir, ["example_id"])
    except AnalysisException:
        return ex.select("example_id", *[F.lit(None).cast(t).alias(c) for c, t in
                                         zip(LB.LABEL_FIELDS, ("int", "int", "int", "boolean"))])
    return ex.join(labels, "example_id", "left").select("example_id", *LB.LABEL_FIELDS)
