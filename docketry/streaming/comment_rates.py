"""Daily comment rates kept current while comments arrive as a stream.

Comments flow through the same projection, filter and parent join as the batch
report and are flagged by a scorer.  Each micro-batch writes the day and flags
of its comments; rates are taken over all of them when read, each id once.  So
a comment counts in its own day however late it arrives, and no state grows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from docketry.operators import select as S
from docketry.streaming.tables import read_current, upsert_batch

COMMENTS = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("link_id", T.StringType()),
        T.StructField("author", T.StringType()),
        T.StructField("body", T.StringType()),
        T.StructField("created_utc", T.LongType()),
        T.StructField("score", T.LongType()),
        T.StructField("author_flair_text", T.StringType()),
    ]
)


def run_daily_rates(
    spark: SparkSession,
    source_dir: str,
    submissions: DataFrame,
    flag: Callable[[DataFrame], DataFrame],
    table_dir: str,
    checkpoint_dir: str,
    files_per_trigger: int = 1,
) -> None:
    """Process every comment file now in ``source_dir`` and stop (restartable from its checkpoint).

    ``flag`` adds ``my_pos_label`` and ``my_neg_label`` to join_parents rows.
    """
    stream = spark.readStream.schema(COMMENTS).option("maxFilesPerTrigger", files_per_trigger).parquet(source_dir)
    projected = stream.select(
        "id", "body", "created_utc", "author_flair_text", "score", F.expr("substring(link_id, 4)").alias("link_id")
    )
    joined = S.join_parents(S.exclude_patterns(projected), submissions)
    day = F.date_from_unix_date(F.floor(F.col("created_utc") / 86400).cast("int"))
    q = (
        flag(joined)
        .select("id", day.alias("date"), "my_pos_label", "my_neg_label")
        .writeStream
        .foreachBatch(upsert_batch(table_dir))
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()


def current_rates(spark: SparkSession, table_dir: str) -> DataFrame:
    """``(date, percent_pos, percent_neg)`` over all comments so far, each id once, however late it came."""
    return (
        read_current(spark, table_dir, ["id"])
        .groupBy("date")
        .agg(F.avg("my_pos_label").alias("percent_pos"), F.avg("my_neg_label").alias("percent_neg"))
    )
