"""Keyed tables kept current by streaming jobs.

Each micro-batch appends the rows it changed under ``<table>/batch=<id>``.  A
replayed batch rewrites its own folder, so the sink is idempotent; the current
table is, per key, the row chosen by an ordering (by default the latest batch).
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from docketry.session import checkpoint_root


def upsert_batch(path: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function appending each batch's changed rows to ``path``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path}/batch={batch_id}")

    return write


def read_current(
    spark: SparkSession, path: str, keys: Sequence[str], order: Column | None = None
) -> DataFrame:
    """Per key, the row with the largest ``order`` (default: the latest batch)."""
    rows = spark.read.parquet(path)
    order = order if order is not None else F.col("batch")
    cols = [c for c in rows.columns if c not in keys]
    best = rows.groupBy(*keys).agg(F.max_by(F.struct(*cols), order).alias("_row"))
    return best.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in cols if c != "batch"])


def checkpoint_location(spark: SparkSession, name: str) -> str:
    """A checkpoint folder for a streaming job under the session's checkpoint root."""
    return f"{checkpoint_root(spark)}/streams/{name}"
