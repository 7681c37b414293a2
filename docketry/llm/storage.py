"""Intermediate tables that outlive the executors that made them."""

from __future__ import annotations

from pyspark.sql import DataFrame

from docketry.session import work_dir


def stored(frame: DataFrame, name: str) -> DataFrame:
    """``frame`` written once to the session's shared folder and read back, which cuts its lineage."""
    path = work_dir(frame.sparkSession, name)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)
