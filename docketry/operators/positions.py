"""Dense 0-based positions without a single-task window.

An unpartitioned ``row_number()`` moves every row into one task, and
``monotonically_increasing_id`` leaves gaps.  Here the key columns are range
partitioned (so even one huge group spreads over many tasks), numbered inside
each partition, and shifted by the running total of the earlier partitions'
counts.  Only the key columns travel; the small table of per-partition counts
is the only thing that is combined in one place.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from docketry.session import checkpoint_root, stored


def dense_positions(
    df: DataFrame,
    order_cols: Sequence[str],
    group_cols: Sequence[str] = (),
    out: str = "pos",
    num_partitions: int | None = None,
    narrow: bool = False,
) -> DataFrame:
    """Add ``out``: the 0-based position of each row within its group.

    ``group_cols`` + ``order_cols`` must identify rows uniquely and be non-null.
    The result has every column of ``df`` plus ``out``.  ``df`` is read three
    times; with ``narrow``, for rows without long texts, it is stored first, so
    that the joins behind it run once.
    """
    if narrow:
        df = stored(df, "rows-to-number")
    keys = list(group_cols) + list(order_cols)
    spark = df.sparkSession
    n = num_partitions or max(int(spark.conf.get("spark.sql.shuffle.partitions")), 1)
    checkpoint_root(spark)
    part = F.spark_partition_id()
    ranged = (
        df.select(*keys)
        .repartitionByRange(n, *keys)
        .sortWithinPartitions(*keys)
        .withColumn("_part", part)
        .withColumn(
            "_local",
            F.monotonically_increasing_id() - F.shiftleft(part.cast("long"), 33),
        )
        # Reliable checkpoint: positions stay fixed even if tasks are retried.
        .checkpoint(eager=True)
    )
    stats = ranged.groupBy("_part", *group_cols).agg(
        F.min("_local").alias("_first"), F.count(F.lit(1)).alias("_n")
    )
    before = Window.partitionBy(*group_cols).orderBy("_part").rowsBetween(
        Window.unboundedPreceding, -1
    )
    stats = stats.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    numbered = ranged.join(stats, ["_part", *group_cols]).select(
        *keys, (F.col("_offset") + F.col("_local") - F.col("_first")).alias(out)
    )
    return df.join(numbered, keys)
