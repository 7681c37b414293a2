"""Example sets inside their envelope: ``{"examples": [record, ...]}``.

Records carry ``title``, ``url``, ``opinion``, ``summary`` and ``id``; labelled
records add ``affirmed``, ``reversed``, ``both`` and ``labeled``.  Absent
labels stay absent: null fields are left out of the written records, and a
declared schema reads missing keys back as null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from docketry.operators.positions import dense_positions
from docketry.sources.jsondoc import element_line, write_single_document

RECORD = T.StructType(
    [
        T.StructField("title", T.StringType()),
        T.StructField("url", T.StringType()),
        T.StructField("opinion", T.StringType()),
        T.StructField("summary", T.StringType()),
        T.StructField("id", T.LongType()),
        T.StructField("affirmed", T.IntegerType()),
        T.StructField("reversed", T.IntegerType()),
        T.StructField("both", T.IntegerType()),
        T.StructField("labeled", T.BooleanType()),
    ]
)
ENVELOPE = T.StructType([T.StructField("examples", T.ArrayType(RECORD))])
_LABELS = ("affirmed", "reversed", "both", "labeled")


def write_examples(
    df: DataFrame,
    path: str,
    order_col: str = "example_id",
    id_col: str = "example_id",
    dense: bool = False,
) -> str:
    """Write rows, in ``order_col`` order, as one envelope file under ``path``.

    ``dense`` says ``order_col`` already runs 0, 1, 2, ... (as example ids do);
    otherwise positions are computed first.
    """
    if dense:
        pos = df.withColumn("_pos", F.col(order_col))
    else:
        pos = dense_positions(df, [order_col], out="_pos")
    fields = [
        F.col(c) for c in ("title", "url", "opinion", "summary") if c in df.columns
    ] + [F.col(id_col).cast("long").alias("id")]
    fields += [F.col(c) for c in _LABELS if c in df.columns]
    rec = F.to_json(F.struct(*fields), {"ignoreNullFields": "true"})
    body = pos.select(F.lit(1).alias("_sect"), F.col("_pos"), element_line(rec, F.col("_pos") == 0).alias("line"))
    spark = df.sparkSession
    edges = spark.createDataFrame(
        [(0, 0, '{"examples": ['), (2, 0, "]}")], "_sect int, _pos long, line string"
    )
    return write_single_document(body.unionByName(edges), ["_sect", "_pos"], path)


def read_examples(spark: SparkSession, path: str) -> DataFrame:
    """One row per envelope element: ``pos``, ``example_id`` and the record fields; a damaged file is an error."""
    env = spark.read.schema(ENVELOPE).option("multiLine", True).option("mode", "FAILFAST").json(path)
    flat = env.select(F.posexplode("examples").alias("pos", "r"))
    return flat.select(
        F.col("pos").cast("long").alias("pos"),
        F.col("r.id").alias("example_id"),
        *[F.col(f"r.{c}").alias(c) for c in ("title", "url", "opinion", "summary") + _LABELS],
    )
