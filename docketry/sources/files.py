"""Plain file sources: JSON lines and headerless label CSV."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Headerless label rows: comment id, rater, date, polarity, all as text.
LABEL_CSV = T.StructType([T.StructField(f"_c{i}", T.StringType()) for i in range(4)])


def read_json_lines(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """One JSON object per line; with ``schema`` missing keys read as null and nothing is inferred."""
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.json(path)


#: Quotes inside a field are doubled, and edge spaces, which marks such as " 1" need, are kept.
_LABEL_CSV_OPTIONS = {
    "header": False,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def read_label_csv(spark: SparkSession, path: str, line_end: str = "\n") -> DataFrame:
    """Headerless CSV of polarity marks, read positionally as ``_c0`` to ``_c3`` strings.

    A field without anything is null and a quoted empty one is an empty string.  Fields may hold line
    breaks, so each file is read by one task.  Name ``line_end`` for files whose rows end otherwise.
    """
    # By default Spark reads both kinds of empty field as null; no field is equal to this null value.
    options = {**_LABEL_CSV_OPTIONS, "multiLine": True, "lineSep": line_end, "nullValue": "\0"}
    return spark.read.schema(LABEL_CSV).options(**options).csv(path)


def write_label_csv(df: DataFrame, path: str) -> str:
    """Write ``_c0`` to ``_c3`` as headerless CSV (the layout ``read_label_csv`` reads)."""
    df.select(*LABEL_CSV.fieldNames()).write.mode("errorifexists").options(**_LABEL_CSV_OPTIONS).csv(path)
    return path
