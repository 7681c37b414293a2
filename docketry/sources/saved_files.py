"""Corpus files as text in a table: the year lists they hold, and the files that are damaged."""

from __future__ import annotations

import json
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from docketry.sources.corpus import CASE

FIELDS = CASE.fieldNames()


def _not_json(constant: str) -> None:
    raise ValueError(f"{constant} is no JSON value")


def _field(record: dict, name: str) -> str | None:
    value = record.get(name)
    if value is None:
        return None
    if not isinstance(value, str):
        raise ValueError(f"{name} is no text")
    # An escaped half of a character pair can't be stored as UTF-8.
    return value.encode("utf-8", "replace").decode()


def year_lists(content: str | None) -> list[list[dict] | None] | None:
    """The year lists of one corpus file, or None if it is damaged.

    A sound file is one JSON list whose elements are null or lists of records, with texts, nulls or
    nothing in the fields of a case.
    """
    try:
        # Numbers only occur under keys that aren't read, however many digits they have.
        groups = json.loads(content or "", parse_constant=_not_json, parse_int=len)
        if not isinstance(groups, list):
            return None
        found: list[list[dict] | None] = []
        for group in groups:
            if group is not None and not (isinstance(group, list) and all(isinstance(r, dict) for r in group)):
                return None
            found.append(None if group is None else [{name: _field(r, name) for name in FIELDS} for r in group])
        return found
    except (ValueError, RecursionError):
        return None


def parse_saved_files(files: DataFrame) -> DataFrame:
    """One row per year list of the sound files, and one row per damaged file.

    ``files`` has ``file_id``, ``court_id``, ``saved_at`` and ``content``.  The result has the first
    three, ``damaged``, ``group_pos`` (the list's place in its file), ``records`` (null for a list
    stored as null) and ``content``, which only damaged files keep.
    """
    about = ["file_id", "court_id", "saved_at"]
    schema = T.StructType(
        [files.schema[c] for c in about]
        + [
            T.StructField("damaged", T.BooleanType()),
            T.StructField("group_pos", T.IntegerType()),
            T.StructField("records", T.ArrayType(CASE)),
            T.StructField("content", T.StringType()),
        ]
    )
    added_fields = list(to_arrow_schema(T.StructType(schema.fields[3:])))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                text = batch.column(3)[i].as_py()
                groups = year_lists(text)
                if groups is None:
                    rows = [(True, None, None, text)]
                else:
                    rows = [(False, at, group, None) for at, group in enumerate(groups)]
                if rows:
                    own = batch.select(range(3)).take(pa.array([i] * len(rows)))
                    added = [pa.array(c, f.type) for c, f in zip(zip(*rows, strict=True), added_fields, strict=True)]
                    yield pa.RecordBatch.from_arrays(
                        own.columns + added, schema=pa.schema([*own.schema, *added_fields])
                    )

    return files.select(*about, "content").mapInArrow(run, schema)


def null_years(parsed: DataFrame, courts: DataFrame) -> DataFrame:
    """The year lists stored as null: ``file_id``, ``court_id``, ``group_pos`` and the ``year`` they stand for."""
    missing = parsed.where(~F.col("damaged") & F.col("records").isNull())
    return missing.join(courts.select("court_id", "first_year"), "court_id", "left").select(
        "file_id", "court_id", "group_pos", (F.col("first_year") + F.col("group_pos")).alias("year")
    )


def current_records(parsed: DataFrame) -> DataFrame:
    """The best record of each court's case (url), its file, and how many sound files hold the case.

    Records with an opinion come before those of failed pages; then the latest saved file wins, by
    file_id among files saved at once, and within a file the last record.
    """
    records = parsed.where(~F.col("damaged")).select(
        "court_id", "file_id", "saved_at", "group_pos", F.posexplode("records").alias("item_pos", "record")
    )
    has_opinion = F.coalesce(F.col("record.opinion") != "", F.lit(False))
    rank = F.struct(has_opinion, "saved_at", "file_id", "group_pos", "item_pos")
    best = (
        records.where(F.col("record.url").isNotNull())
        .groupBy("court_id", F.col("record.url").alias("url"))
        .agg(
            F.max_by(F.struct("record", "file_id"), rank).alias("best"),
            F.count_distinct("file_id").alias("n_files"),
        )
    )
    texts = [F.col(f"best.record.{c}").alias(c) for c in ("title", "opinion", "summary")]
    return best.select("court_id", "url", *texts, F.col("best.file_id").alias("file_id"), "n_files")
