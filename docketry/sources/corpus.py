"""Court corpora as the scraper stores them, and per-year outputs.

The nested corpus of a court is one JSON value: a list of year lists of case
records ``{title, url, opinion, summary}``, years ascending from the court's
first year, an empty year as ``[]``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from docketry.operators.positions import dense_positions
from docketry.sources.jsondoc import element_line, write_documents_by

CASE = T.StructType(
    [
        T.StructField("title", T.StringType()),
        T.StructField("url", T.StringType()),
        T.StructField("opinion", T.StringType()),
        T.StructField("summary", T.StringType()),
    ]
)
NESTED = T.ArrayType(T.ArrayType(CASE))
_FIELDS = ("title", "url", "opinion", "summary")


def _year_span(opinions: DataFrame, courts: DataFrame) -> DataFrame:
    """(court_id, group_pos, year) for every year from first_year to the last year seen."""
    last = opinions.groupBy("court_id").agg(F.max("year").alias("_m"))
    c = courts.select("court_id", "first_year").join(last, "court_id", "left")
    c = c.withColumn("_last", F.max("_m").over(Window.partitionBy()))
    years = F.when(
        F.col("_last") >= F.col("first_year"), F.sequence(F.col("first_year"), F.col("_last"))
    ).otherwise(F.array().cast("array<int>"))
    return c.select("court_id", "first_year", F.posexplode(years).alias("group_pos", "year"))


def write_nested(
    records: DataFrame, groups: DataFrame, keys: DataFrame, key: str, order: str, path: str
) -> str:
    """One JSON file per row of ``keys``: its ``groups`` (``key, group_pos``) as lists of records.

    ``records`` hold ``key, group_pos, <order>`` and the case fields; a group
    without records is written as ``[]`` and a key without groups as ``[]``.
    """
    firsts = records.groupBy(key, "group_pos").agg(F.min(order).alias("_first"))
    rec = F.to_json(F.struct(*[F.col(c) for c in _FIELDS]))
    body = records.join(firsts, [key, "group_pos"]).select(
        key, "group_pos", F.lit(1).alias("_part"), F.col(order).cast("long").alias("_item"),
        element_line(rec, F.col(order) == F.col("_first")).alias("line"),
    )
    g = groups.select(key, "group_pos")
    zero = F.lit(0).cast("long").alias("_item")
    opens = g.select(key, "group_pos", F.lit(0).alias("_part"), zero,
                     F.when(F.col("group_pos") == 0, F.lit("[")).otherwise(F.lit(",[")).alias("line"))
    closes = g.select(key, "group_pos", F.lit(2).alias("_part"), zero, F.lit("]").alias("line"))
    keys = keys.select(key).distinct()
    edges = keys.select(key, F.lit(-1).alias("group_pos"), F.lit(0).alias("_part"), zero, F.lit("[").alias("line"))
    edges = edges.unionByName(
        keys.select(key, F.lit(2**31 - 1).alias("group_pos"), F.lit(0).alias("_part"), zero, F.lit("]").alias("line"))
    )
    lines = body.unionByName(opens).unionByName(closes).unionByName(edges)
    return write_documents_by(lines, key, ["group_pos", "_part", "_item"], path)


def write_nested_corpus(opinions: DataFrame, courts: DataFrame, path: str) -> str:
    """One JSON file per court (folder ``court_id=<id>``), records in opinion_id order."""
    span = _year_span(opinions, courts)
    records = opinions.join(span, ["court_id", "year"]).select(
        "court_id", "group_pos", "opinion_id", *_FIELDS
    )
    groups = span.select("court_id", "group_pos")
    return write_nested(records, groups, courts.select("court_id"), "court_id", "opinion_id", path)


def read_corpus_lines(spark: SparkSession, path: str) -> DataFrame:
    """The lines of files that ``write_nested_corpus`` wrote, with their places, however large a file is.

    Each of these lines holds one record or one bracket, so the parts of a file are read by different
    tasks: places are counted within a part and shifted by the counts of the parts before it.  Records
    have ``record`` (JSON), ``group_pos``, ``item_pos`` and ``seq``.  Every list also has a row without a
    record, with ``is_null`` for one stored as null; that of the file's outer list has ``group_pos`` -1.
    """
    raw = spark.read.text(path)
    court = F.col("court_id") if "court_id" in raw.columns else F.lit(None)
    starts = F.col("value").isin("[", ",[", "null", ",null")
    lines = raw.select(
        court.cast("int").alias("court_id"),
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.file_block_start").alias("_part"),
        F.monotonically_increasing_id().alias("_line"),
        starts.cast("long").alias("_lists"),
        (~starts & (F.col("value") != "]")).cast("long").alias("_records"),
        F.col("value").isin("null", ",null").alias("is_null"),
        F.when(~starts, F.ltrim(F.col("value"), F.lit(","))).alias("record"),
    ).where("_lists + _records > 0")
    part = ["_file", "_part"]
    so_far = Window.partitionBy(*part).orderBy("_line").rowsBetween(Window.unboundedPreceding, 0)
    is_list = F.col("_lists") == 1
    lines = lines.withColumn("_is_list", is_list).withColumns({c: F.sum(c).over(so_far) for c in ("_lists", "_records")})
    # Records before the latest list began.
    lines = lines.withColumn("_first", F.max(F.when(F.col("_is_list"), F.col("_records"))).over(so_far))
    earlier = Window.partitionBy("_file").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = lines.groupBy(*part).agg(*[F.max(c).alias(f"{c}_here") for c in ("_lists", "_records", "_first")])
    parts = parts.withColumns(
        {f"{c}_before": F.coalesce(F.sum(f"{c}_here").over(earlier), F.lit(0)) for c in ("_lists", "_records")}
    )
    first_before = F.max(F.col("_first_here") + F.col("_records_before")).over(earlier)
    parts = parts.select(*part, "_lists_before", "_records_before", first_before.alias("_first_before"))
    seq = F.col("_records_before") + F.col("_records") - 1
    first = F.greatest("_first_before", F.col("_records_before") + F.col("_first"))
    return lines.join(parts, part).select(
        "court_id",
        "_file",
        (F.col("_lists_before") + F.col("_lists") - 2).cast("int").alias("group_pos"),
        F.when(~F.col("_is_list"), seq - first).cast("int").alias("item_pos"),
        F.when(~F.col("_is_list"), seq).alias("seq"),
        "is_null",
        "record",
    )


def _case(record: str) -> Column:
    return F.from_json(record, CASE, {"mode": "FAILFAST"})


def records_of_lines(lines: DataFrame) -> DataFrame:
    """What ``flatten_nested_corpus`` gives, from ``read_corpus_lines``."""
    records = lines.where(F.col("record").isNotNull()).withColumn("r", _case("record"))
    return records.select("court_id", "group_pos", "item_pos", "seq", *[F.col(f"r.{c}").alias(c) for c in _FIELDS])


def year_lists_of_lines(lines: DataFrame) -> DataFrame:
    """What ``parse_nested_corpus`` gives, from ``read_corpus_lines``: records are parsed before they meet."""
    item = F.when(F.col("record").isNotNull(), F.struct("item_pos", _case("record").alias("r")))
    lists = lines.groupBy("court_id", "_file", "group_pos").agg(
        F.max("is_null").alias("is_null"), F.sort_array(F.collect_list(item)).alias("items")
    )
    records = F.when(~F.col("is_null"), F.transform("items", lambda i: i.r))
    group = F.when(F.col("group_pos") >= 0, F.struct("group_pos", records.alias("records")))
    files = lists.groupBy("court_id", "_file").agg(F.sort_array(F.collect_list(group)).alias("groups"))
    return files.select("court_id", F.transform("groups", lambda g: g.records).cast(NESTED).alias("years"))


def parse_nested_corpus(spark: SparkSession, path: str) -> DataFrame:
    """``(court_id, years)`` per stored file; ``court_id`` comes from the folder name.

    Files may have any layout, so each is read whole; see ``read_corpus_lines`` for large ones.
    """
    raw = spark.read.text(path, wholetext=True)
    cid = F.col("court_id").cast("int") if "court_id" in raw.columns else F.lit(None).cast("int")
    return raw.select(cid.alias("court_id"), F.from_json("value", NESTED, {"mode": "FAILFAST"}).alias("years"))


def null_year_groups(parsed: DataFrame) -> DataFrame:
    """Year lists stored as null: ``(court_id, group_pos)``; reported instead of failing."""
    g = parsed.select("court_id", F.posexplode("years").alias("group_pos", "recs"))
    return g.where(F.col("recs").isNull()).select("court_id", "group_pos")


def flatten_nested_corpus(parsed: DataFrame) -> DataFrame:
    """One row per record: ``court_id, group_pos, item_pos, seq`` and the fields; null years skipped."""
    sizes = F.transform("years", lambda y: F.coalesce(F.size(y), F.lit(0)))
    g = parsed.select("court_id", sizes.alias("_sizes"), F.posexplode("years").alias("group_pos", "recs"))
    g = g.withColumn(
        "_offset",
        F.aggregate(F.slice("_sizes", 1, F.col("group_pos")), F.lit(0).cast("long"), lambda a, b: a + b),
    ).drop("_sizes")
    r = g.select("court_id", "group_pos", "_offset", F.posexplode("recs").alias("item_pos", "r"))
    return r.select(
        "court_id",
        F.col("group_pos").cast("int").alias("group_pos"),
        F.col("item_pos").cast("int").alias("item_pos"),
        (F.col("_offset") + F.col("item_pos")).cast("long").alias("seq"),
        *[F.col(f"r.{c}").alias(c) for c in _FIELDS],
    )


def read_nested_corpus(spark: SparkSession, path: str) -> DataFrame:
    return flatten_nested_corpus(parse_nested_corpus(spark, path))


def write_by_year(opinions: DataFrame, path: str) -> str:
    """One Parquet folder per (court, year), named by the year, records with ``item_pos``.

    Reading ``<path>/court_id=<c>/year=<y>`` or filtering on ``year`` prunes
    to that year's files.
    """
    pos = dense_positions(
        opinions.select("opinion_id", "court_id", "year", *_FIELDS),
        ["opinion_id"], group_cols=["court_id", "year"], out="item_pos",
    ).withColumn("item_pos", F.col("item_pos").cast("int"))
    # Range partitioning spreads one large (court, year) over several tasks,
    # each writing its own file into that year's folder.
    (
        pos.repartitionByRange("court_id", "year", "item_pos")
        .sortWithinPartitions("court_id", "year", "item_pos")
        .select("court_id", "year", "item_pos", *_FIELDS)
        .write.mode("errorifexists")
        .partitionBy("court_id", "year")
        .parquet(path)
    )
    return path


def read_by_year(spark: SparkSession, path: str, year: int | None = None) -> DataFrame:
    df = spark.read.parquet(path)
    if year is not None:
        df = df.where(F.col("year") == year)
    return df.select("court_id", "year", "item_pos", *_FIELDS)
