"""Stored crawl pages: choosing each url's page and reading it in Arrow batches.

A fetch is successful when its status is 200 and its html is not null; the
page that stands for a url is its latest successful fetch (``fetched_at``,
then the larger ``page_id``).  Failed fetches never lend text to another page.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from docketry.functions import html as H

# The page reader runs in Python workers.  Shipping these two modules with the
# task (instead of by import name) means executors need no copy of the package.
cloudpickle.register_pickle_by_value(H)
cloudpickle.register_pickle_by_value(sys.modules[__name__])

PARSED = T.StructType(
    [
        T.StructField("url", T.StringType()),
        T.StructField("page_id", T.LongType()),
        T.StructField(
            "index_links",
            T.ArrayType(T.StructType([T.StructField("href", T.StringType()), T.StructField("text", T.StringType())])),
        ),
        T.StructField(
            "case_links",
            T.ArrayType(T.StructType([T.StructField("title", T.StringType()), T.StructField("href", T.StringType())])),
        ),
        T.StructField("next_href", T.StringType()),
        T.StructField("opinion", T.StringType()),
        T.StructField("summary", T.StringType()),
    ]
)
_ARROW = pa.schema(
    [
        pa.field("url", pa.string()),
        pa.field("page_id", pa.int64()),
        pa.field("index_links", pa.list_(pa.struct([("href", pa.string()), ("text", pa.string())]))),
        pa.field("case_links", pa.list_(pa.struct([("title", pa.string()), ("href", pa.string())]))),
        pa.field("next_href", pa.string()),
        pa.field("opinion", pa.string()),
        pa.field("summary", pa.string()),
    ]
)


def successful(pages: DataFrame) -> DataFrame:
    return pages.where((F.col("status") == 200) & F.col("html").isNotNull())


def latest_page_fetches(pages: DataFrame) -> DataFrame:
    """Per url with a successful fetch: its latest successful fetch and the count of all fetches."""
    order = F.struct("fetched_at", "page_id")
    ok = F.when((F.col("status") == 200) & F.col("html").isNotNull(), order)
    g = pages.groupBy("url").agg(F.max(ok).alias("_best"), F.count(F.lit(1)).alias("n_fetches"))
    return g.where(F.col("_best").isNotNull()).select(
        "url", F.col("_best.page_id").alias("page_id"), F.col("_best.fetched_at").alias("fetched_at"), "n_fetches"
    )


def _read_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        urls = batch.column("url").to_pylist()
        ids = batch.column("page_id").to_pylist()
        htmls = batch.column("html").to_pylist()
        rows = {k: [] for k in _ARROW.names}
        for url, pid, html in zip(urls, ids, htmls):
            got = H.read_page(html or "")
            rows["url"].append(url)
            rows["page_id"].append(pid)
            for k in ("index_links", "case_links", "next_href", "opinion", "summary"):
                rows[k].append(got[k])
        yield pa.RecordBatch.from_pydict(rows, schema=_ARROW)


def read_pages(pages: DataFrame) -> DataFrame:
    """Parse successful fetches once: links, next link, opinion and summary per page."""
    return successful(pages).select("url", "page_id", "html").mapInArrow(_read_batches, PARSED)


def read_latest_pages(pages: DataFrame) -> DataFrame:
    """``read_pages`` for the page that stands for each url.

    Pages are parsed where they were read, so only what they hold meets the choice of fetches, not the html.
    """
    return read_pages(pages).join(latest_page_fetches(pages).select("page_id"), "page_id", "left_semi").select(*_ARROW.names)
