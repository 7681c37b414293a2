"""Opinion fields of case pages kept current while crawl rows arrive as a stream.

Failed fetches are dropped before anything else, so they never replace or
remove a row.  Each micro-batch parses its pages (Arrow batches) and upserts
them; the table keeps, per url, the latest successful fetch by fetched_at and
then page_id, even when an older fetch arrives later.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from docketry.sources import pages as PG
from docketry.streaming.tables import read_current

COURT_PAGES = T.StructType(
    [
        T.StructField("page_id", T.LongType()),
        T.StructField("url", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("html", T.StringType()),
    ]
)


def _upsert_fields(path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        ok = PG.successful(batch)
        latest = ok.groupBy("url").agg(F.max_by("page_id", F.struct("fetched_at", "page_id")).alias("page_id"))
        pages = ok.join(latest, ["url", "page_id"])
        parsed = PG.read_pages(pages).select("page_id", "opinion", "summary")
        rows = pages.select("url", "page_id", "fetched_at").join(parsed, "page_id")
        rows.write.mode("overwrite").parquet(f"{path}/batch={batch_id}")

    return write


def run_page_extraction(
    spark: SparkSession, source_dir: str, table_dir: str, checkpoint_dir: str, files_per_trigger: int = 1
) -> None:
    """Process every crawl file now in ``source_dir`` and stop (restartable from its checkpoint)."""
    stream = spark.readStream.schema(COURT_PAGES).option("maxFilesPerTrigger", files_per_trigger).parquet(source_dir)
    q = (
        stream.writeStream.foreachBatch(_upsert_fields(table_dir))
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()


def current_fields(spark: SparkSession, table_dir: str) -> DataFrame:
    """``(url, page_id, opinion, summary)`` of each url's latest successful fetch."""
    cur = read_current(spark, table_dir, ["url"], F.struct("fetched_at", "page_id"))
    return cur.select("url", "page_id", "opinion", "summary")
