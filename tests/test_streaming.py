"""Streaming jobs: a restart after a stop gives the same final table as one batch run."""

import os

from pyspark.sql import functions as F

from docketry.plans import crawl, labelling, linking
from docketry.session import read_table
from docketry.streaming import label_answers as LAS
from docketry.streaming import page_extraction as PES


def _append(df, folder, lo, hi, col):
    df.where((F.col(col) >= lo) & (F.col(col) < hi)).coalesce(1).write.mode("append").parquet(folder)


def test_label_answers_survive_a_restart(spark, tables, scratch):
    ans = read_table(spark, tables, "annotations")
    ids = sorted(r.answer_id for r in ans.select("answer_id").distinct().collect())
    cut1, cut2 = ids[len(ids) // 3], ids[2 * len(ids) // 3]
    src, table, ckpt = (os.path.join(scratch, x) for x in ("src", "table", "ckpt"))
    examples = linking.label_examples(spark, tables).select("example_id", "opinion_id").cache()
    _append(ans, src, -1, cut1, "answer_id")
    LAS.run_label_answers(spark, src, examples, table, ckpt)
    # Stop; more answers arrive, in two files; the job restarts from its checkpoint.
    _append(ans, src, cut1, cut2, "answer_id")
    _append(ans, src, cut2, ids[-1] + 1, "answer_id")
    LAS.run_label_answers(spark, src, examples, table, ckpt)
    got = sorted(map(tuple, LAS.current_labels(spark, table, examples).collect()))
    want = sorted(map(tuple, labelling.combined_labels(spark, tables)
                      .select("example_id", "affirmed", "reversed", "both", "labeled").collect()))
    assert got == want


def test_page_extraction_keeps_latest_successful_fetch(spark, tables, scratch):
    pages = read_table(spark, tables, "court_pages")
    # Newest ids first, so older fetches of a url arrive after newer ones.
    top = pages.agg(F.max("page_id")).first()[0]
    src, table, ckpt = (os.path.join(scratch, x) for x in ("src", "table", "ckpt"))
    _append(pages, src, top // 2, top + 1, "page_id")
    PES.run_page_extraction(spark, src, table, ckpt)
    _append(pages, src, 0, top // 2, "page_id")
    PES.run_page_extraction(spark, src, table, ckpt)
    got = sorted(map(tuple, PES.current_fields(spark, table).collect()))
    latest = crawl.latest_page_fetches(spark, tables).select("url", "page_id")
    want = crawl.extract_opinion_fields(spark, tables).join(latest, "url").select("url", "page_id", "opinion", "summary")
    assert got == sorted(map(tuple, want.collect()))
