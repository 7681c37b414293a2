"""Main text under ordinary class names, broken markup in linear time, and bounded training samples (all pages made up)."""

import random
import time
import zlib

import pyarrow as pa
import pytest

from docketry.llm import pages, queries, toxicity

DRAW = random.Random(9)


def prose(n):
    return " ".join("".join(DRAW.choices("aeiounrstlm", k=DRAW.randint(2, 9))) for _ in range(n)) + "."


ARTICLE = [prose(60), prose(50)]
BODY = "".join(f"<p>{p}</p>" for p in ARTICLE)
MENU = "<nav><ul><li><a href='/'>Home</a></li><li><a href='/x'>News</a></li></ul></nav>"


@pytest.fixture(scope="module")
def extractor():
    return pages.TextExtractor([])


@pytest.mark.parametrize(
    "page",
    [
        f"<html><body class='single-post no-sidebar'>{MENU}<article>{BODY}</article></body></html>",
        f"<html><body>{MENU}<article class='post comments-open'>{BODY}</article></body></html>",
        f"<html><body>{MENU}<div class='page-with-sidebar'><article>{BODY}</article></div></body></html>",
        f"<html><body class='sidebar'>{MENU}<main id='search'><article>{BODY}</article></main></body></html>",
        f"<html><body>{MENU}<article>{BODY}<div class='site-footer comments'><p>{prose(30)}</p></div></article></body></html>",
    ],
)
def test_articles_stay_whatever_their_surroundings_are_called(extractor, page):
    assert extractor(pa.array([page])) == [[" ".join(ARTICLE)]]


@pytest.mark.parametrize("broken", ["<script ", "<a \"", "<a '\"", "<!-- ", "</p", "<script>", "<p \"x\" ", "< ", "<title></title "])
def test_broken_markup_takes_linear_time(broken):
    source = f"<article>{BODY}</article>" + broken * (1_000_000 // len(broken))
    start = time.process_time()
    found = list(pages.markup(source))
    assert time.process_time() - start < 5
    assert found[0][3] == "article"


def test_copies_do_not_enlarge_a_sample(spark):
    copies = spark.range(40_000).selectExpr("cast(null as string) as text")
    others = spark.range(20_000).selectExpr("concat('text ', id) as text")
    _, first = toxicity._sampled_features(copies.union(others), "text", 9_000)
    assert 8_000 < len(first) < 10_000


def test_texts_of_toxic_documents_are_not_shuffled(spark, tmp_path, monkeypatch):
    # Words and labels are made up for this test.
    documents = spark.range(40).selectExpr("id as doc_id", "concat('word ', id) as text")
    documents.write.parquet(str(tmp_path / "documents.parquet"))
    documents.selectExpr("doc_id", "cast(doc_id % 2 as int) as toxic").write.parquet(str(tmp_path / "labels.parquet"))
    seen, fit = [], toxicity.fit_toxicity
    monkeypatch.setattr(toxicity, "fit_toxicity", lambda toxic, *rest: seen.append(toxic) or fit(toxic, *rest))
    monkeypatch.setattr(toxicity, "POSITIVES", 1_000)
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        queries.document_toxicity(spark, str(tmp_path))
        plan = seen[0]._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert "text:string" in plan and "Exchange" not in plan.split("text:string")[0]
    kept = {i for i in range(1, 40, 2) if zlib.crc32(str(i).encode()) % 4 != 2}
    assert {r.doc_id for r in seen[0].collect()} == kept
