"""TF-IDF, k-means and classifier laws."""

import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F
from docketry.operators import reports as R
from docketry.operators import tfidf as TF
from docketry.plans import clustering as PC


def test_tfidf_golden(spark):
    docs = spark.createDataFrame([(0, "aa bb"), (1, "aa cc"), (2, "aa bb bb")], "opinion_id int, opinion string")
    vec, _ = TF.fit_tfidf(docs, stop_words=[])
    got = {(r.doc, r.term): r.weight for r in vec.collect()}
    want = {(0, "aa"): 0.613356, (0, "bb"): 0.789807, (1, "aa"): 0.508542, (1, "cc"): 0.861037,
            (2, "aa"): 0.361965, (2, "bb"): 0.932192}
    assert set(got) == set(want)
    for k, w in want.items():
        assert abs(got[k] - w) < 1e-6


def test_tfidf_terms_and_stop_words(spark):
    docs = spark.createDataFrame([(0, "The Court's ruling: a_b 42 x É1"), (1, "")], "opinion_id int, opinion string")
    counts = {r.term for r in TF.term_counts(docs, "opinion_id", "opinion").collect()}
    assert counts == {"court", "ruling", "a_b", "42", "é1"}
    assert len(TF.english_stop_words()) == 318


def test_training_vectors_have_unit_length(spark, tables):
    v = PC.fit_tfidf(spark, tables).groupBy("opinion_id").agg(F.sum(F.col("weight") ** 2).alias("n2"))
    assert v.where(F.abs(F.col("n2") - 1) > 1e-9).count() == 0
    t = PC.transform_tfidf(spark, tables).groupBy("opinion_id").agg(F.sum(F.col("weight") ** 2).alias("n2"))
    assert t.where(F.abs(F.col("n2") - 1) > 1e-9).count() == 0


def test_kmeans_laws(spark, tables, scratch):
    out = os.path.join(scratch, "clusters")
    pred = PC.cluster_opinions(spark, tables, out_dir=out).toPandas()
    docs, train_long, idf = PC.tfidf_model(spark, tables)
    from pyspark.ml import PipelineModel

    vocab = PipelineModel.load(os.path.join(out, "vectorizer")).stages[0].vocabulary
    from pyspark.ml.clustering import KMeansModel

    model = KMeansModel.load(os.path.join(out, "kmeans"))
    centers = np.array(model.clusterCenters())
    idx = {t: i for i, t in enumerate(vocab)}
    dense = {}
    for r in train_long.toPandas().itertuples():
        dense.setdefault(r.doc, np.zeros(len(idx)))[idx[r.term]] = r.weight
    train_ids = [r.opinion_id for r in docs.where("split = 'train'").select("opinion_id").collect()]
    X = np.array([dense.get(i, np.zeros(len(idx))) for i in train_ids])
    d2 = ((X[:, None, :] - centers[None, :, :]) ** 2).sum(axis=2)
    assign = d2.argmin(axis=1)
    assert set(assign) == {0, 1}
    for k in (0, 1):
        assert np.allclose(X[assign == k].mean(axis=0), centers[k], atol=1e-6)
    test_ids = set(r.opinion_id for r in docs.where("split = 'test'").collect())
    assert set(pred.opinion_id) == test_ids
    top = spark.read.parquet(os.path.join(out, "top_terms")).toPandas()
    assert set(top.cluster) == {0, 1} and top.groupby("cluster").size().max() <= 10


def test_thresholds_are_strict(spark):
    from docketry.operators import reports as R

    rows = spark.createDataFrame([("a", 0.2, 0.25), ("b", 0.21, 0.26)], "id string, p double, q double")
    others = {c: F.lit(None) for c in R.SCORED_COLUMNS if c != "id" and not c.startswith("my_")}
    flagged = R.apply_thresholds(rows.withColumns(others), F.col("p"), F.col("q"))
    assert {r.id: (r.my_pos_label, r.my_neg_label) for r in flagged.collect()} == {"a": (0, 0), "b": (1, 1)}


def test_polarity_job_reads_headerless_csv(spark, tables, scratch):
    from docketry.plans import forum
    from docketry.session import read_table
    from docketry.sources import files

    path = files.write_label_csv(read_table(spark, tables, "polarity_labels"), os.path.join(scratch, "csv"))
    a = forum.join_labels(spark, tables, labels_csv=path).count()
    assert a == forum.join_labels(spark, tables).count()


def test_tfidf_matches_brute_force(spark, tables):
    import re
    from collections import Counter

    docs = PC._split_docs(spark, tables).toPandas()
    train = docs[docs.split == "train"]
    stop = set(TF.english_stop_words())
    pattern = re.compile(r"(?u)\b\w\w+\b")
    counts = {o: Counter(t for t in pattern.findall(text.lower()) if t not in stop)
              for o, text in zip(train.opinion_id, train.opinion)}
    n = len(counts)
    df = Counter(t for c in counts.values() for t in c)
    want = {}
    for o, c in counts.items():
        w = {t: k * (math.log((1 + n) / (1 + df[t])) + 1) for t, k in c.items()}
        norm = math.sqrt(sum(v * v for v in w.values()))
        want.update({(o, t): v / norm for t, v in w.items()})
    got = {(r.opinion_id, r.term): r.weight for r in PC.fit_tfidf(spark, tables).collect()}
    assert set(got) == set(want)
    assert max(abs(got[k] - want[k]) for k in want) < 1e-9


def test_vector_model_equals_long_form_without_python(spark, tables):
    from docketry.operators import cluster as K

    docs, train_long, idf = PC.tfidf_model(spark, tables)
    model = K.tfidf_vector_model(idf)
    vocab = model.stages[0].vocabulary
    train = docs.where("split = 'train'")
    vecs = K.tfidf_vectors(train, model)
    plan = vecs._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    long = {(r.doc, r.term): r.weight for r in train_long.collect()}
    got = {}
    for r in vecs.collect():
        for i, v in zip(r.features.indices, r.features.values):
            got[(r.doc, vocab[i])] = v
    assert set(got) == set(long)
    assert max(abs(got[k] - long[k]) for k in long) < 1e-12


def test_probabilities_on_a_threshold_are_not_flagged(spark):
    rows = [("a", 0.0, 0), ("a", 0.29, 1), ("a", 1.0, 1), ("b", 0.5, 0)]
    curve = R.threshold_curve(spark.createDataFrame(rows, "label string, probability double, target int"))
    got = {(r.label, r.threshold_pct): tuple(r)[2:] for r in curve.collect()}
    assert got["a", 0] == (3, 2, 2, 2, 1.0, 1.0)
    assert got["a", 28][2] == 2 and got["a", 29][2] == 1
    assert got["a", 100] == (3, 2, 0, 0, None, 0.0)
    assert got["b", 49] == (1, 0, 1, 0, 0.0, None)
