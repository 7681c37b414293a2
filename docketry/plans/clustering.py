"""Clustering jobs over supreme-court opinions.

Every tenth supreme opinion in corpus order is held out.  TF-IDF is learned
from the rest, two centroids are fitted by k-means, each centroid is named by
its ten heaviest terms, and the held-out opinions get their nearest centroid.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docketry.operators import cluster as K
from docketry.operators import linking as L
from docketry.operators import select as S
from docketry.operators import tfidf as TF
from docketry.session import read_table, spread, stored, work_dir


def supreme_opinions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.uppers(spread(read_table(spark, tables_dir, "opinions")), read_table(spark, tables_dir, "courts"))


def split_every_nth(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """Supreme opinions numbered in opinion_id order; every n-th from the first is ``test``."""
    up = supreme_opinions(spark, tables_dir).select("opinion_id")
    return S.split_every_nth(up, "opinion_id", n).select("opinion_id", "seq", "split")


def _split_docs(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    up = supreme_opinions(spark, tables_dir).select("opinion_id", "jurisdiction", "opinion")
    return up.join(split_every_nth(spark, tables_dir, n), "opinion_id")


def tfidf_model(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """``(split docs, training vectors, idf)``; docs and idf are stored for reuse."""
    docs = stored(_split_docs(spark, tables_dir), "split-opinions")
    vectors, idf = TF.fit_tfidf(docs.where(F.col("split") == "train"))
    return docs, vectors, stored(idf, "term-weights")


def fit_tfidf(spark: SparkSession, tables_dir: str) -> DataFrame:
    _, vectors, _ = tfidf_model(spark, tables_dir)
    return vectors.select(F.col("doc").alias("opinion_id"), "term", "weight")


def transform_tfidf(spark: SparkSession, tables_dir: str) -> DataFrame:
    docs, _, idf = tfidf_model(spark, tables_dir)
    test = TF.transform_tfidf(docs.where(F.col("split") == "test"), idf)
    return test.select(F.col("doc").alias("opinion_id"), "term", "weight")


def cluster_opinions(
    spark: SparkSession, tables_dir: str, k: int = 2, seed: int = 0, max_iter: int = 300,
    out_dir: str | None = None,
) -> DataFrame:
    """Fit k-means on training TF-IDF vectors, save the model, top terms and idf, assign held-out opinions."""
    out_dir = out_dir or work_dir(spark, "clusters")
    docs, train_long, idf = tfidf_model(spark, tables_dir)
    train_long = stored(train_long, "training-vectors")
    vec_model = K.tfidf_vector_model(idf)
    train_vec = stored(K.tfidf_vectors(docs.where(F.col("split") == "train"), vec_model), "cluster-input")
    model = K.fit_clusters(train_vec, k=k, max_iter=max_iter, seed=seed)
    model.write().overwrite().save(f"{out_dir}/kmeans")
    vec_model.write().overwrite().save(f"{out_dir}/vectorizer")
    idf.write.mode("errorifexists").parquet(f"{out_dir}/idf")
    assignment = model.transform(train_vec).select("doc", "cluster")
    centroids = K.member_centroids(train_long, assignment)
    K.top_terms(centroids, 10).write.mode("errorifexists").parquet(f"{out_dir}/top_terms")
    test_vec = K.tfidf_vectors(docs.where(F.col("split") == "test"), vec_model)
    return model.transform(test_vec).select(
        F.col("doc").alias("opinion_id"), F.col("cluster").cast("int").alias("cluster")
    )


# Expected-result SQL (DuckDB) for split_every_nth.
SUPREME_SPLIT_SQL = """
SELECT opinion_id, seq, CASE WHEN seq % 10 = 0 THEN 'test' ELSE 'train' END AS split
FROM (
  SELECT o.opinion_id, row_number() OVER (ORDER BY o.opinion_id) - 1 AS seq
  FROM opinions o JOIN courts c USING (court_id) WHERE c.level = 'supreme'
)
"""
