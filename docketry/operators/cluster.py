"""k-means clustering of long-form TF-IDF vectors, top terms and nearest centroids.

MLlib vectors come from an all-JVM model (vocabulary counts, idf weights, L2
scaling) equal to the long-form weights.  Fitted centroids are recomputed as
the mean of their members in long form, so reading them never goes through
the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import CountVectorizerModel, ElementwiseProduct, Normalizer
from pyspark.ml.linalg import Vectors
from pyspark.mllib.common import _py2java
from pyspark.mllib.linalg import Vectors as OldVectors
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from docketry.operators import tfidf as TF
from docketry.operators.logistic import BLOCK_TERMS
from docketry.session import stored


def tfidf_vector_model(idf: DataFrame, terms_col: str = "_terms", out: str = "features") -> PipelineModel:
    """An MLlib model giving the same unit TF-IDF vectors as the long form.

    Counts over the training vocabulary (terms in code-point order), times each
    term's idf, scaled to length 1.  The vocabulary and idf become part of the
    model, as large as the k-means centers built over them.
    """
    rows = idf.orderBy("term").collect()
    counts = CountVectorizerModel.from_vocabulary([r.term for r in rows], inputCol=terms_col, outputCol="_counts")
    weigh = ElementwiseProduct(scalingVec=Vectors.dense([float(r.idf) for r in rows]),
                               inputCol="_counts", outputCol="_weighted")
    return PipelineModel(stages=[counts, weigh, Normalizer(p=2.0, inputCol="_weighted", outputCol=out)])


def tfidf_vectors(
    docs: DataFrame, model: PipelineModel, id_col: str = "opinion_id", text_col: str = "opinion",
    stop_words: Sequence[str] | None = None,
) -> DataFrame:
    """``(doc, features)``: every document's vector; one without known terms is the zero vector."""
    stop = TF.english_stop_words() if stop_words is None else tuple(stop_words)
    terms = F.regexp_extract_all(F.lower(F.coalesce(F.col(text_col), F.lit(""))), F.lit(TF.TERM_PATTERN), 0)
    if stop:
        terms = F.filter(terms, lambda t: ~t.isin(*stop))
    out = model.transform(docs.select(F.col(id_col).alias("doc"), terms.alias("_terms")))
    return out.select("doc", "features")


#: Rows that stand among the terms of a step: documents of each cluster, and documents that changed theirs.
SIZES, MOVED = -1, -2


def _step(docs: DataFrame, routes: DataFrame, centers: DataFrame, norms: np.ndarray) -> DataFrame:
    """``(term, sums)``: the summed weights of each cluster's documents, each in the cluster of its nearest center.

    ``centers`` and ``norms`` hold the last centers after the present ones, to see which documents move.
    """
    k = len(norms) // 2

    def assign(block: pa.Table, terms: pa.Table) -> pa.Table:
        names = terms.column("term").to_numpy()
        order = np.argsort(names)
        names, center = names[order], terms.column("center").combine_chunks().flatten().to_numpy().reshape(-1, 2 * k)[order]
        held, weights = (block.column(c).combine_chunks() for c in ("held", "weights"))
        row = np.repeat(np.arange(block.num_rows), pc.list_value_length(held).to_numpy())
        at, weights = np.searchsorted(names, held.flatten().to_numpy()), weights.flatten().to_numpy()
        dots = [np.bincount(row, weights * center[at, c], minlength=block.num_rows) for c in range(2 * k)]
        far = norms - 2 * np.stack(dots, axis=1)
        found, before = far[:, :k].argmin(axis=1), far[:, k:].argmin(axis=1)
        sums = np.bincount(at * k + found[row], weights, minlength=len(names) * k).reshape(-1, k)
        moved = np.full(k, float((found != before).sum()))
        rows = np.concatenate([sums, [np.bincount(found, minlength=k), moved]])
        return pa.table({"term": np.concatenate([names, [SIZES, MOVED]]).astype(np.int32), "sums": list(rows)})

    # Merged, not broadcast: centers are as long as the vocabulary.
    parts = routes.join(centers.hint("merge"), "term").groupBy("block")
    sums = docs.groupBy("block").cogroup(parts).applyInArrow(assign, "term int, sums array<double>")
    return stored(sums.groupBy("term").agg(F.array(*[F.sum(F.col("sums")[c]) for c in range(k)]).alias("sums")), "cluster-sums")


def fit_clusters(vectors: DataFrame, k: int = 2, max_iter: int = 300, seed: int = 0) -> KMeansModel:
    """Euclidean k-means (MLlib's parallel k-means++ start), run until no document changes its cluster.

    Sums over the documents of a cluster are as long as the vocabulary, so they stay in tables while the
    centers move.  Only the first and the final centers are gathered; the final ones are the model.
    """
    spark = vectors.sparkSession
    km = KMeans(k=k, maxIter=0, tol=0.0, seed=seed, featuresCol="features", predictionCol="cluster")
    start = km.fit(vectors)
    final = np.array(start.clusterCenters()).T
    size, k = final.shape
    entries = F.unwrap_udt("features")
    docs = vectors.select(entries["indices"].alias("held"), entries["values"].alias("weights"))
    blocks = 1 + docs.agg(F.coalesce(F.sum(F.size("held")), F.lit(0))).first()[0] // BLOCK_TERMS
    docs = stored(docs.repartition(blocks).withColumn("block", F.spark_partition_id()), "cluster-blocks")
    # Kept by block, so that only centers travel from step to step.
    docs = docs.repartition(blocks, "block").persist(StorageLevel.MEMORY_AND_DISK)
    routes = stored(docs.select("block", F.explode("held").alias("term")).distinct(), "block-terms")
    centers = spark.createDataFrame(pa.table({"term": np.arange(size, dtype=np.int32), "center": list(np.hstack([final, final]))}))
    norms = np.tile((final**2).sum(axis=0), 2)
    for i in range(max_iter):
        sums = _step(docs, routes, centers, norms)
        tally = {r.term: r.sums for r in sums.where(F.col("term") < 0).collect()}
        if i and not tally[MOVED][0]:
            break
        # A cluster that lost all its documents keeps its center.
        means = [F.col("sums")[c] / n if n else F.col("center")[c] for c, n in enumerate(tally[SIZES])]
        centers = stored(
            sums.join(centers.hint("merge"), "term").select("term", F.array(*means, *[F.col("center")[c] for c in range(k)]).alias("center")),
            "centers",
        )
        squares = centers.agg(*[F.sum(F.col("center")[c] ** 2) for c in range(k)]).first()
        norms = np.concatenate([[x or 0.0 for x in squares], norms[:k]])
    docs.unpersist()
    found = centers.toArrow()
    final[found["term"].to_numpy()] = found["center"].combine_chunks().flatten().to_numpy().reshape(-1, 2 * k)[:, :k]
    points = [_py2java(spark.sparkContext, OldVectors.dense(c)) for c in final.T]
    inner = KMeansModel._new_java_obj("org.apache.spark.mllib.clustering.KMeansModel", points)
    model = KMeansModel._create_from_java_class("org.apache.spark.ml.clustering.KMeansModel", km.uid, inner)
    return km.copy({km.maxIter: max_iter})._copyValues(model)


def member_centroids(long: DataFrame, assignment: DataFrame) -> DataFrame:
    """``(cluster, term, weight)``: each cluster's mean vector over its member documents."""
    sizes = assignment.groupBy("cluster").agg(F.count(F.lit(1)).alias("_n"))
    sums = long.join(assignment, "doc").groupBy("cluster", "term").agg(F.sum("weight").alias("_s"))
    return sums.join(sizes, "cluster").select(
        "cluster", "term", (F.col("_s") / F.col("_n")).alias("weight")
    ).where(F.col("weight") != 0)


def top_terms(centroids: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` heaviest terms of each centroid, ties by term; ``rank`` from 1."""
    w = Window.partitionBy("cluster").orderBy(F.desc("weight"), F.asc("term"))
    return (
        centroids.where(F.col("weight") != 0)
        .withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= n)
        .select("cluster", "rank", "term", "weight")
    )


def nearest_centroid(long: DataFrame, docs: DataFrame, centroids: DataFrame) -> DataFrame:
    """``(doc, cluster, distance)``: the Euclidean-nearest centroid, ties to the smallest cluster.

    ``docs`` lists every document (a ``doc`` column), so documents without
    known terms are treated as the zero vector.
    """
    norms = centroids.groupBy("cluster").agg(F.sum(F.col("weight") * F.col("weight")).alias("c2"))
    # Weights are never negative, so of the clusters that share no term with a document the one with
    # the smallest norm is nearest.
    nearest_apart = norms.agg(F.min(F.struct("c2", "cluster")).alias("apart")).first().apart
    if nearest_apart is None:
        raise ValueError("no centroids")
    c = centroids.select("cluster", "term", F.col("weight").alias("cw"))
    dots = long.join(c, "term").groupBy("doc", "cluster").agg(F.sum(F.col("weight") * F.col("cw")).alias("dot"))
    sharing = (
        dots.join(norms, "cluster")
        .groupBy("doc")
        .agg(F.min(F.struct((F.col("c2") - 2.0 * F.col("dot")).alias("c2"), "cluster")).alias("sharing"))
    )
    x2 = long.groupBy("doc").agg(F.sum(F.col("weight") * F.col("weight")).alias("x2"))
    apart = F.struct(F.lit(float(nearest_apart.c2)).alias("c2"), F.lit(nearest_apart.cluster).alias("cluster"))
    best = F.least(F.coalesce("sharing", apart), apart)
    return (
        docs.select("doc")
        .join(x2, "doc", "left")
        .join(sharing, "doc", "left")
        .select(
            "doc",
            best.cluster.alias("cluster"),
            F.sqrt(F.greatest(F.coalesce(F.col("x2"), F.lit(0.0)) + best.c2, F.lit(0.0))).alias("distance"),
        )
    )
