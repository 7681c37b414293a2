"""k-means with the sums over its members in tables."""

import numpy as np
import pytest
from pyspark.ml.clustering import KMeans
from pyspark.ml.linalg import Vectors

from docketry.operators import cluster as K


@pytest.mark.parametrize("k", [2, 4])
def test_clusters_are_those_of_mllib_without_its_sums_on_the_driver(spark, monkeypatch, k):
    random = np.random.default_rng(3)
    points = random.random((120, 12)) * (random.random((120, 12)) < 0.4)
    rows = [(i, Vectors.sparse(12, np.flatnonzero(p).tolist(), p[p != 0].tolist())) for i, p in enumerate(points)]
    vectors = spark.createDataFrame(rows, ["doc", "features"]).cache()
    want = KMeans(k=k, maxIter=300, tol=0.0, seed=0).fit(vectors).clusterCenters()
    fit = KMeans._fit

    def start_only(self, data):
        assert self.getMaxIter() == 0, "sums over the whole vocabulary were sent to the driver"
        return fit(self, data)

    monkeypatch.setattr(KMeans, "_fit", start_only)
    assert np.allclose(K.fit_clusters(vectors, k=k).clusterCenters(), want, atol=1e-12)


def test_equal_documents_are_one_cluster(spark):
    vectors = spark.createDataFrame([(i, Vectors.sparse(3, [1], [1.0])) for i in range(5)], ["doc", "features"])
    model = K.fit_clusters(vectors)
    assert {r.cluster for r in model.transform(vectors).collect()} == {0}
