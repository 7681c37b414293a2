"""Dense positions without a single-task window."""

from pyspark.sql import Window
from pyspark.sql import functions as F

from docketry.operators.positions import dense_positions


def test_matches_row_number_on_a_skewed_group(spark):
    # One group holds most rows, as one court may.
    rows = [(0 if i % 10 else i % 7, i * 3) for i in range(5000)]
    df = spark.createDataFrame(rows, "g int, k long")
    got = dense_positions(df, ["k"], ["g"], out="pos", num_partitions=16)
    want = df.withColumn("pos", F.row_number().over(Window.partitionBy("g").orderBy("k")) - 1)
    assert sorted(map(tuple, got.select("g", "k", "pos").collect())) == sorted(
        map(tuple, want.select("g", "k", "pos").collect())
    )


def test_global_positions_are_dense(spark):
    df = spark.range(0, 3000, 7).withColumnRenamed("id", "k")
    got = dense_positions(df, ["k"], out="pos", num_partitions=5).orderBy("k").collect()
    assert [r.pos for r in got] == list(range(len(got)))
