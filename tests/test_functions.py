import math

from pyspark.sql import functions as F

from sylvan.functions.links import argmax, softmax, threshold_argmax
from sylvan.functions.vectors import dense_values, to_float32

VEC = "array<struct<type:tinyint,size:int,indices:array<int>,values:array<double>>>"


def test_dense_and_sparse_vectors(spark):
    rows = [
        ([(1, None, None, [1.0, 0.0, 2.5])],),
        ([(0, 4, [1, 3], [7.0, 0.0])],),
        ([(0, 0, [], [])],),
        ([None, (1, None, None, [float("nan"), 3.0])],),
        (None,),
    ]
    df = spark.createDataFrame(rows, f"a {VEC}")
    out = [r[0] for r in df.select(F.transform("a", dense_values)).collect()]
    assert out[0] == [[1.0, 0.0, 2.5]]
    assert out[1] == [[0.0, 7.0, 0.0, 0.0]]
    assert out[2] == [[]]
    assert out[3][0] is None and math.isnan(out[3][1][0]) and out[3][1][1] == 3.0
    assert out[4] is None


def test_float32_rounding_keeps_nan(spark):
    df = spark.createDataFrame([([0.1, float("nan"), 1e40],)], "v array<double>")
    v = df.select(to_float32(F.col("v"))).first()[0]
    assert abs(v[0] - 0.10000000149011612) < 1e-15
    assert math.isnan(v[1]) and math.isinf(v[2])


def test_softmax_and_argmax(spark):
    df = spark.createDataFrame([(1.0, 2.0, 3.0)], "a double, b double, c double")
    probs = softmax([F.col("a"), F.col("b"), F.col("c")])
    r = df.select(*probs, argmax(probs)).first()
    assert [round(x, 6) for x in r[:3]] == [0.090031, 0.244728, 0.665241]
    assert r[3] == 2.0


def test_thresholds_pick_largest_ratio(spark):
    df = spark.createDataFrame([(0.6, 0.4), (0.5, 0.5)], "p0 double, p1 double")
    out = [r[0] for r in df.select(threshold_argmax([F.col("p0"), F.col("p1")], [0.8, 0.2])).collect()]
    assert out == [1.0, 1.0]
    ties = spark.createDataFrame([(0.5, 0.5)], "p0 double, p1 double")
    assert ties.select(argmax([F.col("p0"), F.col("p1")])).first()[0] == 0.0
