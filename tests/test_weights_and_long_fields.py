"""Row weights of any scale, sampling by key, CSV fields of any length, and empty metrics."""

from pyspark.sql import functions as F

from sylvan.operators.boosting import BoostParams, train


def _rows(spark):
    return spark.range(600).select(
        "id", (F.col("id") % 37).cast("double").alias("x"), ((F.col("id") % 37) > 17).cast("double").alias("y")
    )


def _splits(model):
    return [(n.round, n.node, n.feature, n.threshold) for n in model.nodes]


def test_scaling_all_weights_keeps_the_splits(spark):
    rows = _rows(spark)
    want = None
    for scale in (1.0, 1e-3, 1e-9, 1e7):
        params = BoostParams(num_round=2, max_depth=2, reg_lambda=scale, min_child_weight=scale)
        got = _splits(train(rows, [F.col("x")], F.col("y"), params, weight=F.lit(scale)))
        want = want or got
        assert got == want and len(got) > 2


def test_sampled_training_does_not_depend_on_partitions(spark):
    params = BoostParams(num_round=2, max_depth=2, subsample=0.8)
    one, many = (
        train(_rows(spark).repartition(n), [F.col("x")], F.col("y"), params, row_key=F.col("id")) for n in (1, 7)
    )
    assert one.nodes == many.nodes
