import os

import pytest
from pyspark.ml import Pipeline, PipelineModel

from sylvan.operators.trees import Node, TreeEnsemble
from sylvan.stages import ArrayAssembler, BoostedTreeClassificationModel, CategoryIndexer

MEASURES = ["a", "b"]


def _flowers(spark):
    rows = [(1.0, 2.0, "x"), (3.0, None, "y"), (1.0, 2.0, "x"), (float("nan"), 0.5, "z"), (2.0, 2.0, "y")]
    return spark.createDataFrame(rows, "a double, b double, class string")


def _model():
    nodes = [
        Node(0, 0, 0, 0, 1.5, True, None, 1.0, 3.0), Node(0, 0, 1, None, None, None, 0.3, None, 1.0), Node(0, 0, 2, None, None, None, -0.2, None, 2.0),
        Node(0, 1, 0, 1, 1.0, False, None, 1.0, 3.0), Node(0, 1, 1, None, None, None, 0.1, None, 1.0), Node(0, 1, 2, None, None, None, 0.4, None, 2.0),
        Node(0, 2, 0, None, None, None, -0.1, None, 3.0),
    ]
    return TreeEnsemble("multi:softprob", 3, 0.5, nodes)


def test_model_round_trip_scores_identically(spark, scratch):
    m = BoostedTreeClassificationModel()
    m.ensemble, m.num_features = _model(), 2
    m._set(objective="multi:softprob", num_class=3, thresholds=[0.5, 0.3, 0.2], probabilityCol="p", labelCol="classIndex")
    path = os.path.join(scratch, "model")
    m.write().overwrite().save(path)
    loaded = BoostedTreeClassificationModel.load(path)
    assert loaded.uid == m.uid
    for name in ("objective", "num_class", "thresholds", "probabilityCol", "labelCol"):
        assert loaded.getOrDefault(name) == m.getOrDefault(name)
    df = ArrayAssembler(MEASURES, "features").transform(_flowers(spark))
    assert sorted(map(str, m.transform(df).collect())) == sorted(map(str, loaded.transform(df).collect()))


def test_pipeline_overwrite_and_reload(spark, scratch):
    df = _flowers(spark)
    path = os.path.join(scratch, "pipeline")
    Pipeline(stages=[ArrayAssembler(["a"], "features")]).fit(df).write().overwrite().save(path)
    fitted = Pipeline(stages=[CategoryIndexer(["class"], ["classIndex"], "error"), ArrayAssembler(MEASURES, "features")]).fit(df)
    fitted.write().overwrite().save(path)
    reloaded = PipelineModel.load(path)
    assert [s.uid for s in reloaded.stages] == [s.uid for s in fitted.stages]
    assert sorted(map(str, reloaded.transform(df).collect())) == sorted(map(str, fitted.transform(df).collect()))
