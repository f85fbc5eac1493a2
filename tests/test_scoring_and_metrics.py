import math

import numpy as np
from pyspark.sql import functions as F
from sylvan.operators.nested import attach_predictions, flatten_with_position, regroup_ordered, score_flat, score_vector_arrays
from sylvan.operators.scoring import score
from sylvan.operators.trees import Node, TreeEnsemble
from sylvan.plans import passengers
from sylvan.sources.tables import PASSENGER_COLUMNS, PASSENGER_FEATURES

VEC = "array<struct<type:tinyint,size:int,indices:array<int>,values:array<double>>>"


def _model():
    # A hand-written two-tree logistic model on two features.
    nodes = [
        Node(0, 0, 0, 0, 1.5, True, None, 1.0, 4.0), Node(0, 0, 1, None, None, None, -0.4, None, 2.0), Node(0, 0, 2, None, None, None, 0.6, None, 2.0),
        Node(1, 0, 0, 1, 0.5, False, None, 1.0, 4.0), Node(1, 0, 1, None, None, None, 0.1, None, 2.0), Node(1, 0, 2, None, None, None, -0.2, None, 2.0),
    ]
    return TreeEnsemble("binary:logistic", 2, 0.0, nodes)


def test_nested_scoring_keeps_rows_and_order(spark):
    rows = [
        (1, 7, [(1, None, None, [1.0, 0.0]), (0, 2, [0], [2.0]), None]),
        (2, 7, []),
        (3, 7, None),
        (1, 7, [(1, None, None, [1.0, 0.0]), (0, 2, [0], [2.0]), None]),
        (4, 7, [(0, 2, [1], [1.0])]),
    ]
    df = spark.createDataFrame(rows, f"batch_id long, model_id long, array_features {VEC}")
    models = {7: (_model(), 2)}
    direct = {r["batch_id"]: r["arrayed_output"] for r in score_vector_arrays(df, models).collect()}
    m = _model()
    def p(x0, x1):
        margin = (-0.4 if x0 < 1.5 else 0.6) + (0.1 if x1 < 0.5 else -0.2)
        return 1 / (1 + math.exp(-margin))

    assert direct[2] == [] and direct[3] is None
    assert direct[1][2] is None
    assert abs(direct[1][0][0] - p(1.0, 0.0)) < 1e-6 and abs(direct[1][1][0] - p(2.0, 0.0)) < 1e-6
    assert abs(direct[4][0][0] - p(0.0, 1.0)) < 1e-6
    flat = flatten_with_position(df.dropDuplicates(["batch_id"]), extra=["model_id"])
    keyed = attach_predictions(df, regroup_ordered(score_flat(flat, models)))
    assert sorted((r["batch_id"], str(r["arrayed_output"])) for r in keyed.collect()) == sorted(
        (r["batch_id"], str(r["arrayed_output"])) for r in score_vector_arrays(df, models).collect()
    )
    assert keyed.count() == 5 and m.num_splits == 2


def test_split_without_threshold_or_default_goes_right(spark):
    from sylvan.operators.scoring import score

    # A deliberately incomplete model: one split lacks its threshold, another its default branch.
    nodes = [
        Node(0, 0, 0, 0, None, False, None, 1.0, 2.0), Node(0, 0, 1, None, None, None, -1.0, None, 1.0), Node(0, 0, 2, None, None, None, 1.0, None, 1.0),
        Node(1, 0, 0, 1, 0.5, None, None, 1.0, 2.0), Node(1, 0, 1, None, None, None, -0.5, None, 1.0), Node(1, 0, 2, None, None, None, 0.5, None, 1.0),
    ]
    m = TreeEnsemble("binary:logistic", 2, 0.0, nodes)
    df = spark.createDataFrame([(0.0, None), (5.0, 0.1)], "a double, b double")
    feats = [F.col("a"), F.col("b")]
    for method in ("expression", "arrow"):
        raw = [r["rawPrediction"][1] for r in score(df, m, feats, method=method).orderBy("a").collect()]
        assert raw == [1.5, 0.5]


def test_array_scorer_takes_one_step_per_split_level():
    inf = math.inf
    nodes = [
        Node(0, 0, 0, 0, 1.5, True), Node(0, 0, 1, leaf=-0.4), Node(0, 0, 2, 1, 0.5, False), Node(0, 0, 5, leaf=0.1), Node(0, 0, 6, leaf=0.7),
        Node(1, 0, 0, 2, -inf, True), Node(1, 0, 1, leaf=0.3), Node(1, 0, 2, 0, inf, False), Node(1, 0, 5, leaf=-0.2), Node(1, 0, 6, leaf=0.9),
        # Nothing below a node without a feature counts.
        Node(2, 0, 0, leaf=0.25), Node(2, 0, 1, leaf=3.0), Node(2, 0, 2, 1, 0.5, True), Node(2, 0, 5, leaf=4.0), Node(2, 0, 6, leaf=5.0),
    ]
    packed = TreeEnsemble("binary:logistic", 2, 0.5, nodes).packed()
    assert packed.depth == 2
    some = [-inf, 0.0, 0.5, 1.5, inf, math.nan]
    rows = [(a, b, c) for a in some for b in some for c in some]

    def expected(a, b, c):
        first = -0.4 if math.isnan(a) or a < 1.5 else 0.1 if b < 0.5 else 0.7
        second = 0.3 if math.isnan(c) else -0.2 if a < inf else 0.9
        return 0.5 + first + second + 0.25

    assert packed.evaluate(np.array(rows)).ravel().tolist() == [expected(*r) for r in rows]
    # Features beyond the row's width are missing.
    assert packed.evaluate(np.array([[2.0]])).tolist() == [[0.5 + 0.7 + 0.3 + 0.25]]


def test_held_out_passengers_are_scored_once(spark, monkeypatch):
    scored = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            scored.add(batch.num_rows)
            yield batch

    def counting(*args, **options):
        out = score(*args, **options)
        return out.mapInArrow(counted, out.schema)

    monkeypatch.setattr(passengers, "score", counting)
    # Made-up passengers.
    rows = spark.range(300).select(
        "id", (F.col("id") % 3 % 2).cast("double").alias("survived"),
        *[(F.col("id") % (i + 2)).cast("double").alias(c) for i, c in enumerate(dict.fromkeys(PASSENGER_COLUMNS[2:] + PASSENGER_FEATURES))],
    )
    result = passengers._holdout(rows, seed=1, rounds=2, preview=0).first()
    assert result["n_train"] + result["n_test"] == 300
    assert scored.value == result["n_test"]
