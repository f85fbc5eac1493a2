"""Cross-validation, early stopping, weighted cuts and explanations, each against a plain version."""

import itertools
import math
import random

import pytest
from pyspark.sql import functions as F

from sylvan.operators import boosting
from sylvan.operators.boosting import BoostParams
from sylvan.operators.explaining import bias, contributions
from sylvan.operators.model_selection import best_setting, cross_validate, fold_of, train_with_early_stop
from sylvan.operators.quantiles import approx_cuts
from sylvan.operators.scoring import margins_of
from sylvan.operators.trees import Node, TreeEnsemble
from sylvan.plans import survival
from sylvan.sources.tables import PASSENGER_FEATURES

FEATURES = ["a", "b", "c"]


def _columns():
    return [F.col(c) for c in FEATURES]


@pytest.fixture(scope="module")
def rows(spark):
    """Few distinct values, so that cut points are the same in every part of the rows."""
    rng = random.Random(2)
    made = []
    for i in range(900):
        a, b, c = rng.randrange(6), rng.choice([0, 1, 2, None]), rng.randrange(4)
        made.append((i, float(a), None if b is None else float(b), float(c), float(a + 2 * (b or 0) + rng.random() * 6 > 6)))
    made += made[:30]
    return spark.createDataFrame(made, "id bigint, a double, b double, c double, y double").cache()


def test_scores_of_equal_rows_count_for_each(rows, monkeypatch):
    grid = [BoostParams(num_round=2, max_depth=2), BoostParams(num_round=2, max_depth=3, missing=0.0)]
    held_out = fold_of(F.col("id"), 4, 2) == 0

    def found():
        stopped = train_with_early_stop(rows, _columns(), F.col("y"), BoostParams(num_round=6, max_depth=2), held_out, 2)
        return cross_validate(rows, _columns(), F.col("y"), grid, F.col("id"), folds=3, seed=1), stopped.aucs, stopped.model.nodes

    aucs, by_round, nodes = found()
    # From here on, tables of any size hold equal rows as one.
    monkeypatch.setattr(boosting, "MANY_ROWS", 0)
    assert found() == (aucs, by_round, nodes)


def test_best_setting_prefers_the_first_of_equals():
    assert best_setting([[0.5, 0.7], [0.6, 0.6], [0.9, None]]) == 0
    assert best_setting([[None], [0.1]]) == 1


def test_early_stop_without_both_classes(rows):
    found = train_with_early_stop(rows, _columns(), F.col("y"), BoostParams(num_round=5, max_depth=1), F.lit(False), 2)
    assert found.aucs == [None] * 3 and found.best == 0 and found.model.rounds == 1


def _known_value(tree, known, x, node=0):
    at = tree.get(node)
    if at is None or at.feature is None:
        return (at.leaf or 0.0) if at else 0.0
    kids = (2 * node + 1, 2 * node + 2)
    if at.feature in known:
        v = x[at.feature]
        left = at.default_left if v is None or math.isnan(v) else v < at.threshold
        return _known_value(tree, known, x, kids[0 if left else 1])
    cover = [tree[k].cover for k in kids]
    return sum(c * _known_value(tree, known, x, k) for c, k in zip(cover, kids)) / sum(cover)


def test_contributions_equal_the_mean_over_all_orders(spark):
    rng = random.Random(5)
    nodes = []
    for rnd in range(4):
        for node in range(31):
            cover = float(rng.randrange(1, 50))
            if node < 15:
                nodes.append(Node(rnd, 0, node, rng.randrange(4), float(rng.randrange(1, 5)), rng.random() < 0.5, None, 1.0, cover))
            else:
                nodes.append(Node(rnd, 0, node, leaf=None if node == 20 else rng.uniform(-1, 1), cover=cover))
    model = TreeEnsemble("binary:logistic", 2, 0.3, nodes)
    x = [[rng.choice([None, float("nan"), float(rng.randrange(6))]) for _ in range(5)] for _ in range(25)]
    df = spark.createDataFrame([(i, *v) for i, v in enumerate(x)], "id int, f0 double, f1 double, f2 double, f3 double, f4 double")
    features = [F.col(f"f{i}") for i in range(5)]
    got = {r["id"]: r for r in margins_of(df.withColumn("parts", contributions(model, features)), model, features).collect()}
    trees = [t for _, _, t in model.trees()]
    orders = list(itertools.permutations(range(4)))
    assert bias(model) == pytest.approx(0.3 + sum(_known_value(t, set(), x[0]) for t in trees))
    for i, v in enumerate(x):
        want = [0.0] * 5
        for order in orders:
            for place, f in enumerate(order):
                gain = [_known_value(t, set(order[: place + 1]), v) - _known_value(t, set(order[:place]), v) for t in trees]
                want[f] += sum(gain) / len(orders)
        assert got[i]["parts"] == pytest.approx(want, abs=1e-12) and got[i]["parts"][4] == 0.0
        assert bias(model) + sum(got[i]["parts"]) == pytest.approx(got[i]["margin"], abs=1e-12)


def test_weighted_cuts_stay_within_the_rank_error(spark):
    rng = random.Random(6)
    made = [(rng.gauss(0, 1) if i % 3 else 1.5, 10.0 ** rng.uniform(-6, 2)) for i in range(20_000)]
    made += [(0.25, 4000.0), (None, 5.0), (float("nan"), 9.0), (7.0, None), (8.0, 0.0)]
    df = spark.createDataFrame(made, "x double, w double").repartition(5)
    eps, bins = 0.03, 16
    cuts = [r["cut"] for r in approx_cuts(df, {"x": F.col("x")}, bins, eps, F.col("w")).orderBy("cut_index").collect()]
    used = [(x, w) for x, w in made if x is not None and x == x and w]
    total = sum(w for _, w in used)
    assert cuts == sorted(set(cuts)) and set(cuts) <= {x for x, _ in used} and len(cuts) < bins
    below = {c: (sum(w for x, w in used if x < c), sum(w for x, w in used if x <= c)) for c in cuts}
    for j in range(1, bins):
        target = j * total / bins
        assert any(lo <= target + eps * total and hi >= target - eps * total for lo, hi in below.values())


def test_cross_validation_prepares_its_rows_once(spark, scratch, monkeypatch):
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    rows = [(i, float(i % 2), *(float((i * k) % 5) for k in range(1, 10))) for i in range(90)]
    schema = ", ".join(["id long", "survived double", *(f"{name} double" for name in PASSENGER_FEATURES)])
    passengers = spark.createDataFrame(rows, schema).mapInArrow(counted, schema)
    monkeypatch.setattr(survival, "labelled_passengers", lambda spark, folder: passengers)
    assert survival.cross_validated_settings(spark, "", f"{scratch}/best", rounds=1).count() == 4
    assert read.value == len(rows)
    assert spark.read.parquet(f"{scratch}/best/scores").count() == len(rows)
