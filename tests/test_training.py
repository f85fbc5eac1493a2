import math
import random
from dataclasses import replace
from decimal import Decimal

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from sylvan.operators.boosting import BoostParams, train
from sylvan.operators import boosting
from sylvan.operators.histogram import SplitParams, find_splits
from sylvan.operators.tree_growing import add_exactly, best_splits, draws, times
from sylvan.operators.scoring import score


def _stump_rows(spark, extra=()):
    rows = [(1.0, 0.0), (2.0, 0.0), (3.0, 1.0), (4.0, 1.0)] + list(extra)
    return spark.createDataFrame(rows, "x double, y double")


def test_stump_fixture(spark):
    df = _stump_rows(spark)
    p = BoostParams(num_round=1, max_depth=1, eta=0.1, min_child_weight=0.0, max_bin=256)
    m = train(df, [F.col("x")], F.col("y"), p)
    root = [n for n in m.nodes if n.node == 0][0]
    assert root.feature == 0 and root.threshold == 3.0 and round(root.gain, 6) == 0.666667
    leaves = {n.node: round(n.leaf, 6) for n in m.nodes if n.feature is None}
    assert leaves == {1: -0.066667, 2: 0.066667}
    probs = [round(r["probability"][1], 6) for r in score(df, m, [F.col("x")]).orderBy("x").collect()]
    assert probs == [0.48334, 0.48334, 0.51666, 0.51666]


def test_no_split_when_children_too_light(spark):
    df = _stump_rows(spark)
    m = train(df, [F.col("x")], F.col("y"), BoostParams(num_round=1, max_depth=1, eta=0.1, min_child_weight=1.0, max_bin=256))
    assert len(m.nodes) == 1 and m.nodes[0].leaf == 0.0


def test_missing_value_goes_right(spark):
    df = _stump_rows(spark, [(None, 1.0)])
    m = train(df, [F.col("x")], F.col("y"), BoostParams(num_round=1, max_depth=1, eta=0.1, min_child_weight=0.0, max_bin=256))
    root = [n for n in m.nodes if n.node == 0][0]
    assert root.threshold == 3.0 and root.default_left is False and round(root.gain, 6) == 0.920635


def _random_frame(spark, n=600, seed=1):
    rng = random.Random(seed)
    rows = []
    for _ in range(n):
        a = rng.random() * 10
        b = rng.choice([None, float("nan"), rng.random()])
        c = float(rng.randint(0, 4))
        y = 1.0 if a + (b if b is not None and b == b else 0.5) * 3 + rng.random() * 2 > 7 else 0.0
        rows.append((a, b, c, y, float(rng.randint(0, 2))))
    return spark.createDataFrame(rows, "a double, b double, c double, y double, k double")


def test_partitioning_does_not_change_the_model(spark):
    df = _random_frame(spark)
    feats = [F.col("a"), F.col("b"), F.col("c")]
    p1 = BoostParams(num_round=3, max_depth=3, num_workers=1)
    p2 = BoostParams(num_round=3, max_depth=3, num_workers=5)
    m1 = train(df, feats, F.col("y"), p1)
    m2 = train(df.repartition(3), feats, F.col("y"), p2)
    assert [n.as_tuple() for n in m1.nodes] == [n.as_tuple() for n in m2.nodes]


def test_integer_positive_weight_equals_repeated_positives(spark):
    df = _random_frame(spark, 300, 4)
    feats = [F.col("a"), F.col("b"), F.col("c")]
    weighted = train(df, feats, F.col("y"), BoostParams(num_round=2, max_depth=2, scale_pos_weight=2.0))
    doubled = df.unionByName(df.where("y = 1"))
    plain = train(doubled, feats, F.col("y"), BoostParams(num_round=2, max_depth=2))
    assert [n.as_tuple() for n in weighted.nodes] == [n.as_tuple() for n in plain.nodes]


def test_column_sampling_limits_split_features(spark):
    df = _random_frame(spark, 300, 6)
    feats = [F.col("a"), F.col("b"), F.col("c")]
    m = train(df, feats, F.col("y"), BoostParams(num_round=3, max_depth=2, colsample_bytree=0.34, seed=3))
    per_tree = {}
    for n in m.nodes:
        if n.feature is not None:
            per_tree.setdefault(n.round, set()).add(n.feature)
    assert all(len(s) == 1 for s in per_tree.values())


def test_resume_equals_uninterrupted_run(spark, scratch):
    df = _random_frame(spark, 300, 8)
    feats = [F.col("a"), F.col("b"), F.col("c")]
    full = train(df, feats, F.col("k"), BoostParams(objective="multi:softprob", num_class=3, num_round=6, max_depth=2))
    p = BoostParams(objective="multi:softprob", num_class=3, num_round=6, max_depth=2, checkpoint_path=f"{scratch}/ck", checkpoint_interval=2)
    train(df, feats, F.col("k"), p, max_rounds_now=3)
    resumed = train(df, feats, F.col("k"), p)
    again = train(df, feats, F.col("k"), p)
    assert [n.as_tuple() for n in resumed.nodes] == [n.as_tuple() for n in full.nodes]
    assert [n.as_tuple() for n in again.nodes] == [n.as_tuple() for n in full.nodes]


def test_expression_and_arrow_scorers_agree(spark):
    df = _random_frame(spark, 400, 10)
    feats = [F.col("a"), F.col("b"), F.col("c")]
    m = train(df, feats, F.col("k"), BoostParams(objective="multi:softprob", num_class=3, num_round=4, max_depth=3))
    a = score(df, m, feats, method="expression").select("a", "b", "c", "rawPrediction").collect()
    b = score(df, m, feats, method="arrow").select("a", "b", "c", "rawPrediction").collect()
    assert [r["rawPrediction"] for r in a] == [r["rawPrediction"] for r in b]


def test_both_split_searches_agree(spark):
    rng = random.Random(11)
    # Every row falls in one bin of every feature, so node totals agree across features.
    base = [(rng.uniform(-1, 1), rng.uniform(0.1, 0.3), [rng.choice([-1, 0, 1, 2, 3, 4, 5]) for _ in range(3)]) for _ in range(200)]
    # Rows are put in fixed point first and summed as integers, as training does.
    unit = 2**32
    sums = {}
    for g, h, bins in base:
        gi, hi = math.floor(g * unit + 0.5), math.floor(h * unit + 0.5)
        for f, b in enumerate(bins):
            G, H, n = sums.get((f, b), (0, 0, 0))
            sums[(f, b)] = (G + gi, H + hi, n + 1)
    rows = [(0, 0, f, b, Decimal(G), Decimal(H), n) for (f, b), (G, H, n) in sums.items()]
    hist = spark.createDataFrame(rows, "cls int, nid int, f int, bin int, G decimal(28,0), H decimal(28,0), n long")
    cut_table = spark.createDataFrame([(f, k, float(k)) for f in range(3) for k in range(5)], "f int, k int, threshold double")
    params = SplitParams(1.0, 0.0, 0.0, 1.0)
    s = find_splits(hist, cut_table, params).first()
    # The same sums as one dense partial histogram: high and low halves, and missing values in bin 0.
    cells = np.array([f * 7 + b + 1 for f, b in sums], "<i4")
    halves = np.array([(G >> 32, G % unit, H >> 32, H % unit, n) for G, H, n in sums.values()], "<i8").T
    parts = pa.table({"tree": [0], "node": [0], "cells": [cells.tobytes()], "sums": [halves.tobytes()]})
    d = best_splits(parts, {0: np.full(3, 5)}, {0: np.ones(3, bool)}, {0: params}, 3, 7, (float(unit), float(unit))).to_pylist()[0]
    assert (s["f"], s["k"], s["default_left"]) == (d["f"], d["k"], d["default_left"]) and d["f"] is not None
    assert s["gain"] == pytest.approx(d["gain"], rel=1e-12)


def test_histograms_merged_in_tasks_give_the_same_model(spark, monkeypatch):
    df = _random_frame(spark, 500, 12)
    feats = [F.col("a"), F.col("b"), F.col("c")]
    params = BoostParams(objective="multi:softprob", num_class=3, num_round=3, max_depth=4, colsample_bylevel=0.67, seed=5)
    on_driver = train(df, feats, F.col("k"), params)
    monkeypatch.setattr(boosting, "MERGE_BYTES", 0)
    assert train(df, feats, F.col("k"), params).nodes == on_driver.nodes


@pytest.mark.parametrize("scale", [1e10, 1e15])
def test_labels_of_any_size_train_alike(spark, scale):
    df = _random_frame(spark, 300, 13).withColumn("t", (F.col("a") - 3 * F.col("c")) * F.lit(scale))
    params = BoostParams(objective="reg:squarederror", num_class=1, num_round=3, max_depth=3)
    one, many = (train(df.repartition(n), [F.col("a"), F.col("c")], F.col("t"), replace(params, base_score=0.0)) for n in (1, 6))
    assert one.nodes == many.nodes
    small = train(df, [F.col("a"), F.col("c")], F.col("t") / F.lit(scale), replace(params, base_score=0.0))
    assert [(n.node, n.feature, n.threshold) for n in one.nodes] == [(n.node, n.feature, n.threshold) for n in small.nodes]
    assert [n.leaf / scale for n in one.nodes if n.leaf] == pytest.approx([n.leaf for n in small.nodes if n.leaf], rel=1e-6)


def test_exact_sums_beyond_the_precision_of_doubles():
    rng = np.random.default_rng(0)
    values = np.floor(rng.uniform(-1, 1, 5000) * 2.0**53)
    cells = rng.integers(0, 3, 5000)
    high, low = add_exactly(cells, values, 3)
    for c in range(3):
        assert int(high[c]) * 2**32 + int(low[c]) == sum(int(v) for v in values[cells == c])


def test_missing_marker_equals_null(spark):
    df = _random_frame(spark, 400, 15)
    marked = df.withColumn("b", F.coalesce(F.nanvl("b", F.lit(None)), F.lit(-7.0)))
    feats = [F.col("a"), F.col("b"), F.col("c")]
    want = train(df, feats, F.col("y"), BoostParams(num_round=3, max_depth=3))
    assert train(marked, feats, F.col("y"), BoostParams(num_round=3, max_depth=3, missing=-7.0)).nodes == want.nodes


def test_resume_with_approximate_cuts_and_other_parameters(spark, scratch):
    df = _random_frame(spark, 300, 16)
    feats = [F.col("a"), F.col("b"), F.col("c")]
    params = BoostParams(num_round=4, max_depth=2, tree_method="approx", checkpoint_path=f"{scratch}/ck", checkpoint_interval=1)
    part = train(df, feats, F.col("y"), params, max_rounds_now=2)
    # More rows have arrived since: the finished rounds and the cut points stay.
    resumed = train(df.union(df.where("a > 5")), feats, F.col("y"), params)
    assert resumed.rounds == 4 and resumed.nodes[: len(part.nodes)] == part.nodes
    with pytest.raises(ValueError, match="eta"):
        train(df, feats, F.col("y"), replace(params, eta=0.5, num_round=6))


def test_training_table_has_blocks_of_rows(spark):
    rows = spark.range(40_000).select((F.col("id") % 977).cast("double").alias("x"), (F.col("id") % 7 > 3).cast("double").alias("y"))
    trainer = boosting.Trainer(rows, [F.col("x")] * 6, F.col("y"), [BoostParams(num_round=1, max_depth=2)])
    assert trainer.table.count() < 100 and trainer.table.agg(F.sum("size")).first()[0] == 40_000
    trainer.close()


def test_equal_rows_count_as_one(spark, monkeypatch):
    rows = spark.range(6000).select((F.col("id") % 13).cast("double").alias("x"), (F.col("id") % 5 % 3).cast("double").alias("y"))
    params = BoostParams(objective="multi:softprob", num_class=3, num_round=3, max_depth=3)
    trainer = boosting.Trainer(rows, [F.col("x")], F.col("y"), [params])
    assert trainer.table.agg(F.sum("size")).first()[0] == 39
    trainer.close()
    found = train(rows, [F.col("x")], F.col("y"), params)
    monkeypatch.setattr(boosting, "MAX_KINDS", 0)
    assert train(rows, [F.col("x")], F.col("y"), params).nodes == found.nodes


def test_draws_equal_hashes_of_key_and_round(spark):
    rows = spark.range(-50, 50).select(F.xxhash64("id").alias("k"), F.expr("pmod(xxhash64(id, 7), 4294967296)").alias("draw")).collect()
    assert draws(np.array([r["k"] for r in rows]), 7).tolist() == [r["draw"] for r in rows]


def _repeating_frame(spark):
    df = _random_frame(spark, 400, 17).withColumns({"a": F.floor("a").cast("double"), "b": F.round("b", 0), "id": F.monotonically_increasing_id()})
    return df.union(df.withColumn("id", F.col("id") + 10**12)).union(df.withColumn("id", -F.col("id"))).checkpoint()


def _trained_both_ways(spark, monkeypatch, label, params, **options):
    """Models of the same rows, one by one and with equal rows as one, and how many rows the second table has."""
    df, feats = _repeating_frame(spark), [F.col("a"), F.col("b"), F.col("c")]
    plain = train(df, feats, F.col(label), params, **options)
    monkeypatch.setattr(boosting, "MANY_ROWS", 0)
    trainer = boosting.Trainer(df, feats, F.col(label), [params], **options)
    rows = trainer.table.agg(F.sum("size")).first()[0]
    trainer.close()
    return plain, train(df, feats, F.col(label), params, **options), rows


def test_equal_rows_of_many_kinds_count_as_one(spark, monkeypatch):
    monkeypatch.setattr(boosting, "MAX_KINDS", 0)
    plain, counted, rows = _trained_both_ways(spark, monkeypatch, "y", BoostParams(num_round=3, max_depth=4))
    assert counted.nodes == plain.nodes and rows < 400


def test_equal_rows_are_drawn_one_by_one(spark, monkeypatch):
    params = BoostParams(num_round=4, max_depth=3, subsample=0.6, colsample_bylevel=0.67, scale_pos_weight=2.5, seed=3)
    plain, counted, rows = _trained_both_ways(spark, monkeypatch, "y", params, row_key=F.col("id"))
    assert counted.nodes == plain.nodes and rows < 400


def test_regression_adds_up_the_labels_of_equal_features(spark, monkeypatch):
    params = BoostParams(objective="reg:squarederror", num_class=1, num_round=4, max_depth=3)
    df, feats = _repeating_frame(spark).withColumn("t", F.col("a") * 3 - F.col("c") + F.rand(5)), [F.col("a"), F.col("b"), F.col("c")]
    plain = train(df, feats, F.col("t"), params)
    monkeypatch.setattr(boosting, "MANY_ROWS", 0)
    trainer = boosting.Trainer(df, feats, F.col("t"), [params])
    assert trainer.table.agg(F.sum("size")).first()[0] < 400
    trainer.close()
    counted = train(df, feats, F.col("t"), params)
    assert [(n.node, n.feature, n.threshold) for n in counted.nodes] == [(n.node, n.feature, n.threshold) for n in plain.nodes]
    assert [n.leaf for n in counted.nodes if n.leaf] == pytest.approx([n.leaf for n in plain.nodes if n.leaf], rel=1e-9)


def test_sums_of_repeated_numbers_beyond_doubles():
    x, n = np.array([-(2.0**52) - 3, 5.0]), np.array([2.0**20 + 1, 7.0])
    high, low = times(x, n)
    assert [int(h) * 2**32 + int(v) for h, v in zip(high, low)] == [int(a) * int(b) for a, b in zip(x, n)]


def test_rows_are_drawn_once_a_round(spark):
    df, feats = _repeating_frame(spark), [F.col("a"), F.col("b"), F.col("c")]
    trainer = boosting.Trainer(df, feats, F.col("y"), [BoostParams(num_round=2, max_depth=3, subsample=0.5)], row_key=F.col("id"))
    for block in trainer.table.select("rk", "drawn").collect():
        keys = np.frombuffer(block["rk"], "<i8")
        assert np.array_equal(np.frombuffer(block["drawn"], "<i4"), draws(keys, 0) < 2**31)
    trainer.grow_round()
    for block in trainer.table.select("rk", "drawn").collect():
        keys = np.frombuffer(block["rk"], "<i8")
        assert np.array_equal(np.frombuffer(block["drawn"], "<i4"), draws(keys, 1) < 2**31)
    trainer.close()
