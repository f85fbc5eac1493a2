"""Calibration, model comparison, the landing report and the serving table, against plain versions."""

import math
import os
import random
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from sylvan.operators.calibration import isotonic_steps, probability_of_step


@pytest.mark.parametrize("kinds", [7, 400])
def test_isotonic_steps_equal_the_min_max_formula(spark, kinds):
    rng = random.Random(kinds)
    rows = [(i, s, float(rng.random() < s / kinds * 0.8 + 0.1)) for i, s in enumerate(rng.randrange(kinds) for _ in range(900))]
    df = spark.createDataFrame([(i, s / kinds, y) for i, s, y in rows] + [(900, 0.5, None), (901, None, 1.0)], "id int, s double, y double")
    total = {}
    for _, s, y in rows:
        n, p = total.get(s, (0, 0))
        total[s] = (n + 1, p + int(y))
    scores = sorted(total)
    sums = [(0, 0)]
    for s in scores:
        sums.append((sums[-1][0] + total[s][0], sums[-1][1] + total[s][1]))
    share = lambda a, b: Fraction(sums[b][1] - sums[a][1], sums[b][0] - sums[a][0])
    fit = {}
    lowest = [[None] * len(scores) for _ in scores]
    for i in range(len(scores)):
        low = None
        for j in range(len(scores), i, -1):
            low = share(i, j) if low is None else min(low, share(i, j))
            lowest[i][j - 1] = low
    for k, s in enumerate(scores):
        fit[s] = max(lowest[i][k] for i in range(k + 1))
    steps = isotonic_steps(df.repartition(5), F.col("s"), F.col("y"))
    got = steps.orderBy("step").collect()
    assert [r["step"] for r in got] == list(range(len(got)))
    assert [Fraction(r["positives"], r["rows"]) for r in got] == sorted(set(fit.values()))
    for row in probability_of_step(df, steps, F.col("s"), "c", "id").where("id < 900").collect():
        assert row["c"] == pytest.approx(float(fit[rows[row["id"]][1]]))


def test_calibration_without_rows(spark):
    df = spark.createDataFrame([(1, 0.5, None)], "id int, s double, y double")
    steps = isotonic_steps(df, F.col("s"), F.col("y"))
    assert steps.count() == 0 and probability_of_step(df, steps, F.col("s"), "c", "id").collect()[0]["c"] is None
