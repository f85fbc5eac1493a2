"""Link functions and decision rules applied to margin arrays, as JVM expressions."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def sigmoid(m: Column) -> Column:
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-m))


def softmax(margins: list[Column]) -> list[Column]:
    """Softmax of a fixed number of margin columns, shifted by their maximum."""
    top = F.greatest(*margins) if len(margins) > 1 else margins[0]
    exps = [F.exp(m - top) for m in margins]
    total = reduce(lambda a, b: a + b, exps)
    return [e / total for e in exps]


def argmax(values: list[Column]) -> Column:
    """Index (as double) of the largest value; the lowest index wins ties."""
    best = F.lit(0.0)
    top = values[0]
    for k in range(1, len(values)):
        better = values[k] > top
        best = F.when(better, F.lit(float(k))).otherwise(best)
        top = F.when(better, values[k]).otherwise(top)
    return best


def threshold_argmax(probs: list[Column], thresholds: list[float]) -> Column:
    """Class with the largest probability-to-threshold ratio, lowest on ties.

    A zero threshold makes its class win whenever its probability is positive,
    as an infinite ratio would.
    """
    ratios = []
    for p, t in zip(probs, thresholds):
        if t == 0.0:
            ratios.append(F.when(p > 0, F.lit(float("inf"))).otherwise(F.lit(0.0)))
        else:
            ratios.append(p / F.lit(float(t)))
    return argmax(ratios)
