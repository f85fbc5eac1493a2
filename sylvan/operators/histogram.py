"""Gradient histograms and regularised split search, as Spark aggregations.

A histogram row is ``(cls, nid, f, bin, G, H, n)``: the sums of gradient and
hessian of the rows of tree ``cls`` at node ``nid`` whose feature ``f`` falls in
``bin`` (-1 for a missing value).  Sums are exact fixed-point integers, so the
histogram, and every split chosen from it, is the same whatever the partitioning
or the order in which partial sums meet.

The split search follows the second-order gain of gradient boosting: with
``T(G) = sign(G) max(|G| - alpha, 0)``, a candidate's gain is
``1/2 [T(GL)^2/(HL+lambda) + T(GR)^2/(HR+lambda) - T(G)^2/(H+lambda)] - gamma``.
Candidate k of feature f sends ``bin <= k`` (value < cut_k) left, and the missing
rows all left or all right.  A candidate is valid when both children have a
hessian sum of at least ``min_child_weight`` and the gain is positive.  The best
one per node has the largest gain; ties go to the lowest feature, then the
lowest k, then missing-left.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sylvan.operators.ordering import running_totals

# Per-row gradient and hessian in fixed point: round(x * 2^32) as a whole number.
# Sums of whole numbers are exact, so they do not depend on the order in which partial
# sums meet.  decimal(18,0) stays in a long until it passes 10^18 and then widens.  Row
# weights are taken relative to the largest one, in units of 2^-40 of it.
FIXED_SCALE = 2**32
GRAD_TYPE = "decimal(18,0)"
WEIGHT_SCALE = 2**40
WEIGHT_TYPE = "decimal(14,0)"


def fixed(x: Column) -> Column:
    return F.floor(x * F.lit(float(FIXED_SCALE)) + F.lit(0.5)).cast(GRAD_TYPE)


def real(x: Column) -> Column:
    """A fixed-point sum back in real units, as a double."""
    return x.cast("double") / F.lit(float(FIXED_SCALE))


@dataclass(frozen=True)
class SplitParams:
    reg_lambda: float = 1.0
    alpha: float = 0.0
    gamma: float = 0.0
    min_child_weight: float = 1.0


def _shrink(g: Column, alpha: float) -> Column:
    if alpha == 0.0:
        return g
    return F.signum(g) * F.greatest(F.abs(g) - F.lit(alpha), F.lit(0.0))


def _score(g: Column, h: Column, p: SplitParams) -> Column:
    t = _shrink(g, p.alpha)
    return t * t / (h + F.lit(p.reg_lambda))


def best_exact_split(values: DataFrame, params: SplitParams) -> DataFrame:
    """The best root split if every distinct value of a feature is a candidate threshold.

    ``values`` has one row per feature ``f`` and distinct value ``x`` (NULL: missing) with the fixed-point sums ``G``
    and ``H``.  Returns one row: the node's totals ``G, H`` and the split (``f, threshold, default_left, gain, GL, HL,
    GR, HR``, all NULL if none is valid).  Running sums are made over ranges of values and the winners
    of all tasks compared, so no task sees a whole feature.
    """
    zero = F.lit(0).cast(GRAD_TYPE)
    lost = F.col("x").isNull()
    # One row per feature.
    totals = values.groupBy("f").agg(
        F.sum("G").alias("Gt"), F.sum("H").alias("Ht"),
        F.coalesce(F.sum(F.when(lost, F.col("G"))), zero).alias("Gm"), F.coalesce(F.sum(F.when(lost, F.col("H"))), zero).alias("Hm"),
    )
    running = running_totals(values.where(~lost), "f", ["x"], {"Gr": F.col("G"), "Hr": F.col("H")})
    sides = running.join(F.broadcast(totals), "f").withColumn("default_left", F.explode(F.array(F.lit(True), F.lit(False))))
    left = {c: F.col(f"{c}r") - F.col(c) + F.when(F.col("default_left"), F.col(f"{c}m")).otherwise(zero) for c in "GH"}
    cand = sides.select(
        "f", F.col("x").alias("threshold"), "default_left", real(left["G"]).alias("GL"), real(left["H"]).alias("HL"),
        real(F.col("Gt") - left["G"]).alias("GR"), real(F.col("Ht") - left["H"]).alias("HR"), real(F.col("Gt")).alias("Gt"), real(F.col("Ht")).alias("Ht"),
    )
    cand = cand.withColumn("gain", _gain(params)).where(
        (F.col("HL") >= params.min_child_weight) & (F.col("HR") >= params.min_child_weight) & (F.col("gain") > 0)
    )
    # The largest gain; then the lowest feature, the lowest threshold and missing values on the left.
    rank = F.struct("gain", -F.col("f"), -F.col("threshold"), "default_left")
    names = ["f", "threshold", "default_left", "gain", "GL", "HL", "GR", "HR"]
    best = cand.agg(F.max_by(F.struct(*names), rank).alias("best"))
    node = totals.agg(real(F.max_by("Gt", "f")).alias("G"), real(F.max_by("Ht", "f")).alias("H"))
    return node.crossJoin(F.broadcast(best)).select("G", "H", "best.*")


def _gain(params: SplitParams) -> Column:
    """Gain of splitting (Gt, Ht) into (GL, HL) and (GR, HR)."""
    parts = [_score(F.col(f"G{side}"), F.col(f"H{side}"), params) for side in "LRt"]
    return F.lit(0.5) * (parts[0] + parts[1] - parts[2]) - F.lit(params.gamma)


def find_splits(hist: DataFrame, cuts: DataFrame, params: SplitParams, broadcast_cuts: bool = True) -> DataFrame:
    """Best split per ``(cls, nid)`` with the node's totals.

    ``cuts`` is ``(f, k, threshold)``.  Output columns: ``cls, nid, G, H, n`` (node
    totals) and, NULL when the node has no valid split, ``f, k, threshold,
    default_left, gain, GL, HL, GR, HR``.
    """
    # Totals stay exact fixed-point decimals until the gain, so they do not depend
    # on the order in which partial sums are combined.
    zero = F.lit(0).cast(GRAD_TYPE)
    per_feature = hist.groupBy("cls", "nid", "f").agg(
        F.sum("G").alias("Gt"),
        F.sum("H").alias("Ht"),
        F.sum("n").alias("nt"),
        F.coalesce(F.sum(F.when(F.col("bin") < 0, F.col("G"))), zero).alias("Gm"),
        F.coalesce(F.sum(F.when(F.col("bin") < 0, F.col("H"))), zero).alias("Hm"),
        F.min(F.when(F.col("bin") >= 0, F.col("bin"))).alias("first_bin"),
    )
    present = hist.where(F.col("bin") >= 0)
    running = Window.partitionBy("cls", "nid", "f").orderBy("bin").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    at_bins = present.select(
        "cls", "nid", "f", F.col("bin").alias("k"),
        F.sum("G").over(running).alias("GLn"), F.sum("H").over(running).alias("HLn"),
    )
    # Candidate k = 0 with no non-missing row on the left: only the missing rows go left.
    before_first = per_feature.where(F.col("first_bin") > 0).select(
        "cls", "nid", "f", F.lit(0).alias("k"), zero.alias("GLn"), zero.alias("HLn")
    )
    cand = at_bins.unionByName(before_first)
    cut_table = F.broadcast(cuts) if broadcast_cuts else cuts
    cand = cand.join(cut_table, ["f", "k"]).join(per_feature, ["cls", "nid", "f"])
    cand = cand.withColumn("default_left", F.explode(F.array(F.lit(True), F.lit(False))))
    dl = F.col("default_left")
    cand = cand.withColumns(
        {
            "GLd": F.col("GLn") + F.when(dl, F.col("Gm")).otherwise(zero),
            "HLd": F.col("HLn") + F.when(dl, F.col("Hm")).otherwise(zero),
        }
    ).withColumns(
        {
            "GL": real(F.col("GLd")),
            "HL": real(F.col("HLd")),
            "GR": real(F.col("Gt") - F.col("GLd")),
            "HR": real(F.col("Ht") - F.col("HLd")),
            "Gt": real(F.col("Gt")),
            "Ht": real(F.col("Ht")),
        }
    )
    cand = cand.withColumn("gain", _gain(params)).where(
        (F.col("HL") >= params.min_child_weight) & (F.col("HR") >= params.min_child_weight) & (F.col("gain") > 0)
    )
    order = Window.partitionBy("cls", "nid").orderBy(F.col("gain").desc(), "f", "k", F.col("default_left").desc())
    best = cand.withColumn("_r", F.row_number().over(order)).where(F.col("_r") == 1).select(
        "cls", "nid", "f", "k", "threshold", "default_left", "gain", "GL", "HL", "GR", "HR"
    )
    nodes = per_feature.groupBy("cls", "nid").agg(
        real(F.max("Gt")).alias("G"), real(F.max("Ht")).alias("H"), F.max("nt").alias("n")
    )
    return nodes.join(best, ["cls", "nid"], "left")
