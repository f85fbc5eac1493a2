"""Choosing settings by held-out rows: cross-validation and early stopping.

All models of a cross-validation grow in the same jobs: fold and setting are keys of one shared
histogram, so a round costs as many passes over the rows as that of a single model.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sylvan.functions.hashing import hash_u32
from sylvan.functions.links import sigmoid
from sylvan.operators.boosting import BoostParams, Trainer
from sylvan.operators.evaluation import auc_table
from sylvan.operators.trees import TreeEnsemble


def fold_of(key: Column, folds: int, seed: int) -> Column:
    """A row's fold, from 0: equal keys share one, and it depends on nothing but key and seed."""
    return (hash_u32(f"fold-{seed}", key) % folds).cast("int")


def _auc_by_model(scores: DataFrame) -> dict[int, float | None]:
    """AUC per ``model`` of the scores ``p`` of ``n`` equal rows against ``y``; the number of models is small."""
    found = auc_table(scores, F.col("p"), F.col("y"), F.col("model"), F.col("n"))
    return {r["_seg"]: r["auc"] for r in found.select("_seg", "auc").collect()}


def cross_validate(
    df: DataFrame, features: list[Column], label: Column, grid: list[BoostParams], key: Column, folds: int = 3, seed: int = 42
) -> list[list[float | None]]:
    """Held-out AUC of logistic boosting per setting of ``grid`` and fold.

    Each setting learns from all folds but one and scores that one, for each fold in turn.  An AUC
    is None where the fold lacks one of the classes.  Cut points come from all rows' features.
    """
    runs = [p for p in grid for _ in range(folds)]
    trainer = Trainer(
        df, features, label, runs, row_key=key, fold=fold_of(key, folds, seed), held_out=[k for _ in grid for k in range(folds)]
    )
    try:
        while trainer.round < max(p.num_round for p in grid):
            trainer.grow_round()
        model = lambda i: F.lit(i * folds) + F.col("fold")
        own = [F.struct(model(i).alias("model"), sigmoid(F.get("margin", model(i))).alias("p")) for i in range(len(grid))]
        auc = _auc_by_model(trainer.scores().select("y", "n", F.inline(F.array(*own))))
    finally:
        trainer.close()
    return [[auc.get(i * folds + k) for k in range(folds)] for i in range(len(grid))]


def best_setting(aucs: list[list[float | None]]) -> int:
    """The setting with the highest mean AUC, the first one on ties; one without a mean comes last."""
    return max(range(len(aucs)), key=lambda i: (mean_auc(aucs[i]) is not None, mean_auc(aucs[i]) or 0.0, -i))


def mean_auc(aucs: list[float | None]) -> float | None:
    return None if None in aucs else sum(aucs) / len(aucs)


@dataclass
class EarlyStop:
    """The model with its trees up to the best round, and every trained round's held-out AUC."""

    model: TreeEnsemble
    aucs: list[float | None]
    best: int


def train_with_early_stop(
    df: DataFrame, features: list[Column], label: Column, params: BoostParams, held_out: Column, patience: int = 10,
    row_key: Column | None = None,
) -> EarlyStop:
    """Logistic boosting that stops after ``patience`` rounds in a row without a higher held-out AUC.

    Rows where ``held_out`` is true are scored after every round and not learnt from.  Their AUCs are worked out
    for ``patience`` rounds at a time, so up to that many trees may grow in vain; they are dropped.  Without both classes among
    the held-out rows no round improves, and the first one counts as the best.
    """
    fold = F.coalesce(held_out, F.lit(False)).cast("int")
    trainer = Trainer(df, features, label, [params], row_key=row_key, fold=fold, held_out=[1], remember=patience)
    aucs: list[float | None] = []
    best, stopped = 0, False
    try:
        while not stopped and trainer.round < params.num_round:
            while trainer.round < min(len(aucs) + patience, params.num_round):
                trainer.grow_round()
            scores = trainer.scores(past=True).select("y", "n", F.posexplode("margin").alias("model", "m"))
            found = _auc_by_model(scores.select("y", "n", "model", sigmoid(F.col("m")).alias("p")))
            for i in range(trainer.round - len(aucs)):
                aucs.append(found.get(i))
                if aucs[-1] is not None and (aucs[best] is None or aucs[-1] > aucs[best]):
                    best = len(aucs) - 1
                if len(aucs) - 1 - best >= patience:
                    stopped = True
                    break
    finally:
        trainer.close()
    model = trainer.models[0]
    model.nodes = [n for n in model.nodes if n.round <= best]
    return EarlyStop(model, aucs, best)
