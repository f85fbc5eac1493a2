"""Saved boosted-tree models kept as two tables: model parameters and tree nodes.

``models`` holds one row per model (uid, kind, objective, class count, rounds,
depth, eta, base score, column names, thresholds, feature names); ``tree_nodes``
holds the node table of every model, keyed by ``model_id``.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sylvan.operators.trees import MAX_MODEL_NODES, NODE_COLUMNS, TreeEnsemble

# Largest number of model descriptions loaded at once.
MAX_MODELS = 100_000


@dataclass
class SavedModel:
    model_id: int
    uid: str
    kind: str
    ensemble: TreeEnsemble
    features_col: str = "features"
    label_col: str = "label"
    prediction_col: str = "prediction"
    raw_prediction_col: str | None = "rawPrediction"
    probability_col: str | None = "probability"
    thresholds: list[float] | None = None
    feature_names: list[str] = field(default_factory=list)
    num_round: int = 0
    max_depth: int = 0
    eta: float = 0.0


def load_saved_models(models: DataFrame, tree_nodes: DataFrame, ids: list[int] | None = None) -> dict[int, SavedModel]:
    """Restore models (all, or the listed ids) with their trees.

    The node tables are collected: a model's size is bounded by its rounds,
    classes and depth, and is checked before collecting.
    """
    if ids is not None:
        models = models.where(F.col("model_id").isin(ids))
        tree_nodes = tree_nodes.where(F.col("model_id").isin(ids))
    n = tree_nodes.count()
    if n > MAX_MODEL_NODES:
        raise ValueError(f"{n} tree nodes exceed the {MAX_MODEL_NODES} the driver may hold")
    m = models.count()
    if m > MAX_MODELS:
        raise ValueError(f"{m} models exceed the {MAX_MODELS} the driver may hold; pass model ids")
    by_model: dict[int, list] = {}
    for r in tree_nodes.select("model_id", *NODE_COLUMNS).collect():
        by_model.setdefault(int(r["model_id"]), []).append(r)
    out = {}
    for m in models.collect():
        mid = int(m["model_id"])
        ens = TreeEnsemble.from_rows(m["objective"], int(m["num_class"]), float(m["base_score"]), by_model.get(mid, []))
        out[mid] = SavedModel(
            model_id=mid,
            uid=m["uid"],
            kind=m["kind"],
            ensemble=ens,
            features_col=m["features_col"],
            label_col=m["label_col"],
            prediction_col=m["prediction_col"],
            raw_prediction_col=m["raw_prediction_col"],
            probability_col=m["probability_col"],
            thresholds=list(m["thresholds"]) if m["thresholds"] is not None else None,
            feature_names=list(m["feature_names"]),
            num_round=int(m["num_round"]),
            max_depth=int(m["max_depth"]),
            eta=float(m["eta"]),
        )
    return out
