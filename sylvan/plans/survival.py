"""Jobs around the survival model: choosing its settings, stopping in time, explaining
single scores and training on with new rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sylvan.functions.links import sigmoid
from sylvan.operators.assembler import feature_array
from sylvan.operators.boosting import BoostParams, train
from sylvan.operators.dictionary import apply_dictionaries, dictionary_sizes, fit_dictionaries
from sylvan.operators.explaining import bias, contributions
from sylvan.operators.model_selection import best_setting, cross_validate, fold_of, mean_auc, train_with_early_stop
from sylvan.operators.quantiles import approx_cuts
from sylvan.operators.scoring import margins_of, spread
from sylvan.operators.trees import NODE_COLUMNS, TreeEnsemble
from sylvan.plans.common import BINARY_MODEL, indexed_passengers, labelled_passengers, saved_model, values
from sylvan.session import fresh_folder
from sylvan.sources.csv_text import good_passenger_rows
from sylvan.sources.tables import PASSENGER_CATEGORIES, PASSENGER_FEATURES, read_table
from sylvan.stages import BoostedTreeClassificationModel, BoostedTreeClassifier


def _stage(model: TreeEnsemble, **settings) -> BoostedTreeClassificationModel:
    """A trained survival model as a pipeline stage that can be saved."""
    stage = BoostedTreeClassificationModel(labelCol="survived", **settings)
    stage.ensemble, stage.num_features = model, len(PASSENGER_FEATURES)
    return stage


def cross_validated_settings(
    spark: SparkSession, folder: str, target: str | None = None, rounds: int = 100, folds: int = 3, seed: int = 42
) -> DataFrame:
    """Compare tree depths and missing-value markers by held-out AUC, and train the winner on all rows.

    The winning model is saved below ``target`` as ``model``.  ``scores`` beside it has all rows with that model's
    scores as vectors, which Spark's own evaluators take.
    """
    # Kept, because the comparison, the winner's training and its scores all read the indexed rows.
    rows = spread(labelled_passengers(spark, folder).select("id", "survived", *PASSENGER_FEATURES)).checkpoint()
    grid = [(depth, missing) for depth in (2, 6) for missing in ("NaN", "0.0")]
    params = [BoostParams(num_round=rounds, max_depth=depth, missing=float(missing)) for depth, missing in grid]
    aucs = cross_validate(rows, values(PASSENGER_FEATURES), F.col("survived"), params, F.col("id"), folds, seed)
    best = best_setting(aucs)
    path = target or fresh_folder(spark, "cross-validation")
    rows = rows.withColumn("features", feature_array(PASSENGER_FEATURES))
    winner = BoostedTreeClassifier(
        num_round=rounds, max_depth=grid[best][0], missing=float(grid[best][1]), labelCol="survived", rowKeyCol="id", vectorOutput=True
    ).fit(rows)
    winner.write().save(f"{path}/model")
    winner.transform(rows).select("id", "survived", "rawPrediction", "probability", "prediction").write.parquet(f"{path}/scores")
    table = [(depth, missing, aucs[i], mean_auc(aucs[i]), i == best) for i, (depth, missing) in enumerate(grid)]
    return spark.createDataFrame(table, "max_depth int, missing string, fold_auc array<double>, mean_auc double, best boolean")


def early_stopped_training(
    spark: SparkSession, folder: str, target: str | None = None, rounds: int = 100, patience: int = 10, seed: int = 42
) -> DataFrame:
    """Held-out AUC after every round, up to ``patience`` rounds after the best one; the model up to that one is saved."""
    held_out = fold_of(F.col("id"), 5, seed) == 0
    found = train_with_early_stop(
        labelled_passengers(spark, folder), values(PASSENGER_FEATURES), F.col("survived"), BoostParams(num_round=rounds), held_out, patience, F.col("id")
    )
    _stage(found.model, num_round=found.best + 1).write().save(target or fresh_folder(spark, "early-stopped"))
    table = [(i, auc, i == found.best) for i, auc in enumerate(found.aucs)]
    return spark.createDataFrame(table, "round int, auc double, best boolean")


def explained_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Each passenger's margin from the saved binary model, as a bias and one contribution per feature."""
    indexed, _ = indexed_passengers(spark, folder)
    saved = saved_model(spark, folder, BINARY_MODEL)
    parts = contributions(saved.ensemble, values(saved.feature_names))
    return spread(indexed).select("id", F.lit(bias(saved.ensemble)).alias("bias"), parts.alias("contributions"))


def continued_training(spark: SparkSession, folder: str, target: str | None = None, rounds: int = 20) -> DataFrame:
    """The saved binary model with ``rounds`` more trees, learnt from the labelled rows of the landing files.

    The longer model is saved as one of its own; without such rows it equals the old one.
    """
    saved = saved_model(spark, folder, BINARY_MODEL)
    dictionary = fit_dictionaries(read_table(spark, folder, "passengers"), PASSENGER_CATEGORIES)
    landed = good_passenger_rows(read_table(spark, folder, "csv_lines")).where("survived IN (0, 1)")
    rows = apply_dictionaries(landed, dictionary, PASSENGER_CATEGORIES, sizes=dictionary_sizes(dictionary)).checkpoint()
    model, old = saved.ensemble, saved.ensemble.rounds
    if rows.take(1):
        params = BoostParams(num_round=old + rounds, eta=saved.eta, max_depth=saved.max_depth)
        model = train(rows, values(saved.feature_names), F.col("survived"), params, start=model)
    _stage(model, num_round=model.rounds, eta=saved.eta, max_depth=saved.max_depth).write().save(target or fresh_folder(spark, "continued"))
    # The old trees come straight from their table, so that no value changes.
    kept = read_table(spark, folder, "tree_nodes").where(F.col("model_id") == BINARY_MODEL).select(*NODE_COLUMNS)
    return kept.unionByName(model.to_dataframe(spark).where(F.col("round") >= old).select(*NODE_COLUMNS))


def uncertainty_cuts(spark: SparkSession, folder: str, max_bin: int = 16, eps: float = 0.03) -> DataFrame:
    """Cut points that divide each feature by the saved binary model's remaining uncertainty p(1 - p)."""
    indexed, _ = indexed_passengers(spark, folder)
    saved = saved_model(spark, folder, BINARY_MODEL)
    scored = margins_of(spread(indexed), saved.ensemble, values(saved.feature_names))
    p = sigmoid(F.col("margin"))
    features = dict(zip(saved.feature_names, values(saved.feature_names)))
    return approx_cuts(scored, features, max_bin, eps, p * (1 - p)).select("feature", "cut_index", "cut")
