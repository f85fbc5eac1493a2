"""Jobs over the passenger table: cleaning, splits, dictionaries, features,
histogram statistics, scoring with saved models, AUC and training."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sylvan.functions.vectors import element
from sylvan.operators.assembler import feature_array
from sylvan.operators.boosting import BoostParams, train
from sylvan.operators.cleaning import drop_incomplete_rows, missing_value_profile
from sylvan.operators.dictionary import fit_dictionaries
from sylvan.operators.evaluation import auc_table, binary_auc, binned_auc
from sylvan.operators.histogram import SplitParams, best_exact_split, find_splits, fixed, real
from sylvan.operators.quantiles import approx_cuts, bin_expr, collect_cuts, exact_cuts
from sylvan.operators.scoring import score
from sylvan.operators.splitting import assign_split
from sylvan.operators.trees import NODE_COLUMNS, Node, TreeEnsemble
from sylvan.plans.common import (
    BINARY_MODEL,
    REGRESSION_MODEL,
    THRESHOLD_BINARY_MODEL,
    indexed_passengers,
    labelled_passengers,
    saved_model,
    values,
)
from sylvan.sources.tables import (
    PASSENGER_CATEGORIES,
    PASSENGER_COLUMNS,
    PASSENGER_FEATURES,
    PASSENGER_NUMERIC,
    read_table,
)

INDEX_COLUMNS = [f"{c}Index" for c in PASSENGER_CATEGORIES]
MAX_BIN = 16


def _passengers(spark, folder):
    return read_table(spark, folder, "passengers")


def incomplete_rows_dropped(spark: SparkSession, folder: str) -> DataFrame:
    """Passenger rows with no NULL or NaN in any of the 12 columns."""
    return drop_incomplete_rows(_passengers(spark, folder)).select(*PASSENGER_COLUMNS)


def passenger_split(spark: SparkSession, folder: str, seed: int = 42) -> DataFrame:
    """Each passenger row's side of a seeded 80/20 split keyed by id."""
    return assign_split(_passengers(spark, folder), seed=seed, key="id").select("id", "split")


def category_dictionaries(spark: SparkSession, folder: str) -> DataFrame:
    """Dictionaries of sex, ticket, cabin and embarked: value counts ranked."""
    return fit_dictionaries(_passengers(spark, folder), PASSENGER_CATEGORIES).select(
        "column", "value", "count", F.col("index").cast("bigint")
    )


def category_indexes(spark: SparkSession, folder: str) -> DataFrame:
    """Per passenger row the four category indexes; NULL gets the dictionary size."""
    indexed, _ = indexed_passengers(spark, folder)
    return indexed.select("id", *INDEX_COLUMNS)


def passenger_feature_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Nine features per row in model order; NULL age or fare becomes NaN."""
    indexed, _ = indexed_passengers(spark, folder)
    return indexed.select("id", feature_array(PASSENGER_FEATURES).alias("features"))


def missing_values(spark: SparkSession, folder: str) -> DataFrame:
    """Missing values per column of passengers and flowers."""
    return missing_value_profile({"passengers": _passengers(spark, folder), "flowers": read_table(spark, folder, "flowers")})


def _numeric(df: DataFrame) -> dict:
    return {c: F.col(c).cast("double") for c in PASSENGER_NUMERIC}


def quantile_cuts(spark: SparkSession, folder: str) -> DataFrame:
    """Exact max_bin-16 cut points of the numeric passenger columns."""
    return exact_cuts(_passengers(spark, folder), _numeric(None), MAX_BIN).select("feature", "cut_index", "cut")


def approximate_quantile_cuts(spark: SparkSession, folder: str) -> DataFrame:
    """Sketch-based cut points (rank error within 0.03 N)."""
    return approx_cuts(_passengers(spark, folder), _numeric(None), MAX_BIN, eps=0.03).select("feature", "cut_index", "cut")


def _binned(passengers: DataFrame) -> tuple[DataFrame, dict[str, list[float]]]:
    cuts = collect_cuts(exact_cuts(passengers, _numeric(None), MAX_BIN), PASSENGER_NUMERIC)
    bins = F.array(*[bin_expr(F.col(c).cast("double"), cuts[c]) for c in PASSENGER_NUMERIC])
    return passengers.withColumn("bins", bins), cuts


def binned_features(spark: SparkSession, folder: str) -> DataFrame:
    """Each numeric feature replaced by its histogram bin (NULL when missing)."""
    binned, _ = _binned(_passengers(spark, folder))
    return binned.select("id", "bins")


def _first_round_rows(spark, folder):
    passengers = _passengers(spark, folder)
    binned, cuts = _binned(passengers)
    labelled = binned.where(F.col("survived").isNotNull())
    rows = labelled.select(
        (F.lit(0.5) - F.col("survived")).alias("g"), F.lit(0.25).alias("h"),
        F.posexplode("bins").alias("f", "bin"),
    ).withColumn("bin", F.coalesce("bin", F.lit(-1)))
    return rows, cuts


def first_round_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Per numeric feature and bin: rows, and sums of first-round logistic g and h."""
    rows, _ = _first_round_rows(spark, folder)
    names = F.element_at(F.array(*[F.lit(c) for c in PASSENGER_NUMERIC]), F.col("f") + 1)
    return rows.groupBy("f", "bin").agg(
        F.count(F.lit(1)).alias("rows"),
        real(F.sum(fixed(F.col("g")))).alias("sum_g"),
        real(F.sum(fixed(F.col("h")))).alias("sum_h"),
    ).select(names.alias("feature"), F.col("bin").cast("int"), "rows", "sum_g", "sum_h")


def root_splits(spark: SparkSession, folder: str, eta: float = 0.3) -> DataFrame:
    """Best regularised root split of each numeric feature, from the first-round histogram."""
    rows, cuts = _first_round_rows(spark, folder)
    # Each feature is searched as its own node, so the winner is per feature.
    hist = rows.groupBy("f", "bin").agg(
        F.sum(fixed(F.col("g"))).alias("G"), F.sum(fixed(F.col("h"))).alias("H"), F.count(F.lit(1)).alias("n")
    ).select(F.lit(0).alias("cls"), F.col("f").alias("nid"), "f", "bin", "G", "H", "n")
    cut_rows = [(i, k, float(c)) for i, name in enumerate(PASSENGER_NUMERIC) for k, c in enumerate(cuts[name])]
    cut_table = spark.createDataFrame(cut_rows, "f int, k int, threshold double")
    best = find_splits(hist, cut_table, SplitParams(1.0, 0.0, 0.0, 1.0))
    names = F.element_at(F.array(*[F.lit(c) for c in PASSENGER_NUMERIC]), F.col("nid") + 1)
    has = F.col("threshold").isNotNull()
    return best.select(
        names.alias("feature"),
        F.col("threshold").cast("double").alias("threshold"),
        F.when(has, F.col("default_left")).alias("default_left"),
        F.when(has, F.col("gain")).alias("gain"),
        F.when(has, F.lit(-eta) * F.col("GL") / (F.col("HL") + 1.0)).alias("left_weight"),
        F.when(has, F.lit(-eta) * F.col("GR") / (F.col("HR") + 1.0)).alias("right_weight"),
    )


# ----- scoring with saved models ---------------------------------------------------


def _scored(spark, folder, model_id: int, **kwargs) -> DataFrame:
    indexed, _ = indexed_passengers(spark, folder)
    m = saved_model(spark, folder, model_id)
    return score(indexed, m.ensemble, values(m.feature_names), **kwargs)


def score_passengers(spark: SparkSession, folder: str) -> DataFrame:
    """rawPrediction, probability and prediction of the saved binary model, per passenger row."""
    return _scored(spark, folder, BINARY_MODEL).select("id", "rawPrediction", "probability", "prediction")


def predict_fares(spark: SparkSession, folder: str) -> DataFrame:
    """The saved regression model's prediction per passenger row."""
    return _scored(spark, folder, REGRESSION_MODEL, raw_col=None, prob_col=None).select("id", "prediction")


def score_with_thresholds(spark: SparkSession, folder: str) -> DataFrame:
    """Binary scoring where the class with the largest probability/threshold ratio wins."""
    m = saved_model(spark, folder, THRESHOLD_BINARY_MODEL)
    indexed, _ = indexed_passengers(spark, folder)
    out = score(indexed, m.ensemble, values(m.feature_names), raw_col=None, thresholds=m.thresholds)
    return out.select("id", "probability", "prediction")


def margins_only(spark: SparkSession, folder: str, raw_col: str = "margin") -> DataFrame:
    """Raw margins only, under a caller-chosen column name."""
    out = _scored(spark, folder, BINARY_MODEL, raw_col=raw_col, prob_col="", pred_col="", output_margin=True)
    return out.select("id", raw_col)


def first_raw_element(spark: SparkSession, folder: str) -> DataFrame:
    """Element 0 of the binary model's rawPrediction vector, as a plain column."""
    return _scored(spark, folder, BINARY_MODEL).select("id", element(F.col("rawPrediction"), 0).alias("raw"))


def _labelled_scores(spark, folder) -> DataFrame:
    scored = _scored(spark, folder, BINARY_MODEL)
    return scored.where(F.col("survived").isNotNull()).select("embarked", "survived", element(F.col("probability"), 1).alias("p"))


def saved_model_auc(spark: SparkSession, folder: str) -> DataFrame:
    """Exact ROC AUC of the saved binary model against survival."""
    return binary_auc(_labelled_scores(spark, folder), F.col("p"), F.col("survived"))


def saved_model_auc_binned(spark: SparkSession, folder: str) -> DataFrame:
    """ROC AUC from score histograms (no global sort)."""
    return binned_auc(_labelled_scores(spark, folder), F.col("p"), F.col("survived"))


def auc_by_port(spark: SparkSession, folder: str) -> DataFrame:
    """ROC AUC per port of embarkation (NULL is its own segment)."""
    t = auc_table(_labelled_scores(spark, folder), F.col("p"), F.col("survived"), F.col("embarked"))
    return t.select(F.col("_seg").alias("embarked"), "positives", "negatives", "auc")


# ----- training ---------------------------------------------------------------


def _nodes(model: TreeEnsemble, spark: SparkSession) -> DataFrame:
    return model.to_dataframe(spark).select(*NODE_COLUMNS)


def train_survival(spark: SparkSession, folder: str, rounds: int = 100) -> DataFrame:
    """Logistic boosting on the nine passenger features (eta 0.3, depth 6)."""
    model = train(labelled_passengers(spark, folder), values(PASSENGER_FEATURES), F.col("survived"), BoostParams(num_round=rounds))
    return _nodes(model, spark)


def train_survival_missing(spark: SparkSession, folder: str, rounds: int = 100) -> DataFrame:
    """Logistic boosting in which NULL and NaN features are missing and learn a default branch."""
    model = train(labelled_passengers(spark, folder), values(PASSENGER_FEATURES), F.col("survived"), BoostParams(num_round=rounds))
    return _nodes(model, spark)


def train_survival_sampled(spark: SparkSession, folder: str) -> DataFrame:
    """The survival model with 80% of rows and columns per draw and double weight on survivors."""
    return train_survival_with_sampling(
        spark, folder, subsample=0.8, colsample_bytree=0.8, colsample_bylevel=0.8, scale_pos_weight=2.0
    )


def train_survival_with_sampling(
    spark: SparkSession,
    folder: str,
    rounds: int = 100,
    subsample: float = 1.0,
    colsample_bytree: float = 1.0,
    colsample_bylevel: float = 1.0,
    scale_pos_weight: float = 1.0,
    seed: int = 7,
) -> DataFrame:
    """Logistic boosting with row and column sampling and a weight on positive rows."""
    params = BoostParams(
        num_round=rounds, subsample=subsample, colsample_bytree=colsample_bytree,
        colsample_bylevel=colsample_bylevel, scale_pos_weight=scale_pos_weight, seed=seed,
    )
    model = train(labelled_passengers(spark, folder), values(PASSENGER_FEATURES), F.col("survived"), params, row_key=F.col("id"))
    return _nodes(model, spark)


REGRESSION_FEATURES = ["pClass", "sexIndex", "age", "sibSp", "parCh", "ticketIndex", "cabinIndex", "embarkedIndex"]


def train_fare(spark: SparkSession, folder: str, rounds: int = 50) -> DataFrame:
    """Squared-error boosting of fare on the other features; base_score is the mean fare."""
    indexed, _ = indexed_passengers(spark, folder)
    rows = indexed.where(F.col("fare").isNotNull() & ~F.isnan("fare"))
    model = train(rows, values(REGRESSION_FEATURES), F.col("fare"), BoostParams(objective="reg:squarederror", num_class=1, num_round=rounds, max_depth=3, eta=0.1))
    return _nodes(model, spark).withColumn("base_score", F.lit(model.base_score))


def train_stump(spark: SparkSession, folder: str, eta: float = 0.3) -> DataFrame:
    """One depth-one logistic tree from margin 0 with exact candidate thresholds.

    Every distinct value of a feature is a candidate threshold (``x < t`` goes left).
    """
    rows = labelled_passengers(spark, folder)
    feats = F.array(*[F.struct(F.lit(i).alias("f"), F.nanvl(v.cast("float"), F.lit(None).cast("float")).alias("x")) for i, v in enumerate(values(PASSENGER_FEATURES))])
    by_value = rows.select(fixed(F.lit(0.5) - F.col("survived")).alias("g"), F.inline(feats)).groupBy("f", "x").agg(
        F.sum("g").alias("G"), F.sum(fixed(F.lit(0.25))).alias("H")
    )
    best = best_exact_split(by_value, SplitParams(1.0, 0.0, 0.0, 1.0)).first()
    G, H = float(best["G"]), float(best["H"])
    model = TreeEnsemble("binary:logistic", 2, 0.0)
    if best["f"] is None:
        model.nodes = [Node(0, 0, 0, None, None, None, -eta * G / (H + 1.0), None, H)]
    else:
        model.nodes = [
            Node(0, 0, 0, int(best["f"]), float(best["threshold"]), bool(best["default_left"]), None, float(best["gain"]), H),
            Node(0, 0, 1, None, None, None, -eta * float(best["GL"]) / (float(best["HL"]) + 1.0), None, float(best["HL"])),
            Node(0, 0, 2, None, None, None, -eta * float(best["GR"]) / (float(best["HR"]) + 1.0), None, float(best["HR"])),
        ]
    return _nodes(model, spark)


def holdout_auc(spark: SparkSession, folder: str, seed: int = 42, rounds: int = 100, preview: int = 20) -> DataFrame:
    """The whole workflow: index, drop incomplete rows, assemble, split 80/20,
    train logistic boosting, score the held-out rows and report their AUC."""
    indexed, _ = indexed_passengers(spark, folder)
    return _holdout(indexed, seed, rounds, preview)


def holdout_auc_from_csv(spark: SparkSession, path: str, seed: int = 42, rounds: int = 100, preview: int = 20) -> DataFrame:
    """The same workflow starting from headerless passenger CSV files (types inferred)."""
    from sylvan.operators.dictionary import apply_dictionaries, dictionary_sizes
    from sylvan.sources.csv_files import read_headerless

    raw = read_headerless(spark, path, PASSENGER_COLUMNS)
    dictionary = fit_dictionaries(raw, PASSENGER_CATEGORIES)
    indexed = apply_dictionaries(raw, dictionary, PASSENGER_CATEGORIES, sizes=dictionary_sizes(dictionary))
    return _holdout(indexed, seed, rounds, preview)


def _holdout(indexed: DataFrame, seed: int, rounds: int, preview: int) -> DataFrame:
    complete = drop_incomplete_rows(indexed, PASSENGER_COLUMNS)
    parts = assign_split(complete, seed=seed, key="id").withColumn("features", feature_array(PASSENGER_FEATURES))
    parts = parts.checkpoint(eager=True)
    train_rows = parts.where(F.col("split") == "train")
    test_rows = parts.where(F.col("split") == "test")
    model = train(train_rows, values(PASSENGER_FEATURES), F.col("survived"), BoostParams(num_round=rounds))
    scored = score(test_rows, model, values(PASSENGER_FEATURES)).withColumn("raw", element(F.col("rawPrediction"), 0))
    if preview:
        # A bounded look at the scored held-out rows, as the workflow reports them.
        scored.select("id", "survived", "raw", "probability", "prediction").show(preview, truncate=False)
    # Ranking reads the scores several times; the rows are scored once.
    scores = scored.select(element(F.col("probability"), 1).alias("p"), "survived").checkpoint()
    auc = binary_auc(scores, F.col("p"), F.col("survived"))
    sizes = {r["split"]: int(r["n"]) for r in parts.groupBy("split").agg(F.count(F.lit(1)).alias("n")).collect()}
    return auc.select(
        F.lit(sizes.get("train", 0)).cast("bigint").alias("n_train"),
        F.lit(sizes.get("test", 0)).cast("bigint").alias("n_test"),
        "auc",
    )


def scored_preview(spark: SparkSession, folder: str, rows: int = 20) -> DataFrame:
    """The first ``rows`` passengers by id with their raw margin and prediction: a
    bounded look at scored rows (the limit is the point of this job)."""
    indexed, _ = indexed_passengers(spark, folder)
    m = saved_model(spark, folder, BINARY_MODEL)
    # Only the rows shown are scored.
    scored = score(indexed.orderBy("id").limit(rows), m.ensemble, values(m.feature_names))
    return scored.select("id", element(F.col("rawPrediction"), 0).alias("raw"), "probability", "prediction").orderBy("id")
