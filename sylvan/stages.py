"""Pipeline stages that fit into a stock ``pyspark.ml.Pipeline``.

* :class:`CategoryIndexer` / :class:`CategoryIndexerModel` - dictionaries of
  string columns (most frequent value first), kept and saved as a table.
* :class:`ArrayAssembler` - numeric columns into one ``array<double>`` (NULL as NaN).
* :class:`BoostedTreeClassifier`, :class:`BoostedTreeRegressor` and their models -
  histogram boosting trained as Spark jobs; a model saves its node table next
  to its parameters, so it reloads and scores exactly as before.

All of them save with ``write().overwrite().save(path)`` and load with
``load(path)``, alone or inside a ``PipelineModel``.
"""

from __future__ import annotations

from pyspark.ml import Estimator, Model, Transformer
from pyspark.ml.linalg import VectorUDT
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import (
    DefaultParamsReadable,
    DefaultParamsReader,
    DefaultParamsWritable,
    DefaultParamsWriter,
    MLReadable,
    MLReader,
    MLWritable,
    MLWriter,
)
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from sylvan.operators.assembler import feature_array
from sylvan.operators.boosting import BoostParams, Booster, without_marker
from sylvan.operators.dictionary import apply_dictionaries, dictionary_sizes, fit_dictionaries
from sylvan.operators.scoring import score
from sylvan.operators.trees import NODE_COLUMNS, TreeEnsemble


def _param(name: str, doc: str, conv=TypeConverters.identity) -> Param:
    return Param(Params._dummy(), name, doc, typeConverter=conv)


class _Cols(Params):
    inputCols = _param("inputCols", "input column names", TypeConverters.toListString)
    outputCols = _param("outputCols", "output column names", TypeConverters.toListString)


# ----- data-carrying persistence -------------------------------------------------


class _DataWriter(MLWriter):
    def __init__(self, instance):
        super().__init__()
        self.instance = instance

    def saveImpl(self, path: str) -> None:
        DefaultParamsWriter.saveMetadata(self.instance, path, self.sparkSession, extraMetadata=self.instance._extra_metadata())
        self.instance._save_data(f"{path}/data")


class _DataReader(MLReader):
    def __init__(self, cls):
        super().__init__()
        self.cls = cls

    def load(self, path: str):
        spark = self.sparkSession
        metadata = DefaultParamsReader.loadMetadata(path, spark)
        instance = self.cls()
        instance._resetUid(metadata["uid"])
        DefaultParamsReader.getAndSetParams(instance, metadata)
        instance._load_data(spark, f"{path}/data", metadata)
        return instance


class _DataReadWrite(MLReadable, MLWritable):
    def write(self):
        return _DataWriter(self)

    @classmethod
    def read(cls):
        return _DataReader(cls)


# ----- category dictionaries ---------------------------------------------------


class _IndexerParams(_Cols):
    handleInvalid = _param("handleInvalid", "keep, error or skip for NULL and unseen values", TypeConverters.toString)

    def __init__(self):
        super().__init__()
        self._setDefault(handleInvalid="error")


class CategoryIndexer(Estimator, _IndexerParams, DefaultParamsReadable, DefaultParamsWritable):
    """Fits a dictionary per input column: count descending, then value ascending."""

    def __init__(self, inputCols=None, outputCols=None, handleInvalid="error"):
        super().__init__()
        kwargs = {k: v for k, v in dict(inputCols=inputCols, outputCols=outputCols, handleInvalid=handleInvalid).items() if v is not None}
        self._set(**kwargs)

    def _fit(self, dataset: DataFrame) -> CategoryIndexerModel:
        cols = self.getOrDefault(self.inputCols)
        model = CategoryIndexerModel()
        model._set(inputCols=cols, outputCols=self.getOrDefault(self.outputCols), handleInvalid=self.getOrDefault(self.handleInvalid))
        model.dictionary = fit_dictionaries(dataset, cols)
        return model


class CategoryIndexerModel(Model, _IndexerParams, _DataReadWrite):
    dictionary: DataFrame | None = None

    def _transform(self, dataset: DataFrame) -> DataFrame:
        cols = self.getOrDefault(self.inputCols)
        missing = [c for c in cols if c not in dataset.columns]
        if missing:
            raise ValueError(f"input table lacks columns {missing}")
        return apply_dictionaries(dataset, self.dictionary, cols, self.getOrDefault(self.outputCols), self.getOrDefault(self.handleInvalid))

    def sizes(self) -> dict[str, int]:
        return dictionary_sizes(self.dictionary)

    def _extra_metadata(self) -> dict:
        return {}

    def _save_data(self, path: str) -> None:
        self.dictionary.write.mode("overwrite").parquet(path)

    def _load_data(self, spark, path: str, metadata: dict) -> None:
        self.dictionary = spark.read.parquet(path)


# ----- assembler --------------------------------------------------------------


class ArrayAssembler(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """Packs numeric columns, in order, into ``array<double>``; NULL becomes NaN."""

    inputCols = _param("inputCols", "input column names", TypeConverters.toListString)
    outputCol = _param("outputCol", "output column name", TypeConverters.toString)

    def __init__(self, inputCols=None, outputCol="features"):
        super().__init__()
        self._setDefault(outputCol="features")
        kwargs = {k: v for k, v in dict(inputCols=inputCols, outputCol=outputCol).items() if v is not None}
        self._set(**kwargs)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        cols = self.getOrDefault(self.inputCols)
        missing = [c for c in cols if c not in dataset.columns]
        if missing:
            raise ValueError(f"input table lacks columns {missing}")
        return dataset.withColumn(self.getOrDefault(self.outputCol), feature_array(cols))


# ----- boosted trees ------------------------------------------------------------

_LEARNER_PARAMS = {
    "objective": (TypeConverters.toString, "binary:logistic"),
    "num_class": (TypeConverters.toInt, 2),
    "num_round": (TypeConverters.toInt, 100),
    "max_depth": (TypeConverters.toInt, 6),
    "eta": (TypeConverters.toFloat, 0.3),
    "lambda": (TypeConverters.toFloat, 1.0),
    "alpha": (TypeConverters.toFloat, 0.0),
    "gamma": (TypeConverters.toFloat, 0.0),
    "min_child_weight": (TypeConverters.toFloat, 1.0),
    "max_delta_step": (TypeConverters.toFloat, 0.0),
    "max_bin": (TypeConverters.toInt, 16),
    "tree_method": (TypeConverters.toString, "hist"),
    "sketch_eps": (TypeConverters.toFloat, 0.03),
    "subsample": (TypeConverters.toFloat, 1.0),
    "colsample_bytree": (TypeConverters.toFloat, 1.0),
    "colsample_bylevel": (TypeConverters.toFloat, 1.0),
    "scale_pos_weight": (TypeConverters.toFloat, 1.0),
    "seed": (TypeConverters.toInt, 0),
    "missing": (TypeConverters.toFloat, float("nan")),
    "num_workers": (TypeConverters.toInt, 0),
    "checkpoint_path": (TypeConverters.toString, ""),
    "checkpoint_interval": (TypeConverters.toInt, 0),
    "featuresCol": (TypeConverters.toString, "features"),
    "labelCol": (TypeConverters.toString, "label"),
    "weightCol": (TypeConverters.toString, ""),
    "rowKeyCol": (TypeConverters.toString, ""),
    "predictionCol": (TypeConverters.toString, "prediction"),
    "rawPredictionCol": (TypeConverters.toString, "rawPrediction"),
    "probabilityCol": (TypeConverters.toString, "probability"),
    "outputMargin": (TypeConverters.toBoolean, False),
    "vectorOutput": (TypeConverters.toBoolean, False),
    "thresholds": (TypeConverters.toListFloat, None),
}


class _LearnerParams(Params):
    pass


for _name, (_conv, _default) in _LEARNER_PARAMS.items():
    setattr(_LearnerParams, _name, _param(_name, f"boosting parameter {_name}", _conv))


def _init_params(self, kwargs: dict) -> None:
    defaults = {k: d for k, (_, d) in _LEARNER_PARAMS.items() if d is not None}
    self._setDefault(**defaults)
    self._set(**{k: v for k, v in kwargs.items() if v is not None})


def _features(dataset: DataFrame, col: str, n: int | None = None):
    c = F.col(col)
    if isinstance(dataset.schema[col].dataType, VectorUDT):
        c = vector_to_array(c)
    if n is None:
        n = dataset.select(F.max(F.size(c))).first()[0] or 0
    return [F.coalesce(F.get(c, F.lit(i)).cast("double"), F.lit(float("nan"))) for i in range(n)], n


class _BoostedTrees(Estimator, _LearnerParams, DefaultParamsReadable, DefaultParamsWritable):
    _model_class: type = None
    _objective_default = "binary:logistic"

    def __init__(self, **kwargs):
        super().__init__()
        _init_params(self, kwargs)
        if "objective" not in kwargs:
            self._setDefault(objective=self._objective_default)

    def _boost_params(self) -> BoostParams:
        g = self.getOrDefault
        return BoostParams(
            objective=g("objective"), num_class=g("num_class"), num_round=g("num_round"), max_depth=g("max_depth"),
            eta=g("eta"), reg_lambda=g("lambda"), alpha=g("alpha"), gamma=g("gamma"),
            min_child_weight=g("min_child_weight"), max_delta_step=g("max_delta_step"), max_bin=g("max_bin"),
            tree_method=g("tree_method"), sketch_eps=g("sketch_eps"), subsample=g("subsample"),
            colsample_bytree=g("colsample_bytree"), colsample_bylevel=g("colsample_bylevel"),
            scale_pos_weight=g("scale_pos_weight"), seed=g("seed"), missing=g("missing"), num_workers=g("num_workers") or None,
            checkpoint_path=g("checkpoint_path") or None, checkpoint_interval=g("checkpoint_interval"),
        )

    def _fit(self, dataset: DataFrame):
        g = self.getOrDefault
        values, n = _features(dataset, g("featuresCol"))
        weight = F.col(g("weightCol")) if g("weightCol") else None
        key = F.col(g("rowKeyCol")) if g("rowKeyCol") else None
        ensemble = Booster(self._boost_params()).fit(dataset, values, F.col(g("labelCol")), weight, row_key=key)
        model = self._model_class()
        model.ensemble, model.num_features = ensemble, n
        for name in _LEARNER_PARAMS:
            if self.isSet(getattr(self, name)):
                model._set(**{name: g(name)})
        return model


class _BoostedTreesModel(Model, _LearnerParams, _DataReadWrite):
    ensemble: TreeEnsemble | None = None
    num_features: int = 0

    def __init__(self, **kwargs):
        super().__init__()
        _init_params(self, kwargs)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        g = self.getOrDefault
        col = g("featuresCol")
        if col not in dataset.columns:
            raise ValueError(f"input table lacks the features column {col}")
        values = [without_marker(v, g("missing")) for v in _features(dataset, col, self.num_features)[0]]
        thresholds = g("thresholds") if self.isDefined(self.thresholds) and self.isSet(self.thresholds) else None
        scored = score(
            dataset, self.ensemble, values,
            raw_col=g("rawPredictionCol") or None, prob_col=g("probabilityCol") or None,
            pred_col=g("predictionCol") or None, thresholds=thresholds, output_margin=g("outputMargin"),
        )
        # Spark's own evaluators take vectors, not arrays.
        names = [n for n in (g("rawPredictionCol"), g("probabilityCol")) if n in scored.columns] if g("vectorOutput") else []
        arrays = [n for n in names if isinstance(scored.schema[n].dataType, ArrayType)]
        return scored.withColumns({n: array_to_vector(n) for n in arrays})

    def _extra_metadata(self) -> dict:
        e = self.ensemble
        return {"objective": e.objective, "num_class": e.num_class, "base_score": e.base_score, "num_features": self.num_features}

    def _save_data(self, path: str) -> None:
        spark = SparkSession.active()
        self.ensemble.to_dataframe(spark).coalesce(1).write.mode("overwrite").parquet(path)

    def _load_data(self, spark, path: str, metadata: dict) -> None:
        nodes = spark.read.parquet(path)
        self.ensemble = TreeEnsemble.from_node_table(nodes.select(*NODE_COLUMNS), metadata["objective"], metadata["num_class"], metadata["base_score"])
        self.num_features = int(metadata.get("num_features", self.ensemble.num_features))


class BoostedTreeClassificationModel(_BoostedTreesModel):
    """A trained logistic or softmax ensemble."""


class BoostedTreeRegressionModel(_BoostedTreesModel):
    """A trained squared-error ensemble."""


class BoostedTreeClassifier(_BoostedTrees):
    _model_class = BoostedTreeClassificationModel
    _objective_default = "binary:logistic"


class BoostedTreeRegressor(_BoostedTrees):
    _model_class = BoostedTreeRegressionModel
    _objective_default = "reg:squarederror"


def model_from_saved(saved, features_col: str | None = None):
    """A scoring stage from a model kept in the ``models`` / ``tree_nodes`` tables."""
    cls = BoostedTreeRegressionModel if saved.kind == "regressor" else BoostedTreeClassificationModel
    model = cls()
    model._resetUid(saved.uid)
    model.ensemble = saved.ensemble
    model.num_features = len(saved.feature_names)
    settings = {
        "objective": saved.ensemble.objective,
        "num_class": saved.ensemble.num_class,
        "num_round": saved.num_round,
        "max_depth": saved.max_depth,
        "eta": saved.eta,
        "featuresCol": features_col or saved.features_col,
        "labelCol": saved.label_col,
        "predictionCol": saved.prediction_col or "",
        "rawPredictionCol": saved.raw_prediction_col or "",
        "probabilityCol": saved.probability_col or "",
    }
    if saved.thresholds is not None:
        settings["thresholds"] = saved.thresholds
    model._set(**settings)
    return model


def stage_kind(class_name: str | None) -> str | None:
    """classifier, regressor or feature, from a stage's class name."""
    if class_name is None:
        return None
    if class_name.endswith("ClassificationModel"):
        return "classifier"
    if class_name.endswith("RegressionModel"):
        return "regressor"
    return "feature"
