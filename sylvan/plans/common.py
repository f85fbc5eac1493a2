"""Shared steps of the jobs: passenger features, saved models, flower features."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sylvan.functions.vectors import missing_as_nan
from sylvan.operators.dictionary import apply_dictionaries, dictionary_sizes, fit_dictionaries
from sylvan.sources.saved_models import SavedModel, load_saved_models
from sylvan.sources.tables import FLOWER_MEASURES, PASSENGER_CATEGORIES, read_table

BINARY_MODEL = 1001
MULTICLASS_MODEL = 1002
REGRESSION_MODEL = 1003
THRESHOLD_BINARY_MODEL = 1004
THRESHOLD_MULTICLASS_MODEL = 1005


def indexed_passengers(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """Passengers with sexIndex, ticketIndex, cabinIndex, embarkedIndex appended.

    Dictionaries are fitted over all passenger rows (repeats counted); NULL and
    unseen values get the dictionary size.  Returns (indexed rows, dictionary).
    """
    passengers = read_table(spark, folder, "passengers")
    dictionary = fit_dictionaries(passengers, PASSENGER_CATEGORIES)
    sizes = dictionary_sizes(dictionary)
    indexed = apply_dictionaries(passengers, dictionary, PASSENGER_CATEGORIES, sizes=sizes)
    return indexed, dictionary


def labelled_passengers(spark: SparkSession, folder: str) -> DataFrame:
    """The indexed passengers whose survival is known."""
    indexed, _ = indexed_passengers(spark, folder)
    return indexed.where(F.col("survived").isNotNull())


def values(names: list[str]) -> list[Column]:
    """Double feature columns in the given order, NULL as NaN (missing)."""
    return [missing_as_nan(F.col(n)) for n in names]


def saved_model(spark: SparkSession, folder: str, model_id: int) -> SavedModel:
    return load_saved_models(read_table(spark, folder, "models"), read_table(spark, folder, "tree_nodes"), [model_id])[model_id]


def all_saved_models(spark: SparkSession, folder: str) -> dict[int, SavedModel]:
    return load_saved_models(read_table(spark, folder, "models"), read_table(spark, folder, "tree_nodes"))


def flower_values() -> list[Column]:
    return values(FLOWER_MEASURES)
