"""Jobs over batches of feature vectors: flatten, narrow, score, regroup, attach."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sylvan.operators.nested import (
    attach_predictions,
    flatten_with_position,
    narrow_to_float32,
    regroup_ordered,
    score_flat,
    score_vector_arrays,
)
from sylvan.plans.common import all_saved_models
from sylvan.sources.tables import read_table


def _batches(spark, folder) -> DataFrame:
    return read_table(spark, folder, "vector_batches")


def _models(spark, folder):
    return {mid: (m.ensemble, len(m.feature_names)) for mid, m in all_saved_models(spark, folder).items()}


def flattened_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """One row per array element: batch_id, model_id, position, dense vector."""
    return flatten_with_position(_batches(spark, folder), extra=["model_id"]).select("batch_id", "model_id", F.col("pos").cast("int"), "vector")


def float32_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Every non-NULL vector as dense 32-bit floats, with its batch and position."""
    flat = flatten_with_position(_batches(spark, folder))
    return narrow_to_float32(flat).select("batch_id", F.col("pos").cast("int"), "values")


def _per_batch(spark, folder) -> DataFrame:
    batches = _batches(spark, folder).dropDuplicates(["batch_id"])
    flat = flatten_with_position(batches, extra=["model_id"])
    return regroup_ordered(score_flat(flat, _models(spark, folder)))


def regrouped_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """One ordered prediction array per distinct batch with a non-empty array."""
    return _per_batch(spark, folder).select("batch_id", "arrayed_output")


def attached_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Every batch row with its prediction array joined on batch_id."""
    batches = _batches(spark, folder)
    return attach_predictions(batches, _per_batch(spark, folder))


def scored_arrays(spark: SparkSession, folder: str) -> DataFrame:
    """Every batch row with one prediction per vector, scored inside the row."""
    return score_vector_arrays(_batches(spark, folder), _models(spark, folder))
