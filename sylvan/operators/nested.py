"""Arrays of feature vectors per row: flatten, score, regroup, attach.

Scoring an array column happens inside the row (``score_vector_arrays``), so no
row can be misaligned and nothing is shuffled.  The flatten / regroup / attach
operators give the keyed route for the same result: flatten with the parent key
and position, score each vector, collect per key in position order, and join
back by key, never by position.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sylvan.functions.vectors import dense_arrays, to_float32
from sylvan.operators.scoring import nested_scorer, spread
from sylvan.operators.trees import TreeEnsemble


def flatten_with_position(df: DataFrame, key: str = "batch_id", extra: list[str] | None = None, arrays: str = "array_features") -> DataFrame:
    """One row per element of every non-NULL array: key, pos (0-based), dense vector.

    NULL elements become NULL vectors; NULL and empty arrays give no rows.
    """
    cols = [key] + (extra or [])
    return df.select(*cols, F.posexplode(dense_arrays(F.col(arrays))).alias("pos", "vector"))


def narrow_to_float32(flat: DataFrame, key: str = "batch_id") -> DataFrame:
    """Non-NULL vectors as ``array<float>`` in full dense form."""
    return flat.where(F.col("vector").isNotNull()).select(key, "pos", to_float32(F.col("vector")).alias("values"))


def score_flat(flat: DataFrame, models: dict[int, tuple[TreeEnsemble, int]]) -> DataFrame:
    """Score each flattened vector with its row's model: ``prediction array<float>``."""
    predict = nested_scorer(models)
    flat = flat if flat.isStreaming else spread(flat)
    return flat.withColumn("prediction", F.get(predict(F.col("model_id"), F.array(F.col("vector"))), F.lit(0)))


def regroup_ordered(scored: DataFrame, key: str = "batch_id") -> DataFrame:
    """One ordered prediction array per key.  Copies of a parent row give one row.

    A group holds the elements of one parent array, so its size is bounded by the
    largest input array, not by the data.
    """
    return scored.groupBy(key).agg(
        F.transform(F.array_sort(F.collect_list(F.struct("pos", "prediction"))), lambda s: s["prediction"]).alias("arrayed_output")
    )


def attach_predictions(df: DataFrame, per_key: DataFrame, key: str = "batch_id", arrays: str = "array_features") -> DataFrame:
    """Join per-key prediction arrays onto every row by key (rows and repeats kept)."""
    joined = df.join(per_key, key, "left")
    out = (
        F.when(F.col(arrays).isNull(), F.lit(None).cast("array<array<float>>"))
        .when(F.size(arrays) == 0, F.array().cast("array<array<float>>"))
        .otherwise(F.col("arrayed_output"))
    )
    return joined.withColumn("arrayed_output", out).select(*df.columns, "arrayed_output")


def score_vector_arrays(
    df: DataFrame,
    models: dict[int, tuple[TreeEnsemble, int]],
    arrays: str = "array_features",
    model_col: str = "model_id",
    dense: bool = False,
) -> DataFrame:
    """Append ``arrayed_output``: element i is the prediction for element i of the array.

    ``arrays`` holds vector structs, or dense ``array<double>`` vectors when ``dense``.
    """
    predict = nested_scorer(models)
    source = df if df.isStreaming else spread(df)
    return source.withColumn("arrayed_output", predict(F.col(model_col), F.col(arrays)))
