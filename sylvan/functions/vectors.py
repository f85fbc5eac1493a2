"""Column expressions over feature vectors, all evaluated in the JVM.

Vectors arrive in Spark ML's storage layout, a struct of
``type`` (1 dense, 0 sparse), ``size``, ``indices`` and ``values``.  Inside the
package a vector is a dense ``array<double>`` in which NaN means a missing value.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F



def dense_values(v: Column) -> Column:
    """Dense ``array<double>`` of a vector struct.

    A dense vector is its values.  A sparse vector has ``size`` elements, its
    stored values at ``indices`` and 0.0 elsewhere; a stored zero and an implied
    zero are both the value 0.0.  A NULL struct gives NULL.
    """
    sparse = F.when(v["size"] <= 0, F.array().cast("array<double>")).otherwise(
        F.transform(
            F.sequence(F.lit(0), v["size"] - 1),
            lambda i: F.coalesce(
                F.get(v["values"], F.array_position(v["indices"], i).cast("int") - 1),
                F.lit(0.0),
            ),
        )
    )
    return F.when(v.isNull(), F.lit(None).cast("array<double>")).when(
        v["type"] == 1, v["values"]
    ).otherwise(sparse)


def dense_arrays(arr: Column) -> Column:
    """An array of vector structs as an array of dense arrays (NULL elements kept)."""
    return F.transform(arr, dense_values)


def to_float32(values: Column) -> Column:
    """Round every element of an ``array<double>`` to the nearest 32-bit float."""
    return F.transform(values, lambda x: x.cast("float"))


def element(vector: Column, i: int) -> Column:
    """Element ``i`` (0-based) of an array or ML vector column; NULL when absent."""
    return F.get(vector, F.lit(i))


def wrap_in_array(vector: Column) -> Column:
    """A one-element array holding the vector."""
    return F.array(vector)


def missing_as_nan(c: Column) -> Column:
    """A double column in which NULL becomes NaN."""
    return F.coalesce(c.cast("double"), F.lit(float("nan")))


def is_missing(x: Column) -> Column:
    """True for NULL or NaN."""
    return x.isNull() | F.isnan(x)
