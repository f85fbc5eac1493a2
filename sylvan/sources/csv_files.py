"""Headerless CSV files read with Spark's CSV reader."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_headerless(
    spark: SparkSession,
    path: str,
    names: list[str],
    schema: str | None = None,
    infer: bool = True,
    header: bool = False,
) -> DataFrame:
    """Read CSV files and name the columns by position.

    With ``schema`` the declared (nullable) types are used; otherwise types are
    inferred.  Fields with commas or quotes are quoted, with ``""`` for a quote
    inside, so the escape character is the quote itself.
    """
    reader = spark.read.option("header", str(header).lower()).option("escape", '"').option("quote", '"')
    if schema:
        return reader.schema(schema).csv(path).toDF(*names)
    return reader.option("inferSchema", str(infer).lower()).csv(path).toDF(*names)
