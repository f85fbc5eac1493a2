"""Row cleaning and the missing-value profile."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType


def _missing(df: DataFrame, name: str):
    c = F.col(f"`{name}`")
    if isinstance(df.schema[name].dataType, (DoubleType, FloatType)):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def drop_incomplete_rows(df: DataFrame, subset: list[str] | None = None) -> DataFrame:
    """Drop every row with a NULL (or, in a float column, NaN) in any listed column.

    With no ``subset`` every column counts, so a NULL in a column whose indexer
    would keep NULLs still drops the row.  Repeated rows are kept as they are.
    """
    names = subset or df.columns
    bad = reduce(lambda a, b: a | b, [_missing(df, c) for c in names])
    return df.where(~bad)


def missing_value_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per (table, column): all rows, and rows whose value is missing.

    Each table is read once: one aggregation counts every column together.
    Empty strings are values, not missing.
    """
    parts = []
    for table, df in tables.items():
        aggs = [F.count(F.lit(1)).alias("_rows")] + [
            F.sum(F.when(_missing(df, c), 1).otherwise(0)).cast("bigint").alias(f"m{i}")
            for i, c in enumerate(df.columns)
        ]
        counted = df.agg(*aggs)
        pairs = ", ".join(f"'{c}', m{i}" for i, c in enumerate(df.columns))
        parts.append(
            counted.selectExpr(
                f"'{table}' as table",
                "_rows as rows",
                f"stack({len(df.columns)}, {pairs}) as (column, missing)",
            ).select("table", "column", "rows", F.coalesce("missing", F.lit(0)).cast("bigint").alias("missing"))
        )
    return reduce(lambda a, b: a.unionByName(b), parts)
