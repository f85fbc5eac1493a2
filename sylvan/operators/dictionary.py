"""Category dictionaries: fit (value counts ranked) and apply (a keyed lookup).

A dictionary is a table ``(column, value, count, index)``: per column, each
distinct non-NULL value with its row count, ranked by count descending and then
by value ascending (byte order of UTF-8, which is code-point order).  The most
frequent value gets index 0.

The table is never collected.  Applying it is a join: broadcast when the
dictionary of a column is small enough (its size is counted first), otherwise a
shuffle join in which the few values that hold a large share of the rows are
spread over several tasks by a salt.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sylvan.operators.ordering import row_numbers

# Dictionaries up to this many entries per column are broadcast.
BROADCAST_ENTRIES = 1_000_000
# A value with at least 1/HOT_SHARE of the fitted rows counts as hot; there are
# fewer than HOT_SHARE such values, so their list is small by construction.
HOT_SHARE = 1000
SALTS = 16


def fit_dictionaries(df: DataFrame, columns: list[str]) -> DataFrame:
    """Rank the distinct values of each column by count descending, then value."""
    entries = F.array(*[F.struct(F.lit(c).alias("column"), F.col(f"`{c}`").cast("string").alias("value")) for c in columns])
    counts = (
        df.select(F.explode(entries).alias("e"))
        .select("e.column", "e.value")
        .where(F.col("value").isNotNull())
        .groupBy("column", "value")
        .agg(F.count(F.lit(1)).alias("count"))
    )
    # Ranking reads the counts several times; they are made once.
    counts = counts.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        ranked = row_numbers(counts, "column", [F.col("count").desc(), F.col("value").asc()], name="rank")
        # Checkpointed once: every later lookup, size count and join reads the fitted table.
        return ranked.select("column", "value", "count", (F.col("rank") - 1).alias("index")).checkpoint(eager=True)
    finally:
        counts.unpersist()


def dictionary_sizes(dictionary: DataFrame) -> dict[str, int]:
    """Entries per column; one small aggregation, one row per column."""
    return {r["column"]: int(r["n"]) for r in dictionary.groupBy("column").agg(F.count(F.lit(1)).alias("n")).collect()}


def _hot_values(dictionary: DataFrame, column: str) -> list[str]:
    part = dictionary.where(F.col("column") == column)
    total = part.agg(F.sum("count")).first()[0] or 0
    if total == 0:
        return []
    floor = max(1, total // HOT_SHARE)
    return [r["value"] for r in part.where(F.col("count") >= floor).select("value").collect()]


def apply_dictionaries(
    df: DataFrame,
    dictionary: DataFrame,
    columns: list[str],
    outputs: list[str] | None = None,
    handle_invalid: str = "keep",
    sizes: dict[str, int] | None = None,
) -> DataFrame:
    """Append one index column (double) per input column.

    ``handle_invalid``: ``keep`` gives NULL and unseen values the dictionary size,
    ``error`` fails the job on them, ``skip`` drops their rows.
    """
    outputs = outputs or [f"{c}Index" for c in columns]
    sizes = sizes if sizes is not None else dictionary_sizes(dictionary)
    out = df
    for col, name in zip(columns, outputs):
        size = sizes.get(col, 0)
        entries = dictionary.where(F.col("column") == col).select(
            F.col("value").alias(f"_v_{name}"), F.col("index").cast("double").alias(f"_i_{name}")
        )
        key = F.col(f"`{col}`").cast("string")
        if size <= BROADCAST_ENTRIES:
            out = out.join(F.broadcast(entries), key == F.col(f"_v_{name}"), "left")
        else:
            hot = _hot_values(dictionary, col)
            salt_big = F.when(key.isin(hot), F.pmod(F.xxhash64(*[F.col(f"`{c}`") for c in df.columns]), F.lit(SALTS))).otherwise(F.lit(0))
            out = out.withColumn(f"_s_{name}", salt_big)
            salted = entries.withColumn(
                f"_t_{name}",
                F.when(F.col(f"_v_{name}").isin(hot), F.sequence(F.lit(0), F.lit(SALTS - 1))).otherwise(F.array(F.lit(0))),
            ).select("*", F.explode(f"_t_{name}").alias(f"_u_{name}")).drop(f"_t_{name}")
            out = out.join(
                salted,
                (key == F.col(f"_v_{name}")) & (F.col(f"_s_{name}") == F.col(f"_u_{name}")),
                "left",
            ).drop(f"_s_{name}", f"_u_{name}")
        found = F.col(f"_i_{name}")
        if handle_invalid == "keep":
            value = F.coalesce(found, F.lit(float(size)))
        elif handle_invalid == "error":
            value = F.when(found.isNull(), F.raise_error(F.concat(F.lit(f"unseen or NULL value in column {col}: "), F.coalesce(key, F.lit("NULL"))))).otherwise(found)
        elif handle_invalid == "skip":
            out = out.where(found.isNotNull())
            value = found
        else:
            raise ValueError(f"handle_invalid must be keep, error or skip, not {handle_invalid}")
        out = out.withColumn(name, value.cast("double")).drop(f"_v_{name}", f"_i_{name}")
    return out
