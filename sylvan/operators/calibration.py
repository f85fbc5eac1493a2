"""Isotonic calibration: the non-decreasing function of a score that fits a 0/1 outcome best.

Neighbouring scores are pooled until the share of positives rises from step to step.  Pooling may
start anywhere: each task pools its own range of scores, and only the steps that are left meet, range
by range, until one task holds them all.  Shares are compared as whole-number products, so the
steps depend on neither row order nor partitioning.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sylvan.operators.ordering import running_totals
from sylvan.session import work_dir

STEPS = "score_from float, score_to float, rows bigint, positives bigint"


def pool(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge steps in ascending order until their shares of positives rise strictly."""
    steps: list[list] = []
    for batch in batches:
        for step in zip(*(column.to_pylist() for column in batch.columns)):
            steps.append(list(step))
            while len(steps) > 1 and steps[-2][3] * steps[-1][2] >= steps[-1][3] * steps[-2][2]:
                _, top, rows, positives = steps.pop()
                steps[-1][1:] = [top, steps[-1][2] + rows, steps[-1][3] + positives]
    if steps:
        kinds = (pa.float32(), pa.float32(), pa.int64(), pa.int64())
        columns = [pa.array(c, kind) for c, kind in zip(zip(*steps), kinds)]
        yield pa.RecordBatch.from_arrays(columns, ["score_from", "score_to", "rows", "positives"])


def isotonic_steps(df: DataFrame, score: Column, label: Column) -> DataFrame:
    """``step, score_from, score_to, rows, positives, calibrated`` for scores rounded to 32-bit floats."""
    spark = df.sparkSession
    work_dir(spark)
    s = score.cast("float")
    counts = df.where(score.isNotNull() & label.isNotNull()).groupBy(s.alias("score_from")).agg(
        F.count("*").alias("rows"), F.sum((label > 0.5).cast("bigint")).alias("positives")
    )
    steps = counts.select("score_from", F.col("score_from").alias("score_to"), "rows", "positives")
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    while True:
        ranged = steps.repartitionByRange(parts, "score_from") if parts > 1 else steps.coalesce(1)
        steps = ranged.sortWithinPartitions("score_from").mapInArrow(pool, STEPS).checkpoint()
        if parts == 1:
            break
        # Far fewer steps are left than there were scores.
        parts = parts // 16 or 1
    numbered = steps.select(F.monotonically_increasing_id().cast("int").alias("step"), "*")
    return numbered.withColumn("calibrated", F.col("positives") / F.col("rows"))


def probability_of_step(df: DataFrame, steps: DataFrame, score: Column, out: str, key: str) -> DataFrame:
    """Add the calibrated value of each row's score: that of the last step that starts at or below it.

    Scores below the first step take its value; without steps, and for NULL scores, it is NULL.  ``key`` is a
    column that tells rows with equal scores apart, so that they can be spread.
    """
    # What each step adds to the rows and positives of the one before it: the running sums are then
    # those of the step that a score falls in.  The steps are few and lie in one partition.
    before = lambda c: F.col(c) - F.lag(c, 1, 0).over(Window.orderBy("step"))
    first = F.when(F.col("step") > 0, F.col("score_from")).otherwise(F.lit(float("-inf")))
    starts = steps.select(first.cast("float").alias("_s"), before("rows").alias("_n"), before("positives").alias("_p"))
    none = F.lit(0).cast("bigint")
    rows = df.withColumns({"_s": score.cast("float"), "_n": none, "_p": none, "_row": F.lit(True)})
    both = rows.unionByName(starts, allowMissingColumns=True).withColumn("_all", F.lit(0))
    order = [F.col("_s").asc_nulls_last(), F.col("_row").asc_nulls_first(), F.col(key)]
    placed = running_totals(both, "_all", order, {"_rows": F.col("_n"), "_positives": F.col("_p")}).where("_row")
    value = F.when(F.col("_s").isNotNull(), F.try_divide("_positives", "_rows"))
    return placed.withColumn(out, value).select(*df.columns, out)
