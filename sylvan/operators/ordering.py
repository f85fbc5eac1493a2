"""Global ranks and running sums in a total order, computed in parallel.

An unpartitioned window would pull every row into one task.  Instead the rows
are range-partitioned on the order, each range is summed locally, and the
per-range totals (one row per range and group, so their number is bounded by the
partition count) give each range its offset.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _order_cols(order: list[Column | str]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in order]


# Tables up to this many rows take a plain window per group instead of ranges.
SMALL_ROWS = 200_000


def running_totals(
    df: DataFrame,
    group: str,
    order: list[Column | str],
    sums: dict[str, Column],
    partitions: int | None = None,
    small_rows: int = SMALL_ROWS,
) -> DataFrame:
    """Add, per ``group``, the running total of each ``sums`` expression over ``order``.

    The order must be total within a group (ties have no defined order).  Each
    output column ``name`` holds the sum over all rows of the group up to and
    including the row.  The table is checkpointed once, so the range boundaries
    are fixed before the two passes that use them.
    """
    spark = df.sparkSession
    from sylvan.session import work_dir

    cols = _order_cols(order)
    if partitions is None and small_rows > 0 and df.count() <= small_rows:
        # The row count is checked first: only a table proven small goes through
        # one window per group.
        w = Window.partitionBy(group).orderBy(*cols).rowsBetween(Window.unboundedPreceding, Window.currentRow)
        return df.withColumns({k: F.sum(v).over(w) for k, v in sums.items()})
    work_dir(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Helper columns get a prefix that no column of the table has.
    own = "_t"
    while any(c.lower().startswith(own) for c in [*df.columns, *sums]):
        own = f"_{own}"
    pid, at_group, at_pid = f"{own}_pid", f"{own}_group", f"{own}_range"
    ranged = (
        df.withColumns({f"{own}_w_{k}": v for k, v in sums.items()})
        .repartitionByRange(n, F.col(group), *cols)
        .withColumn(pid, F.spark_partition_id())
        .checkpoint(eager=True)
    )
    local = Window.partitionBy(pid, group).orderBy(*cols).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    with_local = ranged.withColumns({f"{own}_l_{k}": F.sum(f"{own}_w_{k}").over(local) for k in sums})
    totals = ranged.groupBy(F.col(group).alias(at_group), F.col(pid).alias(at_pid)).agg(
        *[F.sum(f"{own}_w_{k}").alias(f"{own}_t_{k}") for k in sums]
    )
    before = Window.partitionBy(at_group).orderBy(at_pid).rowsBetween(Window.unboundedPreceding, -1)
    # offsets has one row per (group, range): its size is bounded by the partition count.
    offsets = totals.select(
        at_group, at_pid, *[F.coalesce(F.sum(f"{own}_t_{k}").over(before), F.lit(0)).alias(f"{own}_o_{k}") for k in sums]
    )
    out = with_local.join(F.broadcast(offsets), F.col(group).eqNullSafe(F.col(at_group)) & (F.col(pid) == F.col(at_pid)))
    out = out.withColumns({k: F.col(f"{own}_o_{k}") + F.col(f"{own}_l_{k}") for k in sums})
    return out.drop(pid, at_group, at_pid, *[f"{own}_{p}_{k}" for k in sums for p in ("w", "l", "o")])


def row_numbers(df: DataFrame, group: str, order: list[Column | str], name: str = "row_number") -> DataFrame:
    """1-based row number per ``group`` in ``order``, without a single-task window."""
    return running_totals(df, group, order, {name: F.lit(1).cast("bigint")})
