"""Mixing sources to target weights by repeating documents.

The words of each source are summed first.  A source's repetition rate is its target
divided by its size; a document is emitted floor(rate) times, plus once more with a
probability equal to the fraction, drawn from a seeded hash of its key.  Of several
seeds, each source uses the one whose draw brings it closest to its target.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sylvan.operators.ordering import row_numbers, running_totals
from sylvan.session import work_dir

WORD = r"[^\x20\x09-\x0D]+"
# Source tables of up to this many rows are broadcast; larger ones are joined by shuffling.
BROADCAST_SOURCES = 100_000
SEEDS = 32


def word_count(text: Column) -> Column:
    """Number of words of a text: runs of characters other than space and controls 9 to 13."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint")


def source_targets(sized: DataFrame, source: str, size: str, weights: list[int], most: float) -> DataFrame:
    """One row per source: ``source``, ``source_size`` and ``target``.

    The sources in code-point order (NULL last) take ``weights`` in turn and share the
    total size by weight.  No target exceeds ``most`` times its source's size; what a
    source cannot use is shared among the others by weight.
    """
    sums = sized.groupBy(F.col(source).alias("source")).agg(F.sum(size).alias("source_size")).withColumn("all", F.lit(0))
    placed = row_numbers(sums.checkpoint(), "all", [F.col("source").asc_nulls_last()], "place")
    turns = F.array(*map(F.lit, weights))
    capped = placed.withColumns(
        {
            "weight": F.get(turns, ((F.col("place") - 1) % len(weights)).cast("int")).cast("double"),
            "cap": F.col("source_size") * F.lit(float(most)),
        }
    ).withColumn("level", F.col("cap") / F.col("weight"))
    filled = running_totals(
        capped.checkpoint(), "all", [F.col("level"), F.col("place")],
        {"caps": F.col("cap"), "used": F.col("weight")},
    ).checkpoint()
    whole = filled.agg(F.sum("source_size").alias("total"), F.sum("weight").alias("weights"))
    # Sources fill up in the order of their level; the rest share what is left by weight.
    left = F.col("total") - F.col("caps") + F.col("cap")
    share = left / (F.col("weights") - F.col("used") + F.col("weight"))
    level = (
        filled.join(F.broadcast(whole))
        .where(F.col("level") > share)
        .agg(F.min_by(share, F.struct("level", "place")).alias("water"))
    )
    return filled.join(F.broadcast(level)).select(
        "source", "source_size", F.least(F.col("cap"), F.coalesce(F.col("water") * F.col("weight"), F.col("cap"))).alias("target")
    )


def _copies(rate: Column, key: Column, seed: Column) -> Column:
    """floor(rate), plus one if the key's draw falls below the rate's fraction."""
    draw = F.pmod(F.xxhash64(seed, key.cast("string")), F.lit(1 << 32)) / F.lit(float(1 << 32))
    return (F.floor(rate) + (draw < rate - F.floor(rate)).cast("int")).cast("int")


def repeat_to_targets(
    df: DataFrame,
    weights: list[int],
    most: float = 3.0,
    key: str = "doc_id",
    source: str = "source",
    size: str = "size",
) -> DataFrame:
    """Append ``source_size``, ``target`` and ``copies``, the times each row enters the mix.

    ``size`` names the column of row sizes.  A draw depends on the seed and the key alone,
    so reruns agree and rows with equal keys are drawn alike.  Sources without any words
    have no copies.  An empty table stays empty.  Columns already called ``source_size``,
    ``target`` or ``copies`` are replaced.
    """
    work_dir(df.sparkSession)
    narrow = df.select(F.col(key).alias("key"), F.col(source).alias("source"), F.col(size).alias("size")).checkpoint()
    targets = source_targets(narrow, "source", "size", weights, most)
    targets = targets.withColumn("_rate", F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0))
    targets = targets.withColumnRenamed("source", "_source").checkpoint()
    small = targets.count() <= BROADCAST_SOURCES

    def with_targets(rows: DataFrame, name: str, rates: DataFrame) -> DataFrame:
        return rows.join(F.broadcast(rates) if small else rates, F.col(name).eqNullSafe(F.col("_source")))

    off = [
        F.abs(F.sum(F.col("size") * _copies(F.col("_rate"), F.col("key"), F.lit(s))) - F.first("target")) for s in range(SEEDS)
    ]
    seeds = (
        with_targets(narrow, "source", targets)
        .groupBy(F.col("_source").alias("_drawn"))
        .agg(F.array(*off).alias("off"))
        .select("_drawn", (F.array_position("off", F.array_min("off")) - 1).cast("int").alias("_seed"))
    )
    rates = targets.join(seeds, F.col("_source").eqNullSafe(F.col("_drawn"))).drop("_drawn").checkpoint()
    rows = with_targets(df.drop("source_size", "target", "copies"), source, rates)
    return rows.withColumn("copies", _copies(F.col("_rate"), F.col(key), F.col("_seed"))).drop("_source", "_seed", "_rate")


def emit_copies(df: DataFrame, copies: str = "copies") -> DataFrame:
    """Repeat every row as often as its ``copies`` column says, and drop that column."""
    return df.withColumn(copies, F.explode(F.array_repeat(F.lit(0), F.col(copies)))).drop(copies)
