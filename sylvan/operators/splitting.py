"""Reproducible train/test splits by hashing a key with a seed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sylvan.functions.hashing import TWO_32, hash_u32, row_fingerprint


def split_side(key: Column, seed: int, weights: list[float], names: list[str]) -> Column:
    """The part a key falls in: its hash compared with cumulative weights.

    Rows with the same key always land together, and the assignment depends only
    on seed and key, never on partitioning or row order.
    """
    total = float(sum(weights))
    u = hash_u32(seed, key)
    side = F.lit(names[-1])
    acc = 0.0
    bounds = []
    for w in weights[:-1]:
        acc += w / total
        bounds.append(int(acc * TWO_32))
    for name, bound in reversed(list(zip(names[:-1], bounds))):
        side = F.when(u < F.lit(bound), F.lit(name)).otherwise(side)
    return side


def assign_split(
    df: DataFrame,
    seed: int = 42,
    weights: tuple[float, ...] = (0.8, 0.2),
    names: tuple[str, ...] = ("train", "test"),
    key: str | None = None,
    out: str = "split",
) -> DataFrame:
    """Add a column naming each row's part.  Without a key, exact copies share a part."""
    k = F.col(key) if key else row_fingerprint([F.col(f"`{c}`") for c in df.columns])
    return df.withColumn(out, split_side(k, seed, list(weights), list(names)))


def random_split(df: DataFrame, seed: int = 42, weights=(0.8, 0.2), key: str | None = None) -> list[DataFrame]:
    """Disjoint parts in the given proportions (approximate), one DataFrame each."""
    names = [f"p{i}" for i in range(len(weights))]
    tagged = assign_split(df, seed, tuple(weights), tuple(names), key, out="_part")
    return [tagged.where(F.col("_part") == n).drop("_part") for n in names]
