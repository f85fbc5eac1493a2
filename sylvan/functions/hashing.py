"""Seeded, partition-independent pseudo-random numbers from row content."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TWO_32 = 4294967296


def hash_u32(seed: int | str, key: Column) -> Column:
    """An unsigned 32-bit number from the first 8 hex digits of md5('<seed>:<key>').

    The value depends only on the seed and the key, so it is the same whatever
    the partitioning or row order, and an equal SQL expression is easy to write.
    """
    text = F.concat(F.lit(f"{seed}:"), key.cast("string"))
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint")


def row_fingerprint(cols: list[Column]) -> Column:
    """A string key for rows without an id: exact copies get the same key."""
    return F.to_json(F.struct(*cols))
