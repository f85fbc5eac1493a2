"""Fingerprints of texts by locally consistent parsing.

A text is a string of symbols, at first its UTF-8 bytes.  Deterministic coin tossing gives
each symbol a label from a small set, using its neighbours alone, and cuts the string
before every label that is larger than both neighbours.  Each phrase gets a name, the names
are the symbols of the next level, and so on.  Where two texts share a passage, the phrases
inside it have the same names, whatever stands before it.  A fingerprint keeps a fixed
number of minima over the names of the higher levels.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sylvan.llm.words import blocks, mix, text_bytes

BINS = 64
LEVELS = 4


def labels(symbols: np.ndarray, heads: np.ndarray) -> np.ndarray:
    """Labels from 0 to 7; neighbours within a text differ if their symbols do."""
    for _ in range(3):
        before = np.roll(symbols, 1)
        before[heads] = ~symbols[heads]
        differ = symbols ^ before
        bit = np.bitwise_count((differ & (~differ + symbols.dtype.type(1))) - symbols.dtype.type(1))
        symbols = 2 * bit + ((symbols >> bit.astype(symbols.dtype)) & symbols.dtype.type(1)).astype(np.uint8)
    return symbols


def next_level(symbols: np.ndarray, heads: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Names of the phrases and the first phrase of each text; ``heads`` are its first symbols."""
    is_head = np.zeros(len(symbols), bool)
    is_head[heads] = True
    # A run of one symbol counts as a single symbol, named by the symbol and its length.
    kept = np.flatnonzero(is_head | (symbols != np.roll(symbols, 1)))
    run = np.diff(kept, append=len(symbols)).astype(np.uint64)
    named = symbols[kept].astype(np.uint64)
    if symbols.dtype == np.uint8:
        compact = (named + (np.minimum(run, 1 << 23) - np.uint64(1)) * np.uint64(256)).astype(np.uint32)
    else:
        compact = np.where(run > 1, mix(named + run), named)
    heads = np.searchsorted(kept, heads)
    label = labels(compact, heads)
    start = (label > np.roll(label, 1)) & (label > np.roll(label, -1))
    start[heads - 1] = False  # The last symbol of a text never looks at the next text.
    start[heads] = True
    first = np.flatnonzero(start)
    place = np.arange(len(compact)) - np.repeat(first, np.diff(first, append=len(compact)))
    terms = mix(compact.astype(np.uint64) + place.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    return mix(np.add.reduceat(terms, first)), np.searchsorted(first, heads)


def fingerprints(texts: pa.Array) -> np.ndarray:
    """One row of 64 numbers per text; 0 marks an empty place.  Equal texts have equal rows."""
    data, bounds = text_bytes(texts)
    out = np.zeros((len(texts), BINS), np.uint16)
    filled = np.flatnonzero(np.diff(bounds))
    if not len(filled):
        return out
    symbols, heads, keys = data, bounds[filled], []
    for level in range(LEVELS):
        symbols, heads = next_level(symbols, heads)
        if level:
            owner = np.repeat(np.arange(len(filled)), np.diff(heads, append=len(symbols))).astype(np.uint64)
            place = owner * np.uint64(BINS) + (symbols >> np.uint64(58))
            order = (symbols >> np.uint64(16)) & np.uint64(0xFFFFFF)
            keys.append((place << np.uint64(40)) | (order << np.uint64(16)) | np.maximum(symbols & np.uint64(0xFFFF), 1))
    ranked = np.sort(np.concatenate(keys))
    place = ranked >> np.uint64(40)
    least = ranked[np.concatenate(([True], place[1:] != place[:-1]))]
    place = (least >> np.uint64(40)).astype(np.int64)
    out[filled[place // BINS], place % BINS] = (least & np.uint64(0xFFFF)).astype(np.uint16)
    return out


def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Estimated share of common names, row by row, from 0 to 1; two empty texts are alike."""
    used = ((a > 0) | (b > 0)).sum(1)
    same = ((a == b) & (a > 0)).sum(1)
    return np.where(used > 0, same / np.maximum(used, 1), 1.0)


def as_text(prints: np.ndarray) -> pa.Array:
    """Fingerprints as hexadecimal strings."""
    return pa.array([row.tobytes().hex() for row in prints.astype(">u2")], pa.string())


def with_next_row(df: DataFrame, key: str) -> DataFrame:
    """Group rows for tasks that need each row's successor in key order.

    Appends ``part`` and ``tail``: within a partition, rows are sorted by both and then by
    key.  The last row of a part is a copy of the row that follows it in the next part, or of
    the very first row after the last part; it has ``tail`` set.  NULL keys come first.
    """
    spark = df.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    place = F.coalesce(F.col(key).cast("double"), F.lit(-1.7e308)).alias("place")
    keys = df.select(place)
    cuts = sorted(set(keys.agg(F.percentile_approx("place", [i / parts for i in range(1, parts)] or [0.5], 10_000)).first()[0] or []))
    bucket = Bucketizer(splits=[-float("inf"), *(cuts or [0.0]), float("inf")], inputCol="place", outputCol="part")
    # One row per part, so the number collected is the partition count.
    first = sorted((r["part"], r["least"]) for r in bucket.transform(keys).groupBy("part").agg(F.min("place").alias("least")).collect())
    before = [(least, first[i - 1][0]) for i, (_, least) in enumerate(first)]
    heads = F.broadcast(spark.createDataFrame(before, "place double, earlier double"))
    placed = bucket.transform(df.withColumn("place", place)).join(heads, "place", "left")
    own = F.struct(F.col("part"), F.lit(False).alias("tail"))
    copy = F.struct(F.col("earlier").alias("part"), F.lit(True).alias("tail"))
    both = F.when(F.col("earlier").isNull(), F.array(own)).otherwise(F.array(own, copy))
    return (
        placed.withColumn("_at", F.explode(both))
        .select(*df.columns, F.col("_at.part").alias("part"), F.col("_at.tail").alias("tail"))
        .repartition(parts, "part")
        .sortWithinPartitions("part", "tail", key)
    )


def edited(text: str, following: str) -> str:
    """The text with its last quarter replaced by the start of the following text."""
    cut = len(text) // 4
    return text[: len(text) - cut] + following[:cut]


def compare_with_edits(df: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Fingerprint every text and an edited copy of it, and compare it with both neighbours.

    The edited copy ends in the start of the next text in key order (after the last: the
    first).  Returns ``key``, ``n_chars``, ``edited_sha256``, ``fingerprint``,
    ``edited_fingerprint``, ``near_edited`` and ``near_next``.  NULL counts as empty text.
    """
    kind = df.schema[key].dataType.simpleString()
    schema = (
        f"`{key}` {kind}, n_chars bigint, edited_sha256 string, fingerprint string, edited_fingerprint string, "
        "near_edited double, near_next double"
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for block in blocks(batches, text):
            table = pa.Table.from_batches([block] if held is None else [held, block]).combine_chunks()
            held = block.slice(block.num_rows - 1)
            rows = table.to_batches()[0]
            part, tail = rows.column("part").to_numpy(), rows.column("tail").to_numpy(zero_copy_only=False)
            at = np.flatnonzero(~tail[:-1] & (part[1:] == part[:-1]))
            if not len(at):
                continue
            texts = [t or "" for t in rows.column(text).to_pylist()]
            edits = [edited(texts[i], texts[i + 1]) for i in at]
            prints, edit_prints = fingerprints(pa.array(texts)), fingerprints(pa.array(edits))
            yield pa.RecordBatch.from_arrays(
                [
                    rows.column(key).take(pa.array(at)),
                    pa.array([len(texts[i]) for i in at], pa.int64()),
                    pa.array([hashlib.sha256(t.encode()).hexdigest() for t in edits]),
                    as_text(prints[at]),
                    as_text(edit_prints),
                    pa.array(likeness(prints[at], edit_prints)),
                    pa.array(likeness(prints[at], prints[at + 1])),
                ],
                [key, "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"],
            )

    return with_next_row(df.select(key, text), key).mapInArrow(run, schema)
