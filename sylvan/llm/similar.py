"""Similarity join: documents whose word five-grams have a Jaccard similarity of 0.8 or more.

Every document gets 96 MinHash values.  Documents that agree on one of 24 bands of four
values are candidates; two documents at similarity 0.8 miss all bands with a probability
under 0.00001.  Candidates are compared a few values at a time, and a pair is dropped as soon
as the posterior probability that it reaches the threshold falls below a tolerance.  What
remains is compared exactly.

Large groups are cut into chunks, and every two chunks meet in a task of their own.  Tasks
return links that connect a group and counts per document, never all of its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from math import comb

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sylvan.llm.components import components, roots
from sylvan.llm.words import WordBatch, blocks, hash_words, inside, mix, window_hashes
from sylvan.session import work_dir

SHINGLE, THRESHOLD = 5, 0.8
BANDS, ROWS = 24, 4
HASHES = BANDS * ROWS
STEP = 16
TOLERANCE = 1e-6
CHUNK = 512


@cache
def fewest_matches(threshold: float = THRESHOLD, tolerance: float = TOLERANCE) -> list[int]:
    """Matches that a pair needs after 1, 2, ... compared values to stay a candidate.

    With a uniform prior, ``m`` matches among ``n`` values leave the similarity Beta(m + 1,
    n - m + 1); its mass above the threshold is a binomial sum.
    """

    def reaches(m: int, n: int) -> float:
        return sum(comb(n + 1, i) * threshold**i * (1 - threshold) ** (n + 1 - i) for i in range(m + 1))

    return [next(m for m in range(n + 1) if reaches(m, n) >= tolerance) for n in range(1, HASHES + 1)]


def shingles(words: WordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every text's five-word runs, and where each text's begin.

    A text of one to four words has one shingle, all of them.
    """
    size = np.diff(words.starts)
    keep = inside(words.starts, SHINGLE)
    runs = mix(window_hashes(words.hashes, SHINGLE))
    short = np.flatnonzero((size > 0) & (size < SHINGLE))
    for i in short:
        a, b = words.starts[i], words.starts[i + 1]
        runs[a] = mix(window_hashes(words.hashes[a:b], int(b - a)) + np.uint64(b - a))[0]
        keep[a] = True
    return runs[keep], np.concatenate(([0], np.cumsum(keep)))[words.starts]


def signatures(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """MinHash values (texts x 96); texts must have a shingle each."""
    out = np.empty((len(starts) - 1, HASHES), np.uint32)
    factors = mix(np.arange(HASHES, dtype=np.uint64)) | np.uint64(1)
    for i, factor in enumerate(factors):
        out[:, i] = np.minimum.reduceat((values * factor >> np.uint64(32)).astype(np.uint32), starts[:-1])
    return out


def sketches(df: DataFrame, key: str, text: str) -> DataFrame:
    """``id``, ``same`` (equal for equal word sequences), ``bands`` and ``signature`` of texts; all but ``id``
    are NULL for texts without words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, text):
            words = hash_words(block.column(text))
            size = np.diff(words.starts)
            filled, none = np.flatnonzero(size), np.flatnonzero(size == 0)
            if len(none):
                nulls = [pa.nulls(len(none), kind) for kind in (pa.binary(), pa.list_(pa.int64()), pa.binary())]
                yield pa.RecordBatch.from_arrays([block.column(key).take(pa.array(none)), *nulls], ["id", "same", "bands", "signature"])
            if not len(filled):
                continue
            values, starts = shingles(words)
            found = signatures(values, np.append(starts[filled], len(values)))
            band = np.zeros((len(filled), BANDS), np.uint64)
            for i in range(ROWS):
                band = mix(band + found[:, i::ROWS].astype(np.uint64) + np.arange(BANDS, dtype=np.uint64))
            place = np.arange(len(words.hashes), dtype=np.uint64) - np.repeat(words.starts[:-1], np.diff(words.starts)).astype(np.uint64)
            both = [np.add.reduceat(mix(words.hashes + place * np.uint64(k)), words.starts[filled]) for k in (3, 5)]
            slim = np.ascontiguousarray(found.astype(np.uint16))
            yield pa.RecordBatch.from_arrays(
                [
                    block.column(key).take(pa.array(filled)),
                    pa.array([a.tobytes() for a in np.column_stack(both)], pa.binary()),
                    pa.ListArray.from_arrays(pa.array(np.arange(0, band.size + 1, BANDS, dtype=np.int32)), pa.array(band.ravel().view(np.int64))),
                    pa.array([row.tobytes() for row in slim], pa.binary()),
                ],
                ["id", "same", "bands", "signature"],
            )

    kind = df.schema[key].dataType.simpleString()
    return df.select(key, text).mapInArrow(run, f"id {kind}, same binary, bands array<bigint>, signature binary")


def in_chunks(members: DataFrame) -> DataFrame:
    """Send rows of (``group``, ``size``, ``id``, ...) to the pairs of chunks ``i <= j`` they belong to."""
    parts = F.ceil(F.col("size") / CHUNK).cast("int")
    own = members.withColumn("own", F.pmod(F.xxhash64("id"), parts).cast("int"))
    met = own.withColumn("_other", F.explode(F.sequence(F.lit(0), parts - 1)))
    return met.withColumns({"i": F.least("own", "_other"), "j": F.greatest("own", "_other")}).drop("_other", "size")


def likely(group: pd.DataFrame) -> pd.DataFrame:
    """Links that connect all candidates which pass the incremental comparison."""
    group = group.drop_duplicates("id")  # A repeated row is compared once.
    rows = np.stack([np.frombuffer(s, np.uint16) for s in group["signature"]])
    a, b = np.triu_indices(len(rows), 1)
    own = group["own"].to_numpy()
    if group["i"].iloc[0] != group["j"].iloc[0]:
        a, b = a[own[a] != own[b]], b[own[a] != own[b]]
    matches, need = np.zeros(len(a), np.int64), fewest_matches()
    for at in range(0, HASHES, STEP):
        matches += (rows[a, at : at + STEP] == rows[b, at : at + STEP]).sum(1)
        live = matches >= need[at + STEP - 1]
        a, b, matches = a[live], b[live], matches[live]
    links = np.zeros((len(rows), len(rows)), bool)
    links[a, b] = links[b, a] = True
    ids = group["id"].to_numpy()
    return pd.DataFrame({"a": ids, "b": ids[roots(links)]}).query("a != b")


def verified(group: pd.DataFrame) -> pd.DataFrame:
    """Per document: a document it is linked with (or itself) and the copies it links to, exactly."""
    group = group.drop_duplicates("id")
    sets = [np.asarray(s) for s in group["shingles"]]
    size = np.array([len(s) for s in sets])
    _, item, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    owner = np.repeat(np.arange(len(sets)), size)
    shared = count[item] > 1  # The others are in one set only.
    item, owner = np.unique(item[shared], return_inverse=True)[1], owner[shared]
    common = np.zeros((len(sets), len(sets)), np.float32)
    for at in range(0, int(item.max(initial=-1)) + 1, 4096):
        here = (item >= at) & (item < at + 4096)
        block = np.zeros((len(sets), 4096), np.float32)
        block[owner[here], item[here] - at] = 1
        common += block @ block.T
    links = common >= THRESHOLD * (size[:, None] + size[None, :] - common) - 1e-3
    own = group["own"].to_numpy()
    links &= (own[:, None] != own[None, :]) if group["i"].iloc[0] != group["j"].iloc[0] else ~np.eye(len(sets), dtype=bool)
    ids = group["id"].to_numpy()
    return pd.DataFrame({"a": ids, "b": ids[roots(links)], "links": links @ group["copies"].to_numpy()})


def similar_documents(df: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: ``key``, ``class_id`` and ``links``.

    Documents are linked at a Jaccard similarity of 0.8 or more of their five-word runs.
    ``class_id`` is the smallest key that a document is connected with through links, and
    ``links`` the number of documents linked with it.  Documents without words are not linked:
    they have their own key as class.  Every row of ``df`` gives one row.  Repeated rows count as documents of
    their own.  Different texts should not share a key.  Rows without a key are only compared with equal texts.
    """
    work_dir(df.sparkSession)
    kind = df.schema[key].dataType.simpleString()
    every = sketches(df, key, text).checkpoint()
    filled = every.where("same IS NOT NULL")
    groups = filled.groupBy("same").agg(F.min("id").alias("id"), F.count("*").alias("copies")).checkpoint()
    single = filled.join(groups.select("same", "id", "copies"), ["same", "id"])
    # Buckets with the same members are compared once.
    banded = single.select("id", F.posexplode("bands").alias("band", "value"))
    buckets = banded.groupBy("band", "value").agg(
        F.count("*").alias("size"), F.bit_xor(F.xxhash64("id")).alias("sum"), F.min("id").alias("least")
    )
    chosen = buckets.where("size > 1").groupBy("size", "sum", "least").agg(F.min(F.struct("band", "value")).alias("at"))
    chosen = chosen.select("size", "at.band", "at.value").checkpoint()
    members = banded.join(chosen, ["band", "value"]).join(single.select("id", "signature"), "id")
    members = members.withColumn("group", F.xxhash64("band", "value")).select("group", "size", "id", "signature")
    near = in_chunks(members).groupBy("group", "i", "j").applyInPandas(likely, f"a {kind}, b {kind}")
    found = components(near)
    family = found.select(F.col("node").alias("id"), F.col("root").alias("group"))
    family = family.union(found.select("root", "root").distinct()).checkpoint()
    sizes = family.groupBy("group").agg(F.count("*").alias("size"))
    held = family.join(sizes, "group").join(groups.select("id", "copies"), "id")

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, text):
            values, starts = shingles(hash_words(block.column(text)))
            lists = [np.unique(values[a:b]).view(np.int64) for a, b in zip(starts, starts[1:])]
            made = pa.array(lists, pa.list_(pa.int64()))
            names = ["id", "group", "size", "copies"]
            yield pa.RecordBatch.from_arrays([*(block.column(n) for n in names), made], [*names, "shingles"])

    texts = df.select(F.col(key).alias("id"), F.col(text).alias(text)).join(held, "id")
    with_sets = texts.mapInArrow(sets, f"id {kind}, group {kind}, size bigint, copies bigint, shingles array<bigint>")
    exact = in_chunks(with_sets).groupBy("group", "i", "j").applyInPandas(verified, f"a {kind}, b {kind}, links bigint")
    exact = exact.checkpoint()
    classes = components(exact.select("a", "b"))
    counts = exact.groupBy(F.col("a").alias("id")).agg(F.sum("links").alias("others"))
    grouped = groups.join(classes, F.col("id") == F.col("node"), "left").join(counts, "id", "left")
    grouped = grouped.select(
        "same", F.coalesce("root", "id").alias("class_id"), (F.coalesce("others", F.lit(0)) + F.col("copies") - 1).alias("links")
    )
    return every.select("id", "same").join(grouped, "same", "left").select(
        F.col("id").alias(key), F.coalesce("class_id", "id").alias("class_id"), F.coalesce("links", F.lit(0)).alias("links")
    )
