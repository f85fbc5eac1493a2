"""Sharding by bytes: near-equal shards whose groups of equal texts stay whole.

Largest-differencing (Karmarkar-Karp): every partial partition has one load per
shard; the two with the largest spread are combined with their loads in opposite
order, until one is left.  Each hash bucket of groups is differenced in its own task.
The buckets' results are partial partitions themselves, one row of shard loads each,
and are combined the same way.
"""

from __future__ import annotations

import heapq

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sylvan.operators.ordering import row_numbers
from sylvan.session import work_dir

# Groups differenced in one task.  Many small groups even out what a few long texts leave
# over, so a bucket should hold thousands.
BUCKET_GROUPS = 20_000
# Every row costs this many bytes on top of its text.
ROW_BYTES = 8


def difference(loads: list[list[int]], shards: int) -> list[list[int]]:
    """Combine partial partitions into one.

    ``loads[i]`` lists the loads of partial partition ``i``, at most one per shard.
    Returns, for each of them, the final shard of each load.
    """
    parent = list(range(sum(map(len, loads))))
    heap, node = [], 0
    for i, row in enumerate(loads):
        slots = [(load, node + j) for j, load in enumerate(row)] + [(0, -1)] * (shards - len(row))
        node += len(row)
        slots.sort(reverse=True)
        heap.append((slots[-1][0] - slots[0][0], i, slots))
    heapq.heapify(heap)
    while len(heap) > 1:
        _, i, large = heapq.heappop(heap)
        _, _, small = heapq.heappop(heap)
        slots = []
        for (x, a), (y, b) in zip(large, reversed(small)):
            if a >= 0 and b >= 0:
                parent[b] = a
            slots.append((x + y, max(a, b) if a < 0 or b < 0 else a))
        slots.sort(reverse=True)
        heapq.heappush(heap, (slots[-1][0] - slots[0][0], i, slots))
    shard = {a: s for s, (_, a) in enumerate(heap[0][2])} if heap else {}

    def root(a: int) -> int:
        while parent[a] != a:
            parent[a] = a = parent[parent[a]]
        return a

    at = iter(range(len(parent)))
    return [[shard[root(next(at))] for _ in row] for row in loads]


def _difference_buckets(shards: int):
    def run(bucket: pd.DataFrame) -> pd.DataFrame:
        bucket = bucket.sort_values(["bytes", "digest"], ascending=False)
        bucket["part"] = [s for (s,) in difference([[int(b)] for b in bucket["bytes"]], shards)]
        return bucket

    return run


def shard_by_bytes(df: DataFrame, shards: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Give every row a shard so that the shards' bytes are nearly equal.

    Returns ``key``, ``size`` (UTF-8 bytes of the text plus 8), ``text_crc32``, ``shard``
    and ``slot`` (0, 1, 2, ... within the shard, by key).  Rows with equal texts share a
    shard; NULL counts as an empty text.  A group larger than a fair share gets a shard
    almost to itself.  An empty table gives an empty result.
    """
    spark = df.sparkSession
    work_dir(spark)
    whole = F.coalesce(F.col(text), F.lit(""))
    rows = df.select(
        F.col(key),
        (F.octet_length(whole) + ROW_BYTES).cast("bigint").alias("size"),
        F.crc32(whole.cast("binary")).alias("text_crc32"),
        F.md5(whole.cast("binary")).alias("digest"),
    ).checkpoint()
    sums = rows.groupBy("digest").agg(F.sum("size").alias("bytes")).checkpoint()
    buckets = sums.count() // BUCKET_GROUPS + 1
    groups = (
        sums.withColumn("bucket", F.pmod(F.xxhash64("digest"), F.lit(buckets)).cast("int"))
        .groupBy("bucket")
        .applyInPandas(_difference_buckets(shards), "digest string, bytes bigint, bucket int, part int")
        .checkpoint()
    )
    # One load per bucket and shard: a few numbers for every 20,000 groups.
    table: dict[int, list[int]] = {}
    for bucket, part, load in groups.groupBy("bucket", "part").agg(F.sum("bytes")).sort("bucket", "part").collect():
        table.setdefault(bucket, [0] * shards)[part] = load
    final = difference(list(table.values()), shards)
    moves = [(b, part, shard) for b, row in zip(table, final) for part, shard in enumerate(row)]
    moved = spark.createDataFrame(moves, "bucket int, part int, shard int")
    placed = (
        rows.join(groups.join(F.broadcast(moved), ["bucket", "part"]).select("digest", "shard"), "digest")
        .drop("digest")
    )
    return row_numbers(placed, "shard", [key, "text_crc32"], "slot").withColumn("slot", F.col("slot") - 1)
