"""The trie of conversation prefixes: what many conversations share, counted once.

A node stands for the first ``depth`` turns of one or more conversations.  Its totals cover all
nodes below it.  They are found by time-forward processing: within a shard, nodes are sorted
by falling depth, and each one sends its totals to its parent through a priority queue that
keeps its memory bounded by writing sorted runs to files.  A shard holds whole stretches of
some conversations, so a node can lie in several shards; its totals are the sum over them.  The roots of
stretches that start deeper down send their totals on in the same way.
"""

from __future__ import annotations

import hashlib
import heapq
import pickle
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sylvan.llm import files
from sylvan.operators.ordering import running_totals
from sylvan.session import fresh_folder, work_dir

# Turns of a conversation that lie in one shard at most.
STRETCH = 1024
# Messages that a queue holds in memory.
QUEUE = 500_000
# Characters of a piece of a node's list of ids.
PIECE = 1 << 20
NODE = ["depth", "a", "b"]


class SpillingQueue:
    """A priority queue of (key, totals) that writes sorted runs to ``folder`` beyond ``limit`` entries."""

    def __init__(self, folder: str, limit: int = QUEUE):
        self.folder, self.limit = folder, limit
        self.heap: list[tuple] = []
        self.fronts: list[tuple] = []
        self.runs: list[tuple[str, Iterator]] = []

    def push(self, key: tuple, totals: tuple) -> None:
        if len(self.heap) >= self.limit:
            self.spill()
        heapq.heappush(self.heap, (key, totals))

    def spill(self) -> None:
        path, out = files.create(self.folder, "queue", ".run")
        with out:
            for entry in sorted(self.heap):
                out.write(pickle.dumps(entry))
        self.heap = []
        self.runs.append((path, self.read(path)))
        self.advance(len(self.runs) - 1)

    @staticmethod
    def read(path: str) -> Iterator[tuple]:
        with files.open_file(path) as run:
            end = run.size()
            while run.tell() < end:
                yield pickle.load(run)

    def advance(self, run: int) -> None:
        path, entries = self.runs[run]
        entry = next(entries, None)
        if entry is None:
            files.remove(path)
        else:
            heapq.heappush(self.fronts, (*entry, run))

    def take(self, key: tuple) -> tuple[int, int]:
        """Remove all entries of ``key``, the smallest one in the queue if it is there, and add them up."""
        leaves = saved = 0
        while self.heap and self.heap[0][0] == key:
            _, totals = heapq.heappop(self.heap)
            leaves, saved = leaves + totals[0], saved + totals[1]
        while self.fronts and self.fronts[0][0] == key:
            _, totals, run = heapq.heappop(self.fronts)
            leaves, saved = leaves + totals[0], saved + totals[1]
            self.advance(run)
        return leaves, saved


def _pass_up(paths: DataFrame, stretch: int, queue: int) -> DataFrame:
    """Totals of every node over the nodes below it in the same stretch, summed over all shards."""
    spark = paths.sparkSession
    folder = fresh_folder(spark, "queues")
    shard = paths.select(
        "conv", *NODE, "pa", "pb", "leaves", "saved", F.floor(F.col("depth") / stretch).alias("band")
    ).repartition("conv", "band")
    ordered = shard.sortWithinPartitions(F.desc("depth"), "a", "b")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting = SpillingQueue(folder, queue)
        current, parent, leaves, saved = None, None, 0, 0
        out: list[tuple] = []

        def close() -> None:
            more = waiting.take((-current[0], *current[1:]))
            totals = (leaves + more[0], saved + more[1])
            out.append((*current, *totals))
            if current[0] % stretch:
                waiting.push((1 - current[0], *parent), totals)

        for batch in batches:
            for depth, a, b, pa_, pb, leaf, save in zip(*(batch.column(c).to_pylist() for c in (*NODE, "pa", "pb", "leaves", "saved"))):
                if (depth, a, b) != current:
                    if current is not None:
                        close()
                    current, parent, leaves, saved = (depth, a, b), (pa_, pb), 0, 0
                leaves, saved = leaves + leaf, saved + save
            if len(out) >= 10_000:
                yield _batch(out)
                out = []
        if current is not None:
            close()
            yield _batch(out)

    def _batch(rows: list[tuple]) -> pa.RecordBatch:
        names = [*NODE, "leaves", "saved"]
        return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)], names)

    schema = "depth bigint, a bigint, b bigint, leaves bigint, saved bigint"
    return ordered.mapInArrow(run, schema).groupBy(*NODE).agg(F.sum("leaves").alias("leaves"), F.sum("saved").alias("saved"))


def subtree_totals(paths: DataFrame, stretch: int = STRETCH, queue: int = QUEUE) -> DataFrame:
    """Sum ``leaves`` and ``saved`` over each node and all nodes below it.

    ``paths`` has a row per conversation and depth: ``conv``, ``depth``, the node's name ``a, b``, its
    parent's ``pa, pb``, and the values, which are 0 in all but one row of each node.
    """
    totals = _pass_up(paths, stretch, queue)
    deepest = paths.agg(F.max("depth")).first()[0] or 0
    if deepest < stretch:
        return totals
    # The roots of deeper stretches form a trie of their own, whose depth is smaller by the stretch.
    at_root = F.col("depth") % stretch == 0
    level = (F.col("depth") / stretch).cast("bigint").alias("depth")
    owned = paths.where(at_root & F.col("owned")).select("conv", *NODE)
    values = owned.join(totals, NODE).select("conv", level, "leaves", "saved")
    roots = paths.where(at_root).select("conv", level, "a", "b", "owned")
    above = roots.select("conv", (F.col("depth") + 1).alias("depth"), F.col("a").alias("pa"), F.col("b").alias("pb"))
    upper = roots.join(above, ["conv", "depth"], "left").join(values, ["conv", "depth"], "left").fillna(0, ["leaves", "saved"])
    full = subtree_totals(upper.checkpoint(), stretch, queue)
    # Each root's totals go to its parent, at the end of the stretch above it.
    sent = upper.where("owned AND depth > 0").select("conv", *NODE).join(full, NODE)
    sent = sent.select("conv", (F.col("depth") * stretch - 1).alias("depth"), F.col("leaves").alias("l"), F.col("saved").alias("s"))
    fed = paths.join(sent, ["conv", "depth"], "left").withColumns(
        {"leaves": F.col("leaves") + F.coalesce("l", F.lit(0)), "saved": F.col("saved") + F.coalesce("s", F.lit(0))}
    )
    return _pass_up(fed, stretch, queue)


def digests_of_ids(ends: DataFrame) -> DataFrame:
    """SHA-256 of each node's ``conv`` ids in ascending order, joined by commas.

    Sorted ranges of ids are joined in parallel; the pieces of a node then pass through one digest.
    """
    parts = int(ends.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    key = "depth bigint, a bigint, b bigint"
    names = [*NODE, "first", "ids"]

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, ids, size = None, [], 0
        piece = lambda: pa.RecordBatch.from_arrays([pa.array([v]) for v in (*node, ids[0], ",".join(map(str, ids)))], names)
        for batch in batches:
            for *now, conv in zip(*(batch.column(c).to_pylist() for c in (*NODE, "conv"))):
                if now != node or size >= PIECE:
                    if ids:
                        yield piece()
                    node, ids, size = now, [], 0
                ids.append(conv)
                size += 20
        if ids:
            yield piece()

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, state = None, None
        done = lambda: pa.RecordBatch.from_arrays([pa.array([v]) for v in (*node, state.hexdigest())], [*NODE, "digest"])
        for batch in batches:
            for *now, ids in zip(*(batch.column(c).to_pylist() for c in (*NODE, "ids"))):
                if now == node:
                    state.update(b",")
                else:
                    if node:
                        yield done()
                    node, state = now, hashlib.sha256()
                state.update(ids.encode())
        if node:
            yield done()

    joined = ends.repartitionByRange(parts, *NODE, "conv").sortWithinPartitions(*NODE, "conv").mapInArrow(join, f"{key}, first bigint, ids string")
    return joined.repartition(*NODE).sortWithinPartitions(*NODE, "first").mapInArrow(digest, f"{key}, digest string")


def _prefixes(turns: DataFrame) -> DataFrame:
    """Each turn's ``depth`` and the names of its node and its parent: sums of hashes of all turns so far."""
    content = [F.coalesce(F.col(c), F.lit("")) for c in ("role", "text")]
    rows = turns.select(
        "conv", "turn", F.octet_length(content[1]).cast("bigint").alias("size"),
        F.xxhash64(F.lit(1), *content).alias("x"), F.xxhash64(F.lit(2), *content).alias("y"),
    )
    # Only exact copies of a turn tie, and their order makes no difference.
    order = ["turn", "x", "y", "size"]
    numbered = running_totals(rows, "conv", order, {"depth": F.lit(1).cast("bigint")})
    # The position goes into the hash, so that order counts; sums of 62 bits cannot pass 38 digits.
    part = lambda c, salt: F.shiftrightunsigned(F.xxhash64(F.lit(salt), c, "depth"), 2).cast("decimal(20,0)")
    numbered = numbered.select("conv", "depth", "size", part("x", 3).alias("x"), part("y", 4).alias("y"))
    summed = running_totals(numbered, "conv", ["depth"], {"a": F.col("x"), "b": F.col("y")})
    short = lambda c: (c % F.lit(2**62)).cast("bigint")
    return summed.select(
        "conv", "depth", "size", short(F.col("a")).alias("a"), short(F.col("b")).alias("b"),
        short(F.col("a") - F.col("x")).alias("pa"), short(F.col("b") - F.col("y")).alias("pb"),
    )


def prefix_trie(
    turns: DataFrame, conversations: DataFrame | None = None, key: str = "conv_id", stretch: int = STRETCH, queue: int = QUEUE
) -> DataFrame:
    """One row per distinct sequence of first turns, from the root (no turn) down.

    ``turns`` has ``key`` (a whole number), ``turn``, ``role`` and ``text``; ``conversations`` may name, by ``key``,
    further ones that have no turn.  Turns are compared by role and text, in order of ``turn``, NULL first; equal
    numbers are ordered by content, and repeated rows count as turns.  NULL role and text count as empty.  Rows
    with a NULL key are left out, and other columns are ignored.  Without conversations the result is empty.

    Columns: ``conv_id`` (smallest member), ``depth``, ``parent_conv_id``, ``n_convs``, ``n_children``, ``n_leaves``
    (nodes without children at or below it), ``saved_tokens`` (bytes that storing shared turns once saves, at or below
    it) and ``ends_sha256`` (digest of the ids of the conversations that end here).
    """
    work_dir(turns.sparkSession)
    named = turns.where(F.col(key).isNotNull()).select(F.col(key).cast("bigint").alias("conv"), "turn", "role", "text")
    ids = named.select("conv")
    if conversations is not None:
        ids = ids.unionByName(conversations.where(F.col(key).isNotNull()).select(F.col(key).cast("bigint").alias("conv")))
    zero = F.lit(0).cast("bigint")
    none = F.lit(None).cast("bigint")
    roots = ids.distinct().select("conv", *[zero.alias(c) for c in ("depth", "size", "a", "b")], none.alias("pa"), none.alias("pb"))
    paths = _prefixes(named).unionByName(roots).checkpoint()

    nodes = paths.groupBy(*NODE).agg(
        F.min("conv").alias("conv"), F.count("*").alias("n_convs"), F.max("size").alias("size"), F.max("pa").alias("pa"), F.max("pb").alias("pb")
    )
    children = nodes.where("depth > 0").select((F.col("depth") - 1).alias("depth"), F.col("pa").alias("a"), F.col("pb").alias("b"))
    # Nodes and their number of children meet in one sum, so a node with many children is no hot key.
    own = [*NODE, "conv", "n_convs", "size", "pa", "pb"]
    both = nodes.select(*own, zero.alias("child")).unionByName(children.withColumn("child", F.lit(1).cast("bigint")), allowMissingColumns=True)
    nodes = both.groupBy(*NODE).agg(*[F.max(c).alias(c) for c in own[3:]], F.sum("child").alias("n_children")).checkpoint()

    weights = nodes.select(
        "conv", "depth", F.lit(True).alias("owned"), (F.col("n_children") == 0).cast("bigint").alias("leaves"),
        ((F.col("n_convs") - 1) * F.col("size")).alias("saved"),
    )
    weighted = paths.join(weights, ["conv", "depth"], "left").fillna(0, ["leaves", "saved"]).fillna(False, ["owned"])
    totals = subtree_totals(weighted, stretch, queue)
    ends = paths.groupBy("conv").agg(F.max(F.struct(*NODE)).alias("node")).select("conv", "node.*")
    found = totals.unionByName(digests_of_ids(ends), allowMissingColumns=True)
    found = found.groupBy(*NODE).agg(*[F.max(c).alias(c) for c in ("leaves", "saved", "digest")])
    result = with_parent(nodes).join(found, NODE)
    return result.select(
        F.col("conv").alias("conv_id"), "depth", F.col("parent").alias("parent_conv_id"), "n_convs", "n_children",
        F.col("leaves").alias("n_leaves"), F.col("saved").alias("saved_tokens"),
        F.coalesce("digest", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
    )


def with_parent(nodes: DataFrame, most: int = 10_000) -> DataFrame:
    """Add ``parent``, the ``conv`` of each node's parent.

    Parents with over a ``most``-th of all nodes as children, of which there are fewer than ``most``, are
    broadcast; no other key of the join has more rows than that.
    """
    limit = nodes.count() // most + 1000
    above = nodes.where("n_children > 0").select(
        (F.col("depth") + 1).alias("depth"), F.col("a").alias("pa"), F.col("b").alias("pb"), F.col("conv").alias("parent"), "n_children"
    )
    many = above.where(F.col("n_children") > limit).drop("n_children").withColumnRenamed("parent", "known")
    few = above.where(F.col("n_children") <= limit).drop("n_children")
    keys = ["depth", "pa", "pb"]
    placed = nodes.join(F.broadcast(many), keys, "left")
    # Nodes whose parent is known get a key of their own, which matches none in the second join.
    lone = F.when(F.col("known").isNull(), F.col("pa")).otherwise(-1 - F.col("a"))
    joined = placed.withColumn("pa", lone).join(few, keys, "left")
    return joined.withColumn("parent", F.coalesce("known", "parent")).drop("known", "pa", "pb")
