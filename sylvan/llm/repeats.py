"""Removal of passages that stand elsewhere already, by level-wise doubling.

A passage is a window of words.  Runs of a quarter of its length are counted first.  Those that
repeat are extended to twice the length and counted again, until they are as long as the window
or none is left.  Not every run counts, only anchors: the run with the smallest hash among those
in a run twice as long.  Equal runs have equal anchors, so a run whose anchor occurs once cannot
be repeated.  Of the windows found, every occurrence but the first goes.

A task tells the others about a run once per block of text, however often the block repeats
it, so a passage found in a large share of all documents never gathers all its rows.  Windows meet
by their anchor and the words next to it, so a common phrase is spread over tasks by its context.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sylvan.llm.words import BLOCK_BYTES, WordBatch, blocks, double, hash_words, inside, mix, window_hashes

# Runs are counted from this many words on, or from the next length that doubles to the window's.
SHORTEST = 5


def run_lengths(window: int) -> list[int]:
    """The lengths at which runs are counted before whole windows are compared, in rising order."""
    lengths = [window // 2]
    while lengths[0] % 2 == 0 and lengths[0] >= 2 * SHORTEST:
        lengths.insert(0, lengths[0] // 2)
    return lengths


def anchors(words: WordBatch, half: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts of all windows of ``2 * half`` words, the place of each one's anchor, and run hashes.

    The anchor is the leftmost run of ``half`` words with the smallest hash in the window.
    """
    runs = window_hashes(words.hashes, half)
    least, place = mix(runs), np.arange(len(runs))
    size = 1
    while size < half + 1:
        step = min(size, half + 1 - size)
        other = np.roll(least, -step)
        later = other < least
        least, place = np.where(later, other, least), np.where(later, np.roll(place, -step), place)
        size += step
    starts = np.flatnonzero(inside(words.starts, 2 * half))
    return starts, place[starts], runs


def first_of_equals(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each row, whether an equal key stands before it, and whether one stands anywhere else."""
    _, first, group, count = np.unique(keys, return_index=True, return_inverse=True, return_counts=True)
    later = np.ones(len(keys), bool)
    later[first] = False
    return later, count[group] > 1


def _signed(x: np.ndarray) -> pa.Array:
    return pa.array(x.view(np.int64))


def anchors_of(words: WordBatch, at: np.ndarray, length: int) -> np.ndarray:
    """The place of the anchor, half as long, of each run of ``length`` words that starts at ``at``."""
    starts, place, _ = anchors(words, length // 2)
    return place[np.searchsorted(starts, at)]


def places_alive(words: WordBatch, lists: pa.Array) -> np.ndarray:
    """For each word, whether it is among its text's places in ``lists``."""
    owner = np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy())
    alive = np.zeros(len(words.hashes), bool)
    alive[words.starts[owner] + lists.flatten().to_numpy()] = True
    return alive


def repeated_runs(df: DataFrame, key: str, text: str, window: int, length: int) -> DataFrame:
    """Places (``doc``, ``_places``) of the runs of ``length`` words that occur more than once anywhere.

    Only runs that windows lead to, from anchor to anchor, are counted.  If ``df`` has the ``_places`` of repeated
    runs half as long, only runs with their anchor among these are.
    """
    extends = "_places" in df.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, text):
            words = hash_words(block.column(text))
            at, size = np.flatnonzero(inside(words.starts, window)), window
            while size > length:
                at, size = np.unique(anchors_of(words, at, size)), size // 2
            if extends:
                at = at[places_alive(words, block.column("_places"))[anchors_of(words, at, length)]]
            keys = window_hashes(words.hashes, length)[at]
            doc = words.text_of_word()[at]
            later, known = first_of_equals(keys)
            # Runs that this block is sure about travel under a key of their own.
            own = mix(keys + at.astype(np.uint64))
            place = at - words.starts[doc]
            yield pa.RecordBatch.from_arrays(
                [_signed(np.where(later, own, keys)), block.column(key).take(pa.array(doc)), pa.array(place * 2 + known)],
                ["run", "doc", "place"],
            )

    kind = df.schema[key].dataType.simpleString()
    # Joined rows go on with all their columns, so that every level can read the same shuffle of the texts.
    seen = (df if extends else df.select(key, text)).mapInArrow(run, f"run bigint, doc {kind}, place bigint")
    twice = seen.withColumn("n", F.count("*").over(Window.partitionBy("run"))).where("n > 1 OR place % 2 = 1")
    return twice.groupBy("doc").agg(F.collect_list(F.shiftright("place", 1)).alias("_places"))


def candidate_windows(df: DataFrame, key: str, text: str, half: int) -> DataFrame:
    """Windows at the anchors in ``_places``, doubled to full length.

    One row per anchor and stretch of windows: ``run`` (a hash of the anchor and its context), ``doc``,
    ``start`` of the first window, the number of ``windows`` and their ``hashes``.  The context is
    the ``half // 2`` words before the anchor, or after it for windows that don't reach back so far.  Stretches that the
    block holds before already are known to be repeated: those next to each other share one
    row, without hashes.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, text, 4 * BLOCK_BYTES):
            block = block.sort_by(key)  # "Before" means a smaller key.
            words = hash_words(block.column(text))
            starts, place, runs = anchors(words, half)
            live = places_alive(words, block.column("_places"))[place]
            starts, place = starts[live], place[live]
            if not len(starts):
                continue
            full = mix(double(runs, half))[starts]
            back = place - starts >= half // 2
            change = (np.diff(place) != 0) | (np.diff(starts) != 1) | (np.diff(back) != 0)
            heads = np.flatnonzero(np.concatenate(([True], change)))
            ends = np.append(heads, len(starts))
            # Stretches are equal if their windows, in order, are.
            step = np.arange(len(starts)) - np.repeat(heads, np.diff(ends))
            whole = mix(np.add.reduceat(mix(full + step.astype(np.uint64)), heads))
            later, _ = first_of_equals(whole)
            doc = words.text_of_word()[starts[heads]]
            joined = np.zeros(len(heads), bool)
            joined[1:] = later[1:] & later[:-1] & (np.diff(doc) == 0) & (starts[heads[1:]] == starts[heads[1:] - 1] + 1)
            size = np.add.reduceat(np.diff(ends), np.flatnonzero(~joined))
            heads, later, doc = heads[~joined], later[~joined], doc[~joined]
            full = full[np.repeat(~later, size)]
            offsets = np.concatenate(([0], np.cumsum(np.where(later, 0, size))))
            anchor = runs[place[heads]]
            if half > 1:
                beside = np.where(back[heads], place[heads] - half // 2, place[heads] + half)
                anchor = mix(anchor + mix(window_hashes(words.hashes, half // 2)[beside]))
            own = mix(anchor + starts[heads].astype(np.uint64))
            yield pa.RecordBatch.from_arrays(
                [
                    _signed(np.where(later, own, anchor)),
                    block.column(key).take(pa.array(doc)),
                    pa.array(starts[heads] - words.starts[doc]),
                    pa.array(size.astype(np.int32)),
                    pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), _signed(full)),
                ],
                ["run", "doc", "start", "windows", "hashes"],
            )

    kind = df.schema[key].dataType.simpleString()
    # A task that runs again must cut the same blocks, so the rows' order is fixed.
    return df.sortWithinPartitions(key).mapInArrow(
        run, f"run bigint, doc {kind}, start bigint, windows int, hashes array<bigint>"
    )


def repeated_stretches(windows: DataFrame, half: int) -> DataFrame:
    """Word stretches (``doc``, ``begin``, ``end``) covered by windows that also start earlier."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, seen = None, np.zeros(0, np.int64)
        for batch in batches:
            if not batch.num_rows:
                continue
            known = batch.filter(pc.equal(pc.list_value_length(batch.column("hashes")), 0))
            if known.num_rows:
                begin = known.column("start")
                end = pc.add(begin, pc.add(known.column("windows").cast(pa.int64()), 2 * half - 1))
                yield pa.RecordBatch.from_arrays([known.column("doc"), begin, end], ["doc", "begin", "end"])
            lists, keys = batch.column("hashes"), batch.column("run").to_numpy()
            size = lists.value_lengths().to_numpy()
            hashes = lists.flatten().to_numpy()
            row = np.repeat(np.arange(len(size)), size)
            order = np.lexsort((np.arange(len(row)), hashes, keys[row]))
            same = (np.diff(hashes[order]) == 0) & (np.diff(keys[row][order]) == 0)
            gone = np.zeros(len(row), bool)
            gone[order[1:][same]] = True
            # The rows of one run may go on in the next batch: remember its windows.
            if last is not None:
                gone |= (keys[row] == last) & np.isin(hashes, seen)
            tail = np.unique(hashes[keys[row] == keys[-1]])
            seen = np.union1d(seen, tail) if last == keys[-1] else tail
            last = keys[-1]
            start = (np.repeat(batch.column("start").to_numpy() - np.cumsum(size) + size, size) + np.arange(len(row)))[gone]
            row = row[gone]
            if not len(row):
                continue
            heads = np.flatnonzero(np.concatenate(([True], (np.diff(row) != 0) | (np.diff(start) != 1))))
            ends = np.append(heads[1:], len(row)) - 1
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc").take(pa.array(row[heads])), pa.array(start[heads]), pa.array(start[ends] + 2 * half)],
                ["doc", "begin", "end"],
            )

    kind = windows.schema["doc"].dataType.simpleString()
    ordered = windows.repartition("run").sortWithinPartitions("run", "doc", "start")
    return ordered.mapInArrow(run, f"doc {kind}, begin bigint, end bigint")


def remove_repeats(df: DataFrame, window: int = 20, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Cut every word that lies in a window of words which also starts earlier.

    Earlier means in a row with a smaller key, or further to the front of the same text.  All
    rows and columns are kept; ``text`` loses the words with the white space after them, and
    ``n_words`` and ``n_removed`` are appended (or replaced).  ``window`` must be even.  Texts
    that are NULL or shorter than a window stay as they are, and so do rows without a key.
    Keys should be unique: rows that share one lose the same places.
    """
    if window % 2 or window < 2:
        raise ValueError("window must be an even number of words")
    half = window // 2
    plain = df.drop("n_words", "n_removed", "_places", "_cuts")
    # All joins below read the same rows by the same key, so Spark shuffles the texts once.
    keyed = plain.where(F.col(key).isNotNull())
    left = keyed
    for length in run_lengths(window):
        left = keyed.join(repeated_runs(left, key, text, window, length).withColumnRenamed("doc", key), key)
    stretches = repeated_stretches(candidate_windows(left, key, text, half), half)
    cuts = stretches.groupBy("doc").agg(F.collect_list(F.struct("begin", "end")).alias("_cuts"))
    rows = keyed.join(cuts.withColumnRenamed("doc", key), key, "left").select(*plain.columns, "_cuts")
    rows = rows.unionByName(plain.where(F.col(key).isNull()), allowMissingColumns=True)
    fields = [f for f in rows.schema if f.name != "_cuts"]
    names = [f.name for f in fields]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, text):
            words = hash_words(block.column(text))
            lists = block.column("_cuts")
            owner = np.repeat(np.arange(len(lists)), lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))
            spans = lists.flatten()
            change = np.zeros(len(words.begin) + 1, np.int64)
            limit = words.starts[owner + 1]
            np.add.at(change, np.minimum(words.starts[owner] + spans.field("begin").to_numpy(), limit), 1)
            np.add.at(change, np.minimum(words.starts[owner] + spans.field("end").to_numpy(), limit), -1)
            gone = np.cumsum(change[:-1]) > 0
            removed = np.diff(np.concatenate(([0], np.cumsum(gone)))[words.starts])
            texts = block.column(text).to_pylist()
            sizes = [len((t or "").encode()) for t in texts]
            offset = np.concatenate(([0], np.cumsum(sizes)))
            for i in np.flatnonzero(removed):
                a, b = words.starts[i], words.starts[i + 1]
                edge = np.append(words.begin[a:b], offset[i + 1])
                kept = np.ones(sizes[i], bool)
                lost = gone[a:b]
                marks = np.zeros(sizes[i] + 1, np.int64)
                np.add.at(marks, edge[:-1][lost] - offset[i], 1)
                np.add.at(marks, edge[1:][lost] - offset[i], -1)
                kept = np.cumsum(marks[:-1]) == 0
                texts[i] = words.data[offset[i] : offset[i + 1]][kept].tobytes().decode()
            made = {text: pa.array(texts, pa.string()), "n_words": pa.array(np.diff(words.starts)), "n_removed": pa.array(removed)}
            yield pa.RecordBatch.from_arrays(
                [made[n] if n in made else block.column(n) for n in [*names, "n_words", "n_removed"]],
                [*names, "n_words", "n_removed"],
            )

    counts = [T.StructField("n_words", T.LongType()), T.StructField("n_removed", T.LongType())]
    return rows.mapInArrow(cut, T.StructType([*fields, *counts]))
