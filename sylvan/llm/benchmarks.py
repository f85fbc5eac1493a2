"""Finds passages of benchmark items in documents, and removes them.

Texts are compared by their words: runs of ASCII letters (in lower case), digits and all
other non-ASCII characters.  A window is ``length`` consecutive words of an item; an item with
fewer words is one window.  The windows are sent to all tasks as a hash set, in parts of a
bounded size, and every document's own windows are looked up in it.  A hit counts only if its
bytes are equal too.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sylvan.llm.ragged import positions
from sylvan.llm.words import BLOCK_BYTES, WordBatch, hash_words, inside, text_bytes, window_hashes
from sylvan.session import work_dir

# Each byte as it is compared: letters in lower case, everything between words as a space.
PLAIN = np.array([ord(chr(b).lower()) if b < 128 and chr(b).isalnum() else b if b > 127 else 32 for b in range(256)], np.uint8)
# Long items are cut into overlapping pieces of this many windows.
PIECE_WINDOWS = 500
# Bytes of benchmark text in one part of the broadcast set.
PART_BYTES = 8 << 20
SPANS = "array<struct<first:int,stop:int>>"


def plain(texts: pa.Array) -> pa.Array:
    """The texts as they are compared; every byte keeps its position.  NULL becomes empty."""
    data, bounds = text_bytes(texts)
    buffers = [None, pa.py_buffer(np.ascontiguousarray(bounds)), pa.py_buffer(PLAIN[data])]
    return pa.Array.from_buffers(pa.large_string(), len(texts), buffers)


def pieces(texts: pa.Array, length: int) -> pa.Array:
    """Each text's words in pieces that together hold each of its windows once."""
    out = []
    for text in plain(texts).to_pylist():
        words = text.split(" ") if text else []
        words = [w for w in words if w]
        last = max(len(words) - length + 1, 1) if words else 0
        out.append([" ".join(words[i : i + PIECE_WINDOWS + length - 1]) for i in range(0, last, PIECE_WINDOWS)])
    return pa.array(out, pa.list_(pa.string()))


@dataclass
class WindowSet:
    """One part of the benchmark's windows: per window length, its sorted hashes and their places.

    ``groups`` maps a length to (hashes, first word of each, offsets into ``items``, ``items``);
    ``items`` are places in ``names``.  ``seen`` has a flag for the low bits of every hash.
    """

    words: WordBatch
    groups: dict[int, tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]
    names: list[str]
    seen: np.ndarray

    @classmethod
    def build(cls, texts: list[str], owners: list[str | None], length: int) -> WindowSet:
        words = hash_words(pa.array(texts, pa.large_string()))
        names = sorted({o for o in owners if o is not None})
        place = {name: i for i, name in enumerate(names)}
        owner = np.array([place.get(o, -1) for o in owners], np.int64)
        sizes = np.diff(words.starts)
        text_of = words.text_of_word()
        bits = max(16, int(len(text_of) * 16).bit_length())
        seen = np.zeros(1 << bits, bool)
        groups = {}
        for n in np.unique(np.minimum(sizes[sizes > 0], length)).tolist():
            whole = inside(words.starts, n) & ((sizes[text_of] == n) | (n == length))
            first = np.flatnonzero(whole)
            found = window_hashes(words.hashes, n)[first]
            seen[found & np.uint64(len(seen) - 1)] = True
            hashes, one = np.unique(found, return_index=True)
            pairs = np.unique(np.stack((np.searchsorted(hashes, found), owner[text_of[first]])), axis=1)
            pairs = pairs[:, pairs[1] >= 0]
            groups[n] = (hashes, first[one], np.searchsorted(pairs[0], np.arange(len(hashes) + 1)), pairs[1])
        return cls(words, groups, names, seen)

    def find(self, words: WordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Flags of the words inside a hit, and the distinct (text, item) pairs as two arrays."""
        change = np.zeros(len(words.hashes) + 1, np.int64)
        texts, items = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for n, (hashes, firsts, offsets, owners) in self.groups.items():
            own = window_hashes(words.hashes, n)
            at = np.flatnonzero(self.seen[own & np.uint64(len(self.seen) - 1)] & inside(words.starts, n))
            window = np.minimum(np.searchsorted(hashes, own[at]), len(hashes) - 1)
            match = hashes[window] == own[at]
            at, window = at[match], window[match]
            match = same_words(words, at, self.words, firsts[window], n)
            at, window = at[match], window[match]
            np.add.at(change, at, 1)
            np.add.at(change, at + n, -1)
            text = np.searchsorted(words.starts, at, side="right") - 1
            text, window = distinct_pairs(text, window)
            count = offsets[window + 1] - offsets[window]
            texts.append(np.repeat(text, count))
            items.append(owners[positions(offsets[window], count)])
        return np.cumsum(change)[:-1] > 0, *distinct_pairs(np.concatenate(texts), np.concatenate(items))


def distinct_pairs(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each pair once, sorted."""
    width = int(b.max(initial=0)) + 1
    both = np.unique(a * width + b)
    return both // width, both % width


def same_words(a: WordBatch, at: np.ndarray, b: WordBatch, place: np.ndarray, length: int) -> np.ndarray:
    """Whether the ``length`` words from ``at`` in ``a`` equal those from ``place`` in ``b``, byte by byte."""
    if not len(at):
        return np.zeros(0, bool)
    steps = np.arange(length)
    left, right = (at[:, None] + steps).ravel(), (place[:, None] + steps).ravel()
    size = a.end[left] - a.begin[left]
    equal = size == b.end[right] - b.begin[right]
    size = np.where(equal, size, 0)
    differ = a.data[positions(a.begin[left], size)] != b.data[positions(b.begin[right], size)]
    wrong = np.concatenate(([0], np.cumsum(differ)))
    ends = np.cumsum(size)
    equal &= wrong[ends] == wrong[ends - size]
    return equal.reshape(-1, length).all(1)


def lists(values: pa.Array, owner: np.ndarray, rows: int) -> pa.Array:
    """Values as one list per row; ``owner`` is the ascending row of each value."""
    offsets = np.searchsorted(owner, np.arange(rows + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), values)


def runs(covered: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of covered words that stay within a text: their text, first word and end, counted within it."""
    head = np.zeros(len(covered) + 1, bool)
    head[starts] = True
    before = np.concatenate(([False], covered))[:-1]
    after = np.concatenate((covered, [False]))[1:]
    first = np.flatnonzero(covered & (~before | head[:-1]))
    stop = np.flatnonzero(covered & (~after | head[1:])) + 1
    text = np.searchsorted(starts, first, side="right") - 1
    return text, first - starts[text], stop - starts[text]


def cover(covered: np.ndarray, starts: np.ndarray, spans: pa.Array) -> None:
    """Mark the words of spans found before."""
    count = np.asarray(spans.value_lengths().fill_null(0)).astype(np.int64)
    flat = spans.flatten()
    from_word = np.repeat(starts[:-1], count)
    first, stop = (np.asarray(flat.field(i)) + from_word for i in (0, 1))
    covered[positions(first, stop - first)] = True


def in_blocks(texts: pa.Array, rows_of) -> pa.Array:
    """Run a function over slices of the texts that hold about a block of bytes each."""
    _, bounds = text_bytes(texts)
    out, row = [], 0
    while row < len(texts) or not out:
        stop = max(row + 1, int(np.searchsorted(bounds, bounds[min(row, len(texts))] + BLOCK_BYTES, side="right")) - 1)
        out.append(rows_of(slice(row, min(stop, len(texts)))))
        row = stop
    return pa.chunked_array(out).combine_chunks()


def _finder(shared, text: Column, spans: Column) -> Column:
    def find(texts: pa.Array, earlier: pa.Array) -> pa.Array:
        part = shared.value

        def rows_of(rows: slice) -> pa.Array:
            words = hash_words(plain(texts[rows]))
            covered, text_of, items = part.find(words)
            cover(covered, words.starts, earlier[rows])
            owner, first, stop = runs(covered, words.starts)
            ints = [pa.array(x.astype(np.int32)) for x in (first, stop)]
            n = len(words.starts) - 1
            names = pa.array(part.names, pa.string()).take(pa.array(items)) if len(items) else pa.array([], pa.string())
            fields = {
                "n_words": pa.array(np.diff(words.starts).astype(np.int64)),
                "spans": lists(pa.StructArray.from_arrays(ints, ["first", "stop"]), owner, n),
                "items": lists(names, text_of, n),
            }
            return pa.StructArray.from_arrays(list(fields.values()), list(fields))

        return in_blocks(texts, rows_of)

    return F.arrow_udf(find, f"struct<n_words:bigint,spans:{SPANS},items:array<string>>")(text, spans)


def window_sets(items: DataFrame, length: int, key: str, text: str, part_bytes: int):
    """The benchmark's windows, one bounded part after the other."""
    cut = F.arrow_udf(lambda texts: pieces(texts, length), "array<string>")
    cuts = items.select(F.col(key).cast("string").alias("owner"), F.explode(cut(F.col(text))).alias("piece")).distinct()
    size = cuts.agg(F.sum(F.octet_length("piece"))).first()[0] or 0
    parts = size // part_bytes + 1
    for part in range(parts):
        rows = cuts.where(F.pmod(F.xxhash64("owner", "piece"), F.lit(parts)) == part).collect()
        yield part == parts - 1, WindowSet.build([r["piece"] for r in rows], [r["owner"] for r in rows], length)


def overlap(
    docs: DataFrame,
    items: DataFrame,
    length: int = 10,
    out: str = "overlap",
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    part_bytes: int = PART_BYTES,
) -> DataFrame:
    """Add what each document shares with the items, as one struct column ``out``.

    Its fields: ``n_words``; ``spans``, the hit words as ascending ranges ``first`` to ``stop - 1``,
    counted from 0; ``n_hit``, their number; ``items``, the ids of the items with a hit, as
    strings in order of code points.

    NULL and empty texts have no words.  Items without words match nothing.  Items without an id
    mark words but are not listed; equal ids count as one item.  Repeated documents are handled row by
    row.  A column named ``out`` is replaced; all others stay.  A benchmark of more than
    ``part_bytes`` is searched in several turns, with a checkpoint between them.
    """
    spark = docs.sparkSession
    work_dir(spark)
    result = docs.withColumn(out, F.lit(None).cast(f"struct<n_words:bigint,spans:{SPANS},items:array<string>>"))
    for last, part in window_sets(items, length, item_id, item_text, part_bytes):
        before = F.col(out)
        found = _finder(spark.sparkContext.broadcast(part), F.col(text), before["spans"])
        known = F.coalesce(before["items"], F.array().cast("array<string>"))
        result = result.withColumn("__found", found).withColumn(
            out,
            F.struct(
                F.col("__found.n_words"), F.col("__found.spans"), F.array_union(known, F.col("__found.items")).alias("items")
            ),
        ).drop("__found")
        if not last:
            result = result.checkpoint()
    n_hit = F.aggregate(F.col(out)["spans"], F.lit(0).cast("bigint"), lambda n, s: n + s["stop"] - s["first"])
    return result.withColumn(
        out, F.struct(F.col(out)["n_words"].alias("n_words"), n_hit.alias("n_hit"), F.col(out)["spans"].alias("spans"),
                      F.array_sort(F.col(out)["items"]).alias("items"))
    )


def without_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """The texts without the words of their spans, nor what stands between them; NULL stays NULL."""
    out = []
    for text, cuts in zip(texts.to_pylist(), spans.to_pylist()):
        if cuts:
            words = hash_words(plain(pa.array([text])))
            raw, kept, end = text.encode(), [], 0
            for span in cuts:
                kept.append(raw[end : words.begin[span["first"]]])
                end = words.end[span["stop"] - 1]
            text = b"".join([*kept, raw[end:]]).decode()
        out.append(text)
    return pa.array(out, pa.string())


def remove_overlap(docs: DataFrame, items: DataFrame, whole: bool = False, text: str = "text", **options) -> DataFrame:
    """The documents without the passages they share with the items, or with ``whole`` only clean documents.

    Returns the columns of ``docs``; takes the options of ``overlap``.
    """
    found = overlap(docs, items, out="__overlap", text=text, **options)
    if whole:
        return found.where(F.col("__overlap.n_hit") == 0).select(*docs.columns)
    cut = F.arrow_udf(without_spans, "string")(F.col(text), F.col("__overlap.spans"))
    return found.withColumn(text, F.when(F.col("__overlap.n_hit") > 0, cut).otherwise(F.col(text))).select(*docs.columns)
