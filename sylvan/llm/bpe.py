"""Byte-pair encoding and decoding with a saved vocabulary.

The merges run on NumPy arrays.  The symbols of many words lie in one flat array;
each round finds the rank of every neighbouring pair by binary search in the sorted
pair keys, and every word merges its lowest-ranked pair.  Words that are done leave
the array.  Each distinct word of a worker is encoded once and then looked up.
"""

from __future__ import annotations

import hashlib
import json
import os
import unicodedata
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from sylvan.llm.ragged import SpanCache, positions
from sylvan.llm.words import blocks

NO_RANK = np.iinfo(np.int64).max


def byte_letters() -> list[str]:
    """The printable letter that stands for each byte in a byte-level vocabulary."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    spare = iter(range(256, 512))
    return [chr(b) if b in plain else chr(next(spare)) for b in range(256)]


class WordBpe:
    """A lower-casing byte-level BPE vocabulary whose last symbol of a word carries a suffix.

    ``spec`` is the parsed JSON of a tokenizer file with that layout: its split pattern,
    vocabulary, merges and special tokens are used as they stand.
    """

    def __init__(self, spec: dict):
        model = spec["model"]
        suffix = model["end_of_word_suffix"]
        if model["type"] != "BPE" or not suffix or spec.get("decoder") or spec.get("post_processor"):
            raise ValueError("expected a BPE vocabulary with word ends, no decoder and no post-processor")
        vocab = model["vocab"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.pattern = regex.compile(spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        self.special_pattern = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        self.first = np.array([vocab[c] for c in byte_letters()])
        self.last = np.array([vocab[c + suffix] for c in byte_letters()])
        self.size = max([*vocab.values(), *self.special.values()]) + 1
        pairs = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        keys = np.array([vocab[a] * self.size + vocab[b] for a, b in pairs])
        self.merged = np.array([vocab[a + b] for a, b in pairs])  # by rank
        self.rank = np.argsort(keys, kind="stable")
        self.keys = keys[self.rank]
        self.names = [""] * self.size
        for name, i in [*vocab.items(), *self.special.items()]:
            self.names[i] = name

    def pieces(self, text: str) -> list[str | int]:
        """Split a text as the vocabulary asks: lower-cased pieces, and the ids of special tokens."""
        if self.special_pattern and (parts := self.special_pattern.split(text))[1:]:
            return [x for i, part in enumerate(parts) for x in ([self.special[part]] if i % 2 else self.pieces_of_plain(part))]
        return self.pieces_of_plain(text)

    def pieces_of_plain(self, text: str) -> list[str]:
        if not text.isascii():
            # Letters are lowered one by one: a final capital sigma becomes a plain small sigma.
            text = unicodedata.normalize("NFC", text).replace("Σ", "σ")
        return self.pattern.findall(text.lower())

    def encode_words(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of each word, as (flat ids, ids per word)."""
        known: dict[str | int, int] = {}
        owner: list[int] = []
        piece: list[int] = []
        for i, word in enumerate(words):
            for p in self.pieces(word.decode("utf-8", "replace")):
                piece.append(known.setdefault(p, len(known)))
                owner.append(i)
        ids, lengths = self.merge(list(known))
        starts = np.cumsum(lengths) - lengths
        used = np.array(piece, np.int64)
        counts = np.bincount(np.array(owner, np.int64), weights=lengths[used], minlength=len(words)).astype(np.int64)
        return ids[positions(starts[used], lengths[used])], counts

    def merge(self, pieces: list[str | int]) -> tuple[np.ndarray, np.ndarray]:
        """Run the merge rounds over all pieces at once."""
        spelled = [b"\0" if isinstance(p, int) else p.encode() for p in pieces]
        size = np.array([len(s) for s in spelled], np.int64)
        letters = np.frombuffer(b"".join(spelled), np.uint8)
        ids = self.first[letters]
        ends = np.cumsum(size) - 1
        ids[ends] = self.last[letters[ends]]
        whole = [i for i, p in enumerate(pieces) if isinstance(p, int)]
        ids[ends[whole]] = [pieces[i] for i in whole]
        word = np.repeat(np.arange(len(pieces)), size)
        done_ids, done_words = [], []
        while len(ids):
            rank = np.full(len(ids), NO_RANK)
            pair = ids[:-1] * self.size + ids[1:]
            at = np.minimum(np.searchsorted(self.keys, pair), len(self.keys) - 1)
            found = (self.keys[at] == pair) & (word[:-1] == word[1:])
            rank[:-1][found] = self.rank[at[found]]
            heads = np.flatnonzero(np.concatenate(([True], word[1:] != word[:-1])))
            lowest = np.repeat(np.minimum.reduceat(rank, heads), np.diff(np.append(heads, len(ids))))
            live = lowest != NO_RANK
            if not live.all():
                done_ids.append(ids[~live])
                done_words.append(word[~live])
                ids, word, rank, lowest = ids[live], word[live], rank[live], lowest[live]
            chosen = np.flatnonzero(rank == lowest)
            # In a run such as "aaa" the pairs overlap: take every second one from the left.
            fresh = np.concatenate(([True], np.diff(chosen) != 1))
            run_start = np.maximum.accumulate(np.where(fresh, np.arange(len(chosen)), 0))
            chosen = chosen[(np.arange(len(chosen)) - run_start) % 2 == 0] if len(chosen) else chosen
            ids[chosen] = self.merged[rank[chosen]]
            keep = np.ones(len(ids), bool)
            keep[chosen + 1] = False
            ids, word = ids[keep], word[keep]
        if not done_ids:
            return np.zeros(0, np.int64), size
        ids, word = np.concatenate(done_ids), np.concatenate(done_words)
        return ids[np.argsort(word, kind="stable")], np.bincount(word, minlength=len(pieces))


@cache
def _vocabulary(spec: str) -> tuple[WordBpe, SpanCache]:
    bpe = WordBpe(json.loads(spec))
    return bpe, SpanCache(bpe.encode_words)


def read_spec(spark: SparkSession, path: str) -> str:
    """The text of a tokenizer file, read by Spark or, for a plain path, from the driver's disk."""
    if "://" not in path and os.path.exists(path):
        with open(path, encoding="utf-8") as file:
            return file.read()
    return spark.read.text(path, wholetext=True).first()[0]


_MARK_AFTER_LETTER = regex.compile(rb"(?<=[a-z])([.,])(?=\s)")


def plain_words(texts: pa.Array, special: Iterable[str]) -> list[bytes]:
    """UTF-8 texts changed so that fewer distinct words remain, with the same tokens.

    For vocabularies that lower-case: ASCII letters are lowered and a full stop or comma at
    the end of a word stands apart.  Texts that may spell a special token stay as they are.
    """
    names = [s.encode().lower() for s in special]
    out = []
    for text in texts.cast(pa.large_binary()).to_pylist():
        low = (text or b"").lower()
        out.append(text if any(n in low for n in names) else _MARK_AFTER_LETTER.sub(rb" \1", low))
    return out


@dataclass
class Step:
    """A new column: ``make`` turns a batch's ``source`` column into it."""

    name: str
    kind: T.DataType
    source: str
    make: Callable[[pa.Array], pa.Array]


def add_columns(df: DataFrame, steps: list[Step], drop: tuple[str, ...] = ()) -> DataFrame:
    """Append the columns of ``steps`` in one pass; a step may use columns of earlier ones.

    Texts run through all steps in blocks of bounded size.  Columns in ``drop`` never leave
    the pass.  A column that is already called like a step's is replaced.
    """
    new = {s.name: T.StructField(s.name, s.kind) for s in steps}
    fields = {f.name: f for f in df.schema} | new
    kept = [n for n in fields if n not in drop]
    is_text = isinstance(df.schema[steps[0].source].dataType, T.StringType)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches, steps[0].source) if is_text else batches:
            columns = dict(zip(batch.schema.names, batch.columns))
            for step in steps:
                columns[step.name] = step.make(columns[step.source])
            yield pa.RecordBatch.from_arrays([columns[n] for n in kept], kept)

    return df.mapInArrow(run, T.StructType([fields[n] for n in kept]))


def list_ends(lists: pa.Array) -> list[int]:
    """Where each list ends in the flat values; NULL lists are empty."""
    return np.cumsum(lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)).tolist()


def encoding(spark: SparkSession, tokenizer: str, text: str = "text", ids: str = "token_ids") -> Step:
    """The step from texts to token ids (``array<int>``)."""
    spec = spark.sparkContext.broadcast(read_spec(spark, tokenizer))

    def make(texts: pa.Array) -> pa.Array:
        bpe, known = _vocabulary(spec.value)
        flat, counts = known.lists(plain_words(texts, bpe.special))
        ends = np.concatenate(([0], np.cumsum(counts)))
        return pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(flat.astype(np.int32)))

    return Step(ids, T.ArrayType(T.IntegerType()), text, make)


def decoding(spark: SparkSession, tokenizer: str, ids: str = "token_ids", text: str = "decoded") -> Step:
    """The step from token ids to text: the tokens' names with one space between them."""
    spec = spark.sparkContext.broadcast(read_spec(spark, tokenizer))

    def make(lists: pa.Array) -> pa.Array:
        names = _vocabulary(spec.value)[0].names
        flat, ends = lists.flatten().to_pylist(), list_ends(lists)
        return pa.array([" ".join([names[i] for i in flat[a:b]]) for a, b in zip([0, *ends], ends)], pa.string())

    return Step(text, T.StringType(), ids, make)


def encode(df: DataFrame, tokenizer: str, text: str = "text", ids: str = "token_ids") -> DataFrame:
    """Append the token ids of each text as ``array<int>``.

    ``tokenizer`` is the path of the vocabulary's JSON file.  A NULL or empty text has no
    tokens.  Special tokens that a text spells out get their own id.  All rows and columns
    are kept; one that is already called ``ids`` is replaced.
    """
    return add_columns(df, [encoding(df.sparkSession, tokenizer, text, ids)])


def decode(df: DataFrame, tokenizer: str, ids: str = "token_ids", text: str = "decoded") -> DataFrame:
    """Append the text of each id list; a NULL or empty list gives an empty text."""
    return add_columns(df, [decoding(df.sparkSession, tokenizer, ids, text)])


def sha256_of_ids(lists: pa.Array) -> pa.Array:
    """Hex digest of each id list, written as little-endian unsigned 32-bit integers."""
    flat, ends = lists.flatten().to_numpy(zero_copy_only=False).astype("<u4"), list_ends(lists)
    return pa.array([hashlib.sha256(flat[a:b].tobytes()).hexdigest() for a, b in zip([0, *ends], ends)], pa.string())


def sha256_of_text(texts: pa.Array) -> pa.Array:
    """Hex digest of each text in UTF-8."""
    return pa.array([hashlib.sha256(t.encode()).hexdigest() for t in texts.to_pylist()], pa.string())
