"""Token ids on disk as equal-length sequences, in Arrow files.

The ids of all documents follow each other in key order and are cut into sequences of one
length.  A file holds them as fixed-size lists, uncompressed, beside an equally long mask
that is false where the last sequence is padded: any sequence of a memory-mapped file is
read without copying.  A second small file lists the documents with their place in it.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from sylvan.llm.bpe import plain_words, read_spec
from sylvan.llm.files import create, open_file
from sylvan.llm.ragged import SpanCache
from sylvan.llm.words import blocks

FILE_TABLE = "part int, tokens_file string, index_file string, documents bigint, tokens bigint, offset bigint"
# Sequences are written in record batches of this many.
BATCH_SEQUENCES = 256


@cache
def _library(spec: str) -> tuple[SpanCache, list[str]]:
    from tokenizers import Tokenizer

    library = Tokenizer.from_str(spec)
    library.no_truncation()
    library.no_padding()

    def work_out(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        # One call for many words: white space between them never becomes a token, and a
        # token's position tells whose it is.
        if not words:
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        joined = b" ".join(words).decode()
        found = library.encode(joined, add_special_tokens=False)
        gaps = np.flatnonzero(np.frombuffer(joined.encode("utf-32-le"), np.uint32) == 32)
        owner = np.searchsorted(gaps, [a for a, _ in found.offsets])
        return np.array(found.ids, np.int64), np.bincount(owner, minlength=len(words))

    return SpanCache(work_out), [t.content for t in library.get_added_tokens_decoder().values()]


def library_encoder(spark: SparkSession, tokenizer: str) -> Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]:
    """Encode texts with the tokenizers library, for vocabularies that lower-case and drop white space.

    A worker passes each distinct word to the library once and remembers its ids.
    """
    spec = spark.sparkContext.broadcast(read_spec(spark, tokenizer))

    def encode(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        known, special = _library(spec.value)
        return known.lists(plain_words(texts, special))

    return encode


def _sequences(ids: np.ndarray, used: int, length: int) -> pa.RecordBatch:
    mask = np.arange(len(ids)) < used
    lists = [pa.FixedSizeListArray.from_arrays(pa.array(x), length) for x in (ids, mask)]
    return pa.RecordBatch.from_arrays(lists, ["input_ids", "mask"])


def write_sequences(
    df: DataFrame,
    folder: str,
    encode: Callable[[pa.Array], tuple[np.ndarray, np.ndarray]],
    end_id: int,
    length: int = 2048,
    id_type: str = "uint16",
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Encode all texts, append ``end_id`` to each, and write them in ascending key order.

    Returns the table of files: one row per file with its documents, tokens and the number
    of tokens in earlier files (``offset``).  ``id_type`` must hold every id.  A NULL text
    has the end id alone; NULL keys come first.  An empty table writes nothing.
    """
    spark = df.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, step = TaskContext.get().partitionId(), length * BATCH_SEQUENCES
        rest, keys, counts, sink, writer = np.zeros(0, id_type), [], [], None, None
        for block in blocks(batches, text):
            flat, sizes = encode(block.column(text))
            flat = np.insert(flat, np.cumsum(sizes), end_id).astype(id_type)
            if writer is None:
                path, sink = create(folder, f"tokens-{part:06d}", ".arrow")
                writer = pa.ipc.new_file(sink, _sequences(flat[:0], 0, length).schema)
            keys.append(block.column(key))
            counts.append(sizes + 1)
            rest = np.concatenate((rest, flat))
            whole = len(rest) // step * step
            for at in range(0, whole, step):
                writer.write_batch(_sequences(rest[at : at + step], step, length))
            rest = rest[whole:]
        if writer is None:
            return
        padded = np.concatenate((rest, np.zeros(-len(rest) % length, id_type)))
        writer.write_batch(_sequences(padded, len(rest), length))
        writer.close()
        sink.close()
        sizes = np.concatenate(counts)
        index = pa.table({"key": pa.chunked_array(keys), "start": np.cumsum(sizes) - sizes, "n_tokens": sizes})
        index_path, index_sink = create(folder, f"index-{part:06d}", ".arrow")
        with index_sink, pa.ipc.new_file(index_sink, index.schema) as index_writer:
            index_writer.write_table(index)
        row = {"part": part, "tokens_file": path, "index_file": index_path, "documents": len(sizes), "tokens": int(sizes.sum()), "offset": 0}
        yield pa.RecordBatch.from_pylist([row], pa.schema([("part", pa.int32()), ("tokens_file", pa.string()), ("index_file", pa.string()), ("documents", pa.int64()), ("tokens", pa.int64()), ("offset", pa.int64())]))

    ordered = df.select(key, text).repartitionByRange(parts, key).sortWithinPartitions(key)
    # One row per file, collected once: this runs the write, and the number of files is the partition count.
    files, offset = [], 0
    for row in sorted(ordered.mapInArrow(write, FILE_TABLE).collect()):
        files.append((*row[:-1], offset))
        offset += row["tokens"]
    return spark.createDataFrame(files, FILE_TABLE)


def crc32_of_ids(ids: np.ndarray) -> int:
    """Checksum of ids written as little-endian unsigned 32-bit integers."""
    return zlib.crc32(ids.astype("<u4").tobytes())


def read_documents(files: DataFrame, key_type: str = "bigint", key: str = "doc_id") -> DataFrame:
    """Read written files back: one row per document with ``start``, its place among all tokens,
    ``n_tokens`` and ``ids_crc32``, a checksum of its ids."""
    schema = f"`{key}` {key_type}, start bigint, n_tokens bigint, ids_crc32 bigint"

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file in batch.to_pylist():
                index = pa.ipc.open_file(open_file(file["index_file"])).read_all().combine_chunks()
                starts, sizes = index.column("start").to_numpy(), index.column("n_tokens").to_numpy()
                crcs, tokens = np.zeros(len(starts), np.int64), pa.ipc.open_file(open_file(file["tokens_file"]))
                held, base, at = np.zeros(0, np.uint8), 0, 0
                for i, (start, size) in enumerate(zip(starts.tolist(), sizes.tolist())):
                    while base + len(held) < start + size:
                        more = tokens.get_batch(at).column("input_ids").flatten().to_numpy()
                        held, base, at = np.concatenate((held[start - base :].astype(more.dtype), more)), start, at + 1
                    crcs[i] = crc32_of_ids(held[start - base : start - base + size])
                yield pa.RecordBatch.from_arrays(
                    [index.column("key").combine_chunks(), pa.array(starts + file["offset"]), pa.array(sizes), pa.array(crcs)],
                    [key, "start", "n_tokens", "ids_crc32"],
                )

    return files.repartition(max(1, files.count()), "part").mapInArrow(read, schema)
