"""The corpus jobs: each takes (spark, folder) and returns one result table.

The folder holds ``documents``, ``labels``, ``embeddings`` and ``pages`` as Parquet.
Vocabularies are read from the folder that TOKENIZER_DIR names.
"""

from __future__ import annotations

import os
import re

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sylvan.llm import benchmarks, bpe, fingerprints, mixing, quality, repeats, sequences, sharding, similar, topk, warc, whitening
from sylvan.session import fresh_folder


WHITE_SPACE = re.compile("[ \\t\\n\\v\\f\\r]+")


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def word_vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Token count and digests of every document's ids and of the text decoded from them."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    steps = [
        bpe.encoding(spark, word_vocabulary()),
        bpe.decoding(spark, word_vocabulary()),
        bpe.Step("n_tokens", T.LongType(), "token_ids", lambda ids: ids.value_lengths().cast("int64")),
        bpe.Step("ids_sha256", T.StringType(), "token_ids", bpe.sha256_of_ids),
        bpe.Step("decoded_sha256", T.StringType(), "decoded", bpe.sha256_of_text),
    ]
    return bpe.add_columns(docs, steps, drop=("text", "token_ids", "decoded"))


def balanced_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 24 shards of nearly equal bytes; equal texts share a shard."""
    return sharding.shard_by_bytes(table(spark, folder, "documents"), 24).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """What a mix weighted 1, 2, 3, repeating, takes of each document, in words."""
    sized = table(spark, folder, "documents").select("doc_id", "source", mixing.word_count(F.col("text")).alias("size"))
    return mixing.repeat_to_targets(sized, [1, 2, 3]).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken")
    )


def token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write every document's ids to sequence files and return what the files hold of each."""
    encode = sequences.library_encoder(spark, word_vocabulary())
    files = sequences.write_sequences(
        table(spark, folder, "documents"), fresh_folder(spark, "token-files"), encode, end_id=1
    )
    return sequences.read_documents(files)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write every page to WARC archives and return what the archives hold of each."""
    pages = table(spark, folder, "pages")
    files = warc.write_archives(pages, fresh_folder(spark, "archives"), date="2026-01-01T00:00:00Z")
    records = warc.read_archives(files, payloads=False)
    number = lambda c: F.try_element_at(F.split(c, ":"), F.lit(3)).try_cast("bigint")
    return records.where("record_type <> 'gap'").select(
        number("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        number("refers_to").alias("refers_to"),
    )


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 highest inner products of every twentieth vector with all others."""
    return topk.top_k(table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0, 20)


def neighbour_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every document and of an edited copy, compared with the next document."""
    return fingerprints.compare_with_edits(table(spark, folder, "documents"))


def trusted_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Keys of the documents labelled as good and not toxic."""
    return table(spark, folder, "labels").where("quality = 1 AND toxic = 0").select("doc_id")


def classified_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's perplexity under the trusted text, its repetition, their thresholds and the decision."""
    docs = table(spark, folder, "documents").select("doc_id", "lang", "text")
    scored = quality.classify(docs, trusted_documents(spark, folder))
    return scored.select("doc_id", "lang", *quality.ADDED)


def without_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document once windows of 20 words that start earlier are cut."""
    rest = repeats.remove_repeats(table(spark, folder, "documents").select("doc_id", "text"), 20)
    joined = lambda texts: bpe.sha256_of_text(pa.array([" ".join(WHITE_SPACE.split((t or "").strip(" \t\n\v\f\r"))) for t in texts.to_pylist()], pa.string()))
    return bpe.add_columns(rest, [bpe.Step("kept_sha256", T.StringType(), "text", joined)], drop=("text",))


def similar_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's class of near copies and the number of documents it is linked with."""
    return similar.similar_documents(table(spark, folder, "documents"))


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document stand in the benchmark too, and in which items."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    found = F.col("overlap")
    return benchmarks.overlap(docs, table(spark, folder, "benchmark")).select(
        "doc_id", found["n_words"].alias("n_words"), found["n_hit"].alias("n_hit"),
        F.size(found["items"]).cast("bigint").alias("n_items"),
        F.sha2(F.array_join(found["items"], ","), 256).alias("items_sha256"),
        (found["n_hit"] > 0).alias("contaminated"),
    )


def whitened_vectors(spark: SparkSession, folder: str, components: int = 32) -> DataFrame:
    """Every vector's first 32 whitened components, with each component's share of the variance."""
    table_rows = table(spark, folder, "embeddings")
    rows, model = whitening.whiten(table_rows, components)
    error = whitening.identity_error(whitening.common_length(table_rows, "embedding"), "embedding", model)
    shares = F.array(*[F.lit(share).cast("double") for share in model.explained]).cast("array<double>")
    return rows.select("vec_id", F.expr("try_cast(deviation AS bigint)").alias("deviation"), F.posexplode("whitened").alias("at", "whitened")).select(
        "vec_id", (F.col("at") + 1).alias("component"), F.lit(model.n).cast("bigint").alias("n"), "deviation", "whitened",
        F.get(shares, F.col("at")).alias("explained"), F.lit(error).cast("double").alias("identity_error"),
    )
