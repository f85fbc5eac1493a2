"""From raw documents to token ids, in five stages.

Each stage gets the documents that the one before it kept and returns documents with the same
columns; the last one adds their token ids.  Between stages the documents are written as Parquet
in the session's shared work folder, so a lost executor costs one stage at most.

Documents may repeat, share a ``doc_id`` or have none, and may have further columns of any name, which stay as they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sylvan.llm import bpe, jobs, mixing, quality, repeats, similar
from sylvan.session import fresh_folder


def numbered(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """The documents as ``text``, ``document`` (a struct of the other columns) and ``row``, a number of their own.

    The number comes from a row's place in its file, so it is the same whenever the row is read.  Documents that do not
    come from files are written first.
    """
    if not docs.inputFiles():
        path = fresh_folder(spark, "documents")
        docs.write.parquet(path)
        docs = spark.read.parquet(path)
    place = F.xxhash64("_metadata.file_path", "_metadata.row_index")
    return docs.select(place.alias("row"), "text", F.struct(*[c for c in docs.columns if c != "text"]).alias("document"))


def restored(rows: DataFrame, docs: DataFrame) -> DataFrame:
    """Rows of ``text`` and ``document`` with the columns of ``docs`` again."""
    return rows.select("text", "document.*").select(*docs.columns)


def reject_poor_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that read like the trusted text of their language."""
    named = docs.select("doc_id", "lang", "text", F.struct(*[c for c in docs.columns if c != "text"]).alias("document"))
    return restored(quality.classify(named, jobs.trusted_documents(spark, sf_dir)).where("keep"), docs)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each class of near copies, and all without an id."""
    rows = numbered(spark, docs)
    named = F.col("document.doc_id").isNotNull()
    classes = similar.similar_documents(rows.where(named), "row").join(rows.select("row", "document.doc_id"), "row")
    chosen = classes.groupBy("class_id").agg(F.min(F.struct("doc_id", "row")).alias("first")).select("first.row")
    return restored(rows.where(named).join(chosen, "row", "left_semi").unionByName(rows.where(~named)), docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of 20 words or more that stand in another document or further up; one place keeps them."""
    rest = restored(repeats.remove_repeats(numbered(spark, docs), 20, "row"), docs)
    if "n_chars" not in docs.columns:
        return rest
    return rest.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that each source comes near its share of the words."""
    sized = docs.select("doc_id", "source", mixing.word_count(F.col("text")).alias("size"), F.struct(*docs.columns).alias("document"))
    return mixing.emit_copies(mixing.repeat_to_targets(sized, [1, 2, 3])).select("document.*")


def encode_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add the token ids of each text."""
    return bpe.encode(docs, jobs.word_vocabulary())


STAGES = [
    ("quality", reject_poor_text),
    ("similar documents", keep_one_of_similar),
    ("repeated passages", cut_repeated_passages),
    ("source mix", mix_sources),
    ("token ids", encode_text),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``."""
    docs = jobs.table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = fresh_folder(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
