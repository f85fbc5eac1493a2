"""Jobs over saved models and the store of saved pipelines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sylvan.session import fresh_folder
from sylvan.sources.model_store import PIPELINE_CLASS, parsed_files, stage_catalog, stage_params
from sylvan.sources.tables import read_table

# Current stage classes that replace the stored ones when a store is migrated.
CURRENT_CLASSES = {
    "classifier": "sylvan.stages.BoostedTreeClassificationModel",
    "regressor": "sylvan.stages.BoostedTreeRegressionModel",
    "indexer": "sylvan.stages.CategoryIndexerModel",
    "assembler": "sylvan.stages.ArrayAssembler",
}


def model_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per saved model: its parameters and tree, node, leaf, depth and feature counts."""
    models = read_table(spark, folder, "models")
    nodes = read_table(spark, folder, "tree_nodes")
    stats = nodes.groupBy("model_id").agg(
        F.count_distinct("round", "cls").alias("trees"),
        F.count(F.lit(1)).alias("nodes"),
        F.sum(F.col("feature").isNull().cast("long")).alias("leaves"),
        F.max(F.floor(F.log2(F.col("node") + 1)).cast("int")).alias("max_depth_seen"),
        F.count_distinct("feature").alias("features_used"),
    )
    joined = models.join(stats, "model_id", "left")
    return joined.select(
        "model_id", "objective", "num_class", "num_round",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("trees", "nodes", "leaves")],
        F.col("max_depth_seen").cast("int"),
        F.coalesce(F.col("features_used"), F.lit(0)).cast("bigint").alias("features_used"),
    )


def store_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Every stage of every saved pipeline, in order, with uid, class and kind."""
    return stage_catalog(read_table(spark, folder, "saved_stages"))


def store_params(spark: SparkSession, folder: str) -> DataFrame:
    """Parameters of every saved stage, one row per stage file and key."""
    return stage_params(read_table(spark, folder, "saved_stages"))


def pipeline_check(spark: SparkSession, folder: str) -> DataFrame:
    """Per saved pipeline: its number of stages, the broken ones, and the table columns it needs.

    A stage is broken if its file is missing or is no JSON.  A column is needed if a stage reads it and no
    earlier one writes it.
    """
    files = parsed_files(read_table(spark, folder, "saved_stages"))
    place = r"^(.*?)/(?:stages/([0-9]+)_([^/]+)/)?metadata/[^/]+$"
    part = lambda i: F.regexp_extract("path", place, i)
    read = lambda key, kind="string": F.try_variant_get("doc", f"$.paramMap.{key}", kind)
    names = lambda *keys: F.array_compact(F.array(*[read(k) for k in keys]))
    is_stage = F.col("path").contains("/stages/")
    uids = F.when(~is_stage & (F.variant_get("doc", "$.class", "string") == PIPELINE_CLASS), read("stageUids", "array<string>"))
    inputs = F.concat(names("inputCol", "featuresCol"), F.coalesce(read("inputCols", "array<string>"), F.array().cast("array<string>")))
    stage = F.struct(
        part(2).try_cast("int").alias("at"), part(3).alias("uid"), inputs.alias("reads"),
        names("outputCol", "predictionCol", "rawPredictionCol").alias("writes"),
    )
    # A pipeline has a handful of stages, so its list is small.
    pipelines = files.groupBy(F.when(is_stage, F.split_part("path", F.lit("/stages/"), F.lit(1))).otherwise(F.split_part("path", F.lit("/metadata/"), F.lit(1))).alias("pipeline_path")).agg(
        F.max(uids).alias("uids"), F.collect_list(F.when(is_stage & F.col("doc").isNotNull(), stage)).alias("found")
    )
    numbered = F.transform("uids", lambda uid, i: F.struct(i.alias("at"), F.get(F.filter("found", lambda s: (s["at"] == i) & (s["uid"] == uid)), F.lit(0)).alias("stage")))
    listed = pipelines.withColumn("listed", numbered)
    broken = F.transform(F.filter("listed", lambda s: s["stage"].isNull()), lambda s: s["at"])
    start = F.struct(*[F.array().cast("array<string>").alias(n) for n in ("made", "needed")])
    needed = F.aggregate("listed", start, lambda have, s: F.struct(
        F.array_union(have["made"], s["stage"]["writes"]).alias("made"),
        F.array_union(have["needed"], F.array_except(s["stage"]["reads"], have["made"])).alias("needed"),
    ))["needed"]
    checked = listed.withColumn("broken_stages", broken)
    complete = F.coalesce(F.size("broken_stages") == 0, F.lit(False)) & F.col("uids").isNotNull()
    return checked.select(
        "pipeline_path", F.when(F.col("uids").isNotNull(), F.size("uids")).alias("stages"), "broken_stages",
        complete.alias("complete"), F.when(complete, F.array_sort(needed)).alias("required_columns"),
    )


def migrate_store(spark: SparkSession, folder: str, table: str = "flowers", target: str | None = None) -> DataFrame:
    """Rebuild every stored pipeline's stages in the current format, without retraining.

    Per stage, the stored parameters are renamed to the current stages' names
    (an indexer's ``inputCol`` becomes ``inputCols`` and so on), and per pipeline
    the stages are checked in order against the table's columns: an input column
    must be in the table or made by an earlier stage.  The migrated store is
    written as one table (one row per stage), and returned.
    """
    store = read_table(spark, folder, "saved_stages")
    columns = read_table(spark, folder, table).columns
    catalog = stage_catalog(store)
    files = parsed_files(store).where(F.col("path").contains("/stages/"))
    stage_file = r"^(.*)/stages/([0-9]+)_([^/]+)/metadata/[^/]+$"
    docs = files.select(
        F.regexp_extract("path", stage_file, 1).alias("pipeline_path"),
        F.regexp_extract("path", stage_file, 2).cast("int").alias("stage_index"),
        F.regexp_extract("path", stage_file, 3).alias("stage_uid"),
        "doc",
    ).where(F.col("doc").isNotNull())
    docs = docs.withColumn("_r", F.row_number().over(Window.partitionBy("pipeline_path", "stage_index", "stage_uid").orderBy(F.variant_get("doc", "$.timestamp", "bigint").desc()))).where("_r = 1").drop("_r")
    stages = catalog.join(docs, ["pipeline_path", "stage_index", "stage_uid"], "left")

    def p(key: str, typ: str = "string"):
        return F.try_variant_get("doc", f"$.paramMap.{key}", typ)

    cls = F.col("stage_class")
    is_indexer = cls.endswith("StringIndexerModel")
    is_assembler = cls.endswith("VectorAssembler")
    inputs = (
        F.when(is_indexer, F.array(p("inputCol")))
        .when(is_assembler, p("inputCols", "array<string>"))
        .when(F.col("kind").isin("classifier", "regressor"), F.array(F.coalesce(p("featuresCol"), F.lit("features"))))
        .otherwise(F.array().cast("array<string>"))
    )
    outputs = (
        F.when(is_indexer | is_assembler, F.array(p("outputCol")))
        .when(F.col("kind").isin("classifier", "regressor"), F.array(F.coalesce(p("predictionCol"), F.lit("prediction"))))
        .otherwise(F.array().cast("array<string>"))
    )
    new_class = (
        F.when(F.col("kind") == "classifier", F.lit(CURRENT_CLASSES["classifier"]))
        .when(F.col("kind") == "regressor", F.lit(CURRENT_CLASSES["regressor"]))
        .when(is_indexer, F.lit(CURRENT_CLASSES["indexer"]))
        .when(is_assembler, F.lit(CURRENT_CLASSES["assembler"]))
    )
    new_params = (
        F.when(is_indexer, F.to_json(F.struct(F.array(p("inputCol")).alias("inputCols"), F.array(p("outputCol")).alias("outputCols"), F.coalesce(p("handleInvalid"), F.lit("error")).alias("handleInvalid"))))
        .when(is_assembler, F.to_json(F.struct(p("inputCols", "array<string>").alias("inputCols"), p("outputCol").alias("outputCol"))))
        .when(F.col("kind").isin("classifier", "regressor"), F.to_json(F.try_variant_get("doc", "$.paramMap", "variant")))
    )
    described = stages.select(
        "pipeline_path", "pipeline_uid", "stage_index", "stage_uid", "stage_class",
        new_class.alias("current_class"), new_params.alias("params"),
        inputs.alias("inputs"), outputs.alias("outputs"),
    )
    # A pipeline has a handful of stages, so its ordered list is small.
    ordered = described.groupBy("pipeline_path").agg(
        F.array_sort(F.collect_list(F.struct("stage_index", "inputs", "outputs", "current_class"))).alias("s")
    )
    start = F.struct(F.lit(columns).alias("have"), F.array().cast("array<string>").alias("missing"), F.lit(True).alias("known"))
    checked = ordered.select(
        "pipeline_path",
        F.aggregate(
            "s", start,
            lambda acc, st: F.struct(
                F.array_union(acc["have"], F.coalesce(st["outputs"], F.array().cast("array<string>"))).alias("have"),
                F.array_union(acc["missing"], F.array_except(F.coalesce(st["inputs"], F.array().cast("array<string>")), acc["have"])).alias("missing"),
                (acc["known"] & st["current_class"].isNotNull()).alias("known"),
            ),
        ).alias("chk"),
    ).select("pipeline_path", F.col("chk.missing").alias("missing_columns"), F.col("chk.known").alias("known_stages"))
    out = described.join(checked, "pipeline_path").select(
        "pipeline_path", "pipeline_uid", "stage_index", "stage_uid", "stage_class", "current_class", "params",
        "missing_columns", (F.col("known_stages") & (F.size("missing_columns") == 0)).alias("compatible"),
    )
    path = target or fresh_folder(spark, "migrated-store")
    out.write.parquet(path)
    return spark.read.parquet(path)
