"""Read a store of saved pipelines from its metadata files.

The store is a table ``(path, line)``: one row per metadata file, holding the
file's single JSON line.  A pipeline folder P has ``P/metadata/<file>`` (class
``org.apache.spark.ml.PipelineModel``, stage uids in order) and one
``P/stages/<index>_<uid>/metadata/<file>`` per stage.  Stages are matched to
their pipeline by (P, index, uid), never by uid alone, since uids recur across
pipelines.  Lines that are not valid JSON parse to NULL instead of failing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PIPELINE_CLASS = "org.apache.spark.ml.PipelineModel"
_STRING = r'"(?:[^"\\]++|\\.)*+"'
# The parser would write 1.50 as 1.5, so numbers pass through it as strings that begin with this private character.
_NUMBER_MARK = "\ue000"
_NUMBER = rf'\G((?:[^"0-9\-]++|{_STRING})*+)([0-9.eE+\-]++)'
_MARKED_NUMBER = rf'"?{_NUMBER_MARK}([0-9.eE+\-]++)"?'
_PIPELINE_FILE = r"^(.*)/metadata/[^/]+$"
_STAGE_FILE = r"^(.*)/stages/([0-9]+)_([^/]+)/metadata/[^/]+$"


def parsed_files(store: DataFrame) -> DataFrame:
    """Distinct metadata files with their JSON parsed (``doc`` NULL when invalid)."""
    return store.dropDuplicates(["path"]).select("path", F.try_parse_json("line").alias("doc"))


def stage_kind_expr(cls):
    return (
        F.when(cls.isNull(), F.lit(None).cast("string"))
        .when(cls.endswith("ClassificationModel"), F.lit("classifier"))
        .when(cls.endswith("RegressionModel"), F.lit("regressor"))
        .otherwise(F.lit("feature"))
    )


def stage_catalog(store: DataFrame) -> DataFrame:
    """One row per (pipeline, stage index): uid, stored class and kind."""
    files = parsed_files(store)
    cls = F.variant_get("doc", "$.class", "string")
    pipelines = (
        files.where(F.col("path").rlike(_PIPELINE_FILE) & (cls == PIPELINE_CLASS))
        .select(
            F.regexp_extract("path", _PIPELINE_FILE, 1).alias("pipeline_path"),
            F.variant_get("doc", "$.uid", "string").alias("pipeline_uid"),
            F.timestamp_millis(F.variant_get("doc", "$.timestamp", "bigint")).alias("saved_at"),
            F.try_variant_get("doc", "$.paramMap.stageUids", "array<string>").alias("uids"),
        )
    )
    # A folder with several pipeline metadata files keeps its latest one.
    latest = Window.partitionBy("pipeline_path").orderBy(F.col("saved_at").desc(), F.col("pipeline_uid").desc())
    pipelines = pipelines.withColumn("_r", F.row_number().over(latest)).where(F.col("_r") == 1).drop("_r")
    listed = pipelines.select(
        "pipeline_path", "pipeline_uid", "saved_at",
        F.posexplode("uids").alias("stage_index", "stage_uid"),
    )
    stages = (
        files.where(F.col("path").rlike(_STAGE_FILE))
        .select(
            F.regexp_extract("path", _STAGE_FILE, 1).alias("pipeline_path"),
            F.regexp_extract("path", _STAGE_FILE, 2).cast("int").alias("stage_index"),
            F.regexp_extract("path", _STAGE_FILE, 3).alias("stage_uid"),
            cls.alias("stage_class"),
        )
        .groupBy("pipeline_path", "stage_index", "stage_uid")
        .agg(F.max("stage_class").alias("stage_class"))
    )
    joined = listed.join(stages, ["pipeline_path", "stage_index", "stage_uid"], "left")
    return joined.select(
        "pipeline_path", "pipeline_uid", "saved_at", F.col("stage_index").cast("int"), "stage_uid",
        "stage_class", stage_kind_expr(F.col("stage_class")).alias("kind"),
    )


def stage_params(store: DataFrame) -> DataFrame:
    """One row per (stage file, parameter): the value as compact JSON text.

    Only files whose line is valid JSON count.  The JSON parser splits ``paramMap`` into its
    entries, however deep they nest, and leaves numbers as they are written.
    """
    files = (
        store.dropDuplicates(["path"])
        .where(F.col("path").contains("/stages/"))
        .select("path", "line", F.try_parse_json("line").alias("doc"))
        .where(F.col("doc").isNotNull())
    )
    marked = F.regexp_replace("line", _NUMBER, f'$1"{_NUMBER_MARK}$2"')
    body = F.from_json(marked, "paramMap string")["paramMap"]
    entries = files.select(
        "path",
        F.variant_get("doc", "$.uid", "string").alias("uid"),
        F.variant_get("doc", "$.class", "string").alias("class"),
        F.from_json(body, "map<string,variant>").alias("parsed"),
        F.explode(F.from_json(body, "map<string,string>")).alias("param", "text"),
    )
    parsed = F.col("parsed")[F.col("param")]
    plain_string = (F.schema_of_variant(parsed) == "STRING") & ~F.startswith("text", F.lit(_NUMBER_MARK))
    unmarked = F.regexp_replace("text", _MARKED_NUMBER, "$1")
    value = F.when(plain_string, F.to_json(parsed)).otherwise(F.coalesce(unmarked, F.lit("null")))
    return entries.select("path", "uid", "class", "param", value.alias("value"))
