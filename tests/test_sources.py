from sylvan.sources.model_store import stage_catalog, stage_params


def test_store_catalog_and_params(spark):
    # Made-up metadata lines for the test; the last stage line is truncated on purpose.
    p = "store/p1"
    rows = [
        (f"{p}/metadata/part-00000", '{"class":"org.apache.spark.ml.PipelineModel","timestamp":1000,"sparkVersion":"3.5.1","uid":"pipe_1","paramMap":{"stageUids":["idx_1","asm_1","clf_1"]}}'),
        (f"{p}/stages/0_idx_1/metadata/part-00000", '{"class":"org.apache.spark.ml.feature.StringIndexerModel","timestamp":1,"sparkVersion":"3.5.1","uid":"idx_1","paramMap":{"inputCol":"class","outputCol":"classIndex"}}'),
        (f"{p}/stages/0_idx_1/metadata/part-00000", '{"class":"org.apache.spark.ml.feature.StringIndexerModel","timestamp":1,"sparkVersion":"3.5.1","uid":"idx_1","paramMap":{"inputCol":"class","outputCol":"classIndex"}}'),
        (f"{p}/stages/2_clf_1/metadata/part-00000", '{"class":"x.BoostedTreeClassificationModel","timestamp":1,"uid":"clf_1","paramMap":{"eta":0.1,"max_depth":'),
    ]
    store = spark.createDataFrame(rows, "path string, line string")
    cat = {r["stage_index"]: (r["stage_uid"], r["stage_class"], r["kind"]) for r in stage_catalog(store).collect()}
    assert cat == {0: ("idx_1", "org.apache.spark.ml.feature.StringIndexerModel", "feature"), 1: ("asm_1", None, None), 2: ("clf_1", None, None)}
    params = {(r["param"], r["value"]) for r in stage_params(store).collect()}
    assert params == {("inputCol", '"class"'), ("outputCol", '"classIndex"')}


def test_stage_parameters_nest_and_grow(spark):
    # Made-up metadata of one stage: lists in lists, spaces, many columns, numbers in several notations.
    columns = ", ".join(f'"column {i}"' for i in range(10_000))
    line = (
        '{"class": "A", "uid": "u", "paramMap": {"splits": [[0.0, 1.50], [ "a ] b" ]], "inputCols": [%s], '
        '"eta": 1e-3, "name": "x, \\"y\\" {z}", "Name": null, "flag": true}}' % columns
    )
    store = spark.createDataFrame([("p/stages/0_u/metadata/part-0", line)] * 2, "path string, line string")
    params = {r["param"]: r["value"] for r in stage_params(store).collect()}
    assert params.pop("inputCols") == "[" + columns.replace(", ", ",") + "]"
    assert params == {
        "splits": '[[0.0,1.50],["a ] b"]]', "eta": "1e-3", "name": '"x, \\"y\\" {z}"', "Name": "null", "flag": "true",
    }


def test_headerless_csv_files_infer_and_escape(spark, scratch):
    import os

    from sylvan.sources.csv_files import read_headerless

    # Made-up CSV rows for the test, with a quoted name holding a comma and a doubled quote.
    path = os.path.join(scratch, "p.csv")
    with open(path, "w") as fh:
        fh.write('1,0,3,"Doe, Mr. ""Jay""",male,22.5\n2,1,1,"Roe, Mrs. Ann",female,\n')
    df = read_headerless(spark, path, ["id", "survived", "pClass", "name", "sex", "age"])
    rows = df.orderBy("id").collect()
    assert rows[0]["name"] == 'Doe, Mr. "Jay"' and rows[1]["age"] is None
    assert dict(df.dtypes)["age"] == "double" and dict(df.dtypes)["id"] == "int"


def test_store_migration_checks_columns_in_order(spark, scratch):
    import os

    from sylvan.plans.store import migrate_store

    # Made-up metadata lines for the test: one pipeline fits the table, one needs a missing column.
    def pipe(p, uids):
        quoted = ",".join(f'"{u}"' for u in uids)
        return (f"{p}/metadata/part-00000", '{"class":"org.apache.spark.ml.PipelineModel","timestamp":5,"uid":"pipe","paramMap":{"stageUids":[' + quoted + "]}}")

    idx = '{"class":"org.apache.spark.ml.feature.StringIndexerModel","timestamp":1,"uid":"idx","paramMap":{"inputCol":"class","outputCol":"classIndex","handleInvalid":"error"}}'
    asm_ok = '{"class":"org.apache.spark.ml.feature.VectorAssembler","timestamp":1,"uid":"asm","paramMap":{"inputCols":["a","classIndex"],"outputCol":"features"}}'
    asm_bad = '{"class":"org.apache.spark.ml.feature.VectorAssembler","timestamp":1,"uid":"asm","paramMap":{"inputCols":["a","zzz"],"outputCol":"features"}}'
    clf = '{"class":"x.BoostedTreeClassificationModel","timestamp":1,"uid":"clf","paramMap":{"eta":0.1,"featuresCol":"features"}}'
    rows = [
        pipe("s/p1", ["idx", "asm", "clf"]), ("s/p1/stages/0_idx/metadata/part-00000", idx),
        ("s/p1/stages/1_asm/metadata/part-00000", asm_ok), ("s/p1/stages/2_clf/metadata/part-00000", clf),
        pipe("s/p2", ["idx", "asm", "clf"]), ("s/p2/stages/0_idx/metadata/part-00000", idx),
        ("s/p2/stages/1_asm/metadata/part-00000", asm_bad), ("s/p2/stages/2_clf/metadata/part-00000", clf[:40]),
    ]
    folder = os.path.join(scratch, "tables")
    spark.createDataFrame(rows, "path string, line string").write.parquet(os.path.join(folder, "saved_stages.parquet"))
    spark.createDataFrame([(1.0, "x")], "a double, class string").write.parquet(os.path.join(folder, "flowers.parquet"))
    out = migrate_store(spark, folder, target=os.path.join(scratch, "migrated"))
    by_pipe = {}
    for r in out.collect():
        by_pipe.setdefault(r["pipeline_path"], []).append(r)
    assert all(r["compatible"] for r in by_pipe["s/p1"])
    assert not any(r["compatible"] for r in by_pipe["s/p2"])
    assert sorted(by_pipe["s/p2"][0]["missing_columns"]) == ["zzz"]
    current = {r["stage_index"]: r["current_class"] for r in by_pipe["s/p1"]}
    assert current == {0: "sylvan.stages.CategoryIndexerModel", 1: "sylvan.stages.ArrayAssembler", 2: "sylvan.stages.BoostedTreeClassificationModel"}


def test_holdout_workflow_from_headerless_csv(spark, scratch):
    import os
    import random

    from sylvan.plans.passengers import holdout_auc_from_csv

    # Made-up passenger rows for the test; survival follows sex and class.
    rng = random.Random(3)
    lines = []
    for i in range(400):
        sex = rng.choice(["male", "female"])
        pclass = rng.choice([1, 2, 3])
        survived = 1 if (sex == "female") != (rng.random() < 0.15) else 0
        age = "" if i % 11 == 0 else f"{rng.randint(1, 70)}"
        lines.append(f'{i},{survived},{pclass},"Doe, Mr. N{i}",{sex},{age},0,0,T{i % 7},{rng.uniform(5, 90):.2f},C{i % 5},S')
    path = os.path.join(scratch, "p.csv")
    with open(path, "w") as fh:
        fh.write("\n".join(lines) + "\n")
    out = holdout_auc_from_csv(spark, path, rounds=3, preview=0).first()
    complete = sum(1 for i in range(400) if i % 11 != 0)
    assert out["n_train"] + out["n_test"] == complete
    assert out["auc"] is not None and out["auc"] > 0.7
