import random

from pyspark.sql import functions as F

from sylvan.operators.cleaning import drop_incomplete_rows, missing_value_profile
from sylvan.operators.dictionary import apply_dictionaries, fit_dictionaries
from sylvan.operators.ordering import running_totals
from sylvan.operators.quantiles import approx_cuts, collect_cuts, exact_cuts, float_cuts
from sylvan.operators.splitting import assign_split


def test_drop_incomplete_rows(spark):
    df = spark.createDataFrame([(1.0, "a"), (float("nan"), "b"), (2.0, None), (1.0, "a")], "x double, s string")
    assert sorted(tuple(r) for r in drop_incomplete_rows(df).collect()) == [(1.0, "a"), (1.0, "a")]


def test_missing_profile_counts_nan_not_empty_strings(spark):
    df = spark.createDataFrame([(float("nan"), ""), (None, None), (1.0, "x")], "x double, s string")
    out = {(r["column"]): (r["rows"], r["missing"]) for r in missing_value_profile({"t": df}).collect()}
    assert out == {"x": (3, 2), "s": (3, 1)}


def test_dictionary_keep_ranks_and_null(spark):
    df = spark.createDataFrame([("c",), ("b",), ("a",), ("z",), ("z",), (None,)], "v string")
    d = fit_dictionaries(df, ["v"])
    assert {r["value"]: r["index"] for r in d.collect()} == {"z": 0, "a": 1, "b": 2, "c": 3}
    out = apply_dictionaries(df, d, ["v"], ["i"], "keep")
    assert sorted((r["v"] or "NULL", r["i"]) for r in out.collect()) == sorted([("c", 3.0), ("b", 2.0), ("a", 1.0), ("z", 0.0), ("z", 0.0), ("NULL", 4.0)])


def test_dictionary_error_mode_fails_on_unseen(spark):
    import pytest

    fit = spark.createDataFrame([("a",), ("b",)], "v string")
    other = spark.createDataFrame([("a",), ("q",)], "v string")
    with pytest.raises(Exception):
        apply_dictionaries(other, fit_dictionaries(fit, ["v"]), ["v"], ["i"], "error").collect()


def test_running_totals_match_brute_force(spark):
    rng = random.Random(3)
    rows = [(g, float(rng.randint(0, 40)), rng.randint(1, 5)) for g in ("a", "b", None) for _ in range(60)]
    df = spark.createDataFrame(rows, "g string, x double, w int").groupBy("g", "x").agg(F.sum("w").alias("w"))
    out = running_totals(df, "g", ["x"], {"cum": F.col("w")}, partitions=5).collect()
    got = {(r["g"], r["x"]): r["cum"] for r in out}
    base = {}
    for g, x, w in rows:
        base[(g, x)] = base.get((g, x), 0) + w
    for (g, x), _ in base.items():
        expect = sum(w for (g2, x2), w in base.items() if g2 == g and x2 <= x)
        assert got[(g, x)] == expect


def test_running_totals_keep_columns_of_any_name(spark):
    rows = [(0, x, x * 10, x + 1, x + 2) for x in range(40)]
    df = spark.createDataFrame(rows, "_all int, x int, _p int, _g int, _pid int")
    out = running_totals(df, "_all", ["x"], {"_sum": F.col("_p")}, partitions=4)
    assert out.columns == [*df.columns, "_sum"]
    assert sorted(map(tuple, out.collect())) == [(*r, sum(q[2] for q in rows[: r[1] + 1])) for r in rows]


def test_exact_cuts_match_ranks(spark):
    rng = random.Random(5)
    xs = [float(rng.randint(0, 30)) for _ in range(500)] + [None, float("nan")]
    df = spark.createDataFrame([(x,) for x in xs], "x double")
    cuts = [r["cut"] for r in exact_cuts(df, {"x": F.col("x")}, 16).orderBy("cut_index").collect()]
    clean = sorted(x for x in xs if x is not None and x == x)
    n = len(clean)
    expect = sorted({clean[-(-j * n // 16) - 1] for j in range(1, 16)})
    assert cuts == expect


def test_approx_cuts_within_error(spark):
    rng = random.Random(9)
    xs = [rng.random() * 100 for _ in range(4000)]
    df = spark.createDataFrame([(x,) for x in xs], "x double")
    cuts = [r["cut"] for r in approx_cuts(df, {"x": F.col("x")}, 16, 0.03).collect()]
    n = len(xs)
    for j in range(1, 16):
        r = j * n / 16
        assert any(sum(v < c for v in xs) <= r + 0.03 * n and sum(v <= c for v in xs) >= r - 0.03 * n for c in cuts)


def test_split_is_stable_and_disjoint(spark):
    df = spark.createDataFrame([(i % 500,) for i in range(2000)], "id long")
    a = {r["id"]: r["split"] for r in assign_split(df.repartition(1), 42, key="id").collect()}
    b = {r["id"]: r["split"] for r in assign_split(df.repartition(7), 42, key="id").collect()}
    assert a == b
    sides = assign_split(df, 42, key="id").groupBy("id").agg(F.count_distinct("split").alias("n"))
    assert sides.where("n > 1").count() == 0
    c = {r["id"]: r["split"] for r in assign_split(df, 7, key="id").collect()}
    assert c != a


def test_salted_join_matches_broadcast(spark, monkeypatch):
    import sylvan.operators.dictionary as dictionary

    # A hot value holding most rows, rare values, NULLs and one value unseen at fit time.
    rows = [("hot",)] * 300 + [(f"v{i % 37}",) for i in range(200)] + [(None,)] * 5
    fit = spark.createDataFrame(rows, "t string")
    apply_to = fit.unionByName(spark.createDataFrame([("new",)], "t string"))
    d = fit_dictionaries(fit, ["t"])
    expected = sorted((r["t"] or "", r["i"]) for r in apply_dictionaries(apply_to, d, ["t"], ["i"], "keep").collect())
    monkeypatch.setattr(dictionary, "BROADCAST_ENTRIES", 0)
    monkeypatch.setattr(dictionary, "HOT_SHARE", 4)
    salted = apply_dictionaries(apply_to, d, ["t"], ["i"], "keep")
    assert sorted((r["t"] or "", r["i"]) for r in salted.collect()) == expected
    assert salted.count() == apply_to.count()


def test_cuts_from_two_counts_equal_those_of_a_global_order(spark):
    rows = spark.range(5000).select(
        (F.randn(1) * 100).cast("float").alias("a"),
        F.expr("CAST(CASE id % 7 WHEN 0 THEN 'NaN' WHEN 1 THEN '-0.0' WHEN 2 THEN '0.0' WHEN 3 THEN '-Infinity' ELSE string(id % 3) END AS float)").alias("b"),
        F.lit(float("nan")).cast("float").alias("c"),
        F.floor(F.rand(2) * 2**40).cast("decimal(14,0)").alias("w"),
    ).repartition(4, "a").checkpoint()
    names = ["a", "b", "c"]
    for weight in (None, F.col("w")):
        for bins in (2, 16):
            want = collect_cuts(exact_cuts(rows, {n: F.col(n).cast("double") for n in names}, bins, weight), names)
            assert float_cuts(rows, names, bins, weight) == want
    assert want["a"] and want["b"] and not want["c"]


def test_a_dictionary_is_fitted_in_one_read(spark):
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    df = spark.range(100).select((F.col("id") % 7).cast("string").alias("v")).mapInArrow(counted, "v string")
    assert fit_dictionaries(df, ["v"]).count() == 7
    assert read.value == 100
