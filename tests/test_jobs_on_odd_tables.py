"""Laws of the jobs, checked on the small tables with NULLs, repeats and dirty lines."""

import os

import pytest
from pyspark.sql import functions as F

from sylvan.plans import batches, passengers
from sylvan.sources.tables import read_table


@pytest.fixture(scope="module")
def odd(data_dir):
    return os.path.join(data_dir, "odd")


def test_keyed_regroup_equals_in_place_scoring(spark, odd):
    direct = batches.scored_arrays(spark, odd)
    keyed = batches.attached_predictions(spark, odd)
    assert direct.count() == keyed.count() == read_table(spark, odd, "vector_batches").count()

    def as_set(df):
        return sorted((r["batch_id"], str(r["arrayed_output"])) for r in df.select("batch_id", "arrayed_output").collect())

    assert as_set(direct) == as_set(keyed)


def test_binned_auc_close_to_exact(spark, odd):
    exact = passengers.saved_model_auc(spark, odd).first()
    binned = passengers.saved_model_auc_binned(spark, odd).first()
    assert (exact["positives"], exact["negatives"]) == (binned["positives"], binned["negatives"])
    assert abs(exact["auc"] - binned["auc"]) <= 0.005


def test_approximate_cuts_within_rank_error(spark, odd):
    cuts = passengers.approximate_quantile_cuts(spark, odd).collect()
    values = read_table(spark, odd, "passengers")
    for feature in {r["feature"] for r in cuts}:
        col = F.col(feature).cast("double")
        xs = sorted(r[0] for r in values.select(col).where(col.isNotNull() & ~F.isnan(col)).collect())
        n = len(xs)
        mine = [r["cut"] for r in cuts if r["feature"] == feature]
        assert mine == sorted(set(mine)) and len(mine) <= 15
        for j in range(1, 16):
            target = j * n / 16
            assert any(sum(v < c for v in xs) <= target + 0.03 * n and sum(v <= c for v in xs) >= target - 0.03 * n for c in mine)


def test_dictionary_indexes_are_a_ranking(spark, odd):
    d = passengers.category_dictionaries(spark, odd)
    per_column = d.groupBy("column").agg(F.count(F.lit(1)).alias("n"), F.min("index").alias("lo"), F.max("index").alias("hi"), F.count_distinct("index").alias("k"))
    for r in per_column.collect():
        assert r["lo"] == 0 and r["hi"] == r["n"] - 1 and r["k"] == r["n"]
