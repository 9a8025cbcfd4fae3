"""Sampling, sketches, catalog layout, curve intervals and permutation importance, against plain versions."""

import datetime
import math

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from tabml.operators import bootstrap, sampling, training
from tabml.operators.similar_rows import similar_pairs
from tabml.operators.weighted_sample import weighted_sample
from tabml.plans import catalog, features, listings, preparation, promotion


@pytest.mark.parametrize("folder", ["sf_mid", "odd_dir"])
def test_audit_sample_has_the_exact_size_and_right_chances(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    rows = preparation.audit_sample(spark, data_dir).toPandas()
    prices = listings.merge_latest(None, listings.listings(spark, data_dir)).where("price > 0").select("price").toPandas().price.to_numpy(float)
    n = math.ceil(len(prices) / 20)
    assert len(rows) == n and len(rows.drop_duplicates()) >= n - 5
    low, high = 0.0, 1.0
    for _ in range(200):
        t = (low + high) / 2
        low, high = (t, high) if (1 - np.exp(-t * prices)).sum() < n else (low, t)
    assert np.allclose(rows.chance, 1 - np.exp(-t * rows.price), atol=1e-7)
    for b in np.quantile(prices, np.arange(0.05, 1.01, 0.05)):
        expected = (1 - np.exp(-t * prices[prices <= b])).sum()
        assert abs((rows.price <= b).sum() - expected) <= 5 * math.sqrt(expected) + 1
    again = preparation.audit_sample(spark, data_dir).toPandas()
    assert sorted(map(tuple, rows.values)) == sorted(map(tuple, again.values))


def test_sample_of_all_and_of_no_rows(spark):
    rows = spark.createDataFrame([(1, 5), (2, 0), (3, None)], "id int, price int")
    assert [tuple(r) for r in weighted_sample(rows, "price", "0.05").collect()] == [(1, 5, 1.0)]
    assert weighted_sample(rows.where("id > 1"), "price", "0.05").collect() == []


@pytest.mark.parametrize("folder", ["sf_mid", "odd_dir"])
def test_profile_history_describes_all_rows_so_far(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    got = {(r.month, r.column_name): r for r in preparation.delivery_profile_history(spark, data_dir).collect()}
    pdf = pd.read_parquet(f"{data_dir}/diamonds.parquet")
    months = pdf.received_at.dt.to_period("M")
    assert len(got) == months.nunique() * len(listings.MEASURES)
    for month in sorted(months.unique()):
        so_far = pdf[months <= month]
        for c in listings.MEASURES:
            r, values = got[(month.start_time.date(), c)], np.sort(so_far[c].dropna().to_numpy(float))
            assert (r.rows, r.filled) == (len(so_far), len(values))
            if not len(values):
                assert (r.min, r.max, r.median, r.distinct_values) == (None, None, None, 0)
                continue
            assert (r.min, r.max) == (values[0], values[-1])
            distinct = len(np.unique(values))
            assert abs(r.distinct_values - distinct) <= (0.05 * distinct if distinct >= 100 else 0)
            first, last = np.searchsorted(values, r.median) + 1, np.searchsorted(values, r.median, side="right")
            middle, allowed = math.ceil(len(values) / 2), 0.01 * len(values)
            assert r.median in values and first - allowed <= middle <= last + allowed


def test_catalog_reads_and_replaces_single_months_and_joins_without_shuffle(spark, sf_small):
    monthly, reviews = catalog.save_tables(spark, sf_small)
    first = catalog.reviews_by_month(spark.table(monthly), spark.table(reviews)).collect()
    spark.sql(f"DROP TABLE {monthly}")
    monthly, reviews = catalog.save_tables(spark, sf_small)
    table = spark.table(monthly)
    assert sorted(first) == sorted(catalog.reviews_by_month(table, spark.table(reviews)).collect())
    joined = table.hint("merge").join(spark.table(reviews), "listing_id")
    assert "Exchange" not in joined._jdf.queryExecution().sparkPlan().toString()
    assert "Exchange" not in joined._jdf.queryExecution().executedPlan().toString()
    month = datetime.date(2024, 5, 1)
    one = table.where(F.col("month") == F.lit(month))
    assert one.inputFiles() and all("month=2024-05-01" in f for f in one.inputFiles())
    before = {f for f in table.inputFiles() if "month=2024-05-01" not in f}
    kept = spark.createDataFrame(one.drop("month").limit(2).collect(), one.drop("month").schema)
    catalog.replace_month(kept, monthly, "2024-05-01")
    after = spark.table(monthly)
    assert after.where(F.col("month") == F.lit(month)).count() == 2
    assert before == {f for f in after.inputFiles() if "month=2024-05-01" not in f}


def test_drawn_areas_equal_those_of_repeated_rows():
    rng = np.random.default_rng(2)
    pos, neg = rng.integers(0, 4, (30, 5)).astype(float), rng.integers(0, 4, (30, 5)).astype(float)
    roc, _ = bootstrap.drawn_areas(pos, neg)
    for draw in range(5):
        p, n = np.repeat(-np.arange(30), pos[:, draw].astype(int)), np.repeat(-np.arange(30), neg[:, draw].astype(int))
        better = (p[:, None] > n).sum() + (p[:, None] == n).sum() / 2
        assert roc[draw] == pytest.approx(better / (len(p) * len(n)))


def test_better_candidate_replaces_the_saved_model(spark, sf_mid):
    rows = {r.model: r for r in promotion.model_promotion(spark, sf_mid).collect()}
    assert [r.promoted for r in rows.values()].count(True) == 1
    assert rows["current"].trained_rows < rows["candidate"].trained_rows and rows["current"].judged_rows == rows["candidate"].judged_rows
    assert rows["candidate"].promoted == (rows["candidate"].auc_roc > rows["current"].auc_roc)
    chosen = next(r for r in rows.values() if r.promoted)
    test = sampling.test_rows(features.model_rows(spark, sf_mid), "listing_id").where("received_at >= '2024-07-01'")
    saved = PipelineModel.load(promotion.promoted_model_path(spark, sf_mid))
    assert test.count() == chosen.judged_rows and promotion.ranking_area(saved, test) == pytest.approx(chosen.auc_roc, abs=1e-9)


def test_current_table_follows_a_replaced_source(spark, sf_small, tmp_path):
    rows = listings.listings(spark, sf_small)
    for part in (rows.limit(50), rows.limit(5)):
        part.write.mode("overwrite").parquet(f"{tmp_path}/diamonds.parquet")
        want = {r.listing_id for r in spark.read.parquet(f"{tmp_path}/diamonds.parquet").collect()}
        assert {r.listing_id for r in listings.latest_listing_version(spark, str(tmp_path)).collect()} == want


def test_rows_for_a_fit_are_dealt_evenly_and_alike_each_time(spark):
    rows = spark.range(1000, numPartitions=1).selectExpr("id", "id % 7 AS grade")
    assert training.in_parts(rows) is rows
    parts = training.in_parts(rows, 100).withColumn("part", F.spark_partition_id())
    first = parts.collect()
    assert first == parts.collect() and {r.id for r in first} == set(range(1000))
    assert max(r["count"] for r in parts.groupBy("part").count().collect()) < 200


def test_alike_rows_are_found_across_cells_with_few_copies(spark):
    points = np.random.default_rng(3).uniform(-1, 1, (300, 2))
    rows = spark.createDataFrame([(i, "a", *map(float, p)) for i, p in enumerate(points)], "id long, kind string, x double, y double")
    pairs = similar_pairs(rows, "id", ["kind"], {"x": 0.2, "y": 0.2}, ["x", "y"])
    want = [(i, j) for i in range(300) for j in range(i + 1, 300) if (abs(points[i] - points[j]) < 0.2).all()]
    assert sorted(map(tuple, pairs.collect())) == want
    # Its own cell and half of the eight around it.
    plan = pairs._jdf.queryExecution().analyzed().toString()
    assert plan.count("struct(_cell_x") == 5
