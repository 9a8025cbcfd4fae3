"""Results on small made-up rows whose right answers are known beforehand."""

import datetime

import pytest
from pyspark.sql import functions as F

from tabml.operators import evaluation, profile, stats
from tabml.plans import features, listings
from tabml.sources import feed


def test_roc_area_of_billions_of_events(spark):
    rows = [(0.9, 3_000_000_000, 1_000_000_000, 3_000_000_000, 1_000_000_000), (0.1, 1_000_000_000, 3_000_000_000, 4_000_000_000, 4_000_000_000)]
    points = spark.createDataFrame(rows, "score double, pos long, neg long, cum_pos long, cum_neg long")
    points = points.withColumns({"P": F.lit(4_000_000_000), "N": F.lit(4_000_000_000)})
    assert evaluation.curve_areas(points).first().auc_roc == pytest.approx(0.75)


def test_chi_square_of_six_rows(spark):
    rows = [(0.0, [0.5, 10.0]), (0.0, [1.5, 20.0]), (1.0, [1.5, 30.0]), (0.0, [3.5, 30.0]), (0.0, [3.5, 40.0]), (1.0, [3.5, 40.0])]
    got = stats.chi_square_by_slot(spark.createDataFrame(rows, "label double, features array<double>")).orderBy("slot").collect()
    assert [r.dof for r in got] == [2, 3]
    assert [r.statistic for r in got] == pytest.approx([0.75, 1.5])
    assert [r.p_value for r in got] == pytest.approx([0.687289, 0.682270], abs=1e-6)


def test_chi_square_takes_any_number_of_values(spark):
    rows = spark.range(20_100).select((F.col("id") % 2).cast("double").alias("label"), F.array(F.floor(F.col("id") / 2).cast("double")).alias("features"))
    got = stats.chi_square_by_slot(rows).first()
    assert (got.dof, got.statistic, got.p_value) == (10_049, pytest.approx(0, abs=1e-6), pytest.approx(1))


def test_chi_square_of_listing_grades_matches_counts(spark, sf_small):
    got = {r.feature: r for r in features.chi_square_test(spark, sf_small).collect()}
    counts = features.labelled_listings(spark, sf_small).groupBy("color").pivot("cut_label").count().na.fill(0).toPandas()
    table = counts.drop(columns="color").to_numpy(float)
    expected = table.sum(1, keepdims=True) * table.sum(0) / table.sum()
    assert got["color"].statistic == pytest.approx(((table - expected) ** 2 / expected).sum())
    assert got["color"].dof == (table.shape[0] - 1) * (table.shape[1] - 1)


def test_small_distinct_counts_are_exact(spark):
    for seed in range(5):
        rows = spark.range(900).select((F.col("id") % 90 + 1000 * seed).alias("a"), F.lit(None).cast("string").alias("b"))
        assert dict(profile.approx_distinct(rows, ["a", "b"]).collect()) == {"a": 90, "b": 0}


def test_invalid_rows_that_differ_elsewhere_are_all_reported(spark, tmp_path):
    time = datetime.datetime(2024, 1, 1)
    rows = [(1, dealer, time, time, 0.0, "Ideal", "D", "IF", 60.0, 55.0, 300, 1.0, 1.0, None) for dealer in (1, 2, 2)]
    columns = "listing_id long, dealer_id long, listed_at timestamp, received_at timestamp, carat double, cut string, color string, clarity string, depth double, table double, price int, x double, y double, z double"
    spark.createDataFrame(rows, columns).write.parquet(f"{tmp_path}/diamonds.parquet")
    got = listings.invalid_dimension_rows(spark, str(tmp_path)).collect()
    assert [r.failed for r in got] == [["carat", "z"]] * 2


def test_current_table_is_the_same_in_any_order_of_batches(spark, odd_dir, tmp_path):
    rows = listings.listings(spark, odd_dir)
    batches = [rows.where(F.pmod(F.hash("received_at"), F.lit(3)) == i) for i in range(3)]
    results = []
    for name, order in (("a", (0, 1, 2, 2)), ("b", (2, 0, 1))):
        for i in order:
            merged = listings.merge_into_current(f"{tmp_path}/{name}", batches[i])
        results.append(merged)
    want = listings.merge_latest(None, rows)
    for got in results:
        assert got.count() == want.count() and got.exceptAll(want).isEmpty()


def test_feed_times_are_utc_in_any_session_and_quotes_are_removed(spark):
    line = '7,1,2024-07-01 12:00:00,0.7,"Ideal",D,IF,60,55,300,1,1,1'
    lines = spark.createDataFrame([("feed/a.csv", 2, line)], "file_name string, line_no int, line string")
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        row = feed.validate_lines(lines).select("reason", "cut", F.unix_seconds("listed_at").alias("at")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    noon = datetime.datetime(2024, 7, 1, 12, tzinfo=datetime.timezone.utc).timestamp()
    assert tuple(row) == (None, "Ideal", int(noon))
