"""Random draws from a table without a key."""

from math import sqrt

from pyspark.sql import functions as F

from tabml.plans import orders


def test_draws_have_the_right_sizes_and_repeat(spark, sf_small):
    rows = orders.keyless_split(spark, sf_small)
    n, sampled, train, both = rows.agg(
        F.count("*"), F.count_if("in_sample"), F.count_if(F.col("split") == "train"), F.count_if(F.col("in_sample") & (F.col("split") == "train"))
    ).first()
    for part, whole, share in ((sampled, n, 0.05), (train, n, 0.7), (both, sampled, 0.7)):
        assert abs(part - share * whole) <= 5 * sqrt(share * (1 - share) * whole) + 1
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "64k")
    try:
        again = orders.keyless_split(spark, sf_small)
        assert rows.exceptAll(again).isEmpty()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
