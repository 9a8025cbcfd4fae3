"""Jobs over buyer ``reviews`` of listings: text lengths, ratings and orphans."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabml.functions.expressions import text_length
from tabml.plans.listings import listings
from tabml.sources.tables import read_table


def reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "reviews")


def string_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each review with the number of code points of its text."""
    return reviews(spark, data_dir).select("review_id", "review", text_length("review").alias("length"))


def review_length_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per star rating: reviews, reviews with text, mean and largest text length."""
    df = reviews(spark, data_dir)
    n = text_length("review")
    return df.groupBy("rating").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.count("review").alias("with_text"),
        F.avg(n).alias("avg_chars"),
        F.max(n).alias("max_chars"),
    )


def orphan_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviews whose listing_id matches no listing (an anti join, no row multiplication)."""
    known = listings(spark, data_dir).select("listing_id")
    return reviews(spark, data_dir).join(known, "listing_id", "left_anti").select("review_id", "listing_id", "posted_at")


def rating_by_cut(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ratings per cut grade of the reviewed listing.

    A review counts once for every distinct cut its listing carries; the
    (listing, cut) pairs are de-duplicated before the join so repeated listing
    rows do not multiply reviews.
    """
    cuts = listings(spark, data_dir).select("listing_id", "cut").distinct()
    joined = reviews(spark, data_dir).join(cuts, "listing_id")
    return joined.groupBy("cut").agg(
        F.count(F.lit(1)).alias("reviews"), F.count("rating").alias("rated"), F.avg("rating").alias("avg_rating")
    )
