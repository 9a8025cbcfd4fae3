"""Listings and reviews as catalog tables that are laid out for reading by month and for joining by listing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabml.operators import relational
from tabml.plans.listings import listings, utc_date
from tabml.sources.tables import folder_key, read_table, work_path

#: Rows per bucket; joins read one bucket of each table per task.
BUCKET_ROWS = 20_000_000
SMALLEST_BUCKETS = 8


def save_bucketed(rows: DataFrame, table: str, path: str, key: str, buckets: int, partition: str | None = None) -> None:
    """Save ``rows`` as the catalog table ``table`` at ``path``, in buckets of ``key`` and folders of ``partition``, replacing an earlier state.

    Rows are dealt to tasks as they are to buckets, so each bucket is one file per partition.
    """
    writer = rows.repartition(buckets, key).write.format("parquet").mode("overwrite").option("path", path)
    if partition:
        writer = writer.partitionBy(partition)
    writer.bucketBy(buckets, key).sortBy(key).saveAsTable(table)


def save_tables(spark: SparkSession, data_dir: str) -> tuple[str, str]:
    """Save the distinct listing rows, by month of ``listed_at``, and all reviews; returns the two tables' names."""
    name = folder_key(data_dir)
    rows = listings(spark, data_dir)
    buckets = max(SMALLEST_BUCKETS, -(-rows.count() // BUCKET_ROWS))
    monthly = relational.distinct_rows(rows).withColumn("month", F.trunc(utc_date(rows, "listed_at"), "month"))
    tables = f"tabml_monthly_listings_{name}", f"tabml_reviews_{name}"
    save_bucketed(monthly, tables[0], work_path(spark, "catalog", tables[0]), "listing_id", buckets, "month")
    save_bucketed(read_table(spark, data_dir, "reviews"), tables[1], work_path(spark, "catalog", tables[1]), "listing_id", buckets)
    return tables


def replace_month(rows: DataFrame, table: str, month: str) -> None:
    """Put ``rows`` (all columns but ``month``) in the place of one month, such as "2024-05-01"; other months stay as they are."""
    rows.sparkSession.sql(f"INSERT OVERWRITE TABLE {table} PARTITION (month = DATE '{month}') SELECT * FROM {{rows}}", rows=rows)


def reviews_by_month(monthly: DataFrame, reviews: DataFrame) -> DataFrame:
    """Per month in which listings first appeared: how many there are, how many have reviews, and how many reviews."""
    first = monthly.groupBy("listing_id").agg(F.min("month").alias("month"))
    counts = reviews.groupBy("listing_id").agg(F.count("*").alias("reviews"))
    return first.join(counts, "listing_id", "left").groupBy("month").agg(
        F.count("*").alias("listings"), F.count("reviews").alias("reviewed"), F.coalesce(F.sum("reviews"), F.lit(0)).alias("reviews")
    )


def monthly_review_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lay out both tables and report from them how many listings of each month get reviewed."""
    monthly, reviews = save_tables(spark, data_dir)
    return reviews_by_month(spark.table(monthly), spark.table(reviews))
