"""Batch ingest of the raw CSV listing feed.

``listing_lines`` holds the feed one physical line per row with its file name
and line number. The ingest validates every line, writes good lines as typed
listings and bad lines to a quarantine table with the reason, both under one
folder per data source that a rerun replaces rather than appends to.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabml.sources import feed
from tabml.sources.tables import folder_key, read_table, work_path


def feed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "listing_lines")


def ingest_folder(spark: SparkSession, data_dir: str) -> str:
    """The fixed output folder of the ingest of ``data_dir``: reruns replace it."""
    return work_path(spark, "ingest", f"listing_feed-{folder_key(data_dir)}")


def ingest_lines(lines: DataFrame, out_dir: str) -> DataFrame:
    """Validate ``lines`` into ``out_dir``, replacing what is there, and return the good ones.

    Lines are parsed and written once, into one partition for good lines and one for bad.
    """
    checked = feed.validate_lines(lines).withColumn("good", F.col("reason").isNull())
    checked.write.mode("overwrite").partitionBy("good").parquet(out_dir)
    return feed.good_lines(lines.sparkSession.read.schema(checked.schema).parquet(out_dir).where("good"))


def csv_listing_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed listings of every good feed line, with file_name and line_no; bad lines quarantined."""
    return ingest_lines(feed_lines(spark, data_dir), ingest_folder(spark, data_dir))


def quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quarantine table of the last ingest of ``data_dir``."""
    schema = feed.validate_lines(feed_lines(spark, data_dir)).withColumn("good", F.lit(True)).schema
    return feed.quarantined_lines(spark.read.schema(schema).parquet(ingest_folder(spark, data_dir)).where("not good"))


def quarantine_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bad feed lines per file and reason: ``field_count``, or the first column whose field breaks a rule."""
    bad = feed.quarantined_lines(feed.validate_lines(feed_lines(spark, data_dir)))
    reason = F.when(F.col("reason") == "field count", "field_count").otherwise(F.substring_index("reason", " ", 1))
    return bad.groupBy("file_name", reason.alias("reason")).agg(F.count(F.lit(1)).alias("lines"))
