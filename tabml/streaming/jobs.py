"""Structured Streaming jobs over arriving listings, score events and feed files.

Every job reads a folder that files arrive in (Parquet slices of a table, or
CSV feed files), keeps its progress and state in a checkpoint folder and
writes a table:

* append-only results (deduplicated rows, scores, closed hourly windows) go
  to a file sink, whose commit log makes every row land exactly once across
  restarts;
* running counts over a bounded key set (model version; day and color) are
  kept as streaming aggregation state and each micro-batch writes the full
  current table as a new version, so readers never find it missing;
* the feed ingest writes each micro-batch's good and bad lines under a folder
  named by the batch id, so a replayed batch replaces its own output.

``run_until_caught_up`` processes everything present and stops; calling it
again after more files arrive resumes from the checkpoint.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from tabml.operators import evaluation
from tabml.plans.classifier import score_listings
from tabml.plans.listings import utc_date, utc_instant
from tabml.sources import feed

# How late a listing may arrive, in listing time, before its hour is closed.
HOUR_LATENESS = "1 day"


def parquet_stream(spark: SparkSession, folder: str, schema: StructType, files_per_batch: int | None = None) -> DataFrame:
    """Rows of the Parquet files arriving in ``folder``.

    A micro-batch takes all files that have arrived, or ``files_per_batch`` of them. Leave it unset for
    jobs with a watermark if several tasks write each delivery: its files are in no order of time, and a
    part of them would move the watermark past the rest.
    """
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", True)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def run_until_caught_up(writer: DataStreamWriter) -> StreamingQuery:
    """Start ``writer`` to process all available input in bounded batches, wait, and stop."""
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query


def _write_version(path: str) -> Callable[[DataFrame, int], None]:
    def write(batch: DataFrame, batch_id: int) -> None:
        # One file, since the counts are few; it appears as a whole or not at all. The counting itself stays
        # spread: a single task would hold the buffers of all partitions at once.
        batch.repartition(1).write.mode("overwrite").parquet(f"{path}/batch={batch_id}")

    return write


def read_current_counts(spark: SparkSession, path: str) -> DataFrame:
    """The newest counts written by :func:`counts_writer`."""
    versions = spark.read.parquet(path)
    newest = versions.agg(F.max("batch")).first()[0]
    return versions.where(F.col("batch") == newest).drop("batch")


# --- running counts -----------------------------------------------------------


def score_confusion_stream(scores: DataFrame, lateness: str = "2 days") -> DataFrame:
    """Running confusion counts per model_version, each score_id counted once.

    Resent events share their score_id and scored_at. An id is remembered until the newest
    scored_at is past it by ``lateness``, so state stays bounded; events must arrive within that time.
    """
    usable = scores.filter(F.col("label").isNotNull() & F.col("prediction").isNotNull())
    timed = usable.withColumn("_scored", utc_instant(usable, "scored_at")).withWatermark("_scored", lateness)
    once = timed.dropDuplicates(["score_id", "_scored"])
    aggs = evaluation.confusion_aggregates()
    cells = once.groupBy("model_version").agg(F.count(F.lit(1)).alias("n"), *aggs)
    return cells.select("model_version", "n", "tp", "fp", "fn", "tn")


def listing_count_stream(listings: DataFrame) -> DataFrame:
    """Running row counts per (UTC listing day, color), late rows included.

    No watermark: a row listed long ago still updates its day. The state holds
    one counter per day and color, which the fixed grade set and calendar bound.
    """
    return listings.groupBy(utc_date(listings, "listed_at").alias("day"), F.col("color")).agg(
        F.count(F.lit(1)).alias("rows")
    )


def counts_writer(counts: DataFrame, table: str, checkpoint: str) -> DataStreamWriter:
    """Complete-mode writer that adds the current counts to ``table`` as a new version each batch."""
    return (
        counts.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(_write_version(table))
    )


# --- append-only results -------------------------------------------------------


def distinct_listing_stream(listings: DataFrame, lateness: str | None = "2 days") -> DataFrame:
    """Each distinct listing row once (null equals null).

    Copies are equal in every column, received_at included, and the stream
    arrives in received_at order, so with a watermark on received_at a row's
    dedup state is dropped once no copy of it can still arrive. ``lateness``
    None keeps every row ever seen instead (exact for any arrival order).
    """
    columns = listings.columns
    if lateness is None:
        return listings.dropDuplicates(columns)
    timed = listings.withColumn("_received", utc_instant(listings, "received_at")).withWatermark("_received", lateness)
    return timed.dropDuplicates([*columns, "_received"]).select(*columns)


def hourly_listing_stream(listings: DataFrame, lateness: str = HOUR_LATENESS) -> DataFrame:
    """Rows per hour of listing time, emitted when the hour closes.

    An hour closes once the latest listing time seen passes its end by
    ``lateness``; rows for a closed hour are dropped.
    """
    timed = listings.withColumn("_listed", utc_instant(listings, "listed_at")).withWatermark("_listed", lateness)
    hours = timed.groupBy(F.window("_listed", "1 hour").alias("hour"))
    counted = hours.agg(F.count(F.lit(1)).alias("rows"))
    return counted.select(
        F.col("hour.start").alias("hour_start"), F.col("hour.end").alias("hour_end"), "rows"
    )


def scored_listing_stream(model: PipelineModel, listings: DataFrame) -> DataFrame:
    """Each arriving row scored by the loaded classifier, null outputs when a measurement is missing."""
    return score_listings(model, listings)


def append_writer(rows: DataFrame, table: str, checkpoint: str) -> DataStreamWriter:
    """Append-mode Parquet file sink: each row committed once across restarts."""
    return (
        rows.writeStream.outputMode("append")
        .format("parquet")
        .option("path", table)
        .option("checkpointLocation", checkpoint)
    )


# --- feed ingest ----------------------------------------------------------------


def feed_file_stream(spark: SparkSession, folder: str, bytes_per_batch: int = 1 << 30) -> DataFrame:
    """Numbered lines of the CSV feed files arriving under ``folder``.

    Each file is read whole (a few hundred kilobytes) and split into lines, so
    line numbers are exact; file_name is the path relative to ``folder``. A micro-batch takes files of
    ``bytes_per_batch`` together, so their number does not slow the stream down.
    """
    files = (
        spark.readStream.format("text")
        .option("wholetext", True)
        .option("recursiveFileLookup", True)
        .option("maxBytesPerTrigger", bytes_per_batch)
        .load(folder)
        .select(F.col("_metadata.file_path").alias("path"), "value")
    )
    return feed.lines_of_files(files, folder)


def feed_ingest_writer(lines: DataFrame, out_dir: str, checkpoint: str) -> DataStreamWriter:
    """Validate each micro-batch; good lines to ``out_dir``/listings, bad ones to ``out_dir``/quarantine.

    Output goes to a ``batch=<id>`` folder per table, overwritten if the batch
    is replayed after a failure, so no line is lost or written twice.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        checked = feed.validate_lines(batch).persist()
        feed.good_lines(checked).write.mode("overwrite").parquet(f"{out_dir}/listings/batch={batch_id}")
        feed.quarantined_lines(checked).write.mode("overwrite").parquet(f"{out_dir}/quarantine/batch={batch_id}")
        checked.unpersist()

    return lines.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write)


def read_ingested(spark: SparkSession, out_dir: str, table: str = "listings") -> DataFrame:
    """The ingested table across all batches, without the batch folder column."""
    return spark.read.parquet(f"{out_dir}/{table}").drop("batch")
