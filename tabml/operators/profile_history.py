"""A table profile that grows with each delivery: stored sketches of new rows are merged with those of earlier ones."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SUMMARY = "column_name string, rows bigint, filled bigint, min double, max double, distinct_sketch binary, quantile_sketch binary, delivery date"
#: Accuracy of the sketches: distinct counts within about 1%, exact up to some thousand; ranks within about 0.3%.
DISTINCT_LOG_SIZE = 14
QUANTILE_SIZE = 1000


def add_deliveries(rows: DataFrame, delivery: Column, columns: Sequence[str], folder: str) -> None:
    """Profile ``rows`` per ``delivery`` date and add the summaries to those in ``folder``; each delivery is added once."""
    aggregates = []
    for c in columns:
        value = F.col(c).cast("double")
        aggregates += [
            F.count(value).alias(f"filled_{c}"),
            F.min(value).alias(f"min_{c}"),
            F.max(value).alias(f"max_{c}"),
            F.hll_sketch_agg(F.when(value.isNotNull(), F.xxhash64(value)), DISTINCT_LOG_SIZE).alias(f"distinct_{c}"),
            F.kll_sketch_agg_double(value, QUANTILE_SIZE).alias(f"quantile_{c}"),
        ]
    wide = rows.groupBy(delivery.alias("delivery")).agg(F.count("*").alias("rows"), *aggregates)
    entries = [
        F.struct(
            F.lit(c).alias("column_name"), F.col("rows"), F.col(f"filled_{c}").alias("filled"), F.col(f"min_{c}").alias("min"), F.col(f"max_{c}").alias("max"),
            F.col(f"distinct_{c}").alias("distinct_sketch"), F.col(f"quantile_{c}").alias("quantile_sketch"),
        )
        for c in columns
    ]
    wide.select(F.inline(F.array(*entries)), "delivery").coalesce(1).write.mode("append").partitionBy("delivery").parquet(folder)


def profile_history(spark: SparkSession, folder: str) -> DataFrame:
    """For each delivery and column, the profile of all rows up to and including that delivery, from the summaries alone."""
    stored = spark.read.schema(SUMMARY).parquet(folder)
    times = stored.select(F.col("delivery").alias("until"), "column_name")
    reached = times.join(stored, "column_name").where("delivery <= until")
    merged = reached.groupBy("until", "column_name").agg(
        F.sum("rows").alias("rows"),
        F.sum("filled").alias("filled"),
        F.min("min").alias("min"),
        F.max("max").alias("max"),
        F.hll_sketch_estimate(F.hll_union_agg("distinct_sketch")).alias("distinct_values"),
        F.kll_merge_agg_double(F.when(F.col("filled") > 0, F.col("quantile_sketch"))).alias("quantiles"),
    )
    median = F.when(F.col("filled") > 0, F.kll_sketch_get_quantile_double("quantiles", F.lit(0.5)))
    return merged.select(F.col("until").alias("delivery"), "column_name", "rows", "filled", "min", "max", F.coalesce("distinct_values", F.lit(0)).cast("bigint").alias("distinct_values"), median.alias("median"))
