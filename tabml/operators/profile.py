"""Table profiling: schema with null counts, typed describe, approximate summaries.

Each profile is one aggregate pass over the table whose single result row is
unpivoted into one row per column, so the work is a map-side partial aggregate
and a one-row final merge regardless of table size.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType


def schema_profile(df: DataFrame) -> DataFrame:
    """position, column_name, data_type, null_count and rows for every column.

    Timestamps are named ``timestamp`` whether or not they carry a time zone.
    """
    fields = df.schema.fields
    aggs = [F.count(F.lit(1)).alias("_rows")]
    aggs += [F.count_if(F.col(f"`{f.name}`").isNull()).alias(f"_n{i}") for i, f in enumerate(fields)]
    row = df.agg(*aggs)
    entries = [
        F.struct(
            F.lit(i + 1).alias("position"),
            F.lit(f.name).alias("column_name"),
            F.lit(f.dataType.simpleString().replace("timestamp_ntz", "timestamp")).alias("data_type"),
            F.col(f"_n{i}").alias("null_count"),
            F.col("_rows").alias("rows"),
        )
        for i, f in enumerate(fields)
    ]
    return row.select(F.inline(F.array(*entries)))


def describe(df: DataFrame) -> DataFrame:
    """Typed summary of every numeric and string column.

    count of non-null values; for numbers mean, sample standard deviation, min
    and max as doubles; for text the smallest and largest value in code-point
    order. Timestamps and other types are skipped.
    """
    numeric = [f.name for f in df.schema.fields if isinstance(f.dataType, NumericType)]
    text = [f.name for f in df.schema.fields if isinstance(f.dataType, StringType)]
    aggs = []
    for i, c in enumerate(numeric):
        x = F.col(f"`{c}`").cast("double")
        aggs += [
            F.count(x).alias(f"c{i}"),
            F.avg(x).alias(f"m{i}"),
            F.stddev_samp(x).alias(f"s{i}"),
            F.min(x).alias(f"lo{i}"),
            F.max(x).alias(f"hi{i}"),
        ]
    for j, c in enumerate(text):
        x = F.col(f"`{c}`")
        aggs += [F.count(x).alias(f"tc{j}"), F.min(x).alias(f"tlo{j}"), F.max(x).alias(f"thi{j}")]
    row = df.agg(*aggs)
    null_d = F.lit(None).cast("double")
    null_s = F.lit(None).cast("string")
    by_name = {}
    for i, c in enumerate(numeric):
        by_name[c] = F.struct(
            F.lit(c).alias("column_name"),
            F.col(f"c{i}").alias("count"),
            F.col(f"m{i}").alias("mean"),
            F.col(f"s{i}").alias("stddev"),
            F.col(f"lo{i}").alias("min"),
            F.col(f"hi{i}").alias("max"),
            null_s.alias("min_text"),
            null_s.alias("max_text"),
        )
    for j, c in enumerate(text):
        by_name[c] = F.struct(
            F.lit(c).alias("column_name"),
            F.col(f"tc{j}").alias("count"),
            null_d.alias("mean"),
            null_d.alias("stddev"),
            null_d.alias("min"),
            null_d.alias("max"),
            F.col(f"tlo{j}").alias("min_text"),
            F.col(f"thi{j}").alias("max_text"),
        )
    entries = [by_name[f.name] for f in df.schema.fields if f.name in by_name]
    return row.select(F.inline(F.array(*entries)))


def approx_quantiles(df: DataFrame, column: str, quantiles: Sequence[float], relative_error: float = 0.001) -> DataFrame:
    """One row per quantile with a value of ``column`` at about that rank.

    ``percentile_approx`` keeps a mergeable Greenwald-Khanna summary per task;
    the rank error is at most ``relative_error * n``. No rows when the column
    has no non-null value.
    """
    accuracy = int(round(1.0 / relative_error))
    row = df.agg(F.percentile_approx(column, list(quantiles), accuracy).alias("q"))
    entries = [F.struct(F.lit(float(q)).alias("quantile"), F.col("q")[i].alias(column)) for i, q in enumerate(quantiles)]
    return row.filter(F.col("q").isNotNull()).select(F.inline(F.array(*entries)))


def approx_distinct(df: DataFrame, columns: Sequence[str], log_buckets: int = 14) -> DataFrame:
    """One row per column with a HyperLogLog estimate of its distinct non-null values.

    Small counts are exact; with 2**14 buckets larger ones are within about one percent.

    Each row is unpivoted into one (column, 64-bit value hash) pair per column
    and a single sketch is kept per column name, so the aggregate stays one
    function wide however many columns are profiled (a row-wide set of sketches
    at 1% error would be thousands of buffer slots). Sketches merge map-side:
    the shuffle carries one partial sketch per task and column.
    """
    pairs = F.array(
        *[
            F.struct(F.lit(c).alias("column_name"), F.when(F.col(c).isNotNull(), F.xxhash64(F.col(c))).alias("h"))
            for c in columns
        ]
    )
    unpivoted = df.select(F.inline(pairs))
    sketches = unpivoted.groupBy("column_name").agg(F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg("h", log_buckets)), F.lit(0)).cast("bigint").alias("approx_distinct"))
    # An empty table has no pairs, but its columns have 0 values.
    names = df.sparkSession.createDataFrame(list(enumerate(columns)), "_place int, column_name string")
    counted = names.join(sketches, "column_name", "left").orderBy("_place")
    return counted.select("column_name", F.coalesce("approx_distinct", F.lit(0)).alias("approx_distinct"))


def correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Pearson correlation of every unordered pair of numeric columns, all in one aggregate.

    Rows need a value in every column. The correlation with a constant column is null.
    """
    pairs = list(combinations(columns, 2))
    spreads = [F.stddev_pop(c).alias(f"spread_{c}") for c in columns]
    row = df.agg(*spreads, *[F.covar_pop(a, b).alias(f"{a}_with_{b}") for a, b in pairs])

    def correlation(a: str, b: str) -> Column:
        scale = F.col(f"spread_{a}") * F.col(f"spread_{b}")
        value = F.when(scale > 0, F.col(f"{a}_with_{b}") / scale)
        return F.when(value.isNotNull(), F.greatest(F.lit(-1.0), F.least(F.lit(1.0), value)))

    entries = [F.struct(F.lit(a).alias("feature_a"), F.lit(b).alias("feature_b"), correlation(a, b).alias("correlation")) for a, b in pairs]
    return row.select(F.inline(F.array(*entries)))
