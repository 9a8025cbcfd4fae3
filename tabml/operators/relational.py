"""Relational operators: projection, filtering, de-duplication, grouping and top-k.

All are declarative DataFrame plans so Catalyst can push filters and column
pruning into the Parquet scan and combine aggregates map-side before any shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def select_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Keep the named columns in the given order."""
    return df.select(*columns)


def select_renamed(df: DataFrame, renames: Sequence[tuple[str, str]]) -> DataFrame:
    """Project ``(source, target)`` pairs, renaming each source column."""
    return df.select(*[F.col(src).alias(dst) for src, dst in renames])


def project_positional(df: DataFrame, positions: Sequence[int], names: Sequence[str]) -> DataFrame:
    """Pick columns by 0-based position and give them new names."""
    if len(positions) != len(names):
        raise ValueError("one name is needed per position")
    return df.select(*[df[p] for p in positions]).toDF(*names)


def drop_columns(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Remove columns; a name that is not a column is ignored."""
    return df.drop(*names)


def derive_sum(df: DataFrame, columns: Sequence[str], output: str) -> DataFrame:
    """Append the row-wise sum of ``columns``; null when any term is null."""
    total: Column | None = None
    for c in columns:
        total = F.col(c) if total is None else total + F.col(c)
    return df.withColumn(output, total)


def cast_column(df: DataFrame, column: str, data_type: str, output: str) -> DataFrame:
    """Append a converted copy of ``column``; a value that cannot convert becomes null."""
    return df.withColumn(output, F.col(column).try_cast(data_type))


def filter_sql(df: DataFrame, predicate: str) -> DataFrame:
    """Keep rows where the SQL predicate text is true (null counts as false)."""
    return df.filter(F.expr(predicate))


def distinct_rows(df: DataFrame) -> DataFrame:
    """Rows equal in every column counted once; null equals null."""
    return df.dropDuplicates()


def group_count(df: DataFrame, keys: Sequence[str], count_col: str = "count") -> DataFrame:
    """Rows per group; a null key forms its own group."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(count_col))


def group_aggregate(df: DataFrame, keys: Sequence[str], spec: dict[str, str]) -> DataFrame:
    """Per-group aggregates named by a ``{column: function}`` dict, output named ``function(column)``.

    Functions are Spark's aggregate names (sum, avg, min, max, count); partial
    aggregates combine map-side, so the shuffle carries one row per group and task.
    """
    return df.groupBy(*keys).agg(*[F.expr(f"{fn}(`{c}`)").alias(f"{fn}({c})") for c, fn in spec.items()])


def top_k_groups(df: DataFrame, key: str, k: int, count_col: str = "count") -> DataFrame:
    """The ``k`` largest groups of ``key`` by row count, numbered 1..k.

    Ties go to the smaller key in code-point order, null last. The ordered limit
    plans as a distributed top-k (each task keeps k candidates), so only the k
    winners reach the final numbering.
    """
    order = [F.col(count_col).desc(), F.col(key).asc_nulls_last()]
    top = group_count(df, [key], count_col).orderBy(*order).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)))
    return ranked.select("rank", key, count_col)


def preview(df: DataFrame, order: Sequence[Column], n: int = 20) -> DataFrame:
    """The first ``n`` rows in a total order (a distributed top-n, not a full sort)."""
    return df.orderBy(*order).limit(n)


def top_n_per_group(
    df: DataFrame, group: Sequence[str], order: Sequence[Column], n: int, rank_col: str = "rank"
) -> DataFrame:
    """The first ``n`` rows of each group in ``order``, numbered 1..n.

    The row_number filter is planned with a partial window-group limit before
    the shuffle, so each task forwards at most ``n`` rows per group and a group
    holding most of the table does not flood one task.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).filter(F.col(rank_col) <= n)


def global_extremes(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One row per column with its smallest and largest non-null value as doubles.

    One aggregate over the table computes every extreme at once.
    """
    aggs = []
    for c in columns:
        aggs += [F.min(c).cast("double").alias(f"min_{c}"), F.max(c).cast("double").alias(f"max_{c}")]
    row = df.agg(*aggs)
    entries = [
        F.struct(F.lit(c).alias("column_name"), F.col(f"min_{c}").alias("min_value"), F.col(f"max_{c}").alias("max_value"))
        for c in columns
    ]
    return row.select(F.inline(F.array(*entries)))
