"""Pearson chi-square independence tests of feature slots against a label.

Cells are counted per slot, value and label in one distributed aggregation, and each slot's
statistic is summed from those counts, so a slot may have any number of values.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import pandas as pd
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from tabml.operators.features import assemble, category_indexer, label_indexer


def chi_square_tail(statistic: float, dof: int) -> float:
    """Probability that a chi-square variable with ``dof`` degrees of freedom exceeds ``statistic``; 1.0 at 0 dof."""
    a, x = dof / 2, statistic / 2
    if dof == 0 or x <= 0:
        return 1.0
    scale = math.exp(a * math.log(x) - x - math.lgamma(a))
    if x < a + 1:
        # Series for the lower tail.
        term = total = 1 / a
        n = a
        while term > total * 1e-16:
            n += 1
            term *= x / n
            total += term
        return max(0.0, 1 - total * scale)
    # Continued fraction for the upper tail, evaluated front to back.
    b = x + 1 - a
    c, d = 1e300, 1 / b
    value, i, change = d, 0, 0.0
    while abs(change - 1) > 1e-15:
        i += 1
        factor = -i * (i - a)
        b += 2
        d = 1 / (factor * d + b)
        c = b + factor / c
        change = c * d
        value *= change
    return value * scale


@F.pandas_udf(DoubleType())
def _tails(statistic: pd.Series, dof: pd.Series) -> pd.Series:
    return pd.Series([chi_square_tail(s, d) for s, d in zip(statistic, dof, strict=True)], dtype=float)


def chi_square_by_slot(df: DataFrame, features: str = "features", label: str = "label") -> DataFrame:
    """One row per slot: slot, statistic, dof, p_value.

    ``features`` is an array or ML vector. Every distinct number in a slot is a category and every distinct
    label a class; empty cells count; no continuity correction; p_value 1.0 at 0 dof.
    """
    slots = F.col(features) if isinstance(df.schema[features].dataType, ArrayType) else vector_to_array(features)
    cells = df.select(F.col(label).alias("label"), F.posexplode(slots).alias("slot", "value")).groupBy("slot", "value", "label").agg(F.count("*").cast("double").alias("n"))
    values = cells.groupBy("slot", "value").agg(F.sum("n").alias("of_value"))
    classes = cells.groupBy("slot", "label").agg(F.sum("n").alias("of_label"))
    totals = classes.groupBy("slot").agg(F.sum("of_label").alias("total"), F.count("*").alias("classes"))
    expected = F.col("of_value") * F.col("of_label") / F.col("total")
    joined = cells.join(values, ["slot", "value"]).join(classes.join(totals, "slot"), ["slot", "label"]).withColumn("expected", expected)
    # An empty cell adds its expected count: together, all that the filled cells leave of the total.
    filled = F.sum(F.pow(F.col("n") - F.col("expected"), 2) / F.col("expected"))
    tests = joined.groupBy("slot", "total", "classes").agg(
        (filled + F.greatest(F.lit(0.0), F.col("total") - F.sum("expected"))).alias("statistic"), F.count_distinct("value").alias("values")
    )
    dof = ((F.col("values") - 1) * (F.col("classes") - 1)).cast("int")
    return tests.select("slot", "statistic", dof.alias("dof")).withColumn("p_value", _tails("statistic", "dof"))


def top_slots_by_p_value(tests: DataFrame, k: int) -> list[int]:
    """The ``k`` slots with the smallest p-value (ties by slot), in ascending slot order.

    ``tests`` has one row per slot, so collecting it is model-sized.
    """
    rows = tests.orderBy(F.col("p_value").asc(), F.col("slot").asc()).limit(k).collect()
    return sorted(int(r["slot"]) for r in rows)


def select_slots(df: DataFrame, array_col: str, slots: Sequence[int], output: str) -> DataFrame:
    """Append the chosen slots of an array column, in the given order."""
    return df.withColumn(output, F.array(*[F.col(array_col)[i] for i in slots]).cast("array<double>"))


def chi_square_by_category(df: DataFrame, columns: Sequence[str], label_col: str) -> DataFrame:
    """Chi-square of each categorical column against ``label_col``, named by ``feature``; null is a category of its own."""
    indexed = category_indexer(columns).fit(df).transform(df)
    labelled = label_indexer(label_col, "_label").fit(df).transform(indexed)
    vectors = assemble(labelled, [f"{c}_index" for c in columns], "_cats")
    names = F.element_at(F.array(*[F.lit(c) for c in columns]), F.col("slot") + 1)
    return chi_square_by_slot(vectors, "_cats", "_label").select(names.alias("feature"), "statistic", "dof", "p_value")
