"""Python-UDF forms of the label rules, for callers that need to wrap arbitrary code.

The native expressions in ``tabml.functions.expressions`` are the fast path;
these exist so that a plain Python function can be applied to a column the same
way, Arrow-batched. They must agree with the native forms row for row.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StringType


def apply_udf(
    df: DataFrame,
    fn: Callable,
    return_type: DataType,
    inputs: list[str],
    output: str,
) -> DataFrame:
    """Append ``output`` = fn(*inputs) computed by an Arrow-optimised Python UDF."""
    udf = F.udf(fn, return_type, useArrow=True)
    return df.withColumn(output, udf(*[F.col(c) for c in inputs]))


def cut_label_py(cut):
    """Python form of the cut label rule."""
    return "High" if cut in ("Good", "Very Good") else "Low"


def price_group_py(price):
    """Python form of the price bucket rule; a missing price gives None."""
    if price is None:
        return None
    return "high_price" if price >= 330 else "low_price"


def cut_label_udf(cut: Column) -> Column:
    return F.udf(cut_label_py, StringType(), useArrow=True)(cut)


def price_group_udf(price: Column) -> Column:
    return F.udf(price_group_py, StringType(), useArrow=True)(price)
