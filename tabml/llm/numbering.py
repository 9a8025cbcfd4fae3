"""Running totals over large groups without putting a group into one task.

Rows are dealt into blocks that follow the wanted order. Each block is summed on its
own, and the few block totals are then added up in front of it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def running_total(frame: DataFrame, group: str, block: Column, order: list[str], weight: Column, name: str) -> DataFrame:
    """Add ``name``: the sum of ``weight`` within ``group`` up to and including each row, by ``block``, then ``order``.

    ``frame`` must give the same rows each time it is read. A group may have some
    thousand blocks; a block must fit a task.
    """
    rows = frame.withColumn("_block", block).withColumn("_weight", weight)
    totals = rows.groupBy(group, "_block").agg(F.sum("_weight").alias("_before"))
    earlier = Window.partitionBy(group).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.withColumn("_before", F.coalesce(F.sum("_before").over(earlier), F.lit(0)))
    within = Window.partitionBy(group, "_block").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    summed = rows.withColumn(name, F.sum("_weight").over(within))
    return summed.join(totals, [group, "_block"]).withColumn(name, F.col(name) + F.col("_before")).drop(
        "_block", "_weight", "_before"
    )
