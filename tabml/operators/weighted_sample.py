"""A random sample of exact size in which rows are drawn one after another with chances in proportion to a weight.

Each row waits a random time that is exponentially distributed with its weight as the rate; the rows that wait least are the sample.
This gives the same chances as drawing one by one, but every row is judged on its own.
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabml.operators.positions import numbered
from tabml.sources.tables import work_path, write_and_reread

#: Half the share of the rows between which the last drawn one is looked for; the estimate errs by a fifth of it.
MARGIN = 0.0005


def inclusion_rate(weights: DataFrame, size: int) -> float:
    """The t for which 1 - exp(-t * weight), added up over ``weights`` (``weight``, ``rows``), is ``size``, by Newton's method."""
    t, weight = 0.0, F.col("weight").cast("double")
    while True:
        left = F.exp(-t * weight)
        reached, slope = weights.agg(F.sum(F.col("rows") * (1 - left)), F.sum(F.col("rows") * weight * left)).first()
        change = (size - reached) / slope if slope else 0.0
        t += change
        if abs(change) <= 1e-12 * t or not slope:
            return t


def weighted_sample(rows: DataFrame, weight: str, fraction: str, seed: int = 42) -> DataFrame:
    """Exactly ``fraction`` (such as "0.05") of ``rows``, rounded up, with ``chance``: about how likely each row was to be drawn.

    ``rows`` must be distinct, since a row's waiting time follows from its content and ``seed``; rows without a weight above 0 are left out.
    """
    drawn = F.xxhash64(F.lit(seed), *rows.columns)
    uniform = (F.pmod(drawn, F.lit(2**53)) + F.lit(0.5)) / F.lit(float(2**53))
    waiting = rows.where(F.col(weight) > 0).withColumn("_wait", -F.ln(uniform) / F.col(weight)).withColumn("_draw", drawn)
    stored = write_and_reread(waiting, work_path(rows.sparkSession, "weighted_sample", fresh=True))
    total = stored.count()
    size = math.ceil(total * Fraction(fraction))
    if size == total:
        return stored.drop("_wait", "_draw").withColumn("chance", F.lit(1.0))
    share = size / total
    low, high = stored.agg(F.percentile_approx("_wait", [max(0.0, share - MARGIN), min(1.0, share + MARGIN)], 10_000)).first()[0]
    surely = stored.where(F.col("_wait") < low)
    between = numbered(stored.where(F.col("_wait").between(low, high)), ["_wait", "_draw"], "_place")
    sample = surely.unionByName(between.where(F.col("_place") < size - surely.count()).drop("_place"))
    weights = stored.groupBy(F.col(weight).alias("weight")).agg(F.count("*").alias("rows"))
    rate = inclusion_rate(write_and_reread(weights, work_path(rows.sparkSession, "weights", fresh=True)), size)
    return sample.drop("_wait", "_draw").withColumn("chance", 1 - F.exp(-rate * F.col(weight)))
