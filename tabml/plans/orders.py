"""Jobs over ``lineitem``, a table of order lines without a key."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tabml.operators import sampling
from tabml.sources.tables import read_table


def keyless_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every order line with ``in_sample``, true for about 5%, and ``split``, 'train' for about 70% and else 'test'."""
    return sampling.draw_by_position(read_table(spark, data_dir, "lineitem"), sample_fraction=0.05, train_fraction=0.7)
