"""Keyed, reproducible sampling, train/test splitting and fold assignment.

Every decision is a pure function of the key's hash bucket, so all rows of a key
go the same way, the result is independent of partitioning and order, and no
shuffle is needed: the filter runs inside the scan stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabml.functions.expressions import BUCKETS, hash_bucket

SAMPLE_SALT = "sample"
SPLIT_SALT = "split"
FOLD_SALT = "fold"


def sample_by_key(df: DataFrame, key: str, fraction: float, salt: str = SAMPLE_SALT) -> DataFrame:
    """Rows whose key bucket falls below ``fraction`` of the buckets."""
    cut = int(round(fraction * BUCKETS))
    return df.filter(hash_bucket(salt, key) < cut)


def split_label(key: str, train_fraction: float = 0.7, salt: str = SPLIT_SALT):
    """Column 'train' or 'test' by the key's split bucket."""
    cut = int(round(train_fraction * BUCKETS))
    return F.when(hash_bucket(salt, key) < cut, F.lit("train")).otherwise(F.lit("test"))


def split_by_key(df: DataFrame, key: str, train_fraction: float = 0.7, output: str = "split") -> DataFrame:
    """Append 'train' or 'test'; parts are disjoint and together exhaustive."""
    return df.withColumn(output, split_label(key, train_fraction))


def train_rows(df: DataFrame, key: str, train_fraction: float = 0.7) -> DataFrame:
    cut = int(round(train_fraction * BUCKETS))
    return df.filter(hash_bucket(SPLIT_SALT, key) < cut)


def test_rows(df: DataFrame, key: str, train_fraction: float = 0.7) -> DataFrame:
    cut = int(round(train_fraction * BUCKETS))
    return df.filter(hash_bucket(SPLIT_SALT, key) >= cut)


def fold_of(key: str, folds: int = 2):
    """Fold number 0..folds-1 from a bucket salted apart from the split."""
    return F.pmod(hash_bucket(FOLD_SALT, key), F.lit(folds)).cast("int")


def draw_by_position(df: DataFrame, sample_fraction: float, train_fraction: float, seed: int = 42) -> DataFrame:
    """Append ``in_sample`` and ``split`` to a table without a key, each row drawn on its own.

    ``df`` must come straight from Parquet files: a draw depends on the seed, the row's file and its
    place in it. It is therefore the same in every run over the same files, however Spark splits them, and
    copies of a row are drawn apart.
    """

    def drawn(purpose: str, fraction: float):
        place = F.xxhash64(F.lit(seed), F.lit(purpose), F.col("_metadata.file_path"), F.col("_metadata.row_index"))
        return F.pmod(place, F.lit(1_000_000)) < round(fraction * 1_000_000)

    split = F.when(drawn(SPLIT_SALT, train_fraction), "train").otherwise("test")
    return df.select("*", drawn(SAMPLE_SALT, sample_fraction).alias("in_sample"), split.alias("split"))
