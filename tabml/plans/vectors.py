"""Jobs over ``feature_vectors``: labelled discrete feature arrays."""

from __future__ import annotations

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabml.operators import features, stats
from tabml.sources.tables import read_table


def feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "feature_vectors")


def labelled_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """vector_id, label and the features as a dense ML vector."""
    return feature_vectors(spark, data_dir).select("vector_id", "label", features.to_dense_vector("features"))


def dense_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled dense vectors, shown as arrays of the same length and values."""
    return labelled_vectors(spark, data_dir).select("vector_id", "label", features.as_array("features"))


def vector_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Slots with at most 20 distinct values re-encoded as category indices."""
    vecs = labelled_vectors(spark, data_dir)
    model = features.slot_indexer("features", "indexed", 20).fit(vecs)
    return model.transform(vecs).select("vector_id", "label", vector_to_array("indexed").alias("indexed"))


def chi_square_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chi-square test of every slot against the label."""
    return stats.chi_square_by_slot(labelled_vectors(spark, data_dir))


def chi_square_select(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the three slots most dependent on the label (smallest p-value)."""
    tests = stats.chi_square_by_slot(labelled_vectors(spark, data_dir))
    chosen = stats.top_slots_by_p_value(tests, 3)
    df = feature_vectors(spark, data_dir)
    return stats.select_slots(df, "features", chosen, "selected").select("vector_id", "label", "selected")
