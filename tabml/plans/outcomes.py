"""Predict a scored listing's observed outcome, with the same workflow that trains the listing classifier."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabml.functions.expressions import positive_score
from tabml.operators import workflow
from tabml.operators.features import complete_rows
from tabml.plans.listings import MEASURES, listings, merge_latest
from tabml.sources.tables import folder_key, read_table, work_path

OUTCOME_SPEC = workflow.FeatureSpec(
    key="listing_id",
    numeric=("score_before", *MEASURES),
    categorical=("color", "clarity", "model_version"),
    label="outcome",
    positive=1.0,
    kept=("score_id",),
)


def scored_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores whose outcome is known, each with the current version(s) of its listing.

    Repeated log rows count once; rows without a score or with an incomplete listing are left out.
    """
    scores = read_table(spark, data_dir, "model_scores").where(F.col("label").isin(0.0, 1.0) & (F.size("probability") == 2)).dropDuplicates()
    events = scores.select("score_id", "listing_id", "model_version", F.col("label").alias("outcome"), positive_score().alias("score_before"))
    current = merge_latest(None, listings(spark, data_dir)).select("listing_id", "color", "clarity", *MEASURES)
    return complete_rows(events.join(current, "listing_id"), OUTCOME_SPEC.numeric)


def saved_outcome_model_path(spark: SparkSession, data_dir: str) -> str:
    """Where :func:`outcome_classifier` saves its preprocessing and forest for ``data_dir``."""
    return work_path(spark, "models", f"outcome_classifier-{folder_key(data_dir)}")


def outcome_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune, save and measure a forest that predicts outcomes; class 1 stays positive even where it is the commoner one.

    Leaderboard, importances, chi-square tests and held-out predictions are written beside it, as for the listing classifier.
    """
    run = work_path(spark, "outcomes", fresh=True)
    prepared = workflow.prepare(scored_outcomes(spark, data_dir), OUTCOME_SPEC, run)
    metrics = workflow.report(prepared, workflow.search(prepared), OUTCOME_SPEC, run, saved_outcome_model_path(spark, data_dir))
    return metrics.withColumn("positive_label", F.lit(OUTCOME_SPEC.positive))
