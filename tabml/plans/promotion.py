"""Retrain the listing classifier on newer data, and let it replace the saved one only if it ranks the latest listings better."""

from __future__ import annotations

from dataclasses import replace

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabml.operators import evaluation, training, workflow
from tabml.plans.features import LISTING_SPEC, model_rows
from tabml.plans.listings import utc_date
from tabml.sources.tables import folder_key, work_path

# Training rows each model may know, and from when on listings count as the latest.
KNOWN_UNTIL = {"current": "2024-01-01", "candidate": "2024-07-01"}
JUDGED_FROM = "2024-07-01"
SPEC = replace(LISTING_SPEC, positive="High")


def promoted_model_path(spark: SparkSession, data_dir: str) -> str:
    """Where the model in use for ``data_dir`` is saved."""
    return work_path(spark, "models", f"promoted_classifier-{folder_key(data_dir)}")


def fit_classifier(rows: DataFrame) -> PipelineModel | None:
    """Preprocessing and a forest of 20 trees fitted on ``rows``, which score raw listings; None without rows of both classes."""
    classes = rows.select(SPEC.label).distinct().count()
    if classes < 2:
        return None
    feats, label = workflow.fit_preprocessing(rows, SPEC)
    forest = training.forest(20, 10).fit(training.in_parts(label.transform(feats.transform(rows)).select("features", "label")))
    return PipelineModel(stages=[*feats.stages, forest])


def ranking_area(model: PipelineModel | None, rows: DataFrame) -> float | None:
    """Exact area under the ROC curve over ``rows``; None without a model or without both classes."""
    if model is None:
        return None
    labelled = rows.withColumn("label", (F.col(SPEC.label) == SPEC.positive).cast("double"))
    return evaluation.curve_areas(evaluation.score_points(workflow.scored(model, labelled))).first()["auc_roc"]


def model_promotion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the current model, train a candidate on half a year more, and promote it if its area on the latest test rows is greater.

    One row per model: rows it learned from, rows both are judged on, its area, and whether it is the one saved in the end.
    """
    rows = model_rows(spark, data_dir).withColumn("received_on", utc_date(model_rows(spark, data_dir), "received_at"))
    train, test = workflow.store_split(rows, SPEC, work_path(spark, "promotion", fresh=True))
    judged = test.where(F.col("received_on") >= F.lit(JUDGED_FROM).cast("date"))
    path = promoted_model_path(spark, data_dir)
    known = {name: train.where(F.col("received_on") < F.lit(day).cast("date")) for name, day in KNOWN_UNTIL.items()}
    models = {name: fit_classifier(part) for name, part in known.items()}
    if models["current"]:
        models["current"].write().overwrite().save(path)
    areas = {name: ranking_area(model, judged) for name, model in models.items()}
    better = None not in areas.values() and areas["candidate"] > areas["current"]
    if better:
        models["candidate"].write().overwrite().save(path)
    found = [(name, known[name].count(), judged.count(), areas[name], (name == "candidate") == better) for name in KNOWN_UNTIL]
    return spark.createDataFrame(found, "model string, trained_rows bigint, judged_rows bigint, auc_roc double, promoted boolean")
