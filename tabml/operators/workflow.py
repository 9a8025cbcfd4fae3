"""Train, choose, judge and save a forest for any labelled table, described by a feature specification.

A specification names the columns; everything else follows from it. Rows are split by their key (70% training, the
rest test) and training rows into two folds. Ranges and category dictionaries are fitted on training rows only. A
grid of forests is compared by cross-validated area under the ROC curve, and the best is fitted on all training rows,
saved with its preprocessing, and measured on the test rows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import SQLTransformer
from pyspark.ml.tuning import CrossValidatorModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabml.operators import evaluation, features, sampling, stats, training
from tabml.operators.deep_forest import DeepForestClassifier
from tabml.sources.tables import write_and_reread

# The search grid: number of trees by maximum depth.
GRID_TREES = (3, 10, 20)
GRID_DEPTHS = (3, 10, 20)


@dataclass(frozen=True)
class FeatureSpec:
    """Which columns of a table a classifier uses, and for what.

    ``key``: rows with equal keys stay on one side of the split and in one fold. ``label``: the column to predict, with
    two values; ``positive`` is the one that becomes class 1, or None for the rarer one among the training rows. ``derived_sql``
    adds columns before anything else (``SELECT *, ... FROM __THIS__``) and is saved with the model. ``kept``: columns carried along to the
    predictions. Rows need all ``numeric`` columns filled; missing and unseen categories have an index of their own.
    """

    key: str
    numeric: tuple[str, ...]
    categorical: tuple[str, ...]
    label: str
    positive: str | float | None = None
    derived_sql: str | None = None
    kept: tuple[str, ...] = ()

    @property
    def feature_names(self) -> list[str]:
        return [*self.numeric, *self.categorical]


@dataclass
class Prepared:
    """Fitted preprocessing and the prepared training and test tables."""

    feats: PipelineModel
    label: PipelineModel
    train_raw: DataFrame
    test_raw: DataFrame
    train: DataFrame
    test: DataFrame


def fit_preprocessing(rows: DataFrame, spec: FeatureSpec) -> tuple[PipelineModel, PipelineModel]:
    """Fit the feature pipeline and the labelling of ``spec`` on ``rows``."""
    feats = features.listing_feature_pipeline(spec.numeric, spec.categorical, spec.derived_sql).fit(rows)
    if spec.positive is None:
        label = features.label_indexer(spec.label, "label")
    else:
        value = "'" + spec.positive.replace("\\", "\\\\").replace("'", "\\'") + "'" if isinstance(spec.positive, str) else f"{spec.positive}D"
        label = SQLTransformer(statement=f"SELECT *, CAST(`{spec.label}` = {value} AS DOUBLE) AS label FROM __THIS__")
    return feats, Pipeline(stages=[label]).fit(rows)


def store_split(rows: DataFrame, spec: FeatureSpec, folder: str) -> tuple[DataFrame, DataFrame]:
    """``rows`` computed once, written to ``folder`` and read back as training rows (with ``fold``) and test rows."""
    labelled = rows.withColumn("split", sampling.split_label(spec.key)).withColumn("fold", sampling.fold_of(spec.key))
    labelled.write.partitionBy("split").parquet(folder)
    stored = rows.sparkSession.read.schema(labelled.schema).parquet(folder)
    return stored.filter("split = 'train'").drop("split"), stored.filter("split = 'test'").drop("split", "fold")


def prepare(rows: DataFrame, spec: FeatureSpec, folder: str) -> Prepared:
    """Split ``rows``, fit the preprocessing on the training part and store both parts prepared under ``folder``."""
    train_raw, test_raw = store_split(rows, spec, f"{folder}/model_rows")
    feats, label = fit_preprocessing(train_raw, spec)
    keep = [spec.key, *spec.kept, "features", "label"]
    # One partition per core at least, since a fit's passes are only as parallel as its
    # input, and more once partitions would exceed training.PARTITION_ROWS.
    parts = max(rows.sparkSession.sparkContext.defaultParallelism, -(-train_raw.count() // training.PARTITION_ROWS))

    def stored(part: DataFrame, columns: list[str], name: str) -> DataFrame:
        table = label.transform(feats.transform(part)).select(*columns).repartition(parts, spec.key, *spec.kept)
        return write_and_reread(table, f"{folder}/{name}")

    train = training.in_parts(stored(train_raw, [*keep, "fold"], "train"))
    return Prepared(feats, label, train_raw, test_raw, train, stored(test_raw, keep, "test"))


def search(prepared: Prepared) -> CrossValidatorModel:
    """Two-fold cross-validated search over the grid; the winner is refitted on all training rows."""
    estimator = DeepForestClassifier(seed=training.SEED)
    return training.cross_validate(prepared.train, estimator, training.forest_grid(estimator, GRID_TREES, GRID_DEPTHS))


def scored(model, rows: DataFrame) -> DataFrame:
    """``rows`` with score (class-1 probability) from a fitted classifier."""
    return model.transform(rows).withColumn("score", training.class_one_probability())


def test_metrics(predictions: DataFrame) -> DataFrame:
    """precision, recall, accuracy, f1, auc_pr and auc_roc as (metric, value) rows.

    ``predictions`` has label, prediction and score; class 1 is positive.
    """
    rates = evaluation.classification_metrics(predictions)
    wide = rates.crossJoin(evaluation.curve_areas(evaluation.score_points(predictions)))
    names = ["precision", "recall", "accuracy", "f1", "auc_pr", "auc_roc"]
    pairs = F.array(*[F.struct(F.lit(n).alias("metric"), F.col(n).cast("double").alias("value")) for n in names])
    return wide.select(F.inline(pairs))


def report(prepared: Prepared, found: CrossValidatorModel, spec: FeatureSpec, folder: str, model_path: str) -> DataFrame:
    """Save the winner of a search and all reports on it; returns its metrics on the test rows.

    Under ``folder``: the chi-square test of each categorical feature against the label, the search leaderboard, the named
    importances and the held-out predictions. The preprocessing and the forest go to ``model_path`` together, replacing an earlier save.
    """
    spark = prepared.train.sparkSession
    train = prepared.train_raw
    if spec.derived_sql:
        train = SQLTransformer(statement=spec.derived_sql).transform(train)
    stats.chi_square_by_category(train, spec.categorical, spec.label).write.mode("overwrite").parquet(f"{folder}/chi_square")
    training.leaderboard(training.search_table(spark, found)).write.mode("overwrite").parquet(f"{folder}/leaderboard")
    importances = training.importance_table(spark, found.bestModel, spec.feature_names)
    importances.write.mode("overwrite").parquet(f"{folder}/feature_importance")
    PipelineModel(stages=[prepared.feats, found.bestModel]).write().overwrite().save(model_path)
    predictions = scored(found.bestModel, prepared.test).select(spec.key, *spec.kept, "label", "prediction", "score")
    return test_metrics(write_and_reread(predictions, f"{folder}/predictions"))
