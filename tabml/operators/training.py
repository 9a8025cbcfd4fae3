"""Tree-ensemble training, cross-validated search and model summaries.

Training is stock ``pyspark.ml``: the forest and boosted-tree learners grow
trees from distributed split statistics, and the search is a
``CrossValidator`` over an explicit fold column, so fold membership is a pure
function of the row key rather than of a random split. What comes back to the
driver is model-sized: one row per tree, per grid setting or per feature.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import GBTClassifier, RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import vector_to_array
from pyspark.ml.tuning import CrossValidator, CrossValidatorModel, ParamGridBuilder
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SEED = 42

# Rows a task holds while trees grow, about. A row takes some hundred bytes there, many times its size in a file.
PARTITION_ROWS = 500_000

# Memory for split statistics per training pass: more nodes are split per pass
# over the data, so deep trees need fewer passes.
SPLIT_MEMORY_MB = 512
# Each row's current node per tree is kept in a cached table instead of being
# found again by walking the trees shipped to the executors on every pass; the
# table is checkpointed every few passes so its lineage stays short.
CACHE_NODE_IDS = True
CHECKPOINT_PASSES = 10


def in_parts(rows: DataFrame, most: int = PARTITION_ROWS) -> DataFrame:
    """``rows`` for a fit, dealt anew if their partitions would hold more than about ``most`` rows each.

    Partitions read from files are cut by bytes, so those of narrow rows hold many. Rows are dealt and ordered by their
    content, hence a repeated fit draws the same samples.
    """
    parts = -(-rows.count() // most)
    if parts <= rows.rdd.getNumPartitions():
        return rows
    content = F.xxhash64(*rows.columns)
    return rows.repartition(parts, content).sortWithinPartitions(content)


def forest(num_trees: int = 20, max_depth: int = 10, seed: int = SEED, split_memory_mb: int = SPLIT_MEMORY_MB) -> RandomForestClassifier:
    """Random forest: gini, 32 bins, sqrt(features) per split, bootstrap, 1 row per node."""
    return RandomForestClassifier(
        featuresCol="features",
        labelCol="label",
        numTrees=num_trees,
        maxDepth=max_depth,
        impurity="gini",
        maxBins=32,
        featureSubsetStrategy="sqrt",
        subsamplingRate=1.0,
        bootstrap=True,
        minInstancesPerNode=1,
        minInfoGain=0.0,
        seed=seed,
        maxMemoryInMB=split_memory_mb,
        cacheNodeIds=CACHE_NODE_IDS,
        checkpointInterval=CHECKPOINT_PASSES,
    )


def boosted_trees(rounds: int = 20, max_depth: int = 5, step: float = 0.1, seed: int = SEED) -> GBTClassifier:
    """Gradient-boosted trees with logistic loss."""
    return GBTClassifier(
        featuresCol="features",
        labelCol="label",
        lossType="logistic",
        maxIter=rounds,
        maxDepth=max_depth,
        stepSize=step,
        maxBins=32,
        seed=seed,
        maxMemoryInMB=SPLIT_MEMORY_MB,
        cacheNodeIds=CACHE_NODE_IDS,
        checkpointInterval=CHECKPOINT_PASSES,
    )


def roc_evaluator() -> BinaryClassificationEvaluator:
    """Exact area under the ROC curve of the class-1 probability (no score binning)."""
    return BinaryClassificationEvaluator(
        rawPredictionCol="probability", labelCol="label", metricName="areaUnderROC", numBins=0
    )


def forest_grid(estimator, num_trees: Sequence[int], max_depths: Sequence[int]):
    """Grid of (numTrees, maxDepth) settings with numTrees varying slowest."""
    return (
        ParamGridBuilder()
        .addGrid(estimator.numTrees, list(num_trees))
        .addGrid(estimator.maxDepth, list(max_depths))
        .build()
    )


def cross_validate(
    train: DataFrame, estimator, grid, fold_col: str = "fold", folds: int = 2, parallelism: int = 3
) -> CrossValidatorModel:
    """Fit every grid setting on each fold's complement and score it on the fold.

    ``fold_col`` holds 0..folds-1 per row; the best setting (highest mean area
    under ROC) is refitted on all of ``train``.
    """
    cv = CrossValidator(
        estimator=estimator,
        estimatorParamMaps=grid,
        evaluator=roc_evaluator(),
        numFolds=folds,
        foldCol=fold_col,
        parallelism=parallelism,
        seed=SEED,
    )
    return cv.fit(train)


def search_table(spark: SparkSession, cv_model: CrossValidatorModel) -> DataFrame:
    """One row per grid setting: grid_position, num_trees, max_depth, mean_auc_roc."""
    est = cv_model.getEstimator()
    rows = []
    for pos, (params, metric) in enumerate(zip(cv_model.getEstimatorParamMaps(), cv_model.avgMetrics)):
        rows.append((pos, int(params[est.numTrees]), int(params[est.maxDepth]), float(metric)))
    return spark.createDataFrame(rows, "grid_position int, num_trees int, max_depth int, mean_auc_roc double")


def leaderboard(search: DataFrame) -> DataFrame:
    """Settings ranked by mean_auc_roc descending, equal metrics in grid order."""
    ranked = search.orderBy(F.col("mean_auc_roc").desc(), F.col("grid_position").asc()).collect()
    spark = search.sparkSession
    rows = [(i + 1, r["grid_position"], r["num_trees"], r["max_depth"], r["mean_auc_roc"]) for i, r in enumerate(ranked)]
    return spark.createDataFrame(
        rows, "rank int, grid_position int, num_trees int, max_depth int, mean_auc_roc double"
    )


def tree_shapes(spark: SparkSession, model: RandomForestClassificationModel) -> DataFrame:
    """One row per tree: tree_index, num_nodes, depth."""
    rows = [(i, int(t.numNodes), int(t.depth)) for i, t in enumerate(model.trees)]
    return spark.createDataFrame(rows, "tree_index int, num_nodes int, depth int")


def importance_table(spark: SparkSession, model, names: Sequence[str]) -> DataFrame:
    """Features ranked by impurity importance (normalised to sum 1), ties by slot order."""
    values = model.featureImportances.toArray()
    order = sorted(range(len(names)), key=lambda i: (-float(values[i]), i))
    rows = [(rank + 1, names[i], float(values[i])) for rank, i in enumerate(order)]
    return spark.createDataFrame(rows, "rank int, feature string, importance double")


def class_one_probability(column: str = "probability") -> Column:
    """The class-1 entry of a probability vector."""
    return vector_to_array(F.col(column))[1]
