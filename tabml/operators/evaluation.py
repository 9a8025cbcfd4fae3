"""Binary and multiclass evaluation of scored rows, as distributed aggregates.

Inputs are DataFrames with a label column, a predicted-class column and a
class-1 score. Every metric is an aggregate (partial per task, merged once);
the exact curve areas use the range-parallel running sums of
``tabml.operators.cumulative`` over per-score counts, so equal scores form one
curve point and no step gathers all scores in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabml.operators.cumulative import descending_running_sums
from tabml.sources.tables import checkpoint_root


def _ratio(num: Column, den: Column) -> Column:
    """num / den as a double, null when den is 0."""
    return F.when(den != 0, num.cast("double") / den.cast("double"))


def confusion_aggregates(label: str = "label", prediction: str = "prediction") -> list[Column]:
    lab, pred = F.col(label), F.col(prediction)
    return [
        F.count_if((lab == 1) & (pred == 1)).alias("tp"),
        F.count_if((lab == 0) & (pred == 0)).alias("tn"),
        F.count_if((lab == 0) & (pred == 1)).alias("fp"),
        F.count_if((lab == 1) & (pred == 0)).alias("fn"),
    ]


def confusion_counts(df: DataFrame, group_cols: Sequence[str] = (), label: str = "label", prediction: str = "prediction") -> DataFrame:
    """tp, tn, fp, fn (class 1 positive) and total rows, per group or overall."""
    aggs = [*confusion_aggregates(label, prediction), F.count(F.lit(1)).alias("total")]
    return df.groupBy(*group_cols).agg(*aggs)


def rate_columns(tp="tp", tn="tn", fp="fp", fn="fn") -> list[Column]:
    """precision, recall, accuracy and F1 from confusion cells; null on a zero denominator."""
    tp, tn, fp, fn = (F.col(c) for c in (tp, tn, fp, fn))
    return [
        _ratio(tp, tp + fp).alias("precision"),
        _ratio(tp, tp + fn).alias("recall"),
        _ratio(tp + tn, tp + tn + fp + fn).alias("accuracy"),
        _ratio(2 * tp, 2 * tp + fp + fn).alias("f1"),
    ]


def classification_metrics(df: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """One row: precision, recall, accuracy and F1 over rows whose label and prediction are 0 or 1."""
    cells = df.agg(*confusion_aggregates(label, prediction))
    return cells.select(*rate_columns())


def score_points(
    df: DataFrame, group_cols: Sequence[str] = (), score: str = "score", label: str = "label"
) -> DataFrame:
    """One row per (group, distinct score): pos/neg counts, running totals from the top
    score down (cum_pos, cum_neg) and the group's class totals (P, N).

    Rows need a non-null score and a label of 0 or 1.
    """
    groups = list(group_cols)
    usable = df.filter(F.col(score).isNotNull() & F.col(label).isin(0.0, 1.0))
    per_score = usable.groupBy(*groups, F.col(score).alias("score")).agg(
        F.count_if(F.col(label) == 1).alias("pos"), F.count_if(F.col(label) == 0).alias("neg")
    )
    # The per-score counts feed the range bounds, the range totals, the running
    # sums and the class totals; checkpointing them scans and de-duplicates the
    # event log once instead of once per consumer.
    checkpoint_root(df.sparkSession)
    per_score = per_score.checkpoint()
    running = descending_running_sums(per_score, groups, "score", ["pos", "neg"])
    totals = per_score.groupBy(*groups).agg(F.sum("pos").alias("P"), F.sum("neg").alias("N"))
    if not groups:
        return running.crossJoin(F.broadcast(totals))
    return running.join(totals, groups)


def curve_areas(points: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Exact trapezoid areas under the ROC and precision-recall curves per group.

    ROC runs from (0, 0) through one point per distinct score to (1, 1); the
    PR curve starts at recall 0 with the precision of the top score. Each
    trapezoid depends only on a point and its predecessor, which is the same
    point minus its own counts, so the areas are plain sums.
    """
    P, N = F.col("P").cast("double"), F.col("N").cast("double")
    # Doubles, since products of counts exceed 64-bit integers on logs of a few billion rows.
    pos, neg, cp, cn = (F.col(c).cast("double") for c in ("pos", "neg", "cum_pos", "cum_neg"))
    roc_piece = neg * (2 * cp - pos)
    prev_tp, prev_fp = cp - pos, cn - neg
    precision = cp / (cp + cn)
    prev_precision = F.when(prev_tp + prev_fp > 0, prev_tp / (prev_tp + prev_fp)).otherwise(precision)
    pr_piece = pos * (precision + prev_precision) / 2
    agg = points.groupBy(*group_cols).agg(
        F.sum(roc_piece).alias("_roc"),
        F.sum(pr_piece).alias("_pr"),
        F.first("P").alias("P"),
        F.first("N").alias("N"),
    )
    return agg.select(
        *group_cols,
        F.when((F.col("P") > 0) & (F.col("N") > 0), F.col("_roc") / (2 * P * N)).alias("auc_roc"),
        F.when(F.col("P") > 0, F.col("_pr") / P).alias("auc_pr"),
    )


def roc_curve(points: DataFrame) -> DataFrame:
    return points.select(
        F.col("score").alias("threshold"),
        _ratio(F.col("cum_neg"), F.col("N")).alias("fpr"),
        _ratio(F.col("cum_pos"), F.col("P")).alias("tpr"),
    )


def pr_curve(points: DataFrame) -> DataFrame:
    return points.select(
        F.col("score").alias("threshold"),
        _ratio(F.col("cum_pos"), F.col("P")).alias("recall"),
        _ratio(F.col("cum_pos"), F.col("cum_pos") + F.col("cum_neg")).alias("precision"),
    )


def multiclass_metrics(df: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """accuracy and label-frequency-weighted precision, recall and F1.

    Every distinct label is a class. The work is one aggregate to a
    (label, prediction) count matrix, whose size is the square of the class
    count, then per-class sums over that matrix.
    """
    usable = df.filter(F.col(label).isNotNull() & F.col(prediction).isNotNull())
    cells = usable.groupBy(F.col(label).alias("l"), F.col(prediction).alias("p")).agg(F.count(F.lit(1)).alias("n"))
    by_label = cells.groupBy("l").agg(
        F.sum("n").alias("labelled"), F.sum(F.when(F.col("l") == F.col("p"), F.col("n")).otherwise(0)).alias("hits")
    )
    by_pred = cells.groupBy(F.col("p").alias("l")).agg(F.sum("n").alias("predicted"))
    per_class = by_label.join(by_pred, "l", "left")
    prec = F.when(F.col("predicted") > 0, F.col("hits") / F.col("predicted")).otherwise(0.0)
    rec = F.col("hits") / F.col("labelled")
    f1 = F.when(prec + rec > 0, 2 * prec * rec / (prec + rec)).otherwise(0.0)
    summary = per_class.agg(
        F.sum("labelled").alias("total"),
        F.sum("hits").alias("hits"),
        F.sum(prec * F.col("labelled")).alias("wp"),
        F.sum(rec * F.col("labelled")).alias("wr"),
        F.sum(f1 * F.col("labelled")).alias("wf"),
    ).filter(F.col("total") > 0)
    t = F.col("total").cast("double")
    entries = [
        F.struct(F.lit("accuracy").alias("metric"), (F.col("hits") / t).alias("value")),
        F.struct(F.lit("weighted_precision").alias("metric"), (F.col("wp") / t).alias("value")),
        F.struct(F.lit("weighted_recall").alias("metric"), (F.col("wr") / t).alias("value")),
        F.struct(F.lit("weighted_f1").alias("metric"), (F.col("wf") / t).alias("value")),
    ]
    return summary.select(F.inline(F.array(*entries)))
