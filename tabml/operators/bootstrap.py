"""How certain the areas under the ROC and precision-recall curves are, by a Poisson bootstrap.

Drawing rows again and again with replacement gives each row a Poisson-distributed number of copies. The copies of all rows with one
score add up to a Poisson number again, so it is enough to draw once per score and class, however many rows have it.
"""

from __future__ import annotations

import zlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabml.operators import evaluation

#: Steps of a curve that the draws follow; the error of merging finer steps is far below the width of an interval.
STEPS = 10_000


def drawn_areas(pos: np.ndarray, neg: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Areas under the ROC and PR curves for counts by falling score: one row per score, one column per draw."""
    tp, fp = pos.cumsum(0), neg.cumsum(0)
    positives, negatives = tp[-1], fp[-1]
    with np.errstate(invalid="ignore", divide="ignore"):
        roc = (neg * (tp - pos / 2)).sum(0) / (positives * negatives)
        precision = tp / (tp + fp)
        before = np.vstack([np.full((1, pos.shape[1]), np.nan), precision[:-1]])
        # The curve starts at the precision of the highest score that was drawn.
        before = np.where(np.isnan(before), precision, before)
        pr = np.where(pos > 0, pos * (precision + before) / 2, 0).sum(0) / positives
    return roc, pr


def area_intervals(scores: DataFrame, group: str, draws: int = 500, level: float = 0.95, seed: int = 42) -> DataFrame:
    """Per value of ``group`` and metric (auc_roc, auc_pr): the exact area and the bounds of the middle ``level`` of drawn ones.

    ``scores`` has ``score`` and ``label``; rows without either are left out. Draws without both classes don't count; a group that
    lacks a class has nulls. Equal tables give equal bounds.
    """
    points = evaluation.score_points(scores, [group]).checkpoint()
    areas = evaluation.curve_areas(points, [group])
    step = F.floor((F.col("cum_pos") + F.col("cum_neg") - 1) * STEPS / (F.col("P") + F.col("N"))).alias("step")
    steps = points.groupBy(group, step).agg(F.sum("pos").alias("pos"), F.sum("neg").alias("neg"))
    tail = (1 - level) / 2

    def draw(key: tuple, frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.sort_values("step")
        pos, neg = (frame[c].to_numpy(float)[:, None] for c in ("pos", "neg"))
        rows = []
        if pos.sum() and neg.sum():
            rng = np.random.default_rng([seed, zlib.crc32(str(key[0]).encode())])
            drawn = drawn_areas(rng.poisson(pos, (len(pos), draws)).astype(float), rng.poisson(neg, (len(neg), draws)).astype(float))
            for metric, whole, areas in zip(("auc_roc", "auc_pr"), drawn_areas(pos, neg), drawn, strict=True):
                low, high = np.quantile(areas[np.isfinite(areas)], [tail, 1 - tail]) - whole[0] if np.isfinite(areas).any() else (0.0, 0.0)
                rows.append((key[0], metric, float(low), float(high)))
        return pd.DataFrame(rows, columns=[group, "metric", "below", "above"])

    kind = scores.schema[group].dataType.simpleString()
    spread = steps.groupBy(group).applyInPandas(draw, f"`{group}` {kind}, metric string, below double, above double")
    both = F.col("auc_roc").isNotNull() & F.col("auc_pr").isNotNull()
    named = F.inline(F.array(*[F.struct(F.lit(m).alias("metric"), F.when(both, F.col(m)).alias("value")) for m in ("auc_roc", "auc_pr")]))
    bounds = [F.greatest(F.lit(0.0), F.least(F.lit(1.0), F.col("value") + F.col(c))) for c in ("below", "above")]
    # The comparison with null keeps bounds null where there is no area.
    low, high = (F.when(F.col("value").isNotNull(), bound) for bound in bounds)
    return areas.select(group, named).join(spread, [group, "metric"], "left").select(group, "metric", "value", low.alias("low"), high.alias("high"))
