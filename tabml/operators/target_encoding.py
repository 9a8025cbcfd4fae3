"""Out-of-fold target encoding: a category as the share of hits among other rows that have it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def target_encode(rows: DataFrame, category: str, hit: Column, fold: Column, output: str, prior_rows: float = 20.0) -> DataFrame:
    """Append the smoothed share of ``hit`` among the rows that a row may learn from.

    ``fold`` numbers the training rows' folds and is null for all others. A training row learns from the other folds, any other row
    from all training rows, so a row's own label never enters its code. Rare categories are drawn towards the overall share, as if ``prior_rows`` more
    rows had it. Null is a category. The code is null if there is nothing to learn from. Hits are counted per category and fold before
    anything is joined, so a category may hold any part of the table.
    """
    marked = rows.withColumns({"_fold": fold, "_hit": hit})
    counts = marked.where("_fold is not null").groupBy(category, "_fold").agg(F.count("*").alias("n"), F.count_if("_hit").alias("h"))

    def totals(keys: list[str], name: str) -> DataFrame:
        by_fold = F.map_from_entries(F.collect_list(F.struct("_fold", F.struct("n", "h"))))
        return counts.groupBy(*keys, "_fold").agg(F.sum("n").alias("n"), F.sum("h").alias("h")).groupBy(*keys).agg(
            F.sum("n").alias(f"_{name}_n"), F.sum("h").alias(f"_{name}_h"), by_fold.alias(f"_{name}_folds")
        )

    def learnt(name: str, what: str) -> Column:
        own = F.when(F.col("_fold").isNotNull(), F.try_element_at(f"_{name}_folds", F.col("_fold"))[what])
        return F.coalesce(F.col(f"_{name}_{what}"), F.lit(0)) - F.coalesce(own, F.lit(0))

    own = totals([category], "own").withColumnRenamed(category, "_category")
    joined = marked.join(own, F.col(category).eqNullSafe(F.col("_category")), "left").crossJoin(F.broadcast(totals([], "all")))
    share = learnt("all", "h") / F.nullif(learnt("all", "n"), F.lit(0))
    code = (learnt("own", "h") + prior_rows * share) / (learnt("own", "n") + prior_rows)
    return joined.select(*rows.columns, code.alias(output))
