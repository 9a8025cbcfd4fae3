"""Feature preparation: vector assembly, scaling, category indexing.

Stateful steps are stock ``pyspark.ml`` stages (fitted once, reusable on new
rows, saved with the model); column-wise scalers that must keep nulls are one
aggregate of column statistics attached to every row as a one-row broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline
from pyspark.ml.feature import MinMaxScaler, SQLTransformer, StringIndexer, VectorAssembler, VectorIndexer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def complete_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Rows in which every one of ``columns`` is non-null."""
    cond: Column | None = None
    for c in columns:
        cond = F.col(c).isNotNull() if cond is None else cond & F.col(c).isNotNull()
    return df.filter(cond)


def assemble(df: DataFrame, columns: Sequence[str], output: str = "features") -> DataFrame:
    """Append a vector of ``columns`` in order (VectorAssembler; nulls are an error)."""
    return VectorAssembler(inputCols=list(columns), outputCol=output).transform(df)


def as_array(column: str) -> Column:
    """A vector column read back as array<double>."""
    return vector_to_array(F.col(column)).alias(column)


def to_dense_vector(column: str) -> Column:
    """An array<double> column as a dense ML vector; null stays null."""
    return array_to_vector(F.col(column)).alias(column)


def minmax_scale_jointly(df: DataFrame, columns: Sequence[str], suffix: str = "_scale") -> DataFrame:
    """Fit MinMaxScaler on the assembled ``columns`` and append ``<c><suffix>`` columns.

    Each column maps to (v - min) / (max - min) over the input rows, 0.5 for a
    constant column. Rows must be complete (see ``complete_rows``).
    """
    vec = assemble(df, columns, "_raw")
    model = MinMaxScaler(inputCol="_raw", outputCol="_scaled").fit(vec)
    scaled = model.transform(vec).withColumn("_arr", vector_to_array("_scaled"))
    out = scaled.select(*df.columns, *[F.col("_arr")[i].alias(f"{c}{suffix}") for i, c in enumerate(columns)])
    return out


def column_stats(df: DataFrame, columns: Sequence[str], stats: Sequence[str]) -> DataFrame:
    """A one-row table of per-column statistics named ``_<stat>_<column>``."""
    fns = {"min": F.min, "max": F.max, "maxabs": lambda c: F.max(F.abs(c))}
    return df.agg(*[fns[s](F.col(c)).cast("double").alias(f"_{s}_{c}") for c in columns for s in stats])


def minmax_scale_columns(df: DataFrame, columns: Sequence[str], suffix: str = "_scale") -> DataFrame:
    """Replace each of ``columns`` by ``<c><suffix>`` = (v - min)/(max - min) in place.

    min and max are over each column's own non-null values; a constant column
    gives 0.5 and null stays null. Other columns keep their positions.
    """
    stats = column_stats(df, columns, ["min", "max"])
    joined = df.crossJoin(F.broadcast(stats))
    exprs = []
    for c in df.columns:
        if c in columns:
            lo, hi, v = F.col(f"_min_{c}"), F.col(f"_max_{c}"), F.col(c).cast("double")
            exprs.append(F.when(hi == lo, F.when(v.isNotNull(), F.lit(0.5))).otherwise((v - lo) / (hi - lo)).alias(f"{c}{suffix}"))
        else:
            exprs.append(F.col(c))
    return joined.select(*exprs)


def maxabs_scale_columns(df: DataFrame, columns: Sequence[str], suffix: str = "_maxabs") -> DataFrame:
    """Append ``<c><suffix>`` = v / max|v| per column (0 when max|v| is 0); null stays null."""
    stats = column_stats(df, columns, ["maxabs"])
    joined = df.crossJoin(F.broadcast(stats))
    exprs = []
    for c in columns:
        m, v = F.col(f"_maxabs_{c}"), F.col(c).cast("double")
        exprs.append(F.when(m == 0, F.when(v.isNotNull(), F.lit(0.0))).otherwise(v / m).alias(f"{c}{suffix}"))
    return joined.select(*df.columns, *exprs)


def category_indexer(columns: Sequence[str], suffix: str = "_index") -> StringIndexer:
    """Frequency-ordered category indexer: most frequent value 0.0, ties by value.

    Null and values unseen at fit time take the next index after the known
    values (``handleInvalid='keep'``), so scoring new rows never fails.
    """
    return StringIndexer(
        inputCols=list(columns),
        outputCols=[f"{c}{suffix}" for c in columns],
        stringOrderType="frequencyDesc",
        handleInvalid="keep",
    )


def slot_indexer(input_col: str, output_col: str, max_categories: int) -> VectorIndexer:
    """Detect slots with at most ``max_categories`` values and re-encode them as indices."""
    return VectorIndexer(inputCol=input_col, outputCol=output_col, maxCategories=max_categories, handleInvalid="keep")


def listing_feature_pipeline(
    numeric: Sequence[str], categorical: Sequence[str], derived_sql: str | None, output: str = "features"
) -> Pipeline:
    """Preprocessing for the listing classifier, as one fittable Pipeline.

    Optional SQL derives extra categorical columns from raw rows (so the saved
    model can score raw listings); numerics are assembled and min-max scaled
    together; categoricals are frequency-indexed; the final vector is scaled
    numerics followed by category indices. The indices keep their nominal
    metadata, so tree learners treat them as unordered categories.
    """
    stages = []
    if derived_sql:
        stages.append(SQLTransformer(statement=derived_sql))
    stages += [
        VectorAssembler(inputCols=list(numeric), outputCol="_numeric"),
        MinMaxScaler(inputCol="_numeric", outputCol="_numeric_scaled"),
        category_indexer(categorical),
        VectorAssembler(inputCols=["_numeric_scaled", *[f"{c}_index" for c in categorical]], outputCol=output),
    ]
    return Pipeline(stages=stages)


def label_indexer(input_col: str, output_col: str = "label") -> StringIndexer:
    """Frequency-ordered label index: the rarer class becomes 1.0 (ties by value)."""
    return StringIndexer(inputCol=input_col, outputCol=output_col, stringOrderType="frequencyDesc")
