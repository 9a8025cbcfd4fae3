"""Feature jobs over the listings: vectors, scaling, indexing, chi-square and the
prepared model input.

The model input follows one feature specification: seven numeric measurements
scaled to [0, 1], then the color, clarity and price-group grades as category
indices, with the High/Low cut label indexed so the rarer class is 1.0.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabml.functions.expressions import PRICE_THRESHOLD, cut_label, price_group
from tabml.operators import features, relational, stats, workflow
from tabml.plans.listings import listings
from tabml.sources.tables import work_path, write_and_reread

NUMERIC = ["carat", "depth", "table", "price", "x", "y", "z"]
CATEGORICAL = ["color", "clarity", "price_group"]
FEATURE_NAMES = NUMERIC + CATEGORICAL
# Derives price_group from raw rows inside the fitted pipeline, so saved models score raw listings.
PRICE_GROUP_SQL = (
    "SELECT *, CASE WHEN price >= {t} THEN 'high_price' WHEN price < {t} THEN 'low_price' END AS price_group "
    "FROM __THIS__"
).format(t=PRICE_THRESHOLD)
LISTING_SPEC = workflow.FeatureSpec(
    key="listing_id",
    numeric=tuple(NUMERIC),
    categorical=tuple(CATEGORICAL),
    label="cut_label",
    derived_sql=PRICE_GROUP_SQL,
    kept=("listed_at",),
)


def vector_assemble(spark: SparkSession, data_dir: str) -> DataFrame:
    """The seven measurements of complete rows as one ordered feature vector."""
    df = features.complete_rows(listings(spark, data_dir), NUMERIC)
    vec = features.assemble(df.withColumn("price", F.col("price").cast("double")), NUMERIC)
    return vec.select("listing_id", "listed_at", features.as_array("features"))


def minmax_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """The seven measurements of complete rows jointly min-max scaled."""
    df = features.complete_rows(listings(spark, data_dir), NUMERIC).select("listing_id", "listed_at", *NUMERIC)
    out = features.minmax_scale_jointly(df, NUMERIC)
    return out.select("listing_id", "listed_at", *[f"{c}_scale" for c in NUMERIC])


def minmax_scale_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each measurement scaled on its own into plain columns, with grades and labels alongside."""
    df = listings(spark, data_dir).select(
        "listing_id", "carat", "color", "clarity", "depth", "table", "price", "x", "y", "z",
        cut_label("cut").alias("label"), price_group("price").alias("price_group"),
    )
    return features.minmax_scale_columns(df, NUMERIC)


def maxabs_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each measurement divided by its largest absolute value; null stays null."""
    df = listings(spark, data_dir).select("listing_id", "listed_at", *NUMERIC)
    return features.maxabs_scale_columns(df, NUMERIC).select("listing_id", "listed_at", *[f"{c}_maxabs" for c in NUMERIC])


def string_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """color and clarity with frequency-ordered indices; null takes the next index."""
    df = listings(spark, data_dir).select("listing_id", "color", "clarity")
    model = features.category_indexer(["color", "clarity"]).fit(df)
    return model.transform(df).select("listing_id", "color", "color_index", "clarity", "clarity_index")


def labelled_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct listing rows with the High/Low label and the price group."""
    df = relational.distinct_rows(listings(spark, data_dir))
    return df.withColumn("cut_label", cut_label("cut"))


def model_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct listing rows with all seven measurements, labelled: the model's rows."""
    return features.complete_rows(labelled_listings(spark, data_dir), NUMERIC)


def chi_square_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chi-square test of color, clarity and price group against the High/Low label.

    Over distinct rows; null is its own category (it takes the indexer's extra
    index), so each category value maps to exactly one index.
    """
    df = labelled_listings(spark, data_dir).withColumn("price_group", price_group("price"))
    return stats.chi_square_by_category(df, CATEGORICAL, "cut_label")


def prepare(rows: DataFrame, feats: PipelineModel, label: PipelineModel) -> DataFrame:
    """Apply fitted preprocessing: adds ``features`` (vector) and ``label`` (index)."""
    return label.transform(feats.transform(rows))


def feature_preparation(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten-slot model input with an indexed label, fitted over all model rows.

    The fitted ranges and dictionaries are saved under the work folder for reuse
    on new rows, and the feature table is written there and read back.
    """
    run = work_path(spark, "feature_preparation", fresh=True)
    # Stored once: every fit and the final table read the rows again.
    rows = write_and_reread(model_rows(spark, data_dir), f"{run}/rows")
    if rows.isEmpty():
        return spark.createDataFrame([], "listing_id bigint, listed_at timestamp, features array<double>, label double")
    feats, label = workflow.fit_preprocessing(rows, LISTING_SPEC)
    feats.write().overwrite().save(f"{run}/feature_pipeline")
    label.write().overwrite().save(f"{run}/label_indexer")
    table = prepare(rows, feats, label).select(
        "listing_id", "listed_at", vector_to_array("features").alias("features"), "label"
    )
    return write_and_reread(table, f"{run}/features")
