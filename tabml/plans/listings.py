"""Exploration and cleaning jobs over the ``diamonds`` listings table.

The table is a raw listing feed: listing ids repeat (exact resent copies and
re-submissions with a later ``listed_at``), grades carry case and spacing
variants, and one dealer holds about a tenth of all rows. The jobs here are the
projections, filters, groupings and profiles an analyst runs before training.
"""

from __future__ import annotations

import uuid
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabml.functions.expressions import cut_label, price_group
from tabml.operators import profile, relational, sampling
from tabml.sources.tables import files_state, folder_key, path_exists, read_table, work_path, write_and_reread

MEASURES = ["carat", "depth", "table", "price", "x", "y", "z"]


def listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "diamonds")


def utc_date(df: DataFrame, column: str):
    """UTC calendar date of a timestamp column.

    Stored timestamps are UTC wall-clock values (``timestamp_ntz``) and convert
    directly; a session-zone ``timestamp`` is shifted to UTC first.
    """
    if df.schema[column].dataType.simpleString() == "timestamp":
        return F.to_date(F.convert_timezone(None, F.lit("UTC"), F.col(column).cast("timestamp_ntz")))
    return F.to_date(F.col(column))


def utc_instant(df: DataFrame, column: str):
    """A timestamp column as an instant (``timestamp``), reading stored wall-clock values as UTC.

    Event-time operators (watermarks, windows) need instants; a stored
    ``timestamp_ntz`` is placed in UTC whatever the session time zone.
    """
    if df.schema[column].dataType.simpleString() == "timestamp_ntz":
        return F.convert_timezone(F.lit("UTC"), F.current_timezone(), F.col(column)).cast("timestamp")
    return F.col(column)


# --- projections and filters -------------------------------------------------


def select_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """carat then color for every listing row."""
    return relational.select_columns(listings(spark, data_dir), ["carat", "color"])


def select_alias(spark: SparkSession, data_dir: str) -> DataFrame:
    """listing_id as id and price as amount."""
    return relational.select_renamed(listings(spark, data_dir), [("listing_id", "id"), ("price", "amount")])


def derive_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every listing column plus x_y_z = x + y + z."""
    return relational.derive_sum(listings(spark, data_dir), ["x", "y", "z"], "x_y_z")


def cast_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every listing column plus price_double, a null-safe double copy of price."""
    return relational.cast_column(listings(spark, data_dir), "price", "double", "price_double")


def drop_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listings without received_at; the name x_y_z is not a column and is ignored."""
    return relational.drop_columns(listings(spark, data_dir), ["received_at", "x_y_z"])


def project_positional(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first and third listing columns, named a and b."""
    return relational.project_positional(listings(spark, data_dir), [0, 2], ["a", "b"])


def filter_literal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listings with depth >= 60."""
    return listings(spark, data_dir).filter(F.col("depth") >= 60)


def filter_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """x, y, depth, table of listings whose depth is at least their table width."""
    df = listings(spark, data_dir)
    return df.filter(F.col("depth") >= F.col("table")).select("x", "y", "depth", "table")


def filter_chained(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shallow Ideal-cut listings: depth < 58 and cut exactly 'Ideal'."""
    return listings(spark, data_dir).filter(F.col("depth") < 58).filter(F.col("cut") == "Ideal")


def catalog_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the listing files as a catalog table and read it back with SQL.

    The table is external: the catalog records the location of the Parquet
    files, nothing is copied.
    """
    path = f"{data_dir.rstrip('/')}/diamonds.parquet"
    spark.sql("DROP TABLE IF EXISTS tabml_listings")
    spark.catalog.createTable("tabml_listings", path=path, source="parquet")
    return spark.sql("SELECT * FROM tabml_listings")


# --- counts, distinct values and profiles ------------------------------------


def row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return listings(spark, data_dir).agg(F.count(F.lit(1)).alias("rows"))


def schema_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.schema_profile(listings(spark, data_dir))


def describe(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.describe(listings(spark, data_dir))


def global_min_max(spark: SparkSession, data_dir: str) -> DataFrame:
    return relational.global_extremes(listings(spark, data_dir), MEASURES)


def distinct_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct cut values, compared exactly; null is one value."""
    return listings(spark, data_dir).select("cut").distinct()


def drop_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    return relational.distinct_rows(listings(spark, data_dir))


def group_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return relational.group_count(listings(spark, data_dir), ["color"])


def group_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total asking price per color, as ``sum(price)``."""
    return relational.group_aggregate(listings(spark, data_dir), ["color"], {"price": "sum"})


def top_k_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five most common colors over all rows."""
    return relational.top_k_groups(listings(spark, data_dir), "color", 5)


def listing_exploration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which cut grades are most common: de-duplicate, count per cut, keep five."""
    return relational.top_k_groups(relational.distinct_rows(listings(spark, data_dir)), "cut", 5)


def preview_limit(spark: SparkSession, data_dir: str) -> DataFrame:
    order = [
        F.col("listing_id").asc(),
        F.col("listed_at").asc(),
        F.col("received_at").asc(),
        F.col("price").asc_nulls_first(),
    ]
    return relational.preview(listings(spark, data_dir), order, 20)


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.approx_quantiles(listings(spark, data_dir), "price", [0.25, 0.5, 0.75], 0.001)


def approx_distinct_values(spark: SparkSession, data_dir: str) -> DataFrame:
    cols = ["listing_id", "dealer_id", "cut", "color", "clarity"]
    return profile.approx_distinct(listings(spark, data_dir), cols)


# --- derived labels ----------------------------------------------------------


def label_map(spark: SparkSession, data_dir: str) -> DataFrame:
    return listings(spark, data_dir).select("listing_id", "cut", cut_label("cut").alias("label"))


def threshold_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    return listings(spark, data_dir).select("listing_id", "price", price_group("price").alias("price_group"))


def batch_price_per_carat(spark: SparkSession, data_dir: str) -> DataFrame:
    """price / carat per row, computed batch by batch in pandas on the executors.

    The arithmetic is row-local, so the answer does not depend on how rows are
    grouped into Arrow batches or partitions.
    """
    import pandas as pd

    def per_batch(batches):
        for pdf in batches:
            carat = pdf["carat"].astype("float64")
            price = pdf["price"].astype("float64")
            ok = carat.notna() & price.notna() & (carat != 0)
            ratio = (price / carat.where(ok)).where(ok)
            yield pd.DataFrame({"listing_id": pdf["listing_id"], "price_per_carat": ratio})

    df = listings(spark, data_dir).select("listing_id", "price", "carat")
    return df.mapInPandas(per_batch, "listing_id bigint, price_per_carat double")


def label_balance_by_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """High/Low counts of distinct rows in the training and test parts."""
    df = relational.distinct_rows(listings(spark, data_dir))
    df = df.select(sampling.split_label("listing_id").alias("split"), cut_label("cut").alias("label"))
    return df.groupBy("split", "label").agg(F.count(F.lit(1)).alias("rows"))


def sample_fraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """About 5% of listings, all rows of a listing together."""
    return sampling.sample_by_key(listings(spark, data_dir), "listing_id", 0.05)


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return sampling.split_by_key(listings(spark, data_dir), "listing_id", 0.7)


def fold_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    df = sampling.train_rows(listings(spark, data_dir), "listing_id")
    return df.select("listing_id", "listed_at", sampling.fold_of("listing_id").alias("fold"))


# --- grouped reports ---------------------------------------------------------


def dealer_listing_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per dealer: distinct rows, distinct listings, mean price, first and last listing.

    Two aggregation levels instead of a count-distinct: first per
    (dealer, listing), whose keys spread evenly even when one dealer holds a
    large share of the table, then per dealer over those partial results, which
    Spark combines map-side so the large dealer reaches its final task as a
    handful of partial rows.
    """
    df = relational.distinct_rows(listings(spark, data_dir))
    per_listing = df.groupBy("dealer_id", "listing_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum("price").alias("price_sum"),
        F.count("price").alias("price_n"),
        F.min("listed_at").alias("first_listed"),
        F.max("listed_at").alias("last_listed"),
    )
    return per_listing.groupBy("dealer_id").agg(
        F.sum("rows").alias("rows"),
        F.count("listing_id").alias("listings"),
        (F.sum("price_sum") / F.sum("price_n")).cast("double").alias("avg_price"),
        F.min("first_listed").alias("first_listed"),
        F.max("last_listed").alias("last_listed"),
    )


def price_per_carat_by_grade(spark: SparkSession, data_dir: str) -> DataFrame:
    df = relational.distinct_rows(listings(spark, data_dir))
    ok = F.col("price").isNotNull() & (F.col("carat") > 0)
    ratio = F.when(ok, F.col("price") / F.col("carat"))
    return df.groupBy("color", "clarity").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(ok).alias("priced"),
        F.avg(ratio).alias("avg_price_per_carat"),
    )


def duplicate_listing_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listing ids on two or more rows: rows, distinct rows and distinct versions.

    Exact copies are collapsed first, grouping on every column with map-side
    combining, so even a listing resent millions of times leaves one row per
    distinct version per task; the per-listing counts then aggregate partially
    before their own shuffle. No step sends all rows of one listing to one task.
    """
    df = listings(spark, data_dir)
    per_row = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("copies"))
    per_listing = per_row.groupBy("listing_id").agg(
        F.sum("copies").alias("rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.countDistinct("listed_at").alias("versions"),
    )
    return per_listing.filter(F.col("rows") >= 2)


def latest_listing_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current-listings table: the newest distinct version(s) of every listing.

    The listings are merged into the data folder's current table, which stays in the
    work folder from run to run. Once the files of the listings have changed, a new table is begun
    from all of them, since rows may have been taken out as well as added.
    """
    rows = listings(spark, data_dir)
    return merge_into_current(work_path(spark, "current_listings", folder_key(data_dir), files_state(rows)), rows)


def merge_into_current(folder: str, incoming: DataFrame) -> DataFrame:
    """Merge ``incoming`` into the current table kept in ``folder`` and return the new state.

    Each merge writes a new version beside the old ones and then adds it to the list of
    versions, so readers always find a whole table and a failed merge changes nothing.
    One merge may run at a time.
    """
    spark = incoming.sparkSession
    current, number = None, 0
    if path_exists(spark, f"{folder}/versions"):
        last = spark.read.parquet(f"{folder}/versions").agg(F.max(F.struct("number", "path")).alias("last")).first()["last"]
        current, number = spark.read.schema(incoming.schema).parquet(last["path"]), last["number"] + 1
    path = f"{folder}/{number}-{uuid.uuid4().hex[:12]}"
    merged = write_and_reread(merge_latest(current, incoming), path)
    version = spark.range(1).select(F.lit(number).alias("number"), F.lit(path).alias("path"))
    version.write.mode("append").parquet(f"{folder}/versions")
    return merged


def merge_latest(current: DataFrame | None, incoming: DataFrame) -> DataFrame:
    """Merge ``incoming`` listing rows into a current table keyed by listing_id.

    A newer (listed_at, received_at) replaces the stored rows; older or repeated
    rows leave the table unchanged; distinct rows tied on both are all kept.
    Since the rule is a per-key maximum, merging batches one after another in
    any order gives the same table.

    The newest version per listing is a grouped maximum (combined map-side,
    one row per listing), and rows are kept by a semi-join on listing and
    version; neither step gathers all rows of a heavily repeated listing into
    one task, and copies collapse map-side in the de-duplication.
    """
    rows = incoming if current is None else current.unionByName(incoming)
    rows = rows.dropDuplicates()
    newest = rows.groupBy("listing_id").agg(F.max(F.struct("listed_at", "received_at")).alias("_v")).select(
        F.col("listing_id").alias("_id"),
        F.col("_v.listed_at").alias("_listed"),
        F.col("_v.received_at").alias("_received"),
    )
    on = (
        F.col("listing_id").eqNullSafe(F.col("_id"))
        & F.col("listed_at").eqNullSafe(F.col("_listed"))
        & F.col("received_at").eqNullSafe(F.col("_received"))
    )
    return rows.join(newest, on, "left_semi").select(*incoming.columns)


def invalid_dimension_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct rows whose carat, x, y or z is missing or not positive, naming each failure."""
    df = relational.distinct_rows(listings(spark, data_dir)).select("listing_id", "listed_at", "carat", "x", "y", "z")
    checks = [F.when(F.col(c).isNull() | (F.col(c) <= 0), F.lit(c)) for c in ["carat", "x", "y", "z"]]
    failed = F.filter(F.array(*checks), lambda v: v.isNotNull())
    return df.withColumn("failed", failed).filter(F.size("failed") > 0)


def dealer_running_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct rows per dealer and UTC day, with the dealer's running total.

    The window runs over the (dealer, day) aggregate, one row per dealer-day,
    so even the largest dealer contributes at most one row per day to it.
    """
    df = relational.distinct_rows(listings(spark, data_dir))
    daily = df.groupBy("dealer_id", utc_date(df, "listed_at").alias("day")).agg(F.count(F.lit(1)).alias("rows"))
    w = Window.partitionBy("dealer_id").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return daily.withColumn("running_rows", F.sum("rows").over(w))


def top_priced_per_color(spark: SparkSession, data_dir: str) -> DataFrame:
    df = relational.distinct_rows(listings(spark, data_dir)).filter(F.col("price").isNotNull())
    order = [F.col("price").desc(), F.col("listing_id").asc(), F.col("listed_at").desc()]
    top = relational.top_n_per_group(df, ["color"], order, 3)
    return top.select("color", F.col("rank").cast("int").alias("rank"), "listing_id", "price", "listed_at")


def frequent_dealers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dealers holding at least 1% of all rows, with their row counts.

    One scan: per-dealer counts combined map-side (so the large dealer costs
    one partial row per task); the grand total comes from the same aggregate,
    whose exchange Spark reuses, and is attached as a one-row broadcast.
    """
    counts = listings(spark, data_dir).groupBy("dealer_id").agg(F.count(F.lit(1)).alias("approx_rows"))
    total = counts.agg(F.sum("approx_rows").alias("_n"))
    joined = counts.crossJoin(F.broadcast(total))
    return joined.filter(F.col("dealer_id").isNotNull() & (F.col("approx_rows") >= 0.01 * F.col("_n"))).select(
        "dealer_id", "approx_rows"
    )


def contingency_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of distinct rows per (color, label), with 0 for absent pairs.

    The grid of colors by labels comes from the distinct values of each (a few
    rows each) and is joined to the counts, so empty cells appear as 0.
    """
    df = relational.distinct_rows(listings(spark, data_dir)).select("color", cut_label("cut").alias("label"))
    counts = df.groupBy("color", "label").agg(F.count(F.lit(1)).alias("n")).alias("c")
    colors = counts.select("color").distinct().alias("g")
    labels = counts.select(F.col("label").alias("grid_label")).distinct()
    grid = colors.crossJoin(F.broadcast(labels))
    on = [F.col("g.color").eqNullSafe(F.col("c.color")), F.col("grid_label") == F.col("c.label")]
    out = grid.join(counts, on, "left")
    n = F.coalesce(F.col("c.n"), F.lit(0)).alias("n")
    return out.select(F.col("g.color").alias("color"), F.col("grid_label").alias("label"), n)


# --- preparing and joining listings -------------------------------------------

STONE_COLUMNS = ["carat", "cut", "color", "clarity", "depth", "table", "price", "x", "y", "z"]


def listing_dedup_by_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per distinct stone description and price, under the smallest listing id that has it."""
    alike = listings(spark, data_dir).groupBy(*STONE_COLUMNS).agg(F.min("listing_id").alias("listing_id"))
    return alike.select("listing_id", *STONE_COLUMNS)


def measurement_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of each pair of measures over distinct rows that have them all."""
    rows = listings(spark, data_dir).dropna(subset=MEASURES).dropDuplicates()
    return profile.correlations(rows, MEASURES)


def listing_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each current listing with its number of reviews, mean rating and latest successful score.

    Reviews and scores are reduced to one row per listing before they are joined.
    """
    current = merge_latest(None, listings(spark, data_dir)).select(
        "listing_id", "dealer_id", "listed_at", "cut", "color", "clarity", "carat", "price"
    )
    reviews = read_table(spark, data_dir, "reviews").groupBy("listing_id").agg(
        F.count(F.lit(1)).alias("reviews"), F.avg("rating").alias("avg_rating"), F.max("posted_at").alias("last_reviewed")
    )
    latest = F.struct("scored_at", "score_id", "model_version", F.element_at("probability", 2).alias("score"))
    scores = (
        read_table(spark, data_dir, "model_scores").where(F.size("probability") == 2)
        .groupBy("listing_id").agg(F.max(latest).alias("latest"))
        .select("listing_id", "latest.model_version", "latest.scored_at", "latest.score")
    )
    joined = current.join(reviews, "listing_id", "left").join(scores, "listing_id", "left")
    return joined.withColumn("reviews", F.coalesce("reviews", F.lit(0).cast("bigint")))
