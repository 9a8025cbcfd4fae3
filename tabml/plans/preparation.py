"""Jobs that make listings fit for training, and that watch and inspect them: repair, encoding, leaks, history, audit."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabml.functions.expressions import cut_label
from tabml.operators import profile_history, relational, sampling
from tabml.operators.similar_rows import similar_pairs
from tabml.operators.target_encoding import target_encode
from tabml.operators.weighted_sample import weighted_sample
from tabml.plans.listings import MEASURES, listings, merge_latest, utc_date
from tabml.sources.tables import work_path

CUT_GRADES = ["Ideal", "Premium", "Very Good", "Good", "Fair"]
SIZES = ["carat", "depth", "table", "x", "y", "z"]


def dealer_target_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct listing row with its dealer's share of High labels among rows of other folds."""
    rows = relational.distinct_rows(listings(spark, data_dir)).withColumn("split", sampling.split_label("listing_id"))
    fold = F.when(F.col("split") == "train", sampling.fold_of("listing_id"))
    coded = target_encode(rows, "dealer_id", cut_label("cut") == "High", fold, "dealer_code")
    return coded.select("listing_id", "listed_at", "dealer_id", "split", "dealer_code")


def cross_listed_stones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of listings that seem to show one stone, and whether the training split would tear them apart."""
    stones = listings(spark, data_dir).where("x > 0 and y > 0 and z > 0")
    tolerances = {"carat": 0.015, "x": 0.015, "y": 0.015, "z": 0.015, "depth": 0.15, "table": 0.15}
    pairs = similar_pairs(stones, "listing_id", ["color", "clarity"], tolerances, grid=["carat", "x", "y"])
    apart = sampling.split_label("listing_id") != sampling.split_label("other_listing_id")
    return pairs.withColumn("apart", apart)


def audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exactly 5% of the current listings, drawn in proportion to price, with each one's chance of being drawn."""
    current = merge_latest(None, listings(spark, data_dir))
    return weighted_sample(current, "price", "0.05").select("listing_id", "listed_at", "price", "chance")


def delivery_profile_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the listing measures looked after each month's delivery.

    The last month comes in as a delivery of its own: only its rows are read, and its summary joins those of earlier months.
    """
    rows = listings(spark, data_dir)
    folder = work_path(spark, "listing_profile", fresh=True)
    month = F.trunc(utc_date(rows, "received_at"), "month")
    last = rows.agg(F.max("received_at")).select(F.date_trunc("month", "max(received_at)")).first()[0]
    for part in (F.col("received_at") < last, F.col("received_at") >= last):
        profile_history.add_deliveries(rows.where(part), month, MEASURES, folder)
    return profile_history.profile_history(spark, folder).withColumnRenamed("delivery", "month")


def listing_cleaning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct listing rows with one spelling per cut grade and every measurement usable; ``changed`` names the columns repaired.

    A missing or impossible measurement takes the median of stones of the same carat, else of all stones. A y over
    five times the x is impossible too.
    """
    rows = relational.distinct_rows(listings(spark, data_dir))

    def usable(c: str):
        fine = (F.col(c) > 0) & (F.col(c) < float("inf"))
        return F.when(fine & ~F.isnan(c), F.col(c))

    good = {c: usable(c) for c in SIZES}
    good["y"] = F.when(F.coalesce(F.col("y") <= 5 * good["x"], F.lit(True)), good["y"])
    marked = rows.withColumns({f"_{c}": good[c] for c in SIZES})
    overall = marked.agg(*[F.median(f"_{c}").alias(f"_all_{c}") for c in SIZES])
    alike = marked.where("_carat is not null").groupBy(F.col("_carat").alias("_of")).agg(*[F.median(f"_{c}").alias(f"_same_{c}") for c in SIZES])
    joined = marked.join(alike, F.col("_carat") == F.col("_of"), "left").crossJoin(F.broadcast(overall))
    spelling = F.create_map(*[F.lit(x) for grade in CUT_GRADES for x in (grade.lower(), grade)])
    repaired = {"cut": F.coalesce(F.try_element_at(spelling, F.lower(F.regexp_replace("cut", r"^\s+|\s+$", ""))), F.col("cut"))}
    repaired |= {c: F.coalesce(f"_{c}", f"_same_{c}", f"_all_{c}") for c in SIZES}
    changed = F.array_compact(F.array(*[F.when(~F.col(c).eqNullSafe(value), F.lit(c)) for c, value in repaired.items()]))
    return joined.select(*[repaired[c].alias(c) if c in repaired else F.col(c) for c in rows.columns], changed.alias("changed"))
