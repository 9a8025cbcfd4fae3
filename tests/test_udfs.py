"""The Python-UDF forms of the label rules agree with the native expressions row for row."""

from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tabml.functions import expressions, udfs
from tabml.plans.listings import listings


def test_udf_and_native_forms_agree(spark, odd_dir):
    df = listings(spark, odd_dir).select("listing_id", "cut", "price")
    both = (
        df.withColumn("native_label", expressions.cut_label("cut"))
        .withColumn("udf_label", udfs.cut_label_udf(F.col("cut")))
        .withColumn("native_group", expressions.price_group("price"))
        .withColumn("udf_group", udfs.price_group_udf(F.col("price")))
    )
    assert both.filter(~F.col("native_label").eqNullSafe(F.col("udf_label"))).count() == 0
    assert both.filter(~F.col("native_group").eqNullSafe(F.col("udf_group"))).count() == 0
    assert both.filter(F.col("price").isNull()).filter(F.col("udf_group").isNotNull()).count() == 0


def test_apply_udf_wraps_any_function(spark, odd_dir):
    df = listings(spark, odd_dir).select("listing_id", "cut")
    out = udfs.apply_udf(df, udfs.cut_label_py, StringType(), ["cut"], "label")
    want = df.withColumn("label", expressions.cut_label("cut"))
    assert out.exceptAll(want).count() == 0 and want.exceptAll(out).count() == 0
