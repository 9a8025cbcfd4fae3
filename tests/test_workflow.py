"""The outcome classifier and the price model: which rows they use, and how well they do."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from tabml.operators import workflow


def test_chosen_class_is_positive_even_if_commoner(spark, tmp_path):
    rows = spark.range(400).select("id", F.col("id").cast("double").alias("size"), F.lit("a").alias("kind"), F.when(F.col("id") < 300, "it's").otherwise("no").alias("answer"))
    for positive, share in (("it's", 0.75), ("no", 0.25), (None, 0.25)):
        spec = workflow.FeatureSpec("id", ("size",), ("kind",), "answer", positive)
        ready = workflow.prepare(rows, spec, str(tmp_path / f"{positive}"))
        assert ready.train.agg(F.avg("label")).first()[0] == pytest.approx(share, abs=0.06)
        assert ready.train.count() + ready.test.count() == 400
