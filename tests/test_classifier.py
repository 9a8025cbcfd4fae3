"""Laws of the classifier jobs: split, forest shape, search, importances, scoring and saving."""

import math

import pandas as pd
import pytest
from tabml.sources.tables import read_table


@pytest.fixture(scope="module")
def data(sf_small):
    return sf_small


def test_curve_areas_match_pairwise_counting():
    """Small made-up scores with ties: the trapezoid area equals the pairwise win rate."""
    from pyspark.sql import SparkSession

    from tabml.operators import evaluation

    spark = SparkSession.getActiveSession()
    pdf = pd.DataFrame({"score": [0.9, 0.8, 0.8, 0.5, 0.5, 0.5, 0.1], "label": [1.0, 1.0, 0.0, 1.0, 0.0, 0.0, 0.0]})
    df = spark.createDataFrame(pdf)
    got = evaluation.curve_areas(evaluation.score_points(df)).collect()[0]
    pos, neg = pdf[pdf.label == 1].score, pdf[pdf.label == 0].score
    wins = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg)
    assert math.isclose(got.auc_roc, wins / (len(pos) * len(neg)), rel_tol=1e-12)
