"""Approximate profiles checked against exact answers on the same rows."""

import pandas as pd

from tabml.plans import listings


def test_approx_distinct_within_five_percent(spark, sf_small):
    got = {r.column_name: r.approx_distinct for r in listings.approx_distinct_values(spark, sf_small).collect()}
    pdf = pd.read_parquet(f"{sf_small}/diamonds.parquet")
    assert list(got) == ["listing_id", "dealer_id", "cut", "color", "clarity"]
    for column, estimate in got.items():
        exact = pdf[column].dropna().nunique()
        assert abs(estimate - exact) <= 0.05 * exact


def test_approx_quartiles_within_rank_error(spark, sf_small):
    rows = listings.approx_price_quantiles(spark, sf_small).collect()
    prices = sorted(pd.read_parquet(f"{sf_small}/diamonds.parquet")["price"].dropna().tolist())
    n = len(prices)
    for r in rows:
        value = r[1]
        below = sum(p < value for p in prices)
        at_or_below = sum(p <= value for p in prices)
        target = r.quantile * n
        assert below - 0.01 * n <= target <= at_or_below + 0.01 * n
