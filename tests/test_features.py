"""Feature jobs checked against direct computations on the same rows."""

import math

import pandas as pd
import pytest

from tabml.plans import features, vectors
from tabml.sources.tables import read_table


def chi2_sf(x, dof):
    """Chi-square survival function for whole degrees of freedom, by the two-step recurrence."""
    if dof % 2:
        q, k = math.erfc(math.sqrt(x / 2)), 1
    else:
        q, k = math.exp(-x / 2), 2
    while k < dof:
        q += (x / 2) ** (k / 2) * math.exp(-x / 2) / math.gamma(k / 2 + 1)
        k += 2
    return q


def listings_pdf(data_dir):
    return pd.read_parquet(f"{data_dir}/diamonds.parquet")


def close(a, b, tol=1e-9):
    if a is None or b is None:
        return a is None and b is None
    return math.isclose(a, b, rel_tol=tol, abs_tol=tol)


def test_vector_assemble_keeps_order_and_complete_rows(spark, sf_small):
    got = features.vector_assemble(spark, sf_small).collect()
    pdf = listings_pdf(sf_small).dropna(subset=features.NUMERIC)
    assert len(got) == len(pdf)
    want = sorted(tuple(float(v) for v in r) for r in pdf[features.NUMERIC].itertuples(index=False))
    assert sorted(tuple(r.features) for r in got) == want


def test_maxabs_scale(spark, odd_dir):
    got = features.maxabs_scale(spark, odd_dir).toPandas()
    pdf = listings_pdf(odd_dir)
    for c in features.NUMERIC:
        m = pdf[c].abs().max()
        want = sorted((pdf[c] / m).dropna().tolist()) if m else sorted((pdf[c] * 0).dropna().tolist())
        have = sorted(got[f"{c}_maxabs"].dropna().tolist())
        assert len(have) == len(want) and all(close(a, b) for a, b in zip(have, want))


def test_minmax_scale_columns_nulls_stay_null(spark, odd_dir):
    got = features.minmax_scale_columns(spark, odd_dir).toPandas()
    pdf = listings_pdf(odd_dir)
    for c in features.NUMERIC:
        lo, hi = pdf[c].min(), pdf[c].max()
        want = sorted(((pdf[c] - lo) / (hi - lo)).dropna().tolist()) if hi != lo else [0.5] * pdf[c].notna().sum()
        have = sorted(got[f"{c}_scale"].dropna().tolist())
        assert len(have) == len(want) and all(close(a, b) for a, b in zip(have, want))
        assert got[f"{c}_scale"].isna().sum() == pdf[c].isna().sum()


def test_string_index_orders_by_frequency_then_value(spark, odd_dir):
    got = features.string_index(spark, odd_dir).toPandas()
    pdf = listings_pdf(odd_dir)
    for c in ["color", "clarity"]:
        counts = pdf[c].value_counts()
        order = sorted(counts.index, key=lambda v: (-counts[v], v))
        want = {v: float(i) for i, v in enumerate(order)}
        for value, index in zip(got[c], got[f"{c}_index"]):
            assert index == (want[value] if value is not None else float(len(order)))


def test_feature_preparation_slots(spark, sf_small):
    got = features.feature_preparation(spark, sf_small).toPandas()
    pdf = listings_pdf(sf_small).drop_duplicates().dropna(subset=features.NUMERIC)
    assert len(got) == len(pdf)
    arr = pd.DataFrame(got["features"].tolist())
    assert arr.shape[1] == 10
    assert ((arr.iloc[:, :7] >= 0) & (arr.iloc[:, :7] <= 1)).all().all()
    labels = pdf["cut"].isin(["Good", "Very Good"]).map({True: "High", False: "Low"})
    rarer = labels.value_counts().idxmin()
    assert (got["label"] == 1.0).sum() == (labels == rarer).sum()


def test_chi_square_vectors_match_direct_statistic(spark, sf_small):
    got = {r.slot: r for r in vectors.chi_square_vectors(spark, sf_small).collect()}
    pdf = read_table(spark, sf_small, "feature_vectors").toPandas()
    slots = pd.DataFrame(pdf["features"].tolist())
    for slot in range(slots.shape[1]):
        table = pd.crosstab(slots[slot], pdf["label"])
        n = table.values.sum()
        expected = table.sum(1).values[:, None] * table.sum(0).values[None, :] / n
        stat = float(((table.values - expected) ** 2 / expected).sum())
        dof = (table.shape[0] - 1) * (table.shape[1] - 1)
        assert close(got[slot].statistic, stat, 1e-6)
        assert got[slot].dof == dof
        assert close(got[slot].p_value, chi2_sf(stat, dof), 1e-6)


def test_chi_square_select_keeps_three_smallest_p_values(spark, sf_small):
    tests = sorted(vectors.chi_square_vectors(spark, sf_small).collect(), key=lambda r: (r.p_value, r.slot))
    chosen = sorted(r.slot for r in tests[:3])
    rows = vectors.chi_square_select(spark, sf_small).collect()
    raw = {r.vector_id: r.features for r in read_table(spark, sf_small, "feature_vectors").collect()}
    for r in rows:
        assert list(r.selected) == [raw[r.vector_id][i] for i in chosen]


@pytest.mark.parametrize("job", [vectors.dense_vectors, vectors.vector_index])
def test_vector_jobs_keep_every_row(spark, sf_small, job):
    assert job(spark, sf_small).count() == read_table(spark, sf_small, "feature_vectors").count()


def test_chi_square_small_example(spark):
    """Six hand-made labelled vectors with known statistics, degrees of freedom and p-values."""
    from pyspark.ml.linalg import Vectors

    from tabml.operators import stats

    rows = [(0.0, [0.5, 10.0]), (0.0, [1.5, 20.0]), (1.0, [1.5, 30.0]), (0.0, [3.5, 30.0]), (0.0, [3.5, 40.0]), (1.0, [3.5, 40.0])]
    df = spark.createDataFrame([(label, Vectors.dense(v)) for label, v in rows], ["label", "features"])
    got = {r.slot: (r.statistic, r.dof, r.p_value) for r in stats.chi_square_by_slot(df).collect()}
    assert close(got[0][0], 0.75) and got[0][1] == 2 and abs(got[0][2] - 0.687289) < 1e-6
    assert close(got[1][0], 1.5) and got[1][1] == 3 and abs(got[1][2] - 0.682270) < 1e-6
