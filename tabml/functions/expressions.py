"""Native column expressions for labels, hash buckets and text measures.

Each function returns a ``Column`` so it stays inside whole-stage code
generation; the Python-UDF forms of the two label rules live in
``tabml.functions.udfs`` for callers that want a general escape hatch.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Cut grades that make a listing's label 'High'; every other value, null included, is 'Low'.
CUT_HIGH_GRADES = ("Good", "Very Good")
# Price at or above which a listing is 'high_price'.
PRICE_THRESHOLD = 330
# Number of hash buckets used for sampling, splitting and folds.
BUCKETS = 10000


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def hash_bucket(salt: str, key: str | Column, buckets: int = BUCKETS) -> Column:
    """Deterministic bucket of a key: first 8 hex digits of md5(salt ':' key) modulo ``buckets``.

    Depends only on the key's value, so it is the same whatever the partitioning
    or row order, and rows sharing a key always share a bucket. A different salt
    per use keeps the sample, the split and the folds independent.
    """
    digest = F.md5(F.concat(F.lit(f"{salt}:"), _col(key).cast("string")))
    return F.pmod(F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint"), F.lit(buckets))


def cut_label(cut: str | Column = "cut") -> Column:
    """'High' when cut is exactly one of CUT_HIGH_GRADES (case and spaces count), else 'Low'."""
    return F.when(_col(cut).isin(*CUT_HIGH_GRADES), F.lit("High")).otherwise(F.lit("Low"))


def price_group(price: str | Column = "price", threshold: int = PRICE_THRESHOLD) -> Column:
    """'high_price' at or above the threshold, 'low_price' below it, null for a null price."""
    p = _col(price)
    return F.when(p >= threshold, F.lit("high_price")).when(p < threshold, F.lit("low_price"))


def text_length(text: str | Column) -> Column:
    """Number of Unicode code points, nothing trimmed or normalised; null stays null."""
    return F.char_length(_col(text))


def positive_score(probability: str | Column = "probability") -> Column:
    """Class-1 probability: the second element of a probability array, null if it has fewer."""
    p = _col(probability)
    return F.when(F.size(p) >= 2, F.element_at(p, 2))
