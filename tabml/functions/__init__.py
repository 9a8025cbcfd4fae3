"""Column expressions shared by the jobs; all compile to native Spark expressions."""

from tabml.functions.expressions import (
    CUT_HIGH_GRADES,
    PRICE_THRESHOLD,
    hash_bucket,
    cut_label,
    price_group,
    text_length,
    positive_score,
)

__all__ = [
    "CUT_HIGH_GRADES",
    "PRICE_THRESHOLD",
    "hash_bucket",
    "cut_label",
    "price_group",
    "text_length",
    "positive_score",
]
