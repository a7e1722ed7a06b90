"""Ordered bands: the first matching condition wins, as in a searched CASE."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def first_band(cases: Sequence[tuple[Column, str]], otherwise: str) -> Column:
    """``CASE WHEN c1 THEN l1 WHEN c2 THEN l2 ... ELSE otherwise END``.

    A NULL condition does not match, so NULL inputs fall through to ``otherwise``.
    """
    expr = None
    for cond, label in cases:
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr.otherwise(otherwise)


def variance_flag(abs_variance: Column) -> Column:
    """Count variance bands on |book - counted|; an uncounted SKU is critical."""
    return first_band(
        [
            (abs_variance == 0, "Accurate"),
            (abs_variance <= 2, "Minor Variance"),
            (abs_variance <= 5, "Moderate Variance"),
        ],
        "Critical Discrepancy",
    )
