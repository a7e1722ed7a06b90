"""Exact ratios rounded half away from zero.

Report labels depend on rounded percentages and rates, so a ratio is never
computed in floating point.  Every helper takes integer-valued columns (money
is first turned into pence), divides once with exact integer arithmetic on
``decimal(38,0)`` and only converts the final rounded value to ``double``.
A zero or NULL divisor gives NULL.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

INT38 = "decimal(38,0)"


def _int(col: Column) -> Column:
    return col.cast(INT38)


def pence(money: Column) -> Column:
    """A ``decimal(p,2)`` amount in GBP as an exact whole number of pence."""
    return _int(money * 100)


def round_div(num: Column, den: Column) -> Column:
    """``num / den`` rounded half away from zero to a whole number (bigint).

    ``floor((2|n| + |d|) / 2|d|)`` with the sign of ``n/d``.  The floor is SQL's
    integral division ``div``, exact on decimals (both operands are non-negative, so
    truncation and floor agree).
    """
    n = _int(num)
    d = _int(den)
    a = F.abs(n) * 2 + F.abs(d)
    b = F.abs(d) * 2
    q = F.call_function("div", a, b)
    negative = (n < 0) != (d < 0)
    return F.when(d != 0, F.when(negative, -q).otherwise(q))


def round_ratio(num: Column, den: Column, places: int) -> Column:
    """``num / den`` rounded half away from zero to ``places`` decimals, as double."""
    scale = 10**places
    q = round_div(_int(num) * scale, den)
    return q.cast("double") / F.lit(float(scale)) if places else q.cast("double")


def round_money(amount: Column, places: int = 2) -> Column:
    """An exact decimal amount rounded half away from zero, as double."""
    return F.round(amount, places).cast("double")


def to_double(amount: Column) -> Column:
    return amount.cast("double")


def ratio_at_least(num: Column, den: Column, bound: float | int | Decimal) -> Column:
    """Whether the exact ratio ``num / den`` is at least ``bound`` (NULL if undefined)."""
    k = F.lit(Decimal(str(bound)))
    return F.when(den > 0, num >= den * k).when(den < 0, num <= den * k)
