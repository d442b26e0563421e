"""Exact half-up means of money and ratings.

``avg`` on decimals divides to six places and rounds again to two, which can
land on the wrong cent in very large groups.  These helpers compute the mean
in whole cents with integer arithmetic instead: for a non-negative sum S over
n rows, ``(200*S + n) div (2n)`` is S/n in cents rounded half-up.
"""

from pyspark.sql import Column, functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def to_cents(c) -> Column:
    """A decimal with two places (or an integer) as a whole number of cents."""
    return (_col(c) * 100).cast("long")


def half_up_mean(sum_cents, n, precision: int = 10, scale: int = 2) -> Column:
    """Mean rounded half-up to cents, from a non-negative cent sum and a row count.

    NULL when there are no rows, or when the mean does not fit the precision.
    """
    sum_cents, n = _col(sum_cents), _col(n)
    num = (sum_cents.cast("long") * 2 + n).cast("decimal(38,0)")
    den = (n.cast("long") * 2).cast("decimal(38,0)")
    cents = F.when(n > 0, (num - F.pmod(num, den)) / den)  # exact integer quotient
    return (cents.cast("decimal(38,0)") / F.lit(100)).try_cast(f"decimal({precision},{scale})")


def mean_of_ints_half_up(sum_ints, n, precision: int = 3) -> Column:
    """Mean of non-negative integers (ratings) rounded half-up to two places."""
    return half_up_mean(_col(sum_ints).cast("long") * 100, n, precision=precision)
