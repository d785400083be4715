"""Small shared column utilities."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def col_of(c) -> Column:
    return c if isinstance(c, Column) else F.col(c)


def ratio(numerator, denominator, default=0.0) -> Column:
    """numerator / denominator as a double; ``default`` when the divisor is 0 or null."""
    num = col_of(numerator).cast("double")
    den = col_of(denominator).cast("double")
    out = F.when(den != 0, num / den)
    return out if default is None else F.coalesce(out, F.lit(default).cast("double"))


def money(c, precision: int = 38) -> Column:
    """Cast to the library's summed-money type, decimal(38,2)."""
    return col_of(c).cast(f"decimal({precision},2)")


def zero_money() -> Column:
    return F.lit(0).cast("decimal(38,2)")


def sum_money(c) -> Column:
    """Sum of a money column as decimal(38,2), 0 over no rows."""
    return F.coalesce(F.sum(col_of(c)).cast("decimal(38,2)"), zero_money())
