"""Calendar arithmetic on UTC dates and timestamps."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyloom.functions.columns import col_of

MICROS_PER_DAY = 86_400_000_000


def month_start(c) -> Column:
    """First day of the month of a date or timestamp (UTC session)."""
    return F.trunc(F.to_date(col_of(c)), "month")


def quarter_start(c) -> Column:
    return F.trunc(F.to_date(col_of(c)), "quarter")


def whole_days(start, end) -> Column:
    """floor((end - start) in microseconds / one day), negatives included."""
    micros = F.unix_micros(col_of(end)) - F.unix_micros(col_of(start))
    return F.floor(micros / F.lit(MICROS_PER_DAY)).cast("bigint")


def months_apart(start_month, end_month) -> Column:
    """Whole calendar months from one month start to another (both first-of-month)."""
    s, e = F.to_date(col_of(start_month)), F.to_date(col_of(end_month))
    return ((F.year(e) - F.year(s)) * 12 + (F.month(e) - F.month(s))).cast("int")


def month_spine(spark, first: dt.date, last: dt.date, name: str = "month"):
    """One row per month start from ``first`` to ``last`` inclusive.

    A local calendar table (its size is the number of months in the window),
    so Spark can broadcast it without running a job.
    """
    months, m = [], as_month(first)
    while m <= last:
        months.append((m,))
        m = add_months_py(m, 1)
    return spark.createDataFrame(months, f"{name} date")


def day_spine(spark, first: dt.date, last: dt.date, name: str = "day"):
    """One row per calendar day from ``first`` to ``last`` inclusive, as a local table."""
    n = (last - first).days + 1
    return spark.createDataFrame([(first + dt.timedelta(days=i),) for i in range(max(n, 0))], f"{name} date")


def add_months_py(month: dt.date, k: int) -> dt.date:
    y, m = divmod(month.year * 12 + (month.month - 1) + k, 12)
    return dt.date(y, m + 1, 1)


def as_month(value) -> dt.date:
    """'2025-12', '2025-12-01' or a date to the first day of that month."""
    if isinstance(value, dt.datetime):
        return dt.date(value.year, value.month, 1)
    if isinstance(value, dt.date):
        return value.replace(day=1)
    text = str(value).strip()
    parts = text.split("-")
    return dt.date(int(parts[0]), int(parts[1]), 1)
