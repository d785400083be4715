"""Reporting periods as half-open date windows.

Accepted period texts: 'TTM' (the twelve whole months before the as-of month),
'YYYY' (a calendar year), 'YYYY-Qn', 'YYYY-MM', and 'A:B' for a month range
whose last month B is included unless ``end_inclusive`` is false.
"""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tallyloom.functions.dates import add_months_py, as_month


def parse_period(text: str, as_of: dt.date | None = None, end_inclusive: bool = True) -> tuple[dt.date, dt.date]:
    """Resolve a period text to (start inclusive, end exclusive) dates."""
    text = text.strip()
    upper = text.upper()
    if upper == "TTM":
        if as_of is None:
            raise ValueError("TTM needs an as_of date")
        this_month = as_month(as_of)
        return add_months_py(this_month, -12), this_month
    if ":" in text:
        first, last = (part.strip() for part in text.split(":", 1))
        start = as_month(first)
        end = as_month(last)
        return start, (add_months_py(end, 1) if end_inclusive else end)
    m = re.fullmatch(r"(\d{4})-?Q([1-4])", upper)
    if m:
        start = dt.date(int(m.group(1)), 3 * (int(m.group(2)) - 1) + 1, 1)
        return start, add_months_py(start, 3)
    m = re.fullmatch(r"(\d{4})-(\d{1,2})", text)
    if m:
        start = dt.date(int(m.group(1)), int(m.group(2)), 1)
        return start, add_months_py(start, 1)
    m = re.fullmatch(r"(\d{4})", text)
    if m:
        start = dt.date(int(m.group(1)), 1, 1)
        return start, add_months_py(start, 12)
    raise ValueError(f"unrecognised period: {text!r}")


PERIOD_SCHEMA = T.StructType(
    [
        T.StructField("period", T.StringType(), False),
        T.StructField("period_start", T.DateType(), False),
        T.StructField("period_end", T.DateType(), False),
    ]
)


def period_table(spark: SparkSession, periods: list[str], as_of: dt.date | None = None) -> DataFrame:
    """A small table of named windows, one row per period text."""
    rows = [(p, *parse_period(p, as_of)) for p in periods]
    return spark.createDataFrame(rows, PERIOD_SCHEMA)
