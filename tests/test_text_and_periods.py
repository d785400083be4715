"""Lenient typing of extract text, and reporting-period windows."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tallyloom.functions.periods import parse_period
from tallyloom.functions.text import crm_flag, crm_timestamp, digits_to_long, erp_flag, first_four_digits, fraction_to_percent, plain_number

UTC = dt.timezone.utc


def test_text_rules(spark):
    # made-up raw values of the kinds the CRM and ERP extracts carry
    rows = [
        ("\t12.50\n", " TRUE\t", "2025-07-25T02:53:30.924Z", "0.4", "10000230", "4010-01", "t"),
        ("1,200.00", "False", "2025-07-25", " 0.55 ", "12a", " 6900 ", "F"),
        ("n/a", "yes", "TBD", "n/a", None, "A-12", None),
        ("-5", None, "2025-02-30", "1.0", "007", None, "T"),
        ("", "true ", "", None, "", "misc", "x"),
    ]
    df = spark.createDataFrame(rows, "amount string, flag string, ts string, prob string, cust string, num string, erp string")
    got = df.select(
        plain_number("amount").alias("amount"),
        crm_flag("flag").alias("flag"),
        crm_timestamp("ts").alias("ts"),
        fraction_to_percent("prob").alias("prob"),
        digits_to_long("cust").alias("cust"),
        first_four_digits("num").alias("num"),
        erp_flag("erp").alias("erp"),
    ).collect()
    assert [r.amount for r in got] == [Decimal("12.50"), Decimal("0.00"), Decimal("0.00"), Decimal("-5.00"), Decimal("0.00")]
    assert [r.flag for r in got] == [True, False, False, False, True]
    assert got[0].ts.astimezone(UTC) == dt.datetime(2025, 7, 25, 2, 53, 30, 924000, tzinfo=UTC)
    assert got[1].ts.astimezone(UTC) == dt.datetime(2025, 7, 25, tzinfo=UTC)
    assert [r.ts for r in got[2:]] == [None, None, None]
    assert [r.prob for r in got] == [Decimal("40.0000"), Decimal("55.0000"), Decimal("0.0000"), Decimal("100.0000"), Decimal("0.0000")]
    assert [r.cust for r in got] == [10000230, None, None, 7, None]
    assert [r.num for r in got] == [4010, 6900, 12, None, None]
    assert [r.erp for r in got] == [True, False, False, True, False]


@pytest.mark.parametrize(
    "text,start,end",
    [
        ("TTM", dt.date(2025, 1, 1), dt.date(2026, 1, 1)),
        ("2025-Q4", dt.date(2025, 10, 1), dt.date(2026, 1, 1)),
        ("2025-02", dt.date(2025, 2, 1), dt.date(2025, 3, 1)),
        ("2024-07:2025-06", dt.date(2024, 7, 1), dt.date(2025, 7, 1)),
        ("2025", dt.date(2025, 1, 1), dt.date(2026, 1, 1)),
    ],
)
def test_periods(text, start, end):
    assert parse_period(text, dt.date(2026, 1, 15)) == (start, end)


def test_month_range_can_exclude_its_end():
    assert parse_period("2024-07:2025-06", end_inclusive=False) == (dt.date(2024, 7, 1), dt.date(2025, 6, 1))


def test_many_periods_in_one_pass(spark):
    from tallyloom.functions.periods import period_table
    from tallyloom.operators.subscriptions import tag_periods

    days = spark.createDataFrame([(1, dt.date(2025, 2, 14)), (2, dt.date(2024, 12, 31)), (3, dt.date(2026, 1, 1))], "id int, d date")
    tagged = tag_periods(days, period_table(spark, ["TTM", "2025-02", "2024-07:2025-06"], dt.date(2026, 1, 15)), "d")
    got = sorted((r.id, r.period) for r in tagged.select("id", "period").collect())
    assert got == [(1, "2024-07:2025-06"), (1, "2025-02"), (1, "TTM"), (2, "2024-07:2025-06")]
    assert tagged.filter(F.col("id") == 3).count() == 0
