"""Hand-worked figures: spend, unit economics, cohorts, sales reps and reconciliation, on made-up rows."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tallyloom.operators import deals, quality, subscriptions
from tests.test_closing import at, table

JAN, FEB, MAR = (dt.date(2025, m, 1) for m in (1, 2, 3))


def money(df, *columns):
    return df.withColumns({c: F.col(c).cast("decimal(38,2)") for c in columns})


def test_spend_counts_detail_lines_of_sales_departments_once(spark):
    header = lambda i, kind, day: {"txn_id": i, "txn_type": kind, "trandate": day}
    headers = table(spark, "erp_transactions", [
        header(1, "VendBill", JAN), header(1, "VendBill", JAN), header(2, "Journal", FEB), header(3, "ExpRept", dt.date(2024, 12, 31)),
        header(4, "CustInvc", JAN),
    ])
    line = lambda txn, i, main, amount, unit: {
        "txn_id": txn, "line_id": i, "is_mainline": main, "amount": Decimal(amount), "department_id": unit,
    }
    lines = table(spark, "erp_transaction_lines", [
        line(1, 0, "T", 150, 10), line(1, 1, "F", 100, 10), line(1, 1, "F", 100, 10), line(1, 2, "F", 50, 11), line(2, 1, "F", -130, 10),
        line(3, 1, "F", 7, 10), line(4, 1, "F", 9, 10),
    ])
    units = table(spark, "org_units", [
        {"unit_id": 10, "kind": "department", "name": " Inside SALES"}, {"unit_id": 11, "kind": "department", "name": "Finance"},
    ])
    got = subscriptions.sm_spend(headers, lines, units, JAN, MAR).collect()
    assert [tuple(r) for r in got] == [(JAN, MAR, Decimal("30.00"))]


def test_unit_economics(spark):
    columns = ["beginning_arr", "new_arr", "expansion_arr", "contraction_arr", "churned_arr", "ending_arr"]
    bridge = spark.createDataFrame([(JAN, 1000, 200, 0, 50, 0, 1150), (FEB, 1150, 0, 100, 0, 150, 1100)], ["month", *columns])
    moves = spark.createDataFrame([(1, JAN, 200, 200), (1, FEB, 0, 300), (2, FEB, 0, 800), (3, FEB, 0, 0)], ["customer_id", "month", "new_arr", "cur_arr"])
    spend = money(spark.createDataFrame([(JAN, 420)], ["window_start", "sm_spend"]), "sm_spend")
    got = subscriptions.unit_economics(money(bridge, *columns), money(moves, "new_arr", "cur_arr"), spend, JAN, MAR, margin=0.7).first()
    assert (got.new_customers, got.active_customers, got.ltv_cac_band) == (1, 2, "needs improvement")
    # 200 lost of 1000; 300 won x 0.7 / 0.2; 1100 over 2 customers; 420 over a monthly margin of 550 / 12 x 0.7
    figures = (got.churn_rate, got.ltv, got.cac, got.ltv_cac, got.arpu, got.payback_months)
    assert figures == pytest.approx((0.2, 1050, 420, 2.5, 550, 13.0909), rel=1e-4)


def test_cohorts_only_count_ages_a_customer_has_reached(spark):
    revenue = money(spark.createDataFrame([(1, JAN, 10), (1, FEB, 5), (2, FEB, 20), (2, MAR, 20)], ["customer_id", "month", "revenue"]), "revenue")
    firsts = spark.createDataFrame([(1, JAN), (2, FEB)], ["customer_id", "first_invoice_month"])
    got = subscriptions.cohort_retention(revenue, firsts, MAR).orderBy("age_months").collect()
    assert [(r.age_months, r.base_customers, r.active_customers, r.base_arr, r.retained_arr) for r in got] == [
        (0, 2, 2, 360, 360), (1, 2, 2, 360, 300), (2, 1, 0, 120, 0),
    ]
    assert [(round(r.dollar_retention, 4), r.logo_retention) for r in got] == [(1.0, 1.0), (0.8333, 1.0), (0.0, 0.0)]


def test_rep_performance(spark):
    deal = lambda owner, amount, chance, closed, won, end=None: (owner, Decimal(amount), Decimal(chance), closed, won, at(1, 1), end)
    rows = spark.createDataFrame(
        [
            deal("a", 100, 40, False, False), deal("a", 300, 100, True, True, at(1, 11)), deal("a", 50, 0, True, False, at(1, 5)),
            deal("a", 20, 100, False, True),  # won but not closed: open as well
            deal("gone", 5, 10, False, False), deal(None, 999, 10, False, False),
        ],
        "owner_id string, amount decimal(18,2), probability decimal(7,4), is_closed boolean, is_won boolean, created_at timestamp, closed_at timestamp",
    )
    owners = spark.createDataFrame([("a", "Ann")], ["owner_id", "owner_name"])
    a, gone = deals.rep_performance(rows, owners).collect()
    assert (a.owner_name, a.open_deals, a.pipeline_value, a.weighted_value) == ("Ann", 2, 120, 60)
    assert (a.closed_won, a.closed_lost, a.total_won_value, a.avg_cycle_days) == (2, 1, 320, 10.0) and a.win_rate == pytest.approx(2 / 3)
    assert (gone.owner_name, gone.open_deals, gone.win_rate, gone.avg_cycle_days) == ("Unassigned", 1, 0.0, 0.0)


def test_reconciliation_flags_gaps_above_the_threshold(spark):
    side = lambda *rows: money(spark.createDataFrame(rows, ["customer_id", "amount"]), "amount")
    got = quality.cross_system_reconciliation(side((1, 100), (2, 100), (3, 7)), side((1, 90), (2, 89), (4, 5)), threshold=0.10)
    assert {r.customer_id: (r.gap, r.gap_share, r.flagged) for r in got.collect()} == {
        1: (10, 0.10, False), 2: (11, 0.11, True), 3: (7, 1.0, True), 4: (-5, None, True),
    }
