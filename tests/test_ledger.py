"""Statement and close reports against reference SQL, plus the accounting identities."""

import datetime as dt

import pytest
from tallyloom.plans import ledger_reports as r
from tallyloom.plans import ledger_sql as q
from tests.oracle import assert_same

CASES = [
    (r.gl_by_account_period, q.GL_BY_ACCOUNT_PERIOD),
    (r.account_classify, q.ACCOUNT_CLASSIFY),
    (r.unmapped_accounts, q.UNMAPPED_ACCOUNTS),
    (r.income_statement, q.INCOME_STATEMENT),
    (r.statement_subtotals, q.STATEMENT_SUBTOTALS),
    (r.profit_ladder, q.PROFIT_LADDER),
    (r.ebitda_reconciliation, q.EBITDA_RECONCILIATION),
    (r.balance_sheet, q.BALANCE_SHEET),
    (r.balance_check, q.BALANCE_CHECK),
    (r.cash_flow, q.CASH_FLOW),
    (r.year_over_year, q.YEAR_OVER_YEAR),
    (r.account_hierarchy_rollup, q.ACCOUNT_HIERARCHY_ROLLUP),
    (r.trial_balance, q.TRIAL_BALANCE),
    (r.budget_variance, q.BUDGET_VARIANCE),
    (r.material_variances, q.MATERIAL_VARIANCES),
    (r.variance_rollup, q.VARIANCE_ROLLUP),
    (r.variance_commentary, q.VARIANCE_COMMENTARY),
    (r.account_rollforward, q.ACCOUNT_ROLLFORWARD),
    (r.cutoff_review, q.CUTOFF_REVIEW),
    (r.post_close_changes, q.POST_CLOSE_CHANGES),
    (r.flash_callouts, q.FLASH_CALLOUTS),
    (r.vendor_spend, q.VENDOR_SPEND),
    (r.variance_by_department, q.VARIANCE_BY_DEPARTMENT),
    (r.driver_forecast, q.DRIVER_FORECAST),
    (r.reforecast, q.REFORECAST),
    (r.finance_flash, q.FINANCE_FLASH),
]


@pytest.mark.parametrize("report,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf_dir, duck, report, sql):
    assert_same(report(spark, sf_dir), duck, sql)


def test_ledger_balances_and_cash_ties(spark, sf_dir):
    for row in r.balance_check(spark, sf_dir).collect():
        assert row.balanced and row.residual == 0
    for row in r.cash_flow(spark, sf_dir).collect():
        assert row.net_change == row.cash_change


def test_rollforward_closes_at_the_balance_sheet(spark, sf_dir):
    items = {c.account_id: (c.section, c.line_item) for c in r.account_classify(spark, sf_dir).collect() if c.statement == "balance"}
    closings, last = {}, {}
    for row in sorted(r.account_rollforward(spark, sf_dir).collect(), key=lambda x: (x.account_id, x.month)):
        assert row.opening == last.get(row.account_id, 0)
        last[row.account_id] = row.closing
        if row.account_id in items:
            key = (*items[row.account_id], row.month)
            closings[key] = closings.get(key, 0) + row.closing
    for row in r.balance_sheet(spark, sf_dir).collect():
        assert closings.get((row.section, row.line_item, row.month), 0) == row.balance


def test_rollup_of_tops_equals_all_balances(spark, sf_dir):
    rows = r.account_hierarchy_rollup(spark, sf_dir).collect()
    tops = sum(x.rollup_balance for x in rows if x.top_account_id == x.account_id)
    assert tops == sum(x.own_balance for x in rows)


def test_close_tracker_covers_every_task(spark, sf_dir):
    rows = r.close_task_status(spark, sf_dir).collect()
    assert len(rows) == 19 * 5 * 12
    assert all(x.due_date.weekday() < 5 for x in rows)
    assert {x.state for x in rows} == {"complete", "in progress", "not started", "blocked"}
    assert all(x.status == "green" for x in rows if x.state == "complete")


def test_reforecast_without_a_closed_month_grows_from_december(spark, sf_dir):
    rows = r.reforecast(spark, sf_dir, last_closed=dt.date(2024, 12, 1)).orderBy("month").collect()
    december = float(r.profit_ladder(spark, sf_dir, "2024-12").first()["revenue"])
    assert {x.source for x in rows} == {"forecast"}
    assert december and [x.revenue for x in rows] == pytest.approx([december * 1.2 ** (k / 12) for k in range(1, 13)])


def test_overrides_win_over_ranges(spark):
    from tallyloom.operators.ledger import account_classify, statement_rules

    # made-up chart for the test: one account moved by an override, one odd number
    accounts = spark.createDataFrame(
        [(1, "4010", "Subscriptions"), (2, " 6610 ", "Depreciation"), (3, None, "No number"), (4, "2450", "Sales Tax")],
        "account_id long, account_number string, account_name string",
    )
    overrides = spark.createDataFrame(
        [(" 6610", "income", "General & Administrative", "Depreciation & Amortization")],
        "account_number string, statement string, section string, line_item string",
    )
    got = {r.account_id: r for r in account_classify(accounts, statement_rules(spark), overrides).collect()}
    assert got[1].line_item == "Subscription Revenue"
    assert got[2].line_item == "Depreciation & Amortization"
    assert (got[3].section, got[3].line_item) == ("Unmapped", "No number")
    assert (got[4].statement, got[4].line_item) == ("unmapped", "Sales Tax")


def test_department_variance_totals_match_account_variance(spark, sf_dir):
    from pyspark.sql import functions as F

    total = r.variance_by_department(spark, sf_dir).filter(F.col("level") == "total").first()
    bva = r.budget_variance(spark, sf_dir).agg(F.sum("actual").alias("a"), F.sum("budget").alias("b")).first()
    assert (total.actual, total.budget) == (bva.a, bva.b)


def test_one_month_is_filtered_before_the_first_shuffle(spark, sf_dir):
    plan = r.trial_balance(spark, sf_dir)._jdf.queryExecution().executedPlan().toString()
    below_first_shuffle = plan[plan.index("hashpartitioning(txn_id") :]
    assert "2025-12-01" in below_first_shuffle and "start_date" in below_first_shuffle
    assert "SortAggregate" not in plan
