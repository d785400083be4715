"""Properties: the bridge against a brute-force version, partitioning invariance,
generated balanced ledgers, and plan shape (no Python evaluation, filters in scans)."""

import contextlib
import datetime as dt
import io
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallyloom.functions.dates import add_months_py
from tallyloom.operators import ledger as led
from tallyloom.operators import subscriptions as subs

MONTHS = [dt.date(2024, 10, 1), dt.date(2024, 11, 1), dt.date(2024, 12, 1), dt.date(2025, 1, 1),
          dt.date(2025, 2, 1), dt.date(2025, 3, 1)]
START, END = dt.date(2024, 12, 1), dt.date(2025, 4, 1)

revenue_rows = st.dictionaries(
    st.tuples(st.integers(1, 5), st.sampled_from(MONTHS)),
    st.sampled_from([Decimal("-40.00"), Decimal("0.00"), Decimal("10.00"), Decimal("25.50"), Decimal("70.00")]),
    max_size=20,
)


def brute_movements(rows):
    arr = {k: v * 12 for k, v in rows.items()}
    out = {}
    customers = {c for c, _ in rows}
    m = START
    while m < END:
        prev_m = add_months_py(m, -1)
        for c in customers:
            p, x = arr.get((c, prev_m), Decimal(0)), arr.get((c, m), Decimal(0))
            if p == 0 and x == 0:
                continue
            out[(c, m)] = (
                p, x,
                x if p == 0 < x else Decimal(0),
                x - p if 0 < p < x else Decimal(0),
                p - x if 0 < x < p else Decimal(0),
                p if x == 0 < p else Decimal(0),
            )
        m = add_months_py(m, 1)
    return out


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=revenue_rows)
def test_movements_match_brute_force(spark, rows):
    df = spark.createDataFrame(
        [(c, m, v) for (c, m), v in rows.items()], "customer_id long, month date, revenue decimal(38,2)"
    )
    got = {
        (r.customer_id, r.month): (r.prev_arr, r.cur_arr, r.new_arr, r.expansion_arr, r.contraction_arr, r.churn_arr)
        for r in subs.arr_movements(df, None, START, END).collect()
    }
    assert got == brute_movements(rows)
    wf = sorted(subs.arr_waterfall(subs.arr_movements(df, None, START, END), START, END).collect(), key=lambda r: r.month)
    assert len(wf) == 4
    for a, b in zip(wf, wf[1:]):
        assert b.beginning_arr == a.ending_arr
    if all(v >= 0 for v in rows.values()):
        for r in wf:
            assert r.ending_arr == r.beginning_arr + r.new_arr + r.expansion_arr - r.contraction_arr - r.churned_arr


def test_results_do_not_depend_on_partitioning(spark, sf_dir):
    from tallyloom.sources.tables import Tables

    t = Tables(spark, sf_dir)

    def bridge(txn, lines):
        rev = subs.revenue_by_customer_month(txn, lines, t.billing_customers, None, END)
        return sorted(subs.arr_waterfall(subs.arr_movements(rev, None, START, END), START, END).collect())

    plain = bridge(t.erp_transactions, t.erp_transaction_lines)
    shuffled = bridge(t.erp_transactions.repartition(13), t.erp_transaction_lines.repartition(3, "account_id"))
    assert plain == shuffled


# A small chart: one account per kind of line the statements distinguish.
CHART = [
    (1, "1000", "Cash"), (2, "1100", "Receivables"), (3, "1500", "Equipment"), (4, "1600", "Accumulated Depreciation"),
    (5, "2000", "Payables"), (6, "2300", "Credit Line"), (7, "2500", "Term Loan"), (8, "3000", "Common Stock"),
    (9, "4000", "Subscriptions"), (10, "5000", "Hosting"), (11, "6610", "Depreciation Expense"),
    (12, "6630", "Stock Comp Expense"), (13, "7050", "Interest Expense"), (14, "8000", "Tax"), (15, "misc", "Clearing"),
]

entries = st.lists(
    st.tuples(
        st.integers(1, 12),
        st.lists(st.tuples(st.integers(1, 15), st.integers(-500_00, 500_00)), min_size=1, max_size=4),
    ),
    min_size=1,
    max_size=12,
)


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(journal=entries)
def test_balanced_ledger_balances_and_cash_ties(spark, journal):
    periods = [(202500 + m, f"M{m}", dt.date(2025, m, 1), "F", "F", "F") for m in range(1, 13)]
    txns, lines = [], []
    for i, (month, legs) in enumerate(journal):
        txn = 1000 + i
        txns.append((txn,))
        total = 0
        for j, (acct, cents) in enumerate(legs):
            lines.append((txn, j, acct, 202500 + month, Decimal(cents) / 100))
            total += cents
        lines.append((txn, len(legs), 1, 202500 + month, Decimal(-total) / 100))  # cash balances the entry
    accounts = spark.createDataFrame(CHART, "account_id long, account_number string, account_name string").withColumn(
        "account_type", F.lit("x")
    )
    per = spark.createDataFrame(
        periods, "period_id long, period_name string, start_date date, is_adjust string, is_quarter string, is_year string"
    )
    ledger = spark.createDataFrame(
        lines, "txn_id long, line_id int, account_id long, posting_period_id long, amount decimal(18,2)"
    )
    gl = led.gl_by_account_period(ledger, spark.createDataFrame(txns, "txn_id long"), accounts, per)
    cgl = led.classified_gl(gl, led.account_classify(accounts, led.statement_rules(spark)))
    y0, y1 = dt.date(2025, 1, 1), dt.date(2026, 1, 1)
    for r in led.balance_check(cgl, y0, y1).collect():
        assert r.balanced, r
    for r in led.cash_flow(cgl, y0, y1).collect():
        assert r.net_change == r.cash_change, r


def _plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_plans_stay_in_the_jvm_and_push_filters(spark, sf_dir):
    from tallyloom.plans import deal_reports, ledger_reports, quality_reports, subscription_reports

    reports = [
        subscription_reports.arr_waterfall, subscription_reports.cohort_retention, deal_reports.stage_funnel,
        deal_reports.weekly_open_deal_snapshots, ledger_reports.cash_flow, ledger_reports.balance_sheet,
        quality_reports.duplicate_row_report, quality_reports.field_completeness,
    ]
    for report in reports:
        plan = _plan(report(spark, sf_dir))
        for python_node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
            assert python_node not in plan, (report.__name__, python_node)
    bridge = _plan(subscription_reports.arr_waterfall(spark, sf_dir))
    assert "GreaterThanOrEqual(trandate,2024-12-01)" in bridge
    assert "ReadSchema: struct<txn_id:bigint,line_id:int,is_mainline:string,amount:decimal(18,2)>" in bridge


def test_work_dir_is_stable_within_a_session(spark):
    from tallyloom.session import work_dir

    first = work_dir(spark)
    assert work_dir(spark) == first
    assert spark.range(5).checkpoint(eager=True).count() == 5
