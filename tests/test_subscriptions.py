"""Subscription reports against reference SQL, plus the bridge's own laws."""

import pytest

from tallyloom.plans import subscription_reports as r
from tallyloom.plans import subscription_sql as q
from tests.oracle import assert_same

CASES = [
    (r.revenue_by_customer_month, q.REVENUE_BY_CUSTOMER_MONTH),
    (r.first_invoice_date, q.FIRST_INVOICE_DATE),
    (r.sm_spend, q.SM_SPEND),
    (r.arr_movements, q.ARR_MOVEMENTS),
    (r.arr_waterfall, q.ARR_WATERFALL),
    (r.arr_bridge_totals, q.ARR_BRIDGE_TOTALS),
    (r.arr_identity_check, q.ARR_IDENTITY_CHECK),
    (r.retention, q.RETENTION),
    (r.magic_number, q.MAGIC_NUMBER),
    (r.unit_economics, q.UNIT_ECONOMICS),
    (r.arpu_by_segment, q.ARPU_BY_SEGMENT),
    (r.cohort_retention, q.COHORT_RETENTION),
    (r.arr_waterfall_by_subsidiary, q.ARR_WATERFALL_BY_SUBSIDIARY),
    (r.arr_waterfall_by_segment, q.ARR_WATERFALL_BY_SEGMENT),
    (r.receivables_aging, q.RECEIVABLES_AGING),
    (r.recurring_arr_bridge, q.RECURRING_ARR_BRIDGE),
    (r.trailing_retention_by_month, q.TRAILING_RETENTION_BY_MONTH),
    (r.period_comparison, q.PERIOD_COMPARISON),
    (r.approx_active_customers_by_month, q.ACTIVE_CUSTOMERS_BY_MONTH_EXACT),
    (r.period_filter, q.PERIOD_FILTER),
]


@pytest.mark.parametrize("report,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf_dir, duck, report, sql):
    assert_same(report(spark, sf_dir), duck, sql)


def test_bridge_opens_at_last_close(spark, sf_dir):
    rows = sorted(r.arr_waterfall(spark, sf_dir).collect(), key=lambda x: x.month)
    assert len(rows) == 12
    for prev, cur in zip(rows, rows[1:]):
        assert cur.beginning_arr == prev.ending_arr


def test_subsidiaries_sum_to_whole(spark, sf_dir):
    from pyspark.sql import functions as F

    whole = {x.month: x for x in r.arr_waterfall(spark, sf_dir).collect()}
    parts = r.arr_waterfall_by_subsidiary(spark, sf_dir).groupBy("month").agg(
        F.sum("ending_arr").alias("e"), F.sum("new_arr").alias("n"), F.sum("churned_arr").alias("k")
    )
    for p in parts.collect():
        assert p.e == whole[p.month].ending_arr
        assert p.n == whole[p.month].new_arr
        assert p.k == whole[p.month].churned_arr


def test_quantiles_rank_error_within_one_percent(spark, sf_dir):
    mv = r.arr_movements(spark, sf_dir).filter("month = date'2025-12-01' and cur_arr > 0")
    values = sorted(float(x.cur_arr) for x in mv.collect())
    got = r.arr_distribution_quantiles(spark, sf_dir).collect()[0]
    n = len(values)
    assert got.n == n
    for qv, v in [(0.25, got.p25), (0.5, got.p50), (0.75, got.p75), (0.9, got.p90)]:
        assert v in values
        ranks = [i + 1 for i, x in enumerate(values) if x == v]
        assert min(abs(rk - qv * n) for rk in ranks) <= max(1.0, 0.01 * n)


def test_active_customer_sketch_within_five_percent(spark, sf_dir, duck):
    from tallyloom.operators import subscriptions as subs
    from tallyloom.sources.tables import Tables

    t = Tables(spark, sf_dir)
    exact = dict(duck.execute(q.ACTIVE_CUSTOMERS_BY_MONTH_EXACT).fetchall())
    # 2 ** 10 entries: an error of 3% where the sketch is full, none where it is not
    sketch = subs.approx_active_customers_by_month(
        t.erp_transactions, t.erp_transaction_lines, t.billing_customers, log_entries=10
    ).collect()
    assert {r.month for r in sketch} == set(exact)
    for r in sketch:
        assert abs(r.approx_customers - exact[r.month]) <= 0.05 * exact[r.month], r
