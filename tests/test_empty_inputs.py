"""Empty extracts give typed empty tables or zero figures, never errors."""

import pytest

from tallyloom.plans import deal_reports, jobs, ledger_reports, quality_reports, subscription_reports
from tallyloom.sources.tables import SCHEMAS


@pytest.fixture(scope="module")
def empty_dir(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("empty-extracts")
    for name, schema in SCHEMAS.items():
        spark.createDataFrame([], schema).write.parquet(str(folder / f"{name}.parquet"))
    return str(folder)


@pytest.mark.parametrize(
    "report",
    [
        subscription_reports.arr_movements, subscription_reports.cohort_retention, deal_reports.stage_funnel,
        deal_reports.deal_aging, ledger_reports.trial_balance, ledger_reports.income_statement,
        ledger_reports.post_close_changes, ledger_reports.flash_callouts, ledger_reports.vendor_spend,
        quality_reports.unbalanced_transactions, quality_reports.cross_system_reconciliation,
    ],
)
def test_empty_tables(spark, empty_dir, report):
    assert report(spark, empty_dir).count() == 0


def test_zero_figures(spark, empty_dir, tmp_path):
    wf = subscription_reports.arr_waterfall(spark, empty_dir).collect()
    assert len(wf) == 12 and all(r.ending_arr == 0 and r.beginning_arr == 0 for r in wf)
    ret = subscription_reports.retention(spark, empty_dir).first()
    assert (ret.grr, ret.nrr) == (0.0, 0.0)
    cov = deal_reports.deal_coverage(spark, empty_dir).first()
    assert cov.open_count == 0 and cov.open_amount == 0 and cov.coverage == 0.0
    vel = deal_reports.sales_velocity(spark, empty_dir).first()
    assert (vel.win_rate, vel.avg_cycle_days, vel.velocity) == (0.0, 0.0, 0.0)
    summary = jobs.saas_metrics_job(spark, empty_dir, out_dir=str(tmp_path / "saas")).collect()
    assert len(summary) == 12 and all(r.value == 0.0 for r in summary)
    assert jobs.close_tracker_job(spark, empty_dir, out_dir=str(tmp_path / "tracker")).count() == 0
    assert jobs.crm_deal_validation_job(spark, empty_dir, out_dir=str(tmp_path / "checks")).count() == 0
    ladder = ledger_reports.profit_ladder(spark, empty_dir).collect()
    assert len(ladder) == 12 and all(r.net_income == 0 for r in ladder)
    balance = ledger_reports.balance_check(spark, empty_dir).collect()
    assert len(balance) == 12 and all(r.balanced and r.assets == 0 for r in balance)
    assert all(r.ok and r.actual == 0 for r in quality_reports.control_totals(spark, empty_dir).collect())
