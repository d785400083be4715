"""Whole jobs: returned rows against reference SQL, written tables against the reports, reruns replace."""

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F
from tallyloom.plans import deal_reports, deal_sql, jobs, jobs_sql, ledger_reports, subscription_reports
from tallyloom.sinks import read_output, write_tables
from tests.oracle import assert_same, rows_of_spark


def same_rows(a, b):
    ca, ra = rows_of_spark(a)
    cb, rb = rows_of_spark(b.select(*ca))
    key = lambda r: tuple((x is None, str(x)) for x in r)
    assert sorted(ra, key=key) == sorted(rb, key=key)


def test_saas_metrics_job(spark, sf_dir, duck, tmp_path):
    out = str(tmp_path / "saas")
    assert_same(jobs.saas_metrics_job(spark, sf_dir, out_dir=out), duck, jobs_sql.SAAS_METRICS_JOB)
    dest = f"{out}/2025-01_2025-12"
    same_rows(read_output(spark, dest, "arr_movements"), subscription_reports.arr_movements(spark, sf_dir))
    same_rows(read_output(spark, dest, "arr_waterfall"), subscription_reports.arr_waterfall(spark, sf_dir))
    same_rows(read_output(spark, dest, "cohort_retention"), subscription_reports.cohort_retention(spark, sf_dir))
    before = {r.table_name: r.row_count for r in read_output(spark, dest, "_manifest").collect()}
    jobs.saas_metrics_job(spark, sf_dir, out_dir=out)
    after = {r.table_name: r.row_count for r in read_output(spark, dest, "_manifest").collect()}
    assert before == after
    assert read_output(spark, dest, "arr_movements").count() == before["arr_movements"]


def test_report_sink(spark, sf_dir, duck, tmp_path):
    out = str(tmp_path / "sink")
    assert_same(jobs.report_sink(spark, sf_dir, out_dir=out), duck, jobs_sql.REPORT_SINK)
    assert_same(jobs.report_sink(spark, sf_dir, out_dir=out), duck, jobs_sql.REPORT_SINK)
    assert read_output(spark, out, "arr_movements").select("month").distinct().count() == 12


def test_deal_report_job(spark, sf_dir, duck, tmp_path):
    out = str(tmp_path / "deals")
    assert_same(jobs.deal_report_job(spark, sf_dir, out_dir=out), duck, jobs_sql.DEAL_REPORT_JOB)
    same_rows(read_output(spark, out, "stage_funnel"), deal_reports.stage_funnel(spark, sf_dir))
    same_rows(read_output(spark, out, "rep_performance"), deal_reports.rep_performance(spark, sf_dir))
    stale = deal_reports.stale_deals(spark, sf_dir)
    same_rows(read_output(spark, out, "deal_aging").select(*stale.columns), stale)


def test_financial_statements_job(spark, sf_dir, duck, tmp_path):
    out = str(tmp_path / "fs")
    assert_same(jobs.financial_statements_job(spark, sf_dir, out_dir=out), duck, jobs_sql.FINANCIAL_STATEMENTS_JOB)
    dest = f"{out}/2025-01_2025-12"
    same_rows(read_output(spark, dest, "profit_ladder"), ledger_reports.profit_ladder(spark, sf_dir))
    same_rows(read_output(spark, dest, "driver_forecast"), ledger_reports.driver_forecast(spark, sf_dir))
    same_rows(read_output(spark, dest, "unmapped_accounts"), ledger_reports.unmapped_accounts(spark, sf_dir))


@pytest.mark.parametrize("phase", ["pre-close", "all"])
def test_month_close_job(spark, sf_dir, duck, tmp_path, phase):
    out = str(tmp_path / "close")
    got = jobs.month_close_job(spark, sf_dir, phase=phase, out_dir=out)
    names = {r.table_name for r in read_output(spark, f"{out}/2025-12/{phase}", "_manifest").collect()}
    if phase == "all":
        assert_same(got, duck, jobs_sql.MONTH_CLOSE_JOB)
        assert names == {"trial_balance", "budget_variance", "material_variances", "finance_flash", "reforecast"}
    else:
        assert got.count() == 0
        assert names == {"trial_balance"}


def test_crm_extract_job(spark, tmp_path):
    # Made-up pages of two objects.
    page = '{"fetchedAt":"2026-01-12T06:00:00.000Z","results":[%s]}'
    record = '{"id":"%s","properties":{%s}}'
    for name, records in {
        "companies": [record % (1, '"name":"Ä & Co","industry":"retail","extra":"x"'), record % (2, "")],
        "contacts": [record % (9, '"email":"a@b.example"')],
    }.items():
        (tmp_path / "pages" / name).mkdir(parents=True)
        (tmp_path / "pages" / name / "0.json").write_text("\n".join(page % r for r in records), encoding="utf-8")
    objects = {"companies": ["name", "industry"], "contacts": ["email"], "deals": ["amount"]}
    out = str(tmp_path / "out")
    for _ in range(2):
        got = jobs.crm_extract_job(spark, str(tmp_path / "pages"), objects, out)
        assert sorted(map(tuple, got.collect())) == [("1", "Ä & Co", "retail"), ("2", None, None)]
    assert {tuple(r) for r in read_output(spark, out, "_manifest").collect()} == {("companies", 2), ("contacts", 1), ("deals", 0)}


def test_close_tracker_job(spark, sf_dir, tmp_path):
    out = str(tmp_path / "tracker")
    jobs.close_tracker_job(spark, sf_dir, out_dir=out)
    summary = jobs.close_tracker_job(spark, sf_dir, out_dir=out).collect()  # a rerun replaces
    checklist = read_output(spark, out, "checklist")
    assert all(r.red + r.amber + r.green == 19 for r in summary) and checklist.count() == 19 * len(summary)
    done = checklist.filter(F.col("state") == "complete").count()
    assert sum(r.complete for r in summary) == done
    assert read_output(spark, out, "open_items").count() == checklist.count() - done
    assert read_output(spark, out, "timeline").count() == checklist.count()


def test_crm_deal_validation_job(spark, sf_dir, duck, tmp_path):
    out = str(tmp_path / "checks")
    assert_same(jobs.crm_deal_validation_job(spark, sf_dir, out_dir=out), duck, deal_sql.DEAL_PROBLEMS)
    written = read_output(spark, out, "clean_deals").unionByName(read_output(spark, out, "quarantine"))
    assert_same(written, duck, "SELECT DISTINCT * FROM crm_deals")
    bad = read_output(spark, out, "problems").select("id", "fetched_at").distinct()
    same_rows(read_output(spark, out, "quarantine").select("id", "fetched_at"), bad)


def test_discovery_jobs(spark, sf_dir, duck, tmp_path):
    assert_same(jobs.erp_discovery_job(spark, sf_dir, out_dir=str(tmp_path / "erp")), duck, jobs_sql.ERP_DISCOVERY_JOB)
    assert_same(jobs.crm_discovery_job(spark, sf_dir, out_dir=str(tmp_path / "crm")), duck, jobs_sql.CRM_DISCOVERY_JOB)


def test_sink_writes_csv(spark, sf_dir, tmp_path):
    wf = subscription_reports.arr_waterfall(spark, sf_dir)
    manifest = write_tables(spark, {"arr_waterfall": wf}, str(tmp_path / "csv"), fmt="csv").collect()
    assert [(r.table_name, r.row_count) for r in manifest] == [("arr_waterfall", 12)]
    back = spark.read.option("header", "true").csv(str(tmp_path / "csv" / "arr_waterfall"))
    assert back.count() == 12 and "ending_arr" in back.columns


def test_stopped_run_leaves_the_previous_one(spark, tmp_path):
    out = str(tmp_path)
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        read_output(spark, out, "a")
    write_tables(spark, {"a": spark.range(3), "b": spark.range(4)}, out)
    broken = spark.range(5).select(F.raise_error(F.lit("stopped")).cast("long").alias("id"))
    with pytest.raises(Exception, match="stopped"):
        write_tables(spark, {"a": spark.range(9), "b": broken}, out)
    assert read_output(spark, out, "a").count() == 3
    assert {tuple(r) for r in read_output(spark, out, "_manifest").collect()} == {("a", 3), ("b", 4)}


def test_partitioned_write_makes_few_files(spark, tmp_path):
    rows = spark.range(0, 4000, 1, 40).withColumn("month", F.col("id") % 5)
    write_tables(spark, {"a": rows}, str(tmp_path), {"a": ["month"]})
    written = read_output(spark, str(tmp_path), "a")
    assert written.count() == 4000 and len(written.inputFiles()) == 5
