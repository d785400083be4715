"""Whole runs: read the extracts, compute a report family once, write it with a manifest.

Each job materializes the intermediate its outputs share (the ARR movements,
the classified GL, current deals, the trial balance) once as a checkpoint in
the session's checkpoint folder, derives every output from it, and writes all
outputs with a manifest of row counts.  A rerun for the same period replaces
them.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.functions.dates import add_months_py, as_month
from tallyloom.operators import closing, deal_checks
from tallyloom.operators import deals as deal_ops
from tallyloom.operators import ledger as led
from tallyloom.operators import planning as plan
from tallyloom.operators import quality as qa
from tallyloom.operators import subscriptions as subs
from tallyloom.plans.calendar import AS_OF, CLOSE_MONTH, MARGIN, QUOTA
from tallyloom.session import configure, work_dir
from tallyloom.sinks import read_output, write_tables
from tallyloom.sources import crm
from tallyloom.sources.pages import read_crm_pages
from tallyloom.sources.tables import DEAL_PROPERTIES, Tables

log = logging.getLogger(__name__)


def _out(spark: SparkSession, job: str, out_dir: str | None, *parts: str) -> str:
    base = out_dir or f"{work_dir(spark)}/outputs/{job}"
    return "/".join([base.rstrip("/"), *parts])


def _keep(df: DataFrame) -> DataFrame:
    """Materialize a shared intermediate in the checkpoint folder (survives executor loss)."""
    work_dir(df.sparkSession)
    return df.checkpoint(eager=True)


# ---------------------------------------------------------------- subscription metrics


def subscription_outputs(spark: SparkSession, tables_dir: str, period: str, margin: float) -> tuple[dict, object]:
    from tallyloom.plans.deal_reports import sales_velocity
    from tallyloom.plans.subscription_reports import Book, summary_rows

    book = Book(spark, tables_dir, period, materialize=True)
    t = book.t
    revenue = subs.revenue_by_customer_month(t.erp_transactions, t.erp_transaction_lines, t.billing_customers, None, book.end)
    tables = {
        "arr_movements": book.movements(),
        "arr_waterfall": book.waterfall(),
        "cohort_retention": subs.cohort_retention(revenue, book.first_invoices(), book.last),
        "saas_summary": summary_rows(book, sales_velocity(spark, tables_dir), margin),
    }
    return tables, book


def saas_metrics_job(
    spark: SparkSession, tables_dir: str, period: str = "TTM", margin: float = MARGIN, out_dir: str | None = None
) -> DataFrame:
    """Subscription metrics for one period: bridge, movements, cohorts and headline metrics.

    Writes arr_movements (partitioned by month), arr_waterfall,
    cohort_retention and saas_summary under ``<out_dir>/<first>_<last month>``
    with a manifest, and returns the saas_summary rows as written.
    """
    configure(spark)
    tables, book = subscription_outputs(spark, tables_dir, period, margin)
    dest = _out(spark, "saas_metrics", out_dir, f"{book.start:%Y-%m}_{book.last:%Y-%m}")
    write_tables(spark, tables, dest, {"arr_movements": ["month"]})
    return read_output(spark, dest, "saas_summary")


def report_sink(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the ARR bridge, movements (by month), cohorts and summary; return the manifest."""
    from tallyloom.plans.calendar import REPORT_PERIOD

    configure(spark)
    tables, _ = subscription_outputs(spark, tables_dir, REPORT_PERIOD, MARGIN)
    return write_tables(spark, tables, _out(spark, "report_sink", out_dir), {"arr_movements": ["month"]})


# ---------------------------------------------------------------- sales report

DEAL_METRICS = [
    ("total_pipeline", "open_amount"),
    ("weighted_pipeline", "weighted_amount"),
    ("open_deal_count", "open_count"),
    ("coverage", "coverage"),
    ("quota", "quota"),
    ("win_rate", "win_rate"),
    ("avg_cycle_days", "avg_cycle_days"),
    ("avg_deal_size", "avg_deal_size"),
    ("velocity", "velocity"),
    ("commit", "commit"),
    ("best_case", "best_case"),
    ("pipeline_category", "pipeline_category"),
    ("closed_won_value", "closed_won_value"),
]


def deal_summary(current: DataFrame, quota: str) -> DataFrame:
    """Thirteen headline sales figures as (metric, value) rows."""
    cov = deal_ops.deal_coverage(current, quota).select("open_amount", "weighted_amount", "open_count", "coverage", "quota")
    vel = deal_ops.sales_velocity(current).select("win_rate", "avg_cycle_days", "avg_deal_size", "velocity")
    fc = deal_ops.forecast_categories(current)
    parts = {**{c: cov for c in cov.columns}, **{c: vel for c in vel.columns}, **{c: fc for c in fc.columns}}
    rows = None
    for metric, col in DEAL_METRICS:
        one = parts[col].select(F.lit(metric).alias("metric"), F.col(col).cast("double").alias("value"))
        rows = one if rows is None else rows.unionByName(one)
    return rows


def deal_report_job(
    spark: SparkSession,
    tables_dir: str,
    quota: str = QUOTA,
    as_of: dt.datetime = AS_OF,
    out_dir: str | None = None,
) -> DataFrame:
    """Sales report: summary figures, stage funnel, aging with stale flags and rep table."""
    configure(spark)
    t = Tables(spark, tables_dir)
    current = _keep(deal_ops.current_deals(t.crm_deals))
    stages, owners = crm.deal_stage_dim(t.crm_pipelines), crm.owner_dim(t.crm_owners)
    aging = deal_ops.deal_aging(current, stages, owners, as_of)
    stale = deal_ops.stale_flags(aging).drop("pipeline_id")
    dest = _out(spark, "deal_report", out_dir)
    write_tables(
        spark,
        {
            "deal_summary": deal_summary(current, quota),
            "stage_funnel": deal_ops.stage_funnel(current, stages),
            "deal_aging": stale,
            "rep_performance": deal_ops.rep_performance(current, owners),
        },
        dest,
    )
    return read_output(spark, dest, "deal_summary")


# ---------------------------------------------------------------- statements

CASH_LINES = ["operating", "investing", "financing", "unmapped", "net_change"]


def statement_rows(income: DataFrame, balance: DataFrame, cash: DataFrame) -> DataFrame:
    """Income, balance and cash lines in one long table (statement, section, line_item, month, amount)."""
    inc = income.select(F.lit("income").alias("statement"), "section", "line_item", "month", "amount")
    bal = balance.select(F.lit("balance").alias("statement"), "section", "line_item", "month", F.col("balance").alias("amount"))
    cf = cash.select("month", *CASH_LINES).unpivot(["month"], CASH_LINES, "line_item", "amount").select(
        F.lit("cash").alias("statement"), F.lit("Cash Flow").alias("section"), "line_item", "month",
        F.col("amount").cast("decimal(38,2)").alias("amount"),
    )
    return inc.unionByName(bal).unionByName(cf)


def financial_statements_job(
    spark: SparkSession,
    tables_dir: str,
    start: str = "2025-01",
    end: str = "2025-12",
    out_dir: str | None = None,
) -> DataFrame:
    """Statements for a month range: income, balance sheet, cash flow and their companions.

    Accounts are classified first; the ledger is aggregated once to
    account-period sums, checkpointed, and every statement is derived from
    that.  Writes the three statements, subtotals, profit ladder, driver
    forecast and unmapped accounts with a manifest; logs the unmapped count.
    """
    configure(spark)
    first, last = as_month(start), as_month(end)
    stop = add_months_py(last, 1)
    t = Tables(spark, tables_dir)
    classes = led.account_classify(t.ledger_accounts, led.statement_rules(spark))
    gl = _keep(led.gl_by_account_period(t.ledger_lines, t.erp_transactions, t.ledger_accounts, t.posting_periods, True))
    cgl = led.classified_gl(gl, classes)
    income = led.income_statement(cgl, first, stop)
    balance = led.balance_sheet(cgl, first, stop)
    cash = led.cash_flow(cgl, first, stop)
    base = led.profit_ladder(cgl, last, stop).select("month", "revenue")
    unmapped = led.unmapped_accounts(gl, classes)
    dest = _out(spark, "financial_statements", out_dir, f"{first:%Y-%m}_{last:%Y-%m}")
    manifest = write_tables(
        spark,
        {
            "income_statement": income,
            "balance_sheet": balance,
            "cash_flow": cash,
            "statement_subtotals": led.statement_subtotals(income),
            "profit_ladder": led.profit_ladder(cgl, first, stop),
            "driver_forecast": plan.driver_forecast(base),
            "unmapped_accounts": unmapped,
        },
        dest,
    )
    n_unmapped = manifest.filter(F.col("table_name") == "unmapped_accounts").first()["row_count"]
    if n_unmapped:
        log.warning("%d accounts with activity match no statement rule; see %s/unmapped_accounts", n_unmapped, dest)
    return statement_rows(read_output(spark, dest, "income_statement"), read_output(spark, dest, "balance_sheet"),
                          read_output(spark, dest, "cash_flow"))


# ---------------------------------------------------------------- month-end close

CLOSE_PHASES = ("pre-close", "close", "post-close", "reforecast", "all")


def month_close_job(
    spark: SparkSession,
    tables_dir: str,
    month: str | dt.date = CLOSE_MONTH,
    phase: str = "all",
    out_dir: str | None = None,
) -> DataFrame:
    """Month-end close by phase; returns the flagged variances for 'post-close' and 'all'.

    The ledger is aggregated and classified once (checkpointed) and shared by
    every output, as is the trial balance, which every phase writes;
    'post-close' and 'all' add budget variance, materiality flags and the
    finance flash; 'reforecast' and 'all' add the reforecast of the year, with
    actuals through its last closed month.
    """
    from tallyloom.plans.ledger_reports import Ledger, finance_flash, reforecast

    if phase not in CLOSE_PHASES:
        raise ValueError(f"phase must be one of {CLOSE_PHASES}")
    configure(spark)
    m = as_month(month)
    lg = Ledger(spark, tables_dir, str(m.year), materialize=True)
    tb = _keep(led.trial_balance(lg.cgl(), m))
    outputs: dict[str, DataFrame] = {"trial_balance": tb}
    flagged = None
    if phase in ("post-close", "all"):
        variance = plan.budget_variance(tb, plan.budget_for_month(lg.t.budget_lines, m), lg.t.ledger_accounts)
        flagged = plan.material_variances(variance)
        outputs.update({"budget_variance": variance, "material_variances": flagged, "finance_flash": finance_flash(spark, tables_dir, m, ledger=lg)})
    if phase in ("reforecast", "all"):
        outputs["reforecast"] = reforecast(spark, tables_dir, m.year, ledger=lg)
    dest = _out(spark, "month_close", out_dir, f"{m:%Y-%m}", phase)
    write_tables(spark, outputs, dest)
    if flagged is None:
        empty = plan.material_variances(plan.budget_variance(tb, plan.budget_for_month(lg.t.budget_lines, m), lg.t.ledger_accounts))
        return spark.createDataFrame([], empty.schema)
    return read_output(spark, dest, "material_variances")


def close_tracker_job(
    spark: SparkSession, tables_dir: str, as_of: dt.datetime | None = None, out_dir: str | None = None
) -> DataFrame:
    """Close tracking of every entity and month: checklist, open items, timeline; returns the summary with days to lock."""
    from tallyloom.plans.ledger_reports import CloseLog

    close = CloseLog(spark, tables_dir, as_of)
    checklist = _keep(close.status)
    dest = _out(spark, "close_tracker", out_dir)
    write_tables(
        spark,
        {
            "checklist": checklist,
            "open_items": closing.open_items(checklist, plan.latest_task_updates(close.log, close.as_of)),
            "timeline": closing.task_timeline(checklist, close.log),
            "close_summary": closing.close_summary(checklist),
        },
        dest,
    )
    return read_output(spark, dest, "close_summary")


# ---------------------------------------------------------------- CRM deal checks


def crm_deal_validation_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Check every pulled deal row; write clean rows and quarantined ones; returns the problems found.

    Both tables hold the rows as pulled.  A row that is in neither of them, or twice
    in them, is an error.
    """
    configure(spark)
    t = Tables(spark, tables_dir)
    known = {
        "dealstage": t.crm_pipelines.select(F.explode("stages.id")),
        "pipeline": t.crm_pipelines.select("pipeline_id"),
        "hubspot_owner_id": t.crm_owners.select("id"),
    }
    checked = _keep(deal_checks.check_deals(t.crm_deals, t.crm_properties, known))
    clean = F.size("problems") == 0
    dest = _out(spark, "crm_deal_validation", out_dir)
    write_tables(
        spark,
        {
            "clean_deals": checked.filter(clean).drop("problems"),
            "quarantine": checked.filter(~clean).drop("problems"),
            "problems": checked.select("id", "fetched_at", F.inline("problems")),
        },
        dest,
    )
    written = read_output(spark, dest, "clean_deals").unionByName(read_output(spark, dest, "quarantine"))
    keys = t.crm_deals.select("id", "fetched_at").distinct().withColumn("n", F.lit(-1))
    both = keys.unionByName(written.select("id", "fetched_at", F.lit(1).alias("n")))
    off = both.groupBy("id", "fetched_at").agg(F.sum("n").alias("n")).filter(F.col("n") != 0).count()
    if off:
        raise RuntimeError(f"{off} deal rows are missing from {dest} or in it more than once")
    return read_output(spark, dest, "problems")


# ---------------------------------------------------------------- discovery


def erp_discovery_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """ERP discovery: chart of accounts, dimensions and their hierarchy; returns the transaction profile."""
    from tallyloom.plans.quality_reports import dimension_hierarchy

    configure(spark)
    t = Tables(spark, tables_dir)
    dest = _out(spark, "erp_discovery", out_dir)
    write_tables(
        spark,
        {
            "chart_of_accounts": qa.chart_of_accounts(t.ledger_accounts),
            "dimension_catalog": qa.dimension_catalog(t.org_units),
            "dimension_hierarchy": dimension_hierarchy(spark, tables_dir),
            "transaction_type_profile": qa.transaction_type_profile(t.erp_transactions),
        },
        dest,
    )
    return read_output(spark, dest, "transaction_type_profile")


#: Properties extracted for each CRM object unless others are asked for.
CRM_OBJECTS = {
    "companies": ["name", "domain", "industry", "numberofemployees", "annualrevenue", "createdate", "hs_lastmodifieddate"],
    "contacts": ["firstname", "lastname", "email", "company", "lifecyclestage", "createdate", "hs_lastmodifieddate"],
    "deals": [
        "dealname", "amount", "dealstage", "pipeline", "closedate", "createdate", "hs_lastmodifieddate", "hubspot_owner_id",
        "hs_deal_stage_probability",
    ],
}


def crm_extract_job(
    spark: SparkSession, pages_dir: str, objects: dict[str, list[str]] | None = None, out_dir: str | None = None
) -> DataFrame:
    """Turn landed CRM pages into one table per object; returns the first, by default companies.

    ``pages_dir`` has a folder of pages for each object.  ``objects`` names them and
    the properties to take, each a text column beside the id, null where a record
    lacks it.
    """
    configure(spark)
    objects = objects or CRM_OBJECTS
    dest = _out(spark, "crm_extract", out_dir)
    pages = {name: f"{pages_dir.rstrip('/')}/{name}" for name in objects}
    write_tables(spark, {name: read_crm_pages(spark, pages[name], taken).drop("fetched_at") for name, taken in objects.items()}, dest)
    return read_output(spark, dest, next(iter(objects)))


def crm_discovery_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """CRM discovery: owners, record counts and field completeness; returns the pipeline stages."""
    configure(spark)
    t = Tables(spark, tables_dir)
    current = deal_ops.latest_deal_rows(t.crm_deals)
    dest = _out(spark, "crm_discovery", out_dir)
    write_tables(
        spark,
        {
            "deal_stage_dim": crm.deal_stage_dim(t.crm_pipelines),
            "owner_dim": crm.owner_dim(t.crm_owners),
            "record_counts": qa.record_counts({n: getattr(t, n) for n in ["crm_deals", "crm_deal_history", "crm_pipelines", "crm_owners"]}),
            "field_completeness": qa.field_completeness(current, DEAL_PROPERTIES),
        },
        dest,
    )
    return read_output(spark, dest, "deal_stage_dim")
