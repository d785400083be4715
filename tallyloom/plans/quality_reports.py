"""Discovery listings and data-quality reports over the raw extracts.

Each function takes (spark, tables_dir) and returns the report as a DataFrame.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.functions.periods import parse_period
from tallyloom.operators import deals
from tallyloom.operators import hierarchy
from tallyloom.operators import quality as qa
from tallyloom.operators import subscriptions as subs
from tallyloom.plans.calendar import AS_OF_DATE, CLOSE_MONTH, REPORT_PERIOD
from tallyloom.session import configure
from tallyloom.sources import crm
from tallyloom.sources.tables import DEAL_PROPERTIES, SCHEMAS, Tables

CRM_TABLES = ["crm_deals", "crm_deal_history", "crm_pipelines", "crm_owners"]


def _tables(spark: SparkSession, tables_dir: str) -> Tables:
    configure(spark)
    return Tables(spark, tables_dir)


def chart_of_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The chart of accounts by number."""
    return qa.chart_of_accounts(_tables(spark, tables_dir).ledger_accounts)


def dimension_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Departments, classes, subsidiaries and locations in one listing."""
    return qa.dimension_catalog(_tables(spark, tables_dir).org_units)


def dimension_hierarchy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Root, depth and path ('>'-joined ids from the root) of every organisational unit."""
    units = _tables(spark, tables_dir).org_units
    resolved = hierarchy.resolve_parents(units, "unit_id", "parent_id")
    return resolved.join(units.select(F.col("unit_id").alias("id"), "kind"), "id").select(
        F.col("id").alias("unit_id"),
        "kind",
        "root_id",
        "depth",
        F.array_join(F.transform("path", lambda x: x.cast("string")), ">").alias("path"),
        "parent_missing",
    )


def transaction_type_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count and date range per ERP transaction type."""
    return qa.transaction_type_profile(_tables(spark, tables_dir).erp_transactions)


#: Extracts of business records, as opposed to logs and metadata.
RECORDS = [name for name in SCHEMAS if name not in ("close_task_log", "crm_properties")]


def record_counts(spark: SparkSession, tables_dir: str, names: list[str] | None = None) -> DataFrame:
    """Rows, distinct rows and distinct ids of every extract of business records."""
    t = _tables(spark, tables_dir)
    return qa.record_counts({n: getattr(t, n) for n in (names or RECORDS)})


def field_completeness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Populated and empty counts of every CRM deal property over current deals."""
    current = deals.latest_deal_rows(_tables(spark, tables_dir).crm_deals)
    return qa.field_completeness(current, DEAL_PROPERTIES)


def property_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Metadata of every property of CRM deals, contacts and companies, with its option labels."""
    return qa.property_catalog(_tables(spark, tables_dir).crm_properties)


def cross_system_reconciliation(
    spark: SparkSession, tables_dir: str, period: str = REPORT_PERIOD, threshold: float = 0.10
) -> DataFrame:
    """ERP invoiced revenue against CRM won amounts per customer for the period."""
    t = _tables(spark, tables_dir)
    start, end = parse_period(period, AS_OF_DATE)
    erp = (
        subs.revenue_by_customer_month(t.erp_transactions, t.erp_transaction_lines, t.billing_customers, start, end)
        .groupBy("customer_id")
        .agg(F.sum("revenue").alias("amount"))
    )
    won = deals.current_deals(t.crm_deals).filter(
        F.col("is_won")
        & F.col("erp_customer_id").isNotNull()
        & (F.to_date("closed_at") >= F.lit(start))
        & (F.to_date("closed_at") < F.lit(end))
    )
    crm_side = won.groupBy(F.col("erp_customer_id").alias("customer_id")).agg(F.sum("amount").alias("amount"))
    return qa.cross_system_reconciliation(erp, crm_side, threshold)


def control_totals(spark: SparkSession, tables_dir: str, month: dt.date = CLOSE_MONTH) -> DataFrame:
    """Output totals tied back to their sources: invoice lines, ARR and the ledger."""
    from tallyloom.plans.subscription_reports import Book

    t = _tables(spark, tables_dir)
    known = t.billing_customers.select(F.col("customer_id").alias("entity_id"))
    billed = subs.invoice_lines(t.erp_transactions, t.erp_transaction_lines).join(known, "entity_id", "left_semi")
    expected_lines = billed.agg(F.coalesce(F.sum("amount"), F.lit(0)).alias("v"))
    revenue = subs.revenue_by_customer_month(t.erp_transactions, t.erp_transaction_lines, t.billing_customers)
    actual_revenue = revenue.agg(F.coalesce(F.sum("revenue"), F.lit(0)).alias("v"))
    expected_arr = revenue.filter(F.col("month") == F.lit(month)).agg(
        F.coalesce(F.sum(F.col("revenue") * 12), F.lit(0)).alias("v")
    )
    book = Book(spark, tables_dir, f"{month.year}")
    actual_arr = book.waterfall().filter(F.col("month") == F.lit(month)).select(F.col("ending_arr").alias("v"))
    ledger_net = t.ledger_lines.dropDuplicates(["txn_id", "line_id"]).agg(F.coalesce(F.sum("amount"), F.lit(0)).alias("v"))
    zero = spark.createDataFrame([(0,)], "v int")
    return qa.control_rows(
        [
            ("invoice_lines_to_revenue", expected_lines, actual_revenue),
            ("revenue_to_arr", expected_arr, actual_arr),
            ("ledger_net", zero, ledger_net),
        ]
    )


def unbalanced_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transactions that are out of balance or lack a header or lines."""
    t = _tables(spark, tables_dir)
    return qa.unbalanced_transactions(t.erp_transactions, t.ledger_lines)


def invoice_ledger_tieout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Invoices whose total, detail lines and receivable posting disagree."""
    t = _tables(spark, tables_dir)
    return qa.invoice_ledger_tieout(t.erp_transactions, t.erp_transaction_lines, t.ledger_lines, t.ledger_accounts)


def duplicate_row_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact repeated rows per raw extract and month."""
    t = _tables(spark, tables_dir)
    return qa.duplicate_row_report(t.erp_transactions, t.erp_transaction_lines, t.ledger_lines, t.crm_deals)
