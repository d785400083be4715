"""Subscription-metric reports over the billing extracts.

Each function takes (spark, tables_dir) and returns the report as a DataFrame.
Windows are period texts (see ``tallyloom.functions.periods``); history before
a window always counts, so a window's first month opens at the true ARR.
"""

from __future__ import annotations

import copy
import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.functions.dates import add_months_py, month_start
from tallyloom.functions.periods import parse_period
from tallyloom.operators import ledger as led
from tallyloom.operators import subscriptions as subs
from tallyloom.plans.calendar import AS_OF_DATE, MARGIN, PRIOR_PERIOD, REPORT_PERIOD
from tallyloom.session import configure, work_dir
from tallyloom.sources.tables import Tables
from tallyloom.functions.text import strip_ws


class Book:
    """The subscription book of one window, built lazily from the extracts."""

    def __init__(
        self,
        spark: SparkSession,
        tables_dir: str,
        period: str = REPORT_PERIOD,
        by: list[str] | None = None,
        materialize: bool = False,
    ):
        configure(spark)
        self.t = Tables(spark, tables_dir)
        self.start, self.end = parse_period(period, AS_OF_DATE)
        self.last = add_months_py(self.end, -1)
        self.by = by or []
        self.materialize = materialize
        self._memo: dict[str, DataFrame] = {}

    def _keep(self, name: str, build) -> DataFrame:
        """Build a part once per book; with ``materialize``, checkpoint it to cut the lineage."""
        if name not in self._memo:
            df = build()
            if self.materialize:
                work_dir(df.sparkSession)
                df = df.checkpoint(eager=True)
            self._memo[name] = df
        return self._memo[name]

    def revenue(self, since: dt.date | None = None) -> DataFrame:
        """Revenue per customer-month from ``since`` (default: the month before the window)."""
        since = add_months_py(self.start, -1) if since is None else since
        return subs.revenue_by_customer_month(
            self.t.erp_transactions, self.t.erp_transaction_lines, self.t.billing_customers, since, self.end, self.by
        )

    def first_invoices(self) -> DataFrame:
        return subs.first_invoice_date(self.t.erp_transactions)

    def movements(self) -> DataFrame:
        return self._keep(
            "movements", lambda: subs.arr_movements(self.revenue(), self.first_invoices(), self.start, self.end, self.by)
        )

    def waterfall(self) -> DataFrame:
        return self._keep("waterfall", lambda: subs.arr_waterfall(self.movements(), self.start, self.end, self.by))

    def bridge_totals(self) -> DataFrame:
        return subs.arr_bridge_totals(self.waterfall(), self.start, self.by)

    def monthly_spend(self) -> DataFrame:
        t = self.t
        spent = lambda: subs.spend_lines(t.erp_transactions, t.erp_transaction_lines, t.org_units, self.start, self.end)
        return self._keep("monthly_spend", lambda: spent().groupBy(month_start("trandate").alias("month")).agg(F.sum("amount").alias("amount")))

    def window(self, start: dt.date, end: dt.date) -> "Book":
        """The book of months within this one, from the same movements and monthly spend."""
        part = copy.copy(self)
        part.start, part.end, part.last = start, end, add_months_py(end, -1)
        inside = (F.col("month") >= F.lit(start)) & (F.col("month") < F.lit(end))
        spend = subs.total_spend(self.monthly_spend().filter(inside), start, end)
        part._memo = {"movements": self.movements().filter(inside), "spend": spend}
        return part

    def spend(self) -> DataFrame:
        t = self.t
        return self._keep(
            "spend", lambda: subs.sm_spend(t.erp_transactions, t.erp_transaction_lines, t.org_units, self.start, self.end)
        )


def revenue_by_customer_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Invoiced revenue per customer and calendar month over all history."""
    configure(spark)
    t = Tables(spark, tables_dir)
    return subs.revenue_by_customer_month(t.erp_transactions, t.erp_transaction_lines, t.billing_customers)


def first_invoice_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Earliest invoice date and month per customer: the sign-up date for cohorts."""
    configure(spark)
    return subs.first_invoice_date(Tables(spark, tables_dir).erp_transactions)


def sm_spend(spark: SparkSession, tables_dir: str, period: str = REPORT_PERIOD) -> DataFrame:
    """Sales and marketing spend of the window."""
    return Book(spark, tables_dir, period).spend()


def arr_movements(spark: SparkSession, tables_dir: str, period: str = REPORT_PERIOD) -> DataFrame:
    """Per customer and month: ARR before and after, split into new, expansion, contraction, churn."""
    return Book(spark, tables_dir, period).movements()


def arr_waterfall(spark: SparkSession, tables_dir: str, period: str = REPORT_PERIOD) -> DataFrame:
    """Monthly ARR bridge of the window."""
    return Book(spark, tables_dir, period).waterfall()


def receivables_aging(spark: SparkSession, tables_dir: str, as_of: dt.date = AS_OF_DATE) -> DataFrame:
    """Open invoices by age per customer, for collections."""
    configure(spark)
    t = Tables(spark, tables_dir)
    return subs.receivables_aging(t.erp_transactions, t.erp_transaction_lines, t.billing_customers, as_of)


def recurring_arr_bridge(spark: SparkSession, tables_dir: str, period: str = "2023-01:2025-12") -> DataFrame:
    """Monthly ARR bridge of subscription fees alone, beside the ARR of all invoice lines."""
    book = Book(spark, tables_dir, period)
    t = book.t
    fees = subs.recurring_accounts(led.account_classify(t.ledger_accounts, led.statement_rules(spark)))
    since = add_months_py(book.start, -1)
    revenue = subs.recurring_revenue(
        t.erp_transactions, t.erp_transaction_lines, t.billing_customers, fees, since, book.end
    )
    work_dir(spark)
    return subs.recurring_arr_bridge(revenue.checkpoint(), book.start, book.end)


def arr_waterfall_by_subsidiary(spark: SparkSession, tables_dir: str, period: str = REPORT_PERIOD) -> DataFrame:
    """Monthly ARR bridge per billing subsidiary, all subsidiaries in one job."""
    return Book(spark, tables_dir, period, by=["subsidiary_id"]).waterfall()


def arr_waterfall_by_segment(spark: SparkSession, tables_dir: str, period: str = REPORT_PERIOD) -> DataFrame:
    """Monthly ARR bridge per customer industry (trimmed, lower-cased; none is its own segment), in one job."""
    book = Book(spark, tables_dir, period)
    t = book.t
    industry = F.when(F.length(strip_ws(F.col("industry"))) > 0, F.lower(strip_ws(F.col("industry"))))
    customers = t.billing_customers.withColumn("segment", industry)
    revenue = subs.revenue_by_customer_month(
        t.erp_transactions, t.erp_transaction_lines, customers, add_months_py(book.start, -1), book.end, ["segment"]
    )
    movements = subs.arr_movements(revenue, None, book.start, book.end, ["segment"])
    return subs.arr_waterfall(movements, book.start, book.end, ["segment"])


def arr_bridge_totals(spark: SparkSession, tables_dir: str, period: str = REPORT_PERIOD) -> DataFrame:
    """The window's bridge in one row, with each movement as a share of opening ARR."""
    return Book(spark, tables_dir, period).bridge_totals()


def arr_identity_check(spark: SparkSession, tables_dir: str, period: str = REPORT_PERIOD) -> DataFrame:
    """Per month: residual of the bridge identity and gross retention above one."""
    return subs.arr_identity_check(Book(spark, tables_dir, period).waterfall())


def retention(spark: SparkSession, tables_dir: str, period: str = REPORT_PERIOD) -> DataFrame:
    """Gross and net dollar retention of the window."""
    book = Book(spark, tables_dir, period)
    return subs.retention(book.waterfall(), book.start)


def magic_number(spark: SparkSession, tables_dir: str, period: str = REPORT_PERIOD) -> DataFrame:
    """Net new ARR per dollar of same-period sales and marketing spend."""
    book = Book(spark, tables_dir, period, materialize=True)
    return subs.magic_number(book.bridge_totals(), book.spend())


def unit_economics(spark: SparkSession, tables_dir: str, period: str = REPORT_PERIOD, margin: float = MARGIN) -> DataFrame:
    """Churn rate, LTV, CAC, LTV/CAC, ARPU and payback of the window."""
    book = Book(spark, tables_dir, period, materialize=True)
    return subs.unit_economics(book.waterfall(), book.movements(), book.spend(), book.start, book.end, margin)


def arpu_by_segment(spark: SparkSession, tables_dir: str, period: str = REPORT_PERIOD) -> DataFrame:
    """Active customers, ARR and ARPU at the window's last month by industry, ARR band and cohort."""
    book = Book(spark, tables_dir, period)
    return subs.arpu_by_segment(book.movements(), book.t.billing_customers, book.first_invoices(), book.last)


def cohort_retention(spark: SparkSession, tables_dir: str, period: str = REPORT_PERIOD) -> DataFrame:
    """Dollar and logo retention by sign-up quarter and customer age, up to the window's last month."""
    book = Book(spark, tables_dir, period)
    t = book.t
    work_dir(spark)
    # customer-month revenue feeds both the cohort bases and the retained figures: computed once
    revenue = subs.revenue_by_customer_month(
        t.erp_transactions, t.erp_transaction_lines, t.billing_customers, None, book.end
    ).checkpoint(eager=True)
    return subs.cohort_retention(revenue, book.first_invoices(), book.last)


def trailing_retention_by_month(spark: SparkSession, tables_dir: str, period: str = REPORT_PERIOD) -> DataFrame:
    """GRR and NRR over the twelve months ending at each month of the window."""
    book = Book(spark, tables_dir, period)
    first_start = add_months_py(book.start, -11)
    wide = Book(spark, tables_dir, f"{first_start:%Y-%m}:{book.last:%Y-%m}")
    return subs.trailing_retention(wide.waterfall(), book.start)


REPORTING_PERIODS = ["TTM", "2025-Q4", "2025-02", "2024-07:2025-06"]


def period_filter(spark: SparkSession, tables_dir: str, periods: list[str] | None = None, as_of: dt.date = AS_OF_DATE) -> DataFrame:
    """Every distinct transaction tagged with each reporting period that contains its date, in one pass."""
    from tallyloom.functions.periods import period_table

    configure(spark)
    t = Tables(spark, tables_dir)
    periods = periods or REPORTING_PERIODS
    windows = period_table(spark, periods, as_of)
    starts, ends = zip(*[parse_period(period, as_of) for period in periods])
    # the scan reads only dates that some period can hold
    dated = t.erp_transactions.filter((F.col("trandate") >= F.lit(min(starts))) & (F.col("trandate") < F.lit(max(ends))))
    txns = dated.select("txn_id", "trandate").dropDuplicates(["txn_id"])
    return subs.tag_periods(txns, windows, "trandate").select("period", "period_start", "period_end", "txn_id")


def approx_active_customers_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct invoiced customers per month over all history."""
    configure(spark)
    t = Tables(spark, tables_dir)
    return subs.approx_active_customers_by_month(t.erp_transactions, t.erp_transaction_lines, t.billing_customers)


def arr_distribution_quantiles(spark: SparkSession, tables_dir: str, period: str = REPORT_PERIOD) -> DataFrame:
    """Approximate quartiles and 90th percentile of active customers' ARR at the window's end."""
    book = Book(spark, tables_dir, period)
    return subs.arr_distribution_quantiles(book.movements(), book.last)


# ---------------------------------------------------------------- headline metrics

ERP_METRICS = ["ending_arr", "mrr", "new_arr", "expansion_arr", "grr", "nrr", "magic_number", "ltv_cac", "cac_payback"]
SALES_METRICS = ["win_rate", "avg_days_to_close", "avg_deal_size"]
LOWER_IS_BETTER = {"cac_payback"}


def erp_metrics(book: Book, margin: float = MARGIN) -> DataFrame:
    """The nine ERP headline metrics of a window as one row of doubles."""
    wf = book.waterfall()
    totals = subs.arr_bridge_totals(wf, book.start)
    ret = subs.retention(wf, book.start)
    mn = subs.magic_number(totals, book.spend())
    ue = subs.unit_economics(wf, book.movements(), book.spend(), book.start, book.end, margin)
    row = (
        totals.select("window_start", "ending_arr", "new_arr", "expansion_arr")
        .join(ret.select("window_start", "grr", "nrr"), "window_start")
        .join(mn.select("window_start", "magic_number"), "window_start")
        .join(ue.select("window_start", "ltv_cac", F.col("payback_months").alias("cac_payback")), "window_start")
    )
    return row.select(
        F.col("ending_arr").cast("double").alias("ending_arr"),
        (F.col("ending_arr").cast("double") / F.lit(12.0)).alias("mrr"),
        F.col("new_arr").cast("double").alias("new_arr"),
        F.col("expansion_arr").cast("double").alias("expansion_arr"),
        "grr",
        "nrr",
        "magic_number",
        "ltv_cac",
        "cac_payback",
    )


def _metric_rows(wide: DataFrame, names: list[str], value: str = "value") -> DataFrame:
    return wide.unpivot([], [F.col(n).cast("double").alias(n) for n in names], "metric", value)


def saas_summary(spark: SparkSession, tables_dir: str, period: str = REPORT_PERIOD, margin: float = MARGIN) -> DataFrame:
    """Twelve headline metrics: nine from the billing book and three from current CRM deals."""
    from tallyloom.plans import deal_reports

    return summary_rows(Book(spark, tables_dir, period, materialize=True), deal_reports.sales_velocity(spark, tables_dir), margin)


def summary_rows(book: Book, velocity: DataFrame, margin: float = MARGIN) -> DataFrame:
    """The twelve headline rows from a book and a one-row sales velocity."""
    erp = _metric_rows(erp_metrics(book, margin), ERP_METRICS)
    velocity = velocity.select(
        "win_rate", F.col("avg_cycle_days").alias("avg_days_to_close"), "avg_deal_size"
    )
    return erp.unionByName(_metric_rows(velocity, SALES_METRICS))


def period_comparison(
    spark: SparkSession, tables_dir: str, period: str = REPORT_PERIOD, prior: str = PRIOR_PERIOD, margin: float = MARGIN
) -> DataFrame:
    """The nine ERP metrics of a window against the prior window, with change and direction.

    One book from the first month of either window to the last month of either
    serves both, so the extracts are read once.
    """
    windows = [parse_period(p, AS_OF_DATE) for p in (period, prior)]
    first, last = min(s for s, _ in windows), add_months_py(max(e for _, e in windows), -1)
    book = Book(spark, tables_dir, f"{first:%Y-%m}:{last:%Y-%m}", materialize=True)
    cur, old = (
        _metric_rows(erp_metrics(book.window(*w), margin), ERP_METRICS, name)
        for w, name in zip(windows, ["current_value", "prior_value"])
    )
    change = F.col("current_value") - F.col("prior_value")
    better = F.when(F.col("metric").isin(list(LOWER_IS_BETTER)), -F.col("change")).otherwise(F.col("change"))
    return (
        cur.join(old, "metric")
        .withColumn("change", change)
        .withColumn(
            "direction",
            F.when(F.col("change") == 0, "unchanged").when(better > 0, "improved").otherwise("declined"),
        )
    )
