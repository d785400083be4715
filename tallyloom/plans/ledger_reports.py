"""Financial-statement and close reports over the ledger extracts.

Each function takes (spark, tables_dir) and returns the report as a DataFrame.
The ledger is aggregated once per report to account x period sums; accounts
are classified before they meet those sums.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.functions.dates import add_months_py
from tallyloom.functions.periods import parse_period
from tallyloom.operators import callouts, closing, hierarchy, spend
from tallyloom.operators import ledger as led
from tallyloom.operators import planning as plan
from tallyloom.operators import rollforward
from tallyloom.plans.calendar import AS_OF, AS_OF_DATE, CLOSE_MONTH, QUOTA, REPORT_PERIOD
from tallyloom.session import configure, work_dir
from tallyloom.sources.tables import Tables


class Ledger:
    """The classified general ledger of one extract folder."""

    def __init__(
        self,
        spark: SparkSession,
        tables_dir: str,
        period: str = REPORT_PERIOD,
        materialize: bool = False,
        movements: DataFrame | None = None,
    ):
        """``movements``, if stored before, serve all sums, so that the ledger's lines are not read again."""
        configure(spark)
        self.spark = spark
        self.t = Tables(spark, tables_dir)
        self.start, self.end = parse_period(period, AS_OF_DATE)
        self.materialize = materialize
        self.stored = movements
        self._memo: dict[str, DataFrame] = {}

    def _once(self, name: str, build) -> DataFrame:
        if name not in self._memo:
            self._memo[name] = build()
        return self._memo[name]

    def gl(self, with_counts: bool = False, start: dt.date | None = None, end: dt.date | None = None) -> DataFrame:
        """Account-period sums of periods starting in [start, end), by default of all history."""
        t, sums = self.t, None
        if self.stored is not None and not with_counts:
            amount = sum((F.col(c) for c in rollforward.COLUMNS), F.lit(0)).cast("decimal(38,2)")
            sums = self.stored.select("account_id", "period_id", amount.alias("amount"))
        return self._once(
            f"gl {with_counts} {start} {end}",
            lambda: led.gl_by_account_period(
                t.ledger_lines, t.erp_transactions, t.ledger_accounts, t.posting_periods, with_counts,
                start=start, end=end, sums=sums,
            ),
        )

    def movements(self) -> DataFrame:
        """Sums per account and period by kind of transaction, over all history."""
        t = self.t
        if self.stored is not None:
            return self.stored
        return rollforward.period_movements(t.ledger_lines, t.erp_transactions, t.posting_periods)

    def month(self, month: dt.date) -> DataFrame:
        """Account sums of one month; only its ledger lines are read."""
        return self.gl(start=month, end=add_months_py(month, 1))

    def rules(self) -> DataFrame:
        return self._once("rules", lambda: led.statement_rules(self.spark))

    def classes(self) -> DataFrame:
        return self._once("classes", lambda: led.account_classify(self.t.ledger_accounts, self.rules()))

    def cgl(self, start: dt.date | None = None) -> DataFrame:
        """The classified account-period sums, built once per ledger.

        They cover the periods from ``start`` (by default all history) to the end
        of the reporting period.  Sums of all history, once built, serve every
        later call.
        Its size is accounts x periods however many ledger lines there are.
        With ``materialize`` it is checkpointed, so reports and jobs with
        several outputs derive them all from this small table instead of
        rescanning the ledger per output.
        """

        def build() -> DataFrame:
            cgl = led.classified_gl(self.gl(start=start, end=self.end), self.classes())
            if self.materialize:
                work_dir(self.spark)
                cgl = cgl.checkpoint(eager=True)
            return cgl

        return self._memo.get("cgl None") or self._once(f"cgl {start}", build)


def gl_by_account_period(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ledger amounts per account and monthly posting period over all periods."""
    return Ledger(spark, tables_dir).gl()


def account_classify(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Statement, section and line item of every account."""
    return Ledger(spark, tables_dir).classes()


def unmapped_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accounts with activity that no statement rule matches."""
    lg = Ledger(spark, tables_dir)
    return led.unmapped_accounts(lg.gl(with_counts=True), lg.classes())


def income_statement(spark: SparkSession, tables_dir: str, period: str = REPORT_PERIOD) -> DataFrame:
    """Income statement lines by month, revenue shown positive."""
    lg = Ledger(spark, tables_dir, period, materialize=True)
    return led.income_statement(lg.cgl(lg.start), lg.start, lg.end)


def statement_subtotals(spark: SparkSession, tables_dir: str, period: str = REPORT_PERIOD) -> DataFrame:
    """Income statement section subtotals with year-to-date and window totals."""
    lg = Ledger(spark, tables_dir, period, materialize=True)
    return led.statement_subtotals(led.income_statement(lg.cgl(lg.start), lg.start, lg.end))


def profit_ladder(spark: SparkSession, tables_dir: str, period: str = REPORT_PERIOD) -> DataFrame:
    """Revenue to net income per month."""
    lg = Ledger(spark, tables_dir, period)
    return led.profit_ladder(lg.cgl(lg.start), lg.start, lg.end)


def ebitda_reconciliation(spark: SparkSession, tables_dir: str, period: str = REPORT_PERIOD) -> DataFrame:
    """Net income to EBITDA per month."""
    lg = Ledger(spark, tables_dir, period)
    return led.ebitda_reconciliation(lg.cgl(lg.start), lg.start, lg.end)


def balance_sheet(spark: SparkSession, tables_dir: str, period: str = REPORT_PERIOD) -> DataFrame:
    """Balance sheet lines per month: activity and closing balance."""
    lg = Ledger(spark, tables_dir, period, materialize=True)
    return led.balance_sheet(lg.cgl(), lg.start, lg.end)


def balance_check(spark: SparkSession, tables_dir: str, period: str = REPORT_PERIOD) -> DataFrame:
    """Assets against liabilities plus equity per month."""
    lg = Ledger(spark, tables_dir, period, materialize=True)
    return led.balance_check(lg.cgl(), lg.start, lg.end)


def cash_flow(spark: SparkSession, tables_dir: str, period: str = REPORT_PERIOD) -> DataFrame:
    """Indirect cash flow per month."""
    lg = Ledger(spark, tables_dir, period)
    return led.cash_flow(lg.cgl(lg.start), lg.start, lg.end)


def year_over_year(spark: SparkSession, tables_dir: str, period: str = REPORT_PERIOD) -> DataFrame:
    """Income statement lines against the same month a year earlier."""
    lg = Ledger(spark, tables_dir, period, materialize=True)
    return led.year_over_year(lg.cgl(add_months_py(lg.start, -12)), lg.start, lg.end)


def account_hierarchy_rollup(spark: SparkSession, tables_dir: str, month: dt.date = CLOSE_MONTH) -> DataFrame:
    """Closing balances rolled up the chart of accounts' parent chain."""
    lg = Ledger(spark, tables_dir)
    work_dir(spark)
    # one row per account: checkpointed so the ledger is scanned once for both uses below
    own = (
        lg.gl()
        .filter(F.col("period_start") <= F.lit(month))
        .groupBy(F.col("account_id").alias("id"))
        .agg(F.sum("amount").cast("decimal(38,2)").alias("own_balance"))
        .checkpoint(eager=True)
    )
    resolved = hierarchy.resolve_parents(lg.t.ledger_accounts, "account_id", "parent_id")
    rolled = hierarchy.rollup_over_paths(resolved, own, "own_balance")
    return (
        resolved.join(own, "id", "left")
        .join(rolled, "id")
        .select(
            F.col("id").alias("account_id"),
            F.col("root_id").alias("top_account_id"),
            "depth",
            F.coalesce(F.col("own_balance"), F.lit(0).cast("decimal(38,2)")).alias("own_balance"),
            F.col("rollup").cast("decimal(38,2)").alias("rollup_balance"),
        )
    )


# ---------------------------------------------------------------- close


def trial_balance(spark: SparkSession, tables_dir: str, month: dt.date = CLOSE_MONTH) -> DataFrame:
    """One month's net activity per account, nonzero accounts only."""
    return led.trial_balance(Ledger(spark, tables_dir).month(month), month)


def _variance(lg: Ledger, month: dt.date, tb: DataFrame | None = None) -> DataFrame:
    tb = led.trial_balance(lg.month(month), month) if tb is None else tb
    return plan.budget_variance(tb, plan.budget_for_month(lg.t.budget_lines, month), lg.t.ledger_accounts)


def budget_variance(spark: SparkSession, tables_dir: str, month: dt.date = CLOSE_MONTH) -> DataFrame:
    """Actual against original budget per account for the closing month."""
    return _variance(Ledger(spark, tables_dir), month)


def material_variances(spark: SparkSession, tables_dir: str, month: dt.date = CLOSE_MONTH) -> DataFrame:
    """Budget variances flagged material or significant, over or under."""
    return plan.material_variances(_variance(Ledger(spark, tables_dir), month))


def variance_commentary(
    spark: SparkSession, tables_dir: str, period: str = "2024-01:2025-12", movements: DataFrame | None = None
) -> DataFrame:
    """A written comment for every material or significant budget variance, for all months in one pass."""
    lg = Ledger(spark, tables_dir, period, movements=movements)
    actuals = lg.gl(start=lg.start, end=lg.end).select(
        F.col("period_start").alias("month"), "account_number", "account_name", F.col("amount").alias("balance")
    )
    actuals = actuals.filter(F.col("balance") != 0)
    budget = plan.budget_by_month(lg.t.budget_lines, lg.start, lg.end)
    return plan.variance_commentary(plan.budget_variance(actuals, budget, lg.t.ledger_accounts, by=["month"]))


def account_rollforward(spark: SparkSession, tables_dir: str, movements: DataFrame | None = None) -> DataFrame:
    """Opening, movements by kind of transaction and closing of every balance sheet account and month."""
    lg = Ledger(spark, tables_dir, movements=movements)
    return rollforward.account_rollforward(lg.movements(), lg.t.ledger_accounts, lg.t.posting_periods, lg.classes())


def variance_rollup(spark: SparkSession, tables_dir: str, month: dt.date = CLOSE_MONTH) -> DataFrame:
    """Budget variance by statement line, section and total."""
    lg = Ledger(spark, tables_dir)
    return plan.variance_rollup(_variance(lg, month), lg.rules())


def variance_by_department(spark: SparkSession, tables_dir: str, month: dt.date = CLOSE_MONTH) -> DataFrame:
    """Actual against original budget for the closing month per department and statement section."""
    lg = Ledger(spark, tables_dir)
    t = lg.t
    gl = led.gl_by_account_period(
        t.ledger_lines, t.erp_transactions, t.ledger_accounts, t.posting_periods, by=["department_id"],
        start=month, end=add_months_py(month, 1),
    )
    budget = t.budget_lines.filter((F.col("scenario") == "Original") & (F.col("month") == F.lit(month)))
    departments = t.org_units.filter(F.col("kind") == "department")
    cols = ["department_id", "account_number", "account_name", "amount"]
    return plan.variance_by_department(gl.select(*cols), budget.select(*cols), lg.rules(), departments)


def cutoff_review(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transactions posted outside their month or into an adjustment period."""
    configure(spark)
    t = Tables(spark, tables_dir)
    return plan.cutoff_review(t.erp_transactions, t.posting_periods)


def driver_forecast(spark: SparkSession, tables_dir: str, base_month: dt.date = CLOSE_MONTH, horizon: int = 12) -> DataFrame:
    """Twelve-month driver-based income projection from the last actual month."""
    lg = Ledger(spark, tables_dir, f"{base_month:%Y-%m}")
    base = led.profit_ladder(lg.cgl(lg.start), lg.start, lg.end).select("month", "revenue")
    return plan.driver_forecast(base, horizon)


def reforecast(
    spark: SparkSession,
    tables_dir: str,
    year: int = 2025,
    last_closed: dt.date | None = None,
    ledger: Ledger | None = None,
) -> DataFrame:
    """Full-year revenue outlook against the original budget, with weighted pipeline.

    Actuals run through ``last_closed``, by default the last month whose posting
    period is closed.  Pass ``ledger`` (a ``Ledger`` of that year) to share its
    classified GL.
    """
    from tallyloom.operators import deals

    lg = ledger or Ledger(spark, tables_dir, str(year))
    last_closed = last_closed or plan.last_closed_month(lg.t.posting_periods, year)
    first = min(lg.start, last_closed)
    ladder = led.profit_ladder(lg.cgl(first), first, lg.end).select("month", "revenue")
    open_deals = deals.with_status(deals.current_deals(lg.t.crm_deals)).filter("is_open")
    budget = plan.budget_revenue_by_month(lg.t.budget_lines, lg.rules())
    return plan.reforecast(ladder, open_deals, budget, lg.start, last_closed)


def close_task_status(
    spark: SparkSession, tables_dir: str, period: str = REPORT_PERIOD, as_of: dt.datetime | None = None
) -> DataFrame:
    """Due dates and red/amber/green status of the close checklist per subsidiary and month.

    By default as of the last entry in the task log.
    """
    configure(spark)
    t = Tables(spark, tables_dir)
    start, end = parse_period(period, AS_OF_DATE)
    subs = t.org_units.filter(F.col("kind") == "subsidiary")
    as_of = as_of or t.close_task_log.agg(F.max("logged_at")).first()[0] or AS_OF
    return plan.close_task_status(subs, t.close_task_log, start, add_months_py(end, -1), as_of)


class CloseLog:
    """The close task log of one extract folder: the status of every task in all months logged.

    ``as_of`` is by default the time of the last entry; later entries are left out.
    """

    def __init__(self, spark: SparkSession, tables_dir: str, as_of: dt.datetime | None = None):
        configure(spark)
        log = Tables(spark, tables_dir).close_task_log
        first, last, newest = log.agg(F.min("month"), F.max("month"), F.max("logged_at")).first()
        self.as_of = as_of or newest or AS_OF
        self.log = log.filter(F.col("logged_at") <= F.lit(self.as_of))
        entities = log.select(F.col("subsidiary_id").alias("unit_id")).distinct()
        self.status = plan.close_task_status(entities, self.log, first or CLOSE_MONTH, last or CLOSE_MONTH, self.as_of)


def post_close_changes(spark: SparkSession, tables_dir: str, as_of: dt.datetime | None = None) -> DataFrame:
    """Transactions entered or edited after their entity's books were locked, with their effect on net income."""
    summary = closing.close_summary(CloseLog(spark, tables_dir, as_of).status)
    lg = Ledger(spark, tables_dir)
    t = lg.t
    return closing.post_close_changes(summary, t.erp_transactions, t.posting_periods, t.ledger_lines, lg.classes())


def flash_callouts(spark: SparkSession, tables_dir: str, period: str = "2023-02:2025-12") -> DataFrame:
    """The three income statement lines that moved net income most each month, and the account behind each."""
    lg = Ledger(spark, tables_dir, period)
    gl = lg.gl(start=add_months_py(lg.start, -1), end=lg.end)
    return callouts.flash_callouts(gl, lg.classes(), lg.start, lg.end)


def vendor_spend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bills, spend and share of all spend per vendor and year, for contract reviews."""
    configure(spark)
    t = Tables(spark, tables_dir)
    return spend.vendor_spend(t.erp_transactions, t.erp_transaction_lines)


FLASH_METRICS = [
    "revenue", "gross_margin", "opex", "ebitda", "cash", "arr", "nrr", "grr", "magic_number",
    "pipeline", "weighted_pipeline", "coverage", "win_rate",
]


def finance_flash(
    spark: SparkSession, tables_dir: str, month: dt.date = CLOSE_MONTH, quota: str = QUOTA, ledger: Ledger | None = None
) -> DataFrame:
    """Thirteen headline figures of the closing month, one row per figure.

    Each figure comes from the operator that owns it (statements, ARR book,
    deals); the single-row results are stacked, not joined.  Pass ``ledger``
    (a ``Ledger`` of the month's year) to share its classified GL.
    """
    from tallyloom.operators import deals
    from tallyloom.operators import subscriptions as subs
    from tallyloom.plans.subscription_reports import Book

    lg = ledger or Ledger(spark, tables_dir, f"{month.year}", materialize=True)
    cgl = lg.cgl()
    ladder = led.profit_ladder(cgl, lg.start, lg.end).filter(F.col("month") == F.lit(month))
    ebitda = led.ebitda_reconciliation(cgl, lg.start, lg.end).filter(F.col("month") == F.lit(month))
    cash = led.balance_sheet(cgl, lg.start, lg.end).filter(
        (F.col("month") == F.lit(month)) & (F.col("line_item") == "Cash & Equivalents")
    )
    book = Book(spark, tables_dir, f"{month.year}", materialize=True)
    wf = book.waterfall()
    arr = wf.filter(F.col("month") == F.lit(month))
    ret = subs.retention(wf, book.start)
    mn = subs.magic_number(subs.arr_bridge_totals(wf, book.start), book.spend())
    current = deals.current_deals(lg.t.crm_deals)
    cov = deals.deal_coverage(current, quota)
    vel = deals.sales_velocity(current)

    def one(df: DataFrame, **cols) -> DataFrame:
        return df.select(F.inline(F.array(*[F.struct(F.lit(k).alias("metric"), v.cast("double").alias("value")) for k, v in cols.items()])))

    parts = [
        one(ladder, revenue=F.col("revenue"), gross_margin=F.col("gross_margin"), opex=F.col("opex")),
        one(ebitda, ebitda=F.col("ebitda")),
        one(cash.groupBy().agg(F.sum("balance").alias("cash")), cash=F.coalesce(F.col("cash"), F.lit(0))),
        one(arr, arr=F.col("ending_arr")),
        one(ret, nrr=F.col("nrr"), grr=F.col("grr")),
        one(mn, magic_number=F.col("magic_number")),
        one(cov, pipeline=F.col("open_amount"), weighted_pipeline=F.col("weighted_amount"), coverage=F.col("coverage")),
        one(vel, win_rate=F.col("win_rate")),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
