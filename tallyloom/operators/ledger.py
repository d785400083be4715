"""General ledger: account-period balances, statement classification and the statements.

The ledger is the largest table, so it is touched once: distinct lines of
known transactions in monthly periods are summed per (account, period) with
partial aggregation (``gl_by_account_period``).  Everything after that —
classification, income statement, balance sheet, cash flow — works on those
per-account-period sums, whose size is accounts x periods, not lines.

Classification compiles the statement rules (a small configuration table)
into one expression applied to the accounts table, never to ledger
lines; each account takes only its first matching rule, so overlapping rules
cannot count a line twice.

Signs are ledger signs (debit positive) unless a report says otherwise.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyloom.functions.columns import ratio, sum_money, zero_money
from tallyloom.functions.dates import add_months_py, month_spine
from tallyloom.functions.text import erp_flag, first_four_digits, strip_ws

# Statement rules: section, line item, and the inclusive range of an account
# number's first four digits.  The first rule whose range holds the number wins.
STATEMENT_RULES = [
    ("Revenue", "Subscription Revenue", 4000, 4099),
    ("Revenue", "Professional Services", 4100, 4199),
    ("Revenue", "Other Revenue", 4200, 4299),
    ("Cost of Revenue", "Hosting & Infrastructure", 5000, 5049),
    ("Cost of Revenue", "Support Personnel", 5050, 5099),
    ("Cost of Revenue", "Other COGS", 5100, 5199),
    ("Sales & Marketing", "S&M Expenses", 6000, 6299),
    ("Research & Development", "R&D Expenses", 6300, 6599),
    ("General & Administrative", "G&A Expenses", 6600, 6999),
    ("Other Income/Expense", "Interest Income", 7000, 7049),
    ("Other Income/Expense", "Interest Expense", 7050, 7099),
    ("Other Income/Expense", "Other", 7100, 7199),
    ("Income Tax", "Tax Expense", 8000, 8099),
    ("Current Assets", "Cash & Equivalents", 1000, 1099),
    ("Current Assets", "Accounts Receivable", 1100, 1199),
    ("Current Assets", "Prepaid Expenses", 1200, 1299),
    ("Current Assets", "Other Current Assets", 1300, 1499),
    ("Fixed Assets", "Property & Equipment", 1500, 1599),
    ("Fixed Assets", "Accumulated Depreciation", 1600, 1699),
    ("Long-Term Assets", "Intangible Assets", 1700, 1799),
    ("Long-Term Assets", "Other LT Assets", 1800, 1899),
    ("Current Liabilities", "Accounts Payable", 2000, 2099),
    ("Current Liabilities", "Accrued Liabilities", 2100, 2199),
    ("Current Liabilities", "Deferred Revenue", 2200, 2299),
    ("Current Liabilities", "Current Debt", 2300, 2399),
    ("Long-Term Liabilities", "Long-Term Debt", 2500, 2599),
    ("Long-Term Liabilities", "Other LT Liabilities", 2600, 2699),
    ("Equity", "Common Stock", 3000, 3049),
    ("Equity", "APIC", 3050, 3099),
    ("Equity", "Retained Earnings", 3100, 3149),
    ("Equity", "Treasury Stock", 3200, 3249),
]

# Income statement sections in report order; the rest of the rules are balance sheet.
INCOME_SECTIONS = [
    "Revenue",
    "Cost of Revenue",
    "Sales & Marketing",
    "Research & Development",
    "General & Administrative",
    "Other Income/Expense",
    "Income Tax",
]
BALANCE_SECTIONS = [
    "Current Assets",
    "Fixed Assets",
    "Long-Term Assets",
    "Current Liabilities",
    "Long-Term Liabilities",
    "Equity",
]
UNMAPPED = "Unmapped"

# Add-back groups for EBITDA, matched on lower-cased income account names; the first group wins.
ADDBACK_PATTERNS = [
    ("depreciation", ["depreciation", "depr"]),
    ("amortization", ["amortization", "amort"]),
    ("stock_comp", ["stock comp", "sbc", "stock-based"]),
]

RULES_SCHEMA = T.StructType(
    [
        T.StructField("priority", T.IntegerType(), False),
        T.StructField("statement", T.StringType(), False),
        T.StructField("section", T.StringType(), False),
        T.StructField("line_item", T.StringType(), False),
        T.StructField("low", T.IntegerType(), False),
        T.StructField("high", T.IntegerType(), False),
    ]
)


def statement_rules(spark: SparkSession, rules=None) -> DataFrame:
    """The rules as a small table: (priority, statement, section, line_item, low, high)."""
    rules = rules or STATEMENT_RULES
    rows = [
        (i, "income" if section in INCOME_SECTIONS else "balance", section, item, low, high)
        for i, (section, item, low, high) in enumerate(rules)
    ]
    return spark.createDataFrame(rows, RULES_SCHEMA)


def classify_numbers(
    df: DataFrame, number_col: str, name_col: str, rules: DataFrame, overrides: DataFrame | None = None
) -> DataFrame:
    """Attach (statement, section, line_item) to each row by its account-number text.

    The rules are a small configuration table, so they are read once and
    become an array in priority order (the first range holding the number
    wins); ``overrides`` — exact (account_number,
    statement, section, line_item) assignments matched on the trimmed
    number — become a literal map consulted first.  Every row is classified
    in one pass inside generated code, with no join, however large ``df`` is.
    No match gives statement 'unmapped', section 'Unmapped' and the row's
    name as line item.
    """
    n = first_four_digits(number_col)
    target = T.StructType(
        [T.StructField("statement", T.StringType()), T.StructField("section", T.StringType()), T.StructField("line_item", T.StringType())]
    )
    ranges = [F.struct(*[F.lit(r[c]).alias(c) for c in rules.columns]) for r in rules.orderBy("priority").collect()]
    hit = F.lit(None).cast(target)
    if ranges:
        holding = lambda number: F.filter(F.array(*ranges), lambda r: number.between(r["low"], r["high"]))
        # the number is worked out once per row, as the only element of an array
        hit = F.transform(F.array(n), lambda number: F.try_element_at(holding(number), F.lit(1)))[0]
        hit = F.when(hit.isNotNull(), F.struct(*[hit[f.name].alias(f.name) for f in target]))
    if overrides is not None:
        pairs = []
        for r in overrides.collect():
            pairs += [F.lit(r.account_number.strip()), F.struct(F.lit(r.statement).alias("statement"), F.lit(r.section).alias("section"), F.lit(r.line_item).alias("line_item"))]
        if pairs:
            hit = F.coalesce(F.try_element_at(F.create_map(*pairs), strip_ws(number_col)), hit)
    out = df.withColumn("_r", hit)
    found = F.col("_r.section").isNotNull()
    return out.select(
        *[F.col(c) for c in df.columns],
        F.when(found, F.col("_r.statement")).otherwise(F.lit("unmapped")).alias("statement"),
        F.when(found, F.col("_r.section")).otherwise(F.lit(UNMAPPED)).alias("section"),
        F.when(found, F.col("_r.line_item")).otherwise(F.col(name_col)).alias("line_item"),
    )


def account_classify(accounts: DataFrame, rules: DataFrame, overrides: DataFrame | None = None) -> DataFrame:
    """Each account's statement, section and line item (exact overrides first, then ranges)."""
    base = accounts.select("account_id", "account_number", "account_name")
    return classify_numbers(base, "account_number", "account_name", rules, overrides)


def monthly_periods(periods: DataFrame) -> DataFrame:
    """Posting periods that are months: not adjustment, quarter or year periods."""
    return periods.filter(~erp_flag("is_adjust") & ~erp_flag("is_quarter") & ~erp_flag("is_year")).select(
        "period_id", "period_name", F.col("start_date").alias("period_start")
    )


def gl_lines(
    ledger: DataFrame,
    transactions: DataFrame,
    months: DataFrame,
    extra: list[str] | None = None,
    headers: list[str] | None = None,
) -> DataFrame:
    """Distinct ledger lines of known transactions posted in ``months`` (rows of ``monthly_periods``).

    The few wanted periods filter the lines before anything is shuffled.
    Repeated lines are then removed per (txn_id, line_id) with map-side partial
    aggregation over ids and amounts alone, which stays hash-based; only then
    does the semi-join with the transaction headers run, so a transaction with
    a huge number of lines cannot pin one task.  ``extra`` columns come from the
    lines, ``headers`` columns from their transactions.
    """
    wanted = months.select(F.col("period_id").alias("posting_period_id"))
    lines = ledger.select("txn_id", "line_id", "account_id", "posting_period_id", "amount", *(extra or []))
    posted = lines.join(wanted, "posting_period_id", "left_semi")
    distinct = posted.dropDuplicates(["txn_id", "line_id"])
    if headers:
        return distinct.join(transactions.select("txn_id", *headers).dropDuplicates(["txn_id"]), "txn_id")
    return distinct.join(transactions.select("txn_id"), "txn_id", "left_semi")


def gl_by_account_period(
    ledger: DataFrame,
    transactions: DataFrame,
    accounts: DataFrame,
    periods: DataFrame,
    with_counts: bool = False,
    by: list[str] | None = None,
    start: dt.date | None = None,
    end: dt.date | None = None,
    sums: DataFrame | None = None,
) -> DataFrame:
    """Ledger amounts per account and monthly posting period (debit positive).

    ``with_counts`` adds line_count, the number of distinct lines summed;
    ``by`` adds ledger-line columns (such as department_id) to the grouping;
    only periods starting in [``start``, ``end``) are read, all if not given.
    Names of periods and accounts join the sums, not the lines.  Where ``sums``
    (account_id, period_id, amount) are at hand, they stand in for reading the lines.
    """
    by = by or []
    months = monthly_periods(periods)
    if start:
        months = months.filter(F.col("period_start") >= F.lit(start))
    if end:
        months = months.filter(F.col("period_start") < F.lit(end))
    if sums is None:
        sums = (
            gl_lines(ledger, transactions, months, by)
            .groupBy("account_id", F.col("posting_period_id").alias("period_id"), *by)
            .agg(F.sum("amount").cast("decimal(38,2)").alias("amount"), F.count(F.lit(1)).alias("line_count"))
        )
    acct = accounts.select("account_id", "account_number", "account_name", "account_type")
    out = sums.join(months, "period_id").join(acct, "account_id")
    cols = ["account_id", "account_number", "account_name", "account_type", "period_id", "period_name", "period_start", *by, "amount"]
    return out.select(*cols, *(["line_count"] if with_counts else []))


def classified_gl(gl: DataFrame, classes: DataFrame) -> DataFrame:
    """GL account-period rows with statement, section and line item (accounts are broadcast)."""
    cls = classes.select("account_id", "statement", "section", "line_item")
    return gl.join(F.broadcast(cls), "account_id")


def _dense(lines: DataFrame, keys: list[str], start: dt.date, end: dt.date) -> DataFrame:
    """Every key combination in ``lines`` times every month of [start, end)."""
    last = add_months_py(end, -1)
    return lines.select(*keys).distinct().select(
        *keys, F.explode(F.sequence(F.lit(start), F.lit(last), F.expr("interval 1 month"))).alias("month")
    )


def income_statement(cgl: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Income lines by month of [start, end), zero-filled; only Revenue changes sign."""
    rows = cgl.filter(
        (F.col("statement") == "income") & (F.col("period_start") >= F.lit(start)) & (F.col("period_start") < F.lit(end))
    )
    sums = rows.groupBy("section", "line_item", F.col("period_start").alias("month")).agg(sum_money("amount").alias("amount"))
    dense = _dense(rows, ["section", "line_item"], start, end)
    signed = F.when(F.col("section") == "Revenue", -F.col("amount")).otherwise(F.col("amount"))
    return dense.join(sums, ["section", "line_item", "month"], "left").select(
        "section", "line_item", "month", F.coalesce(signed, zero_money()).cast("decimal(38,2)").alias("amount")
    )


def section_order(sections: list[str]) -> Column:
    out = None
    for i, s in enumerate(sections, start=1):
        out = F.when(F.col("section") == s, F.lit(i)) if out is None else out.when(F.col("section") == s, F.lit(i))
    return out.cast("int")


def statement_subtotals(income: DataFrame) -> DataFrame:
    """Section subtotals per month with year-to-date and window totals, in fixed section order.

    The windows run over the subtotal table (sections x months), partitioned
    by section and year.
    """
    per = income.groupBy("section", "month").agg(sum_money("amount").alias("amount"))
    ytd_w = Window.partitionBy("section", F.year("month")).orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    tot_w = Window.partitionBy("section")
    return per.select(
        section_order(INCOME_SECTIONS).alias("section_order"),
        "section",
        "month",
        "amount",
        F.sum("amount").over(ytd_w).cast("decimal(38,2)").alias("ytd"),
        F.sum("amount").over(tot_w).cast("decimal(38,2)").alias("period_total"),
    )


def _section_sum(section: str) -> Column:
    return sum_money(F.when((F.col("statement") == "income") & (F.col("section") == section), F.col("amount")))


def addback_group(name: Column) -> Column:
    """The EBITDA add-back group of an account name (first group wins), else null."""
    low = F.lower(name)
    out = None
    for group, patterns in ADDBACK_PATTERNS:
        cond = F.lit(False)
        for p in patterns:
            cond = cond | low.contains(p)
        out = F.when(cond, F.lit(group)) if out is None else out.when(cond, F.lit(group))
    return out


def _figure_aggregates() -> dict[str, Column]:
    """Every monthly figure the income, EBITDA and cash-flow reports need, as conditional sums."""
    inc = F.col("statement") == "income"
    bs = F.col("statement") == "balance"
    sec, li = F.col("section"), F.col("line_item")
    addback = F.when(inc, addback_group(F.col("account_name")))
    working = ((sec == "Current Assets") & (li != "Cash & Equivalents")) | ((sec == "Current Liabilities") & (li != "Current Debt"))
    financing = ((sec == "Current Liabilities") & (li == "Current Debt")) | sec.isin("Long-Term Liabilities", "Equity")
    amt = F.col("amount")
    figures = {f"s{i}": _section_sum(name) for i, name in enumerate(INCOME_SECTIONS)}
    figures.update(
        {
            "depreciation": sum_money(F.when(addback == "depreciation", amt)),
            "amortization": sum_money(F.when(addback == "amortization", amt)),
            "stock_comp": sum_money(F.when(addback == "stock_comp", amt)),
            "interest": sum_money(F.when(inc & li.isin("Interest Expense", "Interest Income"), amt)),
            "wc": sum_money(F.when(bs & working, amt)),
            "inv": sum_money(F.when(bs & sec.isin("Fixed Assets", "Long-Term Assets"), amt)),
            "fin": sum_money(F.when(bs & financing, amt)),
            "unm": sum_money(F.when(F.col("statement") == "unmapped", amt)),
            "cash": sum_money(F.when(bs & (li == "Cash & Equivalents"), amt)),
        }
    )
    return figures


def monthly_figures(cgl: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """One row per month of [start, end) with every section sum, add-back and cash bucket.

    A single aggregation over the account-period sums; months without
    activity are zero-filled from a broadcast month spine.
    """
    aggs = _figure_aggregates()
    rows = cgl.filter((F.col("period_start") >= F.lit(start)) & (F.col("period_start") < F.lit(end)))
    sums = rows.groupBy(F.col("period_start").alias("month")).agg(*[a.alias(n) for n, a in aggs.items()])
    months = month_spine(cgl.sparkSession, start, add_months_py(end, -1))
    # at most one row per month of the window
    return months.join(F.broadcast(sums), "month", "left").select(
        "month", *[F.coalesce(F.col(n), zero_money()).alias(n) for n in aggs]
    )


def _ladder(fig: DataFrame) -> DataFrame:
    out = fig.select(
        "*",
        (-F.col("s0")).cast("decimal(38,2)").alias("revenue"),
        F.col("s1").cast("decimal(38,2)").alias("cogs"),
        (F.col("s2") + F.col("s3") + F.col("s4")).cast("decimal(38,2)").alias("opex"),
        (-F.col("s5")).cast("decimal(38,2)").alias("other_income"),
        F.col("s6").cast("decimal(38,2)").alias("tax"),
    )
    out = out.withColumn("gross_margin", (F.col("revenue") - F.col("cogs")).cast("decimal(38,2)"))
    out = out.withColumn("ebit", (F.col("gross_margin") - F.col("opex")).cast("decimal(38,2)"))
    out = out.withColumn("ebt", (F.col("ebit") + F.col("other_income")).cast("decimal(38,2)"))
    return out.withColumn("net_income", (F.col("ebt") - F.col("tax")).cast("decimal(38,2)"))


LADDER_COLUMNS = [
    "month", "revenue", "cogs", "gross_margin", "gross_margin_pct", "opex", "ebit", "other_income", "ebt", "tax", "net_income",
]


def profit_ladder(cgl: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Revenue down to net income per month, from ledger-sign section sums."""
    lad = _ladder(monthly_figures(cgl, start, end))
    return lad.withColumn("gross_margin_pct", ratio("gross_margin", "revenue")).select(*LADDER_COLUMNS)


def _ebitda(lad: DataFrame) -> DataFrame:
    ebitda = F.col("net_income") + F.col("depreciation") + F.col("amortization") + F.col("stock_comp") + F.col("interest") + F.col("tax")
    return lad.withColumn("ebitda", ebitda.cast("decimal(38,2)"))


def ebitda_reconciliation(cgl: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Net income plus depreciation, amortization, stock compensation, net interest and tax."""
    return _ebitda(_ladder(monthly_figures(cgl, start, end))).select(
        "month", "net_income", "depreciation", "amortization", "stock_comp", "interest", "tax", "ebitda"
    )


def closing_balances(cgl: DataFrame, keys: list[str], start: dt.date, end: dt.date) -> DataFrame:
    """Dense (keys, month, activity, balance) for months of [start, end).

    balance sums every period starting on or before the month, from the first
    period on.  One aggregation folds all periods before ``start`` into an
    opening bucket dated the month before; a running sum over the small
    keys x months result then gives each month's closing balance.
    """
    opening = add_months_py(start, -1)
    bucket = F.when(F.col("period_start") < F.lit(start), F.lit(opening)).otherwise(F.col("period_start"))
    sums = (
        cgl.filter(F.col("period_start") < F.lit(end))
        .groupBy(*keys, bucket.alias("month"))
        .agg(sum_money("amount").alias("activity"))
    )
    dense = _dense(sums, keys, opening, end)
    w = Window.partitionBy(*keys).orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    # sums has at most one row per key and month of the window (plus the opening bucket)
    joined = dense.join(F.broadcast(sums), [*keys, "month"], "left")
    activity = F.coalesce(F.col("activity"), zero_money())
    return (
        joined.select(
            *keys,
            "month",
            activity.cast("decimal(38,2)").alias("activity"),
            F.sum(activity).over(w).cast("decimal(38,2)").alias("balance"),
        )
        .filter(F.col("month") >= F.lit(start))
    )


def balance_sheet(cgl: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Balance-sheet lines per month: the month's activity and the closing balance from all history."""
    rows = cgl.filter(F.col("statement") == "balance")
    bal = closing_balances(rows, ["section", "line_item"], start, end)
    return bal.select(section_order(BALANCE_SECTIONS).alias("section_order"), "section", "line_item", "month", "activity", "balance")


ASSET_SECTIONS = ["Current Assets", "Fixed Assets", "Long-Term Assets"]
LIABILITY_SECTIONS = ["Current Liabilities", "Long-Term Liabilities"]


def balance_category() -> Column:
    s = F.col("section")
    return (
        F.when(F.col("statement") == "unmapped", "unmapped")
        .when(F.col("statement") == "income", "equity")
        .when(s.isin(ASSET_SECTIONS), "assets")
        .when(s.isin(LIABILITY_SECTIONS), "liabilities")
        .when(s == "Equity", "equity")
    )


def balance_check(cgl: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Assets = liabilities + equity (with accumulated net income), unmapped shown apart.

    One row per month of [start, end); a ledger without entries balances at zero.
    """
    categories = ["assets", "liabilities", "equity", "unmapped"]
    tagged = cgl.withColumn("category", balance_category()).filter(F.col("category").isNotNull())
    bal = closing_balances(tagged, ["category"], start, end)
    wide = bal.groupBy("month").agg(
        *[sum_money(F.when(F.col("category") == c, F.col("balance"))).alias(c) for c in categories]
    )
    months = month_spine(cgl.sparkSession, start, add_months_py(end, -1))
    wide = months.join(wide, "month", "left").select("month", *[F.coalesce(F.col(c), zero_money()).alias(c) for c in categories])
    out = wide.select(
        "month",
        F.col("assets").cast("decimal(38,2)").alias("assets"),
        (-F.col("liabilities")).cast("decimal(38,2)").alias("liabilities"),
        (-F.col("equity")).cast("decimal(38,2)").alias("equity"),
        F.col("unmapped").cast("decimal(38,2)").alias("unmapped"),
    )
    residual = (F.col("assets") - F.col("liabilities") - F.col("equity") + F.col("unmapped")).cast("decimal(38,2)")
    return out.withColumn("residual", residual).withColumn("balanced", F.col("residual") == 0)


def cash_flow(cgl: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Indirect cash flow per month, tying to the change in cash.

    Operating = net income + add-backs - working-capital activity; investing =
    -(fixed and long-term asset activity) - depreciation - amortization;
    financing = -(debt and equity activity) - stock compensation; unmapped
    activity is its own line.  On a balanced ledger the net change equals the
    cash accounts' activity.  All inputs come from one monthly aggregation.
    """
    f = _ladder(monthly_figures(cgl, start, end))
    out = f.select(
        "month",
        "net_income",
        (-F.col("wc")).cast("decimal(38,2)").alias("working_capital"),
        (F.col("net_income") + F.col("depreciation") + F.col("amortization") + F.col("stock_comp") - F.col("wc"))
        .cast("decimal(38,2)")
        .alias("operating"),
        (-F.col("inv") - F.col("depreciation") - F.col("amortization")).cast("decimal(38,2)").alias("investing"),
        (-F.col("fin") - F.col("stock_comp")).cast("decimal(38,2)").alias("financing"),
        (-F.col("unm")).cast("decimal(38,2)").alias("unmapped"),
        F.col("cash").cast("decimal(38,2)").alias("cash_change"),
    )
    net = (F.col("operating") + F.col("investing") + F.col("financing") + F.col("unmapped")).cast("decimal(38,2)")
    return out.withColumn("net_change", net).select(
        "month", "net_income", "working_capital", "operating", "investing", "financing", "unmapped", "net_change", "cash_change"
    )


def year_over_year(cgl: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Income statement lines of each window month against the same month a year earlier."""
    prior_start, prior_end = add_months_py(start, -12), add_months_py(end, -12)
    cur = income_statement(cgl, start, end)
    old = income_statement(cgl, prior_start, prior_end).select(
        "section", "line_item", F.add_months("month", 12).alias("month"), F.col("amount").alias("prior_amount")
    )
    keys = cur.select("section", "line_item").union(old.select("section", "line_item")).distinct()
    dense = _dense(keys, ["section", "line_item"], start, end)
    j = dense.join(cur, ["section", "line_item", "month"], "left").join(old, ["section", "line_item", "month"], "left")
    amount = F.coalesce(F.col("amount"), zero_money())
    prior = F.coalesce(F.col("prior_amount"), zero_money())
    return j.select(
        "section", "line_item", "month",
        amount.alias("amount"), prior.alias("prior_amount"),
        (amount - prior).cast("decimal(38,2)").alias("change"),
        ratio(amount - prior, prior, None).alias("change_pct"),
    )


def trial_balance(gl: DataFrame, month: dt.date) -> DataFrame:
    """One month's net activity per account, leaving out accounts that net to zero."""
    return (
        gl.filter(F.col("period_start") == F.lit(month))
        .groupBy("account_id", "account_number", "account_name", "account_type")
        .agg(F.sum("amount").cast("decimal(38,2)").alias("balance"))
        .filter(F.col("balance") != 0)
    )


def unmapped_accounts(gl_counts: DataFrame, classes: DataFrame) -> DataFrame:
    """Accounts with ledger activity that no statement rule matches: lines, periods, total."""
    unm = classes.filter(F.col("statement") == "unmapped").select("account_id")
    return (
        gl_counts.join(unm, "account_id", "left_semi")
        .groupBy("account_id", "account_number", "account_name")
        .agg(
            F.sum("line_count").cast("bigint").alias("ledger_lines"),
            F.countDistinct("period_id").alias("periods"),
            F.sum("amount").cast("decimal(38,2)").alias("amount"),
        )
    )
