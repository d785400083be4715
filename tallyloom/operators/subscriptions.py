"""Subscription metrics: invoiced revenue, the ARR bridge, retention and unit economics.

Annual recurring revenue (ARR) of a customer in a month is twelve times its
invoiced revenue that month, and 0 in a month without invoices.  Churn is
therefore a *missing* row, so the bridge never compares neighbouring rows with
``lag``: each monthly figure is emitted twice, once as the current value of its
own month and once as the previous value of the next month, and one
aggregation per (customer, month) lines the two up.  That costs two rows per
customer-month and never builds a customers x months grid.

All money stays decimal; ratios are doubles and 0 where the divisor is 0.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.functions.columns import ratio, sum_money, zero_money
from tallyloom.functions.dates import add_months_py, month_spine, month_start, months_apart, quarter_start
from tallyloom.functions.text import strip_ws
from tallyloom.session import work_dir

INVOICE = "CustInvc"
SPEND_TYPES = ("VendBill", "Journal", "ExpRept")
DEFAULT_MARGIN = 0.70


# ---------------------------------------------------------------- revenue


def invoice_lines(
    transactions: DataFrame,
    lines: DataFrame,
    since: dt.date | None = None,
    until: dt.date | None = None,
    columns: list[str] | None = None,
) -> DataFrame:
    """Distinct detail lines of customer invoices: (txn_id, line_id, entity_id, trandate, amount, columns...).

    The copies that overlapping extract pages leave behind are removed first,
    per (txn_id, line_id) for lines and per txn_id for headers; partial
    aggregation collapses copies map-side, and hashing on both line keys
    spreads even a transaction with a huge number of lines.  The join on
    txn_id that follows is then free for adaptive execution to split if one
    transaction is skewed.  Optional ``since``/``until`` bounds on trandate
    reach the parquet scan.
    """
    headers = transactions.filter(F.col("txn_type") == INVOICE)
    if since is not None:
        headers = headers.filter(F.col("trandate") >= F.lit(since))
    if until is not None:
        headers = headers.filter(F.col("trandate") < F.lit(until))
    headers = headers.select("txn_id", "entity_id", "trandate").dropDuplicates(["txn_id"])
    detail = lines.filter(F.col("is_mainline") == "F").select("txn_id", "line_id", "amount", *(columns or [])).dropDuplicates(["txn_id", "line_id"])
    return detail.join(headers, "txn_id")


def revenue_by_customer_month(
    transactions: DataFrame,
    lines: DataFrame,
    customers: DataFrame,
    since: dt.date | None = None,
    until: dt.date | None = None,
    customer_columns: list[str] | None = None,
) -> DataFrame:
    """Invoiced revenue per customer and calendar month.

    Returns (customer_id, customer_name, [customer_columns...], month,
    revenue decimal(38,2)).  Lines are summed per (entity, month) before the
    customer table is joined, so a customer holding a large share of all
    invoices is pre-aggregated map-side and never skews a join.
    """
    extra = customer_columns or []
    per_month = (
        invoice_lines(transactions, lines, since, until)
        .groupBy(F.col("entity_id").alias("customer_id"), month_start("trandate").alias("month"))
        .agg(F.sum(F.coalesce(F.col("amount"), F.lit(0))).cast("decimal(38,2)").alias("revenue"))
    )
    names = customers.select("customer_id", F.col("company_name").alias("customer_name"), *extra)
    return per_month.join(names, "customer_id").select("customer_id", "customer_name", *extra, "month", "revenue")


def recurring_accounts(classes: DataFrame, but=("usage", "overage")) -> DataFrame:
    """Whether each account is ``recurring``: holds subscription fees, and no charges by use going by its name."""
    by_use = F.lit(False)
    for word in but:
        by_use = by_use | F.lower("account_name").contains(word)
    return classes.select("account_id", ((F.col("line_item") == "Subscription Revenue") & ~by_use).alias("recurring"))


def recurring_revenue(
    transactions: DataFrame, lines: DataFrame, customers: DataFrame, recurring: DataFrame, since: dt.date, until: dt.date
) -> DataFrame:
    """Per customer and month of [since, until): ``revenue`` on recurring accounts and ``all_revenue``, in one pass."""
    marked = F.broadcast(recurring)  # one row per account of the chart
    amount = F.coalesce(F.col("amount"), F.lit(0))
    per_month = (
        invoice_lines(transactions, lines, since, until, ["account_id"])
        .join(marked, "account_id", "left")
        .groupBy(F.col("entity_id").alias("customer_id"), month_start("trandate").alias("month"))
        .agg(sum_money(F.when(F.col("recurring"), amount)).alias("revenue"), sum_money(amount).alias("all_revenue"))
    )
    return per_month.join(customers.select("customer_id"), "customer_id", "left_semi")


def recurring_arr_bridge(revenue: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """The monthly bridge of recurring ARR beside the ARR that counts every invoice line.

    ``revenue`` is ``recurring_revenue`` from the month before ``start`` on; it is
    read twice, so pass a stored table.
    """
    bridge = arr_waterfall(arr_movements(revenue, None, start, end), start, end)
    # one row per month
    everything = revenue.groupBy("month").agg((F.sum("all_revenue") * 12).cast("decimal(38,2)").alias("all_lines_arr"))
    both = bridge.join(F.broadcast(everything), "month", "left").withColumn(
        "all_lines_arr", F.coalesce("all_lines_arr", zero_money())
    )
    return both.withColumn("excluded_arr", (F.col("all_lines_arr") - F.col("ending_arr")).cast("decimal(38,2)"))


def first_invoice_date(transactions: DataFrame) -> DataFrame:
    """Earliest invoice date per customer over all history (headers only)."""
    return (
        transactions.filter((F.col("txn_type") == INVOICE) & F.col("entity_id").isNotNull())
        .groupBy(F.col("entity_id").alias("customer_id"))
        .agg(F.min("trandate").alias("first_invoice_date"))
        .withColumn("first_invoice_month", F.trunc("first_invoice_date", "month"))
    )


def sales_departments(org_units: DataFrame, patterns=("sales",)) -> DataFrame:
    """Department ids whose name contains any pattern, case ignored; inactive ones count."""
    name = F.lower(F.col("name"))
    hit = F.lit(False)
    for p in patterns:
        hit = hit | name.contains(p.lower())
    return org_units.filter((F.col("kind") == "department") & hit).select(F.col("unit_id").alias("department_id"))


def spend_lines(
    transactions: DataFrame,
    lines: DataFrame,
    org_units: DataFrame,
    start: dt.date,
    end: dt.date,
    patterns=("sales",),
    txn_types=SPEND_TYPES,
) -> DataFrame:
    """Distinct spend lines of sales departments dated in [start, end): (txn_id, line_id, trandate, amount)."""
    headers = transactions.filter(
        F.col("txn_type").isin(list(txn_types))
        & (F.col("trandate") >= F.lit(start))
        & (F.col("trandate") < F.lit(end))
    ).select("txn_id", "trandate").dropDuplicates(["txn_id"])
    depts = sales_departments(org_units, patterns)
    return (
        lines.filter(F.col("is_mainline") == "F")
        .join(F.broadcast(depts), "department_id", "left_semi")
        .select("txn_id", "line_id", F.coalesce(F.col("amount"), F.lit(0)).alias("amount"))
        .dropDuplicates(["txn_id", "line_id"])
        .join(headers, "txn_id")
    )


def sm_spend(
    transactions: DataFrame,
    lines: DataFrame,
    org_units: DataFrame,
    start: dt.date,
    end: dt.date,
    patterns=("sales",),
    txn_types=SPEND_TYPES,
) -> DataFrame:
    """Sales and marketing spend of [start, end): |sum| of spend lines of sales departments.

    One row (window_start, window_end, sm_spend); 0 when no line qualifies.
    """
    return total_spend(spend_lines(transactions, lines, org_units, start, end, patterns, txn_types), start, end)


def total_spend(spent: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """The spend of [start, end) from its amounts, as one row (window_start, window_end, sm_spend)."""
    return spent.agg(F.sum("amount").alias("total")).select(
        F.lit(start).alias("window_start"),
        F.lit(end).alias("window_end"),
        F.coalesce(F.abs(F.col("total")), F.lit(0)).cast("decimal(38,2)").alias("sm_spend"),
    )


def receivables_aging(transactions: DataFrame, lines: DataFrame, customers: DataFrame, as_of: dt.date) -> DataFrame:
    """Open customer invoices per customer, by days since their date.

    An open invoice is owed in full, the total of its main line.  Invoices without
    a customer form one row.  Invoices are few beside all lines, and are summed
    per customer before names are attached.
    """
    is_open = (F.col("txn_type") == INVOICE) & (F.col("status") == "Open")
    invoices = transactions.filter(is_open).select("txn_id", "entity_id", "trandate").dropDuplicates(["txn_id"])
    totals = (
        lines.filter(F.col("is_mainline") == "T").select("txn_id", "line_id", "amount").dropDuplicates(["txn_id", "line_id"])
        .groupBy("txn_id").agg(F.sum("amount").alias("amount"))
    )
    owed = invoices.join(totals, "txn_id", "left").withColumn("age", F.datediff(F.lit(as_of), "trandate"))
    age, amount = F.col("age"), F.col("amount")
    per_customer = owed.groupBy(F.col("entity_id").alias("customer_id")).agg(
        F.count(F.lit(1)).alias("invoice_count"),
        sum_money(F.when(age <= 30, amount)).alias("up_to_30"),
        sum_money(F.when((age > 30) & (age <= 60), amount)).alias("days_31_60"),
        sum_money(F.when((age > 60) & (age <= 90), amount)).alias("days_61_90"),
        sum_money(F.when(age > 90, amount)).alias("over_90"),
        sum_money(amount).alias("total"),
        F.max("age").alias("oldest_days"),
    )
    names = customers.select("customer_id", F.col("company_name").alias("customer_name"))
    figures = [c for c in per_customer.columns if c != "customer_id"]
    return per_customer.join(names, "customer_id", "left").select("customer_id", "customer_name", *figures)


# ---------------------------------------------------------------- the ARR bridge


def monthly_arr(revenue: DataFrame, by: list[str] | None = None) -> DataFrame:
    """(customer_id, *by, month, arr) with arr = 12 x revenue."""
    by = by or []
    return revenue.select(
        "customer_id", *by, "month", (F.col("revenue") * F.lit(12)).cast("decimal(38,2)").alias("arr")
    )


def _movement(prev: Column, cur: Column) -> list[Column]:
    zero = zero_money()
    return [
        F.when((prev == 0) & (cur > 0), cur).otherwise(zero).alias("new_arr"),
        F.when((prev > 0) & (cur > prev), cur - prev).otherwise(zero).alias("expansion_arr"),
        F.when((cur > 0) & (cur < prev), prev - cur).otherwise(zero).alias("contraction_arr"),
        F.when((cur == 0) & (prev > 0), prev).otherwise(zero).alias("churn_arr"),
    ]


def arr_movements(
    revenue: DataFrame,
    first_invoices: DataFrame | None,
    start: dt.date,
    end: dt.date,
    by: list[str] | None = None,
) -> DataFrame:
    """Per customer and month of [start, end): prev and cur ARR split into movements.

    ``revenue`` is (customer_id, [by...], month, revenue) over any span that
    covers the month before ``start``.  A row appears when either side is
    nonzero.  ``first_invoices`` (customer_id, first_invoice_month) marks a new
    customer who invoiced before as a reactivation; pass None to skip it.
    Extra ``by`` columns (customer attributes such as subsidiary) are carried.
    """
    by = by or []
    arr = monthly_arr(
        revenue.filter((F.col("month") >= F.lit(add_months_py(start, -1))) & (F.col("month") < F.lit(end))),
        by,
    )
    zero = zero_money()
    twice = arr.select(
        "customer_id",
        *by,
        F.inline(
            F.array(
                F.struct(F.col("month").alias("month"), F.col("arr").alias("cur"), zero.alias("prev")),
                F.struct(F.add_months("month", 1).alias("month"), zero.alias("cur"), F.col("arr").alias("prev")),
            )
        ),
    )
    paired = (
        twice.groupBy("customer_id", *by, "month")
        .agg(F.sum("prev").cast("decimal(38,2)").alias("prev_arr"), F.sum("cur").cast("decimal(38,2)").alias("cur_arr"))
        .filter(
            (F.col("month") >= F.lit(start))
            & (F.col("month") < F.lit(end))
            & ((F.col("prev_arr") != 0) | (F.col("cur_arr") != 0))
        )
    )
    out = paired.select("customer_id", *by, "month", "prev_arr", "cur_arr", *_movement(F.col("prev_arr"), F.col("cur_arr")))
    if first_invoices is None:
        return out
    firsts = first_invoices.select("customer_id", "first_invoice_month")
    return (
        out.join(firsts, "customer_id", "left")
        .withColumn(
            "is_reactivation",
            (F.col("new_arr") > 0) & F.coalesce(F.col("first_invoice_month") < F.col("month"), F.lit(False)),
        )
        .drop("first_invoice_month")
    )


def arr_waterfall(movements: DataFrame, start: dt.date, end: dt.date, by: list[str] | None = None) -> DataFrame:
    """Monthly bridge of [start, end): beginning, new, expansion, contraction, churned, ending.

    Every month of the window appears for every ``by`` group that has any
    movement row, with zeros where nothing moved.  Beginning is the sum of the
    previous month's ARR and ending the sum of this month's, negatives included,
    so each month opens at the last one's close.
    """
    by = by or []
    sums = movements.groupBy(*by, "month").agg(
        sum_money("prev_arr").alias("beginning_arr"),
        sum_money("new_arr").alias("new_arr"),
        sum_money("expansion_arr").alias("expansion_arr"),
        sum_money("contraction_arr").alias("contraction_arr"),
        sum_money("churn_arr").alias("churned_arr"),
        sum_money("cur_arr").alias("ending_arr"),
    )
    last = add_months_py(end, -1)
    cols = ["beginning_arr", "new_arr", "expansion_arr", "contraction_arr", "churned_arr", "ending_arr"]
    if by:
        # each group gathers at most one entry per month of the window, then
        # its months are generated and looked up: dense output from one pass
        per_group = sums.groupBy(*by).agg(
            F.map_from_entries(F.collect_list(F.struct("month", F.struct(*cols)))).alias("_m")
        )
        months = F.sequence(F.lit(start), F.lit(last), F.expr("interval 1 month"))
        dense = per_group.select(*by, "_m", F.explode(months).alias("month"))
        found = F.try_element_at(F.col("_m"), F.col("month"))
        return dense.select(*by, "month", *[F.coalesce(found[c], zero_money()).alias(c) for c in cols])
    spine = month_spine(movements.sparkSession, start, last)
    # sums has at most one row per month of the window
    return spine.join(F.broadcast(sums), "month", "left").select(
        "month", *[F.coalesce(F.col(c), zero_money()).alias(c) for c in cols]
    )


def arr_bridge_totals(waterfall: DataFrame, start: dt.date, by: list[str] | None = None) -> DataFrame:
    """The whole window as one bridge: first beginning, summed movements, last ending, shares."""
    by = by or []
    totals = waterfall.groupBy(*by).agg(
        F.min_by("beginning_arr", "month").alias("beginning_arr"),
        sum_money("new_arr").alias("new_arr"),
        sum_money("expansion_arr").alias("expansion_arr"),
        sum_money("contraction_arr").alias("contraction_arr"),
        sum_money("churned_arr").alias("churned_arr"),
        F.max_by("ending_arr", "month").alias("ending_arr"),
    )
    return totals.select(
        *by,
        F.lit(start).alias("window_start"),
        "beginning_arr",
        "new_arr",
        "expansion_arr",
        "contraction_arr",
        "churned_arr",
        "ending_arr",
        ratio("new_arr", "beginning_arr").alias("new_share"),
        ratio("expansion_arr", "beginning_arr").alias("expansion_share"),
        ratio("contraction_arr", "beginning_arr").alias("contraction_share"),
        ratio("churned_arr", "beginning_arr").alias("churned_share"),
    )


def arr_identity_check(waterfall: DataFrame) -> DataFrame:
    """Per month: residual of ending = beginning + new + expansion - contraction - churn, and GRR > 1."""
    residual = F.col("ending_arr") - (
        F.col("beginning_arr") + F.col("new_arr") + F.col("expansion_arr") - F.col("contraction_arr") - F.col("churned_arr")
    )
    grr = ratio(F.col("beginning_arr") - F.col("contraction_arr") - F.col("churned_arr"), "beginning_arr", None)
    return (
        waterfall.select("month", residual.cast("decimal(38,2)").alias("residual"), grr.alias("month_grr"))
        .withColumn("grr_above_one", F.col("month_grr") > 1)
        .withColumn("identity_ok", (F.col("residual") == 0) & ~F.coalesce(F.col("grr_above_one"), F.lit(False)))
    )


def retention(waterfall: DataFrame, start: dt.date | Column, by: list[str] | None = None) -> DataFrame:
    """Gross and net dollar retention over the window; ``start`` may be a ``by`` column that holds each window's start.

    The base is the first month's beginning ARR, else the second month's; with
    no base both ratios are 0.  Nothing is clamped, so GRR may be negative when
    customers won inside the window are lost again.
    """
    by = by or []
    second = F.add_months(F.lit(start), 1)
    ranked = waterfall.groupBy(*by).agg(
        F.sum(F.when(F.col("month") == F.lit(start), F.col("beginning_arr"))).alias("first_base"),
        F.sum(F.when(F.col("month") == second, F.col("beginning_arr"))).alias("second_base"),
        sum_money("contraction_arr").alias("c"),
        sum_money("expansion_arr").alias("x"),
        sum_money("churned_arr").alias("k"),
    )
    base = F.when(F.coalesce(F.col("first_base"), zero_money()) != 0, F.col("first_base")).otherwise(
        F.coalesce(F.col("second_base"), zero_money())
    )
    return ranked.select(
        *by,
        F.lit(start).alias("window_start"),
        base.cast("decimal(38,2)").alias("base_arr"),
        "c",
        "x",
        "k",
    ).select(
        *by,
        "window_start",
        "base_arr",
        ratio(F.col("base_arr") - F.col("c") - F.col("k"), "base_arr").alias("grr"),
        ratio(F.col("base_arr") + F.col("x") - F.col("c") - F.col("k"), "base_arr").alias("nrr"),
    )


def magic_number(bridge_totals: DataFrame, spend: DataFrame) -> DataFrame:
    """Net new ARR per dollar of sales and marketing spend, with its band."""
    joined = bridge_totals.select("window_start", "beginning_arr", "ending_arr").join(
        spend.select("window_start", F.col("sm_spend").alias("spend")), "window_start", "left"
    )
    mn = F.col("magic_number")
    return (
        joined.select(
            "window_start",
            (F.col("ending_arr") - F.col("beginning_arr")).cast("decimal(38,2)").alias("net_new_arr"),
            F.coalesce(F.col("spend"), zero_money()).alias("spend"),
        )
        .withColumn("magic_number", ratio("net_new_arr", "spend"))
        .withColumn(
            "band",
            F.when(mn < 0.5, "inefficient")
            .when(mn < 0.75, "acceptable")
            .when(mn <= 1.0, "efficient")
            .otherwise("highly efficient"),
        )
    )


def unit_economics(
    waterfall: DataFrame,
    movements: DataFrame,
    spend: DataFrame,
    start: dt.date,
    end: dt.date,
    margin: float = DEFAULT_MARGIN,
    implementation_spend: float = 0.0,
) -> DataFrame:
    """Churn rate, LTV, CAC, LTV/CAC with band, ARPU and payback months of the window."""
    last = add_months_py(end, -1)
    ret = retention(waterfall, start).select("window_start", "base_arr")
    sums = waterfall.groupBy(F.lit(start).alias("window_start")).agg(
        sum_money("new_arr").alias("n"),
        sum_money("expansion_arr").alias("x"),
        sum_money("contraction_arr").alias("c"),
        sum_money("churned_arr").alias("k"),
        F.max_by("ending_arr", "month").alias("ending_arr"),
    )
    counts = movements.groupBy(F.lit(start).alias("window_start")).agg(
        F.countDistinct(F.when(F.col("new_arr") > 0, F.col("customer_id"))).alias("new_customers"),
        F.count_if((F.col("month") == F.lit(last)) & (F.col("cur_arr") > 0)).alias("active_customers"),
    )
    cost = spend.select("window_start", (F.col("sm_spend").cast("double") + F.lit(implementation_spend)).alias("spend"))
    row = ret.join(sums, "window_start", "left").join(counts, "window_start", "left").join(cost, "window_start", "left")
    row = row.fillna(0, ["new_customers", "active_customers", "spend"])
    churn_rate = ratio(F.col("c") + F.col("k"), "base_arr")
    out = (
        row.withColumn("churn_rate", churn_rate)
        .withColumn("ltv", ratio((F.col("n") + F.col("x")).cast("double") * F.lit(margin), "churn_rate"))
        .withColumn("cac", ratio("spend", "new_customers"))
        .withColumn("ltv_cac", ratio("ltv", "cac"))
        .withColumn("arpu", ratio("ending_arr", "active_customers"))
        .withColumn("payback_months", ratio("cac", F.col("arpu") / F.lit(12) * F.lit(margin)))
    )
    lc = F.col("ltv_cac")
    band = (
        F.when(lc < 1, "losing money").when(lc < 3, "needs improvement").when(lc <= 5, "healthy").otherwise("very healthy")
    )
    return out.select(
        "window_start",
        "churn_rate",
        "ltv",
        F.col("new_customers").cast("bigint"),
        "cac",
        "ltv_cac",
        band.alias("ltv_cac_band"),
        F.col("active_customers").cast("bigint"),
        "arpu",
        "payback_months",
    )


ARR_BANDS = [(10_000, "under 10k"), (50_000, "10k-50k"), (100_000, "50k-100k")]
TOP_BAND = "100k+"


def arr_band(c: Column) -> Column:
    out = None
    for limit, label in ARR_BANDS:
        out = F.when(c < limit, label) if out is None else out.when(c < limit, label)
    return out.otherwise(TOP_BAND)


def arpu_by_segment(movements: DataFrame, customers: DataFrame, first_invoices: DataFrame, month: dt.date) -> DataFrame:
    """Active customers, ARR and ARPU at ``month`` by industry, ARR band and sign-up quarter.

    Each active customer is exploded into one row per segmentation, so the
    three breakdowns come from a single aggregation.
    """
    active = movements.filter((F.col("month") == F.lit(month)) & (F.col("cur_arr") > 0)).select(
        "customer_id", F.col("cur_arr").alias("arr")
    )
    attrs = customers.select(
        "customer_id",
        F.when(F.length(strip_ws(F.col("industry"))) > 0, F.lower(strip_ws(F.col("industry")))).alias("industry"),
    )
    cohort = first_invoices.select(
        "customer_id", F.date_format(quarter_start("first_invoice_month"), "yyyy-MM-dd").alias("cohort")
    )
    rows = active.join(attrs, "customer_id", "left").join(cohort, "customer_id", "left")
    exploded = rows.select(
        "arr",
        F.inline(
            F.array(
                F.struct(F.lit("industry").alias("dimension"), F.col("industry").alias("segment")),
                F.struct(F.lit("arr_band").alias("dimension"), arr_band(F.col("arr")).alias("segment")),
                F.struct(F.lit("cohort").alias("dimension"), F.col("cohort").alias("segment")),
            )
        ),
    )
    return (
        exploded.groupBy("dimension", "segment")
        .agg(F.count(F.lit(1)).alias("active_customers"), sum_money("arr").alias("arr"))
        .withColumn("arpu", ratio("arr", "active_customers"))
    )


def cohort_retention(revenue: DataFrame, first_invoices: DataFrame, last_month: dt.date) -> DataFrame:
    """Dollar and logo retention by sign-up quarter and months since each customer's first invoice.

    The base of (cohort, age a) is the cohort's customers whose first month plus
    a months is still on or before ``last_month``.  Base sizes come from a
    suffix sum over each customer's last observable age, and retained figures
    from the sparse revenue rows, so no customer x age grid is materialised.
    """
    firsts = first_invoices.select(
        "customer_id",
        F.col("first_invoice_month").alias("f"),
        quarter_start("first_invoice_month").alias("cohort_quarter"),
    ).filter(F.col("f") <= F.lit(last_month))
    arr = monthly_arr(revenue.filter(F.col("month") <= F.lit(last_month)))
    arr_at = arr.join(firsts, "customer_id").withColumn("age_months", months_apart("f", "month"))

    first_arr = arr_at.filter(F.col("age_months") == 0).select("customer_id", F.col("arr").alias("arr_f"))
    per_customer = firsts.join(first_arr, "customer_id", "left").select(
        "cohort_quarter",
        months_apart("f", F.lit(last_month)).alias("max_age"),
        F.coalesce(F.col("arr_f"), zero_money()).alias("arr_f"),
    )
    by_max_age = per_customer.groupBy("cohort_quarter", "max_age").agg(
        F.count(F.lit(1)).alias("n"), sum_money("arr_f").alias("arr_f")
    )
    base = (
        by_max_age.select("cohort_quarter", "n", "arr_f", F.explode(F.sequence(F.lit(0), F.col("max_age"))).alias("age_months"))
        .groupBy("cohort_quarter", "age_months")
        .agg(F.sum("n").alias("base_customers"), sum_money("arr_f").alias("base_arr"))
    )
    retained = arr_at.groupBy("cohort_quarter", "age_months").agg(
        sum_money("arr").alias("retained_arr"), F.count_if(F.col("arr") > 0).alias("active_customers")
    )
    out = base.join(retained, ["cohort_quarter", "age_months"], "left")
    return out.select(
        "cohort_quarter",
        F.col("age_months").cast("int").alias("age_months"),
        F.col("base_customers").cast("bigint").alias("base_customers"),
        F.coalesce(F.col("active_customers"), F.lit(0)).cast("bigint").alias("active_customers"),
        "base_arr",
        F.coalesce(F.col("retained_arr"), zero_money()).alias("retained_arr"),
        ratio("retained_arr", "base_arr").alias("dollar_retention"),
        ratio(F.coalesce(F.col("active_customers"), F.lit(0)), "base_customers").alias("logo_retention"),
    )


def trailing_retention(waterfall: DataFrame, first_end: dt.date) -> DataFrame:
    """Retention over the twelve months ending at each month from ``first_end`` on.

    ``waterfall`` must be dense and start eleven months before ``first_end``.
    It has one row per month, so a single ordered window over it is cheap.
    """
    from pyspark.sql import Window

    w = Window.orderBy("month")
    w12 = w.rowsBetween(-11, 0)
    rolled = waterfall.select(
        "month",
        F.lag("beginning_arr", 11).over(w).alias("first_base"),
        F.lag("beginning_arr", 10).over(w).alias("second_base"),
        F.sum("contraction_arr").over(w12).alias("c"),
        F.sum("expansion_arr").over(w12).alias("x"),
        F.sum("churned_arr").over(w12).alias("k"),
    ).filter(F.col("month") >= F.lit(first_end))
    base = F.when(F.col("first_base") != 0, F.col("first_base")).otherwise(F.coalesce(F.col("second_base"), zero_money()))
    return rolled.select(
        F.col("month").alias("window_end_month"), base.cast("decimal(38,2)").alias("base_arr"), "c", "x", "k"
    ).select(
        "window_end_month",
        "base_arr",
        ratio(F.col("base_arr") - F.col("c") - F.col("k"), "base_arr").alias("grr"),
        ratio(F.col("base_arr") + F.col("x") - F.col("c") - F.col("k"), "base_arr").alias("nrr"),
    )


def approx_active_customers_by_month(
    transactions: DataFrame, lines: DataFrame, customers: DataFrame, log_entries: int = 14
) -> DataFrame:
    """Approximate distinct invoiced customers per month, for books too large to count exactly.

    A theta sketch per month is built from partial sketches on every task;
    sketches ignore repeated rows, so no dedup shuffle is needed.  A sketch keeps
    up to 2 ** ``log_entries`` hashed ids and counts exactly until it is full; with
    the default the standard error is below 1% from then on.
    """
    known = customers.select(F.col("customer_id").alias("entity_id"))
    headers = transactions.filter(F.col("txn_type") == INVOICE).select("txn_id", "entity_id", "trandate")
    detail = lines.filter(F.col("is_mainline") == "F").select("txn_id")
    billed = detail.join(headers, "txn_id").join(known, "entity_id", "left_semi")
    sketch = F.theta_sketch_agg("entity_id", log_entries)
    return billed.groupBy(month_start("trandate").alias("month")).agg(
        F.theta_sketch_estimate(sketch).cast("bigint").alias("approx_customers")
    )


def arr_distribution_quantiles(movements: DataFrame, month: dt.date, accuracy: int = 10_000) -> DataFrame:
    """Approximate quartiles and 90th percentile of active customers' ARR at ``month``."""
    values = movements.filter((F.col("month") == F.lit(month)) & (F.col("cur_arr") > 0)).select(
        F.col("cur_arr").cast("double").alias("v")
    )
    q = values.agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("v", [0.25, 0.5, 0.75, 0.9], accuracy).alias("q"),
    )
    return q.select(
        "n",
        F.col("q")[0].alias("p25"),
        F.col("q")[1].alias("p50"),
        F.col("q")[2].alias("p75"),
        F.col("q")[3].alias("p90"),
    )


def tag_periods(rows: DataFrame, periods: DataFrame, date_col: str) -> DataFrame:
    """Tag each row with every period whose half-open window [start, end) holds its date.

    ``periods`` is a handful of named windows (see ``functions.periods``), so
    it is broadcast and each row is compared with every window in one pass;
    a row in overlapping windows appears once per window.
    """
    d = F.col(date_col)
    return rows.join(
        F.broadcast(periods), (d >= F.col("period_start")) & (d < F.col("period_end")), "inner"
    )
