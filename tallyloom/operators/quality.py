"""Discovery listings and data-quality checks over the raw extracts.

Checks are aggregates keyed by business keys (txn_id, customer, table and
month), so each runs as one or two shuffles however large the extracts are.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.functions.columns import ratio, sum_money, zero_money
from tallyloom.functions.dates import month_start
from tallyloom.functions.text import erp_flag, strip_ws
from tallyloom.sources.tables import RECORD_KEYS


def chart_of_accounts(accounts: DataFrame) -> DataFrame:
    """The chart of accounts by number (text order, nulls last), then id."""
    return accounts.select(
        "account_id", "account_number", "account_name", "account_type", "general_rate",
        erp_flag("is_inactive").alias("is_inactive"), "parent_id", "description",
    ).orderBy(F.asc_nulls_last("account_number"), "account_id")


def dimension_catalog(org_units: DataFrame) -> DataFrame:
    """Departments, classes, subsidiaries (with country) and locations in one listing."""
    return org_units.select(
        "kind",
        F.col("unit_id").alias("id"),
        "name",
        "parent_id",
        erp_flag("is_inactive").alias("is_inactive"),
        F.when(F.col("kind") == "subsidiary", F.col("country")).alias("country"),
    ).orderBy("kind", "name", "id")


def transaction_type_profile(transactions: DataFrame) -> DataFrame:
    """Count, first and last date per transaction type over distinct headers, most frequent first."""
    return (
        transactions.dropDuplicates(["txn_id"])
        .groupBy("txn_type")
        .agg(
            F.count(F.lit(1)).alias("record_count"),
            F.min("trandate").alias("earliest_date"),
            F.max("trandate").alias("latest_date"),
        )
        .orderBy(F.desc("record_count"), "txn_type")
    )


def record_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows, distinct rows and distinct record ids per table, stacked into one result.

    Each table is scanned once: copies are counted per distinct row, and the
    three figures are aggregates of those counts.  Record ids are the first
    column, or (txn_id, line_id) for the two line tables.
    """
    parts = []
    for name, df in tables.items():
        keys = RECORD_KEYS[name] if name in ("erp_transaction_lines", "ledger_lines") else [df.columns[0]]
        copies = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
        parts.append(
            copies.agg(
                F.sum("_copies").cast("bigint").alias("row_count"),
                F.count(F.lit(1)).alias("distinct_rows"),
                F.countDistinct(*keys).alias("distinct_ids"),
            ).select(F.lit(name).alias("object_name"), "row_count", "distinct_rows", "distinct_ids")
        )
    return reduce(DataFrame.unionByName, parts)


def _blank(c: Column) -> Column:
    return c.isNull() | (F.length(F.regexp_replace(c, r"\s", "")) == 0)


def field_completeness(rows: DataFrame, fields: list[str], threshold: float = 0.5) -> DataFrame:
    """Populated and empty counts per field in one pass, flagging fields mostly empty."""
    agg = rows.agg(
        F.count(F.lit(1)).alias("_n"), *[F.count_if(_blank(F.col(f))).alias(f) for f in fields]
    )
    long = agg.unpivot(["_n"], fields, "field", "empty")
    return long.select(
        "field",
        (F.col("_n") - F.col("empty")).cast("bigint").alias("populated"),
        F.col("empty").cast("bigint").alias("empty"),
        ratio("empty", "_n").alias("empty_share"),
        (ratio("empty", "_n") > F.lit(threshold)).alias("mostly_empty"),
    )


def cross_system_reconciliation(erp: DataFrame, crm: DataFrame, threshold: float = 0.10) -> DataFrame:
    """ERP against CRM amounts per customer; gaps above ``threshold`` of the ERP side are flagged.

    ``erp`` and ``crm`` are (customer_id, amount) already summed per customer.
    The ERP is the book of record, so it is named authoritative.
    """
    e = erp.select("customer_id", F.col("amount").alias("erp_amount"))
    c = crm.select("customer_id", F.col("amount").alias("crm_amount"))
    j = e.join(c, "customer_id", "full_outer")
    ea = F.coalesce(F.col("erp_amount"), zero_money()).cast("decimal(38,2)")
    ca = F.coalesce(F.col("crm_amount"), zero_money()).cast("decimal(38,2)")
    out = j.select("customer_id", ea.alias("erp_amount"), ca.alias("crm_amount"))
    out = out.withColumn("gap", (F.col("erp_amount") - F.col("crm_amount")).cast("decimal(38,2)"))
    out = out.withColumn("gap_share", ratio("gap", "erp_amount", None))
    flagged = (F.col("gap_share").isNull() & (F.col("crm_amount") != 0)) | (F.abs(F.col("gap_share")) > threshold)
    return out.withColumn("flagged", F.coalesce(flagged, F.lit(False))).withColumn("authoritative", F.lit("ERP"))


def control_rows(checks: list[tuple[str, DataFrame, DataFrame]]) -> DataFrame:
    """Stack (check_name, expected, actual, ok) from one-row expected/actual frames (column 'v')."""
    parts = []
    for name, expected, actual in checks:
        e = expected.select(F.lit(name).alias("check_name"), F.col("v").cast("decimal(38,2)").alias("expected"))
        a = actual.select(F.lit(name).alias("check_name"), F.col("v").cast("decimal(38,2)").alias("actual"))
        parts.append(e.join(a, "check_name"))
    out = reduce(DataFrame.unionByName, parts)
    return out.withColumn("ok", F.coalesce(F.col("expected") == F.col("actual"), F.lit(False)))


def unbalanced_transactions(transactions: DataFrame, ledger: DataFrame) -> DataFrame:
    """Transactions whose ledger lines do not net to zero, or lacking header or lines.

    A transaction without a header is reported as 'no_header' even when it is
    also out of balance; the net is always shown.  Hardly any line is a copy, so
    lines are dealt out by transaction before anything is held in memory: one
    shuffle serves removing copies, summing and the join, in parts of the session's
    number of shuffle partitions.
    """
    parts = int(ledger.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    lines = (
        ledger.select("txn_id", "line_id", "amount")
        .repartition(parts, "txn_id")
        .dropDuplicates(["txn_id", "line_id"])
        .groupBy("txn_id")
        .agg(F.sum("amount").cast("decimal(38,2)").alias("net"), F.count(F.lit(1)).alias("line_count"))
    )
    heads = transactions.select("txn_id").repartition(parts, "txn_id").distinct().withColumn("has_header", F.lit(True))
    j = lines.join(heads, "txn_id", "full_outer")
    has_lines = F.col("line_count").isNotNull()
    has_header = F.coalesce(F.col("has_header"), F.lit(False))
    problem = (
        F.when(has_lines & ~has_header, "no_header")
        .when(~has_lines & has_header, "no_lines")
        .when(F.col("net") != 0, "unbalanced")
    )
    return j.select(
        "txn_id",
        problem.alias("problem"),
        F.coalesce(F.col("net"), zero_money()).alias("net"),
        F.coalesce(F.col("line_count"), F.lit(0)).cast("bigint").alias("line_count"),
    ).filter(F.col("problem").isNotNull())


def invoice_ledger_tieout(
    transactions: DataFrame, lines: DataFrame, ledger: DataFrame, accounts: DataFrame
) -> DataFrame:
    """Invoices whose document total, detail lines and receivable posting disagree.

    All three sides are summed per txn_id before they meet, so the joins are
    one row per invoice on each side.  A missing side counts as 0.
    """
    invoices = transactions.filter(F.col("txn_type") == "CustInvc").select("txn_id").distinct()
    main = erp_flag("is_mainline")
    doc = (
        lines.dropDuplicates(["txn_id", "line_id"])
        .join(invoices, "txn_id", "left_semi")
        .groupBy("txn_id")
        .agg(
            sum_money(F.when(main, F.coalesce(F.col("amount"), F.lit(0)))).alias("header_total"),
            sum_money(F.when(~main, F.coalesce(F.col("amount"), F.lit(0)))).alias("detail_total"),
        )
    )
    ar = accounts.filter(F.col("account_type") == "AcctRec").select("account_id")
    recv = (
        ledger.join(F.broadcast(ar), "account_id", "left_semi")
        .dropDuplicates(["txn_id", "line_id"])
        .join(invoices, "txn_id", "left_semi")
        .groupBy("txn_id")
        .agg(sum_money("amount").alias("receivable"))
    )
    j = invoices.join(doc, "txn_id", "left").join(recv, "txn_id", "left")
    h = F.coalesce(F.col("header_total"), zero_money())
    d = F.coalesce(F.col("detail_total"), zero_money())
    r = F.coalesce(F.col("receivable"), zero_money())
    return j.select("txn_id", h.alias("header_total"), d.alias("detail_total"), r.alias("receivable")).filter(
        (F.col("header_total") != F.col("detail_total")) | (F.col("header_total") != F.col("receivable"))
    )


def duplicate_rows_by_month(name: str, rows: DataFrame, month: Column) -> DataFrame:
    """Rows, distinct rows and repeats of one extract per month.

    One aggregation over every column counts each distinct row's copies; a
    second, small one sums them per month.
    """
    cols = rows.columns
    tagged = rows.select(*cols, month.alias("_month"))
    copies = tagged.groupBy(*cols, "_month").agg(F.count(F.lit(1)).alias("_copies"))
    per = copies.groupBy("_month").agg(
        F.sum("_copies").cast("bigint").alias("row_count"), F.count(F.lit(1)).alias("distinct_rows")
    )
    return per.select(
        F.lit(name).alias("table_name"),
        F.col("_month").alias("month"),
        "row_count",
        F.col("distinct_rows").cast("bigint"),
        (F.col("row_count") - F.col("distinct_rows")).cast("bigint").alias("repeats"),
    )


def duplicate_row_report(transactions: DataFrame, lines: DataFrame, ledger: DataFrame, deals: DataFrame) -> DataFrame:
    """Exact repeated rows per raw extract and month, before any removal."""
    header_month = transactions.select("txn_id", month_start("trandate").alias("_hm")).distinct()
    parts = [
        duplicate_rows_by_month("erp_transactions", transactions, month_start("trandate")),
        _lines_by_header_month("erp_transaction_lines", lines, header_month),
        _lines_by_header_month("ledger_lines", ledger, header_month),
        duplicate_rows_by_month("crm_deals", deals, month_start("fetched_at")),
    ]
    return reduce(DataFrame.unionByName, parts)


def _lines_by_header_month(name: str, rows: DataFrame, header_month: DataFrame) -> DataFrame:
    """Like ``duplicate_rows_by_month`` with the month of each line's transaction header.

    Copies are counted per distinct line first; only those counts (one row per
    distinct line) meet the header months.
    """
    cols = rows.columns
    copies = rows.groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies"))
    tagged = copies.join(header_month, "txn_id", "left")
    per = tagged.groupBy(F.col("_hm").alias("month")).agg(
        F.sum("_copies").cast("bigint").alias("row_count"), F.count(F.lit(1)).alias("distinct_rows")
    )
    return per.select(
        F.lit(name).alias("table_name"),
        "month",
        "row_count",
        F.col("distinct_rows").cast("bigint"),
        (F.col("row_count") - F.col("distinct_rows")).cast("bigint").alias("repeats"),
    )


def property_catalog(properties: DataFrame) -> DataFrame:
    """Metadata of every CRM property, one row per object type and name.

    ``options`` joins the option labels by '; ' in display order; options without a
    place come last, in the order stored, and one without a label shows its
    value.  It is null for properties without options.  Text is trimmed, and a
    property without a label goes by its name.
    """
    text = lambda c: F.nullif(strip_ws(c), F.lit(""))
    shown = F.transform(
        "options",
        lambda o, i: F.struct(
            o["displayOrder"].isNull().alias("unplaced"), o["displayOrder"].alias("at"), i.alias("i"),
            F.coalesce(text(o["label"]), o["value"], F.lit("")).alias("label"),
        ),
    )
    labels = F.transform(F.array_sort(shown), lambda o: o["label"])
    return properties.dropDuplicates(["object_type", "name"]).select(
        "object_type", "name", F.coalesce(text("label"), F.col("name")).alias("label"), "type", "field_type", "group_name",
        "description", F.coalesce("has_unique_value", F.lit(False)).alias("has_unique_value"),
        F.coalesce("hidden", F.lit(False)).alias("hidden"),
        F.when(F.size("options") > 0, F.array_join(labels, "; ")).alias("options"),
    )
