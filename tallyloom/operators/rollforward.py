"""Rollforward of balance sheet accounts: opening balance, movements by kind of transaction, closing."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyloom.functions.columns import zero_money
from tallyloom.operators.ledger import gl_lines, monthly_periods

# Transaction types of each movement; any other type is 'other'.
MOVEMENTS = {
    "invoices": ["CustInvc"],
    "receipts": ["CustPymt", "CashSale"],
    "credits": ["CustCred"],
    "bills": ["VendBill", "ExpRept"],
    "journals": ["Journal"],
}
COLUMNS = [*MOVEMENTS, "other"]


def period_movements(ledger: DataFrame, transactions: DataFrame, periods: DataFrame) -> DataFrame:
    """Ledger amounts per account and monthly posting period, one column per kind of transaction."""
    kind = F.lit("other")
    for name, types in MOVEMENTS.items():
        kind = F.when(F.col("txn_type").isin(types), name).otherwise(kind)
    lines = gl_lines(ledger, transactions, monthly_periods(periods), headers=["txn_type"]).withColumn("kind", kind)
    return lines.groupBy("account_id", F.col("posting_period_id").alias("period_id")).agg(
        *[F.coalesce(F.sum(F.when(F.col("kind") == c, F.col("amount"))), F.lit(0)).alias(c) for c in COLUMNS]
    )


def account_rollforward(per_period: DataFrame, accounts: DataFrame, periods: DataFrame, classes: DataFrame) -> DataFrame:
    """Per balance sheet or unmapped account and month: opening, six movements and closing, debit positive.

    An account has every month from its first with a line to the last month in
    which the ledger has any, and each opening is the closing before.
    ``per_period`` are the ledger's ``period_movements``; months without lines are
    filled in on them.
    """
    months = monthly_periods(periods)
    sums = per_period.join(F.broadcast(months), "period_id").groupBy(
        "account_id", F.trunc("period_start", "month").alias("month")
    ).agg(*[F.sum(c).cast("decimal(38,2)").alias(c) for c in COLUMNS])

    # From here on there is at most one row per account and month of the chart.
    chart = accounts.select("account_id", "account_number", "account_name")
    known = sums.join(chart, "account_id").withColumn("end", F.max("month").over(Window.partitionBy()))
    balance = classes.filter(F.col("statement").isin("balance", "unmapped")).select("account_id")
    entry = F.struct("month", F.struct(*COLUMNS))
    per_account = known.join(balance, "account_id", "left_semi").groupBy(*chart.columns).agg(
        F.min("month").alias("first"), F.first("end").alias("end"), F.map_from_entries(F.collect_list(entry)).alias("found")
    )
    every = F.explode(F.sequence("first", "end", F.expr("interval 1 month"))).alias("month")
    dense = per_account.select(*chart.columns, "found", every)
    moved = F.try_element_at("found", "month")
    dense = dense.select(*chart.columns, "month", *[F.coalesce(moved[c], zero_money()).alias(c) for c in COLUMNS])
    change = sum((F.col(c) for c in COLUMNS), F.lit(0))
    so_far = Window.partitionBy("account_id").orderBy("month")
    closing = F.sum(change).over(so_far).cast("decimal(38,2)")
    return dense.withColumn("closing", closing).select(
        "account_id", "month", "account_number", "account_name",
        (F.col("closing") - change).cast("decimal(38,2)").alias("opening"), *COLUMNS, "closing",
    )
