"""Vendor spend per year, for contract reviews."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyloom.functions.columns import ratio, zero_money
from tallyloom.functions.ranking import rank_with_totals
from tallyloom.functions.text import erp_flag


def vendor_spend(transactions: DataFrame, lines: DataFrame) -> DataFrame:
    """Bills and spend per vendor and year, beside the year before and the vendor's place among all.

    A bill counts with its main line, under the year of its date.  Bills without a
    vendor form one vendor of their own, null.  Headers and lines meet on the
    transaction, and everything per bill happens in that one shuffle.
    """
    bills = transactions.filter(F.col("txn_type") == "VendBill").select("txn_id", F.col("entity_id").alias("vendor_id"), "trandate")
    totals = lines.filter(erp_flag("is_mainline")).select("txn_id", "line_id", "amount")
    per_bill = (
        bills.dropDuplicates(["txn_id"])
        .join(totals, "txn_id", "left")
        .dropDuplicates(["txn_id", "line_id"])
        .groupBy("txn_id", "vendor_id", "trandate")
        .agg(F.sum("amount").alias("amount"))
    )
    yearly = per_bill.groupBy("vendor_id", F.year("trandate").alias("year")).agg(
        F.count(F.lit(1)).alias("bill_count"),
        F.size(F.collect_set(F.month("trandate"))).cast("bigint").alias("months_billed"),
        F.coalesce(F.sum("amount").cast("decimal(38,2)"), zero_money()).alias("spend"),
    )
    years = Window.partitionBy("vendor_id").orderBy("year")
    before = F.when(F.lag("year").over(years) == F.col("year") - 1, F.lag("spend").over(years))
    yearly = yearly.withColumn("previous_spend", F.coalesce(before, zero_money()))
    ranked = rank_with_totals(yearly, "year", [F.desc("spend"), F.asc_nulls_last("vendor_id")], "spend")
    return ranked.select(
        *yearly.columns, ratio("spend", "total").alias("share"), F.col("rank").cast("int").alias("spend_rank"),
        ratio("running", "total").alias("running_share"),
    )
