"""Key callouts of the monthly flash: what moved net income, and which account was behind it."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def flash_callouts(gl: DataFrame, classes: DataFrame, start: dt.date, end: dt.date, top: int = 3) -> DataFrame:
    """The ``top`` income statement lines that moved net income most against the month before.

    ``gl`` is ``ledger.gl_by_account_period`` from the month before ``start`` up to ``end``
    (exclusive).  An effect is positive when it raises net income.  Every amount
    counts against its own month and in favour of the next, so accounts
    without lines in either month need no filling in.  The driver is the account
    with the largest effect in the line's own direction.
    """
    income = classes.filter(F.col("statement") == "income").select("account_id", "section", "line_item")
    amount, month = F.col("amount"), F.trunc("period_start", "month")
    both = F.array(
        F.struct(month.alias("month"), (-amount).alias("effect")),
        F.struct(F.add_months(month, 1).alias("month"), amount.alias("effect")),
    )
    moved = gl.join(income, "account_id").select("account_id", "account_name", "section", "line_item", F.inline(both))
    moved = moved.filter((F.col("month") >= F.lit(start)) & (F.col("month") < F.lit(end)))
    per_account = moved.groupBy("month", "section", "line_item", "account_id", "account_name").agg(F.sum("effect").alias("effect"))
    account = F.struct("account_id", "account_name", "effect")
    lines = per_account.groupBy("month", "section", "line_item").agg(
        F.sum("effect").cast("decimal(38,2)").alias("effect"),
        F.max_by(account, F.struct("effect", -F.col("account_id"))).alias("most"),
        F.min_by(account, F.struct("effect", "account_id")).alias("least"),
    )
    # a month has as many rows as the income statement has lines
    months = Window.partitionBy("month")
    lines = lines.withColumn("net_income_change", F.sum("effect").over(months).cast("decimal(38,2)")).filter(F.col("effect") != 0)
    ranked = lines.withColumn("rank", F.row_number().over(months.orderBy(F.abs("effect").desc(), "line_item", "section")))
    driver = F.when(F.col("effect") > 0, F.col("most")).otherwise(F.col("least"))
    return ranked.filter(F.col("rank") <= top).withColumn("driver", driver).select(
        "month", "rank", "section", "line_item", "effect",
        F.col("driver.account_id").alias("driver_account_id"), F.col("driver.account_name").alias("driver_account_name"),
        F.col("driver.effect").cast("decimal(38,2)").alias("driver_effect"), "net_income_change",
    )
