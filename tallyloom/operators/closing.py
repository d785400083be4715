"""After the close: how long each entity took, what is still open, and what changed once its books were locked."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.functions.columns import zero_money
from tallyloom.functions.text import strip_ws
from tallyloom.operators.ledger import monthly_periods
from tallyloom.operators.planning import CLOSE_TASKS

# The task that locks the books of a month, by its place in the checklist.
LOCK_TASK = [task for _, task, _ in CLOSE_TASKS].index("Close period in ERP") + 1


def close_summary(status: DataFrame, lock_task: int = LOCK_TASK) -> DataFrame:
    """Task counts per entity and month, when its books were locked, and after how many business days.

    ``status`` is ``planning.close_task_status``.  Business days are weekdays after
    the month's end, up to and including the day of locking: 0 for books locked
    within the month, null while they are open.
    """
    locked_at = F.max(F.when(F.col("task_no") == lock_task, F.col("completed_at")))
    counts = status.groupBy("subsidiary_id", "month").agg(
        *[F.count_if(F.col("state") == s).alias(s) for s in ("complete", "blocked")],
        *[F.count_if(F.col("status") == s).alias(s) for s in ("red", "amber", "green")],
        locked_at.alias("locked_at"),
    )
    first, last = F.add_months("month", 1), F.to_date("locked_at")
    weekdays = F.size(F.filter(F.sequence(first, last), lambda day: F.weekday(day) < 5))
    return counts.withColumn("days_to_lock", F.when(last < first, 0).when(last >= first, weekdays))


def open_items(status: DataFrame, updates: DataFrame) -> DataFrame:
    """Tasks not yet complete, each with the note of its newest update (``planning.latest_task_updates``)."""
    notes = updates.select("subsidiary_id", "month", "task_no", F.col("u.note").alias("note"))
    return status.filter(F.col("state") != "complete").join(notes, ["subsidiary_id", "month", "task_no"], "left")


def task_timeline(status: DataFrame, log: DataFrame) -> DataFrame:
    """When each task was first in progress and when it was completed; either may be null."""
    started = log.filter(F.lower(strip_ws("status")) == "in progress").groupBy("subsidiary_id", "month", "task_no").agg(
        F.min("logged_at").alias("started_at")
    )
    return status.join(started, ["subsidiary_id", "month", "task_no"], "left").select(
        "subsidiary_id", "month", "task_no", "task", "started_at", "completed_at"
    )


def post_close_changes(
    summary: DataFrame, transactions: DataFrame, periods: DataFrame, ledger: DataFrame, classes: DataFrame
) -> DataFrame:
    """Transactions entered or edited after their entity's books of the month were locked.

    ``summary`` is ``close_summary``.  ``income_effect`` is what all income statement
    lines of the transaction add to net income.  Headers are reduced to the late
    ones first, and only the ledger lines of those are shuffled and summed.
    """
    months = monthly_periods(periods).select(
        F.col("period_id").alias("posting_period_id"), F.trunc("period_start", "month").alias("month")
    )
    locks = summary.filter(F.col("locked_at").isNotNull()).select("subsidiary_id", "month", "locked_at")
    headers = transactions.select("txn_id", "txn_type", "subsidiary_id", "posting_period_id", "last_modified")
    # both are calendars: one row per period, and one per entity and month
    late = (
        headers.join(F.broadcast(months), "posting_period_id")
        .join(F.broadcast(locks), ["subsidiary_id", "month"])
        .filter(F.col("last_modified") > F.col("locked_at"))
        .dropDuplicates(["txn_id"])
    )
    income = classes.filter(F.col("statement") == "income").select("account_id")
    lines = ledger.select("txn_id", "line_id", "account_id", "amount").join(income, "account_id", "left_semi")
    effect = (
        lines.join(late.select("txn_id"), "txn_id", "left_semi")
        .dropDuplicates(["txn_id", "line_id"])
        .groupBy("txn_id")
        .agg((-F.sum("amount")).cast("decimal(38,2)").alias("effect"))
    )
    return late.join(effect, "txn_id", "left").select(
        "txn_id", "txn_type", "subsidiary_id", "month", "locked_at", "last_modified",
        F.coalesce("effect", zero_money()).alias("income_effect"),
    )
