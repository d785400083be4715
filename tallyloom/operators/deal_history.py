"""The states of deals over time: what moved open value between pulls, and how forecasts held.

A pulled row is a deal's state from its own pull until the deal's next row.  So
a deal's state at any date is the one row whose span holds the date, and what
changed at a pull is seen by comparing a row with the deal's row before.  No
deal is ever paired with all dates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyloom.functions.columns import ratio, sum_money, zero_money
from tallyloom.functions.dates import quarter_start
from tallyloom.operators.deals import BEST_CASE_FLOOR, COMMIT_FLOOR, coerce_deals, with_status

FORECAST_CATEGORIES = ["commit", "best_case", "early", "unforecast"]


def deal_versions(raw: DataFrame) -> DataFrame:
    """Typed states of every deal with ``until``, the pull at which the next state begins (null for the last).

    ``before`` is the deal's state before (``is_open, amount``; null for its first)
    and ``last`` its current one.  A deal has at most one state per pull.
    """
    states = with_status(coerce_deals(raw.dropDuplicates(["id", "fetched_at"])))
    deal = Window.partitionBy("deal_id").orderBy("fetched_at")
    whole = deal.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return states.select(
        "deal_id", "fetched_at", "is_open", "is_won", "amount", "probability", "closed_at",
        F.lead("fetched_at").over(deal).alias("until"),
        F.lag(F.struct("is_open", "amount")).over(deal).alias("before"),
        F.last(F.struct("is_closed", "is_won", "amount", "closed_at")).over(whole).alias("last"),
    )


def weekly_deal_bridge(raw: DataFrame) -> DataFrame:
    """Per pull, open value from opening to closing: created, reopened, repriced, won and lost.

    A deal changes only at pulls that hold a row of it, where it falls into exactly
    one movement.  Amounts that leave (won, lost) are those before the change;
    a deal first seen closed moves nothing.
    """
    is_open, was_open = F.col("is_open"), F.coalesce(F.col("before.is_open"), F.lit(False))
    known, amount, earlier = F.col("before").isNotNull(), F.col("amount"), F.col("before.amount")
    moves = {
        "created": F.when(~known & is_open, amount),
        "reopened": F.when(known & ~was_open & is_open, amount),
        "repriced": F.when(was_open & is_open, amount - earlier),
        "won": F.when(was_open & ~is_open & F.col("is_won"), earlier),
        "lost": F.when(was_open & ~is_open & ~F.col("is_won"), earlier),
    }
    # every pull appears, as it holds at least one row
    pulls = deal_versions(raw).groupBy(F.col("fetched_at").alias("pulled_at")).agg(
        *[sum_money(value).alias(name) for name, value in moves.items()]
    )
    net = F.expr("created + reopened + repriced - won - lost")
    # one row per pull, so a single ordered window over all of them stays small
    closing = F.sum(net).over(Window.orderBy("pulled_at").rowsBetween(Window.unboundedPreceding, 0))
    return pulls.withColumn("closing", closing.cast("decimal(38,2)")).select(
        "pulled_at", (F.col("closing") - net).cast("decimal(38,2)").alias("opening"), *moves, "closing"
    )


def forecast_accuracy(raw: DataFrame) -> DataFrame:
    """What became of the deals that were due in each quarter when it began.

    A quarter's forecast are the deals open at its first pull and due to close in
    it, by probability then.  A deal is won or lost if it has closed in that
    quarter since, else it slipped.  'unforecast' are deals won in the quarter
    without having been in its forecast.

    Each state is due in one quarter only, the one of its close date, so it is
    looked up in that quarter's first pull alone.
    """
    # one row per quarter
    firsts = raw.groupBy(quarter_start("fetched_at").alias("quarter")).agg(F.min("fetched_at").alias("first_pull"))
    at_first = (F.col("fetched_at") <= F.col("first_pull")) & F.coalesce(F.col("first_pull") < F.col("until"), F.lit(True))
    category = (
        F.when(F.col("probability") >= COMMIT_FLOOR, "commit")
        .when(F.col("probability") >= BEST_CASE_FLOOR, "best_case")
        .otherwise("early")
    )
    due = deal_versions(raw).withColumn("quarter", quarter_start("closed_at")).join(F.broadcast(firsts), "quarter")
    forecast = F.col("is_open") & at_first
    won = F.col("until").isNull() & F.col("last.is_closed") & F.col("last.is_won")
    # a deal both forecast and won in a quarter has two states there, which become one row
    deals = due.filter(forecast | won).groupBy("deal_id", "quarter").agg(
        F.coalesce(F.max(F.when(forecast, category)), F.lit("unforecast")).alias("category"),
        sum_money(F.when(forecast, F.col("amount"))).alias("forecast"),
        F.max("last").alias("last"),
    )
    closed = F.col("last.is_closed") & F.coalesce(quarter_start("last.closed_at") == F.col("quarter"), F.lit(False))
    is_won = F.col("last.is_won")
    sums = deals.groupBy("quarter", "category").agg(
        F.count(F.lit(1)).alias("deal_count"),
        sum_money("forecast").alias("forecast_amount"),
        sum_money(F.when(closed & is_won, F.col("last.amount"))).alias("won_amount"),
        sum_money(F.when(closed & ~is_won, F.col("forecast"))).alias("lost_amount"),
        sum_money(F.when(~closed, F.col("forecast"))).alias("slipped_amount"),
    )
    rows = firsts.select("quarter", F.explode(F.array(*map(F.lit, FORECAST_CATEGORIES))).alias("category"))
    amounts = ["forecast_amount", "won_amount", "lost_amount", "slipped_amount"]
    return rows.join(sums, ["quarter", "category"], "left").select(
        "quarter",
        "category",
        F.coalesce("deal_count", F.lit(0)).alias("deal_count"),
        *[F.coalesce(F.col(a), zero_money()).alias(a) for a in amounts],
        ratio("won_amount", "forecast_amount").alias("hit_rate"),
    )
