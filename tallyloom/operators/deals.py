"""Sales pipeline: typed current deals, coverage, velocity, funnel, aging and rep tables.

CRM pulls are incremental: a deal appears again in every weekly pull after it
changed.  The *current* deals are each id's newest row, found with an
aggregate (``max_by`` over fetched_at) that collapses repeats map-side, so a
deal pulled many times never concentrates in one task.

Flags stay independent as the CRM sets them: a deal flagged won but not
closed is both open and won.  Probabilities are percents; amounts decimal.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyloom.functions.columns import ratio, sum_money
from tallyloom.functions.dates import month_start, whole_days
from tallyloom.functions.text import crm_flag, crm_timestamp, digits_to_long, fraction_to_percent, plain_number
from tallyloom.sources.tables import DEAL_PROPERTIES

UNASSIGNED = "Unassigned"
UNKNOWN_STAGE_ORDER = 99
COMMIT_FLOOR = 80
BEST_CASE_FLOOR = 50


def dedup_latest(df: DataFrame, keys: list[str], order_by: str, columns: list[str] | None = None) -> DataFrame:
    """Newest row per key by ``order_by``; rows tied on (keys, order_by) must be copies.

    A grouped ``max_by`` of the row struct: partial aggregation keeps one row
    per key per task before the shuffle, which is what makes a hot key cheap.
    """
    columns = columns or [c for c in df.columns if c not in keys]
    latest = df.groupBy(*keys).agg(F.max_by(F.struct(*columns), order_by).alias("r"))
    return latest.select(*keys, *[F.col(f"r.{c}").alias(c) for c in columns])


def latest_deal_rows(raw: DataFrame) -> DataFrame:
    """Each deal id's newest pulled row, raw text unchanged."""
    return dedup_latest(raw, ["id"], "fetched_at", ["fetched_at", *DEAL_PROPERTIES])


def coerce_deals(raw: DataFrame) -> DataFrame:
    """Type raw CRM deal text with the CRM's lenient rules (one output row per input row)."""
    return raw.select(
        F.col("id").alias("deal_id"),
        "fetched_at",
        F.col("dealname").alias("deal_name"),
        plain_number("amount").alias("amount"),
        F.col("dealstage").alias("stage_id"),
        F.col("pipeline").alias("pipeline_id"),
        F.col("hubspot_owner_id").alias("owner_id"),
        fraction_to_percent("hs_deal_stage_probability").alias("probability"),
        crm_timestamp("createdate").alias("created_at"),
        crm_timestamp("closedate").alias("closed_at"),
        crm_timestamp("hs_lastmodifieddate").alias("modified_at"),
        crm_flag("hs_is_closed").alias("is_closed"),
        crm_flag("hs_is_closed_won").alias("is_won"),
        digits_to_long("erp_customer_id").alias("erp_customer_id"),
    )


def current_deals(raw: DataFrame) -> DataFrame:
    """Typed current deals: newest row per id, then coerced."""
    return coerce_deals(latest_deal_rows(raw))


def with_status(deals: DataFrame) -> DataFrame:
    """Add is_open, is_lost (is_won is the CRM flag itself)."""
    return deals.withColumn("is_open", ~F.col("is_closed")).withColumn(
        "is_lost", F.col("is_closed") & ~F.col("is_won")
    )


def deal_status(deals: DataFrame) -> DataFrame:
    return with_status(deals).select("deal_id", "is_open", "is_won", "is_lost")


def weighted(amount: Column, probability: Column) -> Column:
    """amount x probability / 100 as decimal(38,6)."""
    return (amount * probability / F.lit(100)).cast("decimal(38,6)")


def _sum_weighted(c: Column) -> Column:
    return F.coalesce(F.sum(c).cast("decimal(38,6)"), F.lit(0).cast("decimal(38,6)"))


def deal_coverage(deals: DataFrame, quota: str) -> DataFrame:
    """Open count, open and weighted amounts, and their coverage of ``quota`` (0 when quota <= 0)."""
    d = with_status(deals)
    q = F.lit(quota).cast("decimal(18,2)")
    agg = d.agg(
        F.count_if("is_open").alias("open_count"),
        sum_money(F.when(F.col("is_open"), F.col("amount"))).alias("open_amount"),
        _sum_weighted(F.when(F.col("is_open"), weighted(F.col("amount"), F.col("probability")))).alias("weighted_amount"),
    )
    cov = lambda c: F.when(q > 0, F.col(c).cast("double") / q.cast("double")).otherwise(F.lit(0.0))
    return agg.select(
        "open_count",
        "open_amount",
        "weighted_amount",
        q.alias("quota"),
        cov("open_amount").alias("coverage"),
        cov("weighted_amount").alias("weighted_coverage"),
    )


def cycle_days() -> Column:
    """Whole days from creation to close of a won deal with both dates, else null."""
    return F.when(
        F.col("is_won") & F.col("created_at").isNotNull() & F.col("closed_at").isNotNull(),
        whole_days("created_at", "closed_at"),
    )


def velocity_aggregates() -> list[Column]:
    """Aggregates shared by the velocity report, its per-period and per-owner forms."""
    return [
        F.count_if("is_won").alias("won_count"),
        F.count_if("is_lost").alias("lost_count"),
        F.coalesce(F.avg(cycle_days()), F.lit(0.0)).alias("avg_cycle_days"),
        F.coalesce(F.avg(F.when(F.col("is_won"), F.col("amount")).cast("double")), F.lit(0.0)).alias("avg_deal_size"),
    ]


def sales_velocity(deals: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Win rate, mean cycle days, mean won size and velocity = open x rate x size / cycle."""
    by = by or []
    d = with_status(deals)
    agg = d.groupBy(*by).agg(F.count_if("is_open").alias("open_count"), *velocity_aggregates())
    win_rate = ratio("won_count", F.col("won_count") + F.col("lost_count"))
    return agg.withColumn("win_rate", win_rate).select(
        *by,
        F.col("open_count").cast("bigint"),
        F.col("won_count").cast("bigint"),
        F.col("lost_count").cast("bigint"),
        "win_rate",
        "avg_cycle_days",
        "avg_deal_size",
        F.when(
            F.col("avg_cycle_days") > 0,
            F.col("open_count") * F.col("win_rate") * F.col("avg_deal_size") / F.col("avg_cycle_days"),
        )
        .otherwise(0.0)
        .alias("velocity"),
    )


def forecast_categories(deals: DataFrame) -> DataFrame:
    """Open amount by commit (>= 80%), best case (50-80%) and pipeline (< 50%), plus won amount."""
    d = with_status(deals)
    p = F.col("probability")
    open_amt = lambda cond: sum_money(F.when(F.col("is_open") & cond, F.col("amount")))
    return d.agg(
        open_amt(p >= COMMIT_FLOOR).alias("commit"),
        open_amt((p >= BEST_CASE_FLOOR) & (p < COMMIT_FLOOR)).alias("best_case"),
        open_amt(p < BEST_CASE_FLOOR).alias("pipeline_category"),
        sum_money(F.when(F.col("is_won"), F.col("amount"))).alias("closed_won_value"),
    )


def stage_funnel(deals: DataFrame, stages: DataFrame) -> DataFrame:
    """Open deals per stage with the stage's own probability; unknown stages sort last (order 99).

    Deals are aggregated per stage first, so the stage table only meets one
    row per stage.
    """
    per_stage = (
        with_status(deals)
        .filter(F.col("is_open") & F.col("stage_id").isNotNull())
        .groupBy("stage_id")
        .agg(
            F.count(F.lit(1)).alias("deal_count"),
            sum_money("amount").alias("total_value"),
            F.avg(F.col("amount").cast("double")).alias("avg_amount"),
        )
    )
    dim = stages.select("stage_id", "stage_label", "display_order", F.col("probability").alias("stage_probability"))
    joined = per_stage.join(dim, "stage_id", "left")
    prob = F.coalesce(F.col("stage_probability"), F.lit(0).cast("decimal(7,4)"))
    return joined.select(
        "stage_id",
        F.coalesce(F.col("stage_label"), F.col("stage_id")).alias("stage_label"),
        F.coalesce(F.col("display_order"), F.lit(UNKNOWN_STAGE_ORDER)).cast("int").alias("display_order"),
        F.col("deal_count").cast("bigint"),
        "total_value",
        "avg_amount",
        weighted(F.col("total_value"), prob).alias("weighted_value"),
    ).orderBy("display_order", "stage_id")


def _labels(deals: DataFrame, stages: DataFrame, owners: DataFrame) -> DataFrame:
    stage_names = stages.select("stage_id", "stage_label")
    owner_names = owners.select("owner_id", "owner_name")
    return (
        deals.join(stage_names, "stage_id", "left")
        .join(owner_names, "owner_id", "left")
        .withColumn("stage_label", F.coalesce(F.col("stage_label"), F.col("stage_id")))
        .withColumn("owner_name", F.coalesce(F.col("owner_name"), F.lit(UNASSIGNED)))
    )


def deal_aging(deals: DataFrame, stages: DataFrame, owners: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Open deals with labels and whole days since last modification, oldest first."""
    open_deals = with_status(deals).filter("is_open")
    days = F.coalesce(whole_days("modified_at", F.lit(as_of)), F.lit(0)).cast("bigint")
    return (
        _labels(open_deals, stages, owners)
        .select(
            "deal_id",
            "deal_name",
            "amount",
            "stage_id",
            "stage_label",
            "owner_id",
            "owner_name",
            days.alias("days_since_modified"),
            "pipeline_id",
        )
        .orderBy(F.desc("days_since_modified"), "deal_id")
    )


def stale_flags(aging: DataFrame, median_by: list[str] | None = None, factor: float = 2.0) -> DataFrame:
    """Flag deals idle for more than ``factor`` x the exact median age of their group.

    The median is an exact percentile over whole days, whose distinct values
    are few, so its buffer stays small however many deals there are.  With no
    ``median_by`` the whole book is one group.
    """
    keyed = aging.withColumn("_scope", F.lit("all")) if not median_by else aging
    keys = median_by or ["_scope"]
    medians = keyed.groupBy(*keys).agg(F.median("days_since_modified").cast("double").alias("median_days"))
    out = keyed.join(F.broadcast(medians), keys, "left")
    return out.withColumn(
        "is_stale", F.coalesce(F.col("days_since_modified") > F.lit(factor) * F.col("median_days"), F.lit(False))
    ).drop("_scope")


def rep_performance(deals: DataFrame, owners: DataFrame) -> DataFrame:
    """Per owner id: open pipeline, weighted value, wins, losses, win rate, won value, cycle.

    Null owners are left out; an owner id missing from the owner table is its
    own 'Unassigned' row.
    """
    d = with_status(deals).filter(F.col("owner_id").isNotNull())
    per_owner = d.groupBy("owner_id").agg(
        F.count_if("is_open").alias("open_deals"),
        sum_money(F.when(F.col("is_open"), F.col("amount"))).alias("pipeline_value"),
        _sum_weighted(F.when(F.col("is_open"), weighted(F.col("amount"), F.col("probability")))).alias("weighted_value"),
        F.count_if("is_won").alias("closed_won"),
        F.count_if("is_lost").alias("closed_lost"),
        sum_money(F.when(F.col("is_won"), F.col("amount"))).alias("total_won_value"),
        F.coalesce(F.avg(cycle_days()), F.lit(0.0)).alias("avg_cycle_days"),
    )
    names = owners.select("owner_id", "owner_name")
    return (
        per_owner.join(names, "owner_id", "left")
        .select(
            "owner_id",
            F.coalesce(F.col("owner_name"), F.lit(UNASSIGNED)).alias("owner_name"),
            F.col("open_deals").cast("bigint"),
            "pipeline_value",
            "weighted_value",
            F.col("closed_won").cast("bigint"),
            F.col("closed_lost").cast("bigint"),
            ratio("closed_won", F.col("closed_won") + F.col("closed_lost")).alias("win_rate"),
            "total_won_value",
            "avg_cycle_days",
        )
        .orderBy(F.desc("pipeline_value"), "owner_id")
    )


def stage_sequence(stages: DataFrame) -> DataFrame:
    """(pipeline_id, stage_id, next_stage_id, is_closed) in display order, ties by stage id.

    The window runs over the small stage table only, partitioned by pipeline.
    """
    w = Window.partitionBy("pipeline_id").orderBy("display_order", "stage_id")
    return stages.select(
        "pipeline_id", "stage_id", "is_closed", F.lead("stage_id").over(w).alias("next_stage_id")
    )


def stage_conversion(history: DataFrame, stages: DataFrame) -> DataFrame:
    """Share of deals entering each open stage that later enter the pipeline's next stage.

    ``history`` is flattened (deal_id, stage_id, entered_at).  One aggregate
    per (deal, stage) keeps the first and last entry; a deal advanced from N
    when its last entry of N+1 is after its first entry of N.
    """
    seq = stage_sequence(stages).filter(F.col("next_stage_id").isNotNull() & ~F.col("is_closed"))
    spans = history.groupBy("deal_id", "stage_id").agg(
        F.min("entered_at").alias("first_in"), F.max("entered_at").alias("last_in")
    )
    entered = spans.join(seq.select("stage_id", "pipeline_id", "next_stage_id"), "stage_id")
    nxt = spans.select(
        "deal_id", F.col("stage_id").alias("next_stage_id"), F.col("last_in").alias("next_last_in")
    )
    moved = entered.join(nxt, ["deal_id", "next_stage_id"], "left").withColumn(
        "advanced", F.coalesce(F.col("next_last_in") > F.col("first_in"), F.lit(False))
    )
    counts = moved.groupBy("pipeline_id", "stage_id").agg(
        F.countDistinct("deal_id").alias("entered"),
        F.countDistinct(F.when(F.col("advanced"), F.col("deal_id"))).alias("advanced"),
    )
    return (
        seq.select("pipeline_id", "stage_id", "next_stage_id")
        .join(counts, ["pipeline_id", "stage_id"], "left")
        .select(
            "pipeline_id",
            "stage_id",
            "next_stage_id",
            F.coalesce(F.col("entered"), F.lit(0)).cast("bigint").alias("entered"),
            F.coalesce(F.col("advanced"), F.lit(0)).cast("bigint").alias("advanced"),
        )
        .withColumn("rate", ratio("advanced", "entered"))
    )


def stage_stays(history: DataFrame) -> DataFrame:
    """Completed stays: each entry followed by a later entry of the same deal.

    The window is partitioned by deal; a deal's entries are bounded by the
    number of stage changes it had, so no partition grows with the book.
    """
    w = Window.partitionBy("deal_id").orderBy("entered_at", "stage_id")
    return (
        history.select("deal_id", "stage_id", "entered_at", F.lead("entered_at").over(w).alias("left_at"))
        .filter(F.col("left_at").isNotNull())
        .select("deal_id", "stage_id", "entered_at", whole_days("entered_at", "left_at").alias("days"))
    )


def stage_duration(history: DataFrame) -> DataFrame:
    """Per stage: completed stays and their exact median length in whole days."""
    return stage_stays(history).groupBy("stage_id").agg(
        F.count(F.lit(1)).alias("stays"), F.median("days").cast("double").alias("median_days")
    )


def closed_period_analysis(deals: DataFrame) -> DataFrame:
    """Velocity figures of won and lost deals per UTC month of closing."""
    d = with_status(deals).filter((F.col("is_won") | F.col("is_lost")) & F.col("closed_at").isNotNull())
    agg = d.groupBy(month_start("closed_at").alias("close_month")).agg(
        *velocity_aggregates(), sum_money(F.when(F.col("is_won"), F.col("amount"))).alias("won_value")
    )
    return agg.select(
        "close_month",
        F.col("won_count").cast("bigint"),
        F.col("lost_count").cast("bigint"),
        ratio("won_count", F.col("won_count") + F.col("lost_count")).alias("win_rate"),
        "avg_cycle_days",
        "avg_deal_size",
        "won_value",
    )


def deal_detail(deals: DataFrame, pipelines: DataFrame, stages: DataFrame, owners: DataFrame) -> DataFrame:
    """Every current deal with pipeline, stage and owner labels, soonest close first."""
    pipe = pipelines.select("pipeline_id", F.col("label").alias("pipeline_label"))
    d = _labels(with_status(deals), stages, owners).join(pipe, "pipeline_id", "left")
    return d.select(
        "deal_id",
        "deal_name",
        "pipeline_id",
        F.coalesce(F.col("pipeline_label"), F.col("pipeline_id")).alias("pipeline_label"),
        "stage_id",
        "stage_label",
        "owner_name",
        "amount",
        "probability",
        "created_at",
        "closed_at",
        "is_open",
        "is_won",
    ).orderBy(F.asc_nulls_last("closed_at"), "deal_id")


def weekly_open_deal_snapshots(raw: DataFrame) -> DataFrame:
    """Open count and amounts as they stood at each pull.

    Each deal version holds from its own pull until the deal's next version.
    It adds its open figures at its pull and takes them away at the next one;
    a running sum over the (few) pull times then gives every snapshot without
    pairing deals with pulls.
    """
    versions = coerce_deals(raw.dropDuplicates(["id", "fetched_at"]))
    w = Window.partitionBy("deal_id").orderBy("fetched_at")
    v = with_status(versions).select(
        "fetched_at",
        F.lead("fetched_at").over(w).alias("until"),
        F.col("is_open").cast("int").alias("n"),
        F.when(F.col("is_open"), F.col("amount")).otherwise(F.lit(0)).cast("decimal(38,2)").alias("a"),
        F.when(F.col("is_open"), weighted(F.col("amount"), F.col("probability"))).otherwise(F.lit(0)).cast("decimal(38,6)").alias("wa"),
    )
    deltas = v.select(
        F.inline(
            F.array(
                F.struct(F.col("fetched_at").alias("t"), F.col("n"), F.col("a"), F.col("wa")),
                F.struct(F.col("until").alias("t"), (-F.col("n")).alias("n"), (-F.col("a")).alias("a"), (-F.col("wa")).alias("wa")),
            )
        )
    ).filter(F.col("t").isNotNull())
    # every pull time appears here: each pull adds at least its own rows
    per_pull = deltas.groupBy("t").agg(F.sum("n").alias("n"), F.sum("a").alias("a"), F.sum("wa").alias("wa"))
    # one row per pull time, so a single ordered window over it stays small
    running = Window.orderBy("t").rowsBetween(Window.unboundedPreceding, 0)
    return per_pull.select(
        F.col("t").alias("pulled_at"),
        F.sum("n").over(running).cast("bigint").alias("open_count"),
        F.coalesce(F.sum("a").over(running), F.lit(0)).cast("decimal(38,2)").alias("open_amount"),
        F.coalesce(F.sum("wa").over(running), F.lit(0)).cast("decimal(38,6)").alias("weighted_amount"),
    )


def approx_age_quantiles(aging: DataFrame, by: str = "pipeline_id", accuracy: int = 10_000) -> DataFrame:
    """Exact count and approximate p50/p90 of idle days per group (rank error 1/accuracy)."""
    q = aging.groupBy(by).agg(
        F.count(F.lit(1)).alias("open_deals"),
        F.percentile_approx("days_since_modified", [0.5, 0.9], accuracy).alias("q"),
    )
    return q.select(
        by,
        F.col("open_deals").cast("bigint"),
        F.col("q")[0].cast("bigint").alias("p50"),
        F.col("q")[1].cast("bigint").alias("p90"),
    )


def won_deal_customer_match(deals: DataFrame, customers: DataFrame, transactions: DataFrame) -> DataFrame:
    """Won deals carrying an ERP customer id: does the customer exist, and when was it first invoiced after the close?

    The first invoice on or after each close date is an as-of lookup.  The
    customer's distinct close and invoice dates are stacked and ordered by date
    within each customer (invoices after closes on the same day, so a
    same-day invoice counts); each close date takes the least invoice date in
    the rows that follow it.  A customer's partition holds at most two rows per
    calendar day, however many invoices and won deals it has, and no deal is
    ever paired with every invoice.
    """
    won = deals.filter(F.col("is_won") & F.col("erp_customer_id").isNotNull()).select(
        "deal_id", "erp_customer_id", "closed_at", F.to_date("closed_at").alias("close_date")
    )
    # one row per customer id: the customer table's key
    known = customers.select(F.col("customer_id").alias("erp_customer_id"), F.lit(True).alias("found"))
    invoice_days = (
        transactions.filter((F.col("txn_type") == "CustInvc") & F.col("entity_id").isNotNull())
        .select(F.col("entity_id").alias("erp_customer_id"), F.col("trandate").alias("day"))
        .distinct()
        .join(won.select("erp_customer_id").distinct(), "erp_customer_id", "left_semi")
    )
    close_days = won.filter(F.col("close_date").isNotNull()).select("erp_customer_id", F.col("close_date").alias("day")).distinct()
    stacked = close_days.withColumn("kind", F.lit(0)).unionByName(invoice_days.withColumn("kind", F.lit(1)))
    ahead = Window.partitionBy("erp_customer_id").orderBy("day", "kind").rowsBetween(Window.currentRow, Window.unboundedFollowing)
    firsts = (
        stacked.withColumn("next_invoice", F.min(F.when(F.col("kind") == 1, F.col("day"))).over(ahead))
        .filter(F.col("kind") == 0)
        .select("erp_customer_id", F.col("day").alias("close_date"), F.col("next_invoice").alias("first_invoice_after_close"))
    )
    return (
        won.join(known, "erp_customer_id", "left")
        .join(firsts, ["erp_customer_id", "close_date"], "left")
        .select(
            "deal_id",
            "erp_customer_id",
            F.coalesce(F.col("found"), F.lit(False)).alias("customer_found"),
            "closed_at",
            "first_invoice_after_close",
            F.datediff("first_invoice_after_close", "close_date").cast("int").alias("days_to_invoice"),
        )
    )


def stage_age_stale_deals(deals: DataFrame, history: DataFrame, as_of: dt.datetime, factor: float = 2.0) -> DataFrame:
    """Open deals aged from entry into their current stage, stale against their stage's median."""
    open_deals = with_status(deals).filter("is_open").select("deal_id", "stage_id")
    entries = history.groupBy("deal_id", "stage_id").agg(F.max("entered_at").alias("entered_stage_at"))
    aged = open_deals.join(entries, ["deal_id", "stage_id"], "left").withColumn(
        "days_in_stage", whole_days("entered_stage_at", F.lit(as_of))
    )
    medians = aged.groupBy("stage_id").agg(F.median("days_in_stage").cast("double").alias("stage_median_days"))
    return aged.join(medians, "stage_id", "left").select(
        "deal_id",
        "stage_id",
        "entered_stage_at",
        "days_in_stage",
        "stage_median_days",
        F.coalesce(F.col("days_in_stage") > F.lit(factor) * F.col("stage_median_days"), F.lit(False)).alias("is_stale"),
    )


def record_search(df: DataFrame, groups: list[list[tuple[str, str, object]]]) -> DataFrame:
    """Rows matching an OR of AND-groups of (column, operator, value) conditions.

    Operators: =, !=, <, <=, >, >=, in, contains, is_null, not_null.  A
    condition on a null value is false (not null) unless it tests for null.
    """
    ops = {
        "=": lambda c, v: c == F.lit(v),
        "!=": lambda c, v: c != F.lit(v),
        "<": lambda c, v: c < F.lit(v),
        "<=": lambda c, v: c <= F.lit(v),
        ">": lambda c, v: c > F.lit(v),
        ">=": lambda c, v: c >= F.lit(v),
        "in": lambda c, v: c.isin(list(v)),
        "contains": lambda c, v: c.contains(v),
        "is_null": lambda c, v: c.isNull(),
        "not_null": lambda c, v: c.isNotNull(),
    }
    cond = F.lit(False)
    for group in groups:
        g = F.lit(True)
        for column, op, value in group:
            g = g & F.coalesce(ops[op](F.col(column), value), F.lit(False))
        cond = cond | g
    return df.filter(cond)
