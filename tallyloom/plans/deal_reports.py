"""Sales-pipeline reports over the CRM extracts.

Each function takes (spark, tables_dir) and returns the report as a DataFrame.
All reports work on current deals (each id's newest pulled row) unless they
are about the pulls themselves.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.operators import deal_history
from tallyloom.operators import deals as ops
from tallyloom.plans.calendar import AS_OF, QUOTA
from tallyloom.session import configure, work_dir
from tallyloom.sources import crm
from tallyloom.sources.tables import Tables


class Pipeline:
    """Typed CRM tables of one extract folder."""

    def __init__(self, spark: SparkSession, tables_dir: str, materialize: bool = False):
        configure(spark)
        self.t = Tables(spark, tables_dir)
        self.materialize = materialize
        self._deals: DataFrame | None = None

    def deals(self) -> DataFrame:
        """Typed current deals; with ``materialize``, checkpointed once for reports that use them twice."""
        if self._deals is None:
            deals = ops.current_deals(self.t.crm_deals)
            if self.materialize:
                work_dir(deals.sparkSession)
                deals = deals.checkpoint(eager=True)
            self._deals = deals
        return self._deals

    def stages(self) -> DataFrame:
        return crm.deal_stage_dim(self.t.crm_pipelines)

    def owners(self) -> DataFrame:
        return crm.owner_dim(self.t.crm_owners)

    def history(self) -> DataFrame:
        return crm.stage_history_flatten(self.t.crm_deal_history)


def dedup_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each CRM deal's newest pulled row, text unchanged: the current deals."""
    configure(spark)
    return ops.latest_deal_rows(Tables(spark, tables_dir).crm_deals)


def deal_coerce_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every pulled deal row typed: decimal amounts, percent probability, UTC times, flags."""
    configure(spark)
    return ops.coerce_deals(Tables(spark, tables_dir).crm_deals)


def deal_stage_dim(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pipeline stages with labels, display order and probability in percent."""
    return Pipeline(spark, tables_dir).stages()


def owner_dim(spark: SparkSession, tables_dir: str) -> DataFrame:
    """CRM owners with display names."""
    return Pipeline(spark, tables_dir).owners()


def stage_history_flatten(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stage entries of every deal from its latest history pull."""
    return Pipeline(spark, tables_dir).history()


def deal_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Open, won and lost flags of every current deal."""
    return ops.deal_status(Pipeline(spark, tables_dir).deals())


def deal_coverage(spark: SparkSession, tables_dir: str, quota: str = QUOTA) -> DataFrame:
    """Open and weighted pipeline and their coverage of the quota."""
    return ops.deal_coverage(Pipeline(spark, tables_dir).deals(), quota)


def sales_velocity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Win rate, cycle, deal size and velocity over all current deals."""
    return ops.sales_velocity(Pipeline(spark, tables_dir).deals())


def forecast_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Open amount by forecast category, plus won amount."""
    return ops.forecast_categories(Pipeline(spark, tables_dir).deals())


def stage_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Open deals per stage in display order."""
    p = Pipeline(spark, tables_dir)
    return ops.stage_funnel(p.deals(), p.stages())


def deal_aging(spark: SparkSession, tables_dir: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Open deals with labels and idle days, oldest first."""
    p = Pipeline(spark, tables_dir)
    return ops.deal_aging(p.deals(), p.stages(), p.owners(), as_of).drop("pipeline_id")


def stale_deals(spark: SparkSession, tables_dir: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Open deals idle for more than twice the median idle days of all open deals."""
    p = Pipeline(spark, tables_dir, materialize=True)
    aging = ops.deal_aging(p.deals(), p.stages(), p.owners(), as_of)
    return ops.stale_flags(aging).select("deal_id", "days_since_modified", "median_days", "is_stale")


def rep_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pipeline, wins, losses and cycle per sales owner."""
    p = Pipeline(spark, tables_dir)
    return ops.rep_performance(p.deals(), p.owners())


def stage_conversion(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of deals entering each stage that later enter the next one."""
    p = Pipeline(spark, tables_dir)
    return ops.stage_conversion(p.history(), p.stages())


def stage_duration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Completed stays per stage and their median days."""
    return ops.stage_duration(Pipeline(spark, tables_dir).history())


def closed_period_analysis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Won/lost figures per month of closing."""
    return ops.closed_period_analysis(Pipeline(spark, tables_dir).deals())


def deal_detail(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every current deal with labels, soonest close first."""
    p = Pipeline(spark, tables_dir)
    return ops.deal_detail(p.deals(), p.t.crm_pipelines, p.stages(), p.owners())


def weekly_open_deal_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Open pipeline as it stood at each weekly pull."""
    configure(spark)
    return ops.weekly_open_deal_snapshots(Tables(spark, tables_dir).crm_deals)


def weekly_deal_bridge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What moved open deal value between weekly pulls."""
    configure(spark)
    return deal_history.weekly_deal_bridge(Tables(spark, tables_dir).crm_deals)


def forecast_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each quarter's forecast by category against what was won, lost or slipped."""
    configure(spark)
    return deal_history.forecast_accuracy(Tables(spark, tables_dir).crm_deals)


def approx_deal_age_quantiles(spark: SparkSession, tables_dir: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Approximate median and p90 of open-deal idle days per pipeline."""
    p = Pipeline(spark, tables_dir)
    aging = ops.deal_aging(p.deals(), p.stages(), p.owners(), as_of)
    return ops.approx_age_quantiles(aging, "pipeline_id")


def won_deal_customer_match(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Won deals linked to ERP customers, with the first invoice after the close."""
    p = Pipeline(spark, tables_dir, materialize=True)
    return ops.won_deal_customer_match(p.deals(), p.t.billing_customers, p.t.erp_transactions)


def stage_age_stale_deals(spark: SparkSession, tables_dir: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Open deals aged from entry into their current stage, stale against that stage's median."""
    p = Pipeline(spark, tables_dir, materialize=True)
    return ops.stage_age_stale_deals(p.deals(), p.history(), as_of)


# Deals worth a look: big open deals in the main pipeline, one owner's recent
# deals, and everything awaiting signature.
SEARCH_GROUPS = [
    [("pipeline_id", "=", "default"), ("amount", ">=", 50000), ("is_closed", "=", False)],
    [("owner_id", "=", "71300000"), ("created_at", ">=", dt.datetime(2025, 7, 1, tzinfo=dt.timezone.utc))],
    [("stage_id", "=", "contractsent")],
]


def record_search(spark: SparkSession, tables_dir: str, groups=None) -> DataFrame:
    """Current deals matching an OR of AND-groups of property conditions."""
    deals = Pipeline(spark, tables_dir).deals()
    found = ops.record_search(deals, groups or SEARCH_GROUPS)
    return found.select("deal_id", "pipeline_id", "owner_id", "stage_id", "amount")


def record_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """ERP customer records for the customer ids stored on won deals (a semi-join)."""
    p = Pipeline(spark, tables_dir)
    ids = p.deals().filter(F.col("is_won") & F.col("erp_customer_id").isNotNull()).select(
        F.col("erp_customer_id").alias("customer_id")
    )
    return p.t.billing_customers.join(ids, "customer_id", "left_semi")
