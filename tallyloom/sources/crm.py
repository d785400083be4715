"""CRM metadata and history extracts as flat tables: stages, owners, stage history."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.functions.text import crm_timestamp, fraction_to_percent, strip_ws


def deal_stage_dim(pipelines: DataFrame) -> DataFrame:
    """One row per pipeline stage: labels, display order (0 when missing), probability in percent.

    Archived pipelines are kept: old deals still point at their stages.
    """
    stages = pipelines.select(
        "pipeline_id", F.col("label").alias("pipeline_label"), F.explode("stages").alias("s")
    )
    return stages.select(
        "pipeline_id",
        "pipeline_label",
        F.col("s.id").alias("stage_id"),
        F.col("s.label").alias("stage_label"),
        F.coalesce(F.col("s.displayOrder"), F.lit(0)).cast("int").alias("display_order"),
        fraction_to_percent(F.col("s.metadata.probability")).alias("probability"),
        F.coalesce(F.lower(F.col("s.metadata.isClosed")) == "true", F.lit(False)).alias("is_closed"),
    )


def owner_dim(owners: DataFrame) -> DataFrame:
    """Owner id, email and 'first last' display name; a missing part drops with its space."""
    name = strip_ws(F.concat_ws(" ", F.col("firstName"), F.col("lastName")))
    return owners.select(F.col("id").alias("owner_id"), "email", name.alias("owner_name"))


def latest_history(history: DataFrame) -> DataFrame:
    """The newest history pull of each deal: (deal_id, dealstage_history).

    An aggregate with ``max_by`` instead of a ranking window, so repeated pulls
    of one deal collapse map-side before the shuffle.
    """
    return history.groupBy(F.col("id").alias("deal_id")).agg(
        F.max_by("dealstage_history", "fetched_at").alias("dealstage_history")
    )


def stage_history_flatten(history: DataFrame) -> DataFrame:
    """Stage entries of every deal from its latest pull: distinct (deal_id, stage_id, entered_at).

    Entries whose time is missing or unparseable are dropped; repeats count once.
    """
    entries = latest_history(history).select("deal_id", F.explode("dealstage_history").alias("e"))
    return (
        entries.select(
            "deal_id",
            F.col("e.value").alias("stage_id"),
            crm_timestamp(F.col("e.timestamp")).alias("entered_at"),
        )
        .filter(F.col("entered_at").isNotNull())
        .dropDuplicates(["deal_id", "stage_id", "entered_at"])
    )
