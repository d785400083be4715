"""Current state of every deal from a stream of CRM deal rows.

The newest row per deal (by fetched_at) stays in the stored table, so a late
row from an older pull never overwrites a newer one, in whatever order and
batch split the rows arrive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyloom.plans.loads import upsert_deal_pulls
from tallyloom.session import configure
from tallyloom.streaming.runs import BATCH_BYTES, run_folder

STATE_COLUMNS = ["deal_id", "fetched_at", "amount", "stage_id", "owner_id", "probability", "modified_at", "is_closed", "is_won"]


def run_deal_state(
    spark: SparkSession,
    source_dir: str,
    glob: str = "*.parquet",
    folder: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Process every deal file not yet seen, then return the current state table."""
    configure(spark)
    folder = folder or run_folder(spark, "deal_state", f"{source_dir}|{glob}")
    return upsert_deal_pulls(spark, source_dir, folder, glob, batch_bytes).select(STATE_COLUMNS)


def deal_state_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the deal extract of a folder into the current state of every deal."""
    return run_deal_state(spark, f"{tables_dir}/crm_deals.parquet", "*")
