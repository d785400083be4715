"""Restartable incremental loads: ERP extract batches and weekly CRM deal pulls.

Both read their landed files as a stream and merge each batch of files into
partitioned tables by key.  The stream's checkpoint records which files have
been merged, so a run continues where the last one stopped, and files that
arrive late are merged like any others.  As the newest version of a key stays
whatever the order, a batch that is merged again neither loses nor doubles
anything.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyloom.operators.deals import coerce_deals
from tallyloom.session import configure, work_dir
from tallyloom.sinks.merge import stored_rows
from tallyloom.sources.tables import RECORD_KEYS, SCHEMAS
from tallyloom.streaming.runs import BATCH_BYTES, file_stream, merge_stream

#: Transactions are numbered as they are entered, so new ones share a few id ranges and
#: a batch of them leaves most partitions alone.
TXN_RANGE = 1_000_000
DEAL_BUCKETS = 64

#: Per ERP table: the column that tells the newest version of a key, and the partition column.
TARGETS = {
    "erp_transactions": ("last_modified", "txn_range"),
    "erp_transaction_lines": ("line_id", "txn_range"),
    "ledger_lines": ("line_id", "posting_period_id"),
}


def load_extract_batches(
    spark: SparkSession, landing_dir: str, target_dir: str | None = None, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Merge landed ERP extract files into typed targets; return the header target.

    ``landing_dir`` holds ``erp_transactions``, ``erp_transaction_lines`` and
    ``ledger_lines`` folders.  Of each transaction header the version last
    modified stays, of each line one copy.
    """
    configure(spark)
    target_dir = (target_dir or f"{work_dir(spark)}/targets/erp").rstrip("/")
    for name, (newest, part) in TARGETS.items():
        landed = file_stream(spark, name, f"{landing_dir.rstrip('/')}/{name}", batch_bytes=batch_bytes)
        part_of = F.floor(F.col("txn_id") / TXN_RANGE) if part == "txn_range" else None
        merge_stream(landed, f"{target_dir}/{name}", f"{target_dir}/_progress/{name}", RECORD_KEYS[name], newest, part, part_of)
    return loaded_extract(spark, target_dir, "erp_transactions")


def loaded_extract(spark: SparkSession, target_dir: str, name: str) -> DataFrame:
    """A table that ``load_extract_batches`` keeps."""
    schema = SCHEMAS[name]
    part = TARGETS[name][1]
    if part not in schema.fieldNames():
        schema = T.StructType([*schema.fields, T.StructField(part, T.LongType())])
    return stored_rows(spark, f"{target_dir.rstrip('/')}/{name}", schema).select(SCHEMAS[name].fieldNames())


def upsert_deal_pulls(
    spark: SparkSession, source_dir: str, target_dir: str, glob: str = "*.parquet", batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Merge landed CRM deal rows into the table of current deals, the newest pull winning; return it typed."""
    configure(spark)
    bucket = F.pmod(F.xxhash64("id"), F.lit(DEAL_BUCKETS))
    target = f"{target_dir.rstrip('/')}/crm_deals"
    pulls = file_stream(spark, "crm_deals", source_dir, glob, batch_bytes)
    merge_stream(pulls, target, f"{target_dir.rstrip('/')}/_progress", ["id"], "fetched_at", "bucket", bucket)
    return coerce_deals(stored_rows(spark, target, SCHEMAS["crm_deals"]))


def crm_deal_upsert(spark: SparkSession, tables_dir: str, target_dir: str | None = None) -> DataFrame:
    """Merge every weekly pull in the deal extract into the table of current deals and return it."""
    configure(spark)
    key = hashlib.sha1(tables_dir.rstrip("/").encode()).hexdigest()[:16]
    target_dir = target_dir or f"{work_dir(spark)}/targets/crm_deals/{key}"
    return upsert_deal_pulls(spark, f"{tables_dir.rstrip('/')}/crm_deals.parquet", target_dir, "*")
