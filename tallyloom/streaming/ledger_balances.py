"""Net activity per account and posting period from a stream of ledger lines.

Lines may arrive in any order and batch split, and a repeated line may arrive
in a later batch: streaming deduplication on (txn_id, line_id) keeps every
line counted once across batches and restarts.  Every period counts,
adjustment periods included.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyloom.session import configure
from tallyloom.sinks.merge import stored_rows
from tallyloom.streaming.runs import BATCH_BYTES, file_stream, merge_stream, run_folder

BALANCES = T.StructType(
    [
        T.StructField("account_id", T.LongType()),
        T.StructField("posting_period_id", T.LongType()),
        T.StructField("net", T.DecimalType(38, 2)),
        T.StructField("line_count", T.LongType()),
    ]
)


def balances(lines: DataFrame) -> DataFrame:
    """(account_id, posting_period_id, net, line_count) over distinct lines."""
    return (
        lines.dropDuplicates(["txn_id", "line_id"])
        .groupBy("account_id", "posting_period_id")
        .agg(F.sum("amount").cast("decimal(38,2)").alias("net"), F.count(F.lit(1)).alias("line_count"))
    )


def run_ledger_balances(
    spark: SparkSession,
    source_dir: str,
    glob: str = "*.parquet",
    folder: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Process every ledger-line file not yet seen, then return the balance table.

    A batch replaces the balances it has changed.  The balance with more lines is
    the later one.
    """
    configure(spark)
    folder = folder or run_folder(spark, "ledger_balances", f"{source_dir}|{glob}")
    changed = balances(file_stream(spark, "ledger_lines", source_dir, glob, batch_bytes))
    out, bucket = f"{folder}/result", F.pmod("posting_period_id", F.lit(4))
    keys = ["account_id", "posting_period_id"]
    merge_stream(changed, out, f"{folder}/checkpoint", keys, "line_count", "bucket", bucket)
    return stored_rows(spark, out, BALANCES).select(BALANCES.fieldNames())


def ledger_balance_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the ledger-line extract of a folder into per-account, per-period balances."""
    return run_ledger_balances(spark, f"{tables_dir}/ledger_lines.parquet", "*")
