"""Writing the result tables of a job, with a manifest of their row counts.

A run first computes all tables, then replaces those of the run before, and
writes the manifest last.  So a run that fails while computing leaves the
earlier tables and their manifest as they were.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyloom.session import work_dir

MANIFEST = "_manifest"
MANIFEST_SCHEMA = T.StructType(
    [T.StructField("table_name", T.StringType(), False), T.StructField("row_count", T.LongType(), False)]
)


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None, fmt: str = "parquet") -> None:
    """Write one table in place of the one at ``path``.

    ``fmt`` is any file format Spark writes (parquet, csv with a header, json, orc).
    Rows are first gathered by the partition columns, so that each partition
    gets few files; adaptive execution splits large ones.
    """
    if partition_by:
        df = df.hint("rebalance", *partition_by)
    writer = df.write.format(fmt).mode("overwrite")
    if fmt == "csv":
        writer = writer.option("header", "true")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)


def write_tables(
    spark: SparkSession,
    tables: dict[str, DataFrame],
    out_dir: str,
    partition_by: dict[str, list[str]] | None = None,
    fmt: str = "parquet",
) -> DataFrame:
    """Write each table to a folder of its name and then the manifest; return the manifest."""
    partition_by = partition_by or {}
    out_dir = out_dir.rstrip("/")
    work_dir(spark)
    seen = {name: Observation() for name in tables}
    rows = F.count(F.lit(1)).alias("rows")
    ready = {name: df.observe(seen[name], rows).checkpoint() for name, df in tables.items()}
    counts = [(name, int(observed.get["rows"])) for name, observed in seen.items()]
    for name, df in ready.items():
        write_table(df, f"{out_dir}/{name}", partition_by.get(name), fmt)
    write_table(spark.createDataFrame(counts, MANIFEST_SCHEMA).coalesce(1), f"{out_dir}/{MANIFEST}")
    return read_output(spark, out_dir, MANIFEST)


def read_output(spark: SparkSession, out_dir: str, name: str) -> DataFrame:
    """A table as the latest run wrote it."""
    return spark.read.parquet(f"{out_dir.rstrip('/')}/{name}")
