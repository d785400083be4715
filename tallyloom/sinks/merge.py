"""Merging rows into partitioned Parquet tables by key."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyloom.operators.deals import dedup_latest


def stored_rows(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The rows of a written table; none if nothing has been written there yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def merge_rows(rows: DataFrame, path: str, keys: list[str], newest: str, part: str, part_of: Column | None = None) -> None:
    """Merge rows into the table at ``path``: of rows with the same ``keys``, the one greatest in ``newest`` stays.

    The table is partitioned by ``part``, a column that copies of a key share
    (``part_of`` computes it where the rows lack it).  Only partitions that
    the rows touch are read and replaced, each when its new content is
    complete.  Merging the same rows again changes nothing.
    """
    spark = rows.sparkSession
    incoming = (rows.withColumn(part, part_of) if part_of is not None else rows).persist()
    try:
        touched = [r[0] for r in incoming.select(part).distinct().collect()]  # the calendar or a fixed number bounds them
        inside = F.col(part).isin([p for p in touched if p is not None])
        if None in touched:
            inside = inside | F.col(part).isNull()
        both = stored_rows(spark, path, incoming.schema).filter(inside).unionByName(incoming)
        # Most keys are new, so rows are dealt out by key first: each task then sorts its share, not a whole file.
        dealt = both.repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), *keys)
        merged = dedup_latest(dealt, keys, newest).select(incoming.columns)
        merged.hint("rebalance", part).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
            part
        ).parquet(path)
    finally:
        incoming.unpersist()
