"""Ranks and running totals over groups too large for one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyloom.session import work_dir


def rank_with_totals(df: DataFrame, group: str, order: list[Column], value: str) -> DataFrame:
    """Add ``rank``, ``running`` and ``total`` of a money column within each group.

    A window over a whole group would put all its rows in one task.  Here the rows
    are dealt by range of (group, order), so every partition holds a stretch
    of the ranking; counts and sums per stretch give each its starting rank and
    total, and only then are rows numbered, each stretch by itself.  ``order`` must
    tell all rows of a group apart.  The dealt rows are checkpointed, so a lost
    executor cannot deal them anew.
    """
    work_dir(df.sparkSession)
    dealt = df.repartitionByRange(F.col(group), *order).withColumn("_stretch", F.spark_partition_id()).checkpoint()
    whole = Window.partitionBy(group)
    before = whole.orderBy("_stretch").rowsBetween(Window.unboundedPreceding, -1)
    # one row per group and partition
    stretches = dealt.groupBy(group, "_stretch").agg(F.count(F.lit(1)).alias("_n"), F.sum(value).alias("_sum"))
    starts = stretches.select(
        group, "_stretch", F.sum("_sum").over(whole).alias("total"),
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_rank0"),
        F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_sum0"),
    )
    within = Window.partitionBy(group, "_stretch").orderBy(*order)
    running = F.sum(value).over(within.rowsBetween(Window.unboundedPreceding, 0))
    ranked = dealt.withColumn("rank", F.row_number().over(within)).withColumn("running", running)
    return ranked.join(starts, [group, "_stretch"]).select(
        *df.columns, (F.col("rank") + F.col("_rank0")).alias("rank"),
        (F.col("running") + F.col("_sum0")).cast("decimal(38,2)").alias("running"),
        F.col("total").cast("decimal(38,2)").alias("total"),
    )
