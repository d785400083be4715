"""Connected components of a distributed list of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.llm.text import settle


def _toward_minimum(links: DataFrame, larger_only: bool) -> DataFrame:
    """One star step on links ``u > v``: tie the neighbours of each node to its smallest one.

    Large star ties a node's larger neighbours, small star the node itself and
    its smaller neighbours.  Neighbourhoods are reduced to their minimum before
    the join, so a node with many links is not gathered in one task.
    """
    near = links.select(F.col("v").alias("node"), F.col("u").alias("other")) if larger_only else None
    sides = links.select(F.col("u").alias("node"), F.col("v").alias("other"))
    if larger_only:
        least = sides.groupBy("node").agg(F.min("other").alias("least"))
        tied = near.join(least, "node", "left").select(
            F.col("other").alias("u"), F.coalesce("least", "node").alias("v")
        )
        kept = least.select(F.col("node").alias("u"), F.col("least").alias("v"))
        return tied.union(kept).where("u > v").distinct()
    least = sides.groupBy("node").agg(F.min("other").alias("least"))
    tied = sides.join(least, "node").select(F.col("other").alias("u"), F.col("least").alias("v"))
    kept = least.select(F.col("node").alias("u"), F.col("least").alias("v"))
    return tied.union(kept).where("u > v").distinct()


def component_ids(links: DataFrame) -> DataFrame:
    """``node, component_id`` for every node with a link; the id is the smallest node reachable.

    ``links`` has two columns of node ids.  Large-star and small-star steps take
    turns until nothing changes, which takes about log(nodes) rounds for any
    shape, long chains included.  Each round is written to the checkpoint
    folder.
    """
    a, b = links.columns
    state = settle(
        links.where(F.col(a) != F.col(b))
        .select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
        .distinct()
    )
    seen = None
    while True:
        mark = state.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if mark == seen:
            return state.select(F.col("u").alias("node"), F.col("v").alias("component_id")).union(
                state.select("v", "v").distinct()
            )
        seen = mark
        state = settle(_toward_minimum(_toward_minimum(state, True), False))
