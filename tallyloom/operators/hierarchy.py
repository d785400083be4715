"""Parent-pointer hierarchies: root, depth and path of every node, with a cycle guard.

Resolution is pointer jumping: each round, every unresolved node jumps to its
current target's target, so a chain of depth d resolves in about log2(d)
rounds of one self-join each.  A round that resolves nothing means the rest
can never reach a root — they sit on a cycle or hang below one — and they
keep null root, depth and path.  Each round's state is cached, and every
fourth round checkpointed to the session's checkpoint folder, so the lineage
stays short however deep the tree.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.session import work_dir


def resolve_parents(nodes: DataFrame, id_col: str = "id", parent_col: str = "parent_id") -> DataFrame:
    """(id, root_id, depth, path array<id> from root down to the node, parent_missing).

    A node whose parent is null or names no node is a root at depth 0;
    ``parent_missing`` marks a non-null parent that names no node.
    """
    spark = nodes.sparkSession
    work_dir(spark)
    edges = nodes.select(F.col(id_col).alias("id"), F.col(parent_col).alias("parent")).dropDuplicates(["id"])
    ids = edges.select(F.col("id").alias("parent"), F.lit(True).alias("parent_known"))
    e = edges.join(ids, "parent", "left")
    known = F.coalesce(F.col("parent_known"), F.lit(False))
    is_root = F.col("parent").isNull() | ~known
    state = e.select(
        "id",
        F.when(is_root, F.lit(None)).otherwise(F.col("parent")).alias("hop"),
        F.lit(1).alias("hop_depth"),
        F.array(F.col("id")).alias("hop_path"),
        F.when(is_root, F.col("id")).alias("root_id"),
        F.when(is_root, F.lit(0)).alias("depth"),
        F.when(is_root, F.array(F.col("id"))).alias("path"),
        (F.col("parent").isNotNull() & ~known).alias("parent_missing"),
    )
    state = state.checkpoint()
    unresolved = state.filter(F.col("root_id").isNull()).count()
    while unresolved:
        target = state.select(
            F.col("id").alias("hop"),
            F.col("hop").alias("t_hop"),
            F.col("hop_depth").alias("t_hop_depth"),
            F.col("hop_path").alias("t_hop_path"),
            F.col("root_id").alias("t_root"),
            F.col("depth").alias("t_depth"),
            F.col("path").alias("t_path"),
        )
        j = state.join(target, "hop", "left")
        open_ = F.col("root_id").isNull() & F.col("hop").isNotNull()
        lands = open_ & F.col("t_root").isNotNull()
        jumps = open_ & F.col("t_root").isNull()
        state = j.select(
            "id",
            "parent_missing",
            F.when(lands, F.lit(None)).when(jumps, F.col("t_hop")).otherwise(F.col("hop")).alias("hop"),
            F.when(jumps, F.col("hop_depth") + F.col("t_hop_depth")).otherwise(F.col("hop_depth")).alias("hop_depth"),
            F.when(jumps, F.concat(F.col("t_hop_path"), F.col("hop_path"))).otherwise(F.col("hop_path")).alias("hop_path"),
            F.when(lands, F.col("t_root")).otherwise(F.col("root_id")).alias("root_id"),
            F.when(lands, F.col("t_depth") + F.col("hop_depth")).otherwise(F.col("depth")).alias("depth"),
            F.when(lands, F.concat(F.col("t_path"), F.col("hop_path"))).otherwise(F.col("path")).alias("path"),
        )
        state = state.checkpoint()
        still = state.filter(F.col("root_id").isNull()).count()
        if still == unresolved:
            break  # what is left runs in a circle
        unresolved = still
    return state.select("id", "root_id", F.col("depth").cast("int").alias("depth"), "path", "parent_missing")


def rollup_over_paths(resolved: DataFrame, values: DataFrame, value_col: str) -> DataFrame:
    """Sum ``value_col`` of every node over itself and all its descendants.

    Each resolved node contributes to every id on its path (node-ancestor
    pairs, as many as the node's depth), so the work is nodes x depth.
    Unresolved nodes contribute nothing and get a null total.
    """
    contrib = resolved.filter(F.col("root_id").isNotNull()).join(values, "id", "left").select(
        F.explode("path").alias("id"), F.coalesce(F.col(value_col), F.lit(0)).alias("v")
    )
    totals = contrib.groupBy("id").agg(F.sum("v").alias("rollup"))
    return resolved.join(totals, "id", "left").select(
        "id", F.when(F.col("root_id").isNotNull(), F.coalesce(F.col("rollup"), F.lit(0))).alias("rollup")
    )
