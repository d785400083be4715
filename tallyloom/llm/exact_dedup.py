"""Exact deduplication of texts, equal up to runs of white space."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tallyloom.llm.text import SPACE, settle


def exact_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", salts: int = 16) -> DataFrame:
    """For every document, the document that stays of its group of equal texts.

    Texts are equal when identical after each run of white space becomes one
    space; null counts as empty.  The smallest id of a group stays.

    Copies are combined in three steps, and every step groups by the whole
    text, not only by its digest: within each task before the shuffle, then per
    digest and salt, then the salts' winners.  A text with any number of copies
    thus sends at most ``salts`` rows per task, and ``salts`` rows in all to the
    last step.  The per-document answer is looked up by digest; texts that
    differ but share a digest are looked up by their content as well.

    Returns ``doc_id, keep_id, group_size, kept, text_sha256``, one row per
    input row.  Rows that repeat both id and text share one fate and all count
    in ``group_size``; rows without an id follow those with one (``keep_id`` is
    null only if the whole group lacks ids).  An empty table gives no rows.
    """
    content = F.regexp_replace(F.coalesce(F.col(text), F.lit("")), SPACE, " ")
    rows = docs.select(F.col(doc_id).alias("doc_id"), content.alias("content")).withColumn(
        "text_sha256", F.sha2("content", 256)
    )
    salted = (
        rows.withColumn("salt", F.pmod(F.xxhash64("doc_id"), F.lit(salts)))
        .groupBy("text_sha256", "content", "salt")
        .agg(F.min("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("n"))
    )
    digest = Window.partitionBy("text_sha256")
    groups = settle(
        salted.repartition("text_sha256")
        .groupBy("text_sha256", "content")
        .agg(F.min("keep_id").alias("keep_id"), F.sum("n").alias("group_size"))
        .withColumn("texts", F.count(F.lit(1)).over(digest))
        .withColumn("content", F.when(F.col("texts") > 1, F.col("content")))
    )
    # Different texts under one SHA-256 digest: none is known, so this side is
    # empty in practice and the lookup by content costs nothing.
    clashes = groups.where("texts > 1").select(
        "text_sha256", "content", F.struct("keep_id", "group_size").alias("clash")
    )
    alone = groups.where("texts = 1").select("text_sha256", F.struct("keep_id", "group_size").alias("group"))
    found = F.coalesce("clash", "group")
    return (
        rows.join(F.broadcast(clashes), ["text_sha256", "content"], "left")
        .drop("content")
        .join(alone, "text_sha256", "left")
        .select(
            "doc_id",
            found["keep_id"].alias("keep_id"),
            found["group_size"].alias("group_size"),
            F.col("doc_id").eqNullSafe(found["keep_id"]).alias("kept"),
            "text_sha256",
        )
    )
