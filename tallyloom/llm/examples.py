"""Bounded, repeatable samples of labelled documents to learn from."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_texts(docs: DataFrame, labels: DataFrame, column: str, per_class: int) -> DataFrame:
    """Up to ``per_class`` documents with label 0 and as many with label 1, in an order by hash of the id.

    An id counts once, with its smallest text and largest label.  Returns ``doc_id, text, label``
    and ``weight``, the number of labelled documents that each one stands for.
    """
    known = (
        labels.where(F.col(column).isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max(column).cast("int").alias("label"))
        .join(docs.select("doc_id"), "doc_id", "left_semi")
    )
    drawn = [
        known.where(F.col("label") == label).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class) for label in (0, 1)
    ]
    sizes = known.groupBy("label").agg(F.count(F.lit(1)).alias("all"))
    weights = sizes.select("label", F.greatest(F.lit(1.0), F.col("all") / per_class).alias("weight"))
    chosen = drawn[0].union(drawn[1]).join(F.broadcast(weights), "label")
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    return texts.groupBy("doc_id", "label", "weight").agg(F.min("text").alias("text"))
