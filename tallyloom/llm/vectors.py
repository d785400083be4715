"""Shared steps for tables of vectors: whole-number components and searches block by block."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Candidates searched together in one task; their vectors fit many times into its memory.
BLOCK_ROWS = 8192


def scaled_vectors(vectors: DataFrame, scale: int, vec_id: str, vector: str, **others: Column) -> DataFrame:
    """``vec_id``, ``vector`` as whole numbers ``floor(scale * x)``, and other columns by name.

    Rows with a null id, a null vector or a null or non-finite component are left
    out.  Rows that repeat an id count once; of different ones the smallest
    vector stays.
    """
    number = F.col(vector).cast("array<double>")
    sound = F.forall(number, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    kept = vectors.where(F.col(vec_id).isNotNull() & F.coalesce(sound, F.lit(False))).select(
        F.col(vec_id).cast("long").alias("vec_id"),
        F.struct(F.transform(number, lambda x: F.floor(x * scale)).alias("vector"), *[c.alias(n) for n, c in others.items()]).alias("row"),
    )
    return kept.groupBy("vec_id").agg(F.min("row").alias("row")).select("vec_id", "row.*")


def matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """Rows of whole numbers, shorter vectors padded with 0."""
    lengths = np.diff(vectors.offsets.to_numpy())
    values = vectors.flatten().to_numpy()
    if (lengths == width).all():
        return values.reshape(-1, width)
    out = np.zeros((len(vectors), width), np.int64)
    out[np.arange(width) < lengths[:, None]] = values
    return out


def search_blocks(
    rows: DataFrame,
    queries: DataFrame,
    blocks: int,
    build: Callable[[pa.Table], object],
    ask: Callable[[object, pa.RecordBatch], pa.RecordBatch],
    schema: str,
) -> DataFrame:
    """Put every query to every block of rows, each block in a task of its own.

    Rows are dealt evenly by a hash of ``vec_id``.  A task takes in the rows of its
    block first and turns them into an index with ``build``; the queries then pass
    by in batches and ``ask`` returns what each batch finds.  Both tables travel
    once, and only the block stays in memory.
    """
    extra = [c for c in queries.columns if c not in rows.columns]
    dealt = rows.select(
        F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int").alias("block"), F.lit(False).alias("asks"), "*"
    )
    sent = queries.select(F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"), F.lit(True).alias("asks"), "*")
    both = dealt.unionByName(sent, allowMissingColumns=True)
    both = both.repartitionById(blocks, "block").sortWithinPartitions("asks").select("asks", *rows.columns, *extra)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, index = [], None
        for batch in batches:
            first = len(batch) - batch["asks"].true_count
            if first:
                block.append(batch.slice(0, first))
            if first < len(batch) and block:
                index = index or build(pa.Table.from_batches(block))
                yield ask(index, batch.slice(first))

    return both.mapInArrow(run, schema)
