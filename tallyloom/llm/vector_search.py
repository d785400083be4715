"""Exact nearest vectors by inner product with Fagin's threshold algorithm."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tallyloom.llm.text import settle
from tallyloom.llm.vectors import BLOCK_ROWS, matrix, scaled_vectors, search_blocks


class SortedLists:
    """A block of integer vectors with one list per dimension, sorted by value."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        by_id = np.argsort(ids, kind="stable")
        self.ids, self.vectors = ids[by_id], vectors[by_id]
        self.order = np.argsort(self.vectors, axis=0, kind="stable")

    def top(self, query: np.ndarray, k: int, but: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the ``k`` best vectors other than id ``but``, ties to smaller ids.

        All lists are read from their best end for this query, some entries at
        a time.  A vector met for the first time is scored in full.  No vector
        still unseen can score above the sum of what the lists hold at the
        present depth, so reading stops once the k-th best is above that.
        """
        used = np.flatnonzero(query)
        rows, seen = len(self.ids), self.ids == but
        found, scores = np.empty(0, np.int64), np.empty(0, np.int64)
        depth, step, forward = 0, max(k, 16), query[used] < 0
        while depth < rows and len(used):
            until = min(rows, depth + step)
            places = np.where(forward, np.arange(depth, until)[:, None], rows - 1 - np.arange(depth, until)[:, None])
            met = np.zeros(rows, bool)
            met[self.order[places, used]] = True
            fresh = np.flatnonzero(met & ~seen)
            seen |= met
            found = np.concatenate((found, fresh))
            scores = np.concatenate((scores, self.vectors[fresh] @ query))
            best = np.lexsort((found, -scores))[:k]
            found, scores = found[best], scores[best]
            bound = self.vectors[self.order[places[-1], used], used] @ query[used]
            if len(found) == k and scores[-1] > bound:
                break
            depth, step = until, 2 * step
        if not len(used):
            found = np.flatnonzero(~seen)[:k]
            scores = np.zeros(len(found), np.int64)
        return self.ids[found], scores


def top_matches(
    vectors: DataFrame, is_query: Column, k: int = 10, scale: int = 1024, vec_id: str = "vec_id", vector: str = "embedding"
) -> DataFrame:
    """The ``k`` other vectors with the highest inner product for every query row.

    Components are turned into ``floor(scale * x)``, so scores are whole numbers
    and exact (for components below 2**28).  Rows with a null id, a null vector or a null or
    non-finite component take no part; repeated ids count once, with the smallest
    vector; shorter vectors count as padded with 0.  Ties go to the smaller id;
    fewer than ``k`` come back only if there are fewer.

    Candidates are dealt into blocks of bounded size.  A task sorts the lists of
    its block once and searches them for every query in turn; the blocks' best are
    merged.  Nothing is broadcast.

    Returns ``query_id, rank`` (from 1), ``vec_id, score``.
    """
    rows = settle(scaled_vectors(vectors, scale, vec_id, vector, is_query=F.coalesce(is_query, F.lit(False))))
    about = rows.agg(F.count(F.lit(1)).alias("rows"), F.max(F.size("vector")).alias("width")).first()
    blocks, width = -(-about["rows"] // BLOCK_ROWS) or 1, about["width"] or 0

    def build(block: pa.Table) -> SortedLists:
        return SortedLists(block["vec_id"].to_numpy(), matrix(block["vector"].combine_chunks(), width))

    def ask(lists: SortedLists, batch: pa.RecordBatch) -> pa.RecordBatch:
        out = [np.empty((0, 3), np.int64)]
        for query_id, query in zip(batch["vec_id"].to_pylist(), matrix(batch["vector"], width)):
            ids, scores = lists.top(query, k, query_id)
            out.append(np.column_stack((np.full(len(ids), query_id), ids, scores)))
        return pa.RecordBatch.from_arrays([pa.array(c) for c in np.concatenate(out).T], ["query_id", "vec_id", "score"])

    candidates, queries = rows.drop("is_query"), rows.where("is_query").drop("is_query")
    found = search_blocks(candidates, queries, blocks, build, ask, "query_id long, vec_id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")
