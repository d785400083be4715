"""Hard negatives for contrastive training, found with an inverted multi-index.

Each half of the components has a codebook of its own, and a pair of codes names
a cell.  The best score a cell can hold is the sum of two bounds, one per half:
the query's product with the code, plus its length times the radius around the
code.  A heap visits the cells from the highest sum down, and a search ends once
no cell that is left can change what it has found.
"""

from __future__ import annotations

from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tallyloom.llm.text import settle
from tallyloom.llm.vectors import BLOCK_ROWS, matrix, scaled_vectors, search_blocks

CODES = 16
#: Vectors from which the codebooks are learned; every vector is indexed.
CODEBOOK_SAMPLE = 4096
#: Cells are scored together until they hold this many rows.
ROWS_AT_ONCE = 512


def learn_codebook(sample: np.ndarray, codes: int = CODES, rounds: int = 8) -> np.ndarray:
    """Means of up to ``codes`` groups of near vectors, starting from the first different ones."""
    _, first = np.unique(sample, axis=0, return_index=True)
    book = sample[np.sort(first)[:codes]].astype(float)
    for _ in range(rounds if len(book) else 0):
        code = nearest_codes(sample, book)
        for c in np.unique(code):
            book[c] = sample[code == c].mean(axis=0)
    return book


def nearest_codes(vectors: np.ndarray, book: np.ndarray) -> np.ndarray:
    return ((book**2).sum(axis=1) - 2 * (vectors @ book.T)).argmin(axis=1)


class MultiIndex:
    """A block of whole-number vectors, sorted into cells."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, books: list[np.ndarray]):
        self.books, self.radii, cell, self.half = books, [], np.zeros(len(ids), np.int64), vectors.shape[1] // 2
        for half, book in zip(np.split(vectors, [self.half], axis=1), books):
            code = nearest_codes(half, book)
            radius = np.full(len(book), -np.inf)  # of codes without vectors
            np.maximum.at(radius, code, np.sqrt(((half - book[code]) ** 2).sum(axis=1)))
            self.radii.append(radius)
            cell = cell * len(book) + code
        order = np.argsort(cell, kind="stable")
        self.ids, self.labels, self.vectors = ids[order], labels[order], vectors[order]
        self.starts = np.searchsorted(cell[order], np.arange(len(books[0]) * len(books[1]) + 1))

    def cells(self, query: np.ndarray):
        """Cells that hold rows, as ``(bound, first row, end)``, highest bound first."""
        sides = []
        for part, book, radius in zip(np.split(query, [self.half]), self.books, self.radii):
            used = np.flatnonzero(radius >= 0)
            bound = book[used] @ part + np.sqrt(part @ part) * radius[used]
            order = np.argsort(-bound)
            sides.append((bound[order].tolist(), used[order].tolist()))
        (left, a), (right, b) = sides
        heap = [(-left[0] - right[0], 0, 0)]
        while heap:
            bound, i, j = heappop(heap)
            if j + 1 < len(right):
                heappush(heap, (-left[i] - right[j + 1], i, j + 1))
            if not j and i + 1 < len(left):
                heappush(heap, (-left[i + 1] - right[0], i + 1, 0))
            cell = a[i] * len(self.books[1]) + b[j]
            if self.starts[cell] < self.starts[cell + 1]:
                yield 0.5 - bound, self.starts[cell], self.starts[cell + 1]  # 0.5: more than rounding can take off

    def search(
        self, query: np.ndarray, but: int, label: int, same: bool, windows: list[tuple[int, int]], k: int
    ) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each window of scores, ids and scores of the ``k`` best rows in it, ties to smaller ids.

        Looks at rows of the same label, or of others, but never at id ``but``.  A
        window is certain once its k-th score is above the bound of the next cell,
        or that bound is below the window.
        """
        found = [(np.empty(0, np.int64), np.empty(0, np.int64)) for _ in windows]
        open_windows = [w for w, (low, high) in enumerate(windows) if low <= high]
        waiting, size = [], 0

        def score() -> None:
            rows = np.concatenate([np.arange(start, end) for start, end in waiting])
            rows = rows[((self.labels[rows] == label) == same) & (self.ids[rows] != but)]
            scores, ids = self.vectors[rows] @ query, self.ids[rows]
            for w in open_windows:
                inside = (scores >= windows[w][0]) & (scores <= windows[w][1])
                ids_w, scores_w = np.concatenate((found[w][0], ids[inside])), np.concatenate((found[w][1], scores[inside]))
                best = np.lexsort((ids_w, -scores_w))[:k]
                found[w] = ids_w[best], scores_w[best]

        for bound, start, end in self.cells(query):
            if size >= ROWS_AT_ONCE:
                score()
                waiting, size = [], 0
            if not size:
                open_windows = [
                    w for w in open_windows
                    if bound >= windows[w][0] and (len(found[w][0]) < k or found[w][1][-1] <= bound)
                ]
                if not open_windows:
                    break
            waiting.append((start, end))
            size += end - start
        if size:
            score()
        return found


def hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    label: Column,
    positives: int = 5,
    k: int = 10,
    low: int = 30,
    high: int = 90,
    scale: int = 256,
    vec_id: str = "vec_id",
    vector: str = "embedding",
) -> DataFrame:
    """For each anchor and positive, the ``k`` best-scoring rows of other labels within a window.

    Scores are inner products of components turned into ``floor(scale * x)``, and
    ties go to the smaller id.  An anchor's positives are its ``positives`` best
    other rows of the same label.  A negative's score lies between ``low`` and
    ``high`` percent of the positive's; below 0 there is no such score.  An anchor
    without positives, or a pair without negatives, returns no rows.

    Rows with a null id, label or vector or a null or non-finite component take
    no part; repeated ids count once; shorter vectors count as padded with 0.

    Returns ``anchor_id, positive_id, rank`` (from 1), ``negative_id,
    positive_score, negative_score``.
    """
    rows = scaled_vectors(
        vectors.where(label.isNotNull()), scale, vec_id, vector,
        label=label.cast("long"), is_anchor=F.coalesce(is_anchor, F.lit(False)),
    )
    rows = settle(rows)
    about = rows.agg(F.count(F.lit(1)).alias("rows"), F.max(F.size("vector")).alias("width")).first()
    blocks, width = -(-about["rows"] // BLOCK_ROWS) or 1, about["width"] or 0
    sample = rows.select("vec_id", "vector").orderBy(F.xxhash64("vec_id"), "vec_id").limit(CODEBOOK_SAMPLE).toArrow()
    halves = np.split(matrix(sample["vector"].combine_chunks(), width), [width // 2], axis=1) if len(sample) else []
    books = [learn_codebook(half) for half in halves]

    def build(block: pa.Table) -> MultiIndex:
        ids, labels = block["vec_id"].to_numpy(), block["label"].to_numpy()
        return MultiIndex(ids, labels, matrix(block["vector"].combine_chunks(), width), books)

    def nearest_of(same: bool, most: int):
        def ask(index: MultiIndex, batch: pa.RecordBatch) -> pa.RecordBatch:
            out = [np.empty((0, 5), np.int64)]
            asked = zip(batch["vec_id"].to_pylist(), batch["label"].to_pylist(), matrix(batch["vector"], width), batch["pairs"].to_pylist())
            for anchor, own, query, pairs in asked:
                windows = [(-(-low * p["score"] // 100), high * p["score"] // 100) for p in pairs]
                if same:
                    windows = [(-(2**63), 2**63 - 1)]
                for pair, (ids, scores) in zip(pairs, index.search(query, anchor, own, same, windows, most)):
                    about = np.broadcast_to([anchor, pair["id"], pair["score"]], (len(ids), 3))
                    out.append(np.column_stack((about, ids, scores)))
            columns = np.concatenate(out).T
            names = ["anchor_id", "positive_id", "positive_score", "vec_id", "score"]
            return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names)

        return ask

    def best(asked: DataFrame, same: bool, most: int) -> DataFrame:
        schema = "anchor_id long, positive_id long, positive_score long, vec_id long, score long"
        found = search_blocks(rows.drop("is_anchor"), asked, blocks, build, nearest_of(same, most), schema)
        order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "vec_id")
        return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)

    anchors = rows.where("is_anchor").drop("is_anchor")
    alone = F.array(F.struct(F.col("vec_id").alias("id"), F.lit(0).cast("long").alias("score")))
    close = best(anchors.withColumn("pairs", alone), True, positives)
    pairs = close.groupBy("anchor_id").agg(F.collect_list(F.struct(F.col("vec_id").alias("id"), "score")).alias("pairs"))
    asked = anchors.join(pairs, F.col("vec_id") == F.col("anchor_id")).drop("anchor_id")
    return best(asked, False, k).select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score",
        F.col("score").alias("negative_score"),
    )
