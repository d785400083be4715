"""Quality of documents from gradient-boosted trees over statistics of their texts.

Trees are grown from histograms of binned statistics and kept as flat arrays, so
that a batch of documents goes down all trees at once.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.llm.examples import labelled_texts
from tallyloom.llm.text import id_remainder

BINS = 64

#: Classes of UTF-8 bytes whose shares of a text are statistics.
BYTES = {
    "capital": range(ord("A"), ord("Z") + 1),
    "small": range(ord("a"), ord("z") + 1),
    "digit": range(ord("0"), ord("9") + 1),
    "stop": b".,;:?!'\"()-",
    "symbol": b"#$%&*+/<=>@[\\]^_`{|}~",
    "space": b" \t\n\r\v\f",
    "beyond ASCII": range(128, 256),
}
_CLASSES = np.array([[byte in kind for kind in BYTES.values()] for byte in range(256)], float)
OTHER = ["characters", "words", "different words", "commonest word", "repeated neighbours", "lines", "repeated lines"]


def statistics(text: str | None) -> np.ndarray:
    """Figures that describe the make-up of a whole text, whatever its language; null is empty."""
    data = (text or "").encode("utf-8", "replace")
    words, lines = data.split(), data.splitlines()
    counts = Counter(words)
    shares = np.bincount(np.frombuffer(data, np.uint8), minlength=256) @ _CLASSES / max(len(data), 1)
    n = max(len(words), 1)
    other = [
        len(data), len(words), len(counts) / n, max(counts.values(), default=0) / n,
        sum(map(eq, words, words[1:])) / n, len(lines), 1 - len(set(lines)) / max(len(lines), 1),
    ]
    return np.concatenate((shares, other))


@dataclass
class Trees:
    """Complete binary trees of one depth: per inner node a statistic and a threshold, per leaf a value."""

    statistic: np.ndarray
    threshold: np.ndarray
    leaf: np.ndarray
    start: float

    def chances(self, rows: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of statistics."""
        node, tree = np.zeros((len(rows), len(self.leaf)), np.int64), np.arange(len(self.leaf))
        inner = self.statistic.shape[1]
        while inner and len(rows) and node[0, 0] < inner:
            above = rows[np.arange(len(rows))[:, None], self.statistic[tree, node]] > self.threshold[tree, node]
            node = 2 * node + 1 + above
        value = self.start + self.leaf[tree, node - inner].sum(axis=1)
        return 1 / (1 + np.exp(-value))


def grow_trees(
    rows: np.ndarray,
    labels: np.ndarray,
    weights: np.ndarray,
    trees: int = 80,
    depth: int = 4,
    rate: float = 0.15,
    ridge: float = 1.0,
    least: float = 5.0,
) -> Trees:
    """Boost trees for the logistic loss.

    Each level of a tree sums gradients and curvatures per node, statistic and bin,
    and splits every node where the loss falls most; a side holds at least
    ``least`` examples.  A node that gains nothing sends all its rows left.
    """
    width, inner = rows.shape[1], 2**depth - 1
    edges = [np.unique(np.quantile(column, np.linspace(0, 1, BINS + 1)[1:-1], method="lower")) for column in rows.T]
    bins = np.stack([np.searchsorted(e, column) for e, column in zip(edges, rows.T)], axis=1)
    cuts = np.full((width, BINS), np.inf)  # a row is in bin b or lower if it does not exceed cut b
    for statistic, e in enumerate(edges):
        cuts[statistic, : len(e)] = e
    share = np.average(labels, weights=weights)
    start = float(np.log(share / (1 - share)))
    out = Trees(np.zeros((trees, inner), np.int64), np.full((trees, inner), np.inf), np.zeros((trees, inner + 1)), start)
    value = np.full(len(rows), start)
    for tree in range(trees):
        chance = 1 / (1 + np.exp(-value))
        sums = [weights * (labels - chance), weights * chance * (1 - chance), np.ones(len(rows))]
        node = np.zeros(len(rows), np.int64)
        for level in range(depth):
            nodes, first = 2**level, 2**level - 1
            cell = ((node - first)[:, None] * width + np.arange(width)) * BINS + bins
            left = [
                np.bincount(cell.ravel(), np.repeat(s, width), nodes * width * BINS).reshape(nodes, width, BINS).cumsum(axis=2)
                for s in sums
            ]
            right = [side[:, :, -1:] - side for side in left]
            gain = sum(side[0] ** 2 / (side[1] + ridge) for side in (left, right))
            gain -= left[0][:, :, -1:] ** 2 / (left[1][:, :, -1:] + ridge)
            gain[(left[2] < least) | (right[2] < least)] = 0
            best = gain.reshape(nodes, -1).argmax(axis=1)
            splits = gain.reshape(nodes, -1).max(axis=1) > 1e-9
            statistic, cut = best // BINS, best % BINS
            out.statistic[tree, first : first + nodes] = np.where(splits, statistic, 0)
            out.threshold[tree, first : first + nodes] = np.where(splits, cuts[statistic, cut], np.inf)
            at = node - first
            node = 2 * node + 1 + (splits[at] & (bins[np.arange(len(rows)), statistic[at]] > cut[at]))
        gradient, curvature = (np.bincount(node - inner, s, inner + 1) for s in sums[:2])
        out.leaf[tree] = rate * gradient / (curvature + ridge)
        value += out.leaf[tree, node - inner]
    return out


def quality_scores(
    docs: DataFrame, labels: DataFrame, per_class: int = 10_000, parts: int = 5, held_out: int = 0
) -> DataFrame:
    """Score every whole text for quality, as ``labels.quality`` marks it.

    Learns from at most ``per_class`` labelled documents of each label, weighted to
    stand for all, none of them from the held-out part (ids whose crc32 leaves
    ``held_out`` when divided by ``parts``).  Only the statistics of these examples
    reach the driver.  Scores depend on the text alone.

    Returns ``doc_id, held_out, score`` (0 to 1), one row per input row.  A null text is
    scored as an empty one.  With examples of one label only, or none, every
    score is the share of label 1 among them, or 0.
    """
    part = id_remainder(F.col("doc_id"), parts)

    def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch.drop(columns="text").assign(rows=[statistics(text) for text in batch["text"]])

    examples = labelled_texts(docs.where(part != held_out), labels, "quality", per_class)
    examples = examples.select(F.xxhash64("doc_id").alias("id"), "label", "weight", "text")
    known = examples.mapInPandas(describe, "id long, label int, weight double, rows array<double>").toPandas()
    known = known.sort_values("id")  # so that reruns add up figures in one order
    if known["label"].nunique() == 2:
        model = grow_trees(np.stack(known["rows"]), known["label"].to_numpy(float), known["weight"].to_numpy())
    else:
        model = None
    single = float(known["label"].max()) if len(known) else 0.0

    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            rows = np.array([statistics(text) for text in texts]).reshape(len(texts), -1)
            yield pd.Series(model.chances(rows) if model else np.full(len(texts), single))

    chance = F.pandas_udf(score, "double")
    return docs.select("doc_id", (part == held_out).alias("held_out"), chance("text").alias("score"))
