"""Near-duplicate documents by SimHash fingerprints within a few bits of each other."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import comb

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.llm.components import component_ids
from tallyloom.llm.text import settle, words

BITS = 64
#: Fingerprints with more candidates than this are linked through shared neighbours instead.
DENSE = 64


def fingerprint(text: str | None, shingle: int = 3, seed: int = 42) -> int:
    """SimHash of a text's word shingles: a bit is set if over half of their XXH64 values set it.

    Words are lower-cased in A-Z; repeated shingles count each time; a text
    shorter than a shingle is one shingle; a text without words gives 0.
    """
    parts = words(text)
    if not parts:
        return 0
    joined, width = b" ".join(parts), min(shingle, len(parts))
    ends = np.cumsum(np.fromiter(map(len, parts), np.int64, len(parts)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    hash64 = xxhash.xxh64_intdigest
    spans = zip(starts[: len(parts) - width + 1].tolist(), ends[width - 1 :].tolist())
    hashes = np.array([hash64(joined[a:b], seed) for a, b in spans], dtype=">u8")
    set_in = np.unpackbits(hashes.view(np.uint8)).reshape(-1, BITS).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * set_in > len(hashes)).tobytes(), "big", signed=True)


def fingerprints(docs: DataFrame, shingle: int, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id, bits`` (the fingerprint as a signed long) of every whole text."""

    def compute(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            bits = [fingerprint(text, shingle) for text in batch["text"]]
            yield pd.DataFrame({"doc_id": batch["doc_id"].astype("Int64"), "bits": np.array(bits, dtype=np.int64)})

    return docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text")).mapInPandas(
        compute, "doc_id long, bits long"
    )


def _bit_counts(points: DataFrame) -> np.ndarray:
    """How many fingerprints set bits i and j both: 64 x 64 figures, summed across the cluster."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((BITS, BITS))
        for batch in batches:
            values = batch["bits"].to_numpy(np.int64).view(np.uint64)
            matrix = ((values[:, None] >> np.arange(BITS, dtype=np.uint64)) & np.uint64(1)).astype(np.float64)
            total += matrix.T @ matrix
        yield pd.DataFrame({"pair": np.arange(BITS * BITS), "n": total.ravel()})

    summed = points.select("bits").mapInPandas(count, "pair int, n double").groupBy("pair").agg(F.sum("n").alias("n"))
    counts = np.zeros(BITS * BITS)
    for row in summed.collect():
        counts[row["pair"]] = row["n"]
    return counts.reshape(BITS, BITS)


def correlated_groups(both: np.ndarray, total: int, parts: int) -> list[list[int]]:
    """Split the bits into ``parts`` groups of like size, correlated bits together.

    Bits that move together narrow a group's candidates only once, so keeping
    them in one group leaves the others free to discriminate.
    """
    share = np.diag(both) / max(total, 1)
    spread = np.sqrt(np.clip(share * (1 - share), 1e-12, None))
    correlation = np.abs(both / max(total, 1) - np.outer(share, share)) / np.outer(spread, spread)
    free, groups = list(range(BITS)), []
    for part in range(parts):
        size = len(free) // (parts - part)
        group = [max(free, key=lambda b: (correlation[b, free].sum(), -b))]
        free.remove(group[0])
        while len(group) < size:
            group.append(max(free, key=lambda b: (correlation[b, group].sum(), -b)))
            free.remove(group[-1])
        groups.append(sorted(group))
    return groups


def allocate_thresholds(costs: list[list[float]], total: int) -> list[int]:
    """Thresholds per group, each at least -1 (skipped), that sum to ``total`` at least cost.

    ``costs[g][t + 1]`` is the estimated work of group g with threshold t.  By
    dynamic programming over groups and the sum so far.
    """
    best: dict[int, tuple[float, list[int]]] = {0: (0.0, [])}
    for group in costs:
        following: dict[int, tuple[float, list[int]]] = {}
        for spent, (cost, chosen) in best.items():
            for at, more in enumerate(group):
                entry = (cost + more, [*chosen, at - 1])
                key = spent + at - 1
                if key not in following or entry < following[key]:
                    following[key] = entry
        best = following
    return best[total][1]


def _signed(value: int) -> int:
    return value - (1 << BITS) if value >= 1 << (BITS - 1) else value


def _flips(bits: list[int], most: int) -> list[tuple[int, int]]:
    """``(mask, distance)`` of every way to flip at most ``most`` of the bits."""
    return [(_signed(sum(1 << b for b in chosen)), d) for d in range(most + 1) for chosen in combinations(bits, d)]


def _variants(value: Column, bits: list[int], most: int) -> Column:
    """The value with at most ``most`` of the bits flipped, as an array of ``key, distance``."""
    flips = F.array(*[F.struct(F.lit(m).cast("long").alias("m"), F.lit(d).alias("d")) for m, d in _flips(bits, most)])
    return F.transform(flips, lambda f: F.struct(value.bitwiseXOR(f["m"]).alias("key"), f["d"].alias("distance")))


def near_links(points: DataFrame, max_bits: int, parts: int = 3) -> DataFrame:
    """Links that connect all fingerprints differing in at most ``max_bits`` bits.

    ``points`` has distinct ``bits`` with a ``node`` id.  By the generalised
    pigeonhole principle, of two fingerprints that close at least one group of
    bits differs in no more than its threshold, if the thresholds sum to
    ``max_bits - parts + 1``; groups and thresholds come from counts over all
    fingerprints.  Each fingerprint probes the groups, and candidates are
    verified over all bits.

    Where many fingerprints share a group's value, pairs would grow with its
    square.  Members of such values are linked through common neighbours
    instead: two fingerprints are within ``max_bits`` exactly if some value lies
    within half of that from both.  Both ways together miss no link.
    """
    total = points.count()
    both = _bit_counts(points)
    groups = correlated_groups(both, total, parts)
    masks = [_signed(sum(1 << b for b in group)) for group in groups]
    exact = points.select(
        "node", "bits",
        F.posexplode(F.array(*[F.col("bits").bitwiseAND(F.lit(m).cast("long")) for m in masks])).alias("part", "key"),
    )
    sizes = settle(exact.groupBy("part", "key").agg(F.count(F.lit(1)).alias("members")))
    pairs = dict(sizes.groupBy("part").agg(F.sum(F.col("members").cast("double") ** 2)).collect())
    share = np.diag(both) / max(total, 1)
    odds = 2 * share * (1 - share) / (1 - 2 * share * (1 - share))
    costs = []
    for part, group in enumerate(groups):
        ways, reach = np.array([1.0]), [0.0]
        for bit in group:
            ways = np.convolve(ways, [1.0, odds[bit]])[: max_bits + 1]
        for t in range(max_bits + 1):
            probes = total * sum(comb(len(group), d) for d in range(t + 1))
            reach.append(probes + pairs.get(part, 0.0) * ways[: t + 1].sum())
        costs.append(reach)
    thresholds = allocate_thresholds(costs, max_bits - parts + 1)

    probes = None
    for part, (group, mask, threshold) in enumerate(zip(groups, masks, thresholds)):
        if threshold >= 0:
            own = F.col("bits").bitwiseAND(F.lit(mask).cast("long"))
            probe = points.select(
                "node", "bits", F.lit(part).alias("part"), F.explode(_variants(own, group, threshold)).alias("v")
            ).select("node", "bits", "part", "v.key")
            probes = probe if probes is None else probes.union(probe)
    sized = settle(probes.join(sizes, ["part", "key"]))
    few = F.col("members") <= DENSE
    other = exact.select(F.col("node").alias("other"), F.col("bits").alias("other_bits"), "part", "key")
    close = F.bit_count(F.col("bits").bitwiseXOR(F.col("other_bits"))) <= max_bits
    verified = (
        sized.where(few).join(other, ["part", "key"]).where((F.col("node") != F.col("other")) & close)
    ).select("node", "other")

    # A dense value's members, and the fingerprints that probe it, meet at common neighbours.
    dense_values = sized.where(~few).select("part", "key").distinct()
    members = exact.join(dense_values, ["part", "key"]).select("node", "bits")
    dense = sized.where(~few).select("node", "bits").union(members).distinct()
    reach = (max_bits + 1) // 2
    near = dense.select("node", F.explode(_variants(F.col("bits"), list(range(BITS)), reach)).alias("v"))
    inner = F.when(F.col("v.distance") <= max_bits - reach, F.col("node"))
    hubs = near.groupBy("v.key").agg(F.collect_list("node").alias("nodes"), F.min(inner).alias("hub"))
    shared = hubs.where("hub is not null and size(nodes) > 1").select("hub", F.explode("nodes").alias("other"))
    return verified.union(shared).distinct()


def near_duplicates(
    docs: DataFrame, shingle: int = 3, max_bits: int = 2, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Group documents whose fingerprints are linked, directly or through others.

    Null and empty texts have fingerprint 0 and are linked like any other.
    Returns ``doc_id, fingerprint`` (16 hex digits) and ``component_id``, the smallest id
    of the group, one row per input row.  Rows without an id are compared too,
    but name no group, unless no row of it has an id.  An empty table gives none.
    """
    rows = settle(fingerprints(docs, shingle, doc_id, text))
    points = settle(rows.groupBy("bits").agg(F.min("doc_id").alias("least")).withColumn("node", F.col("bits")))
    groups = component_ids(near_links(points.select("node", "bits"), max_bits))
    named = points.join(groups, "node", "left").withColumn("group", F.coalesce("component_id", "node"))
    least = named.groupBy("group").agg(F.min("least").alias("least_id"))
    ids = named.select("bits", "group").join(least, "group").select("bits", F.col("least_id").alias("component_id"))
    return rows.join(ids, "bits").select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id"
    )
