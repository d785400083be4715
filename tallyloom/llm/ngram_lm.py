"""Score texts with a bigram model kept in a log-frequency Bloom filter.

The filter holds, for each word and word pair of the training texts, one entry
per level of its logarithmic count.  A count is read by asking for level 1, 2,
... until one is missing.  The filter grows with the number of different pairs,
about one byte each, and is sent to every worker.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.llm.text import id_remainder, settle, words

LEVEL_BASE = 1.5
BITS_PER_ENTRY = 8
PROBES = 4
KEY_BITS = 40
#: Weight of the word's own frequency against pair counts, in words.
SMOOTHING = 200.0
#: Words with the highest counts that workers get as an exact table.
COMMON_WORDS = 1 << 20
WORDS_AT_ONCE = 500_000
#: Scoring keeps many figures per word, so it takes fewer words at a time.
WORDS_SCORED_AT_ONCE = 125_000
#: Grams whose levels a task keeps at hand, eight bytes each; a power of two above 256.
GRAMS_AT_HAND = 1 << 20
GRAMS_PER_SEGMENT = 2_000_000
#: Largest filter, in bytes, that is sent to every worker.
FILTER_BYTES = 8 << 30
#: No word contains white space, so this marks the end (and start) of a text.
END = b"\n"
_STEP = 0x9E3779B97F4A7C15


def _mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit numbers evenly (the finaliser of SplitMix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def token_chunks(texts: pd.Series, at_once: int = WORDS_AT_ONCE) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Some texts at a time: the hashes of their different tokens, each token as a
    position among these, and the number of tokens per text, its end included."""
    flat, sizes = [], []

    def chunk() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        coded = pa.array(flat, pa.large_binary()).dictionary_encode()
        distinct = coded.dictionary.to_numpy(zero_copy_only=False)
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, distinct), np.uint64, len(distinct))
        return hashes, coded.indices.to_numpy().astype(np.int64), np.array(sizes)

    for text in texts:
        parts = words(text)
        flat += parts
        flat.append(END)
        sizes.append(len(parts) + 1)
        if len(flat) > at_once:
            yield chunk()
            flat.clear()
            sizes.clear()
    if sizes:
        yield chunk()


def pair_hashes(hashes: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """One hash per token for it and the token before; a text's first follows an end."""
    end = np.uint64(xxhash.xxh64_intdigest(END))
    tokens = hashes[codes]
    before = np.concatenate(([end], tokens[:-1]))
    return _mix(before * np.uint64(3) + _mix(tokens))


def level_of(counts: np.ndarray) -> np.ndarray:
    return 1 + np.floor(np.log(counts) / np.log(LEVEL_BASE) + 1e-9).astype(np.int64)


def _places(keys: np.ndarray, level: int) -> tuple[np.ndarray, np.ndarray]:
    """Where an entry's probes start, and their distance."""
    first = _mix(keys + np.uint64(level * _STEP % 2**64))
    return first, (first >> np.uint64(32)) | np.uint64(1)


class CountFilter:
    """Reads logarithmic counts from a filter of 2**n segments.

    The leading n bits of a gram's hash name its segment, the 40 bits after
    them are its key there.  Frequent grams take the most probes and soon come
    again, so the levels read last are kept at hand: each in the slot that the
    gram's low bits name, as the gram with its level in place of the lowest 8 bits.
    """

    def __init__(self, data: np.ndarray, sizes: np.ndarray):
        self.data, self.sizes = data, sizes
        self.starts = np.cumsum(sizes, dtype=np.uint64) - sizes
        self.shift = np.uint64(64 - (len(sizes).bit_length() - 1))
        # No gram that belongs into a slot equals the slot's inverted number.
        self.at_hand = ~np.arange(GRAMS_AT_HAND, dtype=np.uint64)

    def levels(self, grams: np.ndarray) -> np.ndarray:
        """Level of each gram's count, 0 if it has none."""
        slots = (grams & np.uint64(GRAMS_AT_HAND - 1)).astype(np.int64)
        kept = self.at_hand[slots]
        out = (kept & np.uint64(255)).astype(np.int64)
        missing = np.flatnonzero((kept ^ grams) >> np.uint64(8) != 0)
        out[missing] = self._read(grams[missing])
        # Grams of the first level are quick to read and would push out the others.
        keep = missing[out[missing] > 1]
        self.at_hand[slots[keep]] = grams[keep] & ~np.uint64(255) | out[keep].astype(np.uint64)
        return out

    def _read(self, grams: np.ndarray) -> np.ndarray:
        segment = (grams >> self.shift).astype(np.int64)
        keys = (grams >> (self.shift - np.uint64(KEY_BITS))) & np.uint64((1 << KEY_BITS) - 1)
        starts, sizes = self.starts[segment], self.sizes[segment]
        out, asked, level = np.zeros(len(grams), np.int64), np.arange(len(grams)), 1
        while len(asked):
            place, step = _places(keys, level)
            held = np.uint8(1)
            for _ in range(PROBES):
                bit = starts + place % sizes
                held = held & self.data[(bit >> np.uint64(3)).astype(np.int64)] >> (bit & np.uint64(7)).astype(np.uint8)
                place = place + step
            held = np.flatnonzero(held == 1)
            asked, keys, starts, sizes = asked[held], keys[held], starts[held], sizes[held]
            out[asked] = level
            level += 1
        return out


def filter_segment(keys: np.ndarray, counts: np.ndarray) -> bytes:
    """The filter of one segment's different keys with their counts."""
    levels = level_of(counts)
    size = -(-BITS_PER_ENTRY * int(levels.sum()) // 8) * 8 or 8
    data = np.zeros(size, bool)
    for level in range(1, int(levels.max(initial=0)) + 1):
        place, step = _places(keys[levels >= level], level)
        for _ in range(PROBES):
            data[(place % np.uint64(size)).astype(np.int64)] = True
            place = place + step
    return np.packbits(data, bitorder="little").tobytes()


def word_counts(texts: DataFrame) -> DataFrame:
    """``word`` (hash) and ``n`` of every different token, ends included."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for hashes, codes, _ in token_chunks(batch["text"]):
                yield pd.DataFrame({"word": hashes.view(np.int64), "n": np.bincount(codes)})

    return texts.select("text").mapInPandas(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


def build_filter(texts: DataFrame, tokens: int, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Count all words and pairs of the texts and put them into a filter of at most ``most`` bytes.

    Grams are dealt to segments by their leading bits; each segment is counted
    and built in a task of its own, so only finished segments reach the driver.
    Between tasks a gram travels as 40 bits beside its segment's number.
    """
    bits = max(6, (2 * tokens // GRAMS_PER_SEGMENT).bit_length())
    low = np.uint64(64 - bits - KEY_BITS)

    def split(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for hashes, codes, _ in token_chunks(batch["text"]):
                pairs, counts = np.unique(pair_hashes(hashes, codes), return_counts=True)
                grams, counts = np.concatenate((hashes, pairs)), np.concatenate((np.bincount(codes), counts))
                order = np.argsort(grams)
                grams, counts = grams[order], counts[order].astype("<u4")
                ends = np.searchsorted(grams >> np.uint64(64 - bits), np.arange(1, 1 << bits, dtype=np.uint64))
                short = (grams >> low).astype("<u8").view(np.uint8).reshape(-1, 8)[:, : KEY_BITS // 8]
                parts = zip(np.split(short, ends), np.split(counts, ends))
                rows = [(segment, g.tobytes(), c.tobytes()) for segment, (g, c) in enumerate(parts) if len(g)]
                yield pd.DataFrame(rows, columns=["segment", "grams", "counts"])

    def build(rows: pd.DataFrame) -> pd.DataFrame:
        short = np.frombuffer(b"".join(rows["grams"]), np.uint8).reshape(-1, KEY_BITS // 8)
        wide = np.zeros((len(short), 8), np.uint8)
        wide[:, : KEY_BITS // 8] = short
        keys, at = np.unique(wide.view("<u8").ravel(), return_inverse=True)
        counts = np.bincount(at, np.frombuffer(b"".join(rows["counts"]), "<u4"))
        segment = rows["segment"].iloc[0]
        return pd.DataFrame({"segment": [segment], "data": [filter_segment(keys, counts)]})

    built = texts.select("text").mapInPandas(split, "segment int, grams binary, counts binary")
    built = settle(built.groupBy("segment").applyInPandas(build, "segment int, data binary"))
    size = built.agg(F.sum(F.octet_length("data"))).first()[0] or 0
    if size > most:
        raise ValueError(f"the filter takes {size} bytes, more than the {most} that may be sent to each worker")
    segments = [bytes(1)] * (1 << bits)
    for row in built.toLocalIterator():
        segments[row["segment"]] = bytes(row["data"])
    return np.frombuffer(b"".join(segments), np.uint8), np.array([8 * len(s) for s in segments], dtype=np.uint64)


def score_texts(docs: DataFrame, parts: int = 10, held_out: int = 0, filter_bytes: int = FILTER_BYTES) -> DataFrame:
    """Score every whole text with a model of the documents outside the held-out part.

    Held out are ids whose crc32 leaves ``held_out`` when divided by ``parts``.  Tokens
    are words, lower-cased in A-Z, then one end per text; null text is an end
    alone.  A token's probability is its pair's share of the word before,
    smoothed towards its own frequency; words not seen in training share the
    frequency of those seen once.  Counts come from the filter.

    The base score is a plain unigram model with exact counts (0.1 added to
    each, unknown words together counting as one).  Workers have the counts of
    the most common words at hand, a table of bounded size; all other words are
    joined with the full list of counts.  The filter grows with the number of
    different word pairs; one above ``filter_bytes`` is an error, raised before it is
    sent anywhere.

    Returns ``doc_id, held_out, n_tokens, n_known`` (tokens seen in training),
    ``train_tokens, base_score, score`` (log10 probabilities), one row per input row, repeated ones too.
    """
    part = id_remainder(F.col("doc_id"), parts)
    train = docs.where(part != held_out)
    vocabulary = settle(word_counts(train))
    level = 1 + F.floor(F.log("n") / F.log(F.lit(LEVEL_BASE)) + 1e-9)
    levels = vocabulary.groupBy(level.alias("level")).agg(F.count(F.lit(1)).alias("words"), F.sum("n").alias("n"))
    levels = levels.toPandas().sort_values("level", ascending=False)
    tokens, different = int(levels["n"].sum()), int(levels["words"].sum())
    fits = levels["level"][levels["words"].cumsum() <= COMMON_WORDS]
    common = vocabulary.where(level >= int(fits.min() if len(fits) else 0)).toArrow().sort_by("word")
    typical = np.interp(np.arange(100), levels["level"][::-1], (levels["n"] / levels["words"])[::-1]) if tokens else np.ones(100)
    typical[0] = 0
    once = int(levels["n"][levels["level"] == 1].sum())
    unknown = (once + 1) / (tokens + 1)
    shared = docs.sparkSession.sparkContext.broadcast(
        (*build_filter(train, tokens, filter_bytes), common["word"].to_numpy(), common["n"].to_numpy())
    )

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        data, sizes, common_words, common_counts = shared.value
        counts, end = CountFilter(data, sizes), np.array([xxhash.xxh64_intdigest(END)], np.uint64)
        after_end = typical[counts.levels(end)]
        for batch in batches:
            done = 0
            for hashes, codes, lengths in token_chunks(batch["text"], WORDS_SCORED_AT_ONCE):
                text = np.repeat(np.arange(len(lengths)), lengths)

                def total(values: np.ndarray) -> np.ndarray:
                    return np.bincount(text, values, len(lengths))

                seen = typical[np.minimum(counts.levels(hashes), 99)]
                alone = np.where(seen > 0, (1 - unknown) * seen / max(tokens, 1), unknown)[codes]
                before = np.concatenate((after_end, seen[codes[:-1]]))
                pair = np.minimum(typical[np.minimum(counts.levels(pair_hashes(hashes, codes)), 99)], before)
                chance = np.log10((pair + SMOOTHING * alone) / (before + SMOOTHING))

                # Looking words up in order is several times as fast.
                order = np.argsort(hashes.view(np.int64))
                at = np.empty(len(hashes), np.int64)
                at[order] = np.searchsorted(common_words, hashes.view(np.int64)[order])
                at = np.minimum(at, max(len(common_words) - 1, 0))
                is_common = common_words[at] == hashes.view(np.int64) if len(common_words) else np.zeros(len(hashes), bool)
                exact = np.zeros(len(hashes))
                exact[is_common] = np.log10(common_counts[at[is_common]] + 0.1)
                ids, marks = (batch[name].to_numpy()[done : done + len(lengths)] for name in ("id", "mark"))
                done += len(lengths)
                yield pd.DataFrame(
                    {
                        "id": ids, "mark": marks, "rows": 1, "word": marks, "times": 0, "n_tokens": lengths,
                        "n_known": total(is_common[codes]).astype(np.int64),
                        "base_score": total(exact[codes]), "score": total(chance),
                    }
                )
                rest = ~is_common[codes]
                which, times = np.unique(text[rest] * len(hashes) + codes[rest], return_counts=True)
                at = which // len(hashes)
                yield pd.DataFrame(
                    {
                        "id": ids[at], "mark": marks[at], "rows": 0, "word": hashes.view(np.int64)[which % len(hashes)],
                        "times": times, "n_tokens": 0, "n_known": 0, "base_score": 0.0, "score": 0.0,
                    }
                )

    # A text is known by its id and a hash, which come out the same whenever a task runs again.
    # It gives one row with its totals (whose word does not count) and one per rarer word.
    marked = docs.select(F.col("doc_id").cast("string").alias("id"), F.xxhash64("text").alias("mark"), "text")
    scored = marked.mapInPandas(
        score,
        "id string, mark long, rows long, word long, times long, n_tokens long, n_known long, base_score double, score double",
    )
    rare = F.col("times") * F.log10(F.coalesce("n", F.lit(0)) + 0.1)
    known = F.col("n_known") + F.when(F.col("n") > 0, F.col("times")).otherwise(0)
    totals = scored.join(vocabulary, "word", "left").groupBy("id", "mark").agg(
        F.sum("rows").alias("rows"), F.sum("n_tokens").alias("n_tokens"), F.sum(known).alias("n_known"),
        F.sum(F.col("base_score") + rare).alias("base_score"), F.sum("score").alias("score"),
    )
    weight = float(np.log10(tokens + 0.1 * (different + 1)))
    one = {name: F.col(name) / F.col("rows") for name in ("n_tokens", "n_known", "base_score", "score")}
    doc_id = F.col("id").cast(docs.schema["doc_id"].dataType)
    return totals.select(
        doc_id.alias("doc_id"), (id_remainder(doc_id, parts) == held_out).alias("held_out"),
        one["n_tokens"].cast("long").alias("n_tokens"), one["n_known"].cast("long").alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"),
        (one["base_score"] - one["n_tokens"] * weight).alias("base_score"), one["score"].alias("score"),
        F.explode(F.sequence(F.lit(1), "rows")).alias("copy"),
    ).drop("copy")
