"""Pack tokenised documents into training sequences of a fixed length."""

from __future__ import annotations

import os
import re
import zlib
from array import array
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from tallyloom.llm.text import settle, with_rank

#: Byte-level tokenizers never join a space before a word to what comes before it.
BEFORE_WORD = re.compile(r" (?=\S)")
#: Words whose ids each task keeps at hand, and the length of the longest one kept.
KNOWN_WORDS = 600_000
LONGEST_KNOWN = 40
#: Marks that are tokens of their own after a letter or digit.
ENDINGS = ".,;:!?"


def load_tokenizer(path: str) -> Tokenizer:
    """The tokenizer of a .json file; the names of its special tokens in a text are ordinary text."""
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    return tokenizer


class WordIds(dict):
    """Token ids, as 32-bit numbers, of each word with the space before it; a word is encoded when first asked for."""

    def __init__(self, tokenizer: Tokenizer):
        super().__init__()
        self.tokenizer = tokenizer
        self.endings = {mark: self.encode(mark) for mark in ENDINGS}

    def encode(self, text: str) -> bytes:
        [encoding] = self.tokenizer.encode_batch_fast([text], add_special_tokens=False)
        return array("I", encoding.ids).tobytes()

    def __missing__(self, word: str) -> bytes:
        if word[-1] in self.endings and word[-2:-1].isascii() and word[-2:-1].isalnum():
            ids = self[word[:-1]] + self.endings[word[-1]]
        else:
            ids = self.encode(" " + word)
        if len(self) < KNOWN_WORDS and len(word) <= LONGEST_KNOWN:
            self[word] = ids
        return ids


def encodes_words_alone(tokenizer: Tokenizer) -> bool:
    """Whether the ids of a text are those of its words one after the other."""
    cut = tokenizer.pre_tokenizer
    return (
        isinstance(cut, ByteLevel) and cut.use_regex and not cut.add_prefix_space
        and tokenizer.normalizer is None and tokenizer.truncation is None and tokenizer.padding is None
        and all(token.special for token in tokenizer.get_added_tokens_decoder().values())
    )


def tokenized_pieces(
    docs: DataFrame,
    capacity: int,
    vocabulary: str | None = None,
    end_id: int = 2,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Cut each document's token ids, with ``end_id`` added, into pieces of at most ``capacity``.

    Only the first piece of a document may be shorter than ``capacity``.  Null
    text is empty.  ``vocabulary`` is a tokenizer file, by default
    ``byte_bpe_50k.json`` in the folder named by TOKENIZER_DIR; executors read it
    from their own disks.  Where the tokenizer allows it, a task encodes each common
    word once.

    Returns ``doc_id, piece, start, length, ids_crc32`` (of the ids as unsigned
    little-endian 32-bit numbers).
    """
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokenizer = load_tokenizer(path)
        words, by_word = WordIds(tokenizer), encodes_words_alone(tokenizer)
        end_token = array("I", [end_id]).tobytes()
        for batch in batches:
            out = []
            for key, content in zip(batch["doc_id"], batch["text"]):
                # One text at a time, as an encoding takes far more memory than its ids.
                first, *rest = BEFORE_WORD.split(content or "") if by_word else [content or ""]
                ids = b"".join([words.encode(first), *map(words.__getitem__, rest), end_token])
                size = len(ids) // 4
                end = size % capacity or capacity
                start = piece = 0
                while start < size:
                    out.append((key, piece, start, end - start, zlib.crc32(ids[4 * start : 4 * end])))
                    start, end, piece = end, end + capacity, piece + 1
            result = pd.DataFrame(out, columns=["doc_id", "piece", "start", "length", "ids_crc32"])
            yield result.astype({"doc_id": "Int64"})

    columns = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    return columns.mapInPandas(cut, "doc_id long, piece int, start long, length long, ids_crc32 long")


def fillings(room: int, counts: dict[int, int], waste: int, limit: int, enough: int = 6) -> list[tuple[int, ...]]:
    """Undominated ways to fill ``room`` with the remaining lengths, least waste first.

    A filling is dominated if a longer piece could stand in for some of its
    pieces, or if a piece that is still left fits too; trying long pieces first and
    stopping at the first exact fill with the fewest pieces leaves those out.
    Fillings that waste more than ``waste`` are cut off; of those that waste equally
    much, the first is returned.  At most ``limit`` are looked at for each number of
    pieces, and more than ``enough`` pieces are tried only if fewer fill nothing.
    """
    lengths = sorted((n for n, left in counts.items() if left and n <= room), reverse=True)
    if not lengths:
        return [()] if room <= waste else []
    found: dict[int, tuple[int, ...]] = {}
    shortest = lengths[-1]

    def extend(rest: int, chosen: tuple[int, ...], pieces: int, at: int) -> bool:
        """Complete a filling with exactly ``pieces`` more; True once one is exact."""
        nonlocal looked
        if pieces == 1:
            for n in _fitting(lengths, at, rest):
                if chosen.count(n) < counts[n]:
                    left, filling = rest - n, (*chosen, n)
                    if left <= waste and not any(filling.count(m) < counts[m] for m in _fitting(lengths, 0, left)):
                        found.setdefault(left, filling)
                    return not left
            return False
        for i in range(at, len(lengths)):
            n = lengths[i]
            if n * pieces < rest - waste or looked > limit:
                break
            if n + shortest * (pieces - 1) <= rest and chosen.count(n) < counts[n]:
                looked += 1
                if extend(rest - n, (*chosen, n), pieces - 1, i):
                    return True
        return False

    for pieces in range(1, room // shortest + 1):
        looked = 0
        if extend(room, (), pieces, 0) or (pieces > enough and found):
            break
    return [found[left] for left in sorted(found)]


def _fitting(lengths: list[int], at: int, rest: int) -> Iterator[int]:
    """Lengths from position ``at`` on that fit, longest first (``lengths`` is descending)."""
    low, high = at, len(lengths)
    while low < high:
        middle = (low + high) // 2
        if lengths[middle] > rest:
            low = middle + 1
        else:
            high = middle
    yield from lengths[low:]


def best_fit(counts: dict[int, int], capacity: int) -> list[tuple[tuple[int, ...], int]]:
    """Best-fit decreasing over counts per length: ``(pieces, times)`` per kind of sequence."""
    left, plan = dict(counts), []
    while any(left.values()):
        pieces = [max(n for n, c in left.items() if c)]
        left[pieces[0]] -= 1
        while fitting := [n for n, c in left.items() if c and n <= capacity - sum(pieces)]:
            pieces.append(max(fitting))
            left[pieces[-1]] -= 1
        more = min(left[n] // pieces.count(n) for n in set(pieces))
        for n in set(pieces):
            left[n] -= more * pieces.count(n)
        plan.append((tuple(pieces), 1 + more))
    return plan


def bin_completion(
    counts: dict[int, int], capacity: int, branches: int = 3, nodes: int = 20_000, limit: int = 2_000
) -> list[tuple[tuple[int, ...], int]]:
    """Pack pieces, given by their number per length, into few sequences.

    Branch and bound: take the longest piece left, try the undominated fillings
    around it, least waste first, and use each as often as the counts allow.
    The plan in hand (best-fit decreasing to begin with) bounds the waste a
    branch may still make; the search ends when the plan meets the lower bound
    (all tokens over the capacity) or after ``nodes`` fillings.  At each node the
    ``branches`` least wasteful of the ``fillings`` are followed.  These limits, and
    ``limit``, bound the time spent on a better plan; every plan packs all pieces.
    Raise them to search on.  The work depends on the number of different
    lengths, not of pieces.
    """
    counts = {int(n): int(c) for n, c in counts.items() if c}
    tokens = sum(n * c for n, c in counts.items())
    best = best_fit(counts, capacity)
    bins = sum(times for _, times in best)
    fewest = -(-tokens // capacity)
    # Each entry: counts left, plan so far as a linked list, sequences so far, waste so far.
    stack = [(counts, None, 0, 0)]
    while stack and bins > fewest and nodes > 0:
        left, plan, used, wasted = stack.pop()
        nodes -= 1
        if not left:
            if used < bins:
                bins, best = used, []
                while plan:
                    plan, entry = plan
                    best.append(entry)
            continue
        allowed = (bins - 1) * capacity - tokens - wasted
        if allowed < 0:
            continue
        longest = max(left)
        rest = left | {longest: left[longest] - 1}
        for filling in reversed(fillings(capacity - longest, rest, min(allowed, capacity), limit)[:branches]):
            pieces = (longest, *filling)
            times = min(left[n] // pieces.count(n) for n in set(pieces))
            waste = capacity - sum(pieces)
            if waste:
                times = max(1, min(times, allowed // waste))
            after = {n: c - times * pieces.count(n) for n, c in left.items()}
            after = {n: c for n, c in after.items() if c}
            stack.append((after, (plan, (pieces, times)), used + times, wasted + waste * times))
    return best


def pack_pieces(pieces: DataFrame, capacity: int, **search: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with ``doc_id, piece, length``.

    Only the number of pieces per length, at most ``capacity`` figures, goes to
    the driver, which plans how often each combination of lengths is used.  The
    pieces of a length are numbered across the cluster, and the plan says for
    each range of numbers which sequences they fill.  Every sequence is filled
    from offset 0 without gaps.  ``search`` goes to ``bin_completion``.
    """
    spark = pieces.sparkSession
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    slots, taken, sequences = [], dict.fromkeys(counts, 0), 0
    for lengths, times in bin_completion(counts, capacity, **search):
        offset = 0
        for n in lengths:
            slots.append((n, taken[n], taken[n] + times, sequences - taken[n], offset))
            taken[n] += times
            offset += n
        sequences += times
    plan = spark.createDataFrame(
        slots, "length long, first long, past long, shift long, offset long"
    )
    ranked = with_rank(pieces.withColumn("_key", F.xxhash64("doc_id", "piece")), ["length"], "_key", "place")
    # At most one row per length and kind of sequence: a few thousand at most.
    per_length = plan.groupBy("length").agg(
        F.sort_array(F.collect_list(F.struct("first", "past", "shift", "offset"))).alias("slots")
    )
    slot = F.filter("slots", lambda s: (s["first"] <= F.col("place")) & (F.col("place") < s["past"]))[0]
    return (
        ranked.join(F.broadcast(per_length), "length")
        .withColumn("slot", slot)
        .select(
            *pieces.columns,
            (F.col("place") + F.col("slot.shift")).alias("sequence_id"),
            F.col("slot.offset").alias("offset"),
        )
    )


def pack_documents(docs: DataFrame, capacity: int = 1024, vocabulary: str | None = None) -> DataFrame:
    """Tokenise, cut and pack all documents into few sequences of at most ``capacity`` tokens.

    Returns ``doc_id, piece, start, length, ids_crc32, sequence_id, offset``, one row
    per piece: tokens ``start`` to ``start + length`` of the document stand at
    ``offset`` of the sequence.  An empty document is its end token alone;
    repeated rows are packed as often as they occur; an empty table gives none.
    """
    return pack_pieces(settle(tokenized_pieces(docs, capacity, vocabulary)), capacity)
