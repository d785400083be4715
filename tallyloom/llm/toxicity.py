"""Toxicity of documents from class-conditional Kneser-Ney models.

Two models, of toxic and of ordinary text, predict each word of a text from the
word before it.  A pair of words too rare to judge backs off to the word alone,
which each model spells character by character, and rare spellings back off to
one shared distribution.  So an expression that few examples hold is about as
likely under both, and only what one class really favours tells them apart:
insults with their inflected forms, and phrases of harmless words alike.  Two
figures judge a text: the difference of its log-likelihoods under both models,
divided by its length, and the part of it that chance does not explain.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.llm.examples import labelled_texts
from tallyloom.llm.text import id_remainder, settle

ORDER = 5
DISCOUNT = 0.75
#: A word may be likelier under the toxic model by so much (nats) through chance alone.
CHANCE = 2.5
#: Pairs of words are judged from so many texts on.
PAIR_TEXTS = 4
FOLDS = 5
WORDS_AT_ONCE = 500_000
_LETTERS = re.compile(r"[^\W\d_]+")
_BEFORE, _AFTER = b"\x02", b"\x03"


def letter_words(text: str | None) -> list[str]:
    return _LETTERS.findall(text.lower()) if text else []


def _grams(vocabulary: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Every UTF-8 byte of every word with the ORDER - 1 before it, packed into one
    number (latest lowest), and the position of its word."""
    padding = _BEFORE * (ORDER - 1)
    encoded = [padding + word.encode("utf-8", "replace") + _AFTER for word in vocabulary]
    joined = np.frombuffer(b"".join(encoded), np.uint8)
    codes = np.zeros(len(joined), np.uint64)
    for back in range(ORDER):
        codes[back:] |= joined[: len(joined) - back].astype(np.uint64) << np.uint64(8 * back)
    lengths = np.fromiter(map(len, encoded), np.int64, len(encoded))
    word = np.repeat(np.arange(len(vocabulary)), lengths)
    first = np.cumsum(lengths) - lengths
    real = np.arange(len(joined)) - first[word] >= ORDER - 1
    return codes[real], word[real]


def _sums(keys: np.ndarray, *weights: np.ndarray) -> list[np.ndarray]:
    """For each row, the sums of the weights over all rows with its key."""
    _, at = np.unique(keys, return_inverse=True)
    return [np.bincount(at, w)[at] for w in weights]


class ClassModels:
    """Log-likelihood ratios of words, toxic against ordinary.

    Learned from the number of texts of each class that hold a word, or a pair of
    words with a space between them.
    """

    def __init__(self, toxic: dict[str, int], ordinary: dict[str, int]):
        self.pairs = self._pairs(toxic, ordinary)
        self.first, self.second = ({pair.split(" ")[at] for pair in self.pairs} for at in (0, 1))
        toxic, ordinary = ({word: n for word, n in counts.items() if " " not in word} for counts in (toxic, ordinary))
        seen = []
        for counts in (toxic, ordinary):
            codes, word = _grams(list(counts))
            seen.append((codes, np.fromiter(counts.values(), np.float64, len(counts))[word]))
        self.grams, at = np.unique(np.concatenate([c for c, _ in seen]), return_inverse=True)
        split = len(seen[0][0])
        counts = [np.bincount(at[:split], seen[0][1], len(self.grams)), np.bincount(at[split:], seen[1][1], len(self.grams))]
        shared, context, ratio = self._backoff(), self.grams >> np.uint64(8), 0.0
        self.contexts, first = np.unique(context, return_index=True)
        unseen = np.zeros(len(self.contexts))
        for sign, own in zip((1, -1), counts):
            total, kinds = _sums(context, own, (own > 0).astype(float))
            known = total > 0
            total = np.where(known, total, 1.0)
            left = np.where(known, DISCOUNT * kinds / total, 1.0)
            ratio = ratio + sign * np.log(np.maximum(own - DISCOUNT, 0) / total + left * shared)
            unseen += sign * np.log(left[first])
        self.seen, self.unseen = ratio, unseen

    @staticmethod
    def _pairs(toxic: dict[str, int], ordinary: dict[str, int]) -> dict[str, float]:
        """Ratio of a pair's second word after its first, for pairs in enough texts.

        What is taken off a class's count is spread as in both classes together.
        """
        out = {}
        for pair in {p for counts in (toxic, ordinary) for p, n in counts.items() if " " in p and n >= PAIR_TEXTS}:
            before = [max(counts.get(pair.split(" ")[0], 0), 1) for counts in (toxic, ordinary)]
            both = [counts.get(pair, 0) for counts in (toxic, ordinary)]
            shared = DISCOUNT * sum(both) / sum(before)
            chance = [(max(n - DISCOUNT, 0) + shared) / total for n, total in zip(both, before)]
            ratio = float(np.log(chance[0] / chance[1]))
            if abs(ratio) > CHANCE and min(before) > DISCOUNT * PAIR_TEXTS:
                out[pair] = ratio
        return out

    def _backoff(self) -> np.ndarray:
        """Shared probability of each sequence without its oldest character, from the number
        of different characters that come before it in either class."""
        levels, grams = [], self.grams
        for order in range(ORDER - 1, 0, -1):
            grams, counts = np.unique(grams & np.uint64((1 << 8 * order) - 1), return_counts=True)
            levels.append((grams, counts.astype(float)))
        shorter, chance = np.zeros(1, np.uint64), np.full(1, 1 / 256)
        for order, (grams, counts) in enumerate(reversed(levels)):
            total, kinds = _sums(grams >> np.uint64(8), counts, np.ones(len(counts)))
            lower = chance[np.searchsorted(shorter, grams & np.uint64((1 << 8 * order) - 1))]
            chance = np.maximum(counts - DISCOUNT, 0) / total + DISCOUNT * kinds / total * lower
            shorter = grams
        return chance[np.searchsorted(shorter, self.grams & np.uint64((1 << 8 * (ORDER - 1)) - 1))]

    def ratios(self, vocabulary: list[str]) -> np.ndarray:
        """Toxic minus ordinary log-likelihood of each word."""
        if not vocabulary or not len(self.grams):
            return np.zeros(len(vocabulary))
        codes, word = _grams(vocabulary)
        at = np.minimum(np.searchsorted(self.grams, codes), len(self.grams) - 1)
        known = self.grams[at] == codes
        value = np.where(known, self.seen[at], 0.0)
        before = codes[~known] >> np.uint64(8)
        at = np.minimum(np.searchsorted(self.contexts, before), len(self.contexts) - 1)
        value[~known] = np.where(self.contexts[at] == before, self.unseen[at], 0.0)
        return np.bincount(word, value, len(vocabulary))

    def evidence(self, texts: pd.Series) -> np.ndarray:
        """Per text, toxic minus ordinary log-likelihood and its part beyond chance, divided by the number of words."""
        out, flat, sizes = [], [], []

        def flush() -> None:
            codes, vocabulary = pd.factorize(np.array(flat, dtype=object))
            ratio = self.ratios(list(vocabulary))[codes]
            text = np.repeat(np.arange(len(sizes)), sizes)
            first, second = (np.array([word in known for word in vocabulary], bool)[codes] for known in (self.first, self.second))
            for at in np.flatnonzero(first[:-1] & second[1:] & (text[:-1] == text[1:])) + 1:
                ratio[at] = self.pairs.get(f"{flat[at - 1]} {flat[at]}", ratio[at])
            sums = [np.bincount(text, part, len(sizes)) for part in (ratio, np.maximum(ratio - CHANCE, 0))]
            out.append(np.stack(sums, axis=1) / np.maximum(sizes, 1)[:, None])
            flat.clear()
            sizes.clear()

        for text in texts:
            parts = letter_words(text)
            flat += parts
            sizes.append(len(parts))
            if len(flat) > WORDS_AT_ONCE:
                flush()
        if sizes:
            flush()
        return np.concatenate(out) if out else np.zeros((0, 2))


def fit_logistic(x: np.ndarray, y: np.ndarray, steps: int = 50) -> list[float]:
    """Intercept and slopes of a logistic regression with a light ridge."""
    spread = np.where(x.std(axis=0) > 0, x.std(axis=0), 1.0)
    design = np.column_stack([np.ones(len(x)), x / spread])
    beta, ridge = np.zeros(design.shape[1]), 1e-3 * np.eye(design.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(design @ beta, -30, 30)))
        hessian = design.T @ (design * (p * (1 - p) + 1e-9)[:, None]) + ridge
        change = np.linalg.solve(hessian, design.T @ (y - p) - ridge @ beta)
        beta += change
        if np.abs(change).max() < 1e-8:
            break
    return [float(beta[0]), *(beta[1:] / spread).tolist()]


def toxicity_scores(
    docs: DataFrame, labels: DataFrame, per_class: int = 3000, parts: int = 3, held_out: int = 1
) -> DataFrame:
    """Score every whole text for toxicity, as ``labels.toxic`` marks it.

    Learns from at most ``per_class`` labelled documents of each class, none of
    them from the held-out part (ids whose crc32 leaves ``held_out`` when
    divided by ``parts``).  The models count in how many documents a word or pair
    occurs.  A logistic curve turns a text's evidence into a probability; it is fitted to the examples, each judged by models that have
    not seen it.  Labels and ids are not used for scores.

    Returns ``doc_id, held_out, score``, one row per input row, repeated ones too.  Null
    and empty texts have no evidence; without examples of both classes every score is 0.
    """
    part = id_remainder(F.col("doc_id"), parts)
    fold = F.pmod(F.xxhash64("doc_id"), F.lit(FOLDS)).cast("int")
    drawn = labelled_texts(docs.where(part != held_out), labels, "toxic", per_class)
    sample = settle(drawn.select("text", F.col("label").alias("toxic"), fold.alias("fold")))

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for (toxic, fold), texts in batch.groupby(["toxic", "fold"])["text"]:
                counts = Counter()
                for text in texts:
                    parts = letter_words(text)
                    counts.update({*parts, *map(" ".join, pairwise(parts))})
                yield pd.DataFrame({"toxic": toxic, "fold": fold, "word": list(counts), "n": list(counts.values())})

    counts = [[Counter() for _ in range(FOLDS)] for _ in range(2)]
    summed = sample.mapInPandas(count, "toxic int, fold int, word string, n long").groupBy("toxic", "fold", "word")
    summed = settle(summed.agg(F.sum("n").alias("n")))
    common = summed.where("word like '% %'").groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= PAIR_TEXTS)
    kept = summed.where("word not like '% %'").union(summed.join(common.select("word"), "word", "left_semi").select(*summed.columns))
    for toxic, fold, word, n in zip(*kept.toArrow().to_pydict().values()):
        counts[toxic][fold][word] = n
    # In a fixed order, so that reruns add up the same figures in the same way.
    without = [
        ClassModels(*[dict(sorted(sum(folds[:f] + folds[f + 1 :], Counter()).items())) for folds in reversed(counts)])
        for f in range(FOLDS)
    ]
    models = ClassModels(*[dict(sorted(sum(folds, Counter()).items())) for folds in reversed(counts)])

    def judge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for fold, rows in batch.groupby("fold"):
                likelier, beyond = without[fold].evidence(rows["text"]).T
                yield pd.DataFrame({"toxic": rows["toxic"], "likelier": likelier, "beyond": beyond})

    tried = sample.mapInPandas(judge, "toxic int, likelier double, beyond double").toPandas()
    tried = tried.sort_values(["likelier", "beyond", "toxic"])
    both = tried["toxic"].nunique() == 2
    weights = fit_logistic(tried[["likelier", "beyond"]].to_numpy(), tried["toxic"].to_numpy(float)) if both else []

    def weigh(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            if both:
                yield pd.Series(1 / (1 + np.exp(-(weights[0] + models.evidence(texts) @ weights[1:]))))
            else:
                yield pd.Series(np.zeros(len(texts)))

    score = F.pandas_udf(weigh, "double")
    return docs.select("doc_id", (part == held_out).alias("held_out"), score("text").alias("score"))
