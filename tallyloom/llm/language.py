"""Language of documents: first the family, then the language within it.

Texts become frequencies of hashed byte pairs and triples of their letters.  A
linear support vector machine per pair of families picks the family; within
it, one per pair of its languages tells the close relatives apart.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.llm.text import id_remainder, settle, with_rank

FEATURES = 4096
UNDETERMINED = "und"

#: Families of common languages by ISO 639-1 code; any other code is a family of its own.
FAMILIES = {
    "germanic": "en de nl sv da no nb nn is af lb fy yi",
    "romance": "fr es it pt ro ca gl oc la",
    "slavic": "ru uk be pl cs sk sl hr sr bs bg mk",
    "uralic": "fi et hu",
    "turkic": "tr az kk uz ky tk",
    "indo-aryan": "hi bn ur mr gu pa ne si",
    "semitic": "ar he mt am",
}


def family_of(language: str) -> str:
    code = language.lower().replace("_", "-").split("-")[0]
    return next((family for family, codes in FAMILIES.items() if code in codes.split()), code)


def features(text: str | None) -> np.ndarray | None:
    """Unit vector of hashed letter pairs and triples; None if the text has no letters."""
    if not text:
        return None
    letters = "".join(c if c.isalpha() else " " for c in set(text))
    if not letters.strip():
        return None
    kept = text.translate({ord(c): " " for c in set(text) if not c.isalpha()}).lower()
    codes = np.frombuffer((" " + " ".join(kept.split()) + " ").encode("utf-8", "replace"), np.uint8).astype(np.uint32)
    pairs = codes[:-1] * np.uint32(257) + codes[1:]
    triples = pairs[:-1] * np.uint32(65_599) + codes[2:] * np.uint32(40_503)
    hashed = np.concatenate((pairs * np.uint32(2_654_435_761), triples * np.uint32(2_246_822_519))) >> np.uint32(20)
    counts = np.sqrt(np.bincount(hashed, minlength=FEATURES).astype(np.float32))
    return counts / np.linalg.norm(counts)


def fit_svm(x: np.ndarray, y: np.ndarray, cost: float = 10.0, rounds: int = 30) -> np.ndarray:
    """Linear support vector machine (squared hinge) for labels -1 and 1, by dual coordinate descent."""
    weights, alpha = np.zeros(x.shape[1]), np.zeros(len(x))
    order = np.random.default_rng(0)
    diagonal = (x * x).sum(axis=1) + 1 / (2 * cost)
    for _ in range(rounds):
        moved = 0.0
        for i in order.permutation(len(x)):
            gradient = y[i] * (x[i] @ weights) - 1 + alpha[i] / (2 * cost)
            new = max(alpha[i] - gradient / diagonal[i], 0.0)
            if new != alpha[i]:
                weights += (new - alpha[i]) * y[i] * x[i]
                moved = max(moved, abs(new - alpha[i]))
                alpha[i] = new
        if moved < 1e-3:
            break
    return weights


class OneVersusOne:
    """Support vector machines for every pair of classes; the class winning most pairs is chosen."""

    def __init__(self, x: np.ndarray, labels: np.ndarray):
        self.classes = sorted(set(labels))
        self.pairs, weights = list(combinations(range(len(self.classes)), 2)), []
        for a, b in self.pairs:
            own = (labels == self.classes[a]) | (labels == self.classes[b])
            weights.append(fit_svm(x[own], np.where(labels[own] == self.classes[a], 1.0, -1.0)))
        self.weights = np.array(weights, dtype=np.float32).reshape(len(self.pairs), x.shape[1])

    def choose(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions of the chosen classes, and their mean chance over their pairs."""
        chance = np.zeros((len(x), len(self.classes)))
        if not self.pairs:
            return np.zeros(len(x), int), np.ones(len(x))
        won = np.zeros_like(chance)
        for (a, b), margin in zip(self.pairs, self.weights @ x.T):
            first = 1 / (1 + np.exp(-4 * np.clip(margin, -5, 5)))
            chance[:, a] += first
            chance[:, b] += 1 - first
            won[:, a] += margin >= 0
            won[:, b] += margin < 0
        best = np.argmax(won + chance / (2 * len(self.classes)), axis=1)
        return best, chance[np.arange(len(x)), best] / (len(self.classes) - 1)


class LanguageModel:
    """Family first, then the language within the family."""

    def __init__(self, x: np.ndarray, languages: np.ndarray):
        families = np.array([family_of(language) for language in languages])
        self.families = OneVersusOne(x, families)
        self.members = [OneVersusOne(x[families == f], languages[families == f]) for f in self.families.classes]

    def predict(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        family, score = self.families.choose(x)
        chosen = np.empty(len(x), dtype=object)
        for at, member in enumerate(self.members):
            own = np.flatnonzero(family == at)
            if len(own):
                best, chance = member.choose(x[own])
                chosen[own] = np.array(member.classes, dtype=object)[best]
                score[own] *= chance
        return chosen, score


def training_sample(docs: DataFrame, rows: int) -> DataFrame:
    """At most about ``rows`` labelled documents with text, the same number for each language at most.

    Only ids and languages are ranked, each language by many tasks, so one that
    holds most of the documents takes no longer than the others.
    """
    labelled = docs.where("lang is not null and text is not null").select("doc_id", "text", "lang")
    ids = settle(labelled.select("doc_id", "lang"))
    languages = max(1, ids.select("lang").distinct().count())
    chosen = (
        with_rank(ids, ["lang"], "doc_id", "place")
        .where(F.col("place") < max(1, rows // languages))
        .select("doc_id")
        .distinct()
    )
    return labelled.join(F.broadcast(chosen), "doc_id")


def language_detector(
    docs: DataFrame, sample: int = 3000, parts: int = 3, held_out: int = 1, unlearned: str = UNDETERMINED
) -> Callable[[Column], Column]:
    """Learn languages from examples among the documents; see ``detect_languages``.

    Returns a function from a text column to a column of ``lang_pred, score``, for use
    on any table.  If no example has letters, texts with letters are ``unlearned``.
    """

    def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [(lang, vector.tobytes()) for lang, text in zip(batch["lang"], batch["text"]) if (vector := features(text)) is not None]
            yield pd.DataFrame(found, columns=["lang", "vector"])

    learned = docs.where(id_remainder(F.col("doc_id"), parts) != held_out)
    examples = training_sample(learned, sample).select("lang", "text")
    examples = settle(examples.mapInPandas(describe, "lang string, vector binary")).toPandas().sort_values(["lang", "vector"])
    model = None
    if len(examples):
        x = np.stack([np.frombuffer(bytes(v), np.float32) for v in examples["vector"]])
        model = LanguageModel(x, examples["lang"].to_numpy(dtype=object))

    @F.pandas_udf("lang_pred string, score double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            languages, scores = np.full(len(texts), UNDETERMINED, dtype=object), np.zeros(len(texts))
            for start in range(0, len(texts), 512):
                vectors = [features(text) for text in texts.iloc[start : start + 512]]
                known = [i for i, vector in enumerate(vectors) if vector is not None]
                at = np.array(known, int) + start
                if known and model:
                    languages[at], scores[at] = model.predict(np.stack([vectors[i] for i in known]))
                else:
                    languages[at] = unlearned
            yield pd.DataFrame({"lang_pred": languages, "score": scores})

    return predict


def detect_languages(docs: DataFrame, sample: int = 3000, parts: int = 3, held_out: int = 1) -> DataFrame:
    """Predict the language of every whole text from examples among the documents.

    Learns from ``text`` and ``lang`` of at most ``sample`` documents, spread over the
    languages, none from the held-out part (ids whose crc32 leaves ``held_out``
    when divided by ``parts``).  Predictions see the text alone.

    Returns ``doc_id, held_out, lang_pred, score``, one row per input row.  Texts that
    are null or without letters are ``und`` with score 0, as is every text if no
    example has letters.
    """
    detect = language_detector(docs, sample, parts, held_out)
    part = id_remainder(F.col("doc_id"), parts)
    return docs.select("doc_id", (part == held_out).alias("held_out"), detect(F.col("text")).alias("found")).select(
        "doc_id", "held_out", "found.lang_pred", "found.score"
    )
