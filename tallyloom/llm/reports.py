"""Ready jobs over a folder of corpus tables (documents, pages, embeddings, labels)."""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.llm.chat import DEFAULT, format_conversations, read_back, unescape
from tallyloom.llm.clustering import cluster_vectors
from tallyloom.llm.exact_dedup import exact_duplicates
from tallyloom.llm.hard_negatives import hard_negatives
from tallyloom.llm.html import extract_main_text
from tallyloom.llm.language import detect_languages
from tallyloom.llm.mixing import mix_sources
from tallyloom.llm.ngram_lm import score_texts
from tallyloom.llm.packing import pack_documents
from tallyloom.llm.quality import quality_scores
from tallyloom.llm.simhash import near_duplicates
from tallyloom.llm.toxicity import toxicity_scores
from tallyloom.llm.vector_search import top_matches


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every web page, with its length in characters."""
    pages = _table(spark, folder, "pages").select("page_id", "url", extract_main_text(F.col("html")).alias("text"))
    return pages.withColumn("n_chars", F.length("text").cast("long"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words taken from every document when sources are mixed 5 : 2 : 1 in turn."""
    return mix_sources(_table(spark, folder, "documents"), weights=(5, 2, 1), max_repeats=3)


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, which of its exact copies stays."""
    return exact_duplicates(_table(spark, folder, "documents"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document stands in training sequences of 1024 tokens."""
    return pack_documents(_table(spark, folder, "documents"), capacity=1024)


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups: fingerprints of 3-word shingles linked at 2 or fewer differing bits."""
    return near_duplicates(_table(spark, folder, "documents"), shingle=3, max_bits=2)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document."""
    return detect_languages(_table(spark, folder, "documents"))


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format conversations and describe what can be read back from the result.

    Returns per conversation its number of turns, a digest of roles and texts,
    the length and digest of the text learned from, and the formatted length.
    """

    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for conv_id, formatted, learned in zip(batch["conv_id"], batch["formatted"], batch["learned"]):
                turns = read_back(formatted, DEFAULT)
                whole = "".join(f"{role}\n{text}\n" for role, text in turns)
                loss = "".join(unescape(formatted[s["start"] : s["start"] + s["length"]]) for s in learned)
                hashes = [sha256(text.encode("utf-8", "replace")).hexdigest() for text in (whole, loss)]
                out.append((conv_id, len(turns), hashes[0], len(loss), hashes[1], len(formatted)))
            names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
            yield pd.DataFrame(out, columns=names).astype({"conv_id": batch["conv_id"].dtype})

    formatted = format_conversations(conversations)
    return formatted.select("conv_id", "formatted", "learned").mapInPandas(
        digest,
        f"conv_id {dict(formatted.dtypes)['conv_id']}, n_turns long, turns_sha256 string, loss_chars long, "
        "loss_sha256 string, formatted_chars long",
    )


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 10 best matches by inner product for every hundredth vector, against all others."""
    return top_matches(_table(spark, folder, "embeddings"), F.col("vec_id") % 100 == 0, k=10)


def text_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """Language-model score of every document, trained on nine tenths of them."""
    return score_texts(_table(spark, folder, "documents"))


def document_toxicity(spark: SparkSession, folder: str, threshold: float = 0.7) -> DataFrame:
    """Toxicity of every document, learned from the labelled ones."""
    scores = toxicity_scores(_table(spark, folder, "documents"), _table(spark, folder, "labels"))
    return scores.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def vector_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Nearest of 8 centroids for every vector, after 10 rounds."""
    return cluster_vectors(_table(spark, folder, "embeddings"), k=8, rounds=10)


def contrastive_negatives(spark: SparkSession, folder: str) -> DataFrame:
    """Hard negatives for every hundredth vector and each of its 5 closest positives.

    Every seventh vector moves on to the next of the ten labels, so that some
    labels contradict the vectors as in noisy training data.
    """
    moved = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return hard_negatives(_table(spark, folder, "embeddings"), F.col("vec_id") % 100 == 0, moved)


def document_quality(spark: SparkSession, folder: str, threshold: float = 0.3) -> DataFrame:
    """Quality of every document, learned from the labelled ones."""
    scores = quality_scores(_table(spark, folder, "documents"), _table(spark, folder, "labels"))
    return scores.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
