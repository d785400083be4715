"""From raw documents to packed training sequences.

Each stage takes the documents its predecessor kept and returns documents with
the same columns; the last returns the packing plan.  ``run`` writes every
stage's result to the shared checkpoint folder and reads it again, so a stage
never recomputes the ones before it.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.llm.exact_dedup import exact_duplicates
from tallyloom.llm.language import UNDETERMINED, language_detector
from tallyloom.llm.mixing import mix_sources
from tallyloom.llm.packing import pack_documents
from tallyloom.llm.simhash import near_duplicates
from tallyloom.session import work_dir


def _without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """The documents whose id is not among the dropped ones.

    Documents without an id cannot be looked up and stay, and rows that repeat
    both id and text stay or go together.
    """
    return docs.join(dropped.select("doc_id"), "doc_id", "left_anti").select(*docs.columns)


def identify_language(
    spark: SparkSession, docs: DataFrame, folder: str, wanted: list[str] | None = None
) -> DataFrame:
    """Put the language found in each text in place of ``lang``, and drop documents without one.

    Null texts and texts without letters have no language.  ``wanted`` keeps the
    documents of some languages only.  Without examples to learn from, all texts
    with letters stay, with the ``lang`` they have.
    """
    # Not evaluated again for the filter, as it would be if it counted as repeatable.
    detect = language_detector(docs, unlearned="unknown").asNondeterministic()
    found = docs.withColumn("_found", detect(F.col("text"))["lang_pred"]).where(F.col("_found") != UNDETERMINED)
    if wanted is not None:
        found = found.where(F.col("_found").isin(wanted))
    if "lang" in docs.columns:
        found = found.withColumn("lang", F.when(F.col("_found") == "unknown", F.col("lang")).otherwise(F.col("_found")))
    return found.select(*docs.columns)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each group of equal texts."""
    return _without(docs, exact_duplicates(docs).where(~F.col("kept")))


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-duplicates."""
    return _without(docs, near_duplicates(docs, shingle=3, max_bits=2).where("doc_id != component_id"))


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or leave out documents so that sources meet their target weights."""
    copies = mix_sources(docs).groupBy(F.col("doc_id").alias("id")).agg(F.max("copies").alias("copies"))
    taken = docs.join(copies.where("copies > 0"), docs["doc_id"].eqNullSafe(F.col("id")))
    turns = F.explode(F.sequence(F.lit(1), F.col("copies")))
    return taken.select(*[docs[c] for c in docs.columns], turns.alias("_copy")).drop("_copy")


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack all documents into sequences of 1024 tokens."""
    return pack_documents(docs, capacity=1024)


STAGES = [
    ("language", identify_language),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("mix", mix),
    ("pack", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of a folder and return the packing plan."""
    target = f"{work_dir(spark)}/corpus/{uuid4().hex}"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{target}/{number}"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
