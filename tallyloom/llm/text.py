"""Shared column and byte helpers: white space, words, hash splits, settled tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tallyloom.session import work_dir

# ASCII white space separates words everywhere in this package.
SPACE = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]+"

_LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))


def words(text: str | None) -> list[bytes]:
    """UTF-8 words of a text, A-Z lower-cased; null has none."""
    return text.encode("utf-8", "replace").translate(_LOWER).split() if text else []


def id_remainder(doc_id: Column, parts: int) -> Column:
    """crc32 of the id's decimal text modulo ``parts``; a null id counts as empty text."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit(""))) % parts


def settle(df: DataFrame) -> DataFrame:
    """Write an intermediate result to the shared checkpoint folder, so that later
    steps read it instead of computing it again, also after losing an executor."""
    work_dir(df.sparkSession)
    return df.checkpoint()


def with_rank(df: DataFrame, keys: list[str], by: str, name: str, buckets: int = 1024) -> DataFrame:
    """Number the rows of each key group from 0 in a repeatable pseudo-random order.

    Groups are cut into hash buckets that are numbered on their own and then
    shifted by the sizes of the buckets before them, so that a key holding a
    third of all rows is numbered by many tasks.  ``keys`` must not be null.
    """
    rows = df.withColumn("_bucket", F.pmod(F.xxhash64(F.lit(name), by), F.lit(buckets)))
    before = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        rows.groupBy(*keys, "_bucket")
        .agg(F.count(F.lit(1)).alias("_n"))
        .select(*keys, "_bucket", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    )
    inside = Window.partitionBy(*keys, "_bucket").orderBy(F.xxhash64(by), by)
    return (
        rows.withColumn("_row", F.row_number().over(inside))
        .join(starts, [*keys, "_bucket"])
        .withColumn(name, F.col("_start") + F.col("_row") - 1)
        .drop("_bucket", "_start", "_row")
    )
