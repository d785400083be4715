"""Shared plumbing of the streams: read extract files as they arrive, merge results into a table, resume."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession

from tallyloom.session import work_dir
from tallyloom.sinks.merge import merge_rows
from tallyloom.sources.tables import SCHEMAS

#: Input of one micro-batch: large enough that merging a batch pays off.
BATCH_BYTES = 64 << 30


def run_folder(spark: SparkSession, name: str, source: str) -> str:
    """A stable folder per stream and source, so a rerun resumes from its checkpoint."""
    key = hashlib.sha1(source.rstrip("/").encode()).hexdigest()[:16]
    return f"{work_dir(spark)}/streams/{name}/{key}"


def file_stream(
    spark: SparkSession, table: str, source_dir: str, glob: str = "*.parquet", batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Files of an extract table as a stream, in batches of about ``batch_bytes``; ``source_dir`` may be one file."""
    return (
        spark.readStream.schema(SCHEMAS[table])
        .option("pathGlobFilter", glob)
        .option("recursiveFileLookup", "true")
        .option("maxBytesPerTrigger", batch_bytes)
        .parquet(source_dir)
    )


def merge_stream(
    rows: DataFrame,
    path: str,
    checkpoint: str,
    keys: list[str],
    newest: str,
    part: str,
    part_of: Column | None = None,
) -> None:
    """Merge everything a stream has to offer into the table at ``path`` (see ``merge_rows``), then stop.

    The checkpoint records which input has been merged.  A batch that was cut
    off is merged again, which changes nothing.
    """

    def write(batch: DataFrame, number: int) -> None:
        merge_rows(batch, path, keys, newest, part, part_of)

    writer = rows.writeStream.outputMode("update").foreachBatch(write).option("checkpointLocation", checkpoint)
    writer.trigger(availableNow=True).start().awaitTermination()
