"""Stage new dump files as Parquet, exactly once, with Structured Streaming.

Vendor dumps arrive as batches of files in a landing folder. ``stage_new_files`` reads
only the files not staged before (the file source's checkpoint remembers them), writes
them with the Parquet sink (whose commit log makes each batch appear exactly once) and
stops when the backlog is done. A run killed half way is simply run again: files of an
uncommitted batch are staged again, committed ones never twice.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import SparkSession
from pyspark.sql import types as T

from scholarspark.session import work_dir


def stage_new_files(
    spark: SparkSession,
    landing: str,
    staged: str,
    schema: str | T.StructType,
    fmt: str = "json",
    checkpoint: str | None = None,
    max_files_per_batch: int | None = None,
    options: dict[str, str] | None = None,
) -> int:
    """Stage every file of ``landing`` not staged yet into ``staged``; returns the
    number of micro-batches run. ``fmt`` is any file source format (json, csv, xml,
    text, parquet); ``options`` are passed to the reader (``rowTag`` for XML, say)."""
    reader = spark.readStream.schema(schema).format(fmt)
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    if max_files_per_batch:
        reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
    stream = reader.load(landing)
    checkpoint = checkpoint or f"{work_dir(spark)}/streams/{hashlib.sha256(staged.rstrip('/').encode()).hexdigest()[:32]}"
    query = (
        stream.writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start(staged)
    )
    query.awaitTermination()
    return len(query.recentProgress)
