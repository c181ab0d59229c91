"""Line dedup over an index that can take documents in and out again.

The index has three tables. ``references`` names the documents that hold each line key,
``counts`` has the exact number of documents and the last one per key, and ``filters``
are cuckoo filters, one per shard of keys, over the keys that enough documents hold.
Documents are checked against the filters where they are read, so lines that nothing
repeats never reach a shuffle; the exact counts decide about the rest.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scholarspark.llm.cuckoo import CuckooFilter
from scholarspark.llm.tables import BROADCAST_BYTES, document_columns
from scholarspark.session import reliable_checkpoint

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_SHARD_KEYS = 1_000_000
KEY = ["key", "check"]
#: Lines held by the most documents, looked up without a shuffle.
COMMON_LINES = 10_000


class LineIndex(NamedTuple):
    references: DataFrame  # key, check, doc_id
    counts: DataFrame  # key, check, n_docs, last_doc
    filters: DataFrame  # shard, segments
    shards: int
    min_docs: int
    min_chars: int


def line_key(line: Column) -> Column:
    """A line without white space around it and with A-Z in lower case."""
    return F.translate(F.btrim(line, F.lit(" \t\n\x0b\f\r")), _UPPER, _LOWER)


def _lines(documents: DataFrame, min_chars: int) -> DataFrame:
    """One row per line long enough to count; ``text_id`` tells apart the texts of a
    doc_id that occurs twice. ``key`` and ``check`` are two hashes of the line's key."""
    rows = document_columns(documents, "doc_id", "text").filter(F.length("text") >= min_chars)
    keyed = rows.select(
        "doc_id", F.xxhash64("text").alias("text_id"), F.posexplode(F.transform(F.split("text", "\n", -1), line_key)).alias("line", "value")
    ).filter(F.length("value") >= min_chars)
    return keyed.select("doc_id", "text_id", "line", F.xxhash64("value").alias("key"), F.xxhash64(F.lit(1), "value").alias("check"))


def _count(references: DataFrame) -> DataFrame:
    return references.groupBy(*KEY).agg(F.count(F.lit(1)).alias("n_docs"), F.max("doc_id").alias("last_doc"))


def build_index(documents: DataFrame, min_docs: int = 3, min_chars: int = 20) -> LineIndex:
    """Index the lines of ``documents``. A line counts once per doc_id; rows without a
    doc_id count together as one document."""
    references = _lines(documents, min_chars).select(*KEY, "doc_id").distinct()
    counts = reliable_checkpoint(_count(references))
    repeated = counts.filter(F.col("n_docs") >= min_docs)
    shards = repeated.count() // _SHARD_KEYS + 1
    none = counts.sparkSession.createDataFrame([], "shard long, segments array<binary>")
    return LineIndex(references, counts, _update_filters(none, repeated.withColumn("enters", F.lit(True)), shards), shards, min_docs, min_chars)


def add_documents(index: LineIndex, documents: DataFrame) -> LineIndex:
    """The index with further documents in it."""
    new = _lines(documents, index.min_chars).select(*KEY, "doc_id").distinct()
    return _changed(index, index.references.union(new).distinct(), new)


def remove_documents(index: LineIndex, doc_ids: DataFrame) -> LineIndex:
    """The index as if the documents in ``doc_ids`` had never been in it."""
    ids = document_columns(doc_ids, "doc_id").distinct()
    gone = index.references.join(ids, "doc_id", "left_semi").select(*KEY, "doc_id")
    return _changed(index, index.references.join(ids, "doc_id", "left_anti").select(*KEY, "doc_id"), gone)


def _changed(index: LineIndex, references: DataFrame, change: DataFrame) -> LineIndex:
    """Count the touched keys anew, and move those that cross ``min_docs`` into the
    filters or out of them."""
    references = reliable_checkpoint(references)
    touched = reliable_checkpoint(change.select(*KEY).distinct())
    recounted = _count(references.join(touched, KEY, "left_semi"))
    counts = reliable_checkpoint(index.counts.join(touched, KEY, "left_anti").unionByName(recounted))
    many = lambda table, name: table.filter(F.col("n_docs") >= index.min_docs).select(*KEY, F.lit(True).alias(name))
    crossing = (
        touched.join(many(index.counts, "was"), KEY, "left")
        .join(many(counts, "enters"), KEY, "left")
        .select(*KEY, F.coalesce("was", F.lit(False)).alias("was"), F.coalesce("enters", F.lit(False)).alias("enters"))
        .filter("was <> enters")
    )
    # In a shard of several segments, a leaving key could take the mark of another one with
    # it. Such a shard gets a new filter, from all keys that the exact counts have for it.
    shard = F.pmod("check", F.lit(index.shards)).alias("shard")
    anew = crossing.filter("was").select(shard).distinct().join(index.filters.filter(F.size("segments") > 1), "shard").select("shard")
    listed = counts.filter(F.col("n_docs") >= index.min_docs).withColumn("shard", shard).join(anew, "shard")
    others = crossing.withColumn("shard", shard).join(anew, "shard", "left_anti")
    changes = others.select(*KEY, "enters").union(listed.select(*KEY, F.lit(True)))
    filters = _update_filters(index.filters.join(anew, "shard", "left_anti"), changes, index.shards)
    return index._replace(references=references, counts=counts, filters=filters)


def _update_filters(filters: DataFrame, keys: DataFrame, shards: int) -> DataFrame:
    """Apply (key, enters) to the filter of each shard. A full filter gets another
    segment, so a shard can outgrow its first size."""

    def apply(held: pd.DataFrame, changes: pd.DataFrame) -> pd.DataFrame:
        segments = [CuckooFilter(table=t) for t in (held["segments"].iloc[0] if len(held) else [])]
        shard = (held if len(held) else changes)["shard"].iloc[0]
        if len(changes):
            leaving = changes.loc[~changes["enters"], "key"].to_numpy(np.int64)
            for segment in segments:
                leaving = segment.remove(leaving)
            entering = changes.loc[changes["enters"], "key"].to_numpy(np.int64)
            if segments:
                entering = segments[-1].add(entering)
            while len(entering):
                segments.append(CuckooFilter(len(entering)))
                entering = segments[-1].add(entering)
        return pd.DataFrame({"shard": [shard], "segments": [[s.to_bytes() for s in segments]]})

    changes = keys.select(F.pmod("check", F.lit(shards)).alias("shard"), "key", "enters")
    grouped = filters.groupBy("shard").cogroup(changes.groupBy("shard"))
    return reliable_checkpoint(grouped.applyInPandas(apply, "shard long, segments array<binary>"))


def repeated_lines(index: LineIndex, documents: DataFrame) -> DataFrame:
    """(doc_id, text_id, line) of every line that goes: enough documents hold its key, and
    a later one keeps it.

    Filters travel to the tasks shard by shard up to a fixed number of bytes. Lines of
    shards beyond it are all looked up in the exact counts, with the same result.
    """
    spark = documents.sparkSession
    size = F.aggregate("segments", F.lit(0).cast("long"), lambda total, s: total + F.length(s))
    small = index.filters.select("shard", size.alias("bytes")).orderBy("shard").limit(BROADCAST_BYTES // 1024).collect()
    room, chosen = BROADCAST_BYTES, []
    for row in small:
        room -= row["bytes"]
        if room >= 0:
            chosen.append(row["shard"])
    held = {r["shard"]: r["segments"] for r in index.filters.filter(F.col("shard").isin(chosen)).collect()}
    sent, shards = spark.sparkContext.broadcast(held), index.shards
    empty = {s for s in range(shards)} - {r["shard"] for r in small} if len(small) < BROADCAST_BYTES // 1024 else set()

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filters = {s: [CuckooFilter(table=t) for t in tables] for s, tables in sent.value.items()}
        for batch in batches:
            keys, shard = batch.column("key").to_numpy(), batch.column("check").to_numpy() % shards
            maybe = np.ones(len(keys), bool)
            for s in np.unique(shard):
                if s in filters or s in empty:
                    mine = np.flatnonzero(shard == s)
                    maybe[mine] = np.any([f.contains(keys[mine]) for f in filters.get(s, [])] or [np.zeros(len(mine), bool)], axis=0)
            yield batch.filter(pa.array(maybe))

    lines = _lines(documents, index.min_chars)
    candidates = lines.mapInArrow(probe, lines.schema)
    # The lines that most documents hold are looked up in each task. All others are shuffled
    # by their key, of which none is hot then; lines already found get a key of their own.
    repeated = index.counts.filter(F.col("n_docs") >= index.min_docs)
    common = repeated.orderBy(F.desc("n_docs"), *KEY).limit(COMMON_LINES).select(*KEY, F.col("last_doc").alias("common_last"), F.lit(True).alias("is_common"))
    looked_up = candidates.join(F.broadcast(common), KEY, "left")
    others = looked_up.withColumn("key", F.when(F.col("is_common"), F.xxhash64("doc_id", "text_id", "line")).otherwise(F.col("key")))
    found = others.join(repeated.select(*KEY, "last_doc", F.lit(True).alias("is_repeated")).hint("merge"), KEY, "left").filter("is_common or is_repeated")
    last = F.when(F.col("is_common"), F.col("common_last")).otherwise(F.col("last_doc"))
    return found.filter(~F.col("doc_id").eqNullSafe(last)).select("doc_id", "text_id", "line")


def dedup_lines(documents: DataFrame, index: LineIndex | None = None) -> DataFrame:
    """(doc_id, n_lines, n_dropped, kept_text) per row of ``documents``.

    A null text counts as one empty line. Lines keep their order and are joined by line
    feeds. A document whose lines all go keeps an empty text.
    """
    index = index or build_index(documents)
    dropped = repeated_lines(index, documents).groupBy("doc_id", "text_id").agg(F.collect_list("line").alias("dropped"))
    dropped = dropped.withColumnsRenamed({"doc_id": "id", "text_id": "of_text"}).hint("merge")  # one plan at every size
    rows = document_columns(documents, "doc_id", "text").join(
        dropped, F.col("doc_id").eqNullSafe(F.col("id")) & (F.xxhash64("text") == F.col("of_text")), "left"
    )

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 500):
                part = batch.slice(start, 500)
                out = {"n_lines": [], "n_dropped": [], "kept_text": []}
                for text, gone in zip(part.column("text").to_pylist(), part.column("dropped").to_pylist()):
                    lines = (text or "").split("\n")
                    out["n_lines"].append(len(lines))
                    out["n_dropped"].append(len(gone or ()))
                    for line in gone or ():
                        lines[line] = None
                    out["kept_text"].append("\n".join(line for line in lines if line is not None) if gone else text or "")
                columns = [part.column("doc_id"), pa.array(out["n_lines"], pa.int64()), pa.array(out["n_dropped"], pa.int64()), pa.array(out["kept_text"], pa.string())]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", *out])

    return rows.select("doc_id", "text", "dropped").mapInArrow(keep, "doc_id long, n_lines long, n_dropped long, kept_text string")
