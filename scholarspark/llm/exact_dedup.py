"""Exact duplicates by an exchange of compressed fingerprints.

Documents lie in blocks, in the order in which they are read. A block sends the sorted
fingerprints of its texts, Golomb-coded to a few bits each, to the owners of their ranges. An owner answers every block with one bit for each fingerprint:
does another text share it? Only the suspects are shuffled then, with the SHA-256 digests
of their whole texts, which decide. Texts themselves never leave the task that reads them.
"""

from __future__ import annotations

import uuid

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scholarspark.llm import golomb
from scholarspark.llm.tables import document_columns, text_or_empty
from scholarspark.operators.relational import skew_safe_join
from scholarspark.session import new_output_dir

#: A block holds up to two to this power documents, and an owner about so many fingerprints.
BLOCK_BITS = 18
OWNER_BITS = 23
FINGERPRINT_BITS = 48

LETTER = "owner int, block long, count int, bits int, quotients binary, remainders binary, repeated binary"


def exact_duplicates(documents: DataFrame) -> DataFrame:
    """(doc_id, keep_id, group_size, kept, text_sha256), one row per row of ``documents``.

    Texts are equal when they are after each run of white space becomes one space; a null
    text is empty. ``keep_id`` is the smallest doc_id among equal texts, ``group_size`` their
    number, ``text_sha256`` the digest of the text so changed. One row of each group is
    kept: of rows that also share the doc_id, any one. A null doc_id comes after all others.
    An empty table gives an empty result.
    """
    spark = documents.sparkSession
    folder = new_output_dir(spark, "exact_duplicates")
    table = f"digests_{uuid.uuid4().hex}"
    blocks = stored_digests(documents, f"{folder}/digests", table)
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    owners = max(blocks.count() >> OWNER_BITS, partitions)
    letters = blocks.groupBy("block").applyInArrow(lambda block: write_letters(block, owners), LETTER)
    answers = letters.groupBy("owner").applyInArrow(lambda mail: answer_letters(mail, owners), "owner int, block long, shared binary")
    marked = blocks.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(
        lambda block, mail: mark_suspects(block, mail, owners), "doc_id long, digest binary, suspect boolean"
    )
    marked.write.parquet(f"{folder}/marked")
    marked = spark.read.parquet(f"{folder}/marked")
    spark.sql(f"DROP TABLE {table}")  # forgets the name; the files stay in the work folder

    # Rows that share text and doc_id travel as one row with a count.
    suspects = marked.filter("suspect").groupBy("digest", "doc_id").agg(F.count(F.lit(1)).alias("copies"))
    groups = suspects.groupBy("digest").agg(F.min("doc_id").alias("keep_id"), F.sum("copies").alias("group_size"))
    grouped = skew_safe_join(suspects, groups, "digest").withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies"))))
    kept = F.col("doc_id").eqNullSafe(F.col("keep_id")) & (F.col("copy") == 1)
    sha256 = F.lower(F.hex("digest")).alias("text_sha256")
    alone = marked.filter("not suspect").select("doc_id", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), F.lit(True).alias("kept"), sha256)
    return alone.union(grouped.select("doc_id", "keep_id", "group_size", kept.alias("kept"), sha256))


def stored_digests(documents: DataFrame, path: str, table: str) -> DataFrame:
    """(block, doc_id, digest) of every document, stored in buckets by block, so that each
    step of the exchange finds a block in one task without a shuffle."""
    spark = documents.sparkSession
    normalised = F.regexp_replace(text_or_empty(), r"[\x20\x09-\x0D]+", " ")
    digests = document_columns(documents, "doc_id", "text").select(
        F.shiftright(F.monotonically_increasing_id(), BLOCK_BITS).alias("block"), F.col("doc_id").cast("long"), F.unhex(F.sha2(normalised, 256)).alias("digest")
    )
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    digests.write.bucketBy(buckets, "block").option("path", path).format("parquet").saveAsTable(table)
    return spark.table(table)


def fingerprints(digests: pa.ChunkedArray) -> np.ndarray:
    """The first bits of every digest as whole numbers."""
    joined = np.frombuffer(b"".join(digests.to_pylist()), np.uint8).reshape(-1, 32)[:, :8]
    return (np.ascontiguousarray(joined).view(">u8").ravel() >> np.uint64(64 - FINGERPRINT_BITS)).astype(np.int64)


def _range_start(owner: int, owners: int) -> int:
    return -(-(owner << FINGERPRINT_BITS) // owners)


def _sections(values: np.ndarray, owners: int) -> list[tuple[int, int, int]]:
    """(owner, start, stop) of each owner's part of ascending fingerprints."""
    bounds = np.array([_range_start(k, owners) for k in range(owners + 1)])
    cuts = np.searchsorted(values, bounds)
    return [(k, int(a), int(b)) for k, (a, b) in enumerate(zip(cuts, cuts[1:])) if a < b]


def write_letters(block: pa.Table, owners: int) -> pa.Table:
    """One letter from a block to each owner: its distinct fingerprints in the owner's
    range, and a bit for each that the block itself holds more than once."""
    values, counts = np.unique(fingerprints(block.column("digest")), return_counts=True)
    sender, width, rows = block.column("block")[0].as_py(), (1 << FINGERPRINT_BITS) // owners, []
    for owner, a, b in _sections(values, owners):
        code = golomb.encode(values[a:b], _range_start(owner, owners), width)
        rows.append((owner, sender, b - a, *code, np.packbits(counts[a:b] > 1).tobytes()))
    kinds = [pa.int32(), pa.int64(), pa.int32(), pa.int32(), pa.binary(), pa.binary(), pa.binary()]
    return pa.table([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=["owner", "block", "count", "bits", "quotients", "remainders", "repeated"])


def answer_letters(mail: pa.Table, owners: int) -> pa.Table:
    """For each letter, a bit for each of its fingerprints that more than one text has."""
    letters = mail.to_pylist()
    values = [golomb.decode(x["count"], _range_start(x["owner"], owners), x["bits"], x["quotients"], x["remainders"]) for x in letters]
    repeated = [np.unpackbits(np.frombuffer(x["repeated"], np.uint8), count=x["count"]) for x in letters]
    _, place = np.unique(np.concatenate(values), return_inverse=True)
    shared = np.bincount(place, weights=1 + np.concatenate(repeated))[place] > 1
    parts = np.split(shared, np.cumsum([x["count"] for x in letters])[:-1])
    return pa.table({"owner": mail.column("owner"), "block": mail.column("block"), "shared": pa.array([np.packbits(p).tobytes() for p in parts], pa.binary())})


def mark_suspects(block: pa.Table, mail: pa.Table, owners: int) -> pa.Table:
    """The rows of a block, each told whether another row may have the same text."""
    own = fingerprints(block.column("digest"))
    values, place = np.unique(own, return_inverse=True)
    answers = dict(zip(mail.column("owner").to_pylist(), mail.column("shared").to_pylist()))
    shared = np.concatenate([np.unpackbits(np.frombuffer(answers[owner], np.uint8), count=b - a) for owner, a, b in _sections(values, owners)])
    return pa.table({"doc_id": block.column("doc_id"), "digest": block.column("digest"), "suspect": pa.array(shared.astype(bool)[place])})
