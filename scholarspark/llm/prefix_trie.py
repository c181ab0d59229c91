"""Conversations as a trie of their shared beginnings.

Every distinct sequence of first turns is a node, known by a digest chained over its turns.
Counts per node are sums over digests that Spark computes. What a node's subtree adds up to
is worked out in shards of conversations. A shard lists the nodes on its conversations'
paths in a table with a minimal perfect hash, puts their values into flat arrays, and adds
them to the parents' slots from the deepest turn up. Spark then sums what the shards found
for the same node, so a beginning that very many conversations share costs each shard one
row.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scholarspark.llm.perfect_hash import NodeSlots
from scholarspark.llm.tables import WORD
from scholarspark.operators.relational import skew_safe_join
from scholarspark.session import new_output_dir

ROOT = bytes(16)
DIGEST = np.dtype([("a", "<u8"), ("b", "<u8")])
PATHS = "conv_id long, depth long, digest binary, parent binary, n_words long, is_last boolean"


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct beginning of ``turns`` (conv_id, turn, role, text).

    conv_id is the smallest member, a member being a conversation that begins this way;
    depth the number of turns; parent_conv_id the parent's conv_id, null for the root;
    n_convs the members; n_children and n_leaves the child nodes and the childless nodes of
    the subtree, the node included; saved_tokens the words a model need not read again when
    members share the subtree's turns; ends_sha256 the digest of the ids of the members
    that end here, ascending and joined by commas.

    Turns are ordered by turn, null first, then by role and text. A null role or text is
    empty. ``conversations`` (conv_id) may name further conversations, which have no turns.
    Rows with a null conv_id are left out. Repeated rows are turns of their own. Without
    any conversation the result is empty.
    """
    spark = turns.sparkSession
    folder = new_output_dir(spark, "prefix_trie")
    conversation_paths(turns, conversations).write.parquet(f"{folder}/paths")
    paths = spark.read.parquet(f"{folder}/paths")

    nodes = paths.groupBy("digest", "parent", "depth", "n_words").agg(
        F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs"), F.count_if("is_last").alias("n_ends")
    )
    nodes.write.parquet(f"{folder}/nodes")
    nodes = spark.read.parquet(f"{folder}/nodes")

    sums = subtree_sums(paths, nodes)
    parents = nodes.select(F.col("digest").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return (
        skew_safe_join(nodes, parents, "parent", how="left")
        .join(sums, "digest")
        .join(end_digests(paths), "digest", "left")
        .select(
            "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
            F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
        )
    )


def conversation_paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """A row for every conversation and each of its first 0, 1, 2... turns.

    Only digests and word counts are shuffled. They are chained in one pass over each
    conversation's sorted turns, however many it has.
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    whole = F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text)
    told = turns.select(
        F.col("conv_id").cast("long"), F.lit(1).alias("kind"), "turn",
        F.substring(F.unhex(F.sha2(whole, 256)), 1, 16).alias("said"), F.regexp_count(text, F.lit(WORD)).cast("long").alias("n_words"),
    )
    everyone = turns.select("conv_id") if conversations is None else turns.select("conv_id").union(conversations.select("conv_id"))
    none = F.lit(None)
    starts = everyone.select(F.col("conv_id").cast("long")).distinct().select("conv_id", F.lit(0), none, none, none)
    rows = told.union(starts).filter("conv_id is not null").repartition("conv_id")
    ordered = rows.sortWithinPartitions("conv_id", "kind", F.col("turn").asc_nulls_first(), "said")
    return ordered.select("conv_id", "kind", "said", "n_words").mapInArrow(_chain_turns, PATHS)


def _chain_turns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows of ``PATHS``. Each is given out once the next row tells whether it is the last."""
    held: tuple | None = None
    for batch in batches:
        rows = []
        for conv_id, kind, said, n_words in zip(*(c.to_pylist() for c in batch.columns)):
            if held:
                rows.append((*held, kind == 0))
            if kind == 0:
                held = (conv_id, 0, ROOT, None, 0)
            else:
                _, depth, parent, _, _ = held
                held = (conv_id, depth + 1, hashlib.blake2b(parent + said, digest_size=16).digest(), parent, n_words)
        yield _path_rows(rows)
    if held:
        yield _path_rows([(*held, True)])


def _path_rows(rows: list[tuple]) -> pa.RecordBatch:
    kinds = [pa.int64(), pa.int64(), pa.binary(), pa.binary(), pa.int64(), pa.bool_()]
    columns = list(zip(*rows)) or [()] * len(kinds)
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=["conv_id", "depth", "digest", "parent", "n_words", "is_last"])


def subtree_sums(paths: DataFrame, nodes: DataFrame) -> DataFrame:
    """(digest, n_children, n_leaves, saved_tokens) of every node.

    A node's own values go to the shard of its smallest member, whose path holds all its
    ancestors. Members of a node that own no node themselves add nothing.
    """
    own = nodes.select(
        "conv_id", "depth", "digest", "parent", (F.col("n_convs") == F.col("n_ends")).cast("long").alias("n_leaves"),
        ((F.col("n_convs") - 1) * F.col("n_words")).alias("saved_tokens"), F.lit(1).cast("long").alias("is_own"),
    )
    # The nodes that a conversation owns are the end of its path; what lies above comes from its path.
    owners = own.groupBy("conv_id").agg(F.min("depth").alias("first_own"))
    zero = F.lit(0).cast("long")
    above = paths.join(owners, "conv_id").filter("depth < first_own").select("conv_id", "depth", "digest", "parent", zero, zero, zero)
    rows = own.union(above).repartition("conv_id").sortWithinPartitions("conv_id", F.desc("depth"))
    found = rows.mapInArrow(_sum_upwards, "digest binary, n_children long, n_leaves long, saved_tokens long")
    return found.groupBy("digest").agg(*[F.sum(c).alias(c) for c in ("n_children", "n_leaves", "saved_tokens")])


def _sum_upwards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(digest, n_children, n_leaves, saved_tokens) of the nodes in each shard, a shard being
    the rows of one batch.

    Rows come path by path, from the deepest turn up. Where a batch ends within a path, its
    last node has no parent there: the next batch begins with that parent, and takes over
    what the node passes on.
    """
    passed_on = np.zeros(3, np.int64)
    for batch in batches:
        if not batch.num_rows:
            continue
        digests = _as_digests(batch.column(2))
        table = NodeSlots(np.unique(digests))
        slots, size = table.find(digests), len(table.digests)
        parent, depth, is_own = np.full(size, -1), np.zeros(size, np.int64), np.zeros(size, np.int64)
        depth[slots] = batch.column(1).to_numpy()
        parent[slots] = np.where(depth[slots] > 0, table.find(_as_digests(batch.column(3).fill_null(ROOT))), -1)
        sums = np.zeros((3, size), np.int64)
        for total, column in zip((is_own, sums[1], sums[2]), (6, 4, 5)):
            np.add.at(total, slots, batch.column(column).to_numpy())
        sums[:, slots[0]] += passed_on
        passed_on = np.zeros(3, np.int64)

        by_depth = np.argsort(-depth, kind="stable")
        for nodes in np.split(by_depth, np.flatnonzero(np.diff(depth[by_depth])) + 1):
            up = np.stack([is_own[nodes], sums[1, nodes], sums[2, nodes]])
            inside = parent[nodes] >= 0
            for total, values in zip(sums, up):
                np.add.at(total, parent[nodes[inside]], values[inside])
            if depth[nodes[0]] > 0 and not inside.all():
                passed_on = up[:, ~inside].sum(axis=1)
        yield pa.RecordBatch.from_arrays([pa.array([d.tobytes() for d in table.digests], pa.binary()), *map(pa.array, sums)], names=["digest", "n_children", "n_leaves", "saved_tokens"])


def _as_digests(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), DIGEST)


def end_digests(paths: DataFrame) -> DataFrame:
    """(digest, ends_sha256) of the nodes at which conversations end."""
    ends = paths.filter("is_last").select("digest", "conv_id").repartition("digest").sortWithinPartitions("digest", "conv_id")
    return ends.mapInArrow(_digest_ids, "digest binary, ends_sha256 string")


def _digest_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Digest each node's ids as they stream by, so that their number needs no memory."""
    node, sha = None, hashlib.sha256()
    for batch in batches:
        if not batch.num_rows:
            continue
        digests, ids, done = _as_digests(batch.column(0)), batch.column(1).to_pylist(), []
        cuts = [0, *(np.flatnonzero(digests[1:] != digests[:-1]) + 1), len(ids)]
        for start, stop in zip(cuts, cuts[1:]):
            text = ",".join(map(str, ids[start:stop])).encode()
            if digests[start].tobytes() == node:
                sha.update(b"," + text)
                continue
            if node is not None:
                done.append((node, sha.hexdigest()))
            node, sha = digests[start].tobytes(), hashlib.sha256(text)
        yield _end_rows(done)
    if node is not None:
        yield _end_rows([(node, sha.hexdigest())])


def _end_rows(rows: list[tuple[bytes, str]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], pa.binary()), pa.array([r[1] for r in rows], pa.string())], names=["digest", "ends_sha256"])
