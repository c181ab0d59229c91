"""Graph operators over vertex and edge DataFrames.

A graph is stored as plain tables: edges have ``src`` and ``dst`` columns (plus any
properties), and each edge is stored once; a traversal picks its direction per hop
(``"out"`` follows src -> dst, ``"in"`` follows dst -> src). Seeds are a DataFrame, so
one call serves any number of seeds, and every frontier stays on the executors.

Multi-hop traversals loop on the driver over *plans*, not data. Each step is
checkpointed to the shared checkpoint folder, which cuts the lineage (the plan does not
double at every hop) and lets a lost executor recompute only the current step.

Frontier joins: a frontier is usually far smaller than the edge table. When its
measured size is under a bound it is broadcast, so the edge table is scanned in place
with its natural balanced partitioning and a vertex holding a large share of all edges
is spread over many tasks; past the bound, the join is a shuffle join and adaptive
execution splits skewed partitions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scholarspark.session import counted_checkpoint, reliable_checkpoint

# Largest frontier (in estimated bytes) that traversals broadcast.
BROADCAST_LIMIT_BYTES = 64 * 1024 * 1024


def oriented(edges: DataFrame, direction: str, src: str = "src", dst: str = "dst") -> DataFrame:
    """``(frm, to)`` pairs following edges forward (``out``) or backward (``in``)."""
    if direction == "out":
        return edges.select(F.col(src).alias("frm"), F.col(dst).alias("to"))
    if direction == "in":
        return edges.select(F.col(dst).alias("frm"), F.col(src).alias("to"))
    raise ValueError("direction must be 'in' or 'out'")


def default_size(dtype: T.DataType) -> int:
    """Spark's default byte size of a value of ``dtype`` (text 20, arrays of 1 element)."""
    if isinstance(dtype, T.StructType):
        return sum(default_size(f.dataType) for f in dtype.fields)
    if isinstance(dtype, T.ArrayType):
        return default_size(dtype.elementType)
    if isinstance(dtype, T.MapType):
        return default_size(dtype.keyType) + default_size(dtype.valueType)
    if isinstance(dtype, (T.LongType, T.DoubleType, T.TimestampType, T.TimestampNTZType)):
        return 8
    if isinstance(dtype, (T.IntegerType, T.FloatType, T.DateType)):
        return 4
    if isinstance(dtype, (T.ShortType,)):
        return 2
    if isinstance(dtype, (T.ByteType, T.BooleanType)):
        return 1
    if isinstance(dtype, T.DecimalType):
        return 8 if dtype.precision <= 18 else 16
    return 20


def measured_size(df: DataFrame, rows: int | None = None) -> int:
    """Bytes of ``df`` measured as its row count times its row width.

    ``rows`` is the count observed when a step was checkpointed; without it the rows
    are counted. The width comes from the schema (fixed-width columns exactly, text and
    arrays at Spark's default sizes) plus a per-row overhead.
    """
    n = df.count() if rows is None else rows
    return n * (default_size(df.schema) + 8)


def bounded_broadcast(df: DataFrame, rows: int | None = None, limit: int = BROADCAST_LIMIT_BYTES) -> DataFrame:
    """``broadcast(df)`` when its measured size is under ``limit``; otherwise ``df``,
    left to a shuffle join (adaptive execution splits skewed partitions there)."""
    return F.broadcast(df) if measured_size(df, rows) <= limit else df


def step(frontier: DataFrame, adjacency: DataFrame, rows: int | None = None, vertex: str = "vertex") -> DataFrame:
    """Join a frontier ``(..., vertex)`` to ``(frm, to)`` pairs: one row per edge used."""
    f = bounded_broadcast(frontier, rows)
    return f.join(adjacency, f[vertex] == adjacency["frm"], "inner").drop("frm")


def seeds_frame(seeds: DataFrame, col: str | None = None) -> DataFrame:
    """Normalize a seed table to one distinct ``seed`` column."""
    c = col or seeds.columns[0]
    return seeds.select(F.col(c).alias("seed")).where(F.col("seed").isNotNull()).distinct()


# ---------------------------------------------------------------------------------
# Lookups and one hop
# ---------------------------------------------------------------------------------


def find_vertices(vertices: DataFrame, condition: Column) -> DataFrame:
    """Vertices meeting a condition (an id, an exact title...); the filter reaches the scan."""
    return vertices.where(condition)



def neighbors(
    edges: DataFrame, seeds: DataFrame, direction: str, out_name: str = "neighbor"
) -> DataFrame:
    """One hop: distinct ``(seed, neighbor)`` with ``edges``, the edge rows behind it.

    Self-loops are kept, so a self-citing seed is its own citer.
    """
    adj = oriented(edges, direction)
    s = seeds_frame(seeds)
    hop = bounded_broadcast(s).join(adj, F.col("seed") == F.col("frm"), "inner")
    return hop.groupBy("seed", F.col("to").alias(out_name)).agg(F.count(F.lit(1)).alias("edges"))


# ---------------------------------------------------------------------------------
# Multi-hop
# ---------------------------------------------------------------------------------


def bfs_levels(
    edges: DataFrame,
    seeds: DataFrame,
    direction: str,
    k: int | None,
    vertex_name: str = "vertex",
) -> DataFrame:
    """Vertices first reached at hop 1..k from each seed (shortest-path levels).

    The seed is level 0 and never appears at a positive level, even with a self-loop.
    Repeated edges change nothing. With ``k=None`` the search runs until the frontier is
    empty. Returns ``(seed, vertex, level)`` for levels >= 1.

    Per hop: the frontier is joined to the edges, deduplicated per (seed, vertex) with
    partial aggregation, and anti-joined with the levels found so far; the new level is
    checkpointed and becomes the next frontier. The visited set is the union of the
    checkpointed levels, so it is never rewritten.
    """
    if k is not None and k < 1:
        raise ValueError("k must be >= 1")
    # The edge scan is re-read each hop (it is stable input); repeated edges only
    # repeat reached rows, which the per-hop distinct removes.
    adj = oriented(edges, direction)
    s = seeds_frame(seeds)
    frontier, rows = counted_checkpoint(s.select("seed", F.col("seed").alias("vertex")))
    found = [frontier.withColumn("level", F.lit(0))]
    h = 0
    while (k is None or h < k) and rows > 0:
        h += 1
        visited = found[0].select("seed", "vertex")
        for lv in found[1:]:
            visited = visited.unionByName(lv.select("seed", "vertex"))
        reached = step(frontier, adj, rows).select("seed", F.col("to").alias("vertex")).distinct()
        frontier, rows = counted_checkpoint(reached.join(visited, ["seed", "vertex"], "left_anti"))
        found.append(frontier.withColumn("level", F.lit(h)))
    result = found[0].where(F.lit(False))
    for lv in found[1:]:
        result = result.unionByName(lv)
    return result.select("seed", F.col("vertex").alias(vertex_name), F.col("level").cast("int"))


def reachable(
    edges: DataFrame, seeds: DataFrame, direction: str, lo: int, hi: int, vertex_name: str = "vertex"
) -> DataFrame:
    """Distinct ``(seed, vertex)`` ending some walk of length lo..hi (no visited set).

    Walks may revisit vertices and edges, so the seed itself may appear.
    """
    if not 1 <= lo <= hi:
        raise ValueError("need 1 <= lo <= hi")
    adj = oriented(edges, direction)
    frontier, rows = counted_checkpoint(seeds_frame(seeds).select("seed", F.col("seed").alias("vertex")))
    ends = []
    for h in range(1, hi + 1):
        frontier, rows = counted_checkpoint(
            step(frontier, adj, rows).select("seed", F.col("to").alias("vertex")).distinct()
        )
        if h >= lo:
            ends.append(frontier)
    result = ends[0]
    for e in ends[1:]:
        result = result.unionByName(e)
    return result.distinct().select("seed", F.col("vertex").alias(vertex_name))


def walk_counts(
    edges: DataFrame, seeds: DataFrame, direction: str, k: int, vertex_name: str = "vertex"
) -> DataFrame:
    """Number of walks of exactly k edges from each seed to each vertex.

    Each edge row is one edge, so repeated rows are parallel edges and multiply the
    count. Per hop the frontier carries ``walks`` per (seed, vertex); each edge row
    passes its frontier's count on and the sums per (seed, vertex) are taken with
    partial aggregation, so no walk is ever materialized.
    """
    if k < 1:
        raise ValueError("k must be >= 1")
    adj = oriented(edges, direction)
    frontier, rows = counted_checkpoint(
        seeds_frame(seeds).select("seed", F.col("seed").alias("vertex"), F.lit(1).cast("long").alias("walks"))
    )
    for _ in range(k):
        moved = step(frontier, adj, rows).select("seed", F.col("to").alias("vertex"), F.col("walks"))
        frontier, rows = counted_checkpoint(moved.groupBy("seed", "vertex").agg(F.sum("walks").alias("walks")))
    return frontier.select("seed", F.col("vertex").alias(vertex_name), F.col("walks").cast("long"))


def paths(
    edges: DataFrame, seeds: DataFrame, direction: str, lo: int, hi: int
) -> DataFrame:
    """Every path of lo..hi edges from the seeds that repeats no edge.

    Parallel edges are different edges: each edge row gets a stable id (assigned once on
    a checkpointed copy), and a path carries the ids it used. Output:
    ``(seed, end, hops, vertices, edge_ids)`` with ``vertices`` from seed to end.
    The result can grow exponentially with ``hi``; ``walk_counts`` gives counts only.
    """
    if not 1 <= lo <= hi:
        raise ValueError("need 1 <= lo <= hi")
    with_ids = reliable_checkpoint(oriented(edges, direction).withColumn("eid", F.monotonically_increasing_id()))
    frontier, rows = counted_checkpoint(
        seeds_frame(seeds).select(
            "seed",
            F.col("seed").alias("vertex"),
            F.array(F.col("seed")).alias("vertices"),
            F.array().cast("array<bigint>").alias("edge_ids"),
        )
    )
    found = []
    for h in range(1, hi + 1):
        moved = step(frontier, with_ids, rows).where(~F.array_contains(F.col("edge_ids"), F.col("eid")))
        frontier, rows = counted_checkpoint(
            moved.select(
                "seed",
                F.col("to").alias("vertex"),
                F.concat(F.col("vertices"), F.array(F.col("to"))).alias("vertices"),
                F.concat(F.col("edge_ids"), F.array(F.col("eid"))).alias("edge_ids"),
            )
        )
        if h >= lo:
            found.append(frontier.withColumn("hops", F.lit(h)))
    result = found[0]
    for f in found[1:]:
        result = result.unionByName(f)
    return result.select("seed", F.col("vertex").alias("end"), "hops", "vertices", "edge_ids")


# ---------------------------------------------------------------------------------
# Counts and hierarchy
# ---------------------------------------------------------------------------------


def label_counts(frames: dict[str, DataFrame], count_name: str) -> DataFrame:
    """Rows per label plus a ``total`` row; a label with no rows counts 0.

    Each frame is counted by one aggregate (partial counts per task, one tiny row per
    label after the shuffle); the per-label rows are gathered into one small list to
    add the total, so no frame is scanned twice.
    """
    parts = [
        df.agg(F.count(F.lit(1)).cast("long").alias("n")).select(F.lit(label).alias("label"), "n")
        for label, df in frames.items()
    ]
    stacked = parts[0]
    for p in parts[1:]:
        stacked = stacked.unionByName(p)
    gathered = stacked.agg(F.collect_list(F.struct("label", "n")).alias("rows"))
    total = F.struct(
        F.lit("total").alias("label"),
        F.aggregate(F.col("rows"), F.lit(0).cast("long"), lambda acc, r: acc + r["n"]).alias("n"),
    )
    return gathered.select(F.inline(F.concat(F.col("rows"), F.array(total)))).select(
        "label", F.col("n").alias(count_name)
    )


def descendants(child_edges: DataFrame, roots: DataFrame, parent: str, child: str) -> DataFrame:
    """The roots and everything below them: ``(root, vertex, depth)`` with depth 0 for
    the root itself; depth is the shortest distance. Cycles and repeats change nothing.
    """
    edges = child_edges.select(F.col(parent).alias("src"), F.col(child).alias("dst"))
    below = bfs_levels(edges, roots, "out", None)
    zero = seeds_frame(roots).select("seed", F.col("seed").alias("vertex"), F.lit(0).alias("level"))
    return zero.unionByName(below).select(
        F.col("seed").alias("root"), "vertex", F.col("level").cast("int").alias("depth")
    )


def subtree_total(
    vertices: DataFrame, subtree: DataFrame, vertex_id: str, measure: str
) -> DataFrame:
    """Per root: distinct vertices in its subtree and the sum of ``measure`` over them,
    each vertex once even when reached by several paths; nulls add nothing."""
    members = subtree.select("root", F.col("vertex").alias(vertex_id)).distinct()
    measured = members.join(vertices.select(vertex_id, measure), on=vertex_id, how="left")
    return measured.groupBy("root").agg(
        F.count_distinct(vertex_id).alias("fields"),
        F.coalesce(F.sum(measure), F.lit(0)).cast("long").alias("total"),
    )


def multiplicity_violations(edges: DataFrame, src: Sequence[str], dst: str) -> DataFrame:
    """Sources (possibly composite) with more than one distinct non-null target."""
    return (
        edges.where(F.col(dst).isNotNull())
        .groupBy(*src)
        .agg(F.count_distinct(dst).alias("targets"))
        .where(F.col("targets") > 1)
    )


def as_col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c
