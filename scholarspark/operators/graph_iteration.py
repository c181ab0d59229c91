"""Graph results that take many rounds over the edges: connected groups and PageRank.

Rounds are planned on the driver, while all data stays on the executors. Each round's
result goes to the shared checkpoint folder, so a lost executor repeats one round.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from scholarspark.operators.graph import measured_size
from scholarspark.operators.relational import restrict_edges, skew_safe_join
from scholarspark.session import counted_checkpoint, reliable_checkpoint


def connected_groups(links: DataFrame, hot_rows: int = 100_000) -> DataFrame:
    """(member, representative) for every member that shares a key with another one.

    ``links`` has member and key; members that share a key belong together, and so do
    those joined through any chain of others. A group is named after one of its members.

    In each round every member moves to the one that comes first, in an order drawn anew,
    among all that share a key with it. All members of a key thus meet at once, however
    many they are, without forming pairs, and a long chain loses about half of its members.
    The links of those left form the next round. Rows without a member or key are ignored.
    """
    links = reliable_checkpoint(links.select("member", "key").dropna().distinct())
    rounds = []
    while True:
        drawn = F.struct(F.xxhash64(F.lit(len(rounds)), "member").alias("draw"), "member")
        first = links.groupBy("key").agg(F.min(drawn).alias("first"), F.min("member").alias("low"), F.max("member").alias("high"))
        shared = first.filter("low <> high").select("key", "first")
        offers = skew_safe_join(links, shared, "key", hot_rows=hot_rows)
        moved, rows = counted_checkpoint(offers.groupBy("member").agg(F.min("first").alias("first")).select("member", F.col("first.member").alias("representative")))
        if not rows:
            break
        rounds.append(moved)
        links = skew_safe_join(links, moved, "member", hot_rows=hot_rows).select(F.col("representative").alias("member"), "key").distinct()
        links = reliable_checkpoint(links)
    groups = rounds.pop() if rounds else moved
    for earlier in reversed(rounds):
        onward = groups.select(F.col("member").alias("representative"), F.col("representative").alias("last"))
        joined = skew_safe_join(earlier, onward, "representative", how="left", hot_rows=hot_rows)
        groups = reliable_checkpoint(joined.select("member", F.coalesce("last", "representative").alias("representative")))
    return groups


#: Largest round of ranks that is copied to all tasks. Copies pass through the driver, up to a
#: hundred times, so larger rounds are joined by a shuffle.
COPIED_ROUND_BYTES = 2 * 1024 * 1024


def pagerank(
    vertices: DataFrame, edges: DataFrame, damping: float = 0.85, tolerance: float = 5e-5, copied_bytes: int = COPIED_ROUND_BYTES
) -> DataFrame:
    """(id, pagerank) of every vertex, each within ``tolerance`` of the exact value, as a
    share of it; the values add up to 1.

    ``vertices`` has id; ``edges`` src and dst. Repeated edges count once; loops and edges
    to unknown vertices not at all. A vertex without edges gives its rank to all alike.

    What vertices without edges give away adds the same amount to every rank, so the ranks
    are proportional to y = 1 + damping * (what citing vertices pass on of their y). A round
    passes on only what arrived in the last one, so vertices that nothing reaches any more
    drop out for good, and their edges with them. If no vertex receives more than ``tolerance``, all further rounds together add
    less than that share to each y, because y itself sums the same rounds started from 1.
    """
    vertices, rows = counted_checkpoint(vertices.select("id").dropna().distinct())
    known = restrict_edges(edges.select("src", "dst").filter("src <> dst"), vertices, vertices)
    known = reliable_checkpoint(known)
    degrees = known.groupBy("src").agg((F.lit(damping) / F.count(F.lit(1))).alias("share"))
    shares = reliable_checkpoint(skew_safe_join(known, degrees, "src"))

    arrived = vertices.select("id", F.lit(1.0).alias("value"))
    rounds, rows_then = [arrived], rows
    while True:
        sent = arrived.withColumnRenamed("id", "src")
        sent = F.broadcast(sent) if measured_size(sent, rows) <= copied_bytes else sent.hint("merge")
        if 4 * rows <= rows_then:
            shares, rows_then = reliable_checkpoint(shares.join(sent, "src", "left_semi")), rows
        passed = shares.join(sent, "src")
        sums = passed.groupBy(F.col("dst").alias("id")).agg(F.sum(F.col("share") * F.col("value")).alias("value"))
        seen = Observation(f"rank_{uuid.uuid4().hex}")
        arrived = sums.observe(seen, F.count(F.lit(1)).alias("rows"), F.max("value").alias("most")).checkpoint(eager=True)
        rows = seen.get["rows"]
        if not rows or seen.get["most"] <= tolerance:
            break
        rounds.append(arrived)
    weights = rounds[0]
    for further in rounds[1:]:
        weights = weights.union(further)
    weights = reliable_checkpoint(weights.groupBy("id").agg(F.sum("value").alias("value")))
    total = weights.agg(F.sum("value")).first()[0]
    return weights.select("id", (F.col("value") / F.lit(total)).alias("pagerank"))
