"""Set aside edge rows whose ends have no vertex, before a graph is loaded."""

from __future__ import annotations

import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from scholarspark.operators.relational import skew_safe_join
from scholarspark.session import counted_checkpoint

#: Most ids without a vertex that are copied to every task (about 100 MB); more are shuffled.
MAX_COPIED_IDS = 1_000_000


def mark_orphans(edges: DataFrame, vertices: Mapping[str, DataFrame]) -> DataFrame:
    """``edges`` with ``orphan_columns``, the names of the columns whose value has no vertex.

    ``vertices`` maps each column to check to a table whose first column holds the ids. A
    null value is no orphan, and a row stays one row. The ids without a vertex are found
    first, among the distinct ids; the rows then meet only those, which are usually few.
    """
    marked, missing = edges, []
    for k, (column, table) in enumerate(vertices.items()):
        ids = edges.select(column, F.lit(False).alias("known")).union(table.select(table.columns[0], F.lit(True))).dropna()
        unknown, n = counted_checkpoint(ids.groupBy(column).agg(F.bool_or("known").alias("known")).filter("not known"))
        unknown = unknown.select(column, F.lit(True).alias(f"__orphan{k}"))
        marked = marked.join(F.broadcast(unknown), column, "left") if n <= MAX_COPIED_IDS else skew_safe_join(marked, unknown, column, how="left")
        missing.append(F.when(F.col(f"__orphan{k}"), F.lit(column)))
    return marked.select(*edges.columns, F.array_compact(F.array(*missing)).alias("orphan_columns"))


def quarantine_orphans(edges: DataFrame, vertices: Mapping[str, DataFrame], path: str) -> DataFrame:
    """Write the orphan rows of ``edges`` to ``path`` as Parquet, and count them.

    Returns (edge_column, edge_rows, orphan_rows, orphan_ids), one row per checked column.
    The rows are counted while they are written, and distinct ids in what was written.
    """
    seen = Observation(f"edges_{uuid.uuid4().hex}")
    marked = mark_orphans(edges, vertices).observe(seen, F.count(F.lit(1)).alias("rows"))
    marked.filter(F.size("orphan_columns") > 0).write.mode("overwrite").parquet(path)
    orphans = edges.sparkSession.read.parquet(path)
    values = F.array(*[F.struct(F.lit(c).alias("edge_column"), F.col(c).cast("string").alias("id")) for c in vertices])
    found = orphans.select("orphan_columns", F.inline(values)).filter(F.array_contains("orphan_columns", F.col("edge_column")))
    counts = found.groupBy("edge_column").agg(F.count(F.lit(1)).alias("orphan_rows"), F.count_distinct("id").alias("orphan_ids"))
    checked = edges.sparkSession.createDataFrame([(c, seen.get["rows"]) for c in vertices], "edge_column string, edge_rows long")
    return checked.join(counts, "edge_column", "left").fillna(0, ["orphan_rows", "orphan_ids"])
