"""Mix document sources to target weights by repeating documents.

The words of every source are added up, each source gets a target, and target over size
is the rate at which its documents repeat: every document is taken floor(rate) times,
plus one more copy with a probability equal to the fraction. That draw is a hash of the
document, so a rerun or a retried task takes the same copies.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scholarspark.llm.tables import WORD, document_columns, sized, text_or_empty


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """Target of each source from (source, source_size).

    Sources in code-point order, null last, take ``weights`` in turn. Together the
    targets come to ``share`` of all sizes. No target exceeds ``most`` times its source;
    what that leaves over goes to the other sources by weight. The table has one row per
    source, so its windows run in one task.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(by_name) - 1) % len(weights)
    everything = Window.partitionBy()
    by_room = Window.orderBy("room", F.col("source").asc_nulls_last())
    before = by_room.rowsBetween(Window.unboundedPreceding, -1)
    onward = by_room.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    weighted = (
        sizes.withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (turn + 1).cast("int")))
        .withColumn("cap", F.col("source_size") * F.lit(float(most)))
        .withColumn("room", F.col("cap") / F.col("weight"))
        .withColumn("wanted", F.sum("source_size").over(everything) * F.lit(float(share)))
    )
    # A source is full if a level that just fills it leaves words over for the rest.
    left = F.col("wanted") - F.coalesce(F.sum("cap").over(before), F.lit(0.0))
    filled = weighted.withColumn("full", left >= F.col("room") * F.sum("weight").over(onward))
    level = (F.col("wanted") - F.sum(F.when(F.col("full"), F.col("cap")).otherwise(0.0)).over(everything)) / F.sum(
        F.when(~F.col("full"), F.col("weight"))
    ).over(everything)
    target = F.when(F.col("full"), F.col("cap")).otherwise(F.least(level * F.col("weight"), F.col("cap")))
    return filled.select("source", "source_size", target.alias("target"))


def repetitions(
    documents: DataFrame, weights: Sequence[float] = (3, 1, 2), share: float = 1.5, most: float = 2.0, seed: int = 11
) -> DataFrame:
    """How often the mix takes each document: all columns of ``documents`` in a struct
    ``document``, with size (words), source_size, target and copies.

    A null or empty text has size 0; a null source is a source of its own; rows that
    agree in doc_id and text share one draw. An empty table gives an empty result.
    """
    size = F.regexp_count(text_or_empty(), F.lit(WORD)).cast("long")
    sizes = document_columns(documents, "source", "text").groupBy("source").agg(F.sum(size).alias("source_size"))
    targets = sized(source_targets(sizes, weights, share, most), 256)
    draw = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "document.doc_id", "document.text"), 11) * F.lit(2.0**-53)
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    return (
        documents.select(F.struct("*").alias("document"))
        .join(targets.withColumnRenamed("source", "mixed_source"), F.col("document.source").eqNullSafe(F.col("mixed_source")))
        .select(
            "document",
            F.regexp_count(F.coalesce("document.text", F.lit("")), F.lit(WORD)).cast("long").alias("size"),
            "source_size",
            "target",
            (F.floor(rate) + (draw < rate - F.floor(rate)).cast("long")).alias("copies"),
        )
    )


def mix_sources(documents: DataFrame, **parameters) -> DataFrame:
    """``documents`` with each row as often as the mix takes it."""
    taken = repetitions(documents, **parameters).filter("copies > 0")
    return taken.select("document", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("document.*")
