"""Merkle fingerprints of documents, in DataFrame functions only.

A text is a tree: sections between blank lines, paragraphs (lines) within a section, and
pieces of up to ``PIECE`` characters within a paragraph. A piece ends where its text says
so, at one of ``CUTS``, so that a word put in or taken out changes the pieces around it and
not all that follow. Text without any of them is cut every ``PIECE`` characters. Every node's digest is made from those below it. The fingerprint is written as text::

    <root>|<section>:<paragraph>.<piece>.<piece>,<paragraph>.<piece>|<section>:...

Equal roots mean equal texts. Where roots differ, sections and paragraphs that occur on
one side only show where the texts were edited, and the share of common pieces tells how
much of them is alike.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scholarspark.llm.tables import document_columns, sized, text_or_empty

PIECE = 64
_SHORTEST = 8
#: Ends of sentences, and letters that are neither frequent nor rare.
CUTS = "bgp.!?"
_PIECES = f"(?s).{{1,{_SHORTEST}}}[^{CUTS}]{{0,{PIECE - _SHORTEST - 1}}}[{CUTS}]?"
_BLOCK = 1024  # doc_ids that share a task when neighbours are looked up
_LAST = (1 << 63) - 1


def fingerprint(text: Column) -> Column:
    """Fingerprint of a text column; null counts as empty."""
    short = lambda digest, n: F.substring(F.lower(F.hex(digest)), 1, n)
    node = lambda pieces: F.struct(pieces.alias("pieces"), F.xxhash64(pieces).alias("digest"))
    pieces = lambda line: F.transform(F.regexp_extract_all(line, F.lit(_PIECES), F.lit(0)), lambda p: F.xxhash64(p))
    paragraphs = lambda part: F.transform(F.split(part, "\n", -1), lambda line: node(pieces(line)))
    written = lambda p: F.concat_ws(".", short(p["digest"], 8), F.transform(p["pieces"], lambda x: short(x, 6)))
    section = lambda part: F.struct(
        F.md5(F.array_join(F.transform(part, lambda p: F.hex(p["digest"])), ",")).alias("digest"),
        F.array_join(F.transform(part, written), ",").alias("below"),
    )
    sections = F.transform(F.split(F.coalesce(text, F.lit("")), "\n\n", -1), lambda part: section(paragraphs(part)))
    root = lambda all_: F.md5(F.array_join(F.transform(all_, lambda s: s["digest"]), ","))
    line = lambda s: F.concat(F.substring(s["digest"], 1, 8), F.lit(":"), s["below"])
    whole = lambda all_: F.concat_ws("|", root(all_), F.transform(all_, line))
    # A one-element array keeps the tree from being built once per use.
    return F.element_at(F.transform(F.array(sections), whole), 1)


def _pieces(print_: Column) -> Column:
    """Piece digests of a fingerprint: the six-digit runs after a full stop."""
    return F.array_distinct(F.regexp_extract_all(print_, F.lit(r"\.([0-9a-f]{6})"), F.lit(1)))


def likeness(a: Column, b: Column) -> Column:
    """Share of pieces that two fingerprints have in common, 0 to 1; 1 if roots agree."""
    alike = lambda pair: F.coalesce(
        F.size(F.array_intersect(pair["a"], pair["b"])) / F.nullif(F.greatest(F.size(pair["a"]), F.size(pair["b"])), F.lit(0)), F.lit(0.0)
    )
    pairs = F.array(F.struct(_pieces(a).alias("a"), _pieces(b).alias("b")))
    return F.when(F.substring(a, 1, 32) == F.substring(b, 1, 32), 1.0).otherwise(F.element_at(F.transform(pairs, alike), 1))


def changed_sections(a: Column, b: Column) -> Column:
    """Numbers, from 1, of the sections of ``a`` that ``b`` does not have."""
    sections = lambda x: F.transform(F.slice(F.split(x, r"\|"), 2, 1 << 30), lambda s: F.substring(s, 1, 8))
    marked = F.transform(sections(a), lambda s, i: F.when(~F.array_contains(sections(b), s), i + 1))
    return F.array_compact(marked)


def next_texts(documents: DataFrame) -> DataFrame:
    """(doc_id, text, next_text), where next is the following row by doc_id; the first
    row follows the last.

    Null ids come last, and rows with one id follow in order of their texts. Ids are cut
    into blocks; within a block a window finds the next row, and only the first text of
    each block is sent to the block before it.
    """
    rows = document_columns(documents, "doc_id", "text").select(
        "doc_id", text_or_empty().alias("text"), F.coalesce("doc_id", F.lit(_LAST)).alias("order_id")
    )
    rows = rows.withColumn("block", F.expr(f"order_id DIV {_BLOCK}"))
    firsts = _following(rows.groupBy("block").agg(F.min("order_id").alias("first_id")))
    heads = (
        rows.select(F.col("order_id").alias("next_id"), F.col("text").alias("head"))
        .join(sized(firsts, 32), "next_id")
        .groupBy("block")
        .agg(F.min("head").alias("head"))
    )
    order = Window.partitionBy("block").orderBy("order_id", "text")
    return (
        rows.withColumn("follower", F.lead(F.struct("text")).over(order))
        .join(heads, "block", "left")
        .select("doc_id", "text", F.when(F.col("follower").isNull(), F.col("head")).otherwise(F.col("follower.text")).alias("next_text"))
    )


def _following(firsts: DataFrame) -> DataFrame:
    """(block, next_id): first id of the next block that has rows, or of the first block.

    Blocks are themselves cut into blocks until one is left, at most six times for
    64-bit ids, so that no task sorts them all.
    """
    low, high = firsts.agg(F.min("block"), F.max("block")).first()
    if low is None or low == high:
        return firsts.select("block", F.col("first_id").alias("next_id"))
    upper = firsts.withColumn("outer", F.expr(f"block DIV {_BLOCK}"))
    after = _following(upper.groupBy(F.col("outer").alias("block")).agg(F.min("first_id").alias("first_id")))
    inside = F.lead("first_id").over(Window.partitionBy("outer").orderBy("block"))
    return (
        upper.withColumn("inside", inside)
        .join(after.withColumnRenamed("block", "outer"), "outer")
        .select("block", F.coalesce("inside", "next_id").alias("next_id"))
    )
