"""Small helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scholarspark.session import counted_checkpoint

#: A table is broadcast only when its measured rows fit this many bytes.
BROADCAST_BYTES = 32 << 20

#: Same word definition as ``words.split_words``.
WORD = r"[^\x20\x09-\x0D]+"


def document_columns(documents: DataFrame, *names: str) -> DataFrame:
    """The named columns only, so that further columns of the caller cannot clash with
    those an operator adds."""
    return documents.select(*[F.col(f"`{name}`") for name in names])


def text_or_empty(column: str = "text") -> Column:
    return F.coalesce(F.col(column), F.lit(""))


def sized(table: DataFrame, row_bytes: int) -> DataFrame:
    """Store ``table`` in the checkpoint folder and mark it for broadcast if its counted
    rows, at ``row_bytes`` each, fit the bound; a larger table joins by a shuffle."""
    stored, rows = counted_checkpoint(table)
    return F.broadcast(stored) if rows * row_bytes <= BROADCAST_BYTES else stored
