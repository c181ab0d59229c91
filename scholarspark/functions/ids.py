"""Identifier expressions: bare ids from URLs, prefixes, derived keys and flags."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from scholarspark.functions._col import ColumnOrName, as_col

# URL markers after whose last occurrence the bare id starts, by id kind.
URL_MARKERS = {
    "org": ".org/",
    "twitter": "twitter.com/",
    "wiki": "wiki/",
    "ror": "ror.org/",
    "scopus": "authorID=",
}


def id_from_url(col: ColumnOrName, kind: str = "org") -> Column:
    """Text after the last marker of ``kind``; the whole text when the marker is absent.

    ``scopus`` ids are also cut at the first ``&`` after the marker. Null stays null.
    """
    marker = URL_MARKERS[kind]
    tail = F.substring_index(as_col(col), marker, -1)
    if kind == "scopus":
        return F.substring_index(tail, "&", 1)
    return tail


def with_prefix(col: ColumnOrName, prefix: str) -> Column:
    """Label-prefixed id text, e.g. ``p:123``; null stays null."""
    return F.concat(F.lit(prefix), as_col(col).cast("string"))


def slice_id(col: ColumnOrName, start: int = 9, length: int = 20) -> Column:
    """Substring from 1-based ``start`` of at most ``length`` characters.

    The default drops an 8-character source prefix such as ``MEDLINE:``.
    """
    return F.substring(as_col(col), start, length)


def page_range(begin: ColumnOrName, end: ColumnOrName) -> Column:
    """``begin-end`` when both ends are present (empty text counts), else ``''``."""
    return F.coalesce(F.concat(as_col(begin), F.lit("-"), as_col(end)), F.lit(""))


def flag_to_bool(col: ColumnOrName) -> Column:
    """1 is true; anything else, null included, is false."""
    return as_col(col).eqNullSafe(F.lit(1))


def derived_document_key(col: ColumnOrName) -> Column:
    """Rewrite an application document number to the application-id form.

    Characters 3-4, then ``/``, then character 11 onward: the cited number
    ``2005xx0012345`` style becomes the ``xx/...`` key used by application tables.
    """
    c = as_col(col)
    return F.concat(F.substring(c, 3, 2), F.lit("/"), F.substring(c, 11, 1 << 30))
