"""Expressions over arrays: tagged-list lookups, list rendering and positions.

Vendor records keep repeated facts as arrays of structs, and tags may repeat (an
identifier list can hold two ISSNs). These helpers read such lists with Spark's
higher-order functions, so a record is never exploded and regrouped just to pick one
value out of its own list.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from scholarspark.functions._col import ColumnOrName, as_col


def flatten_lists(arr: ColumnOrName) -> Column:
    """Concatenate a list of lists, skipping null inner lists (``flatten`` alone would
    turn the whole result null)."""
    return F.flatten(F.filter(as_col(arr), lambda x: x.isNotNull()))


def nth(arr: ColumnOrName, i: int) -> Column:
    """Zero-based element ``i``; null when the list is null or too short."""
    return F.get(as_col(arr), i)


def first_by_tag(
    arr: ColumnOrName, tag: str, tag_field: str = "_type", value_field: str = "_value"
) -> Column:
    """Value of the first element, in stored order, whose tag equals ``tag``; else null."""
    hits = F.filter(as_col(arr), lambda x: x[tag_field] == F.lit(tag))
    return F.get(hits, 0)[value_field]


def values_by_tag(
    arr: ColumnOrName, tag: str, tag_field: str = "_type", value_field: str = "_value"
) -> Column:
    """All non-null values whose tag equals ``tag``, in stored order."""
    hits = F.filter(as_col(arr), lambda x: x[tag_field] == F.lit(tag))
    return F.filter(F.transform(hits, lambda x: x[value_field]), lambda v: v.isNotNull())


def all_by_tag(
    arr: ColumnOrName,
    tag: str,
    sep: str = "| ",
    tag_field: str = "_type",
    value_field: str = "_value",
) -> Column:
    """All non-null values with that tag, sorted as text and joined; null if none."""
    vals = values_by_tag(arr, tag, tag_field, value_field)
    return F.when(F.size(vals) > 0, F.array_join(F.array_sort(vals), sep))


def join_values(arr: ColumnOrName, sep: str, on_null: str | None = "") -> Column:
    """Join a list's non-null elements with ``sep``.

    A null list gives ``on_null`` (the empty string by default, or null when
    ``on_null`` is None).
    """
    joined = F.array_join(as_col(arr), sep)
    if on_null is None:
        return joined
    return F.coalesce(joined, F.lit(on_null))


def join_nonempty(arr: ColumnOrName, sep: str) -> Column:
    """Join a list's elements in stored order; null when the list is null or empty."""
    a = as_col(arr)
    return F.when(F.size(a) > 0, F.array_join(a, sep))


def pipe_wrap(arr: ColumnOrName) -> Column:
    """``[a, b]`` gives ``|a|b|``; a null, empty or all-null list gives null."""
    vals = F.filter(as_col(arr), lambda v: v.isNotNull())
    return F.when(
        F.size(vals) > 0, F.concat(F.lit("|"), F.array_join(vals, "|"), F.lit("|"))
    )


def empty_to_null(arr: ColumnOrName) -> Column:
    """An empty list becomes null; other lists pass through."""
    a = as_col(arr)
    return F.when(F.size(a) > 0, a)


def fill_null(col: ColumnOrName, value: str = "") -> Column:
    """Null becomes ``value`` (``''`` or the ``'NULL'`` token of some loaders)."""
    return F.coalesce(as_col(col), F.lit(value))


def numbered_items(arr: ColumnOrName, field: str, seq_field: str = "_seq_no") -> Column:
    """Each element as ``value seq``, or just ``seq`` when the value is null."""
    def render(x: Column) -> Column:
        seq = x[seq_field].cast("string")
        return F.when(x[field].isNull(), seq).otherwise(F.concat(x[field], F.lit(" "), seq))

    return F.transform(as_col(arr), render)


def name_list(
    arr: ColumnOrName,
    field: str,
    style: str = "numbered",
    sep: str = "| ",
    seq_field: str = "_seq_no",
) -> Column:
    """Render a person list as one text value.

    ``numbered``: every element as ``value seq`` (``seq`` alone when the value is
    missing), sorted as text on its own and joined; the sequence number is what lines
    up the separately sorted name, id and ORCID lists. ``plain``: values in stored
    order, missing ones skipped. A null or empty list gives null.
    """
    a = as_col(arr)
    if style == "numbered":
        items = F.array_sort(numbered_items(a, field, seq_field))
    elif style == "plain":
        items = F.filter(F.transform(a, lambda x: x[field]), lambda v: v.isNotNull())
    else:
        raise ValueError("style must be 'numbered' or 'plain'")
    return F.when(F.size(a) > 0, F.array_join(items, sep))


def position_of(arr: ColumnOrName, value) -> Column:
    """One-based position of the first element equal to ``value``; 0 if none or null."""
    return F.coalesce(F.array_position(as_col(arr), value), F.lit(0)).cast("int")


def sorted_by(arr: ColumnOrName, key_field: str) -> Column:
    """Sort a list of structs by one field ascending, ties kept in stored order."""
    a = as_col(arr)
    tagged = F.transform(a, lambda x, i: F.struct(x[key_field].alias("k"), i.alias("i"), x.alias("v")))
    return F.transform(F.array_sort(tagged), lambda t: t["v"])
