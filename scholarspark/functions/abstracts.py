"""Rebuild abstract text from token-to-positions indexes.

Abstracts arrive as inverted indexes: each token maps to the positions it fills. The
text is rebuilt by sorting all (position, entry, token) triples once and keeping, per
position, the triple of the latest map entry. Looking each position up in the map
instead would cost a scan of the map per position, quadratic on long abstracts.

The sorted triples are first stored in a helper column, so the keep-last step refers to
an already computed array instead of re-sorting it per element.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scholarspark.functions._col import ColumnOrName, as_col
from scholarspark.functions.text import squeeze_space

# Shape of the academic graph's older abstract files.
INDEX_JSON_SCHEMA = T.StructType(
    [
        T.StructField("IndexLength", T.IntegerType()),
        T.StructField(
            "InvertedIndex", T.MapType(T.StringType(), T.ArrayType(T.IntegerType()))
        ),
    ]
)


def sorted_index_pairs(index: ColumnOrName) -> Column:
    """All (pos, idx, token) triples of a token-to-positions map, sorted by pos then idx.

    ``idx`` is the map entry's order, so among triples at one position the last one
    belongs to the latest entry. Null positions are ignored; a null map gives null.
    """
    entries = F.map_entries(as_col(index))
    nested = F.transform(
        entries,
        lambda e, i: F.transform(
            F.filter(e["value"], lambda p: p.isNotNull()),
            lambda p: F.struct(p.alias("pos"), i.alias("idx"), e["key"].alias("token")),
        ),
    )
    return F.array_sort(F.flatten(F.filter(nested, lambda x: x.isNotNull())))


def keep_last_per_position(pairs_col: str) -> Column:
    """Of sorted triples, keep the last one at each position (the later entry wins)."""
    pairs = F.col(pairs_col)
    n = F.size(pairs)
    return F.filter(
        pairs,
        lambda x, j: (j == n - 1) | (F.get(pairs, j + 1)["pos"] != x["pos"]),
    )


def add_text_from_index(
    df: DataFrame, index_col: str, text_col: str, count_col: str | None = None
) -> DataFrame:
    """Add the rebuilt text of a token-to-positions map column.

    Tokens are joined with single spaces by ascending position; missing positions leave
    no gap; when two tokens share a position the later map entry wins. An empty map
    gives ``''`` and a null map null. ``count_col`` (optional) holds the number of
    positions kept.
    """
    tmp_sorted, tmp_kept = f"__{text_col}_sorted", f"__{text_col}_kept"
    out = df.withColumn(tmp_sorted, sorted_index_pairs(index_col))
    out = out.withColumn(tmp_kept, keep_last_per_position(tmp_sorted)).drop(tmp_sorted)
    out = out.withColumn(
        text_col, F.array_join(F.transform(F.col(tmp_kept), lambda x: x["token"]), " ")
    )
    if count_col:
        kept = F.col(tmp_kept)
        out = out.withColumn(count_col, F.when(kept.isNull(), F.lit(0)).otherwise(F.size(kept)).cast("int"))
    return out.drop(tmp_kept)


def add_text_from_index_json(
    df: DataFrame, json_col: str, text_col: str, collapse: bool = False
) -> DataFrame:
    """Add abstract text rebuilt from ``{"IndexLength": n, "InvertedIndex": {...}}`` JSON.

    Every position below ``IndexLength`` is one word; a position with no token stays as
    an empty word, so gaps show as repeated spaces. Tokens made only of white space are
    skipped, and positions at or past ``IndexLength`` are ignored. ``collapse`` squeezes
    runs of white space and trims the ends.
    """
    parsed = f"__{text_col}_json"
    tmp_sorted, tmp_kept = f"__{text_col}_sorted", f"__{text_col}_kept"
    out = df.withColumn(parsed, F.from_json(F.col(json_col), INDEX_JSON_SCHEMA))
    length = F.col(parsed)["IndexLength"]
    usable = F.map_filter(
        F.col(parsed)["InvertedIndex"], lambda k, v: F.regexp_like(k, F.lit(r"(?U)\S"))
    )
    out = out.withColumn(
        tmp_sorted,
        F.filter(
            sorted_index_pairs(usable),
            lambda x: (x["pos"] >= 0) & (x["pos"] < length),
        ),
    )
    out = out.withColumn(tmp_kept, keep_last_per_position(tmp_sorted)).drop(tmp_sorted)
    kept = F.col(tmp_kept)
    # Each kept token is preceded by as many spaces as positions it lies past the
    # previous kept token (or past position 0 for the first), and the text ends with
    # one space per trailing empty position.
    pieces = F.transform(
        kept,
        lambda x, j: F.concat(
            F.repeat(
                F.lit(" "),
                F.when(j == 0, x["pos"]).otherwise(x["pos"] - F.get(kept, j - 1)["pos"]),
            ),
            x["token"],
        ),
    )
    last_pos = F.coalesce(F.get(kept, F.size(kept) - 1)["pos"], F.lit(-1))
    tail = F.repeat(F.lit(" "), F.greatest(length - 1 - last_pos, F.lit(0)))
    empty_prefix = F.when(F.size(kept) == 0, F.repeat(F.lit(" "), F.greatest(length - 1, F.lit(0))))
    text = F.when(
        F.col(parsed).isNotNull() & length.isNotNull(),
        F.coalesce(empty_prefix, F.concat(F.array_join(pieces, ""), tail)),
    )
    if collapse:
        text = squeeze_space(text)
    return out.withColumn(text_col, text).drop(parsed, tmp_kept)
