"""Relational table operators: projections, filters, joins, aggregates, windows, sets.

Every operator is a plain function from DataFrames to a DataFrame, written with the
DataFrame API so Catalyst prunes columns, pushes filters to the scan and picks join
strategies. Notes on scale are given where an operator shuffles.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scholarspark.functions.dates import parse_date
from scholarspark.functions.ids import with_prefix
from scholarspark.functions.text import clean_text
from scholarspark.sources.schemas import Layout

# ---------------------------------------------------------------------------------
# Projections and filters
# ---------------------------------------------------------------------------------


def path_column(path: str) -> Column:
    """A nested path such as ``a.b.c``; a step through an array gives an array."""
    return F.col(path)


def select_paths(df: DataFrame, paths: Mapping[str, str | Column]) -> DataFrame:
    """Project and rename nested paths in one ``select``.

    Values are dotted paths (``static_data.summary.pub_info._pubyear``), ``struct.*``
    expansions, or ready Column expressions. Only the named leaves are read from
    Parquet, because nested column pruning reaches the scan.
    """
    cols: list[Column] = []
    for alias, path in paths.items():
        if isinstance(path, str) and path.endswith(".*"):
            cols.append(F.col(path))
        else:
            cols.append((path_column(path) if isinstance(path, str) else path).alias(alias))
    return df.select(*cols)


def apply_layout(df: DataFrame, layout: Layout) -> DataFrame:
    """Name, type and clean positional columns in a single ``select``.

    The i-th input column becomes the layout's i-th column. A value that does not fit
    its type becomes null (``try_cast``), text dates are parsed (bad dates become null)
    and the named cleaning profile is applied.
    """
    if len(df.columns) != len(layout.columns):
        raise ValueError(
            f"{layout.label} {layout.version} expects {len(layout.columns)} columns, "
            f"got {len(df.columns)}"
        )
    cols = []
    for src, spec in zip(df.columns, layout.columns):
        if spec.skip:
            continue
        c = F.col(f"`{src}`")
        if spec.parse == "date":
            c = parse_date(c.cast("string"))
        elif spec.dtype == "string":
            c = c.cast("string")
        else:
            c = c.try_cast(spec.dtype)
        if spec.clean:
            c = clean_text(c, spec.clean)
        cols.append(c.alias(spec.name))
    return df.select(*cols)


def filter_records(df: DataFrame, *conditions: Column) -> DataFrame:
    """Keep rows meeting every condition (equality, ``like``, ``contains``, not-null...)."""
    if not conditions:
        return df
    return df.where(reduce(lambda a, b: a & b, conditions))


def filter_by_values(df: DataFrame, cols: Sequence[str], values: Iterable[str]) -> DataFrame:
    """Keep rows where every listed column is in a literal set.

    The literals are trimmed and lower-cased; column values are compared as stored.
    """
    wanted = sorted({str(v).strip().lower() for v in values})
    return filter_records(df, *[F.col(c).isin(wanted) for c in cols])


def drop_incomplete(
    df: DataFrame, cols: Sequence[str] | None = None, how: str = "any", blank: bool = False
) -> DataFrame:
    """Drop rows with missing values in ``cols`` (all columns when None).

    ``how="any"`` drops a row with any missing value, ``"all"`` only a row with all of
    them missing. With ``blank=True`` text made only of white space also counts as
    missing.
    """
    cols = list(cols or df.columns)

    def missing(c: str) -> Column:
        col = F.col(c)
        if blank:
            return col.isNull() | F.regexp_like(col.cast("string"), F.lit(r"^(?U)\s*$"))
        return col.isNull()

    flags = [missing(c) for c in cols]
    if how == "any":
        bad = reduce(lambda a, b: a | b, flags)
    elif how == "all":
        bad = reduce(lambda a, b: a & b, flags)
    else:
        raise ValueError("how must be 'any' or 'all'")
    return df.where(~bad)


def edges_from_columns(
    df: DataFrame,
    src: str,
    dst: str,
    props: Mapping[str, str | Column] | None = None,
    src_name: str = "src",
    dst_name: str = "dst",
) -> DataFrame:
    """Turn a foreign key into edges ``(src, dst, props...)``.

    Either end may be any column, so an edge can point either way round. Rows with a
    missing end are dropped; duplicates are kept.
    """
    cols = [F.col(src).alias(src_name), F.col(dst).alias(dst_name)]
    for name, expr in (props or {}).items():
        cols.append((F.col(expr) if isinstance(expr, str) else expr).alias(name))
    return df.select(*cols).where(F.col(src_name).isNotNull() & F.col(dst_name).isNotNull())


def edges_from_array(
    df: DataFrame,
    src: str | Column,
    path: str,
    dst_field: str | None = None,
    props: Mapping[str, str] | None = None,
    inner_path: str | None = None,
    inner_field: str | None = None,
    src_name: str = "src",
    dst_name: str = "dst",
) -> DataFrame:
    """One edge per array element, through one or two array levels.

    ``path`` names the outer array; ``dst_field`` the struct field holding the target
    (None when the elements are the targets). With ``inner_path``, each outer element's
    inner array is exploded too and ``inner_field`` is the target. Empty or null arrays
    give no edges; null targets are kept (callers drop them when wanted).
    """
    src_col = F.col(src) if isinstance(src, str) else src
    outer = df.select(src_col.alias(src_name), F.explode(F.col(path)).alias("_e"))
    if inner_path is not None:
        outer = outer.select(src_name, F.explode(F.col(f"_e.{inner_path}")).alias("_e"))
        target = F.col(f"_e.{inner_field}") if inner_field else F.col("_e")
    else:
        target = F.col(f"_e.{dst_field}") if dst_field else F.col("_e")
    cols = [F.col(src_name), target.alias(dst_name)]
    for name, field in (props or {}).items():
        cols.append(F.col(f"_e.{field}").alias(name))
    return outer.select(*cols)


def namespace_ids(df: DataFrame, prefixes: Mapping[str, str]) -> DataFrame:
    """Replace id columns by label-prefixed text ids, e.g. ``{"paper_id": "p:"}``."""
    out = df
    for col, prefix in prefixes.items():
        out = out.withColumn(col, with_prefix(col, prefix))
    return out


def filter_by_organization(
    df: DataFrame,
    pattern: str,
    addresses: str = "static_data.fullrecord_metadata.addresses.address_name",
) -> DataFrame:
    """Keep records having any address organization whose text matches a LIKE pattern.

    The test runs inside each record (``exists`` over the nested lists), so no explode,
    shuffle or regroup is needed.
    """
    return df.where(organization_matches(pattern, addresses) > 0)


def organization_matches(
    pattern: str, addresses: str = "static_data.fullrecord_metadata.addresses.address_name"
) -> Column:
    """Number of organization elements in a record matching a LIKE pattern."""
    per_address = F.transform(
        F.col(addresses),
        lambda a: F.size(
            F.filter(
                F.coalesce(a["address_spec"]["organizations"]["organization"], F.array()),
                lambda o: F.coalesce(o["_VALUE"].like(pattern), F.lit(False)),
            )
        ),
    )
    return F.coalesce(
        F.aggregate(per_address, F.lit(0), lambda acc, n: acc + n), F.lit(0)
    ).cast("int")


# ---------------------------------------------------------------------------------
# Joins
# ---------------------------------------------------------------------------------


def merge_facets(frames: Sequence[DataFrame], key: str, how: str = "full") -> DataFrame:
    """N-way outer join of per-key facets with a coalesced key column."""
    return reduce(lambda a, b: a.join(b, on=key, how=how), frames)


def attach_lists(
    parent: DataFrame,
    child: DataFrame,
    key: str,
    value: str,
    out: str,
    sep: str = "|",
    order: Sequence[str] | None = None,
) -> DataFrame:
    """Fold child rows into one text value per parent row; ``''`` when it has none.

    Values are ordered by ``order`` (then the value itself) inside the aggregate, so the
    result does not depend on file order. Nulls are skipped. A parent with a hot key
    still gets one list; the child rows are shuffled by key once.
    """
    order_cols = list(order or []) + [value]
    folded = child.groupBy(key).agg(
        F.array_join(
            F.transform(
                F.array_sort(F.collect_list(F.struct(*[F.col(c) for c in order_cols]))),
                lambda s: s[value],
            ),
            sep,
        ).alias(out)
    )
    return parent.join(folded, on=key, how="left").withColumn(out, F.coalesce(F.col(out), F.lit("")))


def link_by_identifier(left: DataFrame, right: DataFrame, left_on: str, right_on: str) -> DataFrame:
    """Match two corpora on an exact, case-sensitive identifier.

    Null identifiers and the text ``"null"`` never match. Many-to-many matches fan out.
    """
    lk = left.where(F.col(left_on).isNotNull() & (F.col(left_on) != "null"))
    rk = right.where(F.col(right_on).isNotNull() & (F.col(right_on) != "null"))
    return lk.join(rk, lk[left_on] == rk[right_on], "inner")


def enrich(df: DataFrame, lookup: DataFrame, on: str | Sequence[str]) -> DataFrame:
    """Add a lookup's attributes by left join; unmatched rows keep nulls."""
    return df.join(lookup, on=on, how="left")


def translate_edges(
    edges: DataFrame,
    crosswalk: DataFrame,
    ends: str = "both",
    src: str = "src",
    dst: str = "dst",
    from_id: str = "from_id",
    to_id: str = "to_id",
    src_out: str = "src_to",
    dst_out: str = "dst_to",
) -> DataFrame:
    """Restate edges in another corpus's ids through a crosswalk ``(from_id, to_id)``.

    ``ends`` is ``"src"``, ``"dst"`` or ``"both"``. Unmatched edges drop, and an id
    mapped to several targets fans out. No broadcast is forced: a crosswalk grows with
    the corpus. A much-cited id is spread over several tasks (``skew_safe_join``).
    """
    out = edges
    if ends in ("src", "both"):
        cw = crosswalk.select(F.col(from_id).alias(src), F.col(to_id).alias(src_out))
        out = skew_safe_join(out, cw, src)
    if ends in ("dst", "both"):
        cw = crosswalk.select(F.col(from_id).alias(dst), F.col(to_id).alias(dst_out))
        out = skew_safe_join(out, cw, dst)
    if ends not in ("src", "dst", "both"):
        raise ValueError("ends must be 'src', 'dst' or 'both'")
    return out


#: Most keys a join spreads over several tasks. Any further key holds less than this
#: fraction of all rows, so it is no heavier than an ordinary task of a large job.
MAX_HOT_KEYS = 10_000


def tasks_for(spark: SparkSession, values: int, per_task: int = 4_000_000) -> int:
    """How many tasks share ``values`` values that arrive packed in lists: the session's usual
    number, or more if a task would unpack over ``per_task``."""
    return max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-values // per_task))


def hot_keys(df: DataFrame, key: str, rows: int) -> DataFrame:
    """(key, __k): the heaviest keys with more than ``rows`` rows, and the number of parts
    of that size each needs. At most ``MAX_HOT_KEYS`` rows, so it can be broadcast."""
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("__n")).where((F.col("__n") > rows) & F.col(key).isNotNull())
    heaviest = counts.orderBy(F.desc("__n"), key).limit(MAX_HOT_KEYS)
    return heaviest.select(key, F.ceil(F.col("__n") / F.lit(rows)).cast("int").alias("__k"))


def member_pairs(df: DataFrame, group: str, member: str, hot_group_rows: int = 10_000) -> DataFrame:
    """(group, a, b) with a < b: each pair of different members of each group, once a group.

    Members are deduplicated per group before the self-join, so repeated rows do not
    multiply the pairs. A group of n members has n * (n - 1) / 2 pairs by definition; the
    join is an equi-join on the group with a ``<`` residual, never a cartesian product.

    Groups of more than ``hot_group_rows`` rows are split: each member on the left side
    goes to one of k sub-groups by a hash of the member, and the right side of that group is
    copied to all k sub-groups, so the group's pairs are produced by k tasks instead of one;
    k follows the group's size. Other groups keep k = 1 and are not copied.
    """
    rows = df.select(F.col(group).alias("group"), F.col(member).alias("member")).dropna()
    hot = F.broadcast(hot_keys(rows, "group", hot_group_rows))
    sized = rows.distinct().join(hot, "group", "left").withColumn("__k", F.coalesce(F.col("__k"), F.lit(1)))
    part = F.pmod(F.xxhash64("member"), F.col("__k")).cast("int")
    left = sized.select("group", part.alias("__s"), F.col("member").alias("a"))
    right = sized.select("group", F.explode(F.sequence(F.lit(0), F.col("__k") - 1)).alias("__s"), F.col("member").alias("b"))
    return left.join(right, ["group", "__s"]).filter("a < b").select("group", "a", "b")


def cooccurrence_counts(df: DataFrame, group: str, member: str, hot_group_rows: int = 10_000) -> DataFrame:
    """(a, b, groups) with a < b: in how many groups each two members occur together."""
    return member_pairs(df, group, member, hot_group_rows).groupBy("a", "b").agg(F.count(F.lit(1)).alias("groups"))


def cooccurrence_edges(
    df: DataFrame, group: str, member: str, out: Sequence[str] = ("a", "b"), hot_group_rows: int = 10_000
) -> DataFrame:
    """Distinct ordered pairs of different members sharing a group, both directions."""
    pairs = member_pairs(df, group, member, hot_group_rows).select("a", "b").distinct()
    both = F.array(F.struct(F.col("a").alias(out[0]), F.col("b").alias(out[1])), F.struct(F.col("b").alias(out[0]), F.col("a").alias(out[1])))
    return pairs.select(F.inline(both))


def skew_safe_join(
    big: DataFrame,
    small: DataFrame,
    on: str,
    how: str = "inner",
    hot_rows: int = 100_000,
) -> DataFrame:
    """Equi-join on ``on`` that spreads hot keys of ``big`` over several tasks.

    Each row of a hot key (see ``hot_keys``) goes to one of k sub-keys by a hash of the
    row; the ``small`` rows of that key are copied to all k sub-keys, so every pair still
    meets exactly once. Other keys keep a single sub-key and are not copied. The split does
    not depend on adaptive execution being on. ``how`` is ``inner`` or ``left`` (``big`` on
    the left); rows of ``big`` without a key are spread as well.

    ``small`` is sorted and merged, never copied whole to each task: the size of a few
    columns of a compressed table is easily estimated a hundred times too low.
    """
    if how not in ("inner", "left"):
        raise ValueError("how must be 'inner' or 'left'")
    hot = hot_keys(big, on, hot_rows)
    hashable = [F.col(f"`{c}`") for c, t in big.dtypes if not t.startswith("map")]
    salted_big = (
        big.join(F.broadcast(hot), on=on, how="left")
        .withColumn("__k", F.when(F.col(on).isNull(), MAX_HOT_KEYS).otherwise(F.coalesce(F.col("__k"), F.lit(1))))
        .withColumn("__s", F.pmod(F.xxhash64(*hashable), F.col("__k")).cast("int"))
        .drop("__k")
    )
    copied_small = (
        small.join(F.broadcast(hot), on=on, how="left")
        .withColumn("__s", F.explode(F.sequence(F.lit(0), F.coalesce(F.col("__k"), F.lit(1)) - 1)))
        .drop("__k")
    )
    return salted_big.join(copied_small.hint("merge"), on=[on, "__s"], how=how).drop("__s")


def filter_by_keys(
    df: DataFrame,
    cols: Sequence[str],
    keys: DataFrame,
    key_col: str,
    ignore_empty: bool = True,
) -> DataFrame:
    """Keep rows whose listed columns all occur among ``keys[key_col]``.

    One ``left_semi`` join per column: the key set stays distributed and is never
    collected. Spark broadcasts it only when its measured size is small. Null keys never
    match. A blank text key (empty or white space only) in the key table is skipped with
    ``ignore_empty``; otherwise it raises, since it usually means a damaged key file.
    """
    k = keys.select(F.col(key_col).alias("__key")).where(F.col("__key").isNotNull())
    if dict(k.dtypes)["__key"] == "string":
        blank = F.regexp_like(F.col("__key"), F.lit(r"^(?U)\s*$"))
        if not ignore_empty and not k.where(blank).isEmpty():
            raise ValueError(f"blank keys in {key_col}")
        k = k.where(~blank)
    out = df
    for c in cols:
        out = out.join(k, out[c] == k["__key"], "left_semi")
    return out


def restrict_edges(
    edges: DataFrame,
    src_vertices: DataFrame | None,
    dst_vertices: DataFrame | None,
    src: str = "src",
    dst: str = "dst",
    vertex_id: str = "id",
    distinct: bool = True,
) -> DataFrame:
    """Edges whose checked endpoints exist, optionally distinct."""
    out = edges
    if src_vertices is not None:
        out = filter_by_keys(out, [src], src_vertices, vertex_id)
    if dst_vertices is not None:
        out = filter_by_keys(out, [dst], dst_vertices, vertex_id)
    return out.distinct() if distinct else out


def join_on_derived_key(
    df: DataFrame, other: DataFrame, expr: Column, key: str, how: str = "inner"
) -> DataFrame:
    """Join on a rewritten id: ``expr`` over ``df`` must equal ``other[key]``. An id that
    very many rows share is spread over several tasks."""
    return skew_safe_join(df.withColumn(key, expr), other, key, how)


# ---------------------------------------------------------------------------------
# Aggregations
# ---------------------------------------------------------------------------------


def value_counts(df: DataFrame, *cols: str | Column, name: str = "count") -> DataFrame:
    """Rows per value (nulls form their own group); the key may be a whole array."""
    return df.groupBy(*cols).agg(F.count(F.lit(1)).alias(name))


def tag_counts(df: DataFrame, array: str, tag: str, id_col: str) -> DataFrame:
    """Entries and distinct records per tag of a tagged list."""
    exploded = df.select(id_col, F.explode(F.col(array)).alias("_e"))
    return exploded.groupBy(F.col(f"_e.{tag}").alias(tag)).agg(
        F.count(F.lit(1)).alias("entries"), F.count_distinct(id_col).alias("records")
    )


def sorted_list_agg(df: DataFrame, key: str, cols: Sequence[str], sep: str = "| ") -> DataFrame:
    """Per key, each column's values sorted on their own and joined; duplicates kept."""
    return df.groupBy(key).agg(
        *[F.array_join(F.sort_array(F.collect_list(c)), sep).alias(c) for c in cols]
    )


def citation_history(
    vertices: DataFrame,
    edges: DataFrame,
    vertex_id: str = "id",
    cited: str = "cited",
    citing_year: str = "citing_year",
    out: str = "cited_years",
    sep: str = "|",
) -> DataFrame:
    """Per vertex, the years of its citing papers, ascending, joined with repeats.

    A vertex never cited gets ``''``; edges whose year is null are skipped.

    Scale: the edges are first counted per (cited, year) with map-side partial
    aggregation, so a paper cited by a third of all edges sends one small row per year
    through the shuffle instead of every edge. The per-paper list then holds at most one
    entry per distinct year, and the repeats are expanded only when the text is built.
    """
    per_year = (
        edges.where(F.col(citing_year).isNotNull())
        .groupBy(F.col(cited).alias(vertex_id), F.col(citing_year).alias("_y"))
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    folded = per_year.groupBy(vertex_id).agg(
        F.array_sort(F.collect_list(F.struct(F.col("_y"), F.col("_n")))).alias("_yn")
    )
    text = F.array_join(
        F.flatten(
            F.transform(
                F.col("_yn"), lambda p: F.array_repeat(p["_y"].cast("string"), p["_n"].cast("int"))
            )
        ),
        sep,
    )
    hist = folded.select(vertex_id, text.alias(out))
    return vertices.join(hist, on=vertex_id, how="left").withColumn(
        out, F.coalesce(F.col(out), F.lit(""))
    )


def dedupe(df: DataFrame, keys: Sequence[str] | None = None) -> DataFrame:
    """One row per key (any copy), or distinct rows when no key is given.

    Implemented as an aggregate with map-side partial aggregation, so a key repeated
    many times is reduced before the shuffle.
    """
    return df.dropDuplicates(list(keys)) if keys else df.distinct()


def profile_nulls(df: DataFrame) -> DataFrame:
    """Null and non-null counts per column, from one aggregate pass over the table."""
    cols = df.columns
    aggs = []
    for c in cols:
        ref = F.col(f"`{c}`")
        aggs.append(F.count(ref).alias(f"nn_{c}"))
    aggs.append(F.count(F.lit(1)).alias("__rows"))
    wide = df.agg(*aggs)
    stack = F.inline(
        F.array(
            *[
                F.struct(
                    F.lit(c).alias("column_name"),
                    (F.col("__rows") - F.col(f"`nn_{c}`")).alias("nulls"),
                    F.col(f"`nn_{c}`").alias("non_nulls"),
                )
                for c in cols
            ]
        )
    )
    return wide.select(stack)


# ---------------------------------------------------------------------------------
# Windows
# ---------------------------------------------------------------------------------


def first_per_group(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Keep row 1 per partition of ``keys`` under ``order`` (give a total order)."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("__rn", F.row_number().over(w)).where(F.col("__rn") == 1).drop("__rn")


def drop_repeated_keys(df: DataFrame, key: str) -> DataFrame:
    """Remove every row of a key that occurs more than once; keep single-row keys.

    Counted with an aggregate and a semi-join rather than a window, so a key holding a
    large share of the rows is counted with partial aggregation instead of being sorted
    into one task.
    """
    singles = df.groupBy(key).agg(F.count(F.lit(1)).alias("__n")).where(F.col("__n") == 1)
    return df.join(singles.select(key), on=key, how="left_semi")


# ---------------------------------------------------------------------------------
# Sorts and top-k
# ---------------------------------------------------------------------------------


def sort_edges(edges: DataFrame, by: Sequence[str], descending: bool = False) -> DataFrame:
    """Globally order edges (a range-partitioned sort) for export."""
    cols = [F.col(c).desc() if descending else F.col(c).asc() for c in by]
    return edges.orderBy(*cols)


def first_n(df: DataFrame, n: int, order: Sequence[Column]) -> DataFrame:
    """The first ``n`` rows under a required total order (top-k, not a full sort)."""
    if not order:
        raise ValueError("first_n needs an order so the result is stable")
    return df.orderBy(*order).limit(n)


def top_neighbors(
    edges: DataFrame,
    k: int,
    weight: str,
    vertex: str = "src",
    other: str = "dst",
    rank_name: str = "rank",
) -> DataFrame:
    """The ``k`` heaviest edges per vertex: weight descending (nulls last), then
    neighbour id ascending, as a 1-based rank unique within the vertex.

    Spark plans this as a windowed group limit, which keeps only the top ``k`` rows per
    vertex before the sort, so a vertex with very many edges does not sort them all.
    """
    w = Window.partitionBy(vertex).orderBy(F.col(weight).desc_nulls_last(), F.col(other).asc())
    return edges.withColumn(rank_name, F.row_number().over(w)).where(F.col(rank_name) <= k)


# ---------------------------------------------------------------------------------
# Sets
# ---------------------------------------------------------------------------------


def union_tables(frames: Sequence[DataFrame], distinct: bool = False) -> DataFrame:
    """``UNION ALL`` by column name, or ``UNION`` with ``distinct=True``."""
    out = reduce(lambda a, b: a.unionByName(b), frames)
    return out.distinct() if distinct else out


def taxonomy_nodes(
    df: DataFrame,
    levels: Mapping[str, str],
    titles: Mapping[str, str] | None = None,
    id_name: str = "id",
    level_name: str = "level",
    label_name: str = "label",
) -> DataFrame:
    """Stack classification columns into distinct ``(id, level, label)`` rows in one scan.

    ``levels`` maps a level name to its id column; ``titles`` optionally maps a level
    name to a title column used as the label (else the label is the id).
    """
    titles = titles or {}
    structs = [
        F.struct(
            F.col(col).alias(id_name),
            F.lit(level).alias(level_name),
            (F.col(titles[level]) if level in titles else F.col(col)).alias(label_name),
        )
        for level, col in levels.items()
    ]
    return (
        df.select(F.inline(F.array(*structs)))
        .where(F.col(id_name).isNotNull())
        .distinct()
    )


def taxonomy_edges(
    df: DataFrame, item: str, level_cols: Sequence[str], item_name: str | None = None, class_name: str = "class_id"
) -> DataFrame:
    """Link an item to its class at every level: one distinct (item, class) per level."""
    item_name = item_name or item
    return (
        df.select(F.col(item).alias(item_name), F.explode(F.array(*[F.col(c) for c in level_cols])).alias(class_name))
        .where(F.col(class_name).isNotNull())
        .distinct()
    )
