"""Declarative graph mappings: which table becomes which vertex or edge label, which
columns become typed properties and which columns are the endpoints.

A mapping is plain data, so one loader serves every corpus; ``build_graph`` turns it
into one ``select`` per label (no joins), and ``check_multiplicity`` reports sources
that break a many-to-one declaration.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scholarspark.operators.relational import union_tables


@dataclass(frozen=True)
class VertexSpec:
    label: str
    table: str
    id_col: str
    properties: Mapping[str, tuple[str, str]] = field(default_factory=dict)  # name -> (column, type)


@dataclass(frozen=True)
class EdgeSpec:
    label: str
    table: str
    src_col: str
    dst_col: str
    src_label: str
    dst_label: str
    properties: Mapping[str, tuple[str, str]] = field(default_factory=dict)
    multiplicity: str = "MULTI"  # or "MANY2ONE"
    distinct: bool = False


def _typed(props: Mapping[str, tuple[str, str]]) -> list:
    return [F.col(col).try_cast(dtype).alias(name) for name, (col, dtype) in props.items()]


def build_vertices(tables: Mapping[str, DataFrame], spec: VertexSpec) -> DataFrame:
    """``(id, properties...)`` for one vertex label; null ids dropped. Of rows that
    share an id, the one with the smallest values is kept, compared in column order."""
    df = tables[spec.table].select(F.col(spec.id_col).alias("id"), *_typed(spec.properties)).where(F.col("id").isNotNull())
    if not spec.properties:
        return df.distinct()
    return df.groupBy("id").agg(F.min(F.struct(*spec.properties)).alias("kept")).select("id", "kept.*")


def build_edges(tables: Mapping[str, DataFrame], spec: EdgeSpec) -> DataFrame:
    """``(src, dst, properties...)`` for one edge label; missing ends dropped."""
    df = tables[spec.table]
    out = df.select(
        F.col(spec.src_col).alias("src"), F.col(spec.dst_col).alias("dst"), *_typed(spec.properties)
    ).where(F.col("src").isNotNull() & F.col("dst").isNotNull())
    return out.distinct() if spec.distinct else out


def build_graph(
    tables: Mapping[str, DataFrame], vertices: Sequence[VertexSpec], edges: Sequence[EdgeSpec]
) -> tuple[dict[str, DataFrame], dict[str, DataFrame]]:
    """Apply a mapping: one vertex table per vertex label, one edge table per edge label."""
    return (
        {v.label: build_vertices(tables, v) for v in vertices},
        {e.label: build_edges(tables, e) for e in edges},
    )


def check_multiplicity(edge_tables: Mapping[str, DataFrame], edges: Sequence[EdgeSpec]) -> DataFrame:
    """Sources with more than one distinct target on labels declared ``MANY2ONE``."""
    parts = []
    for e in edges:
        if e.multiplicity != "MANY2ONE":
            continue
        bad = (
            edge_tables[e.label].groupBy("src").agg(F.count_distinct("dst").alias("targets")).where(F.col("targets") > 1)
        )
        parts.append(bad.select(F.lit(e.label).alias("label"), F.col("src").cast("string").alias("src"), "targets"))
    if not parts:
        raise ValueError("no MANY2ONE edge label in the mapping")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def graph_rows(vertices: Mapping[str, DataFrame], edges: Mapping[str, DataFrame]) -> DataFrame:
    """(kind, label, id, target, properties): all vertices and edges in one table.

    A vertex has its further columns as a JSON object in ``properties``, and an edge the
    vertex that it leads to in ``target``.
    """
    text = lambda column: F.col(column).cast("string")
    none = F.lit(None).cast("string")
    properties = lambda columns: F.to_json(F.struct(*columns)) if columns else none
    rows = [
        df.select(F.lit("vertex").alias("kind"), F.lit(label).alias("label"), text(df.columns[0]).alias("id"), none.alias("target"), properties(df.columns[1:]).alias("properties"))
        for label, df in vertices.items()
    ] + [
        df.select(F.lit("edge").alias("kind"), F.lit(label).alias("label"), text(df.columns[0]).alias("id"), text(df.columns[1]).alias("target"), properties(df.columns[2:]).alias("properties"))
        for label, df in edges.items()
    ]
    return union_tables(rows)
