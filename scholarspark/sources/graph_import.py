"""Bulk-import files for a property-graph database.

Vertex files carry ``<id>:ID(<space>)`` with typed property headers (``year:int``) and
a ``:LABEL`` column; edge files carry ``:START_ID(<space>)``, ``:END_ID(<space>)`` and
``:TYPE``. Dates are written as text. Each label is one folder of CSV part files with a
header, written in parallel.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scholarspark.sources.writers import write_delimited

# Spark type -> header type of the import tool.
HEADER_TYPES = {
    "bigint": "long",
    "int": "int",
    "smallint": "short",
    "tinyint": "byte",
    "float": "float",
    "double": "double",
    "boolean": "boolean",
    "string": "string",
    "date": "string",
    "timestamp": "string",
    "timestamp_ntz": "string",
}


def vertex_import_frame(df: DataFrame, label: str, id_col: str = "id", space: str | None = None) -> DataFrame:
    """Rename a vertex table's columns to import headers and add the label column."""
    cols = [F.col(id_col).cast("string").alias(f"{id_col}:ID({space or label})")]
    for name, dtype in df.dtypes:
        if name == id_col:
            continue
        cols.append(F.col(name).cast("string" if HEADER_TYPES.get(dtype) == "string" else dtype).alias(f"{name}:{HEADER_TYPES.get(dtype, 'string')}"))
    cols.append(F.lit(label).alias(":LABEL"))
    return df.select(*cols)


def edge_import_frame(df: DataFrame, label: str, src_space: str, dst_space: str) -> DataFrame:
    """Rename an edge table ``(src, dst, props...)`` to import headers with its type."""
    cols = [
        F.col("src").cast("string").alias(f":START_ID({src_space})"),
        F.col("dst").cast("string").alias(f":END_ID({dst_space})"),
    ]
    for name, dtype in df.dtypes:
        if name in ("src", "dst"):
            continue
        cols.append(F.col(name).alias(f"{name}:{HEADER_TYPES.get(dtype, 'string')}"))
    cols.append(F.lit(label).alias(":TYPE"))
    return df.select(*cols)


def write_graph_import(
    vertices: Mapping[str, DataFrame],
    edges: Mapping[str, tuple[DataFrame, str, str]],
    uri: str,
    files: int | None = None,
) -> dict[str, str]:
    """Write vertex tables (``label -> (id, props...)``) and edge tables
    (``label -> (table, src label, dst label)``) as import folders; returns label -> path."""
    paths = {}
    for label, df in vertices.items():
        path = f"{uri}/vertices/{label}"
        write_delimited(vertex_import_frame(df, label), path, dialect="quote_as_needed", sep=",", files=files)
        paths[f"vertex:{label}"] = path
    for label, (df, src_space, dst_space) in edges.items():
        path = f"{uri}/edges/{label}"
        write_delimited(edge_import_frame(df, label, src_space, dst_space), path, dialect="quote_as_needed", sep=",", files=files)
        paths[f"edge:{label}"] = path
    return paths


def import_manifest(spark: SparkSession, paths: Mapping[str, str]) -> DataFrame:
    """``(kind, label, header, rows)`` read back from written import folders."""
    parts = []
    for key, path in paths.items():
        kind, label = key.split(":", 1)
        df = spark.read.option("header", "true").option("multiLine", "true").option("escape", '"').csv(path)
        parts.append(
            df.agg(F.count(F.lit(1)).alias("rows")).select(
                F.lit(kind).alias("kind"), F.lit(label).alias("label"), F.lit(",".join(df.columns)).alias("header"), "rows"
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
