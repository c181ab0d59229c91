"""Graph mapping and bulk-import files on small hand-built tables (made up)."""

from __future__ import annotations

import tempfile

from scholarspark.operators.graph_mapping import EdgeSpec, VertexSpec, build_graph, check_multiplicity
from scholarspark.sources.graph_import import import_manifest, write_graph_import


def test_mapping_import_and_multiplicity(spark):
    papers = spark.createDataFrame([(1, "t1", "2001", 10), (2, "t2", "x", None), (None, "t3", "2003", 5)],
                                   "pid bigint, title string, year string, journal bigint")
    tables = {"papers": papers.unionByName(spark.createDataFrame([(1, "t1b", "2001", 11)], papers.schema))}
    vertices = [VertexSpec("Paper", "papers", "pid", {"title": ("title", "string"), "year": ("year", "int")})]
    edges = [EdgeSpec("PublishedIn", "papers", "pid", "journal", "Paper", "Journal", multiplicity="MANY2ONE")]
    v, e = build_graph(tables, vertices, edges)
    assert sorted(r.id for r in v["Paper"].collect()) == [1, 2]
    assert dict(v["Paper"].dtypes)["year"] == "int"
    assert e["PublishedIn"].count() == 2
    bad = check_multiplicity(e, edges).collect()
    assert [(r.label, r.src, r.targets) for r in bad] == [("PublishedIn", "1", 2)]
    out = tempfile.mkdtemp(prefix="import-")
    paths = write_graph_import({"Paper": v["Paper"]}, {"PublishedIn": (e["PublishedIn"], "Paper", "Journal")}, out)
    manifest = {(r.kind, r.label): (r.header, r.rows) for r in import_manifest(spark, paths).collect()}
    assert manifest[("vertex", "Paper")] == ("id:ID(Paper),title:string,year:int,:LABEL", 2)
    assert manifest[("edge", "PublishedIn")] == (":START_ID(Paper),:END_ID(Journal),:TYPE", 2)
