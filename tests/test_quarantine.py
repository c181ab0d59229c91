"""Orphan edge rows are set aside; nothing is lost or doubled."""

from __future__ import annotations

from scholarspark.operators import quarantine
from scholarspark.operators.quarantine import mark_orphans, quarantine_orphans


def test_kept_and_quarantined_rows_make_up_the_input(spark, tmp_path):
    edges = spark.createDataFrame(
        [(1, "a"), (1, "a"), (2, "zz"), (9, "zz"), (9, None), (None, "b"), (1, "b")] + [(9, "a")] * 50, "src long, dst string"
    )
    ends = {"src": spark.createDataFrame([(1, "x"), (1, "y"), (2, "z")], "id long, name string"), "dst": spark.createDataFrame([("a",), ("b",), (None,)], "id string")}
    found = quarantine_orphans(edges, ends, str(tmp_path / "orphans"))
    assert sorted(map(tuple, found.collect())) == [("dst", 57, 2, 1), ("src", 57, 52, 1)]
    aside = spark.read.parquet(str(tmp_path / "orphans"))
    kept = mark_orphans(edges, ends).filter("size(orphan_columns) = 0")
    together = kept.union(aside).drop("orphan_columns")
    assert together.exceptAll(edges).isEmpty() and edges.exceptAll(together).isEmpty()
    assert {tuple(r.orphan_columns) for r in aside.filter("src = 9 and dst = 'zz'").collect()} == {("src", "dst")}


def test_many_unknown_ids_are_shuffled_with_the_same_result(spark, monkeypatch):
    edges = spark.createDataFrame([(i % 7, f"v{i % 5}") for i in range(200)] + [(None, "v1"), (3, None)], "src long, dst string")
    ends = {"src": spark.createDataFrame([(1,), (3,), (3,)], "id long"), "dst": spark.createDataFrame([("v1",), ("v9",)], "id string")}
    rows = lambda: sorted(map(str, mark_orphans(edges, ends).collect()))
    copied = rows()
    monkeypatch.setattr(quarantine, "MAX_COPIED_IDS", 0)
    assert rows() == copied and len(copied) == 202


def test_vertices_are_never_copied_to_every_task(spark):
    edges, vertices = spark.range(500).withColumnRenamed("id", "src"), spark.range(400)
    marked = mark_orphans(edges, {"src": vertices})
    assert marked.filter("size(orphan_columns) = 1").count() == 100
    assert "Range (0, 400" not in marked._jdf.queryExecution().toString()
