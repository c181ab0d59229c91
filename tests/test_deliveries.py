"""Stored tables and indexes that take in one delivery after another."""

from __future__ import annotations

import os

from scholarspark.operators import partitioned_store, search_index


def test_index_grows_by_deliveries(spark, tmp_path):
    """Made-up texts: a new delivery is found, and what was indexed stays untouched."""
    path = str(tmp_path / "index")
    texts = lambda *rows: spark.createDataFrame(rows, "id string, text string")
    query = spark.createDataFrame([(1, "Red FOX fox"), (2, "???")], "query_id int, text string")
    found = lambda: [r.id for r in search_index.search_ranked(query, path, 10).orderBy("rank").collect()]
    assert found() == []
    search_index.add_delivery(texts(("a", "a red fox"), ("b", "blue sea"), ("c", None)), path, "1")
    assert found() == ["a"]
    files = {os.path.join(d, f) for d, _, names in os.walk(path) for f in names}
    for _ in range(2):  # a delivery that is added again counts once
        search_index.add_delivery(texts(("a", "changed"), ("d", "fox fox"), ("e", "one fox more and more")), path, "2")
        assert found() == ["a", "d", "e"]
        assert search_index.read_records(spark, path).count() == 5
    assert all(os.path.exists(f) for f in files)


def test_store_rewrites_only_the_years_that_change(spark, tmp_path):
    """Made-up works: one replaced, one moved out of its year's folder, one new, one without a year."""
    path, schema = str(tmp_path / "store"), "id string, year int, version int, tags map<string, int>"
    partitioned_store.store(spark.createDataFrame([("a", 2000, 1, {"x": 1}), ("b", 2001, 1, None), ("c", 2002, 1, None), ("d", 2003, 1, None), ("n", None, 1, None)], schema), path, "year")
    files = lambda year: {f: os.path.getmtime(f"{path}/year={year}/{f}") for f in os.listdir(f"{path}/year={year}")}
    before = {year: files(year) for year in (2001, 2003)}
    delivery = spark.createDataFrame([("a", 2000, 2, None), ("c", 2000, 2, None), ("n", None, 2, None), ("e", 2005, 1, None), ("d", 2003, 1, None)], schema)
    read = lambda: sorted(partitioned_store.read_store(spark, path, "id").select("id", "year", "version").collect())
    want = [("a", 2000, 2), ("b", 2001, 1), ("c", 2000, 2), ("d", 2003, 1), ("e", 2005, 1), ("n", None, 2)]
    touched = partitioned_store.apply_delivery(delivery, path, "id", "year", "version")
    assert {r.year for r in touched.collect()} == {2000, 2002, 2005, None}
    assert read() == want
    assert partitioned_store.apply_delivery(delivery, path, "id", "year", "version").isEmpty()
    assert read() == want and before == {year: files(year) for year in (2001, 2003)}
