"""Hot keys: one key holding a third of all rows must give the same answers as a
brute-force count (all rows built here, made up for the test)."""

from __future__ import annotations

from collections import Counter, defaultdict

from pyspark.sql import functions as F

from scholarspark.operators import graph
from scholarspark.operators import relational as rel
from scholarspark.plans import patents

N = 6000


def test_history_with_a_paper_cited_by_a_third_of_all_edges(spark):
    edges = [("hot" if i % 3 == 0 else f"p{i % 97}", 1990 + i % 30) for i in range(N)]
    edges += [("p1", None), ("hot", None)]  # odd rows: edges without a year
    vertices = spark.createDataFrame([("hot",), ("p1",), ("lonely",)], "id string")
    df = spark.createDataFrame(edges, "cited string, citing_year bigint")
    got = dict(rel.citation_history(vertices, df).collect())
    years = defaultdict(list)
    for cited, y in edges:
        if y is not None:
            years[cited].append(y)
    assert got["hot"] == "|".join(str(y) for y in sorted(years["hot"]))
    assert got["p1"] == "|".join(str(y) for y in sorted(years["p1"]))
    assert got["lonely"] == ""


def test_walks_through_a_hub(spark):
    edges = [(i, 0) for i in range(1, 400)] + [(0, j) for j in range(400, 430)] + [(5, 0)]
    df = spark.createDataFrame(edges, "src bigint, dst bigint")
    seeds = spark.createDataFrame([(1,), (5,)], "seed bigint")
    got = {(r.seed, r.vertex): r.walks for r in graph.walk_counts(df, seeds, "out", 2).collect()}
    assert got[(1, 400)] == 1 and got[(5, 400)] == 2 and len(got) == 60


def test_paths_by_location_with_a_prolific_inventor(spark):
    rows = [(f"pt{i}", "star", f"loc{i % 3}") for i in range(N // 3)]
    rows += [(f"pt{i}", f"inv{i}", "loc9") for i in range(200)] + [("pt1", "star", None)]
    inv = spark.createDataFrame(rows, "patent_id string, inventor_id string, location_id string")
    locs = inv.select("location_id").where("location_id is not null")
    got = {(r.location_id, r.inventor_id, r.patent_id): r.paths for r in patents.patents_by_location(inv, locs).collect()}
    located = Counter((loc, who) for _, who, loc in rows if loc is not None)
    authored = Counter((who, pt) for pt, who, _ in rows)
    expected = {
        (loc, who, pt): a * b
        for (loc, who), a in located.items()
        for (who2, pt), b in authored.items()
        if who2 == who
    }
    assert got == expected


def test_skew_safe_join_equals_plain_join(spark):
    big = spark.createDataFrame(
        [("hot" if i % 3 == 0 else f"k{i % 50}", i) for i in range(3000)] + [("none", -1)], "k string, v int"
    )
    small = spark.createDataFrame([("hot", "H"), ("hot", "H2"), ("k1", "A"), ("k2", None)], "k string, w string")
    for how in ("inner", "left"):
        salted = rel.skew_safe_join(big, small, "k", how, hot_rows=100)
        plain = big.join(small, "k", how)
        assert salted.count() == plain.count()
        assert salted.exceptAll(plain.select(*salted.columns)).count() == 0


def test_skew_safe_join_copies_no_table_whole_and_spreads_rows_without_a_key(spark):
    big = spark.range(2000).selectExpr("if(id % 2 = 0, null, id) AS k", "id AS v")
    joined = rel.skew_safe_join(big, spark.range(100).withColumnRenamed("id", "k"), "k", "left")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        tasks = joined.filter("k is null").groupBy(F.spark_partition_id()).count().collect()
        joined.collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert sum(t["count"] for t in tasks) == 1000 and max(t["count"] for t in tasks) < 500
    assert "SortMergeJoin" in joined._jdf.queryExecution().executedPlan().toString()


def test_jobs_with_forced_key_splitting_match_sql(spark, data_dir, monkeypatch):
    from compare import assert_same, duck
    from scholarspark.jobs import link, mag, patents as patent_jobs, reference_sql

    # Every key with more than 5 rows counts as hot and is split.
    monkeypatch.setattr(rel.skew_safe_join, "__defaults__", ("inner", 5))
    con = duck(data_dir)
    for name, job in (
        ("mag_citation_year_lags", mag.citation_year_lags),
        ("mag_citers_of_field", mag.citers_of_field),
        ("patents_by_location", patent_jobs.patents_by_location),
        ("link_mag_wos_citations", link.mag_wos_citations),
    ):
        assert_same(job(spark, data_dir), con, reference_sql(name))
