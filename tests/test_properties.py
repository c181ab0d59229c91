"""Properties: rebuilt text equals the indexed text, co-occurrence is symmetric, a
sub-corpus leaves no dangling paper id, BFS levels are disjoint, splits keep every row."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from scholarspark.functions import add_text_from_index
from scholarspark.jobs import mag as mag_jobs
from scholarspark.jobs import patents as patent_jobs
from scholarspark.jobs import wos as wos_jobs
from scholarspark.plans import mag, wos

WORDS = st.lists(st.sampled_from(["a", "bb", "ç", "数据", "x1", "the", " "]), min_size=0, max_size=12)


@settings(max_examples=15, deadline=None)
@given(texts=st.lists(WORDS, min_size=1, max_size=4))
def test_text_index_text_is_identity(spark, texts):
    rows = []
    for words in texts:
        index: dict[str, list[int]] = {}
        for pos, w in enumerate(words):
            index.setdefault(w, []).append(pos)
        rows.append((" ".join(words), index))
    df = spark.createDataFrame(rows, "expected string, m map<string, array<int>>")
    got = add_text_from_index(df, "m", "t", "n").select("expected", "t", "n").collect()
    for r, words in zip(got, texts):
        assert r.t == r.expected and r.n == len(words)


def test_coinventor_edges_are_symmetric(spark, data_dir):
    edges = patent_jobs.coinventor_edges(spark, data_dir)
    flipped = edges.select(F.col("coinventor_id").alias("inventor_id"), F.col("inventor_id").alias("coinventor_id"))
    assert edges.exceptAll(flipped).count() == 0 and edges.where("inventor_id = coinventor_id").count() == 0


def test_subset_leaves_no_dangling_papers(spark, data_dir):
    parts = mag.subset_corpus(mag_jobs.tables(spark, data_dir), "data processing")
    papers = parts["papers"].select("paper_id")
    for name, cols in (("references", ["paper_id", "paper_reference_id"]), ("authorships", ["paper_id"])):
        for c in cols:
            assert parts[name].join(papers, parts[name][c] == papers["paper_id"], "left_anti").count() == 0


def test_bfs_levels_are_disjoint_and_exclude_seeds(spark, data_dir):
    levels = mag_jobs.citation_bfs_levels(spark, data_dir, k=3)
    assert levels.groupBy("seed", "paper_id").count().where("count > 1").count() == 0
    assert levels.where("seed = paper_id").count() == 0
    assert levels.where("level < 1 or level > 3").count() == 0


def test_long_abstract_split_keeps_every_record(spark, data_dir):
    kept, excluded = wos.split_long_abstracts(wos_jobs.records(spark, data_dir))
    total = wos_jobs.records(spark, data_dir).select("UID").distinct().count()
    assert kept.count() + excluded.count() == total
    assert excluded.where("bytes < 32766").count() == 0
