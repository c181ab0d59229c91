"""Physical-plan checks: native expressions only, no cartesian products, pruned scans."""

from __future__ import annotations

from scholarspark.jobs import link, mag, openalex, patents, wos


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_paper_table_has_no_facet_join_and_no_python(spark, data_dir):
    plan = plan_text(wos.paper_table(spark, data_dir))
    assert "Join" not in plan
    assert "Python" not in plan and "ArrowEval" not in plan


def test_no_cartesian_products(spark, data_dir):
    frames = [
        patents.coinventor_edges(spark, data_dir),
        patents.patents_by_location(spark, data_dir),
        link.mag_wos_citations(spark, data_dir),
        wos.keyword_search(spark, data_dir),
        wos.author_fuzzy_search(spark, data_dir),
        mag.citers_of_field(spark, data_dir),
    ]
    for df in frames:
        plan = plan_text(df)
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan, plan


def test_scans_read_only_needed_leaves(spark, data_dir):
    plan = plan_text(wos.year_counts(spark, data_dir))
    read_schema = [line for line in plan.splitlines() if "ReadSchema" in line or "FileScan" in line]
    assert read_schema and all("abstract" not in line for line in read_schema)
    history = [line for line in plan_text(wos.citation_history(spark, data_dir)).splitlines() if "FileScan" in line]
    assert history and all("art_no" not in line for line in history)
    edges = plan_text(openalex.venue_edges(spark, data_dir))
    assert "abstract_inverted_index" not in edges


def test_history_pre_aggregates_before_the_shuffle(spark, data_dir):
    plan = plan_text(wos.citation_history(spark, data_dir))
    assert "partial_count" in plan


def test_year_filters_reach_the_scan(spark, data_dir):
    for df in (wos.papers_by_organization(spark, data_dir, year=2010), wos.institution_report(spark, data_dir)):
        text = spark._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")
        assert "EqualTo(static_data.summary.pub_info._pubyear" in text
